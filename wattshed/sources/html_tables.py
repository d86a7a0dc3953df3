"""Extract tables from HTML pages.

Spark's XML functions reject real-world HTML, so pages are parsed with Python's lenient parser
in Arrow batches. All processing of the resulting cell grid uses the DataFrame API.
"""

import re
import sys
from dataclasses import dataclass, field
from decimal import Decimal
from html.parser import HTMLParser

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattshed.operators.frames import evaluate_once
from wattshed.operators.sizing import repartition_if_small
from wattshed.schemas import PAGES_TABLE
from wattshed.sources.inputs import read_input

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

DEFAULT_TABLE_CLASS = "wikitable"
SQL_FUNCTION_NAME = "html_table_rows"


@dataclass
class _Cell:
    columns: int
    rows: int
    pieces: list[str] = field(default_factory=list)


class _TableParser(HTMLParser):
    """Collect the cells of the first table with a CSS class, flattening nested tables to text."""

    def __init__(self, css_class: str):
        super().__init__()
        self.rows: list[list[_Cell]] | None = None
        self._css_class = css_class
        self._depth = 0
        self._row: list[_Cell] | None = None
        self._cell: _Cell | None = None

    def handle_starttag(self, tag, attrs):
        if tag == "table":
            if self._depth:
                # A table inside a cell is nested; elsewhere it implicitly closes the current table.
                self._depth = self._depth + 1 if self._cell else 0
            elif (
                self.rows is None
                and self._css_class in _get_attribute(attrs, "class").split()
            ):
                self.rows, self._depth = [], 1
        elif self._depth == 1:
            self._close(tag)
            if tag in ("tr", "td", "th") and self._row is None:
                self._row = []
                self.rows.append(self._row)
            if tag in ("td", "th"):
                # rowspan=0 extends to the last row; colspan=0 is treated as 1.
                colspan = _parse_span(attrs, "colspan") or 1
                rowspan = _parse_span(attrs, "rowspan") or sys.maxsize
                self._cell = _Cell(colspan, rowspan)
                self._row.append(self._cell)
            elif tag == "caption":
                self._cell = _Cell(columns=0, rows=0)

    def handle_startendtag(self, tag, attrs):
        # HTML ignores the self-closing slash in ``<td/>``.
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag):
        if self._depth == 1:
            self._close(tag)
        if tag == "table" and self._depth:
            self._depth -= 1

    def handle_data(self, data):
        if self._cell is not None:
            self._cell.pieces.append(data)

    def _close(self, tag: str) -> None:
        """Close the current cell, or the cell and its row, if this start or end tag implies it."""
        if tag in ("td", "th"):
            self._cell = None
        elif tag in ("tr", "thead", "tbody", "tfoot", "caption", "table"):
            self._cell = self._row = None


def _get_attribute(attrs: list[tuple[str, str | None]], name: str) -> str:
    return next((value or "" for key, value in attrs if key == name), "")


def _parse_span(attrs: list[tuple[str, str | None]], name: str) -> int:
    match = re.match(r"\s*\+?([0-9]+)", _get_attribute(attrs, name)) if attrs else None
    # Convert via ``Decimal`` because ``int`` rejects strings of several thousand digits.
    return int(Decimal(match[1])) if match else 1


def table_grid(html: str | None, css_class: str) -> list[list[str | None]] | None:
    """Return the cell texts of the first table with ``css_class``, or None if there is none.

    Rows are padded or truncated to the width of the first row. A spanning cell's text is repeated
    in every position it covers.
    """
    parser = _TableParser(css_class)
    parser.feed(html or "")
    parser.close()
    if not parser.rows:
        return parser.rows
    width = sum(cell.columns for cell in parser.rows[0])
    texts: list[str | None] = [None] * width
    next_free_row = [0] * width
    grid = []
    for row_no, cells in enumerate(parser.rows):
        column = 0
        for cell in cells:
            while column < width and next_free_row[column] > row_no:
                column += 1
            text = " ".join("".join(cell.pieces).split()) or None
            for spanned_column in range(column, min(column + cell.columns, width)):
                texts[spanned_column], next_free_row[spanned_column] = (
                    text,
                    row_no + cell.rows,
                )
            column += cell.columns
        grid.append(
            [
                text if free_row > row_no else None
                for text, free_row in zip(texts, next_free_row)
            ]
        )
    return grid


def register_html_function(spark: SparkSession) -> None:
    """Make ``html_table_rows(html, css_class)`` callable from SQL.

    It returns an array of rows, header first, each an array of cell texts::

        SELECT page_id, row_no, cells
        FROM pages LATERAL VIEW posexplode(html_table_rows(html, 'wikitable')) AS row_no, cells
    """

    @F.pandas_udf("array<array<string>>")
    def html_table_rows(pages: pd.Series, css_classes: pd.Series) -> pd.Series:
        return pd.Series(list(map(table_grid, pages, css_classes)), dtype=object)

    if not spark.catalog.functionExists(SQL_FUNCTION_NAME):
        spark.udf.register(SQL_FUNCTION_NAME, html_table_rows)


def parse_page_grids(
    pages_df: DataFrame, css_class: str = DEFAULT_TABLE_CLASS
) -> DataFrame:
    """Parse each page into a ``grid`` of cell texts, or null if no table has ``css_class``."""
    register_html_function(pages_df.sparkSession)
    grid = F.call_function(SQL_FUNCTION_NAME, F.col("html"), F.lit(css_class))
    return evaluate_once(repartition_if_small(pages_df), "grid", grid).select(
        "page_id", "url", "grid"
    )


def table_rows(grids_df: DataFrame) -> DataFrame:
    """Explode grids into data rows with their ``header``, one-based ``row_no`` and ``cells``."""
    return (
        grids_df.select("page_id", F.get("grid", 0).alias("header"), "grid")
        .select("page_id", "header", F.posexplode("grid").alias("row_no", "cells"))
        .where("row_no > 0")
    )


def page_table_rows(
    spark: SparkSession, data_dir: str, css_class: str = DEFAULT_TABLE_CLASS
) -> DataFrame:
    """Return the data rows of each page's first table with ``css_class``, each with its header."""
    return table_rows(
        parse_page_grids(read_input(spark, data_dir, PAGES_TABLE), css_class)
    )


def html_table_cells(
    spark: SparkSession, data_dir: str, css_class: str = DEFAULT_TABLE_CLASS
) -> DataFrame:
    """Return each data cell and its header from each page's first table with ``css_class``."""
    rows_df = table_rows(
        parse_page_grids(read_input(spark, data_dir, PAGES_TABLE), css_class)
    )
    return rows_df.select(
        "page_id",
        "row_no",
        F.posexplode(F.arrays_zip("header", "cells")).alias("position", "pair"),
    ).selectExpr(
        "page_id",
        "row_no",
        "position + 1 AS column_no",
        "pair.header AS header_text",
        "pair.cells AS cell_text",
    )
