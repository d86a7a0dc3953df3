"""Helpers for the row key: the exact code plus the date prefix of the ``month`` string."""

from datetime import date

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from wattshed.functions.dates import date_literal, date_prefix, month_date, month_start
from wattshed.operators.frames import evaluate_once
from wattshed.schemas import CODE_COLUMN


def with_month_date(df: DataFrame) -> DataFrame:
    """Add ``month_date``, parsed from the date prefix of ``month`` (null if invalid)."""
    return evaluate_once(df, "month_date", month_date("month"))


def has_valid_key() -> Column:
    """Return whether both the code and ``month_date`` are non-null."""
    return F.expr(f"{CODE_COLUMN} IS NOT NULL AND month_date IS NOT NULL")


def key_hash() -> Column:
    """Hash the row key without parsing the date. Collisions are rare but possible."""
    return F.xxhash64(CODE_COLUMN, date_prefix("month"))


def is_dated_after(day: date) -> Column:
    """Return whether ``month_date`` is strictly after ``day``, or null if it is null."""
    return F.col("month_date") > date_literal(day)


def filter_valid_keys(df: DataFrame) -> DataFrame:
    """Keep rows with a code and a valid date, and add ``month_date``."""
    return with_month_date(df).filter(has_valid_key())


def filter_valid_monthly_keys(df: DataFrame) -> DataFrame:
    """Keep rows with a code and a valid date, and add ``month_start``."""
    return (
        filter_valid_keys(df)
        .withColumn("month_start", month_start())
        .drop("month_date")
    )


def group_by_month_and_code_sets(df: DataFrame, *group_cols: str) -> GroupedData:
    """Group by two grouping sets, one on ``month`` and one on code, with the other column null.

    This yields each group's distinct months and distinct codes in a single pass. Combining a
    distinct count with a string ``max`` would instead force Spark to sort all rows.
    """
    return df.groupingSets(
        [[*group_cols, "month"], [*group_cols, CODE_COLUMN]],
        *group_cols,
        "month",
        CODE_COLUMN,
    )


def aggregate_in_month_set(aggregate: Column) -> Column:
    """Restrict an aggregate to the month grouping set so that each row is counted once.

    For use with :func:`group_by_month_and_code_sets`.
    """
    return F.when(F.grouping(CODE_COLUMN) == 1, aggregate)
