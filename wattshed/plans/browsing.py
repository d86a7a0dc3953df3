"""Fact table browsing: read by table name, paginate or preview."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession

from wattshed.operators.ordering import slice_rows
from wattshed.schemas import CODE_COLUMN, FACTS_TABLE
from wattshed.sinks.warehouse import Warehouse
from wattshed.sources.inputs import register_inputs, read_input


def facts_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the input fact table by namespace and table name, as models and SQL users do."""
    warehouse = Warehouse.scratch(spark)
    register_inputs(warehouse, data_dir, FACTS_TABLE)
    return warehouse.read(FACTS_TABLE)


def sorted_slice(
    spark: SparkSession,
    data_dir: str,
    order: Sequence[Column | str] = ("month", CODE_COLUMN),
    offset: int = 1_000,
    limit: int = 10_000,
) -> DataFrame:
    """Return one page of the fact table, using the same sort/offset/limit pagination as the source."""
    return slice_rows(read_input(spark, data_dir, FACTS_TABLE), order, offset, limit)


def fact_preview(spark: SparkSession, data_dir: str, num_rows: int = 3) -> DataFrame:
    """Return the first rows of the fact table, in an order independent of its storage layout."""
    return sorted_slice(spark, data_dir, offset=0, limit=num_rows).drop("row_no")
