"""Read input tables, each a Parquet file or directory at ``<data_dir>/<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from wattshed.files import Folder
from wattshed.operators.frames import create_literal_df
from wattshed.schemas import SCHEMAS
from wattshed.sinks.warehouse import Warehouse


def read_input(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def read_input_or_empty(
    spark: SparkSession, data_dir: str, table_name: str
) -> DataFrame:
    """Read an input table, or return an empty DataFrame if it does not exist.

    Use this for tables that are absent before the first load, such as the run log.
    """
    if Folder(spark, data_dir).has(f"{table_name}.parquet"):
        return read_input(spark, data_dir, table_name)
    return create_literal_df(spark, [], SCHEMAS[table_name])


def read_stored_or_input(
    warehouse: Warehouse, data_dir: str, table_name: str
) -> DataFrame:
    """Read an unpartitioned table from the warehouse, falling back to the input table."""
    table = warehouse.table(table_name, SCHEMAS[table_name])
    return (
        table.read()
        if table.exists()
        else read_input(warehouse.spark, data_dir, table_name)
    )


def stream_input(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read an input table as a file stream, oldest file first."""
    reader = spark.readStream.schema(SCHEMAS[table_name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file stream source rejects a single-file path but accepts a glob that matches one file.
    return reader.parquet(f"{data_dir}/{{{table_name}.parquet}}")


def register_inputs(warehouse: Warehouse, data_dir: str, *table_names: str) -> None:
    """Register input tables so they can be queried by namespace and name."""
    for table_name in table_names:
        warehouse.attach(
            table_name, SCHEMAS[table_name], f"{data_dir}/{table_name}.parquet"
        )
