"""Register Parquet folders in the Spark catalog so that they can be queried by name.

Each name is a view over an external table, ``<name>_files_<hash>``. New folders are added to that
table first, hidden from readers, and a single statement then repoints the view. Readers of the view
see the state either before or after a write, even if the job fails midway. Data files are never modified.
"""

import hashlib
import re
from collections.abc import Sequence

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from wattshed.operators.frames import quote_sql_string

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

_HASH_DIGITS = 16


def create_namespace(spark: SparkSession, namespace: str, location: str) -> None:
    """Create a namespace if it does not exist."""
    spark.sql(
        f"CREATE SCHEMA IF NOT EXISTS {namespace} LOCATION {quote_sql_string(location)}"
    )


def register_folder(
    spark: SparkSession, name: str, schema: StructType, location: str
) -> None:
    """Register ``name`` as a view over the Parquet folder at ``location``."""
    external_table = _ensure_external_table(spark, name, schema, location)
    _swap_view(spark, name, external_table, f"SELECT * FROM {external_table}")


def register_partitions(
    spark: SparkSession,
    name: str,
    schema: StructType,
    location: str,
    levels: Sequence[str],
    partitions: Sequence[str],
) -> None:
    """Register ``name`` as a view over exactly the given ``column=value/...`` partitions of ``location``.

    ``levels`` lists the partition columns. The first only identifies the load and is excluded from the view.
    """
    external_table = _ensure_external_table(
        spark, name, schema, location, f"PARTITIONED BY ({', '.join(levels)})"
    )
    registered = {
        row.partition
        for row in spark.sql(f"SHOW PARTITIONS {external_table}").collect()
    }
    if new_partitions := set(partitions) - registered:
        spark.sql(
            f"ALTER TABLE {external_table} ADD {' '.join(map(_partition_clause, new_partitions))}"
        )
    path_expr = f"concat_ws('/', {', '.join(f'string({column})' for column in levels)})"
    path_literals = ", ".join(map(_partition_path, partitions)) or "NULL"
    view_query = f"SELECT * EXCEPT ({levels[0]}) FROM {external_table} WHERE {path_expr} IN ({path_literals})"
    _swap_view(spark, name, external_table, view_query)
    if stale_partitions := registered - set(partitions):
        spark.sql(
            f"ALTER TABLE {external_table} DROP {', '.join(map(_partition_clause, stale_partitions))}"
        )


def _ensure_external_table(
    spark: SparkSession,
    name: str,
    schema: StructType,
    location: str,
    partitioning: str = "",
) -> str:
    """Create the view's external table if missing and return its name, which is unique per definition."""
    columns_ddl = schema.toNullable().toDDL()
    table_ddl = f"({columns_ddl}) USING parquet {partitioning} LOCATION {quote_sql_string(location)}"
    external_table = (
        f"{name}_files_{hashlib.sha256(table_ddl.encode()).hexdigest()[:_HASH_DIGITS]}"
    )
    spark.sql(f"CREATE TABLE IF NOT EXISTS {external_table} {table_ddl}")
    return external_table


def _swap_view(spark: SparkSession, name: str, files: str, query: str) -> None:
    """Define the view ``name`` as ``query``, then drop its backing tables other than ``files``."""
    table_type = (
        spark.catalog.getTable(name).tableType
        if spark.catalog.tableExists(name)
        else None
    )
    if table_type == "EXTERNAL":
        spark.sql(f"DROP TABLE {name}")
    elif table_type not in (None, "VIEW"):
        raise ValueError(
            f"{name} is not an external table; replacing it would delete data."
        )
    spark.sql(f"{'ALTER' if table_type == 'VIEW' else 'CREATE'} VIEW {name} AS {query}")
    if table_type == "VIEW":
        namespace, _, view_name = name.lower().rpartition(".")
        for row in spark.sql(
            f"SHOW TABLES IN {namespace} LIKE '{view_name}_files_*'"
        ).collect():
            is_backing_table = re.fullmatch(
                f"{view_name}_files_[0-9a-f]{{{_HASH_DIGITS}}}", row.tableName
            )
            if is_backing_table and not files.lower().endswith(row.tableName):
                spark.sql(f"DROP TABLE {namespace}.{row.tableName}")


def _parse_partition_folder(folder: str) -> list[list[str]]:
    return [segment.split("=", 1) for segment in folder.split("/")]


def _partition_clause(folder: str) -> str:
    assignments = (
        f"{column} = {quote_sql_string(value)}"
        for column, value in _parse_partition_folder(folder)
    )
    return f"PARTITION ({', '.join(assignments)})"


def _partition_path(folder: str) -> str:
    return quote_sql_string(
        "/".join(
            value
            for _, value in _parse_partition_folder(folder)
            if value != NULL_PARTITION
        )
    )
