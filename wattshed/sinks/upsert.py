"""Upsert rows into a partitioned table, rewriting only the affected partitions."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame

from wattshed.sinks.warehouse import Table


def get_affected_partitions(table: Table, df: DataFrame) -> list[date]:
    """Return the distinct partition values in ``df``. They are dates, so the collect stays small."""
    return [value for (value,) in df.select(table.partition_by).distinct().collect()]


def upsert(
    table: Table, updates_df: DataFrame, deduplicate: Callable[[DataFrame], DataFrame]
) -> list[date]:
    """Atomically merge ``updates_df`` into ``table`` and return the rewritten partitions.

    ``deduplicate`` picks one row per key from the union of existing and new rows. If its choice
    depends only on the row values, upserts are idempotent and order-independent.
    """
    affected_partitions = get_affected_partitions(table, updates_df)
    if affected_partitions:
        existing_df = table.read_partitions(affected_partitions)
        table.replace_partitions(
            deduplicate(existing_df.union(updates_df.select(*existing_df.columns)))
        )
    return affected_partitions
