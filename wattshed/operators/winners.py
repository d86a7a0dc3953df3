"""Deduplicate to one row per key, using partial aggregation to reduce hot keys before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def last_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Return the last row per key, sorted by ``order`` ascending with nulls first."""
    return _select_one_per_key(df, keys, F.max_by(_payload(df, keys), F.struct(*order)))


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str | Column]
) -> DataFrame:
    """Return the first row per key, sorted by ``order`` ascending with nulls first."""
    return _select_one_per_key(df, keys, F.min_by(_payload(df, keys), F.struct(*order)))


def min_row_per_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the minimum row per key, comparing non-key columns in order with nulls last."""
    order = [
        sort_col
        for name in df.columns
        if name not in keys
        for sort_col in (F.isnull(name), name)
    ]
    return first_per_key(df, keys, order)


def _payload(df: DataFrame, keys: Sequence[str]) -> Column:
    return F.struct(*(name for name in df.columns if name not in keys))


def _select_one_per_key(
    df: DataFrame, keys: Sequence[str], payload_agg: Column
) -> DataFrame:
    columns = [name if name in keys else f"_winner.{name}" for name in df.columns]
    return df.groupBy(*keys).agg(payload_agg.alias("_winner")).select(*columns)
