"""Cleaned monthly observations, the base dataset for all reports.

The fact table has duplicate keys and gaps. An *observation* is one code in one calendar month,
with the maximum of each capacity over its complete rows, so a duplicate append does not affect
any report. This aggregation also removes hot-key skew before the shuffle: afterwards each code
has at most one row per month, which makes windows and joins by code safe.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from wattshed.functions.capacity import (
    exact_percentage,
    has_all_capacities,
    is_valid_capacity_mix,
    renewable_mw,
    total_mw,
)
from wattshed.operators.keys import filter_valid_monthly_keys
from wattshed.schemas import CAPACITY_COLUMNS, CODE_COLUMN, FACTS_TABLE, MAPPING_TABLE
from wattshed.sources.inputs import read_input


def build_monthly_observations(facts: DataFrame) -> DataFrame:
    """Aggregate facts to one row per code and ``month_start``, with the five capacities."""
    return (
        filter_valid_monthly_keys(facts.filter(has_all_capacities()))
        .groupBy(CODE_COLUMN, "month_start")
        .agg(*max_aggregates(*CAPACITY_COLUMNS))
    )


def max_aggregates(*columns: str) -> list[Column]:
    """Return a ``max`` aggregate for each column, aliased to the column's name."""
    return [F.expr(f"max({name}) AS {name}") for name in columns]


def code_history_window() -> WindowSpec:
    """Return a window partitioned by code and ordered by month, oldest first."""
    return Window.partitionBy(CODE_COLUMN).orderBy("month_start")


def latest_month(df: DataFrame) -> Column:
    """Return the maximum ``month_start`` of ``df`` as a scalar subquery."""
    return df.select(F.max("month_start")).scalar()


def compute_monthly_shares(observations: DataFrame) -> DataFrame:
    """Compute the unrounded renewable ``share`` of each observation with a positive total."""
    share = exact_percentage(renewable_mw(), total_mw()).alias("share")
    return observations.filter(total_mw() > 0).select(CODE_COLUMN, "month_start", share)


def get_latest_observations(observations: DataFrame) -> DataFrame:
    """Return each code's latest observation. Using ``max_by`` per column avoids a sort."""
    latest_capacities = (
        F.max_by(name, "month_start").alias(name) for name in CAPACITY_COLUMNS
    )
    return observations.groupBy(CODE_COLUMN).agg(
        *max_aggregates("month_start"), *latest_capacities
    )


def get_latest_capacity_mixes(observations: DataFrame) -> DataFrame:
    """Return each code's latest valid ``mix``: its five capacities as fractions of the total."""
    latest = get_latest_observations(observations.filter(is_valid_capacity_mix()))
    total = total_mw()
    return latest.select(
        CODE_COLUMN,
        F.array(*(F.col(name) / total for name in CAPACITY_COLUMNS)).alias("mix"),
    )


def code_labels(mapping: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate the mapping by code, taking the minimum non-null value of each column.

    Reports join this instead of the raw mapping, where duplicate codes would be double counted.
    """
    min_aggregates = (F.min(name).alias(name) for name in columns)
    return mapping.groupBy(F.col("municipality_code").alias(CODE_COLUMN)).agg(
        *min_aggregates
    )


def with_region(observations: DataFrame, mapping: DataFrame) -> DataFrame:
    """Add ``region_name``, which is null for an unmapped code."""
    return observations.join(code_labels(mapping, "region_name"), CODE_COLUMN, "left")


def read_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build monthly observations from the input fact table."""
    return build_monthly_observations(read_input(spark, data_dir, FACTS_TABLE))


def read_regional_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build monthly observations from the input fact table and add their region."""
    return with_region(
        read_observations(spark, data_dir), read_input(spark, data_dir, MAPPING_TABLE)
    )
