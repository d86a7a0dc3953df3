"""Dashboard tables: national trend, regional leaderboard, drill-down and rollup."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattshed.functions.capacity import (
    rounded_percentage,
    renewable_mw,
    thermal_mw,
    total_mw,
)
from wattshed.functions.dates import month_index
from wattshed.operators.frames import stack_variants
from wattshed.operators.joins import equi_join, lookup_join
from wattshed.operators.ordering import with_descending_rank
from wattshed.operators.staging import materialize
from wattshed.plans.observations import (
    code_labels,
    latest_month,
    get_latest_observations,
    read_observations,
    read_regional_observations,
    with_region,
)
from wattshed.schemas import CODE_COLUMN, MAPPING_TABLE, RENEWABLE_COLUMNS
from wattshed.sinks.warehouse import Warehouse
from wattshed.sources.inputs import read_input

_SOURCE_COLUMNS = dict(
    zip(("offshore_mw", "onshore_mw", "solar_mw"), RENEWABLE_COLUMNS)
)
_REGION_MONTH = ("month_start", "region_name")
# The number of months is bounded, so monthly totals for up to this many regions are safe to broadcast.
_MAX_BROADCAST_REGIONS = 1_000


def _row_renewable_share() -> Column:
    return rounded_percentage(renewable_mw(), total_mw()).alias("renewable_percentage")


def _aggregate_renewable_share() -> Column:
    return rounded_percentage(F.sum(renewable_mw()), F.sum(total_mw()))


def _area_aggregates() -> list[Column]:
    return [
        F.count("*").alias("municipalities"),
        F.sum(renewable_mw()).alias("renewable_mw"),
        F.sum(thermal_mw()).alias("thermal_mw"),
        _aggregate_renewable_share().alias("renewable_percentage"),
    ]


def national_trend(observations: DataFrame) -> DataFrame:
    """Aggregate national capacity by source and the renewable share for each month."""
    return observations.groupBy("month_start").agg(
        F.count("*").alias("municipalities"),
        F.sum(thermal_mw()).alias("thermal_mw"),
        *(
            F.sum(capacity_col).alias(name)
            for name, capacity_col in _SOURCE_COLUMNS.items()
        ),
        _aggregate_renewable_share().alias("renewable_percentage"),
    )


def regional_leaderboard(regional_observations: DataFrame) -> DataFrame:
    """Rank regions by renewable share within each month and flag the latest month."""
    region_totals = materialize(
        regional_observations.groupBy(*_REGION_MONTH).agg(*_area_aggregates())
    )
    share_window = Window.partitionBy("month_start").orderBy(
        F.desc_nulls_last("renewable_percentage")
    )
    return region_totals.withColumn(
        "share_rank", F.rank().over(share_window)
    ).withColumn("is_latest", F.col("month_start") == latest_month(region_totals))


def municipality_drilldown(
    observations: DataFrame,
    mapping: DataFrame,
    *,
    region_name: str | None = None,
    municipalityno: str | None = None,
    municipality_name: str | None = None,
) -> DataFrame:
    """Return each observation's capacity mix and renewable share alongside its region's share.

    Filtering by region, municipality code or municipality name does not change the computed values.
    """
    labels = code_labels(mapping, "municipality_name", "region_name")
    df = observations.join(labels, CODE_COLUMN, "left")
    if region_name is not None:
        df = df.filter(F.col("region_name") == region_name)
    # Aggregate and join back, since a window would put an entire region-month in a single task.
    region_shares = df.groupBy(*_REGION_MONTH).agg(
        _aggregate_renewable_share().alias("region_percentage")
    )
    if municipalityno is not None:
        df = df.filter(F.col(CODE_COLUMN) == municipalityno)
    if municipality_name is not None:
        df = df.filter(F.col("municipality_name") == municipality_name)
    if mapping.select("region_name").distinct().count() <= _MAX_BROADCAST_REGIONS:
        joined_df = equi_join(
            df, F.broadcast(region_shares), _REGION_MONTH, nulls_match=True
        )
    else:
        joined_df = lookup_join(
            materialize(df), region_shares, _REGION_MONTH, nulls_match=True
        )
    return joined_df.select(
        CODE_COLUMN,
        "month_start",
        "municipality_name",
        "region_name",
        thermal_mw().alias("thermal_mw"),
        *(
            F.col(capacity_col).alias(name)
            for name, capacity_col in _SOURCE_COLUMNS.items()
        ),
        _row_renewable_share(),
        "region_percentage",
    )


def area_rollup(regional_observations: DataFrame) -> DataFrame:
    """Roll up monthly metrics at the municipality, region and national levels.

    Observations are already at municipality grain, so only the two higher levels are aggregated.
    """
    municipalities = regional_observations.select(
        "month_start",
        F.lit("municipality").alias("area_level"),
        "region_name",
        CODE_COLUMN,
        F.lit(1).cast("bigint").alias("municipalities"),
        renewable_mw().alias("renewable_mw"),
        thermal_mw().alias("thermal_mw"),
        _row_renewable_share(),
    )
    area_level = F.when(F.grouping("region_name") == 1, "nation").otherwise("region")
    area_totals = regional_observations.groupingSets(
        [_REGION_MONTH, ["month_start"]], *_REGION_MONTH
    ).agg(area_level.alias("area_level"), *_area_aggregates())
    return municipalities.unionByName(area_totals, allowMissingColumns=True)


def latest_snapshot(observations: DataFrame, mapping: DataFrame) -> DataFrame:
    """Return each code's latest observation, its lag in months and its national rank by share."""
    latest_df = with_region(get_latest_observations(observations), mapping).select(
        CODE_COLUMN,
        "month_start",
        "region_name",
        renewable_mw().alias("renewable_mw"),
        thermal_mw().alias("thermal_mw"),
        _row_renewable_share(),
    )
    latest_df = materialize(latest_df)
    ranked_df = with_descending_rank(latest_df, "renewable_percentage", "share_rank")
    return ranked_df.withColumn("latest_month", latest_month(latest_df)).select(
        CODE_COLUMN,
        "month_start",
        (month_index("latest_month") - month_index("month_start")).alias(
            "months_behind"
        ),
        "region_name",
        "renewable_mw",
        "thermal_mw",
        "renewable_percentage",
        "share_rank",
    )


def regional_leaders(regional_observations: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the top codes per month, region and renewable source, with their fraction of the total."""
    group_cols = (*_REGION_MONTH, "capacity_name")
    unpivoted_sources = stack_variants(
        "capacity_name",
        {name: {"capacity_mw": F.col(name)} for name in RENEWABLE_COLUMNS},
    )
    capacities = regional_observations.select(
        *_REGION_MONTH, CODE_COLUMN, unpivoted_sources
    ).filter("capacity_mw > 0")
    # Spark pushes the row_number limit below the shuffle, so no task receives an entire group.
    rank = F.row_number().over(
        Window.partitionBy(*group_cols).orderBy(F.desc("capacity_mw"), CODE_COLUMN)
    )
    leaders = capacities.withColumn("place", rank).filter(F.col("place") <= top_n)
    totals = capacities.groupBy(*group_cols).agg(
        F.sum("capacity_mw").alias("region_mw")
    )
    return equi_join(leaders, totals, group_cols, nulls_match=True).selectExpr(
        *group_cols,
        "place",
        CODE_COLUMN,
        "capacity_mw",
        "capacity_mw / region_mw AS region_fraction",
    )


def report_national_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the national trend from the input tables."""
    return national_trend(read_observations(spark, data_dir))


def report_regional_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the regional leaderboard from the input tables."""
    return regional_leaderboard(read_regional_observations(spark, data_dir))


def report_municipality_drilldown(
    spark: SparkSession, data_dir: str, **chosen: str
) -> DataFrame:
    """Build the drill-down from the input tables.

    ``chosen`` holds the filters passed to :func:`municipality_drilldown`.
    """
    mapping = read_input(spark, data_dir, MAPPING_TABLE)
    return municipality_drilldown(read_observations(spark, data_dir), mapping, **chosen)


def capacity_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return the three-level rollup of the input tables."""
    rollup = area_rollup(read_regional_observations(spark, data_dir))
    return Warehouse.scratch(spark).store("capacity_rollup", rollup)


def latest_capacity_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each municipality's current installed capacity, which all-time totals do not show."""
    return latest_snapshot(
        read_observations(spark, data_dir), read_input(spark, data_dir, MAPPING_TABLE)
    )


def top_municipalities_per_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five municipalities per region and month in offshore wind, onshore wind and solar."""
    return regional_leaders(read_regional_observations(spark, data_dir))
