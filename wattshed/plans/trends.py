"""Capacity trends over time, per municipality and per region."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattshed.functions.capacity import renewable_mw, thermal_mw
from wattshed.functions.dates import month_index
from wattshed.operators.frames import alias_columns, stack_variants
from wattshed.operators.keys import filter_valid_monthly_keys
from wattshed.plans.observations import (
    code_history_window,
    latest_month,
    max_aggregates,
    read_observations,
    read_regional_observations,
    with_region,
)
from wattshed.schemas import (
    CAPACITY_COLUMNS,
    CODE_COLUMN,
    COUNT_COLUMNS,
    FACTS_TABLE,
    MAPPING_TABLE,
)
from wattshed.sources.inputs import read_input


def forward_fill_months(observations: DataFrame) -> DataFrame:
    """Build a continuous monthly series per code by forward-filling each observation."""
    month_before_next = F.add_months(
        F.lead("month_start").over(code_history_window()), -1
    )
    intervals = observations.select(
        CODE_COLUMN,
        F.col("month_start").alias("observed_month"),
        month_before_next.alias("stands_until"),
        renewable_mw().alias("renewable_mw"),
        thermal_mw().alias("thermal_mw"),
    ).withColumn("stands_until", F.coalesce("stands_until", latest_month(observations)))
    month_offsets = F.sequence(
        F.lit(0), month_index("stands_until") - month_index("observed_month")
    )
    return intervals.withColumn("months_carried", F.explode(month_offsets)).select(
        CODE_COLUMN,
        F.add_months("observed_month", "months_carried").alias("month_start"),
        "observed_month",
        "months_carried",
        "renewable_mw",
        "thermal_mw",
    )


def compute_year_over_year(regional_observations: DataFrame) -> DataFrame:
    """Compute year-over-year growth and the trailing 12-month mean of renewable MW per region."""
    monthly = regional_observations.groupBy("region_name", "month_start").agg(
        F.sum(renewable_mw()).alias("renewable_mw")
    )
    region_window = Window.partitionBy("region_name").orderBy(
        month_index("month_start")
    )
    trailing_window = region_window.rangeBetween(-11, 0)
    year_ago_mw = F.max("renewable_mw").over(region_window.rangeBetween(-12, -12))
    return monthly.withColumns(
        {
            "year_ago_mw": year_ago_mw,
            "growth_factor": F.when(
                year_ago_mw > 0, F.col("renewable_mw") / year_ago_mw
            ),
            "trailing_mean_mw": F.avg("renewable_mw").over(trailing_window),
            "months_in_mean": F.count("*").over(trailing_window).cast("int"),
        }
    )


def build_monthly_fleets(facts: DataFrame) -> DataFrame:
    """Return the maximum of each capacity and unit count per code and month, ignoring nulls."""
    return (
        filter_valid_monthly_keys(facts)
        .groupBy(CODE_COLUMN, "month_start")
        .agg(*max_aggregates(*CAPACITY_COLUMNS, *COUNT_COLUMNS))
    )


def unpivot_fleets_by_source(fleets: DataFrame) -> DataFrame:
    """Unpivot each row into one per ``capacity_name``, with ``reported_mw`` and ``unit_count``."""
    columns_by_source = {
        capacity_col: {
            "reported_mw": F.col(capacity_col),
            "unit_count": F.col(count_col),
        }
        for capacity_col, count_col in zip(CAPACITY_COLUMNS, COUNT_COLUMNS)
    }
    return fleets.select("*", stack_variants("capacity_name", columns_by_source)).drop(
        *CAPACITY_COLUMNS, *COUNT_COLUMNS
    )


def compute_unit_sizes(facts: DataFrame, mapping: DataFrame) -> DataFrame:
    """Compute the count and mean size of generating units per region, month and source."""
    return (
        unpivot_fleets_by_source(with_region(build_monthly_fleets(facts), mapping))
        .filter("reported_mw > 0 AND unit_count > 0")
        .groupBy("region_name", "month_start", "capacity_name")
        .agg(
            F.count("*").alias("municipalities"),
            F.sum("reported_mw").alias("total_mw"),
            F.sum("unit_count").alias("total_units"),
        )
        .withColumn("mw_per_unit", F.expr("total_mw / total_units"))
    )


def compute_yearly_capacity_changes(regional_observations: DataFrame) -> DataFrame:
    """Sum month-over-month deltas into MW added and removed per region, year and source."""
    code_window = code_history_window()
    deltas = regional_observations.select(
        CODE_COLUMN,
        "region_name",
        F.year("month_start").alias("calendar_year"),
        *alias_columns(
            {
                name: F.col(name) - F.lag(name).over(code_window)
                for name in CAPACITY_COLUMNS
            }
        ),
    ).filter(F.isnotnull(CAPACITY_COLUMNS[0]))
    # Pre-aggregating per code needs no extra shuffle and avoids a distinct count.
    per_code = deltas.groupBy(CODE_COLUMN, "region_name", "calendar_year").agg(
        *(
            F.expr(f"sum(greatest({name}, 0D)) AS added_{name}")
            for name in CAPACITY_COLUMNS
        ),
        *(
            F.expr(f"sum(greatest(-{name}, 0D)) AS removed_{name}")
            for name in CAPACITY_COLUMNS
        ),
    )
    columns_by_source = {
        name: {"added": F.col(f"added_{name}"), "removed": F.col(f"removed_{name}")}
        for name in CAPACITY_COLUMNS
    }
    return (
        per_code.select(
            "region_name",
            "calendar_year",
            stack_variants("capacity_name", columns_by_source),
        )
        .groupBy("region_name", "calendar_year", "capacity_name")
        .agg(
            F.sum("added").alias("added_mw"),
            F.sum("removed").alias("removed_mw"),
            F.count_if(F.col("added") > 0).alias("municipalities_adding"),
        )
    )


def fill_monthly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill each municipality's capacity through the latest month in the data."""
    return forward_fill_months(read_observations(spark, data_dir))


def regional_year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return year-over-year renewable growth per region from the input tables."""
    return compute_year_over_year(read_regional_observations(spark, data_dir))


def unit_size_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and mean size of plants, turbines and solar installations over time."""
    return compute_unit_sizes(
        read_input(spark, data_dir, FACTS_TABLE),
        read_input(spark, data_dir, MAPPING_TABLE),
    )


def capacity_additions_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive yearly capacity additions and removals from the monthly input snapshots."""
    return compute_yearly_capacity_changes(read_regional_observations(spark, data_dir))
