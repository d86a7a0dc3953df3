"""Gap and outlier detection for each municipality's monthly series."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattshed.functions.dates import month_index
from wattshed.functions.numbers import array_median
from wattshed.operators.frames import stack_variants
from wattshed.operators.keys import filter_valid_monthly_keys
from wattshed.plans.observations import (
    code_history_window,
    latest_month,
    read_observations,
)
from wattshed.schemas import CAPACITY_COLUMNS, CODE_COLUMN, FACTS_TABLE
from wattshed.sources.inputs import read_input

# A value is compared with up to three observations on each side and needs at least two per side.
_NEIGHBOUR_WINDOW_SIZE = 3
_MIN_NEIGHBOURS = 2


def find_month_gaps(facts: DataFrame) -> DataFrame:
    """Find each code's ranges of missing months, from its first month to the latest of any code."""
    reported_months = (
        filter_valid_monthly_keys(facts).select(CODE_COLUMN, "month_start").distinct()
    )
    gaps = reported_months.withColumn(
        "resumed", F.lead("month_start").over(code_history_window())
    ).select(
        CODE_COLUMN,
        F.add_months("month_start", 1).alias("gap_start"),
        F.coalesce(F.add_months("resumed", -1), latest_month(reported_months)).alias(
            "gap_end"
        ),
        F.isnull("resumed").alias("is_open"),
    )
    gap_length = month_index("gap_end") - month_index("gap_start") + 1
    return gaps.filter("gap_start <= gap_end").select(
        CODE_COLUMN,
        "gap_start",
        "gap_end",
        gap_length.alias("months_missing"),
        "is_open",
    )


def find_capacity_spikes(observations: DataFrame, factor: float = 4.0) -> DataFrame:
    """Find values more than ``factor`` times above or below their centred rolling median."""
    code_window = code_history_window()
    offsets = range(-_NEIGHBOUR_WINDOW_SIZE, _NEIGHBOUR_WINDOW_SIZE + 1)
    with_neighbours = (
        observations.withColumn("own", F.struct(*CAPACITY_COLUMNS))
        .withColumn(
            "around",
            F.array(*(F.lead("own", offset).over(code_window) for offset in offsets)),
        )
        .filter(F.get("around", _NEIGHBOUR_WINDOW_SIZE - _MIN_NEIGHBOURS).isNotNull())
        .filter(F.get("around", _NEIGHBOUR_WINDOW_SIZE + _MIN_NEIGHBOURS).isNotNull())
    )
    per_capacity = stack_variants(
        "capacity_name",
        {
            name: {
                "reported_mw": F.col(f"own.{name}"),
                "values": F.col(f"around.{name}"),
            }
            for name in CAPACITY_COLUMNS
        },
    )
    reported = F.col("reported_mw")
    expected = F.col("expected_mw")
    # The median is bounded by the min and max, so this pre-filter skips computing it for most rows.
    is_candidate = (reported > F.array_min("values") * factor) | (
        reported < F.array_max("values") / factor
    )
    is_outlier = (reported > expected * factor) | (reported < expected / factor)
    return (
        with_neighbours.select(CODE_COLUMN, "month_start", per_capacity)
        .filter(is_candidate)
        .withColumn("expected_mw", array_median("values"))
        .filter((expected > 0) & is_outlier)
        .drop("values")
    )


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return missing months per municipality, including those that have stopped reporting."""
    return find_month_gaps(read_input(spark, data_dir, FACTS_TABLE))


def detect_capacity_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return isolated capacity outliers, such as misplaced decimal points and sign errors."""
    return find_capacity_spikes(read_observations(spark, data_dir))
