"""Reports on the municipalities' transition from thermal to renewable capacity."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattshed.functions.capacity import renewable_mw, round_two_decimals
from wattshed.functions.dates import month_index
from wattshed.operators.frames import stack_variants
from wattshed.operators.ordering import with_descending_rank
from wattshed.operators.staging import materialize
from wattshed.plans.observations import (
    code_history_window,
    compute_monthly_shares,
    read_observations,
)
from wattshed.schemas import CODE_COLUMN, THERMAL_COLUMNS

MOSTLY_RENEWABLE_PCT = 50
FULLY_RENEWABLE_PCT = 100
BAND_WIDTH = 25


def rank_share_changes(observations: DataFrame) -> DataFrame:
    """Rank codes by the increase in renewable share from their first to last observation."""
    share_changes = (
        compute_monthly_shares(observations)
        .groupBy(CODE_COLUMN)
        .agg(
            F.min("month_start").alias("first_month"),
            F.max("month_start").alias("last_month"),
            round_two_decimals(F.min_by("share", "month_start")).alias(
                "first_percentage"
            ),
            round_two_decimals(F.max_by("share", "month_start")).alias(
                "last_percentage"
            ),
        )
        .filter("first_month < last_month")
        .withColumn(
            "change_points",
            round_two_decimals(F.expr("last_percentage - first_percentage")),
        )
    )
    return with_descending_rank(
        materialize(share_changes), "change_points", "change_rank"
    ).withColumn("still_thermal", F.col("last_percentage") < MOSTLY_RENEWABLE_PCT)


def find_thermal_drops(observations: DataFrame) -> DataFrame:
    """Find thermal capacity drops, whether they persist, and renewable MW before and a year later."""
    monthly = observations.withColumns(
        {"month_no": month_index("month_start"), "renewable_mw": renewable_mw()}
    )
    # Order newest first so the peak over later months is a running max and all windows share a sort.
    desc_window = Window.partitionBy(CODE_COLUMN).orderBy(F.desc("month_no"))
    later_months_window = desc_window.rowsBetween(Window.unboundedPreceding, -1)
    windowed = monthly.withColumns(
        {
            "renewable_before_mw": F.lead("renewable_mw").over(desc_window),
            "renewable_year_later_mw": F.first("renewable_mw").over(
                desc_window.rangeBetween(-12, 0)
            ),
        }
        | {
            f"previous_{name}": F.lead(name).over(desc_window)
            for name in THERMAL_COLUMNS
        }
        | {
            f"later_peak_{name}": F.max(name).over(later_months_window)
            for name in THERMAL_COLUMNS
        }
    )
    columns_by_source = {
        name: {
            "before_mw": F.col(f"previous_{name}"),
            "after_mw": F.col(name),
            "is_lasting": F.expr(
                f"coalesce(later_peak_{name} < previous_{name}, true)"
            ),
        }
        for name in THERMAL_COLUMNS
    }
    return windowed.select(
        CODE_COLUMN,
        "month_start",
        stack_variants("capacity_name", columns_by_source),
        "renewable_before_mw",
        "renewable_year_later_mw",
    ).filter("after_mw < before_mw AND after_mw >= 0")


def find_streaks_above_thresholds(
    observations: DataFrame,
    thresholds: Sequence[int] = (MOSTLY_RENEWABLE_PCT, FULLY_RENEWABLE_PCT),
) -> DataFrame:
    """Find each code's streaks of consecutive observations with a share at or above each threshold."""
    shares = compute_monthly_shares(observations).withColumn(
        "share", round_two_decimals(F.col("share"))
    )
    code_window = code_history_window()
    running_window = code_window.rowsBetween(Window.unboundedPreceding, 0)
    # Gaps and islands: rows in one streak have the same running count of below-threshold rows.
    with_streak_ids = shares.withColumns(
        {"is_last": F.lead("month_start").over(code_window).isNull()}
        | {
            f"misses_{pct}": F.count_if(F.col("share") < pct).over(running_window)
            for pct in thresholds
        }
    )
    per_threshold = stack_variants(
        "threshold_percentage",
        {pct: {"spell": F.col(f"misses_{pct}")} for pct in thresholds},
    )
    return (
        with_streak_ids.select(
            CODE_COLUMN, "month_start", "share", "is_last", per_threshold
        )
        .filter("share >= threshold_percentage")
        .groupBy(CODE_COLUMN, "threshold_percentage", "spell")
        .agg(
            F.min("month_start").alias("spell_start"),
            F.max("month_start").alias("spell_end"),
            F.count("*").cast("int").alias("observations"),
            F.bool_or("is_last").alias("is_ongoing"),
        )
        .drop("spell")
    )


def count_band_transitions(observations: DataFrame) -> DataFrame:
    """Count codes per year-over-year transition between bands of year-end renewable share."""
    year_end_share = round_two_decimals(F.max_by("share", "month_start"))
    clamped_share = F.greatest(
        F.lit(0), F.least(year_end_share, F.lit(FULLY_RENEWABLE_PCT))
    )
    bands = (
        compute_monthly_shares(observations)
        .groupBy(CODE_COLUMN, F.year("month_start").alias("calendar_year"))
        .agg(
            (F.floor(clamped_share / BAND_WIDTH) * BAND_WIDTH)
            .cast("int")
            .alias("to_band")
        )
    )
    prior_year_window = (
        Window.partitionBy(CODE_COLUMN).orderBy("calendar_year").rangeBetween(-1, -1)
    )
    transitions = (
        bands.withColumn("from_band", F.max("to_band").over(prior_year_window))
        .filter("from_band IS NOT NULL")
        .groupBy("calendar_year", "from_band", "to_band")
        .agg(F.count("*").alias("municipalities"))
    )
    band_size = F.sum("municipalities").over(
        Window.partitionBy("calendar_year", "from_band")
    )
    return transitions.withColumn(
        "fraction_of_band", F.col("municipalities") / band_size
    )


def transition_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank municipalities by renewable share growth and flag those still mostly thermal."""
    return rank_share_changes(read_observations(spark, data_dir))


def thermal_retirements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every drop in thermal capacity in the input tables."""
    return find_thermal_drops(read_observations(spark, data_dir))


def renewable_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the periods in which each municipality was mostly or fully renewable."""
    return find_streaks_above_thresholds(read_observations(spark, data_dir))


def share_band_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return year-over-year transitions between renewable share bands in the input tables."""
    return count_band_transitions(read_observations(spark, data_dir))
