"""Retrospective analysis of published figures: point-in-time facts and share change attribution."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattshed.functions.capacity import renewable_mw, thermal_mw, total_mw
from wattshed.operators.frames import stack_variants
from wattshed.operators.joins import lookup_join
from wattshed.operators.keys import is_dated_after, filter_valid_keys, with_month_date
from wattshed.operators.staging import materialize
from wattshed.operators.winners import last_per_key
from wattshed.plans.cursors import read_cursor
from wattshed.plans.observations import read_observations
from wattshed.schemas import (
    CODE_COLUMN,
    FACT_COLUMNS,
    FACT_KEY,
    FACTS_TABLE,
    REVISIONS_TABLE,
    RUN_LOG_TABLE,
)
from wattshed.sinks.facts import REVISION_ORDER
from wattshed.sources.inputs import read_input, read_input_or_empty

DEFAULT_AS_OF_TIME = datetime(2026, 7, 1, tzinfo=timezone.utc)


def get_facts_as_of(
    facts: DataFrame, revisions: DataFrame, run_log: DataFrame, instant: datetime
) -> DataFrame:
    """Reconstruct the fact table as of ``instant``. A naive datetime is interpreted as UTC.

    Fact rows have no load timestamp, so rows dated up to the cursor at that time count as loaded.
    The latest revision received by then is upserted for each key and identified by ``revision_id``.
    """
    instant = instant.replace(tzinfo=instant.tzinfo or timezone.utc).astimezone(
        timezone.utc
    )
    cursor = read_cursor(run_log.filter(F.col("updated_at") <= instant), instant.date())
    loaded_facts = with_month_date(facts).filter(~is_dated_after(cursor.date))
    received_revisions = filter_valid_keys(
        revisions.filter(F.col("received_at") <= instant)
    )
    latest_revisions = materialize(
        last_per_key(received_revisions, FACT_KEY, REVISION_ORDER)
    )
    unrevised_facts = lookup_join(
        loaded_facts, latest_revisions.select(*FACT_KEY), FACT_KEY, "left_anti"
    )
    snapshot = unrevised_facts.select(*FACT_COLUMNS).unionByName(
        latest_revisions, allowMissingColumns=True
    )
    return snapshot.select(*FACT_COLUMNS, "revision_id")


def compute_share_contributions(observations: DataFrame) -> DataFrame:
    """Compute each code's percentage-point contribution to the year-over-year national share change.

    Each month is compared with the same month of the prior year, provided both have a positive
    total. A code present in only one of them (see ``observed_in``) counts as 0 MW in the other, so
    a month's contributions sum exactly to its change.
    """
    observations = materialize(observations)
    national_totals = (
        observations.groupBy("month_start")
        .agg(F.sum(renewable_mw()).alias("renewable"), F.sum(total_mw()).alias("total"))
        .filter("total > 0")
    )
    same_month_next_year = F.add_months("month_start", 12)
    prior_year_shares = national_totals.select(
        same_month_next_year.alias("month_start"),
        F.expr("renewable / total AS earlier_share"),
    )
    comparable_months = national_totals.select("month_start", "total").join(
        prior_year_shares, "month_start"
    )

    # Emit each observation twice: +1 for its own month and -1 as the baseline for a year later.
    signed_periods = stack_variants(
        "sign",
        {1: {"compared": F.col("month_start")}, -1: {"compared": same_month_next_year}},
    )
    changes = (
        observations.select("*", signed_periods)
        .groupBy(F.col("compared").alias("month_start"), CODE_COLUMN)
        .agg(
            F.expr(
                "CASE sum(sign) WHEN 1 THEN 'later' WHEN -1 THEN 'earlier' ELSE 'both' END"
            ),
            F.round(F.sum(F.col("sign") * renewable_mw()), 6),
            F.round(F.sum(F.col("sign") * thermal_mw()), 6),
        )
        .toDF(
            "month_start",
            CODE_COLUMN,
            "observed_in",
            "renewable_change_mw",
            "thermal_change_mw",
        )
    )
    # Safe to broadcast: there is at most one row per calendar month.
    return changes.join(F.broadcast(comparable_months), "month_start").selectExpr(
        *changes.columns,
        "100 * (1 - earlier_share) * renewable_change_mw / total AS renewable_points",
        "-100 * earlier_share * thermal_change_mw / total AS thermal_points",
    )


def figures_as_known_at(
    spark: SparkSession, data_dir: str, instant: datetime = DEFAULT_AS_OF_TIME
) -> DataFrame:
    """Return the fact table as of ``instant``, to reproduce a report published at that time."""
    facts = read_input(spark, data_dir, FACTS_TABLE)
    revisions = read_input(spark, data_dir, REVISIONS_TABLE)
    return get_facts_as_of(
        facts, revisions, read_input_or_empty(spark, data_dir, RUN_LOG_TABLE), instant
    )


def national_share_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute the year-over-year change in the national renewable share to municipalities."""
    return compute_share_contributions(read_observations(spark, data_dir))
