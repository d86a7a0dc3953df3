"""Monitor the landing zone for spikes in fetch failures and months that are ready to publish."""

import math
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattshed.functions.dates import date_literal
from wattshed.operators.keys import filter_valid_monthly_keys
from wattshed.operators.ordering import RunningAggregate, with_running_aggregates
from wattshed.operators.staging import staged
from wattshed.schemas import (
    ACCEPTED_CODES_TABLE,
    CODE_COLUMN,
    KEY_FIELDS,
    RESPONSES_TABLE,
)
from wattshed.sinks.facts import get_monthly_table
from wattshed.sinks.upsert import upsert
from wattshed.sinks.warehouse import Warehouse
from wattshed.sources.inputs import read_input, stream_input
from wattshed.sources.responses import (
    is_usable_response,
    parse_responses,
    parse_typed_records,
)
from wattshed.streaming.runner import run_available_now

FETCH_WINDOWS = "fetch_windows"
FETCH_ALERTS = "fetch_failure_alerts"
MONTH_READINESS = "month_readiness"

_WINDOW_SCHEMA = (
    "window_start timestamp, attempts bigint, failures bigint, records_received bigint, "
    "is_alert boolean"
)
_READINESS_SCHEMA = "month_start date, codes_reported bigint, first_report_at timestamp, ready_at timestamp"


def aggregate_fetch_attempts(
    responses: DataFrame, window_duration: str, alert_threshold: Fraction
) -> DataFrame:
    """Count attempts, failures and records per ``fetched_at`` window, for a table or a stream."""
    failures = F.count_if(~is_usable_response())
    attempts = F.count("*")
    is_alert = (
        failures * alert_threshold.denominator >= attempts * alert_threshold.numerator
    )
    return (
        parse_responses(responses)
        .groupBy(F.window("fetched_at", window_duration).start.alias("window_start"))
        .agg(
            attempts.alias("attempts"),
            failures.alias("failures"),
            F.expr("coalesce(sum(record_count), 0) AS records_received"),
            is_alert.alias("is_alert"),
        )
    )


def monitor_fetch_failures(
    warehouse: Warehouse,
    responses: DataFrame,
    window_duration: str = "15 minutes",
    alert_threshold: Fraction = Fraction(1, 5),
) -> DataFrame:
    """Update the per-window counts table and the alerts table, and return the counts.

    The counts are held in Spark's state store. State is only one row per window, so no watermark
    is needed to bound it, and late responses are always counted in their event-time window.
    """
    windows_table = warehouse.table(FETCH_WINDOWS, _WINDOW_SCHEMA)

    def write_windows(counts_df: DataFrame, _batch_id: int) -> None:
        warehouse.store(
            FETCH_ALERTS, windows_table.replace(counts_df).rows.filter("is_alert")
        )

    counts_df = aggregate_fetch_attempts(responses, window_duration, alert_threshold)
    run_available_now(
        counts_df, warehouse, FETCH_WINDOWS, write_windows, output_mode="complete"
    )
    return windows_table.read()


def compute_month_readiness(first_reports_df: DataFrame, min_codes: int) -> DataFrame:
    """Compute each month's code count, first report time, and time it reached ``min_codes``."""
    running_counts_df = with_running_aggregates(
        first_reports_df.groupBy("month_start", "reported_at").count(),
        keys=["month_start"],
        order=["reported_at"],
        earlier=RunningAggregate("sum", F.col("count")),
    )
    has_quorum = F.col("earlier") + F.col("count") >= min_codes
    return running_counts_df.groupBy("month_start").agg(
        F.sum("count").alias("codes_reported"),
        F.min("reported_at").alias("first_report_at"),
        F.min(F.when(has_quorum, F.col("reported_at"))).alias("ready_at"),
    )


def monitor_month_readiness(
    warehouse: Warehouse,
    responses: DataFrame,
    accepted_codes_df: DataFrame,
    quorum: Fraction = Fraction(3, 4),
) -> DataFrame:
    """Update and return a table of when each month reached a ``quorum`` of accepted codes."""
    distinct_codes_df = accepted_codes_df.toDF(CODE_COLUMN).distinct()
    min_codes = math.ceil(quorum * distinct_codes_df.count())
    first_reports_table = get_monthly_table(
        warehouse,
        f"{MONTH_READINESS}_reports",
        f"{CODE_COLUMN} string, reported_at timestamp",
    )
    readiness_table = warehouse.table(MONTH_READINESS, _READINESS_SCHEMA)

    def update_readiness(batch_df: DataFrame, _batch_id: int) -> None:
        records_df = filter_valid_monthly_keys(
            parse_typed_records(batch_df, KEY_FIELDS)
        )
        reports = _get_earliest_reports(
            records_df.withColumnRenamed("fetched_at", "reported_at")
        )
        with staged(
            reports.join(distinct_codes_df, CODE_COLUMN, "left_semi")
        ) as accepted_reports_df:
            affected_months = upsert(
                first_reports_table, accepted_reports_df, _get_earliest_reports
            )
        if affected_months:
            recomputed_df = compute_month_readiness(
                first_reports_table.read_partitions(affected_months), min_codes
            )
            unchanged_df = readiness_table.read().filter(
                ~F.col("month_start").isin(*map(date_literal, affected_months))
            )
            readiness_table.replace(unchanged_df.unionByName(recomputed_df))

    run_available_now(responses, warehouse, MONTH_READINESS, update_readiness)
    return readiness_table.read()


def _get_earliest_reports(reports: DataFrame) -> DataFrame:
    earliest_df = reports.groupBy(CODE_COLUMN, "month_start").agg(
        F.min("reported_at").alias("reported_at")
    )
    return earliest_df.select(CODE_COLUMN, "reported_at", "month_start")


def stream_fetch_failure_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count fetch attempts per 15-minute window, flagging failure rates of 20% or more."""
    return monitor_fetch_failures(
        Warehouse.scratch(spark), stream_input(spark, data_dir, RESPONSES_TABLE)
    )


def stream_month_readiness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return, for each month, when 75% of the accepted municipalities had reported."""
    responses = stream_input(spark, data_dir, RESPONSES_TABLE)
    accepted_codes_df = read_input(spark, data_dir, ACCEPTED_CODES_TABLE)
    return monitor_month_readiness(
        Warehouse.scratch(spark), responses, accepted_codes_df
    )
