"""Incremental load cursors and job health metrics, derived from the run log.

A job's cursor is the date in its latest log entry rather than its maximum date, so an operator can
rewind it by appending an entry.
"""

from dataclasses import dataclass
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattshed.functions.dates import lookback_date, month_index, utc_date
from wattshed.operators.frames import create_literal_df
from wattshed.operators.ordering import RunningAggregate, with_running_aggregates
from wattshed.schemas import RUN_LOG_TABLE
from wattshed.settings import (
    CAPACITY_JOB,
    DEFAULT_RUN_DATE,
    SCHEDULED_DAY,
    SCHEDULED_TIME,
)
from wattshed.sources.inputs import read_input_or_empty

_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


@dataclass(frozen=True)
class Cursor:
    """A job's last processed date and the time it was logged (None if never logged)."""

    date: date
    logged_at: datetime | None


def _log_entry_struct() -> Column:
    """Return a struct that sorts log entries from oldest to newest."""
    return F.struct("updated_at", "last_processed_date")


def filter_job_entries(run_log: DataFrame, job: str = CAPACITY_JOB) -> DataFrame:
    """Filter the run log to a single job."""
    return run_log.filter(F.col("pipeline_name") == job)


def load_cursors(
    run_log: DataFrame, run_date: date, job: str = CAPACITY_JOB
) -> DataFrame:
    """Return the cursor of every logged job, including ``job`` even if it has never run."""
    placeholder_df = create_literal_df(
        run_log.sparkSession, [(job,)], "pipeline_name string"
    )
    latest_entries = (
        run_log.unionByName(placeholder_df, allowMissingColumns=True)
        .groupBy("pipeline_name")
        .agg(F.max(_log_entry_struct()).alias("newest"))
    )
    logged_date = F.col("newest.last_processed_date")
    return latest_entries.select(
        "pipeline_name",
        F.coalesce(logged_date, lookback_date(F.lit(run_date))).alias("cursor_date"),
        logged_date.isNull().alias("used_fallback"),
        "newest.updated_at",
    )


def read_cursor(run_log: DataFrame, run_date: date, job: str = CAPACITY_JOB) -> Cursor:
    """Return the cursor of a single job."""
    row = (
        load_cursors(filter_job_entries(run_log, job), run_date, job)
        .select("cursor_date", F.unix_micros("updated_at").alias("micros"))
        .collect()[0]
    )
    if row.micros is None:
        return Cursor(row.cursor_date, logged_at=None)
    return Cursor(row.cursor_date, _EPOCH + timedelta(microseconds=row.micros))


def get_cursors_as_of(
    run_log: DataFrame, run_starts: DataFrame, job: str = CAPACITY_JOB
) -> DataFrame:
    """Return the ``cursor_date`` that a run would have read at each distinct ``started_at``."""
    entries = filter_job_entries(run_log, job).select(
        F.col("updated_at").alias("started_at"), _log_entry_struct().alias("entry")
    )
    # As-of join: union log entries and run starts into one timeline, then forward-fill the latest entry.
    timeline = (
        entries.unionByName(run_starts.select("started_at"), allowMissingColumns=True)
        .groupBy("started_at")
        .agg(
            F.max("entry").alias("entry"),
            F.bool_or(F.isnull("entry")).alias("is_start"),
        )
    )
    latest_entry = RunningAggregate("max", F.col("entry"))
    filled_df = with_running_aggregates(
        timeline, keys=[], order=["started_at"], newest=latest_entry
    )
    cursor = F.coalesce(
        "newest.last_processed_date", lookback_date(utc_date("started_at"))
    )
    return filled_df.filter("is_start").select(
        "started_at", cursor.alias("cursor_date")
    )


def latest_scheduled_start(run_date: date) -> datetime:
    """Return the monthly load's most recent scheduled start on or before ``run_date``."""
    if run_date.day < SCHEDULED_DAY:
        run_date = run_date.replace(day=1) - timedelta(days=1)
    return datetime.combine(run_date.replace(day=SCHEDULED_DAY), SCHEDULED_TIME)


def compute_job_health(run_log: DataFrame, due_at: datetime) -> DataFrame:
    """Compute each job's load volume, missed months, cursor rewinds and overdue status."""
    run_month = month_index(utc_date("last_run_timestamp"))
    job_stats = (
        run_log.distinct()
        .withColumn("month_no", run_month)
        .groupBy("pipeline_name")
        .agg(
            F.count("*").alias("entries"),
            F.expr("coalesce(sum(rows_loaded), 0) AS total_rows_loaded"),
            F.max("last_run_timestamp").alias("last_run_at"),
            F.expr(
                "int(max(month_no) - min(month_no) + 1 - count(DISTINCT month_no)) AS missed_months"
            ),
        )
    )
    return job_stats.join(
        _count_cursor_rewinds(run_log), "pipeline_name", "left"
    ).withColumns(
        {
            "cursor_rewinds": F.coalesce("cursor_rewinds", F.lit(0)),
            "is_overdue": F.col("last_run_at") < F.lit(due_at),
        }
    )


def _count_cursor_rewinds(run_log: DataFrame) -> DataFrame:
    order = ["updated_at", "last_processed_date"]
    cursor_updates = with_running_aggregates(
        run_log.filter("last_processed_date IS NOT NULL")
        .select("pipeline_name", *order)
        .distinct(),
        keys=["pipeline_name"],
        order=order,
        previous=RunningAggregate("max", _log_entry_struct()),
    )
    rewinds = cursor_updates.filter(
        "last_processed_date < previous.last_processed_date"
    )
    return rewinds.groupBy("pipeline_name").agg(F.count("*").alias("cursor_rewinds"))


def read_load_cursors(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return every job's cursor for a run on ``run_date``. A missing log is treated as empty."""
    return load_cursors(read_input_or_empty(spark, data_dir, RUN_LOG_TABLE), run_date)


def latest_capacity_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the capacity job's latest log entry, which determines its cursor."""
    entries = filter_job_entries(read_input_or_empty(spark, data_dir, RUN_LOG_TABLE))
    order = ("updated_at", "last_processed_date", "last_run_timestamp", "rows_loaded")
    return entries.orderBy(*map(F.desc_nulls_last, order)).limit(1)


def run_log_health(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return health metrics for every logged job as of ``run_date``."""
    run_log = read_input_or_empty(spark, data_dir, RUN_LOG_TABLE)
    return compute_job_health(run_log, latest_scheduled_start(run_date))
