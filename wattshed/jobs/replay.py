"""Replay scheduled loads: one incremental run per landed fetch day, oldest first.

The responses are parsed once. Each run is then planned from a summary of its day, starting from
the previous run's cursor.
"""

from collections.abc import Iterator, Sequence
from datetime import date, datetime, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from wattshed.functions.dates import utc_date
from wattshed.jobs.extract import Extract, extracted
from wattshed.operators.frames import create_literal_df
from wattshed.schemas import RESPONSES_TABLE
from wattshed.settings import LOOKBACK_DAYS, SCHEDULED_TIME
from wattshed.sinks.facts import to_stored_facts, get_fact_table
from wattshed.sinks.run_log import RunLog
from wattshed.sinks.warehouse import Table, Warehouse
from wattshed.sources.inputs import read_input
from wattshed.sources.responses import is_usable_response

FINISHED_RUNS = "scheduled_runs"

_RUN_SCHEMA = (
    "run_date date, outcome string, cursor_date date, records_seen bigint, rows_loaded bigint, "
    "logged_date date, table_rows bigint"
)
_LABEL_PREFIX = "through-"


class RunResult(NamedTuple):
    """The result of one day's run. ``outcome`` is ``loaded``, ``empty`` or ``failed``."""

    run_date: date
    outcome: str
    cursor_date: date
    records_seen: int
    rows_loaded: int
    logged_date: date | None
    table_rows: int


def replay_schedule(
    warehouse: Warehouse, responses: DataFrame, runs_per_write: int = 12
) -> DataFrame:
    """Replay every fetch day after the last finished run, and return all finished runs.

    Assumes that only this job has loaded the warehouse. Runs are persisted in batches of
    ``runs_per_write``, so an interruption loses at most one batch of work.
    """
    history_table = warehouse.table(FINISHED_RUNS, _RUN_SCHEMA)
    finished_runs = sorted(RunResult(*row) for row in history_table.read().collect())
    if finished_runs:
        responses = responses.filter(
            utc_date("fetched_at") > finished_runs[-1].run_date
        )
    with extracted(responses) as extract:
        runs = list(_plan_runs(_summarise_days(extract), finished_runs))
        for start in range(0, len(runs), runs_per_write):
            batch = runs[start : start + runs_per_write]
            _persist_runs(warehouse, extract.records, batch)
            history_table.append(
                create_literal_df(warehouse.spark, batch, _RUN_SCHEMA).coalesce(1)
            )
    return history_table.read().orderBy("run_date")


def _summarise_days(extract: Extract) -> list[Row]:
    """Return, per fetch day, whether any page failed every attempt and the record counts by date."""
    run_date = utc_date("fetched_at").alias("run_date")
    failures_df = (
        extract.responses.groupBy(run_date, "fetch_id", "page_offset")
        .agg(F.bool_or(is_usable_response()).alias("was_read"))
        .groupBy("run_date")
        .agg(F.expr("NOT bool_and(was_read) AS failed"))
    )
    date_counts_df = (
        extract.records.groupBy(run_date, "month_date")
        .count()
        .groupBy("run_date")
        .agg(F.collect_list(F.struct("month_date", "count")).alias("records_by_date"))
    )
    daily_summaries = failures_df.join(date_counts_df, "run_date", "left").collect()
    return sorted(daily_summaries, key=lambda day: day.run_date)


def _plan_runs(
    daily_summaries: Sequence[Row], finished_runs: Sequence[RunResult]
) -> Iterator[RunResult]:
    last_logged_date = max(
        (run.logged_date for run in finished_runs if run.logged_date), default=None
    )
    table_rows = finished_runs[-1].table_rows if finished_runs else 0
    for day in daily_summaries:
        cursor = last_logged_date or day.run_date - timedelta(days=LOOKBACK_DAYS)
        counts_by_date = dict(day.records_by_date or [])
        new_counts = (
            {}
            if day.failed
            else {dt: n for dt, n in counts_by_date.items() if dt and dt > cursor}
        )
        outcome = "failed" if day.failed else "loaded" if new_counts else "empty"
        rows_loaded = sum(new_counts.values())
        logged_date = max(new_counts, default=None)
        last_logged_date = logged_date or last_logged_date
        table_rows += rows_loaded
        yield RunResult(
            day.run_date,
            outcome,
            cursor,
            sum(counts_by_date.values()),
            rows_loaded,
            logged_date,
            table_rows,
        )


def _persist_runs(
    warehouse: Warehouse, records: DataFrame, runs: Sequence[RunResult]
) -> None:
    """Append the runs' rows, then their log entries, skipping any an interrupted attempt wrote."""
    table = get_fact_table(warehouse)
    run_log = RunLog(warehouse)
    label = f"{_LABEL_PREFIX}{runs[-1].run_date}"
    if pending_runs := _find_unpersisted_runs(table, runs):
        cursors_df = create_literal_df(
            warehouse.spark,
            [(run.run_date, run.cursor_date) for run in pending_runs],
            "run_date date, cursor_date date",
        )
        new_records_df = (
            records.withColumn("run_date", utc_date("fetched_at"))
            .join(F.broadcast(cursors_df), "run_date")
            .filter("month_date > cursor_date")
        )
        table.append(to_stored_facts(new_records_df), label)
    if pending_runs := _find_unpersisted_runs(run_log.table, runs):
        run_log.append(
            (
                (
                    datetime.combine(run.run_date, SCHEDULED_TIME),
                    run.logged_date,
                    run.rows_loaded,
                )
                for run in pending_runs
            ),
            label,
        )


def _find_unpersisted_runs(table: Table, runs: Sequence[RunResult]) -> list[RunResult]:
    labels = [label for label in table.labels() if label.startswith(_LABEL_PREFIX)]
    last_persisted_date = max(labels, default="").removeprefix(_LABEL_PREFIX)
    return [
        run
        for run in runs
        if run.rows_loaded and str(run.run_date) > last_persisted_date
    ]


def scheduled_load_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the monthly load for each landed day in order, starting from an empty table and log."""
    return replay_schedule(
        Warehouse.scratch(spark), read_input(spark, data_dir, RESPONSES_TABLE)
    )
