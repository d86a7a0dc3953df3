"""Append-only run log that stores each job's incremental load cursor."""

from collections.abc import Iterable
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import DataFrame

from wattshed.operators.frames import create_literal_df
from wattshed.plans.cursors import Cursor, read_cursor
from wattshed.schemas import RUN_LOG_TABLE, SCHEMAS
from wattshed.settings import CAPACITY_JOB
from wattshed.sinks.warehouse import Warehouse


class RunLog:
    """Reads and writes one job's entries in the run log. The table is created on first write."""

    def __init__(self, warehouse: Warehouse, job: str = CAPACITY_JOB):
        self.table = warehouse.table(RUN_LOG_TABLE, SCHEMAS[RUN_LOG_TABLE])
        self._spark = warehouse.spark
        self._job = job

    def adopt(self, entries_df: DataFrame) -> None:
        """Initialize the run log from ``entries_df`` if it does not exist."""
        if not self.table.exists():
            self.table.replace(entries_df)

    def cursor(self, run_date: date) -> Cursor:
        """Return the cursor that the job resumes from on ``run_date``."""
        return read_cursor(self.table.read(), run_date, self._job)

    def advance(
        self, previous_cursor: Cursor, last_processed_date: date, rows_loaded: int
    ) -> None:
        """Log a completed load, timestamped after the previous entry even under clock skew."""
        logged_at = datetime.now(timezone.utc)
        if previous_cursor.logged_at is not None:
            logged_at = max(
                logged_at, previous_cursor.logged_at + timedelta(microseconds=1)
            )
        self.append([(logged_at, last_processed_date, rows_loaded)])

    def append(
        self, runs: Iterable[tuple[datetime, date, int]], label: str = ""
    ) -> None:
        """Append one entry per ``(run timestamp, last processed date, row count)`` tuple."""
        entries = [
            (self._job, run_at, last_date, row_count, run_at)
            for run_at, last_date, row_count in runs
        ]
        self.table.append(
            create_literal_df(self._spark, entries, SCHEMAS[RUN_LOG_TABLE]).coalesce(1),
            label,
        )
