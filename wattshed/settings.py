"""Configuration constants for the capacity pipeline."""

from datetime import date, time, timezone

# Pipeline name of the capacity load in the shared run log.
CAPACITY_JOB = "capacity_pipeline"

# Lookback window used when the run log has no cursor for a job.
LOOKBACK_DAYS = 90

# Day of the month and time of the scheduled monthly load.
SCHEDULED_DAY = 5
SCHEDULED_TIME = time(9, 0, tzinfo=timezone.utc)

# Default run date for the built-in queries, fixed so that results are reproducible.
DEFAULT_RUN_DATE = date(2026, 10, 5)
