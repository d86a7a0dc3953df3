"""Monthly job: load new data, rebuild and test the enriched model, and record notifications."""

import logging
from datetime import date, datetime, timezone
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattshed.functions.capacity import (
    has_all_capacities,
    rounded_percentage,
    renewable_mw,
    total_mw,
)
from wattshed.functions.dates import month_date
from wattshed.jobs.incremental import bootstrap_load_state, load_increment
from wattshed.operators.frames import create_literal_df
from wattshed.plans.models import ENRICHED_TABLE, enrich
from wattshed.quality.gate import publish_if_valid, read_enriched_rules
from wattshed.schemas import MAPPING_TABLE, RESPONSES_TABLE
from wattshed.settings import DEFAULT_RUN_DATE
from wattshed.sinks.facts import get_fact_table
from wattshed.sinks.warehouse import Warehouse
from wattshed.sources.inputs import read_input, read_stored_or_input

NOTIFICATIONS = "run_notices"

_NOTIFICATION_SCHEMA = "noted_at timestamp, run_date date, event string, message string"
_SUMMARY_SCHEMA = (
    "rows_loaded bigint, latest_date date, national_percentage double, enriched_rows bigint, "
    "rules_failed bigint, outcome string"
)

logger = logging.getLogger(__name__)


class RunSummary(NamedTuple):
    """Metrics for a run's final notification. ``outcome`` is ``succeeded`` or ``failed``."""

    rows_loaded: int
    latest_date: date | None
    national_percentage: float | None
    enriched_rows: int
    rules_failed: int
    outcome: str

    def __str__(self) -> str:
        return ", ".join(f"{name}={value}" for name, value in self._asdict().items())


class DataTestsFailedError(RuntimeError):
    """The load completed, but the enriched model failed its data tests and was not published."""

    def __init__(self, summary: RunSummary):
        super().__init__(f"The enriched model was not published: {summary}")
        self.summary = summary


def run_monthly(
    data_dir: str, warehouse: Warehouse, run_date: date, *, strict: bool = False
) -> RunSummary:
    """Run the monthly job for ``run_date``, reading ``data_dir`` and writing to ``warehouse``.

    Start, success and failure notifications are written to ``run_notices`` for downstream
    alerting. A failed data test raises :class:`DataTestsFailedError` and does not roll back the
    load.
    """
    _record_notification(warehouse, run_date, "started", f"Reading {data_dir}")
    try:
        bootstrap_load_state(warehouse, data_dir)
        responses = read_input(warehouse.spark, data_dir, RESPONSES_TABLE)
        appended_df = load_increment(warehouse, responses, run_date, strict=strict)
        summary = _test_and_summarise(data_dir, warehouse, appended_df)
    except Exception as error:
        _record_notification(
            warehouse, run_date, "crashed", f"{type(error).__name__}: {error}"
        )
        raise
    _record_notification(warehouse, run_date, summary.outcome, str(summary))
    if summary.rules_failed:
        raise DataTestsFailedError(summary)
    return summary


def national_percentage(facts: DataFrame) -> float | None:
    """Return the overall renewable percentage across rows that have all capacity values."""
    share = rounded_percentage(F.sum(renewable_mw()), F.sum(total_mw()))
    return facts.filter(has_all_capacities()).agg(share).first()[0]


def _test_and_summarise(
    data_dir: str, warehouse: Warehouse, appended_df: DataFrame
) -> RunSummary:
    spark = warehouse.spark
    rows_loaded, latest_date = appended_df.agg(
        F.count("*"), F.max(month_date())
    ).first()

    fact_table = get_fact_table(warehouse)
    share = None
    if latest_date is not None:
        share = national_percentage(
            fact_table.read_partitions([latest_date.replace(day=1)])
        )

    enriched_df = enrich(
        fact_table.read(), read_stored_or_input(warehouse, data_dir, MAPPING_TABLE)
    )
    validation = publish_if_valid(
        warehouse, ENRICHED_TABLE, enriched_df, read_enriched_rules(spark, data_dir)
    )
    outcome = "failed" if validation.rules_failed else "succeeded"
    return RunSummary(
        rows_loaded,
        latest_date,
        share,
        validation.tested.count(),
        validation.rules_failed,
        outcome,
    )


def _record_notification(
    warehouse: Warehouse, run_date: date, event: str, message: str
) -> None:
    logger.info("The run of %s %s. %s", run_date, event, message)
    notification = (datetime.now(timezone.utc), run_date, event, message)
    notification_df = create_literal_df(
        warehouse.spark, [notification], _NOTIFICATION_SCHEMA
    )
    warehouse.table(NOTIFICATIONS, _NOTIFICATION_SCHEMA).append(notification_df)


def monthly_run_summary(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Run the monthly job on a copy of the tables and return its summary, even if tests fail."""
    try:
        summary = run_monthly(data_dir, Warehouse.scratch(spark), run_date)
    except DataTestsFailedError as error:
        summary = error.summary
    return create_literal_df(spark, [summary], _SUMMARY_SCHEMA)
