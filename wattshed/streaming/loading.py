"""Load the fact table from a stream of landed responses."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattshed.functions.dates import month_start
from wattshed.jobs.extract import extracted, filter_invalid_responses
from wattshed.jobs.incremental import bootstrap_load_state, filter_new_records
from wattshed.operators.keys import has_valid_key, is_dated_after, with_month_date
from wattshed.operators.winners import first_per_key
from wattshed.plans.cursors import Cursor
from wattshed.schemas import FACT_COLUMNS, FACT_KEY, FACT_SCHEMA, RESPONSES_TABLE
from wattshed.settings import DEFAULT_RUN_DATE
from wattshed.sinks.facts import to_stored_facts, get_fact_table, get_monthly_table
from wattshed.sinks.run_log import RunLog
from wattshed.sinks.upsert import upsert
from wattshed.sinks.warehouse import Warehouse
from wattshed.sources.inputs import stream_input
from wattshed.streaming.runner import run_available_now

QUARANTINED_RESPONSES_TABLE = "stream_quarantined_responses"
QUARANTINED_RECORDS_TABLE = "stream_quarantined_records"
PENDING_RECORDS_TABLE = "stream_pending_records"

_PENDING_SCHEMA = f"response_id bigint, position int, month_date date, {FACT_SCHEMA}"


def load_stream(
    warehouse: Warehouse, responses: DataFrame, run_date: date
) -> DataFrame:
    """Append the first record of every new key, log the run once, and return the appended rows.

    Each micro-batch upserts into a pending table that holds the first record per key, ordered by
    response and position. The fact table is appended to only at the end, so the result does not
    depend on file order or batch boundaries. The cursor stays fixed while the stream runs.
    """
    fact_table = get_fact_table(warehouse)
    run_log = RunLog(warehouse)
    pending_table = get_monthly_table(warehouse, PENDING_RECORDS_TABLE, _PENDING_SCHEMA)
    cursor = run_log.cursor(run_date)
    run_label = _build_run_label(cursor)

    def stage_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_label = f"batch-{batch_id}"
        with extracted(batch_df, after=cursor.date) as extract:
            invalid_responses_df = filter_invalid_responses(extract.responses)
            invalid_records_df = extract.records.filter(~has_valid_key())
            warehouse.table(QUARANTINED_RESPONSES_TABLE).append_if_any(
                invalid_responses_df, batch_label
            )
            warehouse.table(QUARANTINED_RECORDS_TABLE).append_if_any(
                invalid_records_df, batch_label
            )
            valid_df = extract.records.filter(
                has_valid_key() & is_dated_after(cursor.date)
            )
            upsert(
                pending_table,
                valid_df.withColumn("month_start", month_start()),
                _deduplicate_records,
            )

    run_available_now(responses, warehouse, "capacity_load", stage_batch)

    if pending_table.partitions():
        pending_df = pending_table.read().filter(is_dated_after(cursor.date))
        new_facts_df = to_stored_facts(
            filter_new_records(pending_df, fact_table, cursor.date)
        )
        fact_table.append(new_facts_df, f"{run_label}{len(fact_table.labels())}")
    appended_df = with_month_date(fact_table.read_labelled(run_label)).select(
        "month_date", *FACT_COLUMNS
    )
    rows_loaded, latest_date = appended_df.agg(
        F.count("*"), F.max("month_date")
    ).first()
    if rows_loaded:
        run_log.advance(cursor, latest_date, rows_loaded)
    if pending_table.partitions():
        pending_table.replace(pending_table.no_rows())
    return appended_df


def _deduplicate_records(records: DataFrame) -> DataFrame:
    return first_per_key(records, FACT_KEY, ["response_id", "position"])


def _build_run_label(cursor: Cursor) -> str:
    """Build a label that is stable across restarts, since a run is logged only on completion."""
    since = f"{cursor.logged_at:%Y%m%d%H%M%S%f}" if cursor.logged_at else "start"
    return f"since-{since}-part-"


def stream_incremental_load(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Stream the landed responses into a copy of the fact table and return the appended rows."""
    warehouse = Warehouse.scratch(spark)
    bootstrap_load_state(warehouse, data_dir)
    return load_stream(
        warehouse, stream_input(spark, data_dir, RESPONSES_TABLE), run_date
    )
