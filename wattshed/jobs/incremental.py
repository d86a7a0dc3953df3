"""Incremental load: append records newer than the cursor, then advance the cursor.

Each response's verdict and latest date are recorded. Later runs parse only responses that are
unseen or have records after the cursor, so the cost of a run scales with its increment.
"""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattshed.functions.dates import date_literal
from wattshed.jobs.extract import (
    QUARANTINED_RESPONSES,
    extracted,
    require_valid_responses,
    filter_invalid_responses,
)
from wattshed.operators.joins import broadcast_ids_if_small, lookup_join
from wattshed.operators.keys import is_dated_after, filter_valid_keys, with_month_date
from wattshed.operators.staging import materialize, staged
from wattshed.operators.winners import last_per_key
from wattshed.plans.cursors import read_cursor
from wattshed.schemas import (
    FACT_COLUMNS,
    FACT_KEY,
    FACTS_TABLE,
    RESPONSES_TABLE,
    RUN_LOG_TABLE,
)
from wattshed.settings import DEFAULT_RUN_DATE
from wattshed.sinks.facts import bootstrap_fact_table, to_stored_facts, get_fact_table
from wattshed.sinks.run_log import RunLog
from wattshed.sinks.upsert import get_affected_partitions
from wattshed.sinks.warehouse import Table, Warehouse
from wattshed.sources.inputs import read_input, read_input_or_empty
from wattshed.sources.responses import is_usable_response, parse_typed_records

QUARANTINED_RECORDS = "quarantined_records"
SEEN_RESPONSES = "seen_responses"

logger = logging.getLogger(__name__)


def filter_new_records(
    records: DataFrame, table: Table, cursor_date: date
) -> DataFrame:
    """Return the ``records`` whose key (code and date) is not yet in the fact table.

    All ``records`` must be dated after the cursor, as only partitions from the cursor's month
    onward are read. The anti join is null-safe, so null codes match each other.
    """
    cursor_month = cursor_date.replace(day=1)
    recent_facts = table.read_partitions(
        day for day in table.partitions() if day >= cursor_month
    )
    existing_keys = (
        with_month_date(recent_facts)
        .filter(is_dated_after(cursor_date))
        .select(*FACT_KEY)
    )
    return lookup_join(
        records, existing_keys.distinct(), FACT_KEY, "left_anti", nulls_match=True
    )


def select_responses_to_parse(
    warehouse: Warehouse, responses: DataFrame, cursor_date: date, strict: bool = False
) -> DataFrame:
    """Return responses that are unseen or dated after the cursor, plus invalid ones if ``strict``.

    Responses are selected by ID. The ID range filter is pushed down to Parquet, which can then
    skip reading the bodies of the other responses.
    """
    seen_table = warehouse.table(SEEN_RESPONSES)
    if not seen_table.exists():
        return responses
    needs_parsing = F.isnull("verdict") | (
        F.col("newest_date") > date_literal(cursor_date)
    )
    response_status = responses.select("response_id").join(
        seen_table.read(), "response_id", "left"
    )
    pending_ids = materialize(
        response_status.filter(
            needs_parsing | (F.lit(strict) & ~is_usable_response())
        ).select("response_id")
    )
    id_range = pending_ids.agg(F.min("response_id"), F.max("response_id")).first()
    return responses.filter(F.col("response_id").between(*id_range)).join(
        broadcast_ids_if_small(pending_ids), "response_id", "left_semi"
    )


def _append_once_per_response(table: Table, df: DataFrame) -> None:
    """Append only the rows whose ``response_id`` is not already in the table."""
    if table.exists():
        df = df.join(
            table.read().select("response_id").distinct(), "response_id", "left_anti"
        )
    table.append_if_any(df.hint("rebalance"))


def load_increment(
    warehouse: Warehouse, responses: DataFrame, run_date: date, *, strict: bool = False
) -> DataFrame:
    """Append the new records to the fact table, log the run, and return the appended rows.

    A run interrupted between the append and the log entry is safe to rerun: its keys already
    exist in the table, so the rerun only advances the cursor.
    """
    table = get_fact_table(warehouse)
    run_log = RunLog(warehouse)
    cursor = run_log.cursor(run_date)
    pending_responses = select_responses_to_parse(
        warehouse, responses, cursor.date, strict
    )
    with extracted(pending_responses, after=cursor.date) as extract:
        if strict:
            require_valid_responses(extract.responses)
        # Order matters: mark a response as seen only after its quarantine rows are written.
        audit_outputs = {
            QUARANTINED_RESPONSES: filter_invalid_responses(extract.responses),
            QUARANTINED_RECORDS: extract.records.filter("month_date IS NULL"),
            SEEN_RESPONSES: extract.responses.select(
                "response_id", "verdict", "newest_date"
            ),
        }
        for table_name, df in audit_outputs.items():
            _append_once_per_response(warehouse.table(table_name), df)
        new_records = extract.records.filter(is_dated_after(cursor.date))
        new_count, newest_date = new_records.agg(
            F.count("*"), F.max("month_date")
        ).first()
        logger.info("%d records are newer than the cursor %s", new_count, cursor.date)
        if not new_count:
            return table.no_rows()
        appended = table.append(
            to_stored_facts(filter_new_records(new_records, table, cursor.date))
        )
    run_log.advance(cursor, newest_date, new_count)
    return appended.rows


def load_late_records(
    warehouse: Warehouse, responses: DataFrame, run_date: date
) -> DataFrame:
    """Append and return the latest record for each missing key dated on or before the cursor.

    The cursor is unchanged. The load is idempotent: a rerun finds the keys and appends nothing.
    """
    table = get_fact_table(warehouse)
    cursor = RunLog(warehouse).cursor(run_date)
    past_records = filter_valid_keys(parse_typed_records(responses)).filter(
        ~is_dated_after(cursor.date)
    )
    latest_records = last_per_key(
        past_records, FACT_KEY, ["fetched_at", "response_id", "position"]
    )
    with staged(to_stored_facts(latest_records)) as incoming:
        existing = filter_valid_keys(
            table.read_partitions(get_affected_partitions(table, incoming))
        )
        missing = filter_valid_keys(incoming).join(
            existing.select(*FACT_KEY).distinct(), [*FACT_KEY], "left_anti"
        )
        return table.append(to_stored_facts(missing)).rows


def bootstrap_load_state(warehouse: Warehouse, data_dir: str) -> None:
    """Initialize a new warehouse with copies of the input fact table and run log, if present."""
    bootstrap_fact_table(
        warehouse, read_input_or_empty(warehouse.spark, data_dir, FACTS_TABLE)
    )
    RunLog(warehouse).adopt(
        read_input_or_empty(warehouse.spark, data_dir, RUN_LOG_TABLE)
    )


def incremental_load(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Load the landed responses into a copy of the fact table, and return that table."""
    warehouse = Warehouse.scratch(spark)
    bootstrap_load_state(warehouse, data_dir)
    load_increment(warehouse, read_input(spark, data_dir, RESPONSES_TABLE), run_date)
    return get_fact_table(warehouse).read().select(*FACT_COLUMNS)


def load_missed_rows(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Append late-arriving records to a copy of the fact table, and return those records."""
    warehouse = Warehouse.scratch(spark)
    bootstrap_load_state(warehouse, data_dir)
    responses = read_input(spark, data_dir, RESPONSES_TABLE)
    return load_late_records(warehouse, responses, run_date).select(*FACT_COLUMNS)


def records_after_cursor(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return the landed records that the next load will treat as new (dry run)."""
    cursor = read_cursor(read_input_or_empty(spark, data_dir, RUN_LOG_TABLE), run_date)
    records = with_month_date(
        parse_typed_records(read_input(spark, data_dir, RESPONSES_TABLE))
    )
    return records.filter(is_dated_after(cursor.date)).select(*FACT_COLUMNS)


def increment_size(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return one row with total and new record counts and the current and next cursor (dry run)."""
    cursor = read_cursor(read_input_or_empty(spark, data_dir, RUN_LOG_TABLE), run_date)
    records = with_month_date(
        parse_typed_records(read_input(spark, data_dir, RESPONSES_TABLE), ["Month"])
    )
    new_date = F.when(is_dated_after(cursor.date), F.col("month_date"))
    return records.agg(
        date_literal(cursor.date).alias("cursor_date"),
        F.count("*").alias("record_count"),
        F.count(new_date).alias("new_records"),
        F.max(new_date).alias("next_cursor"),
    )
