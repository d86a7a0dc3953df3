"""Full refresh jobs that overwrite a table with the landed extract.

The extract is validated before anything is written, and the old table stays readable until the
new one is complete.
"""

import logging
import time
from dataclasses import dataclass
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from wattshed.functions.dates import month_date
from wattshed.jobs.extract import (
    extracted,
    extracted_with_all_fields,
    require_records,
    quarantine_invalid_responses,
)
from wattshed.operators.frames import create_literal_df
from wattshed.operators.keys import group_by_month_and_code_sets, aggregate_in_month_set
from wattshed.plans.models import TOTALS_TABLE, rebuild_models
from wattshed.schemas import (
    CODE_COLUMN,
    FACT_COLUMNS,
    FACTS_TABLE,
    KEY_FIELDS,
    MAPPING_TABLE,
    RESPONSES_TABLE,
)
from wattshed.sinks.facts import bootstrap_fact_table, to_stored_facts, get_fact_table
from wattshed.sinks.run_log import RunLog
from wattshed.sinks.warehouse import Table, Warehouse
from wattshed.sources.fields import field_sql, build_inferred_table
from wattshed.sources.inputs import register_inputs, read_input
from wattshed.sources.responses import parse_typed_records

RAW_TABLE = "raw_capacity"
PREVIEW_ROWS = 3

_BYTES_PER_MB = 1024 * 1024

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadReport:
    """Summary of the data written by a full load."""

    table_name: str
    rows_loaded: int
    first_month: str | None
    last_month: str | None
    municipalities: int
    newest_date: date | None
    column_names: list[str]
    preview: list[Row]
    size_mb: float
    seconds: float


def profile_table(df: DataFrame) -> DataFrame:
    """Return one row with the row count, month string range, distinct code count and latest date."""
    grouped_df = group_by_month_and_code_sets(df).agg(
        aggregate_in_month_set(F.count("*")).alias("rows")
    )
    return grouped_df.agg(
        F.expr("coalesce(sum(rows), 0) AS rows_loaded"),
        F.min("month").alias("first_month"),
        F.max("month").alias("last_month"),
        F.count(CODE_COLUMN).alias("municipalities"),
        F.max(month_date()).alias("newest_date"),
    )


def replace_facts(
    warehouse: Warehouse, responses: DataFrame, *, strict: bool = False
) -> LoadReport:
    """Overwrite the fact table with all landed records, replacing its schema with the fixed one.

    The cursor is ignored during the load, then set to the latest loaded date so that the next
    incremental load resumes from there.
    """
    start_time = time.monotonic()
    table = get_fact_table(warehouse)
    run_log = RunLog(warehouse)
    with extracted(responses) as extract:
        records = require_records(extract.records)
        quarantine_invalid_responses(warehouse, extract.responses, strict)
        table.replace(to_stored_facts(records))
        report = _build_load_report(
            table, records.select(*FACT_COLUMNS), records, start_time
        )
    if report.newest_date is not None:
        today = datetime.now(timezone.utc).date()
        run_log.advance(run_log.cursor(today), report.newest_date, report.rows_loaded)
    return report


def replace_raw_table(
    warehouse: Warehouse, responses: DataFrame, *, strict: bool = False
) -> LoadReport:
    """Overwrite the raw table with all landed records, using the union of their fields.

    The report's months and codes come from the fields whose names exactly match the source's.
    """
    start_time = time.monotonic()
    table = warehouse.table(RAW_TABLE)
    with extracted_with_all_fields(responses) as extract:
        raw_df = build_inferred_table(
            require_records(extract.records), text_columns=("month", CODE_COLUMN)
        )
        quarantine_invalid_responses(warehouse, extract.responses, strict)
        keys_df = extract.records.selectExpr(*map(field_sql, KEY_FIELDS)).toDF(
            "month", CODE_COLUMN
        )
        return _build_load_report(
            table, table.replace(raw_df).rows, keys_df, start_time
        )


def _build_load_report(
    table: Table, stored_df: DataFrame, keys_df: DataFrame, start_time: float
) -> LoadReport:
    elapsed_seconds = time.monotonic() - start_time
    report = LoadReport(
        table_name=table.qualified_name,
        **profile_table(keys_df).first().asDict(),
        column_names=sorted(stored_df.columns),
        preview=stored_df.take(PREVIEW_ROWS),
        size_mb=round(table.size_bytes() / _BYTES_PER_MB, 2),
        seconds=round(elapsed_seconds, 2),
    )
    logger.info("%s", report)
    return report


def compare_month_partitions(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Compare row counts per month partition between two snapshots of the fact table."""
    combined_df = before_df.selectExpr(
        "month_start", "false AS is_after", f"NULL AS {CODE_COLUMN}"
    ).union(after_df.selectExpr("month_start", "true", CODE_COLUMN))
    return combined_df.groupBy("month_start").agg(
        F.expr("count_if(NOT is_after) AS rows_before"),
        F.expr("count_if(is_after) AS rows_after"),
        F.count_distinct(CODE_COLUMN).alias("municipalities_after"),
    )


def landed_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run a full load and return one row with its row count, month range and code count."""
    records = parse_typed_records(
        read_input(spark, data_dir, RESPONSES_TABLE), KEY_FIELDS
    )
    return profile_table(records).drop("newest_date")


def recreate_typed_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recreate and return the fact table from the landed records, coercing malformed numbers."""
    warehouse = Warehouse.scratch(spark)
    replace_facts(warehouse, read_input(spark, data_dir, RESPONSES_TABLE))
    return get_fact_table(warehouse).read().select(*FACT_COLUMNS)


def backfill_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite a copy of the fact table with all landed history, and compare it month by month."""
    warehouse = Warehouse.scratch(spark)
    table = bootstrap_fact_table(warehouse, read_input(spark, data_dir, FACTS_TABLE))
    before_df = table.read()
    replace_facts(warehouse, read_input(spark, data_dir, RESPONSES_TABLE))
    return compare_month_partitions(before_df, table.read())


def full_refresh_with_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the fact table, rebuild both models, and return the totals per municipality."""
    warehouse = Warehouse.scratch(spark)
    replace_facts(warehouse, read_input(spark, data_dir, RESPONSES_TABLE))
    register_inputs(warehouse, data_dir, MAPPING_TABLE)
    rebuild_models(warehouse)
    return warehouse.read(TOTALS_TABLE)


def full_refresh_raw_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the raw table using an inferred schema, and return a one-row summary."""
    report = replace_raw_table(
        Warehouse.scratch(spark), read_input(spark, data_dir, RESPONSES_TABLE)
    )
    summary_row = (
        report.table_name,
        report.rows_loaded,
        report.first_month,
        report.last_month,
        report.municipalities,
        report.column_names,
    )
    return create_literal_df(
        spark,
        [summary_row],
        "table_name string, rows_loaded bigint, first_month string, last_month string, "
        "municipalities bigint, column_names array<string>",
    )
