"""Per-fetch audits of volume, completeness and type coercion losses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattshed.functions.numbers import parse_double_or_null
from wattshed.operators.frames import stack_variants
from wattshed.operators.joins import lookup_join
from wattshed.operators.keys import (
    group_by_month_and_code_sets,
    aggregate_in_month_set,
    with_month_date,
)
from wattshed.operators.ordering import RunningAggregate, with_running_aggregates
from wattshed.operators.staging import materialize
from wattshed.plans.cursors import get_cursors_as_of
from wattshed.schemas import (
    CAPACITY_FIELDS,
    CODE_COLUMN,
    COUNT_FIELDS,
    KEY_FIELDS,
    RESPONSES_TABLE,
    RUN_LOG_TABLE,
)
from wattshed.sources.inputs import read_input, read_input_or_empty
from wattshed.sources.responses import (
    is_usable_response,
    parse_responses,
    parse_text_records,
    parse_typed_records,
)


def profile_fetches(responses: DataFrame, run_log: DataFrame) -> DataFrame:
    """Profile each fetch: record and code counts, month range, and records past its start cursor."""
    fetch_starts = responses.groupBy("fetch_id").agg(
        F.min("fetched_at").alias("started_at")
    )
    cursors = materialize(
        fetch_starts.join(get_cursors_as_of(run_log, fetch_starts), "started_at").drop(
            "started_at"
        )
    )
    monthly_counts = materialize(
        group_by_month_and_code_sets(
            parse_typed_records(responses, KEY_FIELDS), "fetch_id"
        )
        .agg(aggregate_in_month_set(F.count("*")).alias("records"))
        .groupBy("fetch_id", "month")
        .agg(F.sum("records").alias("records"), F.count(CODE_COLUMN).alias("codes"))
    )
    is_new = F.col("month_date") > F.col("cursor_date")
    profiles = (
        lookup_join(with_month_date(monthly_counts), cursors, ["fetch_id"])
        .groupBy("fetch_id")
        .agg(
            F.sum("records").alias("record_count"),
            F.sum("codes").alias("municipalities"),
            F.min("month").alias("first_month"),
            F.max("month").alias("last_month"),
            F.sum(F.when(is_new, F.col("records"))).alias("new_records"),
            F.max(F.when(is_new, F.col("month_date"))).alias("next_cursor"),
        )
    )
    return (
        cursors.join(profiles, "fetch_id", "left")
        .fillna(0, ["record_count", "municipalities", "new_records"])
        .select(
            "fetch_id",
            "record_count",
            "municipalities",
            "first_month",
            "last_month",
            "cursor_date",
            "new_records",
            "next_cursor",
        )
    )


def summarize_page_attempts(responses: DataFrame) -> DataFrame:
    """Count attempts per page, taking the record count and total from the first usable one."""
    attempt_order = F.when(is_usable_response(), F.struct("fetched_at", "response_id"))
    return materialize(
        parse_responses(responses)
        .groupBy("fetch_id", "page_offset")
        .agg(
            F.count("*").alias("attempts"),
            F.min_by("record_count", attempt_order).alias("record_count"),
            F.min_by("announced_total", attempt_order).alias("announced_total"),
        )
    )


def find_uncovered_ranges(pages: DataFrame) -> DataFrame:
    """Find the offset ranges below each fetch's announced total that no page covers."""
    totals = pages.groupBy("fetch_id").agg(F.max("announced_total").alias("total"))
    totals = totals.filter("total IS NOT NULL")
    page_ranges = pages.filter("record_count > 0").selectExpr(
        "fetch_id", "page_offset AS start", "page_offset + record_count AS end"
    )
    # Add an empty sentinel range at the total so missing trailing records show up as a normal gap.
    ranges = (
        lookup_join(page_ranges, totals, ["fetch_id"], "inner")
        .filter("start < total")
        .drop("total")
        .union(totals.select("fetch_id", "total", "total"))
    )
    running_max_end = RunningAggregate("max", F.col("end"))
    with_coverage = with_running_aggregates(
        ranges, keys=["fetch_id"], order=["start"], covered_to=running_max_end
    )
    return (
        with_coverage.withColumn("first_position", F.expr("greatest(covered_to, 0)"))
        .selectExpr(
            "fetch_id", "first_position", "start - first_position AS missing_records"
        )
        .filter("missing_records > 0")
    )


def compute_fetch_completeness(pages: DataFrame) -> DataFrame:
    """Count attempts, pages and records missing from the announced total for each fetch."""
    fetch_stats = pages.groupBy("fetch_id").agg(
        F.sum("attempts").alias("attempts"),
        F.count("*").alias("pages_requested"),
        F.count_if(F.isnull("record_count")).alias("pages_failed"),
        F.expr("coalesce(sum(record_count), 0) AS records_read"),
        F.max("announced_total").alias("announced_total"),
    )
    missing_counts = (
        find_uncovered_ranges(pages)
        .groupBy("fetch_id")
        .agg(F.sum("missing_records").alias("gaps"))
    )
    return (
        fetch_stats.join(missing_counts, "fetch_id", "left")
        .withColumn(
            "missing_records", F.expr("nvl2(announced_total, coalesce(gaps, 0), NULL)")
        )
        .withColumn("is_complete", F.expr("missing_records <=> 0"))
        .drop("gaps")
    )


def count_coercion_losses(responses: DataFrame) -> DataFrame:
    """Count values that lenient casting keeps, loses or truncates, per fetch and numeric field."""
    numeric_fields = CAPACITY_FIELDS + COUNT_FIELDS
    per_field = stack_variants(
        "field_name",
        {
            name: {"text": F.col(name), "is_count": F.lit(name in COUNT_FIELDS)}
            for name in numeric_fields
        },
    )
    return (
        parse_text_records(responses, numeric_fields)
        .select("fetch_id", per_field)
        .withColumn("number", parse_double_or_null("text"))
        .groupBy("fetch_id", "field_name")
        .agg(
            F.expr("count_if(text IS NULL) AS missing_values"),
            F.expr("count(number) AS parsed_values"),
            F.expr("count(text) - count(number) AS unparsable_values"),
            F.expr("count_if(number < 0) AS negative_values"),
            F.expr("count_if(is_count AND number != rint(number)) AS truncated_values"),
        )
    )


def extract_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every landed fetch."""
    run_log = read_input_or_empty(spark, data_dir, RUN_LOG_TABLE)
    return profile_fetches(read_input(spark, data_dir, RESPONSES_TABLE), run_log)


def audit_fetch_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the completeness of each landed fetch to detect silent truncation."""
    return compute_fetch_completeness(
        summarize_page_attempts(read_input(spark, data_dir, RESPONSES_TABLE))
    )


def missing_record_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the offset and limit of each request needed to backfill an incomplete fetch."""
    return find_uncovered_ranges(
        summarize_page_attempts(read_input(spark, data_dir, RESPONSES_TABLE))
    )


def coercion_loss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report landed values that casting would silently truncate or convert to null or zero."""
    return count_coercion_losses(read_input(spark, data_dir, RESPONSES_TABLE))
