"""Reconciliation checks between the source, the fact table and the code lists.

Each check aggregates its inputs before comparing them, to reduce hot keys ahead of the shuffle.
"""

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattshed.functions.dates import month_date, utc_date
from wattshed.operators.keys import is_dated_after, filter_valid_keys
from wattshed.operators.winners import last_per_key
from wattshed.plans.cursors import read_cursor
from wattshed.schemas import (
    ACCEPTED_CODES_TABLE,
    CAPACITY_COLUMNS,
    CAPACITY_FIELDS,
    CODE_COLUMN,
    FACT_KEY,
    FACTS_TABLE,
    KEY_FIELDS,
    MAPPING_TABLE,
    RESPONSES_TABLE,
    RUN_LOG_TABLE,
)
from wattshed.settings import DEFAULT_RUN_DATE
from wattshed.sources.inputs import read_input, read_input_or_empty
from wattshed.sources.responses import parse_typed_records


def find_code_mismatches(
    facts_df: DataFrame, mapping_df: DataFrame, accepted_df: DataFrame
) -> DataFrame:
    """Return codes that are missing from any of the three tables or duplicated in the mapping."""
    code_dfs = [
        facts_df.select(
            F.col(CODE_COLUMN).alias("municipality_code"),
            F.lit("facts").alias("side"),
            month_date().alias("month_date"),
        ),
        mapping_df.selectExpr("municipality_code", "'mapping'", "NULL"),
        accepted_df.selectExpr("municipality_code", "'accepted'", "NULL"),
    ]
    return (
        reduce(DataFrame.union, code_dfs)
        .filter("municipality_code IS NOT NULL")
        .groupBy("municipality_code")
        .agg(
            F.expr("count_if(side = 'facts') AS fact_rows"),
            F.expr("count_if(side = 'mapping') AS mapping_rows"),
            F.expr("bool_or(side = 'accepted') AS is_accepted"),
            F.max("month_date").alias("last_date"),
        )
        .filter("fact_rows = 0 OR mapping_rows != 1 OR NOT is_accepted")
    )


def code_corrections(facts_df: DataFrame, mapping_df: DataFrame) -> DataFrame:
    """Return unmapped fact codes that match exactly one mapped code, ignoring padding and leading zeros."""
    normalized_code = F.nullif(
        F.regexp_extract(CODE_COLUMN, r"^\s*0*([0-9]+)\s*\z", 1), F.lit("")
    ).alias("digits")
    mapped_codes_df = mapping_df.select(F.col("municipality_code").alias(CODE_COLUMN))
    unambiguous_df = (
        mapped_codes_df.groupBy(normalized_code)
        .agg(
            F.min(CODE_COLUMN).alias("suggested_code"),
            F.max(CODE_COLUMN).alias("other_code"),
        )
        .filter("suggested_code = other_code")
    )
    return (
        facts_df.groupBy(CODE_COLUMN)
        .agg(F.count("*").alias("fact_rows"))
        .join(mapped_codes_df.distinct(), CODE_COLUMN, "left_anti")
        .withColumn("digits", normalized_code)
        .join(unambiguous_df, "digits")
        .select(CODE_COLUMN, "suggested_code", "fact_rows")
    )


def reconcile_source_with_facts(
    responses_df: DataFrame, facts_df: DataFrame
) -> DataFrame:
    """Count matching, differing and one-sided keys per date, using each key's latest source record."""
    compare_columns = (*FACT_KEY, *CAPACITY_COLUMNS)
    records_df = filter_valid_keys(
        parse_typed_records(responses_df, KEY_FIELDS + CAPACITY_FIELDS)
    )
    order_columns = ("fetched_at", "response_id", "position")
    latest_df = last_per_key(
        records_df.select(*compare_columns, *order_columns), FACT_KEY, order_columns
    )
    combined_df = latest_df.selectExpr(
        *compare_columns, "true AS in_source", "false AS in_table"
    ).union(filter_valid_keys(facts_df).selectExpr(*compare_columns, "false", "true"))
    presence_aggs = [F.bool_or(flag).alias(flag) for flag in ("in_source", "in_table")]
    return (
        combined_df.groupBy(*compare_columns)
        .agg(*presence_aggs)
        .groupBy(*FACT_KEY)
        .agg(*presence_aggs, F.expr("bool_or(in_source AND in_table) AS agrees"))
        .groupBy("month_date")
        .agg(
            F.expr("count_if(agrees) AS keys_equal"),
            F.expr("count_if(in_source AND in_table AND NOT agrees) AS keys_different"),
            F.expr("count_if(NOT in_table) AS only_in_source"),
            F.expr("count_if(NOT in_source) AS only_in_table"),
        )
    )


def find_missed_keys(
    responses_df: DataFrame, facts_df: DataFrame, cursor_date: date
) -> DataFrame:
    """Return source keys dated on or before the cursor that are missing from the fact table."""
    on_or_before_cursor = ~is_dated_after(cursor_date)
    source_keys_df = (
        filter_valid_keys(parse_typed_records(responses_df, KEY_FIELDS))
        .filter(on_or_before_cursor)
        .groupBy(*FACT_KEY)
        .agg(
            F.count("*").alias("deliveries"),
            F.min("fetched_at").alias("first_fetched_at"),
        )
    )
    fact_keys_df = (
        filter_valid_keys(facts_df)
        .filter(on_or_before_cursor)
        .select(*FACT_KEY)
        .distinct()
    )
    return source_keys_df.join(fact_keys_df, list(FACT_KEY), "left_anti").withColumn(
        "days_late", F.datediff(utc_date("first_fetched_at"), "month_date")
    )


def reconcile_code_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report code mismatches between the fact table, the mapping and the accepted list."""
    return find_code_mismatches(
        *(
            read_input(spark, data_dir, name)
            for name in (FACTS_TABLE, MAPPING_TABLE, ACCEPTED_CODES_TABLE)
        )
    )


def suggest_code_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the likely mapped code for each padded or zero-prefixed fact code."""
    facts_df = read_input(spark, data_dir, FACTS_TABLE)
    mapping_df = read_input(spark, data_dir, MAPPING_TABLE)
    return code_corrections(facts_df, mapping_df)


def reconcile_source_with_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the latest source records with the fact table, per date."""
    responses_df = read_input(spark, data_dir, RESPONSES_TABLE)
    facts_df = read_input(spark, data_dir, FACTS_TABLE)
    return reconcile_source_with_facts(responses_df, facts_df)


def rows_missed_by_cursor(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Report late-arriving records that incremental loads will never pick up."""
    cursor = read_cursor(read_input_or_empty(spark, data_dir, RUN_LOG_TABLE), run_date)
    responses_df = read_input(spark, data_dir, RESPONSES_TABLE)
    facts_df = read_input(spark, data_dir, FACTS_TABLE)
    return find_missed_keys(responses_df, facts_df, cursor.date)
