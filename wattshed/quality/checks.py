"""Diagnostic queries that return the rows, values and keys causing a data test to fail."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattshed.functions.dates import has_date_prefix, month_date
from wattshed.operators.frames import stack_variants
from wattshed.operators.joins import many_to_many_left_join
from wattshed.operators.staging import materialize
from wattshed.plans.models import (
    NAME_COLUMNS,
    read_enriched,
    with_mapping_names,
    with_renewable_share,
)
from wattshed.quality.gate import (
    ENRICHED_KEY,
    REQUIRED_COLUMNS,
    SHARE_RANGE_RULE,
    read_accepted_values_rules,
)
from wattshed.quality.rules import AcceptedRange, AcceptedValues, NotNull
from wattshed.schemas import CODE_COLUMN, FACTS_TABLE, MAPPING_TABLE
from wattshed.sources.inputs import read_input


def find_null_cells(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each row once per null value in ``columns``, with ``column_name`` prepended."""
    null_checks = stack_variants(
        "column_name", {name: {"_fails": NotNull(name).fails()} for name in columns}
    )
    return df.select(null_checks, "*").filter("_fails").drop("_fails")


def find_unaccepted_values(
    facts: DataFrame, mapping: DataFrame, rules: Sequence[AcceptedValues]
) -> DataFrame:
    """Find enriched codes and names that are not among the accepted values, with row counts.

    Facts are pre-aggregated by code so that only one row per code is joined.
    """
    fact_counts = materialize(
        facts.groupBy(CODE_COLUMN).agg(F.count("*").alias("fact_rows"))
    )
    enriched = with_mapping_names(fact_counts, mapping)
    violations = (
        rule.violations(enriched, weight="fact_rows").select(
            F.lit(rule.column).alias("column_name"),
            F.col(rule.column).alias("bad_value"),
            "row_count",
        )
        for rule in rules
    )
    return reduce(DataFrame.union, violations)


def find_duplicate_keys(
    facts: DataFrame, mapping: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Find keys that would be duplicated in the enriched model, and each table's contribution.

    ``key`` may list any columns of that model. ``fact_rows`` and ``mapping_rows`` count the rows
    each table contributes to a key. Both sides are counted per code and the counts multiplied,
    so the duplicate rows are never materialized.
    """
    mapping_columns = [column for column in key if column in NAME_COLUMNS]
    fact_columns = [
        column for column in key if column not in (CODE_COLUMN, *mapping_columns)
    ]
    fact_counts = materialize(
        with_renewable_share(facts)
        .groupBy(CODE_COLUMN, *fact_columns)
        .agg(F.count("*").alias("facts"))
    )
    mapping_counts = mapping.groupBy(
        F.col("municipality_code").alias(CODE_COLUMN), *mapping_columns
    ).count()
    return (
        many_to_many_left_join(fact_counts, mapping_counts, [CODE_COLUMN])
        .groupBy(*key)
        .agg(
            F.expr("sum(facts * coalesce(count, 1)) AS row_count"),
            F.expr("sum(facts) AS fact_rows"),
            F.expr("sum(coalesce(count, 0)) AS mapping_rows"),
        )
        .filter("row_count > 1")
    )


def find_invalid_months(facts: DataFrame) -> DataFrame:
    """Find non-null month strings that do not start with a valid date, with the reason."""
    reason = F.when(has_date_prefix("month"), "impossible_date").otherwise(
        "wrong_format"
    )
    return (
        facts.filter(F.isnotnull("month") & month_date("month").isNull())
        .groupBy("month", reason.alias("reason"))
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct(CODE_COLUMN).alias("municipalities"),
        )
    )


def check_not_null(
    spark: SparkSession, data_dir: str, columns: Sequence[str] = REQUIRED_COLUMNS
) -> DataFrame:
    """Return the enriched rows that fail a not-null test."""
    violations = find_null_cells(read_enriched(spark, data_dir), columns)
    return violations.select(
        "column_name", "month", CODE_COLUMN, "municipality_name", "region_name"
    )


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the enriched model's codes and region names that fail an accepted-values test."""
    facts = read_input(spark, data_dir, FACTS_TABLE)
    mapping = read_input(spark, data_dir, MAPPING_TABLE)
    return find_unaccepted_values(
        facts, mapping, read_accepted_values_rules(spark, data_dir)
    )


def check_accepted_range(
    spark: SparkSession, data_dir: str, rule: AcceptedRange = SHARE_RANGE_RULE
) -> DataFrame:
    """Return the enriched rows that fail a range test; by default, a share outside 0 to 100."""
    return rule.violations(read_enriched(spark, data_dir)).select(
        "month",
        CODE_COLUMN,
        "region_name",
        "total_thermal_capacity_mw",
        "total_renewable_capacity_mw",
        "renewable_percentage",
    )


def check_unique_combination(
    spark: SparkSession, data_dir: str, key: Sequence[str] = ENRICHED_KEY
) -> DataFrame:
    """Return the enriched model's duplicate keys, with row counts per source table."""
    facts = read_input(spark, data_dir, FACTS_TABLE)
    mapping = read_input(spark, data_dir, MAPPING_TABLE)
    return find_duplicate_keys(facts, mapping, key)


def check_month_format(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored month strings that do not start with a valid date."""
    return find_invalid_months(read_input(spark, data_dir, FACTS_TABLE))
