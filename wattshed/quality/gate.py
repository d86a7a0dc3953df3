"""Write-audit-publish quality gate: a table is published only if it passes all its rules."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from wattshed.operators.frames import create_literal_df
from wattshed.plans.models import ENRICHED_TABLE, read_enriched
from wattshed.quality.rules import (
    AcceptedRange,
    AcceptedValues,
    NotNull,
    Rule,
    UniqueCombination,
    count_failures,
)
from wattshed.schemas import ACCEPTED_CODES_TABLE, ACCEPTED_REGIONS_TABLE, CODE_COLUMN
from wattshed.sinks.warehouse import Warehouse
from wattshed.sources.inputs import read_input

REQUIRED_COLUMNS = (CODE_COLUMN, "month", "renewable_percentage", "region_name")
SHARE_RANGE_RULE = AcceptedRange("renewable_percentage", 0, 100)
ENRICHED_KEY = (CODE_COLUMN, "month")

_REPORT_SCHEMA = "rule_name string, column_name string, failures bigint, passed boolean, published boolean"


@dataclass(frozen=True)
class QualityGateResult:
    """The tested rows, the stored report, and the number of failed rules."""

    tested: DataFrame
    report: DataFrame
    rules_failed: int


def read_accepted_values_rules(
    spark: SparkSession, data_dir: str
) -> list[AcceptedValues]:
    """Build the accepted-values rules for codes and region names from the input tables."""
    codes = read_input(spark, data_dir, ACCEPTED_CODES_TABLE)
    regions = read_input(spark, data_dir, ACCEPTED_REGIONS_TABLE).select("region_name")
    return [AcceptedValues(CODE_COLUMN, codes), AcceptedValues("region_name", regions)]


def read_enriched_rules(spark: SparkSession, data_dir: str) -> list[Rule]:
    """Return the eight data quality rules for the enriched model."""
    return [
        *map(NotNull, REQUIRED_COLUMNS),
        *read_accepted_values_rules(spark, data_dir),
        SHARE_RANGE_RULE,
        UniqueCombination(ENRICHED_KEY),
    ]


def publish_if_valid(
    warehouse: Warehouse, table_name: str, df: DataFrame, rules: Sequence[Rule]
) -> QualityGateResult:
    """Replace ``table_name`` with ``df`` if all rules pass; otherwise leave the table unchanged.

    The published files are the same ones that were tested. The report is always stored, as
    ``<table_name>_test_report``.
    """
    table = warehouse.table(table_name)
    draft = table.draft(df)
    failure_counts = count_failures(draft.rows, rules)
    all_passed = not any(failure_counts)
    if all_passed:
        table.publish(draft)
    report_rows = [
        (rule.name, rule.column, count, count == 0, all_passed)
        for rule, count in zip(rules, failure_counts)
    ]
    report = create_literal_df(warehouse.spark, report_rows, _REPORT_SCHEMA).coalesce(1)
    return QualityGateResult(
        tested=draft.rows,
        report=warehouse.store(f"{table_name}_test_report", report),
        rules_failed=sum(count > 0 for count in failure_counts),
    )


def quality_suite_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test the enriched model of the input tables, publish it if it passes, and return the report."""
    enriched = read_enriched(spark, data_dir)
    rules = read_enriched_rules(spark, data_dir)
    return publish_if_valid(
        Warehouse.scratch(spark), ENRICHED_TABLE, enriched, rules
    ).report
