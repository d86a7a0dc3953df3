"""Repair the source tables, quarantine rows that remain invalid, and publish the enriched model."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattshed.jobs.dimension import bootstrap_mapping, merge_seed
from wattshed.jobs.maintenance import repair_facts
from wattshed.jobs.revisions import merge_revisions
from wattshed.operators.frames import evaluate_once
from wattshed.operators.joins import lookup_join
from wattshed.operators.staging import staged
from wattshed.plans.models import (
    ENRICHED_TABLE,
    NAME_COLUMNS,
    enrich,
    with_renewable_share,
)
from wattshed.quality.gate import publish_if_valid, read_enriched_rules
from wattshed.quality.rules import AcceptedValues, RowRule, Rule
from wattshed.schemas import CODE_COLUMN, FACTS_TABLE, REVISIONS_TABLE, SEED_FILES_TABLE
from wattshed.sinks.facts import bootstrap_fact_table
from wattshed.sinks.warehouse import Warehouse
from wattshed.sources.inputs import read_input, read_input_or_empty

QUARANTINED_ENRICHED_ROWS = "quarantined_enriched_rows"


class NotPublishedError(RuntimeError):
    """The model still fails a data test after its invalid rows were quarantined."""


def with_failed_rules(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add a ``reasons`` column listing the row-level rules each row fails. Other rules are skipped."""
    checked_df, reasons = df, []
    for index, rule in enumerate(rules):
        if isinstance(rule, AcceptedValues):
            flag_column = f"_listed_{index}"
            accepted_df = (
                rule.accepted.toDF(rule.column)
                .distinct()
                .withColumn(flag_column, F.lit(True))
            )
            checked_df = lookup_join(
                checked_df, accepted_df.hint("shuffle_hash"), [rule.column]
            )
            is_invalid = F.isnotnull(rule.column) & F.isnull(flag_column)
        elif isinstance(rule, RowRule):
            is_invalid = rule.fails()
        else:
            continue
        reasons.append(F.when(is_invalid, f"{rule.name}({rule.column})").otherwise(""))
    # array_remove supports codegen, whereas array_compact would be interpreted row by row.
    return checked_df.select(
        *df.columns, F.array_remove(F.array(*reasons), "").alias("reasons")
    )


def publish_repaired(warehouse: Warehouse, data_dir: str) -> DataFrame:
    """Repair the tables, then publish and return the enriched rows that pass all data tests.

    Merges revisions, deduplicates the facts and merges the seed files into the mapping. Each step
    quarantines the rows it rejects. Rows that still fail a test are quarantined with their reasons
    and are not replaced. Readers see the previous model unless the final validation passes.
    """
    spark = warehouse.spark
    fact_table = bootstrap_fact_table(
        warehouse, read_input_or_empty(spark, data_dir, FACTS_TABLE)
    )
    merge_revisions(warehouse, read_input(spark, data_dir, REVISIONS_TABLE))
    repair_facts(warehouse, fact_table.read())
    bootstrap_mapping(warehouse, data_dir)
    mapping = merge_seed(warehouse, read_input(spark, data_dir, SEED_FILES_TABLE))

    rules = read_enriched_rules(spark, data_dir)
    repaired_df = fact_table.read()
    with staged(_filter_valid_mapping(mapping, rules)) as valid_mapping_df:
        with staged(
            _filter_suspect_facts(repaired_df, valid_mapping_df, rules)
        ) as suspect_df:
            checked_df = _enrich_and_validate(suspect_df, mapping, rules)
            warehouse.store(
                QUARANTINED_ENRICHED_ROWS, checked_df.filter("size(reasons) > 0")
            )
        # Codes without a valid mapping get a null region here, so the row rules reject them.
        checked_df = _enrich_and_validate(
            repaired_df,
            valid_mapping_df,
            [rule for rule in rules if isinstance(rule, RowRule)],
        )
        valid_df = checked_df.filter("size(reasons) = 0").drop("reasons")
        validation = publish_if_valid(warehouse, ENRICHED_TABLE, valid_df, rules)
    if validation.rules_failed:
        raise NotPublishedError(
            f"{validation.rules_failed} of {len(rules)} data tests still fail."
        )
    return validation.tested


def _enrich_and_validate(
    facts: DataFrame, mapping: DataFrame, rules: Sequence[Rule]
) -> DataFrame:
    enriched_df = enrich(facts, mapping.hint("shuffle_hash"), carried=["revision_id"])
    share_column = "renewable_percentage"
    return with_failed_rules(
        evaluate_once(enriched_df, share_column, F.col(share_column)), rules
    )


def _filter_valid_mapping(mapping: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return the mapping rows that pass the code and name rules, evaluated once per code."""
    names_df = mapping.select(
        F.col("municipality_code").alias(CODE_COLUMN), *NAME_COLUMNS
    )
    checked_df = with_failed_rules(
        names_df, [rule for rule in rules if rule.column in names_df.columns]
    )
    valid_df = checked_df.filter("size(reasons) = 0")
    return valid_df.select(F.col(CODE_COLUMN).alias("municipality_code"), *NAME_COLUMNS)


def _filter_suspect_facts(
    facts: DataFrame, valid_mapping_df: DataFrame, rules: Sequence[Rule]
) -> DataFrame:
    """Return the facts whose code is not in ``valid_mapping_df`` or whose values fail a rule."""
    valid_codes_df = valid_mapping_df.selectExpr(
        f"municipality_code AS {CODE_COLUMN}", "true AS is_sound"
    )
    flagged_df = with_renewable_share(
        lookup_join(facts, valid_codes_df.hint("shuffle_hash"), [CODE_COLUMN])
    )
    value_rules = [
        rule for rule in rules if rule.column not in (CODE_COLUMN, *NAME_COLUMNS)
    ]
    checked_df = with_failed_rules(flagged_df, value_rules)
    return checked_df.filter("is_sound IS NULL OR size(reasons) > 0").select(
        *facts.columns
    )


def repair_and_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the enriched model built from repaired table copies, with each row's revision ID."""
    return publish_repaired(Warehouse.scratch(spark), data_dir)
