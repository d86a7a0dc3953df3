"""Fact table maintenance: partitioning by month and deduplication by key."""

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattshed.functions.capacity import renewable_mw
from wattshed.operators.joins import are_few, lookup_join
from wattshed.operators.keys import (
    group_by_month_and_code_sets,
    has_valid_key,
    key_hash,
    aggregate_in_month_set,
    with_month_date,
)
from wattshed.operators.staging import materialize, staged
from wattshed.schemas import (
    CAPACITY_COLUMNS,
    CODE_COLUMN,
    COUNT_COLUMNS,
    FACT_COLUMNS,
    FACT_KEY,
    FACTS_TABLE,
)
from wattshed.sinks.facts import to_stored_facts, get_fact_table, get_revision_columns
from wattshed.sinks.warehouse import Warehouse
from wattshed.sources.inputs import read_input

QUARANTINED_FACTS = "quarantined_facts"

_NUMERIC_COLUMNS = (*CAPACITY_COLUMNS, *COUNT_COLUMNS)


class RowCountMismatchError(RuntimeError):
    """The kept and removed row counts of a repair do not add up to the input row count."""


def store_by_month(warehouse: Warehouse, facts: DataFrame) -> DataFrame:
    """Overwrite the fact table with ``facts``, unchanged and partitioned by month.

    When passed the table's own rows, this also compacts the small files left by appends.
    """
    return get_fact_table(warehouse).replace(to_stored_facts(facts)).rows


def describe_partitions(stored_df: DataFrame) -> DataFrame:
    """Return each partition's row count, code count, distinct month strings and renewable MW."""
    grouped_df = group_by_month_and_code_sets(stored_df, "month_start").agg(
        aggregate_in_month_set(F.count("*")).alias("rows"),
        aggregate_in_month_set(F.sum(renewable_mw())).alias("renewable_mw"),
    )
    return grouped_df.groupBy("month_start").agg(
        F.sum("rows").alias("row_count"),
        F.count(CODE_COLUMN).alias("municipalities"),
        F.sort_array(F.collect_list("month")).alias("month_texts"),
        F.sum("renewable_mw").alias("renewable_mw"),
    )


def repair_facts(warehouse: Warehouse, facts: DataFrame) -> DataFrame:
    """Overwrite the fact table with ``facts`` deduplicated by key, and quarantine the removed rows.

    Key hashes are counted first, so only rows that share a hash need an exact key comparison.
    Nothing is published unless the kept and removed row counts add up to the input row count.
    Returns the kept rows with their ``copies`` and ``variants`` counts.
    """
    table = get_fact_table(warehouse)
    quarantine = warehouse.table(QUARANTINED_FACTS)
    # Derive the label from the input files so the quarantine append is idempotent on reruns.
    label = hashlib.sha256("\n".join(sorted(facts.inputFiles())).encode()).hexdigest()[
        :16
    ]

    is_partitioned = table.partition_by in facts.columns
    columns = [*FACT_COLUMNS, *get_revision_columns(facts), table.partition_by]
    rows = (facts if is_partitioned else to_stored_facts(facts)).select(*columns)
    rows = rows.withColumn("key_hash", key_hash())
    has_key = F.isnotnull(CODE_COLUMN) & F.isnotnull(table.partition_by)
    hash_counts_df = rows.filter(has_key).groupBy("key_hash").count()
    with staged(
        hash_counts_df.filter("count > 1").drop("count")
    ) as duplicate_hashes_df:
        can_broadcast = are_few(duplicate_hashes_df)
        flags_df = duplicate_hashes_df.withColumn("repeats", F.lit(True))
        if can_broadcast:
            flagged_df = rows.join(F.broadcast(flags_df), "key_hash", "left")
        else:
            flagged_df = lookup_join(rows, flags_df, ["key_hash"])
        has_unique_key = has_key & F.isnull("repeats")
        dated_df = with_month_date(flagged_df.filter(~has_unique_key).select(*columns))
        # Staging keeps the generated IDs stable; they are needed to distinguish identical rows.
        with staged(
            dated_df.withColumn("row_id", F.monotonically_increasing_id())
        ) as suspect_df:
            deduplicated_df = materialize(
                _deduplicate_facts(suspect_df.filter(has_valid_key()))
            )
            unique_df = flagged_df.filter(has_unique_key).select(*columns)
            selected_df = to_stored_facts(deduplicated_df)
            # A broadcast join preserves month partitioning, so only the selected rows need a shuffle.
            preserves_partitioning = can_broadcast and is_partitioned
            repaired_df = unique_df.union(
                table.gather(selected_df) if preserves_partitioning else selected_df
            )
            facts_draft = table.draft(repaired_df, gathered=preserves_partitioning)
            quarantine_draft = quarantine.draft(
                _removed_rows(suspect_df, deduplicated_df), "append", label
            )

    input_count = facts.count()
    output_count = facts_draft.rows.count() + quarantine_draft.rows.count()
    if input_count != output_count:
        raise RowCountMismatchError(
            f"Read {input_count} rows, but kept and removed {output_count}."
        )
    if label not in quarantine.labels():
        quarantine.publish(quarantine_draft)
    return (
        with_month_date(table.publish(facts_draft).rows)
        .join(
            deduplicated_df.select(*FACT_KEY, "copies", "variants"),
            list(FACT_KEY),
            "left",
        )
        .fillna(1, ["copies", "variants"])
        .select("month_date", *FACT_COLUMNS, "copies", "variants")
    )


def _deduplicate_facts(rows: DataFrame) -> DataFrame:
    """Keep the latest revision per key, falling back to the row with the fewest nulls.

    Ties are broken by the largest numeric values, then by the greatest month string.
    """
    revision_columns = get_revision_columns(rows)
    variants_df = (
        rows.groupBy("month_date", *FACT_COLUMNS)
        .agg(
            F.count("*").alias("copies"),
            F.max(F.struct(*revision_columns, "row_id")).alias("newest"),
        )
        .select("*", "newest.*")
    )
    non_null_count = F.expr(
        " + ".join(f"int({name} IS NOT NULL)" for name in _NUMERIC_COLUMNS)
    ).alias("filled")
    return (
        variants_df.groupBy(*FACT_KEY)
        .agg(
            F.max(
                F.struct(
                    *revision_columns,
                    non_null_count,
                    *_NUMERIC_COLUMNS,
                    "month",
                    "row_id",
                )
            ).alias("best"),
            F.sum("copies").alias("copies"),
            F.count("*").alias("variants"),
        )
        .select(*FACT_KEY, "best.*", "copies", "variants")
        .drop("filled")
    )


def _removed_rows(rows: DataFrame, deduplicated_df: DataFrame) -> DataFrame:
    """Return the rows not in ``deduplicated_df``, each with the ``reason`` for its removal."""
    values = F.struct("month", *_NUMERIC_COLUMNS)
    kept_df = deduplicated_df.select(
        *FACT_KEY, F.col("row_id").alias("kept_id"), values.alias("kept_values")
    )
    reason = (
        F.when(~has_valid_key(), "no_key")
        .when(values == F.col("kept_values"), "exact_copy")
        .otherwise("other_values")
    )
    return (
        lookup_join(rows, kept_df, FACT_KEY)
        .filter("NOT row_id <=> kept_id")
        .select(*FACT_COLUMNS, reason.alias("reason"))
    )


def partition_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition the fact table by month to enable partition pruning, and return partition stats."""
    facts = read_input(spark, data_dir, FACTS_TABLE)
    return describe_partitions(store_by_month(Warehouse.scratch(spark), facts))


def repair_repeated_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicates left by retried appends, and return one fact row per code and date."""
    return repair_facts(
        Warehouse.scratch(spark), read_input(spark, data_dir, FACTS_TABLE)
    )
