"""Upsert late-arriving and corrected rows that the incremental cursor would skip.

A revision replaces the entire row for its key. The latest published revision takes precedence,
regardless of arrival order.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattshed.functions.dates import month_start
from wattshed.operators.joins import lookup_join
from wattshed.operators.keys import has_valid_key, filter_valid_keys, with_month_date
from wattshed.operators.sizing import is_broadcastable
from wattshed.operators.staging import staged
from wattshed.operators.winners import last_per_key
from wattshed.plans.models import compute_municipality_totals
from wattshed.schemas import (
    CAPACITY_COLUMNS,
    CODE_COLUMN,
    FACT_COLUMNS,
    FACT_KEY,
    FACTS_TABLE,
    REVISIONS_TABLE,
)
from wattshed.sinks.facts import REVISION_ORDER, bootstrap_fact_table, get_fact_table
from wattshed.sinks.upsert import get_affected_partitions
from wattshed.sinks.warehouse import Warehouse
from wattshed.sources.inputs import read_input

QUARANTINED_REVISIONS = "quarantined_revisions"
REVISED_TOTALS = "revised_renewable_by_municipality"


def newest_per_key(revisions: DataFrame) -> DataFrame:
    """Return the latest revision for each key."""
    return last_per_key(revisions, FACT_KEY, REVISION_ORDER)


def filter_invalid_keys(df: DataFrame) -> DataFrame:
    """Return the rows that lack a code or a valid date and therefore cannot be merged."""
    return with_month_date(df).filter(~has_valid_key()).drop("month_date")


def merge_revisions(warehouse: Warehouse, revisions: DataFrame) -> None:
    """Upsert the latest revision of each key, replacing all stored rows with that key.

    Only the affected month partitions are rewritten, in one atomic step. A previously merged
    revision is replaced only by a newer one. The cursor is not changed.
    """
    table = get_fact_table(warehouse)
    warehouse.store(QUARANTINED_REVISIONS, filter_invalid_keys(revisions))
    incoming_df = (
        filter_valid_keys(revisions)
        .drop("received_at")
        .withColumn("month_start", month_start())
    )
    with staged(newest_per_key(incoming_df)) as latest_df:
        affected_months = get_affected_partitions(table, latest_df)
        if not affected_months:
            return
        stored_df = table.read_partitions(affected_months)
        dated_df = with_month_date(stored_df)
        keys_df = latest_df.select(*FACT_KEY)
        unchanged_df = lookup_join(
            dated_df.filter("revision_id IS NULL"), keys_df, FACT_KEY, "left_anti"
        )
        revised_df = newest_per_key(
            dated_df.filter("revision_id IS NOT NULL").unionByName(latest_df)
        )
        # A broadcast join preserves month partitioning, so only the revised rows need a shuffle.
        preserves_partitioning = is_broadcastable(keys_df)
        merged_df = unchanged_df.unionByName(
            table.gather(revised_df) if preserves_partitioning else revised_df
        )
        table.replace_partitions(
            merged_df.select(*stored_df.columns), gathered=preserves_partitioning
        )


def refresh_totals(
    warehouse: Warehouse, facts: DataFrame, revisions: DataFrame
) -> DataFrame:
    """Incrementally refresh the stored totals per municipality, given all ``revisions`` to date.

    The first call initialises the totals from the unrevised ``facts``. Only revised codes are
    recomputed, from their rows rather than from deltas, so the refresh is idempotent.
    """
    totals_table = warehouse.table(REVISED_TOTALS)
    if not totals_table.exists():
        totals_table.replace(
            compute_municipality_totals(facts).withColumn("revised_keys", F.expr("0L"))
        )

    columns = (*FACT_KEY, "month", *CAPACITY_COLUMNS)
    with staged(
        newest_per_key(filter_valid_keys(revisions).select(*columns, *REVISION_ORDER))
    ) as latest_df:
        # Each code has a bounded number of dates, and collecting them avoids a second join by key.
        revised_dates_df = latest_df.groupBy(CODE_COLUMN).agg(
            F.collect_list("month_date").alias("revised_dates")
        )
        affected_df = with_month_date(
            lookup_join(facts, revised_dates_df, [CODE_COLUMN], "inner")
        )
        unrevised_df = affected_df.filter(
            "array_contains(revised_dates, month_date) IS NOT TRUE"
        )
        recomputed_df = compute_municipality_totals(
            unrevised_df.select(*columns).union(latest_df.select(*columns))
        )
        revised_codes_df = revised_dates_df.selectExpr(
            CODE_COLUMN, "bigint(size(revised_dates)) AS revised_keys"
        )
        unchanged_totals_df = totals_table.read().join(
            revised_codes_df, CODE_COLUMN, "left_anti"
        )
        return totals_table.replace(
            unchanged_totals_df.unionByName(
                recomputed_df.join(revised_codes_df, CODE_COLUMN)
            )
        ).rows


def merge_late_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the revision feed into a copy of the fact table, and return that table."""
    warehouse = Warehouse.scratch(spark)
    bootstrap_fact_table(warehouse, read_input(spark, data_dir, FACTS_TABLE))
    merge_revisions(warehouse, read_input(spark, data_dir, REVISIONS_TABLE))
    return get_fact_table(warehouse).read().select(*FACT_COLUMNS, "revision_id")


def refresh_totals_after_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the totals per municipality, updated from the revision feed without a full rebuild."""
    facts = read_input(spark, data_dir, FACTS_TABLE)
    revisions = read_input(spark, data_dir, REVISIONS_TABLE)
    return refresh_totals(Warehouse.scratch(spark), facts, revisions)
