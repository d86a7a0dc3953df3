"""The warehouse fact table: twelve fact columns, partitioned by calendar month.

Rows from a revision also carry its metadata, so that an older revision cannot overwrite them.
Files written only by regular loads lack the revision metadata columns, which then read as null.
"""

from pyspark.sql import DataFrame

from wattshed.functions.dates import month_date, month_start
from wattshed.schemas import FACT_COLUMNS, FACT_SCHEMA, FACTS_TABLE
from wattshed.sinks.warehouse import Table, Warehouse

# Revision metadata columns, in the sort order that determines the latest revision.
REVISION_ORDER = ("published_at", "revision_id")
REVISION_METADATA_SCHEMA = "revision_id bigint, published_at timestamp"


def get_monthly_table(warehouse: Warehouse, name: str, schema: str) -> Table:
    """Return a table with the columns of ``schema`` plus a ``month_start`` partition column."""
    return warehouse.table(
        name, f"{schema}, month_start date", partition_by="month_start"
    )


def get_fact_table(warehouse: Warehouse) -> Table:
    """Return the warehouse's fact table."""
    return get_monthly_table(
        warehouse, FACTS_TABLE, f"{FACT_SCHEMA}, {REVISION_METADATA_SCHEMA}"
    )


def get_revision_columns(df: DataFrame) -> tuple[str, ...]:
    """Return the revision metadata columns if ``df`` has all of them, otherwise an empty tuple."""
    return REVISION_ORDER if set(REVISION_ORDER) <= set(df.columns) else ()


def to_stored_facts(df: DataFrame) -> DataFrame:
    """Select the fact columns and any revision metadata, and add ``month_start`` (null for undated rows)."""
    date_col = "month_date" if "month_date" in df.columns else month_date()
    return df.select(
        *FACT_COLUMNS,
        *get_revision_columns(df),
        month_start(date_col).alias("month_start"),
    )


def bootstrap_fact_table(warehouse: Warehouse, facts_df: DataFrame) -> Table:
    """Return the fact table, initializing it from ``facts_df`` if it does not exist."""
    table = get_fact_table(warehouse)
    if not table.exists():
        table.replace(to_stored_facts(facts_df))
    return table
