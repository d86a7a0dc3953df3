"""Maintain current figures, regional totals and restatement alerts from the revision feed.

Late revisions are always applied, so there is no watermark. Per-key state is stored in
month-partitioned tables, and each micro-batch reads and rewrites only the affected partitions.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattshed.functions.capacity import (
    has_all_capacities,
    renewable_mw,
    thermal_mw,
    total_mw,
)
from wattshed.functions.dates import date_literal, month_start
from wattshed.jobs.revisions import filter_invalid_keys, newest_per_key
from wattshed.operators.joins import lookup_join
from wattshed.operators.keys import filter_valid_keys
from wattshed.operators.ordering import RunningAggregate, with_running_aggregates
from wattshed.operators.staging import staging_area
from wattshed.plans.observations import max_aggregates, with_region
from wattshed.schemas import (
    CAPACITY_COLUMNS,
    CODE_COLUMN,
    FACT_KEY,
    FACT_SCHEMA,
    FACTS_TABLE,
    MAPPING_TABLE,
    REVISIONS_TABLE,
)
from wattshed.sinks.facts import (
    REVISION_METADATA_SCHEMA,
    REVISION_ORDER,
    get_monthly_table,
)
from wattshed.sinks.upsert import get_affected_partitions, upsert
from wattshed.sinks.warehouse import Warehouse
from wattshed.sources.inputs import read_input, stream_input
from wattshed.streaming.runner import run_available_now

CURRENT_FIGURES = "current_figures"
QUARANTINED_REVISIONS = "stream_quarantined_revisions"
REGIONAL_TOTALS = "regional_totals"
RESTATEMENT_ALERTS = "restatement_alerts"

_KEY_SCHEMA = f"{CODE_COLUMN} string, month_date date"
_FIGURES_SCHEMA = f"{_KEY_SCHEMA}, renewable_mw double, thermal_mw double"
_TOTALS_SCHEMA = (
    "region_name string, month_date date, municipalities bigint, revised bigint, "
    "renewable_mw double, thermal_mw double"
)
_ARRIVAL_SCHEMA = (
    f"{_KEY_SCHEMA}, {REVISION_METADATA_SCHEMA}, received_at timestamp, total_mw double"
)
_ALERT_SCHEMA = (
    f"revision_id bigint, {_KEY_SCHEMA}, previous_revision_id bigint, previous_total_mw double, "
    "total_mw double"
)


def _with_month_start(df: DataFrame) -> DataFrame:
    return df.withColumn("month_start", month_start())


def upsert_current_figures(warehouse: Warehouse, revisions_df: DataFrame) -> DataFrame:
    """Upsert the latest revision of each key into the current figures table and return its rows."""
    schema = f"month_date date, {REVISION_METADATA_SCHEMA}, {FACT_SCHEMA}"
    figures_table = get_monthly_table(warehouse, CURRENT_FIGURES, schema)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        warehouse.table(QUARANTINED_REVISIONS).append_if_any(
            filter_invalid_keys(batch_df), f"batch-{batch_id}"
        )
        upsert(
            figures_table,
            _with_month_start(filter_valid_keys(batch_df)),
            newest_per_key,
        )

    run_available_now(revisions_df, warehouse, CURRENT_FIGURES, upsert_batch)
    return figures_table.read().drop("month_start")


def update_regional_totals(
    warehouse: Warehouse,
    facts_df: DataFrame,
    mapping_df: DataFrame,
    revisions_df: DataFrame,
) -> DataFrame:
    """Update and return the totals per region and date as revisions replace stored figures.

    ``facts_df`` is read on the first call only. Affected months are recomputed rather than
    adjusted by deltas, so reprocessing a batch is idempotent and floating-point errors do not
    accumulate.
    """
    baseline_table = get_monthly_table(
        warehouse, f"{REGIONAL_TOTALS}_baseline", _FIGURES_SCHEMA
    )
    revised_table = get_monthly_table(
        warehouse,
        f"{REGIONAL_TOTALS}_revised",
        f"{_FIGURES_SCHEMA}, {REVISION_METADATA_SCHEMA}",
    )
    totals_table = warehouse.table(REGIONAL_TOTALS, _TOTALS_SCHEMA)
    if not totals_table.exists():
        valid_df = filter_valid_keys(facts_df.filter(has_all_capacities()))
        write_result = baseline_table.replace(
            _select_figures(
                valid_df.groupBy(*FACT_KEY).agg(*max_aggregates(*CAPACITY_COLUMNS))
            )
        )
        totals_table.replace(
            _sum_by_region(write_result.rows, revised_table.no_rows(), mapping_df)
        )

    def update_totals(batch_df: DataFrame, _batch_id: int) -> None:
        updates_df = _select_figures(
            filter_valid_keys(batch_df.filter(has_all_capacities())), *REVISION_ORDER
        )
        if affected_months := upsert(revised_table, updates_df, newest_per_key):
            recomputed_df = _sum_by_region(
                baseline_table.read_partitions(affected_months),
                revised_table.read_partitions(affected_months),
                mapping_df,
            )
            unchanged_df = totals_table.read().filter(
                ~month_start().isin(*map(date_literal, affected_months))
            )
            totals_table.replace(unchanged_df.unionByName(recomputed_df))

    run_available_now(revisions_df, warehouse, REGIONAL_TOTALS, update_totals)
    return totals_table.read()


def _select_figures(df: DataFrame, *extra_columns: str) -> DataFrame:
    capacity_sums = (
        renewable_mw().alias("renewable_mw"),
        thermal_mw().alias("thermal_mw"),
    )
    return _with_month_start(df.select(*FACT_KEY, *capacity_sums, *extra_columns))


def _sum_by_region(
    baseline_df: DataFrame, revised_df: DataFrame, mapping_df: DataFrame
) -> DataFrame:
    current_df = baseline_df.join(revised_df, list(FACT_KEY), "left_anti").unionByName(
        revised_df, allowMissingColumns=True
    )
    return (
        with_region(current_df, mapping_df)
        .groupBy("region_name", "month_date")
        .agg(
            F.count("*").alias("municipalities"),
            F.count("revision_id").alias("revised"),
            F.sum("renewable_mw").alias("renewable_mw"),
            F.sum("thermal_mw").alias("thermal_mw"),
        )
    )


def detect_restatements(revisions_df: DataFrame, tolerance: float) -> DataFrame:
    """Return revisions that supersede another and change its total by more than ``tolerance``.

    ``revisions_df`` must have no duplicate rows, and ``tolerance`` is relative. Each revision is
    compared with the latest version received before it for the same key. That version is a running
    maximum, so no task has to replay a key's history row by row.
    """
    version = F.struct(*REVISION_ORDER, "total_mw")
    arrival_order = ["received_at", "revision_id"]
    with_previous_df = with_running_aggregates(
        revisions_df, FACT_KEY, arrival_order, replaced=RunningAggregate("max", version)
    )
    previous_total = F.col("replaced.total_mw")
    return (
        with_previous_df.filter(version > F.col("replaced"))
        .filter(
            F.abs(F.col("total_mw") - previous_total)
            > tolerance * F.abs(previous_total)
        )
        .select(
            "revision_id",
            *FACT_KEY,
            F.col("replaced.revision_id").alias("previous_revision_id"),
            previous_total.alias("previous_total_mw"),
            "total_mw",
        )
    )


def monitor_restatements(
    warehouse: Warehouse, revisions_df: DataFrame, tolerance: float = 0.05
) -> DataFrame:
    """Store and return an alert for each revision that restates an already revised total.

    The full revision history is retained, and each micro-batch recomputes the alerts for its keys
    from it, so files may arrive in any order. New alerts are appended. The table is rewritten only
    if an out-of-order file invalidates an earlier alert.
    """
    alerts_table = warehouse.table(RESTATEMENT_ALERTS, _ALERT_SCHEMA)
    history_table = get_monthly_table(
        warehouse, f"{RESTATEMENT_ALERTS}_state", _ARRIVAL_SCHEMA
    )

    def update_alerts(batch_df: DataFrame, batch_id: int) -> None:
        totals_df = filter_valid_keys(batch_df.filter(has_all_capacities())).select(
            *FACT_KEY, *REVISION_ORDER, "received_at", total_mw().alias("total_mw")
        )
        appended_df = history_table.append(
            _with_month_start(totals_df), f"batch-{batch_id}"
        ).rows
        with staging_area() as stage:
            keys_df = stage(appended_df.select(*FACT_KEY).distinct())
            history_df = history_table.read_partitions(
                get_affected_partitions(history_table, appended_df)
            )
            key_history_df = lookup_join(
                history_df, keys_df, FACT_KEY, "left_semi"
            ).distinct()
            expected_alerts_df = stage(detect_restatements(key_history_df, tolerance))
            existing_alerts_df = lookup_join(
                alerts_table.read(), keys_df, FACT_KEY, "left_semi"
            )
            if existing_alerts_df.subtract(expected_alerts_df).isEmpty():
                alerts_table.append_if_any(
                    expected_alerts_df.subtract(existing_alerts_df)
                )
            else:
                alerts_table.replace(
                    lookup_join(
                        alerts_table.read(), keys_df, FACT_KEY, "left_anti"
                    ).union(expected_alerts_df)
                )

    run_available_now(revisions_df, warehouse, RESTATEMENT_ALERTS, update_alerts)
    return alerts_table.read()


def stream_upsert_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest figures per code and date, handling late and duplicate revisions."""
    return upsert_current_figures(
        Warehouse.scratch(spark), stream_input(spark, data_dir, REVISIONS_TABLE)
    )


def stream_regional_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard's regional totals after applying the entire revision feed."""
    facts_df = read_input(spark, data_dir, FACTS_TABLE)
    mapping_df = read_input(spark, data_dir, MAPPING_TABLE)
    revisions_df = stream_input(spark, data_dir, REVISIONS_TABLE)
    return update_regional_totals(
        Warehouse.scratch(spark), facts_df, mapping_df, revisions_df
    )


def stream_restatement_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the revisions that change an already revised total by more than 5%."""
    return monitor_restatements(
        Warehouse.scratch(spark), stream_input(spark, data_dir, REVISIONS_TABLE)
    )
