"""Impute missing capacities from the unit count and the MW per unit in other months."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattshed.functions.numbers import array_median
from wattshed.learning.evaluation import (
    DEFAULT_ORIGIN,
    compute_error_metrics,
    store_report,
)
from wattshed.operators.frames import stack_variants
from wattshed.plans.trends import unpivot_fleets_by_source, build_monthly_fleets
from wattshed.schemas import CAPACITY_COLUMNS, CODE_COLUMN, COUNT_COLUMNS, FACTS_TABLE
from wattshed.sinks.warehouse import Warehouse
from wattshed.sources.inputs import read_input

ESTIMATES = "capacity_estimates"

# Up to two known values on each side of the target month, each with its MW per unit.
_NEAREST_KNOWN_EXPR = """transform(
    slice(known, greatest(earlier - 1, 1), least(earlier, 2) + 2),
    it -> struct(it.unit_count AS unit_count, it.reported_mw / it.unit_count AS size))"""


def estimate_capacities(facts: DataFrame, holdout_month: date) -> DataFrame:
    """Estimate capacities that have units and are either null or in ``holdout_month``.

    Uses the median MW per unit of the two nearest known months on each side, which is robust to
    a misplaced decimal point. Months with the same unit count are preferred, as they most likely
    cover the same units. A series with no known months falls back to the national MW per unit,
    which also gives ``baseline_mw``. Capacities from ``holdout_month`` are never used as inputs.
    """
    fleets = build_monthly_fleets(facts)
    targets_df = (
        _split_series(fleets, holdout_month)
        .select(CODE_COLUMN, "capacity_name", "known", F.inline("wanted"))
        .withColumn(
            "earlier", F.expr("size(filter(known, it -> it.month_start < month_start))")
        )
        .withColumn("nearest", F.expr(_NEAREST_KNOWN_EXPR))
        .withColumn(
            "alike", F.expr("filter(nearest, it -> it.unit_count = unit_count)")
        )
        .join(
            F.broadcast(_national_mw_per_unit(fleets, holdout_month)),
            "capacity_name",
            "left",
        )
    )
    mw_per_unit = F.coalesce(
        array_median("alike.size"), array_median("nearest.size"), "national_size"
    )
    return targets_df.select(
        CODE_COLUMN,
        "month_start",
        "capacity_name",
        "unit_count",
        "reported_mw",
        F.greatest(mw_per_unit * F.col("unit_count"), F.lit(0.0)).alias("estimated_mw"),
        F.expr("national_size * unit_count AS baseline_mw"),
    )


def _split_series(fleets: DataFrame, holdout_month: date) -> DataFrame:
    """Split each code's capacity series into month-sorted ``wanted`` (to impute) and ``known`` arrays.

    Few values need imputing, so this is much cheaper than a window over all rows. Array length is
    bounded by the number of months.
    """
    months = F.sort_array(
        F.collect_list(F.struct("month_start", *CAPACITY_COLUMNS, *COUNT_COLUMNS))
    )
    series = {
        capacity_col: {
            "cells": F.arrays_zip(
                F.col("months.month_start").alias("month_start"),
                F.col(f"months.{count_col}").alias("unit_count"),
                F.col(f"months.{capacity_col}").alias("reported_mw"),
            )
        }
        for capacity_col, count_col in zip(CAPACITY_COLUMNS, COUNT_COLUMNS)
    }
    is_target = f"(it.reported_mw IS NULL OR it.month_start = DATE '{holdout_month}')"
    is_known = f"NOT {is_target} AND it.reported_mw > 0"
    return (
        fleets.groupBy(CODE_COLUMN)
        .agg(months.alias("months"))
        .select(CODE_COLUMN, stack_variants("capacity_name", series))
        .selectExpr(
            CODE_COLUMN,
            "capacity_name",
            f"filter(cells, it -> it.unit_count > 0 AND {is_target}) AS wanted",
            f"filter(cells, it -> it.unit_count > 0 AND {is_known}) AS known",
        )
    )


def _national_mw_per_unit(fleets: DataFrame, holdout_month: date) -> DataFrame:
    """Return the national average MW per unit for each capacity type."""
    # Filter inside the aggregate: a row filter on month would be pushed down and cause a second scan.
    month_filter = f"FILTER (WHERE month_start != DATE '{holdout_month}')"
    return (
        unpivot_fleets_by_source(fleets)
        .filter("unit_count > 0 AND reported_mw IS NOT NULL")
        .groupBy("capacity_name")
        .agg(
            F.expr(
                f"sum(reported_mw) {month_filter} / sum(double(unit_count)) {month_filter} AS national_size"
            )
        )
    )


def impute_capacities(
    warehouse: Warehouse, facts: DataFrame, holdout_month: date
) -> DataFrame:
    """Store the estimates and holdout error separately from the fact table; return the estimates."""
    estimates = warehouse.store(ESTIMATES, estimate_capacities(facts, holdout_month))
    metrics = compute_error_metrics(
        estimates, "reported_mw", "estimated_mw", baseline="baseline_mw"
    )
    store_report(warehouse, "capacity_estimate_errors", metrics)
    return estimates.drop("baseline_mw")


def impute_missing_capacity(
    spark: SparkSession, data_dir: str, holdout_month: date = DEFAULT_ORIGIN
) -> DataFrame:
    """Impute the null capacities that would otherwise force a share to zero."""
    return impute_capacities(
        Warehouse.scratch(spark),
        read_input(spark, data_dir, FACTS_TABLE),
        holdout_month,
    )
