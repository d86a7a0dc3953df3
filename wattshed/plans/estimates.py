"""Approximate metrics computed from bounded-size sketches, without shuffling the fact rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattshed.functions.capacity import exact_percentage, renewable_mw, total_mw
from wattshed.operators.frames import stack_variants
from wattshed.operators.joins import lookup_join
from wattshed.operators.keys import filter_valid_monthly_keys, with_month_date
from wattshed.plans.observations import code_labels
from wattshed.schemas import CODE_COLUMN, FACTS_TABLE, MAPPING_TABLE
from wattshed.sinks.warehouse import Warehouse
from wattshed.sources.inputs import read_input

# 2**14 hashes per sketch: about 128 KB, and a standard error of 0.8%.
_SKETCH_SIZE_LOG2 = 14

# The relative rank error of each quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000


def coverage_sketches(facts: DataFrame) -> DataFrame:
    """Compute the row count and a theta sketch of distinct codes for each month.

    A theta sketch retains the smallest hashes, so unlike HyperLogLog's running estimate it does
    not depend on row order.
    """
    # Sketches ignore empty strings, which are valid codes here, so sketch the hash instead.
    code_sketch = F.theta_sketch_agg(F.xxhash64(CODE_COLUMN), _SKETCH_SIZE_LOG2)
    by_month = filter_valid_monthly_keys(facts).groupBy("month_start")
    return by_month.agg(F.count("*").alias("row_count"), code_sketch.alias("codes"))


def estimate_coverage_by_period(sketches: DataFrame) -> DataFrame:
    """Merge monthly sketches into row counts and distinct code estimates by month, year and overall."""
    periods = stack_variants(
        "period_kind",
        {
            "month": {"period_label": F.date_format("month_start", "yyyy-MM")},
            "year": {"period_label": F.date_format("month_start", "yyyy")},
            "all": {"period_label": F.lit("all")},
        },
    )
    estimate = F.theta_sketch_estimate(F.theta_union_agg("codes", _SKETCH_SIZE_LOG2))
    return (
        sketches.select(periods, "row_count", "codes")
        .groupBy("period_kind", "period_label")
        .agg(
            F.sum("row_count").alias("row_count"),
            estimate.alias("approx_municipalities"),
        )
    )


def estimate_share_quantiles(facts: DataFrame, mapping: DataFrame) -> DataFrame:
    """Estimate the p10, p50 and p90 of row-level renewable share per region and year."""
    shares = (
        with_month_date(facts.filter(total_mw() > 0))
        .filter("month_date IS NOT NULL")
        .select(
            CODE_COLUMN,
            F.year("month_date").alias("calendar_year"),
            exact_percentage(renewable_mw(), total_mw()).alias("share"),
        )
    )
    quantiles = F.percentile_approx("share", [0.1, 0.5, 0.9], _QUANTILE_ACCURACY)
    return (
        lookup_join(shares, code_labels(mapping, "region_name"), [CODE_COLUMN])
        .groupBy("region_name", "calendar_year")
        .agg(
            F.count("*").alias("row_count"),
            *(
                quantiles[index].alias(name)
                for index, name in enumerate(["p10", "p50", "p90"])
            ),
        )
    )


def find_frequent_values(
    df: DataFrame, columns: Sequence[str], least_share: float
) -> DataFrame:
    """Find the values of each string column that occur in at least ``least_share`` of all rows.

    The first pass keeps a fixed number of counters per task, which can produce false positives but
    no false negatives. The second pass computes exact counts for those candidates only.
    """
    candidates = df.freqItems(list(columns), support=least_share / 2).first()
    # Group non-candidate values under null so that each column's counts sum to the total row count.
    candidate_exprs = {
        name: {"key_value": F.when(F.col(name).isin(values), F.col(name))}
        for name, values in zip(columns, candidates)
    }
    return (
        df.select(stack_variants("column_name", candidate_exprs))
        .groupBy("column_name", "key_value")
        .agg(F.count("*").alias("approx_rows"))
        .withColumn(
            "total_rows", F.expr("sum(approx_rows) OVER (PARTITION BY column_name)")
        )
        .filter("key_value IS NOT NULL")
        .filter(F.col("approx_rows") >= least_share * F.col("total_rows"))
    )


def approx_reporting_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store monthly sketches and use them to estimate the number of reporting municipalities."""
    sketches = coverage_sketches(read_input(spark, data_dir, FACTS_TABLE))
    return estimate_coverage_by_period(
        Warehouse.scratch(spark).store("coverage_sketches", sketches)
    )


def approx_share_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distribution of renewable share per region and year."""
    return estimate_share_quantiles(
        read_input(spark, data_dir, FACTS_TABLE),
        read_input(spark, data_dir, MAPPING_TABLE),
    )


def approx_overrepresented_keys(
    spark: SparkSession, data_dir: str, least_share: float = 0.014
) -> DataFrame:
    """Find overrepresented codes and months, e.g. from a producer retry loop or a duplicate append."""
    return find_frequent_values(
        read_input(spark, data_dir, FACTS_TABLE), [CODE_COLUMN, "month"], least_share
    )
