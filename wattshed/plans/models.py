"""The two stored models: enriched fact rows and all-time totals per municipality."""

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattshed.functions.capacity import (
    renewable_mw,
    renewable_percentage_or_zero,
    thermal_mw,
    round_two_decimals,
)
from wattshed.functions.dates import format_iso_date
from wattshed.operators.joins import many_to_many_left_join
from wattshed.operators.keys import with_month_date
from wattshed.operators.ordering import sort_with_salt
from wattshed.schemas import (
    CAPACITY_COLUMNS,
    CODE_COLUMN,
    COUNT_COLUMNS,
    FACTS_TABLE,
    MAPPING_TABLE,
    RENEWABLE_COLUMNS,
    THERMAL_COLUMNS,
)
from wattshed.sinks.warehouse import Warehouse
from wattshed.sources.inputs import register_inputs, read_input

ENRICHED_TABLE = "enriched_capacity"
TOTALS_TABLE = "renewable_by_municipality"

NAME_COLUMNS = (
    "municipality_name",
    "municipality_name_danish",
    "region_name",
    "region_name_danish",
)


def with_mapping_names(facts: DataFrame, mapping: DataFrame) -> DataFrame:
    """Left join the mapping's name columns. Duplicate codes in the mapping fan out fact rows."""
    name_lookup = mapping.select(
        F.col("municipality_code").alias(CODE_COLUMN), *NAME_COLUMNS
    )
    return many_to_many_left_join(facts, name_lookup, [CODE_COLUMN])


def with_capacity_totals(facts: DataFrame) -> DataFrame:
    """Add each row's total thermal and renewable capacity."""
    return facts.withColumns(
        {
            "total_thermal_capacity_mw": thermal_mw(),
            "total_renewable_capacity_mw": renewable_mw(),
        }
    )


def with_renewable_share(facts: DataFrame) -> DataFrame:
    """Add each row's capacity totals and renewable share."""
    return with_capacity_totals(facts).withColumn(
        "renewable_percentage", renewable_percentage_or_zero()
    )


def enrich(
    facts: DataFrame, mapping: DataFrame, carried: Sequence[str] = ()
) -> DataFrame:
    """Add names, totals and renewable share to facts, passing ``carried`` columns through last."""
    return with_renewable_share(with_mapping_names(facts, mapping)).select(
        "month",
        CODE_COLUMN,
        *NAME_COLUMNS,
        *CAPACITY_COLUMNS,
        *COUNT_COLUMNS,
        "total_thermal_capacity_mw",
        "total_renewable_capacity_mw",
        "renewable_percentage",
        *carried,
    )


def compute_municipality_totals(facts: DataFrame) -> DataFrame:
    """Sum capacities per code and compute the renewable share of those sums.

    The sums are in MW-months. A row with a null thermal value counts toward renewable capacity
    but not toward the denominator, so the share can exceed 100.
    """
    # max() on a string column would make Spark sort every row. Among strings with the same
    # suffix, the max date identifies the max string, so pre-aggregate to a few rows per code.
    month_suffix = F.expr(
        "nvl2(month_date, substring(month, 11), month) AS rest_of_text"
    )
    partial_totals = (
        with_month_date(facts)
        .groupBy(CODE_COLUMN, F.isnull("month_date"), month_suffix)
        .agg(
            F.max("month_date").alias("month_date"),
            F.sum(renewable_mw()).alias("renewable"),
            F.sum(thermal_mw()).alias("thermal"),
            F.sum(F.expr(" + ".join(RENEWABLE_COLUMNS + THERMAL_COLUMNS))).alias(
                "total"
            ),
        )
    )
    month = F.concat(
        F.coalesce(format_iso_date("month_date"), F.lit("")), "rest_of_text"
    )
    share = F.try_divide(F.sum("renewable"), F.sum("total")) * 100
    return partial_totals.groupBy(CODE_COLUMN).agg(
        F.max(month).alias("latest_month"),
        F.sum("renewable").alias("total_renewable_mw"),
        F.sum("thermal").alias("total_thermal_mw"),
        round_two_decimals(share).alias("renewable_percentage"),
    )


def sort_by_month_desc(enriched: DataFrame) -> DataFrame:
    """Sort for display, newest month first. Stored tables are unordered, so writes skip this."""
    return sort_with_salt(
        enriched, F.desc_nulls_last("month"), "region_name", "municipality_name"
    )


def sort_by_share_desc(totals: DataFrame) -> DataFrame:
    """Sort municipality totals for display, highest renewable share first."""
    return totals.orderBy(F.desc_nulls_last("renewable_percentage"), CODE_COLUMN)


MODELS: dict[str, Callable[[Warehouse], DataFrame]] = {
    ENRICHED_TABLE: lambda warehouse: enrich(
        warehouse.read(FACTS_TABLE), warehouse.read(MAPPING_TABLE)
    ),
    TOTALS_TABLE: lambda warehouse: compute_municipality_totals(
        warehouse.read(FACTS_TABLE)
    ),
}


def rebuild_models(
    warehouse: Warehouse, model_names: Iterable[str] = tuple(MODELS)
) -> None:
    """Rebuild and overwrite the given models from the facts and mapping in the same namespace."""
    for name in model_names:
        warehouse.store(name, MODELS[name](warehouse))


def read_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the enriched model from the input tables without storing it."""
    return enrich(
        read_input(spark, data_dir, FACTS_TABLE),
        read_input(spark, data_dir, MAPPING_TABLE),
    )


def enriched_capacity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the enriched model and return it, newest month first."""
    warehouse = Warehouse.scratch(spark)
    register_inputs(warehouse, data_dir, FACTS_TABLE, MAPPING_TABLE)
    rebuild_models(warehouse, [ENRICHED_TABLE])
    return sort_by_month_desc(warehouse.read(ENRICHED_TABLE))


def renewable_by_municipality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the totals per municipality and return them, highest renewable share first."""
    warehouse = Warehouse.scratch(spark)
    register_inputs(warehouse, data_dir, FACTS_TABLE)
    rebuild_models(warehouse, [TOTALS_TABLE])
    return sort_by_share_desc(warehouse.read(TOTALS_TABLE))
