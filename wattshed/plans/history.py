"""Point-in-time history of capacity revisions and the municipality dimension."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattshed.functions.capacity import (
    rounded_percentage,
    renewable_mw,
    thermal_mw,
    total_mw,
)
from wattshed.operators.components import connected_components
from wattshed.operators.joins import lookup_join
from wattshed.operators.keys import filter_valid_keys, with_month_date
from wattshed.operators.ordering import RunningAggregate, with_running_aggregates
from wattshed.operators.staging import materialize
from wattshed.operators.winners import last_per_key, min_row_per_key
from wattshed.plans.models import with_capacity_totals
from wattshed.plans.observations import read_observations
from wattshed.schemas import (
    CODE_COLUMN,
    EDITIONS_TABLE,
    FACT_KEY,
    FACTS_TABLE,
    MAPPING_ATTRIBUTES,
    MAPPING_COLUMNS,
    REVISIONS_TABLE,
)
from wattshed.sinks.warehouse import Warehouse
from wattshed.sources.inputs import read_input


def build_revision_versions(revisions: DataFrame) -> DataFrame:
    """Convert each key's revisions into consecutive validity intervals, in publication order."""
    deduplicated = (
        filter_valid_keys(revisions)
        .groupBy(*FACT_KEY, F.col("published_at").alias("valid_from"))
        .agg(
            F.max("revision_id").alias("revision_id"),
            F.max_by(total_mw(), "revision_id").alias("total_mw"),
        )
    )
    versions = with_running_aggregates(
        deduplicated,
        keys=FACT_KEY,
        order=["valid_from"],
        earlier=RunningAggregate("sum", F.lit(1)),
        previous=RunningAggregate("max", F.struct("valid_from", "total_mw")),
        valid_to=RunningAggregate("min", F.col("valid_from"), ahead=True),
    )
    return versions.selectExpr(
        *FACT_KEY,
        "int(earlier + 1) AS version_no",
        "revision_id",
        "valid_from",
        "valid_to",
        "total_mw",
        "previous.total_mw AS previous_total_mw",
    )


def _build_edition_calendar(editions: DataFrame) -> DataFrame:
    """Pair each ``edition_date`` with its ``next_edition``. Yields at most one row per day."""
    edition_dates = editions.select("edition_date").distinct()
    date_window = Window.orderBy("edition_date")
    return edition_dates.withColumn(
        "next_edition", F.lead("edition_date").over(date_window)
    )


def _deduplicate_editions(editions: DataFrame) -> DataFrame:
    """Drop null codes and keep one row per edition and code."""
    valid_editions = editions.filter("municipality_code IS NOT NULL")
    return min_row_per_key(valid_editions, ["edition_date", "municipality_code"])


def build_dimension_versions(editions: DataFrame) -> DataFrame:
    """Build SCD Type 2 rows: one per code and run of consecutive editions with equal attributes."""
    edition_rows = _deduplicate_editions(editions).join(
        F.broadcast(_build_edition_calendar(editions)), "edition_date"
    )
    code_window = Window.partitionBy("municipality_code").orderBy("edition_date")
    expected_row = F.lag(
        F.struct(F.col("next_edition").alias("edition_date"), *MAPPING_ATTRIBUTES)
    )
    is_same_version = expected_row.over(code_window).eqNullSafe(
        F.struct("edition_date", *MAPPING_ATTRIBUTES)
    )
    return (
        edition_rows.withColumn("starts_version", ~is_same_version)
        .withColumn(
            "version_no", F.count_if("starts_version").over(code_window).cast("int")
        )
        .groupBy(*MAPPING_COLUMNS, "version_no")
        .agg(
            F.min("edition_date").alias("valid_from"),
            F.max_by("next_edition", "edition_date").alias("valid_to"),
        )
        .select(*MAPPING_COLUMNS, "valid_from", "valid_to", "version_no")
    )


def enrich_as_of(facts: DataFrame, editions: DataFrame) -> DataFrame:
    """Enrich each fact row with the name and region from the edition in effect on its date.

    Exploding the editions to one row per day between the first and last edition turns this
    as-of join into two equi-joins, the first against a small lookup of one row per day.
    """
    last_day = F.coalesce(F.date_sub("next_edition", 1), "edition_date")
    edition_by_day = _build_edition_calendar(editions).select(
        F.explode(F.sequence("edition_date", last_day)).alias("day"), "edition_date"
    )
    latest_edition_date = editions.select(F.max("edition_date")).scalar()
    facts_with_edition = (
        with_month_date(with_capacity_totals(facts))
        .withColumn(
            "day",
            F.when(
                F.isnotnull("month_date"), F.least("month_date", latest_edition_date)
            ),
        )
        .join(F.broadcast(edition_by_day), "day", "left")
    )
    name_lookup = _deduplicate_editions(editions).selectExpr(
        "edition_date",
        f"municipality_code AS {CODE_COLUMN}",
        "municipality_name",
        "region_name",
    )
    return lookup_join(
        facts_with_edition, name_lookup, ["edition_date", CODE_COLUMN]
    ).select(
        "month",
        CODE_COLUMN,
        "edition_date",
        "municipality_name",
        "region_name",
        "total_thermal_capacity_mw",
        "total_renewable_capacity_mw",
    )


def build_code_lineages(editions: DataFrame, facts: DataFrame) -> DataFrame:
    """Group codes into lineages: connected components of shared Danish names across editions."""
    code_names = materialize(
        editions.filter("municipality_code IS NOT NULL")
        .selectExpr(
            "municipality_code",
            "nullif(lower(trim(municipality_name_danish)), '') AS name",
        )
        .distinct()
    )
    # Linking each code to the minimum code for its name connects them with one edge per code.
    min_codes = code_names.groupBy("name").agg(
        F.min("municipality_code").alias("least_code")
    )
    edges = lookup_join(code_names, min_codes, ["name"], "inner").drop("name")
    components = connected_components(edges).toDF("municipality_code", "root")
    fact_counts = facts.groupBy(F.col(CODE_COLUMN).alias("municipality_code")).count()
    members = materialize(
        code_names.select("municipality_code")
        .distinct()
        .join(components, "municipality_code", "left")
        .join(fact_counts, "municipality_code", "left")
        .selectExpr(
            "municipality_code",
            "coalesce(root, municipality_code) AS lineage_code",
            "coalesce(count, 0) AS fact_rows",
        )
    )
    lineage_stats = members.groupBy("lineage_code").agg(
        F.count("*").alias("lineage_size"),
        F.sum("fact_rows").alias("lineage_fact_rows"),
    )
    return lookup_join(members.drop("fact_rows"), lineage_stats, ["lineage_code"])


def build_lineage_series(observations: DataFrame, lineages: DataFrame) -> DataFrame:
    """Build one monthly series per lineage, spanning its code changes.

    When an old and a new code overlap in a month they describe the same plants, so only the
    code that started reporting later is kept. A code with no lineage forms its own lineage.
    """
    first_month = (
        F.min("month_start").over(Window.partitionBy(CODE_COLUMN)).alias("since")
    )
    lineage_lookup = lineages.select(
        F.col("municipality_code").alias(CODE_COLUMN), "lineage_code"
    )
    lineage_observations = observations.join(
        lineage_lookup, CODE_COLUMN, "left"
    ).select(
        F.coalesce("lineage_code", CODE_COLUMN).alias("lineage_code"),
        "month_start",
        CODE_COLUMN,
        renewable_mw().alias("renewable_mw"),
        thermal_mw().alias("thermal_mw"),
        rounded_percentage(renewable_mw(), total_mw()).alias("renewable_percentage"),
        first_month,
    )
    return last_per_key(
        lineage_observations, ["lineage_code", "month_start"], ["since", CODE_COLUMN]
    ).drop("since")


def revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the revision feed as a versioned history for point-in-time queries."""
    return build_revision_versions(read_input(spark, data_dir, REVISIONS_TABLE))


def dimension_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return the slowly changing dimension built from the mapping's editions."""
    versions = build_dimension_versions(read_input(spark, data_dir, EDITIONS_TABLE))
    return Warehouse.scratch(spark).store("municipality_history", versions)


def enrich_as_of_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich facts with the mapping as of their month, including retired and reassigned codes."""
    return enrich_as_of(
        read_input(spark, data_dir, FACTS_TABLE),
        read_input(spark, data_dir, EDITIONS_TABLE),
    )


def link_renumbered_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link all codes a municipality has used so its history can be queried as one series."""
    return build_code_lineages(
        read_input(spark, data_dir, EDITIONS_TABLE),
        read_input(spark, data_dir, FACTS_TABLE),
    )


def lineage_capacity_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each municipality's monthly capacity and renewable share across code changes."""
    lineages = link_renumbered_codes(spark, data_dir)
    return build_lineage_series(read_observations(spark, data_dir), lineages)
