"""Row-level validation of incoming revisions, routing each to the published or quarantine table."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattshed.functions.capacity import renewable_percentage_or_zero
from wattshed.operators.joins import lookup_join
from wattshed.operators.staging import staged
from wattshed.plans.observations import code_labels
from wattshed.quality.gate import SHARE_RANGE_RULE
from wattshed.quality.rules import NotNull
from wattshed.schemas import (
    ACCEPTED_CODES_TABLE,
    ACCEPTED_REGIONS_TABLE,
    CODE_COLUMN,
    MAPPING_TABLE,
    REVISIONS_TABLE,
)
from wattshed.sinks.warehouse import Warehouse
from wattshed.sources.inputs import read_input, stream_input
from wattshed.streaming.runner import run_available_now

# Output table name for each destination.
DESTINATION_TABLES = {
    "published": "published_revisions",
    "quarantine": "failed_revisions",
}

_ROUTED_SCHEMA = (
    f"revision_id bigint, month string, {CODE_COLUMN} string, region_name string, "
    "renewable_percentage double, failed_rules array<string>, destination string"
)


@dataclass(frozen=True)
class Lookups:
    """Lookup tables used to validate incoming rows."""

    mapping: DataFrame
    accepted_codes: DataFrame
    accepted_regions: DataFrame

    def by_code(self) -> DataFrame:
        """Combine the lookup tables into one keyed by code, so each batch needs only one lookup join."""
        regions = lookup_join(
            code_labels(self.mapping, "region_name"),
            self.accepted_regions.selectExpr(
                "region_name", "true AS region_accepted"
            ).distinct(),
            ["region_name"],
        )
        codes = (
            self.accepted_codes.toDF(CODE_COLUMN)
            .distinct()
            .withColumn("code_accepted", F.lit(True))
        )
        return regions.join(codes, CODE_COLUMN, "full")


def validate_rows(revisions: DataFrame, code_lookup: DataFrame) -> DataFrame:
    """Return one row per revision with its region, renewable share, ``failed_rules`` and ``destination``."""
    renewable_share = renewable_percentage_or_zero().alias("renewable_percentage")
    enriched = lookup_join(
        revisions.select("revision_id", "month", CODE_COLUMN, renewable_share),
        code_lookup,
        [CODE_COLUMN],
    )
    failure_conditions = {
        "code_null": NotNull(CODE_COLUMN).fails(),
        "code_not_accepted": F.isnotnull(CODE_COLUMN) & F.isnull("code_accepted"),
        "month_null": NotNull("month").fails(),
        "region_null": NotNull("region_name").fails(),
        "region_not_accepted": F.isnotnull("region_name") & F.isnull("region_accepted"),
        "share_out_of_range": SHARE_RANGE_RULE.fails(),
    }
    failed_rules = F.array_compact(
        F.array(
            *(F.when(condition, name) for name, condition in failure_conditions.items())
        )
    )
    return (
        enriched.distinct()
        .withColumn("failed_rules", failed_rules)
        .withColumn(
            "destination",
            F.expr("IF(size(failed_rules) = 0, 'published', 'quarantine')"),
        )
        .drop("code_accepted", "region_accepted")
    )


def route_revisions(
    warehouse: Warehouse, revisions: DataFrame, lookups: Lookups
) -> DataFrame:
    """Append each revision to either the published or the quarantine table, and return their union.

    Revisions already in either table are skipped. This keeps the writes idempotent on duplicate
    delivery and when retrying a batch that failed between its two writes.
    """
    tables = {
        destination: warehouse.table(name, _ROUTED_SCHEMA)
        for destination, name in DESTINATION_TABLES.items()
    }

    def read_routed_revisions() -> DataFrame:
        return tables["published"].read().union(tables["quarantine"].read())

    with staged(lookups.by_code()) as code_lookup:

        def route_batch(batch: DataFrame, _batch_id: int) -> None:
            with staged(validate_rows(batch, code_lookup)) as validated:
                # Filter on the batch's ID range so Parquet predicate pushdown skips most stored data.
                id_range = validated.agg(
                    F.min("revision_id"), F.max("revision_id")
                ).first()
                existing_rows = read_routed_revisions().filter(
                    F.col("revision_id").between(*id_range)
                )
                new_rows = validated.join(existing_rows, "revision_id", "left_anti")
                for destination, table in tables.items():
                    table.append_if_any(
                        new_rows.filter(F.col("destination") == destination)
                    )

        run_available_now(revisions, warehouse, "revision_routing", route_batch)
    return read_routed_revisions()


def stream_enrich_and_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the revision stream and return each revision with its destination and failed rules."""
    table_names = (MAPPING_TABLE, ACCEPTED_CODES_TABLE, ACCEPTED_REGIONS_TABLE)
    lookups = Lookups(*(read_input(spark, data_dir, name) for name in table_names))
    revisions = stream_input(spark, data_dir, REVISIONS_TABLE)
    return route_revisions(Warehouse.scratch(spark), revisions, lookups)
