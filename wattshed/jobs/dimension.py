"""Maintain the municipality dimension: scrape it, seed it from CSV, and upsert changes."""

import logging
import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattshed.operators.frames import alias_columns
from wattshed.operators.joins import lookup_join
from wattshed.operators.staging import materialize, staged
from wattshed.operators.winners import last_per_key, min_row_per_key
from wattshed.plans.models import ENRICHED_TABLE, rebuild_models
from wattshed.schemas import (
    ACCEPTED_REGIONS_TABLE,
    FACTS_TABLE,
    MAPPING_TABLE,
    MAPPING_ATTRIBUTES,
    MAPPING_COLUMNS,
    MAPPING_SCHEMA,
    PAGES_TABLE,
    SEED_FILES_TABLE,
)
from wattshed.sinks.warehouse import Warehouse
from wattshed.sources.html_tables import parse_page_grids, table_rows
from wattshed.sources.inputs import register_inputs, read_input
from wattshed.sources.seed_csv import read_seed, parse_seed_records, write_seed

SKIPPED_PAGES = "skipped_pages"
QUARANTINED_SEED_RECORDS = "quarantined_seed_records"

# Source header in a page's municipality table for each mapping column.
LIST_HEADERS = {
    "municipality_code": "Code",
    "municipality_name": "Municipality",
    "municipality_name_danish": "Danish name",
    "region_name": "Region",
}

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Seed:
    """A directory of seed CSV files and the rows read back from it."""

    location: str
    rows: DataFrame


def extract_municipality_listings(grids: DataFrame) -> DataFrame:
    """Extract rows from valid page tables as mapping columns, with page ID and row number."""
    columns = {
        name: F.get("cells", F.array_position("header", header).cast("int") - 1)
        for name, header in LIST_HEADERS.items()
    }
    valid_rows = table_rows(grids).filter(_has_list_headers(F.col("header")))
    return valid_rows.select("page_id", "row_no", *alias_columns(columns))


def skipped_pages(grids: DataFrame) -> DataFrame:
    """Return the pages that have no valid municipality table, with the reason."""
    reason = F.when(F.isnull("grid"), "no_table").otherwise("missing_header")
    invalid_pages = grids.filter(~_has_list_headers(F.get("grid", 0)))
    return invalid_pages.select("page_id", "url", reason.alias("reason"))


def _has_list_headers(header: Column) -> Column:
    return F.array_size(
        F.array_except(F.lit(list(LIST_HEADERS.values())), header)
    ).eqNullSafe(0)


def deduplicate_listings(listings: DataFrame, source_col: str) -> DataFrame:
    """Keep the last row per code, ordered by ``source_col`` then ``row_no``. Drop null codes."""
    with_code = listings.filter("municipality_code IS NOT NULL")
    return last_per_key(with_code, ["municipality_code"], [source_col, "row_no"])


def export_seed(warehouse: Warehouse, mapping: DataFrame) -> Seed:
    """Write a mapping to a new seed directory in the warehouse and read it back."""
    location = f"{warehouse.folder.location}/_seeds/{uuid.uuid4().hex}"
    write_seed(mapping, location)
    logger.info("Wrote the seed to %s", location)
    return Seed(location, read_seed(warehouse.spark, location))


def scrape_seed(warehouse: Warehouse, pages: DataFrame, regions: DataFrame) -> Seed:
    """Scrape municipalities from the pages into a new seed, and record the skipped pages."""
    with staged(parse_page_grids(pages)) as grids:
        warehouse.store(SKIPPED_PAGES, skipped_pages(grids))
        municipalities = deduplicate_listings(
            extract_municipality_listings(grids), "page_id"
        )
        return export_seed(
            warehouse, lookup_join(municipalities, regions, ["region_name"])
        )


def load_seed(warehouse: Warehouse, seed_files: DataFrame) -> DataFrame:
    """Overwrite the mapping with the well-formed seed records, and return all records."""
    records = materialize(parse_seed_records(seed_files))
    _quarantine_seed_records(warehouse, records.filter("NOT accepted"))
    warehouse.store(MAPPING_TABLE, records.filter("accepted").select(*MAPPING_COLUMNS))
    return records.drop("record")


def bootstrap_mapping(warehouse: Warehouse, data_dir: str) -> None:
    """Initialize the mapping table from the input if it does not exist in the warehouse."""
    if not warehouse.table(MAPPING_TABLE).exists():
        warehouse.store(
            MAPPING_TABLE, read_input(warehouse.spark, data_dir, MAPPING_TABLE)
        )


def merge_seed(warehouse: Warehouse, seed_files: DataFrame) -> DataFrame:
    """Upsert seed files into the mapping, keeping one row per code, and return the changes."""
    table = warehouse.table(MAPPING_TABLE, MAPPING_SCHEMA)
    with staged(parse_seed_records(seed_files)) as records:
        _quarantine_seed_records(warehouse, records.filter("municipality_code IS NULL"))
        listings = records.select("file_id", "row_no", *MAPPING_COLUMNS)
        seed_rows = deduplicate_listings(listings, "file_id")
        changes = materialize(_diff_dimension(table.read(), seed_rows))
    table.replace(changes.select(*MAPPING_COLUMNS))
    return changes


def _diff_dimension(mapping: DataFrame, seed_rows: DataFrame) -> DataFrame:
    join_key = "municipality_code"
    attributes = F.struct(*MAPPING_ATTRIBUTES)
    existing_rows = min_row_per_key(mapping.filter(F.isnotnull(join_key)), [join_key])
    change_kind = """CASE WHEN stored IS NULL THEN 'inserted'
                          WHEN seeded IS NULL THEN 'retained'
                          WHEN stored = seeded THEN 'unchanged'
                          ELSE 'updated' END"""
    return (
        existing_rows.select(join_key, attributes.alias("stored"))
        .join(seed_rows.select(join_key, attributes.alias("seeded")), join_key, "full")
        .withColumn("merged", F.coalesce("seeded", "stored"))
        .selectExpr(
            join_key,
            "merged.*",
            f"{change_kind} AS change_kind",
            "stored.region_name AS previous_region_name",
        )
    )


def _quarantine_seed_records(warehouse: Warehouse, records: DataFrame) -> None:
    reason = "IF(accepted, 'no_code', 'wrong_field_count') AS reason"
    rejected = records.selectExpr("file_id", "row_no", "field_count", "record", reason)
    warehouse.store(QUARANTINED_SEED_RECORDS, rejected)


def build_municipality_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scrape the web pages into a seed CSV with one row per code, and read it back."""
    pages = read_input(spark, data_dir, PAGES_TABLE)
    regions = read_input(spark, data_dir, ACCEPTED_REGIONS_TABLE)
    return scrape_seed(Warehouse.scratch(spark), pages, regions).rows


def page_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all municipality rows on the web pages, before deduplication."""
    return extract_municipality_listings(
        parse_page_grids(read_input(spark, data_dir, PAGES_TABLE))
    )


def exported_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the stored mapping as seed CSV files for manual editing, and read them back."""
    return export_seed(
        Warehouse.scratch(spark), read_input(spark, data_dir, MAPPING_TABLE)
    ).rows


def source_csv_seed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the seed files and return all records with their lineage, flagging malformed ones."""
    return load_seed(
        Warehouse.scratch(spark), read_input(spark, data_dir, SEED_FILES_TABLE)
    )


def seed_and_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the seed files as the mapping, then build and return the enriched model."""
    warehouse = Warehouse.scratch(spark)
    load_seed(warehouse, read_input(spark, data_dir, SEED_FILES_TABLE))
    register_inputs(warehouse, data_dir, FACTS_TABLE)
    rebuild_models(warehouse, [ENRICHED_TABLE])
    return warehouse.read(ENRICHED_TABLE)


def upsert_dimension_from_seed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the seed files into a copy of the mapping, and return the change for each code."""
    warehouse = Warehouse.scratch(spark)
    bootstrap_mapping(warehouse, data_dir)
    return merge_seed(warehouse, read_input(spark, data_dir, SEED_FILES_TABLE))
