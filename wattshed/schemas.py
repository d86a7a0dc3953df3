"""Names and schemas of the input tables."""

FACTS_TABLE = "capacity_per_municipality"
RESPONSES_TABLE = "api_responses"
REVISIONS_TABLE = "capacity_revisions"
RUN_LOG_TABLE = "run_log"
MAPPING_TABLE = "municipality_region_mapping"
EDITIONS_TABLE = "mapping_editions"
SEED_FILES_TABLE = "mapping_csv_files"
PAGES_TABLE = "municipality_pages"
ACCEPTED_CODES_TABLE = "accepted_codes"
ACCEPTED_REGIONS_TABLE = "accepted_regions"

# Source field names in their original case. The fact table uses the same names in lowercase.
KEY_FIELDS = ("Month", "MunicipalityNo")
THERMAL_FIELDS = ("CapacityGe100MW", "CapacityLt100MW")
RENEWABLE_FIELDS = ("OffshoreWindCapacity", "OnshoreWindCapacity", "SolarPowerCapacity")
COUNT_FIELDS = (
    "NumberGenerationUnitsGe100MW",
    "NumberGenerationUnitsLt100MW",
    "NumberOffshoreWindGenerators",
    "NumberOnshoreWindGenerators",
    "NumberSolarPanels",
)
CAPACITY_FIELDS = THERMAL_FIELDS + RENEWABLE_FIELDS
RECORD_FIELDS = KEY_FIELDS + CAPACITY_FIELDS + COUNT_FIELDS

CODE_COLUMN = "municipalityno"
THERMAL_COLUMNS = tuple(field.lower() for field in THERMAL_FIELDS)
RENEWABLE_COLUMNS = tuple(field.lower() for field in RENEWABLE_FIELDS)
CAPACITY_COLUMNS = THERMAL_COLUMNS + RENEWABLE_COLUMNS
COUNT_COLUMNS = tuple(field.lower() for field in COUNT_FIELDS)
FACT_COLUMNS = ("month", CODE_COLUMN, *CAPACITY_COLUMNS, *COUNT_COLUMNS)

# Natural key of a fact: the municipality code and the date prefix of the month string.
FACT_KEY = (CODE_COLUMN, "month_date")

MAPPING_COLUMNS = (
    "municipality_code",
    "municipality_name",
    "municipality_name_danish",
    "region_code",
    "region_name",
    "region_name_danish",
)
MAPPING_ATTRIBUTES = MAPPING_COLUMNS[1:]

FACT_SCHEMA = ", ".join(
    ["month string", f"{CODE_COLUMN} string"]
    + [f"{name} double" for name in CAPACITY_COLUMNS]
    + [f"{name} bigint" for name in COUNT_COLUMNS]
)
MAPPING_SCHEMA = ", ".join(f"{name} string" for name in MAPPING_COLUMNS)

SCHEMAS = {
    FACTS_TABLE: FACT_SCHEMA,
    RESPONSES_TABLE: (
        "response_id bigint, fetch_id bigint, fetched_at timestamp, page_offset bigint, "
        "http_status int, body string"
    ),
    REVISIONS_TABLE: f"revision_id bigint, published_at timestamp, received_at timestamp, {FACT_SCHEMA}",
    RUN_LOG_TABLE: (
        "pipeline_name string, last_run_timestamp timestamp, last_processed_date date, "
        "rows_loaded bigint, updated_at timestamp"
    ),
    MAPPING_TABLE: MAPPING_SCHEMA,
    EDITIONS_TABLE: f"edition_date date, {MAPPING_SCHEMA}",
    SEED_FILES_TABLE: "file_id bigint, file_name string, csv_text string",
    PAGES_TABLE: "page_id bigint, url string, html string",
    ACCEPTED_CODES_TABLE: "municipality_code string",
    ACCEPTED_REGIONS_TABLE: "region_code string, region_name string, region_name_danish string",
}
