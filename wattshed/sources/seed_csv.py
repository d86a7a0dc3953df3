"""Read and write the municipality dimension as UTF-8 CSV files with a header (RFC 4180)."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattshed.operators.frames import evaluate_once
from wattshed.operators.sizing import repartition_if_small
from wattshed.schemas import MAPPING_COLUMNS, MAPPING_SCHEMA

# A field is an optional quoted part followed by anything up to a comma or line ending. Possessive
# quantifiers keep matching linear and prevent stack overflows on long fields.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"?+)?+(?:[^,\r\n]++|\r(?!\n))*+'
_RECORD_PATTERN = rf"({_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+)(?:\r?\n|\z)"
_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_seed_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each CSV file as one row. The file path is its ID and so determines the file order."""
    files_df = spark.read.text(path, wholetext=True)
    return files_df.selectExpr("_metadata.file_path AS file_id", "value AS csv_text")


def parse_seed_records(files_df: DataFrame) -> DataFrame:
    """Parse ``csv_text`` into one row per data record, with its lineage and raw ``record``.

    A record is ``accepted`` if it has exactly the mapping's six fields; otherwise those columns
    are null. Spark's CSV reader exposes neither a record's position nor its field count,
    so records and fields are extracted with regular expressions.
    """
    csv_text = F.regexp_replace("csv_text", f"^{_BYTE_ORDER_MARK}", "")
    raw_records = F.array_remove(
        F.regexp_extract_all(csv_text, F.lit(_RECORD_PATTERN)), ""
    )
    records_df = (
        repartition_if_small(files_df)
        .select("file_id", F.posexplode(raw_records).alias("row_no", "record"))
        .filter("row_no > 0")
    )
    fields = F.regexp_extract_all(
        F.concat(F.lit(","), "record"), F.lit(f",({_FIELD_PATTERN})")
    )
    is_accepted = F.size("fields") == len(MAPPING_COLUMNS)
    return evaluate_once(records_df, "fields", fields).select(
        "file_id",
        F.col("row_no").cast("bigint"),
        F.size("fields").alias("field_count"),
        is_accepted.alias("accepted"),
        *(
            F.when(is_accepted, _parse_field_value(F.get("fields", index))).alias(name)
            for index, name in enumerate(MAPPING_COLUMNS)
        ),
        "record",
    )


def _parse_field_value(field: Column) -> Column:
    unquoted = F.regexp_replace(field, r'^"|"\z', "")
    unescaped = F.replace(unquoted, F.lit('""'), F.lit('"'))
    return F.nullif(
        F.when(field.startswith('"'), unescaped).otherwise(field), F.lit("")
    )


def write_seed(mapping_df: DataFrame, path: str) -> None:
    """Write a mapping to a new directory of CSV files with headers, key column first."""
    mapping_df.select(*MAPPING_COLUMNS).write.options(**_CSV_OPTIONS).csv(path)


def read_seed(spark: SparkSession, path: str) -> DataFrame:
    """Read well-formed seed files as six string columns, preserving leading zeros in codes."""
    reader = spark.read.schema(MAPPING_SCHEMA).options(**_CSV_OPTIONS)
    return reader.csv(path, multiLine=True, mode="FAILFAST")
