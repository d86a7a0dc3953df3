"""Classify landed HTTP responses and extract their records.

A valid body is ``{"total": ..., "records": [{...}, ...]}``. All parsing runs in the JVM.
"""

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattshed.functions.numbers import parse_count_or_zero, parse_double_or_null
from wattshed.operators.frames import evaluate_once, lowercase_column_names
from wattshed.operators.sizing import repartition_if_small
from wattshed.schemas import (
    CAPACITY_COLUMNS,
    COUNT_COLUMNS,
    RECORD_FIELDS,
    RESPONSES_TABLE,
)
from wattshed.sources.inputs import read_input

HTTP_OK = 200
USABLE_VERDICTS = ("ok", "empty")

# Randomly generated per process so that a response body cannot spoof it.
_END_SENTINEL = uuid.uuid4().hex

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "misfit",
}


def build_string_record_type(fields: Sequence[str]) -> str:
    """Build a struct type that reads only ``fields``, as strings, whether quoted or not."""
    return f"struct<{', '.join(f'{field}: string' for field in fields)}>"


def parse_responses(
    responses: DataFrame, record_type: str = build_string_record_type(["Month"])
) -> DataFrame:
    """Add ``verdict``, ``records``, ``record_count`` and ``announced_total`` to each response.

    The verdict is the first match among ``no_response``, ``http_error``, ``malformed_json``,
    ``missing_records``, ``empty`` and ``ok``. ``records`` and ``record_count`` are null unless it
    is ``empty`` or ``ok``. Array elements that do not match ``record_type`` are null.
    """
    parsed_df = _with_json_parts(repartition_if_small(responses), record_type)
    is_valid_json = (
        f"size(_parts) = 2 AND get(_parts, 1).end_of_body = '{_END_SENTINEL}'"
    )
    with_records_df = parsed_df.selectExpr(
        "*",
        f"coalesce({is_valid_json}, false) AS _is_json",
        f"IF({is_valid_json}, _parts[0].records, NULL) AS records",
        f"""IF({is_valid_json} AND schema_of_variant(_parts[0].total) = 'BIGINT',
               try_cast(_parts[0].total AS bigint), NULL) AS announced_total""",
    ).withColumn("record_count", F.expr("bigint(array_size(array_compact(records)))"))
    verdict_expr = f"""CASE WHEN http_status IS NULL THEN 'no_response'
                       WHEN http_status != {HTTP_OK} THEN 'http_error'
                       WHEN NOT _is_json THEN 'malformed_json'
                       WHEN records IS NULL THEN 'missing_records'
                       WHEN record_count = 0 THEN 'empty'
                       ELSE 'ok' END"""
    return with_records_df.withColumn("verdict", F.expr(verdict_expr)).drop(
        "_parts", "_is_json"
    )


def _with_json_parts(responses: DataFrame, record_type: str) -> DataFrame:
    """Add ``_parts``: the parsed body followed by a sentinel, or null if the body is not JSON.

    Spark's parsers stop after the first value and ignore trailing content. The sentinel is the
    second element only if the body is exactly one JSON value. Bodies are parsed with the declared
    schema; the few that do not match it are reparsed as variants, which distinguishes malformed
    JSON from valid JSON with a different schema.
    """
    # JSON allows duplicate keys. Make variants keep the last value, as ``from_json`` does.
    responses.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    parts_type = f"array<struct<total: variant, records: array<{record_type}>, end_of_body: string>>"
    wrapped_body = F.when(
        F.col("http_status") == HTTP_OK,
        F.concat(
            F.lit('{"parts":['),
            "body",
            F.lit(f',{{"end_of_body":"{_END_SENTINEL}"}}]}}'),
        ),
    )
    parsed_df = responses.withColumn(
        "_declared",
        F.from_json(
            wrapped_body, f"parts {parts_type}, misfit string", _STRICT_JSON_OPTIONS
        ),
    )
    fallback_parts = F.try_variant_get(
        F.try_parse_json("_declared.misfit"), "$.parts", parts_type
    )
    if record_type != "variant":
        fallback_parts = _reparse_from_raw_text(
            fallback_parts, F.col("_declared.misfit"), record_type
        )
    parts = F.when(F.isnull("_declared.misfit"), F.col("_declared.parts")).otherwise(
        fallback_parts
    )
    return evaluate_once(parsed_df, "_parts", parts).drop("_declared")


def _reparse_from_raw_text(
    parts: Column, wrapped_body: Column, record_type: str
) -> Column:
    """Reparse each record in ``parts`` from its raw JSON, since variants turn 101.0 into 101."""

    def reparse_record(record: Column, raw_json: Column) -> Column:
        return F.when(
            record.isNotNull(), F.coalesce(F.from_json(raw_json, record_type), record)
        )

    def reparse_part(part: Column, raw_part: Column) -> Column:
        records = F.zip_with(part.records, raw_part.records, reparse_record)
        return part.withField("records", F.coalesce(records, part.records))

    raw_parts = F.from_json(
        wrapped_body, "parts array<struct<records: array<string>>>"
    ).parts
    return F.zip_with(parts, F.coalesce(raw_parts, F.array()), reparse_part)


def is_usable_response() -> Column:
    """Return a condition that matches valid parsed responses, including empty ones."""
    return F.col("verdict").isin(*USABLE_VERDICTS)


def explode_records(parsed_df: DataFrame, *lineage_columns: str | Column) -> DataFrame:
    """Return one row per non-null ``record``, with lineage columns and zero-based ``position``."""
    exploded_df = parsed_df.select(
        *lineage_columns, F.posexplode("records").alias("position", "record")
    )
    return exploded_df.filter("record IS NOT NULL")


def parse_text_records(
    responses: DataFrame, fields: Sequence[str] = RECORD_FIELDS
) -> DataFrame:
    """Extract the records of usable responses, with lineage columns and ``fields`` as strings."""
    lineage_columns = ("response_id", "fetch_id", "fetched_at")
    records_df = explode_records(
        parse_responses(responses, build_string_record_type(fields)), *lineage_columns
    )
    return records_df.select(*lineage_columns, "position", "record.*")


def coerce_numbers(records_df: DataFrame) -> DataFrame:
    """Convert string records to the fact table's column names and types.

    Non-numeric capacities become null, and non-numeric counts become 0.
    """
    records_df = lowercase_column_names(records_df)
    existing_columns = set(records_df.columns)
    return records_df.withColumns(
        {
            name: parse_double_or_null(name)
            for name in CAPACITY_COLUMNS
            if name in existing_columns
        }
        | {
            name: parse_count_or_zero(name)
            for name in COUNT_COLUMNS
            if name in existing_columns
        }
    )


def parse_typed_records(
    responses: DataFrame, fields: Sequence[str] = RECORD_FIELDS
) -> DataFrame:
    """Return :func:`parse_text_records` output with the fact table's column names and types."""
    return coerce_numbers(parse_text_records(responses, fields))


def landed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all landed records, typed, with their source response and position."""
    return parse_typed_records(read_input(spark, data_dir, RESPONSES_TABLE))
