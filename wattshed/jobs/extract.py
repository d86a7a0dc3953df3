"""Extract step for all loads: parse the landed responses once and separate the invalid ones."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattshed.functions.dates import month_date
from wattshed.operators.frames import evaluate_once
from wattshed.operators.keys import is_dated_after
from wattshed.operators.staging import materialize, staged
from wattshed.schemas import FACT_COLUMNS, RECORD_FIELDS, RESPONSES_TABLE
from wattshed.sinks.warehouse import Warehouse
from wattshed.sources.fields import explode_record_maps
from wattshed.sources.inputs import read_input
from wattshed.sources.responses import (
    coerce_numbers,
    is_usable_response,
    parse_responses,
    build_string_record_type,
)

QUARANTINED_RESPONSES = "quarantined_responses"

_LINEAGE_COLUMNS = ("response_id", "fetch_id", "fetched_at")
_CLASSIFIED_RESPONSE_COLUMNS = (
    *_LINEAGE_COLUMNS,
    "page_offset",
    "http_status",
    "verdict",
    "body",
)


class UnusableResponseError(ValueError):
    """Raised when a strict load encounters an error response or malformed JSON."""


class EmptyExtractError(ValueError):
    """Raised when a load that would overwrite a table finds no records."""


@dataclass(frozen=True)
class Extract:
    """Extracted ``records`` with lineage columns, and all classified ``responses``."""

    records: DataFrame
    responses: DataFrame


@contextmanager
def extracted(responses: DataFrame, after: date | None = None) -> Iterator[Extract]:
    """Stage the extract for the duration of a ``with`` block.

    Downstream steps read the staged, typed columns instead of parsing the JSON again. Each record
    has a ``month_date``, and each response has the ``newest_date`` of its records. Records dated
    on or before ``after`` are dropped, except those without a code, which may need quarantining.
    """
    classified = _drop_valid_bodies(
        parse_responses(responses, build_string_record_type(RECORD_FIELDS))
    )
    dates = F.transform(
        F.array_distinct("records.Month"), lambda month: month_date(month)
    )
    response_cols = (*_CLASSIFIED_RESPONSE_COLUMNS, "newest_date")
    exploded = classified.withColumn("newest_date", F.array_max(dates)).select(
        *response_cols, F.posexplode_outer("records").alias("position", "record")
    )
    exploded = evaluate_once(exploded, "month_date", month_date("record.Month"))
    include_record = F.isnotnull("record")
    if after is not None:
        has_null_key = F.expr("month_date IS NULL OR record.MunicipalityNo IS NULL")
        include_record &= has_null_key | is_dated_after(after)
    is_first_row = F.expr("coalesce(position, 0) = 0")
    flattened = exploded.filter(include_record | is_first_row).select(
        *response_cols,
        "position",
        include_record.alias("is_wanted"),
        "month_date",
        "record.*",
    )
    with staged(coerce_numbers(flattened)) as staged_df:
        yield Extract(
            staged_df.filter("is_wanted").select(
                *_LINEAGE_COLUMNS, "position", "month_date", *FACT_COLUMNS
            ),
            staged_df.filter(is_first_row).select(*response_cols),
        )


@contextmanager
def extracted_with_all_fields(responses: DataFrame) -> Iterator[Extract]:
    """Stage the extract like :func:`extracted`, with each ``record`` as a map of all its fields."""
    classified = _drop_valid_bodies(parse_responses(responses, "variant"))
    with staged(
        classified.select(*_CLASSIFIED_RESPONSE_COLUMNS, "records")
    ) as staged_df:
        yield Extract(explode_record_maps(staged_df), staged_df.drop("records"))


def validate_responses(responses: DataFrame) -> DataFrame:
    """Return each response with its verdict and record count. Only invalid ones keep their body."""
    classified = _drop_valid_bodies(parse_responses(responses))
    return classified.select(*_CLASSIFIED_RESPONSE_COLUMNS, "record_count")


def _drop_valid_bodies(parsed: DataFrame) -> DataFrame:
    return parsed.withColumn("body", F.when(~is_usable_response(), F.col("body")))


def filter_invalid_responses(classified: DataFrame) -> DataFrame:
    """Return the invalid responses to quarantine, with their body and verdict."""
    return classified.filter(~is_usable_response()).select(
        *_CLASSIFIED_RESPONSE_COLUMNS
    )


def require_valid_responses(classified: DataFrame) -> None:
    """Raise :class:`UnusableResponseError` if any response is invalid."""
    if (
        invalid := filter_invalid_responses(classified)
        .select("response_id", "verdict")
        .first()
    ):
        raise UnusableResponseError(
            f"Response {invalid.response_id} is unusable: {invalid.verdict}"
        )


def quarantine_invalid_responses(
    warehouse: Warehouse, classified: DataFrame, strict: bool = False
) -> None:
    """Quarantine invalid responses or, if ``strict``, raise on them before writing."""
    if strict:
        require_valid_responses(classified)
    warehouse.table(QUARANTINED_RESPONSES).replace(filter_invalid_responses(classified))


def require_records(records: DataFrame) -> DataFrame:
    """Return ``records``, raising if it is empty to avoid overwriting a table with no data."""
    if records.isEmpty():
        raise EmptyExtractError("The extract has no records.")
    return records


def classify_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify responses and quarantine errors and malformed JSON. Empty results are valid."""
    classified = materialize(
        validate_responses(read_input(spark, data_dir, RESPONSES_TABLE))
    )
    quarantine_invalid_responses(Warehouse.scratch(spark), classified)
    return classified.select("response_id", "fetch_id", "verdict", "record_count")
