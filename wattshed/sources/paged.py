"""Full parallel scan of a paginated source.

A page is identified by ``(fetch_id, page_offset)``. A transport supplies the request attempts, and
the scan uses each page's first usable one, so retries and duplicate deliveries have no effect.
"""

import json
import sys
import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import datetime, timezone
from functools import reduce
from http.client import HTTPException
from typing import Protocol
from urllib.error import HTTPError
from urllib.parse import urlencode
from urllib.request import urlopen

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattshed.operators.joins import broadcast_ids_if_small
from wattshed.operators.staging import materialize
from wattshed.quality.fetches import find_uncovered_ranges
from wattshed.schemas import RECORD_FIELDS, RESPONSES_TABLE
from wattshed.sinks.warehouse import Warehouse
from wattshed.sources.inputs import read_input
from wattshed.sources.responses import (
    HTTP_OK,
    coerce_numbers,
    explode_records,
    is_usable_response,
    parse_responses,
    build_string_record_type,
)

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PAGE_KEY = ("fetch_id", "page_offset")
# Sort order of the attempts for a page.
ATTEMPT_ORDER = ("fetched_at", "response_id")

DEFAULT_PAGE_SIZE = 10_000
SORT_OLDEST_FIRST = "Month,MunicipalityNo"
SORT_NEWEST_FIRST = "Month DESC,MunicipalityNo"

# Takes an offset and a limit; returns the status and body, both None if there was no response.
PageRequest = Callable[[int, int], tuple[int | None, str | None]]

# Returns the ``fetch_id`` of every fetch that needs no more pages.
AttemptsReader = Callable[[], DataFrame]

_ATTEMPT_SCHEMA = (
    "offset bigint, attempt int, fetched_at timestamp, http_status int, body string"
)
_RESPONSE_IDS_PER_FETCH = 10**11
# Each batch of recorded pages ends at its start offset multiplied by this factor.
_WAVE_GROWTH_FACTOR = 32
_SMALL_ROW_GROUP_OPTIONS = {
    "parquet.block.size": 8 * 1024 * 1024,
    "parquet.page.size.row.check.min": 1,
}


class Transport(Protocol):
    """Interface for fetching the pages of a source."""

    def attempts(self) -> DataFrame:
        """Return one row per request attempt, using the landed responses schema."""

    def waves(self, get_finished_fetches: AttemptsReader) -> Iterator[DataFrame]:
        """Yield batches of attempts in offset order, skipping finished fetches after batch one."""


@dataclass(frozen=True)
class RecordedTransport:
    """Transport that replays landed responses, including their original retries."""

    responses: DataFrame

    def attempts(self) -> DataFrame:
        """Return the recorded attempts."""
        return self.responses

    def waves(self, get_finished_fetches: AttemptsReader) -> Iterator[DataFrame]:
        """Yield the recorded attempts in exponentially growing offset ranges."""
        end, offset = 1, F.col("page_offset")
        yield self.responses.where(offset < end)
        while True:
            unread_df = self.responses.where(offset >= end)
            remaining_df = unread_df.join(
                get_finished_fetches(), "fetch_id", "left_anti"
            )
            (start,) = remaining_df.agg(F.min(offset)).first()
            if start is None:
                return
            end = start * _WAVE_GROWTH_FACTOR
            yield remaining_df.where(offset < end).select(*self.responses.columns)


@dataclass(frozen=True)
class RetryPolicy:
    """Maximum attempts per page and the initial backoff, which doubles after each failure."""

    attempts: int = 4
    first_pause_seconds: float = 1.0


@dataclass(frozen=True)
class LiveTransport:
    """Transport that requests one fetch's pages on executors, in ``connections`` parallel tasks."""

    spark: SparkSession
    request: PageRequest
    fetch_id: int
    page_size: int = DEFAULT_PAGE_SIZE
    connections: int = 8
    retries: RetryPolicy = RetryPolicy()

    def attempts(self) -> DataFrame:
        """Request the first page, then the remaining pages based on the total it reports."""
        first_page_df, page_count = self._first_page()
        remaining_dfs = [self._request_pages(1, page_count)] if page_count > 1 else []
        return reduce(DataFrame.unionByName, remaining_dfs, first_page_df)

    def waves(self, get_finished_fetches: AttemptsReader) -> Iterator[DataFrame]:
        """Request the first page, then ``connections`` pages at a time until finished."""
        first_page_df, page_count = self._first_page()
        yield first_page_df
        for start in range(1, page_count, self.connections):
            if not get_finished_fetches().isEmpty():
                return
            yield self._request_pages(start, min(start + self.connections, page_count))

    def _first_page(self) -> tuple[DataFrame, int]:
        """Return the first page's attempts and the page count derived from its reported total."""
        first_page_df = self._request_pages(0, 1)
        response = (
            parse_responses(first_page_df)
            .where(is_usable_response())
            .orderBy("page_offset")
        )
        response = response.select("announced_total").first()
        if response is None:
            return first_page_df, 1
        if response.announced_total is None:
            raise ValueError(
                "The source announces no total, so its pages cannot be planned."
            )
        return first_page_df, -(-response.announced_total // self.page_size)

    def _request_pages(self, start: int, end: int) -> DataFrame:
        """Request pages and materialize the responses so later stages never repeat a request."""
        request = self.request
        page_size = self.page_size
        retries = self.retries

        def fetch_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for offset in (batch["id"] * page_size).tolist():
                    yield pd.DataFrame(
                        _fetch_range(request, offset, offset + page_size, retries)
                    )

        pages_df = self.spark.range(
            start, end, numPartitions=min(self.connections, end - start)
        )
        base_response_id = self.fetch_id * _RESPONSE_IDS_PER_FETCH
        return materialize(
            pages_df.mapInPandas(fetch_partition, _ATTEMPT_SCHEMA).selectExpr(
                f"{base_response_id}L + offset * {retries.attempts} + attempt AS response_id",
                f"{self.fetch_id}L AS fetch_id",
                "fetched_at",
                "offset AS page_offset",
                "http_status",
                "body",
            )
        )


def _fetch_range(
    request: PageRequest, offset: int, end: int, retries: RetryPolicy
) -> Iterator[tuple]:
    """Fetch a range of records with retries, yielding one tuple per attempt.

    A source may return fewer records than requested. The remainder is then requested as a separate
    page, until the end of the range or the reported total is reached, or a page has no records.
    """
    while offset < end:
        for attempt in range(retries.attempts):
            if attempt:
                time.sleep(retries.first_pause_seconds * 2 ** (attempt - 1))
            started_at = datetime.now(timezone.utc)
            status, body = request(offset, end - offset)
            yield offset, attempt, started_at, status, body
            if payload := status == HTTP_OK and _parse_usable_body(body):
                break
        if not (payload and payload["records"]):
            return
        offset += len(payload["records"])
        end = (
            min(end, payload["total"])
            if isinstance(payload.get("total"), int)
            else offset
        )


def _parse_usable_body(body: str | None) -> dict | None:
    try:
        # ``int`` raises on NaN and Infinity, which Python accepts but JSON does not.
        payload = json.loads(body or "", parse_constant=int)
    except ValueError:
        return None
    return (
        payload
        if isinstance(payload, dict) and isinstance(payload.get("records"), list)
        else None
    )


@dataclass(frozen=True)
class HttpRequest:
    """HTTP page request. ``sort`` must define a total order, or pages may overlap."""

    url: str
    sort: str = SORT_OLDEST_FIRST
    timeout_seconds: float = 30.0

    def __call__(self, offset: int, limit: int) -> tuple[int | None, str | None]:
        query = urlencode({"offset": offset, "limit": limit, "sort": self.sort})
        separator = "&" if "?" in self.url else "?"
        try:
            with urlopen(
                f"{self.url}{separator}{query}", timeout=self.timeout_seconds
            ) as response:
                return response.status, response.read().decode("utf-8", "replace")
        except HTTPError as error:
            return error.code, error.reason
        except (OSError, HTTPException):
            return None, None


@dataclass(frozen=True)
class PagedScan:
    """Result of a scan: the typed ``records``, and one summary row per page in ``pages``."""

    records: DataFrame
    pages: DataFrame

    @property
    def failed_pages(self) -> DataFrame:
        """Pages with no usable response."""
        return self.pages.where("response_id IS NULL").select(
            *PAGE_KEY, "attempts", "last_verdict"
        )

    @property
    def missing_ranges(self) -> DataFrame:
        """Record ranges within the reported total that no page covers."""
        return find_uncovered_ranges(self.pages)


def first_usable(column: Column | str) -> Column:
    """Aggregate a page's parsed attempts to the value of ``column`` in the first usable one."""
    return F.min_by(column, F.when(is_usable_response(), F.struct(*ATTEMPT_ORDER)))


def scan_pages(transport: Transport) -> PagedScan:
    """Read every page exactly once, using its first usable attempt.

    Each page's response is selected using only metadata columns. Duplicate deliveries are then
    filtered out within their partitions to avoid shuffling the records.
    """
    parsed_df = parse_responses(
        transport.attempts(), build_string_record_type(RECORD_FIELDS)
    )
    attempts_df = materialize(parsed_df.drop("body"))
    response_columns = ("response_id", "record_count", "announced_total")
    pages_df = attempts_df.groupBy(*PAGE_KEY).agg(
        *(first_usable(name).alias(name) for name in response_columns),
        F.count("*").alias("attempts"),
        F.max_by("verdict", F.struct(*ATTEMPT_ORDER)).alias("last_verdict"),
    )
    usable_df = attempts_df.where(is_usable_response())
    duplicate_ids_df = materialize(
        usable_df.select("response_id").subtract(pages_df.select("response_id"))
    )
    deduplicated_df = usable_df.join(
        broadcast_ids_if_small(duplicate_ids_df), "response_id", "left_anti"
    )
    records_df = explode_records(deduplicated_df, *PAGE_KEY).selectExpr(
        *PAGE_KEY, "page_offset + position AS record_no", "record.*"
    )
    return PagedScan(coerce_numbers(records_df), pages_df)


def land_responses(responses: DataFrame, data_dir: str) -> None:
    """Append responses to the landing zone, in row groups that fit in task memory decompressed."""
    writer = responses.write.mode("append").options(**_SMALL_ROW_GROUP_OPTIONS)
    writer.parquet(f"{data_dir}/{RESPONSES_TABLE}.parquet")


def source_paged_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records of all landed pages, deduplicated by page, and store the failed pages."""
    scan = scan_pages(RecordedTransport(read_input(spark, data_dir, RESPONSES_TABLE)))
    Warehouse.scratch(spark).store("failed_pages", scan.failed_pages)
    return scan.records
