"""Tests for scanning a paginated source. The service is stubbed, so no network is used."""

import io
import json
from datetime import date
from unittest import mock
from urllib.error import HTTPError

import pytest

from tests.builders import (
    row_multiset,
    body,
    make_df,
    get_query_plan,
    record,
    make_response,
)
from wattshed.jobs.fetching import fetch_increment
from wattshed.schemas import RESPONSES_TABLE
from wattshed.sources import paged
from wattshed.sources.inputs import read_input
from wattshed.sources.paged import (
    HttpRequest,
    LiveTransport,
    RecordedTransport,
    RetryPolicy,
    scan_pages,
)
from wattshed.sources.responses import parse_typed_records

NO_DELAY_RETRIES = RetryPolicy(attempts=3, first_pause_seconds=0)


def test_live_scan_retries_and_reports_pages_that_exhaust_retries(spark):
    requested_offsets = set()

    def fake_service(offset: int, limit: int):
        is_first_attempt = offset not in requested_offsets
        requested_offsets.add(offset)
        if offset == 8:
            return None, None
        if is_first_attempt and offset < 8:
            return (503, "busy") if offset else (200, '{"records": [{"Muni')
        records = [{"MunicipalityNo": code} for code in range(14)][
            offset : offset + limit
        ]
        return 200, json.dumps({"total": 14, "records": records})

    scan = scan_pages(
        LiveTransport(spark, fake_service, 7, page_size=4, retries=NO_DELAY_RETRIES)
    )
    records_df = scan.records.select("fetch_id", "record_no", "municipalityno")
    assert row_multiset(records_df) == {
        (7, number, str(number)): 1 for number in [*range(8), 12, 13]
    }
    assert row_multiset(scan.failed_pages) == {(7, 8, 3, "no_response"): 1}
    assert row_multiset(scan.missing_ranges) == {(7, 8, 4): 1}


@pytest.mark.parametrize(("served", "missing"), [(10, {}), (7, {(1, 7, 3): 1})])
def test_partial_pages_trigger_follow_up_requests_until_exhausted(
    spark, served, missing
):
    def fake_service(offset: int, limit: int):
        records = [{"MunicipalityNo": code} for code in range(served)][offset:][
            : min(limit, 3)
        ]
        return 200, json.dumps({"total": 10, "records": records})

    scan = scan_pages(
        LiveTransport(spark, fake_service, 1, page_size=5, retries=NO_DELAY_RETRIES)
    )
    records_df = scan.records.select("record_no", "municipalityno")
    assert row_multiset(records_df) == {
        (number, str(number)): 1 for number in range(served)
    }
    assert row_multiset(scan.missing_ranges) == missing


def test_scan_does_not_shuffle_records(spark, large_plans, sample_dir, capsys):
    scan = scan_pages(RecordedTransport(read_input(spark, sample_dir, RESPONSES_TABLE)))
    assert "hashpartitioning" not in get_query_plan(scan.records, capsys)


def test_incremental_fetch_stops_at_first_page_without_new_records(spark, tmp_path):
    months = [f"2024-{number:02d}-01" for number in range(12, 0, -1)]

    def fake_service(offset: int, limit: int):
        if offset > 4:
            raise RuntimeError("asked beyond the stop")
        records = [{"Month": month} for month in months[offset : offset + limit]]
        return 200, json.dumps({"total": len(months), "records": records})

    transport = LiveTransport(spark, fake_service, 1, page_size=2, connections=1)
    pages_df = fetch_increment(transport, date(2024, 9, 15), str(tmp_path))
    result_df = pages_df.select("page_offset", "new_records", "is_stop")
    assert row_multiset(result_df) == {
        (0, 2, False): 1,
        (2, 1, False): 1,
        (4, 0, True): 1,
    }
    landed_df = parse_typed_records(read_input(spark, str(tmp_path), RESPONSES_TABLE))
    assert row_multiset(landed_df.select("month")) == {
        (month,): 1 for month in months[:6]
    }


def test_unavailable_source_reports_one_failed_page(spark):
    scan = scan_pages(
        LiveTransport(spark, lambda *_: (500, "down"), 1, retries=NO_DELAY_RETRIES)
    )
    assert scan.records.isEmpty()
    assert row_multiset(scan.failed_pages) == {(1, 0, 3, "http_error"): 1}


def test_page_is_read_from_earliest_valid_attempt(spark):
    attempts = [
        make_response(1, body(record("m", "requested last")), when="2024-04-05 09:02"),
        make_response(2, "cut off", when="2024-04-05 09:00"),
        make_response(3, body(record("m", "wanted")), when="2024-04-05 09:01"),
        make_response(4, body(record("m", "landed later")), when="2024-04-05 09:01"),
        make_response(5, body(), offset=1),
    ]
    scan = scan_pages(RecordedTransport(make_df(spark, RESPONSES_TABLE, attempts)))
    assert [row.municipalityno for row in scan.records.collect()] == ["wanted"]
    assert scan.failed_pages.isEmpty()


def test_http_request_includes_pagination_and_sort_params():
    response = io.BytesIO("Ærø".encode())
    response.status = 200
    with mock.patch.object(paged, "urlopen", return_value=response) as urlopen:
        assert HttpRequest("https://example.invalid/data?a=1", sort="Month")(
            20, 10
        ) == (200, "Ærø")
    expected_url = "https://example.invalid/data?a=1&offset=20&limit=10&sort=Month"
    urlopen.assert_called_once_with(expected_url, timeout=30.0)


@pytest.mark.parametrize(
    ("error", "expected"),
    [
        (HTTPError("", 429, "Slow down", {}, None), (429, "Slow down")),
        (TimeoutError, (None, None)),
    ],
)
def test_http_errors_are_returned_as_responses(error, expected):
    with mock.patch.object(paged, "urlopen", side_effect=error):
        assert HttpRequest("https://example.invalid/data")(0, 10) == expected
