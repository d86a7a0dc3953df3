"""Tests for batch loads: cursor handling, quarantine, failure recovery and idempotency."""

from datetime import date
from pathlib import Path
from unittest import mock

import pytest

from tests.builders import (
    row_multiset,
    body,
    make_fact,
    make_df,
    make_log_entry,
    month,
    record,
    make_response,
    stopping_before,
)
from tests.comparison import assert_same_rows, run_sql
from wattshed.jobs import extract, refresh
from wattshed.jobs.extract import (
    QUARANTINED_RESPONSES,
    EmptyExtractError,
    UnusableResponseError,
)
from wattshed.jobs.incremental import (
    QUARANTINED_RECORDS,
    SEEN_RESPONSES,
    load_increment,
    load_late_records,
)
from wattshed.jobs.replay import FINISHED_RUNS, replay_schedule
from wattshed.plain_sql import statement
from wattshed.plans.cursors import (
    latest_scheduled_start,
    read_cursor,
    read_load_cursors,
)
from wattshed.schemas import FACT_COLUMNS, FACTS_TABLE, RESPONSES_TABLE, RUN_LOG_TABLE
from wattshed.sinks.facts import bootstrap_fact_table, get_fact_table
from wattshed.sinks.run_log import RunLog
from wattshed.sources.inputs import read_input

RUN_DATE = date(2024, 4, 5)
LOOKBACK = date(2024, 1, 6)
JANUARY = month("2024-01")
FEBRUARY = month("2024-02")
VALID_RESPONSE = make_response(
    1,
    body(
        record(JANUARY, "1"),
        record(FEBRUARY, "1"),
        record(FEBRUARY, "1"),
        record(FEBRUARY, None),
        record("soon", "1"),
    ),
)
# The JSON body is intentionally truncated.
MALFORMED_RESPONSE = make_response(
    2, '{"records": [{"Month": "2024-03-01"}, {', offset=5
)
EXPECTED_KEY_COUNTS = {(FEBRUARY, "1"): 2, (FEBRUARY, None): 1}


def read_stored_keys(warehouse):
    return row_multiset(
        get_fact_table(warehouse).read().select("month", "municipalityno")
    )


def read_run_log(warehouse) -> list[tuple]:
    entries = RunLog(warehouse).table.read().orderBy("updated_at").collect()
    return [(entry.last_processed_date, entry.rows_loaded) for entry in entries]


def has_files(warehouse) -> bool:
    return Path(warehouse.folder.location.removeprefix("file:")).exists()


@pytest.mark.parametrize(
    ("entries", "expected"),
    [
        (
            [make_log_entry("2024-03-05", "2024-02-01", job="Capacity_Pipeline")],
            LOOKBACK,
        ),
        (
            [
                make_log_entry("2024-02-05", "2024-01-01"),
                make_log_entry("2024-03-05", None),
            ],
            LOOKBACK,
        ),
        (
            [
                make_log_entry("2024-03-05", "2024-01-01"),
                make_log_entry("2024-03-05", None),
            ],
            date(2024, 1, 1),
        ),
        (
            [
                make_log_entry("2024-03-05", "2024-02-01"),
                make_log_entry("2024-03-06", "2023-12-01"),
            ],
            date(2023, 12, 1),
        ),
    ],
)
def test_cursor_uses_date_of_latest_log_entry(spark, entries, expected):
    assert (
        read_cursor(make_df(spark, RUN_LOG_TABLE, entries), RUN_DATE).date == expected
    )


def test_missing_run_log_is_treated_as_empty(spark, tmp_path):
    cursors = read_load_cursors(spark, str(tmp_path), RUN_DATE)
    assert row_multiset(cursors) == {("capacity_pipeline", LOOKBACK, True, None): 1}


def test_load_is_scheduled_on_fifth_of_month():
    assert str(latest_scheduled_start(date(2024, 1, 4))) == "2023-12-05 09:00:00+00:00"
    assert str(latest_scheduled_start(date(2024, 1, 5))) == "2024-01-05 09:00:00+00:00"


def test_incremental_load_creates_tables_and_is_idempotent(spark, warehouse):
    responses = make_df(spark, RESPONSES_TABLE, [VALID_RESPONSE, MALFORMED_RESPONSE])
    for expected_count in (3, 0):
        assert load_increment(warehouse, responses, RUN_DATE).count() == expected_count
        assert read_stored_keys(warehouse) == EXPECTED_KEY_COUNTS
        assert read_run_log(warehouse) == [(date(2024, 2, 1), 3)]
        quarantined_df = warehouse.read(QUARANTINED_RESPONSES).select("verdict", "body")
        assert row_multiset(quarantined_df) == {
            ("malformed_json", MALFORMED_RESPONSE[-1]): 1
        }
        assert row_multiset(warehouse.read(QUARANTINED_RECORDS).select("month")) == {
            ("soon",): 1
        }


@pytest.fixture
def parsed_ids():
    """Record the response IDs passed to each call to `extract.parse_responses`."""
    calls = []
    original_parse = extract.parse_responses

    def parse_spy(responses, *args):
        calls.append(sorted(row.response_id for row in responses.collect()))
        return original_parse(responses, *args)

    with mock.patch.object(extract, "parse_responses", parse_spy):
        yield calls


def test_load_parses_only_responses_unseen_or_after_cursor(
    spark, warehouse, parsed_ids
):
    old_response = make_response(3, body(record(month("2023-12"), "2")))
    new_response = make_response(4, body(record(month("2024-03"), "2")))
    for responses in (
        [VALID_RESPONSE, MALFORMED_RESPONSE, old_response],
        [VALID_RESPONSE, MALFORMED_RESPONSE, old_response, new_response],
        [VALID_RESPONSE, MALFORMED_RESPONSE, old_response, new_response],
    ):
        load_increment(warehouse, make_df(spark, RESPONSES_TABLE, responses), RUN_DATE)
    assert parsed_ids == [[1, 2, 3], [4], []]

    run_log = RunLog(warehouse)
    run_log.advance(run_log.cursor(RUN_DATE), date(2023, 11, 1), 0)
    appended_df = load_increment(
        warehouse, make_df(spark, RESPONSES_TABLE, responses), RUN_DATE
    )
    assert parsed_ids[-1] == [1, 3, 4]
    assert row_multiset(appended_df.select("month")) == {
        (month("2023-12"),): 1,
        (JANUARY,): 1,
    }
    assert warehouse.read(QUARANTINED_RECORDS).count() == 1


@pytest.mark.parametrize(
    "table", [QUARANTINED_RECORDS, SEEN_RESPONSES, FACTS_TABLE, RUN_LOG_TABLE]
)
def test_interrupted_load_completes_on_rerun(spark, warehouse, table):
    responses = make_df(spark, RESPONSES_TABLE, [VALID_RESPONSE, MALFORMED_RESPONSE])
    with stopping_before(table):
        load_increment(warehouse, responses, RUN_DATE)
    load_increment(warehouse, responses, RUN_DATE)
    assert read_stored_keys(warehouse) == EXPECTED_KEY_COUNTS
    assert read_run_log(warehouse) == [(date(2024, 2, 1), 3)]
    for quarantine_table in (QUARANTINED_RESPONSES, QUARANTINED_RECORDS):
        assert warehouse.read(quarantine_table).count() == 1


def test_cursor_update_supersedes_future_dated_log_entry(spark, warehouse):
    run_log = RunLog(warehouse)
    run_log.adopt(
        make_df(spark, RUN_LOG_TABLE, [make_log_entry("2200-01-01", "2024-01-01")])
    )
    run_log.advance(run_log.cursor(RUN_DATE), date(2023, 1, 1), 1)
    assert run_log.cursor(RUN_DATE).date == date(2023, 1, 1)


def test_cursor_reset_to_min_date_loads_all_missing_records(spark, warehouse):
    RunLog(warehouse).adopt(
        make_df(spark, RUN_LOG_TABLE, [make_log_entry("2024-03-05", "0001-01-01")])
    )
    bootstrap_fact_table(
        warehouse,
        make_df(
            spark,
            FACTS_TABLE,
            [make_fact("2024-02-01", "1"), make_fact(FEBRUARY, None)],
        ),
    )
    appended_df = load_increment(
        warehouse, make_df(spark, RESPONSES_TABLE, [VALID_RESPONSE]), RUN_DATE
    )
    assert row_multiset(appended_df.select("month", "municipalityno")) == {
        (JANUARY, "1"): 1
    }


def test_late_records_are_loaded_once_without_advancing_cursor(spark, warehouse):
    for expected_count in (1, 0):
        loaded_df = load_late_records(
            warehouse, make_df(spark, RESPONSES_TABLE, [VALID_RESPONSE]), RUN_DATE
        )
        assert loaded_df.count() == expected_count
    assert (
        read_stored_keys(warehouse) == {(JANUARY, "1"): 1}
        and read_run_log(warehouse) == []
    )


@pytest.mark.parametrize(
    "load",
    [
        lambda *args, strict: load_increment(*args, RUN_DATE, strict=strict),
        refresh.replace_facts,
        refresh.replace_raw_table,
    ],
)
def test_strict_load_fails_before_any_write(spark, warehouse, load):
    with pytest.raises(UnusableResponseError, match="malformed_json"):
        load(
            warehouse,
            make_df(spark, RESPONSES_TABLE, [VALID_RESPONSE, MALFORMED_RESPONSE]),
            strict=True,
        )
    assert not has_files(warehouse)


@pytest.mark.parametrize("load", [refresh.replace_facts, refresh.replace_raw_table])
def test_empty_extract_fails_before_any_write(spark, warehouse, load):
    with pytest.raises(EmptyExtractError):
        load(
            warehouse,
            make_df(
                spark, RESPONSES_TABLE, [make_response(1, body()), MALFORMED_RESPONSE]
            ),
        )
    assert not has_files(warehouse)


def test_interrupted_backfill_preserves_existing_table(spark, warehouse):
    bootstrap_fact_table(
        warehouse, make_df(spark, FACTS_TABLE, [make_fact(month("2020-01"), "9")])
    )
    with stopping_before(FACTS_TABLE):
        refresh.replace_facts(
            warehouse, make_df(spark, RESPONSES_TABLE, [VALID_RESPONSE])
        )
    assert read_stored_keys(warehouse) == {(month("2020-01"), "9"): 1}


def test_backfill_overwrites_any_schema_sets_cursor_and_returns_report(
    spark, warehouse
):
    warehouse.store(FACTS_TABLE, spark.range(3).toDF("month"))
    report = refresh.replace_facts(
        warehouse, make_df(spark, RESPONSES_TABLE, [VALID_RESPONSE])
    )
    assert read_stored_keys(warehouse) == {
        **EXPECTED_KEY_COUNTS,
        (JANUARY, "1"): 1,
        ("soon", "1"): 1,
    }
    assert warehouse.read(FACTS_TABLE).dtypes[:2] == [
        ("month", "string"),
        ("municipalityno", "string"),
    ]
    assert read_run_log(warehouse) == [(date(2024, 2, 1), 5)]
    assert report.table_name == f"{warehouse.namespace}.{FACTS_TABLE}"
    assert (report.rows_loaded, report.first_month, report.last_month) == (
        5,
        JANUARY,
        "soon",
    )
    assert report.column_names == sorted(FACT_COLUMNS) and len(report.preview) == 3


def test_raw_table_contains_all_records_and_fields(spark, awkward_dir):
    report = refresh.full_refresh_raw_table(spark, awkward_dir)
    metrics_df = report.drop("table_name", "column_names")
    assert_same_rows(metrics_df, run_sql(statement("landed_profile"), awkward_dir))
    summary = report.first()
    assert summary.column_names == sorted([*FACT_COLUMNS, "a.b", "extra"])
    assert spark.table(summary.table_name).count() == summary.rows_loaded


def test_raw_load_parses_once_and_profiles_fields_case_sensitively(
    spark, warehouse, parsed_ids
):
    payload = body(
        {"Month": "b", "MunicipalityNo": 1}, {"month": "a", "MUNICIPALITYNO": "2"}
    )
    report = refresh.replace_raw_table(
        warehouse, make_df(spark, RESPONSES_TABLE, [make_response(1, payload)])
    )
    assert parsed_ids == [[1]]
    assert (report.rows_loaded, report.first_month, report.municipalities) == (
        2,
        "b",
        1,
    )
    assert row_multiset(warehouse.read(refresh.RAW_TABLE)) == {
        ("b", "1"): 1,
        ("a", "2"): 1,
    }


@pytest.mark.parametrize("table", [RUN_LOG_TABLE, FINISHED_RUNS])
def test_interrupted_replay_resumes_without_duplicates(
    spark, warehouse, sample_dir, table
):
    responses = read_input(spark, sample_dir, RESPONSES_TABLE)
    with stopping_before(table, occurrence=2):
        replay_schedule(warehouse, responses, runs_per_write=3)
    runs = replay_schedule(warehouse, responses, runs_per_write=100)

    assert_same_rows(runs, run_sql(statement("scheduled_load_replay"), sample_dir))
    loaded_runs = [run for run in runs.collect() if run.outcome == "loaded"]
    assert read_run_log(warehouse) == [
        (run.logged_date, run.rows_loaded) for run in loaded_runs
    ]
    assert get_fact_table(warehouse).read().count() == loaded_runs[-1].table_rows
    assert row_multiset(replay_schedule(warehouse, responses)) == row_multiset(runs)
