"""Tests that each streaming job matches its reference SQL after a mid-batch failure and restart."""

import os
from datetime import date

import pytest

from tests.builders import (
    row_multiset,
    body,
    make_fact,
    record,
    make_response,
    make_revision,
    stopping_before,
    write_inputs,
    write_table,
)
from tests.comparison import assert_same_rows, run_sql
from wattshed import schemas
from wattshed.jobs.extract import validate_responses, filter_invalid_responses
from wattshed.jobs.incremental import bootstrap_load_state
from wattshed.jobs.revisions import filter_invalid_keys
from wattshed.plain_sql import statement
from wattshed.settings import DEFAULT_RUN_DATE
from wattshed.sinks.facts import get_fact_table
from wattshed.sinks.run_log import RunLog
from wattshed.sources.inputs import read_input, stream_input
from wattshed.streaming import loading, monitors, revisions, validation


@pytest.fixture
def table(spark, awkward_dir):
    return lambda name: read_input(spark, awkward_dir, name)


@pytest.fixture
def responses(spark, awkward_dir):
    return stream_input(spark, awkward_dir, schemas.RESPONSES_TABLE, files_per_batch=1)


@pytest.fixture
def feed(spark, awkward_dir):
    return stream_input(spark, awkward_dir, schemas.REVISIONS_TABLE, files_per_batch=1)


@pytest.fixture
def resumed(awkward_dir):
    """Fail a job at its second write to a table, restart it, and compare with the reference SQL."""

    def run_with_restart(job, failing_table: str, query_name: str):
        with stopping_before(failing_table, occurrence=2):
            job()
        result_df = job()
        assert not result_df.isEmpty()
        assert_same_rows(result_df, run_sql(statement(query_name), awkward_dir))
        return result_df

    return run_with_restart


def test_incremental_load(warehouse, awkward_dir, table, responses, resumed):
    def run_load():
        return loading.load_stream(warehouse, responses, DEFAULT_RUN_DATE)

    bootstrap_load_state(warehouse, awkward_dir)
    appended_rows = resumed(
        run_load, loading.PENDING_RECORDS_TABLE, "stream_incremental_load"
    ).collect()
    assert run_load().isEmpty()

    assert len(get_fact_table(warehouse).labels()) == 1
    assert get_fact_table(warehouse).read().count() == table(
        schemas.FACTS_TABLE
    ).count() + len(appended_rows)
    (log_entry,) = (
        RunLog(warehouse).table.read().exceptAll(table(schemas.RUN_LOG_TABLE)).collect()
    )
    assert log_entry.rows_loaded == len(appended_rows)
    assert log_entry.last_processed_date == max(row.month_date for row in appended_rows)
    invalid_df = filter_invalid_responses(
        validate_responses(table(schemas.RESPONSES_TABLE))
    )
    assert row_multiset(
        warehouse.table(loading.QUARANTINED_RESPONSES_TABLE).read()
    ) == row_multiset(invalid_df)


def test_upsert_current_figures(warehouse, table, feed, resumed):
    resumed(
        lambda: revisions.upsert_current_figures(warehouse, feed),
        revisions.CURRENT_FIGURES,
        "stream_upsert_revisions",
    )
    quarantined_df = warehouse.table(revisions.QUARANTINED_REVISIONS).read()
    assert row_multiset(quarantined_df) == row_multiset(
        filter_invalid_keys(table(schemas.REVISIONS_TABLE))
    )


def test_regional_totals(warehouse, table, feed, resumed):
    facts_df = table(schemas.FACTS_TABLE)
    mapping_df = table(schemas.MAPPING_TABLE)
    resumed(
        lambda: revisions.update_regional_totals(warehouse, facts_df, mapping_df, feed),
        revisions.REGIONAL_TOTALS,
        "stream_regional_totals",
    )


def test_restatement_alerts(warehouse, feed, resumed):
    resumed(
        lambda: revisions.monitor_restatements(warehouse, feed),
        f"{revisions.RESTATEMENT_ALERTS}_state",
        "stream_restatement_alerts",
    )


def test_revision_routing(warehouse, table, feed, resumed):
    lookup_names = (
        schemas.MAPPING_TABLE,
        schemas.ACCEPTED_CODES_TABLE,
        schemas.ACCEPTED_REGIONS_TABLE,
    )
    lookups = validation.Lookups(*map(table, lookup_names))
    resumed(
        lambda: validation.route_revisions(warehouse, feed, lookups),
        validation.DESTINATION_TABLES["quarantine"],
        "stream_enrich_and_validate",
    )
    for destination, table_name in validation.DESTINATION_TABLES.items():
        assert set(row_multiset(warehouse.read(table_name).select("destination"))) == {
            (destination,)
        }


def test_fetch_failure_alerts(warehouse, responses, resumed):
    windows_df = resumed(
        lambda: monitors.monitor_fetch_failures(warehouse, responses),
        monitors.FETCH_ALERTS,
        "stream_fetch_failure_alerts",
    )
    assert row_multiset(warehouse.read(monitors.FETCH_ALERTS)) == row_multiset(
        windows_df.filter("is_alert")
    )


def test_month_readiness(warehouse, table, responses, resumed):
    accepted_codes_df = table(schemas.ACCEPTED_CODES_TABLE)
    readiness_df = resumed(
        lambda: monitors.monitor_month_readiness(
            warehouse, responses, accepted_codes_df
        ),
        monitors.MONTH_READINESS,
        "stream_month_readiness",
    )
    assert {row.ready_at is None for row in readiness_df.collect()} == {True, False}


def test_sentinel_date_is_treated_as_regular_month(spark, warehouse, table, tmp_path):
    min_date_revision = make_revision(1, "2024-01-01", make_fact("0001-01-01", "1"))
    data_dir = write_inputs(
        tmp_path / "inputs", {schemas.REVISIONS_TABLE: [min_date_revision]}
    )
    totals_df = revisions.update_regional_totals(
        warehouse,
        table(schemas.FACTS_TABLE).limit(0),
        table(schemas.MAPPING_TABLE),
        stream_input(spark, data_dir, schemas.REVISIONS_TABLE),
    )
    assert row_multiset(totals_df) == {(None, date.min, 1, 1, 30, 10): 1}


def make_reversed_stream(spark, input_dir, table_name: str, rows):
    """Return a stream of one row per micro-batch, reversed by backdating file modification times."""
    for index, row in enumerate(rows):
        write_table(
            file := input_dir / f"{table_name}.parquet" / f"{index}.parquet",
            table_name,
            [row],
        )
        mtime = file.stat().st_mtime - 60 * index
        os.utime(file, (mtime, mtime))
    return stream_input(spark, str(input_dir), table_name, files_per_batch=1)


@pytest.mark.parametrize(
    "stop",
    [
        (loading.PENDING_RECORDS_TABLE, 2),
        (schemas.FACTS_TABLE, 1),
        (schemas.RUN_LOG_TABLE, 1),
    ],
)
def test_load_keeps_earliest_response_when_files_arrive_out_of_order(
    spark, warehouse, tmp_path, stop
):
    response_rows = [
        make_response(n, body(record("2026-09-01", "1", [11.0 * n] * 5)))
        for n in (1, 2)
    ]
    stream_df = make_reversed_stream(
        spark, tmp_path, schemas.RESPONSES_TABLE, response_rows
    )
    with stopping_before(*stop):
        loading.load_stream(warehouse, stream_df, DEFAULT_RUN_DATE)
    appended_df = loading.load_stream(warehouse, stream_df, DEFAULT_RUN_DATE)
    for df in (appended_df, warehouse.read(schemas.FACTS_TABLE)):
        assert row_multiset(df.select("municipalityno", "solarpowercapacity")) == {
            ("1", 11.0): 1
        }
    assert row_multiset(RunLog(warehouse).table.read().select("rows_loaded")) == {
        (1,): 1
    }


def test_restatement_alerts_use_received_time_not_file_order(
    spark, warehouse, tmp_path
):
    # Revision 3 restates 2 until the file with 1 arrives. Revision 1 was received before 2 but published after it, so 2 is stale.
    revision_rows = [
        make_revision(
            revision_id,
            published_at,
            make_fact("2024-01-01", "1", (total, 0, 0, 0, 0)),
            f"2024-09-0{revision_id}",
        )
        for revision_id, published_at, total in [
            (1, "2024-03-01", 100),
            (2, "2024-02-01", 50),
            (3, "2024-04-01", 200),
        ]
    ]
    stream_df = make_reversed_stream(
        spark, tmp_path, schemas.REVISIONS_TABLE, revision_rows
    )
    with stopping_before(revisions.RESTATEMENT_ALERTS, occurrence=3):
        revisions.monitor_restatements(warehouse, stream_df)
    alerts_df = revisions.monitor_restatements(warehouse, stream_df)
    assert row_multiset(alerts_df) == {(3, "1", date(2024, 1, 1), 1, 100, 200): 1}
