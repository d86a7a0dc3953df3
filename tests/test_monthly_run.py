"""Tests for data quality rules, the publication quality gate and the monthly run CLI."""

from datetime import date

import pytest
from pyspark.sql import DataFrameWriter

from tests.builders import (
    row_multiset,
    body,
    make_fact,
    make_df,
    month,
    municipality,
    record,
    make_response,
    stopping_before,
    write_inputs,
)
from tests.comparison import assert_same_rows, run_sql
from wattshed import cli, schemas
from wattshed.jobs.monthly import NOTIFICATIONS, DataTestsFailedError, run_monthly
from wattshed.jobs.publication import QUARANTINED_ENRICHED_ROWS
from wattshed.plain_sql import statement
from wattshed.plans.models import ENRICHED_TABLE, TOTALS_TABLE, enrich
from wattshed.quality.gate import publish_if_valid, read_enriched_rules
from wattshed.sinks.facts import get_fact_table

RUN_DATE = date(2024, 4, 5)
FEBRUARY = month("2024-02")
MARCH = month("2024-03")
MAPPING_ROWS = [municipality("1"), municipality("2", "north"), municipality("3")]
CLEAN_RESPONSE = make_response(1, body(record(FEBRUARY, "1")))


@pytest.fixture
def data_dir(spark, tmp_path) -> str:
    return write_inputs(
        tmp_path / "inputs",
        {
            schemas.RESPONSES_TABLE: [CLEAN_RESPONSE],
            schemas.MAPPING_TABLE: MAPPING_ROWS,
            schemas.ACCEPTED_CODES_TABLE: [("1",), ("2",), ("4",)],
            schemas.ACCEPTED_REGIONS_TABLE: [("R1", "North", "Nord")],
        },
    )


@pytest.fixture
def command(spark, warehouse, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)

    def run_cli(data_dir: str, *args: str) -> int:
        path_args = ["--input", data_dir, "--output", warehouse.folder.location]
        options = ["--namespace", warehouse.namespace, "--run-date", str(RUN_DATE)]
        return cli.main([*args, *path_args, *options])

    return run_cli


def read_notification_events(warehouse) -> list[str]:
    return [
        row.event for row in warehouse.read(NOTIFICATIONS).orderBy("noted_at").collect()
    ]


def test_failures_are_counted_per_rule(spark, warehouse, data_dir):
    rows = [
        make_fact(FEBRUARY, "1", (0, 0, 0, 0, 5)),
        make_fact(MARCH, "1", (0, -5, 0, 10, 0)),
        make_fact(FEBRUARY, "2", (5, 0, 0, 0, 0)),
        *[make_fact(None, "3")] * 3,
        make_fact(FEBRUARY, "4"),
        make_fact(FEBRUARY, None),
    ]
    mapping_df = make_df(spark, schemas.MAPPING_TABLE, MAPPING_ROWS)
    enriched_df = enrich(make_df(spark, schemas.FACTS_TABLE, rows), mapping_df)
    result = publish_if_valid(
        warehouse, ENRICHED_TABLE, enriched_df, read_enriched_rules(spark, data_dir)
    )
    report = warehouse.read(f"{ENRICHED_TABLE}_test_report").collect()
    assert {(row.rule_name, row.column_name): row.failures for row in report} == {
        ("not_null", "municipalityno"): 1,
        ("not_null", "month"): 3,
        ("not_null", "renewable_percentage"): 0,
        ("not_null", "region_name"): 2,
        ("accepted_values", "municipalityno"): 1,
        ("accepted_values", "region_name"): 1,
        ("accepted_range", "renewable_percentage"): 1,
        ("unique_combination", "municipalityno,month"): 1,
    }
    assert result.rules_failed == 7 and not warehouse.table(ENRICHED_TABLE).exists()


def test_failed_run_preserves_loaded_facts_and_previous_model(
    warehouse, data_dir, tmp_path
):
    summary = run_monthly(data_dir, warehouse, RUN_DATE)
    assert summary == (1, date(2024, 2, 1), 75.0, 1, 0, "succeeded")
    published_rows = row_multiset(warehouse.read(ENRICHED_TABLE))

    unknown_code_response = make_response(2, body(record(MARCH, "999")), fetch_id=2)
    write_inputs(
        tmp_path / "inputs",
        {schemas.RESPONSES_TABLE: [CLEAN_RESPONSE, unknown_code_response]},
    )
    with pytest.raises(DataTestsFailedError) as exc_info:
        run_monthly(data_dir, warehouse, RUN_DATE)
    assert exc_info.value.summary == (1, date(2024, 3, 1), 75.0, 2, 2, "failed")
    assert get_fact_table(warehouse).read().count() == 2
    assert (
        row_multiset(warehouse.read(ENRICHED_TABLE))
        == row_multiset(warehouse.table(ENRICHED_TABLE).read())
        == published_rows
    )
    assert read_notification_events(warehouse) == [
        "started",
        "succeeded",
        "started",
        "failed",
    ]


def test_crashed_run_records_notification_and_reruns_without_duplicates(
    warehouse, data_dir, command
):
    with stopping_before(schemas.RUN_LOG_TABLE, occurrence=2):
        command(data_dir, "monthly")
    assert command(data_dir, "monthly") == 0
    assert (
        warehouse.read(ENRICHED_TABLE).count()
        == get_fact_table(warehouse).read().count()
        == 1
    )
    assert read_notification_events(warehouse) == [
        "started",
        "crashed",
        "started",
        "succeeded",
    ]


def test_load_reads_responses_landed_by_fetch(
    warehouse, tmp_path, command, monkeypatch
):
    # Stub the HTTP responses. "short" reports a total higher than the number of records it returns.
    bodies_by_url = {
        "whole": body(record(FEBRUARY, "1")),
        "newest": body(record(MARCH, "2")),
        "short": body(record(MARCH, "1"), total=2),
    }
    empty_body = body()
    monkeypatch.setattr(
        cli,
        "HttpRequest",
        lambda url, *_: lambda offset, _: (
            200,
            empty_body if offset else bodies_by_url[url],
        ),
    )
    landing_dir = str(tmp_path / "landing")
    assert (
        command(
            landing_dir,
            "fetch",
            "--url",
            "whole",
            "--fetch-id",
            "1",
            "--page-size",
            "5",
        )
        == 0
    )
    assert command(landing_dir, "fetch", "--url", "short", "--fetch-id", "2") == 1
    assert command(landing_dir, "fetch-new", "--url", "newest", "--fetch-id", "3") == 0
    assert command(landing_dir, "load") == 0
    assert row_multiset(warehouse.read(schemas.FACTS_TABLE).select("month")) == {
        (FEBRUARY,): 1,
        (MARCH,): 2,
    }


def test_seed_csv_replaces_mapping_for_subsequent_runs(
    warehouse, data_dir, tmp_path, command
):
    seed_path = tmp_path / "seed.csv"
    seed_path.write_text(
        f"{','.join(schemas.MAPPING_COLUMNS)}\n1,Renamed,Ny,R1,North,Nord\n"
    )
    assert (
        command(data_dir, "seed", "--csv", str(seed_path))
        == command(data_dir, "monthly")
        == 0
    )
    assert warehouse.read(ENRICHED_TABLE).first().municipality_name == "Renamed"


def test_commands_run_in_sequence_and_exit_nonzero_on_failure(
    warehouse, awkward_dir, command
):
    assert command(awkward_dir, "backfill", "--strict") == 1
    for name in ("backfill", "merge", "repair", "merge-seed"):
        assert command(awkward_dir, name) == 0
    assert command(awkward_dir, "models", "--select", TOTALS_TABLE) == 0
    assert command(awkward_dir, "test") == 1
    assert (
        warehouse.table(TOTALS_TABLE).exists()
        and not warehouse.table(ENRICHED_TABLE).exists()
    )
    report = warehouse.read(f"{ENRICHED_TABLE}_test_report")
    assert report.filter("rule_name = 'unique_combination'").first().passed

    assert command(awkward_dir, "query", "quality.checks.check_month_format") == 0
    assert not warehouse.read("check_month_format").isEmpty()


def test_publish_writes_each_enriched_row_once(
    spark, warehouse, awkward_dir, command, monkeypatch
):
    original_write = DataFrameWriter.parquet
    written_counts = []

    def write_and_count(writer, location):
        original_write(writer, location)
        written_df = spark.read.parquet(location)
        if "renewable_percentage" in written_df.columns:
            written_counts.append(written_df.count())

    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_count)
    assert command(awkward_dir, "publish") == 0
    assert written_counts == [
        warehouse.read(QUARANTINED_ENRICHED_ROWS).count(),
        warehouse.read(ENRICHED_TABLE).count(),
    ]
    assert sum(written_counts) == warehouse.read(schemas.FACTS_TABLE).count()


def test_interrupted_publish_preserves_previous_model(
    spark, warehouse, awkward_dir, command
):
    previous_rows = row_multiset(warehouse.store(ENRICHED_TABLE, spark.range(1)))
    with stopping_before(ENRICHED_TABLE):
        command(awkward_dir, "publish")
    assert row_multiset(warehouse.read(ENRICHED_TABLE)) == previous_rows

    assert command(awkward_dir, "publish") == 0
    assert_same_rows(
        warehouse.read(ENRICHED_TABLE),
        run_sql(statement("repair_and_publish"), awkward_dir),
    )
    assert set(
        row_multiset(warehouse.read(f"{ENRICHED_TABLE}_test_report").select("passed"))
    ) == {(True,)}
    reasons = {
        reason
        for row in warehouse.read(QUARANTINED_ENRICHED_ROWS).collect()
        for reason in row.reasons
    }
    assert {"not_null(region_name)", "accepted_values(municipalityno)"} <= reasons
