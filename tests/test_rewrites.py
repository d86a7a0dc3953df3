"""Jobs that rewrite stored facts: partitioning, merging revisions and repairing keys."""

from collections import Counter
from datetime import date
from unittest import mock

import pytest
from pyspark.sql import functions as F

from tests.builders import (
    row_multiset,
    make_fact,
    make_df,
    month,
    get_query_plan,
    make_revision,
    stopping_before,
)
from wattshed.jobs import maintenance, revisions
from wattshed.schemas import FACT_COLUMNS, FACTS_TABLE, REVISIONS_TABLE
from wattshed.sinks.facts import bootstrap_fact_table, get_fact_table
from wattshed.sinks.run_log import RunLog
from wattshed.sinks.warehouse import Table
from wattshed.sources.inputs import read_input

JANUARY = month("2024-01")
FEBRUARY = month("2024-02")
EXISTING_FACTS = [
    make_fact(JANUARY, "1"),
    make_fact(FEBRUARY, "2"),
    make_fact(FEBRUARY, "2"),
    make_fact(FEBRUARY, None),
]
CORRECTED = make_fact("2024-02-01", "1", (1, None, 1, 1, 1))
LATE = make_fact(month("2019-05"), "3")
REVISION_FEED = [
    make_revision(1, "2024-03-02", CORRECTED),
    make_revision(2, "2024-03-01", make_fact(FEBRUARY, "1", (9, 9, 9, 9, 9))),
    make_revision(3, "2024-03-01", LATE),
    make_revision(4, "2024-03-01", make_fact("2024-02-30", "1")),
]


def read_stored_rows(warehouse) -> Counter:
    return row_multiset(get_fact_table(warehouse).read().select(*FACT_COLUMNS))


def files_by_month(warehouse) -> dict:
    files = get_fact_table(warehouse).read().groupBy("month_start")
    return dict(files.agg(F.min("_metadata.file_path")).collect())


def test_a_month_filter_reads_one_partition_and_a_rerun_replaces(
    spark, warehouse, capsys
):
    for _ in range(2):
        maintenance.store_by_month(
            warehouse, make_df(spark, FACTS_TABLE, EXISTING_FACTS)
        )
    assert read_stored_rows(warehouse) == Counter(EXISTING_FACTS)
    plan = get_query_plan(
        get_fact_table(warehouse).read().filter("month_start = '2024-01-01'"), capsys
    )
    assert "PartitionFilters: [isnotnull(month_start" in plan


def test_a_merge_rewrites_only_touched_months_and_survives_a_stop(spark, warehouse):
    before = [
        *EXISTING_FACTS,
        make_fact(FEBRUARY, "1"),
        make_fact(FEBRUARY, "1"),
        make_fact("", "1"),
    ]
    bootstrap_fact_table(warehouse, make_df(spark, FACTS_TABLE, before))
    files = files_by_month(warehouse)
    feed = make_df(spark, REVISIONS_TABLE, REVISION_FEED)
    with stopping_before(FACTS_TABLE):
        revisions.merge_revisions(warehouse, feed)
    assert read_stored_rows(warehouse) == Counter(before)

    for _ in range(2):
        revisions.merge_revisions(warehouse, feed)
        assert read_stored_rows(warehouse) == Counter(
            [*EXISTING_FACTS, CORRECTED, LATE, make_fact("", "1")]
        )
    rewritten = {
        day for day, file in files_by_month(warehouse).items() if file != files.get(day)
    }
    assert rewritten == {date(2024, 2, 1), date(2019, 5, 1)}
    assert row_multiset(
        warehouse.read(revisions.QUARANTINED_REVISIONS).select("revision_id")
    ) == {(4,): 1}
    assert not RunLog(warehouse).table.exists()


@pytest.mark.parametrize(
    "rewrite", [lambda *_: None, maintenance.repair_facts, maintenance.store_by_month]
)
def test_an_older_revision_in_a_later_merge_does_not_win(spark, warehouse, rewrite):
    revisions.merge_revisions(
        warehouse, make_df(spark, REVISIONS_TABLE, REVISION_FEED[:1])
    )
    rewrite(warehouse, get_fact_table(warehouse).read())
    revisions.merge_revisions(
        warehouse, make_df(spark, REVISIONS_TABLE, REVISION_FEED[1:2])
    )
    assert read_stored_rows(warehouse) == {CORRECTED: 1}


def test_refreshing_totals_again_changes_nothing(spark, warehouse):
    facts = make_df(spark, FACTS_TABLE, EXISTING_FACTS)
    feed = make_df(spark, REVISIONS_TABLE, REVISION_FEED)
    for _ in range(2):
        assert row_multiset(revisions.refresh_totals(warehouse, facts, feed)) == {
            ("1", "2024-02-01", 33, 10, 82.5, 1): 1,
            ("2", FEBRUARY, 60, 20, 75, 0): 1,
            ("3", month("2019-05"), 30, 10, 75, 1): 1,
            (None, FEBRUARY, 30, 10, 75, 0): 1,
        }


def test_a_repair_accounts_for_every_row_once_even_after_a_stop(
    spark, warehouse, awkward_dir
):
    table = bootstrap_fact_table(warehouse, read_input(spark, awkward_dir, FACTS_TABLE))
    before = read_stored_rows(warehouse)
    with stopping_before(FACTS_TABLE):
        maintenance.repair_facts(warehouse, table.read())
    for _ in range(2):
        kept = maintenance.repair_facts(warehouse, table.read())
        removed = warehouse.read(maintenance.QUARANTINED_FACTS)
        assert (
            read_stored_rows(warehouse) + row_multiset(removed.select(*FACT_COLUMNS))
            == before
        )
    assert set(row_multiset(kept.select("copies", "variants"))) == {(1, 1)}
    assert set(row_multiset(removed.select("reason"))) == {
        ("no_key",),
        ("exact_copy",),
        ("other_values",),
    }


def test_rewrites_of_stored_facts_move_only_the_rows_that_change(spark, warehouse):
    table = bootstrap_fact_table(warehouse, make_df(spark, FACTS_TABLE, EXISTING_FACTS))
    gather = Table.gather
    moved = []

    def gather_and_count(table, rows):
        moved.append(rows.count())
        return gather(table, rows)

    with mock.patch.object(Table, "gather", gather_and_count):
        revisions.merge_revisions(
            warehouse, make_df(spark, REVISIONS_TABLE, REVISION_FEED)
        )
        maintenance.repair_facts(warehouse, table.read())
    assert read_stored_rows(warehouse) == Counter(
        [*EXISTING_FACTS[:2], CORRECTED, LATE]
    )
    assert moved == [2, 1]


@pytest.mark.parametrize("few", [True, False])
def test_a_repair_keeps_keys_with_equal_hashes_apart(
    spark, warehouse, large_plans, few
):
    table = bootstrap_fact_table(warehouse, make_df(spark, FACTS_TABLE, EXISTING_FACTS))
    weak_hash = F.length("month")
    with mock.patch.multiple(
        maintenance, key_hash=lambda: weak_hash, are_few=lambda _: few
    ):
        kept = maintenance.repair_facts(warehouse, table.read())
    assert row_multiset(kept.select("municipalityno", "copies")) == {
        ("1", 1): 1,
        ("2", 2): 1,
    }
    reasons = row_multiset(
        warehouse.read(maintenance.QUARANTINED_FACTS).select("reason")
    )
    assert reasons == {("exact_copy",): 1, ("no_key",): 1}


def test_a_repair_that_loses_rows_publishes_nothing(spark, warehouse):
    table = bootstrap_fact_table(warehouse, make_df(spark, FACTS_TABLE, EXISTING_FACTS))
    with mock.patch.object(maintenance, "_removed_rows", lambda rows, _: rows.limit(0)):
        with pytest.raises(maintenance.RowCountMismatchError):
            maintenance.repair_facts(warehouse, table.read())
    assert read_stored_rows(warehouse) == Counter(EXISTING_FACTS)
