"""Tests for both models against hand-calculated results, and for report query plans."""

import re

import pytest

from tests.builders import (
    row_multiset,
    make_fact,
    make_df,
    month,
    municipality,
    get_query_plan,
)
from tests.comparison import assert_same_rows, run_sql
from wattshed.jobs.reporting import rebuild_reports
from wattshed.plain_sql import statement
from wattshed.plans import dashboard
from wattshed.plans.models import (
    enrich,
    sort_by_share_desc,
    compute_municipality_totals,
    sort_by_month_desc,
    read_enriched,
)
from wattshed.schemas import FACTS_TABLE, MAPPING_TABLE
from wattshed.sources.inputs import read_input

JANUARY = month("2024-01")
FEBRUARY = month("2024-02")
FACT_ROWS = [
    make_fact(JANUARY, "101", (100, 37, 0, 20, 3)),
    make_fact(JANUARY, "147", (0, 0, 0, 0, 0)),
    make_fact(JANUARY, "151", (10, 0, 0, 10, 0)),
    make_fact(FEBRUARY, "151", (None, 5, 0, 30, 0)),
    make_fact(FEBRUARY, "260", (0, 30, 0, 5, 5)),
    make_fact(FEBRUARY, "471", (0, -5, 0, 10, 0)),
    make_fact(JANUARY, "740", (0, 0, 20, 10, 2)),
    make_fact(None, "740", (0, 0, 20, 10, 4)),
]


def test_enriched_rows_have_expected_values_and_sort_order(spark):
    mapping = [municipality(code) for code in ("101", "147", "151", "471")]
    mapping.append(municipality("740", "East"))
    enriched_df = sort_by_month_desc(
        enrich(
            make_df(spark, FACTS_TABLE, FACT_ROWS),
            make_df(spark, MAPPING_TABLE, mapping),
        )
    )
    assert [
        (*row[:2], row.region_name, *row[-3:]) for row in enriched_df.collect()
    ] == [
        (FEBRUARY, "260", None, 30, 10, 25),
        (FEBRUARY, "151", "North", None, 30, 0),
        (FEBRUARY, "471", "North", -5, 10, 200),
        (JANUARY, "740", "East", 0, 32, 100),
        (JANUARY, "101", "North", 137, 23, 14.38),
        (JANUARY, "147", "North", 0, 0, 0),
        (JANUARY, "151", "North", 10, 10, 50),
        (None, "740", "East", 0, 34, 100),
    ]


def test_totals_divide_before_scaling_and_exclude_incomplete_rows_from_denominator_only(
    spark,
):
    totals_df = sort_by_share_desc(
        compute_municipality_totals(make_df(spark, FACTS_TABLE, FACT_ROWS))
    )
    assert [tuple(row) for row in totals_df.collect()] == [
        ("151", FEBRUARY, 40, 10, 200),
        ("471", FEBRUARY, 10, -5, 200),
        ("740", JANUARY, 66, 0, 100),
        ("260", FEBRUARY, 10, 30, 25),
        ("101", JANUARY, 23, 137, 14.37),
        ("147", JANUARY, 0, 0, None),
    ]


@pytest.mark.parametrize(
    "column", ["region_name", "municipalityno", "municipality_name"]
)
def test_drilldown_filter_does_not_change_values(spark, awkward_dir, column):
    unfiltered_df = dashboard.report_municipality_drilldown(spark, awkward_dir)
    filter_value = unfiltered_df.dropna().first()[column]
    filtered_df = dashboard.report_municipality_drilldown(
        spark, awkward_dir, **{column: filter_value}
    )
    assert row_multiset(filtered_df) == row_multiset(
        unfiltered_df.filter(unfiltered_df[column] == filter_value)
    )


def test_enrichment_broadcasts_small_mapping_without_shuffle(spark, sample_dir, capsys):
    plan = get_query_plan(read_enriched(spark, sample_dir), capsys)
    assert (
        "BroadcastHashJoin" in plan
        and "hashpartitioning" not in plan
        and "Python" not in plan
    )


def test_reports_prune_unit_count_columns_and_push_down_filters(
    spark, sample_dir, capsys
):
    plan = get_query_plan(dashboard.report_national_trend(spark, sample_dir), capsys)
    assert "numbersolarpanels" not in plan and "partial_max" in plan
    assert re.search(r"PushedFilters: .*IsNotNull\(solarpowercapacity\)", plan)


def test_top_n_limit_is_applied_before_shuffle(spark, sample_dir, capsys):
    plan = get_query_plan(
        dashboard.top_municipalities_per_region(spark, sample_dir), capsys
    )
    assert "row_number(), 5, Partial" in plan


def test_reports_built_together_match_standalone_sql(spark, warehouse, awkward_dir):
    facts, mapping = (
        read_input(spark, awkward_dir, name) for name in (FACTS_TABLE, MAPPING_TABLE)
    )
    for name in rebuild_reports(warehouse, facts, mapping):
        assert_same_rows(warehouse.read(name), run_sql(statement(name), awkward_dir))


def test_drilldown_does_not_shuffle_fact_rows_by_region(
    spark, large_plans, sample_dir, capsys
):
    plan = get_query_plan(
        dashboard.report_municipality_drilldown(spark, sample_dir), capsys
    )
    # The only shuffle by region is for the partial aggregates of the regional totals.
    assert len(re.findall(r"hashpartitioning\(.*region_name", plan)) == 1
    assert "BroadcastHashJoin Inner" in plan
