"""Tests that approximate aggregates stay within their error bounds."""

import math

import pytest

from tests.builders import row_multiset
from tests.comparison import run_sql
from wattshed.plain_sql import statement
from wattshed.plans import estimates


def test_coverage_is_exact_below_sketch_capacity(spark, awkward_dir):
    expected = run_sql(
        f"""SELECT label, count(*), count(DISTINCT municipalityno)
            FROM (SELECT *, unnest([month[:7], month[:4], 'all']) AS label
                  FROM ({statement("keyed_facts")}))
            GROUP BY label""",
        awkward_dir,
    )
    actual_df = estimates.approx_reporting_coverage(spark, awkward_dir).drop(
        "period_kind"
    )
    assert row_multiset(actual_df) == {
        tuple(row.values()): 1 for row in expected.to_pylist()
    }


def test_high_cardinality_coverage_is_within_tolerance_and_ignores_duplicates(spark):
    facts_df = spark.range(120_000).selectExpr(
        "IF(id < 60000, '2024-01-01', '2024-02-01') AS month",
        "string(id % 90000) AS municipalityno",
    )

    def estimate_coverage(df) -> dict:
        periods_df = estimates.estimate_coverage_by_period(
            estimates.coverage_sketches(df)
        )
        return dict(
            periods_df.select("period_label", "approx_municipalities").collect()
        )

    approx_counts = estimate_coverage(facts_df.coalesce(1))
    exact_counts = {"2024-01": 60_000, "2024-02": 60_000, "2024": 90_000, "all": 90_000}
    assert approx_counts == pytest.approx(exact_counts, rel=0.03)
    assert estimate_coverage(facts_df.union(facts_df).repartition(5)) == approx_counts


def test_quantile_rank_error_is_within_one_percent(spark, larger_sample_dir):
    total_sql = statement("total_mw")
    renewable_sql = statement("renewable_mw")
    groups = run_sql(
        f"""SELECT region_name, year(month_date), list_sort(list(({renewable_sql}) * 100 / ({total_sql})))
            FROM ({statement("dated_facts")})
            LEFT JOIN ({statement("code_labels")}) USING (municipalityno)
            WHERE month_date IS NOT NULL AND {total_sql} > 0
            GROUP BY ALL""",
        larger_sample_dir,
    )
    shares_by_group = {
        tuple(group): shares for *group, shares in map(dict.values, groups.to_pylist())
    }
    actual = estimates.approx_share_quantiles(spark, larger_sample_dir).collect()
    assert {row[:2]: row.row_count for row in actual} == {
        k: len(v) for k, v in shares_by_group.items()
    }
    for row in actual:
        shares, row_count = shares_by_group[row[:2]], row.row_count
        for quantile, value in zip((0.1, 0.5, 0.9), row[3:]):
            min_rank = max(math.floor((quantile - 0.01) * row_count), 1)
            max_rank = min(math.ceil((quantile + 0.01) * row_count) + 1, row_count)
            assert shares[min_rank - 1] <= value <= shares[max_rank - 1]


def test_finds_frequent_values_regardless_of_partition_distribution(spark):
    df = spark.range(0, 20_000, numPartitions=7).selectExpr(
        """CASE WHEN id % 50 = 0 THEN 'scattered' WHEN id < 400 THEN 'bunched'
                WHEN id % 100 = 1 THEN 'too rare' WHEN id % 3 = 0 THEN NULL
                ELSE string(id) END AS a""",
        "string(NULL) AS b",
    )
    assert row_multiset(
        estimates.find_frequent_values(df, ["a", "b"], least_share=0.014)
    ) == {
        ("a", "scattered", 400, 20_000): 1,
        ("a", "bunched", 392, 20_000): 1,
    }
