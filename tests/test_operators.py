"""Test skew-safe operators against brute-force results, using small- and large-input plans."""

import random
from collections import Counter
from contextlib import nullcontext

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.builders import row_multiset, nothing_is_small, get_query_plan
from wattshed.operators.components import connected_components
from wattshed.operators.frames import create_literal_df
from wattshed.operators.joins import lookup_join, many_to_many_left_join
from wattshed.operators.neighbours import find_nearest_neighbours
from wattshed.operators.ordering import (
    RunningAggregate,
    split_hot_groups,
    slice_rows,
    with_descending_rank,
    with_running_aggregates,
)
from wattshed.operators.winners import last_per_key, min_row_per_key


@pytest.fixture(params=["small plans", "large plans"])
def either_plan(request, spark):
    with nothing_is_small(spark) if request.param == "large plans" else nullcontext():
        yield


@pytest.mark.parametrize("nulls_match", [False, True])
@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_join_matches_nested_loop_join(spark, large_plans, how, nulls_match):
    rows = [("hot", 0)] * 60 + [(None, 1)] * 30 + [("cold", 2), ("unknown", 3)]
    lookup_rows = [
        ("hot", "a"),
        ("hot", "b"),
        ("cold", "c"),
        (None, "d"),
        ("unused", "e"),
    ]
    expected = Counter()
    for key, value in rows:
        labels = [
            label
            for lookup_key, label in lookup_rows
            if lookup_key == key and (key or nulls_match)
        ]
        if how in ("left_semi", "left_anti"):
            expected[key, value] += bool(labels) == (how == "left_semi")
        else:
            unmatched = [None] if how == "left" else []
            expected.update((key, value, label) for label in labels or unmatched)

    joined_df = lookup_join(
        create_literal_df(spark, rows, "key string, value int").repartition(6),
        create_literal_df(spark, lookup_rows, "key string, label string"),
        ["key"],
        how,
        nulls_match=nulls_match,
    )
    assert row_multiset(joined_df) == +expected


def test_join_skewed_on_both_sides_matches_plain_join(spark, large_plans):
    key_template = "CASE WHEN id % 3 = 0 THEN -1 WHEN id % 5 = 0 THEN NULL WHEN id > 60 THEN {} ELSE id END"
    left_df = spark.range(0, 120, numPartitions=6).selectExpr(
        f"{key_template.format(-2)} AS key", "id"
    )
    right_df = spark.range(40, 200, numPartitions=2).selectExpr(
        f"{key_template.format(1)} AS key", "-id"
    )
    joined_df = many_to_many_left_join(left_df, right_df, ["key"])
    assert row_multiset(joined_df) == row_multiset(
        left_df.join(right_df, "key", "left")
    )


def test_join_spreads_identical_hot_key_rows_across_partitions(spark, large_plans):
    df = spark.range(0, 4000, numPartitions=16).selectExpr(
        "IF(id % 4 = 0, id, -1) AS key"
    )
    lookup_df = spark.range(-1, 4000).selectExpr("id AS key", "id AS label")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        joined_df = lookup_join(df, lookup_df, ["key"])
        rows_per_partition = row_multiset(joined_df.select(F.spark_partition_id()))
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert rows_per_partition.total() == 4000
    assert max(rows_per_partition.values()) < 1500


def test_lookup_is_broadcast_only_when_small(spark, capsys):
    df = spark.range(10)
    lookup_df = spark.range(5).withColumn("label", F.col("id") + 1)
    assert "SortMergeJoin" not in get_query_plan(
        lookup_join(df, lookup_df, ["id"]), capsys
    )
    with nothing_is_small(spark):
        assert "SortMergeJoin" in get_query_plan(
            lookup_join(df, lookup_df, ["id"]), capsys
        )


def test_running_aggregates_span_block_boundaries(spark, either_plan):
    rng = random.Random(1)
    rows = [
        (key, position, rng.choice([None, *range(9)]))
        for key in "ab"
        for position in rng.sample(range(200), 40)
    ]
    expected = Counter()
    for key, position, value in rows:
        preceding = [
            v for k, p, v in rows if k == key and p < position and v is not None
        ]
        following = [
            v for k, p, v in rows if k == key and p > position and v is not None
        ]
        aggregates = (
            sum(preceding),
            max(preceding, default=None),
            min(following, default=None),
        )
        expected[(key, position, value, *aggregates)] += 1

    result_df = with_running_aggregates(
        create_literal_df(spark, rows, "key string, place int, value int"),
        keys=["key"],
        order=["place"],
        total=RunningAggregate("sum", F.col("value")),
        peak=RunningAggregate("max", F.col("value")),
        low_ahead=RunningAggregate("min", F.col("value"), ahead=True),
    )
    assert row_multiset(result_df) == expected


def test_only_hot_key_is_split_into_blocks_even_with_tied_timestamps(
    spark, large_plans
):
    df = spark.range(6000).selectExpr(
        "IF(id < 3000, -1, id) AS key", "0 AS instant", "id"
    )
    block_sizes = row_multiset(
        split_hot_groups(df, "key", ["instant", "id"]).selectExpr("key < 0", "_block")
    )
    assert block_sizes.pop((False, None)) == 3000
    assert len(block_sizes) >= 4 and max(block_sizes.values()) < 1100


def test_unskewed_keys_use_single_window(spark, large_plans, capsys):
    df = spark.range(6000).selectExpr("id % 1000 AS key", "id")
    plan = get_query_plan(
        with_running_aggregates(
            df, ["key"], ["id"], n=RunningAggregate("sum", F.lit(1))
        ),
        capsys,
    )
    assert plan.count("hashpartitioning") == 1 and "Join" not in plan


def test_descending_rank_counts_greater_values(spark, either_plan):
    values = [100.0] * 5 + [0.0, -0.0, 0.01, -0.01, 99.99, -250.0, 1e300, None, None]
    non_null_values = [value for value in values if value is not None]
    expected = Counter(
        (value, 1 + sum(value is None or other > value for other in non_null_values))
        for value in values
    )
    df = create_literal_df(spark, [(value,) for value in values], "value double")
    assert row_multiset(with_descending_rank(df, "value", "rank")) == expected


@pytest.mark.parametrize("top_k_rows", [1000, 0])
def test_consecutive_slices_reconstruct_sorted_table(spark, top_k_rows):
    rng = random.Random(2)
    rows = [(rng.choice([None, 1, 2]), rng.randrange(3)) for _ in range(50)]
    df = create_literal_df(spark, rows, "a int, b int").repartition(4)
    slices = [
        slice_rows(df, ["b"], start, 20, top_k_rows=top_k_rows) for start in (0, 20, 40)
    ]
    sorted_rows = sorted(rows, key=lambda row: (row[1], row[0] or 0))
    actual = [tuple(row) for page in slices for row in sorted(page.collect())]
    assert actual == [
        (row_number, *row) for row_number, row in enumerate(sorted_rows, 1)
    ]


def test_deduplication_keeps_whole_rows(spark):
    df = create_literal_df(
        spark,
        [("k", 1, "a", None), ("k", 2, None, "a"), ("k", 1, "a", "z")],
        "key string, turn int, first string, second string",
    )
    assert row_multiset(last_per_key(df, ["key"], ["turn"])) == {("k", 2, None, "a"): 1}
    assert row_multiset(min_row_per_key(df.drop("turn"), ["key"])) == {
        ("k", "a", "z"): 1
    }


def test_connected_components_handle_long_chains_stars_and_cycles(spark):
    rng = random.Random(3)
    nodes = rng.sample(range(1000), 130)
    chain = sorted(nodes[:40]) + nodes[40:80]
    star = nodes[80:120]
    cycle = nodes[120:129]
    edges = [*zip(chain, chain[1:]), *((star[0], node) for node in star)]
    edges += [*zip(cycle, cycle[1:] + cycle[:1]), (nodes[129], nodes[129])]
    expected = Counter(
        (node, min(component))
        for component in (chain, star, cycle)
        for node in component
        if node != min(component)
    )
    assert (
        row_multiset(
            connected_components(create_literal_df(spark, edges * 2, "a int, b int"))
        )
        == expected
    )


def _make_simplex_points(count: int) -> np.ndarray:
    """Generate simplex points: an outlier vertex, a sparse sample, a dense line and duplicates."""
    rng = np.random.default_rng(4)
    line = np.zeros((count, 5))
    line[:, 3] = rng.random(count)
    line[:, 4] = 1 - line[:, 3]
    duplicates = np.tile([0.0, 0.0, 0.0, 0.0, 1.0], (count, 1))
    return np.vstack([np.eye(5)[:1], rng.dirichlet([0.5] * 5, count), line, duplicates])


@pytest.mark.parametrize("size", [1, 4, 601])
def test_approximate_neighbours_are_within_tolerance_of_exact(spark, either_plan, size):
    points = _make_simplex_points(200)[:size]
    points_df = create_literal_df(
        spark, enumerate(points.tolist()), "id int, vector array<double>"
    )
    neighbours = find_nearest_neighbours(
        points_df, dimensions=5, count=5, tolerance=0.02
    ).collect()

    distances = np.linalg.norm(points[:, None] - points[None], axis=2)
    sorted_distances = np.sort(distances, axis=1)
    ranks = range(1, min(5, size - 1) + 1)
    assert sorted(row[:2] for row in neighbours) == [
        (i, rank) for i in range(size) for rank in ranks
    ]
    assert len({(row.id, row.neighbour_id) for row in neighbours}) == len(neighbours)
    for row in neighbours:
        assert row.id != row.neighbour_id
        assert row.distance == pytest.approx(distances[row.id, row.neighbour_id])
        assert row.distance <= sorted_distances[row.id, row.place] + 0.02


def test_neighbours_match_with_and_without_broadcast(spark):
    points = enumerate(_make_simplex_points(200).tolist())
    points_df = create_literal_df(spark, points, "id int, vector array<double>")
    broadcast_result = row_multiset(
        find_nearest_neighbours(points_df, dimensions=5, count=5, tolerance=0.02)
    )
    with nothing_is_small(spark):
        assert (
            row_multiset(
                find_nearest_neighbours(
                    points_df, dimensions=5, count=5, tolerance=0.02
                )
            )
            == broadcast_result
        )
