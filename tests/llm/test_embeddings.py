"""Test nearest-neighbour search and near-duplicate grouping against brute-force comparison."""

import numpy as np
import pytest

from tests.llm.corpora import (
    make_embeddings,
    reference_connected_components,
    with_conflicting_columns,
)
from wattshed.llm import cover_trees
from wattshed.llm.embedding_copies import group_similar_embeddings
from wattshed.llm.neighbours import (
    chi_square_quantile,
    embedding_neighbours,
    find_nearest_neighbours,
)
from wattshed.llm.vectors import read_embeddings

INVALID_VECTORS = [
    None,
    [],
    [0.0, 0.0],
    [1.0, None],
    [1.0, np.nan],
    [np.inf, 1.0],
    [1.0, 0.0, 0.0],
]


def make_clustered_vectors(seed, sizes_and_spreads, dimensions=24):
    rng = np.random.default_rng(seed)
    clusters = [
        rng.normal(size=dimensions) + spread * rng.normal(size=(size, dimensions))
        for size, spread in sizes_and_spreads
    ]
    return rng.permutation(np.vstack(clusters))


def compute_recall(results, vectors, query_ids, k):
    scores = vectors @ vectors.T
    np.fill_diagonal(scores, -np.inf)
    expected = {
        (query, neighbour)
        for query in query_ids
        for neighbour in np.argsort(-scores[query])[:k]
    }
    assert len(results) == len(expected)
    assert all(
        row.score == pytest.approx(scores[row.query_id, row.vec_id], abs=1e-12)
        for row in results
    )
    assert sorted(results) == sorted(
        results, key=lambda row: (row.query_id, -row.score, row.vec_id)
    )
    return len(expected & {(row.query_id, row.vec_id) for row in results}) / len(
        expected
    )


def test_chi_square_quantiles_match_reference_values():
    assert chi_square_quantile(0.95, 1) == pytest.approx(3.841, abs=1e-3)
    assert chi_square_quantile(0.99, 8) == pytest.approx(20.090, abs=1e-3)


def test_recall_on_sample_embeddings(spark, larger_sample_dir):
    vectors = np.array(
        [
            row.embedding
            for row in sorted(read_embeddings(spark, larger_sample_dir).collect())
        ]
    )
    results = embedding_neighbours(spark, larger_sample_dir).collect()
    assert compute_recall(results, vectors, range(0, len(vectors), 20), 20) >= 0.95


@pytest.mark.parametrize("same_length", [True, False])
def test_recall_over_many_cells(spark, same_length):
    vectors = make_clustered_vectors(0, [(100, 0.3)] * 30)
    vectors = cover_trees.directions(vectors) if same_length else vectors
    df = make_embeddings(spark, vectors)
    results = find_nearest_neighbours(
        df.filter("vec_id % 10 = 0"), df, 10, block_rows=300
    ).collect()
    assert compute_recall(results, vectors, range(0, len(vectors), 10), 10) >= 0.95


def test_ties_in_skewed_group_are_broken_by_lowest_id(spark):
    vectors = cover_trees.directions(make_clustered_vectors(1, [(900, 9.0)]))
    vectors[::3] = vectors[0]
    df = make_embeddings(spark, vectors)
    results = find_nearest_neighbours(
        df.filter("vec_id = 3"), df, 4, block_rows=50
    ).collect()
    assert [(row.rank, row.vec_id) for row in sorted(results)] == [
        (1, 0),
        (2, 6),
        (3, 9),
        (4, 12),
    ]


def make_edge_case_embeddings(spark):
    vectors = [
        [1.0, 0.0],
        [1.0, 0.0],
        [2.0, 0.0],
        [-1.0, 0.5],
        [1.0, 0.0],
        *INVALID_VECTORS,
    ]
    return with_conflicting_columns(
        make_embeddings(spark, vectors, [1, 1, 2, 3, None, *range(10, 17)])
    )


def test_search_handles_small_input_with_duplicate_and_invalid_vectors(spark):
    df = make_edge_case_embeddings(spark)
    assert sorted(find_nearest_neighbours(df, df, 5).collect()) == [
        *[(1, 1, 2, 2.0), (1, 2, 3, -1.0)],
        *[(2, 1, 1, 2.0), (2, 2, 3, -2.0)],
        *[(3, 1, 1, -1.0), (3, 2, 2, -2.0)],
    ]


def test_grouping_handles_duplicate_and_invalid_vectors(spark):
    singletons = {(vec_id, 0, vec_id, True) for vec_id in (3, None, *range(10, 17))}
    results = group_similar_embeddings(make_edge_case_embeddings(spark)).collect()
    assert (
        set(results) == {(1, 1, 1, True), (2, 1, 1, False), *singletons}
        and len(results) == 11
    )


def test_empty_input_returns_no_rows(spark):
    empty_df = make_embeddings(spark, [])
    single_row_df = make_embeddings(spark, [[1.0]])
    assert find_nearest_neighbours(single_row_df, empty_df, 3).collect() == []
    assert find_nearest_neighbours(empty_df, single_row_df, 3).collect() == []
    assert group_similar_embeddings(empty_df).collect() == []


def test_cover_tree_radii_bound_points_and_halve_per_level():
    tree = cover_trees.build_tree(
        {"vector": make_clustered_vectors(2, [(300, 0.05), (300, 0.5)], dimensions=3)}
    )
    unit_vectors = cover_trees.directions(tree["vector"])
    for node, (start, end, radius) in enumerate(
        zip(tree["start"], tree["end"], tree["radius"])
    ):
        assert (
            np.linalg.norm(unit_vectors[start:end] - unit_vectors[start], axis=1).max()
            <= radius + 1e-7
        )
        children = tree["first_child"][node] + np.arange(tree["children"][node])
        if end - start > 8:
            assert tree["start"][children[0]] == start
            assert (
                tree["radius"][children].max() <= 2 ** np.floor(np.log2(radius)) + 1e-7
            )


@pytest.mark.parametrize(
    ("cosine", "block_rows"), [(0.9, 200), (0.9, 8192), (0.5, 400)]
)
def test_grouping_matches_brute_force(spark, cosine, block_rows):
    vectors = make_clustered_vectors(
        3, [(500, 0.02), (300, 0.33), (200, 0.2), *[(5, 0.3)] * 40, (300, 9.0)]
    )
    vectors = np.vstack([vectors, vectors[:50], 3 * vectors[40:70]])
    vectors = np.vstack(
        [vectors, vectors[:200] + make_clustered_vectors(4, [(200, 9.0)]) / 20]
    )
    unit_vectors = cover_trees.directions(vectors)
    adjacency = unit_vectors @ unit_vectors.T >= cosine
    results = sorted(
        group_similar_embeddings(
            make_embeddings(spark, vectors), cosine, block_rows=block_rows
        ).collect()
    )
    assert [row.n_links for row in results] == (adjacency.sum(axis=1) - 1).tolist()
    assert [row.component_id for row in results] == reference_connected_components(
        adjacency
    )
    assert all(row.kept == (row.vec_id == row.component_id) for row in results)


def test_grouping_at_similarity_threshold_boundary(spark):
    above, below = (np.arccos(0.9 + epsilon) for epsilon in (1e-12, -1e-12))
    vectors = [
        [1.0, 0.0],
        [np.cos(above), np.sin(above)],
        [np.cos(below), -np.sin(below)],
    ]
    results = sorted(
        group_similar_embeddings(make_embeddings(spark, vectors)).collect()
    )
    assert results == [(0, 1, 0, True), (1, 1, 0, False), (2, 0, 2, True)]
