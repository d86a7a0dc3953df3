"""Approximate maximum inner product search using stable projections (SRS; Sun et al., 2014).

An extra coordinate maps all vectors onto a sphere, where maximizing the inner product is equivalent
to minimizing distance. Gaussian random projections then reduce the dimensionality, so a squared
projected distance is the true squared distance times a chi-square variable. Each query visits
kd-tree leaves in order of projected distance. Candidates are scored on the original vectors until
a chi-square test indicates that any vector closer than the current k-th would have been found.

The top levels of the tree are fitted on a sample and partition the table into cells; the lower
levels are built within tasks over all rows. Each query searches its own cell first, then only the
cells that the test cannot prune.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattshed.llm.vectors import (
    Arrays,
    Blocks,
    make_numpy_udf,
    rowwise_dot,
    read_embeddings,
    sample_matrix,
    prepare_vectors,
)
from wattshed.operators.frames import evaluate_once, create_literal_df
from wattshed.operators.staging import materialize, staging_area

QUERY_ID_MODULUS = 20
NUM_NEIGHBOURS = 20

_LEAF_ROWS = 128
_SAMPLED_ROWS_PER_CELL = 16
# Allows for rounding error in a matrix product, relative to the norms of the two vectors.
_FLOAT_TOLERANCE = 1e-9
_MATCH_SCHEMA = "query_id bigint, vec_id bigint, score double"


def find_nearest_neighbours(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    *,
    confidence: float = 0.97,
    dimensions: int = 8,
    sample_rows: int = 16_384,
    block_rows: int = 8_192,
) -> DataFrame:
    """Return each query's top ``k`` candidates as ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. The score is the exact
    inner product, with ties broken by the smaller id. A query never matches its own id, and gets
    all candidates if there are fewer than ``k``. Each true neighbour is found with a probability
    of at least ``confidence``. At most ``sample_rows`` candidates are used to fit the cells.

    Invalid vectors (see :mod:`wattshed.llm.vectors`) are dropped and ids are deduplicated. The
    result is empty if either input is empty.
    """
    if k < 1 or not 0 < confidence < 1:
        raise ValueError("k must be at least 1, and confidence between 0 and 1")
    with staging_area() as stage:
        vectors = stage(prepare_vectors(candidates))
        num_vectors, max_norm = vectors.agg(F.count("*"), F.max("norm")).first()
        if not num_vectors:
            return _top_k_per_query(
                create_literal_df(candidates.sparkSession, [], _MATCH_SCHEMA), k
            )
        sample = sample_matrix(vectors, num_vectors, sample_rows)
        projection_matrix = np.random.default_rng(0).standard_normal(
            (sample.shape[1] + 1, dimensions)
        )
        space = _Projection(
            projection_matrix, max_norm, chi_square_quantile(confidence, dimensions)
        )
        num_cells = min(num_vectors / block_rows, len(sample) / _SAMPLED_ROWS_PER_CELL)
        cell_tree = _KdTree.fit(space.of_candidates(sample), num_cells)

        projected_candidates = stage(
            _project_and_assign_cells(vectors, space.of_candidates, cell_tree)
        )
        index = Blocks.of(
            projected_candidates.drop("norm"), 2 * block_rows, _build_leaf_index
        )
        valid_queries = prepare_vectors(
            queries.filter(F.size("embedding") == sample.shape[1])
        )
        projected_queries = stage(
            _project_and_assign_cells(valid_queries, space.of_queries, cell_tree)
        )

        def search_cells(probes: DataFrame) -> DataFrame:
            query_blocks = Blocks.of(probes, max(1, block_rows // 2))
            return query_blocks.meet(
                index, partial(_search_block, space=space, k=k), _MATCH_SCHEMA
            )

        own_cell_matches = stage(
            _top_k_per_query(
                search_cells(projected_queries.withColumn("floor", F.lit(-math.inf))), k
            )
        )
        kth_scores = own_cell_matches.filter(f"rank = {k}").selectExpr(
            "query_id AS vec_id", "score AS floor"
        )
        bounded_queries = projected_queries.join(kth_scores, "vec_id", "left").fillna(
            -math.inf, ["floor"]
        )
        nearby_cell_matches = search_cells(
            stage(_expand_to_nearby_cells(bounded_queries, projected_candidates, space))
        )
        return materialize(
            _top_k_per_query(
                own_cell_matches.drop("rank").unionByName(nearby_cell_matches), k
            )
        )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 nearest neighbours of each embedding whose id is divisible by 20."""
    embeddings = read_embeddings(spark, data_dir)
    return find_nearest_neighbours(
        embeddings.filter(F.col("vec_id") % QUERY_ID_MODULUS == 0),
        embeddings,
        NUM_NEIGHBOURS,
    )


def chi_square_quantile(probability: float, degrees_of_freedom: int) -> float:
    """Compute the inverse CDF of the chi-square distribution by bisection."""

    def cdf(value: float) -> float:
        half = value / 2
        powers = (degrees_of_freedom / 2 + term for term in range(int(value) + 60))
        return sum(
            math.exp(p * math.log(half) - half - math.lgamma(p + 1)) for p in powers
        )

    low, high = 0.0, 10.0 * degrees_of_freedom + 100
    while high - low > 1e-9:
        middle = (low + high) / 2
        low, high = (middle, high) if cdf(middle) < probability else (low, middle)
    return high


@dataclass(frozen=True)
class _Projection:
    """Random projection of vectors, with the early termination bound for the projected search."""

    directions: np.ndarray
    longest: float
    quantile: float

    def of_candidates(self, vectors: np.ndarray) -> np.ndarray:
        """Scale candidates into the unit ball, augment them to unit norm and project them."""
        scaled = vectors / self.longest
        extra_coordinate = np.sqrt(np.maximum(0, 1 - np.square(scaled).sum(axis=1)))
        return np.column_stack([scaled, extra_coordinate]) @ self.directions

    def of_queries(self, vectors: np.ndarray) -> np.ndarray:
        """Normalize queries and project them, treating the extra coordinate as zero."""
        return (
            vectors
            / np.linalg.norm(vectors, axis=1, keepdims=True)
            @ self.directions[:-1]
        )

    def reach(self, kth_score: np.ndarray, norm: np.ndarray) -> np.ndarray:
        """Return each query's squared search radius in projected space, given its k-th best score."""
        return self.quantile * (
            2 - 2 * kth_score / norm / self.longest + _FLOAT_TOLERANCE
        )


@dataclass(frozen=True)
class _KdTree:
    """A kd-tree stored as the split axis and threshold of each node, level by level."""

    levels: list[tuple[np.ndarray, np.ndarray]]

    @classmethod
    def fit(cls, points: np.ndarray, min_leaves: float) -> "_KdTree":
        """Split at the median of the highest-variance axis until ``min_leaves`` is reached."""
        levels, nodes = [], [points]
        while len(nodes) < min_leaves:
            axes = [node.var(axis=0).argmax() if len(node) else 0 for node in nodes]
            thresholds = [
                np.median(node[:, axis]) if len(node) else 0.0
                for node, axis in zip(nodes, axes)
            ]
            levels.append((np.array(axes), np.array(thresholds)))
            nodes = [
                node[(node[:, axis] > threshold) == is_right]
                for node, axis, threshold in zip(nodes, axes, thresholds)
                for is_right in (False, True)
            ]
        return cls(levels)

    def leaf_of(self, points: np.ndarray) -> np.ndarray:
        """Return the leaf index of each point."""
        node = np.zeros(len(points), np.int32)
        for axes, thresholds in self.levels:
            node = 2 * node + (
                points[np.arange(len(points)), axes[node]] > thresholds[node]
            )
        return node


def _project_and_assign_cells(
    vectors: DataFrame, project, cell_tree: _KdTree
) -> DataFrame:
    """Add each vector's projected ``point`` and its ``cell``."""

    def assign_cells(matrix: np.ndarray) -> list[tuple]:
        points = project(matrix)
        return list(zip(points, cell_tree.leaf_of(points).tolist()))

    assignment = make_numpy_udf(assign_cells, "point array<double>, cell int")("vector")
    return evaluate_once(vectors, "at", assignment).select(*vectors.columns, "at.*")


def _build_leaf_index(block: Arrays) -> Arrays:
    """Sort a block by kd-tree leaf and add the leaf offsets (``edges``) and bounding boxes."""
    points = block.pop("point")
    leaf_ids = _KdTree.fit(points, len(points) / _LEAF_ROWS).leaf_of(points)
    order = leaf_ids.argsort(kind="stable")
    # Splits cannot separate identical points, so an oversized leaf is stored as multiple leaves.
    offset_in_leaf = np.arange(len(leaf_ids)) - np.searchsorted(
        leaf_ids[order], leaf_ids[order]
    )
    starts = np.flatnonzero(offset_in_leaf % _LEAF_ROWS == 0)
    return {name: values[order] for name, values in block.items()} | {
        "edges": np.append(starts, len(leaf_ids)),
        "low": np.minimum.reduceat(points[order], starts),
        "high": np.maximum.reduceat(points[order], starts),
    }


def _squared_box_distances(
    points: np.ndarray, low: np.ndarray, high: np.ndarray
) -> np.ndarray:
    """Return the squared distance from each point to each bounding box."""
    distances = np.zeros((len(points), len(low)))
    for axis, coords in enumerate(points.T[:, :, None]):
        distances += np.square(coords - coords.clip(low[:, axis], high[:, axis]))
    return distances


def _expand_to_nearby_cells(
    queries: DataFrame, projected_candidates: DataFrame, space: _Projection
) -> DataFrame:
    """Explode each query to one row per ``cell`` within its search radius, excluding its own."""
    coords = [F.col("point")[axis] for axis in range(space.directions.shape[1])]
    bounds = (F.array(*map(agg_fn, coords)) for agg_fn in (F.min, F.max))
    cells, low, high = map(
        np.array, zip(*projected_candidates.groupBy("cell").agg(*bounds).collect())
    )

    def find_nearby_cells(point, own_cell, kth_score, norm) -> list[list[int]]:
        in_radius = (
            _squared_box_distances(point, low, high)
            <= space.reach(kth_score, norm)[:, None]
        )
        return [
            cells[mask].tolist() for mask in in_radius & (cells != own_cell[:, None])
        ]

    nearby_cells = make_numpy_udf(find_nearby_cells, "array<int>")(
        "point", "cell", "floor", "norm"
    )
    return queries.withColumn("cell", F.explode(nearby_cells))


def _search_block(queries: Arrays, index: Arrays, space: _Projection, k: int) -> Arrays:
    """Search an index block for a block of queries, nearest leaves first in batches of 1, 2, 4, ..."""
    distances = _squared_box_distances(queries["point"], index["low"], index["high"])
    leaf_batches = np.log2(
        distances.argsort(axis=1, kind="stable").argsort(axis=1) + 1
    ).astype(np.int8)
    scores = np.full((len(distances), k), -np.inf)
    ids = np.zeros((len(distances), k), np.int64)
    for batch in range(leaf_batches.max() + 1):
        for leaf, in_batch in enumerate((leaf_batches == batch).T):
            batch_queries = np.flatnonzero(in_batch)
            kth_score = np.maximum(
                queries["floor"][batch_queries], scores[batch_queries, -1]
            )
            in_radius = distances[batch_queries, leaf] <= space.reach(
                kth_score, queries["norm"][batch_queries]
            )
            active_queries = batch_queries[in_radius]
            start, end = index["edges"][leaf : leaf + 2]
            min_score = (
                kth_score[in_radius]
                - _FLOAT_TOLERANCE * space.longest * queries["norm"][active_queries]
            )
            products = queries["vector"][active_queries] @ index["vector"][start:end].T
            i, j = np.nonzero(products >= min_score[:, None])
            i, j = active_queries[i], start + j
            is_not_self = queries["vec_id"][i] != index["vec_id"][j]
            if is_not_self.any():
                i, j = i[is_not_self], j[is_not_self]
                exact_scores = rowwise_dot(queries["vector"], i, index["vector"], j)
                _merge_top_k(scores, ids, i, exact_scores, index["vec_id"][j])
    has_match = scores > -np.inf
    query_ids = np.repeat(queries["vec_id"], has_match.sum(axis=1))
    return {"query_id": query_ids, "vec_id": ids[has_match], "score": scores[has_match]}


def _merge_top_k(
    scores: np.ndarray,
    ids: np.ndarray,
    rows: np.ndarray,
    new_scores: np.ndarray,
    new_ids: np.ndarray,
) -> None:
    """Merge new candidates into each row's sorted top-k ``scores`` and ``ids``, in place."""
    k, updated_rows = scores.shape[1], np.unique(rows)
    rows = np.append(np.repeat(updated_rows, k), rows)
    all_scores = np.append(scores[updated_rows], new_scores)
    all_ids = np.append(ids[updated_rows], new_ids)
    order = np.lexsort((all_ids, -all_scores, rows))
    top_k = order[np.searchsorted(rows[order], updated_rows)[:, None] + np.arange(k)]
    scores[updated_rows], ids[updated_rows] = all_scores[top_k], all_ids[top_k]


def _top_k_per_query(matches: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` matches per query. Spark applies the limit per task before shuffling."""
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return matches.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )
