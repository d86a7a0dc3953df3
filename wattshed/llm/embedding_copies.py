"""Exact near-duplicate detection for embeddings, using dual cover tree traversal.

Dense nodes of a cover tree built on a sample define nested cells. Each vector is assigned to the
smallest cell that covers it, and probes a smaller cell only if the covering radius allows a match.
Cells are split into blocks, each with its own cover tree, and tasks traverse two trees at a time.
A cell whose diameter is below the threshold is a clique, so it needs no traversal.

Links are counted per tree node and emitted as star graphs, so a group of duplicates is never
expanded into all of its pairs.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattshed.llm.cover_trees import (
    DISTANCE_TOLERANCE,
    build_tree,
    chord_distance,
    directions,
    find_linked_node_pairs,
)
from wattshed.llm.groups import linked_groups, union_components
from wattshed.llm.vectors import (
    Arrays,
    Blocks,
    make_numpy_udf,
    read_embeddings,
    sample_matrix,
    prepare_vectors,
)
from wattshed.operators.frames import create_literal_df
from wattshed.operators.joins import lookup_join
from wattshed.operators.staging import materialize, staging_area

COSINE_THRESHOLD = 0.9

# Partial link stats for a vector: `reached` counts its neighbours (including itself), and `other`
# is the id of a vector in the same connected component.
_LINK_STATS_SCHEMA = "vec_id bigint, reached bigint, other bigint"


def group_similar_embeddings(
    df: DataFrame,
    cosine: float = COSINE_THRESHOLD,
    *,
    sample_rows: int = 4_096,
    block_rows: int = 8_192,
) -> DataFrame:
    """Return one row per ``vec_id``, with ``n_links``, ``component_id`` and ``kept``.

    Two ``embedding`` values are linked if and only if their double-precision cosine similarity is
    at least ``cosine``. The minimum id in each connected component is its ``component_id`` and is
    the one kept. The sample of at most ``sample_rows`` vectors only affects partitioning.

    Invalid vectors (see :mod:`wattshed.llm.vectors`) have no links and are kept. A duplicate or
    null id produces one row. Other columns are ignored, and empty input returns no rows.
    """
    with staging_area() as stage:
        vectors = stage(prepare_vectors(df).drop("norm"))
        min_id = F.min("vec_id").alias("vec_id")
        copy_count = F.count("*").alias("copies")
        distinct_vectors = stage(vectors.groupBy("vector").agg(min_id, copy_count))
        link_stats = stage(
            _compute_link_stats(
                distinct_vectors, cosine, sample_rows, block_rows, stage
            )
        )
        roots = linked_groups(
            stage(link_stats.filter("vec_id != other").select("vec_id", "other"))
        )
        linked_vectors = stage(
            link_stats.groupBy("vec_id")
            .agg((F.sum("reached") - 1).alias("n_links"))
            .filter("n_links > 0")
            .join(distinct_vectors, "vec_id")
            .join(roots.toDF("vec_id", "root"), "vec_id", "left")
            .select("vector", "n_links", F.coalesce("root", "vec_id").alias("root"))
        )
        links_by_id = lookup_join(vectors, linked_vectors, ["vector"], "inner").drop(
            "vector"
        )
        ids = df.selectExpr("bigint(vec_id) AS vec_id").distinct()
        return materialize(
            ids.join(links_by_id, "vec_id", "left").selectExpr(
                "vec_id",
                "coalesce(n_links, 0) AS n_links",
                "coalesce(root, vec_id) AS component_id",
                "coalesce(root = vec_id, true) AS kept",
            )
        )


def embedding_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's link count, component and ``kept`` flag at a cosine threshold of 0.9."""
    return group_similar_embeddings(read_embeddings(spark, data_dir))


@dataclass(frozen=True)
class _Cells:
    """Balls that partition the vectors, by descending radius. The first covers the whole space."""

    centres: np.ndarray
    radii: np.ndarray
    reach: float

    @classmethod
    def fit(
        cls, sample: np.ndarray, min_node_size: float, max_distance: float
    ) -> "_Cells":
        """Create a cell for each node of the sample's cover tree with at least ``min_node_size`` rows."""
        tree = build_tree({"vector": sample})
        balls, stack = [(np.inf, 0)], [0]
        while stack:
            node = stack.pop()
            if tree["end"][node] - tree["start"][node] < min_node_size:
                continue
            is_clique = 2 * tree["radius"][node] < max_distance - 4 * DISTANCE_TOLERANCE
            if node or is_clique:
                radius = max(
                    tree["radius"][node], max_distance / 2 - 2 * DISTANCE_TOLERANCE
                )
                balls.append((radius, tree["start"][node]))
            if not is_clique:
                stack.extend(
                    tree["first_child"][node] + np.arange(tree["children"][node])
                )
        radii, centre_indices = map(np.array, zip(*sorted(balls, reverse=True)))
        return cls(directions(tree["vector"][centre_indices]), radii, max_distance)

    @property
    def cliques(self) -> list[int]:
        """Indices of the cells in which every pair of vectors is linked."""
        return np.flatnonzero(
            2 * (self.radii + DISTANCE_TOLERANCE) < self.reach
        ).tolist()

    def homes(self, vectors: np.ndarray) -> list[int]:
        """Assign each vector to the smallest cell that covers it."""
        return (
            ((self._outside(vectors) <= 0) * np.arange(len(self.radii)))
            .max(axis=1)
            .tolist()
        )

    def visits(
        self, vectors: np.ndarray, assigned_cells: np.ndarray
    ) -> list[list[int]]:
        """Return the cells to probe for each vector: those after its own that may hold a neighbour."""
        is_later = np.arange(len(self.radii)) > assigned_cells[:, None]
        is_near = self._outside(vectors) <= self.reach + DISTANCE_TOLERANCE
        return [np.flatnonzero(row).tolist() for row in is_later & is_near]

    def _outside(self, vectors: np.ndarray) -> np.ndarray:
        return chord_distance(directions(vectors) @ self.centres.T) - self.radii


def _compute_link_stats(
    distinct_vectors: DataFrame,
    cosine: float,
    sample_rows: int,
    block_rows: int,
    stage: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Compute partial link stats that together count each link of each distinct vector once."""
    count = distinct_vectors.count()
    if not count:
        return create_literal_df(distinct_vectors.sparkSession, [], _LINK_STATS_SCHEMA)
    sample = sample_matrix(distinct_vectors, count, sample_rows)
    cells = _Cells.fit(
        sample,
        max(4, block_rows / 4 * len(sample) / count),
        float(chord_distance(cosine)),
    )
    assigned = stage(
        distinct_vectors.withColumn(
            "cell", make_numpy_udf(cells.homes, "int")("vector")
        )
    )
    in_clique = F.col("cell").isin(cells.cliques)
    compare = partial(_compare_blocks, cosine=cosine)

    cell_blocks = Blocks.of(assigned.filter(~in_clique), block_rows, build_tree)
    intra_cell_stats = cell_blocks.meet(cell_blocks, compare, _LINK_STATS_SCHEMA)
    if len(cells.radii) == 1:
        return intra_cell_stats

    probe_cells = make_numpy_udf(cells.visits, "array<int>")("vector", "cell")
    probe_blocks = Blocks.of(
        stage(assigned.withColumn("cell", F.explode(probe_cells))),
        block_rows,
        build_tree,
    )
    target_blocks = Blocks.of(assigned.filter("cell > 0"), block_rows, build_tree)
    clique_totals = assigned.filter(in_clique).groupBy("cell")
    clique_totals = clique_totals.agg(
        F.sum("copies").alias("reached"), F.min("vec_id").alias("other")
    )
    # The broadcast is bounded because there are fewer cells than sampled rows.
    clique_stats = assigned.join(F.broadcast(clique_totals), "cell").select(
        *intra_cell_stats.columns
    )
    return intra_cell_stats.union(
        probe_blocks.meet(target_blocks, compare, _LINK_STATS_SCHEMA)
    ).union(clique_stats)


def _compare_blocks(one: Arrays, other: Arrays, cosine: float) -> Arrays:
    """Compute link stats between two blocks, indexing the rows of ``other`` after those of ``one``."""
    ids = np.append(one["vec_id"], other["vec_id"])
    cumulative_copies = np.concatenate([[0], one["copies"], other["copies"]]).cumsum()
    offset = len(one["vec_id"])
    labels = np.arange(len(ids))
    # Both are difference arrays, so updating a range of rows only touches its two endpoints.
    link_counts, chain_deltas = np.zeros((2, len(ids) + 1), np.int64)
    for left_nodes, right_nodes in find_linked_node_pairs(one, other, cosine):
        starts = np.stack(
            [one["start"][left_nodes], other["start"][right_nodes] + offset]
        )
        ends = np.stack([one["end"][left_nodes], other["end"][right_nodes] + offset])
        neighbour_counts = (cumulative_copies[ends] - cumulative_copies[starts])[::-1]
        np.add.at(link_counts, starts, neighbour_counts)
        np.subtract.at(link_counts, ends, neighbour_counts)
        np.add.at(chain_deltas, starts, 1)
        np.subtract.at(chain_deltas, ends - 1, 1)
        labels = union_components(labels, *starts)
    connected_to_next = np.flatnonzero(chain_deltas.cumsum())
    labels = union_components(labels, connected_to_next, connected_to_next + 1)
    linked_rows = np.flatnonzero(link_counts := link_counts.cumsum())
    if np.array_equal(one["vec_id"], other["vec_id"]):
        linked_rows = linked_rows[linked_rows < offset]
    return {
        "vec_id": ids[linked_rows],
        "reached": link_counts[linked_rows],
        "other": ids[labels[linked_rows]],
    }
