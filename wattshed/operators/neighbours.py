"""Approximate nearest neighbour search in the unit cube, with a guaranteed distance error bound.

The space is divided into grid cells whose diagonal is within the tolerance. Any point in a cell can
then represent any other, so each cell contributes at most ``count + 1`` candidates regardless of
density, and points in a dense cell are resolved within that cell. The remaining points search an
expanding bounding box using equi-joins on a coarser grid. The few whose box grows to cover the
whole cube are replicated and joined to all candidates, which stay distributed in hash buckets.

A point is resolved once it has ``count`` candidates within the search radius plus the tolerance.
A true neighbour inside that radius has a representative among the candidates; one outside it is
closer than the returned neighbour by at most the tolerance.
"""

import math
from collections.abc import Iterator
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattshed.operators.joins import lookup_join
from wattshed.operators.sizing import is_broadcastable, repartition_if_small
from wattshed.operators.staging import materialize

_RADIUS_GROWTH_FACTOR = 4


def find_nearest_neighbours(
    points: DataFrame, dimensions: int, count: int, tolerance: float
) -> DataFrame:
    """Find the ``count`` nearest neighbours of each row in ``points`` (a unique id and a vector).

    Returns ``id``, ``place`` (the rank), ``neighbour_id`` and the actual ``distance``, which
    exceeds the distance to the exact neighbour of the same rank by at most ``tolerance``.
    """
    cells_per_axis = math.floor(math.sqrt(dimensions) / tolerance) + 1
    axes = range(dimensions)
    pending = materialize(
        points.toDF("id", "vector").selectExpr(
            "id",
            *(f"vector[{axis}] AS x{axis}" for axis in axes),
            *(f"int(vector[{axis}] * {cells_per_axis}) AS cell{axis}" for axis in axes),
        )
    )
    cell_window = Window.partitionBy(*(f"cell{axis}" for axis in axes)).orderBy("id")
    candidates = materialize(
        pending.withColumn("place", F.row_number().over(cell_window)).filter(
            f"place <= {count + 1}"
        )
    )

    resolved_dfs = []
    for radius in _iter_search_radii(cells_per_axis):
        is_exhaustive = radius >= cells_per_axis
        if is_exhaustive:
            pairs = _join_all_candidates(pending, candidates, axes)
        else:
            pairs = _join_within_radius(pending, candidates, axes, radius)
            pairs = pairs.filter(
                F.col("distance") <= radius / cells_per_axis + tolerance
            )
        ranked = materialize(_rank_nearest_pairs(pending, pairs, count))
        is_resolved = F.lit(is_exhaustive) | (F.col("found") == count)
        resolved_dfs.append(ranked.filter(is_resolved & (F.col("place") > 0)))
        unresolved = ranked.filter(~is_resolved & (F.col("place") == 0))
        pending = materialize(unresolved.select(*pending.columns))
        if pending.isEmpty():
            break
    return reduce(DataFrame.union, resolved_dfs).select(
        "id", "place", "neighbour_id", "distance"
    )


def _iter_search_radii(cells_per_axis: int) -> Iterator[int]:
    """Yield the search radius for each pass, measured in cells."""
    yield 0
    radius = 1
    while 2 * radius < cells_per_axis:
        yield radius
        radius *= _RADIUS_GROWTH_FACTOR
    yield cells_per_axis


def _join_within_radius(
    points: DataFrame, candidates: DataFrame, axes: range, radius: int
) -> DataFrame:
    """Join each point to the candidates in the grid blocks that overlap its search box."""
    block_width = max(2 * radius, 1)
    block_cols = [f"block{axis}" for axis in axes]
    probes = repartition_if_small(points)
    for axis, block_col in zip(axes, block_cols):
        first_block = f"greatest(cell{axis} - {radius}, 0) DIV {block_width}"
        last_block = f"(cell{axis} + {radius}) DIV {block_width}"
        probes = probes.withColumn(
            block_col, F.expr(f"explode(sequence({first_block}, {last_block}))")
        )
    keyed_candidates = _select_candidate_columns(
        candidates,
        axes,
        *(f"cell{axis} DIV {block_width} AS block{axis}" for axis in axes),
    )
    return _compute_distances(
        lookup_join(probes, keyed_candidates, block_cols, "inner"), axes
    )


def _join_all_candidates(
    outliers: DataFrame, candidates: DataFrame, axes: range
) -> DataFrame:
    """Join each outlier to all candidates by replicating it to every hash bucket.

    Outliers are far from nearly all other points, so only a bounded number fit in the unit cube.
    """
    num_buckets = int(outliers.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    probes = outliers.withColumn(
        "slice", F.expr(f"explode(sequence(0, {num_buckets - 1}))")
    )
    probes = probes.hint(
        "broadcast"
        if is_broadcastable(outliers, copies=num_buckets)
        else "shuffle_hash"
    )
    keyed_candidates = _select_candidate_columns(
        repartition_if_small(candidates),
        axes,
        f"int(pmod(xxhash64(id), {num_buckets})) AS slice",
    )
    return _compute_distances(keyed_candidates.join(probes, "slice"), axes)


def _select_candidate_columns(
    candidates: DataFrame, axes: range, *join_keys: str
) -> DataFrame:
    coordinates = (f"x{axis} AS y{axis}" for axis in axes)
    return candidates.selectExpr("id AS neighbour_id", *coordinates, *join_keys)


def _compute_distances(pairs: DataFrame, axes: range) -> DataFrame:
    squared_distance = " + ".join(
        f"(x{axis} - y{axis}) * (x{axis} - y{axis})" for axis in axes
    )
    non_self_pairs = pairs.filter("id != neighbour_id")
    return non_self_pairs.selectExpr(
        "id", "neighbour_id", f"sqrt({squared_distance}) AS distance"
    )


def _rank_nearest_pairs(points: DataFrame, pairs: DataFrame, count: int) -> DataFrame:
    """Keep each point's ``count`` nearest pairs, ranked by ``place`` and counted in ``found``.

    The point itself is included at ``place`` 0.
    """
    distance_window = Window.partitionBy("id").orderBy(
        F.asc_nulls_first("distance"), "neighbour_id"
    )
    return (
        points.unionByName(pairs, allowMissingColumns=True)
        .withColumn("row_no", F.row_number().over(distance_window))
        .filter(F.col("row_no") <= count + 1)
        .withColumn("place", F.col("row_no") - 1)
        .withColumn("found", F.max("place").over(Window.partitionBy("id")))
    )
