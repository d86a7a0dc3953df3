"""Nearest-neighbour search and k-means clustering of municipalities by capacity mix."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattshed.operators.neighbours import find_nearest_neighbours
from wattshed.operators.staging import materialize
from wattshed.plans.observations import get_latest_capacity_mixes, read_observations
from wattshed.schemas import CODE_COLUMN

# Components of a mix vector, in the same order as the capacity columns.
FRACTION_COLUMNS = (
    "large_thermal_fraction",
    "small_thermal_fraction",
    "offshore_fraction",
    "onshore_fraction",
    "solar_fraction",
)

Centroids = Mapping[int, Sequence[float]]


def find_nearest_peers(
    mixes: DataFrame, n_peers: int = 5, tolerance: float = 0.02
) -> DataFrame:
    """Find each code's approximate nearest neighbours, within ``tolerance`` of the best distances."""
    neighbours = find_nearest_neighbours(
        mixes, len(FRACTION_COLUMNS), n_peers, tolerance
    )
    return neighbours.toDF(CODE_COLUMN, "peer_no", "peer_code", "distance")


def cluster_mixes(mixes: DataFrame, tolerance: float = 0.005) -> DataFrame:
    """Cluster codes with k-means, initialized by grouping them on their largest capacity type.

    This initialization makes the clusters easy to label and the result deterministic, and no
    iteration can worsen the fit; MLlib's k-means does not accept initial centroids. Each iteration
    is one aggregation. It converges when no centroid shifts more than ``tolerance`` in any dimension.
    """
    fractions = (
        F.col("mix")[index].alias(name) for index, name in enumerate(FRACTION_COLUMNS)
    )
    points = materialize(mixes.select(CODE_COLUMN, *fractions))
    initial_cluster = (
        F.array_position(F.array(*FRACTION_COLUMNS), F.greatest(*FRACTION_COLUMNS)) - 1
    )
    centroids = _compute_centroids(points, initial_cluster) or {
        0: [0.0] * len(FRACTION_COLUMNS)
    }
    while True:
        new_centroids = _compute_centroids(
            points, _nearest_centroid(centroids).cluster_id
        )
        shifts = (
            abs(new - old)
            for cluster_id in new_centroids
            for new, old in zip(new_centroids[cluster_id], centroids[cluster_id])
        )
        if max(shifts, default=0.0) <= tolerance:
            break
        centroids = new_centroids
    return points.withColumn("nearest", _nearest_centroid(centroids)).select(
        CODE_COLUMN,
        *FRACTION_COLUMNS,
        "nearest.cluster_id",
        "nearest.centre",
        "nearest.distance",
    )


def _compute_centroids(points: DataFrame, cluster_col: Column) -> Centroids:
    """Compute the mean mix of each cluster. Decimal sums keep it independent of row order."""
    means = (
        F.expr(f"double(avg(CAST({name} AS decimal(18, 17))))")
        for name in FRACTION_COLUMNS
    )
    return {
        cluster_id: centroid
        for cluster_id, *centroid in points.groupBy(cluster_col).agg(*means).collect()
    }


def _nearest_centroid(centroids: Centroids) -> Column:
    """Return a struct of ``distance``, ``cluster_id`` and ``centre`` for a row's nearest centroid."""
    candidates = []
    for cluster_id, centroid in centroids.items():
        literals = [f"{value!r}D" for value in centroid]
        squared_distance = " + ".join(
            f"pow({name} - {value}, 2)"
            for name, value in zip(FRACTION_COLUMNS, literals)
        )
        candidates.append(
            f"struct(sqrt({squared_distance}) AS distance, {cluster_id} AS cluster_id, "
            f"array({', '.join(literals)}) AS centre)"
        )
    return F.expr(f"array_min(array({', '.join(candidates)}))")


def similar_municipalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find five peers with a similar capacity mix for each municipality."""
    return find_nearest_peers(
        get_latest_capacity_mixes(read_observations(spark, data_dir))
    )


def cluster_capacity_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group municipalities into at most five clusters by capacity mix."""
    return cluster_mixes(get_latest_capacity_mixes(read_observations(spark, data_dir)))
