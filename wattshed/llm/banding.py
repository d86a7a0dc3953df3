"""Group similar texts from LSH band buckets without comparing all pairs in a bucket.

Each bucket member is first verified against one hub, the member with the most collisions. This
resolves a group of near-duplicates of any size in linear time. Buckets that still span several
groups are resolved by an exact similarity join between those groups, using prefix and bitmap
filters (Xiao et al., 2008; Sandes et al., 2020). Every similar pair in a bucket ends up connected.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattshed.llm.groups import linked_groups
from wattshed.llm.occurrences import filter_duplicate_values
from wattshed.operators.joins import lookup_join
from wattshed.operators.staging import staging_area

PersistFn = Callable[[DataFrame], DataFrame]

# Keeps floating-point error from pruning a pair that is exactly at the threshold.
_THRESHOLD_SLACK_FACTOR = 1 - 1e-9
# Number of 64-bit words per bitmap.
_BITMAP_WORDS = 8


def find_similar_groups(
    signatures: DataFrame,
    get_shingles: Callable[[DataFrame], DataFrame],
    threshold: float,
) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its connected component.

    ``signatures`` has a ``node`` and its ``buckets``, and may contain duplicate rows.
    ``get_shingles`` takes the colliding nodes and returns one row per node with its distinct
    ``shingles``. Two nodes are linked if their exact Jaccard similarity is at least ``threshold``.
    """
    with staging_area() as persist:
        with staging_area() as persist_temp:
            nodes = persist_temp(signatures.select("node", "buckets").distinct())
            bucket_entries = nodes.select("node", F.explode("buckets").alias("bucket"))
            # A node has at most one row per band, which bounds the window partition size.
            collisions = F.sum(F.col("count") - 1).over(Window.partitionBy("node"))
            colliding_entries = filter_duplicate_values(
                bucket_entries, "bucket", persist_temp
            )
            members = persist(colliding_entries.withColumn("collisions", collisions))
        shingle_sets = persist(get_shingles(members.select("node").distinct()))

        hub = F.max(F.struct("collisions", "node")).node
        hubs = members.groupBy("bucket").agg(hub.alias("other"))
        hub_pairs = persist(
            lookup_join(members, hubs, ["bucket"], "inner").filter("node != other")
        )
        groups = linked_groups(
            _verify_candidates(hub_pairs, shingle_sets, threshold, persist)
        )

        unresolved_nodes = persist(_find_split_bucket_nodes(hub_pairs, groups, persist))
        if unresolved_nodes.isEmpty():
            return groups
        prefixes = persist(
            _build_prefix_index(
                persist(shingle_sets.join(unresolved_nodes, "node")), threshold
            )
        )
        cross_edges = _verify_candidates(
            _find_cross_group_candidates(prefixes, threshold),
            shingle_sets,
            threshold,
            persist,
        )
        return (
            groups
            if cross_edges.isEmpty()
            else linked_groups(groups.union(cross_edges))
        )


def _verify_candidates(
    candidates: DataFrame, shingle_sets: DataFrame, threshold: float, persist: PersistFn
) -> DataFrame:
    """Return the distinct (``node``, ``other``) pairs whose Jaccard similarity meets the threshold."""
    pairs = persist(candidates.select("node", "other").distinct())
    other_sets = shingle_sets.selectExpr("node AS other", "shingles AS other_shingles")
    intersection_size = F.size(F.array_intersect("shingles", "other_shingles"))
    sizes = F.size("shingles"), F.size("other_shingles")
    passes_size_filter = F.least(*sizes) / F.greatest(*sizes) >= threshold
    is_similar = F.exists(
        F.array(intersection_size),
        lambda overlap: overlap / (sum(sizes) - overlap) >= threshold,
    )
    joined_df = lookup_join(pairs, other_sets, ["other"], "inner").join(
        shingle_sets, "node"
    )
    return persist(
        joined_df.filter(passes_size_filter & is_similar).select("node", "other")
    )


def _find_split_bucket_nodes(
    hub_pairs: DataFrame, groups: DataFrame, persist: PersistFn
) -> DataFrame:
    """Return ``node`` and ``root`` for the non-hub members of buckets where they span several groups."""
    assignments = persist(
        hub_pairs.filter("count > 2")
        .join(groups, "node", "left")
        .select("bucket", "node", F.coalesce("root", "node").alias("root"))
    )
    split_buckets = persist(_find_cross_group_values(assignments, "bucket"))
    return (
        lookup_join(assignments, split_buckets, ["bucket"], "left_semi")
        .drop("bucket")
        .distinct()
    )


def _find_cross_group_values(df: DataFrame, column: str) -> DataFrame:
    """Return the values of ``column`` that occur in more than one group, with their ``count``."""
    return (
        df.groupBy(column)
        .agg(F.count("*").alias("count"), F.expr("min(root) < max(root) AS crosses"))
        .filter("crosses")
        .drop("crosses")
    )


def _build_prefix_index(shingle_sets: DataFrame, threshold: float) -> DataFrame:
    """Index each shingle that could be the rarest one a node shares with a match in another group.

    ``remaining`` is an upper bound on that pair's overlap. A node with too much unique content has
    no prefix shingles, however common the rest of it is. Each shingle that also occurs in another
    group flips one bit of the node's ``bitmap``.
    """
    shingles = shingle_sets.select(
        "node",
        "root",
        F.size("shingles").alias("size"),
        F.explode("shingles").alias("shingle"),
    )
    bitmap_exprs = (
        f"bit_xor(IF(pmod(shingle >> 6, {_BITMAP_WORDS}) = {word}, 1L << int(shingle & 63), 0))"
        for word in range(_BITMAP_WORDS)
    )
    sorted_shingles = (
        lookup_join(
            shingles,
            _find_cross_group_values(shingles, "shingle"),
            ["shingle"],
            "inner",
        )
        .groupBy("node", "root", "size")
        .agg(
            F.sort_array(F.collect_list(F.struct("count", "shingle"))).shingle.alias(
                "shared"
            ),
            F.count("*").alias("n_shared"),
            F.array(*map(F.expr, bitmap_exprs)).alias("bitmap"),
        )
    )
    return (
        sorted_shingles.select("*", F.posexplode("shared").alias("at", "shingle"))
        .withColumn("remaining", F.col("n_shared") - F.col("at"))
        .drop("shared", "at")
        .filter(
            F.col("remaining") >= F.col("size") * threshold * _THRESHOLD_SLACK_FACTOR
        )
    )


def _find_cross_group_candidates(prefixes: DataFrame, threshold: float) -> DataFrame:
    """Return candidate pairs of a ``node`` and an ``other`` of at most its size in another group.

    Nodes are first joined to one summary row per shingle and group. This avoids joining a node to
    the members of its own group, or of a group in which no member can reach the required overlap.
    """
    overlap_ratio = threshold / (1 + threshold) * _THRESHOLD_SLACK_FACTOR
    # Each node adds ``overlap_ratio * size`` to a pair's required overlap. ``spare`` is how far it
    # can exceed that, and ``leeway`` is its share of the Hamming distance allowed on shared shingles.
    size = F.col("size")
    probes = prefixes.withColumns(
        {
            "spare": F.col("remaining") - overlap_ratio * size,
            "leeway": F.col("n_shared") - 2 * overlap_ratio * size,
        }
    )
    bound_columns = ("size", "spare", "leeway", "bitmap")
    index_df = probes.filter(F.col("spare") >= overlap_ratio * size).selectExpr(
        "shingle",
        "node AS other",
        *(f"{name} AS other_{name}" for name in ("root", *bound_columns)),
    )
    singleton_bitmap = F.array(
        *(F.max(F.col("other_bitmap")[word]) for word in range(_BITMAP_WORDS))
    )
    summaries = index_df.groupBy("shingle", "other_root").agg(
        F.min("other_size").alias("other_size"),
        F.max("other_spare").alias("other_spare"),
        F.max("other_leeway").alias("other_leeway"),
        F.when(F.count("*") == 1, singleton_bitmap).alias("other_bitmap"),
    )
    hamming_terms = (
        f"bit_count(bitmap[{n}] ^ other_bitmap[{n}])" for n in range(_BITMAP_WORDS)
    )
    is_candidate = (
        (F.col("other_size") <= size)
        & (F.col("spare") >= overlap_ratio * F.col("other_size"))
        & (F.col("other_spare") >= overlap_ratio * size)
        & F.expr(f"coalesce({' + '.join(hamming_terms)}, 0) <= leeway + other_leeway")
    )
    candidate_groups = (
        lookup_join(probes, summaries, ["shingle"], "inner")
        .filter((F.col("root") != F.col("other_root")) & is_candidate)
        .drop(*(f"other_{name}" for name in bound_columns))
    )
    # Both sides of this join may be skewed; adaptive execution splits hot keys on either side.
    return candidate_groups.join(index_df, ["shingle", "other_root"]).filter(
        is_candidate
    )
