"""Near-duplicate document detection using DartMinHash (Christiani, 2020).

Each text is a set of five-word shingles weighted by frequency. Every shingle has a weight-by-time
plane divided into unit cells, and each cell's hash generates a Poisson-distributed number of darts
(random points). A text selects the darts that fall below its weights. Each dart maps to one
signature coordinate, which stores the minimum dart time. Two signatures match in a coordinate with
probability equal to the weighted Jaccard similarity of their texts. A signature of length k costs
O(words + k log k) instead of O(words * k).
"""

import math
import string
from itertools import count

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattshed.llm.banding import find_similar_groups
from wattshed.llm.documents import (
    DOCUMENT_KEY,
    join_by_document_key,
    select_keyed_texts,
    packed,
    read_documents,
    unpack_row,
)
from wattshed.llm.shingles import (
    SIMILARITY,
    Banding,
    concat_aranges,
    splitmix64,
    hash_shingles,
    words_of,
)
from wattshed.llm.workers import make_scalar_udf
from wattshed.operators.joins import lookup_join
from wattshed.operators.staging import materialize, staging_area

# LSH collision probability for a pair at the similarity threshold; higher for more similar pairs.
RECALL = 0.9999

# Lookup table from the top 16 bits of a cell's hash to its dart count (Poisson with mean 1).
_POISSON_DART_COUNTS = np.searchsorted(
    np.cumsum([1 / (math.e * math.factorial(num_darts)) for num_darts in range(12)]),
    (np.arange(1 << 16) + 0.5) / (1 << 16),
).astype(np.int8)
_EMPTY_SIGNATURE_VALUE = np.iinfo(np.uint64).max
_PUNCTUATION_TO_SPACE = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)


def hash_weighted_shingles(text: str) -> np.ndarray:
    """Return one hash per shingle occurrence, so a shingle of weight 3 has 3 distinct hashes."""
    words = text.lower().encode().translate(_PUNCTUATION_TO_SPACE).split() or words_of(
        text
    )
    shingles, weights = np.unique(hash_shingles(words), return_counts=True)
    return splitmix64(
        np.repeat(shingles, weights) + concat_aranges(weights).astype(np.uint64)
    )


def compute_dart_minhash(shingle_hashes: np.ndarray, signature_size: int) -> np.ndarray:
    """Return the minimum dart time per signature coordinate. Requires at least one shingle hash."""
    signature = np.full(signature_size, _EMPTY_SIGNATURE_VALUE, np.uint64)
    # One batch of time steps usually fills every coordinate; if not, continue with the next batch.
    batch_steps = math.ceil(
        signature_size * (math.log(signature_size) + 1) / len(shingle_hashes)
    )
    for start in count(0, batch_steps):
        time_steps = np.arange(start, start + batch_steps, dtype=np.uint64)
        cell_hashes = splitmix64(time_steps[:, None] + shingle_hashes).ravel()
        dart_counts = _POISSON_DART_COUNTS[cell_hashes >> 48].astype(np.intp)
        dart_hashes = splitmix64(
            np.repeat(cell_hashes, dart_counts)
            + concat_aranges(dart_counts).astype(np.uint64)
        )
        darts_per_step = dart_counts.reshape(batch_steps, -1).sum(axis=1)
        dart_times = np.repeat(time_steps << 48, darts_per_step) | (dart_hashes >> 16)
        np.minimum.at(
            signature,
            ((dart_hashes & 0xFFFF) * signature_size >> 16).astype(np.intp),
            dart_times,
        )
        if signature.max() < _EMPTY_SIGNATURE_VALUE:
            return signature


def group_near_duplicates(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Return each document's key, ``doc_id``, ``group_id``, ``group_size`` and ``kept`` flag.

    Two texts are linked if they share an LSH bucket and the exact weighted Jaccard similarity of
    the full texts is at least ``similarity``. Groups are the connected components of these links.
    The first document in each group is kept, and its id becomes the group id. Identical texts are
    compared only once.

    Case and spacing are ignored, as is ASCII punctuation unless the text contains nothing else. A
    text of one to four words is a single shingle. Null, empty and blank texts never match.
    Duplicate rows collapse into one document and are counted in ``n_rows``. Empty input yields
    empty output.
    """
    banding = Banding.tuned(similarity, RECALL)

    def compute_buckets(text: str) -> np.ndarray | None:
        shingle_hashes = hash_weighted_shingles(text)
        return (
            banding.buckets(compute_dart_minhash(shingle_hashes, banding.size))
            if len(shingle_hashes)
            else None
        )

    texts = select_keyed_texts(docs)
    with staging_area() as stage:
        buckets_udf = make_scalar_udf(compute_buckets, "array<bigint>")
        doc_buckets = stage(
            texts.select(
                *DOCUMENT_KEY, "doc_id", buckets_udf(F.col("text")).alias("buckets")
            )
        )
        # Documents with no words each get their own node; the rest use their text digest as node id.
        doc_buckets = doc_buckets.withColumn(
            "node",
            F.when(F.isnull("buckets"), F.xxhash64(*DOCUMENT_KEY)).otherwise(
                F.col("digest")
            ),
        )
        groups = find_similar_groups(
            doc_buckets,
            lambda nodes: _get_node_weighted_shingles(nodes, doc_buckets, texts),
            similarity,
        )
        members = stage(
            lookup_join(doc_buckets.drop("buckets"), groups, ["node"])
            .groupBy(*DOCUMENT_KEY, "doc_id", F.coalesce("root", "node").alias("root"))
            .agg(F.count("*").alias("n_rows"))
        )
        doc_key = F.struct(*DOCUMENT_KEY, "doc_id")
        representatives = members.groupBy("root").agg(
            F.min(doc_key).alias("leader"), F.count("*").alias("group_size")
        )
        return materialize(
            lookup_join(members, stage(representatives), ["root"], "inner").select(
                *DOCUMENT_KEY,
                "doc_id",
                F.col("leader.doc_id").alias("group_id"),
                "group_size",
                (doc_key == F.col("leader")).alias("kept"),
                "n_rows",
            )
        )


def drop_near_duplicates(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Deduplicate ``docs`` to one row per group found by :func:`group_near_duplicates`.

    Keeps the document with the smallest id, nulls last. If it has multiple rows, a hash of all
    columns breaks the tie. All input columns are preserved, regardless of their names.
    """
    representatives = group_near_duplicates(docs, similarity).filter("kept")
    single_row_keys, multi_row_keys = (
        representatives.filter(condition).select(*DOCUMENT_KEY)
        for condition in ("n_rows = 1", "n_rows > 1")
    )
    deduplicated = join_by_document_key(packed(docs), single_row_keys, "left_semi")
    if not multi_row_keys.isEmpty():
        grouped_duplicates = join_by_document_key(
            packed(docs), multi_row_keys, "left_semi"
        ).groupBy(*DOCUMENT_KEY)
        deduplicated = deduplicated.unionByName(
            grouped_duplicates.agg(
                F.min_by("row", F.xxhash64(F.to_json("row"))).alias("row")
            )
        )
    return unpack_row(deduplicated)


def document_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's group of exact and near duplicates, and whether it is kept."""
    groups = group_near_duplicates(read_documents(spark, data_dir))
    return groups.select("doc_id", "group_id", "group_size", "kept")


def _get_node_weighted_shingles(
    nodes: DataFrame, doc_buckets: DataFrame, texts: DataFrame
) -> DataFrame:
    """Return each node's shingle hashes, whose set Jaccard equals the texts' weighted Jaccard."""
    first_keys = doc_buckets.groupBy("digest").agg(F.min("place").alias("place"))
    node_keys = first_keys.join(nodes.toDF("digest"), "digest", "left_semi")
    node_texts = (
        join_by_document_key(texts, node_keys, "left_semi")
        .select("digest", "text")
        .distinct()
    )
    shingles_udf = make_scalar_udf(
        lambda text: hash_weighted_shingles(text).view(np.int64), "array<bigint>"
    )
    return node_texts.select(
        F.col("digest").alias("node"), shingles_udf(F.col("text")).alias("shingles")
    )
