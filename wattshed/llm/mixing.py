"""Mix sources to target weights using Pareto order sampling (Rosén, 1997).

A source whose target is 1.4 times its size contributes one full copy of every document. The
remaining 0.4 is a fixed-size sample, measured in words: documents are ranked by the ratio of random
odds to inclusion odds, and selected in that order while doing so moves the source closer to target.

Only built-in Spark SQL functions are used. No source is sorted: the rank cutoff is found by
iterative histogram refinement, and documents are only joined to tables with one row per source.
"""

import math
import sys
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattshed.llm.documents import (
    DOCUMENT_KEY,
    WORD_PATTERN,
    packed,
    read_documents,
    unpack_row,
    sanitize_text,
)
from wattshed.operators.frames import evaluate_once
from wattshed.operators.joins import equi_join, lookup_join
from wattshed.operators.ordering import slice_rows
from wattshed.operators.staging import materialize, staging_area

WEIGHT_CYCLE = (3, 1, 2)

# Word count at which the default preference is 0.5. Shorter texts are less likely to be sampled.
_HALF_PREFERRED_WORDS = 200
# Preferences are quantized to integer thousandths so that sums do not depend on row order.
_PREFERENCE_STEPS = 1000
_RANK_BITS = 48
_HISTOGRAM_BITS = 8


def prefer_full_texts(row: Column, size: Column) -> Column:
    """Return a preference score that increases with the document's word count."""
    return size / (size + _HALF_PREFERRED_WORDS)


def assign_cyclic_weights(
    docs: DataFrame, cycle: Sequence[float] = WEIGHT_CYCLE
) -> DataFrame:
    """Assign each ``source`` a ``weight``, repeating ``cycle`` in code point order, nulls last."""
    sources = docs.select("source").distinct()
    numbered = slice_rows(sources, [F.asc_nulls_last("source")], 0, sys.maxsize)
    weight = F.lit([float(weight) for weight in cycle])[
        (F.col("row_no") - 1) % len(cycle)
    ]
    return numbered.select("source", weight.alias("weight"))


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    budget: float = 1.5,
    max_copies: int = 2,
    preference: Callable[[Column, Column], Column] = prefer_full_texts,
    seed: int = 0,
) -> DataFrame:
    """Add ``size`` (word count), ``source_size``, ``target`` and ``copies`` columns to ``docs``.

    ``budget`` times the total word count is allocated across sources according to ``weights``, a
    table of ``source`` and ``weight``. Each target is capped at ``max_copies`` times the source
    size, and the excess is redistributed to the other sources. A source deviates from its target
    by at most half the size of the document at the sampling cutoff.

    ``preference`` maps a row struct and its size to a score from 0 to 1; null is treated as 0.
    Documents with higher scores are more likely to be sampled. The result is deterministic for a
    given seed.

    Null is a valid source and a valid id. A source without a positive weight has target 0. A null
    or empty text has size 0 and no copies. Duplicate rows are each counted and are sampled
    together, as are rows with tied ranks. Texts are never truncated. Empty input yields empty
    output, and input columns are preserved unless an output column has the same name.
    """
    if budget < 0 or max_copies < 1:
        raise ValueError(
            "budget must not be negative, and max_copies must be at least 1"
        )
    size = F.regexp_count(sanitize_text("row.text"), F.lit(WORD_PATTERN)).cast("bigint")
    clamped_preference = F.least(
        F.greatest(preference(F.col("row"), F.col("size")), F.lit(0)), F.lit(1)
    )
    sized_docs = evaluate_once(packed(docs), "size", size).select(
        "row",
        "row.source",
        "size",
        F.floor(clamped_preference * _PREFERENCE_STEPS).alias("liking"),
        (
            (F.shiftrightunsigned(F.xxhash64(F.lit(seed), *DOCUMENT_KEY), 12) + 0.5)
            / 2**52
        ).alias("draw"),
    )
    with staging_area() as stage:
        doc_stats = stage(sized_docs.drop("row").filter("size > 0"))
        source_stats = stage(_compute_source_weights(doc_stats, weights, max_copies))
        target = F.least(
            "ceiling", F.col("weight") * _solve_words_per_weight(source_stats, budget)
        )
        quotas = source_stats.select(
            "source", "source_size", "mean_liking", target.alias("target")
        )
        ranked = _join_by_source(doc_stats, quotas).select(
            "source",
            "size",
            _pareto_rank().alias("rank"),
            (F.col("target") - _full_copy_count() * F.col("source_size")).alias(
                "missing"
            ),
        )
        cutoffs = _find_rank_cutoffs(ranked.filter("missing > 0"), stage)
        sampling_plan = materialize(
            equi_join(quotas, cutoffs, ["source"], "left", nulls_match=True)
        )
    sampled_copies = F.when(_pareto_rank() < F.col("rank_limit"), 1).otherwise(0)
    return unpack_row(
        _join_by_source(sized_docs, sampling_plan),
        size=F.col("size"),
        source_size=F.coalesce("source_size", F.lit(0)),
        target=F.coalesce("target", F.lit(0.0)),
        copies=F.when(F.col("size") > 0, _full_copy_count() + sampled_copies)
        .otherwise(0)
        .cast("int"),
    )


def explode_copies(mixed: DataFrame) -> DataFrame:
    """Repeat each row of the :func:`mix_sources` output ``copies`` times."""
    return mixed.withColumn("copies", F.explode(F.array_repeat("copies", "copies")))


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words taken per document for a mix of 150% of the corpus, capped at two copies."""
    docs = read_documents(spark, data_dir)
    mixed = mix_sources(docs, assign_cyclic_weights(docs))
    return mixed.selectExpr(
        "doc_id", "size", "source_size", "target", "size * copies AS taken"
    )


def _join_by_source(df: DataFrame, source_lookup: DataFrame) -> DataFrame:
    return lookup_join(df, source_lookup, ["source"], nulls_match=True)


def _compute_source_weights(
    doc_stats: DataFrame, weights: DataFrame, max_copies: int
) -> DataFrame:
    """Compute each source's size, mean preference, weight and maximum target (``ceiling``)."""
    source_sizes = doc_stats.groupBy("source").agg(
        F.sum("size").alias("source_size"),
        F.expr("sum(size * liking) / sum(size) AS mean_liking"),
    )
    positive_weights = (
        weights.filter("weight > 0")
        .groupBy("source")
        .agg(F.max("weight").alias("weight"))
    )
    max_target = F.when(
        F.col("weight") > 0, F.col("source_size") * int(max_copies)
    ).otherwise(0)
    weighted = equi_join(
        source_sizes, positive_weights, ["source"], "left", nulls_match=True
    )
    return weighted.withColumn("ceiling", max_target)


def _solve_words_per_weight(source_stats: DataFrame, budget: float) -> float:
    """Increase the words per unit weight until redistributing the excess caps no more sources."""
    rate, prev_uncapped_count = 0.0, None
    while True:
        is_uncapped = F.coalesce(
            F.col("weight") * rate < F.col("ceiling"), F.lit(False)
        )
        total_words, capped_words, uncapped_weight, uncapped_count = source_stats.agg(
            F.sum("source_size"),
            F.sum(F.when(is_uncapped, 0).otherwise(F.col("ceiling"))),
            F.sum(F.when(is_uncapped, F.col("weight").cast("decimal(38, 18)"))),
            F.count_if(is_uncapped),
        ).first()
        if not uncapped_weight:
            return math.inf
        if uncapped_count == prev_uncapped_count:
            return rate
        rate = max(rate, (budget * total_words - capped_words) / float(uncapped_weight))
        prev_uncapped_count = uncapped_count


def _full_copy_count() -> Column:
    return F.floor(F.col("target") / F.col("source_size"))


def _pareto_rank() -> Column:
    """Map the ratio of random odds to inclusion odds monotonically to integers up to 2 ** 48.

    Inclusion probabilities increase with preference and stay between 0 and 1. Their word-weighted
    mean over a source is exactly the fraction that remains to be sampled after its full copies.
    """
    fraction = F.col("target") / F.col("source_size") - _full_copy_count()
    centered_preference = (F.col("liking") - F.col("mean_liking")) / _PREFERENCE_STEPS
    inclusion_prob = fraction * (1 + (1 - fraction) * centered_preference)
    numerator = F.col("draw") * (1 - inclusion_prob)
    denominator = (1 - F.col("draw")) * inclusion_prob
    return F.floor(numerator / (numerator + denominator) * 2**_RANK_BITS)


def _find_rank_cutoffs(
    candidates: DataFrame, stage: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Find each source's exclusive ``rank_limit`` that samples closest to ``missing`` words.

    Each iteration builds a word count histogram over the next byte of the rank, then narrows the
    search to the bin that contains the cutoff.
    """
    cutoffs = []
    preceding_words = F.sum("words").over(
        Window.partitionBy("source").orderBy("bin")
    ) - F.col("words")
    for shift in range(_RANK_BITS - _HISTOGRAM_BITS, -1, -_HISTOGRAM_BITS):
        binned = candidates.withColumn("bin", F.shiftright("rank", shift))
        cutoff_bins = stage(
            binned.groupBy("source", "missing", "bin")
            .agg(
                *map(
                    F.expr,
                    ("sum(size) AS words", "min(rank) AS low", "max(rank) AS high"),
                )
            )
            .withColumn("missing", F.col("missing") - preceding_words)
            .filter("missing > 0 AND missing <= words")
        )
        cutoff_expr = "IF(2 * missing >= words, low + 1, low) AS rank_limit"
        cutoffs.append(
            cutoff_bins.filter("low = high").selectExpr("source", cutoff_expr)
        )
        unresolved_bins = cutoff_bins.filter("low < high").select(
            "source", "bin", "missing"
        )
        if unresolved_bins.isEmpty():
            break
        join_keys = ["source", "bin"]
        candidates = stage(
            lookup_join(
                binned.drop("missing"),
                unresolved_bins,
                join_keys,
                "inner",
                nulls_match=True,
            )
        )
    return reduce(DataFrame.union, cutoffs)
