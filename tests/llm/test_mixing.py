"""Tests for source mixing: target sizes, the repetition cap and sampling probabilities."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    assert_conflicting_columns_preserved,
    with_conflicting_columns,
)
from wattshed.llm.documents import read_documents
from wattshed.llm.mixing import (
    assign_cyclic_weights,
    document_mix,
    mix_sources,
    explode_copies,
)
from wattshed.operators.frames import create_literal_df


def make_corpus(spark, sizes_by_source):
    pairs = [
        (source, size) for source, sizes in sizes_by_source.items() for size in sizes
    ]
    rows = [
        (doc_id, size and "w\t" * size or None, None, source, None)
        for doc_id, (source, size) in enumerate(pairs)
    ]
    return create_literal_df(spark, rows, DOCUMENTS_SCHEMA)


def make_weights(spark, **weights):
    return create_literal_df(spark, weights.items(), "source string, weight double")


def compute_expected_targets(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (3, 1, 2)[i % 3] for i, source in enumerate(sorted_sources)}
    targets, remaining = {}, 1.5 * sum(sizes.values())
    while True:
        shares = {
            source: remaining * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        capped = {
            source: 2 * sizes[source]
            for source in shares
            if shares[source] > 2 * sizes[source]
        }
        if not capped:
            return targets | shares
        targets, remaining = targets | capped, remaining - sum(capped.values())
        weights = {
            source: weight for source, weight in weights.items() if source not in capped
        }


def assert_meets_targets(rows):
    by_source = defaultdict(list)
    for row in rows:
        by_source[row.source].append(row)
    sizes = {
        source: sum(row.size for row in group) for source, group in by_source.items()
    }
    for source, target in compute_expected_targets(sizes).items():
        group = by_source[source]
        assert all(
            (row.source_size, row.target) == (sizes[source], pytest.approx(target))
            for row in group
        )
        assert (
            abs(sum(row.taken for row in group) - target)
            <= max(row.size for row in group) / 2 + 1e-6
        )
        full_epochs = target // sizes[source] if sizes[source] else 0
        assert all(
            row.taken in (full_epochs * row.size, min(2, full_epochs + 1) * row.size)
            for row in group
        )


def test_sample_document_mix_meets_targets(spark, larger_sample_dir):
    sources_df = read_documents(spark, larger_sample_dir).select("doc_id", "source")
    assert_meets_targets(
        document_mix(spark, larger_sample_dir).join(sources_df, "doc_id").collect()
    )


def test_skewed_empty_and_null_sources_meet_targets_regardless_of_partitioning(
    spark, large_plans
):
    rng = random.Random(0)
    doc_counts = {
        "hot": 3000,
        "Z": 700,
        "a": 300,
        "é": 900,
        "\U0001f600": 40,
        "～": 1,
        None: 800,
    }
    sizes = {
        source: [rng.randrange(40) for _ in range(count)]
        for source, count in doc_counts.items()
    }
    docs_df = make_corpus(spark, sizes | {"": [0, 0], "long": [30_000]})
    rows, repartitioned_rows = (
        sorted(
            mix_sources(df, assign_cyclic_weights(df))
            .withColumn("taken", F.expr("size * copies"))
            .collect()
        )
        for df in (docs_df, docs_df.repartition(5))
    )
    assert rows == repartitioned_rows and len(rows) == docs_df.count()
    assert_meets_targets(rows)


def test_targets_match_hand_computed_values(spark):
    docs_df = make_corpus(
        spark, {"a": [10], "b": [1] * 100, "c": [1] * 90, "unweighted": [200]}
    )
    mixed_df = mix_sources(
        docs_df, make_weights(spark, a=3.0, b=1.0, c=2.0), budget=0.5
    )
    totals = (
        mixed_df.groupBy("source", "target").agg(F.expr("sum(size * copies)")).collect()
    )
    assert sorted(totals) == [
        ("a", 20, 20),
        ("b", 60, 60),
        ("c", 120, 120),
        ("unweighted", 0, 0),
    ]
    assert explode_copies(mixed_df).count() == 2 + 60 + 120


def test_sampling_probability_follows_preference(spark):
    docs_df = make_corpus(spark, {"a": [1] * 8000})
    mixed_df = mix_sources(
        docs_df,
        make_weights(spark, a=1.0),
        1.5,
        preference=lambda row, _: row.doc_id % 2,
    )
    upsampled_counts = Counter(
        row.doc_id % 2 for row in mixed_df.filter("copies = 2").collect()
    )
    assert upsampled_counts.total() == 4000
    assert upsampled_counts[1] / 4000 == pytest.approx(0.5 + 0.25 * 0.5, abs=0.02)


def test_handles_duplicate_rows_null_ids_and_conflicting_columns(spark):
    rows = [(1, "a b", None, "s", None)] * 2 + [(None, "c d e f", None, "s", None)]
    docs_df = with_conflicting_columns(create_literal_df(spark, rows, DOCUMENTS_SCHEMA))
    mixed_df = mix_sources(docs_df, assign_cyclic_weights(docs_df))
    assert sorted(row.size * row.copies for row in mixed_df.collect()) in (
        [4, 4, 4],
        [2, 2, 8],
    )
    assert_conflicting_columns_preserved(mixed_df)


def test_empty_input_returns_no_rows(spark):
    empty_df = make_corpus(spark, {})
    assert mix_sources(empty_df, assign_cyclic_weights(empty_df)).collect() == []
