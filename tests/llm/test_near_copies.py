"""Tests for near-duplicate detection, checked against a brute-force pairwise comparison."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    collect_by_doc_id,
    documents,
    replace_random_words,
    reference_connected_components,
    generate_words,
    with_conflicting_columns,
    make_documents,
)
from wattshed.llm.banding import find_similar_groups
from wattshed.llm.near_copies import (
    compute_dart_minhash,
    drop_near_duplicates,
    group_near_duplicates,
    hash_weighted_shingles,
)
from wattshed.llm.shingles import Banding
from wattshed.operators.frames import create_literal_df


def weights(text):
    words = re.findall("[a-z0-9]+", (text or "").lower()) or (text or "").split()
    return Counter(
        tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))
    )


def weighted_jaccard(left, right):
    overlap = sum(
        min(left[shingle], right[shingle]) for shingle in left.keys() & right.keys()
    )
    return overlap and overlap / (left.total() + right.total() - overlap)


@pytest.mark.parametrize("length", [8, 60, 3000])
def test_minhash_collision_rate_approximates_weighted_jaccard(length):
    prefix = generate_words(1, length)
    suffix = generate_words(2, length)
    texts = " ".join(prefix * 3 + suffix), " ".join(prefix + suffix)
    left, right = (
        compute_dart_minhash(hash_weighted_shingles(text), 4096) for text in texts
    )
    assert np.mean(left == right) == pytest.approx(
        weighted_jaccard(*map(weights, texts)), abs=0.03
    )


@pytest.mark.parametrize("similarity", [0.3, 0.8, 0.95, 1.0])
def test_tuned_banding_meets_target_recall(similarity):
    banding = Banding.tuned(similarity, 0.999)
    assert banding.size <= 128
    assert 1 - (1 - similarity**banding.rows) ** banding.bands >= 0.999


def test_groups_match_brute_force(spark):
    base = generate_words(1, 150)
    passage = generate_words(2, 100)
    long_doc = generate_words(3, 40_000)
    edit_chain = [generate_words(4, 200)]
    for step in range(6):
        edit_chain.append(replace_random_words(edit_chain[-1], step, 3))
    corpus = [
        *(replace_random_words(base, seed, 1 + seed % 5) for seed in range(40)),
        *(
            passage + generate_words(100 + suffix_len, suffix_len)
            for suffix_len in range(5, 45)
        ),
        *(generate_words(200 + seed, 50) for seed in range(10)),
        *edit_chain,
        *[
            long_doc,
            long_doc[:-2000] + generate_words(5, 2000),
            long_doc[:20_000] + generate_words(6, 20_000),
        ],
        *[
            ["Short", "text"],
            ["short", " TEXT"],
            ["short"],
            ["spam"] * 100,
            ["spam"] * 10,
        ],
    ]
    texts = [" ".join(words) for words in corpus + corpus[:3]] + [None, None, "", " "]
    texts += ["!! ".join(base).upper(), "* * *", "*  *\n*", "# #"]
    random.Random(0).shuffle(texts)
    shingle_counts = list(map(weights, texts))
    expected = reference_connected_components(
        np.array(
            [
                [weighted_jaccard(a, b) >= 0.8 for a in shingle_counts]
                for b in shingle_counts
            ]
        )
    )
    groups_df = group_near_duplicates(documents(spark, texts))
    assert collect_by_doc_id(groups_df, "group_id") == expected
    assert collect_by_doc_id(groups_df, "kept") == [
        doc_id == root for doc_id, root in enumerate(expected)
    ]
    assert collect_by_doc_id(groups_df, "group_size") == [
        expected.count(root) for root in expected
    ]


@pytest.mark.parametrize("similarity", [0.6, 0.8])
def test_single_hot_bucket_preserves_connected_components(
    spark, large_plans, similarity
):
    rng = random.Random(1)
    vocab_size = 26 if similarity < 0.8 else 15
    shingle_sets = [
        set(rng.sample(range(vocab_size), rng.randint(4, 10))) for _ in range(250)
    ]
    rows = [(node, [0], sorted(shingles)) for node, shingles in enumerate(shingle_sets)]
    signatures_df = create_literal_df(
        spark, rows, "node bigint, buckets array<bigint>, shingles array<bigint>"
    )
    roots = dict(
        find_similar_groups(
            signatures_df, lambda _: signatures_df.drop("buckets"), similarity
        ).collect()
    )
    expected = reference_connected_components(
        np.array(
            [
                [len(a & b) / len(a | b) >= similarity for a in shingle_sets]
                for b in shingle_sets
            ]
        )
    )
    assert [roots.get(node, node) for node in range(len(shingle_sets))] == expected
    assert 10 < len(roots) < 240


def test_deduplication_keeps_one_row_per_group(spark):
    text = " ".join(generate_words(1, 30))
    other_text = " ".join(generate_words(2, 30))
    rows = [
        (None, text),
        (5, text),
        (5, text),
        (9, text.upper()),
        (5, other_text),
        (None, None),
        (3, ""),
    ]
    deduplicated_df = drop_near_duplicates(
        with_conflicting_columns(make_documents(spark, rows))
    )
    actual = Counter((row.doc_id, row.text) for row in deduplicated_df.collect())
    assert actual == Counter([(5, text), (5, other_text), (None, None), (3, "")])
    assert_conflicting_columns_preserved(deduplicated_df)


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []
