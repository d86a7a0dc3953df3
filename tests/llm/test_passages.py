"""Tests that passage deduplication keeps first occurrences and leaves other text unchanged."""

import random
from unittest import mock

import numpy as np
import pytest

from tests.builders import get_query_plan
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    collect_by_doc_id,
    documents,
    replace_random_words,
    reference_connected_components,
    generate_words,
    with_conflicting_columns,
    make_documents,
)
from wattshed.llm.passages import remove_repeated_passages
from wattshed.operators import staging


def line(seed, num_words=60):
    return " ".join(generate_words(seed, num_words))


def shingles(words):
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}


def test_near_duplicate_paragraphs_match_brute_force(spark):
    # Changing every 39th word prevents exact excerpt matches, so only LSH banding can find these.
    paragraphs = []
    for seed in range(60):
        words = replace_random_words(generate_words(seed % 4, 117), seed, seed % 3)
        paragraphs.append(
            [f"own{seed}" if i % 39 == 38 else word for i, word in enumerate(words)]
        )
    shingle_sets = list(map(shingles, paragraphs))
    roots = reference_connected_components(
        np.array(
            [
                [len(a & b) / len(a | b) >= 0.8 for a in shingle_sets]
                for b in shingle_sets
            ]
        )
    )
    texts = [
        f"head{n}\n{' '.join(words)}\n\ntail{n}" for n, words in enumerate(paragraphs)
    ]
    expected = [
        text if roots[n] == n else f"head{n}\n\ntail{n}" for n, text in enumerate(texts)
    ]
    assert (
        collect_by_doc_id(remove_repeated_passages(documents(spark, texts)), "text")
        == expected
    )
    assert 4 < len(set(roots)) < 50


def test_detects_repeated_passage_at_any_offset(spark, large_plans):
    rng = random.Random(0)
    inserted_spans, texts = [], []
    for doc_id in range(120):
        passage = generate_words(doc_id % 4, [39, 50, 51, 200][doc_id % 4])
        start = rng.randrange(80)
        filler = generate_words(100 + doc_id, 160)
        words = filler[:start] + passage + filler[start:]
        # Lines are either too short to be paragraphs or have too much unique text to be similar.
        width = rng.choice([30, len(words)])
        texts.append(
            "\n".join(
                " ".join(words[i : i + width]) for i in range(0, len(words), width)
            )
        )
        inserted_spans.append((start, start + len(passage)))
    for row in remove_repeated_passages(documents(spark, texts)).collect():
        start, end = inserted_spans[row.doc_id]
        assert row.has_repeat == (end - start >= 50)
        if row.doc_id < 4 or end - start < 40:
            assert (row.text, row.removed_spans) == (texts[row.doc_id], [])
        else:
            words = texts[row.doc_id].split()
            assert row.removed_spans == [(start, end)]
            assert row.text.split() == words[:start] + words[end:]


def test_removes_repeated_passages_spanning_short_lines(spark):
    def wrap_words(words, width):
        return "\n".join(
            " ".join(words[i : i + width]) for i in range(0, len(words), width)
        )

    short_lines = f"{line(1, 19)}\n{line(2, 2)}\n\n{line(3, 19)}"
    stanzas = [line(seed, 24) for seed in range(4, 8)]
    # These edits break every 40-word exact match and leave the Jaccard similarity at 0.84.
    edited_words = [
        "own" if i in (39, 79) else word
        for i, word in enumerate(generate_words(8, 119))
    ]
    originals = [
        short_lines,
        "\n\n".join(stanzas),
        wrap_words(generate_words(8, 119), 12),
    ]
    duplicates = [
        short_lines,
        "\n\n".join(f"{stanza} own" for stanza in stanzas),
        wrap_words(edited_words, 9),
    ]
    texts_with_duplicates = [
        f"head{n}\n\n{duplicate}\n\ntail{n}" for n, duplicate in enumerate(duplicates)
    ]
    unique_texts = [
        f"{line(1, 19)}\n{line(3, 19)}",
        f"{stanzas[0]}\nbetween\n{stanzas[2]}",
        f"{line(9, 39)}\n{line(10, 2)}",
    ]
    cleaned_df = remove_repeated_passages(
        documents(spark, originals + texts_with_duplicates + unique_texts)
    )
    assert (
        collect_by_doc_id(cleaned_df, "text")
        == originals + [f"head{n}\n\ntail{n}" for n in range(3)] + unique_texts
    )
    assert collect_by_doc_id(cleaned_df, "has_repeat") == [True] * 6 + [False] * 3


def test_each_staged_plan_explodes_buckets_and_excerpts_at_most_once(spark, capsys):
    original_write = staging._write_and_read
    plans = []

    def capture_plan_and_write(df, path):
        plans.append(get_query_plan(df, capsys))
        return original_write(df, path)

    texts = [line(1), f" før \n{line(1)}\t\n\nså\N{NO-BREAK SPACE}vidt\r\n{line(1)} \n"]
    with mock.patch.object(staging, "_write_and_read", capture_plan_and_write):
        cleaned_df = remove_repeated_passages(documents(spark, texts))
    assert collect_by_doc_id(cleaned_df, "text") == [
        line(1),
        " før\t\n\nså\N{NO-BREAK SPACE}vidt",
    ]
    for generator_expr in ("explode(buckets", "inline(arrays_zip(excerpt_starts"):
        assert max(plan.count(generator_expr) for plan in plans) == 1


@pytest.fixture(scope="module")
def odd_results(spark):
    rows = [
        (1, f"{line(1)}\n{line(2)}"),
        (1, f"{line(1)}\n{line(2)}"),
        (None, f"{line(1).upper()}\nlast"),
        (2, f"{line(3)}\nbetween\n{line(3)}"),
        (3, " ".join(["again"] * 500)),
        (4, line(4, 50_000)),
        (5, line(4, 50_000)),
        (6, None),
        (7, ""),
        (8, "too short"),
        (9, "too short"),
    ]
    texts_by_doc_id = {}
    for row in remove_repeated_passages(
        with_conflicting_columns(make_documents(spark, rows))
    ).collect():
        assert all(row[name] == name for name in CONFLICTING_COLUMN_NAMES)
        texts_by_doc_id.setdefault(row.doc_id, []).append(row.text)
    return texts_by_doc_id


def test_duplicate_rows_are_unchanged_and_null_ids_sort_last(odd_results):
    assert odd_results[1] == [f"{line(1)}\n{line(2)}"] * 2
    assert odd_results[None] == ["last"]


def test_keeps_first_occurrence_of_repeats_within_document(odd_results):
    assert odd_results[2] == [f"{line(3)}\nbetween"]
    assert odd_results[3][0].split().count("again") in range(40, 51)


def test_handles_very_long_null_empty_and_short_texts(odd_results):
    expected = [line(4, 50_000), "", None, "", "too short", "too short"]
    assert [odd_results[doc_id] for doc_id in range(4, 10)] == [
        [text] for text in expected
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(documents(spark, [])).collect() == []
