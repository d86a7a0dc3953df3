"""Test that winnowing-based line deduplication removes exactly the same lines as brute force."""

import random

import pytest

from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    collect_by_doc_id,
    documents,
    with_conflicting_columns,
    make_documents,
)
from wattshed.llm.documents import read_documents
from wattshed.llm.line_runs import (
    documents_without_repeated_lines,
    remove_repeated_lines,
)


def brute_force_line_dedup(texts, min_run):
    seen_runs, cleaned_texts = set(), []
    for text in texts:
        lines = (text or "").split("\n")
        non_blank_lines = [
            (line_no, line.strip())
            for line_no, line in enumerate(lines)
            if line.strip()
        ]
        removed = set()
        for start in range(len(non_blank_lines) - min_run + 1):
            line_numbers, run = zip(*non_blank_lines[start : start + min_run])
            if run in seen_runs:
                removed.update(range(line_numbers[0], line_numbers[-1] + 1))
            seen_runs.add(run)
        cleaned_texts.append(
            text and "\n".join(x for n, x in enumerate(lines) if n not in removed)
        )
    return cleaned_texts


@pytest.mark.parametrize(("min_run", "kinds"), [(1, 300), (2, 25), (3, 9), (6, 3)])
def test_random_lines_match_brute_force(spark, large_plans, min_run, kinds):
    rng = random.Random(min_run)
    lines = ["", *(f"line {i}" for i in range(kinds)), " line 0\r"]
    texts = ["\n".join(rng.choices(lines, k=rng.randrange(25))) for _ in range(60)]
    cleaned_df = remove_repeated_lines(documents(spark, texts), min_run)
    assert (
        collect_by_doc_id(cleaned_df, "text")
        == brute_force_line_dedup(texts, min_run)
        != texts
    )


def test_sample_documents_match_brute_force(spark, larger_sample_dir):
    texts = collect_by_doc_id(read_documents(spark, larger_sample_dir), "text")
    cleaned_df = documents_without_repeated_lines(spark, larger_sample_dir)
    assert collect_by_doc_id(cleaned_df, "text") == brute_force_line_dedup(texts, 1)


def test_query_removes_short_duplicate_runs_even_in_short_documents(spark, tmp_path):
    cases = [
        ("a\nb", "a\nb"),
        ("x\na\nb\ny", "x\ny"),
        ("p\n b\n\nq\np", "p\n\nq"),
        ("a", ""),
    ]
    texts, expected = zip(*cases)
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    assert collect_by_doc_id(
        documents_without_repeated_lines(spark, str(tmp_path)), "text"
    ) == list(expected)


def test_removes_duplicate_runs_in_known_examples(spark):
    cases = [
        ("a\nb\nc\nd", "a\nb\nc\nd"),
        ("x\na\nb\ny", "x\na\nb\ny"),
        ("p\nb\n\n c\nd\nq", "p\nq"),
        ("a\nb\nc\nd", ""),
        ("\n".join(["again"] * 50_000), "again"),
        ("", ""),
        (None, None),
    ]
    texts, expected = zip(*cases)
    assert collect_by_doc_id(
        remove_repeated_lines(documents(spark, texts)), "text"
    ) == list(expected)


def test_handles_duplicate_rows_null_ids_and_conflicting_columns(spark):
    docs = make_documents(spark, [(None, "a\nb\nc\nz"), (7, "a\nb\nc"), (7, "a\nb\nc")])
    cleaned_df = remove_repeated_lines(with_conflicting_columns(docs))
    actual = sorted((row.text, row.removed_lines) for row in cleaned_df.collect())
    assert actual == [("a\nb\nc", []), ("a\nb\nc", []), ("z", [0, 1, 2])]
    assert_conflicting_columns_preserved(cleaned_df)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_lines(documents(spark, [])).collect() == []
