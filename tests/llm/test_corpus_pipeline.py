"""Test that each pipeline stage takes effect and that clean documents are tokenized."""

from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    DOCUMENTS_SCHEMA,
    collect_by_doc_id,
    documents,
    replace_random_words,
    generate_words,
    with_conflicting_columns,
    make_documents,
)
from wattshed.llm.documents import read_documents
from wattshed.operators.frames import create_literal_df
from wattshed.operators.staging import materialize

FOOTER = "home page\nabout us\ncontact details"
TEXTS = {
    0: f"{' '.join(generate_words(0, 200))}\n{FOOTER}",
    1: f"{' '.join(generate_words(1, 200))}\n{FOOTER}",
    2: FOOTER,
    3: " ".join(replace_random_words(generate_words(1, 200), 0, 1)),
    4: "12345 !!!",
    5: None,
    6: "日本語のテキスト",
    None: " ".join(generate_words(7, 200)),
    **{doc_id: " ".join(generate_words(doc_id, 200)) for doc_id in range(10, 27)},
}


@pytest.fixture(scope="module")
def outputs(spark):
    rows = [
        (doc_id, text, None if doc_id == 6 else "en", None, text and len(text))
        for doc_id, text in [*TEXTS.items(), (10, TEXTS[10])]
    ]
    docs = with_conflicting_columns(create_literal_df(spark, rows, DOCUMENTS_SCHEMA))
    docs = docs.selectExpr(
        "*", "'own' AS score", "'own' AS copies", "'own' AS removed_lines"
    )
    results = {"given": docs}
    for name, stage in corpus_pipeline.PIPELINE_STAGES:
        docs = results[name] = materialize(stage(spark, docs, ""))
    return results


def ids(df):
    return Counter(row.doc_id for row in df.collect())


def test_all_stages_except_last_preserve_schema(outputs):
    *upstream_dfs, tokens_df = outputs.values()
    assert all(df.dtypes == outputs["given"].dtypes for df in upstream_dfs)
    for row in tokens_df.collect():
        assert all(row[name] == name for name in CONFLICTING_COLUMN_NAMES)
        assert row.score == row.copies == row.removed_lines == "own"


def test_drops_texts_without_known_language(outputs):
    assert set(ids(outputs["given"]) - ids(outputs["language_id"])) == {4, 5, 6}


def test_drops_gibberish_and_unknown_languages_in_known_script(spark, sample_dir):
    # The gibberish and the Finnish and Polish sentences are synthetic test data.
    unknown_rows = [
        (-1, " ".join(generate_words(0, 200))),
        (-2, "asdf jkl qwer zxcv"),
        (-3, "sää oli kaunis ja he kävelivät ystäviensä kanssa kaupungin läpi"),
        (-4, "pogoda była piękna i spacerowali po mieście ze swoimi przyjaciółmi"),
    ]
    known_df = read_documents(spark, sample_dir)
    docs = known_df.unionByName(make_documents(spark, unknown_rows))
    assert ids(corpus_pipeline.keep_known_languages(spark, docs, "")) == ids(known_df)


def test_removes_duplicate_footers_and_drops_footer_only_document(outputs):
    assert set(ids(outputs["language_id"]) - ids(outputs["line_dedup"])) == {2}
    rows_by_id = {row.doc_id: row for row in outputs["line_dedup"].collect()}
    assert (rows_by_id[0].text, rows_by_id[1].text) == (
        TEXTS[0],
        " ".join(generate_words(1, 200)),
    )
    assert all(row.n_chars == len(row.text) for row in rows_by_id.values())


def test_removes_duplicate_runs_of_one_or_two_lines(spark):
    docs = documents(spark, ["a\nb", "x\na\nb\ny", "z\nb", "a"])
    assert collect_by_doc_id(
        corpus_pipeline.delete_repeated_lines(spark, docs, ""), "text"
    ) == [
        "a\nb",
        "x\ny",
        "z",
    ]


def test_drops_near_duplicates_and_duplicate_rows(outputs):
    assert ids(outputs["line_dedup"]) - ids(outputs["near_dedup"]) == {3: 1, 10: 1}


def test_source_mix_upsamples_half_of_documents_and_all_copies_are_encoded(outputs):
    assert Counter(ids(outputs["source_mix"]).values()) == {1: 10, 2: 10}
    assert ids(outputs["byte_bpe"]) == ids(outputs["source_mix"])
    assert all(
        row.decodes_to_text and row.token_ids for row in outputs["byte_bpe"].collect()
    )


def test_unlabelled_corpus_drops_only_texts_without_letters(spark):
    filtered_df = corpus_pipeline.keep_known_languages(
        spark, documents(spark, ["words", "1 2", None]), ""
    )
    assert list(ids(filtered_df)) == [0]


def test_tokenizes_sample_documents(spark, sample_dir):
    rows = corpus_pipeline.run(spark, sample_dir).collect()
    assert len(rows) > 200 and all(row.decodes_to_text for row in rows)


def test_empty_input_returns_no_rows(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
