"""Test language identification: Viterbi decoding, held-out accuracy, spans and edge cases."""

import itertools

import numpy as np
import pytest

from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    assert_conflicting_columns_preserved,
    documents,
    generate_words,
    with_conflicting_columns,
    make_documents,
)
from wattshed.llm.documents import read_documents
from wattshed.llm.languages import (
    viterbi_decode,
    document_languages,
    fit_language_model,
    identify_languages,
)
from wattshed.operators.frames import create_literal_df

ENGLISH = "the weather was fine and they walked through the town with their friends"
GERMAN = "das Wetter war schön und sie gingen mit ihren Freunden durch die Stadt"
RUSSIAN = "погода была хорошей и они гуляли по городу с друзьями"


@pytest.fixture(scope="module")
def model(spark):
    samples = [(ENGLISH, "en"), (ENGLISH, "en"), (GERMAN, "de"), (RUSSIAN, "ru")]
    samples += [("123", "digits"), (None, "none"), ("日本語", None)]
    rows = [
        (doc_id, text, lang, None, None) for doc_id, (text, lang) in enumerate(samples)
    ]
    return fit_language_model(create_literal_df(spark, rows, DOCUMENTS_SCHEMA))


def predict_languages(spark, model, texts):
    rows = identify_languages(documents(spark, texts), model).collect()
    return sorted(rows, key=lambda row: row.doc_id)


def path_score(scores, path, penalty):
    return scores[path, np.arange(len(path))].sum() - penalty * np.count_nonzero(
        np.diff(path)
    )


@pytest.mark.parametrize("seed", range(20))
def test_viterbi_matches_brute_force(seed):
    rng = np.random.default_rng(seed)
    scores = rng.integers(-4, 1, (3, 7)).astype(float)
    penalty = float(rng.integers(0, 5))
    best_score = max(
        path_score(scores, np.array(p), penalty)
        for p in itertools.product(range(3), repeat=7)
    )
    assert path_score(scores, viterbi_decode(scores, penalty), penalty) == best_score


@pytest.mark.parametrize("penalty", [0.5, 4.0, 60.0])
def test_chunked_viterbi_matches_per_word_viterbi(penalty):
    scores = np.random.default_rng(0).normal(size=(4, 5000))
    totals = np.zeros(4)
    for word_scores in scores.T:
        totals = np.maximum(totals, totals.max() - penalty) + word_scores
    assert path_score(
        scores, viterbi_decode(scores, penalty), penalty
    ) == pytest.approx(totals.max())


def test_held_out_accuracy(spark, larger_sample_dir):
    labels_df = read_documents(spark, larger_sample_dir).select("doc_id", "lang")
    rows = (
        document_languages(spark, larger_sample_dir).join(labels_df, "doc_id").collect()
    )
    held_out = [row for row in rows if row.held_out]
    assert len(rows) == labels_df.count() and 0.25 < len(held_out) / len(rows) < 0.42
    assert np.mean([row.lang_pred == row.lang for row in held_out]) > 0.98
    assert all(0 <= row.score <= 1 for row in rows)


def test_trains_only_on_labelled_texts_with_letters(model):
    assert model.languages == ["en", "de", "ru"]


def test_splits_multilingual_text_into_spans(spark, model):
    text = f"İ {ENGLISH}, {ENGLISH}. {GERMAN}; да; {ENGLISH} 日本語"
    (row,) = predict_languages(spark, model, [text])
    assert [(text[span.start : span.end], span.lang) for span in row.spans] == [
        (f"İ {ENGLISH}, {ENGLISH}", "en"),
        (GERMAN, "de"),
        ("да", "ru"),
        (ENGLISH, "en"),
        ("日本語", "und"),
    ]
    assert row.lang_pred == "en" and 0.7 < row.score < 0.8


def test_span_matching_no_language_is_undetermined(spark, sample_dir):
    docs = read_documents(spark, sample_dir)
    known_doc = docs.filter("n_chars > 500").orderBy("doc_id").first()
    # The gibberish is synthetic test data.
    text = f"{known_doc.text} {' '.join(generate_words(0, 30))}"
    (row,) = identify_languages(
        documents(spark, [text]), fit_language_model(docs), 10.0, 1.5
    ).collect()
    assert row.lang_pred == known_doc.lang
    assert row.spans[-1] == (len(known_doc.text) + 1, len(text), "und")


def test_switch_penalty_prevents_span_for_single_foreign_word(spark, model):
    (row,) = predict_languages(spark, model, [f"{ENGLISH} schön {ENGLISH}"])
    assert [span.lang for span in row.spans] == ["en"]


def test_handles_texts_without_letters_unknown_scripts_and_long_texts(spark, model):
    rows = predict_languages(
        spark, model, [None, "", "12 ½ … ́", "日本語", f"{GERMAN} " * 20_000]
    )
    assert [(row.lang_pred, round(row.score, 3)) for row in rows] == [
        *[("und", 0)] * 3,
        ("en", 0),
        ("de", 1),
    ]


def test_ties_are_broken_by_language_frequency(spark):
    rows = [
        (doc_id, ENGLISH if doc_id < 2 else None, lang, None, None)
        for doc_id, lang in enumerate("abb")
    ]
    (row,) = predict_languages(
        spark,
        fit_language_model(create_literal_df(spark, rows, DOCUMENTS_SCHEMA)),
        [ENGLISH],
    )
    assert (row.lang_pred, row.score) == ("b", pytest.approx(0.5))


def test_model_without_labels_predicts_undetermined(spark):
    empty_model = fit_language_model(documents(spark, []))
    assert [
        (row.lang_pred, row.score)
        for row in predict_languages(spark, empty_model, [ENGLISH])
    ] == [("und", 0)]
    assert predict_languages(spark, empty_model, []) == []


def test_handles_duplicate_rows_and_conflicting_columns(spark, model):
    docs = with_conflicting_columns(
        make_documents(spark, [(1, GERMAN), (1, GERMAN), (None, GERMAN)])
    )
    predictions_df = identify_languages(docs.selectExpr("*", "'old' AS Score"), model)
    assert [row.lang_pred for row in predictions_df.collect()] == ["de"] * 3
    assert "Score" not in predictions_df.columns
    assert_conflicting_columns_preserved(predictions_df)
