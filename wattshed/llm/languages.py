"""Language identification with span labelling for mixed-language text.

A word is a run of letters in a single script, and its candidates are the languages written in that
script. Each word is scored against its candidates using character n-grams. The Viterbi algorithm
then finds the best label sequence, applying a penalty for every language switch.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattshed.llm.documents import packed, read_documents, unpack_row, sanitize_text
from wattshed.llm.workers import WorkerSingleton, make_scalar_udf
from wattshed.operators.frames import evaluate_once

UNDETERMINED = "und"

# The model is broadcast and takes 256 KiB per language, so this caps it at 128 MiB.
MAX_LANGUAGES = 512

# Inclusive code point ranges of Unicode blocks, by script. Other letters share a fallback script.
SCRIPT_RANGES = {
    "Latin": [(0x0041, 0x02FF), (0x1E00, 0x1EFF), (0xA720, 0xA7FF), (0xFF21, 0xFF5A)],
    "Greek": [(0x0370, 0x03FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x0400, 0x052F)],
    "Armenian": [(0x0530, 0x058F)],
    "Hebrew": [(0x0590, 0x05FF)],
    "Arabic": [(0x0600, 0x06FF), (0x0750, 0x077F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)],
    "Devanagari": [(0x0900, 0x097F)],
    "Bengali": [(0x0980, 0x09FF)],
    "Gurmukhi": [(0x0A00, 0x0A7F)],
    "Gujarati": [(0x0A80, 0x0AFF)],
    "Tamil": [(0x0B80, 0x0BFF)],
    "Telugu": [(0x0C00, 0x0C7F)],
    "Kannada": [(0x0C80, 0x0CFF)],
    "Malayalam": [(0x0D00, 0x0D7F)],
    "Thai": [(0x0E00, 0x0E7F)],
    "Georgian": [(0x10A0, 0x10FF)],
    "Hangul": [(0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7FF)],
    "Ethiopic": [(0x1200, 0x139F)],
    "Kana": [(0x3040, 0x30FF), (0xFF66, 0xFF9F)],
    "Han": [(0x3400, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)],
}

_NO_LETTER, _OTHER_SCRIPT = 0, 1
_NUM_SCRIPTS = len(SCRIPT_RANGES) + 2
_NGRAM_HASH_BITS = 16
_NUM_NGRAM_BUCKETS = 1 << _NGRAM_HASH_BITS
# Minimum fraction of a language's letters in a script for it to be a candidate for that script.
_MIN_SCRIPT_SHARE = 0.02
# Weight for interpolating each language's n-gram distribution with the mean over all languages.
_SMOOTHING = 0.02
# Cap, in nats, on how much a single word (such as a name) can count against a candidate.
_MAX_WORD_EVIDENCE = 6.0
_SCORE_BATCH_SIZE = 1 << 22

_PREDICTION_SCHEMA = "lang_pred string, score double, spans array<struct<start int, end int, lang string>>"


@dataclass(frozen=True)
class LanguageModel:
    """Hashed n-gram counts, then letter counts by script, for each language (most frequent first)."""

    languages: Sequence[str]
    counts: np.ndarray


def fit_language_model(
    labelled_docs: DataFrame, rows_per_language: int = 20_000
) -> LanguageModel:
    """Train a model on the ``text`` of the rows with a non-null ``lang``.

    A language with more than ``rows_per_language`` rows is downsampled by hash to about that many
    full texts. Languages whose texts contain no letters are excluded from the model.
    """
    train_df = labelled_docs.select(
        "doc_id", "lang", sanitize_text().alias("text")
    ).filter("lang IS NOT NULL")
    row_counts_df = train_df.groupBy("lang").count().orderBy(F.desc("count"), "lang")
    row_counts = dict(row_counts_df.take(MAX_LANGUAGES + 1))
    if len(row_counts) > MAX_LANGUAGES:
        raise ValueError(f"The column lang holds more than {MAX_LANGUAGES} languages.")
    languages = list(row_counts)
    counts = np.zeros((len(languages), _NUM_NGRAM_BUCKETS + _NUM_SCRIPTS), np.float32)
    if languages:
        language_id = (F.array_position(F.lit(languages), F.col("lang")) - 1).cast(
            "int"
        )
        sample_bucket = F.pmod(
            F.xxhash64("doc_id", "text"), F.lit(list(row_counts.values()))[language_id]
        )
        totals = (
            train_df.filter(sample_bucket < rows_per_language)
            .select(language_id.alias("language"), "text")
            .mapInArrow(_count_features, "language bigint, feature bigint, n bigint")
            .groupBy("language", "feature")
            .sum("n")
        )
        language_ids, feature_ids, feature_counts = (
            column.to_numpy() for column in totals.toArrow().columns
        )
        counts[language_ids, feature_ids] = feature_counts
    trained_ids = np.flatnonzero(counts.any(axis=1))
    return LanguageModel(
        [languages[index] for index in trained_ids], counts[trained_ids]
    )


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    switch_penalty: float = 10.0,
    max_misfit: float | None = None,
) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``spans``, predicted from the full ``text`` alone.

    Spans are zero-based, end-exclusive character ranges; those in a script that no language uses
    are labelled ``und``. The score is the expected fraction of the text's letters that are in
    ``lang_pred``, the trained language that maximizes this fraction. Ties go to the more frequent
    language. The result is ``und`` with score 0 if the text is null or has no letters, or if the
    model has no languages. Rows are classified independently, without a shuffle.
    Empty input returns no rows. Other columns are preserved unless an output column replaces them.

    By default classification is closed-set: text in a known script always gets one of the trained
    languages. With ``max_misfit``, spans are also ``und`` if their log-likelihood is more than that
    many nats per letter below the expected value for the best-fitting language.
    """
    labeller = WorkerSingleton(
        docs.sparkSession,
        _LanguageLabeller,
        list(model.languages),
        model.counts,
        switch_penalty,
        max_misfit,
    )
    predict_udf = make_scalar_udf(
        lambda text: labeller.get().judge(text), _PREDICTION_SCHEMA
    )
    predicted_df = evaluate_once(
        packed(docs), "verdict", predict_udf(sanitize_text("row.text"))
    )
    prediction = F.col("verdict")
    return unpack_row(
        predicted_df,
        lang_pred=prediction.lang_pred,
        score=prediction.score,
        spans=prediction.spans,
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding the third marked ``held_out`` from training."""
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3
    docs = read_documents(spark, data_dir).withColumn("held_out", fold.eqNullSafe(1))
    predicted_df = identify_languages(
        docs, fit_language_model(docs.filter("NOT held_out"))
    )
    return predicted_df.select(
        "doc_id", "held_out", "lang_pred", "score", F.size("spans").alias("n_spans")
    )


def viterbi_decode(scores: np.ndarray, penalty: float) -> np.ndarray:
    """Return the Viterbi path: one label per column of ``scores``, which has one row per label."""
    best_labels, relative_scores = _forward_pass(scores, penalty)
    labels = np.empty_like(best_labels)
    switch_points: dict[int, np.ndarray] = {}
    end = len(labels)
    while end:
        label = best_labels[end - 1]
        if label not in switch_points:
            switch_points[label] = np.append(
                0, np.flatnonzero(relative_scores[label] < -penalty) + 1
            )
        start = switch_points[label][np.searchsorted(switch_points[label], end) - 1]
        labels[start:end] = label
        end = start
    return labels


def _forward_pass(scores: np.ndarray, penalty: float) -> tuple[np.ndarray, np.ndarray]:
    """Return, per word, the best path's final label and each label's score relative to that path.

    The recurrence is ``relative = max(relative, -penalty) + score - score of the best label``.
    While the best label is unchanged, this is a cumulative sum with a lower bound, so it can be
    vectorized over chunks of words.
    """
    best_labels = np.empty(scores.shape[1], np.intp)
    relative_scores = np.empty(scores.shape)
    relative = np.zeros(len(scores))
    best_label = scores.sum(axis=1).argmax()
    start, chunk_size = 0, 64
    while start < len(best_labels):
        chunk = scores[:, start : start + chunk_size]
        gains = chunk - chunk[best_label]
        cumulative_gains = gains.cumsum(axis=1)
        switch_scores = gains - cumulative_gains - penalty
        switch_scores[:, 0] = np.maximum(relative, -penalty)
        chunk_relative = cumulative_gains + np.maximum.accumulate(switch_scores, axis=1)
        change_points = np.flatnonzero(chunk_relative.max(axis=0) > 0)
        num_consumed = change_points[0] + 1 if len(change_points) else chunk.shape[1]
        end = start + num_consumed
        best_labels[start:end], relative_scores[:, start:end] = (
            best_label,
            chunk_relative[:, :num_consumed],
        )
        relative = relative_scores[:, end - 1]
        if len(change_points):
            best_label = best_labels[end - 1] = relative.argmax()
            relative -= relative.max()
        start, chunk_size = end, max(64, 8 * num_consumed)
    return best_labels, relative_scores


def _script_table() -> np.ndarray:
    """Build a lookup table from code point to script id."""
    table = np.full(0x110000, _OTHER_SCRIPT, np.uint8)
    for script_id, ranges in enumerate(SCRIPT_RANGES.values(), start=_OTHER_SCRIPT + 1):
        for first, last in ranges:
            table[first : last + 1] = script_id
    table[~np.char.isalpha(np.arange(len(table), dtype="<u4").view("<U1"))] = _NO_LETTER
    return table


def _extract_features(
    text: str, script_table: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each character's script id, and three rows with the hashed 1-, 2- and 3-gram around it."""
    # The dotted capital I is the only letter that would shift character offsets when lowercased.
    lowered = f" {text} ".replace("İ", "i").lower()
    code_points = np.frombuffer(lowered.encode("utf-32-le"), "<u4")
    scripts = script_table.take(code_points)
    letters = code_points * (scripts != _NO_LETTER)
    ngrams = np.empty((3, len(text)), np.uint32)
    hashes = np.uint32(0)
    for row, shifted_letters in zip(ngrams, (letters[1:-1], letters[:-2], letters[2:])):
        row[:] = hashes = (hashes + shifted_letters + np.uint32(1)) * np.uint32(
            0x9E3779B1
        )
    return scripts[1:-1], (ngrams >> (32 - _NGRAM_HASH_BITS)).astype(np.uint16)


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate feature counts per partition, so that frequent languages do not skew the shuffle."""
    script_table = _script_table()
    totals: dict[int, np.ndarray] = {}
    for batch in batches:
        for language, text in zip(batch["language"].to_pylist(), batch["text"]):
            if language not in totals:
                totals[language] = np.zeros(_NUM_NGRAM_BUCKETS + _NUM_SCRIPTS, np.int64)
            scripts, ngrams = _extract_features(text.as_py(), script_table)
            letter_indices = np.flatnonzero(scripts)
            np.add.at(totals[language], ngrams.take(letter_indices, axis=1).ravel(), 1)
            totals[language][_NUM_NGRAM_BUCKETS:] += np.bincount(
                scripts[letter_indices], minlength=_NUM_SCRIPTS
            )
    for language, counts in totals.items():
        feature_ids = np.flatnonzero(counts)
        yield pa.record_batch(
            {
                "language": np.full(len(feature_ids), language),
                "feature": feature_ids,
                "n": counts[feature_ids],
            }
        )


class _LanguageLabeller:
    """Labels one text at a time. The last label is reserved for words that match no language."""

    def __init__(
        self,
        languages: list[str],
        counts: np.ndarray,
        penalty: float,
        max_misfit: float | None,
    ):
        self._labels = [*languages, UNDETERMINED]
        self._penalty = penalty
        self._script_table = _script_table()
        ngram_probs, script_probs = (
            part / part.sum(axis=1, keepdims=True)
            for part in np.split(counts, [_NUM_NGRAM_BUCKETS], axis=1)
        )
        background_probs = (
            ngram_probs.sum(axis=0) / len(self._labels) + 1 / _NUM_NGRAM_BUCKETS
        )
        # A letter's three n-grams are highly correlated, so each is weighted by one third.
        self._weights = (
            np.log((1 - _SMOOTHING) * ngram_probs + _SMOOTHING * background_probs) / 3
        )
        uses_script = script_probs >= _MIN_SCRIPT_SHARE
        self._candidates = np.vstack([uses_script, ~uses_script.any(axis=0)])
        self._least_fit = None
        if max_misfit is not None and languages:
            baselines = [
                self._usual_fit(row, background_probs)
                for row in counts[:, :_NUM_NGRAM_BUCKETS]
            ]
            self._least_fit = np.array(baselines) - max_misfit

    def judge(self, text: str) -> tuple[str, float, list[tuple[int, int, str]]]:
        """Return the predicted language, score and spans for a text."""
        scripts, ngrams = _extract_features(text, self._script_table)
        if not scripts.any():
            return UNDETERMINED, 0.0, []
        boundaries = _run_boundaries(scripts)
        word_runs = np.flatnonzero(scripts[boundaries[:-1]])
        starts = boundaries[word_runs]
        ends = boundaries[word_runs + 1]
        scores = self._run_scores(ngrams, boundaries).take(word_runs, axis=1)
        scores = self._narrowed(scores, scripts[starts], ends - starts)
        labels = viterbi_decode(scores, self._penalty)

        span_boundaries = _run_boundaries(labels)
        first_words = span_boundaries[:-1]
        last_words = span_boundaries[1:] - 1
        span_scores = np.add.reduceat(scores, first_words, axis=1)
        likelihoods = np.exp(span_scores - span_scores.max(axis=0))
        letter_counts = np.add.reduceat(ends - starts, first_words)
        known_letter_counts = letter_counts * (
            labels[first_words] != len(self._weights)
        )
        language_shares = (
            (likelihoods / likelihoods.sum(axis=0))
            @ known_letter_counts
            / letter_counts.sum()
        )
        span_languages = [self._labels[label] for label in labels[first_words]]
        spans = list(
            zip(starts[first_words].tolist(), ends[last_words].tolist(), span_languages)
        )
        return (
            self._labels[language_shares.argmax()],
            min(1.0, language_shares.max()),
            spans,
        )

    def _usual_fit(self, counts: np.ndarray, background_probs: np.ndarray) -> float:
        """Estimate a language's per-letter log-likelihood on unseen text, using leave-one-out."""
        observed_ids = np.flatnonzero(counts)
        observed = counts[observed_ids].astype(float)
        unit_prob = 1 / observed.sum()
        loo_background = background_probs[observed_ids] - unit_prob / len(self._labels)
        return (
            observed
            @ np.log(
                (1 - _SMOOTHING) * (observed - 1) * unit_prob
                + _SMOOTHING * loo_background
            )
            * unit_prob
        )

    def _run_scores(self, ngrams: np.ndarray, boundaries: np.ndarray) -> np.ndarray:
        """Compute the log-likelihood of each run of characters under each language."""
        scores = np.zeros((len(self._labels), len(boundaries) - 1))
        batch_size = max(1, _SCORE_BATCH_SIZE // ngrams.size)
        for start in range(0, len(self._weights), batch_size):
            char_scores = (
                self._weights[start : start + batch_size]
                .take(ngrams, axis=1)
                .sum(axis=1)
            )
            scores[start : start + len(char_scores)] = np.add.reduceat(
                char_scores, boundaries[:-1], axis=1
            )
        return scores

    def _narrowed(
        self, scores: np.ndarray, scripts: np.ndarray, word_lengths: np.ndarray
    ) -> np.ndarray:
        """Return clipped scores relative to each word's best candidate.

        A label that is not a candidate costs more than two language switches.
        """
        is_candidate = self._candidates.take(scripts, axis=1)
        if self._least_fit is not None:
            best_labels = np.where(is_candidate[:-1], scores[:-1], -np.inf).argmax(
                axis=0
            )
            scores[-1], is_candidate[-1] = (
                word_lengths * self._least_fit[best_labels],
                True,
            )
        relative_scores = scores - np.where(is_candidate, scores, -np.inf).max(axis=0)
        excluded_score = -2 * (self._penalty + _MAX_WORD_EVIDENCE)
        return np.where(
            is_candidate,
            np.maximum(relative_scores, -_MAX_WORD_EVIDENCE),
            excluded_score,
        )


def _run_boundaries(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values, followed by the end of the last run."""
    return np.concatenate(
        [[0], np.flatnonzero(values[1:] != values[:-1]) + 1, [len(values)]]
    )
