"""Licence notice detection using a positional index of each template's rarest words.

Each template is indexed by the two words of one key phrase that have the highest inverse document
frequency (IDF) in the corpus. The position of such a word in a text, minus its offset in the
template, gives a candidate start. Key phrases are verified where both words give the same start.

The index is a literal in the query plan, so the scan uses built-in SQL with no join or shuffle.
"""

import math
import re
import string
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattshed.llm.documents import packed, read_documents, unpack_row, sanitize_text
from wattshed.operators.frames import evaluate_once, literal_value

# After lowercasing A-Z, a word is a run of a-z, digits and non-ASCII characters.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Any non-word character. Java uses a lookup table for listed characters, but tests ranges one by one.
_SEPARATOR_PATTERN = (
    "["
    + "".join(rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum())
    + "]"
)

# Maximum number of words by which names and years may shift parts of a notice from their template offsets.
MAX_DRIFT_WORDS = 8

_LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


@dataclass(frozen=True)
class LicenseTemplate:
    """A licence notice with its required key phrases in braces. ``base`` marks a bare mention."""

    label: str
    text: str
    base: bool = False

    def parse(self) -> tuple[list[str], list[range]]:
        """Return the notice's words and the range of word offsets for each key phrase."""
        words, phrases = [], []
        for index, part in enumerate(
            re.split("[{}]", self.text.translate(_LOWER_CASE))
        ):
            part_words = re.findall(WORD_PATTERN, part)
            if index % 2 and part_words:
                phrases.append(range(len(words), len(words) + len(part_words)))
            words += part_words
        if not phrases:
            raise ValueError(f"A template of {self.label} has no key phrase in braces.")
        return words, phrases


# Bare mentions, followed by the standard notices and opening words of common public licences.
LICENSE_TEMPLATES = (
    LicenseTemplate("cc-by", "{CC BY}", base=True),
    LicenseTemplate("gpl", "{General Public License}", base=True),
    LicenseTemplate("reserved", "{All rights reserved}", base=True),
    LicenseTemplate(
        "agpl", "under the terms of the GNU {Affero General Public License}"
    ),
    LicenseTemplate("apache-2.0", "Licensed under the {Apache License}, Version {2.0}"),
    LicenseTemplate(
        "bsd", "{Redistribution and use in source and binary forms}, with or without"
    ),
    LicenseTemplate(
        "cc-by", "licensed under a {Creative Commons Attribution} International License"
    ),
    LicenseTemplate("cc-by-nc", "Licensed under {CC BY-NC} 4.0"),
    LicenseTemplate("cc-by-nd", "Licensed under {CC BY-ND} 4.0"),
    LicenseTemplate("cc-by-sa", "Licensed under {CC BY-SA} 4.0"),
    LicenseTemplate("cc0", "{CC0 1.0} Universal Public Domain Dedication"),
    LicenseTemplate(
        "gpl-2.0", "licensed under the {GNU General Public License}, {version 2}"
    ),
    LicenseTemplate(
        "gpl-3.0", "licensed under the {GNU General Public License}, {version 3}"
    ),
    LicenseTemplate(
        "isc",
        "{Permission to use}, copy, modify, and/or distribute {this software for any}",
    ),
    LicenseTemplate(
        "lgpl", "under the terms of the GNU {Lesser General Public License}"
    ),
    LicenseTemplate("mit", "Released under the {MIT License}"),
    LicenseTemplate(
        "mit",
        "{Permission is hereby granted}, {free of charge}, to any person obtaining",
    ),
    LicenseTemplate(
        "mpl-2.0", "subject to the terms of the {Mozilla Public License}, v. {2.0}"
    ),
    LicenseTemplate(
        "unlicense",
        "{free and unencumbered software} released into the {public domain}",
    ),
)

_INDEX_ENTRIES_SCHEMA = """array<struct<
    label string,
    base boolean,
    n_words int,
    key_words array<struct<word string, offset int>>,
    other_phrases array<string>,
    weights array<struct<word string, idf double>>,
    total_idf double>>"""


def compute_corpus_idf(
    docs: DataFrame, templates: Sequence[LicenseTemplate] = LICENSE_TEMPLATES
) -> dict[str, float]:
    """Compute the IDF of each template word across all documents."""
    vocabulary = sorted(
        {word for template in templates for word in template.parse()[0]}
    )
    raw_matches = F.regexp_extract_all(
        _pad_with_separators(sanitize_text()), F.lit(_any_word_pattern(vocabulary))
    )
    distinct_words = F.array_distinct(
        _words(F.array_join(F.array_distinct(raw_matches), " "))
    )
    # Append an empty string to every document, so that its count is the total number of documents.
    words_df = docs.select(F.explode(F.array_append(distinct_words, "")).alias("word"))
    doc_freqs = defaultdict(int, words_df.groupBy("word").count().collect())
    return {
        word: math.log(1 + (doc_freqs[""] + 1) / (doc_freqs[word] + 1))
        for word in vocabulary
    }


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = LICENSE_TEMPLATES,
    idf: Mapping[str, float] | None = None,
) -> DataFrame:
    """Add ``n_words`` and ``licenses``, which lists all matches in the full ``text`` by position.

    Each match has a ``start`` (the zero-based word offset of its indexed key phrase), its template's
    ``label`` and ``base``, and a ``score`` (the IDF-weighted fraction of template words found there).
    Matches may overlap. Null or empty text has no words and no matches. Rows are scanned
    independently, including duplicates. Pass an ``idf`` from :func:`compute_corpus_idf` to avoid an
    extra pass over the data.
    Empty input returns no rows. Other columns are preserved unless an output column replaces them.
    """
    idf = idf or compute_corpus_idf(docs, templates)
    entries = [_build_index_entry(template, idf) for template in templates]
    text = sanitize_text("row.text")
    words = F.col("words")
    df = packed(docs).withColumn("n_words", _word_count(text))
    # A text with no indexed word has no candidates, so it only needs a word count.
    has_index_word = _pad_with_separators(text).rlike(
        _any_word_pattern(entry["rarest"][0]["word"] for entry in entries)
    )
    df = evaluate_once(df, "words", _words(F.when(has_index_word, text).otherwise("")))
    df = evaluate_once(df, "proposed", _candidate_positions(words, entries, rarity=0))
    common_candidates = F.array_intersect(
        "proposed", _candidate_positions(words, entries, rarity=-1)
    )
    candidates = F.when(F.size("proposed") > 0, common_candidates).otherwise(
        F.col("proposed")
    )
    matches = F.array_compact(
        F.transform(
            candidates, lambda candidate: _verify_match(words, entries, candidate)
        )
    )
    df = evaluate_once(df, "licenses", F.sort_array(matches))
    return unpack_row(df, n_words=F.col("n_words"), licenses=F.col("licenses"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licence labels, best score and first and last bare mention offsets."""
    scanned = scan_licenses(read_documents(spark, data_dir).select("doc_id", "text"))
    return scanned.withColumn(
        "base", F.filter("licenses", lambda match: match.base)
    ).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(base)) AS n_base",
        "array_min(base.start) AS first_word",
        "array_max(base.start) AS last_word",
        "array_join(sort_array(array_distinct(base.label)), ',') AS base_labels",
        "array_join(sort_array(array_distinct(licenses.label)), ',') AS labels",
        "coalesce(array_max(licenses.score), 0D) AS score",
    )


def _words(text: Column) -> Column:
    lowered = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.array_remove(F.split(lowered, f"{_SEPARATOR_PATTERN}+"), "")


def _word_count(text: Column) -> Column:
    # Padding produces one empty token at each end.
    return (
        F.size(F.split(_pad_with_separators(text), f"{_SEPARATOR_PATTERN}+")).cast(
            "bigint"
        )
        - 2
    )


def _pad_with_separators(text: Column) -> Column:
    """Pad the text with spaces so that every word has a separator on both sides."""
    return F.concat(F.lit(" "), text, F.lit(" "))


def _any_word_pattern(words: Iterable[str]) -> str:
    """Build a regex that captures any of ``words`` in padded text, ignoring ASCII case only."""
    # Java tries alternatives sequentially, so group them by their first character.
    suffixes_by_prefix = defaultdict(list)
    for word in sorted(set(words)):
        suffixes_by_prefix[word[0]].append(word[1:])
    if not suffixes_by_prefix:
        return "((?!))"
    alternatives = "|".join(
        f"{prefix}(?:{'|'.join(suffixes)})"
        for prefix, suffixes in suffixes_by_prefix.items()
    )
    return f"{_SEPARATOR_PATTERN}(?i)(?=[{''.join(suffixes_by_prefix)}])({alternatives})(?={_SEPARATOR_PATTERN})"


def _build_index_entry(template: LicenseTemplate, idf: Mapping[str, float]) -> dict:
    words, phrases = template.parse()
    indexed_phrase = max(
        phrases, key=lambda phrase: max(idf[words[offset]] for offset in phrase)
    )
    key_words = [{"word": words[offset], "offset": offset} for offset in indexed_phrase]
    other_phrases = (
        words[phrase.start : phrase.stop]
        for phrase in phrases
        if phrase != indexed_phrase
    )
    weights = [{"word": word, "idf": idf[word]} for word in dict.fromkeys(words)]
    return {
        "label": template.label,
        "base": template.base,
        "n_words": len(words),
        "key_words": key_words,
        "rarest": sorted(key_words, key=lambda key: -idf[key["word"]])[:2],
        "other_phrases": [f" {' '.join(phrase)} " for phrase in other_phrases],
        "weights": weights,
        "total_idf": sum(weight["idf"] for weight in weights),
    }


def _candidate_positions(words: Column, entries: Sequence[dict], rarity: int) -> Column:
    """Find candidates from one rare word per template, encoded as ``start * len(entries) + template_id``."""
    postings = defaultdict(list)
    for template_id, entry in enumerate(entries):
        key = entry["rarest"][rarity]
        postings[key["word"]].append({"template": template_id, "offset": key["offset"]})
    index = literal_value(
        postings, "map<string, array<struct<template int, offset bigint>>>"
    )
    hits = F.array_compact(
        F.transform(words, lambda word, pos: F.when(word.isin(*postings), pos))
    )

    def encode_candidates(pos: Column) -> Column:
        return F.transform(
            index[words[pos]],
            lambda posting: (pos - posting.offset) * len(entries) + posting.template,
        )

    return F.flatten(F.transform(hits, encode_candidates))


def _verify_match(words: Column, entries: Sequence[dict], candidate: Column) -> Column:
    """Return the match at an encoded candidate position, or null if a key phrase is missing."""
    entry = literal_value(entries, _INDEX_ENTRIES_SCHEMA)[
        F.pmod(candidate, F.lit(len(entries)))
    ]
    start = F.floor(candidate / len(entries)).cast("int")
    window_positions = F.sequence(
        start - MAX_DRIFT_WORDS, start + entry.n_words - 1 + MAX_DRIFT_WORDS
    )
    window_words = F.transform(window_positions, lambda pos: F.get(words, pos))
    window_text = F.concat_ws(" ", F.lit(""), window_words, F.lit(""))

    has_indexed_phrase = F.forall(
        entry.key_words,
        lambda key: F.get(words, start + key.offset).eqNullSafe(key.word),
    )
    has_other_phrases = F.forall(
        entry.other_phrases, lambda phrase: window_text.contains(phrase)
    )
    missing_idf = F.aggregate(
        entry.weights,
        F.lit(0.0),
        lambda acc, weight: acc
        + F.when(F.array_contains(window_words, weight.word), 0).otherwise(weight.idf),
    )
    match = F.struct(
        (start + entry.key_words[0].offset).cast("bigint").alias("start"),
        entry.label.alias("label"),
        entry.base.alias("base"),
        (1 - missing_idf / entry.total_idf).alias("score"),
    )
    return F.when(has_indexed_phrase & has_other_phrases, match)
