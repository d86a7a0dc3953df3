"""Test the indexed licence scan against a brute-force search for every phrase at every position.

All licence notices in these texts are synthetic test data.
"""

import math
import random
import re

import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    collect_by_doc_id,
    documents,
    with_conflicting_columns,
    make_documents,
)
from wattshed.llm.licenses import (
    LicenseTemplate,
    compute_corpus_idf,
    document_licenses,
    scan_licenses,
)

MENTION_LABELS = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}


def split_words(text):
    return re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower())


def brute_force_license_scan(text):
    words = split_words(text)
    matches = [
        (pos, label)
        for phrase, label in MENTION_LABELS.items()
        for pos in range(len(words))
        if words[pos : pos + len(phrase.split())] == phrase.encode().split()
    ]
    starts = [pos for pos, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


def run_license_scan(spark, data_dir, texts):
    documents(spark, texts).write.parquet(str(data_dir / "documents.parquet"))
    return sorted(document_licenses(spark, str(data_dir)).collect())


def test_mentions_match_brute_force(spark, tmp_path):
    rng = random.Random(0)
    fragments = (
        "CC by cc-BY General_Public license public ALL\nrights reserved. é ccé 4".split(
            " "
        )
    )
    texts = [" ".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(300)]
    texts += [*EDGE_CASE_TEXTS, "cc by " * 30_000, "all rİghts reserved", "cc\xa0by"]
    for row, text in zip(run_license_scan(spark, tmp_path, texts), texts, strict=True):
        assert row[1:6] == brute_force_license_scan(text)
        assert set(row.base_labels.split(",")) <= {"", *row.labels.split(",")}
        assert row.score == (1 if row.n_base else 0)


def test_notice_match_requires_all_key_phrases(spark, tmp_path):
    cases = {
        "Licensed under the Apache License, Version 2.0.": "apache-2.0",
        "Licensed under the Apache License, Version 1.1.": "",
        "Apache License " + "filler " * 20 + "2.0": "",
        "Licensed under CC BY-NC 4.0.": "cc-by,cc-by-nc",
        "the GNU General Public License as published by the FSF, either version 3": "gpl,gpl-3.0",
        "Released under the MIT License. All rights reserved.": "mit,reserved",
        "mit freundlichen Grüßen, license": "",
    }
    assert [row.labels for row in run_license_scan(spark, tmp_path, cases)] == list(
        cases.values()
    )


def test_score_weights_missing_words_by_idf(spark):
    templates = [LicenseTemplate("own", "common rare {own terms}")]
    texts = [
        "x common rare own terms",
        "rare own terms",
        "common own terms",
        *["common"] * 20,
    ]
    matches = collect_by_doc_id(
        scan_licenses(documents(spark, texts), templates), "licenses"
    )
    (full_match,), (without_common,), (without_rare,) = matches[:3]
    assert (full_match.start, full_match.score) == (3, 1)
    assert 1 > without_common.score > without_rare.score > 0
    assert not any(matches[3:])


def test_word_boundaries_and_case_are_consistent_across_idf_counts_and_matches(spark):
    vocabulary = ["k", "kiss", "kit", "él", "Él", "2", "😀a"]
    templates = [LicenseTemplate(word, f"{{{word}}}") for word in vocabulary]
    texts = [
        *EDGE_CASE_TEXTS,
        None,
        "",
        "k K k,KIT;Kit",
        "kis skit kits 22",
        "éL",
        "ÉL",
        "😀A 😀",
    ]
    texts += [
        "\N{KELVIN SIGN} kİt kıt kiſs",
        *(f"k{chr(code)}2" for code in range(256)),
    ]
    docs = make_documents(spark, [(1, text) for text in texts])
    words_by_text = {
        text: [word.decode() for word in split_words(text)] for text in texts
    }

    idf = compute_corpus_idf(docs, templates)
    for word in vocabulary:
        doc_freq = sum(word in words_by_text[text] for text in texts)
        assert idf[word] == math.log(1 + (len(texts) + 1) / (doc_freq + 1))
    rows = scan_licenses(docs, templates, idf).collect()
    assert len(rows) == len(texts)
    for row in rows:
        expected = [
            (pos, word)
            for pos, word in enumerate(words_by_text[row.text])
            if word in vocabulary
        ]
        assert [(match.start, match.label) for match in row.licenses] == expected
        assert row.n_words == len(words_by_text[row.text])


def test_counts_words_without_templates(spark):
    (row,) = scan_licenses(documents(spark, ["cc, by"]), []).collect()
    assert (row.n_words, row.licenses) == (2, [])


def test_lowercases_only_texts_containing_indexed_word(spark, capsys):
    scan_licenses(documents(spark, ["cc by"]).repartition(2)).explain()
    plan = capsys.readouterr().out
    assert plan.count("translate(") == plan.count("translate(CASE WHEN RLIKE(") == 1


def test_template_requires_key_phrase():
    with pytest.raises(ValueError, match="key phrase"):
        LicenseTemplate("own", "no braces").parse()


def test_scan_plan_has_no_udfs_shuffles_or_joins(spark, sample_dir, capsys):
    document_licenses(spark, sample_dir).explain()
    assert not re.search("Python|Arrow|Exchange|Join", capsys.readouterr().out)


def test_handles_duplicate_rows_conflicting_columns_and_empty_input(spark):
    docs = with_conflicting_columns(
        make_documents(spark, [(1, "cc by"), (1, "cc by"), (None, "cc by")])
    )
    assert [len(row.licenses) for row in scan_licenses(docs).collect()] == [1, 1, 1]
    assert_conflicting_columns_preserved(scan_licenses(docs))
    assert scan_licenses(documents(spark, [])).collect() == []
