"""Tests for BPE encoding and token counting, checked against tiktoken and tokenizers."""

import hashlib
import random
import struct
from pathlib import Path

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    collect_by_doc_id,
    documents,
    generate_words,
    with_conflicting_columns,
    make_documents,
)
from wattshed.llm import bpe, token_counts
from wattshed.llm.documents import read_documents
from wattshed.llm.workers import WordCache, resolve_tokenizer_path
from wattshed.operators.frames import create_literal_df

TEXTS = [*EDGE_CASE_TEXTS, " ".join(generate_words(1, 30_000))]
REPETITIVE_TEXT_STRATEGY = st.text(alphabet="ab '=l\n0é", max_size=40)


def make_tiktoken_encoding(vocabulary: bpe.Vocabulary) -> tiktoken.Encoding:
    ranks = {token: rank for rank, token in enumerate(vocabulary.tokens)}
    return tiktoken.Encoding(
        "test", pat_str=vocabulary.pattern, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.Vocabulary.read(resolve_tokenizer_path(bpe.RANK_FILE))


@pytest.fixture(scope="module")
def encoder(vocabulary):
    return bpe.PrefixEncoder(vocabulary.tokens, vocabulary.pattern)


@pytest.fixture(scope="module")
def expected_ids(vocabulary):
    return make_tiktoken_encoding(vocabulary).encode_ordinary


@pytest.mark.parametrize("file", [bpe.RANK_FILE, "byte_bpe_multi_50k.tiktoken"])
def test_edge_case_encoding_matches_tiktoken_and_round_trips(spark, file):
    vocabulary = bpe.Vocabulary.read(resolve_tokenizer_path(file))
    rows = bpe.decode(
        bpe.encode(documents(spark, TEXTS), vocabulary), vocabulary
    ).collect()
    reference = make_tiktoken_encoding(vocabulary)
    assert len(rows) == len(TEXTS)
    for row in rows:
        assert row.token_ids == reference.encode_ordinary(row.text or "")
        assert row.decoded == (row.text or "").encode()


@settings(max_examples=400, deadline=None, database=None, derandomize=True)
@given(text=st.one_of(REPETITIVE_TEXT_STRATEGY, st.text(max_size=40)))
def test_arbitrary_text_encoding_matches_tiktoken(encoder, expected_ids, text):
    assert encoder.encode(text).tolist() == expected_ids(text)


def test_pretokenization_matches_tiktoken_across_unicode_blocks(encoder, expected_ids):
    characters = (
        chr(codepoint)
        for codepoint in range(0, 0x40000, 7)
        if not 0xD800 <= codepoint < 0xE000
    )
    text = "".join(f"a{char}'s 1{char} {char}" for char in characters)
    assert encoder.encode(text).tolist() == expected_ids(text)


def test_prefix_table_encodes_every_prefix(encoder, expected_ids):
    word = "antidisestablishmentarianismmmmm"
    prefix_table = encoder.extend([], word.encode())
    for end in range(len(word) + 1):
        assert encoder.ids(prefix_table[:end]).tolist() == expected_ids(word[:end])
        assert encoder.extend(prefix_table[:end], word.encode()) == prefix_table


@settings(max_examples=400, deadline=None, database=None, derandomize=True)
@given(
    head=REPETITIVE_TEXT_STRATEGY,
    old=REPETITIVE_TEXT_STRATEGY,
    new=REPETITIVE_TEXT_STRATEGY,
    tail=REPETITIVE_TEXT_STRATEGY,
)
def test_incremental_encoding_matches_full_encoding(
    encoder, expected_ids, head, old, new, tail
):
    before = head + old + tail
    after = head + new + tail
    prefix_table = encoder.revise(before, encoder.revise("", [], before), after)
    assert encoder.ids(prefix_table).tolist() == expected_ids(after)


def test_reencode_handles_appends_and_edits(spark, vocabulary, expected_ids):
    df = bpe.encode_for_editing(
        documents(spark, ["we'l", None, "one two  "]), vocabulary
    )
    df = bpe.reencode(df, vocabulary, F.concat_ws("", "text", F.lit("l go")))
    df = bpe.reencode(df, vocabulary, F.regexp_replace("text", "two", "twenty"))
    expected_texts = ["we'll go", "l go", "one twenty  l go"]
    assert {row.text: row.token_ids for row in df.collect()} == {
        text: expected_ids(text) for text in expected_texts
    }


def test_unknown_ids_decode_to_null(spark, vocabulary):
    id_lists = [[64, 65], [], None, [64, -1], [10**6], [64, None]]
    df = create_literal_df(
        spark, enumerate(id_lists), "doc_id bigint, token_ids array<int>"
    )
    assert collect_by_doc_id(bpe.decode(df, vocabulary), "decoded") == [
        b"ab",
        b"",
        None,
        None,
        None,
        None,
    ]


def test_sample_document_digests_match_reference(spark, sample_dir, expected_ids):
    texts = dict(read_documents(spark, sample_dir).select("doc_id", "text").collect())
    rows = bpe.document_token_digests(spark, sample_dir).collect()
    assert len(rows) == len(texts)
    for row in rows:
        ids = expected_ids(texts[row.doc_id])
        assert row.n_tokens == len(ids)
        assert (
            row.ids_sha256
            == hashlib.sha256(struct.pack(f"<{len(ids)}I", *ids)).hexdigest()
        )
        assert (
            row.decoded_sha256 == hashlib.sha256(texts[row.doc_id].encode()).hexdigest()
        )


@pytest.mark.parametrize("file", [token_counts.TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_edge_case_token_counts_match_reference(spark, file):
    reference = Tokenizer.from_file(resolve_tokenizer_path(file))
    counts_df = token_counts.count_tokens(
        documents(spark, TEXTS), resolve_tokenizer_path(file)
    )
    expected = [
        len(reference.encode(text or "", add_special_tokens=False)) for text in TEXTS
    ]
    assert collect_by_doc_id(counts_df, "n_tokens") == expected


def test_random_text_token_counts_match_reference():
    tokenizer_json = Path(
        resolve_tokenizer_path(token_counts.TOKENIZER_FILE)
    ).read_text(encoding="utf-8")
    counter = token_counts.BpeTokenCounter(tokenizer_json)
    reference = Tokenizer.from_str(tokenizer_json)
    rng = random.Random(0)
    fragments = [
        *"  \n\v\x1c\x85'sSΣİe1.<\u0301\u0338\u2003",
        "'ll",
        "<|endoftext|>",
        "aaaa",
    ]
    for _ in range(3000):
        random_chars = [chr(rng.randrange(0xD800)), chr(rng.randrange(0xE000, 0x20000))]
        text = "".join(rng.choices(fragments + 3 * random_chars, k=12))
        assert counter.count(text.encode()) == len(
            reference.encode(text, add_special_tokens=False)
        )


def test_sample_document_token_counts_match_reference(spark, sample_dir):
    reference = Tokenizer.from_file(resolve_tokenizer_path(token_counts.TOKENIZER_FILE))
    expected = set()
    for doc_id, text in (
        read_documents(spark, sample_dir).select("doc_id", "text").collect()
    ):
        n_tokens = len(reference.encode(text, add_special_tokens=False))
        expected.add((doc_id, len(text.encode()), n_tokens, n_tokens > 2048))
    assert (
        set(token_counts.document_token_counts(spark, sample_dir).collect()) == expected
    )


def test_handles_duplicate_rows_null_ids_invalid_utf8_and_conflicting_columns(
    spark, vocabulary, expected_ids
):
    df = make_documents(spark, [(1, "same"), (1, "same"), (None, "same")])
    # Deliberately append an invalid UTF-8 byte.
    df = df.withColumn("text", F.expr("text || string(X'FF')")).withColumn(
        "n_tokens", F.lit("x")
    )
    df = with_conflicting_columns(df)
    counts_df = token_counts.count_tokens(
        df, resolve_tokenizer_path("byte_bpe_50k.json")
    )
    for result_df in (bpe.round_trip(df, vocabulary), counts_df):
        assert [row.n_tokens for row in result_df.collect()] == [
            len(expected_ids("same�"))
        ] * 3
        assert_conflicting_columns_preserved(result_df)


def test_empty_input_returns_no_rows(spark, vocabulary):
    empty_df = documents(spark, [])
    assert bpe.round_trip(empty_df, vocabulary).collect() == []
    assert (
        token_counts.count_tokens(
            empty_df, resolve_tokenizer_path(token_counts.TOKENIZER_FILE)
        ).collect()
        == []
    )


def test_word_cache_respects_capacity_and_max_word_length():
    cache = WordCache(len, capacity=10)
    assert [cache["x" * length] for length in range(100)] == list(range(100))
    assert len(cache) <= 10 and max(map(len, cache)) <= WordCache.LONGEST_WORD
