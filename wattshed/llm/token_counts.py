"""Count the BPE tokens in each text without materializing the tokens.

A word's symbols are stored in a linked list, and a min-heap orders mergeable adjacent pairs by
rank. Each merge removes one symbol, so the token count is symbols minus merges. Only the
normalization and pre-tokenization defined in the tokenizer file are delegated to ``tokenizers``.

Counting takes a single pass over the rows with no shuffle. Only the tokenizer file is broadcast.
"""

import json
import re
from heapq import heapify, heappop, heappush
from itertools import pairwise
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from wattshed.llm.documents import read_documents, sanitize_text
from wattshed.llm.workers import (
    WordCache,
    WorkerSingleton,
    make_scalar_udf,
    resolve_tokenizer_path,
)
from wattshed.operators.frames import evaluate_once

TOKENIZER_FILE = "word_bpe_49k.json"
CONTEXT_TOKENS = 2048

_WORD_CACHE_SIZE = 690_000
_UNSUPPORTED_OPTIONS = (
    "dropout",
    "unk_token",
    "continuing_subword_prefix",
    "ignore_merges",
)


class BpeTokenCounter:
    """Counts tokens for a byte-level BPE tokenizer defined in the ``tokenizers`` JSON format."""

    def __init__(self, tokenizer_json: str):
        config = json.loads(tokenizer_json)
        model = config["model"]
        if model["type"] != "BPE" or any(map(model.get, _UNSUPPORTED_OPTIONS)):
            raise ValueError("Only plain byte-level BPE tokenizers can be counted.")
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        self._ranks = {tuple(pair): rank for rank, pair in enumerate(pairs)}
        self._word_end = model.get("end_of_word_suffix") or ""
        special_tokens = sorted(
            (token["content"] for token in config["added_tokens"]), key=len
        )
        self._special = re.compile(
            "|".join(map(re.escape, reversed(special_tokens))) or "(?!)"
        )
        empty_vocab = {"model": model | {"vocab": {}, "merges": []}, "added_tokens": []}
        tokenizer = Tokenizer.from_str(json.dumps(config | empty_vocab))
        self._normalize = (
            tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        )
        self._split = tokenizer.pre_tokenizer.pre_tokenize_str
        self._drops_spaces = self._words("a b\t\n\v\f\r c") == ["a", "b", "c"]
        self._by_word = WordCache(self._merged_length, _WORD_CACHE_SIZE)
        self._by_stretch = WordCache(self._count_stretch, _WORD_CACHE_SIZE)

    def count(self, text: bytes) -> int:
        """Return the number of tokens in a UTF-8 encoded text."""
        segments = text.split() if self._drops_spaces else [text]
        return sum(map(self._by_stretch.__getitem__, segments))

    def _count_stretch(self, segment: bytes) -> int:
        parts = self._special.split(segment.decode())
        count = len(parts) - 1
        for part in parts:
            count += sum(map(self._by_word.__getitem__, self._words(part)))
        return count

    def _words(self, text: str) -> list[str]:
        return [word for word, _ in self._split(self._normalize(text))]

    def _merged_length(self, word: str) -> int:
        # None is the sentinel at both ends of the list and also marks symbols removed by a merge.
        symbols = [None, *word[:-1], word[-1] + self._word_end, None]
        prev_idx = list(range(-1, len(word) + 1))
        next_idx = list(range(1, len(word) + 3))
        get_rank = self._ranks.get
        ranks = enumerate(map(get_rank, pairwise(symbols)))
        heap = [(rank, left) for left, rank in ranks if rank is not None]
        heapify(heap)
        n_merges = 0
        while heap:
            rank, left = heappop(heap)
            right = next_idx[left]
            if get_rank((symbols[left], symbols[right])) != rank:
                continue
            n_merges += 1
            merged = symbols[left] = symbols[left] + symbols[right]
            symbols[right] = None
            successor = next_idx[left] = next_idx[right]
            prev_idx[successor] = left
            if (rank := get_rank((symbols[prev_idx[left]], merged))) is not None:
                heappush(heap, (rank, prev_idx[left]))
            if (rank := get_rank((merged, symbols[successor]))) is not None:
                heappush(heap, (rank, left))
        return len(word) - n_merges


def count_tokens(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add ``n_tokens``, the token count of ``text`` with no tokens added and no truncation.

    Null and empty texts have a count of 0. A special token in the text counts as one token. Rows
    are counted independently, including duplicates. Pairs of equal rank merge from left to right.
    Empty input gives empty output. Other columns are preserved, but ``n_tokens`` is overwritten.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    counter = WorkerSingleton(docs.sparkSession, BpeTokenCounter, tokenizer_json)
    count_udf = make_scalar_udf(lambda text: counter.get().count(text), "bigint")
    return evaluate_once(docs, "n_tokens", count_udf(sanitize_text().cast("binary")))


def document_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context window."""
    path = resolve_tokenizer_path(TOKENIZER_FILE, tokenizer_dir)
    return count_tokens(read_documents(spark, data_dir), path).select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )
