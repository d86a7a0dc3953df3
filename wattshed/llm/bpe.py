"""Byte-level BPE by dynamic programming over prefixes.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is compatible,
meaning that encoding the pair's bytes gives the same two tokens. So of all tokens ending at a byte,
exactly one is compatible with the last token of the preceding prefix. The prefix table stores these
last tokens and gives the encoding of every prefix: an append only adds entries, and an edit leaves
entries unchanged before the edit and after the pieces it affects.

Each operator is a single pass over the rows, without a shuffle. Only the vocabulary is broadcast.
"""

import base64
import math
import re
from array import array
from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from hashlib import sha256
from os.path import commonprefix
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Regex, normalizers

from wattshed.llm.documents import packed, read_documents, unpack_row, sanitize_text
from wattshed.llm.workers import (
    WordCache,
    WorkerSingleton,
    make_scalar_udf,
    make_chunked_arrow_udf,
    resolve_tokenizer_path,
)
from wattshed.operators.frames import evaluate_once

RANK_FILE = "byte_bpe_50k.tiktoken"

# Pre-tokenization pattern: splits text into separately encoded pieces. Must match the rank file.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_PIECE_CACHE_SIZE = 340_000
_PAIR_CACHE_SIZE = 600_000


@dataclass(frozen=True)
class Vocabulary:
    """Token bytes indexed by id (which is also the merge rank), and the pre-tokenization pattern."""

    tokens: Sequence[bytes | None]
    pattern: str = SPLIT_PATTERN

    @classmethod
    def read(cls, path: str, pattern: str = SPLIT_PATTERN) -> "Vocabulary":
        """Read a rank file with one base64-encoded token and its rank per line."""
        lines = map(bytes.split, Path(path).read_bytes().splitlines())
        tokens_by_rank = {int(rank): base64.b64decode(token) for token, rank in lines}
        return cls(
            [tokens_by_rank.get(rank) for rank in range(max(tokens_by_rank) + 1)],
            pattern,
        )


def _make_pretokenizer(pattern: str) -> Callable[[str], list[str]]:
    """Build a function that splits text into ``pattern`` matches as the tokenizer libraries do.

    ``regex`` may support a newer Unicode version than they do. Letters and digits added since
    their version are treated as unassigned.
    """
    piece_regex = regex.compile(pattern)
    alphanumeric = r"[\p{L}\p{N}]+"
    all_chars = np.arange(0x110000, dtype="<u4").tobytes().decode("utf-32-le", "ignore")
    alphanumeric_chars = "".join(regex.findall(alphanumeric, all_chars))
    unsupported_chars = frozenset(
        normalizers.Replace(Regex(alphanumeric), "").normalize_str(alphanumeric_chars)
    )
    high_codepoint_regex = re.compile(
        f"[{min(unsupported_chars, default=chr(0x10FFFF))}-\U0010ffff]"
    )
    mask_table = dict.fromkeys(map(ord, unsupported_chars), "\uffff")

    def split(text: str) -> list[str]:
        if (
            text.isascii()
            or not high_codepoint_regex.search(text)
            or unsupported_chars.isdisjoint(text)
        ):
            return piece_regex.findall(text, concurrent=False)
        return [
            text[slice(*match.span())]
            for match in piece_regex.finditer(text.translate(mask_table))
        ]

    return split


class PrefixEncoder:
    """BPE encoder that builds prefix tables and recovers token ids from them."""

    def __init__(self, tokens: Sequence[bytes | None], pattern: str):
        ranks = {
            token_bytes: token_id
            for token_id, token_bytes in enumerate(tokens)
            if token_bytes
        }
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("A byte-level vocabulary needs a token for every byte.")
        self._split = _make_pretokenizer(pattern)
        self._lengths = [len(token_bytes or b"") for token_bytes in tokens]
        self._longest = max(self._lengths)
        self._halves: dict[int, tuple[int, int]] = {}
        self._merged: dict[tuple[int, int], int] = {}
        self._matcher = ahocorasick.Automaton()
        for token_bytes, token_id in ranks.items():
            self._matcher.add_word(token_bytes.decode("latin-1"), token_id)
            if len(token_bytes) > 1:
                self._halves[token_id] = self._last_merge(token_bytes, ranks)
                self._merged[self._halves[token_id]] = token_id
        self._matcher.make_automaton()
        # Pair compatibility cache, keyed by right token and then by left token.
        self._fits: dict[int, dict[int, bool]] = defaultdict(dict)
        self._known_pairs = 0
        self._piece_ids = WordCache(self._encode_piece, _PIECE_CACHE_SIZE)

    def encode(self, text: str) -> np.ndarray:
        """Encode a text into token ids."""
        encoded_pieces = map(self._piece_ids.__getitem__, self._split(text))
        return np.frombuffer(b"".join(encoded_pieces), np.int32)

    def extend(self, table: list[int], piece: bytes) -> list[int]:
        """Extend the table of any prefix of ``piece``, in place, to cover the whole piece."""
        n_filled = len(table)
        lengths = self._lengths
        pair_cache = self._fits
        matches = self._matcher.iter(
            piece.decode("latin-1"), max(0, n_filled - self._longest)
        )
        for end, token_id in matches:
            if end == n_filled:
                prev_end = end - lengths[token_id]
                try:
                    is_valid = prev_end < 0 or pair_cache[token_id][table[prev_end]]
                except KeyError:
                    is_valid = self._learn_pair(table[prev_end], token_id)
                if is_valid:
                    table.append(token_id)
                    n_filled += 1
        return table

    def revise(self, old: str, table: list[int], new: str) -> list[int]:
        """Return the prefix table for ``new``, reusing still-valid entries from that of ``old``."""
        old_pieces, new_pieces = (
            [piece.encode() for piece in self._split(text)] for text in (old, new)
        )
        n_prefix = len(commonprefix([old_pieces, new_pieces]))
        n_suffix = len(
            commonprefix([old_pieces[n_prefix:][::-1], new_pieces[n_prefix:][::-1]])
        )
        removed = old_pieces[n_prefix : len(old_pieces) - n_suffix]
        added = new_pieces[n_prefix : len(new_pieces) - n_suffix]
        start = sum(map(len, old_pieces[:n_prefix]))
        n_reusable = (
            len(commonprefix([removed[0], added[0]])) if removed and added else 0
        )
        new_table = table[:start]
        for piece in added:
            new_table += self.extend(table[start : start + n_reusable], piece)
            n_reusable = 0
        return new_table + table[start + sum(map(len, removed)) :]

    def ids(self, table: Sequence[int]) -> array:
        """Recover the token ids from a prefix table by backtracking from its last entry."""
        token_ids, end = array("i"), len(table)
        while end:
            token_ids.append(token_id := table[end - 1])
            end -= self._lengths[token_id]
        token_ids.reverse()
        return token_ids

    def _encode_piece(self, piece: str) -> bytes:
        return self.ids(self.extend([], piece.encode())).tobytes()

    def _learn_pair(self, left: int, right: int) -> bool:
        self._known_pairs += 1
        if self._known_pairs % _PAIR_CACHE_SIZE == 0:
            self._fits.clear()
        return self._fits[right].setdefault(left, self._stay_apart(left, right))

    def _last_merge(
        self, token_bytes: bytes, ranks: dict[bytes, int]
    ) -> tuple[int, int]:
        """Return the two lower-rank tokens joined by the final merge that forms ``token_bytes``."""
        for split_index in range(1, len(token_bytes)):
            parts = token_bytes[:split_index], token_bytes[split_index:]
            if all(len(part) == 1 or ranks.get(part) in self._halves for part in parts):
                pair = ranks[parts[0]], ranks[parts[1]]
                if self._stay_apart(*pair):
                    return pair
        raise ValueError(
            f"The token {token_bytes!r} is no merge of two tokens of lower rank."
        )

    def _stay_apart(self, left: int, right: int) -> bool:
        """Check whether two tokens are compatible, i.e. their bytes encode to those same two tokens.

        Undoes the merges next to the token boundary, latest first. The tokens are compatible unless
        a pair across the boundary would have merged before the merge just undone; ties go to the left.
        """
        rank_limit = math.inf
        while self._merged.get((left, right), math.inf) >= rank_limit:
            if left in self._halves and (left > right or right not in self._halves):
                rank_limit, left = left, self._halves[left][1]
            elif right in self._halves:
                rank_limit = right + 1
                right = self._halves[right][0]
            else:
                return True
        return False


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add the ``token_ids`` of each ``text``, without truncation or special tokens.

    Null or empty text gives an empty array, and equal ranks merge from the left. Every row is
    encoded independently, including duplicates. Empty input gives empty output, and other columns
    are preserved unless an output column has the same name.
    """
    encoder = _make_encoder(docs, vocabulary)
    encode_udf = make_scalar_udf(lambda text: encoder.get().encode(text), "array<int>")
    return evaluate_once(docs, "token_ids", encode_udf(sanitize_text()))


def encode_for_editing(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Like :func:`encode`, but also add ``last_tokens``, one per byte, for :func:`reencode`."""
    return _with_prefix_table(
        docs, vocabulary, F.lit(""), F.array().cast("array<int>"), sanitize_text()
    )


def reencode(
    encoded_df: DataFrame, vocabulary: Vocabulary, new_text: Column
) -> DataFrame:
    """Replace each ``text`` with an appended or edited version, re-encoding only what changed.

    The input must come from :func:`encode_for_editing` or from this function. The ids are identical
    to those that :func:`encode` produces for the new text.
    """
    table = F.col("last_tokens")
    updated_df = _with_prefix_table(
        encoded_df, vocabulary, sanitize_text(), table, sanitize_text(new_text)
    )
    return updated_df.withColumn("text", new_text)


def decode(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add the bytes ``decoded`` from ``token_ids``; null if the array is null or any id is unknown."""
    return encoded_df.withColumn(
        "decoded",
        make_chunked_arrow_udf(_make_decoder(encoded_df, vocabulary), "binary")(
            F.col("token_ids")
        ),
    )


def round_trip(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Encode and decode, adding ``token_ids``, ``n_tokens``, ``ids_sha256`` and ``decoded_sha256``.

    The ids are hashed as little-endian 32-bit integers. The digests let consumers verify that
    stored tokens are complete and decode to the original text. This combines :func:`encode` and
    :func:`decode` in one Python worker per task instead of two.
    """
    encoder = _make_encoder(docs, vocabulary)
    decoder = _make_decoder(docs, vocabulary)

    def round_trip_batch(texts: pa.Array) -> list[tuple]:
        id_lists = list(map(encoder.get().encode, texts.to_pylist()))
        decoded = decoder(pa.array(id_lists, pa.list_(pa.int32()))).to_pylist()
        return [
            (ids, sha256(ids.astype("<u4")).hexdigest(), sha256(text).hexdigest())
            for ids, text in zip(id_lists, decoded)
        ]

    round_trip_udf = make_chunked_arrow_udf(
        round_trip_batch, "ids array<int>, of_ids string, of_bytes string"
    )
    result = F.col("trip")
    return unpack_row(
        evaluate_once(packed(docs), "trip", round_trip_udf(sanitize_text("row.text"))),
        token_ids=result.ids,
        n_tokens=F.size(result.ids).cast("bigint"),
        ids_sha256=result.of_ids,
        decoded_sha256=result.of_bytes,
    )


def document_token_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and the digests of its token ids and decoded bytes."""
    vocabulary = Vocabulary.read(resolve_tokenizer_path(RANK_FILE, tokenizer_dir))
    digests_df = round_trip(read_documents(spark, data_dir), vocabulary)
    return digests_df.select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256")


def _make_encoder(
    df: DataFrame, vocabulary: Vocabulary
) -> WorkerSingleton[PrefixEncoder]:
    return WorkerSingleton(
        df.sparkSession, PrefixEncoder, list(vocabulary.tokens), vocabulary.pattern
    )


def _make_decoder(
    df: DataFrame, vocabulary: Vocabulary
) -> Callable[[pa.Array], pa.Array]:
    """Build a function that decodes lists of token ids to bytes."""
    tokens = WorkerSingleton(
        df.sparkSession, pa.array, list(vocabulary.tokens), pa.binary()
    )

    def decode_batch(id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten()
        token_bytes = tokens.get()
        valid_ids = pc.if_else(
            pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(token_bytes))), ids, None
        )
        offsets = np.append(0, id_lists.value_lengths().fill_null(0)).cumsum()
        parts = pa.ListArray.from_arrays(
            offsets, token_bytes.take(valid_ids), mask=id_lists.is_null()
        )
        return pc.binary_join(parts, b"")

    return decode_batch


def _with_prefix_table(
    df: DataFrame, vocabulary: Vocabulary, old: Column, table: Column, new: Column
) -> DataFrame:
    encoder = _make_encoder(df, vocabulary)
    revise_udf = make_scalar_udf(
        lambda edit: encoder.get().revise(**edit), "array<int>"
    )
    ids_udf = make_scalar_udf(
        lambda entries: encoder.get().ids(entries).tolist(), "array<int>"
    )
    edit = F.struct(old.alias("old"), table.alias("table"), new.alias("new"))
    updated_df = evaluate_once(df, "last_tokens", revise_udf(edit))
    return updated_df.withColumn("token_ids", ids_udf(F.col("last_tokens")))
