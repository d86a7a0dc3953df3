"""Helpers for building small test corpora. All words and vectors are synthetic."""

import random
from collections.abc import Iterable

import numpy as np
from pyspark.sql import DataFrame

from wattshed.operators.frames import create_literal_df

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

# Names that the operators use internally for temporary columns.
CONFLICTING_COLUMN_NAMES = (
    "row place digest words lines cuts removed node root count verdict draw given vector cell a.b"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t ",
    "it's   I'LL we'Re\r\n\n  don't ",
    "naïve café ΟΔΟΣ İstanbul ǅ K straße",
    "日本語のテキスト 😀👍🏽 ١٢٣ ½ Ⅷ",
    "\x00\x1c\x85\xa0  control",
    "a<|endoftext|>b <|startoftext|><|ENDOFTEXT|> <|endoftext",
    "a" * 5000,
    "=-" * 700 + " " * 300 + "1234567890" * 30,
]


def generate_words(seed: int, count: int) -> list[str]:
    """Generate random words that are effectively unique to ``seed``."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=9)) for _ in range(count)
    ]


def replace_random_words(words: list[str], seed: int, num_edits: int) -> list[str]:
    """Return a copy of ``words`` with ``num_edits`` randomly chosen words replaced."""
    replacements = dict(
        zip(
            random.Random(seed).sample(range(len(words)), num_edits),
            generate_words(-seed - 10**6, num_edits),
        )
    )
    return [replacements.get(i, word) for i, word in enumerate(words)]


def documents(spark, texts: Iterable[str | None]) -> DataFrame:
    """Create a multi-partition DataFrame with one document per text and ids starting at 0."""
    return make_documents(spark, enumerate(texts))


def make_documents(spark, rows: Iterable[tuple]) -> DataFrame:
    """Create a documents DataFrame from ``(doc_id, text)`` pairs."""
    full_rows = [
        (doc_id, text, None, None, text and len(text) or 0) for doc_id, text in rows
    ]
    return create_literal_df(spark, full_rows, DOCUMENTS_SCHEMA).repartition(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a column for each of ``CONFLICTING_COLUMN_NAMES``, with its own name as the value."""
    return df.selectExpr(
        "*", *(f"'{name}' AS `{name}`" for name in CONFLICTING_COLUMN_NAMES)
    )


def assert_conflicting_columns_preserved(df: DataFrame) -> None:
    """Assert that the columns added by :func:`with_conflicting_columns` are intact in every row."""
    rows = df.collect()
    assert rows and all(
        row[name] == name for row in rows for name in CONFLICTING_COLUMN_NAMES
    )


def collect_by_doc_id(df: DataFrame, column: str) -> list:
    """Collect a column's values, ordered by ``doc_id``."""
    return [row[column] for row in sorted(df.collect(), key=lambda row: row.doc_id)]


def make_embeddings(
    spark, vectors: Iterable, ids: Iterable[int | None] | None = None
) -> DataFrame:
    """Create a DataFrame with one row per vector, numbered from 0 unless ``ids`` is provided."""
    embeddings = [
        vector.tolist() if isinstance(vector, np.ndarray) else vector
        for vector in vectors
    ]
    rows = zip(range(len(embeddings)) if ids is None else ids, embeddings, strict=True)
    return create_literal_df(
        spark, rows, "vec_id bigint, embedding array<double>"
    ).repartition(3)


def reference_connected_components(adjacency: np.ndarray) -> list[int]:
    """Label each node of an adjacency matrix with the lowest node index reachable from it."""
    labels = np.arange(len(adjacency))
    while True:
        next_labels = np.minimum(
            labels, np.where(adjacency, labels, len(adjacency)).min(axis=1)
        )
        if np.array_equal(next_labels, labels):
            return labels.tolist()
        labels = next_labels
