"""Shared conventions and helpers for the document tables used by the text operators.

Operators read ``doc_id`` and the full, untruncated ``text``, and pass all other columns through
unchanged, including nulls. An input column with the same name as an output column is overwritten.

A document is identified by its id and text. Rows that duplicate both are the same document and get
the same result. Documents are ordered by id, nulls last, with ties broken by a hash of the text.
Texts and their substrings are compared by 64-bit hashes.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Composite key that identifies a document and defines its sort order.
DOCUMENT_KEY = ("place", "digest")

# A word is a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_MAX_SORT_POSITION = 2**63 - 1


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def sanitize_text(text: Column | str = "text") -> Column:
    """Make text safe to decode: replace null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select only the document key, ``doc_id`` and the text cleaned by :func:`sanitize_text`."""
    return docs.select(*_key_columns(), "doc_id", sanitize_text().alias("text"))


def packed(docs: DataFrame) -> DataFrame:
    """Select the document key and nest all input columns in a ``row`` struct to avoid name clashes."""
    return docs.select(*_key_columns(), F.struct("*").alias("row"))


def unpack_row(df: DataFrame, /, **results: Column) -> DataFrame:
    """Restore the columns nested by :func:`packed`, adding or overwriting those in ``results``."""
    names = df.schema["row"].dataType.names
    columns = {name.lower(): F.col("row")[name].alias(name) for name in names}
    columns |= {name: value.alias(name) for name, value in results.items()}
    return df.select(*columns.values())


def join_by_document_key(
    texts: DataFrame, results: DataFrame, how: str = "left"
) -> DataFrame:
    """Join texts to at most one narrow row per key, using a shuffle hash join to avoid a sort.

    The join key includes the id, so duplicate texts are spread across partitions.
    """
    return texts.join(results.hint("shuffle_hash"), list(DOCUMENT_KEY), how)


def _key_columns() -> list[Column]:
    sort_position = F.coalesce(
        F.col("doc_id").cast("bigint"), F.lit(_MAX_SORT_POSITION)
    )
    return [
        sort_position.alias("place"),
        F.xxhash64(F.coalesce("text", F.lit(""))).alias("digest"),
    ]
