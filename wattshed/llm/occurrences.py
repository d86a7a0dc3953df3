"""Find duplicate content using aggregations instead of pairwise comparison of occurrences."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattshed.llm.documents import DOCUMENT_KEY
from wattshed.operators.joins import lookup_join


def filter_duplicate_values(
    df: DataFrame, column: str, stage: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return the rows whose ``column`` value occurs more than once, with that value's ``count``.

    ``df`` should already be materialized. The aggregation and the join each shuffle all rows, so
    ``stage`` materializes the counts in between, letting the first shuffle's files be removed from
    disk before the second starts.
    """
    duplicate_counts = stage(df.groupBy(column).count().filter("count > 1"))
    return lookup_join(df, duplicate_counts.hint("shuffle_hash"), [column], "inner")


def with_first_occurrence(spans: DataFrame) -> DataFrame:
    """Return the spans whose ``content`` occurs at multiple positions, with its ``first`` position.

    ``spans`` should already be materialized and have the document key, ``start`` and ``end``
    columns. ``is_later`` flags every occurrence except the first.
    """
    position = F.struct(*DOCUMENT_KEY, "start", "end")
    first_occurrences = (
        spans.groupBy("content")
        .agg(F.min(position).alias("first"), F.max(position).alias("last"))
        .filter(F.col("first") != F.col("last"))
        .drop("last")
    )
    duplicate_spans = lookup_join(
        spans, first_occurrences.hint("shuffle_hash"), ["content"], "inner"
    )
    return duplicate_spans.withColumn("is_later", position != F.col("first"))
