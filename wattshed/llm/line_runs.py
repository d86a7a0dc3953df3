"""Deduplication of repeated runs of lines using winnowing (Schleimer, Wilkerson and Aiken, 2003).

Groups of consecutive lines are hashed, and the minimum hash in each window is a fingerprint. Two
identical runs that span a window select the same fingerprint. Only duplicate fingerprints become
seeds: each is extended backwards and forwards to every minimum-length run that contains it. The
runs that have an earlier occurrence overlap to cover each repeated passage, regardless of length.

Each occurrence is joined only to the first one, never pairwise, so a footer shared by a third of
all documents costs no more than the same number of distinct lines.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattshed.llm.documents import (
    DOCUMENT_KEY,
    join_by_document_key,
    select_keyed_texts,
    packed,
    read_documents,
    unpack_row,
    sanitize_text,
)
from wattshed.llm.occurrences import filter_duplicate_values, with_first_occurrence
from wattshed.operators.frames import evaluate_once
from wattshed.operators.staging import materialize, staging_area


def remove_repeated_lines(docs: DataFrame, min_run: int = 3) -> DataFrame:
    """Remove from ``text`` each run of at least ``min_run`` lines that has an earlier occurrence.

    An earlier occurrence starts in a previous document or earlier in the same one. ``removed_lines``
    lists the zero-based numbers of the removed lines. A ``min_run`` of 1 removes every repeated line.

    Lines are trimmed of whitespace before comparison. Blank lines neither count towards a run nor
    break it, and are removed only from inside one. No rows are dropped, even if all their lines are
    removed. Null or empty text is unchanged. Duplicate rows count as one document and are not
    deduplicated against each other. Null ids sort last, and long texts are not truncated.
    Empty input returns no rows. Other columns are preserved unless an output column replaces them.
    """
    if min_run < 1:
        raise ValueError("min_run must be at least 1")
    window_size = min_run // 2 + 1
    with staging_area() as stage:
        hashed_lines = stage(_hash_lines(docs).filter(F.size("hashes") >= min_run))
        seeds = (
            filter_duplicate_values(
                _winnow_fingerprints(hashed_lines, min_run, window_size),
                "fingerprint",
                stage,
            )
            .groupBy(*DOCUMENT_KEY)
            .agg(F.collect_set("at").alias("seeds"))
        )
        runs = stage(
            _extend_seed_matches(
                hashed_lines.join(seeds, list(DOCUMENT_KEY)), min_run, window_size
            )
        )
        removals = materialize(
            with_first_occurrence(runs)
            .filter("is_later")
            .select(*DOCUMENT_KEY, F.explode(F.sequence("start", "end")).alias("line"))
            .groupBy(*DOCUMENT_KEY)
            .agg(F.sort_array(F.collect_set("line")).alias("removed"))
        )
    return _apply_line_removals(join_by_document_key(packed(docs), removals))


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with all previously seen lines removed, regardless of run length."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    cleaned = remove_repeated_lines(docs, min_run=1)
    return cleaned.selectExpr(
        "doc_id", "bigint(size(removed_lines)) AS n_removed_lines", "text"
    )


def _hash_lines(docs: DataFrame) -> DataFrame:
    """Return the ``numbers`` and ``hashes`` of each document's non-blank lines."""

    def hash_line(line: Column, line_number: Column) -> Column:
        trimmed = F.btrim(line, F.lit(" \t\v\f\r"))
        return F.struct(line_number.alias("number"), F.xxhash64(trimmed).alias("hash"))

    lines = F.transform(F.split("text", "\n"), hash_line)
    non_blank_lines = F.filter(lines, lambda line: line.hash != F.xxhash64(F.lit("")))
    return evaluate_once(
        select_keyed_texts(docs), "filled", non_blank_lines
    ).selectExpr(*DOCUMENT_KEY, "filled.number AS numbers", "filled.hash AS hashes")


def _hash_line_run(start: Column, num_lines: int) -> Column:
    return F.xxhash64(*(F.col("hashes")[start + offset] for offset in range(num_lines)))


def _winnow_fingerprints(
    hashed_lines: DataFrame, min_run: int, window_size: int
) -> DataFrame:
    """Return one row per position ``at`` that holds the leftmost minimum hash of any window."""

    def build_candidate(pos: Column) -> Column:
        fingerprint = _hash_line_run(pos, min_run - window_size + 1)
        return F.struct(fingerprint.alias("fingerprint"), pos.alias("at"))

    def window_argmin(start: Column) -> Column:
        return F.array_min(
            F.transform(F.sequence(start, start + window_size - 1), build_candidate)
        ).at

    window_starts = F.sequence(F.lit(0), F.size("hashes") - min_run)
    selected_positions = F.array_distinct(F.transform(window_starts, window_argmin))
    return hashed_lines.select(
        *DOCUMENT_KEY, F.inline(F.transform(selected_positions, build_candidate))
    )


def _extend_seed_matches(
    seeded_df: DataFrame, min_run: int, window_size: int
) -> DataFrame:
    """Return one line-number span per run of ``min_run`` lines that contains one of the ``seeds``."""

    def build_span(start: Column) -> Column:
        return F.struct(
            _hash_line_run(start, min_run).alias("content"),
            F.col("numbers")[start].alias("start"),
            F.col("numbers")[start + min_run - 1].alias("end"),
        )

    starts = F.flatten(
        F.transform("seeds", lambda pos: F.sequence(pos - window_size + 1, pos))
    )
    valid_starts = F.filter(
        starts, lambda start: start.between(0, F.size("hashes") - min_run)
    )
    return seeded_df.select(
        *DOCUMENT_KEY, F.inline(F.transform(F.array_distinct(valid_starts), build_span))
    )


def _apply_line_removals(df: DataFrame) -> DataFrame:
    has_removals = F.col("removed").isNotNull()
    df = evaluate_once(
        df, "lines", F.when(has_removals, F.split(sanitize_text("row.text"), "\n"))
    )
    retained_indices = F.array_except(
        F.sequence(F.lit(0), F.size("lines") - 1), "removed"
    )
    cleaned_text = F.array_join(
        F.transform(retained_indices, lambda index: F.col("lines")[index]), "\n"
    )
    return unpack_row(
        df,
        text=F.when(has_removals, cleaned_text).otherwise(F.col("row.text")),
        removed_lines=F.coalesce("removed", F.array()),
    )
