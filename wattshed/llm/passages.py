"""Remove duplicate passages from documents using paragraph-level MinHash LSH.

Each line is treated as a paragraph. Paragraphs whose signatures collide in a band are verified by
exact Jaccard similarity, and only the first occurrence in each connected component is kept. Short
paragraphs are removed only when adjacent duplicates reach the minimum passage length. A single edit
makes a short line dissimilar, so a block of short lines, as in hard-wrapped text, is also hashed as
one paragraph.

A duplicate passage may also start mid-paragraph or span several paragraphs. To detect these, the
minimum shingle hash in each sliding window of words selects one excerpt from that window. Identical
windows select identical excerpts regardless of position. Excerpts are matched exactly, and the
outermost ones are extended word by word against their first occurrence.
"""

from collections.abc import Callable, Iterator
from itertools import groupby
from os.path import commonprefix

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from wattshed.llm.banding import find_similar_groups
from wattshed.llm.documents import (
    DOCUMENT_KEY,
    WORD_PATTERN,
    join_by_document_key,
    select_keyed_texts,
    packed,
    read_documents,
    unpack_row,
    sanitize_text,
)
from wattshed.llm.occurrences import filter_duplicate_values, with_first_occurrence
from wattshed.llm.shingles import (
    SHINGLE_WORDS,
    SIMILARITY,
    Banding,
    generate_odd_multipliers,
    hash_shingles,
    words_of,
)
from wattshed.llm.workers import make_scalar_udf
from wattshed.operators.frames import evaluate_once
from wattshed.operators.joins import lookup_join
from wattshed.operators.staging import materialize, staging_area

# Target collision probability for two paragraphs exactly at the similarity threshold.
RECALL = 0.999

# Number of words by which a sliding window is longer than the excerpt it selects.
ANCHOR_WINDOW_SLACK = 10

_HASH_BATCH_SIZE = 1 << 20

_TEXT_UNITS_SCHEMA = """
    paragraphs array<struct<
        line int, n_lines int, start int, end int, node bigint, buckets array<bigint>>>,
    excerpt_starts array<int>, excerpts array<bigint>"""
_SPANS_SCHEMA = "array<struct<start int, end int>>"


def remove_repeated_passages(
    docs: DataFrame, min_words: int = 40, similarity: float = SIMILARITY
) -> DataFrame:
    """Remove passages of at least ``min_words`` words from ``text`` if they occur earlier.

    A paragraph of any length is a duplicate if a chain of matches of at least ``similarity``
    connects it to an earlier one. It is removed if it and the adjacent duplicates total at least
    ``min_words`` words. Each line is a paragraph, as is each block of shorter lines that is
    delimited by blank or long lines and has at least ``min_words`` words. Any exact duplicate of at
    least ``min_words + 10`` words is guaranteed to be found, and is removed as far as it matches
    its first occurrence. Matching ignores case and whitespace. "Earlier" means in an earlier
    document or earlier in the same one.

    ``removed_spans`` holds the removed word ranges, zero-based and end-exclusive.
    ``has_repeat`` is also true for the document containing the retained occurrence.

    All rows are kept, even if all their words are removed. Null, empty and short texts are
    unchanged. Duplicate rows count as one document and are not deduplicated against each other.
    Null ids sort last, and very long texts are not truncated. Empty input gives empty output.
    Other columns are preserved unless an output column has the same name.
    """
    if min_words < SHINGLE_WORDS:
        raise ValueError(f"min_words must be at least {SHINGLE_WORDS}")
    hash_udf = make_scalar_udf(
        _PassageHasher(min_words, Banding.tuned(similarity, RECALL)).units,
        _TEXT_UNITS_SCHEMA,
    )
    texts = select_keyed_texts(docs)
    with staging_area() as stage:
        units = stage(
            evaluate_once(texts, "units", hash_udf(F.col("text"))).select(
                *DOCUMENT_KEY, "units.*"
            )
        )
        paragraphs = units.select(*DOCUMENT_KEY, F.inline("paragraphs"))
        occurrences = stage(paragraphs.drop("buckets"))
        groups = find_similar_groups(
            paragraphs,
            lambda nodes: _get_node_shingles(nodes, occurrences, texts),
            similarity,
        )
        location = F.struct(*DOCUMENT_KEY, "start", "end")
        matched = stage(_filter_duplicate_paragraphs(occurrences, groups))
        earliest = matched.groupBy("node").agg(F.min(location).alias("earliest"))
        grouped = lookup_join(
            matched, earliest.join(groups, "node", "left"), ["node"]
        ).select(
            *DOCUMENT_KEY,
            "start",
            "end",
            F.coalesce("root", "node").alias("content"),
            F.lit(False).alias("is_excerpt"),
            (location != F.col("earliest")).alias("is_exact"),
        )
        excerpts = units.select(
            *DOCUMENT_KEY,
            F.inline(F.arrays_zip("excerpt_starts", "excerpts")).alias(
                "start", "content"
            ),
        )
        duplicate_excerpts = filter_duplicate_values(
            excerpts, "content", stage
        ).selectExpr(
            *DOCUMENT_KEY,
            "start",
            f"start + {min_words} AS end",
            "content",
            "true AS is_excerpt",
        )
        runs = _filter_long_duplicate_runs(
            with_first_occurrence(stage(grouped)), min_words
        )
        exact_matches = with_first_occurrence(stage(duplicate_excerpts)).withColumn(
            "is_exact", F.lit(True)
        )
        duplicates = exact_matches.drop("content").unionByName(runs)
        doc_cuts = stage(_cuts(duplicates, min_words))
        contexts = _collect_excerpt_contexts(
            doc_cuts.select(*DOCUMENT_KEY, F.inline("outermost")), texts, stage
        )
        cuts = materialize(
            doc_cuts.drop("outermost").join(contexts, list(DOCUMENT_KEY), "left")
        )
    return _build_cleaned_documents(join_by_document_key(packed(docs), cuts))


def documents_without_repeated_passages(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Return each document's text with duplicate paragraphs and long passages removed."""
    cleaned = remove_repeated_passages(
        read_documents(spark, data_dir).select("doc_id", "text")
    )
    return cleaned.selectExpr(
        "doc_id",
        "has_repeat",
        "bigint(size(removed_spans)) AS n_removed_passages",
        "aggregate(removed_spans, 0L, (n, cut) -> n + cut.end - cut.start) AS n_removed_words",
        "text",
    )


class _PassageHasher:
    """Hashes the paragraphs and excerpts of one text at a time."""

    def __init__(self, min_words: int, banding: Banding):
        self._min_words = min_words
        self._banding = banding
        self._permutations = generate_odd_multipliers(banding.size).astype(np.uint32)[
            :, None
        ]
        last_shingle = min_words - SHINGLE_WORDS
        self._covering = np.array(
            [*range(0, last_shingle, SHINGLE_WORDS), last_shingle]
        )
        self._covering_factors = generate_odd_multipliers(len(self._covering))

    def units(self, text: str) -> tuple | None:
        """Return the hashed paragraphs, excerpt start offsets and excerpt hashes."""
        words, lines = [], []
        for line_no, line in enumerate(map(words_of, text.split("\n"))):
            lines.append((line_no, len(words), len(words) + len(line)))
            words += line
        if not words:
            return None
        shingles = hash_shingles(words)
        paragraphs = list(self._paragraphs(lines))
        ranges = [(start, end - SHINGLE_WORDS + 1) for *_, start, end in paragraphs]
        boundaries = [
            offset for start, end in ranges if start < end for offset in (start, end)
        ]
        buckets = iter(self._buckets(shingles, boundaries) if boundaries else [])
        hashed_paragraphs = []
        for line_no, n_lines, start, end in paragraphs:
            node = xxh3_64_intdigest(b" ".join(words[start:end])) - 2**63
            # Paragraphs shorter than a shingle only match exact copies, which share their node id.
            paragraph_buckets = next(buckets) if end - start >= SHINGLE_WORDS else []
            hashed_paragraphs.append(
                (line_no, n_lines, start, end, node, paragraph_buckets)
            )
        return hashed_paragraphs, *self._excerpts(shingles)

    def _paragraphs(
        self, lines: list[tuple[int, int, int]]
    ) -> Iterator[tuple[int, int, int, int]]:
        """Yield the first line, line count and word range of each line and hard-wrapped block."""
        for is_short, group in groupby(
            lines, lambda line: 0 < line[2] - line[1] < self._min_words
        ):
            block = list(group)
            yield from (
                (line_no, 1, start, end) for line_no, start, end in block if start < end
            )
            (line_no, start, _), (*_, end) = block[0], block[-1]
            if is_short and end - start >= self._min_words:
                yield line_no, len(block), start, end

    def _buckets(self, shingles: np.ndarray, boundaries: list[int]) -> np.ndarray:
        """Return the MinHash LSH buckets for each start/end pair in the flat ``boundaries`` list."""
        # Pad so that a range ending at the last shingle has a valid end index.
        hashes = np.append(shingles.astype(np.uint32), np.uint32(0))
        step = max(1, _HASH_BATCH_SIZE // len(hashes))
        minima = [
            np.minimum.reduceat(
                self._permutations[i : i + step] * hashes, boundaries, axis=1
            )
            for i in range(0, len(self._permutations), step)
        ]
        return self._banding.buckets(np.concatenate(minima)[:, ::2].T.copy())

    def _excerpts(self, shingles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Select about one excerpt per nine words by mod-sampling (Groot Koerkamp and Pibiri, 2024).

        Each window selects the excerpt at the offset of its minimum leading shingle, modulo its
        number of candidate excerpts. Adjacent windows therefore usually select the same excerpt.
        """
        n_candidates = ANCHOR_WINDOW_SLACK + 1
        window_size = self._covering[-1] + n_candidates
        window_starts = np.arange(len(shingles) - window_size + 1)
        argmins = _sliding_argmin(shingles, window_size // n_candidates * n_candidates)[
            : len(window_starts)
        ]
        starts = np.flatnonzero(
            np.bincount(window_starts + (argmins - window_starts) % n_candidates)
        )
        hashes = shingles[starts[:, None] + self._covering] @ self._covering_factors
        return starts.astype(np.int32), hashes.view(np.int64)


def _sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the first minimum in each sliding window, comparing the high 32 bits."""
    minima = (hashes >> 32 << 32) | np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        minima = np.minimum(minima[:-step], minima[step:])
        covered = covered + step
    return (minima & 0xFFFFFFFF).astype(np.intp)


def _get_node_shingles(
    nodes: DataFrame, occurrences: DataFrame, texts: DataFrame
) -> DataFrame:
    """Return each node's distinct shingles, computed from one occurrence of its paragraph."""
    nodes_by_doc = (
        lookup_join(occurrences, nodes.hint("shuffle_hash"), ["node"], "left_semi")
        .groupBy("node")
        .agg(F.min(F.struct(*DOCUMENT_KEY, "line", "n_lines")).alias("first"))
        .select("node", "first.*")
        .groupBy(*DOCUMENT_KEY)
        .agg(F.collect_list(F.struct("node", "line", "n_lines")).alias("wanted"))
    )
    source_docs = evaluate_once(
        join_by_document_key(texts, nodes_by_doc, "inner"),
        "lines",
        F.split("text", "\n"),
    )
    paragraph_sql = "array_join(slice(lines, one.line + 1, one.n_lines), ' ')"
    paragraphs = source_docs.selectExpr(
        f"inline(transform(wanted, one -> struct(one.node, {paragraph_sql}))) AS (node, paragraph)"
    ).distinct()
    shingles_udf = make_scalar_udf(
        lambda text: np.unique(hash_shingles(words_of(text))).view(np.int64),
        "array<bigint>",
    )
    return paragraphs.select("node", shingles_udf(F.col("paragraph")).alias("shingles"))


def _filter_duplicate_paragraphs(
    occurrences: DataFrame, groups: DataFrame
) -> DataFrame:
    """Keep the occurrences of paragraphs that have an exact or near duplicate."""
    linked_nodes = groups.select(F.explode(F.array("node", "root")))
    # Every linked node also has an occurrence, so its count in the union is at least two.
    nodes = (
        occurrences.select("node")
        .union(linked_nodes)
        .groupBy("node")
        .count()
        .filter("count > 1")
    )
    return lookup_join(
        occurrences, nodes.drop("count").hint("shuffle_hash"), ["node"], "left_semi"
    )


def _protected_word_count(first: Column | None = None) -> Column:
    """Return the number of leading words to keep so that the first occurrence stays intact."""
    first = F.col("first") if first is None else first
    is_same_doc = (first.place == F.col("place")) & (first.digest == F.col("digest"))
    return F.when(is_same_doc, first.end).otherwise(0)


def _filter_long_duplicate_runs(paragraphs: DataFrame, min_words: int) -> DataFrame:
    """Keep duplicates in contiguous runs of at least ``min_words`` words, and their originals."""
    # A block may be similar to one of its own lines, which does not count as a duplicate.
    duplicates = paragraphs.filter(
        F.col("is_later") & (F.col("start") >= _protected_word_count())
    )
    doc_window = Window.partitionBy(*DOCUMENT_KEY).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    new_run_start = F.when(
        F.col("start") > F.coalesce(prev_max_end, F.lit(-1)), F.col("start")
    )
    both_spans = F.posexplode(
        F.array("first", F.struct(*DOCUMENT_KEY, "start", "end"))
    ).alias("side", "span")
    return (
        duplicates.withColumn("opening", new_run_start)
        .withColumn("run_start", F.max("opening").over(doc_window))
        .withColumn(
            "run_end", F.max("end").over(Window.partitionBy(*DOCUMENT_KEY, "run_start"))
        )
        .filter(F.col("run_end") - F.col("run_start") >= min_words)
        .select(both_spans, "first", "is_excerpt", "is_exact")
        .selectExpr("span.*", "first", "is_excerpt", "is_exact", "side = 1 AS is_later")
    )


def _cuts(duplicates: DataFrame, min_words: int) -> DataFrame:
    """Collect per document the ranges to remove (``cuts``) and the ``outermost`` excerpts.

    An excerpt is outermost unless the excerpts on both sides of it overlap or touch it.
    """
    # Only a short paragraph that is not an exact copy can extend past the end of a copied passage.
    is_short = F.expr(f"NOT is_exact AND end - start < {min_words}").alias("is_short")
    cut = F.struct(
        F.greatest("start", _protected_word_count()).alias("start"), "end", is_short
    )
    excerpt = F.when(F.col("is_excerpt"), F.struct("start", "end", "first"))
    per_doc = duplicates.groupBy(*DOCUMENT_KEY).agg(
        F.collect_set(F.when(F.col("is_later") & ~F.col("is_excerpt"), cut)).alias(
            "cuts"
        ),
        F.sort_array(F.collect_set(F.when(F.col("is_later"), excerpt))).alias("later"),
    )

    def to_cut(span: Column) -> Column:
        start = F.greatest(span.start, _protected_word_count(span.first)).alias("start")
        return F.struct(start, span.end.alias("end"), F.lit(False).alias("is_short"))

    cuts = F.concat("cuts", F.transform("later", to_cut)).alias("cuts")
    is_inner = (
        "get(later, at - 1).end >= one.start AND get(later, at + 1).start <= one.end"
    )
    outermost = f"filter(later, (one, at) -> ({is_inner}) IS NOT TRUE) AS outermost"
    return per_doc.select(*DOCUMENT_KEY, cuts, F.expr(outermost))


def _collect_excerpt_contexts(
    excerpts: DataFrame, texts: DataFrame, stage: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Collect each document's excerpts with the words around their first occurrence, nearest first."""

    def get_context_words(start: Column, step: int) -> Column:
        indices = F.sequence(start, start + step * (ANCHOR_WINDOW_SLACK - 1))
        return F.array_join(F.transform(indices, lambda i: F.get("words", i)), " ")

    def build_context(span: Column) -> Column:
        return F.struct(
            F.struct(
                *DOCUMENT_KEY, span.start.alias("start"), span.end.alias("end")
            ).alias("first"),
            get_context_words(span.start - 1, -1).alias("before"),
            get_context_words(span.end, 1).alias("after"),
        )

    spans = F.collect_set(F.struct("start", "end")).alias("wanted")
    source_docs = join_by_document_key(
        texts, excerpts.select("first.*").groupBy(*DOCUMENT_KEY).agg(spans), "inner"
    )
    source_docs = evaluate_once(
        source_docs, "words", F.regexp_extract_all("text", F.lit(WORD_PATTERN), 0)
    )
    contexts = stage(
        source_docs.select(F.inline(F.transform("wanted", build_context))).distinct()
    )
    excerpt_context = F.struct(
        "start", "end", _protected_word_count().alias("protected"), "before", "after"
    )
    return (
        lookup_join(excerpts, contexts, ["first"], "inner")
        .groupBy(*DOCUMENT_KEY)
        .agg(F.collect_list(excerpt_context).alias("margins"))
    )


def _build_cleaned_documents(df: DataFrame) -> DataFrame:
    starts = F.col("cuts.start").alias("starts")
    ends = F.col("cuts.end").alias("ends")
    are_short = F.col("cuts.is_short").alias("are_short")
    udf_input = F.struct(
        sanitize_text("row.text").alias("text"), starts, ends, are_short, "margins"
    )
    remove_udf = make_scalar_udf(
        lambda kwargs: kwargs and _remove_word_ranges(**kwargs),
        f"text string, spans {_SPANS_SCHEMA}",
    )
    df = evaluate_once(
        df, "shortened", remove_udf(F.when(F.size("cuts") > 0, udf_input))
    )
    return unpack_row(
        df,
        text=F.coalesce("shortened.text", "row.text"),
        removed_spans=F.coalesce("shortened.spans", F.array()),
        has_repeat=F.col("cuts").isNotNull(),
    )


def _extend_excerpts(
    words: list[bytes], contexts: list[dict]
) -> Iterator[tuple[int, int]]:
    """Yield each excerpt's range, extended while its context matches that of its first occurrence."""
    for start, end, protected, before, after in map(dict.values, contexts):
        leading = commonprefix(
            [words[max(0, start - ANCHOR_WINDOW_SLACK) : start][::-1], words_of(before)]
        )
        trailing = commonprefix(
            [words[end : end + ANCHOR_WINDOW_SLACK], words_of(after)]
        )
        yield max(protected, start - len(leading)), end + len(trailing)


def _merge_ranges(ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Sort the ranges and merge those that overlap or are adjacent."""
    merged: list[tuple[int, int]] = []
    for start, end in sorted(ranges):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(end, merged[-1][1])
        else:
            merged.append((start, end))
    return merged


def _merge_short_paragraph_runs(
    passages: list[tuple[int, int]], short_paragraphs: list[tuple[int, int]]
) -> list[tuple[int, int]]:
    """Merge passage ranges with short-paragraph ranges.

    A passage boundary inside a run's first or last paragraph overrides that paragraph's boundary.
    """
    starts = {start for start, _ in passages}
    ends = {end for _, end in passages}
    outer_starts, outer_ends = map(
        set, zip(*_merge_ranges(passages + short_paragraphs))
    )
    whole_paragraphs = [
        (start, end)
        for start, end in short_paragraphs
        if (start not in outer_starts or starts.isdisjoint(range(start + 1, end)))
        and (end not in outer_ends or ends.isdisjoint(range(start + 1, end)))
    ]
    return _merge_ranges(passages + whole_paragraphs)


def _remove_word_ranges(
    text: str,
    starts: list[int],
    ends: list[int],
    are_short: list[bool],
    margins: list[dict] | None,
) -> tuple[str, list[tuple[int, int]]]:
    """Remove the word ranges from the text, returning the cleaned text and the merged ranges."""
    passages = list(_extend_excerpts(words_of(text), margins or []))
    short_paragraphs = []
    for start, end, is_short in zip(starts, ends, are_short):
        (short_paragraphs if is_short else passages).append((start, end))
    spans = _merge_short_paragraph_runs(_merge_ranges(passages), short_paragraphs)
    return _remove_spans(text.encode(), spans).decode(), spans


def _remove_spans(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    """Replace each word span with its inner or adjacent whitespace run that has the most newlines.

    Spans at the start or end of the text leave no whitespace behind.
    """
    codes = np.frombuffer(b" " + text + b" ", np.uint8)
    in_word = (codes != 0x20) & ((codes < 0x09) | (codes > 0x0D))
    # Byte ranges of the (possibly empty) whitespace before each word and after the last one.
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
    gaps = np.concatenate([[0], boundaries, [len(text)]]).reshape(-1, 2)
    line_breaks = np.flatnonzero(codes[1:] == 0x0A)
    parts, offset = [], 0
    for start, end in spans:
        parts.append(text[offset : gaps[start, 0]])
        if start > 0 and end < len(gaps) - 1:
            before, after = line_breaks.searchsorted(gaps[start : end + 1]).T
            parts.append(text[slice(*gaps[start + (after - before).argmax()])])
        offset = gaps[end, 1]
    return b"".join([*parts, text[offset:]])
