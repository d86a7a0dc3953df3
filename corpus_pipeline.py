"""Pipeline that turns raw documents into training tokens.

Each stage reads the previous stage's output and is materialized as Parquet in the cluster's shared
directory before the next one starts. Every stage but the last preserves the input columns,
regardless of their names. Texts are never truncated, and empty input produces empty output.
Deduplication keeps the record with the lowest id, with null ids sorted last.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattshed.llm import bpe
from wattshed.llm.documents import WORD_PATTERN, read_documents
from wattshed.llm.languages import fit_language_model, identify_languages
from wattshed.llm.line_runs import remove_repeated_lines
from wattshed.llm.mixing import assign_cyclic_weights, mix_sources, explode_copies
from wattshed.llm.near_copies import drop_near_duplicates
from wattshed.llm.workers import resolve_tokenizer_path
from wattshed.operators.staging import materialize

# Low enough to accept a text that mixes three known languages.
MIN_LANGUAGE_SCORE = 0.3

# In nats per letter. Texts in a known language rarely reach 0.5, while most others exceed 2.
MAX_LANGUAGE_MISFIT = 1.5


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Filter out texts that are null, have no letters, or score too low in every known language.

    The language model is trained on the documents' own labels. If there are no labels, every text
    containing a letter is kept. Duplicate rows are either all kept or all dropped. Gibberish and
    unlabelled languages count as unknown even if they share a script with a labelled language.
    """
    model = fit_language_model(docs)
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    scored_df = identify_languages(
        _wrap_input_row(docs, "doc_id", "text"), model, max_misfit=MAX_LANGUAGE_MISFIT
    )
    return scored_df.filter(F.col("score") >= MIN_LANGUAGE_SCORE).select("given.*")


def delete_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines, keeping the first occurrence, and drop documents this leaves without words.

    ``n_chars`` is recomputed for modified texts. Null and empty texts pass through unchanged, and
    duplicate rows are not deduplicated against each other.
    """
    passthrough_struct = F.struct(
        *(docs[f"`{name}`"] for name in docs.columns if name != "text")
    )
    cleaned_df = remove_repeated_lines(
        docs.select("doc_id", "text", passthrough_struct.alias("given")), min_run=1
    )
    is_unchanged = F.size("removed_lines") == 0
    n_chars = F.when(is_unchanged, F.col("given.n_chars")).otherwise(F.length("text"))
    updated_cols = {"text": F.col("text"), "n_chars": n_chars}
    return cleaned_df.filter(is_unchanged | F.col("text").rlike(WORD_PATTERN)).select(
        *(
            updated_cols.get(name, F.col("given")[name]).alias(name)
            for name in docs.columns
        )
    )


def keep_one_of_each_near_copy(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each cluster of exact and near-duplicates.

    Duplicate rows collapse into one. Null and empty texts never match other documents and are kept.
    """
    return drop_near_duplicates(docs)


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Resample documents to the target source weights, emitting each one zero, one or two times.

    A null source is treated as a separate source. Null and empty texts are never sampled, and
    duplicate rows are counted individually.
    """
    mixed_df = mix_sources(
        _wrap_input_row(docs, "doc_id", "text", "source"), assign_cyclic_weights(docs)
    )
    return explode_copies(mixed_df).select("given.*")


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its token ids and flag whether they decode to the original text.

    Every copy of a document is encoded. Null and empty texts produce no token ids. Output columns
    overwrite input columns with the same name.
    """
    encoded_df = bpe.round_trip(
        docs, bpe.Vocabulary.read(resolve_tokenizer_path(bpe.RANK_FILE))
    )
    is_lossless = F.col("decoded_sha256") == F.sha2(F.coalesce("text", F.lit("")), 256)
    return encoded_df.withColumn("decodes_to_text", is_lossless).drop("text")


PIPELINE_STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", delete_repeated_lines),
    ("near_dedup", keep_one_of_each_near_copy),
    ("source_mix", mix_to_target_weights),
    ("byte_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Clean, mix and tokenize the ``documents`` table in ``sf_dir``, returning one row per copy."""
    docs = read_documents(spark, sf_dir)
    for _, stage in PIPELINE_STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def _wrap_input_row(docs: DataFrame, *input_cols: str) -> DataFrame:
    """Select ``input_cols`` plus the full row as struct ``given``, so outputs can't overwrite it."""
    return docs.select(*input_cols, F.struct("*").alias("given"))
