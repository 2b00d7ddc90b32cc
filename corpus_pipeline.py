"""Five-stage pipeline that turns raw documents into token IDs.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` contains `documents.parquet` and `benchmark.parquet`, and
processes the full output of the previous stage. Every stage except the last preserves its input columns, regardless of
their names. Texts are never truncated. The first stage drops null and empty texts; later stages pass them through
unchanged and produce no tokens for them. IDs may be null, and the second stage removes duplicate rows. Empty input
produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size

from txnrisk.llm import byte_bpe, contamination, language, pii
from txnrisk.llm.frames import materialize, text_or_empty
from txnrisk.llm.near_duplicates import JaccardJoin
from txnrisk.llm.queries import BYTE_VOCABULARY, table, vocabulary_path


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language profile per `lang` value and drop documents that contain no letters or match no profile.

    Each language's score threshold is derived from the scores of its labelled documents. If no row has a `lang`, there
    are no profiles to match against, so every document containing letters is kept.
    """
    profiles = language.fit_profiles(docs)
    return (
        language.filter_by_typical_score(docs, profiles)
        if profiles.languages
        else docs.filter(col("text").rlike(r"\p{L}"))
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest ID in each group."""
    return JaccardJoin(docs).deduplicated()


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item."""
    return contamination.drop_contaminated(docs, table(spark, sf_dir, "benchmark"))


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII and secrets with placeholder tags, and recompute `n_chars` if the column exists."""
    redacted_df = pii.redact(docs, pii.default_detector(spark))
    return (
        redacted_df.withColumn("n_chars", length("text").cast("long"))
        if "n_chars" in docs.columns
        else redacted_df
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's byte-level BPE token IDs, token count, and whether the IDs decode back to its text."""
    encoded_df = byte_bpe.with_round_trip(
        docs, byte_bpe.read_vocabulary(vocabulary_path(BYTE_VOCABULARY))
    )
    return encoded_df.select(
        "doc_id",
        "token_ids",
        size("token_ids").cast("long").alias("n_tokens"),
        (col("decoded") == text_or_empty()).alias("decodes_to_text"),
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("personal_data", redact_personal_data),
    ("byte_pair_encoding", encode_tokens),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each stage's output as Parquet in the shared directory."""
    docs = table(spark, sf_dir, "documents")
    for _, stage_fn in STAGES:
        docs = materialize(stage_fn(spark, docs, sf_dir))
    return docs
