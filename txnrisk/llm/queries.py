"""Queries that run each corpus operator on a full table. Each takes `(spark, data_dir)` and returns compact, comparable results.

`data_dir` contains `documents`, `embeddings`, `labels` and `benchmark`, each as `<name>.parquet`. Vocabulary files are
read from `tokenizer_dir`, which defaults to the `TOKENIZER_DIR` environment variable.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    concat_ws,
    crc32,
    get,
    length,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
    sort_array,
    transform,
    when,
)

from txnrisk.llm import (
    byte_bpe,
    contamination,
    hard_negatives,
    language,
    licenses,
    pii,
    quality,
    repeats,
    search,
)
from txnrisk.llm.alignment import TokenAligner
from txnrisk.llm.frames import text_or_empty
from txnrisk.llm.near_duplicates import JaccardJoin
from txnrisk.llm.simhash import SimHashJoin
from txnrisk.llm.token_store import write_token_store
from txnrisk.runtime import get_shared_dir
from txnrisk.sources.files import HadoopFileSystem

WORD_VOCABULARY = "word_bpe_49k.json"
BYTE_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
ALIGNED_VOCABULARIES = ("byte_bpe_50k.json", "piece_bpe_32k.model")


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def vocabulary_path(name: str, tokenizer_dir: str | None = None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the PII spans in each document.

    The counts and the digest cover only strict-rule matches; `spans` also includes the model's detections.
    """
    docs_with_spans = pii.with_pii_spans(
        table(spark, data_dir, "documents"), pii.default_detector(spark)
    )
    strict_spans = F.filter("personal_spans", lambda span: span["certain"])

    def filter_by_kind(spans: Column, kind: str) -> Column:
        return F.filter(spans, lambda span: span["kind"] == kind)

    def serialize_spans(spans: Column) -> Column:
        by_kind = concat(*(filter_by_kind(spans, kind) for kind in pii.PII_TYPES))
        return array_join(
            transform(
                by_kind,
                lambda span: concat_ws(":", span["kind"], span["start"], span["end"]),
            ),
            ",",
        )

    return docs_with_spans.select(
        "doc_id",
        *(
            size(filter_by_kind(strict_spans, kind)).cast("long").alias(f"n_{kind}")
            for kind in ("email", "ip", "card", "phone")
        ),
        sha2(serialize_spans(strict_spans), 256).alias("base_sha256"),
        serialize_spans(col("personal_spans")).alias("spans"),
    )


def stored_token_ids(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write all documents as token shards, read each back through the index, and return its location and checksum."""
    store_dir = (
        f"{HadoopFileSystem(spark).make_scratch_folder(get_shared_dir(spark))}/tokens"
    )
    vocab_path = vocabulary_path(WORD_VOCABULARY, tokenizer_dir)
    store = write_token_store(
        table(spark, data_dir, "documents"),
        store_dir,
        vocab_path,
        end_id=2,
        by_word=True,
    )
    stored_tokens = store.read(store.keys(spark), packed=True)
    return stored_tokens.select(
        "doc_id", "start", "n_tokens", crc32("token_ids").alias("ids_crc32")
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five neighbors by inner product, excluding itself, for each vector whose id is a multiple of 50."""
    vectors = search.quantise(table(spark, data_dir, "embeddings"))
    return search.search_top_k(
        search.build_index(vectors), vectors.filter("vec_id % 50 = 0"), k=5
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is high quality, holding out a fifth of the labels from training."""
    docs = table(spark, data_dir, "documents")
    is_holdout = _in_fold(0, of=5)
    ensemble = quality.fit_rules(
        docs, table(spark, data_dir, "labels").filter(~is_holdout)
    )
    score = col("quality_score")
    return quality.with_quality(docs, ensemble).select(
        "doc_id",
        is_holdout.alias("held_out"),
        score.alias("score"),
        (score >= 0.3).cast("int").alias("predicted"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all 200-byte substrings that are duplicated in the corpus, and summarize what remains of each document."""
    n_bytes = octet_length(text_or_empty()).cast("long")
    return repeats.remove_repeated_spans(table(spark, data_dir, "documents")).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - length("kept")).alias("n_removed"),
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by a 10-gram from a benchmark item, and summarize the matching items."""
    index = contamination.build_temp_index(table(spark, data_dir, "documents"))
    return contamination.contamination_report(
        index, table(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        size("hit_positions").cast("long").alias("n_hit"),
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (size("hit_positions") > 0).alias("contaminated"),
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licenses in each document, with the category and Dice coefficient of the best match."""
    best_match = get("licenses", 0)
    return licenses.with_licenses(table(spark, data_dir, "documents")).select(
        "doc_id",
        *(best_match[name].alias(name) for name in ("license", "category", "dice")),
        array_join(sort_array("licenses.license"), ",").alias("all_licenses"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each document's language, holding out a quarter of the documents when fitting the profiles."""
    docs = table(spark, data_dir, "documents")
    is_holdout = _in_fold(2, of=4)
    predictions = language.with_language(
        docs, language.fit_profiles(docs.filter(~is_holdout))
    )
    return predictions.select(
        "doc_id",
        is_holdout.alias("held_out"),
        "lang_pred",
        col("lang_score").alias("score"),
    )


def byte_pair_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document with byte-level BPE, returning digests of the token ids and decoded text."""
    vocabulary = byte_bpe.read_vocabulary(
        vocabulary_path(BYTE_VOCABULARY, tokenizer_dir)
    )
    return byte_bpe.with_round_trip(
        table(spark, data_dir, "documents"), vocabulary
    ).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("token_ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of documents whose five-word shingles have a Jaccard similarity of at least 0.75."""
    return JaccardJoin(table(spark, data_dir, "documents")).components()


def hard_negative_triples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine the three hardest negatives for each of the top five positives of every vector whose id is a multiple of 50.

    A negative must score 50% to 95% of its positive's score. Every seventh row's label is shifted by one to add label noise.
    """
    label = col("label").cast("long")
    noisy_label = when(col("vec_id") % 7 == 0, (label + 1) % 10).otherwise(label)
    vectors = hard_negatives.quantize_embeddings(
        table(spark, data_dir, "embeddings").withColumn("label", noisy_label)
    )
    return hard_negatives.mine_triples(vectors, col("vec_id") % 50 == 0)


def token_alignments(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Align two tokenizers' tokens in each document, and score how common its aligned pairs are in the corpus."""
    aligner = TokenAligner(
        spark, *(vocabulary_path(name, tokenizer_dir) for name in ALIGNED_VOCABULARIES)
    )
    summaries = aligner.summaries(table(spark, data_dir, "documents"))
    return aligner.agreement(summaries, aligner.pair_counts(summaries))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of documents whose SimHash fingerprints are within a Hamming distance of three."""
    components = SimHashJoin(table(spark, data_dir, "documents")).components()
    return components.withColumn(
        "fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0")
    )


def _in_fold(fold: int, of: int) -> Column:
    """Return whether `doc_id` hashes to `fold`, where `of` is the number of folds. Null ids belong to no fold."""
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)
