"""Detect benchmark contamination in training documents using a positional index."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_set,
    explode,
    greatest,
    lit,
    sequence,
    size,
    sort_array,
    transform,
)

from txnrisk.llm.frames import broadcast_if_fits, digest, pack_with_doc_key, materialize
from txnrisk.llm.postings import (
    PositionalIndex,
    find_phrases,
    tokenize_words,
    write_index,
)
from txnrisk.runtime import get_shared_dir
from txnrisk.sources.files import HadoopFileSystem


def build_temp_index(docs: DataFrame) -> PositionalIndex:
    """Build a temporary index in the shared directory that lasts for the lifetime of the application."""
    spark = docs.sparkSession
    return write_index(
        docs, HadoopFileSystem(spark).make_scratch_folder(get_shared_dir(spark))
    )


def find_benchmark_matches(
    index: PositionalIndex, benchmark: DataFrame, window: int = 10, slop: int = 0
) -> DataFrame:
    """Return `item_id`, `doc_key` and `positions` for every match of a `window`-word n-gram from a benchmark `text`.

    An item shorter than `window` is matched as a single n-gram. Items with no words or a null text are skipped.
    """
    items = benchmark.select(
        "item_id", tokenize_words(col("text")).alias("words")
    ).filter(size("words") > 0)
    starts = sequence(lit(1), greatest(size("words") - window + 1, lit(1)))
    ngram_col = explode(
        transform(starts, lambda start: F.slice("words", start, window))
    )
    ngrams = items.select("item_id", ngram_col.alias("words"))
    ngrams = materialize(
        ngrams.withColumn("phrase_id", digest(array_join("words", " ")))
    )
    matches = find_phrases(index, ngrams.select("phrase_id", "words").distinct(), slop)
    phrase_items = broadcast_if_fits(ngrams.select("phrase_id", "item_id").distinct())
    return matches.join(phrase_items, "phrase_id").select(
        "item_id", "doc_key", "positions"
    )


def contamination_report(
    index: PositionalIndex, benchmark: DataFrame, window: int = 10, slop: int = 0
) -> DataFrame:
    """Return `doc_id`, `n_words`, sorted `hit_positions` and sorted string `item_ids` for each indexed row.

    Both arrays are empty for a clean document, a null text or an empty benchmark. Benchmark rows with the same id count
    as one item, and a null item id becomes the empty string. Documents with null or duplicate ids are each evaluated on
    their own text.
    """
    item_id = coalesce(col("item_id").cast("string"), lit(""))
    hits = (
        find_benchmark_matches(index, benchmark, window, slop)
        .select(
            "doc_key", item_id.alias("item_id"), explode("positions").alias("position")
        )
        .groupBy("doc_key")
        .agg(
            collect_set("position").alias("hit_positions"),
            collect_set("item_id").alias("item_ids"),
        )
    )
    array_cols = (
        sort_array(coalesce(name, array())).alias(name)
        for name in ("hit_positions", "item_ids")
    )
    return index.documents.join(hits, "doc_key", "left").select(
        "doc_id", "n_words", *array_cols
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, slop: int = 0
) -> DataFrame:
    """Drop documents that contain a benchmark n-gram, returning the remaining rows unchanged."""
    matches = find_benchmark_matches(build_temp_index(docs), benchmark, window, slop)
    contaminated_keys = broadcast_if_fits(
        materialize(matches.select("doc_key").distinct())
    )
    return (
        pack_with_doc_key(docs)
        .join(contaminated_keys, "doc_key", "anti")
        .select("row.*")
    )
