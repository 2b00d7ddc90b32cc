"""A positional inverted index with exact phrase and proximity search, using only DataFrame operations."""

from __future__ import annotations

import string
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_remove,
    asc_nulls_first,
    col,
    collect_set,
    count,
    explode,
    lit,
    posexplode,
    row_number,
    sequence,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    translate,
    when,
    xxhash64,
)

from txnrisk.llm.frames import (
    broadcast_if_fits,
    document_key,
    session_setting,
    materialize,
    text_or_empty,
)

SEGMENT_BYTES = 1 << 20
# Past this limit, segments grow in size rather than number, and their sorts may spill.
MAX_SEGMENTS = 200_000
# A segment has a few dozen Parquet pages, so predicate pushdown skips almost none with more terms than this.
SOUGHT_TERMS = 32

_SPLIT_SETTING = "spark.sql.files.maxPartitionBytes"
_SEPARATORS = "".join(
    character for character in map(chr, range(128)) if not character.isalnum()
)
# Words are never empty, so the empty string is a safe sentinel for the position after a document's last word.
_END_MARKER = ""
# Parquet dictionary encoding does not pay off for these high-cardinality columns.
_WRITE_OPTIONS = {
    f"parquet.enable.dictionary#{name}": "false"
    for name in ("term", "term_hash", "position")
}


def tokenize_words(text: Column) -> Column:
    """Split text into runs of ASCII letters, digits and non-ASCII characters, lowercasing only A to Z."""
    normalized = translate(
        text,
        string.ascii_uppercase + _SEPARATORS,
        string.ascii_lowercase + " " * len(_SEPARATORS),
    )
    return array_remove(split(normalized, " "), "")


@dataclass(frozen=True)
class PositionalIndex:
    """The index tables. `postings` has one (term, term_hash, doc_key, position) row per word occurrence.

    `documents` (doc_key, doc_id, n_words) and `texts` (doc_key, doc_id, text) each have one row per input row.
    """

    postings: DataFrame
    documents: DataFrame
    texts: DataFrame


def write_index(
    docs: DataFrame, index_dir: str, segment_bytes: int = SEGMENT_BYTES
) -> PositionalIndex:
    """Index every word of `text` into a new `index_dir`. Null text has no words; null and duplicate ids are kept.

    The texts are written first, then read back in segments of about `segment_bytes`, regardless of input partitioning.
    This avoids a shuffle, keeps per-task sorts small, and spreads even the most frequent term's posting list across
    all segments. Posting lists are ordered by term hash, which Spark can radix sort.
    """
    spark = docs.sparkSession
    texts = docs.select(
        document_key().alias("doc_key"),
        col("doc_id").cast("long"),
        text_or_empty().alias("text"),
    )
    parquet_options = {
        "parquet.block.size": segment_bytes,
        "parquet.page.size": segment_bytes // 8,
    }
    texts.write.options(**parquet_options).parquet(
        f"{index_dir}/texts", compression="zstd"
    )

    texts = _texts(spark, index_dir)
    stored_bytes = int(
        texts._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    )
    with session_setting(
        spark, _SPLIT_SETTING, str(max(segment_bytes, stored_bytes // MAX_SEGMENTS))
    ):
        segments = (
            _explode_terms(texts)
            .sortWithinPartitions(_hash_term("term"))
            .select("*", _hash_term("term"))
        )
        segments.write.options(**_WRITE_OPTIONS).parquet(
            f"{index_dir}/postings", compression="zstd"
        )

    is_end_marker = (col("term_hash") == _hash_term(lit(_END_MARKER))) & (
        col("term") == _END_MARKER
    )
    end_markers = _read_postings(spark, index_dir).filter(is_end_marker)
    doc_lengths = materialize(
        end_markers.select(
            "doc_key", col("position").cast("long").alias("n_words")
        ).distinct()
    )
    texts.drop("text").join(doc_lengths, "doc_key").write.parquet(
        f"{index_dir}/documents", compression="zstd"
    )
    return read_index(spark, index_dir)


def read_index(spark: SparkSession, index_dir: str) -> PositionalIndex:
    documents = spark.read.schema("doc_key binary, doc_id long, n_words long").parquet(
        f"{index_dir}/documents"
    )
    return PositionalIndex(
        _read_postings(spark, index_dir), documents, _texts(spark, index_dir)
    )


def get_posting_lists(index: PositionalIndex, terms: DataFrame) -> DataFrame:
    """Return the stored postings for each `term`, including hash collisions.

    Up to `SOUGHT_TERMS` hashes are pushed down to the scan, which reads only their pages. Larger sets use a semi join.
    """
    hashes = (
        terms.select(_hash_term("term")).distinct().limit(SOUGHT_TERMS + 1).collect()
    )
    if len(hashes) > SOUGHT_TERMS:
        return _filter_postings(index.postings, terms)
    # Parquet prunes pages for each equality predicate, but prunes an IN list only by its min and max.
    return index.postings.filter(
        reduce(
            or_, (col("term_hash") == term_hash for (term_hash,) in hashes), lit(False)
        )
    )


def find_phrases(
    index: PositionalIndex, phrases: DataFrame, slop: int = 0
) -> DataFrame:
    """Return (phrase_id, doc_key, start, positions) for every occurrence of `phrases`, given as unique ids with `words`.

    Candidate starts are the positions of a phrase's rarest term minus its offset, pruned using the second rarest term;
    one scan fetches both posting lists. The other terms' longer lists are needed only for the remaining documents, so
    they are rebuilt from the stored texts. With `slop`, every term except the rarest may be up to that many words from
    its expected position, and one word may match repeated terms. `positions` holds the matched word positions.
    """
    terms = materialize(
        phrases.select(
            "phrase_id",
            size("words").alias("length"),
            posexplode("words").alias("offset", "term"),
        )
    )
    frequencies = materialize(
        get_posting_lists(index, terms)
        .groupBy("term_hash")
        .agg(count("*").alias("frequency"))
    )
    rarity_rank = row_number().over(
        Window.partitionBy("phrase_id").orderBy(asc_nulls_first("frequency"), "offset")
    )
    terms_with_frequency = terms.select("*", _hash_term("term")).join(
        frequencies, "term_hash", "left"
    )
    terms = materialize(
        terms_with_frequency.select(*terms.columns, rarity_rank.alias("rarity"))
    )

    rarest_terms = terms.filter("rarity = 1").select("term", "phrase_id", "offset")
    rare_postings = materialize(get_posting_lists(index, terms.filter("rarity <= 2")))
    anchors = rare_postings.join(broadcast_if_fits(rarest_terms), "term")
    candidates = anchors.selectExpr(
        "phrase_id", "doc_key", "position - offset AS start"
    )
    second_term_matches = _intersect_postings(
        candidates, terms.filter("rarity = least(2, length)"), rare_postings, slop
    )
    pruned_candidates = materialize(
        second_term_matches.select(*candidates.columns).distinct()
    )

    doc_hashes = broadcast_if_fits(
        materialize(
            pruned_candidates.select(xxhash64("doc_key").alias("doc_hash")).distinct()
        )
    )
    texts = index.texts.join(doc_hashes, xxhash64("doc_key") == col("doc_hash"), "semi")
    postings = _explode_terms(texts).select("*", _hash_term("term"))
    return (
        _intersect_postings(pruned_candidates, terms, postings, slop)
        .groupBy(*candidates.columns, "length")
        .agg(
            collect_set("offset").alias("offsets"),
            sort_array(collect_set("position")).alias("positions"),
        )
        .filter(size("offsets") == col("length"))
        .select(*candidates.columns, "positions")
    )


def _explode_terms(texts: DataFrame) -> DataFrame:
    terms = array_append(tokenize_words(col("text")), _END_MARKER)
    return texts.select("doc_key", posexplode(terms).alias("position", "term"))


def _texts(spark: SparkSession, index_dir: str) -> DataFrame:
    return spark.read.schema("doc_key binary, doc_id long, text string").parquet(
        f"{index_dir}/texts"
    )


def _read_postings(spark: SparkSession, index_dir: str) -> DataFrame:
    return spark.read.schema(
        "term string, term_hash int, doc_key binary, position int"
    ).parquet(f"{index_dir}/postings")


def _hash_term(term: Column | str) -> Column:
    return shiftrightunsigned(F.hash(term), 1).alias("term_hash")


def _filter_postings(postings: DataFrame, terms: DataFrame) -> DataFrame:
    """Filter postings by the hashes of `terms`. Collisions are kept; phrase matching compares the terms themselves."""
    return postings.join(
        broadcast_if_fits(terms.select(_hash_term("term")).distinct()),
        "term_hash",
        "semi",
    )


def _intersect_postings(
    candidates: DataFrame, terms: DataFrame, postings: DataFrame, slop: int
) -> DataFrame:
    """Return one row per posting that matches one of `terms` at the position expected from a candidate start."""
    term_slop = when(col("rarity") == 1, 0).otherwise(slop)
    expected_position = col("start") + col("offset")
    expected = candidates.join(broadcast_if_fits(terms), "phrase_id").withColumn(
        "position",
        explode(sequence(expected_position - term_slop, expected_position + term_slop)),
    )
    # The join key includes document and position, so frequent terms cannot cause partition skew.
    return expected.join(
        _filter_postings(postings, terms).drop("term_hash").hint("merge"),
        ["doc_key", "position", "term"],
    )
