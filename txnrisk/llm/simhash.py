"""Near-duplicate detection by SimHash (Charikar, 2002): similar texts get fingerprints that differ in few bits."""

from __future__ import annotations

from functools import cached_property
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, count, lit, struct, xxhash64

from txnrisk.errors import SettingsError
from txnrisk.llm import hamming
from txnrisk.llm.arrays import (
    iter_chunks,
    lengths_to_offsets,
    concat_ranges,
    split_words,
)
from txnrisk.llm.components import connected_components
from txnrisk.llm.frames import broadcast_if_fits, materialize, text_or_empty

SEED = 42

_BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(float)


def fingerprint(text: Column, width: int = 3) -> Column:
    """Return the 64-bit SimHash of a text as a BIGINT.

    Words are split on ASCII whitespace, and only A to Z are lowercased. Each shingle of `width` words (or all words, if
    there are fewer) is joined with spaces and hashed with XXH64. A bit is set if it is set in more than half of these
    hashes, so a tie gives 0. A null text or one without words has the fingerprint 0.
    """

    @arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate(
                [_compute_fingerprints(chunk, width) for chunk in iter_chunks(texts)]
            )
        )

    return simhash(coalesce(text, lit("")))


def _compute_fingerprints(texts: pa.Array, width: int) -> np.ndarray:
    vocabulary, word_indices, offsets = split_words(pc.ascii_lower(texts))
    n_words = np.diff(offsets)
    n_shingles = np.maximum(n_words - width + 1, n_words > 0)
    lengths = np.minimum(n_words, width).repeat(n_shingles)
    shingle_words = vocabulary.cast(pa.large_binary()).take(
        word_indices[concat_ranges(concat_ranges(offsets[:-1], n_shingles), lengths)]
    )
    word_lists = pa.LargeListArray.from_arrays(
        lengths_to_offsets(lengths), shingle_words
    )
    shingles = pc.binary_join(word_lists, pa.scalar(b" ", pa.large_binary())).to_numpy(
        zero_copy_only=False
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), "<u8", len(shingles)
    )

    # A histogram of each byte's values takes one operation per hash, whereas counting its bits would take eight.
    bin_offsets = np.repeat(256 * np.arange(len(texts)), n_shingles)
    histograms = (
        np.bincount(bin_offsets + byte, minlength=256 * len(texts))
        for byte in hashes.view("u1").reshape(-1, 8).T
    )
    bit_counts = np.hstack(
        [histogram.reshape(-1, 256) @ _BYTE_TO_BITS for histogram in histograms]
    )
    return (
        np.packbits(2 * bit_counts > n_shingles[:, None], axis=1, bitorder="little")
        .view("<i8")
        .ravel()
    )


class SimHashJoin:
    """Similarity self-join that matches documents whose fingerprints are within a Hamming distance of `radius`.

    Each text is read once and in full, whatever its length; only 24 bytes per document are stored and shuffled.
    Documents are grouped by fingerprint before any comparison, so a group of duplicates costs the same as one document.
    Null and empty texts have the fingerprint 0 and are matched like any other. Other columns are ignored, and empty
    input gives empty results.
    """

    def __init__(self, docs: DataFrame, radius: int = 3, width: int = 3) -> None:
        if not 0 <= radius < 64 or width < 1:
            raise SettingsError(
                "the radius must be from 0 to 63 bits, and a shingle needs at least one word"
            )
        self._docs, self._radius = docs, radius
        self._prints = materialize(
            docs.select(
                *_doc_key_columns(),
                fingerprint(col("text"), width).alias("fingerprint"),
            )
        )
        # One row per distinct fingerprint, with its first document by id. Null ids sort last.
        first_doc = F.min(
            struct(col("doc_id").isNull().alias("is_late"), "doc_id", "text_hash")
        )
        self._classes = materialize(
            self._prints.groupBy("fingerprint").agg(
                first_doc.alias("first"), count("*").alias("size")
            )
        )

    def components(self) -> DataFrame:
        """Return `doc_id`, `fingerprint` and `component_id` for every row, including duplicate rows.

        `component_id` is the smallest document id in the connected component, and is null only if all its ids are null.
        """
        leader_ids = materialize(
            self._leaders.filter("size > 1 OR leader <> first").select(
                "fingerprint", "leader.doc_id"
            )
        )
        labelled = self._prints.join(
            broadcast_if_fits(leader_ids.toDF("fingerprint", "leader_id")),
            "fingerprint",
            "left",
        )
        return labelled.select(
            "doc_id",
            "fingerprint",
            coalesce("leader_id", "doc_id").alias("component_id"),
        )

    def pairs(self) -> DataFrame:
        """Return `first`, `second` and `distance` for every matching pair of distinct fingerprints.

        Use `components` to map fingerprints to documents.
        """
        return hamming.find_close_pairs(
            self._classes.select("fingerprint"), self._radius
        )

    def deduplicated(self) -> DataFrame:
        """Return the document with the smallest id in each component.

        Rows with the same id and text are kept or dropped together.
        """
        leaders = self._leaders.filter("leader = first").select(
            struct("first.doc_id", "first.text_hash").alias("key")
        )
        keyed_docs = self._docs.select(
            struct(*_doc_key_columns()).alias("key"), struct("*").alias("row")
        )
        return keyed_docs.join(leaders, "key", "left_semi").select("row.*")

    @cached_property
    def _leaders(self) -> DataFrame:
        """One row per distinct fingerprint, with the first document of its component as `leader`."""
        # Hashing a 64-bit value is collision-free, and randomises the vertex ids, which keeps the iteration count low.
        edges = hamming.find_spanning_edges(
            self._classes.select("fingerprint"), self._radius
        )
        components = connected_components(
            edges.select(*(xxhash64(column).alias(column) for column in edges.columns))
        )
        vertices = materialize(
            self._classes.withColumn("vertex", xxhash64("fingerprint")).join(
                components, "vertex"
            )
        )
        component_leaders = materialize(
            vertices.groupBy("component").agg(F.min("first").alias("leader"))
        )
        fingerprint_leaders = materialize(
            vertices.join(component_leaders, "component").select(
                "fingerprint", "leader"
            )
        )
        return self._classes.join(
            fingerprint_leaders, "fingerprint", "left"
        ).withColumn("leader", coalesce("leader", "first"))


def _doc_key_columns() -> list[Column]:
    return [
        col("doc_id").cast("long").alias("doc_id"),
        xxhash64(text_or_empty()).alias("text_hash"),
    ]
