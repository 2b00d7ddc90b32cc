"""Word shingles as 64-bit hashes, and blocking keys such that any two similar shingle sets share at least one key."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from txnrisk.llm.arrays import (
    chained,
    mark_run_starts,
    lengths_to_offsets,
    find_runs,
    split_words,
)
from txnrisk.llm.frames import document_key, text_or_empty

CATALOG_SCHEMA = """
    doc_key binary, doc_id long, set_key binary, n_shingles long, rare_keys array<long>, prefix array<long>
"""
MAX_COMMON_SHINGLES = 200_000


def build_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct hashes of each text's shingles of `width` words.

    A text with fewer words has one shingle, and a text without words has none. Words are split on ASCII whitespace,
    and only A to Z are lowercased.
    """
    vocabulary, word_indices, offsets = split_words(pc.ascii_lower(texts))
    word_bytes = vocabulary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
    )[word_indices]

    def hash_ngrams(hashes: np.ndarray, length: int) -> np.ndarray:
        ngram_hashes = hashes
        for offset in range(1, length):
            ngram_hashes = chained(ngram_hashes[:-1], hashes[offset:])
        return ngram_hashes.view(np.int64)

    shingles = hash_ngrams(word_hashes, width)
    shingle_sets = []
    for start, end in zip(offsets.tolist(), offsets[1:].tolist()):
        doc_shingles = np.sort(
            shingles[start : end - width + 1]
            if end - start >= width
            else hash_ngrams(word_hashes[start:end], end - start)
        )
        shingle_sets.append(doc_shingles[mark_run_starts(doc_shingles)])
    return shingle_sets


def build_catalog(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Return one `CATALOG_SCHEMA` row per document. Equal sets share a `set_key`; an empty set uses its document key.

    Shingles are sorted in one global order. Two sets with a Jaccard similarity above 50% have more shared than unshared
    shingles, so some pair of shared shingles (or the start of the set and a shared shingle) is adjacent in both, within
    a prefix of known length. These adjacent pairs are the blocking keys. Unlike single shingles, they rarely match by
    chance.

    Boilerplate shingles sort last, so they seldom fall in that prefix. Their pairs would put every document containing
    them in the same block, so they are excluded from `rare_keys`. A set that loses a key this way falls back to prefix
    filtering and lists its leading shingles in `prefix`: any two similar sets of this kind have their first shared
    shingle there, and its position bounds their overlap.
    """
    texts = docs.select(
        document_key().alias("doc_key"),
        col("doc_id").cast("long"),
        text_or_empty().alias("text"),
    )
    common_shingles, frequencies = _find_common_shingles(texts, width)

    def build_catalog_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shingle_sets = build_shingle_sets(batch["text"], width)
            set_keys = [
                xxhash.xxh3_128_digest(shingles) if len(shingles) else doc_key
                for shingles, doc_key in zip(shingle_sets, batch["doc_key"].to_pylist())
            ]
            # Duplicate sets have the same blocking keys, so compute them for only one representative per batch.
            representatives = {set_key: i for i, set_key in enumerate(set_keys)}
            blocking_keys = [
                _compute_blocking_keys(
                    shingles if representatives[set_key] == i else shingles[:0],
                    common_shingles,
                    frequencies,
                    percent,
                )
                for i, (shingles, set_key) in enumerate(zip(shingle_sets, set_keys))
            ]
            sizes = pa.array([len(shingles) for shingles in shingle_sets], pa.int64())
            columns = [
                batch["doc_key"],
                batch["doc_id"],
                pa.array(set_keys, pa.binary()),
                sizes,
                *map(_to_list_array, zip(*blocking_keys)),
            ]
            yield pa.record_batch(
                columns,
                ["doc_key", "doc_id", "set_key", "n_shingles", "rare_keys", "prefix"],
            )

    return texts.mapInArrow(build_catalog_batches, CATALOG_SCHEMA)


def _find_common_shingles(
    texts: DataFrame, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the most frequent shingles, sorted by hash, and their frequencies.

    Frequencies count shingles shared by distinct texts within a batch, summed over all batches. They only determine the
    shingle order, and every order produces the same matches.
    """

    def count_repeated_shingles(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shingles = np.sort(
                np.concatenate(build_shingle_sets(batch["text"].unique(), width))
            )
            starts, counts = find_runs(mark_run_starts(shingles))
            yield pa.record_batch(
                {"shingle": shingles[starts[counts > 1]], "uses": counts[counts > 1]}
            )

    batch_counts = texts.select("text").mapInArrow(
        count_repeated_shingles, "shingle long, uses long"
    )
    totals = batch_counts.groupBy("shingle").agg(F.sum("uses").alias("uses"))
    top_shingles = (
        totals.orderBy(desc("uses"), "shingle")
        .limit(MAX_COMMON_SHINGLES)
        .toArrow()
        .sort_by("shingle")
    )
    # Append a sentinel so that a binary search for any larger shingle stays in bounds.
    return np.append(
        top_shingles["shingle"].to_numpy(), np.iinfo(np.int64).max
    ), np.append(top_shingles["uses"].to_numpy(), 0)


def _compute_blocking_keys(
    shingles: np.ndarray,
    common_shingles: np.ndarray,
    frequencies: np.ndarray,
    percent: int,
) -> tuple[np.ndarray, np.ndarray]:
    indices = common_shingles.searchsorted(shingles)
    shingle_frequencies = frequencies[indices] * (common_shingles[indices] == shingles)
    # The first shared pair is preceded by at most this set's unshared shingles, plus one shared shingle per difference.
    min_overlap = -(-percent * len(shingles) // 100)
    max_unshared = len(shingles) - min_overlap
    max_differences = min_overlap * (100 - percent) // percent
    prefix = shingles[
        shingle_frequencies.argsort(kind="stable")[: max_unshared + max_differences + 1]
    ].view(np.uint64)
    keys = np.concatenate((prefix[:1], chained(prefix[:-1], prefix[1:]))).view(np.int64)
    n_rare = len(shingles) - np.count_nonzero(shingle_frequencies)
    n_rare += n_rare > 0
    return keys[:n_rare], prefix[: max_unshared + 1 if n_rare < len(keys) else 0].view(
        np.int64
    )


def _to_list_array(parts: tuple[np.ndarray, ...]) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        lengths_to_offsets([len(part) for part in parts]).astype(np.int32),
        np.concatenate(parts),
    )
