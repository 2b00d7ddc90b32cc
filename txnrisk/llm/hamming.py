"""Find all pairs of 64-bit fingerprints within a Hamming radius, using exact tiled comparison.

Comparing two tiles takes one XOR and one popcount per pair. Fingerprints are tiled by popcount, and tiles whose
popcounts differ by more than the radius are never compared or sent to the same task.

Bucketing avoids an all-pairs comparison. With the bits split into blocks, close fingerprints differ in at most `radius`
blocks, so they match exactly on some combination of the rest (Manku, Jain and Das Sarma, 2007). Each fingerprint is
assigned to one bucket per combination.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_count,
    ceil,
    col,
    count,
    explode,
    lit,
    pmod,
    xxhash64,
)

from txnrisk.llm.frames import materialize
from txnrisk.runtime import broadcast_if_small

BUCKET_SIZE = 1024
# Larger buckets, such as clusters of near-duplicates, are split into parts that are compared pairwise in separate tasks.
PART_SIZE = 8192
TILE_SIZE = 128

Edges = tuple[np.ndarray, np.ndarray]


def find_close_pairs(fingerprints: DataFrame, radius: int) -> DataFrame:
    """Return `first`, `second` and `distance` for every pair of fingerprints within `radius`.

    The input must be a materialized table of distinct `fingerprint` values.
    """
    pairs = _compare_within_buckets(
        fingerprints,
        radius,
        lambda *endpoints: (np.minimum(*endpoints), np.maximum(*endpoints)),
    )
    return pairs.distinct().withColumn(
        "distance", bit_count(col("first").bitwiseXOR(col("second")))
    )


def find_spanning_edges(fingerprints: DataFrame, radius: int) -> DataFrame:
    """Return (`first`, `second`) edges with the same connected components as `find_close_pairs`.

    Each task emits at most one edge per fingerprint.
    """
    return _compare_within_buckets(fingerprints, radius, _to_star_edges)


def iter_candidate_tile_pairs(
    first: np.ndarray, second: np.ndarray | None, radius: int
) -> Iterator[Edges]:
    """Yield the tile pairs that may contain a match between `first` and `second`, or within `first` if `second` is None."""
    left_tiles = _split_into_tiles(first)
    right_tiles = left_tiles if second is None else _split_into_tiles(second)
    for i, (left_min, left_max, left_tile) in enumerate(left_tiles):
        for right_min, right_max, right_tile in right_tiles[
            i if second is None else 0 :
        ]:
            if right_min - left_max <= radius and left_min - right_max <= radius:
                yield left_tile, right_tile


def _split_into_tiles(fingerprints: np.ndarray) -> list[tuple[int, int, np.ndarray]]:
    """Sort fingerprints by popcount and split them into (min popcount, max popcount, tile) tuples."""
    order = (popcounts := np.bitwise_count(fingerprints)).argsort(kind="stable")
    tile_indices = (
        order[start : start + TILE_SIZE] for start in range(0, len(order), TILE_SIZE)
    )
    return [
        (popcounts.item(indices[0]), popcounts.item(indices[-1]), fingerprints[indices])
        for indices in tile_indices
    ]


def _find_pairs_within_radius(
    first: np.ndarray, second: np.ndarray | None, radius: int
) -> np.ndarray:
    pairs = [np.zeros((2, 0), np.uint64)]
    for left, right in iter_candidate_tile_pairs(first, second, radius):
        if len(
            matches := np.flatnonzero(np.bitwise_count(left[:, None] ^ right) <= radius)
        ):
            rows, columns = np.divmod(matches, len(right))
            pairs.append(
                np.stack([left[rows], right[columns]])[
                    :, rows < columns if left is right else slice(None)
                ]
            )
    return np.hstack(pairs).view(np.int64)


def _to_star_edges(first: np.ndarray, second: np.ndarray) -> Edges:
    """Reduce edges to a star per connected component, linking its minimum vertex to each of the others."""
    vertices, endpoints = np.unique([first, second], return_inverse=True)
    roots = np.arange(len(vertices))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(roots, ancestors := roots[roots]):
            roots = ancestors
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    non_roots = np.flatnonzero(roots != np.arange(len(roots)))
    return vertices[roots[non_roots]], vertices[non_roots]


def _compare_within_buckets(
    fingerprints: DataFrame,
    radius: int,
    report: Callable[[np.ndarray, np.ndarray], Edges],
) -> DataFrame:
    n_fingerprints = fingerprints.count()
    masks = _block_masks(n_fingerprints, radius)
    n_buckets = lit(max(1, n_fingerprints * len(masks) // BUCKET_SIZE))
    keys = (
        xxhash64(lit(mask), col("fingerprint").bitwiseAND(lit(mask))) for mask in masks
    )
    bucketed = fingerprints.select(
        "fingerprint",
        explode(array_distinct(array(*(pmod(key, n_buckets) for key in keys)))).alias(
            "bucket"
        ),
    )

    def compare_parts(group: pa.Table) -> pa.Table:
        values = group["fingerprint"].to_numpy().view(np.uint64)
        parts = group["part"].to_numpy()
        low, high = (group[name][0].as_py() for name in ("low", "high"))
        pairs = _find_pairs_within_radius(
            values[parts == low], None if low == high else values[parts == high], radius
        )
        return pa.table(list(report(*pairs)), ["first", "second"])

    replicated = _replicate_for_partner_parts(bucketed, radius).selectExpr(
        "bucket",
        "least(part, partner) AS low",
        "greatest(part, partner) AS high",
        "part",
        "fingerprint",
    )
    return replicated.groupBy("bucket", "low", "high").applyInArrow(
        compare_parts, "first long, second long"
    )


def _block_masks(n_fingerprints: int, radius: int) -> list[int]:
    """Return a bit mask for each combination of blocks.

    More blocks mean more replication but smaller buckets; the resulting pairs are the same.
    """

    def estimate_cost(n_blocks: int) -> float:
        return math.comb(n_blocks, radius) * max(
            n_fingerprints / 2 ** (64 // n_blocks * (n_blocks - radius)), BUCKET_SIZE
        )

    n_blocks = min(range(max(radius, 1), 65), key=estimate_cost)
    block_bits = [
        sum(1 << bit for bit in range(block, 64, n_blocks)) for block in range(n_blocks)
    ]
    return [
        (sum(combination) + 2**63) % 2**64 - 2**63
        for combination in combinations(block_bits, n_blocks - radius)
    ]


def _replicate_for_partner_parts(bucketed: DataFrame, radius: int) -> DataFrame:
    """Assign each row a `part` of its bucket and replicate it for every `partner` part it must be compared with."""
    bucketed = bucketed.withColumn("ones", bit_count("fingerprint"))
    bucket_window = Window.partitionBy("bucket")
    radius_window = bucket_window.orderBy("ones").rangeBetween(-radius, radius)
    # The parts of a skewed bucket are numbered in popcount order, so each part's partners form a contiguous range.
    skewed_buckets = materialize(
        bucketed.groupBy("bucket", "ones")
        .agg(count("*").alias("size"))
        .withColumns(
            {
                "whole": F.sum("size").over(bucket_window),
                "parts": ceil(col("size") / PART_SIZE),
            }
        )
        .filter(col("whole") > PART_SIZE)
        .withColumn("last", F.sum("parts").over(bucket_window.orderBy("ones")))
        .withColumn("first", col("last") - col("parts") + 1)
        .select(
            "bucket",
            "ones",
            "first",
            "parts",
            F.min("first").over(radius_window),
            F.max("last").over(radius_window),
        )
        .toDF("bucket", "ones", "first", "parts", "first_partner", "last_partner")
    )
    return bucketed.join(
        broadcast_if_small(skewed_buckets), ["bucket", "ones"], "left"
    ).selectExpr(
        "bucket",
        "fingerprint",
        "zeroifnull(first + pmod(xxhash64(fingerprint), parts)) AS part",
        "explode(sequence(zeroifnull(first_partner), zeroifnull(last_partner))) AS partner",
    )
