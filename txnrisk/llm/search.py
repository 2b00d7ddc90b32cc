"""Exact top-k search by inner product over a bit-sliced index of quantised vectors.

The index is a table of blocks, each with one bitmap per dimension and bit. Every query block is joined with every index
block. For each pair, a task sums the weighted bit slices and emits only the local top k rows per query.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    explode,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
)

from txnrisk.llm import bit_slices
from txnrisk.llm.frames import limit_arrow_batch_size, materialize
from txnrisk.llm.vectors import (
    check_score_overflow,
    quantise_embeddings,
    clip_scores,
    to_python_ints,
)
from txnrisk.runtime import get_shuffle_partitions

INDEX_SCHEMA = (
    "vec_ids array<long>, lowest double, width int, dimensions int, slices binary"
)

# Queries are processed in chunks whose bitmaps total this many words, so that the adders stay in the CPU cache.
_WORDS_PER_CHUNK = 1024


def quantise(embeddings: DataFrame, scale: float = 256.0) -> DataFrame:
    """Return `vec_id` and `vector`, with each component x of `embedding` quantised to floor(scale * x).

    Rows are dropped if their id or vector is null, or if any component is null or not finite.
    """
    return quantise_embeddings(embeddings, scale)


def build_index(vectors: DataFrame) -> DataFrame:
    """Index the quantised vectors within each partition, without a shuffle. The result can be saved like any table."""

    def build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = pc.list_value_length(batch["vector"]).to_numpy()
            for dimensions in np.unique(lengths):
                rows = batch.filter(lengths == dimensions).sort_by("vec_id")
                values = (
                    rows["vector"].flatten().to_numpy().reshape(len(rows), dimensions)
                )
                min_value = values.min(initial=0)
                slices = bit_slices.to_bit_slices(
                    (
                        _to_safe_integers(values, np.abs(values).max(initial=0))
                        - int(min_value)
                    ).T
                )
                block = (
                    rows["vec_id"].to_numpy(),
                    min_value,
                    np.int32(len(slices)),
                    np.int32(dimensions),
                    slices.tobytes(),
                )
                yield pa.record_batch(
                    [[value] for value in block],
                    ["vec_ids", "lowest", "width", "dimensions", "slices"],
                )

    with limit_arrow_batch_size(vectors.sparkSession):
        return materialize(
            vectors.select("vec_id", "vector").mapInArrow(build_blocks, INDEX_SCHEMA)
        )


def search_top_k(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    exclude_self: bool = True,
    query_block_size: int = 2048,
) -> DataFrame:
    """Return `query_id`, 1-based `rank`, `vec_id` and `score` for the top `k` inner products of each quantised query.

    Ties are broken by the smaller `vec_id`. With `exclude_self`, rows with the query's id are excluded. Shorter vectors
    are treated as zero-padded. Queries are deduplicated by id, keeping the smallest vector; duplicate index rows remain
    separate candidates. The result is empty if there are no queries or no candidates. The job fails only if a returned
    score would overflow a BIGINT.
    """
    spark = index.sparkSession
    unique_queries = materialize(
        queries.groupBy("vec_id").agg(F.min("vector").alias("vector"))
    )
    n_partitions = get_shuffle_partitions(spark)
    n_blocks = unique_queries.count() // query_block_size + 1
    # Index blocks are hashed into shards (the `lane` column), and each query block is replicated to every shard.
    n_shards = max(1, min(2 * index.count(), n_partitions))
    query_tiles = (
        unique_queries.groupBy(pmod(F.hash("vec_id"), lit(n_blocks)).alias("block"))
        .agg(collect_list(struct("vec_id", "vector")).alias("queries"))
        .withColumn("lane", explode(sequence(lit(0), lit(n_shards - 1))))
    )
    index_tiles = index.withColumn(
        "lane", pmod(F.hash("vec_ids"), lit(n_shards))
    ).withColumn("block", explode(sequence(lit(0), lit(n_blocks - 1))))

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for tile in batch.to_struct_array():
                yield _search_tile(tile, k, exclude_self)

    join_keys = ["block", "lane"]
    tiles = index_tiles.repartition(n_partitions, *join_keys).join(
        query_tiles.repartition(n_partitions, *join_keys).hint("merge"), join_keys
    )
    local_top_k = tiles.mapInArrow(
        search_partition, "query_id long, vec_id long, score long"
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    ranked = local_top_k.withColumn("rank", rank).filter(col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", check_score_overflow("score"))


def _to_safe_integers(values: np.ndarray, max_result: float) -> np.ndarray:
    return values.astype(np.int64) if max_result < 2.0**61 else to_python_ints(values)


def _search_tile(tile: pa.StructScalar, k: int, exclude_self: bool) -> pa.RecordBatch:
    vec_ids = tile["vec_ids"].values.to_numpy()
    queries = tile["queries"].values
    min_value, width, dimensions = (
        tile[name].as_py() for name in ("lowest", "width", "dimensions")
    )
    n_words = -(-len(vec_ids) // 64)
    slices = np.frombuffer(tile["slices"].as_py(), "<u8").reshape(
        width, dimensions, n_words
    )

    query_ids = queries.field("vec_id").to_numpy()
    weights = np.zeros((len(queries), dimensions))
    for row, vector in zip(weights, queries.field("vector")):
        row[: len(vector)] = vector.values.to_numpy()[:dimensions]
    weights = _to_safe_integers(
        weights, (abs(min_value) + 2.0**width) * (np.abs(weights).sum(axis=1).max() + 1)
    )
    # A negative weight is applied to the bitwise complement of its column. Like `min_value`, this offsets all
    # of a query's scores by the same constant.
    columns = np.concatenate([slices, ~slices], axis=1)
    positive = np.maximum(weights, 0)
    negative = np.maximum(-weights, 0)
    score_offsets = int(min_value) * weights.sum(axis=1) - (
        (1 << width) - 1
    ) * negative.sum(axis=1)

    results = []
    chunk_size = max(1, _WORDS_PER_CHUNK // n_words)
    for chunk in (
        slice(start, start + chunk_size)
        for start in range(0, len(query_ids), chunk_size)
    ):
        scores = bit_slices.weighted_sums(
            columns, np.hstack([positive[chunk], negative[chunk]])
        )
        candidate_mask = bit_slices.bitmaps(
            (vec_ids != query_ids[chunk, None]) | (not exclude_self)
        )
        query_indices, rows = bit_slices.top_k_rows(scores, candidate_mask, k)
        exact_scores = clip_scores(
            bit_slices.gather_values(scores, query_indices, rows)
            + score_offsets[chunk][query_indices]
        )
        results.append((query_ids[chunk][query_indices], vec_ids[rows], exact_scores))
    return pa.record_batch(
        [np.concatenate(parts) for parts in zip(*results)],
        ["query_id", "vec_id", "score"],
    )
