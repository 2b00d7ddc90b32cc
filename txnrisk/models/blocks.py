"""Training data stored as one NumPy block per partition, for algorithms that make many short passes over it.

Each pass is a map followed by a sum. It runs on an RDD because planning a DataFrame query would take longer than the
pass itself. Only plain tuples and arrays are cached or shuffled, so executors do not need this package installed.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable, Hashable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import itemgetter
from typing import Any, TypeVar

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, xxhash64

from txnrisk.runtime import get_shared_dir, register_pickle_by_value

register_pickle_by_value(__name__)

Total = TypeVar("Total")
# Per-row arrays: transaction ID hash, packed input columns, fraud label, and the row's sample count in each row set.
Block = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]

TASK_ROWS_SETTING = "spark.txnrisk.taskRows"
DEFAULT_TASK_ROWS = 1_000_000

_REDUCE_FAN_IN = 32


@dataclass(frozen=True)
class BlockLayout:
    """Mapping from model inputs to block columns: one per numeric input, then one per one-hot indicator group.

    A group's column holds the 1-based index of the active indicator, or 0 if none is active.
    """

    numeric: Sequence[int]
    groups: Sequence[Sequence[int]]
    # For each indicator input, its value when active.
    set_values: np.ndarray

    def packed(self, inputs: np.ndarray) -> np.ndarray:
        codes = [
            (inputs[:, group] > 0) @ np.arange(1.0, len(group) + 1)
            for group in self.groups
        ]
        return np.column_stack([inputs[:, self.numeric], *codes])

    def unpacked(self, columns: np.ndarray) -> np.ndarray:
        """Expand packed columns into model inputs and append a constant column of ones."""
        inputs = np.zeros((len(columns), len(self.set_values) + 1))
        inputs[:, self.numeric], inputs[:, -1] = columns[:, : len(self.numeric)], 1
        for group, codes in zip(
            self.groups, columns[:, len(self.numeric) :].T.astype(int)
        ):
            row_indices = np.flatnonzero(codes)
            input_indices = np.take(group, codes[row_indices] - 1)
            inputs[row_indices, input_indices] = self.set_values[input_indices]
        return inputs


@dataclass(frozen=True)
class RowSet:
    """A model's training subset: its index (`place`) among a block's masks, and its row count per class."""

    place: int
    frauds: int
    legitimate: int

    @property
    def size(self) -> int:
        return self.frauds + self.legitimate

    def class_weights(self, fraud_weight: float | None) -> tuple[float, float]:
        """Return the (legitimate, fraud) class weights, using balanced weights if `fraud_weight` is None."""
        if fraud_weight is None:
            return self.size / (2 * self.legitimate), self.size / (2 * self.frauds)
        return 1.0, fraud_weight


def get_max_task_rows(spark: SparkSession) -> int:
    """Return the per-task row limit (40 bytes per row) for growing a tree or subtree. It does not affect the model."""
    return int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))


def to_blocks(
    df: DataFrame,
    inputs: Column,
    sample_counts: Sequence[Column],
    layout: BlockLayout,
    num_partitions: int,
) -> RDD[Block]:
    """Hash-partition labeled rows into blocks by transaction ID, so that each block is an unbiased sample."""
    get_shared_dir(df.sparkSession)
    num_columns = len(layout.numeric) + len(layout.groups)
    record_dtype = np.dtype(
        [
            ("key", "u8"),
            ("columns", "f8", (num_columns,)),
            ("label", "?"),
            ("copies", "u2", (len(sample_counts),)),
        ]
    )

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            records = np.empty(len(batch), record_dtype)
            records["key"], records["label"] = (
                batch["key"].to_numpy().view("u8"),
                batch["is_fraud"].to_numpy(),
            )
            records["columns"] = layout.packed(
                batch["inputs"].flatten().to_numpy().reshape(len(batch), -1)
            )
            records["copies"] = (
                batch["copies"].flatten().to_numpy().reshape(len(batch), -1)
            )
            yield pa.record_batch({"rows": [records.tobytes()]})

    def concat_batches(batches: Iterator[Any]) -> Iterator[Block]:
        return _joined(record_dtype, (batch.rows for batch in batches))

    keyed_df = df.select(
        xxhash64("transaction_id").alias("key"),
        inputs.alias("inputs"),
        "is_fraud",
        array(*sample_counts).alias("copies"),
    )
    return (
        keyed_df.repartition(num_partitions, "key")
        .mapInArrow(pack_batches, "rows binary")
        .rdd.mapPartitions(concat_batches)
    )


def _joined(record_dtype: np.dtype, batches: Iterable[bytes]) -> Iterator[Block]:
    """Concatenate batches of packed records into one block. Buffers grow in place to avoid a second copy in memory."""
    buffers = {name: bytearray() for name in record_dtype.names}
    for batch in batches:
        for name, buffer in buffers.items():
            buffer += np.frombuffer(batch, record_dtype)[name].tobytes()
    if any(buffers.values()):
        yield tuple(
            np.frombuffer(buffer, record_dtype[name])
            for name, buffer in buffers.items()
        )


def persist_blocks(blocks: RDD, checkpoint: bool = True) -> RDD:
    """Cache blocks on the next action. With `checkpoint`, a lost executor's blocks reload from the shared directory."""
    blocks.persist(StorageLevel.MEMORY_AND_DISK)
    if checkpoint:
        blocks.checkpoint()
    return blocks


def aggregate_blocks(
    blocks: RDD,
    map_func: Callable[[Any], dict[Hashable, Total]],
    combine_func: Callable[[Total, Total], Total] = np.add,
) -> dict[Hashable, Total]:
    """Aggregate named block statistics in one pass. Executors tree-reduce them; only the total reaches the driver."""

    def merge_totals(left: dict, right: dict) -> dict:
        return {name: combine_func(total, right[name]) for name, total in left.items()}

    def merge_in_order(indexed_partials: Iterator[tuple[int, dict]]) -> Iterator[dict]:
        if partials := [
            partial for _, partial in sorted(indexed_partials, key=itemgetter(0))
        ]:
            yield reduce(merge_totals, partials)

    totals = blocks.map(map_func)
    while (num_partitions := totals.getNumPartitions()) > 1:
        indexed_rdd = totals.mapPartitionsWithIndex(
            lambda index, partials: ((index, partial) for partial in partials)
        )
        shuffled_rdd = indexed_rdd.partitionBy(
            math.ceil(num_partitions / _REDUCE_FAN_IN),
            lambda index: index // _REDUCE_FAN_IN,
        )
        totals = shuffled_rdd.mapPartitions(merge_in_order)
    return totals.reduce(merge_totals)


def shuffle_blocks(
    blocks: RDD,
    split_func: Callable[[Any], Iterable[tuple[int, tuple]]],
    num_partitions: int,
) -> RDD[tuple[int, tuple]]:
    """Shuffle the (partition ID, arrays) pairs from `split_func` and concatenate each partition along the last axis."""

    def concat_partition(
        partition: Iterator[tuple[int, tuple]],
    ) -> Iterator[tuple[int, tuple]]:
        if chunks := list(partition):
            merged = chunks[0][0], tuple(
                np.concatenate(field_chunks, axis=-1)
                for field_chunks in zip(*(arrays for _, arrays in chunks))
            )
            # Release the chunks, which would otherwise stay in memory while the partition is processed.
            chunks.clear()
            yield merged

    return (
        blocks.flatMap(split_func)
        .partitionBy(num_partitions, int)
        .mapPartitions(concat_partition)
    )


def derive_salt(*components: object) -> np.uint64:
    """Derive a deterministic 64-bit salt from components such as a seed, a purpose label and a tree index."""
    return np.uint64(
        int.from_bytes(
            hashlib.blake2b(repr(components).encode(), digest_size=8).digest()
        )
    )


def mix_hashes(keys: np.ndarray, salts: np.ndarray | np.uint64) -> np.ndarray:
    """Mix keys and salts into pseudorandom bits with the SplitMix64 finalizer, so sampling needs no shared RNG."""
    bits = keys + salts
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        bits ^= bits >> np.uint64(shift)
        bits *= np.uint64(multiplier)
    return bits ^ bits >> np.uint64(31)


def hash_to_uniform(keys: np.ndarray, *salt_components: object) -> np.ndarray:
    """Hash each key to a uniformly distributed value in (0, 1]."""
    return (
        (mix_hashes(keys, derive_salt(*salt_components)) >> np.uint64(11)).view(
            np.int64
        )
        + 1
    ) * 2.0**-53
