"""Run a micro-batch handler as a checkpointed streaming query."""

from __future__ import annotations

import math
import threading
import time
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, percentile_approx, unix_micros
from pyspark.sql.streaming import StreamingQuery

from txnrisk.functions.numeric import nested_literal, count_at_most
from txnrisk.runtime import (
    MAX_BROADCAST_ROWS,
    materialize,
    get_shared_dir,
    get_shuffle_partitions,
)
from txnrisk.sources.files import HadoopFileSystem, new_staging_path
from txnrisk.sources.reports import read_json, write_json
from txnrisk.sources.tables import AppendTable, microsecond_timestamps, write_parquet

BATCH_ROWS_CONF_KEY = "spark.txnrisk.batchRows"
DEFAULT_BATCH_ROWS = 20_000_000

# A state store may have thousands of partitions; coalesce so that a small batch does not write one file per partition.
_MIN_ROWS_PER_TASK = 2000
_AQE_CONF_KEY = "spark.sql.adaptive.enabled"
_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # With changelog checkpointing, a commit uploads only the changes from its batch.
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# IN filters with up to this many keys are pushed down per key, so Parquet can skip pages as well as row groups.
_PAGE_SKIPPING_CONF = {"spark.sql.parquet.pushdown.inFilterThreshold": "512"}
# Streaming rows are narrow, so the row limit is enough to bound an Arrow batch. With any lower byte limit, Spark
# measures the batch size after every row.
_ARROW_NO_BYTE_LIMIT_CONF = {
    "spark.sql.execution.arrow.maxBytesPerBatch": str(2**31 - 1)
}
_TRACK_STATE_ROWS_CONF_KEY = (
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows"
)
_QUERY_START_LOCK = threading.RLock()


@dataclass(frozen=True)
class Batch:
    """A batch of rows with its precomputed row count and the `first` and `last` values of the ordering column.

    `part` identifies the batch. It is stable across retries and differs between checkpoints, so that reprocessing a
    topic is not mistaken for a retry.
    """

    rows: DataFrame
    part: str
    size: int
    first: int
    last: int
    # Processing start time, in seconds since the epoch.
    started: float
    # Whether the batch belongs to the checkpoint's first micro-batch.
    is_opening: bool

    @property
    def is_small(self) -> bool:
        """Whether the batch is small enough to broadcast its IDs."""
        return self.size <= MAX_BROADCAST_ROWS


BatchHandler = Callable[[Batch], object]


def get_max_batch_rows(spark: SparkSession) -> int:
    """Return the approximate maximum number of rows per batch."""
    return int(spark.conf.get(BATCH_ROWS_CONF_KEY, str(DEFAULT_BATCH_ROWS)))


def start(
    source: DataFrame,
    handler: BatchHandler,
    checkpoint: str,
    interval: str | None = None,
    order_col: Column | None = None,
    cuts: Sequence[int] = (),
    is_stateful: bool = False,
) -> StreamingQuery:
    """Start a query that passes available rows to `handler` in bounded batches, every `interval` or else once.

    Batches are ordered by `order_col`, a BIGINT that defaults to the message arrival time. No table, directory or broker
    guarantees that order, so each micro-batch is split here, at boundaries shared by all its topics and partitions, and
    before each value in `cuts`. If `is_stateful` is set, the query keeps its state in RocksDB and runs in update mode.
    """
    spark, order_col = source.sparkSession, (
        unix_micros("received_at") if order_col is None else order_col
    )

    def process_micro_batch(df: DataFrame, batch_id: int) -> None:
        started_at = time.time()
        base_name = f"{get_writer_name(spark, checkpoint)}-{batch_id:010d}"
        # Set for the whole micro-batch, because a handler's writes may run concurrently.
        with microsecond_timestamps(spark), microsecond_timestamps(df.sparkSession):
            # State must be updated exactly once, even if a retry has nothing left to write.
            df = materialize(df) if is_stateful else df
            for batch_fields in _split_into_batches(
                df, order_col, cuts, base_name, f"{checkpoint}/bounds"
            ):
                with _tune_session_for_batch(
                    batch := Batch(*batch_fields, started_at, is_opening=batch_id == 0)
                ):
                    handler(batch)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        source.writeStream.outputMode("update" if is_stateful else "append")
        .foreachBatch(process_micro_batch)
        .trigger(**trigger)
    )
    # A query copies the session configuration when it starts.
    with _QUERY_START_LOCK, _settings(spark, _STATE_STORE_CONF if is_stateful else {}):
        return writer.start(checkpointLocation=checkpoint)


@contextmanager
def without_state_count(spark: SparkSession) -> Iterator[None]:
    """Disable the `numRowsTotal` metric for queries started in this context, saving an extra RocksDB read per key."""
    with _QUERY_START_LOCK, _settings(spark, {_TRACK_STATE_ROWS_CONF_KEY: "false"}):
        yield


def get_writer_name(spark: SparkSession, checkpoint: str) -> str | None:
    """Return the query ID that prefixes the part names written under a checkpoint, or None before its first use."""
    path = f"{checkpoint}/metadata"
    return (
        read_json(spark, path)["id"] if HadoopFileSystem(spark).exists(path) else None
    )


def make_append_handler(
    table: AppendTable, transform: Callable[[Batch], DataFrame]
) -> BatchHandler:
    """Return a handler that transforms each batch and appends it to `table` as a part."""
    return lambda batch: table.append(batch.part, lambda: transform(batch))


def _split_into_batches(
    df: DataFrame,
    order_col: Column,
    cuts: Sequence[int],
    base_name: str,
    bounds_dir: str,
) -> Iterator[tuple]:
    """Split a micro-batch, yielding each batch's rows, part name, row count, and min and max of `order_col`."""
    spark = df.sparkSession
    fs = HadoopFileSystem(df.sparkSession)
    agg_exprs = (count("*"), F.min(order_col), F.max(order_col))
    bounds_path = f"{bounds_dir}/{base_name}.json"
    row_count, min_order, max_order = df.agg(*agg_exprs).first()
    if not row_count:
        return
    if not fs.exists(bounds_path):
        # Persist the boundaries first: a retry must produce the same batches even if the configuration has changed.
        num_batches = math.ceil(row_count / get_max_batch_rows(spark))
        bounds = [cut for cut in cuts if min_order < cut <= max_order]
        if num_batches > 1:
            quantiles = percentile_approx(
                order_col,
                [i / num_batches for i in range(1, num_batches)],
                100 * num_batches + 10_000,
            )
            bounds += df.agg(quantiles).first()[0]
        write_json(spark, staging_path := new_staging_path(bounds_dir), sorted(bounds))
        fs.reveal(staging_path, bounds_path)
    if not (bounds := read_json(spark, bounds_path)):
        yield df.coalesce(
            row_count // _MIN_ROWS_PER_TASK + 2
        ), base_name, row_count, min_order, max_order
        return

    numbered_df = df.withColumn(
        "batch_no",
        count_at_most(nested_literal(bounds, "array<bigint>"), order_col, len(bounds)),
    )
    with fs.temporary_folder(get_shared_dir(spark)) as temp_dir:
        with _settings(spark, {_AQE_CONF_KEY: "true"}):
            write_parquet(
                numbered_df.hint("rebalance", "batch_no"), temp_dir, ["batch_no"]
            )
        staged_df = spark.read.schema(numbered_df.schema).parquet(temp_dir)
        for batch_no, *stats in sorted(
            staged_df.groupBy("batch_no").agg(*agg_exprs).collect()
        ):
            yield spark.read.schema(df.schema).parquet(
                f"{temp_dir}/batch_no={batch_no}"
            ), f"{base_name}.{batch_no:06d}", *stats


def _tune_session_for_batch(batch: Batch) -> AbstractContextManager:
    """Tune the stream's own session for a batch. Small batches run with at most one task per core and AQE disabled.

    A small batch needs no large shuffle, because stored state is filtered to the batch's keys before it is aggregated.
    """
    spark = batch.rows.sparkSession
    num_partitions = min(
        get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism
    )
    small_batch_conf = {
        _AQE_CONF_KEY: "false",
        "spark.sql.shuffle.partitions": str(num_partitions),
        **_PAGE_SKIPPING_CONF,
    }
    return _settings(
        spark,
        (
            small_batch_conf
            if batch.is_small
            else {_AQE_CONF_KEY: "true", **_ARROW_NO_BYTE_LIMIT_CONF}
        ),
    )


@contextmanager
def _settings(spark: SparkSession, overrides: Mapping[str, str]) -> Iterator[None]:
    previous_conf = {key: spark.conf.get(key, None) for key in overrides}
    for key, value in overrides.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
