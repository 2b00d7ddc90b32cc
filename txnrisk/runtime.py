"""Spark session helpers: shared scratch directories, checkpointing and bounded collects."""

from __future__ import annotations

import sys
import tempfile
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from functools import partial, reduce
from typing import TypeVar

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import broadcast

from txnrisk.errors import SettingsError, TooManyRowsError

Item = TypeVar("Item")
Result = TypeVar("Result")

# Only narrow tables are broadcast (IDs, or a short array per group), so a row limit also bounds their size in bytes.
MAX_BROADCAST_ROWS = 200_000
MAX_COLLECT_ROWS = 100_000
MAX_CONCURRENT_JOBS = 10
ROW_GROUP_BYTES = 64 << 20

# None of these settings affects results.
SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.session.timeZone": "UTC",
    # Streaming jobs checkpoint in every micro-batch; have Spark delete those files once they are unreferenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # One micro-batch generates more classes than the default codegen cache holds, and artifact isolation
    # would prevent sessions from sharing them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def session_builder(app_name: str = "txnrisk") -> SparkSession.Builder:
    """Return a session builder with the recommended settings. Master and resources come from `spark-submit`."""
    return SparkSession.builder.appName(app_name).config(map=SESSION_SETTINGS)


def get_shared_dir(spark: SparkSession) -> str:
    """The folder every executor can reach, named by `spark.checkpoint.dir`.

    Only a single-machine session may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not shared_dir:
        if sc.master.partition("[")[0] != "local":
            raise SettingsError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="txnrisk-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def new_work_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark).rstrip('/')}/txnrisk/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared directory, so that it survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def with_optimizer_barrier(df: DataFrame, *columns: str) -> DataFrame:
    """Pass expensive columns through a one-row generator, so Spark does not inline them into downstream filters.

    If no `columns` are given, all columns pass through it. Codegen then also starts a new method here,
    which keeps long chains of row-wise expressions small enough for the JVM to compile.
    """
    if not columns:
        return df.selectExpr("inline(array(struct(*)))")
    column_list = ", ".join(f"`{name}`" for name in columns)
    return df.selectExpr(
        f"* EXCEPT ({column_list})", f"inline(array(struct({column_list})))"
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def is_small(df: DataFrame) -> bool:
    """Return whether a DataFrame is small enough to broadcast. Runs a count, so pass stored or materialized data."""
    return df.count() <= MAX_BROADCAST_ROWS


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if the DataFrame is small. Larger ones use a shuffle join, where AQE handles skew."""
    return broadcast(df) if is_small(df) else df


def collect_bounded(
    df: DataFrame, description: str, limit: int = MAX_COLLECT_ROWS
) -> list[Row]:
    """Collect all rows to the driver, raising `TooManyRowsError` if there are more than `limit`."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise TooManyRowsError(f"more than {limit:,} {description}")
    return rows


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's initial number of shuffle partitions."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a scan that may have fewer row groups than cores, to parallelize expensive downstream work."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    estimated_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return (
        df.repartition(num_cores)
        if estimated_bytes < num_cores * ROW_GROUP_BYTES
        else df
    )


def map_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run one Spark job per item using `run_concurrently`."""
    return run_concurrently(spark, *(partial(job, item) for item in items))


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Result]) -> list[Result]:
    """Run independent Spark jobs concurrently to share the cores. All jobs finish before any error is raised."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]


def register_pickle_by_value(module_name: str) -> None:
    """Pickle a module's functions by value, so executors do not need this package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
