"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager
from typing import Any, TypeVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat,
    lit,
    octet_length,
    sha2,
    struct,
    substring,
    unhex,
    zeroifnull,
)

from txnrisk.sources import tables

Built = TypeVar("Built")

BROADCAST_BYTES = 16 << 20
ARROW_BATCH_BYTES = 4 << 20

_ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def text_or_empty() -> Column:
    return coalesce(col("text"), lit(""))


def digest(value: Column) -> Column:
    """Return a 16-byte hash of a string or binary column, for use as a join key."""
    return unhex(substring(sha2(value, 256), 1, 32))


def document_key() -> Column:
    """Return a non-null join key that two rows share only if both their id and their text are equal."""
    return digest(
        concat(
            coalesce(col("doc_id").cast("string"), lit("")), lit(":"), text_or_empty()
        )
    )


def pack_with_doc_key(docs: DataFrame) -> DataFrame:
    """Pack each document into a `row` struct alongside its `doc_key`, to avoid column name collisions in joins."""
    return docs.select(document_key().alias("doc_key"), struct("*").alias("row"))


@contextmanager
def session_setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily override a Spark config value for the jobs that run inside the block."""
    previous_value = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, previous_value)


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to the shared directory so that it survives executor loss, and clean up its shuffle files."""
    with session_setting(df.sparkSession, _SHUFFLE_CLEANUP_SETTING, "true"):
        return tables.stage_to_scratch_table(df)


def fits_broadcast(df: DataFrame) -> bool:
    """Check whether a materialized DataFrame of numeric, string and binary columns fits within `BROADCAST_BYTES`."""
    variable_sizes = [
        zeroifnull(octet_length(name))
        for name, dtype in df.dtypes
        if dtype in ("string", "binary")
    ]
    row_bytes = sum(variable_sizes, lit(8 + 8 * len(df.columns)).cast("long"))
    return (df.agg(F.sum(row_bytes)).first()[0] or 0) <= BROADCAST_BYTES


def broadcast_if_fits(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if the measured size allows it. Larger tables use a shuffle join, which splits skewed keys."""
    return broadcast(df) if fits_broadcast(df) else df


def limit_arrow_batch_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Cap the Arrow batch size for jobs inside the block, since intermediate arrays are many times larger."""
    current_limit = spark._jsparkSession.sessionState().conf().arrowMaxBytesPerBatch()
    return session_setting(
        spark, _ARROW_BATCH_SETTING, str(min(current_limit, ARROW_BATCH_BYTES))
    )


def cache_per_worker(
    spark: SparkSession, factory: Callable[[Any], Built], source: Any
) -> Callable[[], Built]:
    """Return a getter that calls `factory(source)` once per Python worker and reuses the instance across tasks."""
    broadcast_state = spark.sparkContext.broadcast({"source": source})

    def get_or_create() -> Built:
        if "built" not in broadcast_state.value:
            broadcast_state.value["built"] = factory(broadcast_state.value["source"])
        return broadcast_state.value["built"]

    return get_or_create


def let_sql(body: str, **bindings: str) -> str:
    """Wrap the SQL expression `body` in let-bindings that are each evaluated once.

    A binding may reference earlier ones, and shadows any column with the same name.
    """
    for name, expr in reversed(bindings.items()):
        body = f"transform(array({expr}), {name} -> {body})[0]"
    return body
