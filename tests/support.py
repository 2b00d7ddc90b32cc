"""Helpers for building small test DataFrames and comparing results."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import replace
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from txnrisk.settings import QUICK_SETTINGS

TOLERANCE = 1e-9
SHORT_SEARCH_SETTINGS = replace(
    QUICK_SETTINGS, training=replace(QUICK_SETTINGS.training, search_rounds=(15, 55))
)


def make_arrow_table(records: list[dict], schema: str) -> pa.Table:
    return pa.Table.from_pylist(records, to_arrow_schema(StructType.fromDDL(schema)))


def make_df(spark: SparkSession, records: list[dict], schema: str) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(records, schema), schema)


def rows(df: DataFrame) -> list[dict]:
    """Collect rows as dictionaries, with timestamps as timezone-aware datetimes."""
    return df.toArrow().to_pylist()


def collect_by_key(result: DataFrame | list[dict], key: str = "transaction_id") -> dict:
    records = result if isinstance(result, list) else rows(result)
    by_key = {row[key]: row for row in records}
    assert len(by_key) == len(records), f"{key} repeats"
    return by_key


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                f"{path}/*.parquet" if path.is_dir() else str(path)
            ).create_view(path.stem)
        return pa.table(connection.sql(sql))


def run_queries(
    request: pytest.FixtureRequest, spark: SparkSession, data_dir: str
) -> dict[Callable, Future]:
    """Run the `query` of each selected test in a module concurrently, since no single query saturates all cores."""
    tests = [
        item
        for item in request.session.items
        if item.module is request.module and "query" in item.fixturenames
    ]
    with ThreadPoolExecutor(4) as pool:
        return {
            query: pool.submit(
                inheritable_thread_target(spark)(
                    lambda query_fn: query_fn(spark, data_dir).toArrow()
                ),
                query,
            )
            for query in reversed([item.callspec.params["query"] for item in tests])
        }


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    assert actual.column_names == expected.column_names
    assert_same_rows(actual.to_pylist(), expected.to_pylist())


def assert_same_rows(
    actual: DataFrame | list[dict], expected: list[dict], tolerance: float = TOLERANCE
) -> None:
    """Assert that rows match in any order on the columns in `expected`, comparing floats within `tolerance`."""
    actual = actual if isinstance(actual, list) else rows(actual)
    assert len(actual) == len(expected)
    columns = list(expected[0]) if expected else []
    float_columns = {
        name
        for name in columns
        if any(isinstance(row[name], float) for row in expected)
    }

    def sort_key(row: dict) -> tuple:
        exact_values = [
            str(row[name].timestamp() if hasattr(row[name], "timestamp") else row[name])
            for name in columns
            if name not in float_columns
        ]
        return exact_values, [
            round(row[name] or 0, 6) for name in columns if name in float_columns
        ]

    for actual_row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        mismatches = {
            name: (actual_row[name], expected_row[name])
            for name in columns
            if not _values_match(actual_row[name], expected_row[name], tolerance)
        }
        assert not mismatches, f"got, wanted: {mismatches} in {expected_row}"


def _values_match(actual: object, expected: object, tolerance: float) -> bool:
    if isinstance(actual, float) and expected is not None:
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance)
    return actual == expected


@contextmanager
def setting(spark: SparkSession, name: str, value: object) -> Iterator[None]:
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.unset(name)


def count_spark_jobs(spark: SparkSession, action: Callable[[], object]) -> int:
    """Return the number of Spark jobs triggered by calling `action`."""
    scheduler = spark.sparkContext._jsc.sc().dagScheduler()
    jobs_before = scheduler.numTotalJobs()
    action()
    return scheduler.numTotalJobs() - jobs_before


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def sum_scan_metric(df: DataFrame, metric: str) -> int:
    """Execute a shuffle-free plan and sum a metric over its Parquet scans, such as `numFiles` or `numOutputRows`."""
    df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = (leaves.apply(index) for index in range(leaves.size()))
    return sum(
        scan.metrics().apply(metric).value()
        for scan in scans
        if scan.nodeName().startswith("Scan parquet")
    )
