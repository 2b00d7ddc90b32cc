"""Read, replace and append to Parquet tables without ever deleting stored data.

Each write goes to a hidden staging directory that is renamed on completion, so readers never see
partial output and a failed run leaves the table unchanged. Like Spark's streaming checkpoints, this
requires a file system with atomic renames.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import cached_property
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import inline
from pyspark.sql.pandas.types import from_arrow_schema

from txnrisk.functions.numeric import nested_literal
from txnrisk.runtime import get_shared_dir
from txnrisk.sources.files import HadoopFileSystem, new_staging_path

SORTED_GROUP_ROWS = 16_384
SORTED_PAGE_ROWS = 128
PACKED_TASK_ROWS = 12_000

_VERSION_GLOB = "v" + "[0-9]" * 5 + "*[0-9]"
_TIMESTAMP_TYPE = "spark.sql.parquet.outputTimestampType"
# These columns have high cardinality. Parquet would build a dictionary for them in every file, then discard it.
_DISABLE_DICTIONARY_OPTIONS = {
    f"parquet.enable.dictionary#{name}": "false"
    for name in (
        "transaction_id",
        "message_id",
        "message_key",
        "outbox_id",
        "payload",
        "payload_json",
    )
}


def _parse_version_number(name: str) -> int:
    return int(name[1:])


def list_versions(spark: SparkSession, path: str) -> list[str]:
    """Return a table's version directories, oldest first."""
    return [
        f"{path}/{name}"
        for name in sorted(
            HadoopFileSystem(spark).names(path, _VERSION_GLOB),
            key=_parse_version_number,
        )
    ]


def get_latest_version_path(spark: SparkSession, path: str) -> str:
    """Return the directory of a table's latest version, or `path` itself if the table is unversioned."""
    return [path, *list_versions(spark, path)][-1]


def write_new_version(
    spark: SparkSession, path: str, write_fn: Callable[[str], None]
) -> str:
    """Call `write_fn` on a staging directory, then commit that directory as the latest version under `path`."""
    fs = HadoopFileSystem(spark)
    staging_path = new_staging_path(path)
    write_fn(staging_path)
    latest_version = max(
        map(_parse_version_number, fs.names(path, _VERSION_GLOB)), default=0
    )
    target_path = f"{path}/v{latest_version + 1:06d}"
    fs.reveal(staging_path, target_path)
    return target_path


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet file or directory, or the latest version of a table written by this library."""
    version_path = get_latest_version_path(spark, path)
    # Subdirectories of a version only organize its files and must not be inferred as partition columns.
    return spark.read.parquet(version_path, recursiveFileLookup=version_path != path)


def stream_table(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a Parquet file or a growing directory as a stream."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    if HadoopFileSystem(spark).is_file(path):
        # The file source only accepts directories and globs, so match a single file with a glob.
        path = f"{path[:-1]}[{path[-1]}]"
    return reader.parquet(path)


@contextmanager
def microsecond_timestamps(spark: SparkSession) -> Iterator[None]:
    """Write Parquet timestamps as microseconds. Spark's legacy INT96 default has no statistics for data skipping."""
    is_legacy = spark.conf.get(_TIMESTAMP_TYPE) == "INT96"
    if is_legacy:
        spark.conf.set(_TIMESTAMP_TYPE, "TIMESTAMP_MICROS")
    try:
        yield
    finally:
        if is_legacy:
            spark.conf.set(_TIMESTAMP_TYPE, "INT96")


def write_parquet(rows: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Append zstd-compressed Parquet files to a directory."""
    with microsecond_timestamps(rows.sparkSession):
        writer = rows.write.options(**_DISABLE_DICTIONARY_OPTIONS)
        writer.parquet(
            path, mode="append", partitionBy=list(partition_by), compression="zstd"
        )


def write_sorted(
    rows: DataFrame,
    path: str,
    sort_cols: Sequence[Column | str],
    key: str | None = None,
) -> None:
    """Write sorted partitions in small row groups, which scans can skip using min/max and `key` Bloom filters."""
    options = {
        "parquet.block.row.count.limit": SORTED_GROUP_ROWS,
        "parquet.page.row.count.limit": SORTED_PAGE_ROWS,
    }
    if key:
        bloom_options = {
            "enabled": "true",
            "expected.ndv": SORTED_GROUP_ROWS,
            "fpp": 0.0001,
        }
        options |= {
            f"parquet.bloom.filter.{name}#{key}": value
            for name, value in bloom_options.items()
        }
    with microsecond_timestamps(rows.sparkSession):
        rows.sortWithinPartitions(*sort_cols).write.options(**options).parquet(
            path, compression="zstd"
        )


def replace_table(rows: DataFrame, path: str) -> DataFrame:
    """Write `rows` as a new version of the table at `path`, and return that version read back from storage."""
    spark = rows.sparkSession
    version_path = write_new_version(
        spark, path, lambda staging_path: write_parquet(rows, staging_path)
    )
    return spark.read.schema(rows.schema).parquet(version_path)


def stage_to_scratch_table(rows: DataFrame) -> DataFrame:
    """Truncate lineage by writing to a scratch table. Suited to wide rows that later passes only partly read."""
    spark = rows.sparkSession
    scratch_dir = HadoopFileSystem(spark).make_scratch_folder(get_shared_dir(spark))
    write_parquet(rows, scratch_dir)
    return spark.read.schema(rows.schema).parquet(scratch_dir)


@contextmanager
def temporary_table(rows: DataFrame) -> Iterator[DataFrame]:
    """Like `stage_to_scratch_table`, but deletes the files on exit. Intended for long-running jobs."""
    spark = rows.sparkSession
    with HadoopFileSystem(spark).temporary_folder(get_shared_dir(spark)) as temp_dir:
        write_parquet(rows, temp_dir)
        yield spark.read.schema(rows.schema).parquet(temp_dir)


def create_local_dataframe(
    spark: SparkSession, records: Sequence[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Create a DataFrame from a few records, such as fitted settings, embedded as literals in the query plan."""
    df = spark.range(0, 1, 1, 1).select(
        inline(nested_literal(list(records), f"array<struct<{schema}>>"))
    )
    return df if records else df.limit(0)


def create_dataframe_from_arrow(spark: SparkSession, table: pa.Table) -> DataFrame:
    """Convert an Arrow table, such as a fitted model, to a DataFrame. Each task deserializes one bounded batch.

    `createDataFrame` would embed the rows in the query plan, where the driver JVM allocates an object per value.
    """
    schema = table.schema.remove_metadata()
    serialized_batches = [
        (batch.serialize().to_pybytes(),)
        for batch in table.to_batches(PACKED_TASK_ROWS)
    ]

    def deserialize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from (
                pa.ipc.read_record_batch(buffer, schema)
                for buffer in batch["rows"].to_pylist()
            )

    batches_rdd = spark.sparkContext.parallelize(
        serialized_batches, max(len(serialized_batches), 1)
    )
    return spark.createDataFrame(batches_rdd, "rows binary").mapInArrow(
        deserialize_batches, from_arrow_schema(schema)
    )


def scan(spark: SparkSession, paths: Sequence[str], schema: str) -> DataFrame:
    """Read the Parquet files under `paths`, or return an empty DataFrame if no paths are given."""
    return (
        spark.read.schema(schema).parquet(*paths)
        if paths
        else create_local_dataframe(spark, [], schema)
    )


def get_writer_name_from_part(part: str) -> str:
    """Return the writer prefix of a part name. The suffix after the last dash increases with each part it writes."""
    return part.rpartition("-")[0] or part


class AppendTable:
    """An append-only Parquet table made of named parts, each written at most once.

    Naming a part after its micro-batch makes batch retries idempotent. The table may start from
    a `seed` table, which is read in place and never modified; columns missing from the seed are null.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, seed: str | None = None
    ) -> None:
        self.spark = spark
        self.path = path
        self.name = path.rpartition("/")[2]
        self.schema = schema
        self._seeds = [get_latest_version_path(spark, seed)] if seed else []
        self._files = HadoopFileSystem(spark)

    def parts(self) -> list[str]:
        return [
            name.removeprefix("part=")
            for name in self._files.names(self.path, "part=*")
        ]

    def has_seed(self) -> bool:
        return bool(self._seeds)

    def is_blank(self) -> bool:
        """Return whether the table has no seed and no parts, in which case the first batch can skip its lookups."""
        return not self._seeds and not self.parts()

    def read(self) -> DataFrame:
        """Read a snapshot of the seed and the current parts. Parts appended later do not affect the result."""
        return self.read_seed().unionByName(self.read_added())

    def read_seed(self) -> DataFrame:
        return scan(self.spark, self._seeds, self.schema)

    def read_added(self) -> DataFrame:
        return self.read_parts(self.parts())

    def read_parts(
        self, parts: Sequence[str], spark: SparkSession | None = None
    ) -> DataFrame:
        return scan(
            spark or self.spark, [self.folder(part) for part in parts], self.schema
        )

    def stream_added(self) -> DataFrame:
        """Stream all existing and future parts."""
        self._files.make_folder(self.path)
        return stream_table(self.spark, self.path, self.schema)

    def stream(self) -> DataFrame:
        """Stream the seed and all existing and future parts."""
        stream_df = self.stream_added()
        for seed_path in self._seeds:
            stream_df = stream_df.unionByName(
                stream_table(self.spark, seed_path, self.schema)
            )
        return stream_df

    def append(self, part: str, build_df: Callable[[], DataFrame]) -> DataFrame:
        """Write the result of `build_df` as `part` unless that part already exists, and return the stored part."""
        if not self._files.exists(self.folder(part)):
            cast_exprs = (
                f"CAST({name} AS {dtype}) AS {name}" for name, dtype in self._columns
            )
            staging_path = new_staging_path(self.path)
            write_parquet(build_df().selectExpr(*cast_exprs), staging_path)
            self._files.reveal(staging_path, self.folder(part))
        return self.read_parts([part])

    @cached_property
    def _columns(self) -> list[tuple[str, str]]:
        return self.read_parts([]).dtypes

    def folder(self, part: str) -> str:
        return f"{self.path}/part={part}"
