"""Readers for deliveries of raw card transaction CSV files, stored in a table or in a directory.

Spark's CSV reader assumes one column order for all files in a scan and cannot number records. These
readers parse each file using its own header and tag every record with its file name and record number.
"""

from __future__ import annotations

import codecs
import hashlib
import io
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import BinaryIO, Protocol

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_remove,
    col,
    get,
    inline_outer,
    lit,
    octet_length,
    posexplode,
    replace,
    sequence,
    sha2,
    split,
    struct,
    transform,
    url_decode,
)

from txnrisk.functions.numeric import nested_literal, let
from txnrisk.functions.text import split_csv_line
from txnrisk.runtime import (
    broadcast_if_small,
    materialize,
    register_pickle_by_value,
    repartition_if_small,
)
from txnrisk.schemas import RAW_COLUMNS
from txnrisk.sources.files import HadoopFileSystem

register_pickle_by_value(__name__)

# File contents above this size are repartitioned across tasks in blocks of lines.
LARGE_TEXT_BYTES = 4 << 20
BLOCK_LINES = 2000
# Files above this size are hashed as a stream instead of being loaded into memory.
LARGE_FILE_BYTES = 256 << 20
RANGE_BYTES = 32 << 20

_BYTE_RANGE_SCHEMA = "file_name string, start bigint, stop bigint"


class Delivery(Protocol):
    """A set of delivered files and their manifest. Files not listed in the manifest are ignored."""

    manifest: DataFrame

    def records(self) -> DataFrame:
        """Return `file_name`, a 1-based `record_no` and the expected columns as strings. Empty fields are null."""

    def digests(self) -> DataFrame:
        """Return `file_name`, `actual_sha256` and `file_bytes` for each file received."""


@dataclass(frozen=True)
class TableDelivery:
    """A delivery stored in a table with one (`file_name`, `file_text`) row per file."""

    files: DataFrame
    manifest: DataFrame

    def records(self) -> DataFrame:
        file_names_df = broadcast_if_small(self.manifest.select("file_name"))
        listed_files_df = repartition_if_small(self.files).join(
            file_names_df, "file_name", "left_semi"
        )
        is_large = octet_length("file_text") > LARGE_TEXT_BYTES
        large_file_blocks_df = _split_into_line_blocks(
            listed_files_df.filter(is_large)
        ).repartition("file_name", "records_before")
        blocks_df = _split_into_line_blocks(
            listed_files_df.filter(~is_large)
        ).unionByName(large_file_blocks_df)
        lines_df = blocks_df.select("*", posexplode("lines").alias("line_no", "line"))
        return _parse_records(lines_df, col("records_before") + col("line_no") + 1)

    def digests(self) -> DataFrame:
        return self.files.select("file_name", *_digest_columns(col("file_text")))


@dataclass(frozen=True)
class FolderDelivery:
    """A delivery stored as files directly under `folder`, opened by the names listed in the manifest."""

    folder: str
    manifest: DataFrame

    def records(self) -> DataFrame:
        """Read each file in fixed-size byte ranges, in two passes: count the lines, then emit numbered records.

        File contents are not persisted or shuffled between passes. The read fails if a file changes in between.
        """
        spark = self.manifest.sparkSession
        range_bytes = RANGE_BYTES
        folder_uri = HadoopFileSystem(spark).uri(self.folder)
        num_partitions = spark.sparkContext.defaultParallelism
        file_names_df = (
            self.manifest.select("file_name").distinct().repartition(num_partitions)
        )
        ranges_df = materialize(
            file_names_df.mapInArrow(
                lambda batches: _split_into_byte_ranges(
                    folder_uri, range_bytes, batches
                ),
                _BYTE_RANGE_SCHEMA,
            )
        )
        num_partitions = max(
            num_partitions,
            (ranges_df.agg(F.sum(col("stop") - col("start"))).first()[0] or 0)
            // (4 * range_bytes),
        )

        line_counts_df = ranges_df.repartition(num_partitions).mapInArrow(
            lambda batches: _count_lines(folder_uri, batches),
            f"{_BYTE_RANGE_SCHEMA}, lines bigint, header string",
        )
        file_window = Window.partitionBy("file_name").orderBy("start")
        line_offsets_df = materialize(
            line_counts_df.withColumn(
                "lines_before", F.sum("lines").over(file_window) - col("lines")
            )
        )
        blocks_df = line_offsets_df.repartition(num_partitions).mapInArrow(
            lambda batches: _read_lines(folder_uri, batches),
            "file_name string, header string, lines_before bigint, lines array<string>",
        )
        indexed_blocks_df = blocks_df.withColumn(
            "places", _header_column_indices(col("header"))
        )
        record_no = col("lines_before") + col("line_no")
        lines_df = indexed_blocks_df.select(
            "file_name",
            "places",
            "lines_before",
            posexplode("lines").alias("line_no", "line"),
        )
        return _parse_records(lines_df.filter(record_no > 0), record_no)

    def digests(self) -> DataFrame:
        files_df = self.manifest.sparkSession.read.format("binaryFile").load(
            self.folder
        )
        scanned_digests_df = materialize(
            files_df.filter(col("length") <= LARGE_FILE_BYTES).select(
                _decoded_file_name().alias("file_name"),
                *_digest_columns(col("content")),
            )
        )
        # The scan above skips large and empty files, so open the remaining files by name.
        remaining_df = self.manifest.select("file_name").join(
            scanned_digests_df, "file_name", "left_anti"
        )
        num_partitions = self.manifest.sparkSession.sparkContext.defaultParallelism
        folder_uri = HadoopFileSystem(self.manifest.sparkSession).uri(self.folder)
        streamed_digests_df = remaining_df.repartition(num_partitions).mapInArrow(
            lambda batches: _hash_files(folder_uri, batches), scanned_digests_df.schema
        )
        return scanned_digests_df.unionByName(streamed_digests_df)


def _decoded_file_name() -> Column:
    return url_decode(replace(col("_metadata.file_name"), lit("+"), lit("%2B")))


def _digest_columns(content: Column) -> list[Column]:
    return [
        sha2(content, 256).alias("actual_sha256"),
        octet_length(content).cast("bigint").alias("file_bytes"),
    ]


def _open_existing_files(
    folder_uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple[dict, BinaryIO]]:
    """Yield `(row, open file)` for each row whose `file_name` is a file in the directory."""
    for batch in batches:
        fs, root = pyarrow.fs.FileSystem.from_uri(
            folder_uri.replace("s3a://", "s3://", 1)
        )
        for row in batch.to_pylist():
            path = f"{root}/{row['file_name']}"
            # A file already split into byte ranges is known to have existed, so let the open fail if it is missing.
            if "start" in row or (
                "/" not in row["file_name"] and fs.get_file_info(path).is_file
            ):
                with io.BufferedReader(fs.open_input_file(path)) as file:
                    yield row, file


def _hash_files(
    folder_uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for row, file in _open_existing_files(folder_uri, batches):
        digest = hashlib.file_digest(file, "sha256").hexdigest()
        yield pa.RecordBatch.from_pylist(
            [row | {"actual_sha256": digest, "file_bytes": file.tell()}]
        )


def _split_into_byte_ranges(
    folder_uri: str, range_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for row, file in _open_existing_files(folder_uri, batches):
        if size := file.seek(0, io.SEEK_END):
            bounds = pairwise([*range(0, size, range_bytes), size])
            yield pa.RecordBatch.from_pylist(
                [row | {"start": start, "stop": stop} for start, stop in bounds]
            )


def _read_lines_in_range(file: BinaryIO, start: int, stop: int) -> list[bytes]:
    """Return the non-empty lines that begin in the byte range `[start, stop)`."""
    file.seek(max(start - 1, 0))
    if start:
        file.readline()
    data = file.read(max(stop - file.tell(), 0))
    if data and not data.endswith(b"\n"):
        data += file.readline()
    return list(
        filter(
            None, (data if start else data.removeprefix(codecs.BOM_UTF8)).splitlines()
        )
    )


def _count_lines(
    folder_uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for row, file in _open_existing_files(folder_uri, batches):
        first_lines = (
            lines[0]
            for offset in range(row["stop"])
            if (lines := _read_lines_in_range(file, offset, offset + 1))
        )
        header = next(first_lines, b"").decode(errors="replace")
        line_count = len(_read_lines_in_range(file, row["start"], row["stop"]))
        yield pa.RecordBatch.from_pylist(
            [row | {"lines": line_count, "header": header}]
        )


def _read_lines(
    folder_uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for row, file in _open_existing_files(folder_uri, batches):
        lines = [
            line.decode(errors="replace")
            for line in _read_lines_in_range(file, row["start"], row["stop"])
        ]
        if len(lines) != row["lines"]:
            raise OSError(f"{row['file_name']} changed while it was being read")
        for offset in range(0, len(lines), BLOCK_LINES):
            block = {
                "lines_before": row["lines_before"] + offset,
                "lines": lines[offset : offset + BLOCK_LINES],
            }
            yield pa.RecordBatch.from_pylist(
                [{"file_name": row["file_name"], "header": row["header"]} | block]
            )


def _header_column_indices(header: Column) -> Column:
    """Return the 0-based index of each expected column in a header line, or -1 if the column is missing."""

    def find_indices(header_names: Column) -> Column:
        expected_names = nested_literal(RAW_COLUMNS, "array<string>")
        return transform(
            expected_names,
            lambda name: (array_position(header_names, name) - 1).cast("int"),
        )

    return let(split_csv_line(header), find_indices)


def _split_into_line_blocks(files: DataFrame) -> DataFrame:
    """Split each file's data lines into blocks, each carrying the column indices from the file's header."""
    lines = col("all_lines")

    def build_block(offset: Column) -> Column:
        return struct(
            offset.alias("records_before"),
            F.slice(lines, offset + 2, BLOCK_LINES).alias("lines"),
        )

    text = replace("file_text", lit("\r"), lit("\n"))
    return (
        files.select(
            "file_name", array_remove(split(text, "\n"), "").alias("all_lines")
        )
        .select(
            "file_name",
            _header_column_indices(get(lines, 0)).alias("places"),
            transform(
                sequence(lit(0), F.size(lines), lit(BLOCK_LINES)), build_block
            ).alias("blocks"),
        )
        .select("file_name", "places", inline_outer("blocks"))
    )


def _parse_records(lines: DataFrame, record_no: Column) -> DataFrame:
    fields_df = lines.withColumns(
        {"record_no": record_no.cast("bigint"), "cells": split_csv_line(col("line"))}
    )
    column_exprs = (
        f"nullif(get(cells, get(places, {index})), '') AS `{name}`"
        for index, name in enumerate(RAW_COLUMNS)
    )
    return fields_df.selectExpr("file_name", "record_no", *column_exprs)
