"""Readers and writers for reports: JSON documents and CSV tables with headers."""

from __future__ import annotations

import json
from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from txnrisk.functions.strict_json import serialize
from txnrisk.runtime import collect_bounded
from txnrisk.sources.files import HadoopFileSystem
from txnrisk.sources.tables import write_new_version, get_latest_version_path

# Use standard quoting and disable whitespace trimming, so that strings survive a round trip.
_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def records(summary_df: DataFrame) -> list[dict[str, Any]]:
    """Collect a small summary as JSON-serializable dictionaries, with timestamps in UTC."""
    return [
        json.loads(row[0])
        for row in collect_bounded(summary_df.select(serialize("*")), "report rows")
    ]


def to_json(document: Any) -> str:
    return json.dumps(
        document, indent=2, ensure_ascii=False, default=datetime.isoformat
    )


def write_json(spark: SparkSession, path: str, document: Any) -> None:
    HadoopFileSystem(spark).write_text(path, to_json(document) + "\n")


def read_json(spark: SparkSession, path: str) -> Any:
    return json.loads(HadoopFileSystem(spark).read_text(path))


def write_csv(df: DataFrame, path: str, one_file_per: str | None = None) -> None:
    """Replace the CSV report at `path`, optionally partitioned into one file per value of column `one_file_per`."""
    writer = (
        df.repartition(one_file_per).write.partitionBy(one_file_per)
        if one_file_per
        else df.write
    )
    write_new_version(df.sparkSession, path, writer.options(**_CSV_OPTIONS).csv)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the latest version of a report written by `write_csv`."""
    # With a `nullValue` that never occurs, an unquoted empty field is null and a quoted one is an empty string.
    reader = spark.read.schema(schema).options(
        **_CSV_OPTIONS, multiLine="true", nullValue="\0"
    )
    return reader.csv(get_latest_version_path(spark, path)).select(*schema.names)
