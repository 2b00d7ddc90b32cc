"""Build and incrementally extend the feature table.

Each table version has one directory for the initial build and one for each increment. Within a directory, rows are
partitioned by month and sorted by time, so a filter on `event_timestamp` reads only the matching period.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    floor,
    lit,
    trunc,
    unix_micros,
)

from txnrisk.errors import SettingsError
from txnrisk.functions.clock import DAY
from txnrisk.operators.features import build_feature_table
from txnrisk.plans.workspace import Workspace
from txnrisk.runtime import materialize
from txnrisk.settings import DEFAULT_SETTINGS, Settings
from txnrisk.sources.files import HadoopFileSystem, new_staging_path
from txnrisk.sources.reports import read_json, write_json
from txnrisk.sources.tables import (
    write_new_version,
    get_latest_version_path,
    read_table,
    write_parquet,
)

_BUILD_METADATA_FILE = "_built_with.json"


def build_features(
    transactions: DataFrame, workspace: Workspace, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Rebuild the feature table from all `transactions`."""
    spark = transactions.sparkSession
    features = build_feature_table(transactions, settings.label_delay_days)

    def write_version(version_path: str) -> None:
        _write_partitioned_by_month(features, f"{version_path}/addition=0")
        write_json(
            spark,
            f"{version_path}/{_BUILD_METADATA_FILE}",
            {"label_delay_days": settings.label_delay_days},
        )

    write_new_version(spark, workspace.features, write_version)
    return read_table(spark, workspace.features)


def extend_features(
    transactions: DataFrame,
    since: datetime,
    workspace: Workspace,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Append features for missing transactions at or after `since`, and return the table's rows for that period.

    `transactions` must contain the full history, but of the rows before `since`, only the last 30 days are sorted. The
    append is atomic and never modifies existing rows. The label delay must match the one the table was built
    with.
    """
    spark = transactions.sparkSession
    fs = HadoopFileSystem(transactions.sparkSession)
    version_path = get_latest_version_path(spark, workspace.features)
    if not fs.exists(f"{version_path}/{_BUILD_METADATA_FILE}"):
        raise SettingsError(
            f"there is no feature table to extend at {workspace.features}; build one first"
        )
    if (
        delay_days := read_json(spark, f"{version_path}/{_BUILD_METADATA_FILE}")[
            "label_delay_days"
        ]
    ) != settings.label_delay_days:
        raise SettingsError(
            f"the feature table has a label delay of {delay_days:g} days, not {settings.label_delay_days:g}"
        )

    in_period = col("event_timestamp") >= lit(since)
    target_path = f"{version_path}/addition={len(fs.names(version_path, 'addition=*'))}"
    existing_features = read_table(spark, workspace.features).filter(in_period)
    expected_ids = transactions.filter(in_period).select("transaction_id")
    missing_ids = materialize(
        expected_ids.join(existing_features, "transaction_id", "left_anti")
    )
    if not missing_ids.isEmpty():
        new_features = build_feature_table(transactions, delay_days, since)
        if not existing_features.isEmpty():
            new_features = new_features.join(missing_ids, "transaction_id", "left_semi")
        _write_partitioned_by_month(
            new_features, staging_path := new_staging_path(version_path)
        )
        fs.reveal(staging_path, target_path)
    return read_table(spark, workspace.features).filter(in_period)


def _write_partitioned_by_month(features: DataFrame, path: str) -> None:
    event_date = date_from_unix_date(
        floor(unix_micros("event_timestamp") / DAY).cast("int")
    )
    by_month = features.withColumn("month", trunc(event_date, "month")).hint(
        "rebalance", "month"
    )
    write_parquet(
        by_month.sortWithinPartitions("month", "event_timestamp"), path, ["month"]
    )
    if not HadoopFileSystem(features.sparkSession).names(path, "month=*"):
        # An empty partitioned write produces no data files, so write an empty one for readers to infer the schema.
        write_parquet(features.limit(0), path)
