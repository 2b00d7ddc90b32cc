"""Helpers for reading input tables and creating output workspaces for queries."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from txnrisk import schemas
from txnrisk.models.bundle import Bundle, load_bundle
from txnrisk.operators.features import build_feature_table
from txnrisk.plans.features import build_features
from txnrisk.plans.workspace import Workspace
from txnrisk.runtime import new_work_dir

# Explicit schemas avoid a schema inference job on every read.
_SCHEMAS = {
    "source_files": "file_name string, file_text string",
    "source_manifest": schemas.MANIFEST_SCHEMA,
    "card_transactions": f"{schemas.TRANSACTION_SCHEMA}, is_fraud tinyint",
    "transaction_messages": schemas.MESSAGE_SCHEMA,
    "label_messages": schemas.MESSAGE_SCHEMA,
    "prediction_ledger": schemas.PREDICTION_SCHEMA,
    "label_ledger": schemas.LABEL_SCHEMA,
    "backtest_scores": schemas.SCORE_SCHEMA,
    "candidate_models": schemas.CANDIDATE_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    reader = spark.read.schema(_SCHEMAS[name]) if name in _SCHEMAS else spark.read
    return reader.parquet(table_path(data_dir, name))


def transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "card_transactions")


def features(
    spark: SparkSession, data_dir: str, since: datetime | None = None
) -> DataFrame:
    """Compute features for all transactions, or for those at or after `since`. Intended for single-pass use."""
    return build_feature_table(transactions(spark, data_dir), since=since)


def materialize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute features for all transactions and write them partitioned by date, for reuse across passes."""
    return build_features(
        transactions(spark, data_dir), create_workspace(spark, "features")
    )


def load_deployed_bundle(spark: SparkSession, data_dir: str) -> Bundle:
    return load_bundle(spark, table_path(data_dir, "model_bundles"))


def create_workspace(spark: SparkSession, purpose: str) -> Workspace:
    return Workspace(new_work_dir(spark, purpose))
