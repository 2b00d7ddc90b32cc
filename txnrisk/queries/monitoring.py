"""Queries that monitor feature drift and measure live model performance from delayed labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from txnrisk.operators import drift, performance
from txnrisk.plans import monitoring
from txnrisk.queries.inputs import (
    create_workspace,
    materialize_features,
    table,
    transactions,
)


def _read_ledgers_and_bundles(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [
        table(spark, data_dir, name)
        for name in ("prediction_ledger", "label_ledger", "model_bundles")
    ]


def numeric_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the numeric features by population stability index (PSI) between the training and test periods."""
    psi_df = drift.population_stability(materialize_features(spark, data_dir))
    return drift.rank_by_drift(psi_df).select("feature", "edge_count", "psi", "rank_no")


def approx_numeric_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the population stability index of each numeric feature using approximate deciles."""
    return drift.population_stability(
        materialize_features(spark, data_dir), exact=False
    ).drop("edge_count")


def categorical_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift in the merchant category and customer state distributions between the training and test periods."""
    return drift.categorical_drift(transactions(spark, data_dir))


def drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: report drift for all 31 model features with an overall status, and write the report as JSON."""
    return monitoring.report_drift(
        materialize_features(spark, data_dir), create_workspace(spark, "drift")
    )


def labeled_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quality metrics for each served model version once it has received enough labels."""
    predictions, labels, bundles = _read_ledgers_and_bundles(spark, data_dir)
    return performance.labeled_performance(
        predictions, performance.labeled_predictions(predictions, labels, bundles)
    )


def retraining_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return retraining requests for manual approval, triggered by critical drift, a PR-AUC drop or a cost increase."""
    return monitoring.request_retraining(
        materialize_features(spark, data_dir),
        *_read_ledgers_and_bundles(spark, data_dir),
        create_workspace(spark, "retraining"),
    )
