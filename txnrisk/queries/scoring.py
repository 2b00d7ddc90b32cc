"""Queries that score and explain `card_transactions` using rules or the deployed bundle in `model_bundles`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from txnrisk.functions import risk
from txnrisk.operators import attribution
from txnrisk.operators.scoring import DECISION_COLUMNS, score_by_rules
from txnrisk.operators.splits import in_splits
from txnrisk.plans import scoring
from txnrisk.queries.inputs import load_deployed_bundle, features, create_workspace
from txnrisk.settings import DEFAULT_SETTINGS


def _compute_test_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return features(spark, data_dir, since=DEFAULT_SETTINGS.splits.test).filter(
        in_splits("test")
    )


def rule_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approve, review or block each transaction by its rule score, with reason codes. Requires no trained model."""
    return score_by_rules(features(spark, data_dir)).select(
        "transaction_id", "rule_score", *DECISION_COLUMNS
    )


def reason_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return up to four reason codes per transaction, strongest first, regardless of its decision."""
    return features(spark, data_dir).select(
        "transaction_id", risk.reason_codes().alias("reason_codes")
    )


def batch_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: write the deployed bundle's probability, decision and reason codes per transaction, and read the table back."""
    bundle = load_deployed_bundle(spark, data_dir)
    return scoring.score_table(
        features(spark, data_dir), bundle, create_workspace(spark, "scoring")
    )


def explain_champion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: rank the deployed forest's 20 most important inputs on the test split by exact Shapley values."""
    bundle = load_deployed_bundle(spark, data_dir)
    return scoring.explain_bundle(
        _compute_test_features(spark, data_dir),
        bundle,
        create_workspace(spark, "explanation"),
    )


def local_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten Shapley contributions for the highest-risk transaction in the test split."""
    return attribution.explain_riskiest(
        _compute_test_features(spark, data_dir), load_deployed_bundle(spark, data_dir)
    ).select(
        "input_name",
        "transaction_id",
        "raw_score",
        "rank_no",
        "input_value",
        "shap_value",
    )


def alert_attributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten Shapley contributions for each reviewed or blocked transaction."""
    return attribution.explain_alerts(
        features(spark, data_dir), load_deployed_bundle(spark, data_dir)
    )


def segment_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: report the deployed bundle's test metrics by category, state, amount and time of day, and write them as CSV."""
    bundle = load_deployed_bundle(spark, data_dir)
    return scoring.report_segments(
        _compute_test_features(spark, data_dir),
        bundle,
        create_workspace(spark, "segments"),
    )
