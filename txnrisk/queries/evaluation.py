"""Queries that evaluate the candidate models in `backtest_scores` and `candidate_models`."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from txnrisk.models import calibration
from txnrisk.operators import metrics, policy
from txnrisk.operators.backtest import BY_MODEL, backtest, rule_scores
from txnrisk.operators.policy import POLICY_METRICS, THRESHOLD_COLUMNS
from txnrisk.operators.splits import filter_splits
from txnrisk.plans import selection
from txnrisk.queries.inputs import features, create_workspace, table
from txnrisk.runtime import materialize
from txnrisk.settings import DEFAULT_SETTINGS
from txnrisk.sources.reports import write_json

_MODEL_SPLIT_KEYS = ["model_name", "split_name"]
_RATE_COLUMNS = ("review_rate", "block_rate", "fraud_dollar_capture")
_BACKTEST_COLUMNS = (
    "model_name",
    "calibration_method",
    *THRESHOLD_COLUMNS,
    "pr_auc",
    "brier_score",
    "expected_calibration_error",
    *POLICY_METRICS,
)


def _read_backtest_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "backtest_scores")


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix, error rates and Brier score per model and split at a 0.30 alert threshold."""
    return metrics.classification_metrics(
        _read_backtest_scores(spark, data_dir), _MODEL_SPLIT_KEYS
    )


def ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact average precision and ROC AUC per model and split."""
    return metrics.ranking_metrics(
        _read_backtest_scores(spark, data_dir), _MODEL_SPLIT_KEYS
    )


def calibration_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the expected calibration error per model and split."""
    return metrics.calibration_error(
        _read_backtest_scores(spark, data_dir), _MODEL_SPLIT_KEYS
    )


def precision_recall_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's full precision-recall curve on the test split."""
    return metrics.precision_recall_curve(
        filter_splits(_read_backtest_scores(spark, data_dir), "test"), BY_MODEL
    )


def reliability_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model's predicted and observed fraud rates on the test split, in ten bins."""
    return metrics.reliability_table(
        filter_splits(_read_backtest_scores(spark, data_dir), "test"), BY_MODEL
    )


def policy_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cost, workload and captured dollars per model and split at thresholds 0.30 (review) and 0.75 (block)."""
    return policy.policy_cost(_read_backtest_scores(spark, data_dir), _MODEL_SPLIT_KEYS)


def threshold_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cost of every candidate threshold pair per model and write the grid as CSV."""
    return selection.report_threshold_grid(
        _read_backtest_scores(spark, data_dir), create_workspace(spark, "grid")
    )


def best_policy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each model's lowest-cost threshold pair under the review, block and capture constraints."""
    return selection.choose_thresholds(_read_backtest_scores(spark, data_dir))


def approx_threshold_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each model's best thresholds from approximate quantiles and return their exact metrics."""
    return selection.choose_thresholds_from_sketch(
        _read_backtest_scores(spark, data_dir)
    ).select(
        "model_name",
        col("size").alias("transactions"),
        "quantiles",
        *THRESHOLD_COLUMNS,
        *POLICY_METRICS,
    )


def policy_frontier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: find the lowest-cost feasible policy per model and review threshold, and report models with none."""
    frontier = selection.report_frontier(
        _read_backtest_scores(spark, data_dir), create_workspace(spark, "frontier")
    )
    return frontier.select(
        "model_name", "review_rank", *THRESHOLD_COLUMNS, "expected_cost", *_RATE_COLUMNS
    )


def promotion_gates(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the promotion gates that each challenger fails against the logistic regression baseline."""
    return selection.evaluate_promotion_gates(
        _read_backtest_scores(spark, data_dir)
    ).select(
        "model_name",
        "tune_pr_auc",
        "expected_cost",
        "feasible",
        "expected_calibration_error",
        "failed_gates",
        "accepted",
    )


def champion_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the champion model without using the test split, then evaluate it on that split."""
    return selection.select_champion(
        _read_backtest_scores(spark, data_dir),
        table(spark, data_dir, "candidate_models"),
    )


def selection_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: recompute the cost of each model's recorded thresholds and identify the resulting champion."""
    candidates = table(spark, data_dir, "candidate_models")
    return selection.audit_selection(
        _read_backtest_scores(spark, data_dir),
        candidates,
        create_workspace(spark, "audit"),
    ).select(
        "model_name",
        "on_grid",
        "tune_pr_auc",
        "expected_cost",
        *_RATE_COLUMNS,
        "feasible",
        "accepted",
        "is_champion",
    )


def _calibrate_test_scores(
    scores: DataFrame, calibrators: Mapping[str, calibration.Calibrator]
) -> DataFrame:
    """Save the calibrators in the format `calibration.from_record` reads, and apply them to the test split."""
    spark = scores.sparkSession
    records = {
        name: calibration.to_record(calibrator)
        for name, calibrator in calibrators.items()
    }
    write_json(
        spark, create_workspace(spark, "calibration").model("calibrators.json"), records
    )
    return calibration.with_probability(filter_splits(scores, "test"), calibrators)


def isotonic_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit isotonic regression on each model's calibration split and return calibrated test probabilities."""
    scores = _read_backtest_scores(spark, data_dir)
    calibrated = _calibrate_test_scores(
        scores, calibration.fit_isotonic(filter_splits(scores, "calibration"))
    )
    return calibrated.select("model_name", "transaction_id", "score", "probability")


def platt_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit Platt scaling on each model's calibration split and return test probabilities with the coefficients."""
    scores = _read_backtest_scores(spark, data_dir)
    calibrators = calibration.fit_platt(filter_splits(scores, "calibration"))
    coefficients = [
        calibration.lookup_by_model(
            {
                name: lit(getattr(calibrator, coef))
                for name, calibrator in calibrators.items()
            }
        ).alias(coef)
        for coef in ("slope", "intercept")
    ]
    calibrated = _calibrate_test_scores(scores, calibrators)
    return calibrated.select(
        "model_name", "transaction_id", "score", *coefficients, "probability"
    )


def calibrated_policy_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's test metrics and cost after calibration and threshold selection on earlier splits."""
    return backtest(_read_backtest_scores(spark, data_dir)).results.select(
        *_BACKTEST_COLUMNS
    )


def rules_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the same backtest on rule-based scores for `card_transactions`, as a baseline for trained models."""
    scores = rule_scores(
        features(spark, data_dir, since=DEFAULT_SETTINGS.splits.calibration)
    )
    return backtest(materialize(scores)).results.select(*_BACKTEST_COLUMNS)
