"""Evaluation metrics for fraud scores.

Every operator takes rows with `score` and a 0/1 `is_fraud`, drops rows where either is null, and
computes metrics per `by` group, so a single job covers all models, splits or segments.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, try_divide, when

from txnrisk.functions.numeric import probability_bin, safe_divide
from txnrisk.operators.ordered import plan_slices, sum_before, with_window_measures
from txnrisk.runtime import broadcast_if_small, materialize
from txnrisk.settings import DEFAULT_SETTINGS

CONFUSION_METRICS = (
    "true_positives",
    "true_negatives",
    "false_positives",
    "false_negatives",
    "precision",
    "recall",
    "f1",
    "false_positive_rate",
    "false_negative_rate",
    "brier_score",
)
QUALITY_METRICS = (
    *CONFUSION_METRICS,
    "pr_auc",
    "roc_auc",
    "expected_calibration_error",
)
CALIBRATION_BINS = 10


def drop_incomplete_scores(scores: DataFrame) -> DataFrame:
    return scores.filter(col("score").isNotNull() & col("is_fraud").isNotNull())


def classification_metrics(
    scores: DataFrame,
    by: Sequence[str],
    alert_threshold: float = DEFAULT_SETTINGS.thresholds.review,
) -> DataFrame:
    """Compute confusion counts, error rates and Brier score. Scores at or above `alert_threshold` are alerts."""
    return (
        _to_label_counts(scores)
        .groupBy(*by)
        .agg(*_confusion_aggregates(lit(alert_threshold)))
    )


def calibration_error(scores: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the expected calibration error (ECE) over ten left-closed score bins."""
    return (
        _with_calibration_bin(_to_label_counts(scores))
        .groupBy(*by)
        .agg(count("*").alias("transactions"), _calibration_error_aggregate())
    )


def ranking_metrics(scores: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute exact step-wise average precision (`pr_auc`) and ROC AUC, where tied pairs count as half.

    Results differ from MLlib's evaluator, which bins scores and interpolates precision.
    """
    return (
        _cumulative_counts(scores, by)
        .groupBy(*by)
        .agg(*_support_aggregates(), *_ranking_aggregates())
    )


def quality_metrics(
    scores: DataFrame, by: Sequence[str], alert_threshold: Column | float
) -> DataFrame:
    """Compute row counts, fraud counts and all `QUALITY_METRICS`. The threshold may be one of the `by` columns."""
    aggregates = [
        *_support_aggregates(),
        *_confusion_aggregates(lit(alert_threshold)),
        *_ranking_aggregates(),
        _calibration_error_aggregate(),
    ]
    return (
        _with_calibration_bin(_cumulative_counts(scores, by))
        .groupBy(*by)
        .agg(*aggregates)
    )


def precision_recall_curve(scores: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute alerts, true positives, precision and recall at every distinct score."""
    fraud_totals = (
        drop_incomplete_scores(scores)
        .groupBy(*by)
        .agg(F.sum("is_fraud").alias("all_frauds"))
    )
    true_positives = col("caught")
    return (
        _cumulative_counts(scores, by)
        .join(broadcast_if_small(materialize(fraud_totals)), list(by))
        .select(
            *by,
            "score",
            "alerts",
            true_positives.alias("true_positives"),
            (true_positives / col("alerts")).alias("precision"),
            try_divide(true_positives, "all_frauds").alias("recall"),
        )
    )


def reliability_table(scores: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compare predicted and observed fraud rates in ten right-closed score bins."""
    bin_no = probability_bin(col("score"), CALIBRATION_BINS, upper_inclusive=True)
    return (
        drop_incomplete_scores(scores)
        .groupBy(*by, bin_no.alias("bin_no"))
        .agg(
            count("*").alias("transactions"),
            avg("score").alias("mean_score"),
            avg("is_fraud").alias("observed_rate"),
        )
    )


def count_labels_by_score(scores: DataFrame, by: Sequence[str]) -> DataFrame:
    """Count `positives` and `negatives` per group and distinct score."""
    totals = (F.sum(name).alias(name) for name in ("positives", "negatives"))
    return _to_label_counts(scores).groupBy(*by, "score").agg(*totals)


def _to_label_counts(scores: DataFrame) -> DataFrame:
    """Convert each label to the `positives` and `negatives` counts that the aggregates below expect."""
    label = col("is_fraud").cast("bigint")
    return drop_incomplete_scores(scores).withColumns(
        {"positives": label, "negatives": 1 - label}
    )


def _cumulative_counts(scores: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return label counts per score, with cumulative `alerts` and true positives (`caught`) at or above it."""
    descending_key = {"falling": -col("score")}
    slice_plan = plan_slices(
        drop_incomplete_scores(scores).withColumns(descending_key), by, ["falling"]
    )
    running_sums = {
        "positives_above": sum_before("positives"),
        "negatives_above": sum_before("negatives"),
    }
    true_positives = col("positives_above") + col("positives")
    return with_window_measures(
        count_labels_by_score(scores, by).withColumns(descending_key),
        slice_plan,
        running_sums,
    ).withColumns(
        {
            "caught": true_positives,
            "alerts": true_positives + col("negatives_above") + col("negatives"),
        }
    )


def _support_aggregates() -> list[Column]:
    return [
        (F.sum("positives") + F.sum("negatives")).alias("transactions"),
        F.sum("positives").alias("frauds"),
    ]


def _ranking_aggregates() -> list[Column]:
    positives = col("positives").cast("double")
    negatives = col("negatives").cast("double")
    precision = col("caught") / col("alerts")
    concordant_pairs = negatives * (col("caught") - positives / 2)
    return [
        safe_divide(F.sum(positives * precision), F.sum(positives)).alias("pr_auc"),
        try_divide(F.sum(concordant_pairs), F.sum(positives) * F.sum(negatives)).alias(
            "roc_auc"
        ),
    ]


def _confusion_aggregates(alert_threshold: Column) -> list[Column]:
    score = col("score")
    positives = col("positives")
    negatives = col("negatives")
    is_alert = (score >= alert_threshold).cast("bigint")
    total_positives = F.sum(positives)
    total_negatives = F.sum(negatives)
    true_positives = F.sum(is_alert * positives)
    false_positives = F.sum(is_alert * negatives)
    squared_error = F.sum(
        positives * (1 - score) * (1 - score) + negatives * score * score
    )
    return [
        true_positives.alias("true_positives"),
        (total_negatives - false_positives).alias("true_negatives"),
        false_positives.alias("false_positives"),
        (total_positives - true_positives).alias("false_negatives"),
        safe_divide(true_positives, true_positives + false_positives).alias(
            "precision"
        ),
        safe_divide(true_positives, total_positives).alias("recall"),
        safe_divide(
            2 * true_positives, true_positives + false_positives + total_positives
        ).alias("f1"),
        safe_divide(false_positives, total_negatives).alias("false_positive_rate"),
        safe_divide(total_positives - true_positives, total_positives).alias(
            "false_negative_rate"
        ),
        safe_divide(squared_error, total_positives + total_negatives).alias(
            "brier_score"
        ),
    ]


def _with_calibration_bin(label_counts: DataFrame) -> DataFrame:
    # Edges are floating-point multiples of the bin width, so a score of 0.3 falls just below the edge 3 * 0.1.
    bin_width = 1 / CALIBRATION_BINS
    return label_counts.withColumn(
        "bin_no",
        probability_bin(col("score"), CALIBRATION_BINS, edge=lambda i: i * bin_width),
    )


def _calibration_error_aggregate() -> Column:
    row_count = col("positives") + col("negatives")
    residual = col("positives") - row_count * col("score")
    bin_errors = (
        F.abs(F.sum(when(col("bin_no") == i, residual).otherwise(0.0)))
        for i in range(CALIBRATION_BINS)
    )
    return safe_divide(reduce(add, bin_errors), F.sum(row_count)).alias(
        "expected_calibration_error"
    )
