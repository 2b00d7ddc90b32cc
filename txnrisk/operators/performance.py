"""Monitoring of deployed models: segment performance, metrics on delayed labels, and retraining triggers."""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, inline, lit, struct, when

from txnrisk.functions.clock import hour_of_day
from txnrisk.functions.numeric import bucket_label
from txnrisk.functions.risk import category_value
from txnrisk.operators.metrics import QUALITY_METRICS, quality_metrics
from txnrisk.operators.policy import THRESHOLD_COLUMNS, policy_cost_with_row_thresholds
from txnrisk.runtime import broadcast_if_small, materialize
from txnrisk.settings import DEFAULT_SETTINGS, Settings

# Inclusive upper bounds of the amount segments (dollars) and the time-of-day segments (hours).
SEGMENT_AMOUNT_BOUNDS = (25, 75, 200, 500, 2000)
SEGMENT_HOUR_BOUNDS = (5, 11, 17)
# Minimum support per segment. Metrics are still reported below it, provided there are at least two frauds.
MIN_SUPPORT_ROWS = 1000
MIN_SUPPORT_FRAUDS = 10
MIN_MEASURABLE_FRAUDS = 2


def segment_performance(scored: DataFrame, alert_threshold: float) -> DataFrame:
    """Compute support and quality metrics by category, state, amount and time of day, from labeled rows with a `score`."""
    amount_labels = [
        *(f"{low}-{high}" for low, high in pairwise((0, *SEGMENT_AMOUNT_BOUNDS))),
        f"{SEGMENT_AMOUNT_BOUNDS[-1]}+",
    ]
    hour_labels = [
        f"{prev_end + 1:02d}-{end:02d}"
        for prev_end, end in pairwise((-1, *SEGMENT_HOUR_BOUNDS, 23))
    ]
    segments = {
        "merchant_category": col("merchant_category"),
        "customer_state": category_value("customer_state"),
        "amount_bucket": bucket_label(
            col("amount"), SEGMENT_AMOUNT_BOUNDS, amount_labels
        ),
        "hour_bucket": bucket_label(
            hour_of_day(col("event_timestamp")), SEGMENT_HOUR_BOUNDS, hour_labels
        ),
    }
    by = ("segment_feature", "segment_value")
    segmented_df = materialize(
        scored.withColumns(segments).select("score", "is_fraud", *segments)
    )
    row_count = col("transactions")
    fraud_count = col("frauds")
    return quality_metrics(
        segmented_df.unpivot(["score", "is_fraud"], list(segments), *by),
        by,
        alert_threshold,
    ).select(
        *by,
        row_count,
        fraud_count,
        (fraud_count / row_count).alias("fraud_rate"),
        ((row_count >= MIN_SUPPORT_ROWS) & (fraud_count >= MIN_SUPPORT_FRAUDS)).alias(
            "minimum_support_met"
        ),
        *(
            when(fraud_count >= MIN_MEASURABLE_FRAUDS, col(name)).alias(name)
            for name in ("pr_auc", "precision", "recall")
        ),
    )


def labeled_predictions(
    predictions: DataFrame,
    labels: DataFrame,
    bundles: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Join prediction scores to their labels and their model version's thresholds, dropping unlabeled predictions."""
    thresholds = broadcast_if_small(bundles.select("model_version", *THRESHOLD_COLUMNS))
    default_thresholds = dict(
        zip(THRESHOLD_COLUMNS, (settings.thresholds.review, settings.thresholds.block))
    )
    return materialize(
        predictions.select(
            "transaction_id",
            "model_version",
            "amount",
            col("fraud_probability").alias("score"),
        )
        .join(
            labels.select("transaction_id", col("is_fraud").cast("tinyint")),
            "transaction_id",
        )
        .drop("transaction_id")
        .join(thresholds, "model_version", "left")
        .fillna(default_thresholds)
    )


def labeled_performance(
    predictions: DataFrame, labeled_df: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute each served model version's metrics on `labeled_predictions`. Metrics are null until there are enough labels."""
    monitoring = settings.monitoring
    label_count = coalesce("transactions", lit(0))
    fraud_count = coalesce("frauds", lit(0))
    is_ready = (label_count >= monitoring.min_labels) & (
        fraud_count >= monitoring.min_fraud_labels
    )
    metrics_df = quality_metrics(
        labeled_df, ["model_version", "review_threshold"], col("review_threshold")
    )
    return (
        predictions.select("model_version")
        .distinct()
        .join(metrics_df, "model_version", "left")
        .select(
            "model_version",
            when(is_ready, "ready").otherwise("insufficient_labels").alias("status"),
            label_count.alias("labels"),
            fraud_count.alias("fraud_labels"),
            *(when(is_ready, col(name)).alias(name) for name in QUALITY_METRICS),
        )
    )


def retraining_signals(
    drift: DataFrame,
    labeled_df: DataFrame,
    bundles: DataFrame,
    current_version: str,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Generate retraining requests from a drift report and the output of `labeled_predictions`.

    Critical drift is attributed to the current version. PR AUC drops and cost increases are checked
    for every version with enough labels, relative to its test metrics at release. Requests always
    require human approval; no model is promoted here.
    """
    monitoring = settings.monitoring

    def build_signal(
        name: str, value: Column, limit: Column, is_triggered: Column
    ) -> Column:
        return struct(
            lit(name).alias("trigger_name"),
            value.alias("observed_value"),
            limit.alias("limit_value"),
            is_triggered.alias("fires"),
        )

    max_psi = F.max("drift_value")
    critical_psi = lit(monitoring.psi_critical)
    drift_signals = drift.filter((col("measure") == "psi") & ~col("is_maturing")).agg(
        lit(current_version).alias("model_version"),
        array(
            build_signal(
                "critical_drift", max_psi, critical_psi, max_psi >= critical_psi
            )
        ).alias("signals"),
    )

    pr_auc = col("pr_auc")
    min_pr_auc = monitoring.min_pr_auc_ratio * col("test_metrics.pr_auc")
    cost = col("expected_cost") / col("labels")
    max_cost = monitoring.max_cost_ratio * col("test_metrics.cost_per_transaction")
    performance_signals = (
        labeled_performance(labeled_df, labeled_df, settings)
        .filter(col("status") == "ready")
        .join(
            policy_cost_with_row_thresholds(
                labeled_df, ["model_version"], settings.costs
            ),
            "model_version",
        )
        .join(bundles.select("model_version", "test_metrics"), "model_version")
        .select(
            "model_version",
            array(
                build_signal("pr_auc_drop", pr_auc, min_pr_auc, pr_auc <= min_pr_auc),
                build_signal("cost_increase", cost, max_cost, cost >= max_cost),
            ).alias("signals"),
        )
    )
    return (
        drift_signals.unionByName(performance_signals)
        .select("model_version", inline("signals"))
        .filter("fires")
        .drop("fires")
        .withColumns(
            {
                "status": lit("awaiting_human_approval"),
                "automatic_promotion": lit(False),
            }
        )
    )
