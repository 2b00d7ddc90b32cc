"""Shadow evaluation: compare bundles on the same served traffic without affecting the served decisions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, inline, struct, when

from txnrisk.functions.numeric import fast_round
from txnrisk.models.bundle import Bundle
from txnrisk.operators.metrics import classification_metrics, ranking_metrics
from txnrisk.operators.policy import policy_cost
from txnrisk.operators.scoring import score_by_bundle
from txnrisk.schemas import MODEL_FEATURES
from txnrisk.settings import DEFAULT_SETTINGS, Settings, Thresholds
from txnrisk.sources.tables import create_local_dataframe

_VERSION_KEYS = ["model_version"]
_METRIC_COLUMNS = (
    "precision",
    "recall",
    "pr_auc",
    "expected_cost",
    "fraud_dollar_capture",
)
# Decisions are encoded as scores exactly on these thresholds, so forced reviews are also counted as reviews.
_DECISION_SCORE_THRESHOLDS = Thresholds(review=0.5, block=1.0)


def shadow_decisions(
    snapshots: DataFrame, labels: DataFrame, bundles: Sequence[Bundle]
) -> DataFrame:
    """Compute each served event's `fraud_probability` and `decision` for every bundle in one pass over the features.

    Each row also includes the `served_decision` and the `is_fraud` label, which is null if no label has arrived.
    """
    df = snapshots.select(
        "transaction_id", col("decision").alias("served_decision"), *MODEL_FEATURES
    )
    shadow_cols = [f"shadow_{index}" for index in range(len(bundles))]
    for name, bundle in zip(shadow_cols, bundles):
        prediction = struct("model_version", "fraud_probability", "decision").alias(
            name
        )
        df = score_by_bundle(df, bundle).select(*df.columns, prediction)
    labeled = df.join(
        labels.select("transaction_id", "is_fraud"), "transaction_id", "left"
    )
    return labeled.select(
        "transaction_id",
        inline(array(*shadow_cols)),
        "served_decision",
        "amount",
        "is_fraud",
    )


def compare_bundles(
    decisions: DataFrame,
    bundles: Sequence[Bundle],
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Summarize stored `shadow_decisions` into one row per bundle. The first bundle is flagged `is_current`.

    Workload and changed-decision counts cover all events. Quality and cost metrics cover labeled events only, and are
    null until the minimum label counts are reached.
    """
    decision = col("decision")
    monitoring = settings.monitoring
    count_exprs = {
        "events": F.count("*"),
        "reviews": count_if(decision == "REVIEW"),
        "blocks": count_if(decision == "BLOCK"),
        "changed_decisions": count_if(decision != col("served_decision")),
        "labels": F.count("is_fraud"),
        "fraud_labels": count_if("is_fraud"),
    }
    outcomes = decisions.withColumn("is_fraud", col("is_fraud").cast("tinyint"))
    decision_score = when(decision == "BLOCK", _DECISION_SCORE_THRESHOLDS.block).when(
        decision == "REVIEW", _DECISION_SCORE_THRESHOLDS.review
    )
    scored_decisions = outcomes.withColumn("score", decision_score.otherwise(0.0))
    bundle_rows = [
        {
            "model_version": bundle.lineage.model_version,
            "is_current": bundle is bundles[0],
        }
        for bundle in bundles
    ]
    comparison = create_local_dataframe(
        decisions.sparkSession, bundle_rows, "model_version string, is_current boolean"
    )
    for metrics_df in (
        decisions.groupBy(*_VERSION_KEYS).agg(
            *(count.alias(name) for name, count in count_exprs.items())
        ),
        classification_metrics(
            scored_decisions, _VERSION_KEYS, _DECISION_SCORE_THRESHOLDS.review
        ),
        ranking_metrics(
            outcomes.withColumn("score", fast_round(col("fraud_probability"))),
            _VERSION_KEYS,
        ),
        policy_cost(
            scored_decisions, _VERSION_KEYS, _DECISION_SCORE_THRESHOLDS, settings.costs
        ),
    ):
        comparison = comparison.join(metrics_df, _VERSION_KEYS, "left")
    has_enough_labels = (col("labels") >= monitoring.min_labels) & (
        col("fraud_labels") >= monitoring.min_fraud_labels
    )
    return comparison.fillna(0, list(count_exprs)).select(
        "model_version",
        "is_current",
        *count_exprs,
        when(has_enough_labels, "ready")
        .otherwise("insufficient_labels")
        .alias("status"),
        *(when(has_enough_labels, col(name)).alias(name) for name in _METRIC_COLUMNS),
    )
