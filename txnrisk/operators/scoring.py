"""Compute risk scores, decisions and reason codes from features."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, lit, when

from txnrisk.functions import risk
from txnrisk.models.bundle import Bundle
from txnrisk.settings import DEFAULT_SETTINGS, Thresholds

DECISION_COLUMNS = ("risk_level", "decision", "reason_codes")


def with_decision(
    features: DataFrame, probability_col: str, thresholds: Thresholds
) -> DataFrame:
    """Add `degraded_mode` and the `DECISION_COLUMNS`. Approved payments have no reason codes."""
    is_degraded = col("history_unavailable") > 0
    decision = col("decision")
    reasons = when(risk.is_alert(decision), risk.reason_codes()).otherwise(array())
    return features.withColumn(
        "decision", risk.decide_action(col(probability_col), thresholds, is_degraded)
    ).withColumns(
        {
            "risk_level": risk.risk_level(decision),
            "reason_codes": reasons,
            "degraded_mode": is_degraded,
        }
    )


def score_by_rules(
    features: DataFrame, thresholds: Thresholds = DEFAULT_SETTINGS.thresholds
) -> DataFrame:
    """Add `rule_score` and the resulting decision."""
    return with_decision(
        features.withColumn("rule_score", risk.rule_score()), "rule_score", thresholds
    )


def score_by_bundle(features: DataFrame, bundle: Bundle) -> DataFrame:
    """Add `raw_score`, the calibrated `fraud_probability`, the decision and the bundle's versions."""
    scored = bundle.classifier.with_score(
        features, bundle.encoder, "raw_score"
    ).withColumns(
        {
            "fraud_probability": bundle.probability(col("raw_score")),
            "model_version": lit(bundle.lineage.model_version),
            "threshold_version": lit(bundle.lineage.threshold_version),
        }
    )
    return with_decision(scored, "fraud_probability", bundle.thresholds)
