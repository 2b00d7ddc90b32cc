"""Expressions that derive rule-based scores, decisions and reason codes from feature columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    least,
    lit,
    log1p,
    sort_array,
    struct,
    when,
)

from txnrisk.functions.numeric import fast_round, sigmoid
from txnrisk.schemas import UNKNOWN_STATE
from txnrisk.settings import Thresholds

APPROVE = "APPROVE"
REVIEW = "REVIEW"
BLOCK = "BLOCK"
MAX_REASONS = 4


def category_value(feature: str) -> Column:
    """Return a categorical feature with nulls filled as 'NA', as used by models and reports."""
    return coalesce(col(feature), lit(UNKNOWN_STATE))


def rule_score() -> Column:
    """Compute a heuristic fraud score from 0 to 1 using fixed weights, with no training required."""
    return sigmoid(
        -4
        + 0.65 * log1p("amount_vs_customer_avg_30d")
        + 0.20 * least("customer_transactions_30m", lit(10.0))
        + 1.5 * col("impossible_travel_flag")
        + 80 * col("merchant_confirmed_fraud_rate")
    )


def decide_action(
    probability: Column, thresholds: Thresholds, degraded: Column | bool = False
) -> Column:
    """Map a probability to APPROVE, REVIEW or BLOCK. A degraded, null or NaN score is never approved."""
    is_approved = (probability < thresholds.review) & ~lit(degraded)
    return (
        when(probability >= thresholds.block, BLOCK)
        .when(is_approved, APPROVE)
        .otherwise(REVIEW)
    )


def risk_level(decision: Column) -> Column:
    return (
        when(decision == BLOCK, "HIGH")
        .when(decision == REVIEW, "MEDIUM")
        .otherwise("LOW")
    )


def is_alert(decision: Column) -> Column:
    return decision.isin(REVIEW, BLOCK)


def reason_codes(limit: int = MAX_REASONS) -> Column:
    """Return a payment's top reason codes by strength, breaking ties in reverse alphabetical order."""
    # Strengths are normalized so that 1 is the threshold for reporting a reason.
    strengths = {
        "AMOUNT_ABOVE_CUSTOMER_BASELINE": col("amount_vs_customer_avg_30d"),
        "HIGH_TRANSACTION_VELOCITY": col("customer_transactions_30m") / 3,
        "IMPOSSIBLE_TRAVEL": col("travel_speed_kmh") / 900,
        "ELEVATED_MERCHANT_RISK": col("merchant_confirmed_fraud_rate") * 100,
        "CONFIRMED_CUSTOMER_HISTORY": col("customer_confirmed_fraud_rate") * 100,
        "ONLINE_HISTORY_UNAVAILABLE": col("history_unavailable") * 10,
    }
    reasons = [
        struct(fast_round(strength).alias("strength"), lit(code).alias("code"))
        for code, strength in strengths.items()
    ]
    triggered_reasons = F.filter(
        array(*reasons), lambda reason: reason["strength"] >= 1
    )
    return F.slice(sort_array(triggered_reasons, asc=False), 1, limit)["code"]
