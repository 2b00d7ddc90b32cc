"""Definitions of the 29 numeric model features, shared by batch, live and degraded scoring."""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    cos,
    greatest,
    lit,
    log1p,
    sin,
    try_divide,
    unix_micros,
    when,
)

from txnrisk.functions.clock import SECOND, hour_of_day, minute_of_hour, weekday
from txnrisk.functions.geo import LatLon, great_circle_km
from txnrisk.functions.numeric import safe_divide
from txnrisk.operators.history import (
    HISTORY_COLUMNS,
    LABEL_COLUMNS,
    LONGEST_SPAN,
    empty_history_columns,
    with_history,
)
from txnrisk.schemas import ENTITIES, FEATURE_TABLE_COLUMNS
from txnrisk.settings import DEFAULT_SETTINGS

# Confirmed fraud rates are smoothed with a prior of one fraud in 200 payments.
PRIOR_FRAUDS = 1
PRIOR_LABELS = 200
# Travel is flagged as impossible when it reaches both the distance and speed thresholds.
IMPOSSIBLE_DISTANCE_KM = 500
IMPOSSIBLE_SPEED_KMH = 900
MIN_BASELINE = 0.01
VELOCITY_SPANS = ("5m", "30m", "1h", "24h")

Formulas = dict[str, Column]


@dataclass(frozen=True)
class FeatureGroup:
    """A group of related features: their required history columns and their expressions, keyed by feature name."""

    needs: tuple[str, ...]
    formulas: Callable[[], Formulas]


def _feature_group(
    *history_columns: str,
) -> Callable[[Callable[[], Formulas]], FeatureGroup]:
    return lambda formulas: FeatureGroup(history_columns, formulas)


@_feature_group()
def context() -> Formulas:
    """Return features that need no history: amount, UTC time of day and weekday, distance from home, city size."""
    event_time = col("event_timestamp")
    day_of_week = weekday(event_time)
    hour_angle = (
        2 * math.pi * (hour_of_day(event_time) + minute_of_hour(event_time) / 60) / 24
    )
    day_angle = 2 * math.pi * day_of_week / 7
    home_location = (col("customer_home_latitude"), col("customer_home_longitude"))
    return {
        "amount": col("amount"),
        "log_amount": log1p("amount"),
        "hour_sin": sin(hour_angle),
        "hour_cos": cos(hour_angle),
        "weekday_sin": sin(day_angle),
        "weekday_cos": cos(day_angle),
        "is_weekend": (day_of_week >= 5).cast("double"),
        "home_merchant_distance_km": coalesce(
            great_circle_km(home_location, _merchant_location()), lit(0.0)
        ),
        "log_city_population": log1p(coalesce("city_population", lit(0))),
    }


@_feature_group(
    *(f"customer_count_{span}" for span in VELOCITY_SPANS), "customer_spend_1h"
)
def velocity() -> Formulas:
    """Return the customer's transaction counts and spend over short trailing windows."""
    counts = {
        f"customer_transactions_{span}": col(f"customer_count_{span}").cast("double")
        for span in VELOCITY_SPANS
    }
    spend = when(col("customer_count_1h") > 0, col("customer_spend_1h")).otherwise(0.0)
    return counts | {"customer_amount_1h": spend}


@_feature_group("customer_merchants_1h")
def distinct_merchants() -> Formulas:
    return {"customer_unique_merchants_1h": col("customer_merchants_1h").cast("double")}


@_feature_group(
    "customer_count_7d", "customer_spend_7d", "customer_count_30d", "customer_spend_30d"
)
def baselines() -> Formulas:
    """Return the customer's 7-day and 30-day mean amounts, and this payment's ratio to the 30-day mean."""
    mean_30d = _mean_amount("customer", "30d")
    return {
        "customer_avg_amount_7d": _mean_amount("customer", "7d"),
        "customer_avg_amount_30d": mean_30d,
        "amount_vs_customer_avg_30d": col("amount")
        / greatest(mean_30d, lit(MIN_BASELINE)),
    }


@_feature_group("customer_previous")
def travel() -> Formulas:
    """Return the elapsed time, distance and speed since the previous payment; all 0 if none is within 30 days."""
    previous = col("customer_previous")
    gap_micros = unix_micros("event_timestamp") - previous["micros"]
    is_recent = gap_micros <= LONGEST_SPAN
    gap_seconds = when(is_recent, gap_micros / SECOND).otherwise(0.0)
    previous_location = (previous["latitude"], previous["longitude"])
    # Default the distance to 0 when either location is unknown.
    distance = coalesce(
        when(is_recent, great_circle_km(previous_location, _merchant_location())),
        lit(0.0),
    )
    speed = safe_divide(distance, gap_seconds / 3600)
    is_impossible = (distance >= IMPOSSIBLE_DISTANCE_KM) & (
        speed >= IMPOSSIBLE_SPEED_KMH
    )
    return {
        "time_since_previous_seconds": gap_seconds,
        "distance_from_previous_km": distance,
        "travel_speed_kmh": speed,
        "impossible_travel_flag": is_impossible.cast("double"),
    }


@_feature_group("merchant_count_24h", "merchant_count_30d", "merchant_spend_30d")
def merchant_activity() -> Formulas:
    return {
        "merchant_transactions_24h": col("merchant_count_24h").cast("double"),
        "merchant_avg_amount_30d": _mean_amount("merchant", "30d"),
    }


@_feature_group("customer_count_30d", "merchant_count_30d")
def cold_start() -> Formulas:
    return {
        f"{entity}_cold_start": (col(f"{entity}_count_30d") == 0).cast("double")
        for entity in ENTITIES
    }


@_feature_group(*LABEL_COLUMNS)
def fraud_rates() -> Formulas:
    return {
        f"{entity}_confirmed_fraud_rate": confirmed_fraud_rate(entity)
        for entity in ENTITIES
    }


FEATURE_GROUPS = (
    context,
    velocity,
    distinct_merchants,
    baselines,
    travel,
    merchant_activity,
    cold_start,
    fraud_rates,
)


def confirmed_fraud_rate(entity: str) -> Column:
    """Return an entity's fraud rate over its known labels, smoothed towards the prior."""
    return (col(f"{entity}_frauds") + PRIOR_FRAUDS) / (
        col(f"{entity}_labels") + PRIOR_LABELS
    )


def with_features(history_df: DataFrame) -> DataFrame:
    """Add all numeric features to payments that already have the history columns."""
    formulas = {
        name: expr
        for group in FEATURE_GROUPS
        for name, expr in group.formulas().items()
    }
    return history_df.withColumns(formulas | {"history_unavailable": lit(0.0)})


def with_degraded_features(payments_df: DataFrame) -> DataFrame:
    """Add fallback features to payments whose history is unavailable. Requires no shuffle."""
    return with_features(payments_df.withColumns(empty_history_columns())).withColumn(
        "history_unavailable", lit(1.0)
    )


def build_feature_table(
    transactions_df: DataFrame,
    label_delay_days: float = DEFAULT_SETTINGS.label_delay_days,
    since: datetime | None = None,
) -> DataFrame:
    """Build point-in-time features for all transactions, or for those from `since` onward.

    To prevent leakage, no value depends on a later row or on a label more recent than the label delay.
    """
    history_df = with_history(transactions_df, HISTORY_COLUMNS, label_delay_days, since)
    return with_features(history_df).select(*FEATURE_TABLE_COLUMNS)


def build_feature_group_table(
    transactions_df: DataFrame,
    group: FeatureGroup,
    label_delay_days: float = DEFAULT_SETTINGS.label_delay_days,
) -> DataFrame:
    """Return `transaction_id` and one feature group, computing only the history columns that the group requires."""
    history_df = (
        with_history(transactions_df, group.needs, label_delay_days)
        if group.needs
        else transactions_df
    )
    return history_df.select(
        "transaction_id", *(expr.alias(name) for name, expr in group.formulas().items())
    )


def _merchant_location() -> LatLon:
    return col("merchant_latitude"), col("merchant_longitude")


def _mean_amount(entity: str, span: str) -> Column:
    """Return the mean amount over a trailing window, falling back to the payment's own amount if it is empty."""
    return coalesce(
        try_divide(f"{entity}_spend_{span}", f"{entity}_count_{span}"), "amount"
    )
