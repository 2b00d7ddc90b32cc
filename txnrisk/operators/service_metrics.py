"""Service metrics over a five-minute sliding window of the prediction ledger.

Predictions are pre-aggregated into per-minute counts. The counts are additive across batches, so a late
prediction is still included in all five of its windows and is never dropped by a watermark.
"""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

from txnrisk.functions.clock import MINUTE, truncate_timestamp

WINDOW_SECONDS = 300
# Inclusive upper bounds of the histogram buckets.
LATENCY_BOUNDS_MS = (5, 10, 25, 50, 100, 250, 500, 1000)
SCORE_BOUNDS = (0.01, 0.05, 0.1, 0.2, 0.3, 0.5, 0.75, 0.9, 0.99, 1.0)

METRIC_INPUT_COLUMNS = (
    "created_at",
    "request_source",
    "decision",
    "latency_ms",
    "fraud_probability",
)
MINUTE_COUNT_SCHEMA = """
    minute timestamp, request_source string, decision string, latency_bound double, score_bound double, requests bigint
"""


def count_requests_per_minute(predictions: DataFrame) -> DataFrame:
    """Count requests by minute, source, decision and histogram bucket. Values above all bounds get a null bucket."""

    def bucket_upper_bound(column: str, bounds: tuple[float, ...]) -> Column:
        return coalesce(*(when(col(column) <= bound, float(bound)) for bound in bounds))

    return predictions.groupBy(
        truncate_timestamp(col("created_at"), MINUTE).alias("minute"),
        "request_source",
        "decision",
        bucket_upper_bound("latency_ms", LATENCY_BOUNDS_MS).alias("latency_bound"),
        bucket_upper_bound("fraud_probability", SCORE_BOUNDS).alias("score_bound"),
    ).agg(count("*").alias("requests"))


def compute_decision_rates(minute_counts: DataFrame) -> DataFrame:
    """Return the count and per-second rate of each decision type per window."""
    decision_count = F.sum("requests")
    return _group_by_window(minute_counts, "decision").agg(
        decision_count.alias("decisions"),
        (decision_count / WINDOW_SECONDS).alias("per_second"),
    )


def compute_latency_percentile(
    minute_counts: DataFrame, percentile: int = 95
) -> DataFrame:
    """Estimate a latency percentile per window and source by interpolating within its histogram bucket.

    The result is capped at the highest bucket bound.
    """
    cumulative_counts = {
        bound: _count_at_or_below("latency_bound", bound) for bound in LATENCY_BOUNDS_MS
    }
    request_count = F.sum("requests")
    rank = request_count * percentile / 100
    candidates = []
    for low, high in pairwise((0, *LATENCY_BOUNDS_MS)):
        count_below = cumulative_counts.get(low, lit(0))
        fraction = try_divide(rank - count_below, cumulative_counts[high] - count_below)
        candidates.append(
            when(
                cumulative_counts[high] * 100 >= request_count * percentile,
                low + (high - low) * fraction,
            )
        )
    latency_ms = coalesce(*candidates, lit(LATENCY_BOUNDS_MS[-1]))
    return _group_by_window(minute_counts, "request_source").agg(
        request_count.alias("requests"),
        (latency_ms / 1000).alias(f"p{percentile}_seconds"),
    )


def compute_score_distribution(minute_counts: DataFrame) -> DataFrame:
    """Return a cumulative histogram of the served fraud probabilities per window."""
    buckets = (
        struct(
            lit(bound).alias("upper_bound"),
            _count_at_or_below("score_bound", bound).alias("scores"),
        )
        for bound in SCORE_BOUNDS
    )
    return (
        _group_by_window(minute_counts)
        .agg(array(*buckets).alias("buckets"))
        .select("window_start", inline("buckets"))
        .withColumn("per_second", col("scores") / WINDOW_SECONDS)
    )


def _group_by_window(minute_counts: DataFrame, *group_cols: str) -> GroupedData:
    window = F.window("minute", f"{WINDOW_SECONDS} seconds", "1 minute")
    return minute_counts.groupBy(window["start"].alias("window_start"), *group_cols)


def _count_at_or_below(column: str, bound: float) -> Column:
    return F.sum(when(col(column) <= bound, col("requests")).otherwise(0))
