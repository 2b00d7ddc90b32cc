"""Views of the prediction ledger for operations and investigations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    struct,
    try_divide,
    unix_micros,
    when,
)

from txnrisk.functions import risk
from txnrisk.functions.clock import DAY, truncate_timestamp
from txnrisk.functions.numeric import probability_bin, sum_dollars
from txnrisk.operators.messages import stored_reason_codes, filter_timely_events
from txnrisk.operators.ordered import (
    min_before,
    plan_slices,
    with_global_row_number,
    with_window_measures,
)
from txnrisk.operators.quantiles import approximate_percentiles
from txnrisk.runtime import broadcast_if_small, materialize
from txnrisk.schemas import ARRIVAL_ORDER_COLUMNS
from txnrisk.settings import DEFAULT_SETTINGS, Thresholds


def operations_overview(predictions: DataFrame) -> DataFrame:
    """Return a one-row summary of decision counts, alert count, amount at risk and block rate."""
    decision = col("decision")
    block_count = count_if(decision == risk.BLOCK)
    return predictions.agg(
        count("*").alias("transactions"),
        count_if(decision == risk.APPROVE).alias("approvals"),
        count_if(decision == risk.REVIEW).alias("reviews"),
        block_count.alias("blocks"),
        count_if(risk.is_alert(decision)).alias("alerts"),
        sum_dollars(when(risk.is_alert(decision), col("amount"))).alias(
            "amount_at_risk"
        ),
        try_divide(block_count, count("*")).alias("block_rate"),
    )


def score_histogram(predictions: DataFrame, bins: int = 40) -> DataFrame:
    """Count predictions per decision in equal-width probability bins from 0 to 1."""
    return (
        predictions.groupBy(
            "decision", probability_bin(col("fraud_probability"), bins).alias("bin_no")
        )
        .agg(count("*").alias("transactions"))
        .select(
            "decision",
            "bin_no",
            (col("bin_no") / bins).alias("bin_low"),
            "transactions",
        )
    )


def daily_latency_percentiles(predictions: DataFrame) -> DataFrame:
    """Compute approximate p50, p95 and p99 latency per UTC day and request source."""
    percentiles = approximate_percentiles(
        "latency_ms", p50_latency_ms=0.5, p95_latency_ms=0.95, p99_latency_ms=0.99
    )
    day = truncate_timestamp(col("created_at"), DAY).alias("day_start")
    return predictions.groupBy(day, "request_source").agg(
        count("*").alias("requests"), *percentiles
    )


def rank_newest_first(predictions: DataFrame) -> DataFrame:
    """Add a global row number, `position_no`, ordered from newest to oldest prediction."""
    keyed_df = predictions.withColumn("_staleness", -unix_micros("created_at"))
    return with_global_row_number(
        keyed_df, "position_no", ["_staleness", "transaction_id"]
    ).drop("_staleness")


def lookup(predictions: DataFrame, requested_ids: DataFrame) -> DataFrame:
    """Return the prediction for each distinct requested `transaction_id`, with decoded `reason_codes`."""
    distinct_ids = materialize(requested_ids.select("transaction_id").distinct())
    return predictions.join(
        broadcast_if_small(distinct_ids), "transaction_id", "left_semi"
    ).select("*", stored_reason_codes())


def recompute_decisions(
    predictions: DataFrame, thresholds: Thresholds = DEFAULT_SETTINGS.thresholds
) -> DataFrame:
    """Recompute each decision from its stored probability using `thresholds`, and flag those that change."""
    decision = risk.decide_action(
        col("fraud_probability"), thresholds, col("degraded_mode")
    )
    return predictions.select(
        "transaction_id",
        decision.alias("new_decision"),
        risk.risk_level(decision).alias("new_risk_level"),
        col("decision").alias("stored_decision"),
        (decision != col("decision")).alias("changed"),
    )


def classify_requests(events: DataFrame, predictions: DataFrame) -> DataFrame:
    """Classify each timely event message as already `stored`, `new`, or a `repeat`.

    A transaction's stored prediction and its messages form one ordered sequence, whose first entry determines
    the outcome of the rest. Unlike a join on the id, this stays parallel when a single id is heavily skewed.
    """
    requests = materialize(
        filter_timely_events(events)
        .select("transaction_id", *ARRIVAL_ORDER_COLUMNS)
        .distinct()
    )
    stored_predictions = predictions.select(
        "transaction_id", "decision", "fraud_probability"
    )
    entries = requests.unionByName(stored_predictions, allowMissingColumns=True)
    entries = entries.withColumn(
        "entry", struct(*ARRIVAL_ORDER_COLUMNS, "decision", "fraud_probability")
    )
    first_entry = coalesce("earliest", "entry")
    outcome = (
        when(col("earliest").isNull(), "new")
        .when(first_entry["message_id"].isNull(), "stored")
        .otherwise("repeat")
    )
    return (
        with_window_measures(
            entries,
            plan_slices(entries, ["transaction_id"], ARRIVAL_ORDER_COLUMNS),
            {"earliest": min_before("entry")},
        )
        .filter(col("message_id").isNotNull())
        .select(
            "message_id",
            "transaction_id",
            outcome.alias("outcome"),
            first_entry["message_id"].alias("first_message_id"),
            first_entry["decision"].alias("stored_decision"),
            first_entry["fraud_probability"].alias("stored_probability"),
        )
    )
