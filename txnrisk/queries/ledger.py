"""Batch queries over the prediction and label ledgers and the transaction and label message tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from txnrisk.operators import labels, ledger, messages
from txnrisk.operators.features import with_degraded_features
from txnrisk.operators.scoring import DECISION_COLUMNS, score_by_bundle
from txnrisk.queries.inputs import load_deployed_bundle, table
from txnrisk.runtime import repartition_if_small
from txnrisk.schemas import MODEL_FEATURES

_LABEL_COLUMNS = ("transaction_id", "is_fraud", "observed_at", "label_source")


def _read_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "prediction_ledger")


def _read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return messages.decode_events(
        repartition_if_small(table(spark, data_dir, "transaction_messages"))
    )


def _read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return messages.decode_labels(
        repartition_if_small(table(spark, data_dir, "label_messages"))
    )


def validate_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each transaction message against the event schema and list all violations."""
    return (
        _read_events(spark, data_dir)
        .select("message_id", "is_valid", "violations")
        .distinct()
    )


def validate_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each label message against the label schema and list all violations."""
    return (
        _read_labels(spark, data_dir)
        .select("message_id", "is_valid", "violations")
        .distinct()
    )


def degraded_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fallback model features used for each live transaction when history is unavailable."""
    features = with_degraded_features(
        messages.deduplicate_events(_read_events(spark, data_dir))
    )
    return features.select("transaction_id", *MODEL_FEATURES)


def degraded_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each live transaction in degraded mode, which uses no history and never approves a transaction."""
    return score_by_bundle(
        degraded_features(spark, data_dir), load_deployed_bundle(spark, data_dir)
    ).select("transaction_id", "fraud_probability", *DECISION_COLUMNS, "degraded_mode")


def idempotent_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each scoring request as already stored, new, or a duplicate of an earlier request."""
    return ledger.classify_requests(
        _read_events(spark, data_dir), _read_predictions(spark, data_dir)
    )


def label_prediction_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each transaction's first label to its prediction."""
    valid_labels = messages.filter_valid_labels(_read_labels(spark, data_dir))
    return labels.join_labels_with_predictions(
        valid_labels, _read_predictions(spark, data_dir)
    ).select(
        *_LABEL_COLUMNS,
        "customer_id",
        "merchant_id",
        "amount",
        "model_version",
        "fraud_probability",
        "decision",
    )


def orphan_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labels that have no matching prediction and need to be retried."""
    return labels.find_orphan_labels(
        messages.filter_valid_labels(_read_labels(spark, data_dir)),
        _read_predictions(spark, data_dir),
    )


def observed_label_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute point-in-time customer and merchant fraud rates from the labels known at each stored prediction."""
    return labels.observed_label_rates(
        _read_predictions(spark, data_dir), table(spark, data_dir, "label_ledger")
    )


def prediction_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the stored decision and reason codes for each transaction ID used as a label message key."""
    requested_ids = table(spark, data_dir, "label_messages").select(
        col("message_key").alias("transaction_id")
    )
    return ledger.lookup(_read_predictions(spark, data_dir), requested_ids).select(
        "transaction_id",
        "event_timestamp",
        "merchant_category",
        "model_version",
        "fraud_probability",
        "decision",
        "risk_level",
        "degraded_mode",
        "reason_codes",
    )


def redecide_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the stored decisions that would change at thresholds 0.30 (review) and 0.75 (block)."""
    return ledger.recompute_decisions(_read_predictions(spark, data_dir))


def latest_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all stored predictions from newest to oldest, for pagination."""
    return ledger.rank_newest_first(_read_predictions(spark, data_dir)).select(
        "transaction_id", "position_no", "created_at", "decision", "fraud_probability"
    )


def operations_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute operational KPIs: counts by decision, alerts, dollars at risk and block rate."""
    return ledger.operations_overview(_read_predictions(spark, data_dir))


def score_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 40-bin histogram of stored fraud probabilities per decision."""
    return ledger.score_histogram(_read_predictions(spark, data_dir))


def approx_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate daily median and tail scoring latency per request source."""
    return ledger.daily_latency_percentiles(_read_predictions(spark, data_dir))
