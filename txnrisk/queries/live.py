"""Queries that replay the input tables as streams through a live job and return its final stored output."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, from_json, get_json_object

from txnrisk.models.bundle import load_all_bundles
from txnrisk.operators import messages, service_metrics
from txnrisk.operators.labels import label_rate_columns
from txnrisk.plans.live import (
    audit_parity,
    run_shadow_comparison,
    explain_alerts,
    report_outage_impact,
)
from txnrisk.queries.inputs import (
    load_deployed_bundle,
    create_workspace,
    table,
    table_path,
    transactions,
)
from txnrisk.runtime import repartition_if_small
from txnrisk.schemas import NUMERIC_FEATURES, WARM_START_FEATURES
from txnrisk.settings import utc
from txnrisk.sources.topics import (
    LABELS_TOPIC,
    TRANSACTIONS_TOPIC,
    FolderBroker,
    replay_message_tables,
)
from txnrisk.streaming import feedback, intake, metering, outbox, upkeep
from txnrisk.streaming.runner import without_state_count
from txnrisk.streaming.scoring import Scorer
from txnrisk.streaming.store import LiveStore

_MESSAGE_TABLES = {
    TRANSACTIONS_TOPIC: "transaction_messages",
    LABELS_TOPIC: "label_messages",
}


def _replay_topics(spark: SparkSession, data_dir: str, *topics: str) -> DataFrame:
    table_paths = {
        topic: table_path(data_dir, _MESSAGE_TABLES[topic]) for topic in topics
    }
    return replay_message_tables(spark, table_paths)


def _create_store_and_broker(
    spark: SparkSession, data_dir: str, **seed_tables: str
) -> tuple[LiveStore, FolderBroker]:
    """Create a store and a broker. `seed_tables` maps `LiveStore` seed arguments to input table names."""
    workspace = create_workspace(spark, "live")
    seed_paths = {
        seed: table_path(data_dir, name) for seed, name in seed_tables.items()
    }
    return LiveStore(spark, workspace.live, **seed_paths), FolderBroker(
        spark, workspace.topics
    )


def _read_new_predictions(store: LiveStore, *extra_columns: str) -> DataFrame:
    """Read the predictions that a scorer added to the store, each with its output topic."""
    return store.snapshots.read().select(
        "transaction_id",
        "event_timestamp",
        "customer_id",
        "merchant_id",
        "amount",
        "merchant_category",
        "model_version",
        "fraud_probability",
        "decision",
        "risk_level",
        "degraded_mode",
        messages.stored_reason_codes(),
        messages.score_topic().alias("topic"),
        *extra_columns,
    )


def publish_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: publish `card_transactions` as event messages without labels, and read them back from the topic."""
    _, broker = _create_store_and_broker(spark, data_dir)
    broker.publish(
        messages.to_event_messages(repartition_if_small(transactions(spark, data_dir))),
        "history",
    )
    event = from_json(
        "payload",
        "timestamp timestamp, customer_id string, amount double, customer_state string",
    )
    published = (
        broker.published()
        .withColumn("event", event)
        .select("message_key", "topic", "payload", "event.*")
    )
    return published.withColumnRenamed("timestamp", "event_timestamp")


def live_time_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each valid event as timely, stale or future-dated relative to its arrival time."""
    store, _ = _create_store_and_broker(spark, data_dir)
    intake.start_timeliness_check(
        _replay_topics(spark, data_dir, TRANSACTIONS_TOPIC), store
    ).awaitTermination()
    return intake.get_timeliness_table(store).read().drop("received_at")


def stream_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the at-least-once topic, keeping the first accepted message for each transaction."""
    store, _ = _create_store_and_broker(spark, data_dir)
    intake.start_deduplication(
        _replay_topics(spark, data_dir, TRANSACTIONS_TOPIC), store
    ).awaitTermination()
    return intake.get_transaction_table(store).read()


def dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and publish rejected messages from both topics as dead letters, omitting payment and customer data."""
    store, broker = _create_store_and_broker(spark, data_dir)
    intake.start_dead_letters(
        _replay_topics(spark, data_dir, TRANSACTIONS_TOPIC, LABELS_TOPIC), store, broker
    ).awaitTermination()
    return store.dead_letters.read()


def stream_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 29 numeric model features for each live event from the events that arrived before it."""
    store, _ = _create_store_and_broker(spark, data_dir)
    intake.start_feature_computation(
        _replay_topics(spark, data_dir, TRANSACTIONS_TOPIC), store
    ).awaitTermination()
    return (
        intake.get_live_feature_table(store)
        .read()
        .select("transaction_id", "event_timestamp", *NUMERIC_FEATURES)
    )


def stream_label_feedback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute point-in-time confirmed fraud rates for each live event from the labels received by its arrival."""
    store, _ = _create_store_and_broker(spark, data_dir)
    feedback.start_label_feedback(
        _replay_topics(spark, data_dir, TRANSACTIONS_TOPIC, LABELS_TOPIC), store
    ).awaitTermination()
    return (
        feedback.get_label_count_event_table(store)
        .read()
        .select("transaction_id", *label_rate_columns())
    )


def _run_stream_scoring(
    spark: SparkSession, data_dir: str, outages: DataFrame | None = None
) -> LiveStore:
    store, broker = _create_store_and_broker(
        spark, data_dir, prediction_seed="prediction_ledger"
    )
    scorer = Scorer(
        store, broker, load_deployed_bundle(spark, data_dir), outages=outages
    )
    scorer.start(_replay_topics(spark, data_dir, TRANSACTIONS_TOPIC)).awaitTermination()
    return store


def score_transaction_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: score each event not already in `prediction_ledger`, and store its prediction and outgoing message."""
    return _read_new_predictions(_run_stream_scoring(spark, data_dir))


def history_outage_failover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: score the stream, failing over to degraded mode during each of the `history_outages` and recovering after it."""
    store = _run_stream_scoring(
        spark, data_dir, table(spark, data_dir, "history_outages")
    )
    return _read_new_predictions(
        store, "received_at", "customer_transactions_24h", "merchant_avg_amount_30d"
    )


def feature_parity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: report the streaming features and decisions that differ from an offline recomputation of the same events."""
    snapshots = _run_stream_scoring(spark, data_dir).snapshots.read()
    return audit_parity(
        snapshots,
        load_deployed_bundle(spark, data_dir),
        create_workspace(spark, "parity"),
    )


def outage_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: report the count and dollar amount of approvals and blocks changed by each outage in `history_outages`."""
    snapshots = _run_stream_scoring(spark, data_dir).snapshots.read()
    outages = table(spark, data_dir, "history_outages")
    return report_outage_impact(
        snapshots,
        outages,
        load_deployed_bundle(spark, data_dir),
        create_workspace(spark, "outages"),
    )


def _ingest_labels(spark: SparkSession, data_dir: str) -> feedback.LabelLedger:
    store, broker = _create_store_and_broker(
        spark, data_dir, prediction_seed="prediction_ledger", label_seed="label_ledger"
    )
    feedback.start_label_ingestion(
        _replay_topics(spark, data_dir, LABELS_TOPIC), store, broker
    ).awaitTermination()
    return feedback.LabelLedger(store, store.predictions)


def ingest_label_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: merge the label topic into `label_ledger`, keeping the first label for each transaction."""
    return _ingest_labels(spark, data_dir).ledger()


def confirmed_label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the label and fraud counts per customer and merchant that label ingestion maintains for live fraud rates."""
    return _ingest_labels(spark, data_dir).counts()


def _run_scoring_loop(
    spark: SparkSession,
    data_dir: str,
    loaded: DataFrame | None = None,
    clocks: Sequence[str] = (),
) -> LiveStore:
    store, broker = _create_store_and_broker(
        spark, data_dir, prediction_seed="prediction_ledger", label_seed="label_ledger"
    )
    if loaded is not None:
        upkeep.load_history(store, loaded)
    cleanup_schedule = upkeep.CleanupSchedule(
        store, clocks=[utc(clock) for clock in clocks]
    )
    scorer = Scorer(
        store, broker, load_deployed_bundle(spark, data_dir), cleanups=cleanup_schedule
    )
    with without_state_count(spark):
        query = scorer.start_loop(
            _replay_topics(spark, data_dir, TRANSACTIONS_TOPIC, LABELS_TOPIC)
        )
    query.awaitTermination()
    return store


def backfill_live_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: backfill the live history from `card_transactions` and `prediction_ledger`, then run the scoring loop."""
    store = _run_scoring_loop(spark, data_dir, loaded=transactions(spark, data_dir))
    return store.snapshots.read().select(
        "transaction_id", *WARM_START_FEATURES, "fraud_probability", "decision"
    )


def expire_live_state(
    spark: SparkSession,
    data_dir: str,
    clocks: Sequence[str] = ("2021-04-08",),
    last_clock: str = "2021-04-12",
) -> DataFrame:
    """Job: run the scoring loop with cleanups at the times in `clocks` and at the end, and return the remaining state."""
    store = _run_scoring_loop(spark, data_dir, clocks=clocks)
    upkeep.clean_up_store(store, max(map(utc, (*clocks, last_clock))))
    return upkeep.read_working_state(store)


def shadow_compare_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: compare each bundle's alert volume, quality and cost on the features served by the scoring loop."""
    store = _run_scoring_loop(spark, data_dir)
    bundles = load_all_bundles(spark, table_path(data_dir, "model_bundles"))
    return run_shadow_comparison(
        store.snapshots.read(),
        store.labels.read_added(),
        bundles,
        create_workspace(spark, "shadow"),
    )


def explain_live_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: compute the top ten feature contributions for each scoring loop alert from its stored feature snapshot."""
    snapshots = _run_scoring_loop(spark, data_dir).snapshots.read()
    return explain_alerts(
        snapshots,
        load_deployed_bundle(spark, data_dir),
        create_workspace(spark, "explanations"),
    )


def live_scoring_loop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: run scoring, label feedback and delivery together; return new predictions with fraud rates and final labels."""
    store = _run_scoring_loop(spark, data_dir)
    labels = store.labels.read_added().select("transaction_id", "is_fraud")
    predictions = _read_new_predictions(
        store, "customer_confirmed_fraud_rate", "merchant_confirmed_fraud_rate"
    )
    return predictions.join(labels, "transaction_id", "left")


def publish_outbox(
    spark: SparkSession, data_dir: str, clock: str = "2021-04-12"
) -> DataFrame:
    """Job: publish all pending messages in a single run at time `clock`, and return the updated `outbox_events`."""
    store, broker = _create_store_and_broker(
        spark, data_dir, outbox_seed="outbox_events"
    )
    outbox.start_publisher(store, broker, utc(clock)).awaitTermination()
    return (
        outbox.read_outbox_state(store)
        .withColumn("sent_now", col("delivered_at").isNotNull())
        .drop("delivered_at")
    )


def alert_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a score message to the alert or prediction topic for each stored prediction that has none yet."""
    store, broker = _create_store_and_broker(
        spark,
        data_dir,
        prediction_seed="prediction_ledger",
        outbox_seed="outbox_events",
    )
    outbox.start_alert_routing(store, broker).awaitTermination()
    decision = get_json_object("payload", "$.decision").alias("decision")
    return broker.published().select(
        "message_key", "topic", decision, col("payload").alias("payload_json")
    )


def _compute_minute_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    store, _ = _create_store_and_broker(
        spark, data_dir, prediction_seed="prediction_ledger"
    )
    metering.start_metering(store).awaitTermination()
    return metering.get_minute_count_table(store).read()


def decision_rate_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the per-second rate of each decision type over five-minute windows with a one-minute slide."""
    return service_metrics.compute_decision_rates(
        _compute_minute_counts(spark, data_dir)
    )


def latency_quantile_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute p95 scoring latency per request source over five-minute windows with a one-minute slide."""
    return service_metrics.compute_latency_percentile(
        _compute_minute_counts(spark, data_dir)
    )


def score_bucket_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative distribution of served probabilities over five-minute windows with a one-minute slide."""
    return service_metrics.compute_score_distribution(
        _compute_minute_counts(spark, data_dir)
    )
