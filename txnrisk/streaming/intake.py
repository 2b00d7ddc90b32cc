"""Ingestion stages of the streaming pipeline, each runnable as a standalone job.

Like all live jobs, they take a stream from `Broker.subscribe` or `replay_message_tables` and return the started query.
Pending messages are processed in arrival order, so results do not depend on how a backlog is split into batches. An
out-of-order message still sees everything that arrived before it, but results that are already stored are not updated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, timestamp_micros
from pyspark.sql.streaming import StreamingQuery

from txnrisk.operators import messages
from txnrisk.operators.features import with_features
from txnrisk.operators.history import empty_label_columns
from txnrisk.operators.live_history import with_live_history
from txnrisk.runtime import repartition_if_small
from txnrisk.schemas import ARRIVAL_ORDER_COLUMNS, TRANSACTION_SCHEMA
from txnrisk.settings import DEFAULT_SETTINGS, Settings
from txnrisk.sources import topics
from txnrisk.sources.tables import AppendTable
from txnrisk.streaming.history import NewEventBatch, EventHistory
from txnrisk.streaming.runner import Batch, make_append_handler, start
from txnrisk.streaming.state import (
    EVENT,
    LETTER,
    MessageDeduplicator,
    select_records_by_kind,
)
from txnrisk.streaming.store import ARRIVAL_SCHEMA, DERIVED_FEATURE_SCHEMA, LiveStore

EVENT_SCHEMA = f"{TRANSACTION_SCHEMA}, {ARRIVAL_SCHEMA}"


def record_dead_letters(store: LiveStore, broker: topics.Broker, batch: Batch) -> None:
    """Store and publish the rejected messages of a batch."""
    dead_letters = store.dead_letters.append(
        batch.part, lambda: select_records_by_kind(batch, LETTER)
    )
    broker.publish(messages.to_dead_letter_messages(dead_letters), batch.part)


def start_dead_letters(
    message_stream: DataFrame,
    store: LiveStore,
    broker: topics.Broker,
    settings: Settings = DEFAULT_SETTINGS,
    interval: str | None = None,
) -> StreamingQuery:
    """Route rejected transaction and label messages to the dead-letter topic, ignoring redeliveries."""
    job = MessageDeduplicator(
        store, "dead_letters", {LETTER: store.dead_letters}, settings.timeliness
    )
    return job.start(
        lambda batch: record_dead_letters(store, broker, batch),
        interval,
        events=message_stream,
        labels=message_stream,
    )


def get_timeliness_table(store: LiveStore) -> AppendTable:
    return store.table(
        "verdicts",
        f"{ARRIVAL_SCHEMA}, transaction_id string, event_timestamp timestamp, lag_micros bigint, verdict string",
    )


def start_timeliness_check(
    events: DataFrame,
    store: LiveStore,
    settings: Settings = DEFAULT_SETTINGS,
    interval: str | None = None,
) -> StreamingQuery:
    """Record in the `verdicts` table whether each valid message was on time, stale or future-dated."""
    table = get_timeliness_table(store)
    arrival_index = store.lookup(
        table,
        "by_arrival",
        ARRIVAL_ORDER_COLUMNS,
        rows_of=lambda df: df.select(*ARRIVAL_ORDER_COLUMNS),
    )

    def classify_timeliness(batch: Batch) -> DataFrame:
        transaction_messages = repartition_if_small(
            batch.rows.filter(col("topic") == topics.TRANSACTIONS_TOPIC)
        )
        valid_df = messages.decode_events(
            transaction_messages, settings.timeliness
        ).filter("is_valid")
        # A redelivery keeps its `received_at`, so deduplication only needs to read the batch's time range.
        time_bounds = (
            timestamp_micros(lit(micros)) for micros in (batch.first, batch.last)
        )
        arrival_index.compact()
        existing_df = arrival_index.read().filter(
            col("received_at").between(*time_bounds)
        )
        return (
            valid_df.select(table.read_parts([]).columns)
            .distinct()
            .join(existing_df, list(ARRIVAL_ORDER_COLUMNS), "left_anti")
        )

    return start(
        events,
        make_append_handler(table, classify_timeliness),
        store.checkpoint("time_gate"),
        interval,
    )


def get_transaction_table(store: LiveStore) -> AppendTable:
    return store.table("transactions", EVENT_SCHEMA)


def start_deduplication(
    events: DataFrame,
    store: LiveStore,
    settings: Settings = DEFAULT_SETTINGS,
    interval: str | None = None,
) -> StreamingQuery:
    """Append each transaction to the `transactions` table exactly once, keeping its first accepted message."""
    table = get_transaction_table(store)
    job = MessageDeduplicator(
        store, "deduplication", {EVENT: table}, settings.timeliness
    )
    return job.start(
        make_append_handler(table, lambda batch: select_records_by_kind(batch, EVENT)),
        interval,
        events=events,
    )


def get_live_feature_table(store: LiveStore) -> AppendTable:
    return store.table("features", f"{EVENT_SCHEMA}, {DERIVED_FEATURE_SCHEMA}")


def start_feature_computation(
    events: DataFrame,
    store: LiveStore,
    settings: Settings = DEFAULT_SETTINGS,
    interval: str | None = None,
) -> StreamingQuery:
    """Append each new event and its model features to the `features` table, which also feeds the event history."""
    table = get_live_feature_table(store)
    history = EventHistory([table], store.history_path, settings)

    def compute_features(batch: Batch) -> DataFrame:
        new_events = NewEventBatch(select_records_by_kind(batch, EVENT), batch)
        return with_features(
            with_live_history(
                new_events.rows, history.marks_for(new_events)
            ).withColumns(empty_label_columns())
        )

    job = MessageDeduplicator(store, "features", {EVENT: table}, settings.timeliness)
    return job.start(
        make_append_handler(table, compute_features), interval, events=events
    )
