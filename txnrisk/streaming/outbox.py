"""Outbox for score messages: enqueue them alongside their predictions, then deliver them."""

from __future__ import annotations

from datetime import datetime
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, current_timestamp, lit, unix_micros
from pyspark.sql.streaming import StreamingQuery

from txnrisk.functions.numeric import nested_literal
from txnrisk.operators.messages import score_payload, score_topic
from txnrisk.runtime import materialize
from txnrisk.settings import DEFAULT_SETTINGS, Settings
from txnrisk.sources.files import HadoopFileSystem
from txnrisk.sources.tables import temporary_table
from txnrisk.sources.topics import Broker, to_outgoing_messages
from txnrisk.streaming.runner import Batch, start
from txnrisk.streaming.store import LiveStore


def enqueue_predictions(
    store: LiveStore,
    predictions: DataFrame,
    part: str,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Enqueue one pending message per prediction, with consecutive IDs, and return the messages.

    `predictions` must be read from Parquet files, because IDs are derived from file metadata.
    """

    def build_outbox_rows() -> DataFrame:
        file_name = col("_metadata.file_name")
        row_counts = dict(predictions.groupBy(file_name).count().collect())
        first_id_by_file = dict(
            zip(
                row_counts,
                accumulate(
                    row_counts.values(),
                    initial=_reserve_ids(store, sum(row_counts.values())),
                ),
            )
        )
        threshold_version = coalesce(
            "threshold_version", lit(settings.threshold_version)
        )
        return predictions.select(
            (
                nested_literal(first_id_by_file, "map<string, bigint>")[file_name]
                + col("_metadata.row_index")
            ).alias("outbox_id"),
            score_topic().alias("topic"),
            col("transaction_id").alias("message_key"),
            score_payload(threshold_version).alias("payload_json"),
            lit(None).alias("published_at"),
            lit(0).alias("attempts"),
            "created_at",
        )

    return store.outbox.append(part, build_outbox_rows)


def _reserve_ids(store: LiveStore, count: int) -> int:
    """Reserve `count` unused IDs and return the first.

    A failed batch leaves a gap. If the counter file is missing or truncated, the outbox is scanned for the last ID.
    """
    fs = HadoopFileSystem(store.spark)
    counter_path = f"{store.root}/last_outbox_id"
    counter_text = fs.read_text(counter_path) if fs.exists(counter_path) else ""
    last_id = (
        int(counter_text)
        if counter_text.endswith("\n")
        else store.outbox.read().agg(F.max("outbox_id")).first()[0] or 0
    )
    fs.write_text(counter_path, f"{last_id + count}\n")
    return last_id + 1


def deliver_pending_messages(
    store: LiveStore,
    broker: Broker,
    outbox_df: DataFrame,
    part: str,
    delivery_time: datetime | None = None,
) -> None:
    """Publish the pending rows of `outbox_df`, recording delivery receipts only after publishing succeeds."""
    receipt_index = store.lookup(
        store.receipts,
        "by_id",
        ["outbox_id"],
        rows_of=lambda df: df.select("outbox_id"),
    )

    def publish_pending() -> DataFrame:
        pending_df = outbox_df.filter(col("published_at").isNull())
        if not store.receipts.is_blank():
            min_id, max_id = (
                bound or 0
                for bound in pending_df.agg(
                    F.min("outbox_id"), F.max("outbox_id")
                ).first()
            )
            receipt_index.compact()
            delivered_df = receipt_index.read().filter(
                col("outbox_id").between(min_id, max_id)
            )
            pending_df = materialize(
                pending_df.join(delivered_df, "outbox_id", "left_anti")
            )
        broker.publish(
            to_outgoing_messages(
                pending_df,
                *map(col, ("topic", "outbox_id", "message_key", "payload_json")),
            ),
            part,
        )
        return pending_df.withColumn(
            "delivered_at", lit(delivery_time) if delivery_time else current_timestamp()
        )

    store.receipts.append(part, publish_pending)


def read_outbox_state(store: LiveStore) -> DataFrame:
    """Read the outbox with delivery receipts applied. `delivered_at` is set for messages this store delivered."""
    delivered_at = col("delivered_at")
    updated_cols = {
        "published_at": coalesce("published_at", delivered_at),
        "attempts": col("attempts") + delivered_at.isNotNull().cast("int"),
    }
    return (
        store.outbox.read()
        .join(store.receipts.read(), "outbox_id", "left")
        .withColumns(updated_cols)
    )


def start_publisher(
    store: LiveStore,
    broker: Broker,
    delivery_time: datetime | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Deliver pending outbox messages, timestamping receipts with `delivery_time` or, by default, the current time."""

    def process_batch(batch: Batch) -> None:
        deliver_pending_messages(store, broker, batch.rows, batch.part, delivery_time)

    return start(
        store.outbox.stream(),
        process_batch,
        store.checkpoint("publisher"),
        interval,
        col("outbox_id"),
    )


def start_alert_routing(
    store: LiveStore,
    broker: Broker,
    settings: Settings = DEFAULT_SETTINGS,
    interval: str | None = None,
) -> StreamingQuery:
    """Enqueue and publish a message for every prediction in the ledger that does not have one.

    The scoring jobs enqueue their own messages. This job is for externally written ledgers and must not
    share a store with a scorer. The outbox is read once, to deduplicate the predictions that exist on first
    start. After that, the stream's offsets ensure each new prediction is processed exactly once.
    """

    def process_batch(batch: Batch) -> None:
        unqueued_df = batch.rows
        if batch.is_opening:
            queued_ids = store.outbox.read().select(
                col("message_key").alias("transaction_id")
            )
            unqueued_df = unqueued_df.join(queued_ids, "transaction_id", "left_anti")
        with temporary_table(unqueued_df) as staged_df:
            deliver_pending_messages(
                store,
                broker,
                enqueue_predictions(store, staged_df, batch.part, settings),
                batch.part,
            )

    checkpoint = store.checkpoint("alert_routing")
    return start(
        store.predictions.stream(),
        process_batch,
        checkpoint,
        interval,
        unix_micros("created_at"),
    )
