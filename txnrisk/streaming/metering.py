"""Streaming job that maintains the per-minute request counts used for service metrics."""

from __future__ import annotations

from pyspark.sql.functions import unix_micros
from pyspark.sql.streaming import StreamingQuery

from txnrisk.operators.service_metrics import (
    METRIC_INPUT_COLUMNS,
    MINUTE_COUNT_SCHEMA,
    count_requests_per_minute,
)
from txnrisk.sources.tables import AppendTable
from txnrisk.streaming.runner import make_append_handler, start
from txnrisk.streaming.store import LiveStore


def get_minute_count_table(store: LiveStore) -> AppendTable:
    return store.table("minute_counts", MINUTE_COUNT_SCHEMA)


def start_metering(store: LiveStore, interval: str | None = None) -> StreamingQuery:
    """Aggregate the store's prediction ledger into the `minute_counts` table, counting each prediction once."""
    predictions = store.predictions.stream().select(*METRIC_INPUT_COLUMNS)
    process_batch = make_append_handler(
        get_minute_count_table(store),
        lambda batch: count_requests_per_minute(batch.rows),
    )
    return start(
        predictions,
        process_batch,
        store.checkpoint("metering"),
        interval,
        unix_micros("created_at"),
    )
