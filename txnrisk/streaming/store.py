"""Tables maintained by the streaming jobs.

State keyed by transaction ID is kept in Spark's state store; see `state`. Per-customer and per-merchant state is kept
in Parquet to avoid skew: a state store would assign a high-volume merchant's entire month of data to one task.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from txnrisk.schemas import (
    LABEL_SCHEMA,
    NUMERIC_FEATURES,
    OUTBOX_SCHEMA,
    PREDICTION_SCHEMA,
)
from txnrisk.sources.files import HadoopFileSystem
from txnrisk.sources.tables import AppendTable
from txnrisk.streaming.lookups import SortedRunIndex, is_one_of

ARRIVAL_SCHEMA = "message_id bigint, received_at timestamp"
DERIVED_FEATURE_SCHEMA = ", ".join(
    f"{name} double" for name in NUMERIC_FEATURES if name != "amount"
)
ID_COLUMNS = ("transaction_id", "customer_id", "merchant_id")

_REJECTION_SCHEMA = """
    error_type string, error_message string, payload_schema_version string, payload_transaction_id string,
    payload_bytes int
"""
REJECTED_MESSAGE_SCHEMA = (
    f"source_topic string, message_key string, {_REJECTION_SCHEMA}"
)
_DEAD_LETTER_SCHEMA = f"""
    source_topic string, message_id bigint, message_key string, received_at timestamp, {_REJECTION_SCHEMA}
"""
_MERCHANT_LOCATION_SCHEMA = "merchant_latitude double, merchant_longitude double"
# The ledger includes every column that the history is derived from, so a lost history can be rebuilt.
_LEDGER_SCHEMA = f"{PREDICTION_SCHEMA}, threshold_version string, raw_score double, {ARRIVAL_SCHEMA}, {_MERCHANT_LOCATION_SCHEMA}"
# A snapshot stores a prediction with its full event and features, so that it can be explained and audited.
_SNAPSHOT_SCHEMA = f"""
    {_LEDGER_SCHEMA}, customer_state string, customer_home_latitude double, customer_home_longitude double,
    city_population bigint, {DERIVED_FEATURE_SCHEMA}
"""
_MATCHED_LABEL_SCHEMA = f"""
    {LABEL_SCHEMA}, customer_id string, merchant_id string, known_at timestamp, known_after bigint
"""
_LOADED_HISTORY_SCHEMA = f"""
    transaction_id string, customer_id string, merchant_id string, event_timestamp timestamp, amount double,
    {_MERCHANT_LOCATION_SCHEMA}, {ARRIVAL_SCHEMA}, is_fraud boolean
"""


class LiveStore:
    """Ledgers, snapshots, outbox and checkpoints under `root`. The `*_seed` arguments name existing tables to start from."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        *,
        prediction_seed: str | None = None,
        label_seed: str | None = None,
        outbox_seed: str | None = None,
        history_path: str | None = None,
    ) -> None:
        self.spark = spark
        self.root = root
        self.history_path = history_path or f"{root}/history"
        self.predictions = self.table("predictions", _LEDGER_SCHEMA, prediction_seed)
        self.labels = self.table("labels", _MATCHED_LABEL_SCHEMA, label_seed)
        self.loaded = self.table("loaded", _LOADED_HISTORY_SCHEMA)
        self.dead_letters = self.table("dead_letters", _DEAD_LETTER_SCHEMA)
        self.outbox = self.table("outbox", OUTBOX_SCHEMA, outbox_seed)
        self.receipts = self.table(
            "outbox_receipts", "outbox_id bigint, delivered_at timestamp"
        )
        # Batches are committed to `scored`, and cleanups later compact them out of it. Read them through `snapshots`.
        self.scored = self.table("scored", _SNAPSHOT_SCHEMA)
        self.snapshots = SortedRunIndex(
            self.scored, f"{root}/snapshots", ["received_at"], replaces_parts=True
        )
        seed_reader = self.predictions.read_seed if prediction_seed else None
        self.predictions_by_id = self.lookup(
            self.predictions,
            "by_id",
            ID_COLUMNS[:1],
            key=ID_COLUMNS[0],
            seed=seed_reader,
        )

    def fetch(self, transaction_ids: Collection[str]) -> DataFrame:
        """Return the stored predictions for a small set of transactions, reading only the matching row groups."""
        return self.predictions_by_id.read().filter(
            is_one_of("transaction_id", transaction_ids)
        )

    def table(self, name: str, schema: str, seed: str | None = None) -> AppendTable:
        return AppendTable(self.spark, f"{self.root}/{name}", schema, seed)

    def lookup(
        self, table: AppendTable, name: str, sort_columns: Sequence[str], **options: Any
    ) -> SortedRunIndex:
        return SortedRunIndex(
            table, f"{self.root}/lookups/{table.name}_{name}", sort_columns, **options
        )

    def checkpoint(self, job: str) -> str:
        return f"{self.root}/checkpoints/{job}"

    def note_load(self, max_event_micros: int) -> None:
        """Record the latest event time of a history load, in microseconds. Call this before writing the loaded rows."""
        HadoopFileSystem(self.spark).write_text(
            f"{self.root}/loaded_until/{max_event_micros}", ""
        )

    def loaded_until(self) -> int | None:
        return max(
            map(
                int,
                HadoopFileSystem(self.spark).names(
                    f"{self.root}/loaded_until", "*[0-9]"
                ),
            ),
            default=None,
        )
