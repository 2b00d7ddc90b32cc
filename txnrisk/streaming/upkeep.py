"""Backfill a live store before go-live, then expire and compact its data. Neither changes a scoring decision."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    lit,
    timestamp_micros,
    unix_micros,
    xxhash64,
)

from txnrisk.functions.clock import DAY, micros_of
from txnrisk.operators.ordered import first_per_key, with_global_row_number
from txnrisk.runtime import is_small, materialize, run_concurrently, union_all
from txnrisk.settings import DEFAULT_SETTINGS, Settings
from txnrisk.sources.reports import write_json
from txnrisk.sources.tables import temporary_table
from txnrisk.streaming.feedback import LabelLedger
from txnrisk.streaming.history import EventHistory
from txnrisk.streaming.store import LiveStore

_ITEM_COLUMNS = (
    "kind",
    "item_id",
    "expires_at",
    "fraud_probability",
    "labels",
    "frauds",
)


def load_history(
    store: LiveStore, transactions: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> int:
    """Backfill the history and label counts used for scoring from `transactions` and the store's seed ledger.

    Loaded rows are not scored, and are treated as arriving before all messages, in event-time order. A transaction's
    label counts only for events dated at least the label delay after it. Ledger rows contribute no merchant location or
    label. Rows already in the history are skipped, so loading is idempotent. Returns the number of rows added.
    """
    base_columns = [
        "transaction_id",
        "customer_id",
        "merchant_id",
        "event_timestamp",
        "amount",
    ]
    candidates_df = union_all(
        [
            transactions.select(
                *base_columns, "merchant_latitude", "merchant_longitude", "is_fraud"
            ),
            store.predictions.read_seed().select(base_columns),
        ]
    )
    existing_ids_df = union_all(
        table.read_added().select("transaction_id")
        for table in (store.loaded, store.predictions)
    )
    with temporary_table(
        _deduplicate_transactions(candidates_df).join(
            existing_ids_df, "transaction_id", "left_anti"
        )
    ) as new_df:
        row_count, max_event_micros = new_df.agg(
            count("*"), F.max(unix_micros("event_timestamp"))
        ).first()
        if row_count:
            store.note_load(max_event_micros)
            # Loaded rows have no arrival time, so a sequential `message_id` defines their order.
            numbered_df = with_global_row_number(
                new_df, "message_id", ["event_timestamp", "transaction_id"], row_count
            )
            numbered_df = numbered_df.withColumn(
                "message_id", col("message_id") + store.loaded.read().count()
            )
            part_name = f"load-{len(store.loaded.parts()):06d}"
            store.loaded.append(
                part_name, lambda: numbered_df.withColumn("received_at", lit(None))
            )
    history = EventHistory.of_scorer(store, settings)
    label_ledger = LabelLedger(store, store.predictions, settings)
    run_concurrently(store.spark, history.clean, label_ledger.clean)
    return row_count


def clean_up_store(
    store: LiveStore, as_of: datetime, settings: Settings = DEFAULT_SETTINGS
) -> list[str]:
    """Drop the snapshots and history that expire before `as_of`, and compact appended parts into sorted runs.

    Ledgers, the outbox, label counts and pending labels are fully retained. Each table is updated by a single rename, so
    an interrupted cleanup can be completed by rerunning it. It must not run concurrently with a scorer on the same
    store; see `CleanupSchedule`.

    A process deletes only the directories it created. Superseded directories from earlier processes are never read
    again. Their paths are returned and written to the store's `superseded.json` for external cleanup.
    """
    return _expire_and_compact(store, micros_of(as_of), settings)


class CleanupSchedule:
    """Runs a scorer's cleanups when message arrival time passes one of the `clocks`, or midnight UTC if `daily` is set."""

    def __init__(
        self,
        store: LiveStore,
        settings: Settings = DEFAULT_SETTINGS,
        clocks: Sequence[datetime] = (),
        daily: bool = False,
    ) -> None:
        self._store = store
        self._settings = settings
        self._is_daily = daily
        self.clocks = sorted(map(micros_of, clocks))
        self._done = None

    def run_due(self, now_micros: int) -> None:
        due_times = [run_at for run_at in self.clocks if run_at <= now_micros] + [
            now_micros - now_micros % DAY
        ] * self._is_daily
        if due_times and (self._done is None or max(due_times) > self._done):
            _expire_and_compact(self._store, max(due_times), self._settings)
            self._done = max(due_times)


def read_working_state(
    store: LiveStore, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return one row per stored item, tagged by `kind`: a snapshot, history event, pending label or entity's counts."""
    label_ledger = LabelLedger(store, store.predictions, settings)
    snapshot_ttl = _get_snapshot_ttl(settings)
    expires_at = timestamp_micros(unix_micros("received_at") + snapshot_ttl).alias(
        "expires_at"
    )
    dfs_by_kind = {
        "snapshot": store.snapshots.read().select(
            "transaction_id", expires_at, "fraud_probability"
        ),
        "history": EventHistory.of_scorer(store, settings).events(),
        "held_label": label_ledger.held().select("transaction_id"),
    }
    item_dfs = [
        df.withColumnRenamed("transaction_id", "item_id").withColumn("kind", lit(kind))
        for kind, df in dfs_by_kind.items()
    ]
    counts_df = label_ledger.counts().withColumnsRenamed(
        {"entity": "kind", "entity_id": "item_id"}
    )
    return union_all([*item_dfs, counts_df]).select(*_ITEM_COLUMNS)


def _deduplicate_transactions(df: DataFrame) -> DataFrame:
    """Return one row per transaction, preferring rows with a merchant location.

    When there are few duplicates, only the duplicated transactions are shuffled as full rows.
    """
    hashed_df = df.withColumn("id_hash", xxhash64("transaction_id"))
    duplicate_hashes_df = materialize(
        hashed_df.groupBy("id_hash").count().filter("count > 1").select("id_hash")
    )
    dedup_args = ["transaction_id"], [col("merchant_latitude").isNull()]
    if not is_small(duplicate_hashes_df):
        return first_per_key(df, *dedup_args)
    unique_df, duplicates_df = (
        hashed_df.join(broadcast(duplicate_hashes_df), "id_hash", how)
        for how in ("left_anti", "left_semi")
    )
    return unique_df.unionByName(first_per_key(duplicates_df, *dedup_args)).drop(
        "id_hash"
    )


def _get_snapshot_ttl(settings: Settings) -> int:
    return round(settings.snapshot_days * DAY)


def _expire_and_compact(
    store: LiveStore, as_of_micros: int, settings: Settings
) -> list[str]:
    is_expired = col("received_at") < timestamp_micros(
        lit(as_of_micros - _get_snapshot_ttl(settings))
    )
    superseded_per_table = run_concurrently(
        store.spark,
        lambda: store.snapshots.clean(is_expired),
        lambda: EventHistory.of_scorer(store, settings).clean(as_of_micros),
        LabelLedger(store, store.predictions, settings).clean,
        store.predictions_by_id.clean,
    )
    superseded_paths = sorted(path for paths in superseded_per_table for path in paths)
    write_json(store.spark, f"{store.root}/superseded.json", superseded_paths)
    return superseded_paths
