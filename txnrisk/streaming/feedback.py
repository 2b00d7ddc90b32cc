"""Streaming ingestion of delayed labels: the label ledger and point-in-time fraud rates for later events."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    inline,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
)
from pyspark.sql.streaming import StreamingQuery

from txnrisk.functions.clock import DAY
from txnrisk.operators.history import LABEL_COLUMNS
from txnrisk.operators.labels import label_count_columns, with_known_labels
from txnrisk.runtime import materialize, run_concurrently, union_all
from txnrisk.schemas import ARRIVAL_ORDER_COLUMNS, ENTITIES
from txnrisk.settings import DEFAULT_SETTINGS, Settings
from txnrisk.sources import topics
from txnrisk.sources.tables import AppendTable
from txnrisk.streaming import intake
from txnrisk.streaming.history import NewEventBatch
from txnrisk.streaming.runner import Batch
from txnrisk.streaming.state import (
    EVENT,
    LABEL,
    LETTER,
    MessageDeduplicator,
    read_pending_labels,
    select_records_by_kind,
)
from txnrisk.streaming.store import ID_COLUMNS, LiveStore

# Jobs that buffer pending labels in their state.
INGESTION_JOB = "label_ingestion"
FEEDBACK_JOB = "label_feedback"
LOOP_JOB = "scoring_loop"


class LabelLedger:
    """A store's label ledger for a `transactions` table, with label counts per customer and merchant.

    Only the first label for each transaction is kept. Labels for unknown transactions stay pending in the job's state.
    """

    def __init__(
        self,
        store: LiveStore,
        transactions: AppendTable,
        settings: Settings = DEFAULT_SETTINGS,
    ) -> None:
        self._store = store
        self._transactions = transactions
        self._delay = round(settings.label_delay_days * DAY)
        self._by_time = store.lookup(store.labels, "by_time", ["known_at"])
        index_options = {
            "rows_of": _to_label_counts,
            "roll_up": _sum_counts_per_entity,
            "key": "entity_id",
        }
        seed = self._seeded_labels if store.labels.has_seed() else None
        self._totals = [
            store.lookup(
                store.labels, "counts", ["entity_id"], seed=seed, **index_options
            ),
            store.lookup(store.loaded, "counts", ["entity_id"], **index_options),
        ]

    def with_counts(self, new_events: NewEventBatch) -> DataFrame:
        """Add customer and merchant label counts to each new event, as of its arrival.

        Call this before `record`, while the stored counts still exclude the current batch's labels.
        """

        def to_counts_by_arrival(labels: DataFrame) -> DataFrame:
            arrival_cols = (
                col("known_at").alias("received_at"),
                col("known_after").alias("message_id"),
            )
            return _to_label_counts(labels, *arrival_cols)

        self._totals[0].sort_seed()
        # If the label topic is ahead, some stored labels arrived after these events. Subtract them
        # from the initial counts and add them back at their own position in arrival order.
        later_counts = to_counts_by_arrival(
            self._by_time.read().filter(
                col("known_at") >= timestamp_micros(lit(new_events.batch.first))
            )
        )
        initial_counts = _sum_counts_per_entity(
            union_all(
                [new_events.concerning(self._totals), _negate_counts(later_counts)]
            )
        )
        timeline = materialize(
            union_all(
                [
                    initial_counts,
                    later_counts,
                    to_counts_by_arrival(
                        select_records_by_kind(new_events.batch, LABEL)
                    ),
                ]
            )
        )
        return self._without_immature(
            with_known_labels(
                new_events.rows, _split_by_entity(timeline), ARRIVAL_ORDER_COLUMNS
            ),
            new_events.first,
        )

    def record(self, batch: Batch) -> None:
        """Append the labels that matched a transaction to the ledger, which also updates the counts."""
        self._store.labels.append(
            batch.part, lambda: select_records_by_kind(batch, LABEL)
        )
        for index in (self._by_time, self._totals[0]):
            index.compact()

    def ledger(self) -> DataFrame:
        """Return all stored labels with their customer and merchant. `is_new` is false for seed labels."""
        seed_labels = self._seeded_labels().withColumn("is_new", lit(False))
        new_labels = self._store.labels.read_added().withColumn("is_new", lit(True))
        return new_labels.unionByName(seed_labels).drop("known_at", "known_after")

    def held(self) -> DataFrame:
        """Return the pending labels that have not matched a transaction yet."""
        return read_pending_labels(self._store, (INGESTION_JOB, FEEDBACK_JOB, LOOP_JOB))

    def counts(self) -> DataFrame:
        """Return the `labels` and `frauds` totals per `entity` and `entity_id`."""
        return _sum_counts_per_entity(union_all(index.read() for index in self._totals))

    def clean(self) -> list[str]:
        """Run `SortedRunIndex.clean` on every label index. Labels never expire."""
        return [
            path for index in (self._by_time, *self._totals) for path in index.clean()
        ]

    def _seeded_labels(self) -> DataFrame:
        seed_labels = self._store.labels.read_seed().drop("customer_id", "merchant_id")
        return seed_labels.join(
            self._transactions.read().select(*ID_COLUMNS), "transaction_id", "left"
        )

    def _without_immature(
        self, events_with_counts: DataFrame, min_event_micros: int | None
    ) -> DataFrame:
        """Subtract labels of preloaded transactions that are still within the label delay at each event's time."""
        max_loaded_micros = self._store.loaded_until()
        if (
            min_event_micros is None
            or max_loaded_micros is None
            or max_loaded_micros + self._delay <= min_event_micros
        ):
            return events_with_counts
        event_time = col("event_timestamp")
        recent_transactions = self._store.loaded.read().filter(
            event_time > timestamp_micros(lit(min_event_micros - self._delay))
        )
        # In reverse time order, the labels that precede an event are the ones that mature after it.
        immature_counts = _to_label_counts(
            recent_transactions,
            (-unix_micros(event_time) - self._delay).alias("backwards"),
        )
        events = events_with_counts.withColumnsRenamed(
            {name: f"all_{name}" for name in LABEL_COLUMNS}
        )
        events = materialize(events.withColumn("backwards", -unix_micros(event_time)))
        joined_df = with_known_labels(
            events, _split_by_entity(immature_counts), ["backwards"]
        )
        mature_count_cols = {
            name: joined_df[f"all_{name}"] - joined_df[name] for name in LABEL_COLUMNS
        }
        return joined_df.withColumns(mature_count_cols).select(
            events_with_counts.columns
        )


def _to_label_counts(labels: DataFrame, *more: Column) -> DataFrame:
    """Expand each known label into one count row for its customer and one for its merchant."""
    entity_structs = (
        struct(lit(name).alias("entity"), col(f"{name}_id").alias("entity_id"))
        for name in ENTITIES
    )
    known_labels = labels.filter(
        col("is_fraud").isNotNull() & col("customer_id").isNotNull()
    )
    return known_labels.select(
        inline(array(*entity_structs)), *label_count_columns(), *more
    )


def _sum_counts_per_entity(counts: DataFrame) -> DataFrame:
    return counts.groupBy("entity", "entity_id").agg(
        *(F.sum(name).alias(name) for name in ("labels", "frauds"))
    )


def _negate_counts(counts: DataFrame) -> DataFrame:
    return counts.withColumns({name: -col(name) for name in ("labels", "frauds")})


def _split_by_entity(counts: DataFrame) -> dict[str, DataFrame]:
    return {
        entity: counts.filter(col("entity") == entity).withColumnRenamed(
            "entity_id", f"{entity}_id"
        )
        for entity in ENTITIES
    }


def start_label_ingestion(
    labels: DataFrame,
    store: LiveStore,
    broker: topics.Broker,
    interval: str | None = None,
) -> StreamingQuery:
    """Merge incoming labels into the store's label ledger, routing invalid ones to the dead-letter topic.

    The prediction ledger is also read as a stream, so each new prediction releases its pending label.
    """
    ledger = LabelLedger(store, store.predictions)

    def process_batch(batch: Batch) -> None:
        run_concurrently(
            store.spark,
            lambda: intake.record_dead_letters(store, broker, batch),
            lambda: ledger.record(batch),
        )

    job = MessageDeduplicator(
        store, INGESTION_JOB, {LABEL: store.labels, LETTER: store.dead_letters}
    )
    return job.start(
        process_batch, interval, labels=labels, scored=store.predictions.stream()
    )


def get_label_count_event_table(store: LiveStore) -> AppendTable:
    count_schema = ", ".join(
        f"{entity}_labels bigint, {entity}_frauds bigint" for entity in ENTITIES
    )
    return store.table("counted_events", f"{intake.EVENT_SCHEMA}, {count_schema}")


def start_label_feedback(
    message_stream: DataFrame,
    store: LiveStore,
    settings: Settings = DEFAULT_SETTINGS,
    interval: str | None = None,
) -> StreamingQuery:
    """Append each new event, with the label counts as of its arrival, to the `counted_events` table.

    `message_stream` carries both the transactions and labels topics.
    """
    table = get_label_count_event_table(store)
    ledger = LabelLedger(store, table, settings)

    def process_batch(batch: Batch) -> None:
        table.append(
            batch.part,
            lambda: ledger.with_counts(
                NewEventBatch(select_records_by_kind(batch, EVENT), batch)
            ),
        )
        ledger.record(batch)

    job = MessageDeduplicator(
        store, FEEDBACK_JOB, {EVENT: table, LABEL: store.labels}, settings.timeliness
    )
    return job.start(
        process_batch, interval, events=message_stream, labels=message_stream
    )
