"""Score the transaction topic, either standalone or in a loop with label feedback and outbox delivery."""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    greatest,
    java_method,
    lit,
    timestamp_millis,
    to_json,
)
from pyspark.sql.streaming import StreamingQuery

from txnrisk.errors import HistoryUnavailableError
from txnrisk.models.bundle import Bundle
from txnrisk.operators.features import with_degraded_features, with_features
from txnrisk.operators.history import empty_label_columns
from txnrisk.operators.live_history import with_live_history
from txnrisk.operators.outages import is_in_outage
from txnrisk.operators.scoring import score_by_bundle
from txnrisk.runtime import run_concurrently
from txnrisk.schemas import NUMERIC_FEATURES
from txnrisk.settings import DEFAULT_SETTINGS, Settings
from txnrisk.sources import topics
from txnrisk.streaming import intake, outbox
from txnrisk.streaming.feedback import LOOP_JOB, LabelLedger
from txnrisk.streaming.history import NewEventBatch, EventHistory
from txnrisk.streaming.runner import Batch
from txnrisk.streaming.state import (
    EVENT,
    LABEL,
    LETTER,
    MessageDeduplicator,
    select_records_by_kind,
)
from txnrisk.streaming.store import LiveStore
from txnrisk.streaming.upkeep import CleanupSchedule

log = logging.getLogger(__name__)

# Adds the label counts to new events.
LabelCountProvider = Callable[[NewEventBatch], DataFrame]


class Scorer:
    """Scores each new event once, stores its features and prediction, and enqueues one outbox message.

    An event is scored in degraded mode if it was received during one of the `outages`, a table of periods from
    `started_at` to `ended_at`, or if the history is unavailable. Such events are never approved or added to the history.
    `cleanups` are run between batches.
    """

    def __init__(
        self,
        store: LiveStore,
        broker: topics.Broker,
        bundle: Bundle,
        settings: Settings = DEFAULT_SETTINGS,
        outages: DataFrame | None = None,
        cleanups: CleanupSchedule | None = None,
    ) -> None:
        self._store = store
        self._broker = broker
        self._bundle = bundle
        self._settings = settings
        self._history = EventHistory.of_scorer(store, settings)
        self._is_in_outage = None if outages is None else is_in_outage(outages)
        self._cleanups = cleanups or CleanupSchedule(store, settings)

    def start(self, events: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Score the transaction topic. Without label feedback, both fraud rates stay at their prior."""

        def score_batch(batch: Batch) -> None:
            self._commit(
                batch,
                lambda new_events: new_events.rows.withColumns(empty_label_columns()),
            )

        return self._start("scoring", score_batch, interval, events)

    def start_loop(
        self, messages_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Run scoring, label feedback and delivery as one query, so that incoming labels affect later scores."""
        label_ledger = LabelLedger(self._store, self._store.predictions, self._settings)

        def score_batch(batch: Batch) -> None:
            outbox_df = self._commit(batch, label_ledger.with_counts)
            run_concurrently(
                self._store.spark,
                lambda: outbox.deliver_pending_messages(
                    self._store, self._broker, outbox_df, batch.part
                ),
                lambda: label_ledger.record(batch),
            )

        return self._start(LOOP_JOB, score_batch, interval, messages_df, messages_df)

    def _start(
        self,
        job_name: str,
        score_batch: Callable[[Batch], None],
        interval: str | None,
        events: DataFrame,
        labels: DataFrame | None = None,
    ) -> StreamingQuery:
        store = self._store

        def handle_batch(batch: Batch) -> None:
            self._cleanups.run_due(batch.first)
            run_concurrently(
                store.spark,
                lambda: score_batch(batch),
                lambda: intake.record_dead_letters(store, self._broker, batch),
                store.predictions_by_id.compact,
            )

        tables_by_kind = {EVENT: store.predictions, LETTER: store.dead_letters}
        if labels is not None:
            tables_by_kind[LABEL] = store.labels
        deduplicator = MessageDeduplicator(
            store, job_name, tables_by_kind, self._settings.timeliness
        )
        return deduplicator.start(
            handle_batch,
            interval,
            events=events,
            labels=labels,
            cuts=self._cleanups.clocks,
        )

    def _commit(self, batch: Batch, add_label_counts: LabelCountProvider) -> DataFrame:
        """Score a batch, commit its snapshots and return its outbox rows.

        The ledger, history and outbox are all derived from that commit, so a retry completes them without rescoring.
        """
        store, part = self._store, batch.part
        store.predictions.append(
            part,
            lambda: store.scored.append(
                part, lambda: self._predict(batch, add_label_counts)
            ),
        )
        predictions_df = store.predictions.read_parts([part], batch.rows.sparkSession)
        return outbox.enqueue_predictions(store, predictions_df, part, self._settings)

    def _predict(self, batch: Batch, add_label_counts: LabelCountProvider) -> DataFrame:
        # `current_timestamp` is fixed when a query starts, so read the JVM clock as each row is scored.
        now_ms = java_method(lit("java.lang.System"), lit("currentTimeMillis")).cast(
            "bigint"
        )
        metadata_columns = {
            "reason_codes_json": to_json("reason_codes"),
            "latency_ms": greatest(
                col("scored_at_ms") - batch.started * 1000, lit(0.0)
            ),
            "created_at": timestamp_millis("scored_at_ms"),
            "request_source": lit("stream"),
        }
        scored_df = score_by_bundle(
            self._features(batch, add_label_counts), self._bundle
        )
        return scored_df.withColumn("scored_at_ms", now_ms).withColumns(
            metadata_columns
        )

    def _features(
        self, batch: Batch, add_label_counts: LabelCountProvider
    ) -> DataFrame:
        events = select_records_by_kind(batch, EVENT)
        in_outage = self._is_in_outage
        new_events = NewEventBatch(
            events if in_outage is None else events.filter(~in_outage), batch
        )
        try:
            events_with_counts, history_marks = run_concurrently(
                self._store.spark,
                lambda: add_label_counts(new_events),
                lambda: self._history.marks_for(new_events),
            )
        except HistoryUnavailableError as error:
            log.warning(
                "scoring in degraded mode: %s (%s)",
                error,
                type(error.__cause__).__name__,
            )
            return with_degraded_features(events)
        features_df = with_features(
            with_live_history(events_with_counts, history_marks)
        )
        if in_outage is None:
            return features_df
        columns = list(dict.fromkeys([*events.columns, *NUMERIC_FEATURES]))
        return features_df.select(columns).unionByName(
            with_degraded_features(events.filter(in_outage)).select(columns)
        )
