"""Stored event history for the lookback windows of live features."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    collect_set,
    explode,
    floor,
    lit,
    timestamp_micros,
    unix_micros,
    when,
)

from txnrisk.errors import HistoryUnavailableError
from txnrisk.functions.clock import DAY, HOUR
from txnrisk.operators.history import LONGEST_SPAN
from txnrisk.operators.live_history import (
    ALONE_IN_DAY,
    BatchTimeBounds,
    gather_marks,
    is_single_event,
    to_history_marks,
    with_totals,
)
from txnrisk.runtime import union_all
from txnrisk.settings import DEFAULT_SETTINGS, Settings
from txnrisk.sources.files import HadoopFileSystem, is_storage_error
from txnrisk.sources.tables import AppendTable
from txnrisk.streaming.lookups import SortedRunIndex, is_one_of
from txnrisk.streaming.runner import Batch
from txnrisk.streaming.store import LiveStore

# For batches up to this size, customer and merchant IDs are pushed down to state scans as an IN filter.
MAX_IN_FILTER_ROWS = 1000


class NewEventBatch:
    """New events from a batch, with the time bounds and entity IDs needed to read only the relevant stored state."""

    def __init__(self, rows: DataFrame, batch: Batch) -> None:
        self.rows, self.batch = rows, batch
        self._named = rows.withColumn(
            "entity_id", explode(array("customer_id", "merchant_id"))
        )
        entity_ids = (
            collect_set("entity_id") if batch.size <= MAX_IN_FILTER_ROWS else lit(None)
        )
        event_micros = unix_micros("event_timestamp")
        self.first, self.last, self._ids = self._named.agg(
            F.min(event_micros), F.max(event_micros), entity_ids
        ).first()

    def concerning(self, indexes: Sequence[SortedRunIndex]) -> DataFrame:
        """Read the index rows for these events' customers and merchants. The result may include other entities."""
        state_df = union_all(index.read(self.rows.sparkSession) for index in indexes)
        if self._ids is not None:
            return state_df.filter(is_one_of("entity_id", self._ids))
        # A large batch touches most entities anyway, and shuffling by ID would cause skew on hot keys.
        entity_ids_df = broadcast(self._named.select("entity_id"))
        return (
            state_df.join(entity_ids_df, "entity_id", "left_semi")
            if self.batch.is_small
            else state_df
        )


class EventHistory:
    """An index of the events in `tables`, stored individually and as hourly and daily totals per customer and merchant.

    It can use faster, less durable storage than the source tables, and is rebuilt from them if lost. Events scored in
    degraded mode are excluded.
    """

    def __init__(
        self,
        tables: Sequence[AppendTable],
        path: str,
        settings: Settings = DEFAULT_SETTINGS,
    ) -> None:
        self._tables, self._path = tables, path
        self._lateness = round(settings.timeliness.max_age_hours * HOUR)
        # Sort by time before entity, so large batches can skip data by time and small batches by both.
        time_bucket = floor(
            col("micros")
            / when(col("grain").isin(DAY, ALONE_IN_DAY), LONGEST_SPAN).otherwise(DAY)
        )
        sort_cols = ["grain", time_bucket, "entity_id", "micros"]
        self._lookups = [
            SortedRunIndex(
                table,
                f"{path}/{table.name}",
                sort_cols,
                _to_history_rows,
                with_totals,
                "entity_id",
                is_ranged=True,
            )
            for table in tables
        ]

    @classmethod
    def of_scorer(
        cls, store: LiveStore, settings: Settings = DEFAULT_SETTINGS
    ) -> EventHistory:
        """Create the history of a store's scored events and the events preloaded before it went live."""
        return cls([store.predictions, store.loaded], store.history_path, settings)

    def marks_for(self, new_events: NewEventBatch) -> DataFrame:
        """Run `gather_marks` for new events, raising `HistoryUnavailableError` if the history's own storage fails.

        Any other error, such as one from the ledger or the shared directory, fails the batch, which is then retried.
        """
        has_history = new_events.first is not None and any(
            table.parts() for table in self._tables
        )
        bounds = BatchTimeBounds(
            new_events.first, new_events.last, new_events.batch.first, self._lateness
        )
        try:
            for index in self._lookups if has_history else ():
                index.compact()
            return gather_marks(
                new_events.rows,
                new_events.concerning(self._lookups) if has_history else None,
                bounds,
            )
        except Exception as error:
            if has_history and is_storage_error(error):
                self._probe(bounds)
            raise

    def read(self) -> DataFrame:
        """Read all history rows, in the format produced by `to_history_marks`."""
        return union_all(index.read() for index in self._lookups)

    def events(self) -> DataFrame:
        """Return the `transaction_id` and `expires_at` of each retained event."""
        customer_events = self.read().filter(
            is_single_event() & (col("kind") == "customer")
        )
        return customer_events.select(
            "transaction_id",
            timestamp_micros(col("micros") + self._lifetime).alias("expires_at"),
        )

    def clean(self, as_of_micros: int | None = None) -> list[str]:
        """Run `SortedRunIndex.clean`, dropping rows that even a late event arriving from `as_of_micros` on cannot need."""
        is_expired = (
            None
            if as_of_micros is None
            else col("micros") < as_of_micros - self._lifetime
        )
        return [path for index in self._lookups for path in index.clean(is_expired)]

    @property
    def _lifetime(self) -> int:
        return LONGEST_SPAN + self._lateness

    def _probe(self, bounds: BatchTimeBounds) -> None:
        """Health-check the history's storage with a write and a time-range read, without touching other storage."""
        fs = HadoopFileSystem(self._tables[0].spark)
        try:
            with fs.temporary_folder(f"{self._path}/_probes") as temp_dir:
                fs.write_text(f"{temp_dir}/probe", "probe")
            for index in self._lookups:
                in_lookback = col("micros").between(
                    bounds.first - LONGEST_SPAN, bounds.last
                )
                index.read(with_loose_parts=False).filter(in_lookback).write.format(
                    "noop"
                ).mode("append").save()
        except Exception as error:
            if not is_storage_error(error):
                raise
            raise HistoryUnavailableError(
                f"cannot use the event history at {self._path}"
            ) from error


def _to_history_rows(events: DataFrame) -> DataFrame:
    return to_history_marks(
        events.filter("NOT degraded_mode")
        if "degraded_mode" in events.columns
        else events
    )
