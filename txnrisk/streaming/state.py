"""Deduplicate messages and match labels to transactions using Spark's state store.

A single streaming aggregation, keyed by transaction ID and backed by RocksDB, retains each transaction's first accepted
event and first valid label indefinitely. A micro-batch accesses only its own keys, so the cost of dropping a duplicate
or buffering a label until its transaction arrives does not grow with the history. Partial aggregation merges duplicates
before the shuffle.

Values are ordered by micro-batch timestamp and then by arrival, so the first value is never replaced. It is new if and
only if it has the current micro-batch's timestamp.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    current_timestamp,
    expr,
    lit,
    posexplode,
    struct,
    unix_micros,
    unix_millis,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from txnrisk.operators import messages
from txnrisk.operators.labels import deduplicate_labels, label_sort_key
from txnrisk.runtime import map_concurrently, union_all
from txnrisk.schemas import ARRIVAL_ORDER_COLUMNS, LABEL_SCHEMA, TRANSACTION_SCHEMA
from txnrisk.settings import DEFAULT_SETTINGS, TimelinessSettings
from txnrisk.sources import topics
from txnrisk.sources.files import HadoopFileSystem
from txnrisk.sources.tables import (
    AppendTable,
    create_local_dataframe,
    get_writer_name_from_part,
)
from txnrisk.streaming import runner
from txnrisk.streaming.store import REJECTED_MESSAGE_SCHEMA, ID_COLUMNS, LiveStore

EVENT, LABEL, LETTER = "event", "label", "letter"

_SCHEMAS_BY_KIND = {
    kind: f"received_at timestamp, message_id bigint, {schema}"
    for kind, schema in (
        (EVENT, TRANSACTION_SCHEMA),
        (LABEL, LABEL_SCHEMA),
        (LETTER, REJECTED_MESSAGE_SCHEMA),
    )
}
_CANDIDATE_SCHEMA = ", ".join(
    f"{kind} struct<{schema}>" for kind, schema in _SCHEMAS_BY_KIND.items()
)
_STATE_SCHEMA = ", ".join(
    f"{kind} struct<stamp bigint, value struct<{schema}>>, last_{kind} bigint"
    for kind, schema in _SCHEMAS_BY_KIND.items()
)
# The only columns that the state needs from rows that are already stored.
_RETAINED_COLUMNS = {*ID_COLUMNS, *ARRIVAL_ORDER_COLUMNS, "source_topic"}
# Stored rows get a timestamp that sorts before every micro-batch.
_STORED_STAMP = 0


@dataclass(frozen=True)
class MessageDeduplicator:
    """A streaming `job` that processes each event, label and rejected message once.

    `stored` maps each record kind to the table of its processed records. Rows that the job did not write itself, such
    as seed data, are loaded into the state when the job starts, so they are never reprocessed.
    """

    store: LiveStore
    job: str
    stored: Mapping[str, AppendTable]
    timeliness: TimelinessSettings = DEFAULT_SETTINGS.timeliness

    def start(
        self,
        handler: runner.BatchHandler,
        interval: str | None = None,
        *,
        events: DataFrame | None = None,
        labels: DataFrame | None = None,
        scored: DataFrame | None = None,
        cuts: Sequence[int] = (),
    ) -> StreamingQuery:
        """Start the query over streams of messages and of transactions already `scored` by another job.

        Use `select_records_by_kind` to read the batches passed to `handler`.
        """
        candidate_dfs = [self._stored_rows().withColumn("is_stored", lit(True))]
        if events is not None:
            decoded_df = messages.decode_events(
                _filter_by_topic(events, topics.TRANSACTIONS_TOPIC), self.timeliness
            )
            candidate_dfs.append(
                _classify_messages(
                    messages.with_defaults(decoded_df), topics.TRANSACTIONS_TOPIC, EVENT
                )
            )
        if labels is not None:
            candidate_dfs.append(
                _classify_messages(
                    messages.decode_labels(
                        _filter_by_topic(labels, topics.LABELS_TOPIC)
                    ),
                    topics.LABELS_TOPIC,
                    LABEL,
                )
            )
        if scored is not None:
            candidate_dfs.append(_to_initial_state_candidates(scored, EVENT))
        checkpoint = self.store.checkpoint(self.job)
        return runner.start(
            _emit_new_records(union_all(candidate_dfs)),
            handler,
            checkpoint,
            interval,
            col("at"),
            cuts,
            is_stateful=True,
        )

    def _stored_rows(self) -> DataFrame:
        """Return a stream of the rows stored by other writers.

        Each part is copied once. A writer's new parts are combined into one copy, named after the last of them.
        """
        spark = self.store.spark
        checkpoint = self.store.checkpoint(self.job)
        staging_table = AppendTable(spark, f"{checkpoint}/stored", _CANDIDATE_SCHEMA)
        current_writer = runner.get_writer_name(spark, checkpoint)
        last_copied_by_writer = {
            get_writer_name_from_part(part): part for part in staging_table.parts()
        }

        def copy_new_parts(kind: str) -> None:
            table, new_parts_by_writer = self.stored[kind], {}
            if table.has_seed():
                staging_table.append(
                    f"{kind}.seed",
                    lambda: _to_initial_state_candidates(table.read_seed(), kind),
                )
            for part in table.parts():
                if get_writer_name_from_part(
                    part
                ) != current_writer and f"{kind}.{part}" > last_copied_by_writer.get(
                    get_writer_name_from_part(f"{kind}.{part}"), ""
                ):
                    new_parts_by_writer.setdefault(
                        get_writer_name_from_part(part), []
                    ).append(part)
            for parts in new_parts_by_writer.values():
                staging_table.append(
                    f"{kind}.{parts[-1]}",
                    lambda writer_parts=parts: _to_initial_state_candidates(
                        table.read_parts(writer_parts), kind
                    ),
                )

        map_concurrently(spark, copy_new_parts, self.stored)
        return staging_table.stream_added()


def select_records_by_kind(batch: runner.Batch, kind: str) -> DataFrame:
    """Return a batch's new transactions, newly matched labels or dead letters, depending on `kind`.

    A label includes its transaction's `customer_id` and `merchant_id`, and takes effect at the position
    (`known_at`, `known_after`) in arrival order.
    """
    return batch.rows.filter(col(kind).isNotNull()).select(f"{kind}.*")


def read_pending_labels(store: LiveStore, jobs: Sequence[str]) -> DataFrame:
    """Return the labels not yet matched to a transaction in the given jobs. This scans their entire state."""
    pending_dfs = [create_local_dataframe(store.spark, [], _SCHEMAS_BY_KIND[LABEL])]
    for checkpoint in map(store.checkpoint, jobs):
        if HadoopFileSystem(store.spark).names(f"{checkpoint}/commits", "[0-9]*"):
            state_df = store.spark.read.format("statestore").load(checkpoint)
            values_df = state_df.select(
                col("value").cast(f"struct<{_STATE_SCHEMA}>").alias("value")
            ).select("value.*")
            pending_dfs.append(
                values_df.filter(
                    f"{EVENT} IS NULL AND {LABEL}.stamp <> {_STORED_STAMP}"
                ).select(f"{LABEL}.value.*")
            )
    return deduplicate_labels(union_all(pending_dfs)).join(
        store.labels.read_added(), "transaction_id", "left_anti"
    )


def _filter_by_topic(stream: DataFrame, topic: str) -> DataFrame:
    return stream.filter(col("topic") == topic).drop("topic")


def _build_record_struct(kind: str, columns: set[str] | None = None) -> Column:
    field_names = (
        field_ddl.split()[0] for field_ddl in _SCHEMAS_BY_KIND[kind].split(",")
    )
    return struct(
        *(
            col(name) if columns is None or name in columns else lit(None)
            for name in field_names
        )
    )


def _to_candidates(df: DataFrame, records_by_kind: Mapping[str, Column]) -> DataFrame:
    struct_columns = (
        records_by_kind.get(kind, lit(None)).cast(f"struct<{schema}>")
        for kind, schema in _SCHEMAS_BY_KIND.items()
    )
    return df.select(*struct_columns).toDF(*_SCHEMAS_BY_KIND)


def _to_initial_state_candidates(df: DataFrame, kind: str) -> DataFrame:
    return _to_candidates(
        df,
        {kind: _build_record_struct(kind, _RETAINED_COLUMNS.intersection(df.columns))},
    )


def _classify_messages(decoded_df: DataFrame, topic: str, kind: str) -> DataFrame:
    """Convert each decoded message to a record of the given `kind`, or to a dead letter if it was rejected."""
    is_rejected = messages.is_rejected(decoded_df)
    records_by_kind = {
        kind: when(~is_rejected, _build_record_struct(kind)),
        LETTER: when(is_rejected, _build_record_struct(LETTER)),
    }
    return _to_candidates(
        messages.with_dead_letter_columns(decoded_df, topic), records_by_kind
    )


def _emit_new_records(candidates_df: DataFrame) -> DataFrame:
    """Return each micro-batch's new records, one per row, in the column for its kind, with its effective time in `at`."""
    now_ms, dead_letter = unix_millis(current_timestamp()), col(LETTER)
    keyed_df = candidates_df.withColumns(
        {
            "stamp": when(col("is_stored"), _STORED_STAMP).otherwise(now_ms),
            "transaction": coalesce(
                f"{EVENT}.transaction_id", f"{LABEL}.transaction_id"
            ),
            "message": concat_ws(
                ":",
                dead_letter.source_topic,
                unix_micros(dead_letter.received_at),
                dead_letter.message_id,
            ),
        }
    )
    agg_exprs = []
    for kind in _SCHEMAS_BY_KIND:
        timestamped_record = when(
            col(kind).isNotNull(), struct("stamp", col(kind).alias("value"))
        )
        # Track the latest timestamp too, so that a duplicate does not look new if the clock moves backwards.
        agg_exprs += [
            F.min(timestamped_record).alias(kind),
            F.max(timestamped_record["stamp"]).alias(f"last_{kind}"),
        ]
    updated_df = (
        keyed_df.groupBy("transaction", "message")
        .agg(*agg_exprs)
        .withColumn("now", now_ms)
    )

    is_new = {
        kind: expr(f"{kind}.stamp = now AND last_{kind} = now")
        for kind in _SCHEMAS_BY_KIND
    }
    event, label, dead_letter = (col(f"{kind}.value") for kind in _SCHEMAS_BY_KIND)
    known_at, known_after = label_sort_key(
        label.received_at, event.received_at, event.message_id
    )
    is_new_match = (
        event.isNotNull()
        & (col(f"{LABEL}.stamp") != _STORED_STAMP)
        & (is_new[EVENT] | is_new[LABEL])
    )
    label_fields = {name: event[name] for name in ID_COLUMNS} | {
        "known_at": known_at,
        "known_after": known_after,
    }
    for name, value in label_fields.items():
        label = label.withField(name, value)
    effective_times = (
        when(is_new[EVENT], event.received_at),
        when(is_new_match, known_at),
        when(is_new[LETTER], dead_letter.received_at),
    )
    return (
        updated_df.select(
            "*", posexplode(array(*effective_times)).alias("place", "time")
        )
        .filter(col("time").isNotNull())
        .select(
            unix_micros("time").alias("at"),
            *(
                when(col("place") == i, record)
                for i, record in enumerate((event, label, dead_letter))
            ),
        )
        .toDF("at", *_SCHEMAS_BY_KIND)
    )
