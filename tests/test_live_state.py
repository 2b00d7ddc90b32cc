"""Tests for the live store: compaction, per-batch read volume, history backfill and retention."""

import shutil
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from tests import payments as made_up
from tests.payments import (
    DAY,
    HOUR,
    MINUTE,
    START,
    TICK,
    make_event_payload,
    make_label_payload,
    make_message,
    make_payment,
)
from tests.streams import (
    make_out_of_order_events,
    expected_online_features,
    collect_snapshots,
    make_prediction,
)
from tests.support import (
    assert_same_rows,
    make_df,
    collect_by_key,
    rows,
    sum_scan_metric,
    count_spark_jobs,
)
from txnrisk.functions import clock
from txnrisk.operators.live_history import SINGLE, BatchTimeBounds, is_needed_for_batch
from txnrisk.sources import tables, topics
from txnrisk.sources.files import HadoopFileSystem
from txnrisk.sources.tables import AppendTable
from txnrisk.streaming import lookups, outbox, upkeep
from txnrisk.streaming.history import EventHistory
from txnrisk.streaming.runner import without_state_count
from txnrisk.streaming.scoring import Scorer
from txnrisk.streaming.store import LiveStore

NOW = clock.micros_of(START)


def sent(index, time_offset, **overrides):
    """Build a payment merged with its message fields, received at its event time."""
    payment = make_payment(index, time_offset, **overrides)
    return payment | make_message(
        index, make_event_payload(payment), payment["event_timestamp"]
    )


def populate_month_of_payments(store, num_payments):
    """Populate the ledger with payments over the 30 days before `START`: ten per customer, a third at one hot merchant."""
    payments_df = store.spark.range(num_payments).selectExpr(
        "concat('txn', id) AS transaction_id",
        f"concat('cust', id % {num_payments // 10}) AS customer_id",
        f"if(id % 3 = 0, 'shop_hot', concat('shop', id % {num_payments // 10})) AS merchant_id",
        f"timestamp_micros({NOW} - 1 - id * {30 * clock.DAY // num_payments}) AS event_timestamp",
        "10.0D AS amount",
        "false AS degraded_mode",
    )
    store.predictions.append(
        "month", lambda: store.predictions.read_parts([]).unionByName(payments_df, True)
    )


def test_index_compaction_bounds_file_count_as_parts_are_appended(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(lookups, "LOOSE_PARTS", 4)
    spark.range(-10, 0).write.parquet(f"{tmp_path}/seed")
    table = AppendTable(spark, f"{tmp_path}/table", "id bigint", f"{tmp_path}/seed")
    index = lookups.SortedRunIndex(
        table, f"{tmp_path}/lookup", ["id"], seed=table.read_seed, replaces_parts=True
    )
    for i in range(25):
        table.append(
            f"writer{i % 2}-{i:03d}", lambda: spark.range(10 * i, 10 * i + 10, 1, 1)
        )
        index.compact()
    assert sorted(collect_by_key(index.read(), "id")) == list(range(-10, 250))
    parquet_files = [
        file
        for folder in ("table", "lookup")
        for file in Path(tmp_path, folder).rglob("*.parquet")
    ]
    assert sum_scan_metric(index.read(), "numFiles") == len(parquet_files) <= 4


def test_superseded_folders_from_another_process_are_reported_but_not_deleted(
    spark, tmp_path
):
    def open_index(root):
        table = AppendTable(spark, f"{tmp_path}/{root}/table", "id bigint")
        return lookups.SortedRunIndex(
            table, f"{tmp_path}/{root}/lookup", ["id"], replaces_parts=True
        )

    open_index("own").table.append("writer-1", lambda: spark.range(5))
    assert open_index("own").clean() == []
    open_index("own").table.append("writer-2", lambda: spark.range(5, 9))
    inherited_dir = shutil.copytree(tmp_path / "own", tmp_path / "inherited")
    paths_before = set(inherited_dir.rglob("*"))
    skipped_folders = open_index("inherited").clean(col("id") < 2)
    assert skipped_folders == [
        f"{inherited_dir}/lookup/v000001",
        f"{inherited_dir}/table/part=writer-2",
    ]
    assert sorted(collect_by_key(open_index("inherited").read(), "id")) == list(
        range(2, 9)
    ) and paths_before < set(inherited_dir.rglob("*"))


def test_rows_scanned_for_id_lookup_or_small_batch_do_not_grow_with_store_size(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "SORTED_GROUP_ROWS", 2048)
    batch_filter = is_needed_for_batch(
        BatchTimeBounds(NOW, NOW + clock.MINUTE, NOW, clock.DAY)
    )
    rows_scanned = []
    for num_payments in (1500, 150_000):
        store = LiveStore(spark, f"{tmp_path}/{num_payments}")
        populate_month_of_payments(store, num_payments)
        history = EventHistory.of_scorer(store)
        assert history.clean() == store.predictions_by_id.clean() == []
        assert sorted(
            collect_by_key(store.fetch(["txn7", "txn1234", "it's absent"]))
        ) == ["txn1234", "txn7"]
        history_df = history.read().filter(
            lookups.is_one_of("entity_id", ["cust7", "shop8"]) & batch_filter
        )
        rows_scanned.append(
            [
                sum_scan_metric(df, "numOutputRows")
                for df in (store.fetch(["txn7"]), history_df)
            ]
        )
    assert all(0 < large <= small for small, large in zip(*rows_scanned))
    # These IDs span the whole ledger, so only Bloom filters can skip its 74 row groups. Allow a few false positives.
    assert (
        sum_scan_metric(store.fetch([f"txn{i}x" for i in range(40)]), "numOutputRows")
        <= 3 * 2048
    )

    hot_merchant_df = history.read().filter(
        (col("entity_id") == "shop_hot") & batch_filter
    )
    unaggregated_count, payment_count = hot_merchant_df.agg(
        count_if(col("grain") == SINGLE), F.sum("payments")
    ).first()
    assert (
        payment_count == 50_000
        and unaggregated_count < 2000
        and sum_scan_metric(hot_merchant_df, "numOutputRows") < 5000
    )


def test_incremental_batch_accesses_only_its_state_keys_and_runs_few_jobs(
    spark, new_system, bundle
):
    system = new_system(prediction_seed=[make_prediction(i) for i in range(1000, 6000)])
    system.send(topics.TRANSACTIONS_TOPIC, [sent(i, i * MINUTE) for i in range(3)])
    Scorer(system.store, system.broker, bundle).start(system.events).awaitTermination()
    system.send(
        topics.TRANSACTIONS_TOPIC,
        [sent(i, HOUR) for i in (2, 3, 1000)] + [make_message(9, "{")],
    )
    scorer = Scorer(system.store, system.broker, bundle)
    queries = []
    assert (
        count_spark_jobs(
            spark,
            lambda: queries.append(scorer.start(system.events))
            or queries[0].awaitTermination(),
        )
        <= 12
    )
    progress = queries[0].lastProgress
    (state_operator,) = progress.stateOperators
    assert (
        progress.numInputRows,
        state_operator.numRowsUpdated,
        state_operator.numRowsTotal,
    ) == (4, 4, 5005)
    assert 0 < state_operator.customMetrics["rocksdbGetCount"] <= 12
    assert (
        collect_by_key(collect_snapshots(system))["txn0003"][
            "customer_transactions_24h"
        ]
        == 3
    )


def test_events_received_during_outage_are_degraded_and_excluded_from_history(
    spark, new_system, bundle
):
    events = make_out_of_order_events(60, seed=9)
    system = new_system()
    times = [event["received_at"] for event in events]
    outage_periods = [
        (times[10], times[25]),
        (times[20], times[35]),
        (times[40], times[40]),
        (times[55], None),
    ]
    outage_rows = [
        {"started_at": start, "ended_at": end} for start, end in outage_periods
    ]
    outages_df = make_df(spark, outage_rows, "started_at timestamp, ended_at timestamp")
    unaffected_events = [
        e
        for e in events
        if not (
            times[10] <= e["received_at"] < times[35] or e["received_at"] >= times[55]
        )
    ]
    duplicate_message = make_message(
        999, make_event_payload(events[20], timestamp=times[45].isoformat()), times[45]
    )
    for batch in (events[:30], [*events[30:], duplicate_message]):
        system.send(topics.TRANSACTIONS_TOPIC, batch)
        Scorer(system.store, system.broker, bundle, outages=outages_df).start(
            system.events
        ).awaitTermination()
    snapshots = collect_snapshots(system)
    assert_same_rows(
        [row for row in snapshots if not row["degraded_mode"]],
        expected_online_features(unaffected_events),
    )
    degraded_rows = [
        row
        for row in snapshots
        if row["degraded_mode"] and row["decision"] != "APPROVE"
    ]
    assert_same_rows(
        degraded_rows,
        [
            made_up.expected_history_features(event, [])
            for event in events
            if event not in unaffected_events
        ],
    )


def test_features_match_brute_force_after_history_backfill(spark, new_system, bundle):
    events = make_out_of_order_events(60, seed=10)
    edge_cases = made_up.make_edge_case_payments(150, seed=10)
    historical_rows = [
        row | {"transaction_id": f"old_{row['transaction_id']}"} for row in edge_cases
    ]
    backfill_rows = historical_rows[::2]
    ledger_rows = [
        make_prediction(0, **row) | {"degraded_mode": True}
        for row in historical_rows[1::2]
    ]
    system = new_system(prediction_seed=ledger_rows)
    loaded_counts = [
        upkeep.load_history(
            system.store, make_df(spark, backfill_rows * copies, made_up.PAYMENT_SCHEMA)
        )
        for copies in (2, 1)
    ]
    assert loaded_counts == [150, 0]
    duplicate_message = make_message(
        999, make_event_payload(ledger_rows[0]), ledger_rows[0]["event_timestamp"]
    )
    for batch in (events[:30], [*events[30:], duplicate_message]):
        system.send(topics.TRANSACTIONS_TOPIC, batch)
        Scorer(system.store, system.broker, bundle).start_loop(
            system.both
        ).awaitTermination()

    def expected_features(index, event):
        earlier_arrivals = (
            sorted(historical_rows, key=lambda row: row["transaction_id"])
            + events[:index]
        )
        history = [
            row
            for row in earlier_arrivals
            if row["event_timestamp"] <= event["event_timestamp"]
        ]
        # Ledger rows have no coordinates, which is equivalent to using the current event's location.
        event_location = {
            name: event[name] for name in ("merchant_latitude", "merchant_longitude")
        }
        history.sort(key=lambda row: row["event_timestamp"])
        mature_labels = [
            row
            for row in backfill_rows
            if row["event_timestamp"] + 7 * DAY <= event["event_timestamp"]
        ]
        rates = made_up.expected_fraud_rates(
            event, mature_labels, lambda row: row["is_fraud"] is not None
        )
        return (
            made_up.expected_history_features(
                event,
                [
                    row | event_location if row in historical_rows[1::2] else row
                    for row in history
                ],
            )
            | rates
        )

    assert_same_rows(
        collect_snapshots(system),
        [expected_features(*indexed_event) for indexed_event in enumerate(events)],
    )
    assert set(
        collect_by_key(outbox.read_outbox_state(system.store), "message_key")
    ) == set(collect_by_key(events))
    assert system.store.predictions.read().count() == len(ledger_rows) + len(events)


def test_cleanup_removes_expired_state_without_changing_scores(
    spark, new_system, bundle, monkeypatch
):
    first_cleanup_at = START + 31 * DAY + HOUR
    last_cleanup_at = START + 40 * DAY
    # The second payment is exactly 30 days before the fifth, which arrives with the maximum allowed lateness.
    time_offsets = [HOUR - TICK, HOUR, 9 * DAY, 10 * DAY]
    events = [sent(i, time_offset) for i, time_offset in enumerate(time_offsets)]
    events += [
        sent(4, 30 * DAY + HOUR) | {"received_at": first_cleanup_at},
        sent(5, 39 * DAY),
    ]
    labels = [
        make_message(n, make_label_payload(transaction_id), START + DAY)
        for n, transaction_id in enumerate(["txn0000", "txn0005", "txn0099"])
    ]
    system = new_system()
    store = system.store
    cleanup_schedule = upkeep.CleanupSchedule(system.store, clocks=[first_cleanup_at])
    system.send(
        topics.TRANSACTIONS_TOPIC, [*events, sent(0, 38 * DAY) | {"message_id": 99}]
    )
    system.send(topics.LABELS_TOPIC, labels)
    Scorer(store, system.broker, bundle, cleanups=cleanup_schedule).start_loop(
        system.both
    ).awaitTermination()
    assert_same_rows(collect_snapshots(system), expected_online_features(events)[2:])
    assert min(collect_by_key(EventHistory.of_scorer(store).events())) == "txn0001"

    def simulate_crash(*_):
        raise RuntimeError("simulated stop")

    for method_name in ("reveal", "remove_own"):
        with monkeypatch.context() as patch, pytest.raises(
            RuntimeError, match="simulated stop"
        ):
            patch.setattr(HadoopFileSystem, method_name, simulate_crash)
            upkeep.clean_up_store(store, last_cleanup_at)
    assert upkeep.clean_up_store(store, last_cleanup_at) == []
    files = set(Path(store.root).rglob("*.parquet"))
    assert (
        upkeep.clean_up_store(store, last_cleanup_at) == []
        and set(Path(store.root).rglob("*.parquet")) == files
    )

    expected_state = [("snapshot", f"txn000{n}", None) for n in (3, 4, 5)]
    expected_state += [("history", f"txn000{n}", None) for n in (2, 3, 4, 5)]
    expected_state += [
        ("held_label", "txn0099", None),
        ("customer", "cust_a", 2),
        ("merchant", "shop_a", 2),
    ]
    assert_same_rows(
        upkeep.read_working_state(store),
        [dict(zip(("kind", "item_id", "frauds"), item)) for item in expected_state],
    )
    for folders, oldest_id in (
        ((store.scored.path, store.snapshots.path), "txn0003"),
        ((store.history_path,), "txn0002"),
    ):
        on_disk_df = spark.read.parquet(
            *(
                str(file)
                for folder in folders
                for file in Path(folder).rglob("*.parquet")
            )
        )
        assert on_disk_df.agg(F.min("transaction_id")).first()[0] == oldest_id
    assert (
        store.predictions.read().count() == 6 and store.fetch(["txn0000"]).count() == 1
    )


def test_each_key_is_read_once_when_state_row_counting_is_disabled(
    spark, new_system, bundle
):
    system = new_system(prediction_seed=[make_prediction(i) for i in range(1000, 1200)])
    system.send(topics.TRANSACTIONS_TOPIC, [sent(i, HOUR) for i in (1, 2, 1000)])
    with without_state_count(spark):
        query = Scorer(system.store, system.broker, bundle).start(system.events)
    query.awaitTermination()
    (state_operator,) = query.lastProgress.stateOperators
    # The metric counts reads made while saving state, after each key has already been read once to restore it.
    assert (
        state_operator.numRowsUpdated,
        state_operator.customMetrics["rocksdbGetCount"],
    ) == (202, 0)
    assert set(collect_by_key(collect_snapshots(system))) == {"txn0001", "txn0002"}
