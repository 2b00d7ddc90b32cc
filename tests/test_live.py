"""Test the streaming jobs against brute-force results, across restarts from the same checkpoint."""

import json
import random
import shutil
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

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
    arrival,
    split_into_thirds,
    make_out_of_order_events,
    expected_online_features,
    collect_snapshots,
    make_prediction,
    add_duplicate_and_invalid_messages,
)
from tests.support import assert_same_rows, make_df, collect_by_key, rows
from txnrisk.operators import attribution, messages, service_metrics
from txnrisk.operators.features import build_feature_table
from txnrisk.operators.labels import label_rate_columns
from txnrisk.operators.scoring import score_by_bundle
from txnrisk.plans.live import audit_parity, explain_alerts
from txnrisk.schemas import NUMERIC_FEATURES, OUTBOX_SCHEMA, PREDICTION_SCHEMA
from txnrisk.sources import topics
from txnrisk.sources.files import HadoopFileSystem
from txnrisk.streaming import feedback, intake, metering, outbox, runner
from txnrisk.streaming.history import EventHistory
from txnrisk.streaming.scoring import Scorer


def test_features_match_brute_force_across_restarts(new_system, either_slicing):
    events = make_out_of_order_events(450, seed=1)
    system = new_system()
    for batch in split_into_thirds(add_duplicate_and_invalid_messages(events)):
        system.send(topics.TRANSACTIONS_TOPIC, batch)
        intake.start_feature_computation(system.events, system.store).awaitTermination()
    assert_same_rows(
        intake.get_live_feature_table(system.store).read(),
        expected_online_features(events),
    )


def test_features_include_all_earlier_arrivals_when_batches_overlap(new_system):
    def make_event(index, event_offset, arrival_offset):
        payment = make_payment(index, event_offset)
        return payment | make_message(
            index, make_event_payload(payment), START + arrival_offset
        )

    earlier_events = [make_event(i, i * HOUR, i * HOUR) for i in range(5)]
    delayed_event = make_event(5, 10 * HOUR, 10 * HOUR)
    later_arrival = make_event(6, 5 * HOUR, 10 * HOUR + TICK)
    system = new_system()
    for batch in ([*earlier_events, later_arrival], [delayed_event]):
        system.send(topics.TRANSACTIONS_TOPIC, batch)
        intake.start_feature_computation(system.events, system.store).awaitTermination()
    assert_same_rows(
        intake.get_live_feature_table(system.store).read(),
        expected_online_features([*earlier_events, delayed_event, later_arrival]),
    )


def test_backlog_is_split_at_same_timestamps_for_both_topics(spark, new_system):
    system = new_system()
    payments = [make_payment(i, i * HOUR) for i in range(4)]
    for i, row in reversed(list(enumerate(payments))):
        system.send(
            topics.TRANSACTIONS_TOPIC,
            [make_message(i, make_event_payload(row), row["event_timestamp"])],
        )
    system.send(
        topics.LABELS_TOPIC,
        [
            make_message(n, make_label_payload(f"txn000{n}"), START + (n + 1) * HOUR)
            for n in range(3)
        ],
    )
    spark.conf.set(runner.BATCH_ROWS_CONF_KEY, 3)
    try:
        feedback.start_label_feedback(system.both, system.store).awaitTermination()
    finally:
        spark.conf.unset(runner.BATCH_ROWS_CONF_KEY)
    label_count_table = feedback.get_label_count_event_table(system.store)
    assert len(label_count_table.parts()) == 3
    assert_same_rows(
        label_count_table.read(),
        [{"transaction_id": f"txn000{n}", "customer_frauds": n} for n in range(4)],
    )


def test_streaming_features_match_batch_features_for_in_order_events(spark, new_system):
    payments = [
        row | {"is_fraud": None} for row in made_up.make_edge_case_payments(120, seed=2)
    ]
    payments.sort(key=lambda row: (row["event_timestamp"], row["transaction_id"]))
    system = new_system()
    system.send(
        topics.TRANSACTIONS_TOPIC,
        [
            make_message(n, make_event_payload(row), row["event_timestamp"])
            for n, row in enumerate(payments)
        ],
    )
    intake.start_feature_computation(system.events, system.store).awaitTermination()
    batch_features_df = build_feature_table(
        make_df(spark, payments, made_up.PAYMENT_SCHEMA)
    ).select("transaction_id", *NUMERIC_FEATURES)
    assert_same_rows(
        intake.get_live_feature_table(system.store).read(), rows(batch_features_df)
    )


def test_deduplication_and_timeliness_check_handle_redelivery(new_system):
    events = make_out_of_order_events(60, seed=3)
    system = new_system()
    batches = split_into_thirds(add_duplicate_and_invalid_messages(events))
    for batch in [*batches, batches[0]]:
        system.send(topics.TRANSACTIONS_TOPIC, batch)
        intake.start_deduplication(system.events, system.store).awaitTermination()
        intake.start_timeliness_check(system.events, system.store).awaitTermination()
    expected = [
        {name: event[name] for name in ("transaction_id", "message_id", "amount")}
        for event in events
    ]
    assert_same_rows(intake.get_transaction_table(system.store).read(), expected)
    verdicts = [
        row["verdict"]
        for row in collect_by_key(
            intake.get_timeliness_table(system.store).read(), "message_id"
        ).values()
    ]
    assert (verdicts.count("timely"), verdicts.count("future")) == (66, 6)


def test_dead_letters_are_published_once_with_original_key(new_system):
    system = new_system()
    for _ in range(2):
        system.send(
            topics.TRANSACTIONS_TOPIC,
            [
                make_message(
                    1, make_event_payload(make_payment(1), amount=-3.5), key="key-1"
                ),
                make_message(2, None),
            ],
        )
        system.send(topics.LABELS_TOPIC, [make_message(1, "not json")])
        intake.start_dead_letters(
            system.both, system.store, system.broker
        ).awaitTermination()
    dead_letters = collect_by_key(
        system.published(topics.DEAD_LETTERS_TOPIC), "message_key"
    )
    assert set(dead_letters) == {"key-1", None}
    assert json.loads(dead_letters["key-1"]["payload"])["schema_version"] == "1.0"
    assert not any(
        sensitive_value in dead_letters["key-1"]["payload"]
        for sensitive_value in ("cust_a", "shop_a", "3.5")
    )


@pytest.mark.parametrize("labels_run_ahead", [False, True])
def test_label_feedback_matches_brute_force(
    new_system, either_slicing, labels_run_ahead
):
    rng = random.Random(4)
    events = make_out_of_order_events(200, seed=4)
    system = new_system()
    labels, labeled_events = [make_message(9000, make_label_payload("txn_unknown"))], []
    for i, event in enumerate(events[::2]):
        labeled_at = rng.choice(
            [
                event["received_at"],
                event["received_at"] - 20 * DAY,
                rng.choice(events)["received_at"],
            ]
        )
        is_fraud = rng.random() < 0.3
        labeled_events.append(event | {"is_fraud": is_fraud, "labeled_at": labeled_at})
        labels.append(
            make_message(
                2 * i, make_label_payload(event["transaction_id"], is_fraud), labeled_at
            )
        )
        labels.append(
            make_message(
                2 * i + 1,
                make_label_payload(event["transaction_id"], not is_fraud),
                labeled_at + rng.choice([0, 9]) * DAY,
            )
        )

    for batch in split_into_thirds(events):
        due_labels = [
            label
            for label in labels
            if labels_run_ahead or label["received_at"] <= batch[-1]["received_at"]
        ]
        labels = [label for label in labels if label not in due_labels]
        system.send(topics.TRANSACTIONS_TOPIC, batch)
        system.send(topics.LABELS_TOPIC, due_labels)
        feedback.start_label_feedback(system.both, system.store).awaitTermination()

    def expected_rates(event):
        def is_known(row):
            return row["labeled_at"] <= event["received_at"] and arrival(row) < arrival(
                event
            )

        return {
            "transaction_id": event["transaction_id"],
            **made_up.expected_fraud_rates(event, labeled_events, is_known),
        }

    label_counts_df = feedback.get_label_count_event_table(system.store).read()
    assert_same_rows(
        label_counts_df.select("transaction_id", *label_rate_columns()),
        [expected_rates(event) for event in events],
    )


def test_label_ingestion_keeps_first_label_and_holds_orphans_until_prediction_arrives(
    spark, new_system
):
    existing_label = {
        "transaction_id": "txn0001",
        "is_fraud": False,
        "observed_at": START,
        "label_source": "simulation",
    }
    system = new_system(
        prediction_seed=[make_prediction(1), make_prediction(2)],
        label_seed=[existing_label],
    )
    label_ledger = feedback.LabelLedger(system.store, system.store.predictions)

    def ingest_labels(*labels):
        system.send(
            topics.LABELS_TOPIC,
            [
                make_message(system.sent * 10 + n, make_label_payload(*label))
                for n, label in enumerate(labels)
            ],
        )
        feedback.start_label_ingestion(
            system.labels, system.store, system.broker
        ).awaitTermination()

    ingest_labels(
        ("txn0001", True),
        ("txn0002", True),
        ("txn0002", False),
        ("txn0003", True),
        ("txn0004", "maybe"),
    )
    assert list(collect_by_key(label_ledger.held())) == ["txn0003"]
    new_predictions_df = system.store.predictions.read_added().unionByName(
        make_df(spark, [make_prediction(3)], PREDICTION_SCHEMA), True
    )
    system.store.predictions.append("later", lambda: new_predictions_df)
    feedback.start_label_ingestion(
        system.labels, system.store, system.broker
    ).awaitTermination()
    assert "txn0003" in collect_by_key(label_ledger.ledger())
    ingest_labels(("txn0003", False), ("txn0002", False))

    actual = {
        key: (row["is_fraud"], row["is_new"])
        for key, row in collect_by_key(label_ledger.ledger()).items()
    }
    assert actual == {
        "txn0001": (False, False),
        "txn0002": (True, True),
        "txn0003": (True, True),
    }
    assert rows(label_ledger.held()) == []
    assert_same_rows(
        label_ledger.counts(),
        [
            {"entity_id": entity_id, "labels": 3, "frauds": 2}
            for entity_id in ("cust_a", "shop_a")
        ],
    )
    assert len(system.published(topics.DEAD_LETTERS_TOPIC)) == 1


def test_scoring_loop_recovers_from_crash_before_each_commit(
    new_system, bundle, monkeypatch
):
    events = make_out_of_order_events(60, seed=5)
    labels = [
        make_message(
            n, make_label_payload(e["transaction_id"]), e["received_at"] + HOUR
        )
        for n, e in enumerate(events[::3])
    ]
    seed = [make_prediction(0, transaction_id=events[0]["transaction_id"])]
    baseline = new_system(prediction_seed=seed)
    faulty = new_system(prediction_seed=seed)

    def run_loop(system):
        Scorer(system.store, system.broker, bundle).start_loop(
            system.both
        ).awaitTermination()

    def send_messages(system, predicate):
        system.send(
            topics.TRANSACTIONS_TOPIC,
            list(filter(predicate, add_duplicate_and_invalid_messages(events))),
        )
        system.send(topics.LABELS_TOPIC, list(filter(predicate, labels)))

    send_messages(baseline, None)
    run_loop(baseline)

    cutoff = events[30]["received_at"]
    send_messages(faulty, lambda record: record["received_at"] <= cutoff)
    run_loop(faulty)
    send_messages(faulty, lambda record: record["received_at"] > cutoff)
    original_reveal = HadoopFileSystem.reveal
    crashed_folders = set()

    def crash_once_per_folder(fs, staging_path, target_path):
        if (folder := target_path.rpartition("/")[0]) not in crashed_folders:
            crashed_folders.add(folder)
            raise RuntimeError("simulated crash")
        original_reveal(fs, staging_path, target_path)

    monkeypatch.setattr(HadoopFileSystem, "reveal", crash_once_per_folder)
    for _ in range(12):
        try:
            run_loop(faulty)
            break
        except StreamingQueryException as error:
            assert "simulated crash" in str(error)
    monkeypatch.undo()

    assert len(crashed_folders) >= 7
    assert len(collect_snapshots(baseline)) == 59
    assert any(
        row["customer_confirmed_fraud_rate"] > 0.005
        for row in collect_snapshots(baseline)
    )
    assert_same_rows(collect_snapshots(faulty), collect_snapshots(baseline))
    label_ledgers = [
        feedback.LabelLedger(system.store, system.store.predictions)
        for system in (faulty, baseline)
    ]
    assert_same_rows(label_ledgers[0].ledger(), rows(label_ledgers[1].ledger()))
    assert_same_rows(label_ledgers[0].counts(), rows(label_ledgers[1].counts()))
    published = collect_by_key(
        faulty.published(topics.ALERTS_TOPIC, topics.PREDICTIONS_TOPIC), "message_key"
    )
    assert set(published) == set(collect_by_key(collect_snapshots(baseline)))
    assert (
        len(faulty.published(topics.DEAD_LETTERS_TOPIC))
        == len(baseline.published(topics.DEAD_LETTERS_TOPIC))
        == 12
    )


def test_scoring_degrades_while_history_is_corrupt_then_recovers(
    new_system, bundle, tmp_path
):
    batches = split_into_thirds(make_out_of_order_events(90, seed=6))
    system = new_system()

    def score_events(events, history_dir):
        system.store.history_path = f"{tmp_path}/{history_dir}"
        system.send(topics.TRANSACTIONS_TOPIC, events)
        Scorer(system.store, system.broker, bundle).start(
            system.events
        ).awaitTermination()

    score_events(batches[0], "sound")
    EventHistory.of_scorer(system.store).clean()
    # Deliberately corrupt a copy of the history files for this test.
    for file in Path(shutil.copytree(tmp_path / "sound", tmp_path / "damaged")).rglob(
        "*.parquet"
    ):
        file.write_text("this is no Parquet file")
    score_events(batches[1], "damaged")
    score_events(batches[2], "replacement")

    outage_ids = {event["transaction_id"] for event in batches[1]}
    snapshots = collect_snapshots(system)
    outage_rows = [row for row in snapshots if row["transaction_id"] in outage_ids]
    assert len(outage_rows) == 30
    assert all(
        row["degraded_mode"] and row["decision"] != "APPROVE" for row in outage_rows
    )
    assert_same_rows(
        [row for row in snapshots if not row["degraded_mode"]],
        expected_online_features(batches[0] + batches[2]),
    )
    outbox_state = collect_by_key(outbox.read_outbox_state(system.store), "message_key")
    assert {
        row["outbox_id"] for row in outbox_state.values() if row["published_at"] is None
    } == set(range(1, 91))
    assert not list(Path(system.broker.root, "_drafts").iterdir())


def test_storage_error_outside_history_fails_batch_instead_of_degrading(
    new_system, bundle, monkeypatch
):
    def raise_storage_error(*_):
        raise OSError("simulated loss of the shared folder")

    system = new_system()
    existing_df = make_df(system.store.spark, [make_prediction(9)], PREDICTION_SCHEMA)
    system.store.predictions.append(
        "earlier",
        lambda: system.store.predictions.read().unionByName(existing_df, True),
    )
    system.send(topics.TRANSACTIONS_TOPIC, make_out_of_order_events(5, seed=7))
    monkeypatch.setattr("txnrisk.streaming.history.gather_marks", raise_storage_error)
    with pytest.raises(StreamingQueryException, match="simulated loss"):
        Scorer(system.store, system.broker, bundle).start(
            system.events
        ).awaitTermination()
    assert collect_snapshots(system) == []


def test_feature_snapshots_support_alert_explanations_and_parity_audit(
    spark, new_system, bundle, workspace
):
    events = make_out_of_order_events(80, seed=8)
    system = new_system()
    system.send(topics.TRANSACTIONS_TOPIC, add_duplicate_and_invalid_messages(events))
    Scorer(system.store, system.broker, bundle).start(system.events).awaitTermination()
    snapshots_df = system.store.snapshots.read()
    assert_same_rows(snapshots_df, expected_online_features(events))

    online_by_id = collect_by_key(snapshots_df)
    explanations = rows(explain_alerts(snapshots_df, bundle, workspace))
    assert explanations
    assert_same_rows(
        explanations,
        rows(attribution.explain_alerts(snapshots_df, bundle).drop("input_value")),
    )
    for row in explanations:
        feature, _, category = row["input_name"].partition("=")
        value = online_by_id[row["transaction_id"]][feature]
        assert row["feature_value"] == (value == category if category else value)

    def exceeds_tolerance(a, b):
        return abs(a - b) > 1e-6 + 1e-9 * max(abs(a), abs(b))

    unlabeled_df = make_df(
        spark, [event | {"is_fraud": None} for event in events], made_up.PAYMENT_SCHEMA
    )
    expected = [
        {
            "transaction_id": key,
            "differing_features": [
                name
                for name in NUMERIC_FEATURES
                if exceeds_tolerance(row[name], online_by_id[key][name])
            ],
            "offline_probability": row["fraud_probability"],
            "decision_changed": row["decision"] != online_by_id[key]["decision"],
        }
        for key, row in collect_by_key(
            score_by_bundle(build_feature_table(unlabeled_df), bundle)
        ).items()
    ]
    assert 0 < sum(bool(row["differing_features"]) for row in expected) < 80
    assert_same_rows(audit_parity(snapshots_df, bundle, workspace), expected)


def test_batch_without_valid_events_writes_no_snapshots(new_system, bundle):
    system = new_system()
    for payload in ("{", make_event_payload(make_payment(1)), "["):
        system.send(topics.TRANSACTIONS_TOPIC, [make_message(system.sent, payload)])
        Scorer(system.store, system.broker, bundle).start_loop(
            system.both
        ).awaitTermination()
    assert list(collect_by_key(collect_snapshots(system))) == ["txn0001"]


def test_published_transactions_can_be_consumed(spark, new_system):
    payments = [
        make_payment(1, TICK, amount=1e-7, customer_home_latitude=None),
        make_payment(2, amount=2e6),
        make_payment(3, customer_state="il"),
    ]
    system = new_system()
    system.broker.publish(
        messages.to_event_messages(make_df(spark, payments, made_up.PAYMENT_SCHEMA)),
        "history",
    )
    (message,) = system.published(topics.TRANSACTIONS_TOPIC)
    assert set(json.loads(message["payload"])) == {
        field.name for field in messages.EVENT_FIELDS
    }
    intake.start_deduplication(system.events, system.store).awaitTermination()
    del payments[0]["is_fraud"]
    assert_same_rows(
        intake.get_transaction_table(system.store).read(), payments[:1], tolerance=0
    )


def make_outbox_row(outbox_id, topic, **overrides):
    defaults = {
        "message_key": "txn0001",
        "payload_json": ' {"é": 1}\n',
        "published_at": None,
        "attempts": 0,
        "created_at": START,
    }
    return {"outbox_id": outbox_id, "topic": topic} | defaults | overrides


def test_publisher_delivers_each_pending_message_once(spark, new_system):
    seed = [
        make_outbox_row(1, "a/b=c"),
        make_outbox_row(2, "a/b=c", attempts=4),
        make_outbox_row(3, "other", published_at=START, attempts=1),
    ]
    system = new_system(outbox_seed=seed)
    outbox.start_publisher(system.store, system.broker, START + DAY).awaitTermination()
    system.store.outbox.append(
        "more", lambda: make_df(spark, [make_outbox_row(4, "other")], OUTBOX_SCHEMA)
    )
    query = outbox.start_publisher(
        system.store, system.broker, START + 2 * DAY, interval="1 second"
    )
    query.processAllAvailable()
    query.stop()
    outbox.deliver_pending_messages(
        system.store, system.broker, system.store.outbox.read(), "read-again"
    )

    expected = [
        {"message_id": n, "topic": t, "payload": ' {"é": 1}\n'}
        for n, t in ((1, "a/b=c"), (2, "a/b=c"), (4, "other"))
    ]
    assert_same_rows(system.broker.published(), expected)
    outbox_state = {
        key: (row["attempts"], row["published_at"])
        for key, row in collect_by_key(
            outbox.read_outbox_state(system.store), "outbox_id"
        ).items()
    }
    assert outbox_state == {
        1: (1, START + DAY),
        2: (5, START + DAY),
        3: (1, START),
        4: (1, START + 2 * DAY),
    }


def test_routing_publishes_each_unqueued_prediction_once_and_reads_outbox_once(
    spark, new_system, monkeypatch
):
    blocked_prediction = make_prediction(
        2, decision="BLOCK", risk_level="HIGH", reason_codes_json='["Z", "A"]'
    )
    system = new_system(
        prediction_seed=[make_prediction(1), blocked_prediction],
        outbox_seed=[make_outbox_row(1, topics.PREDICTIONS_TOPIC)],
    )
    outbox.start_alert_routing(system.store, system.broker).awaitTermination()
    new_predictions_df = make_df(spark, [make_prediction(3)], PREDICTION_SCHEMA)
    system.store.predictions.append(
        "later",
        lambda: system.store.predictions.read_added().unionByName(
            new_predictions_df, True
        ),
    )
    monkeypatch.setattr(system.store.outbox, "read", None)
    for _ in range(2):
        outbox.start_alert_routing(system.store, system.broker).awaitTermination()
    published = collect_by_key(system.broker.published(), "message_key")
    assert {key: row["topic"] for key, row in published.items()} == {
        "txn0002": topics.ALERTS_TOPIC,
        "txn0003": topics.PREDICTIONS_TOPIC,
    }
    assert json.loads(published["txn0002"]["payload"]) == {
        "schema_version": "1.0",
        "transaction_id": "txn0002",
        "fraud_probability": 0.1,
        "risk_level": "HIGH",
        "decision": "BLOCK",
        "model_version": "v1",
        "threshold_version": "business-policy-v1",
        "latency_ms": 7.0,
        "reason_codes": ["Z", "A"],
        "degraded_mode": False,
    }


def test_metrics_count_very_late_prediction_in_all_five_sliding_windows(
    spark, new_system
):
    system = new_system(
        prediction_seed=[
            make_prediction(1),
            make_prediction(2, created_at=START + 90 * DAY, latency_ms=5000.0),
        ]
    )
    metering.start_metering(system.store).awaitTermination()
    late_df = make_df(
        spark, [make_prediction(3, created_at=START + MINUTE - TICK)], PREDICTION_SCHEMA
    )
    system.store.predictions.append(
        "late", lambda: system.store.predictions.read_added().unionByName(late_df, True)
    )
    for _ in range(2):
        metering.start_metering(system.store).awaitTermination()
    expected_windows = [
        {
            "window_start": minute_start - offset * MINUTE,
            "requests": requests,
            "p95_seconds": p95_seconds,
        }
        for minute_start, requests, p95_seconds in (
            (START, 2, 0.00975),
            (START + 90 * DAY, 1, 1.0),
        )
        for offset in range(5)
    ]
    assert_same_rows(
        service_metrics.compute_latency_percentile(
            metering.get_minute_count_table(system.store).read()
        ),
        expected_windows,
    )
