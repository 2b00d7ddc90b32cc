"""Streaming test harness: a live store, its broker and synthetic message generators."""

import random
from dataclasses import dataclass
from datetime import timedelta

from tests import payments as made_up
from tests.payments import (
    DAY,
    HOUR,
    MINUTE,
    START,
    make_event_payload,
    make_message,
    make_payment,
)
from tests.support import make_df, rows
from txnrisk.schemas import (
    LABEL_SCHEMA,
    MESSAGE_SCHEMA,
    OUTBOX_SCHEMA,
    PREDICTION_SCHEMA,
)
from txnrisk.sources import topics
from txnrisk.streaming.store import LiveStore


@dataclass
class System:
    store: LiveStore
    broker: topics.FolderBroker
    sent: int = 0

    @classmethod
    def at(cls, spark, root, **seeds):
        schemas = {
            "prediction_seed": PREDICTION_SCHEMA,
            "label_seed": LABEL_SCHEMA,
            "outbox_seed": OUTBOX_SCHEMA,
        }
        for name, records in seeds.items():
            make_df(spark, records, schemas[name]).coalesce(1).write.parquet(
                f"{root}/{name}"
            )
        store = LiveStore(
            spark, f"{root}/store", **{name: f"{root}/{name}" for name in seeds}
        )
        return cls(store, topics.FolderBroker(spark, f"{root}/topics"))

    def send(self, topic, records):
        self.sent += 1
        messages_df = make_df(
            self.store.spark,
            [record | {"topic": topic} for record in records],
            f"{MESSAGE_SCHEMA}, topic string",
        )
        self.broker.publish(messages_df, f"test-{self.sent}")

    @property
    def events(self):
        return self.broker.subscribe(topics.TRANSACTIONS_TOPIC)

    @property
    def labels(self):
        return self.broker.subscribe(topics.LABELS_TOPIC)

    @property
    def both(self):
        return self.broker.subscribe(topics.TRANSACTIONS_TOPIC, topics.LABELS_TOPIC)

    def published(self, *topic_names):
        return [
            record
            for record in rows(self.broker.published())
            if record["topic"] in topic_names
        ]


def arrival(record):
    return record["received_at"], record["message_id"]


def make_out_of_order_events(count, seed):
    """Generate payments merged with their message fields, sorted by arrival time rather than event time."""
    rng = random.Random(seed)
    lags = [timedelta(0), timedelta(0), -5 * MINUTE, DAY, 30 * MINUTE, HOUR, 7 * HOUR]
    message_ids = rng.sample(range(count), count)
    events = [
        payment
        | make_message(
            message_id,
            make_event_payload(payment),
            payment["event_timestamp"] + rng.choice(lags),
        )
        for message_id, payment in zip(
            message_ids, made_up.make_edge_case_payments(count, seed)
        )
    ]
    return sorted(events, key=arrival)


def add_duplicate_and_invalid_messages(events):
    """Add messages that must not affect results: exact and modified duplicates, malformed payloads, bad timestamps."""
    noise = []
    for index, event in enumerate(events[::10]):
        resent_at = event["received_at"] + 20 * DAY
        noise += [
            event,
            make_message(
                10_000 + index,
                make_event_payload(event, amount=5, timestamp=resent_at.isoformat()),
                resent_at,
            ),
            make_message(
                20_000 + index, event["payload"][:-9], event["received_at"] - MINUTE
            ),
            make_message(
                30_000 + index, event["payload"], event["event_timestamp"] - HOUR
            ),
        ]
    return sorted(events + noise, key=arrival)


def split_into_thirds(records):
    return [
        records[len(records) * index // 3 : len(records) * (index + 1) // 3]
        for index in range(3)
    ]


def expected_online_features(events):
    def get_visible_history(index, event):
        prior_events = [
            other
            for other in events[:index]
            if other["event_timestamp"] <= event["event_timestamp"]
        ]
        return sorted(prior_events, key=lambda other: other["event_timestamp"])

    return [
        made_up.expected_history_features(event, get_visible_history(index, event))
        for index, event in enumerate(events)
    ]


def make_prediction(number, **overrides):
    defaults = {
        "model_version": "v1",
        "fraud_probability": 0.1,
        "decision": "APPROVE",
        "risk_level": "LOW",
        "latency_ms": 7.0,
        "degraded_mode": False,
        "reason_codes_json": "[]",
        "created_at": START,
        "request_source": "api",
    }
    return make_payment(number) | defaults | overrides


def collect_snapshots(system):
    return rows(system.store.snapshots.read().drop("latency_ms", "created_at"))
