"""Synthetic payments and messages, with brute-force reference implementations of their features. No real data."""

from __future__ import annotations

import json
import math
import random
from collections.abc import Callable
from datetime import datetime, timedelta
from statistics import fmean

from txnrisk.schemas import TRANSACTION_COLUMNS, TRANSACTION_SCHEMA
from txnrisk.settings import utc

PAYMENT_SCHEMA = f"{TRANSACTION_SCHEMA}, is_fraud tinyint"
START = utc("2020-03-02")
TICK = timedelta(microseconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
WINDOW_DURATIONS = {
    "5m": 5 * MINUTE,
    "30m": 30 * MINUTE,
    "1h": HOUR,
    "24h": DAY,
    "7d": 7 * DAY,
    "30d": 30 * DAY,
}


def make_payment(
    txn_number: int, offset: timedelta = timedelta(0), **overrides
) -> dict:
    return {
        "transaction_id": f"txn{txn_number:04d}",
        "customer_id": "cust_a",
        "merchant_id": "shop_a",
        "event_timestamp": START + offset,
        "amount": 100.0,
        "merchant_category": "home",
        "customer_state": "IL",
        "customer_home_latitude": 40.0,
        "customer_home_longitude": -88.0,
        "merchant_latitude": 40.5,
        "merchant_longitude": -88.5,
        "city_population": 5000,
        "is_fraud": 0,
    } | overrides


def make_edge_case_payments(count: int, seed: int) -> list[dict]:
    """Generate payments with skewed customer and merchant keys, tied timestamps, window-boundary gaps and nulls."""
    rng = random.Random(seed)
    offsets = [timedelta(0)]
    while len(offsets) < count:
        gap = rng.choice(
            [
                *WINDOW_DURATIONS.values(),
                timedelta(0),
                timedelta(0),
                MINUTE * rng.randrange(90),
                11 * MINUTE,
            ]
        )
        offsets.append(rng.choice(offsets) + gap + TICK * rng.choice([0, 0, 0, 1, -1]))
    txn_numbers = rng.sample(range(count), count)
    return [
        make_payment(
            txn_number,
            offset,
            customer_id=rng.choice(
                [
                    "cust_hot",
                    "cust_hot",
                    "cust_hot",
                    "cust_b",
                    "CUST_B",
                    f"cust_{txn_number % 9}",
                ]
            ),
            merchant_id=rng.choice(
                ["shop_hot", "shop_hot", "shop_hot", "shop_é", f"shop_{txn_number % 7}"]
            ),
            amount=rng.choice(
                [0.004, 1 / 3, 19.99, 250.0, round(rng.uniform(1, 9000), 2)]
            ),
            customer_state=rng.choice(["IL", "TX", None]),
            customer_home_latitude=rng.choice([40.0, None]),
            merchant_latitude=rng.choice([40.5, 51.5, rng.uniform(-80, 80)]),
            city_population=rng.choice([0, 1234, None]),
            is_fraud=rng.choice([0, 0, 0, 1, None]),
        )
        for txn_number, offset in zip(txn_numbers, offsets)
    ]


def make_event_payload(paid: dict, **overrides) -> str:
    fields = {
        name: paid[name] for name in TRANSACTION_COLUMNS if name != "event_timestamp"
    }
    return json.dumps(
        fields | {"timestamp": paid["event_timestamp"].isoformat()} | overrides
    )


def make_label_payload(
    transaction_id: str, is_fraud: object = True, **overrides
) -> str:
    fields = {
        "transaction_id": transaction_id,
        "is_fraud": is_fraud,
        "observed_at": START.isoformat(),
        "source": "chargeback",
    }
    return json.dumps(fields | overrides)


def make_message(
    message_id: int,
    payload: str | None,
    received_at: datetime = START,
    key: str | None = None,
) -> dict:
    return {
        "message_id": message_id,
        "message_key": key,
        "payload": payload,
        "received_at": received_at,
    }


def reference_distance_km(*coordinates_deg: float) -> float:
    """Compute the great-circle distance from the chord length between two points on the unit sphere."""

    def to_unit_vector(latitude: float, longitude: float) -> tuple[float, float, float]:
        return (
            math.cos(latitude) * math.cos(longitude),
            math.cos(latitude) * math.sin(longitude),
            math.sin(latitude),
        )

    coordinates_rad = [math.radians(value) for value in coordinates_deg]
    return (
        2
        * 6371.0088
        * math.asin(
            math.dist(
                to_unit_vector(*coordinates_rad[:2]),
                to_unit_vector(*coordinates_rad[2:]),
            )
            / 2
        )
    )


def expected_history_features(paid: dict, history: list[dict]) -> dict:
    """Compute a payment's features from `history`, the rows visible to it in ascending event-time order."""
    event_time = paid["event_timestamp"]

    def rows_in_window(entity_key: str, window: str) -> list[dict]:
        return [
            row
            for row in history
            if row[entity_key] == paid[entity_key]
            and event_time - row["event_timestamp"] <= WINDOW_DURATIONS[window]
        ]

    def mean_amount(rows: list[dict]) -> float:
        return fmean(row["amount"] for row in rows or [paid])

    customer_rows_30d = rows_in_window("customer_id", "30d")
    customer_rows_1h = rows_in_window("customer_id", "1h")
    previous = customer_rows_30d[-1] if customer_rows_30d else paid
    elapsed_seconds = (event_time - previous["event_timestamp"]).total_seconds()
    distance_km = reference_distance_km(
        *(
            row[name]
            for row in (previous, paid)
            for name in ("merchant_latitude", "merchant_longitude")
        )
    )
    speed_kmh = distance_km / (elapsed_seconds / 3600) if elapsed_seconds else 0.0
    return {
        "transaction_id": paid["transaction_id"],
        "customer_avg_amount_7d": mean_amount(rows_in_window("customer_id", "7d")),
        "customer_avg_amount_30d": mean_amount(customer_rows_30d),
        "amount_vs_customer_avg_30d": paid["amount"]
        / max(mean_amount(customer_rows_30d), 0.01),
        **{
            f"customer_transactions_{window}": float(
                len(rows_in_window("customer_id", window))
            )
            for window in ("5m", "30m", "1h", "24h")
        },
        "customer_amount_1h": math.fsum(row["amount"] for row in customer_rows_1h),
        "customer_unique_merchants_1h": float(
            len({row["merchant_id"] for row in customer_rows_1h})
        ),
        "time_since_previous_seconds": elapsed_seconds,
        "distance_from_previous_km": distance_km,
        "travel_speed_kmh": speed_kmh,
        "impossible_travel_flag": float(distance_km >= 500 and speed_kmh >= 900),
        "merchant_transactions_24h": float(len(rows_in_window("merchant_id", "24h"))),
        "merchant_avg_amount_30d": mean_amount(rows_in_window("merchant_id", "30d")),
        "customer_cold_start": float(not customer_rows_30d),
        "merchant_cold_start": float(not rows_in_window("merchant_id", "30d")),
    }


def expected_fraud_rates(
    paid: dict, labeled_payments: list[dict], is_label_available: Callable[[dict], bool]
) -> dict:
    """Compute the smoothed customer and merchant confirmed fraud rates from the available labels."""
    rates = {}
    for entity in ("customer", "merchant"):
        labels = [
            row["is_fraud"]
            for row in labeled_payments
            if row[f"{entity}_id"] == paid[f"{entity}_id"] and is_label_available(row)
        ]
        rates[f"{entity}_confirmed_fraud_rate"] = (sum(labels) + 1) / (
            len(labels) + 200
        )
    return rates


def expected_offline_features(
    payments: list[dict], label_delay: timedelta = 7 * DAY
) -> list[dict]:
    """Compute point-in-time history features and fraud rates for stored payments."""
    sorted_payments = sorted(
        payments, key=lambda row: (row["event_timestamp"], row["transaction_id"])
    )

    def compute_features(index: int, paid: dict) -> dict:
        labeled_payments = [
            row for row in sorted_payments[:index] if row["is_fraud"] is not None
        ]
        rates = expected_fraud_rates(
            paid,
            labeled_payments,
            lambda row: row["event_timestamp"] + label_delay <= paid["event_timestamp"],
        )
        return expected_history_features(paid, sorted_payments[:index]) | rates

    return [compute_features(index, paid) for index, paid in enumerate(sorted_payments)]
