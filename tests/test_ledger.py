import random
from collections import defaultdict

from tests import payments as made_up
from tests.payments import (
    DAY,
    MINUTE,
    START,
    make_event_payload,
    make_label_payload,
    make_message,
    make_payment,
)
from tests.scores import assert_rank_error
from tests.support import assert_same_rows, make_df, collect_by_key, rows, run_sql
from txnrisk.operators import labels, ledger, messages
from txnrisk.queries.ledger import approx_latency_percentiles
from txnrisk.schemas import LABEL_SCHEMA, MESSAGE_SCHEMA, PREDICTION_SCHEMA


def test_observed_label_rates_match_brute_force(spark, either_slicing):
    rng = random.Random(1)
    payments = made_up.make_edge_case_payments(300, seed=1)
    label_rows = [
        row
        | {
            "is_fraud": bool(row["is_fraud"]),
            "observed_at": rng.choice([row, rng.choice(payments)])["event_timestamp"],
        }
        for row in payments[::2]
    ]

    def expected_rates(row):
        def is_known(label):
            precedes = (label["event_timestamp"], label["transaction_id"]) < (
                row["event_timestamp"],
                row["transaction_id"],
            )
            return precedes and label["observed_at"] <= row["event_timestamp"]

        return {
            "transaction_id": row["transaction_id"],
            **made_up.expected_fraud_rates(row, label_rows, is_known),
        }

    result_df = labels.observed_label_rates(
        make_df(spark, payments, PREDICTION_SCHEMA),
        make_df(spark, label_rows, LABEL_SCHEMA),
    )
    assert_same_rows(result_df, [expected_rates(row) for row in payments])


def test_duplicate_requests_resolve_to_first_request_or_stored_prediction(
    spark, either_slicing
):
    requests = [
        make_message(
            n, make_event_payload(make_payment(n % 2)), START + (n + 3) % 5 * MINUTE
        )
        for n in range(200)
    ]
    future_dated = make_message(999, make_event_payload(make_payment(1)), START - DAY)
    predictions_df = make_df(
        spark,
        [make_payment(0, decision="BLOCK", fraud_probability=0.9), make_payment(7)],
        PREDICTION_SCHEMA,
    )
    result_df = ledger.classify_requests(
        messages.decode_events(
            make_df(spark, [*requests, *requests[:9], future_dated], MESSAGE_SCHEMA)
        ),
        predictions_df,
    )
    expected_outcomes = {
        0: {
            "outcome": "stored",
            "first_message_id": None,
            "stored_decision": "BLOCK",
            "stored_probability": 0.9,
        },
        1: {
            "outcome": "repeat",
            "first_message_id": 7,
            "stored_decision": None,
            "stored_probability": None,
        },
    }
    assert_same_rows(
        result_df,
        [
            {"message_id": n}
            | expected_outcomes[n % 2]
            | ({"outcome": "new"} if n == 7 else {})
            for n in range(200)
        ],
    )


def test_first_label_per_transaction_is_joined_or_orphaned(spark):
    label_messages = [
        make_message(5, make_label_payload("txn0001", "broken"), START - DAY),
        make_message(4, make_label_payload("txn0001", False).replace("txn", r"txn")),
        make_message(3, make_label_payload("txn0001", True), START + DAY),
        *[make_message(2, make_label_payload("TXN0001", False))] * 2,
        make_message(1, make_label_payload("TXN0001", True)),
    ]
    valid_df = messages.filter_valid_labels(
        messages.decode_labels(make_df(spark, label_messages, MESSAGE_SCHEMA))
    )
    predictions_df = make_df(spark, [make_payment(1)], PREDICTION_SCHEMA)
    assert_same_rows(
        labels.join_labels_with_predictions(valid_df, predictions_df),
        [{"transaction_id": "txn0001", "is_fraud": False}],
    )
    assert_same_rows(
        labels.find_orphan_labels(valid_df, predictions_df),
        [{"transaction_id": "TXN0001", "message_id": 1, "deliveries": 2}],
    )


def test_histogram_bins_include_lower_edge(spark):
    edge_rows = [
        {"decision": "REVIEW", "fraud_probability": float(f"{step * 25}e-3")}
        for step in range(41)
    ]
    bins = collect_by_key(
        ledger.score_histogram(make_df(spark, edge_rows, PREDICTION_SCHEMA)), "bin_no"
    )
    assert [bins[bin_no]["transactions"] for bin_no in range(40)] == [1] * 39 + [2]


def test_operations_overview_handles_empty_ledger(spark):
    overview_df = ledger.operations_overview(make_df(spark, [], PREDICTION_SCHEMA))
    assert_same_rows(
        overview_df,
        [{"transactions": 0, "alerts": 0, "amount_at_risk": 0.0, "block_rate": None}],
    )


def test_daily_latency_percentiles_are_within_error_bound(spark, data_dir):
    latencies = defaultdict(list)
    for row in run_sql(data_dir, "FROM prediction_ledger").to_pylist():
        latencies[
            row["created_at"].timestamp() // 86400 * 86400, row["request_source"]
        ].append(row["latency_ms"])
    actual = rows(approx_latency_percentiles(spark, data_dir))
    assert len(actual) == len(latencies)
    for row in actual:
        group_latencies = latencies[row["day_start"].timestamp(), row["request_source"]]
        assert row["requests"] == len(group_latencies)
        for percentile in (50, 95, 99):
            assert_rank_error(
                group_latencies,
                row[f"p{percentile}_latency_ms"],
                percentile / 100,
                0.001,
            )
