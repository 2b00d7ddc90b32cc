"""Tests for queries with no exact SQL equivalent, using class counts, round trips and held-out accuracy."""

import json
from collections import Counter
from datetime import datetime
from functools import partial, update_wrapper

import numpy as np
import pytest

from tests.scores import assert_rank_error, average_precision
from tests.support import (
    SHORT_SEARCH_SETTINGS,
    assert_same_rows,
    collect_by_key,
    run_queries,
    run_sql,
)
from txnrisk.queries import evaluation, exploration, live, monitoring
from txnrisk.queries.exploration_sql import CHRONOLOGICAL_SPLITS
from txnrisk.queries.features_sql import FEATURE_TABLE
from txnrisk.queries.ingestion_sql import PROCESSED_TRANSACTIONS
from txnrisk.queries.ledger_sql import (
    EVENT_VIOLATIONS,
    EVENTS_WITH_TIMELINESS,
    LABEL_VIOLATIONS,
)
from txnrisk.queries.live_sql import LIVE_PREDICTIONS, PREDICTIONS_WITH_FEEDBACK


def with_short_search(query):
    """Wrap a query to use a reduced hyperparameter search.

    `hyperparameter_search` and `retrain_challengers` already cover the full ranges, so other jobs can skip them.
    """
    return update_wrapper(partial(query, settings=SHORT_SEARCH_SETTINGS), query)


def of(*queries):
    return pytest.mark.parametrize("query", queries)


@pytest.fixture(scope="module")
def results(request, spark, data_dir):
    return run_queries(request, spark, data_dir)


@pytest.fixture
def found(results, query):
    return results[query].result().to_pylist()


@pytest.fixture(scope="module")
def ask(data_dir):
    return lambda sql: run_sql(data_dir, sql).to_pylist()


@pytest.fixture(scope="module")
def sizes(ask):
    """Return row counts by split and label."""
    return Counter(
        (row["split_name"], row["is_fraud"]) for row in ask(CHRONOLOGICAL_SPLITS)
    )


def compute_lift(scored_rows, score_column):
    """Return the average precision of the labeled rows divided by their fraud rate (the random baseline)."""
    labels, scores = np.array(
        [
            (row["is_fraud"], row[score_column])
            for row in scored_rows
            if row["is_fraud"] is not None
        ]
    ).T
    return average_precision(labels, scores) / labels.mean()


@of(exploration.capped_sample, exploration.undersample, exploration.oversample)
def test_samples_have_exact_class_counts(query, found, ask, sizes):
    fraud_count = sizes["train", 1]
    legitimate_count = sizes["train", 0]
    total_counts = Counter(
        row["is_fraud"] for row in ask("SELECT is_fraud FROM card_transactions")
    )
    expected = {
        exploration.capped_sample: [
            total_counts[1],
            min(total_counts[0], 10_000 - total_counts[1]),
        ],
        exploration.undersample: [fraud_count, min(legitimate_count, 20 * fraud_count)],
        exploration.oversample: [
            max(fraud_count, min(legitimate_count // 10, 10 * fraud_count)),
            legitimate_count,
        ],
    }
    sampled_rows = collect_by_key(found).values()
    assert [
        sum(row.get("copies", 1) for row in sampled_rows if row["is_fraud"] == label)
        for label in (1, 0)
    ] == expected[query]


@of(monitoring.approx_numeric_drift)
def test_approximate_deciles_are_within_error_bound(found, ask):
    baseline = ask(
        f"FROM ({FEATURE_TABLE}) WHERE event_timestamp < '2020-01-01 00:00:00+00'"
    )
    assert len(found) == 29
    for row in found:
        values = np.round(
            [baseline_row[row["feature"]] for baseline_row in baseline], 9
        )
        for decile in range(1, 10):
            assert_rank_error(values, row["deciles"][decile], decile / 10, 0.001)


@of(evaluation.approx_threshold_search)
def test_approximate_score_quantiles_are_within_error_bound(found, ask):
    valid_scores_sql = "FROM backtest_scores WHERE split_name = 'threshold' AND score IS NOT NULL AND is_fraud IS NOT NULL"
    scores = collect_by_key(
        ask(f"SELECT model_name, list(score) AS scores {valid_scores_sql} GROUP BY 1"),
        "model_name",
    )
    assert set(collect_by_key(found, "model_name")) == set(scores)
    for row in found:
        for level, estimate in zip(
            np.linspace(0.5, 0.999, 25), row["quantiles"], strict=True
        ):
            assert_rank_error(
                scores[row["model_name"]]["scores"], estimate, level, 0.0005
            )


@of(live.dead_letters)
def test_dead_letters_match_rejected_messages(found, ask):
    rejected_sql = f"""
        SELECT 'transactions.v1' AS source_topic, message_id, 'ValidationError' AS error_type
        FROM ({EVENT_VIOLATIONS}) WHERE NOT is_valid
        UNION ALL SELECT 'fraud_labels.v1', message_id, 'ValidationError' FROM ({LABEL_VIOLATIONS}) WHERE NOT is_valid
        UNION ALL SELECT 'transactions.v1', message_id, 'ValueError' FROM ({EVENTS_WITH_TIMELINESS}) WHERE verdict <> 'timely'
    """
    assert_same_rows(found, ask(rejected_sql))


@of(live.publish_transactions)
def test_published_events_round_trip_exactly(found, ask):
    events = [json.loads(row["payload"]) for row in found]
    parsed_events = [
        event | {"event_timestamp": datetime.fromisoformat(event["timestamp"])}
        for event in events
    ]
    assert {len(event) for event in events} == {14}
    assert_same_rows(
        parsed_events,
        ask("SELECT * EXCLUDE (is_fraud) FROM card_transactions"),
        tolerance=0,
    )
    columns = "transaction_id AS message_key, event_timestamp, customer_id, amount, customer_state"
    assert_same_rows(
        found, ask(f"SELECT {columns} FROM card_transactions"), tolerance=0
    )


@of(live.alert_routing)
def test_routed_messages_round_trip_exactly(found, ask):
    missing_from_outbox_sql = """
        SELECT transaction_id, fraud_probability, risk_level, decision, model_version, latency_ms, degraded_mode,
            reason_codes_json::JSON::VARCHAR[] AS reason_codes,
            if(decision = 'APPROVE', 'fraud_predictions.v1', 'fraud_alerts.v1') AS topic
        FROM prediction_ledger WHERE transaction_id NOT IN (SELECT message_key FROM outbox_events)
    """
    assert_same_rows(
        [json.loads(row["payload_json"]) | row for row in found],
        ask(missing_from_outbox_sql),
        tolerance=0,
    )


@of(live.explain_live_alerts)
def test_live_alert_explanations_use_fraud_rates_from_scoring_time(found, ask):
    alerts = collect_by_key(
        ask(f"FROM ({PREDICTIONS_WITH_FEEDBACK}) WHERE decision <> 'APPROVE'")
    )
    assert Counter(row["transaction_id"] for row in found) == dict.fromkeys(alerts, 10)
    for row in found:
        alert = alerts[row["transaction_id"]]
        assert row["fraud_probability"] == pytest.approx(alert["fraud_probability"])
        assert row["feature_value"] == pytest.approx(
            alert.get(row["input_name"], row["feature_value"])
        )
    assert any(
        row["input_name"].endswith("fraud_rate") and row["feature_value"] != 0.005
        for row in found
    )


@of(live.feature_parity_audit)
def test_parity_audit_reports_live_decisions_and_attributes_score_differences_to_features(
    found, ask
):
    live_columns = "transaction_id, fraud_probability AS live_probability, decision AS live_decision"
    assert_same_rows(found, ask(f"SELECT {live_columns} FROM ({LIVE_PREDICTIONS})"))
    matching_rows = [row for row in found if not row["differing_features"]]
    assert 0 < len(matching_rows) < len(found)
    assert all(
        row["offline_probability"] == pytest.approx(row["live_probability"])
        for row in matching_rows
    )
