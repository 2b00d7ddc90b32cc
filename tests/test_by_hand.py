"""Tests that check reports and views on small synthetic datasets against hand-computed values."""

import math

import pytest
from pyspark.sql.functions import col, lit

from tests.payments import DAY, HOUR, MINUTE, PAYMENT_SCHEMA, START, TICK, make_payment
from tests.support import assert_same_rows, make_df, collect_by_key, rows
from txnrisk.functions import risk
from txnrisk.operators import (
    drift,
    ledger,
    performance,
    profiling,
    raw_records,
    service_metrics,
)
from txnrisk.operators.splits import with_split
from txnrisk.plans.selection import audit_selection
from txnrisk.schemas import (
    CANDIDATE_SCHEMA,
    CATEGORIES,
    PREDICTION_SCHEMA,
    RAW_COLUMNS,
    SCORE_SCHEMA,
)
from txnrisk.settings import utc


@pytest.fixture(scope="module")
def payments(spark):
    """Sample payments starting on a Monday at midnight."""
    records = [
        make_payment(2, amount=10.0, is_fraud=1),
        make_payment(1, amount=10.01),
        make_payment(3, 6 * HOUR - TICK, amount=25.0, is_fraud=1, customer_state=None),
        make_payment(
            4,
            6 * DAY + 6 * HOUR,
            amount=1000.01,
            is_fraud=None,
            merchant_category="travel",
        ),
        make_payment(
            5, 6 * DAY + 6 * HOUR, amount=25.01, merchant_category="kids_pets"
        ),
    ]
    return make_df(spark, records, PAYMENT_SCHEMA)


@pytest.fixture(scope="module")
def predictions(spark):
    records = [
        (1, 0.30, "APPROVE", False, START),
        (2, 0.75, "BLOCK", False, START + MINUTE),
        (3, 0.01, "APPROVE", True, START + MINUTE),
        (4, 0.2999, "APPROVE", False, START + 5 * MINUTE),
    ]
    columns = ("fraud_probability", "decision", "degraded_mode", "created_at")
    common_fields = {
        "reason_codes_json": '["B", "A"]',
        "request_source": "api",
        "latency_ms": 1.0,
    }
    return make_df(
        spark,
        [
            make_payment(number) | dict(zip(columns, values)) | common_fields
            for number, *values in records
        ],
        PREDICTION_SCHEMA,
    )


def test_split_start_cutoff_is_inclusive(spark):
    cutoffs = [
        utc(day)
        for day in (
            "2019-01-01",
            "2020-01-01",
            "2020-04-01",
            "2020-06-01",
            "2020-07-01",
            "2021-01-01",
        )
    ]
    timestamps = [ts for cutoff in cutoffs for ts in (cutoff - TICK, cutoff)]
    split_df = with_split(
        make_df(
            spark,
            [
                make_payment(number, event_timestamp=ts)
                for number, ts in enumerate(timestamps)
            ],
            PAYMENT_SCHEMA,
        )
    )
    split_names = [
        name
        for name in ("train", "tune", "calibration", "threshold", "test")
        for _ in range(2)
    ]
    assert_same_rows(
        split_df,
        [
            {"event_timestamp": ts, "split_name": name}
            for ts, name in zip(timestamps[1:], split_names)
        ],
    )


def test_rule_score_matches_formula(spark):
    features = {
        "amount_vs_customer_avg_30d": math.e**2 - 1,
        "customer_transactions_30m": 12.0,
        "impossible_travel_flag": 1.0,
        "merchant_confirmed_fraud_rate": 0.005,
    }
    features_df = spark.range(1).withColumns(
        {name: lit(value) for name, value in features.items()}
    )
    assert features_df.select(risk.rule_score()).first()[0] == pytest.approx(
        1 / (1 + math.exp(4 - 1.3 - 2 - 1.5 - 0.4))
    )


def test_fraud_by_dimension_and_class_balance(payments):
    actual = {
        (row[0], row[1]): tuple(row[2:])
        for row in profiling.fraud_by_dimension(payments).collect()
    }
    assert actual == {
        ("hour", "0"): (2, 0.5),
        ("hour", "5"): (1, 1),
        ("hour", "6"): (2, 0),
        ("weekday", "1"): (3, 2 / 3),
        ("weekday", "7"): (2, 0),
        ("merchant_category", "home"): (3, 2 / 3),
        ("merchant_category", "travel"): (1, None),
        ("merchant_category", "kids_pets"): (1, 0),
        ("customer_state", "IL"): (4, 1 / 3),
        ("customer_state", "NA"): (1, 1),
        ("amount_bucket", "(-inf, 10]"): (1, 1),
        ("amount_bucket", "(10, 25]"): (2, 0.5),
        ("amount_bucket", "(25, 50]"): (1, 0),
        ("amount_bucket", "(1000, inf]"): (1, None),
    }
    expected_balance = {
        "fraud_rows": 2,
        "legitimate_rows": 2,
        "unlabeled_rows": 1,
        "fraud_amount": 35.0,
    }
    assert_same_rows(profiling.dataset_summary(payments), [expected_balance])


def test_rankings_sort_nulls_last_and_break_ties_by_name(spark, payments, predictions):
    def collect_ordered(ranked_df, column, order_by="rank_no"):
        return [row[column] for row in rows(ranked_df.orderBy(order_by))]

    assert collect_ordered(
        profiling.category_fraud_ranking(payments), "merchant_category"
    ) == ["home", "kids_pets", "travel"]
    psi_records = [
        {"feature": name, "psi": value}
        for name, value in {"a": None, "c": 0.1, "b": 0.1, "d": 0.3}.items()
    ]
    assert collect_ordered(
        drift.rank_by_drift(
            make_df(spark, psi_records, "feature string, psi double"), 3
        ),
        "feature",
    ) == list("dbc")
    assert collect_ordered(
        profiling.earliest_transactions(payments, 2), "transaction_id", "position_no"
    ) == ["txn0001", "txn0002"]
    assert collect_ordered(
        ledger.rank_newest_first(predictions), "fraud_probability", "position_no"
    ) == [0.2999, 0.75, 0.01, 0.3]


def test_segment_metrics_require_at_least_two_frauds(payments):
    scored_df = payments.dropna(subset="is_fraud").withColumn(
        "score", col("amount") / 100
    )
    by_segment = collect_by_key(
        performance.segment_performance(scored_df, 0.25), "segment_value"
    )
    metrics = (
        "transactions",
        "frauds",
        "minimum_support_met",
        "pr_auc",
        "precision",
        "recall",
    )
    for segment in ("home", "0-25", "00-05"):
        assert [by_segment[segment][name] for name in metrics] == [
            3,
            2,
            False,
            pytest.approx(5 / 6),
            1,
            0.5,
        ]
    assert [by_segment["IL"][name] for name in metrics] == [
        3,
        1,
        False,
        None,
        None,
        None,
    ]
    assert set(by_segment) == {
        "home",
        "kids_pets",
        "IL",
        "NA",
        "0-25",
        "25-75",
        "00-05",
        "06-11",
    }


def test_lookup_and_recompute_decisions(spark, predictions):
    lookup_ids_df = make_df(
        spark,
        [
            {"transaction_id": txn_id}
            for txn_id in ("txn0002", "txn0002", "TXN0001", None)
        ],
        "transaction_id string",
    )
    assert_same_rows(
        ledger.lookup(predictions, lookup_ids_df),
        [{"decision": "BLOCK", "reason_codes": ["B", "A"]}],
    )
    recomputed_df = (
        ledger.recompute_decisions(predictions)
        .orderBy("transaction_id")
        .select("new_decision", "new_risk_level", "changed")
    )
    expected = [
        ("REVIEW", "MEDIUM", True),
        ("BLOCK", "HIGH", False),
        ("REVIEW", "MEDIUM", True),
        ("APPROVE", "LOW", False),
    ]
    assert list(map(tuple, recomputed_df.collect())) == expected


def test_window_includes_start_and_excludes_end(predictions):
    counts_df = service_metrics.count_requests_per_minute(predictions)
    is_first_window = col("window_start") == START
    expected_rates = [
        {"decision": "APPROVE", "per_second": 2 / 300},
        {"decision": "BLOCK", "per_second": 1 / 300},
    ]
    assert_same_rows(
        service_metrics.compute_decision_rates(counts_df).filter(is_first_window),
        expected_rates,
    )
    cumulative_df = (
        service_metrics.compute_score_distribution(counts_df)
        .filter(is_first_window)
        .orderBy("upper_bound")
    )
    assert [row["scores"] for row in rows(cumulative_df)] == [
        1,
        1,
        1,
        1,
        2,
        2,
        3,
        3,
        3,
        3,
    ]


def test_raw_record_profile_and_category_registry_diff(spark):
    records = [
        {
            "trans_num": "a",
            "cc_num": "1",
            "category": "home",
            "amt": "-2.5",
            "is_fraud": "1",
        },
        {
            "trans_num": "a",
            "cc_num": "2",
            "category": "Home",
            "amt": "1e9",
            "is_fraud": "yes",
        },
        {
            "trans_num": "b",
            "merchant": "m",
            "amt": "7",
            "trans_date_trans_time": "2020-03-02 00:00:00",
        },
    ]
    raw_df = make_df(
        spark, records, ", ".join(f"`{name}` string" for name in RAW_COLUMNS)
    )
    expected_profile = (
        3,
        1,
        1 / 3,
        2,
        2,
        1,
        START,
        START,
        -2.5,
        7.0,
        66 - 14,
        ["Home", "home"],
    )
    assert_same_rows(
        raw_records.profile_source_records(raw_df),
        [dict(zip([*raw_records.PROFILE_COLUMNS, "categories"], expected_profile))],
    )
    absent_categories = [
        {"category": name, "problem": "absent", "records": 0}
        for name in CATEGORIES
        if name != "home"
    ]
    diff_df = raw_records.diff_category_registry(raw_records.count_by_category(raw_df))
    assert_same_rows(
        diff_df,
        [*absent_categories, {"category": "Home", "problem": "unknown", "records": 1}],
    )


def test_audit_computes_cost_at_recorded_thresholds_and_flags_champion(
    spark, workspace
):
    def get_score(model, index):
        return (
            {0: 0.5, 1: 0.6}.get(index, 0.0)
            if model == "logistic_regression"
            else 0.9 * (index == 0)
        )

    review_thresholds = {
        "logistic_regression": 0.3,
        "sharp": 0.3 + 1e-13,
        "off_grid": 0.3 + 1e-9,
    }
    scores = [
        {
            "model_name": model,
            "split_name": split,
            "amount": 1000.0,
            "is_fraud": int(n == 0),
            "score": get_score(model, n),
        }
        for model in review_thresholds
        for split in ("tune", "threshold")
        for n in range(100)
    ]
    candidates = [
        {
            "model_name": model,
            "list_order": order,
            "review_threshold": threshold,
            "block_threshold": 0.75,
        }
        for order, (model, threshold) in enumerate(review_thresholds.items())
    ]
    audit_df = audit_selection(
        make_df(spark, scores, SCORE_SCHEMA),
        make_df(spark, candidates, CANDIDATE_SCHEMA),
        workspace,
    )
    expected = [
        {
            "model_name": "logistic_regression",
            "expected_cost": 2 * 5 + 200.0,
            "tune_pr_auc": 0.5,
            "is_champion": False,
        },
        {
            "model_name": "sharp",
            "expected_cost": 0.0,
            "tune_pr_auc": 1.0,
            "is_champion": True,
        },
        {
            "model_name": "off_grid",
            "expected_cost": None,
            "tune_pr_auc": 1.0,
            "is_champion": False,
        },
    ]
    assert_same_rows(audit_df, expected)
