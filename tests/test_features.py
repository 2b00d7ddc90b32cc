import math
import random

import pytest
from pyspark.sql.functions import col, lit

from tests.payments import (
    DAY,
    HOUR,
    MINUTE,
    PAYMENT_SCHEMA,
    START,
    TICK,
    make_edge_case_payments,
    make_payment,
    expected_offline_features,
)
from tests.support import (
    assert_same_rows,
    make_df,
    collect_by_key,
    get_physical_plan,
    rows,
    sum_scan_metric,
)
from txnrisk.functions import risk
from txnrisk.operators.features import build_feature_table, with_degraded_features
from txnrisk.operators.scoring import score_by_rules
from txnrisk.operators.splits import in_splits
from txnrisk.plans.features import build_features, extend_features
from txnrisk.schemas import FEATURE_TABLE_COLUMNS
from txnrisk.settings import Thresholds
from txnrisk.sources.tables import read_table, write_parquet


def column(spark, payments, feature_name):
    by_id = collect_by_key(
        build_feature_table(make_df(spark, payments, PAYMENT_SCHEMA)).select(
            "transaction_id", feature_name
        )
    )
    return [by_id[payment["transaction_id"]][feature_name] for payment in payments]


@pytest.mark.parametrize("delay_days", [7, 0])
def test_features_match_brute_force_reference(spark, either_slicing, delay_days):
    payments = make_edge_case_payments(500, seed=delay_days)
    assert_same_rows(
        build_feature_table(make_df(spark, payments, PAYMENT_SCHEMA), delay_days),
        expected_offline_features(payments, delay_days * DAY),
    )


def test_timestamp_ties_are_ordered_by_transaction_id(spark, tiny_slices):
    payments = [
        make_payment(
            number, merchant_id=f"shop_{number % 3}", merchant_latitude=number / 2
        )
        for number in range(150)
    ]
    assert_same_rows(
        build_feature_table(make_df(spark, payments, PAYMENT_SCHEMA)),
        expected_offline_features(payments),
    )


def test_window_bounds_are_inclusive(spark):
    payments = [
        make_payment(0),
        make_payment(1, 5 * MINUTE),
        make_payment(2, 10 * MINUTE + TICK),
    ]
    assert column(spark, payments, "customer_transactions_5m") == [0, 1, 0]


def test_inactive_entity_returns_to_cold_start_but_keeps_label_history(spark):
    payments = [
        make_payment(0, is_fraud=1),
        make_payment(1, 30 * DAY, is_fraud=None),
        make_payment(2, 60 * DAY + TICK),
    ]
    assert column(spark, payments, "merchant_cold_start") == [1, 0, 1]
    assert column(spark, payments, "merchant_confirmed_fraud_rate") == [
        1 / 200,
        2 / 201,
        2 / 201,
    ]


def test_label_becomes_available_after_exactly_seven_days(spark):
    payments = [
        make_payment(0, is_fraud=1),
        make_payment(1, 7 * DAY - TICK),
        make_payment(2, 7 * DAY),
    ]
    assert column(spark, payments, "customer_confirmed_fraud_rate") == [
        1 / 200,
        1 / 200,
        2 / 201,
    ]


def test_large_amount_causes_no_rounding_error_after_leaving_window(spark):
    payments = [
        make_payment(0, amount=9e12 + 0.07),
        make_payment(1, 40 * DAY, amount=0.1),
        make_payment(2, 40 * DAY + HOUR),
    ]
    assert column(spark, payments, "customer_amount_1h") == [0, 0, 0.1]


def test_no_leakage_from_future_events_or_immature_labels(spark):
    payments = make_edge_case_payments(200, seed=3)
    cutoff = sorted(payment["event_timestamp"] for payment in payments)[120]

    def perturb(payment):
        if payment["event_timestamp"] > cutoff:
            return payment | {"amount": 7777.0, "is_fraud": 1}
        return (
            payment | {"is_fraud": 1}
            if payment["event_timestamp"] > cutoff - 7 * DAY
            else payment
        )

    def collect_features_up_to_cutoff(records):
        return rows(
            build_feature_table(make_df(spark, records, PAYMENT_SCHEMA))
            .filter(col("event_timestamp") <= cutoff)
            .drop("is_fraud")
        )

    shuffled = random.Random(4).sample(payments, len(payments))
    assert_same_rows(
        collect_features_up_to_cutoff([perturb(payment) for payment in shuffled]),
        collect_features_up_to_cutoff(payments),
        tolerance=0,
    )


def test_calendar_features_use_utc_and_ignore_seconds(spark):
    (saturday_row,) = rows(
        build_feature_table(
            make_df(
                spark,
                [make_payment(0, 5 * DAY + 18 * HOUR + MINUTE / 2)],
                PAYMENT_SCHEMA,
            )
        )
    )
    assert (saturday_row["hour_sin"], saturday_row["is_weekend"]) == (-1, 1)
    assert saturday_row["weekday_cos"] == pytest.approx(math.cos(2 * math.pi * 5 / 7))


def test_plan_has_two_shuffles_and_no_python_udfs_or_joins(spark, data_dir):
    plan = get_physical_plan(
        build_feature_table(spark.read.parquet(f"{data_dir}/card_transactions.parquet"))
    )
    assert plan.count("Exchange") == 2
    assert "Python" not in plan and "Join" not in plan


def test_empty_input_produces_no_features(spark):
    assert rows(build_feature_table(make_df(spark, [], PAYMENT_SCHEMA))) == []


def test_rerun_overwrites_feature_table(spark, workspace):
    build_features(
        make_df(spark, [make_payment(0), make_payment(1)], PAYMENT_SCHEMA), workspace
    )
    build_features(make_df(spark, [make_payment(2)], PAYMENT_SCHEMA), workspace)
    features_df = read_table(spark, workspace.features)
    assert tuple(features_df.columns) == FEATURE_TABLE_COLUMNS
    assert list(collect_by_key(features_df)) == ["txn0002"]
    assert all(".zstd." in path for path in features_df.inputFiles())


def test_incremental_build_matches_full_rebuild_and_is_idempotent(
    spark, workspace, either_slicing
):
    payments = make_edge_case_payments(400, seed=5)
    history_df = make_df(spark, payments, PAYMENT_SCHEMA)
    cutoff = START + 37 * DAY
    initial_files = set(
        build_features(
            history_df.filter(col("event_timestamp") < cutoff), workspace
        ).inputFiles()
    )
    extend_features(
        history_df.filter(col("event_timestamp") < cutoff + DAY), cutoff, workspace
    )
    extend_features(history_df, cutoff, workspace)
    extended_df = read_table(spark, workspace.features)
    assert_same_rows(extended_df, expected_offline_features(payments))
    assert initial_files < set(extended_df.inputFiles())

    extend_features(history_df, cutoff, workspace)
    assert set(read_table(spark, workspace.features).inputFiles()) == set(
        extended_df.inputFiles()
    )


def test_skewed_keys_require_no_extra_transaction_scan(spark, tmp_path, tiny_slices):
    make_df(spark, make_edge_case_payments(400, seed=6), PAYMENT_SCHEMA).write.parquet(
        f"{tmp_path}/payments"
    )
    leaves = (
        build_feature_table(spark.read.parquet(f"{tmp_path}/payments"))
        ._jdf.queryExecution()
        .sparkPlan()
        .collectLeaves()
    )
    paths = [
        leaves.apply(index).relation().location().rootPaths().toString()
        for index in range(leaves.size())
    ]
    assert sum("/payments" in path for path in paths) == 1 < len(paths)


def test_time_filter_skips_files_outside_range(spark, workspace):
    features_df = build_features(
        make_df(
            spark, [make_payment(day, day * DAY) for day in range(200)], PAYMENT_SCHEMA
        ),
        workspace,
    )
    assert (
        sum_scan_metric(features_df.filter(in_splits("threshold")), "numOutputRows")
        == 30
    )


def test_failed_incremental_build_leaves_table_unchanged(spark, workspace, monkeypatch):
    history_df = make_df(
        spark,
        [make_payment(0), make_payment(1, 40 * DAY), make_payment(2, 80 * DAY)],
        PAYMENT_SCHEMA,
    )
    build_features(history_df.limit(0), workspace)

    def crash_after_writing(*args):
        write_parquet(*args)
        raise RuntimeError("simulated crash")

    with monkeypatch.context() as patched, pytest.raises(RuntimeError):
        patched.setattr("txnrisk.plans.features.write_parquet", crash_after_writing)
        extend_features(history_df, START, workspace)
    assert read_table(spark, workspace.features).isEmpty()
    assert extend_features(history_df, START, workspace).count() == 3


def test_degraded_features_match_cold_start_features(spark):
    single_payment_df = make_df(spark, [make_payment(0)], PAYMENT_SCHEMA)
    (cold_start_row,) = rows(build_feature_table(single_payment_df))
    degraded_df = score_by_rules(with_degraded_features(single_payment_df))
    reasons = ["ONLINE_HISTORY_UNAVAILABLE", "AMOUNT_ABOVE_CUSTOMER_BASELINE"]
    assert_same_rows(
        degraded_df,
        [
            cold_start_row
            | {
                "history_unavailable": 1.0,
                "decision": "REVIEW",
                "reason_codes": reasons,
            }
        ],
    )


def test_reason_codes_keep_top_four_and_break_ties_in_reverse_alphabetical_order(spark):
    features = {
        "amount_vs_customer_avg_30d": 1.0,
        "customer_transactions_30m": 3.0,
        "travel_speed_kmh": 900.0,
        "merchant_confirmed_fraud_rate": 0.01,
        "customer_confirmed_fraud_rate": 0.3,
        "history_unavailable": 0.0,
    }
    features_df = spark.range(1).withColumns(
        {name: lit(value) for name, value in features.items()}
    )
    assert features_df.select(risk.reason_codes()).first()[0] == [
        "CONFIRMED_CUSTOMER_HISTORY",
        "IMPOSSIBLE_TRAVEL",
        "HIGH_TRANSACTION_VELOCITY",
        "ELEVATED_MERCHANT_RISK",
    ]


@pytest.mark.parametrize(
    ("probability", "degraded", "expected"),
    [
        (0.29, False, "APPROVE"),
        (0.3, False, "REVIEW"),
        (0.75, False, "BLOCK"),
        (0.0, True, "REVIEW"),
        (0.9, True, "BLOCK"),
        (None, False, "REVIEW"),
        (math.nan, False, "BLOCK"),
    ],
)
def test_edge_cases_resolve_to_stricter_decision(
    spark, probability, degraded, expected
):
    decision = risk.decide_action(
        lit(probability).cast("double"), Thresholds(), degraded
    )
    assert spark.range(1).select(decision).first()[0] == expected
