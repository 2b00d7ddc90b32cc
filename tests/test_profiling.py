from collections import defaultdict
from pathlib import Path

from pyspark.sql.functions import col, exp, randn, timestamp_seconds

from tests.payments import PAYMENT_SCHEMA, make_payment
from tests.scores import assert_rank_error
from tests.support import (
    assert_same_rows,
    make_df,
    collect_by_key,
    get_physical_plan,
    rows,
)
from txnrisk.operators import profiling
from txnrisk.plans.ingestion import write_eda_reports
from txnrisk.queries import exploration
from txnrisk.sources.reports import read_csv, read_json


def test_reports_round_trip_special_characters(spark, workspace):
    states = ["", " IL ", 'a"b', "a,b", "a\nb", "a\\", "#", "null", None]
    payments_df = make_df(
        spark,
        [
            make_payment(n, customer_state=state, is_fraud=n % 2 or None)
            for n, state in enumerate(states)
        ],
        PAYMENT_SCHEMA,
    )
    report_df = write_eda_reports(payments_df, workspace)
    assert_same_rows(
        read_csv(spark, workspace.report("fraud_by_dimension"), report_df.schema),
        rows(report_df),
        tolerance=0,
    )
    files = list(Path(workspace.report("fraud_by_dimension")).rglob("*.csv"))
    assert [file.read_text().splitlines()[0] for file in files] == [
        "dimension_value,transactions,fraud_rate"
    ] * 5
    assert (
        read_json(spark, workspace.report("dataset_summary.json"))["minimum_timestamp"]
        == "2020-03-02T00:00:00.000000Z"
    )


def test_eda_reports_handle_empty_input(spark, workspace):
    assert rows(write_eda_reports(make_df(spark, [], PAYMENT_SCHEMA), workspace)) == []
    summary = read_json(spark, workspace.report("dataset_summary.json"))
    assert (
        summary["transactions"],
        summary["fraud_rate"],
        summary["total_amount"],
    ) == (0, None, 0)


def test_histogram_edges_are_exact_and_zero_range_class_has_one_bin(spark):
    bin_edge_payments = [
        make_payment(step, amount=round(0.1 + 0.07 * step, 2)) for step in range(61)
    ]
    single_bin_payments = [
        make_payment(100 + n, amount=amount, is_fraud=1)
        for n, amount in enumerate((1000.0, 5000.0))
    ]
    bins = rows(
        profiling.amount_histogram(
            make_df(
                spark,
                [
                    *bin_edge_payments,
                    *single_bin_payments,
                    make_payment(200, is_fraud=None),
                ],
                PAYMENT_SCHEMA,
            )
        ).orderBy("is_fraud", "bin_no")
    )
    assert [row["transactions"] for row in bins] == [1] * 59 + [2, 2]
    assert_same_rows(
        bins[-1:],
        [
            {
                "is_fraud": 1,
                "bin_no": 0,
                "bin_low": 1000.0,
                "bin_high": 1000.0,
                "density": None,
            }
        ],
    )


def test_approximate_profile_is_within_error_bounds(spark):
    row_id = col("id")
    df = spark.range(150_000).select(
        timestamp_seconds(1_577_836_800 + row_id * 40).alias("event_timestamp"),
        (row_id % 90_001).cast("string").alias("customer_id"),
        (row_id % 7).cast("string").alias("merchant_id"),
        exp(randn(1)).alias("amount"),
    )
    rows_by_period = defaultdict(list)
    for row in rows(df):
        rows_by_period["all"].append(row)
        rows_by_period[f"{row['event_timestamp']:%Y-%m}"].append(row)
    actual = collect_by_key(profiling.approximate_monthly_profile(df), "period")
    assert set(actual) == set(rows_by_period)
    for period, period_rows in rows_by_period.items():
        customer_count = len({row["customer_id"] for row in period_rows})
        assert (actual[period]["transactions"], actual[period]["merchants"]) == (
            len(period_rows),
            7,
        )
        assert (
            abs(actual[period]["customers"] - customer_count) <= 0.05 * customer_count
        )
        for percentile in (50, 95, 99):
            assert_rank_error(
                [row["amount"] for row in period_rows],
                actual[period][f"amount_p{percentile}"],
                percentile / 100,
                0.001,
            )


def test_splits_use_predicate_pushdown_and_column_pruning(spark, data_dir):
    scan = get_physical_plan(
        exploration.chronological_splits(spark, data_dir)
    ).partition("FileScan")[2]
    assert "GreaterThanOrEqual(event_timestamp" in scan and "amount" not in scan
