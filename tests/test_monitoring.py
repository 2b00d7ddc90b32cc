import math

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from tests.scores import assert_rank_error
from tests.support import assert_same_rows, make_df, collect_by_key, rows
from txnrisk.operators import drift, performance
from txnrisk.plans.monitoring import report_drift
from txnrisk.schemas import CATEGORICAL_FEATURES, NUMERIC_FEATURES, PREDICTION_SCHEMA
from txnrisk.settings import utc
from txnrisk.sources.reports import read_json

BEFORE = utc("2018-05-01")
BETWEEN = utc("2020-01-01")
AFTER = utc("2020-07-01")


def periods(spark, baseline, current, schema):
    def make_records(columns, timestamp):
        return [
            dict(zip(columns, row), event_timestamp=timestamp)
            for row in zip(*columns.values())
        ]

    records = (
        make_records(baseline, BEFORE)
        + make_records(current, AFTER)
        + make_records(current or baseline, BETWEEN)[:3]
    )
    return make_df(spark, records, f"event_timestamp timestamp, {schema}")


def population_stability_index(baseline, current, deciles):
    inner_edges = np.unique(deciles)[1:-1]
    baseline_shares, current_shares = (
        np.bincount(np.digitize(values, inner_edges), minlength=len(inner_edges) + 1)
        / len(values)
        for values in (baseline, current)
    )
    baseline_shares = np.maximum(baseline_shares, 1e-6)
    current_shares = np.maximum(current_shares, 1e-6)
    return float(
        np.sum(
            (current_shares - baseline_shares)
            * np.log(current_shares / baseline_shares)
        )
    )


@pytest.mark.parametrize("exact", [True, False])
def test_psi_matches_brute_force(spark, exact):
    rng, size = np.random.default_rng(1), 30_001
    baseline = {
        "smooth": rng.normal(size=size).round(9),
        "tied": rng.poisson(1.5, size) * 1.0,
        "flag": np.arange(size) % 50 // 49 * 1.0,
    }
    current = {
        "smooth": baseline["smooth"][:900] + 9,
        "tied": rng.poisson(2, 900) * 1.0,
        "flag": np.ones(900),
    }
    df = periods(spark, baseline, current, "smooth double, tied double, flag double")
    actual = collect_by_key(
        drift.population_stability(df, list(baseline), exact=exact), "feature"
    )
    for name, values in baseline.items():
        deciles = actual[name]["deciles"]
        assert (deciles[0], deciles[-1], actual[name]["baseline_rows"]) == (
            values.min(),
            values.max(),
            size,
        )
        for decile, estimate in enumerate(deciles):
            assert_rank_error(values, estimate, decile / 10, 0 if exact else 0.001)
        assert actual[name]["psi"] == pytest.approx(
            population_stability_index(values, current[name], deciles), abs=1e-12
        )
    assert (actual["flag"]["edge_count"], actual["flag"]["psi"]) == (2, 0)


@pytest.mark.parametrize(
    ("baseline", "current"), [({"x": [1.0, 2.0]}, {}), ({}, {"x": [1.0]}), ({}, {})]
)
def test_psi_is_null_when_either_period_is_empty(spark, baseline, current):
    psi_df = drift.population_stability(
        periods(spark, baseline, current, "x double"), ["x"]
    )
    row_counts = {
        "baseline_rows": len(baseline.get("x", ())),
        "current_rows": len(current.get("x", ())),
    }
    assert_same_rows(
        psi_df,
        [
            {"feature": "x", "deciles": None, "edge_count": None, "psi": None}
            | row_counts
        ],
    )


def test_categorical_drift_matches_hand_computed_values(spark):
    baseline = {
        "same": ["a", None],
        "disjoint": ["a", "a"],
        "half": ["a", "a"],
        "gone": ["a", "b"],
        "never": [None, None],
    }
    current = {
        "same": ["a", "a"],
        "disjoint": ["A", "a "],
        "half": ["a", "b"],
        "gone": [None, None],
        "never": [None, None],
    }
    expected = {
        "same": (1, 0.0),
        "disjoint": (3, 1.0),
        "half": (2, 1.5 - 0.75 * math.log2(3)),
        "gone": (2, None),
        "never": (0, None),
    }
    df = periods(
        spark, baseline, current, ", ".join(f"{name} string" for name in baseline)
    )
    assert_same_rows(
        drift.categorical_drift(df, list(baseline)),
        [
            {"feature": name, "distinct_values": count, "js_divergence": divergence}
            for name, (count, divergence) in expected.items()
        ],
    )


@pytest.mark.parametrize(
    ("moved", "status"),
    [
        ("customer_confirmed_fraud_rate", "stable"),
        ("customer_state", "warning"),
        ("amount", "critical"),
    ],
)
def test_drift_status_depends_on_which_feature_drifted(spark, workspace, moved, status):
    base_value = col("id") % 50
    is_current = col("id") >= 100
    feature_exprs = {
        name: base_value + when(is_current, 100 * (name == moved)).otherwise(0)
        for name in NUMERIC_FEATURES + CATEGORICAL_FEATURES
    }
    df = spark.range(200).select(
        when(is_current, AFTER).otherwise(BEFORE).alias("event_timestamp"),
        *(
            expr.cast("double" if name in NUMERIC_FEATURES else "string").alias(name)
            for name, expr in feature_exprs.items()
        ),
    )
    assert [row["status"] for row in rows(report_drift(df, workspace))] == [status] * 31
    report = read_json(spark, workspace.report("drift.json"))
    assert (report["status"], set(report["maturing_psi"]), len(report["psi"])) == (
        status,
        set(drift.MATURING_FEATURES),
        25,
    )


def test_metrics_require_enough_labels_and_degradation_emits_retraining_signals(spark):
    label_counts = {
        "decayed": (200, 20),
        "unbundled": (200, 20),
        "few labels": (199, 50),
        "few frauds": (300, 19),
        "unlabeled": (0, 0),
    }
    predictions = [
        {
            "transaction_id": f"{name}{n}",
            "model_version": name,
            "amount": 10.0,
            "fraud_probability": 0.35,
            "is_fraud": n < fraud_count,
            "known": n < label_count,
        }
        for name, (label_count, fraud_count) in label_counts.items()
        for n in range(label_count + 1)
    ]
    predictions_df = make_df(
        spark,
        predictions,
        f"{PREDICTION_SCHEMA}, is_fraud boolean, known boolean",
    )
    bundle_fields = {
        "review_threshold": 0.4,
        "block_threshold": 0.9,
        "test_metrics": {"pr_auc": 0.5, "cost_per_transaction": 0.8},
    }
    bundles_df = make_df(
        spark,
        [{"model_version": name} | bundle_fields for name in ("decayed", "few labels")],
        "model_version string, review_threshold double, block_threshold double, "
        "test_metrics struct<pr_auc double, cost_per_transaction double>",
    )
    labeled_df = performance.labeled_predictions(
        predictions_df, predictions_df.filter("known"), bundles_df
    )
    recall = {
        name: row["recall"]
        for name, row in collect_by_key(
            performance.labeled_performance(predictions_df, labeled_df), "model_version"
        ).items()
    }
    assert recall == {
        "decayed": 0,
        "unbundled": 1,
        "few labels": None,
        "few frauds": None,
        "unlabeled": None,
    }

    low_drift_df = make_df(
        spark,
        [{"measure": "psi", "drift_value": 0.19, "is_maturing": False}],
        "measure string, drift_value double, is_maturing boolean",
    )
    assert_same_rows(
        performance.retraining_signals(low_drift_df, labeled_df, bundles_df, "decayed"),
        [
            {
                "model_version": "decayed",
                "trigger_name": name,
                "observed_value": observed,
                "limit_value": limit,
                "automatic_promotion": False,
            }
            for name, observed, limit in (
                ("pr_auc_drop", 0.1, 0.45),
                ("cost_increase", 1.0, 0.92),
            )
        ],
    )
