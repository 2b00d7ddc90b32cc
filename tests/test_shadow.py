"""Tests for comparing model bundles by shadow scoring served traffic."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql.functions import col, floor, when

from tests.scores import average_precision
from tests.support import assert_same_rows, make_df, collect_by_key, rows
from txnrisk.errors import BundleError
from txnrisk.models.bundle import load_all_bundles
from txnrisk.operators.features import with_degraded_features
from txnrisk.operators.scoring import score_by_bundle
from txnrisk.operators.shadow import compare_bundles
from txnrisk.plans.live import run_shadow_comparison
from txnrisk.queries.inputs import table, table_path, transactions
from txnrisk.settings import DEFAULT_SETTINGS, MonitoringSettings
from txnrisk.sources.reports import read_json
from txnrisk.sources.tables import read_table, stage_to_scratch_table

DECISION_SCHEMA = """
    model_version string, fraud_probability double, decision string, served_decision string, amount double,
    is_fraud boolean
"""


@pytest.fixture(scope="module")
def bundles(spark, data_dir):
    return load_all_bundles(spark, table_path(data_dir, "model_bundles"))


def test_metrics_match_hand_computed_values(spark, bundles):
    versions = [bundle.lineage.model_version for bundle in bundles[:3]]
    decisions = [
        (0.9, "BLOCK", 100.0, True),
        (0.8, "BLOCK", 10.0, False),
        (0.1, "REVIEW", 50.0, True),
    ]
    decisions += [
        (0.1 + 1e-12, "APPROVE", 7.0, False),
        (0.05, "APPROVE", 30.0, True),
        (0.5, "REVIEW", 999.0, None),
    ]
    columns = ("fraud_probability", "decision", "amount", "is_fraud")
    records = [
        dict(zip(columns, row), model_version=version, served_decision="BLOCK")
        for version, version_decisions in zip(versions, (decisions, decisions[1:]))
        for row in version_decisions
    ]
    settings = replace(
        DEFAULT_SETTINGS,
        monitoring=MonitoringSettings(min_labels=5, min_fraud_labels=3),
    )
    actual = collect_by_key(
        compare_bundles(
            make_df(spark, records, DECISION_SCHEMA), bundles[:3], settings
        ),
        "model_version",
    )
    pr_auc = average_precision(
        np.array([1, 0, 1, 0, 1]), np.array([0.9, 0.8, 0.1, 0.1, 0.05])
    )
    assert [tuple(actual[version].values())[1:] for version in versions] == [
        pytest.approx(
            (
                True,
                6,
                2,
                2,
                4,
                5,
                3,
                "ready",
                2 / 3,
                2 / 3,
                pr_auc,
                30 + 5 + 10 + 25,
                140 / 180,
            )
        ),
        (False, 5, 2, 1, 4, 4, 2, "insufficient_labels", *[None] * 5),
        (False, 0, 0, 0, 0, 0, 0, "insufficient_labels", *[None] * 5),
    ]


def test_shadow_comparison_matches_standalone_scoring_and_writes_outputs(
    spark, data_dir, bundle, bundles, workspace
):
    features_df = with_degraded_features(transactions(spark, data_dir).limit(50))
    served_df = stage_to_scratch_table(
        score_by_bundle(
            features_df.withColumn("history_unavailable", floor("amount") % 2.0), bundle
        )
    )
    labels_df = served_df.select("transaction_id", col("is_fraud").cast("boolean"))
    comparison = collect_by_key(
        run_shadow_comparison(served_df, labels_df, bundles, workspace), "model_version"
    )
    columns = ("transaction_id", "model_version", "fraud_probability", "decision")
    expected = [
        row
        for candidate in bundles
        for row in rows(score_by_bundle(served_df, candidate).select(*columns))
    ]
    assert_same_rows(read_table(spark, workspace.shadow_decisions), expected)
    current_metrics = read_json(spark, workspace.report("shadow_comparison.json"))[0]
    assert (
        current_metrics == comparison[bundle.lineage.model_version]
        and current_metrics["changed_decisions"] == 0
    )


@pytest.mark.parametrize(
    "damage", [{"review_threshold": 1.0}, {"feature_schema_hash": "other"}], ids=str
)
def test_rejects_invalid_bundle_even_if_not_current(
    spark, data_dir, bundle, tmp_path, damage
):
    is_older = col("model_version") != bundle.lineage.model_version
    overrides = {
        name: when(is_older, value).otherwise(col(name))
        for name, value in damage.items()
    }
    table(spark, data_dir, "model_bundles").withColumns(overrides).write.parquet(
        f"{tmp_path}/bundles"
    )
    with pytest.raises(BundleError):
        load_all_bundles(spark, f"{tmp_path}/bundles")
