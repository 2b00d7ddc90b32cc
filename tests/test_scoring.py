"""Tests for model bundles, scoring, and Shapley values (checked against a brute-force implementation)."""

import math
from dataclasses import replace
from functools import cache
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import col, desc, lit

from tests.support import (
    assert_same_rows,
    collect_by_key,
    get_physical_plan,
    rows,
    run_sql,
)
from txnrisk.errors import BundleError
from txnrisk.models import classifiers
from txnrisk.models.bundle import (
    load_current_bundle,
    dataset_hash,
    feature_schema_hash,
    load_bundle,
)
from txnrisk.models.calibration import Isotonic
from txnrisk.operators import attribution
from txnrisk.operators.scoring import score_by_bundle
from txnrisk.plans.scoring import explain_bundle
from txnrisk.queries import scoring, scoring_sql
from txnrisk.queries.inputs import features
from txnrisk.runtime import materialize
from txnrisk.schemas import MODEL_FEATURES
from txnrisk.settings import Thresholds
from txnrisk.sources.reports import read_json


@pytest.fixture(scope="module")
def bundles(spark, data_dir):
    return spark.read.parquet(f"{data_dir}/model_bundles.parquet")


@pytest.fixture(scope="module")
def few_features(spark, data_dir):
    in_test_split = col("event_timestamp").between("2020-07-05", "2020-12-25")
    return materialize(
        features(spark, data_dir).filter(in_test_split).orderBy(desc("amount")).limit(6)
    )


def brute_force_shapley(bundle_row, feature_row):
    """Return the encoded inputs and their Shapley values, enumerating all input coalitions on each leaf's path."""
    inputs = {}
    for encoding in bundle_row["encoder"]:
        value = feature_row[encoding["feature"]]
        inputs[encoding["input_name"]] = (
            value
            if encoding["category"] is None
            else (value or "NA") == encoding["category"]
        ) / encoding["divisor"]
    nodes = {(node["tree_no"], node["node_no"]): node for node in bundle_row["nodes"]}
    roots = [node for node in nodes.values() if node["node_no"] == 0]
    shap_values = dict.fromkeys(inputs, 0.0)

    def visit(node, path):
        if node["left_no"] is not None:
            for side, goes_left in (("left_no", True), ("right_no", False)):
                child = nodes[node["tree_no"], node[side]]
                is_taken = (
                    inputs[node["input_name"]] <= node["threshold"]
                ) == goes_left
                visit(
                    child,
                    [
                        *path,
                        (node["input_name"], is_taken, child["cover"] / node["cover"]),
                    ],
                )
            return

        @cache
        def coalition_value(coalition):
            return node["fraud_share"] * math.prod(
                is_taken if name in coalition else cover_ratio
                for name, is_taken, cover_ratio in path
            )

        path_inputs = {name for name, _, _ in path}
        for input_name in path_inputs:
            for size in range(len(path_inputs)):
                for subset in map(
                    frozenset, combinations(path_inputs - {input_name}, size)
                ):
                    marginal = coalition_value(subset | {input_name}) - coalition_value(
                        subset
                    )
                    shap_values[input_name] += marginal / (
                        len(path_inputs)
                        * math.comb(len(path_inputs) - 1, size)
                        * len(roots)
                    )

    for root in roots:
        visit(root, [])
    return inputs, shap_values


def test_contributions_match_brute_force_and_sum_to_score(bundles, few_features):
    bundle = load_current_bundle(bundles)
    bundle_row = max(rows(bundles), key=lambda row: row["created_at"])
    actual = rows(
        attribution.top_contributions(
            score_by_bundle(few_features, bundle), bundle, limit=1000
        )
    )
    expected = []
    for row in rows(few_features):
        inputs, shap_values = brute_force_shapley(bundle_row, row)
        ranked_inputs = sorted(
            shap_values, key=lambda name: (-round(abs(shap_values[name]), 9), name)
        )
        expected += [
            {
                "transaction_id": row["transaction_id"],
                "input_name": name,
                "rank_no": rank,
                "input_value": inputs[name],
                "shap_value": shap_values[name],
            }
            for rank, name in enumerate(ranked_inputs, 1)
        ]
        contributions = [
            r for r in actual if r["transaction_id"] == row["transaction_id"]
        ]
        assert contributions[0]["base_value"] + sum(
            r["shap_value"] for r in contributions
        ) == pytest.approx(contributions[0]["raw_score"], abs=1e-12)
    assert_same_rows(actual, expected, tolerance=1e-12)


def test_explain_bundle_ranks_by_mean_absolute_shap_and_writes_both_reports(
    spark, bundles, few_features, workspace
):
    bundle_row = max(rows(bundles), key=lambda row: row["created_at"])
    shap_per_row = [
        brute_force_shapley(bundle_row, row)[1] for row in rows(few_features)
    ]
    mean_abs_shap = {
        name: float(np.mean([abs(values[name]) for values in shap_per_row]))
        for name in shap_per_row[0]
    }
    top_inputs = sorted(mean_abs_shap, key=lambda name: (-mean_abs_shap[name], name))[
        :20
    ]
    expected = [
        {"input_name": name, "mean_absolute_shap": mean_abs_shap[name], "rank_no": rank}
        for rank, name in enumerate(top_inputs, 1)
    ]

    assert_same_rows(
        explain_bundle(few_features, load_current_bundle(bundles), workspace), expected
    )
    assert_same_rows(
        read_json(spark, workspace.report("explanation/global_importance.json"))[
            "inputs"
        ],
        expected,
    )
    assert (
        len(
            read_json(spark, workspace.report("explanation/local_example.json"))[
                "inputs"
            ]
        )
        == 10
    )


def test_explain_bundle_returns_no_rows_for_empty_input(
    bundles, few_features, workspace
):
    assert (
        rows(
            explain_bundle(
                few_features.filter("amount < 0"),
                load_current_bundle(bundles),
                workspace,
            )
        )
        == []
    )


def test_attributions_cover_alerts_and_riskiest_test_transaction(spark, data_dir):
    sql = f"FROM ({scoring_sql.BUNDLE_SCORES}) s JOIN card_transactions USING (transaction_id)"
    scores = run_sql(data_dir, sql).to_pylist()
    alerts = [row for row in scores if row["decision"] != "APPROVE"]
    test_rows = [
        row
        for row in scores
        if (2020, 7) <= row["event_timestamp"].utctimetuple()[:2] < (2021, 1)
    ]
    riskiest = min(
        test_rows,
        key=lambda row: (
            -row["raw_score"],
            row["event_timestamp"],
            row["transaction_id"],
        ),
    )

    def make_expected_rows(scored_rows):
        return [
            {
                "transaction_id": row["transaction_id"],
                "raw_score": row["raw_score"],
                "rank_no": rank,
            }
            for row in scored_rows
            for rank in range(1, 11)
        ]

    assert_same_rows(
        scoring.alert_attributions(spark, data_dir), make_expected_rows(alerts)
    )
    assert_same_rows(
        scoring.local_attribution(spark, data_dir), make_expected_rows([riskiest])
    )


def test_threshold_tie_goes_left_and_irregular_trees_load(spark, bundles, few_features):
    def make_node(tree_no, node_no, **fields):
        return {"tree_no": tree_no, "node_no": node_no, "cover": 1.0} | fields

    nodes = [
        make_node(9, 7, fraud_share=1.0),
        make_node(4, 0, fraud_share=0.2),
        make_node(
            9,
            0,
            input_name="history_unavailable",
            threshold=0.0,
            left_no=30,
            right_no=7,
            cover=2.0,
        ),
        make_node(9, 30, fraud_share=0.6),
    ]
    bundle_table = bundles.limit(1).toArrow()
    bundle_row = bundle_table.to_pylist()[0] | {
        "nodes": nodes,
        "knots": [{"raw_score": 0.5, "probability": 0.25}],
    }
    bundle = load_current_bundle(
        spark.createDataFrame(
            bundle_table.from_pylist([bundle_row], bundle_table.schema)
        )
    )
    scored_df = score_by_bundle(
        few_features, replace(bundle, thresholds=Thresholds(0.25, 0.5))
    )
    assert_same_rows(
        scored_df,
        [{"raw_score": 0.4, "fraud_probability": 0.25, "decision": "REVIEW"}] * 6,
    )
    assert_same_rows(
        attribution.top_contributions(scored_df, bundle, 1),
        [{"base_value": 0.5, "shap_value": -0.1}] * 6,
    )


def test_udf_fallback_for_large_forest_matches_compiled_scores(
    spark, data_dir, bundles, monkeypatch
):
    def compute_scores():
        return score_by_bundle(
            features(spark, data_dir), load_current_bundle(bundles)
        ).select("transaction_id", "raw_score")

    compiled_df = compute_scores()
    monkeypatch.setattr(classifiers, "MAX_COMPILED_NODES", 0)
    udf_df = compute_scores()
    assert "Python" in get_physical_plan(udf_df) and "Python" not in get_physical_plan(
        compiled_df
    )
    assert_same_rows(udf_df, rows(compiled_df), tolerance=0)


def test_probability_meets_threshold_rounded_from_same_calibration_plateau(
    bundles, few_features
):
    overrides = {
        "calibrator": Isotonic([0.5], [2 / 3]),
        "thresholds": Thresholds(0.1, round(2 / 3, 9)),
    }
    bundle = replace(load_current_bundle(bundles), probability_decimals=9, **overrides)
    assert {row["decision"] for row in rows(score_by_bundle(few_features, bundle))} == {
        "BLOCK"
    }


def test_current_bundle_breaks_created_at_ties_by_highest_version(bundles):
    tied_df = bundles.withColumn("created_at", col("training_cutoff"))
    assert load_current_bundle(tied_df).lineage.model_version == max(
        collect_by_key(bundles, "model_version")
    )


@pytest.mark.parametrize(
    "damage",
    [
        {"review_threshold": 0.9, "block_threshold": 0.9},
        {"feature_schema_hash": "0" * 64},
        {"feature_names": list(MODEL_FEATURES[::-1])},
        {
            "feature_names": list(MODEL_FEATURES[1:]),
            "feature_schema_hash": feature_schema_hash(MODEL_FEATURES[1:]),
        },
    ],
)
def test_rejects_invalid_bundle(bundles, damage):
    with pytest.raises(BundleError):
        load_current_bundle(
            bundles.withColumns({name: lit(value) for name, value in damage.items()})
        )


def test_missing_bundle_raises_descriptive_error(spark, workspace):
    with pytest.raises(BundleError, match="no model bundle"):
        load_bundle(spark, workspace.bundles)


def test_dataset_hash_depends_on_content_not_partitioning(spark):
    df = spark.range(100)
    assert (
        dataset_hash(df)
        == dataset_hash(df.repartition(3))
        != dataset_hash(spark.range(1, 101))
    )
