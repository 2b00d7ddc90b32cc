"""Threshold selection and promotion metrics, computed from the stored scores of candidate models.

`scores` has `model_name`, `split_name`, `score`, `is_fraud` and `amount`. `candidates` has `model_name`,
`list_order` and the recorded thresholds. The test split is never used for selection.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, broadcast, col, lit

from txnrisk.operators import metrics, policy, promotion
from txnrisk.operators.backtest import BY_MODEL
from txnrisk.operators.splits import filter_splits
from txnrisk.plans.workspace import Workspace
from txnrisk.runtime import materialize
from txnrisk.settings import DEFAULT_SETTINGS, Settings
from txnrisk.sources.reports import records, write_csv, write_json

log = logging.getLogger(__name__)


def _build_threshold_grid(scores: DataFrame, settings: Settings) -> DataFrame:
    return policy.threshold_grid(
        filter_splits(scores, "threshold"),
        BY_MODEL,
        settings.costs,
        settings.thresholds,
    )


def choose_thresholds(
    scores: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Select each model's best threshold pair on the threshold split."""
    return policy.select_best_policy(
        _build_threshold_grid(scores, settings), BY_MODEL, settings.costs
    )


def choose_thresholds_from_sketch(
    scores: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Like `choose_thresholds`, but use approximate quantiles to save one pass.

    The result also includes the `quantiles` used and the row count, `size`.
    """
    threshold_scores = filter_splits(scores, "threshold")
    quantiles = policy.score_quantiles(threshold_scores, BY_MODEL, exact=False)
    grid = policy.threshold_grid(
        threshold_scores,
        BY_MODEL,
        settings.costs,
        settings.thresholds,
        quantiles=quantiles,
    )
    return policy.select_best_policy(grid, BY_MODEL, settings.costs).join(
        quantiles, BY_MODEL
    )


def report_threshold_grid(
    scores: DataFrame, workspace: Workspace, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Write every threshold pair with its cost, as one CSV file per model."""
    grid = materialize(_build_threshold_grid(scores, settings))
    write_csv(grid, workspace.report("threshold_grid"), one_file_per="model_name")
    return grid


def report_frontier(
    scores: DataFrame, workspace: Workspace, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Write the lowest-cost feasible policy per review threshold, and list the models with no feasible policy."""
    grid = materialize(_build_threshold_grid(scores, settings))
    frontier = policy.policy_frontier(grid, BY_MODEL)
    infeasible_df = (
        grid.groupBy("model_name")
        .agg(bool_or("feasible").alias("feasible"))
        .filter(~col("feasible"))
    )
    infeasible_models = sorted(row["model_name"] for row in records(infeasible_df))
    if infeasible_models:
        log.warning("no feasible policy for %s", ", ".join(infeasible_models))
    report = {
        "models_without_feasible_policy": infeasible_models,
        "frontier": records(frontier.orderBy("model_name", "review_rank")),
    }
    write_json(scores.sparkSession, workspace.report("policy_frontier.json"), report)
    return frontier


def _compute_selection_metrics(scores: DataFrame, settings: Settings) -> DataFrame:
    return choose_thresholds(scores, settings).join(
        promotion.tune_quality(scores), BY_MODEL
    )


def _has_baseline(gate_results: DataFrame, settings: Settings) -> bool:
    return not gate_results.filter(
        col("model_name") == settings.gates.baseline
    ).isEmpty()


def evaluate_promotion_gates(
    scores: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each challenger's metrics and failed gates, including calibration. Empty if there is no baseline."""
    calibration = metrics.calibration_error(
        filter_splits(scores, "threshold"), BY_MODEL
    )
    gate_results = promotion.with_gates(
        _compute_selection_metrics(scores, settings).join(calibration, BY_MODEL),
        settings.gates,
    )
    return gate_results.filter(
        (col("model_name") != settings.gates.baseline)
        & _has_baseline(gate_results, settings)
    )


def select_champion(
    scores: DataFrame, candidates: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return one row with the champion's selection and test metrics, or no rows if there is no baseline.

    Test metrics are computed only after the champion has been selected.
    """
    selection_metrics = _compute_selection_metrics(scores, settings).join(
        candidates.select("model_name", "list_order"), BY_MODEL
    )
    gate_results = promotion.with_gates(selection_metrics, settings.gates)
    is_champion = col("model_name") == promotion.champion_name(
        gate_results, settings.gates
    )
    champion = gate_results.filter(is_champion).select(
        "model_name",
        lit(gate_results.filter("accepted").count()).alias("accepted_challengers"),
        "tune_pr_auc",
        col("expected_cost").alias("selection_cost"),
        *policy.THRESHOLD_COLUMNS,
    )
    test_scores = filter_splits(scores, "test").filter(is_champion)
    test_metrics = metrics.ranking_metrics(test_scores, BY_MODEL).select(
        "model_name", col("pr_auc").alias("test_pr_auc")
    )
    # `champion` is a single row, so it is safe to broadcast.
    cost = policy.policy_cost_with_row_thresholds(
        test_scores.join(broadcast(champion), BY_MODEL), BY_MODEL, settings.costs
    )
    cost = cost.select("model_name", col("expected_cost").alias("test_cost"))
    return champion.join(test_metrics, BY_MODEL, "left").join(cost, BY_MODEL, "left")


def audit_selection(
    scores: DataFrame,
    candidates: DataFrame,
    workspace: Workspace,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Recompute each candidate's metrics at its recorded thresholds, and write the resulting champion."""
    policy_metrics = promotion.recorded_policies(
        candidates, _build_threshold_grid(scores, settings)
    )
    gate_results = promotion.with_gates(
        policy_metrics.join(promotion.tune_quality(scores), BY_MODEL, "left"),
        settings.gates,
    )
    champion = promotion.champion_name(gate_results, settings.gates)
    audit = gate_results.withColumn("is_champion", col("model_name") == champion)
    candidate_rows = records(audit.orderBy("list_order"))
    report = {
        "champion": champion,
        "selection": next((row for row in candidate_rows if row["is_champion"]), None),
        "splits_used": ["tune", "threshold"],
        "candidates": candidate_rows,
    }
    write_json(scores.sparkSession, workspace.report("champion.json"), report)
    return audit
