"""Drift reports and retraining requests."""

from __future__ import annotations

from datetime import UTC, datetime
from urllib.parse import quote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

from txnrisk.operators import drift, performance
from txnrisk.plans.workspace import Workspace
from txnrisk.runtime import materialize
from txnrisk.settings import DEFAULT_SETTINGS, Settings
from txnrisk.sources.reports import records, write_json


def report_drift(
    features: DataFrame, workspace: Workspace, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Measure drift between the training and test periods of a stored feature table, and write `drift.json`."""
    drift_df = materialize(
        drift.drift_report(features, settings.splits, settings.monitoring)
    )
    rows = records(drift_df)

    def get_drift_by_feature(
        measure: str, is_maturing: bool
    ) -> dict[str, float | None]:
        matching_rows = (
            row
            for row in rows
            if row["measure"] == measure and row["is_maturing"] == is_maturing
        )
        return {row["feature"]: row["drift_value"] for row in matching_rows}

    report = {
        "status": rows[0]["status"],
        "baseline_before": settings.splits.tune,
        "current_from": settings.splits.test,
        "psi": get_drift_by_feature("psi", is_maturing=False),
        "maturing_psi": get_drift_by_feature("psi", is_maturing=True),
        "js_divergence": get_drift_by_feature("js", is_maturing=False),
    }
    write_json(features.sparkSession, workspace.report("drift.json"), report)
    return drift_df


def request_retraining(
    features: DataFrame,
    predictions: DataFrame,
    labels: DataFrame,
    bundles: DataFrame,
    workspace: Workspace,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Write a retraining request with supporting evidence for each triggered signal. No bundle is modified."""
    current_version = bundles.agg(
        F.max(struct("created_at", "model_version"))["model_version"]
    ).first()[0]
    outcomes = performance.labeled_predictions(predictions, labels, bundles, settings)
    drift_df = report_drift(features, workspace, settings)
    signals = materialize(
        performance.retraining_signals(
            drift_df, outcomes, bundles, current_version, settings
        )
    )
    for request in records(signals):
        evidence = {key: request.pop(key) for key in ("observed_value", "limit_value")}
        file_name = (
            f"{quote(request['model_version'], safe='')}-{request['trigger_name']}.json"
        )
        payload = request | {"created_at": datetime.now(UTC), "evidence": evidence}
        write_json(
            features.sparkSession,
            workspace.report(f"retraining_requests/{file_name}"),
            payload,
        )
    return signals
