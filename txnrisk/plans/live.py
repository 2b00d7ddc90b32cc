"""Batch jobs on the scoring stream's output: alert explanations, feature parity, outage impact and shadow evaluation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, desc, explode, greatest, lit

from txnrisk.functions.numeric import nested_literal
from txnrisk.functions.risk import is_alert
from txnrisk.models.bundle import Bundle
from txnrisk.operators.attribution import top_contributions
from txnrisk.operators.features import build_feature_table
from txnrisk.operators.outages import outage_impact
from txnrisk.operators.scoring import score_by_bundle
from txnrisk.operators.shadow import compare_bundles, shadow_decisions
from txnrisk.plans.workspace import Workspace
from txnrisk.schemas import NUMERIC_FEATURES, TRANSACTION_COLUMNS
from txnrisk.settings import DEFAULT_SETTINGS, Settings
from txnrisk.sources.reports import records, write_json
from txnrisk.sources.tables import replace_table

ABSOLUTE_TOLERANCE = 1e-6
RELATIVE_TOLERANCE = 1e-9


def explain_alerts(
    predictions: DataFrame, bundle: Bundle, workspace: Workspace
) -> DataFrame:
    """Write the top ten feature contributions for each alert raised by `bundle`, using the alert's stored features."""
    alerts = _filter_by_model_version(predictions, bundle).filter(
        is_alert(col("decision"))
    )
    contributions = top_contributions(
        alerts,
        bundle,
        keep=("fraud_probability", "decision", "model_version"),
        scaled=False,
    )
    return replace_table(
        contributions.withColumnRenamed("input_value", "feature_value"),
        workspace.alert_explanations,
    )


def audit_parity(
    predictions: DataFrame, bundle: Bundle, workspace: Workspace
) -> DataFrame:
    """Compare the stored features and decisions of `bundle` with a batch recomputation over the same events.

    The two differ where events arrived out of order. The recomputation uses no labels, so it is intended for streams
    without label feedback. Writes the audit table and a summary in `feature_parity.json`.
    """
    events = predictions.select(
        *TRANSACTION_COLUMNS, lit(None).cast("tinyint").alias("is_fraud")
    )

    def select_with_prefix(scored: DataFrame, prefix: str) -> DataFrame:
        selected = scored.select(
            "transaction_id", array(*NUMERIC_FEATURES), "fraud_probability", "decision"
        )
        return selected.toDF(
            "transaction_id", prefix, f"{prefix}_probability", f"{prefix}_decision"
        )

    def exceeds_tolerance(_: Column, index: Column) -> Column:
        live = col("live")[index]
        offline = col("offline")[index]
        return F.abs(
            live - offline
        ) > ABSOLUTE_TOLERANCE + RELATIVE_TOLERANCE * greatest(
            F.abs(live), F.abs(offline)
        )

    offline_df = select_with_prefix(
        score_by_bundle(build_feature_table(events), bundle), "offline"
    )
    joined_df = select_with_prefix(
        _filter_by_model_version(predictions, bundle), "live"
    ).join(offline_df, "transaction_id")
    audit = replace_table(
        joined_df.select(
            "transaction_id",
            F.filter(
                nested_literal(NUMERIC_FEATURES, "array<string>"), exceeds_tolerance
            ).alias("differing_features"),
            *(
                f"{prefix}_{suffix}"
                for suffix in ("probability", "decision")
                for prefix in ("live", "offline")
            ),
            (col("live_decision") != col("offline_decision")).alias("decision_changed"),
        ),
        workspace.report("feature_parity"),
    )

    mismatch_counts = (
        audit.select(explode("differing_features").alias("feature"))
        .groupBy("feature")
        .count()
    )
    decision_changes = (
        audit.filter("decision_changed")
        .groupBy("live_decision", "offline_decision")
        .agg(count("*").alias("events"))
    )
    report = {
        "events": audit.count(),
        "differing_events": dict.fromkeys(NUMERIC_FEATURES, 0)
        | dict(mismatch_counts.collect()),
        "changed_decisions": records(
            decision_changes.orderBy("live_decision", "offline_decision")
        ),
    }
    write_json(
        predictions.sparkSession, workspace.report("feature_parity.json"), report
    )
    return audit


def report_outage_impact(
    predictions: DataFrame, outages: DataFrame, bundle: Bundle, workspace: Workspace
) -> DataFrame:
    """Report how the decisions of `bundle` would have changed if history had been unavailable during `outages`."""
    impact = outage_impact(
        _filter_by_model_version(predictions, bundle), outages, bundle
    )
    return replace_table(impact, workspace.report("outage_impact"))


def run_shadow_comparison(
    snapshots: DataFrame,
    labels: DataFrame,
    bundles: Sequence[Bundle],
    workspace: Workspace,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Score the served features with every bundle, and write the shadow decisions and comparison metrics.

    The current bundle must be first in `bundles`.
    """
    decisions = replace_table(
        shadow_decisions(snapshots, labels, bundles), workspace.shadow_decisions
    )
    comparison = replace_table(
        compare_bundles(decisions, bundles, settings),
        workspace.report("shadow_comparison"),
    )
    comparison_rows = records(comparison.orderBy(desc("is_current"), "model_version"))
    write_json(
        snapshots.sparkSession,
        workspace.report("shadow_comparison.json"),
        comparison_rows,
    )
    return comparison


def _filter_by_model_version(predictions: DataFrame, bundle: Bundle) -> DataFrame:
    return predictions.filter(col("model_version") == bundle.lineage.model_version)
