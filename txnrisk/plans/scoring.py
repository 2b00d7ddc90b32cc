"""Jobs that apply the deployed bundle to a feature table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from txnrisk.errors import UnsupportedModelError
from txnrisk.functions.numeric import fast_round
from txnrisk.models.bundle import Bundle
from txnrisk.operators import attribution
from txnrisk.operators.performance import segment_performance
from txnrisk.operators.scoring import DECISION_COLUMNS, score_by_bundle
from txnrisk.operators.splits import in_splits, filter_labeled
from txnrisk.plans.workspace import Workspace
from txnrisk.runtime import materialize
from txnrisk.settings import DEFAULT_SETTINGS, Settings
from txnrisk.sources.reports import records, write_csv, write_json
from txnrisk.sources.tables import replace_table, create_local_dataframe


def score_table(features: DataFrame, bundle: Bundle, workspace: Workspace) -> DataFrame:
    """Overwrite the score table with a probability, decision and reason codes for every row."""
    scored = score_by_bundle(features, bundle).select(
        "transaction_id",
        "raw_score",
        "fraud_probability",
        *DECISION_COLUMNS,
        "model_version",
        "threshold_version",
    )
    return replace_table(scored, workspace.scores)


def explain_bundle(
    features: DataFrame,
    bundle: Bundle,
    workspace: Workspace,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Write JSON reports of global feature importance on the test split and of its highest-risk payment.

    A model that is not tree-based is reported as `unsupported` and yields an empty ranking.
    """
    spark = features.sparkSession
    model_metadata = {
        "model_version": bundle.lineage.model_version,
        "model_type": bundle.lineage.model_type,
    }

    def write_report(name: str, **content: object) -> None:
        write_json(
            spark,
            workspace.report(f"explanation/{name}.json"),
            model_metadata | content,
        )

    try:
        bundle.classifier.trees()
    except UnsupportedModelError as error:
        for name in ("global_importance", "local_example"):
            write_report(name, status="unsupported", reason=str(error))
        return create_local_dataframe(
            spark, [], "input_name string, mean_absolute_shap double, rank_no int"
        )

    test_df = materialize(features.filter(in_splits("test", splits=settings.splits)))
    ranking = materialize(attribution.global_importance(test_df, bundle))
    write_report("global_importance", status="generated", inputs=records(ranking))
    write_report(
        "local_example",
        status="generated",
        inputs=records(attribution.explain_riskiest(test_df, bundle)),
    )
    return ranking


def report_segments(
    features: DataFrame,
    bundle: Bundle,
    workspace: Workspace,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Evaluate the bundle per segment on the labeled test split, and write the result as CSV."""
    test_df = filter_labeled(features).filter(in_splits("test", splits=settings.splits))
    scored = score_by_bundle(test_df, bundle).withColumn(
        "score", fast_round(col("fraud_probability"))
    )
    segment_metrics = materialize(segment_performance(scored, bundle.thresholds.review))
    write_csv(segment_metrics, workspace.report("segment_performance"))
    return segment_metrics
