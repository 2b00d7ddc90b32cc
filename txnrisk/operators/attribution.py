"""Feature attribution for tree models, using exact Shapley (SHAP) values.

Contributions apply to a forest's raw score or a boosted model's log-odds. Non-tree models raise
`UnsupportedModelError`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    desc,
    lit,
    posexplode,
    sort_array,
    struct,
    transform,
)

from txnrisk.functions.numeric import nested_literal, fast_round
from txnrisk.functions.risk import is_alert
from txnrisk.models.bundle import Bundle
from txnrisk.operators.ordered import top_ranked
from txnrisk.operators.scoring import score_by_bundle


def global_importance(
    features_df: DataFrame, bundle: Bundle, limit: int = 20
) -> DataFrame:
    """Return the model inputs with the largest mean absolute SHAP value over all rows."""
    shap_values = bundle.classifier.trees().shapley_values(bundle.encoder.array())
    importance_df = (
        features_df.select(posexplode(shap_values).alias("input_no", "value"))
        .groupBy("input_no")
        .agg(avg(F.abs("value")).alias("mean_absolute_shap"))
        .select(_input_name(bundle, col("input_no")), "mean_absolute_shap")
    )
    return top_ranked(
        importance_df, limit, "rank_no", desc("mean_absolute_shap"), "input_name"
    )


def top_contributions(
    scored_df: DataFrame,
    bundle: Bundle,
    limit: int = 10,
    keep: Sequence[str] = (),
    scaled: bool = True,
) -> DataFrame:
    """Return the `limit` largest absolute contributions for each scored row, one output row per model input.

    `input_value` is the value passed to the model, or the unscaled value if `scaled` is false. Columns in `keep`
    are appended to the output.
    """
    trees = bundle.classifier.trees()
    display_encoder = bundle.encoder if scaled else bundle.encoder.unscaled()

    def build_entry(shap_value: Column, input_no: Column) -> Column:
        return struct(
            (-fast_round(F.abs(shap_value))).alias("smallness"),
            _input_name(bundle, input_no),
            col("inputs")[input_no].alias("input_value"),
            shap_value.alias("shap_value"),
        )

    top_entries = F.slice(sort_array(transform("contributions", build_entry)), 1, limit)
    return (
        scored_df.withColumns(
            {
                "inputs": display_encoder.array(),
                "contributions": trees.shapley_values(bundle.encoder.array()),
            }
        )
        .select(
            "transaction_id",
            "raw_score",
            *keep,
            posexplode(top_entries).alias("place", "entry"),
        )
        .select(
            "transaction_id",
            "entry.input_name",
            (col("place") + 1).alias("rank_no"),
            "entry.input_value",
            "entry.shap_value",
            lit(trees.expected_output()).alias("base_value"),
            "raw_score",
            *keep,
        )
    )


def explain_riskiest(features_df: DataFrame, bundle: Bundle) -> DataFrame:
    """Return the top contributions for the row with the highest raw score, breaking ties by earliest event time."""
    scored_df = bundle.classifier.with_score(features_df, bundle.encoder, "raw_score")
    return top_contributions(
        scored_df.orderBy(desc("raw_score"), "event_timestamp", "transaction_id").limit(
            1
        ),
        bundle,
    )


def explain_alerts(features_df: DataFrame, bundle: Bundle) -> DataFrame:
    """Return the top contributions for every row with a review or block decision."""
    return top_contributions(
        score_by_bundle(features_df, bundle).filter(is_alert(col("decision"))), bundle
    )


def _input_name(bundle: Bundle, input_no: Column) -> Column:
    return nested_literal(bundle.encoder.names, "array<string>")[input_no].alias(
        "input_name"
    )
