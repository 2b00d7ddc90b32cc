"""Feature drift metrics between a baseline period and the current period.

The baseline is everything before the tune split, and the current period is everything from the test
split onward. These operators scan their input several times, so pass a materialized feature table.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    get,
    greatest,
    lit,
    log,
    log2,
    posexplode,
    try_divide,
    when,
)

from txnrisk.functions.clock import in_time_range
from txnrisk.functions.numeric import nested_literal, fast_round
from txnrisk.operators.ordered import top_ranked
from txnrisk.operators.quantiles import approximate_quantiles, exact_quantiles
from txnrisk.schemas import CATEGORICAL_FEATURES, NUMERIC_FEATURES
from txnrisk.settings import DEFAULT_SETTINGS, MonitoringSettings, SplitBoundaries
from txnrisk.sources.tables import create_local_dataframe

DECILES = [Fraction(i, 10) for i in range(11)]
SMALLEST_SHARE = 1e-6
# These features shift as history accumulates, so their drift is reported but does not affect the status.
MATURING_FEATURES = (
    "customer_confirmed_fraud_rate",
    "merchant_confirmed_fraud_rate",
    "customer_cold_start",
    "merchant_cold_start",
)


def _split_baseline_and_current(df: DataFrame, splits: SplitBoundaries) -> DataFrame:
    event_time = col("event_timestamp")
    is_baseline = in_time_range(event_time, None, splits.tune)
    return df.filter(
        is_baseline | in_time_range(event_time, splits.test, None)
    ).withColumn("is_baseline", is_baseline)


def _period_counts() -> list[Column]:
    return [
        count_if("is_baseline").alias("baseline"),
        count_if(~col("is_baseline")).alias("current"),
    ]


def population_stability(
    df: DataFrame,
    features: Sequence[str] = NUMERIC_FEATURES,
    splits: SplitBoundaries = DEFAULT_SETTINGS.splits,
    exact: bool = True,
) -> DataFrame:
    """Compute each feature's population stability index (PSI), binned by its baseline deciles.

    Returns `feature`, `baseline_rows`, `current_rows`, `deciles`, `edge_count` and `psi`; the last
    three are null if either period is empty. A feature with fewer than three distinct deciles has a
    single bin and therefore a PSI of 0. If `exact` is false, the deciles come from a quantile sketch,
    which saves a pass; the PSI is still exact for the deciles returned.
    """
    # Unpivot to one narrow row per value to keep the generated code small enough for the JVM to compile.
    values_df = _split_baseline_and_current(df, splits).select(
        "is_baseline", posexplode(array(*features)).alias("feature_no", "value")
    )
    values_df = values_df.withColumn("value", fast_round(col("value")))
    quantile_fn = exact_quantiles if exact else approximate_quantiles
    quantiles_df = quantile_fn(
        values_df.filter("is_baseline"), ["feature_no"], "value", DECILES
    )
    deciles_by_feature = dict(quantiles_df.select("feature_no", "quantiles").collect())
    deciles = [
        deciles_by_feature.get(feature_no, []) for feature_no in range(len(features))
    ]

    inner_edges = nested_literal(
        [sorted(set(edges))[1:-1] for edges in deciles], "array<array<double>>"
    )[col("feature_no")]
    edge_indicators = (
        when(col("value") >= get(inner_edges, i), 1).otherwise(0)
        for i in range(len(DECILES) - 2)
    )

    def bin_share(period: str) -> Column:
        feature_total = F.sum(period).over(Window.partitionBy("feature_no"))
        return greatest(try_divide(period, feature_total), lit(SMALLEST_SHARE))

    psi_df = (
        values_df.groupBy("feature_no", reduce(add, edge_indicators).alias("bin_no"))
        .agg(*_period_counts())
        .withColumn(
            "term",
            (bin_share("current") - bin_share("baseline"))
            * log(bin_share("current") / bin_share("baseline")),
        )
        .groupBy("feature_no")
        .agg(
            F.sum("baseline").alias("baseline_rows"),
            F.sum("current").alias("current_rows"),
            F.sum("term").alias("psi"),
        )
    )
    metadata_df = create_local_dataframe(
        df.sparkSession,
        [
            {
                "feature_no": feature_no,
                "feature": name,
                "deciles": edges,
                "edge_count": len(set(edges)),
            }
            for feature_no, (name, edges) in enumerate(zip(features, deciles))
        ],
        "feature_no int, feature string, deciles array<double>, edge_count int",
    )
    has_both_periods = (col("baseline_rows") > 0) & (col("current_rows") > 0)
    return metadata_df.join(psi_df, "feature_no", "left").select(
        "feature",
        *(
            coalesce(name, lit(0)).alias(name)
            for name in ("baseline_rows", "current_rows")
        ),
        *(
            when(has_both_periods, col(name)).alias(name)
            for name in ("deciles", "edge_count", "psi")
        ),
    )


def rank_by_drift(psi_df: DataFrame, limit: int = len(NUMERIC_FEATURES)) -> DataFrame:
    """Return the features with the highest PSI, ranked in `rank_no`."""
    return top_ranked(
        psi_df, limit, "rank_no", F.round("psi", 9).desc_nulls_last(), "feature"
    )


def categorical_drift(
    df: DataFrame,
    features: Sequence[str] = CATEGORICAL_FEATURES,
    splits: SplitBoundaries = DEFAULT_SETTINGS.splits,
) -> DataFrame:
    """Compute the Jensen-Shannon divergence, in bits, of each feature's non-null values between the periods."""
    counts_df = (
        _split_baseline_and_current(df, splits)
        .unpivot("is_baseline", list(features), "feature", "value")
        .filter(col("value").isNotNull())
        .groupBy("feature", "value")
        .agg(*_period_counts())
    )
    periods = ("baseline", "current")
    totals_df = counts_df.groupBy("feature").agg(
        *(F.sum(period).alias(f"all_{period}") for period in periods)
    )
    baseline_share, current_share = (
        try_divide(period, f"all_{period}") for period in periods
    )

    def kl_term(share: Column) -> Column:
        return when(share == 0, 0.0).otherwise(
            share * log2(2 * share / (baseline_share + current_share))
        )

    divergence = F.sum(kl_term(baseline_share) + kl_term(current_share)) / 2
    # The totals have only one row per feature, so they are safe to broadcast.
    divergence_df = (
        counts_df.join(broadcast(totals_df), "feature")
        .groupBy("feature")
        .agg(count("*").alias("distinct_values"), divergence.alias("js_divergence"))
    )
    feature_names_df = create_local_dataframe(
        df.sparkSession, [{"feature": name} for name in features], "feature string"
    )
    return feature_names_df.join(divergence_df, "feature", "left").fillna(
        {"distinct_values": 0}
    )


def drift_report(
    features_df: DataFrame,
    splits: SplitBoundaries = DEFAULT_SETTINGS.splits,
    thresholds: MonitoringSettings = DEFAULT_SETTINGS.monitoring,
) -> DataFrame:
    """Return one row per model feature with its drift metric, repeating the overall `status` on every row."""

    def to_report_rows(drift_df: DataFrame, measure: str, value_col: str) -> DataFrame:
        return drift_df.select(
            "feature",
            lit(measure).alias("measure"),
            col(value_col).alias("drift_value"),
        )

    def max_drift(measure: str) -> Column:
        affects_status = (col("measure") == measure) & ~col("is_maturing")
        return F.max(when(affects_status, col("drift_value"))).over(
            Window.partitionBy()
        )

    status = (
        when(max_drift("psi") >= thresholds.psi_critical, "critical")
        .when(
            (max_drift("psi") >= thresholds.psi_warning)
            | (max_drift("js") >= thresholds.js_warning),
            "warning",
        )
        .otherwise("stable")
    )
    return (
        to_report_rows(population_stability(features_df, splits=splits), "psi", "psi")
        .unionByName(
            to_report_rows(
                categorical_drift(features_df, splits=splits), "js", "js_divergence"
            )
        )
        .withColumn("is_maturing", col("feature").isin(*MATURING_FEATURES))
        .withColumn("status", status)
    )
