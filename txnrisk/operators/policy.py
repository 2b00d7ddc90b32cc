"""Business cost of review and block thresholds, and a grid search for the lowest-cost pair.

Operators take rows with `score`, `is_fraud` and `amount`, and evaluate each `by` group independently.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_sort,
    asc_nulls_first,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    desc,
    inline,
    lit,
    posexplode,
    struct,
    transform,
    when,
)

from txnrisk.functions.numeric import nested_literal, safe_divide, sum_dollars
from txnrisk.operators.metrics import drop_incomplete_scores
from txnrisk.operators.ordered import first_per_key, with_bisect_right
from txnrisk.operators.quantiles import approximate_quantiles, exact_quantiles
from txnrisk.runtime import broadcast_if_small, materialize
from txnrisk.settings import DEFAULT_SETTINGS, CostSettings, Thresholds

THRESHOLD_COLUMNS = ("review_threshold", "block_threshold")
POLICY_METRICS = (
    "expected_cost",
    "review_rate",
    "block_rate",
    "fraud_dollar_capture",
    "fraud_dollars_captured",
    "feasible",
)

# Candidate thresholds are evenly spaced scores in UNIFORM_RANGE plus evenly spaced score quantiles in QUANTILE_RANGE.
GRID_STEPS = 25
UNIFORM_RANGE = (Fraction("0.01"), Fraction("0.99"))
QUANTILE_RANGE = (Fraction("0.50"), Fraction("0.999"))


def round_cost(cost: Column | str = "expected_cost") -> Column:
    """Round a cost to remove floating-point noise, so that equivalent policies tie."""
    return F.round(cost, 3)


def policy_cost(
    scores: DataFrame,
    by: Sequence[str],
    thresholds: Thresholds = DEFAULT_SETTINGS.thresholds,
    costs: CostSettings = DEFAULT_SETTINGS.costs,
) -> DataFrame:
    """Compute the `POLICY_METRICS` for a fixed pair of thresholds."""
    threshold_literals = {
        "review_threshold": lit(thresholds.review),
        "block_threshold": lit(thresholds.block),
    }
    return policy_cost_with_row_thresholds(
        scores.withColumns(threshold_literals), by, costs
    )


def policy_cost_with_row_thresholds(
    scores: DataFrame, by: Sequence[str], costs: CostSettings = DEFAULT_SETTINGS.costs
) -> DataFrame:
    """Compute the `POLICY_METRICS` using each row's `review_threshold` and `block_threshold`."""

    def aggregate_exposure(condition: Column) -> Column:
        return struct(
            *(
                total.alias(name)
                for name, total in _exposure_aggregates(condition).items()
            )
        )

    score = col("score")
    return (
        drop_incomplete_scores(scores)
        .groupBy(*by)
        .agg(
            aggregate_exposure(lit(True)).alias("whole"),
            aggregate_exposure(score >= col("review_threshold")).alias("alerted"),
            aggregate_exposure(score >= col("block_threshold")).alias("blocked"),
        )
        .select(*by, *_policy_metric_columns(costs))
    )


def score_quantiles(
    scores: DataFrame, by: Sequence[str], steps: int = GRID_STEPS, exact: bool = True
) -> DataFrame:
    """Compute each group's `size` and the score `quantiles` used as candidate thresholds."""
    quantile_fn = exact_quantiles if exact else approximate_quantiles
    return materialize(
        quantile_fn(
            drop_incomplete_scores(scores),
            by,
            "score",
            _linspace(*QUANTILE_RANGE, steps),
        )
    )


def threshold_grid(
    scores: DataFrame,
    by: Sequence[str],
    costs: CostSettings = DEFAULT_SETTINGS.costs,
    fallback: Thresholds = DEFAULT_SETTINGS.thresholds,
    *,
    steps: int = GRID_STEPS,
    quantiles: DataFrame | None = None,
) -> DataFrame:
    """Compute the `POLICY_METRICS` for every candidate pair with the review threshold below the block threshold.

    Rows are aggregated once, into bins between adjacent candidates. All later steps process only a
    few dozen rows per group, regardless of the input size.
    """
    if quantiles is None:
        quantiles = score_quantiles(scores, by, steps)
    fixed_thresholds = [
        *map(float, _linspace(*UNIFORM_RANGE, steps)),
        fallback.review,
        fallback.block,
    ]
    all_thresholds = transform(
        concat("quantiles", nested_literal(fixed_thresholds, "array<double>")),
        lambda value: F.round(value, 12),
    )
    candidates = quantiles.select(
        *by, array_sort(array_distinct(all_thresholds)).alias("candidates")
    )

    aggregates = _exposure_aggregates(lit(True))
    joined_df = drop_incomplete_scores(scores).join(
        broadcast_if_small(candidates), list(by)
    )
    binned_df = with_bisect_right(
        joined_df,
        "rank",
        col("candidates"),
        col("score"),
        steps + len(fixed_thresholds),
    )
    bin_totals = binned_df.groupBy(*by, "rank").agg(
        *(total.alias(name) for name, total in aggregates.items())
    )
    ranked_candidates = candidates.select(
        *by, posexplode("candidates").alias("place", "threshold")
    )
    candidates_and_bins = ranked_candidates.withColumn(
        "rank", col("place") + 1
    ).unionByName(bin_totals, allowMissingColumns=True)

    # In descending order, each bin sorts immediately before the candidate that is its lower bound.
    descending_window = Window.partitionBy(*by).orderBy(
        desc("rank"), asc_nulls_first("threshold")
    )

    def sum_exposure(frame_end: int) -> Column:
        frame = descending_window.rowsBetween(Window.unboundedPreceding, frame_end)
        return struct(
            *(
                coalesce(F.sum(name).over(frame), lit(0)).alias(name)
                for name in aggregates
            )
        )

    block_candidates = collect_list(
        struct(
            col("rank").alias("block_rank"),
            col("threshold").alias("block_threshold"),
            col("alerted").alias("blocked"),
        )
    )
    return (
        candidates_and_bins.withColumns(
            {
                "alerted": sum_exposure(Window.currentRow),
                "whole": sum_exposure(Window.unboundedFollowing),
            }
        )
        .filter(col("threshold").isNotNull())
        .withColumn(
            "higher",
            block_candidates.over(
                descending_window.rowsBetween(Window.unboundedPreceding, -1)
            ),
        )
        .withColumnsRenamed({"rank": "review_rank", "threshold": "review_threshold"})
        .select("*", inline("higher"))
        .select(
            *by,
            "review_rank",
            "block_rank",
            *THRESHOLD_COLUMNS,
            *_policy_metric_columns(costs),
        )
    )


def select_best_policy(
    grid: DataFrame, by: Sequence[str], costs: CostSettings = DEFAULT_SETTINGS.costs
) -> DataFrame:
    """Select each group's lowest-cost feasible pair, falling back to pairs within the volume limits, then to all pairs."""
    within_volume = _is_within_volume_limits(
        col("review_rate"), col("block_rate"), costs
    )
    pool = (
        when(col("feasible"), "feasible")
        .when(within_volume, "within_volume")
        .otherwise("all")
    )
    sort_order = [
        desc("feasible"),
        within_volume.desc(),
        round_cost(),
        F.round("review_rate", 9),
        F.round("fraud_dollar_capture", 9).desc(),
        *THRESHOLD_COLUMNS,
    ]
    return first_per_key(grid, by, sort_order).select(
        *by, pool.alias("pool"), *THRESHOLD_COLUMNS, *POLICY_METRICS
    )


def policy_frontier(grid: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return the lowest-cost feasible pair for each review threshold."""
    return first_per_key(
        grid.filter("feasible"), [*by, "review_rank"], [round_cost(), "block_threshold"]
    )


def _linspace(start: Fraction, stop: Fraction, count: int) -> list[Fraction]:
    return [start + (stop - start) * step / (count - 1) for step in range(count)]


def _exposure_aggregates(condition: Column) -> dict[str, Column]:
    """Return the aggregates needed to compute a policy's cost, over the rows matching `condition`."""
    is_fraud = col("is_fraud") == 1
    return {
        "rows": count_if(condition),
        "legitimate": count_if(condition & ~is_fraud),
        "fraud_dollars": sum_dollars(when(condition & is_fraud, col("amount"))),
    }


def _is_within_volume_limits(
    review_rate: Column, block_rate: Column, costs: CostSettings
) -> Column:
    return (F.round(review_rate, 9) <= costs.max_review_rate) & (
        F.round(block_rate, 9) <= costs.max_block_rate
    )


def _policy_metric_columns(costs: CostSettings) -> list[Column]:
    """Build the `POLICY_METRICS` columns from the `whole` (group total), `alerted` and `blocked` exposure structs."""
    total = col("whole")
    alerted = col("alerted")
    blocked = col("blocked")
    review_count = alerted["rows"] - blocked["rows"]
    approved_dollars = total["fraud_dollars"] - alerted["fraud_dollars"]
    reviewed_dollars = alerted["fraud_dollars"] - blocked["fraud_dollars"]
    fraud_loss = approved_dollars + (1 - costs.review_capture_rate) * reviewed_dollars
    handling_cost = (
        costs.review_cost * review_count
        + costs.false_block_cost * blocked["legitimate"]
    )
    captured_dollars = (
        blocked["fraud_dollars"] + costs.review_capture_rate * reviewed_dollars
    )
    review_rate = safe_divide(review_count, total["rows"])
    block_rate = safe_divide(blocked["rows"], total["rows"])
    capture_rate = safe_divide(captured_dollars, total["fraud_dollars"])
    is_feasible = _is_within_volume_limits(review_rate, block_rate, costs) & (
        F.round(capture_rate, 9) >= costs.min_dollar_capture
    )
    values = (
        fraud_loss + handling_cost,
        review_rate,
        block_rate,
        capture_rate,
        captured_dollars,
        is_feasible,
    )
    return [
        value.alias(name) for name, value in zip(POLICY_METRICS, values, strict=True)
    ]
