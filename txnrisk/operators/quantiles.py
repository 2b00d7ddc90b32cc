"""Exact and approximate quantiles for groups of any size."""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    call_function,
    col,
    collect_list,
    explode,
    floor,
    greatest,
    least,
    lit,
    log,
    map_from_entries,
    percentile_approx,
    signum,
    size,
    struct,
    transform,
)

from txnrisk.functions.numeric import nested_literal
from txnrisk.operators.ordered import plan_slices, sum_before, with_window_measures
from txnrisk.runtime import broadcast_if_small, materialize

# The relative rank error of an approximate quantile is at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 10_000
# Buckets (cells) are about 0.4% wide, so fewer than 400,000 of them cover all finite doubles.
_CELLS_PER_LOG_UNIT = 256
_MIN_RESOLVED_VALUE = 1e-12


def approximate_percentiles(column: str, **levels: float) -> list[Column]:
    """Return one named aggregate column per percentile level, all computed from a single sketch."""
    sketch = percentile_approx(column, list(levels.values()), SKETCH_ACCURACY)
    return [sketch[index].alias(name) for index, name in enumerate(levels)]


def approximate_quantiles(
    rows: DataFrame, group_cols: Sequence[str], column: str, levels: Sequence[Fraction]
) -> DataFrame:
    """Approximate `exact_quantiles` in a single pass. Levels 0 and 1 still return the exact minimum and maximum."""
    sketch = percentile_approx(
        column, [float(level) for level in levels], SKETCH_ACCURACY
    )
    extremes = {0: F.min(column), 1: F.max(column)}
    quantiles = array(
        *(extremes.get(level, sketch[index]) for index, level in enumerate(levels))
    )
    return rows.groupBy(*group_cols).agg(
        F.count(column).alias("size"), quantiles.alias("quantiles")
    )


def exact_quantiles(
    rows: DataFrame, group_cols: Sequence[str], column: str, levels: Sequence[Fraction]
) -> DataFrame:
    """Return each group's `size` and linearly interpolated `quantiles`. The column must not contain nulls.

    Spark's `percentile` holds all of a group's values in one task. To avoid that, the first pass counts
    values in logarithmic buckets, and the second sorts only the few buckets that contain a target rank.
    """
    denominator = math.lcm(*(level.denominator for level in levels))
    numerators = nested_literal(
        [int(level * denominator) for level in levels], "array<bigint>"
    )
    last_rank = col("size") - 1

    def lower_rank(numerator: Column) -> Column:
        return call_function("div", numerator * last_rank, lit(denominator))

    def upper_rank(numerator: Column) -> Column:
        return least(lower_rank(numerator) + 1, last_rank)

    def target_ranks_in_range(start_rank: Column, count: Column) -> Column:
        target_ranks = array_union(
            transform(numerators, lower_rank), transform(numerators, upper_rank)
        )
        return F.filter(
            target_ranks,
            lambda rank: (rank >= start_rank) & (rank < start_rank + count),
        )

    def interpolate(numerator: Column) -> Column:
        lower = col("at_rank")[lower_rank(numerator)]
        upper = col("at_rank")[upper_rank(numerator)]
        return lower + (upper - lower) * (
            numerator * last_rank % denominator / denominator
        )

    values = rows.select(
        *group_cols,
        col(column).alias("value"),
        _bucket_index(col(column)).alias("cell"),
    )
    window = Window.partitionBy(*group_cols)
    count = col("count")
    target_buckets = (
        values.groupBy(*group_cols, "cell")
        .count()
        .withColumns(
            {
                "size": F.sum(count).over(window),
                "below": F.sum(count).over(window.orderBy("cell")) - count,
            }
        )
        .filter(size(target_ranks_in_range(col("below"), count)) > 0)
        .drop("count")
    )
    candidates = materialize(
        values.join(
            broadcast_if_small(materialize(target_buckets)), [*group_cols, "cell"]
        )
        .groupBy(*target_buckets.columns, "value")
        .count()
    )
    slice_plan = plan_slices(candidates, [*group_cols, "cell"], ["value"])
    return (
        with_window_measures(
            candidates, slice_plan, {"below_in_cell": sum_before("count")}
        )
        .withColumn(
            "rank",
            explode(target_ranks_in_range(col("below") + col("below_in_cell"), count)),
        )
        .groupBy(*group_cols, "size")
        .agg(map_from_entries(collect_list(struct("rank", "value"))).alias("at_rank"))
        .select(
            *group_cols, "size", transform(numerators, interpolate).alias("quantiles")
        )
    )


def _bucket_index(value: Column) -> Column:
    """Return the logarithmic bucket index, an integer that is monotonically non-decreasing in `value`."""
    magnitude = (
        log(greatest(F.abs(value), lit(_MIN_RESOLVED_VALUE)))
        - math.log(_MIN_RESOLVED_VALUE)
        + 1
    )
    return floor(signum(value) * magnitude * _CELLS_PER_LOG_UNIT)
