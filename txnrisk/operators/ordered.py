"""Skew-tolerant window functions over ordered groups of any size.

A window processes each group in a single task, which fails when one merchant or model accounts for a
large share of a table. `plan_slices` detects skewed groups from a bounded sample and range-partitions
them into slices. `with_window_measures` then evaluates its windows per slice and merges in the other
slices' contributions from a summary table with one row per slice. The result is exact regardless of
the cut points, and groups that are not skewed use a regular window.
"""

from __future__ import annotations

import json
from collections.abc import Collection, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count,
    explode,
    expr,
    lit,
    pmod,
    row_number,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, DataType

from txnrisk.functions.numeric import nested_literal
from txnrisk.runtime import with_optimizer_barrier, get_shuffle_partitions

SLICE_ROWS_SETTING = "spark.txnrisk.sliceRows"
DEFAULT_SLICE_ROWS = 100_000
# Caps the sample size, the number of cut points in the query plan and the size of the broadcast slice summaries.
MAX_SLICES = 8192
_SAMPLES_PER_SLICE = 32
_SLICES_PER_PARTITION = 4

_SLICE_COLUMN = "_slice"
_SLICE_KEY_COLUMN = "_slice_key"
# The measure age for which a row is replicated into a later slice; 0 for the original row.
_AGE_COLUMN = "_age"


def get_slice_rows(spark: SparkSession) -> int:
    """Return the target rows per slice. Smaller groups are not worth splitting."""
    return int(spark.conf.get(SLICE_ROWS_SETTING, str(DEFAULT_SLICE_ROWS)))


def _group_hash(keys: Sequence[str]) -> Column:
    return xxhash64(lit(0), *keys)


def _sort_key(keys: Sequence[str], order: Sequence[Column]) -> Column:
    order_fields = (value.alias(f"order_{index}") for index, value in enumerate(order))
    return struct(_group_hash(keys).alias("group"), *order_fields)


@dataclass(frozen=True)
class SlicePlan:
    """A window's partition `keys` and ascending `order`, with the cut points that split skewed groups."""

    keys: Sequence[str]
    order: Sequence[str]
    cuts: Sequence[Mapping[str, Any]] = ()
    cut_type: DataType | None = None

    def is_cut(self) -> Column:
        """Return whether a row belongs to a group that is split into slices."""
        return _group_hash(self.keys).isin(sorted({cut["group"] for cut in self.cuts}))

    def with_slice(
        self, df: DataFrame, output_col: str, order: Sequence[Column] | None = None
    ) -> DataFrame:
        """Add each row's slice ID, or 0 in unsplit groups. `order` overrides the sort values used for the lookup."""
        if not self.cuts:
            return df.withColumn(output_col, lit(0))
        sort_key = _sort_key(self.keys, order or [col(column) for column in self.order])
        cuts = nested_literal(self.cuts, ArrayType(self.cut_type))
        return with_bisect_right(
            df, output_col, cuts, when(self.is_cut(), sort_key), len(self.cuts)
        )

    def last_slice(self) -> Column:
        """Return the last slice ID of a row's group, if the group is split."""
        last_slice_by_group = {
            str(cut["group"]): slice_id
            for slice_id, cut in enumerate(self.cuts, start=1)
        }
        return nested_literal(last_slice_by_group, "map<string, int>")[
            _group_hash(self.keys).cast("string")
        ]


def plan_slices(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    *,
    row_count: int | None = None,
    max_slices: int | None = None,
) -> SlicePlan:
    """Choose cut points for the skewed groups of `df`, reading only the key and order columns.

    By default, a group is split once it would fill a sizable fraction of a shuffle partition. With no
    keys, the whole table is one group and is always distributed across the available cores.
    """
    return plan_slices_for_groupings(df, [keys], order, row_count, max_slices)[0]


def plan_slices_for_groupings(
    df: DataFrame,
    groupings: Sequence[Sequence[str]],
    order: Sequence[str],
    row_count: int | None = None,
    max_slices: int | None = None,
) -> list[SlicePlan]:
    """Plan slices for several sets of keys from a single sample. See `plan_slices`."""
    spark = df.sparkSession
    row_count = df.count() if row_count is None else row_count
    if max_slices is None:
        max_slices = _SLICES_PER_PARTITION * get_shuffle_partitions(spark)
    min_slices = 1 if all(groupings) else spark.sparkContext.defaultParallelism
    num_slices = min(
        max(round(row_count / get_slice_rows(spark)), min_slices),
        max_slices,
        MAX_SLICES,
        row_count,
    )
    if num_slices < 2:
        return [SlicePlan(keys, order) for keys in groupings]

    sample_size = min(num_slices * _SAMPLES_PER_SLICE, row_count)
    names = [f"by_{n}" for n in range(len(groupings))]
    sort_keys = df.select(
        *(_sort_key(keys, [col(name) for name in order]) for keys in groupings)
    ).toDF(*names)
    sample = sort_keys.sample(sample_size / row_count, seed=0)
    sorted_samples = sample.agg(
        *(to_json(sort_array(collect_list(name))) for name in names)
    ).first()

    def iter_cuts(sorted_sample: str) -> Iterator[Mapping[str, Any]]:
        for _, group_iter in groupby(json.loads(sorted_sample), itemgetter("group")):
            group = list(group_iter)
            num_group_slices = round(len(group) * num_slices / sample_size)
            yield from (
                group[len(group) * i // num_group_slices]
                for i in range(1, num_group_slices)
            )

    plan_inputs = zip(groupings, sorted_samples, sort_keys.schema)
    return [
        SlicePlan(keys, order, list(iter_cuts(sorted_sample)), field.dataType)
        for keys, sorted_sample, field in plan_inputs
    ]


def with_bisect_right(
    df: DataFrame, output_col: str, edges: Column, value: Column, max_edges: int
) -> DataFrame:
    """Add the number of elements in the sorted array `edges` that are at most `value`, or 0 if `value` is null.

    The binary search uses one projection per step, all of which compile into a single loop body.
    """
    df = df.withColumns({"_edges": edges, "_sought": value, output_col: lit(0)})
    for step in (1 << bit for bit in reversed(range(max_edges.bit_length()))):
        df = df.withColumn(
            output_col,
            expr(
                f"{output_col} + if(get(_edges, {output_col} + {step - 1}) <= _sought, {step}, 0)"
            ),
        )
    return with_optimizer_barrier(df.drop("_edges", "_sought"), output_col)


@dataclass(frozen=True)
class WindowMeasure:
    """A window function that can be evaluated per slice, defined by three SQL templates.

    `scan` is the window expression. `summary` aggregates a slice to a single value, so that the same
    scan can run across slices. `merge` combines the within-slice and cross-slice results.
    """

    column: str
    scan: str
    summary: str
    merge: str
    age: int = 0

    def over(
        self, value: str, partition_by: Sequence[str], order: Sequence[str], age: int
    ) -> str:
        partition_clause = (
            f"PARTITION BY {', '.join(partition_by)} " if partition_by else ""
        )
        window = f"{partition_clause}ORDER BY {', '.join(order[:1] if age else order)}"
        frame = f"{'RANGE' if age else 'ROWS'} BETWEEN UNBOUNDED PRECEDING AND {age or 1} PRECEDING"
        return self.scan.format(value=value, window=window, earlier=frame)


def sum_before(column: str, age: int = 0) -> WindowMeasure:
    """Return a measure for the sum over preceding rows, or 0 if there are none.

    If `age` is set, include only rows whose first order column (a BIGINT) is at least `age` below the current row's.
    """
    scan = "coalesce(sum({value}) OVER ({window} {earlier}), 0)"
    return WindowMeasure(
        column, scan, "sum({value})", "{own} + coalesce({carried}, 0)", age
    )


def max_before(column: str) -> WindowMeasure:
    """Return a measure for the maximum over preceding rows, or null if there are none."""
    return WindowMeasure(
        column,
        "max({value}) OVER ({window} {earlier})",
        "max({value})",
        "greatest({own}, {carried})",
    )


def min_before(column: str) -> WindowMeasure:
    """Return a measure for the minimum over preceding rows, or null if there are none."""
    return WindowMeasure(
        column,
        "min({value}) OVER ({window} {earlier})",
        "min({value})",
        "least({own}, {carried})",
    )


def lag_value(column: str) -> WindowMeasure:
    """Return a measure for the previous row's value. The column must not contain nulls."""
    return WindowMeasure(
        column,
        "lag({value}) OVER ({window})",
        "max_by({value}, {position})",
        "coalesce({own}, {carried})",
    )


def lead_value(column: str) -> WindowMeasure:
    """Return a measure for the next row's value. The column must not contain nulls."""
    return WindowMeasure(
        column,
        "lead({value}) OVER ({window})",
        "min_by({value}, {position})",
        "coalesce({own}, {carried})",
    )


def with_window_measures(
    df: DataFrame,
    slice_plan: SlicePlan,
    measures: Mapping[str, WindowMeasure],
    source_df: DataFrame | None = None,
) -> DataFrame:
    """Add one column per measure, shuffling the input rows only once.

    The key, order and measure columns of split groups are read a second time. If `df` is expensive
    to compute, pass a cheaper `source_df` that provides those columns for the same rows.
    """
    keys, order = slice_plan.keys, slice_plan.order
    # Evaluate windows that use the full ordering first, so that the others can reuse their sort.
    measures = dict(sorted(measures.items(), key=lambda item: item[1].age))
    if not slice_plan.cuts:
        window_exprs = (
            f"{measure.over(measure.column, keys, order, measure.age)} AS {name}"
            for name, measure in measures.items()
        )
        return df.selectExpr("*", *window_exprs)

    skewed_df = slice_plan.with_slice(
        (df if source_df is None else source_df).filter(slice_plan.is_cut()),
        _SLICE_COLUMN,
    )
    sliced_df = slice_plan.with_slice(df, _SLICE_COLUMN).withColumn(
        _AGE_COLUMN, lit(0).cast("bigint")
    )
    summaries = _summarize_slices(
        skewed_df,
        slice_plan,
        {name: measure for name, measure in measures.items() if not measure.age},
    )
    if range_measures := {
        name: measure for name, measure in measures.items() if measure.age
    }:
        maturity_df = _assign_maturity_slices(
            skewed_df, slice_plan, range_measures.values()
        )
        replicas = maturity_df.filter(col(_SLICE_COLUMN) != col("_own_slice")).drop(
            "_own_slice"
        )
        sliced_df = sliced_df.unionByName(replicas, allowMissingColumns=True)
        summaries = summaries.join(
            _summarize_slices(maturity_df, slice_plan, range_measures),
            _SLICE_KEY_COLUMN,
            "full",
        )

    within_slice_exprs = []
    cross_slice_exprs = []
    merge_exprs = []
    for name, measure in measures.items():
        value = f"if({_AGE_COLUMN} IN (0, {measure.age}), {measure.column}, NULL)"
        within_slice_exprs.append(
            f"{measure.over(value, ['_partition', *keys, _SLICE_COLUMN], order, measure.age)} AS {name}"
        )
        cross_slice_exprs.append(
            f"{measure.over(name, keys, [_SLICE_COLUMN], 0)} AS {name}"
        )
        merge_exprs.append(
            f"{measure.merge.format(own=name, carried=f'_carried.{name}')} AS {name}"
        )
    cross_slice_df = summaries.select("*", f"{_SLICE_KEY_COLUMN}.*").selectExpr(
        _SLICE_KEY_COLUMN, f"struct({', '.join(cross_slice_exprs)}) AS _carried"
    )

    # Assign slices to partitions round-robin; hashing would put several in one partition and leave others empty.
    num_partitions = get_shuffle_partitions(df.sparkSession)
    return (
        sliced_df.withColumn(
            "_partition",
            pmod(
                _group_hash(keys) % num_partitions + col(_SLICE_COLUMN), num_partitions
            ).cast("int"),
        )
        .repartitionById(num_partitions, "_partition")
        .selectExpr("*", *within_slice_exprs)
        .filter(col(_AGE_COLUMN) == 0)
        .withColumn(_SLICE_KEY_COLUMN, struct(*keys, _SLICE_COLUMN))
        .join(broadcast(cross_slice_df), _SLICE_KEY_COLUMN, "left")
        .selectExpr(*(f"`{column}`" for column in df.columns), *merge_exprs)
    )


def _assign_maturity_slices(
    skewed_df: DataFrame,
    slice_plan: SlicePlan,
    range_measures: Collection[WindowMeasure],
) -> DataFrame:
    """Explode each row by distinct age and assign each copy to the slice containing its first order value plus that age.

    If that slice comes after the row's own, the row must be replicated there, because it is in the window
    frame of only some of that slice's rows. Subsequent slices include it through the slice summaries.
    """
    range_col, *tie_breakers = slice_plan.order
    ages = nested_literal(
        sorted({measure.age for measure in range_measures}), "array<bigint>"
    )
    required_cols = dict.fromkeys(
        [
            *slice_plan.keys,
            *slice_plan.order,
            *(measure.column for measure in range_measures),
        ]
    )
    exploded_df = skewed_df.select(
        *required_cols,
        col(_SLICE_COLUMN).alias("_own_slice"),
        explode(ages).alias(_AGE_COLUMN),
    )
    null_tie_breakers = (
        lit(None).cast(skewed_df.schema[name].dataType) for name in tie_breakers
    )
    return slice_plan.with_slice(
        exploded_df,
        _SLICE_COLUMN,
        [col(range_col) + col(_AGE_COLUMN), *null_tie_breakers],
    )


def _summarize_slices(
    skewed_df: DataFrame, slice_plan: SlicePlan, measures: Mapping[str, WindowMeasure]
) -> DataFrame:
    """Aggregate the measures to one row per slice for the cross-slice scan, giving at most two rows per cut point."""

    def build_summary(measure: WindowMeasure) -> Column:
        value = (
            f"if({_AGE_COLUMN} = {measure.age}, {measure.column}, NULL)"
            if measure.age
            else measure.column
        )
        return expr(
            measure.summary.format(
                value=value, position=f"struct({', '.join(slice_plan.order)})"
            )
        )

    grouped = skewed_df.groupBy(*slice_plan.keys, _SLICE_COLUMN)
    summaries = grouped.agg(
        count("*"),
        *(build_summary(measure).alias(name) for name, measure in measures.items()),
    )
    return summaries.select(
        struct(*slice_plan.keys, _SLICE_COLUMN).alias(_SLICE_KEY_COLUMN), *measures
    )


def with_global_row_number(
    df: DataFrame, output_col: str, order: Sequence[str], row_count: int | None = None
) -> DataFrame:
    """Add a 1-based row number, ascending by `order`, without moving all rows to a single partition."""
    slice_plan = plan_slices(df, [], order, row_count=row_count)
    indexed_df = with_window_measures(
        df.withColumn("_one", lit(1)), slice_plan, {output_col: sum_before("_one")}
    )
    return indexed_df.withColumn(output_col, col(output_col) + 1).drop("_one")


def top_ranked(
    df: DataFrame, limit: int, output_col: str, *order: Column | str
) -> DataFrame:
    """Return the first `limit` rows by `order`, numbered from 1. Each task emits only its local top `limit` rows."""
    return (
        df.orderBy(*order)
        .limit(limit)
        .withColumn(output_col, row_number().over(Window.orderBy(*order)))
    )


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate on `keys`, keeping the first row by `order`.

    Spark also applies the rank limit before the shuffle, so even a heavily skewed key shuffles only
    one row per task.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("_rank", rank).filter(col("_rank") == 1).drop("_rank")
