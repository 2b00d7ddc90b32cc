"""Bitemporal lookbacks: totals over the entries that arrived before a given entry, up to an event-time cutoff.

Live events arrive out of event-time order, so no window frame can express this. A NumPy kernel
computes it for one bounded bucket of timelines at a time. A timeline too large for one task is
sliced in two ways. Arrival slices cover the entries in the querying entry's own slice. Event-time
slices cover all earlier arrival slices, with earlier event-time slices pre-aggregated into one
summary entry per arrival slice.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    inline,
    lead,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from txnrisk.functions.numeric import nested_literal
from txnrisk.operators.ordered import MAX_SLICES, SlicePlan, plan_slices, get_slice_rows
from txnrisk.runtime import materialize, register_pickle_by_value

register_pickle_by_value(__name__)

TIMELINE_KEYS = ("kind", "entity_id")
ARRIVAL_ORDER = ("arrived", "message_id")
WEIGHT_COLUMNS = ("payments", "cents", "dust")
# Columns reported for the latest entry. Their order is the sort order that determines which entry is latest.
DETAIL_COLUMNS = ("micros", *ARRIVAL_ORDER, "latitude", "longitude")


def mark_aggregates() -> list[Column]:
    """Return aggregate expressions that sum the entries' weights and keep the `latest` entry's details."""
    return [
        *(F.sum(name).alias(name) for name in WEIGHT_COLUMNS),
        F.max(struct(*DETAIL_COLUMNS)).alias("latest"),
    ]


def compute_lookback_totals(marks: DataFrame, min_ages: Sequence[int]) -> DataFrame:
    """Evaluate the lookback queries of the timeline entries in `marks`, which must be materialized.

    Each entry has `TIMELINE_KEYS`, `DETAIL_COLUMNS`, `WEIGHT_COLUMNS` and an `asks` bitmask. It
    contributes to other entries' totals unless its weights are null. If bit `i` of `asks` is set, it
    queries the entries in its timeline that arrived before it and are at least `min_ages[i]` older;
    `min_ages[0]` must be 0.

    Returns partial aggregates keyed by `kind` and `ARRIVAL_ORDER`. Sum `<weight>_<i>` to get the totals,
    and take the maximum `latest` to get the latest entry matched by query 0.
    """
    spark = marks.sparkSession
    row_count = marks.count()
    arrival_plan = plan_slices(
        marks, TIMELINE_KEYS, ARRIVAL_ORDER, row_count=row_count, max_slices=MAX_SLICES
    )
    sliced_df = arrival_plan.with_slice(marks, "block").withColumns(
        {"turn": col("arrived"), "tie": col("message_id")}
    )
    if arrival_plan.cuts:
        sliced_df = sliced_df.unionByName(
            _rebucket_by_arrival_slice(marks, arrival_plan, min_ages),
            allowMissingColumns=True,
        )

    # Each slice split off a timeline adds up to one slice of query rows per age.
    num_slices = math.ceil(row_count / get_slice_rows(spark)) + len(
        arrival_plan.cuts
    ) * len(min_ages)
    num_buckets = max(spark.sparkContext.defaultParallelism, num_slices)
    totals_ddl = ", ".join(
        f"{weight}_{index} double"
        for index in range(len(min_ages))
        for weight in WEIGHT_COLUMNS
    )
    latest_type = (
        marks.select(struct(*DETAIL_COLUMNS)).schema[0].dataType.simpleString()
    )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if bucket := list(batches):
            yield from _compute_bucket_lookbacks(
                pa.Table.from_batches(bucket), min_ages
            ).to_batches()

    # Each partition is exactly one bucket, which avoids a sort to group the rows.
    return (
        sliced_df.withColumn(
            "bucket",
            pmod(xxhash64(*TIMELINE_KEYS, "block"), lit(num_buckets)).cast("int"),
        )
        .repartitionById(num_buckets, "bucket")
        .drop("bucket")
        .mapInArrow(
            process_partition,
            f"kind string, arrived bigint, message_id bigint, {totals_ddl}, latest {latest_type}",
        )
    )


def _rebucket_by_arrival_slice(
    marks: DataFrame, arrival_plan: SlicePlan, min_ages: Sequence[int]
) -> DataFrame:
    """Regroup the entries of split timelines into event-time blocks, using each entry's arrival slice as its `turn`."""
    # Materialize these entries: they are read seven times, and each read would otherwise scan the full input.
    split_df = materialize(
        arrival_plan.with_slice(marks.filter(arrival_plan.is_cut()), "turn")
    ).withColumn("tie", lit(0))
    query_specs = [
        {"bit": 1 << index, "age": age} for index, age in enumerate(min_ages)
    ]
    queries_df = (
        split_df.drop(*WEIGHT_COLUMNS)
        .select(
            "*",
            inline(nested_literal(query_specs, "array<struct<bit int, age bigint>>")),
        )
        .filter(col("asks").bitwiseAND(col("bit")) > 0)
        .withColumns({"asks": col("bit"), "about": col("micros") - col("age")})
        .drop("bit", "age")
    )
    weighted_df = split_df.filter(col("payments").isNotNull()).withColumns(
        {"asks": lit(0), "about": col("micros")}
    )
    combined_df = weighted_df.unionByName(queries_df, allowMissingColumns=True)
    time_plan = plan_slices(
        combined_df,
        TIMELINE_KEYS,
        ["about", "asks", *ARRIVAL_ORDER],
        max_slices=MAX_SLICES,
    )

    block_window = Window.partitionBy(*TIMELINE_KEYS, "turn").orderBy("block")
    summaries_df = (
        time_plan.with_slice(weighted_df, "block")
        .groupBy(*TIMELINE_KEYS, "turn", "tie", "asks", "block")
        .agg(*mark_aggregates())
        .withColumns(
            {
                **{name: F.sum(name).over(block_window) for name in WEIGHT_COLUMNS},
                "until": coalesce(
                    lead("block").over(block_window), time_plan.last_slice()
                ),
            }
        )
        .filter(col("block") < col("until"))
        .withColumn("block", explode(sequence(col("block") + 1, "until")))
        .select("*", "latest.*")
        .drop("latest", "until")
    )
    # Use negative block numbers to avoid collisions with the arrival slices.
    return (
        time_plan.with_slice(combined_df, "block")
        .drop("about")
        .unionByName(summaries_df)
        .withColumn("block", -1 - col("block"))
    )


def _compute_bucket_lookbacks(bucket: pa.Table, min_ages: Sequence[int]) -> pa.Table:
    """Evaluate each query in a bucket against the entries of the same block that precede it by (`turn`, `tie`)."""
    block = _dense_rank(bucket, [*TIMELINE_KEYS, "block"])
    arrival_rank = _dense_rank(bucket, ["turn", "tie"])
    micros = bucket["micros"].to_numpy()
    query_masks = bucket["asks"].to_numpy()

    weighted_rows = np.flatnonzero(bucket["payments"].is_valid())
    arrival_keys = [
        bucket[name].to_numpy()[weighted_rows] for name in reversed(ARRIVAL_ORDER)
    ]
    weighted_rows = weighted_rows[
        np.lexsort([*arrival_keys, micros[weighted_rows], block[weighted_rows]])
    ]
    weights = np.column_stack(
        [
            bucket[name].take(weighted_rows).to_numpy().astype(float)
            for name in WEIGHT_COLUMNS
        ]
    )

    output_rows = np.flatnonzero(query_masks)
    output_idx, age_idx = np.nonzero(
        query_masks[output_rows, None] >> np.arange(len(min_ages)) & 1
    )
    query_rows = output_rows[output_idx]
    # Encode block and event time as one sort key, so that each query is a contiguous range of the weighted entries.
    times = np.unique(micros[weighted_rows])
    stride = len(times) + 1
    time_keys = block[weighted_rows] * stride + np.searchsorted(
        times, micros[weighted_rows]
    )
    cutoff_rank = np.searchsorted(
        times, micros[query_rows] - np.asarray(min_ages)[age_idx], side="right"
    )
    start, stop = np.searchsorted(
        time_keys,
        [block[query_rows] * stride, block[query_rows] * stride + cutoff_rank],
    )

    # Entries mostly arrive in event-time order. Prefix sums cover a range up to the first entry in its block that did
    # not arrive before the querying entry, so only the remainder has to be searched.
    rank_keys = block * (arrival_rank.max() + 1) + arrival_rank
    prefix_end = np.minimum(
        np.searchsorted(
            np.maximum.accumulate(rank_keys[weighted_rows]), rank_keys[query_rows]
        ),
        stop,
    )
    prefix_sums = _running_totals(weights)
    sums = prefix_sums.take(prefix_end, axis=0) - prefix_sums.take(start, axis=0)
    last_idx = np.where(prefix_end > start, prefix_end - 1, -1)
    if len(pending := np.flatnonzero(prefix_end + 1 < stop)):
        tail_sums, tail_last_idx = _range_totals(
            arrival_rank[weighted_rows],
            weights,
            prefix_end[pending] + 1,
            stop[pending],
            arrival_rank[query_rows[pending]],
        )
        sums[pending] += tail_sums
        last_idx[pending] = np.maximum(last_idx[pending], tail_last_idx)

    totals = np.zeros((len(min_ages), len(WEIGHT_COLUMNS), len(output_rows)))
    totals[age_idx, :, output_idx] = sums
    latest_idx = np.full(len(output_rows), -1)
    latest_idx[output_idx[age_idx == 0]] = last_idx[age_idx == 0]
    details = (
        bucket.select(DETAIL_COLUMNS)
        .take(weighted_rows)
        .to_struct_array()
        .take(pa.array(latest_idx, mask=latest_idx < 0))
    )
    return pa.table(
        {
            **{
                name: bucket[name].take(output_rows)
                for name in ("kind", *ARRIVAL_ORDER)
            },
            **{
                f"{weight}_{i}": totals[i, w]
                for i in range(len(min_ages))
                for w, weight in enumerate(WEIGHT_COLUMNS)
            },
            "latest": details,
        }
    )


def _dense_rank(table: pa.Table, columns: Sequence[str]) -> np.ndarray:
    """Return each row's zero-based dense rank, ordered by the given columns."""
    rank = np.zeros(len(table), np.int64)
    for name in columns:
        encoded = pc.dictionary_encode(table[name].combine_chunks())
        value_ranks = pc.rank(encoded.dictionary).to_numpy().astype(np.int64)
        rank = np.unique(
            rank * (len(value_ranks) + 1) + value_ranks[encoded.indices.to_numpy()],
            return_inverse=True,
        )[1]
    return rank


def _running_totals(weights: np.ndarray) -> np.ndarray:
    """Return the exclusive prefix sums of `weights`, followed by the grand total."""
    return np.concatenate([np.zeros((1, weights.shape[1])), np.cumsum(weights, axis=0)])


def _range_totals(
    ranks: np.ndarray,
    weights: np.ndarray,
    start: np.ndarray,
    stop: np.ndarray,
    rank_limits: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """For each range, return the total weights and the last index of the items ranked below its limit.

    Traverses a wavelet matrix for all ranges at once, without storing it. Items are stably partitioned
    by one bit of their rank at a time, most significant first. Where a range's limit has that bit set,
    all of its items with a 0 bit qualify, and the search continues among those with a 1 bit.
    """
    totals = np.zeros((len(start), weights.shape[1]))
    last_idx = np.full(len(start), -1)
    items = np.arange(len(ranks))
    for bit in reversed(
        range(int(max(ranks.max(initial=0), rank_limits.max(initial=0))).bit_length())
    ):
        is_low = ranks[items] >> bit & 1 == 0
        low_items = items[is_low]
        low_counts = np.concatenate([[0], np.cumsum(is_low)])
        low_start = low_counts[start]
        low_stop = low_counts[stop]
        limit_bit_set = rank_limits >> bit & 1 == 1

        matched = np.flatnonzero(limit_bit_set & (low_stop > low_start))
        prefix_sums = _running_totals(weights.take(low_items, axis=0))
        totals[matched] += (
            prefix_sums[low_stop[matched]] - prefix_sums[low_start[matched]]
        )
        last_idx[matched] = np.maximum(
            last_idx[matched], low_items[low_stop[matched] - 1]
        )

        items = np.concatenate([low_items, items[~is_low]])
        start = np.where(limit_bit_set, len(low_items) + start - low_start, low_start)
        stop = np.where(limit_bit_set, len(low_items) + stop - low_stop, low_stop)
    return totals, last_idx
