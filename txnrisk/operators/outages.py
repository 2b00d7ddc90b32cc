"""Outages of the live transaction history, and the impact of degraded-mode scoring on decisions."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    get,
    timestamp_micros,
    unix_micros,
    when,
)

from txnrisk.functions.numeric import nested_literal, count_at_most, sum_dollars
from txnrisk.models.bundle import Bundle
from txnrisk.operators.features import with_degraded_features
from txnrisk.operators.scoring import score_by_bundle
from txnrisk.runtime import collect_bounded
from txnrisk.schemas import TRANSACTION_COLUMNS


def filter_received_in_outages(df: DataFrame, outages: DataFrame) -> DataFrame:
    """Keep rows whose `received_at` falls within an outage, adding that outage's `started_at` and `ended_at`.

    Intervals include the start and exclude the end, which is null for an ongoing outage. Overlapping or adjacent
    intervals are merged, so no row is duplicated. The lookup is a binary search, so no join is needed regardless
    of how many rows an outage covers.
    """
    bounds = _merge_outage_bounds(outages)
    edges = nested_literal(bounds, "array<bigint>")
    insertion_index = count_at_most(edges, unix_micros("received_at"), len(bounds))
    interval = {
        "started_at": get(edges, insertion_index - 1),
        "ended_at": get(edges, insertion_index),
    }
    return df.filter(insertion_index % 2 == 1).withColumns(
        {name: timestamp_micros(micros) for name, micros in interval.items()}
    )


def is_in_outage(outages: DataFrame) -> Column:
    """Return whether a row's `received_at` falls within an outage. See `filter_received_in_outages`."""
    bounds = _merge_outage_bounds(outages)
    return (
        count_at_most(
            nested_literal(bounds, "array<bigint>"),
            unix_micros("received_at"),
            len(bounds),
        )
        % 2
        == 1
    )


def outage_impact(
    predictions: DataFrame, outages: DataFrame, bundle: Bundle
) -> DataFrame:
    """Rescore in degraded mode the events that were received during an outage but scored with history.

    Returns one row per outage with such events. `held_up` counts approvals that become reviews or blocks,
    `missed_blocks` counts blocks that become reviews, and `extra_blocks` counts payments blocked only in degraded mode.
    """
    affected = filter_received_in_outages(
        predictions.filter(~col("degraded_mode")), outages
    )
    events = affected.select(
        *TRANSACTION_COLUMNS, "started_at", "ended_at", col("decision").alias("served")
    )
    served_decision = col("served")
    degraded_decision = col("decision")
    decision_changes = {
        "held_up": served_decision == "APPROVE",
        "missed_blocks": (served_decision == "BLOCK") & (degraded_decision != "BLOCK"),
        "extra_blocks": (served_decision != "BLOCK") & (degraded_decision == "BLOCK"),
    }
    return (
        score_by_bundle(with_degraded_features(events), bundle)
        .groupBy("started_at", "ended_at")
        .agg(
            count("*").alias("events"),
            *(
                count_if(condition).alias(name)
                for name, condition in decision_changes.items()
            ),
            *(
                sum_dollars(when(condition, col("amount"))).alias(f"{name}_dollars")
                for name, condition in decision_changes.items()
            ),
        )
    )


def _merge_outage_bounds(outages: DataFrame) -> list[int]:
    """Merge outages into a sorted list of alternating starts and ends, in epoch microseconds. An ongoing outage has no end."""
    intervals_df = outages.select(unix_micros("started_at"), unix_micros("ended_at"))
    intervals = [
        (start, math.inf if end is None else end)
        for start, end in collect_bounded(intervals_df, "outage periods")
    ]
    bounds = []
    for start, end in sorted((start, end) for start, end in intervals if start < end):
        if bounds and start <= bounds[-1]:
            bounds[-1] = max(bounds[-1], end)
        else:
            bounds += [start, end]
    return [bound for bound in bounds if bound < math.inf]
