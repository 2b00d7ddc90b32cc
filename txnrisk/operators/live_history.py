"""Point-in-time customer and merchant history for each live event.

Produces the columns described in `history`, except the label counts, with streaming semantics: an
event's history consists of the events that arrived before it and have no later event time. A late
event therefore never sees future data, and past decisions are never revised.

History is stored as marks (rows on an entity's timeline) at three grains: single events, hourly totals and daily totals.
A batch reads single events only for the hours that contain one of its window boundaries, and totals in between.
"""

from __future__ import annotations

from functools import reduce
from operator import add, or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    expr,
    greatest,
    inline,
    isnotnull,
    isnull,
    lead,
    least,
    lit,
    struct,
    unix_micros,
    when,
    zeroifnull,
)

from txnrisk.functions.clock import DAY, HOUR, floor_to
from txnrisk.functions.numeric import join_dollars, split_dollars
from txnrisk.operators.bitemporal import (
    ARRIVAL_ORDER,
    DETAIL_COLUMNS,
    TIMELINE_KEYS,
    WEIGHT_COLUMNS,
    compute_lookback_totals,
    mark_aggregates,
)
from txnrisk.operators.history import COUNT_SPANS, LONGEST_SPAN, SPANS, SPEND_SPANS
from txnrisk.operators.ordered import (
    max_before,
    min_before,
    plan_slices,
    with_window_measures,
)
from txnrisk.runtime import materialize, union_all
from txnrisk.schemas import ENTITIES

# A stored mark's `grain` is the length of the period it aggregates, or one of these values for a single event. If an
# entity has only one event in an hour or day, that event doubles as the period's total and no separate total is stored.
SINGLE, ALONE_IN_HOUR, ALONE_IN_DAY = 0, 1, 2

# Lookback 0 covers everything up to the event; each of the others covers everything older than one of the spans.
_LOOKBACK_AGES = [0, *(length + 1 for length in SPANS.values())]
_SPAN_TO_LOOKBACK_INDEX = {span: index for index, span in enumerate(SPANS, start=1)}
_VISITS_KIND = "visits"
_MIN_TIME_SENTINEL = -(2**62)


class BatchTimeBounds(NamedTuple):
    """A batch's event-time range and first arrival time, and the maximum lateness of any event, in microseconds."""

    first: int
    last: int
    first_arrival: int
    lateness: int


def is_single_event() -> Column:
    """Return whether a stored mark represents a single event."""
    return col("grain") <= ALONE_IN_DAY


def to_history_marks(events: DataFrame) -> DataFrame:
    """Convert events to unaggregated history marks at every grain. Events without `received_at` count as arriving first."""
    entity_keys = (
        struct(lit(name).alias("kind"), col(f"{name}_id").alias("entity_id"))
        for name in ENTITIES
    )
    marks = _to_marks(events, "transaction_id").select("*", inline(array(*entity_keys)))
    # Merchant history is only counted and summed, so it does not need these columns.
    customer_only_columns = "transaction_id", "merchant_id", "latitude", "longitude"
    marks = marks.withColumns(
        {
            name: when(col("kind") == "customer", col(name))
            for name in customer_only_columns
        }
    )
    return _explode_grains(
        marks.select(
            *TIMELINE_KEYS, *DETAIL_COLUMNS, *WEIGHT_COLUMNS, *customer_only_columns[:2]
        ),
        SINGLE,
        HOUR,
        DAY,
    )


def with_totals(marks: DataFrame) -> DataFrame:
    """Return the single-event marks from `to_history_marks`, plus hourly and daily totals per entity.

    A total takes the timestamp of its latest event, and a period with one event gets no separate total. Only single-event
    marks are shuffled, and only once: they are range-partitioned by month, entity and day, which the result preserves.
    """
    micros, grain = col("micros"), col("grain")
    periods = {"month": floor_to(micros, LONGEST_SPAN), "day": floor_to(micros, DAY)}
    event_marks = marks.filter(is_single_event()).drop("grain").withColumns(periods)
    partitioned_df = event_marks.repartitionByRange(
        "month", "entity_id", "day"
    ).withColumn("hour", floor_to(micros, HOUR))

    # Both windows share one sort. A period's last mark holds its final running totals and is duplicated as the total row.
    day_keys = "month", "entity_id", "day", "kind"
    windows = {
        DAY: Window.partitionBy(*day_keys).orderBy("hour", *DETAIL_COLUMNS),
        HOUR: Window.partitionBy(*day_keys, "hour").orderBy(*DETAIL_COLUMNS),
    }
    for period, window in windows.items():
        cumulative_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        running_totals = {
            f"{name}_{period}": F.sum(name).over(cumulative_window)
            for name in WEIGHT_COLUMNS
        }
        partitioned_df = partitioned_df.withColumns(
            running_totals | {f"next_{period}": lead("micros").over(window)}
        )
    has_multiple_events = {
        period: (col(f"payments_{period}") > 1) | isnotnull(f"next_{period}")
        for period in windows
    }
    event_grain = (
        when(has_multiple_events[HOUR], SINGLE)
        .when(has_multiple_events[DAY], ALONE_IN_HOUR)
        .otherwise(ALONE_IN_DAY)
    )
    total_grains = (
        when(has_multiple_events[period] & isnull(f"next_{period}"), period)
        for period in windows
    )
    exploded_df = partitioned_df.withColumn(
        "grain", explode(array(event_grain, *total_grains))
    ).filter(grain.isNotNull())

    def total_for_grain(name: str) -> Column:
        return coalesce(
            *(when(grain == period, col(f"{name}_{period}")) for period in windows),
            name,
        )

    id_columns = {
        name: when(is_single_event(), col(name))
        for name in ("transaction_id", "merchant_id")
    }
    return exploded_df.withColumns(
        {name: total_for_grain(name) for name in WEIGHT_COLUMNS} | id_columns
    ).select(marks.columns)


def gather_marks(
    new_events: DataFrame, history_marks: DataFrame | None, bounds: BatchTimeBounds
) -> DataFrame:
    """Combine new events and the history marks they need into customer and merchant timelines."""
    new_marks = recent_marks = _to_marks(new_events)
    marks = [_build_query_marks(new_marks)]
    if history_marks is not None:
        marks.append(
            _compact_history(history_marks.filter(is_needed_for_batch(bounds)), bounds)
        )
        visits = history_marks.filter(is_single_event() & (col("kind") == "customer"))
        visits = visits.filter(col("micros").between(bounds.first - HOUR, bounds.last))
        recent_marks = new_marks.unionByName(
            visits.withColumnRenamed("entity_id", "customer_id").select(
                new_marks.columns
            )
        )
    return materialize(union_all([*marks, _build_visit_deltas(recent_marks)]))


def is_needed_for_batch(bounds: BatchTimeBounds) -> Column:
    """Return a filter for the coarsest stored marks that give exact results for a batch, covering each event once.

    A total is usable if its period contains no window boundary and all its events must have arrived before the batch.
    """
    first, last, first_arrival, lateness = bounds
    boundary_ranges = [(first - age, last - age) for age in _LOOKBACK_AGES] + [
        (first_arrival - lateness, last)
    ]

    def has_boundary(grain: int) -> str:
        periods = sorted(
            {
                (start - start % grain, end - end % grain + grain - 1)
                for start, end in boundary_ranges
            }
        )
        return f"({' OR '.join(f'micros BETWEEN {start} AND {end}' for start, end in periods)})"

    return expr(f"""micros BETWEEN {first - LONGEST_SPAN} AND {last} AND (
            grain = {SINGLE} AND {has_boundary(HOUR)}
            OR grain = {ALONE_IN_HOUR} AND {has_boundary(DAY)}
            OR grain = {ALONE_IN_DAY}
            OR grain = {HOUR} AND {has_boundary(DAY)} AND NOT {has_boundary(HOUR)}
            OR grain = {DAY} AND NOT {has_boundary(DAY)})""")


def with_live_history(new_events: DataFrame, marks: DataFrame) -> DataFrame:
    """Add the history columns to new events, using the marks from `gather_marks`."""
    agg_inputs: list[Column] = []

    def add_agg_input(kind: str, value: Column) -> Column:
        agg_inputs.append(
            when(col("kind") == kind, value).alias(name := f"part_{len(agg_inputs)}")
        )
        return col(name)

    def sliding_sum(entity: str, column: str, span: str) -> Column:
        return F.sum(
            add_agg_input(
                entity,
                col(f"{column}_0") - col(f"{column}_{_SPAN_TO_LOOKBACK_INDEX[span]}"),
            )
        )

    columns = {
        "customer_merchants_1h": F.sum(add_agg_input(_VISITS_KIND, col("payments_0"))),
        "customer_previous": F.max(add_agg_input("customer", col("latest"))),
    }
    for entity in ENTITIES:
        for span in COUNT_SPANS[entity]:
            columns[f"{entity}_count_{span}"] = sliding_sum(entity, "payments", span)
        for span in SPEND_SPANS[entity]:
            cents, remainder = (
                sliding_sum(entity, column, span) for column in ("cents", "dust")
            )
            columns[f"{entity}_spend_{span}"] = join_dollars(cents, remainder)
    # Repartition first: an event's few result rows come from different tasks, so sorting for a map-side aggregation is wasted.
    lookback_totals = (
        compute_lookback_totals(marks, _LOOKBACK_AGES)
        .select(*ARRIVAL_ORDER, *agg_inputs)
        .repartition(*ARRIVAL_ORDER)
    )
    history = lookback_totals.groupBy(*ARRIVAL_ORDER).agg(
        *(value.alias(name) for name, value in columns.items())
    )
    # Force a sort-merge join: Spark cannot estimate the size of a micro-batch, so it must not broadcast one.
    keyed_events = new_events.withColumn("arrived", unix_micros("received_at"))
    return keyed_events.join(history.hint("merge"), list(ARRIVAL_ORDER)).drop("arrived")


def _explode_grains(marks: DataFrame, *grains: int) -> DataFrame:
    return marks.withColumn(
        "grain", explode(array(*(lit(grain).cast("bigint") for grain in grains)))
    )


def _to_marks(events: DataFrame, *extra_columns: str) -> DataFrame:
    columns = {
        "micros": unix_micros("event_timestamp"),
        "arrived": coalesce(unix_micros("received_at"), lit(_MIN_TIME_SENTINEL)),
        "message_id": zeroifnull("message_id"),
        "latitude": col("merchant_latitude"),
        "longitude": col("merchant_longitude"),
        "payments": lit(1.0),
        **split_dollars(col("amount")),
    }
    return events.withColumns(columns).select(
        "customer_id", "merchant_id", *DETAIL_COLUMNS, *WEIGHT_COLUMNS, *extra_columns
    )


def _build_query_marks(new_marks: DataFrame) -> DataFrame:
    """Explode each new event onto its customer, merchant and visits timelines. The visits row is query-only and has no weight."""
    timelines = [
        struct(
            lit(kind).alias("kind"),
            col(f"{entity}_id").alias("entity_id"),
            lit(lookback_mask).alias("asks"),
        )
        for kind, entity, lookback_mask in (
            *(
                (entity, entity, sum(1 << index for index in _lookback_indices(entity)))
                for entity in ENTITIES
            ),
            (_VISITS_KIND, "customer", 1),
        )
    ]
    weights = (
        when(col("kind") != _VISITS_KIND, col(name)).alias(name)
        for name in WEIGHT_COLUMNS
    )
    return new_marks.select("*", inline(array(*timelines))).select(
        *TIMELINE_KEYS, "asks", *DETAIL_COLUMNS, *weights
    )


def _lookback_indices(entity: str) -> list[int]:
    return [0, *(_SPAN_TO_LOOKBACK_INDEX[span] for span in COUNT_SPANS[entity])]


def _compact_history(history_marks: DataFrame, bounds: BatchTimeBounds) -> DataFrame:
    """Aggregate history marks over each time interval that contains no window boundary of a new event.

    Batches may overlap in arrival time. A stored mark that did not arrive before all new events counts toward only some
    of them, so it also stays unaggregated.
    """
    micros = col("micros")
    is_near_boundary = reduce(
        or_,
        (
            micros.between(bounds.first - age, bounds.last - age)
            for age in _LOOKBACK_AGES
        ),
    )
    row_key = when(
        is_near_boundary | (col("arrived") >= bounds.first_arrival),
        struct(*ARRIVAL_ORDER),
    )
    interval_index = reduce(
        add, ((micros < bounds.first - age).cast("int") for age in _LOOKBACK_AGES)
    )
    compacted_df = history_marks.groupBy(*TIMELINE_KEYS, interval_index, row_key).agg(
        *mark_aggregates()
    )
    return compacted_df.select(
        *TIMELINE_KEYS, lit(0).alias("asks"), "latest.*", *WEIGHT_COLUMNS
    )


def _build_visit_deltas(marks: DataFrame) -> DataFrame:
    """Build +1/-1 marks whose running sum is the customer's distinct merchant count over the trailing hour.

    A payment makes its merchant count for the following hour, but contributes only the part of that hour
    not covered by earlier arrivals. Within one clock hour that part is a single gap: from the end of the
    coverage carried over from the previous hour to the first payment of the current hour.
    """
    micros, hour = col("micros"), col("hour")
    event_hour = floor_to(micros, HOUR)
    hourly_df = marks.select(
        "customer_id", "merchant_id", "micros", *ARRIVAL_ORDER
    ).withColumn("hour", explode(array(event_hour, event_hour + HOUR)))
    hourly_df = hourly_df.withColumns(
        {
            "paid": when(micros >= hour, micros),
            "reach": when(micros < hour, micros + HOUR + 1),
        }
    )
    slice_plan = plan_slices(
        hourly_df, ["customer_id", "merchant_id", "hour"], ARRIVAL_ORDER
    )
    start = greatest("gap_start", micros, hour)
    end = least("gap_end", micros + HOUR + 1, hour + HOUR)
    deltas = (
        struct(timestamp.alias("micros"), lit(delta).alias("payments"))
        for timestamp, delta in ((start, 1.0), (end, -1.0))
    )
    return (
        with_window_measures(
            hourly_df,
            slice_plan,
            {"gap_start": max_before("reach"), "gap_end": min_before("paid")},
        )
        .filter(start < end)
        .select(
            col("customer_id").alias("entity_id"),
            *ARRIVAL_ORDER,
            inline(array(*deltas)),
        )
        .withColumns(
            {
                "kind": lit(_VISITS_KIND),
                "asks": lit(0),
                "cents": lit(0.0),
                "dust": lit(0.0),
            }
        )
    )
