"""Point-in-time customer and merchant history for each stored transaction.

A row's history is the same entity's rows that precede it by (event_timestamp, transaction_id). It is
aggregated into these columns, from which `features` derives the model inputs:

* `<entity>_count_<span>` and `<entity>_spend_<span>`: payment count and spend over the trailing span;
* `customer_merchants_1h`: the number of distinct merchants paid in the last hour;
* `customer_previous`: time and location of the previous payment;
* `<entity>_labels` and `<entity>_frauds`: label and fraud counts known at transaction time.

Each sliding sum is the difference of two cumulative sums, so its per-row cost does not depend on
how many rows fall in the window.
"""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import replace
from datetime import datetime, timedelta
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, unix_micros, when

from txnrisk.functions.clock import DAY, HOUR, MINUTE, in_time_range
from txnrisk.functions.numeric import join_dollars, split_dollars
from txnrisk.operators.ordered import (
    WindowMeasure,
    SlicePlan,
    lead_value,
    plan_slices,
    plan_slices_for_groupings,
    lag_value,
    sum_before,
    with_window_measures,
)
from txnrisk.runtime import union_all
from txnrisk.schemas import ENTITIES
from txnrisk.settings import DEFAULT_SETTINGS
from txnrisk.sources.tables import stage_to_scratch_table

SPANS = {
    "5m": 5 * MINUTE,
    "30m": 30 * MINUTE,
    "1h": HOUR,
    "24h": DAY,
    "7d": 7 * DAY,
    "30d": 30 * DAY,
}
LONGEST_SPAN = max(SPANS.values())
COUNT_SPANS = {
    "customer": ("5m", "30m", "1h", "24h", "7d", "30d"),
    "merchant": ("24h", "30d"),
}
SPEND_SPANS = {"customer": ("1h", "7d", "30d"), "merchant": ("30d",)}

_COUNT_COLUMNS = tuple(
    f"{entity}_count_{span}" for entity in ENTITIES for span in COUNT_SPANS[entity]
)
_SPEND_COLUMNS = tuple(
    f"{entity}_spend_{span}" for entity in ENTITIES for span in SPEND_SPANS[entity]
)
LABEL_COLUMNS = tuple(
    f"{entity}_{count}" for entity in ENTITIES for count in ("labels", "frauds")
)
HISTORY_COLUMNS = (
    *_COUNT_COLUMNS,
    *_SPEND_COLUMNS,
    "customer_merchants_1h",
    "customer_previous",
    *LABEL_COLUMNS,
)

_TIME_ORDER = ("micros", "transaction_id")
_VISIT_KEYS = ("customer_id", "merchant_id")


def time_and_location() -> Column:
    """Return a payment's time and merchant location as the struct used by `customer_previous`."""
    return struct(
        unix_micros("event_timestamp").alias("micros"),
        col("merchant_latitude").alias("latitude"),
        col("merchant_longitude").alias("longitude"),
    )


def empty_label_columns() -> dict[str, Column]:
    """Return zero-valued label columns for a history with no known labels."""
    return dict.fromkeys(LABEL_COLUMNS, lit(0))


def empty_history_columns() -> dict[str, Column]:
    """Return the default history columns for a payment with no prior history."""
    return dict.fromkeys(HISTORY_COLUMNS, lit(0)) | {
        "customer_previous": when(lit(False), time_and_location())
    }


def with_history(
    transactions: DataFrame,
    column_names: Collection[str] = HISTORY_COLUMNS,
    label_delay_days: float = DEFAULT_SETTINGS.label_delay_days,
    since: datetime | None = None,
) -> DataFrame:
    """Add the history columns in `column_names`. A label becomes known `label_delay_days` after its payment.

    If `since` is set, only rows from that time on are returned. Rows older than every lookback window
    then skip the sort and are pre-aggregated into one row of initial label counts per entity.
    """
    label_delay_micros = round(label_delay_days * DAY)
    measure_inputs = {
        "micros": unix_micros("event_timestamp"),
        "payments": lit(1),
        "labels": col("is_fraud").isNotNull().cast("int"),
        "frauds": col("is_fraud").cast("int"),
        **split_dollars(col("amount")),
    }
    recent_df = prepared_df = transactions.withColumns(measure_inputs)
    if since is not None:
        is_before_lookback = col("event_timestamp") < lit(
            since - timedelta(microseconds=max(LONGEST_SPAN, label_delay_micros))
        )
        recent_df = prepared_df.filter(~is_before_lookback)
        initial_counts = _compute_initial_counts(prepared_df.filter(is_before_lookback))

    def union_initial_counts(df: DataFrame, entity: str) -> DataFrame:
        return (
            df
            if since is None
            else union_all([df, initial_counts.filter(col(f"{entity}_id").isNotNull())])
        )

    entities = [
        entity
        for entity in ENTITIES
        if any(name.startswith(entity) for name in column_names)
    ]
    slice_plans = dict(
        zip(
            entities,
            plan_slices_for_groupings(
                recent_df, [[f"{entity}_id"] for entity in entities], _TIME_ORDER
            ),
        )
    )
    has_skewed_customers = "customer" in slice_plans and slice_plans["customer"].cuts
    # Stage the rows of skewed keys: they are read several times, and a table scan cannot use data skipping to find them.
    skew_filters = [
        slice_plan.is_cut() for slice_plan in slice_plans.values() if slice_plan.cuts
    ]
    skew_source_df = (
        stage_to_scratch_table(recent_df.filter(reduce(or_, skew_filters)))
        if skew_filters
        else recent_df
    )

    # Process merchants first because they add fewer columns, unless skewed customers need a separate scan.
    df = recent_df
    for entity in entities if has_skewed_customers else reversed(entities):
        df, source_df = union_initial_counts(df, entity), union_initial_counts(
            skew_source_df, entity
        )
        if entity == "customer" and "customer_merchants_1h" in column_names:
            df = _with_totals_and_visits(
                df, source_df, slice_plans[entity], column_names, label_delay_micros
            )
        else:
            df = _with_totals(
                df,
                source_df,
                entity,
                slice_plans[entity],
                column_names,
                label_delay_micros,
            )
        if since is not None:
            df = df.filter(col("transaction_id").isNotNull())
    return df.filter(in_time_range(col("event_timestamp"), since, None)).select(
        *transactions.columns, *column_names
    )


def _compute_initial_counts(older_df: DataFrame) -> DataFrame:
    """Aggregate the older history into label counts per customer and per merchant in a single scan."""
    aggregates = (
        F.max("micros").alias("micros"),
        F.sum("labels").alias("labels"),
        F.sum("frauds").alias("frauds"),
    )
    return stage_to_scratch_table(
        older_df.groupingSets([[name] for name in _VISIT_KEYS], *_VISIT_KEYS).agg(
            *aggregates
        )
    )


def _with_totals_and_visits(
    df: DataFrame,
    source_df: DataFrame,
    customer_plan: SlicePlan,
    column_names: Collection[str],
    label_delay_micros: int,
) -> DataFrame:
    """Flag each customer's visit boundaries, then add the customer history columns.

    For non-skewed customers, both steps share one shuffle.
    """
    by_customer = df.filter(~customer_plan.is_cut()).repartition("customer_id")
    non_skewed_df = _with_visit_boundaries(
        by_customer, SlicePlan(_VISIT_KEYS, _TIME_ORDER)
    )
    result_dfs = [
        _with_totals(
            non_skewed_df,
            non_skewed_df,
            "customer",
            replace(customer_plan, cuts=()),
            column_names,
            label_delay_micros,
        )
    ]
    if customer_plan.cuts:
        skewed_df = source_df.filter(customer_plan.is_cut())
        skewed_df = stage_to_scratch_table(
            _with_visit_boundaries(
                skewed_df, plan_slices(skewed_df, _VISIT_KEYS, _TIME_ORDER)
            )
        )
        result_dfs.append(
            _with_totals(
                skewed_df,
                skewed_df,
                "customer",
                customer_plan,
                column_names,
                label_delay_micros,
            )
        )
    return union_all(result_dfs)


def _with_visit_boundaries(df: DataFrame, visit_plan: SlicePlan) -> DataFrame:
    """Flag the first and last payment of each visit: a customer-merchant session with gaps of at most one hour."""
    micros = col("micros")
    adjacent_times = {
        "paid_before": lag_value("micros"),
        "paid_after": lead_value("micros"),
    }
    return with_window_measures(df, visit_plan, adjacent_times).select(
        *df.columns,
        when(micros - col("paid_before") <= HOUR, 0).otherwise(1).alias("begins_visit"),
        when(col("paid_after") - micros <= HOUR, 0).otherwise(1).alias("ends_visit"),
    )


def _with_totals(
    df: DataFrame,
    source_df: DataFrame,
    entity: str,
    slice_plan: SlicePlan,
    column_names: Collection[str],
    label_delay_micros: int,
) -> DataFrame:
    """Add the requested history columns for one entity using a single sort."""
    measures: dict[str, WindowMeasure] = {}

    def cumulative_sum(column: str, min_age: int = 0) -> Column:
        measures[f"{column}_aged_{min_age}"] = sum_before(column, min_age)
        return col(f"{column}_aged_{min_age}")

    def sliding_sum(column: str, span: str) -> Column:
        return cumulative_sum(column) - cumulative_sum(column, SPANS[span] + 1)

    columns = {}
    for name in column_names:
        match name.removeprefix(f"{entity}_").split("_"):
            case ["count", span]:
                columns[name] = sliding_sum("payments", span)
            case ["spend", span]:
                columns[name] = join_dollars(
                    sliding_sum("cents", span), sliding_sum("dust", span)
                )
            case ["labels" | "frauds" as count_column]:
                columns[name] = cumulative_sum(count_column, label_delay_micros)
            case ["merchants", span]:
                # Distinct merchants = visits started minus visits that ended before the window.
                columns[name] = cumulative_sum("begins_visit") - cumulative_sum(
                    "ends_visit", SPANS[span] + 1
                )
            case ["previous"]:
                df, source_df = (
                    frame.withColumn("time_and_place", time_and_location())
                    for frame in (df, source_df)
                )
                measures["last_time_and_place"] = lag_value("time_and_place")
                columns[name] = col("last_time_and_place")
    return (
        with_window_measures(df, slice_plan, measures, source_df)
        .withColumns(columns)
        .drop(*measures, "time_and_place")
    )
