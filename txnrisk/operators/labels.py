"""Join delayed fraud labels to predictions and compute point-in-time label counts."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, greatest, lit, when

from txnrisk.operators.features import confirmed_fraud_rate
from txnrisk.operators.ordered import (
    first_per_key,
    plan_slices,
    sum_before,
    with_window_measures,
)
from txnrisk.runtime import materialize
from txnrisk.schemas import ARRIVAL_ORDER_COLUMNS, ENTITIES


def deduplicate_labels(labels: DataFrame) -> DataFrame:
    """Keep the first valid label to arrive for each transaction; later labels never override it."""
    return first_per_key(labels, ["transaction_id"], ARRIVAL_ORDER_COLUMNS)


def join_labels_with_predictions(
    labels: DataFrame, predictions: DataFrame
) -> DataFrame:
    """Join each transaction's first label to its prediction."""
    return deduplicate_labels(labels).join(predictions, "transaction_id")


def find_orphan_labels(labels: DataFrame, predictions: DataFrame) -> DataFrame:
    """Return the first label of each transaction that has no prediction, with a `deliveries` count."""
    orphans = materialize(
        labels.distinct().join(predictions, "transaction_id", "left_anti")
    )
    delivery_counts = orphans.groupBy("transaction_id").agg(
        count("*").alias("deliveries")
    )
    return deduplicate_labels(orphans).join(delivery_counts, "transaction_id")


def label_sort_key(
    label_time: Column, transaction_time: Column, tie_breaker: Column
) -> tuple[Column, Column]:
    """Return the key that sorts a label among payments. The label counts toward every payment after it.

    A label sorts just before payments with the same timestamp, but never before its own transaction.
    Nulls sort first, so a null `transaction_time` represents a transaction that was always known.
    """
    return greatest(label_time, transaction_time), when(
        transaction_time >= label_time, tie_breaker
    )


def label_count_columns() -> list[Column]:
    """Return the `labels` and `frauds` count columns for a single label row."""
    return [
        lit(1).cast("bigint").alias("labels"),
        col("is_fraud").cast("bigint").alias("frauds"),
    ]


def with_known_labels(
    payments: DataFrame,
    labels_by_entity: Mapping[str, DataFrame],
    order_by: Sequence[str],
) -> DataFrame:
    """Add `<entity>_labels` and `<entity>_frauds`: the counts that precede each payment in `order_by` order.

    Each DataFrame in `labels_by_entity` has the entity id, the `order_by` columns, `labels` and `frauds`. This
    as-of join is a running sum over the union of payments and labels, so its cost does not grow with entity size.
    """
    sort_columns = [*order_by, "_is_label"]

    def union_with_labels(df: DataFrame, entity: str) -> DataFrame:
        label_counts = labels_by_entity[entity].select(
            f"{entity}_id", *order_by, "labels", "frauds", lit(True).alias("_is_label")
        )
        return df.withColumn("_is_label", lit(False)).unionByName(
            label_counts, allowMissingColumns=True
        )

    df = payments
    for entity in labels_by_entity:
        slice_plan = plan_slices(
            union_with_labels(payments, entity), [f"{entity}_id"], sort_columns
        )
        measures = {
            f"{entity}_{count_column}": sum_before(count_column)
            for count_column in ("labels", "frauds")
        }
        counts_df = with_window_measures(
            union_with_labels(df, entity), slice_plan, measures
        )
        df = counts_df.filter(~col("_is_label")).select(*df.columns, *measures)
    return df


def label_rate_columns() -> list[Column]:
    """Return the known-label count and confirmed fraud rate columns for customer and merchant."""
    return [
        column
        for entity in ENTITIES
        for column in (
            col(f"{entity}_labels"),
            confirmed_fraud_rate(entity).alias(f"{entity}_confirmed_fraud_rate"),
        )
    ]


def observed_label_rates(predictions: DataFrame, labels: DataFrame) -> DataFrame:
    """Compute fraud rates for each stored prediction from the labels actually observed as of its event time."""
    order_by = ("event_timestamp", "transaction_id")
    payments = predictions.select(*order_by, "customer_id", "merchant_id")
    sort_key = label_sort_key(col("observed_at"), *map(col, order_by))
    keyed_labels = materialize(
        labels.select("transaction_id", "is_fraud", "observed_at")
        .join(payments, "transaction_id")
        .withColumns(dict(zip(order_by, sort_key)))
        .select("customer_id", "merchant_id", *order_by, *label_count_columns())
    )
    counts_df = with_known_labels(
        payments, dict.fromkeys(ENTITIES, keyed_labels), order_by
    )
    return counts_df.select("transaction_id", *label_rate_columns())
