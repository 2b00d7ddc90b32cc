"""Exploratory summaries of the transaction history."""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc_nulls_last,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    least,
    lit,
    row_number,
    sequence,
    substring,
    try_divide,
    when,
    xxhash64,
)

from txnrisk.functions.clock import hour_of_day, utc_date, weekday
from txnrisk.functions.numeric import bucket_label, sum_dollars
from txnrisk.functions.risk import category_value
from txnrisk.operators.ordered import top_ranked
from txnrisk.operators.quantiles import approximate_percentiles

# Inclusive upper bounds, in dollars, of the amount buckets in the exploratory report.
AMOUNT_BOUNDS = (10, 25, 50, 100, 250, 500, 1000)
# A HyperLogLog sketch with 2^14 registers estimates distinct counts with about 0.8% relative error.
_SKETCH_BITS = 14


def _volume_and_rate() -> list[Column]:
    return [count("*").alias("transactions"), avg("is_fraud").alias("fraud_rate")]


def dataset_summary(transactions: DataFrame) -> DataFrame:
    """Return a single row with class balance, amounts by class, distinct customer and merchant counts, and time range."""
    is_fraud = col("is_fraud") == 1
    is_legitimate = col("is_fraud") == 0
    amount = col("amount")
    return transactions.agg(
        count("*").alias("transactions"),
        count_if(is_fraud).alias("fraud_rows"),
        count_if(is_legitimate).alias("legitimate_rows"),
        count_if(col("is_fraud").isNull()).alias("unlabeled_rows"),
        avg("is_fraud").alias("fraud_rate"),
        sum_dollars(when(is_fraud, amount)).alias("fraud_amount"),
        sum_dollars(when(is_legitimate, amount)).alias("legitimate_amount"),
        sum_dollars(amount).alias("total_amount"),
        count_distinct("customer_id").alias("customers"),
        count_distinct("merchant_id").alias("merchants"),
        F.min("event_timestamp").alias("minimum_timestamp"),
        F.max("event_timestamp").alias("maximum_timestamp"),
    )


def fraud_by_dimension(transactions: DataFrame) -> DataFrame:
    """Compute volume and fraud rate by hour, weekday (Monday = 1), category, state and amount in a single pass."""
    event_time = col("event_timestamp")
    bucket_labels = [
        f"({low}, {high}]" for low, high in pairwise(("-inf", *AMOUNT_BOUNDS, "inf"))
    ]
    dimensions = {
        "hour": hour_of_day(event_time).cast("string"),
        "weekday": (weekday(event_time) + 1).cast("string"),
        "merchant_category": col("merchant_category"),
        "customer_state": category_value("customer_state"),
        "amount_bucket": bucket_label(col("amount"), AMOUNT_BOUNDS, bucket_labels),
    }
    return (
        transactions.withColumns(dimensions)
        .unpivot("is_fraud", list(dimensions), "dimension", "dimension_value")
        .groupBy("dimension", "dimension_value")
        .agg(*_volume_and_rate())
    )


def category_fraud_ranking(transactions: DataFrame) -> DataFrame:
    """Rank merchant categories by descending fraud rate, with unlabeled categories last."""
    rates = transactions.groupBy("merchant_category").agg(*_volume_and_rate())
    # An unpartitioned window is safe: there is one row per category, and the registry bounds their number.
    rank_window = Window.orderBy(desc_nulls_last("fraud_rate"), "merchant_category")
    return rates.withColumn("rank_no", row_number().over(rank_window))


def amount_histogram(
    transactions: DataFrame, num_bins: int = 60, max_amount: float = 1000.0
) -> DataFrame:
    """Compute a density histogram of amounts capped at `max_amount`, using equal-width bins over each class's range.

    Binning uses decimal arithmetic, so an amount exactly on an edge falls in the bin that starts there.
    """
    amount_counts = (
        transactions.filter(col("is_fraud").isNotNull())
        .groupBy("is_fraud", least("amount", lit(max_amount)).alias("amount"))
        .count()
        .withColumn("amount", col("amount").cast("decimal(26, 18)"))
    )
    class_ranges = amount_counts.groupBy("is_fraud").agg(
        F.min("amount").alias("low"),
        (F.max("amount") - F.min("amount")).alias("span"),
        F.sum("count").alias("rows"),
    )
    span = col("span")
    last_bin = when(span > 0, num_bins - 1).otherwise(0)
    raw_bin_index = when(span > 0, expr(f"(amount - low) * {num_bins} div span"))
    # Safe to broadcast: the label is binary, so `class_ranges` has at most two rows.
    bin_counts = (
        amount_counts.join(broadcast(class_ranges), "is_fraud")
        .groupBy("is_fraud", least(raw_bin_index, last_bin).cast("int").alias("bin_no"))
        .agg(F.sum("count").alias("transactions"))
    )

    def get_bin_edge(bin_index: Column) -> Column:
        return (col("low") * num_bins + span * bin_index).cast("double") / num_bins

    transaction_count = coalesce("transactions", lit(0))
    return (
        class_ranges.withColumn("bin_no", explode(sequence(lit(0), last_bin)))
        .join(bin_counts, ["is_fraud", "bin_no"], "left")
        .select(
            "is_fraud",
            "bin_no",
            get_bin_edge(col("bin_no")).alias("bin_low"),
            get_bin_edge(col("bin_no") + 1).alias("bin_high"),
            transaction_count.alias("transactions"),
            try_divide(
                transaction_count * num_bins, col("rows") * span.cast("double")
            ).alias("density"),
        )
    )


def approximate_monthly_profile(transactions: DataFrame) -> DataFrame:
    """Compute approximate distinct counts and amount percentiles per UTC month and overall (period `all`)."""
    month = substring(utc_date(col("event_timestamp")).cast("string"), 1, 7)

    def estimate_distinct_count(column: str) -> Column:
        return hll_sketch_estimate(hll_sketch_agg(xxhash64(column), _SKETCH_BITS))

    percentiles = approximate_percentiles(
        "amount", amount_p50=0.5, amount_p95=0.95, amount_p99=0.99
    )
    return (
        transactions.withColumn("period", explode(array(month, lit("all"))))
        .groupBy("period")
        .agg(
            count("*").alias("transactions"),
            estimate_distinct_count("customer_id").alias("customers"),
            estimate_distinct_count("merchant_id").alias("merchants"),
            *percentiles,
        )
    )


def earliest_transactions(transactions: DataFrame, limit: int = 1000) -> DataFrame:
    """Return the first `limit` transactions by event time, with their row number in `position_no`."""
    return top_ranked(
        transactions, limit, "position_no", "event_timestamp", "transaction_id"
    )
