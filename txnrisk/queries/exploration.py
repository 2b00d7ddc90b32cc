"""Queries that profile, split and sample `card_transactions`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from txnrisk.operators import profiling, sampling
from txnrisk.operators.splits import in_splits, with_split
from txnrisk.plans.ingestion import write_eda_reports
from txnrisk.queries.inputs import create_workspace, transactions

_SAMPLE_COLUMNS = ("transaction_id", "event_timestamp", "is_fraud")


def eda_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: aggregate volume and fraud rate by hour, weekday, category, state and amount, and write CSV reports."""
    return write_eda_reports(
        transactions(spark, data_dir), create_workspace(spark, "exploration")
    )


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize class balance, amounts by class, distinct customers and merchants, and time range in one row."""
    return profiling.dataset_summary(transactions(spark, data_dir))


def amount_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute separate 60-bin amount histograms for fraudulent and legitimate transactions."""
    return profiling.amount_histogram(transactions(spark, data_dir))


def category_fraud_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank merchant categories by descending fraud rate."""
    return profiling.category_fraud_ranking(transactions(spark, data_dir))


def approx_dataset_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate distinct customers, distinct merchants and amount percentiles per month in one pass."""
    return profiling.approximate_monthly_profile(transactions(spark, data_dir))


def earliest_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 1,000 transactions by event time, for replay."""
    return profiling.earliest_transactions(transactions(spark, data_dir)).select(
        "transaction_id",
        "position_no",
        "event_timestamp",
        "customer_id",
        "merchant_id",
        "amount",
    )


def chronological_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each transaction to one of the five chronological splits."""
    return with_split(transactions(spark, data_dir)).select(
        "transaction_id", "split_name", "event_timestamp", "is_fraud"
    )


def capped_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample 10,000 labeled transactions, keeping all fraud rows."""
    return sampling.capped_sample(
        transactions(spark, data_dir).select(*_SAMPLE_COLUMNS)
    )


def undersample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Undersample the train split to twenty legitimate rows per fraud row, keeping all fraud rows."""
    return sampling.undersample(
        transactions(spark, data_dir)
        .filter(in_splits("train"))
        .select(*_SAMPLE_COLUMNS)
    )


def oversample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the copy count of each labeled row in the train split after oversampling the fraud class.

    Use `sampling.repeat_copies` to expand the counts into the oversampled dataset.
    """
    train = transactions(spark, data_dir).filter(in_splits("train"))
    return sampling.oversample_copies(train.select("transaction_id", "is_fraud"))
