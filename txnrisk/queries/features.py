"""Queries for the point-in-time features of `card_transactions`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from txnrisk.operators import features
from txnrisk.plans.features import build_features, extend_features
from txnrisk.queries.inputs import create_workspace, transactions
from txnrisk.settings import utc


def build_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: compute all 29 features for every transaction, write the feature table and read it back."""
    return build_features(
        transactions(spark, data_dir), create_workspace(spark, "features")
    )


def feature_table_increment(
    spark: SparkSession, data_dir: str, cutoff: str = "2020-12-01"
) -> DataFrame:
    """Job: build the feature table up to `cutoff`, incrementally load the remaining rows and return them."""
    history = transactions(spark, data_dir)
    workspace = create_workspace(spark, "features")
    build_features(history.filter(col("event_timestamp") < lit(utc(cutoff))), workspace)
    return extend_features(history, utc(cutoff), workspace)


def context_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the features that need no history: amount, time of day, weekday, distance from home and city size."""
    return features.build_feature_group_table(
        transactions(spark, data_dir), features.context
    )


def customer_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the customer's rolling transaction counts (5 minutes to 24 hours) and 1-hour spend."""
    return features.build_feature_group_table(
        transactions(spark, data_dir), features.velocity
    )


def customer_distinct_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct merchants the customer paid in the last hour, an indicator of card testing."""
    return features.build_feature_group_table(
        transactions(spark, data_dir), features.distinct_merchants
    )


def customer_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the customer's 7-day and 30-day mean amounts, and the current amount's ratio to the 30-day mean."""
    return features.build_feature_group_table(
        transactions(spark, data_dir), features.baselines
    )


def travel_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute time, distance and speed since the customer's previous transaction, and flag impossible travel."""
    return features.build_feature_group_table(
        transactions(spark, data_dir), features.travel
    )


def merchant_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the merchant's rolling 24-hour transaction count and 30-day mean amount."""
    return features.build_feature_group_table(
        transactions(spark, data_dir), features.merchant_activity
    )


def cold_start_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag customers and merchants with no transactions in the previous 30 days."""
    return features.build_feature_group_table(
        transactions(spark, data_dir), features.cold_start
    )


def delayed_fraud_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute smoothed lifetime customer and merchant fraud rates from labels at least seven days old."""
    return features.build_feature_group_table(
        transactions(spark, data_dir), features.fraud_rates
    )
