"""Validate raw card records and convert them to pseudonymized transactions."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    expr,
    lit,
    sort_array,
    try_divide,
    when,
)

from txnrisk.functions.clock import DATE_PATTERN, TIME_PATTERN, parse_utc, in_time_range
from txnrisk.functions.text import DECIMAL_PATTERN, matches_fully, pseudonymize
from txnrisk.operators.ordered import first_per_key
from txnrisk.runtime import with_optimizer_barrier, materialize
from txnrisk.schemas import CATEGORIES, RAW_COLUMNS, TRANSACTION_COLUMNS
from txnrisk.settings import DEFAULT_SETTINGS, SplitBoundaries
from txnrisk.sources.tables import create_local_dataframe

PROFILE_COLUMNS = (
    "records",
    "fraud_records",
    "fraud_rate",
    "unique_transactions",
    "customers",
    "merchants",
    "minimum_timestamp",
    "maximum_timestamp",
    "minimum_amount",
    "maximum_amount",
    "null_values",
)
_RECORD_ORDER_COLUMNS = ("file_name", "record_no")


def typed_column_exprs() -> dict[str, Column]:
    """Return parsing expressions for the non-text fields, keyed by transaction column. Malformed values become null."""

    def null_if_malformed(name: str, pattern: str) -> Column:
        return when(matches_fully(col(name), pattern), col(name))

    def parse_double(name: str) -> Column:
        return null_if_malformed(name, DECIMAL_PATTERN).cast("double")

    return {
        "event_timestamp": parse_utc(
            null_if_malformed("trans_date_trans_time", f"{DATE_PATTERN} {TIME_PATTERN}")
        ),
        "amount": parse_double("amt"),
        "customer_home_latitude": parse_double("lat"),
        "customer_home_longitude": parse_double("long"),
        "merchant_latitude": parse_double("merch_lat"),
        "merchant_longitude": parse_double("merch_long"),
        "city_population": null_if_malformed("city_pop", r"\d{1,18}").cast("bigint"),
        "is_fraud": null_if_malformed("is_fraud", "[01]").cast("tinyint"),
    }


def _with_typed_columns(records: DataFrame) -> DataFrame:
    null_count = expr(" + ".join(f"int(`{name}` IS NULL)" for name in RAW_COLUMNS))
    return with_optimizer_barrier(records).withColumns(
        {"empty_cells": null_count, **typed_column_exprs()}
    )


def audit_checksums(manifest: DataFrame, digests: DataFrame) -> DataFrame:
    """Return one row per file in the manifest, with status `ok`, `mismatch` or `missing`."""
    actual = col("actual_sha256")
    status = (
        when(actual.isNull(), "missing")
        .when(actual == col("expected_sha256"), "ok")
        .otherwise("mismatch")
    )
    return manifest.join(digests, "file_name", "left").select(
        "file_name", status.alias("status"), actual, "file_bytes"
    )


def compute_record_statistics(
    records: DataFrame,
    splits: SplitBoundaries = DEFAULT_SETTINGS.splits,
    also: Sequence[Column] = (),
) -> DataFrame:
    """Aggregate the records into one row in a single pass.

    The row contains the `PROFILE_COLUMNS`, counts of invalid amounts and timestamps, and any extra aggregates in `also`.
    """
    event_time = col("event_timestamp")
    amount = col("amount")
    fraud_count = count_if(col("is_fraud") == 1)

    def count_violations(raw_column: str, is_valid: Column) -> Column:
        return count(raw_column) - count_if(is_valid)

    return _with_typed_columns(records).agg(
        count("*").alias("records"),
        fraud_count.alias("fraud_records"),
        try_divide(fraud_count, count("*")).alias("fraud_rate"),
        count_distinct("trans_num").alias("unique_transactions"),
        count_distinct("cc_num").alias("customers"),
        count_distinct("merchant").alias("merchants"),
        F.min(event_time).alias("minimum_timestamp"),
        F.max(event_time).alias("maximum_timestamp"),
        F.min(amount).alias("minimum_amount"),
        F.max(amount).alias("maximum_amount"),
        coalesce(F.sum("empty_cells"), lit(0)).alias("null_values"),
        count_violations("amt", amount > 0).alias("bad_amounts"),
        count_violations(
            "trans_date_trans_time", in_time_range(event_time, splits.train, splits.end)
        ).alias("bad_times"),
        count("trans_num").alias("identified_records"),
        *also,
    )


def profile_source_records(records: DataFrame) -> DataFrame:
    """Return the `PROFILE_COLUMNS` and all distinct `categories` in one row.

    The delivery checks do not depend on this row fitting in memory.
    """
    categories = sort_array(collect_set("category")).alias("categories")
    return compute_record_statistics(records, also=[categories]).select(
        *PROFILE_COLUMNS, "categories"
    )


def run_delivery_checks(
    statistics: DataFrame,
    registry_diff: DataFrame,
    checksum_audit: DataFrame,
    manifest: DataFrame,
) -> DataFrame:
    """Count the violations for each of the eight delivery checks. A failed check never masks another."""

    def unpivot_counts(df: DataFrame, **counts_by_check: Column) -> DataFrame:
        wide_df = df.select(
            *(
                value.cast("bigint").alias(check)
                for check, value in counts_by_check.items()
            )
        )
        return wide_df.unpivot([], list(counts_by_check), "check_name", "amount")

    observed = unpivot_counts(
        statistics,
        row_count=col("records"),
        fraud_count=col("fraud_records"),
        unique_ids=col("identified_records") - col("unique_transactions"),
        positive_amounts=col("bad_amounts"),
        no_nulls=col("null_values"),
        time_window=col("bad_times"),
    )
    # Negate the manifest's expected counts so that the sum gives observed minus expected.
    expected = unpivot_counts(
        manifest, row_count=-col("expected_rows"), fraud_count=-col("expected_frauds")
    )
    checksum_failures = unpivot_counts(
        checksum_audit, checksums=count_if(col("status") != "ok")
    )
    return (
        observed.unionByName(expected)
        .unionByName(checksum_failures)
        .unionByName(unpivot_counts(registry_diff, category_registry=count("*")))
        .groupBy("check_name")
        .agg(F.abs(F.sum("amount")).alias("violations"))
        .withColumn("passed", col("violations") == 0)
    )


def count_by_category(records: DataFrame) -> DataFrame:
    """Count the `records` in each non-null category."""
    return (
        records.filter(col("category").isNotNull())
        .groupBy("category")
        .agg(count("*").alias("records"))
    )


def diff_category_registry(category_counts: DataFrame) -> DataFrame:
    """Compare the output of `count_by_category` with the category registry.

    Returns the categories that are `unknown` to the registry, or registered but `absent` from the records.
    """
    registry = create_local_dataframe(
        category_counts.sparkSession,
        [{"category": name, "records": 0} for name in CATEGORIES],
        "category string, records int",
    )
    problem = when(~col("category").isin(*CATEGORIES), "unknown").when(
        col("records") == 0, "absent"
    )
    return (
        category_counts.unionByName(registry)
        .groupBy("category")
        .agg(F.sum("records").alias("records"))
        .select("category", problem.alias("problem"), "records")
        .filter(col("problem").isNotNull())
    )


def validate_records(
    records: DataFrame,
    salt: str = DEFAULT_SETTINGS.pseudonym_salt,
    splits: SplitBoundaries = DEFAULT_SETTINGS.splits,
) -> DataFrame:
    """Convert each record to a typed transaction, with `reason` set to the first row-level rule it fails, if any.

    Only explicitly selected columns are returned, and the card number and merchant are pseudonymized, so the
    result is safe to store.
    """
    has_parse_error = reduce(or_, (col(name).isNull() for name in typed_column_exprs()))
    reason = (
        when(col("empty_cells") > 0, "missing_value")
        .when(has_parse_error, "unreadable_value")
        .when(col("amount") <= 0, "non_positive_amount")
        .when(~col("category").isin(*CATEGORIES), "unknown_category")
        .when(
            ~in_time_range(col("event_timestamp"), splits.train, splits.end),
            "outside_window",
        )
    )
    column_mapping = {
        "transaction_id": col("trans_num"),
        "customer_id": pseudonymize(col("cc_num"), "cust", salt),
        "merchant_id": pseudonymize(col("merchant"), "merchant", salt),
        "merchant_category": col("category"),
        "customer_state": col("state"),
    }
    return (
        _with_typed_columns(records)
        .withColumns(column_mapping)
        .select(
            *_RECORD_ORDER_COLUMNS,
            reason.alias("reason"),
            *TRANSACTION_COLUMNS,
            "is_fraud",
        )
    )


def _deduplicate_valid_records(validated_df: DataFrame) -> DataFrame:
    return first_per_key(
        validated_df.filter(col("reason").isNull()),
        ["transaction_id"],
        _RECORD_ORDER_COLUMNS,
    )


def get_valid_transactions(validated_df: DataFrame) -> DataFrame:
    """Return the first valid record for each transaction id, ordered by file name and record number."""
    return _deduplicate_valid_records(validated_df).select(
        *TRANSACTION_COLUMNS, "is_fraud"
    )


def rejected_records(validated_df: DataFrame) -> DataFrame:
    """Return the source location and rejection reason of every invalid or duplicate record."""
    validation_results = materialize(
        validated_df.select(*_RECORD_ORDER_COLUMNS, "transaction_id", "reason")
    )
    # Join on file name and record number to avoid skew when a transaction id is heavily duplicated.
    return validation_results.join(
        _deduplicate_valid_records(validation_results),
        list(_RECORD_ORDER_COLUMNS),
        "left_anti",
    ).select(
        *_RECORD_ORDER_COLUMNS,
        col("transaction_id").alias("trans_num"),
        coalesce("reason", lit("duplicate_id")).alias("reason"),
    )
