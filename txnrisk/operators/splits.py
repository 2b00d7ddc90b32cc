"""Chronological dataset splits, which prevent temporal leakage in model evaluation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, when

from txnrisk.functions.clock import in_time_range
from txnrisk.settings import DEFAULT_SETTINGS, SplitBoundaries


def in_splits(
    first_split: str,
    last_split: str | None = None,
    splits: SplitBoundaries = DEFAULT_SETTINGS.splits,
) -> Column:
    """Return a predicate matching the rows in one split or a contiguous range of splits.

    It is a plain time-range filter, so it supports predicate pushdown.
    """
    periods = splits.periods()
    return in_time_range(
        col("event_timestamp"),
        periods[first_split][0],
        periods[last_split or first_split][1],
    )


def with_split(
    df: DataFrame, splits: SplitBoundaries = DEFAULT_SETTINGS.splits
) -> DataFrame:
    """Add `split_name` and drop the rows outside all splits."""
    split_name_exprs = [
        when(in_splits(name, splits=splits), name) for name in splits.periods()
    ]
    return df.filter(in_splits("train", "test", splits)).withColumn(
        "split_name", coalesce(*split_name_exprs)
    )


def filter_splits(df: DataFrame, *split_names: str) -> DataFrame:
    """Return the rows whose `split_name` is in `split_names`."""
    return df.filter(col("split_name").isin(*split_names))


def filter_labeled(df: DataFrame) -> DataFrame:
    return df.filter(col("is_fraud").isNotNull())
