"""Arithmetic, rounding and binning expressions."""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    exp,
    floor,
    from_json,
    get,
    greatest,
    least,
    lit,
    log,
    rint,
    signum,
    transform,
    try_divide,
    when,
)
from pyspark.sql.types import DataType

# Values that are equal to this many decimal places are treated as ties.
COMPARISON_DECIMALS = 9


def nested_literal(value: Any, data_type: DataType | str) -> Column:
    """Convert a nested Python value to a single literal, avoiding one expression per element."""
    return from_json(lit(json.dumps(value)), data_type)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating an expensive `value` only once even if `body` references it repeatedly."""
    return transform(array(value), body)[0]


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide two columns, returning 0 if the denominator is 0 or either input is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def sigmoid(value: Column) -> Column:
    return 1 / (1 + exp(-value))


def logit(probability: Column) -> Column:
    return log(probability / (1 - probability))


def fast_round(value: Column, decimals: int = COMPARISON_DECIMALS) -> Column:
    """Round half away from zero in floating point, avoiding the per-row BigDecimal that `F.round` allocates."""
    scale = 10.0**decimals
    scaled = value * scale
    nearest = rint(scaled)
    rounded = when(
        F.abs(scaled - nearest) == 0.5, scaled + signum(scaled) / 2
    ).otherwise(nearest)
    # Adding zero normalizes -0.0 to 0.0.
    return rounded / scale + 0.0


def count_at_most(edges: Column, value: Column, max_edges: int) -> Column:
    """Count the elements of a sorted array that are less than or equal to `value`, using binary search."""
    steps = nested_literal(
        [1 << bit for bit in reversed(range(max_edges.bit_length()))], "array<int>"
    )

    def advance(count: Column, step: Column) -> Column:
        return when(get(edges, count + step - 1) <= value, count + step).otherwise(
            count
        )

    return aggregate(steps, lit(0), advance)


def probability_bin(
    probability: Column,
    num_bins: int,
    *,
    upper_inclusive: bool = False,
    edge: Callable[[Column], Column] | None = None,
) -> Column:
    """Return the zero-based bin index of a probability, using equal-width bins over [0, 1].

    Multiplying by the bin count can be off by one for values on a bin edge, so the estimate is
    corrected against the actual edges: `edge(i)`, which defaults to `i / num_bins`.
    """

    def reaches_bin(index: Column) -> Column:
        lower_bound = edge(index) if edge else index / num_bins
        return (
            probability > lower_bound if upper_inclusive else probability >= lower_bound
        ).cast("int")

    estimate = floor(probability * num_bins)
    bin_index = estimate - 1 + reaches_bin(estimate) + reaches_bin(estimate + 1)
    return greatest(lit(0), least(bin_index, lit(num_bins - 1))).cast("int")


def bucket_label(
    value: Column, upper_bounds: Sequence[float], labels: Sequence[str]
) -> Column:
    """Return the label of the first bucket whose upper bound is >= `value`. The last bucket is unbounded."""
    cases = [when(value <= bound, label) for bound, label in zip(upper_bounds, labels)]
    return coalesce(*cases, lit(labels[-1]))


def split_dollars(amount: Column) -> dict[str, Column]:
    """Split an amount into whole `cents` and a sub-cent remainder (`dust`) so sums can be subtracted safely.

    Whole numbers add exactly in floating point, in any order, so the difference between two long
    running totals has no accumulated rounding error.
    """
    cents = rint(amount * 100)
    return {"cents": cents, "dust": amount - cents / 100}


def join_dollars(cents: Column, remainder: Column) -> Column:
    """Recombine the output of `split_dollars` into a dollar amount."""
    return cents / 100 + remainder


def sum_dollars(amount: Column) -> Column:
    """Sum amounts exactly to the cent regardless of partitioning, returning 0 for empty input."""
    parts = split_dollars(amount)
    return coalesce(join_dollars(F.sum(parts["cents"]), F.sum(parts["dust"])), lit(0.0))
