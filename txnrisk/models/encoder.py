"""Feature encoding: one-hot encode categorical features and scale inputs by their standard deviation."""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from itertools import batched, groupby
from typing import Any

from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_repeat, coalesce, col, concat, lit

from txnrisk.functions.numeric import nested_literal
from txnrisk.functions.risk import category_value
from txnrisk.runtime import collect_bounded
from txnrisk.schemas import CATEGORICAL_FEATURES, NUMERIC_FEATURES

# Categories with fewer training rows than this share one indicator per feature.
MIN_CATEGORY_ROWS = 2
INFREQUENT_CATEGORY = "infrequent"
_INPUTS_PER_LOOKUP = 64


@dataclass(frozen=True)
class ModelInput:
    """One model input: a numeric feature or an indicator of membership in `categories`, divided by `divisor`."""

    name: str
    feature: str
    divisor: float
    categories: list[str] | None = None

    def value(self) -> Column:
        if self.categories is None:
            return col(self.feature) / self.divisor
        return (
            category_value(self.feature).isin(self.categories).cast("double")
            / self.divisor
        )


@dataclass(frozen=True)
class Encoder:
    """Encodes features as an ordered list of model inputs. Unseen categories are encoded as all zeros."""

    inputs: list[ModelInput]

    @classmethod
    def fit(cls, df: DataFrame) -> Encoder:
        """Fit an encoder that scales each input by its population standard deviation in `df`, or by 1 if constant."""
        categories_df = df.select(
            *(category_value(name).alias(name) for name in CATEGORICAL_FEATURES)
        )
        counts_df = (
            categories_df.unpivot([], list(CATEGORICAL_FEATURES), "feature", "value")
            .groupBy("feature", "value")
            .count()
        )
        counts = sorted(collect_bounded(counts_df, "distinct categories"))
        divisors = _standard_deviations(df) if counts else {}
        inputs = [
            ModelInput(name, name, divisors.get(name, 1.0)) for name in NUMERIC_FEATURES
        ]
        for name in CATEGORICAL_FEATURES:
            inputs += _build_indicator_inputs(
                name,
                {value: count for feature, value, count in counts if feature == name},
            )
        return cls(inputs)

    @classmethod
    def from_record(cls, record: Mapping[str, Any]) -> Encoder:
        return cls([ModelInput(**entry) for entry in record["inputs"]])

    def to_record(self) -> dict[str, Any]:
        return asdict(self)

    @property
    def names(self) -> list[str]:
        return [model_input.name for model_input in self.inputs]

    def unscaled(self) -> Encoder:
        return Encoder(
            [replace(model_input, divisor=1.0) for model_input in self.inputs]
        )

    def array(self) -> Column:
        """Return all inputs as an array. A feature's adjacent indicators share a lookup, avoiding a comparison each."""
        arrays = []
        for feature, group in groupby(
            self.inputs,
            lambda model_input: model_input.categories and model_input.feature,
        ):
            for batch in batched(group, _INPUTS_PER_LOOKUP):
                arrays.append(
                    _looked_up(feature, batch)
                    if feature
                    else F.array(*(model_input.value() for model_input in batch))
                )
        return concat(*arrays)

    def vector(self) -> Column:
        return array_to_vector(self.array())

    def numeric_columns(self) -> list[Column]:
        return [
            model_input.value().alias(model_input.name)
            for model_input in self.inputs
            if model_input.categories is None
        ]

    def indicator(self, feature: str) -> tuple[Column, Column]:
        """Return the label and scaled value of a feature's active indicator, or null and 0 if none is active."""
        indicator_by_category = {
            category: {
                "label": model_input.name.removeprefix(f"{feature}="),
                "value": 1 / model_input.divisor,
            }
            for model_input in self.inputs
            if model_input.feature == feature
            for category in model_input.categories
        }
        active_indicator = nested_literal(
            indicator_by_category, "map<string, struct<label string, value double>>"
        )[category_value(feature)]
        return active_indicator["label"], coalesce(active_indicator["value"], lit(0.0))


def _standard_deviations(df: DataFrame) -> dict[str, float]:
    """Return the population standard deviation of each non-constant numeric feature, rounded to 12 significant digits.

    The trailing digits depend on summation order and could flip values that lie exactly on a tree's split threshold.
    """
    summarizer = Summarizer.metrics("count", "variance", "min", "max")
    row_count, *statistics = df.agg(
        summarizer.summary(array_to_vector(F.array(*NUMERIC_FEATURES)))
    ).first()[0]
    return {
        name: float(f"{math.sqrt(variance * (row_count - 1) / row_count):.12g}")
        for name, variance, min_value, max_value in zip(NUMERIC_FEATURES, *statistics)
        if min_value < max_value
    }


def _looked_up(feature: str, inputs: Sequence[ModelInput]) -> Column:
    values_by_category = {
        category: [
            (category in model_input.categories) / model_input.divisor
            for model_input in inputs
        ]
        for source_input in inputs
        for category in source_input.categories
    }
    indicator_values = nested_literal(values_by_category, "map<string, array<double>>")[
        category_value(feature)
    ]
    return coalesce(indicator_values, array_repeat(lit(0.0), len(inputs)))


def _build_indicator_inputs(
    feature: str, counts: Mapping[str, int]
) -> Iterable[ModelInput]:
    def build_indicator(label: str, categories: list[str]) -> ModelInput:
        frequency = sum(counts[category] for category in categories) / sum(
            counts.values()
        )
        return ModelInput(
            f"{feature}={label}",
            feature,
            math.sqrt(frequency * (1 - frequency)) or 1.0,
            categories,
        )

    yield from (
        build_indicator(value, [value])
        for value, count in counts.items()
        if count >= MIN_CATEGORY_ROWS
    )
    if rare_categories := [
        value for value, count in counts.items() if count < MIN_CATEGORY_ROWS
    ]:
        yield build_indicator(INFREQUENT_CATEGORY, rare_categories)
