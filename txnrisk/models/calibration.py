"""Calibrators that map a model's raw score to a fraud probability.

The fit functions take a DataFrame with `model_name`, `score` and `is_fraud`, and return one calibrator per model.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Mapping
from dataclasses import asdict, dataclass
from functools import reduce
from itertools import pairwise
from operator import add
from typing import Any, ClassVar

import numpy as np
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    floor,
    get,
    least,
    lit,
    when,
    zeroifnull,
)

from txnrisk.errors import TrainingDataError
from txnrisk.functions.numeric import nested_literal, count_at_most, let, logit, sigmoid
from txnrisk.operators.metrics import count_labels_by_score, drop_incomplete_scores
from txnrisk.runtime import collect_bounded, map_concurrently, materialize
from txnrisk.settings import DEFAULT_SETTINGS

MIN_SCORE = 0.000001
MAX_SCORE = 0.999999
MIN_ISOTONIC_SCORES = 10
MAX_MODELS = 1000
# Up to this many knots compile to inline comparisons; larger sets are searched with a lambda, which Spark interprets.
MAX_COMPILED_KNOTS = 16

_NEWTON_MAX_ITERATIONS = 100
_NEWTON_TOLERANCE = 1e-9
# Clipped logits lie in [-14, 14], so a model's histogram has at most about 1,100 bins.
_BINS_PER_LOGIT = 40


def clip_score(score: Column) -> Column:
    return (
        when(score < MIN_SCORE, MIN_SCORE)
        .when(score > MAX_SCORE, MAX_SCORE)
        .otherwise(score)
    )


@dataclass(frozen=True)
class Isotonic:
    """Isotonic calibrator that interpolates linearly between knots and is constant outside their range."""

    method: ClassVar[str] = "isotonic"
    scores: list[float]
    probabilities: list[float]

    def probability(self, score: Column) -> Column:
        knots = list(zip(self.scores, self.probabilities))
        segments = [
            {
                "start": x0,
                "base": y0,
                "slope": (y1 - y0) / (x1 - x0) if x1 > x0 else 0.0,
                "top": max(y0, y1),
            }
            for (x0, y0), (x1, y1) in pairwise([knots[0], *knots, knots[-1]])
        ]
        clipped_score = clip_score(score)
        if len(knots) <= MAX_COMPILED_KNOTS:
            knots_at_or_below = zeroifnull(
                reduce(
                    add,
                    (
                        _is_at_or_above_knot(score, knot).cast("int")
                        for knot in self.scores
                    ),
                )
            )
            segment_fields = {
                name: get(
                    nested_literal([seg[name] for seg in segments], "array<double>"),
                    knots_at_or_below,
                )
                for name in segments[0]
            }
            return _interpolate_segment(segment_fields, clipped_score)
        segment_index = count_at_most(
            nested_literal(self.scores, "array<double>"), clipped_score, len(knots)
        )
        segment = nested_literal(
            segments,
            "array<struct<start double, base double, slope double, top double>>",
        )[segment_index]
        return let(segment, lambda seg: _interpolate_segment(seg, clipped_score))


def _is_at_or_above_knot(score: Column, knot: float) -> Column:
    """Check whether the clipped score is at least `knot`, without repeating the clip expression for every knot."""
    return (
        score >= knot
        if MIN_SCORE < knot <= MAX_SCORE
        else when(score.isNotNull(), knot <= MIN_SCORE)
    )


def _interpolate_segment(segment: Column | Mapping[str, Column], at: Column) -> Column:
    return least(
        segment["base"] + segment["slope"] * (at - segment["start"]), segment["top"]
    )


@dataclass(frozen=True)
class Platt:
    """Platt scaling: a logistic function of the score's log-odds."""

    method: ClassVar[str] = "platt"
    slope: float
    intercept: float

    def probability(self, score: Column) -> Column:
        return sigmoid(self.slope * logit(clip_score(score)) + self.intercept)


@dataclass(frozen=True)
class Uncalibrated:
    """Identity calibrator, used when a model's calibration data is missing a class."""

    method: ClassVar[str] = "none"

    def probability(self, score: Column) -> Column:
        return score


Calibrator = Isotonic | Platt | Uncalibrated


def to_record(calibrator: Calibrator) -> dict[str, Any]:
    return {"method": calibrator.method, **asdict(calibrator)}


def from_record(record: Mapping[str, Any]) -> Calibrator:
    class_by_method = {cls.method: cls for cls in (Isotonic, Platt, Uncalibrated)}
    return class_by_method[record["method"]](
        **{name: value for name, value in record.items() if name != "method"}
    )


def lookup_by_model(values: Mapping[str, Column], data_type: str = "double") -> Column:
    """Look up the value for each row's `model_name`, returning null for unknown models."""
    cases = (when(col("model_name") == name, value) for name, value in values.items())
    return coalesce(*cases, lit(None).cast(data_type))


def calibration_method_column(calibrators: Mapping[str, Calibrator]) -> Column:
    """Return the calibration method for each row's `model_name`."""
    return lookup_by_model(
        {name: lit(calibrator.method) for name, calibrator in calibrators.items()},
        "string",
    )


def with_probability(
    scores: DataFrame, calibrators: Mapping[str, Calibrator]
) -> DataFrame:
    """Add a `probability` column, dropping rows that have a null score or no calibrator."""
    valid_df = scores.where(
        col("score").isNotNull() & col("model_name").isin(list(calibrators))
    )
    return valid_df.withColumn(
        "probability",
        lookup_by_model(
            {
                name: calibrator.probability(col("score"))
                for name, calibrator in calibrators.items()
            }
        ),
    )


def fit_isotonic(scores: DataFrame) -> dict[str, Isotonic]:
    """Fit an isotonic (non-decreasing least-squares) regression for each model."""
    counts_df, stats_by_model = _aggregate_score_counts(scores)
    return _fit_isotonic_from_counts(counts_df, stats_by_model)


def fit_platt(scores: DataFrame) -> dict[str, Platt]:
    """Fit Platt scaling, with an L2 penalty of half the squared slope, for each model that has both classes."""
    counts_df, stats_by_model = _aggregate_score_counts(scores)
    return _fit_platt_from_counts(
        counts_df,
        [
            name
            for name, stats in stats_by_model.items()
            if stats.frauds and stats.legitimate
        ],
    )


def fit_calibrators(
    scores: DataFrame,
    min_isotonic_frauds: int = DEFAULT_SETTINGS.training.min_isotonic_frauds,
) -> dict[str, Calibrator]:
    """Calibrate each model that has both classes: isotonic given enough frauds and distinct scores, otherwise Platt."""
    counts_df, stats_by_model = _aggregate_score_counts(scores)
    eligible_models = {
        name: stats
        for name, stats in stats_by_model.items()
        if stats.frauds and stats.legitimate
    }
    isotonic_models = [
        name
        for name, stats in eligible_models.items()
        if stats.frauds >= min_isotonic_frauds and stats.scores >= MIN_ISOTONIC_SCORES
    ]
    return _fit_isotonic_from_counts(
        counts_df, isotonic_models
    ) | _fit_platt_from_counts(
        counts_df, [name for name in eligible_models if name not in isotonic_models]
    )


def _aggregate_score_counts(scores: DataFrame) -> tuple[DataFrame, dict[str, Row]]:
    counts_df = materialize(
        count_labels_by_score(
            drop_incomplete_scores(scores).withColumn(
                "score", clip_score(col("score"))
            ),
            ["model_name"],
        )
    )
    stats_df = counts_df.groupBy("model_name").agg(
        F.sum("positives").alias("frauds"),
        F.sum("negatives").alias("legitimate"),
        F.count("*").alias("scores"),
    )
    return counts_df, {
        row.model_name: row for row in collect_bounded(stats_df, "models", MAX_MODELS)
    }


def _fit_isotonic_from_counts(
    counts_df: DataFrame, names: Iterable[str]
) -> dict[str, Isotonic]:
    weight = col("positives") + col("negatives")
    points_df = counts_df.withColumns(
        {"weight": weight, "label": col("positives") / weight}
    )

    def fit_model(name: str) -> tuple[str, Isotonic]:
        estimator = IsotonicRegression(featuresCol="score", weightCol="weight")
        model = estimator.fit(points_df.where(col("model_name") == name))
        return name, Isotonic(model.boundaries.tolist(), model.predictions.tolist())

    return dict(map_concurrently(counts_df.sparkSession, fit_model, names))


def _fit_platt_from_counts(counts_df: DataFrame, names: list[str]) -> dict[str, Platt]:
    """Fit Platt scaling for all models at once using Newton's method.

    Warm-starting from a fit on a histogram of the logits reaches full precision in two or three
    passes over the data, whereas a general-purpose solver would need dozens per model.
    """
    if not names:
        return {}
    points_df = counts_df.where(col("model_name").isin(names)).withColumn(
        "x", logit(col("score"))
    )
    x = col("x")
    positives = col("positives")
    negatives = col("negatives")
    histogram = (
        points_df.groupBy("model_name", floor(x * _BINS_PER_LOGIT))
        .agg(
            avg(x).alias("x"),
            F.sum(positives).alias("positives"),
            F.sum(negatives).alias("negatives"),
        )
        .toArrow()
        .to_pandas()
    )
    bins_by_model = {
        name: bins[["x", "positives", "negatives"]].to_numpy().T
        for name, bins in histogram.groupby("model_name")
    }

    def sum_loss_over_bins(
        params_by_model: Mapping[str, np.ndarray],
    ) -> dict[str, np.ndarray]:
        return {
            name: np.sum(_loss_terms(np, *bins_by_model[name], *params), axis=1)
            for name, params in params_by_model.items()
        }

    def sum_loss_over_rows(
        params_by_model: Mapping[str, np.ndarray],
    ) -> dict[str, np.ndarray]:
        params_map = nested_literal(
            {name: params.tolist() for name, params in params_by_model.items()},
            "map<string, array<double>>",
        )
        terms = _loss_terms(F, x, positives, negatives, col("line")[0], col("line")[1])
        unconverged_df = points_df.where(
            col("model_name").isin(list(params_by_model))
        ).withColumn("line", params_map[col("model_name")])
        sums_df = unconverged_df.groupBy("model_name").agg(*map(F.sum, terms))
        return {name: np.array(values) for name, *values in sums_df.collect()}

    initial_params = {
        name: np.array([0.0, math.log(bins[1].sum() / bins[2].sum())])
        for name, bins in bins_by_model.items()
    }
    fitted_params = _minimize_newton(
        sum_loss_over_rows, _minimize_newton(sum_loss_over_bins, initial_params)
    )
    return {name: Platt(*params.tolist()) for name, params in fitted_params.items()}


def _loss_terms(
    backend: Any, x: Any, positives: Any, negatives: Any, slope: Any, intercept: Any
) -> list[Any]:
    """Return the log loss, gradient and Hessian terms. `backend` is either `numpy` or `pyspark.sql.functions`."""
    margin = slope * x + intercept
    count = positives + negatives
    softplus = (margin + backend.abs(margin)) / 2 + backend.log1p(
        backend.exp(-backend.abs(margin))
    )
    probability = backend.exp(margin - softplus)
    residual = count * probability - positives
    curvature = count * probability * backend.exp(-softplus)
    return [
        count * softplus - positives * margin,
        residual * x,
        residual,
        curvature * x * x,
        curvature * x,
        curvature,
    ]


def _minimize_newton(
    objective: Callable[[Mapping[str, np.ndarray]], Mapping[str, np.ndarray]],
    start: Mapping[str, np.ndarray],
) -> dict[str, np.ndarray]:
    """Minimize each model's penalized loss over (slope, intercept), halving any step that increases the loss."""
    candidates = dict(start)
    accepted = {}
    converged = {}
    for _ in range(_NEWTON_MAX_ITERATIONS):
        for name, (
            loss,
            grad_slope,
            grad_intercept,
            hess_slope,
            hess_cross,
            hess_intercept,
        ) in objective(candidates).items():
            params = candidates.pop(name)
            loss += params[0] ** 2 / 2
            prev_params, prev_loss = accepted.get(name, (params, math.inf))
            if loss > prev_loss * (1 + _NEWTON_TOLERANCE):
                candidates[name] = (params + prev_params) / 2
                continue
            accepted[name] = params, loss
            step = np.linalg.solve(
                [[hess_slope + 1, hess_cross], [hess_cross, hess_intercept]],
                [grad_slope + params[0], grad_intercept],
            )
            (converged if np.abs(step).max() < _NEWTON_TOLERANCE else candidates)[
                name
            ] = (params - step)
        if not candidates:
            return converged
    raise TrainingDataError(
        f"Platt calibration did not converge for {', '.join(candidates)}"
    )
