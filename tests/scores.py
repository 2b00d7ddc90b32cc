"""Made-up model scores, and their evaluation worked out by brute force in NumPy."""

from __future__ import annotations

from itertools import combinations

import numpy as np

SCORE_SCHEMA = "transaction_id string, model_name string, split_name string, amount double, is_fraud tinyint, score double"


def scored(
    model_name: str, split_name: str, labels, scores, amounts=None
) -> list[dict]:
    return [
        {
            "transaction_id": f"{split_name}{number}",
            "model_name": model_name,
            "split_name": split_name,
            "amount": 100.0 if amounts is None else float(amounts[number]),
            "is_fraud": None if label is None else int(label),
            "score": None if score is None else float(score),
        }
        for number, (label, score) in enumerate(zip(labels, scores))
    ]


def make_random_scores(
    model_name: str,
    split_name: str,
    count: int,
    seed: int,
    skill: float = 3,
    rate: float = 0.1,
) -> list[dict]:
    """Scores with heavy ties, exact zeros and ones, and two unusable rows."""
    draw = np.random.default_rng(seed)
    labels = draw.random(count) < rate
    scores = 1 / (1 + np.exp(3 - skill * labels - 1.5 * draw.normal(size=count)))
    scores = np.where(draw.random(count) < 0.4, scores.round(1), scores)
    return scored(
        model_name,
        split_name,
        [*labels, None, 1],
        [*scores, 0.5, None],
        draw.uniform(1, 900, count + 2).round(2),
    )


def columns(records: list[dict], model_name: str, split_name: str) -> list[np.ndarray]:
    """Labels, scores and amounts of a model's usable rows in a split."""
    names = ("is_fraud", "score", "amount")
    own = [
        row
        for row in records
        if (row["model_name"], row["split_name"]) == (model_name, split_name)
    ]
    return [
        np.array([row[name] for row in own if None not in map(row.get, names)], float)
        for name in names
    ]


def average_precision(labels: np.ndarray, scores: np.ndarray) -> float:
    return float(
        np.mean(
            [labels[scores >= score].mean() for score in scores[labels == 1]] or [0]
        )
    )


def calibration_error(labels: np.ndarray, scores: np.ndarray) -> float:
    bins = np.digitize(scores, np.arange(1, 10) * 0.1)
    return float(
        sum(abs((labels - scores)[bins == number].sum()) for number in range(10))
        / len(labels)
    )


def clip(scores: np.ndarray) -> np.ndarray:
    return np.clip(scores, 0.000001, 0.999999)


def isotonic(labels: np.ndarray, scores: np.ndarray):
    """The fit at each score is the greatest, over starts, of the least mean from that start on."""
    knots, place = np.unique(clip(scores), return_inverse=True)
    frauds, size = (
        np.concatenate([[0], np.bincount(place, weights).cumsum()])
        for weights in (labels, None)
    )
    fitted = np.zeros(len(knots))
    for start in range(len(knots)):
        means = (frauds[start + 1 :] - frauds[start]) / (
            size[start + 1 :] - size[start]
        )
        fitted[start:] = np.maximum(
            fitted[start:], np.minimum.accumulate(means[::-1])[::-1]
        )
    return lambda new: np.interp(clip(new), knots, fitted)


def platt(labels: np.ndarray, scores: np.ndarray):
    """Many cautious steps of iteratively reweighted least squares."""

    def design(values: np.ndarray) -> np.ndarray:
        return np.column_stack(
            [np.log(clip(values) / (1 - clip(values))), np.ones(len(values))]
        )

    inputs, line, penalty = design(scores), np.zeros(2), np.diag([1.0, 0.0])
    for _ in range(300):
        fitted = 1 / (1 + np.exp(-inputs @ line))
        curvature = inputs.T * (fitted * (1 - fitted)) @ inputs + penalty
        line -= 0.25 * np.linalg.solve(
            curvature, inputs.T @ (fitted - labels) + penalty @ line
        )
    return lambda new: 1 / (1 + np.exp(-design(new) @ line))


def evaluate_policy(
    labels: np.ndarray,
    scores: np.ndarray,
    amounts: np.ndarray,
    review: float,
    block: float,
) -> dict:
    blocked = scores >= block
    reviewed = (scores >= review) & (scores < block)
    losses = labels * amounts
    captured = losses[blocked].sum() + 0.8 * losses[reviewed].sum()
    capture = captured / losses.sum() if losses.any() else 0.0
    return {
        "review_threshold": float(review),
        "block_threshold": float(block),
        "expected_cost": float(
            losses.sum()
            - captured
            + 5 * reviewed.sum()
            + 25 * (blocked & (labels == 0)).sum()
        ),
        "review_rate": float(reviewed.mean()),
        "block_rate": float(blocked.mean()),
        "fraud_dollar_capture": float(capture),
        "fraud_dollars_captured": float(captured),
        "feasible": bool(
            reviewed.mean() <= 0.05
            and blocked.mean() <= 0.01
            and round(capture, 9) >= 0.8
        ),
    }


def evaluate_threshold_grid(
    labels: np.ndarray, scores: np.ndarray, amounts: np.ndarray, quantiles=None
) -> list[dict]:
    quantiles = (
        np.quantile(scores, np.linspace(0.5, 0.999, 25))
        if quantiles is None
        else quantiles
    )
    candidates = np.unique(
        np.round([*quantiles, *np.linspace(0.01, 0.99, 25), 0.3, 0.75], 12)
    )
    return [
        evaluate_policy(labels, scores, amounts, *pair)
        for pair in combinations(candidates, 2)
    ]


def select_best_policy(pairs: list[dict]) -> dict:
    within_volume = [
        pair
        for pair in pairs
        if pair["review_rate"] <= 0.05 and pair["block_rate"] <= 0.01
    ]
    pool = [pair for pair in pairs if pair["feasible"]] or within_volume or pairs
    return min(
        pool,
        key=lambda it: (
            round(it["expected_cost"], 3),
            it["review_rate"],
            -round(it["fraud_dollar_capture"], 9),
        ),
    )


def expected_backtest(records: list[dict], model_name: str) -> dict:
    labels, scores, _ = columns(records, model_name, "calibration")
    fit = isotonic if labels.sum() >= 100 and len(set(clip(scores))) >= 10 else platt
    calibrator = fit(labels, scores)

    def calibrated(split_name: str) -> tuple[np.ndarray, ...]:
        labels, scores, amounts = columns(records, model_name, split_name)
        return labels, calibrator(scores).round(9), amounts

    chosen = select_best_policy(evaluate_threshold_grid(*calibrated("threshold")))
    labels, scores, amounts = calibrated("test")
    return {
        "model_name": model_name,
        "calibration_method": fit.__name__,
        "pr_auc": average_precision(labels, scores),
        "brier_score": float(np.mean((scores - labels) ** 2)),
        "expected_calibration_error": calibration_error(labels, scores),
        **evaluate_policy(
            labels,
            scores,
            amounts,
            chosen["review_threshold"],
            chosen["block_threshold"],
        ),
    }


def assert_rank_error(values, estimate: float, level: float, allowed: float) -> None:
    """A sketched quantile must lie within `allowed` of its rank, as a share of the values."""
    values = np.asarray(values)
    slack = allowed * len(values) + 1
    assert values.min() <= estimate <= values.max()
    assert (values < estimate).sum() <= level * len(values) + slack
    assert (values <= estimate).sum() >= level * len(values) - slack
