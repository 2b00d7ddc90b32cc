"""Tests for the compiled and search-based implementations of isotonic calibration."""

import math

import pytest
from pyspark.sql.functions import col

from tests.support import make_df, get_physical_plan, rows
from txnrisk.models import calibration


@pytest.mark.parametrize(
    "knots", [[0.4], [0.0, 1e-6, 0.1, 0.1, 0.7, 0.999999, 1.0], [0.05, 0.3, 0.9]]
)
def test_small_knot_sets_are_compiled_and_match_search_results(
    spark, monkeypatch, knots
):
    calibrator = calibration.Isotonic(knots, [(i + 1) / 9 for i in range(len(knots))])
    adjacent_floats = [
        math.nextafter(knot, direction) for knot in knots for direction in (-1, 2)
    ]
    scores = [
        None,
        math.nan,
        -math.inf,
        math.inf,
        *knots,
        *adjacent_floats,
        *(step / 37 for step in range(38)),
    ]
    scores_df = make_df(
        spark, [{"score": score} for score in scores], "score double"
    ).coalesce(1)
    compiled_df = scores_df.select(
        calibrator.probability(col("score")).alias("probability")
    )
    assert "lambda" not in get_physical_plan(compiled_df)
    monkeypatch.setattr(calibration, "MAX_COMPILED_KNOTS", 0)
    assert rows(compiled_df) == rows(
        scores_df.select(calibrator.probability(col("score")).alias("probability"))
    )
