import math

import numpy as np
import pytest

from tests.llm.texts import (
    documents,
    keeps_extra_columns,
    make_random_text,
    uses_python_worker,
)
from tests.support import make_df, collect_by_key, rows
from txnrisk.llm import quality, queries, trees


def labels(spark, label_pairs):
    return make_df(
        spark,
        [{"doc_id": doc_id, "quality": label} for doc_id, label in label_pairs],
        "doc_id long, quality int",
    )


def test_text_statistics_match_hand_computed_values(spark):
    stats = (
        documents(spark, ["Go go go now!\n## 42"])
        .select(quality.text_statistics())
        .first()[0]
    )
    assert stats.log_words == pytest.approx(math.log(7))
    assert (stats.distinct_word_share, stats.doubled_word_share) == pytest.approx(
        (5 / 6, 1 / 6)
    )
    assert (
        stats.capital_share,
        stats.digit_share,
        stats.symbol_share,
    ) == pytest.approx((1 / 19, 2 / 19, 2 / 19))
    assert stats.finished_line_share == 0.5


def test_lasso_weights_satisfy_optimality_conditions():
    rng = np.random.default_rng(0)
    features = rng.random((2000, 12)) < 0.4
    targets = (
        rng.random(2000) < trees.sigmoid(3.0 * features[:, 0] - 2.0 * features[:, 1])
    ).astype(float)
    intercept, weights = trees.fit_lasso_logistic(features, targets, penalty=0.02)
    gradient = (
        features.T @ (targets - trees.sigmoid(intercept + features @ weights)) / 2000
    )
    assert np.flatnonzero(weights).tolist() == [0, 1]
    assert (
        gradient[:2] == pytest.approx([0.02, -0.02], abs=1e-4)
        and np.abs(gradient[2:]).max() < 0.02
    )


def test_compiled_rules_are_sparse_and_match_reference_scores(spark):
    # Corrupt every third text to create low-quality examples.
    texts = [
        (
            make_random_text(n, 20 + n).replace(" ", "$$ ")
            if n % 3 == 0
            else make_random_text(n, 20 + n)
        )
        for n in range(90)
    ]
    docs = documents(
        spark,
        [*texts, texts[1], None, "", make_random_text(5, 100_000)],
        [*range(90), 1, None, 91, 92],
    )
    label_pairs = [(n, int(n % 3 > 0)) for n in range(60)] + [
        (1, 1),
        (None, 0),
        (61, None),
        (999, 0),
    ]
    ensemble = quality.fit_rules(docs, labels(spark, label_pairs))
    assert 0 < len(ensemble.rules) <= 5

    scored_df = quality.with_quality(docs, ensemble).withColumn(
        "measured", quality.text_statistics()
    )
    assert not uses_python_worker(scored_df)
    for row in rows(scored_df):
        features = list(row["measured"].values())
        matched_rules = [
            rule
            for rule in ensemble.rules
            if all(
                (features[i] > threshold) == is_above
                for i, is_above, threshold in rule.conditions
            )
        ]
        assert row["quality_score"] == pytest.approx(
            trees.sigmoid(
                ensemble.intercept + sum(rule.weight for rule in matched_rules)
            )
        )
        assert row["doc_id"] not in range(60, 90) or (row["quality_score"] > 0.5) == (
            row["doc_id"] % 3 > 0
        )
        assert keeps_extra_columns(row)


def test_score_falls_back_to_smoothed_prior_on_degenerate_training_data(spark):
    docs = documents(spark, ["same", "same"])
    for label_pairs, expected in (
        ([], 0.5),
        ([(0, 1), (1, 1)], 0.75),
        ([(0, 1), (1, 0)], 0.5),
    ):
        scored_df = quality.with_quality(
            docs, quality.fit_rules(docs, labels(spark, label_pairs))
        )
        assert [row["quality_score"] for row in rows(scored_df)] == pytest.approx(
            [expected] * 2
        )
    empty_df = documents(spark, [])
    assert quality.with_quality(
        empty_df, quality.fit_rules(empty_df, labels(spark, [(0, 1)]))
    ).isEmpty()


def test_query_is_accurate_on_held_out_labels(spark, data_dir):
    scores = collect_by_key(queries.quality_scores(spark, data_dir), "doc_id")
    labeled_rows = rows(
        queries.table(spark, data_dir, "labels").dropna(subset="quality")
    )
    correct = [
        scores[row["doc_id"]]["predicted"] == row["quality"]
        for row in labeled_rows
        if scores[row["doc_id"]]["held_out"]
    ]
    assert sum(correct) >= 0.95 * len(correct) > 0
