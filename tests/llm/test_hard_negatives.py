import math
import random

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import expr, lit

from tests.support import assert_same_table, make_df, run_sql
from txnrisk.errors import SettingsError
from txnrisk.llm import hard_negatives, queries, queries_sql
from txnrisk.llm.threshold_join import BANDS, PrefixIndex, threshold_join

CONFLICTING_COLUMNS = dict.fromkeys(
    "vector windows window is_anchor tile lane block score rank".split(), 1
)


def make_embeddings_df(spark, rows):
    records = [
        {"vec_id": vec_id, "label": label, "embedding": embedding}
        for vec_id, label, embedding in rows
    ]
    df = make_df(
        spark, records, "vec_id long, label int, embedding array<double>"
    ).repartition(3)
    return df.withColumns(
        {name: lit(value) for name, value in CONFLICTING_COLUMNS.items()}
    )


def collect_mined_triples(spark, rows, is_anchor="true", **options):
    vectors_df = hard_negatives.quantize_embeddings(make_embeddings_df(spark, rows))
    return sorted(
        map(
            tuple,
            hard_negatives.mine_triples(
                vectors_df, expr(is_anchor), **options
            ).collect(),
        )
    )


def brute_force_triples(rows, every=1):
    quantized = [
        (vec_id, [math.floor(256 * x) for x in embedding], label)
        for vec_id, label, embedding in rows
    ]
    anchors = {
        vec_id: vector_and_label
        for vec_id, *vector_and_label in sorted(quantized, reverse=True)
        if vec_id % every == 0
    }
    triples = []
    for anchor_id, (anchor, anchor_label) in anchors.items():
        ranked = sorted(
            (-sum(a * b for a, b in zip(anchor, vector)), vec_id, label)
            for vec_id, vector, label in quantized
        )
        for negated_score, positive_id, _ in [
            row for row in ranked if row[2] == anchor_label and row[1] != anchor_id
        ][:5]:
            negatives = [
                row
                for row in ranked
                if row[2] != anchor_label
                and 50 * -negated_score <= 100 * -row[0] <= 95 * -negated_score
            ]
            triples += [
                (
                    anchor_id,
                    positive_id,
                    rank,
                    negative[1],
                    -negated_score,
                    -negative[0],
                )
                for rank, negative in enumerate(negatives[:3], 1)
            ]
    return sorted(triples)


@pytest.mark.parametrize("density", [0.1, 1.0])
def test_threshold_join_returns_only_and_all_pairs_meeting_threshold(density):
    rng = np.random.default_rng(0)
    vectors = (
        rng.integers(-40, 40, (300, 21)) * (rng.random((300, 21)) < density)
    ).astype(float)
    scores = vectors[:40] @ vectors.T
    for thresholds in (
        np.sort(scores)[:, -1],
        np.sort(scores)[:, -20],
        np.zeros(40),
        rng.integers(-99, 3000, 40),
    ):
        actual = sorted(
            row
            for matches in threshold_join(vectors[:40], thresholds, vectors)
            for row in zip(*matches)
        )
        assert actual == [
            (*pair, scores[pair])
            for pair in zip(*np.nonzero(scores >= thresholds[:, None]))
        ]


def test_higher_thresholds_prune_more_dimensions_from_index():
    vectors = np.floor(32 * np.random.default_rng(0).normal(size=(200, 64)))
    posting_counts = [
        sum(len(rows) for rows, _ in PrefixIndex(vectors, threshold).lists)
        for threshold in (0, 128, 220, 999)
    ]
    assert (
        posting_counts[0]
        == 200 * BANDS
        > 1.1 * posting_counts[1]
        > 2 * posting_counts[2]
        > posting_counts[3]
        == 0
    )


@pytest.mark.parametrize(
    "spread", [0.006, 1.0, 2e6], ids=["many_ties", "ordinary", "beyond_doubles"]
)
def test_triples_match_brute_force_on_edge_cases(spark, monkeypatch, spread):
    monkeypatch.setattr(hard_negatives, "_ROWS_PER_INDEX", 16)
    rng = random.Random(2)
    valid_rows = [
        (n, rng.choice([0, 0, 1, 2]), [rng.uniform(-spread, spread) for _ in range(6)])
        for n in range(-5, 120)
    ]
    valid_rows += [(n, n % 3, valid_rows[3][2]) for n in range(400, 460)]
    valid_rows += [
        (200, 0, []),
        (201, 1, [0.0] * 6),
        (202, 9, [spread]),
        (203, 2, [spread] * 9),
    ]
    valid_rows += [valid_rows[9], (7, 0, valid_rows[0][2])]
    invalid_rows = [
        (300, 0, None),
        (301, 0, [1.0, None]),
        (302, 1, [math.nan]),
        (303, None, [1.0]),
        (None, 1, [1.0]),
    ]
    assert (
        collect_mined_triples(spark, valid_rows + invalid_rows, tile_values=700)
        == brute_force_triples(valid_rows)
        != []
    )


def test_score_window_bounds_are_inclusive(spark):
    scores = {
        1: (0, 100),
        2: (1, 96),
        3: (1, 95),
        4: (1, 50),
        5: (1, 49),
        6: (0, -100),
        7: (1, -70),
    }
    rows = [
        (0, 0, [1 / 256]),
        *((vec_id, label, [score / 256]) for vec_id, (label, score) in scores.items()),
    ]
    assert collect_mined_triples(spark, rows, "vec_id = 0") == [
        (0, 1, 1, 3, 100, 95),
        (0, 1, 2, 4, 100, 50),
    ]


def test_empty_input_or_single_label_yields_no_triples(spark):
    assert (
        collect_mined_triples(spark, [])
        == collect_mined_triples(spark, [(0, 1, [1.0]), (1, 1, [0.9])])
        == []
    )


def test_int64_overflow_raises_only_for_positive_scores(spark):
    rows = [
        (0, 0, [1.0]),
        (1, 0, [1.0]),
        (2, 1, [0.9]),
        (3, 1, [1e30]),
        (4, 0, [-1e30]),
    ]
    assert (
        collect_mined_triples(spark, rows, "vec_id = 0")
        == brute_force_triples(rows, every=50)
        != []
    )
    with pytest.raises(PySparkException, match="does not fit 64 bits"):
        collect_mined_triples(spark, [*rows, (5, 0, [1.2e30])], "vec_id = 0")
    with pytest.raises(SettingsError):
        collect_mined_triples(spark, rows, percents=(95, 50))


def test_query_matches_brute_force_and_sql(spark, data_dir):
    actual = queries.hard_negative_triples(spark, data_dir).toArrow()
    rows = [
        (
            row.vec_id,
            (row.label + 1) % 10 if row.vec_id % 7 == 0 else row.label,
            row.embedding,
        )
        for row in queries.table(spark, data_dir, "embeddings").dropna().collect()
        if all(x is not None and math.isfinite(x) for x in row.embedding)
    ]
    assert (
        sorted(tuple(row.values()) for row in actual.to_pylist())
        == brute_force_triples(rows, every=50)
        != []
    )
    assert_same_table(actual, run_sql(data_dir, queries_sql.HARD_NEGATIVE_TRIPLES))
