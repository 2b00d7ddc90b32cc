import random
from itertools import combinations

import numpy as np
import pytest

from tests.llm.texts import documents, keeps_extra_columns, make_random_text
from tests.support import rows
from txnrisk.errors import SettingsError
from txnrisk.llm import queries
from txnrisk.llm.components import connected_components
from txnrisk.llm.near_duplicates import JaccardJoin
from txnrisk.llm.signature_tree import SignatureTree


def shingles(text, width=5):
    words = (text or "").encode().lower().split()
    return frozenset(
        tuple(words[i : i + width])
        for i in range(max(len(words) - width, 0) + 1)
        if words
    )


def links(shingle_sets, threshold_percent=75):
    return {
        (a, b)
        for (a, set_a), (b, set_b) in combinations(shingle_sets.items(), 2)
        if (overlap := len(set_a & set_b))
        and 100 * overlap >= threshold_percent * (len(set_a) + len(set_b) - overlap)
    }


def components(shingle_sets):
    component_ids = {doc_id: doc_id for doc_id in shingle_sets}
    for a, b in links(shingle_sets):
        low, high = sorted((component_ids[a], component_ids[b]))
        component_ids = {
            doc_id: low if component == high else component
            for doc_id, component in component_ids.items()
        }
    return sorted(
        (doc_id, len(shingle_set), component_ids[doc_id])
        for doc_id, shingle_set in shingle_sets.items()
    )


def apply_random_edits(rng, text, num_edits):
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = make_random_text(
            rng.randrange(10**6), rng.randint(0, 2)
        )
    return " ".join(words)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(4)
    boilerplate = make_random_text(0, 40)
    edit_chain = [make_random_text(1, 120)]
    for _ in range(25):
        edit_chain.append(apply_random_edits(rng, edit_chain[-1], 2))
    variants = [
        apply_random_edits(rng, make_random_text(seed, size), rng.randint(0, 3))
        for seed, size in ((2, 100), (3, 25), (4, 9)) * 40
    ]
    templated = [
        f"{boilerplate} {make_random_text(seed, seed % 16)}" for seed in range(100, 140)
    ]
    threshold_cases = [
        make_random_text(5, 7),
        make_random_text(5, 8),
        make_random_text(6, 34),
        make_random_text(6, 44),
        make_random_text(7, 33),
        make_random_text(7, 44),
    ]
    edge_cases = [
        None,
        None,
        "",
        " \n",
        "One\ttwo",
        "one TWO",
        "Été",
        "été",
        "a b",
        "a b",
        make_random_text(8, 30_000),
        make_random_text(8, 24_000),
    ]
    return edit_chain + variants + templated + threshold_cases + edge_cases


def test_signature_tree_pairs_match_brute_force():
    rng = np.random.default_rng(0)
    base_sets = [
        rng.choice(3000, rng.integers(1, 25), replace=False) for _ in range(150)
    ]
    shingle_sets = [
        np.unique([*base[rng.random(len(base)) > 0.07], base[0]])
        for base in base_sets * 4
    ]
    expected = links(
        {i: set(shingle_set.tolist()) for i, shingle_set in enumerate(shingle_sets)}
    )
    assert {
        tuple(sorted(pair[:2])) for pair in SignatureTree(shingle_sets, 75).pairs()
    } == expected
    cross_pairs = SignatureTree(shingle_sets, 75, sides=np.arange(600) // 300).pairs()
    assert {tuple(sorted(pair[:2])) for pair in cross_pairs} == {
        (a, b) for a, b in expected if a < 300 <= b
    }


@pytest.mark.parametrize(
    "tile_shingles", [500_000, 1500], ids=["whole_cells", "tiled_cells"]
)
def test_components_and_pairs_match_brute_force(spark, texts, tile_shingles):
    shingle_sets = {doc_id: shingles(text) for doc_id, text in enumerate(texts)}
    join = JaccardJoin(documents(spark, texts), tile_shingles=tile_shingles)
    assert sorted(map(tuple, join.components().collect())) == components(shingle_sets)
    representative_ids = sorted(
        {
            shingle_set: doc_id
            for doc_id, shingle_set in reversed(shingle_sets.items())
        }.values()
    )
    assert sorted(row[:2] for row in join.pairs().collect()) == sorted(
        links({doc_id: shingle_sets[doc_id] for doc_id in representative_ids})
    )


@pytest.mark.parametrize("percent", [51, 90])
def test_finds_all_pairs_of_small_sets_at_custom_thresholds(spark, percent):
    distinct_texts = list(
        {
            shingles(text, 1): text
            for text in (
                make_random_text(seed, 1 + seed % 30, 14) for seed in range(250)
            )
        }.values()
    )
    pairs_df = JaccardJoin(
        documents(spark, distinct_texts), width=1, percent=percent
    ).pairs()
    assert {row[:2] for row in pairs_df.collect()} == links(
        {doc_id: shingles(text, 1) for doc_id, text in enumerate(distinct_texts)},
        percent,
    )


@pytest.fixture
def moved_texts(monkeypatch):
    """Record the number of texts shuffled to each tile search."""
    counts, original_search = [], JaccardJoin._search

    def search_spy(join, assigned_df, *args):
        counts.append(assigned_df.count())
        return original_search(join, assigned_df, *args)

    monkeypatch.setattr(JaccardJoin, "_search", search_spy)
    return counts


def make_boilerplate_texts(count):
    return [
        f"{make_random_text(0, 140)} {make_random_text(seed, 40, vocabulary=10**6)}"
        for seed in range(1, count + 1)
    ]


def test_boilerplate_below_threshold_causes_minimal_shuffle(spark, moved_texts):
    components_df = JaccardJoin(
        documents(spark, make_boilerplate_texts(1000)), tile_shingles=20_000
    ).components()
    assert all(row["doc_id"] == row["component_id"] for row in rows(components_df))
    assert sum(moved_texts) <= 10


def test_shuffle_is_bounded_when_texts_connect_only_through_a_boilerplate_document(
    spark, moved_texts
):
    components_df = JaccardJoin(
        documents(spark, [*make_boilerplate_texts(1000), make_random_text(0, 140)]),
        tile_shingles=20_000,
    ).components()
    assert {row["component_id"] for row in rows(components_df)} == {0}
    assert sum(moved_texts) <= 4 * 1000


def test_finds_all_pairs_among_texts_with_shared_passages(spark):
    rng = random.Random(7)
    passages = [make_random_text(seed, 10 + 9 * seed) for seed in range(6)]
    mixed_texts = (
        " ".join(
            [
                *rng.sample(passages, rng.randint(1, 3)),
                make_random_text(rng.randrange(100, 160), rng.randint(0, 20)),
            ]
        )
        for _ in range(400)
    )
    texts = list({shingles(text): text for text in mixed_texts}.values())
    shingle_sets = dict(enumerate(map(shingles, texts)))
    join = JaccardJoin(documents(spark, texts), tile_shingles=4000)
    assert sorted(row[:2] for row in join.pairs().collect()) == sorted(
        links(shingle_sets)
    )
    assert sorted(map(tuple, join.components().collect())) == components(shingle_sets)


def test_deduplication_handles_null_and_duplicate_ids_without_broadcast(
    spark, monkeypatch
):
    monkeypatch.setattr("txnrisk.llm.frames.BROADCAST_BYTES", -1)
    first, second, third = (make_random_text(seed, 80) for seed in range(3))
    docs = documents(
        spark,
        [first, f"{first} x", first, second, second, third, None, ""],
        [None, 4, 9, 4, 4, None, 1, 2],
    )
    deduplicated_rows = rows(JaccardJoin(docs).deduplicated())
    assert len(deduplicated_rows) == 5 and all(
        map(keeps_extra_columns, deduplicated_rows)
    )
    assert {(row["doc_id"], row["text"]) for row in deduplicated_rows} == {
        (4, f"{first} x"),
        (4, second),
        (None, third),
        (1, None),
        (2, ""),
    }


def test_handles_empty_input_and_rejects_low_threshold(spark):
    assert JaccardJoin(documents(spark, [])).components().isEmpty()
    with pytest.raises(SettingsError):
        JaccardJoin(documents(spark, []), percent=50)


def test_connected_components_handles_long_paths(spark):
    edges = (
        spark.range(300)
        .filter("id <> 100")
        .selectExpr("xxhash64(id) AS first", "xxhash64(id + 1) AS second")
    )
    assert sorted(
        row[1]
        for row in connected_components(edges).groupBy("component").count().collect()
    ) == [101, 200]


def test_query_matches_brute_force(spark, data_dir):
    docs = rows(queries.table(spark, data_dir, "documents"))
    shingle_sets = {
        row["doc_id"]: frozenset(map(hash, shingles(row["text"]))) for row in docs
    }
    assert sorted(
        map(tuple, queries.near_duplicate_groups(spark, data_dir).collect())
    ) == components(shingle_sets)
