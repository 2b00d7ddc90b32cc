import random
from itertools import combinations

import numpy as np
import pytest
import xxhash
from pyspark.sql.functions import col

from tests.llm.texts import documents, keeps_extra_columns, make_random_text
from tests.support import make_df, rows
from txnrisk.llm import hamming, queries
from txnrisk.llm.simhash import SimHashJoin, fingerprint


def simhash(text):
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes >> bit & 1) > len(hashes)
    )


def find_fingerprint_components(fingerprints, edges):
    """Map each fingerprint to the set of fingerprints in its connected component."""
    components = {fp: frozenset([fp]) for fp in fingerprints}
    for src, dst in edges:
        components |= dict.fromkeys(
            components[src] | components[dst], components[src] | components[dst]
        )
    return components


def close(fingerprints, radius):
    return [
        (a, b)
        for a, b in combinations(sorted(set(fingerprints)), 2)
        if ((a ^ b) % 2**64).bit_count() <= radius
    ]


def brute_force_simhash_groups(ids, texts):
    fingerprints = list(map(simhash, texts))
    components = find_fingerprint_components(fingerprints, close(fingerprints, 3))
    docs_with_ids = [
        (doc_id, fp) for doc_id, fp in zip(ids, fingerprints) if doc_id is not None
    ]
    min_doc_ids = {
        component: min(
            (doc_id for doc_id, fp in docs_with_ids if fp in component), default=None
        )
        for component in set(components.values())
    }
    return [
        (doc_id, fp, min_doc_ids[components[fp]])
        for doc_id, fp in zip(ids, fingerprints)
    ]


def test_fingerprints_match_brute_force(spark):
    texts = [
        None,
        "",
        " \t\n",
        "One",
        "one  TWO",
        "a b c",
        "a b c d",
        "É é\x0bx\x0cy\r\nz\xa0w\x1cv",
        "a " * 999,
    ]
    texts += [make_random_text(1, 300_000), "a\0b c"]
    fingerprints_df = documents(spark, texts).select("doc_id", fingerprint(col("text")))
    assert {doc_id: fp % 2**64 for doc_id, fp in fingerprints_df.collect()} == dict(
        enumerate(map(simhash, texts))
    )


@pytest.mark.parametrize("radius", [0, 3, 6])
def test_tiling_finds_all_pairs_in_skewed_buckets(spark, monkeypatch, radius):
    for name, size in {"BUCKET_SIZE": 20, "PART_SIZE": 40, "TILE_SIZE": 8}.items():
        monkeypatch.setattr(hamming, name, size)
    rng, fingerprints = random.Random(radius), [
        0,
        2**64 - 1,
        2**63,
        0x5A5A_1234_F0F0_9876,
    ]
    while len(fingerprints) < 900:
        base_fp = rng.choice(
            [fingerprints[3], rng.choice(fingerprints), rng.getrandbits(64)]
        )
        fingerprints.append(
            base_fp ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
        )
    fingerprints = {(fp + 2**63) % 2**64 - 2**63 for fp in fingerprints}
    fingerprints_df = make_df(
        spark, [{"fingerprint": fp} for fp in fingerprints], "fingerprint long"
    )
    expected = close(fingerprints, radius)
    assert (
        sorted(
            row[:2]
            for row in hamming.find_close_pairs(fingerprints_df, radius).collect()
        )
        == expected
    )
    assert find_fingerprint_components(
        fingerprints, hamming.find_spanning_edges(fingerprints_df, radius).collect()
    ) == find_fingerprint_components(fingerprints, expected)


def test_prunes_tile_pairs_when_popcount_difference_exceeds_radius(monkeypatch):
    monkeypatch.setattr(hamming, "TILE_SIZE", 1)
    fingerprints = np.array([2**popcount - 1 for popcount in (20, 1, 4, 8)], np.uint64)
    assert [
        (a.item(), b.item())
        for a, b in hamming.iter_candidate_tile_pairs(fingerprints, None, 3)
        if a is not b
    ] == [(1, 15)]


@pytest.mark.parametrize("count", [1, 10**6, 10**10, 10**12])
def test_at_least_one_blocking_key_is_unchanged_by_any_three_bit_flips(count):
    masks = hamming._block_masks(count, 3)
    assert (
        len(masks) <= 20
        and count / 2 ** min((mask % 2**64).bit_count() for mask in masks)
        < 4 * hamming.BUCKET_SIZE
    )
    assert all(
        any(not mask & sum(bits) for mask in masks)
        for bits in combinations([1 << n for n in range(64)], 3)
    )


def test_components_and_deduplication_match_brute_force_on_edge_cases(spark):
    base_words = make_random_text(1, 1500).split()
    texts = [
        " ".join(base_words[:-num_dropped]) for num_dropped in range(1, 120, 4)
    ] + [make_random_text(2, 50)] * 40
    texts += [make_random_text(seed, 30) for seed in range(3, 40)]
    texts += [
        None,
        "",
        "\n",
        "only without an id",
        texts[0],
        texts[-1],
        "another text of a used id",
    ]
    ids = [*range(500, 500 - len(texts) + 4, -1), None, None, 394, 500]
    join = SimHashJoin(documents(spark, texts, ids))
    expected = brute_force_simhash_groups(ids, texts)
    actual = [
        (doc_id, fp % 2**64, component)
        for doc_id, fp, component in join.components().collect()
    ]
    assert sorted(actual, key=str) == sorted(expected, key=str)
    assert join.pairs().count() == len(close([row[1] for row in expected], 3)) > 10

    deduplicated_rows = rows(join.deduplicated())
    representatives = [
        (doc_id, text)
        for text, (doc_id, _, component) in zip(texts, expected)
        if doc_id == component
    ]
    assert sorted(
        ((row["doc_id"], row["text"]) for row in deduplicated_rows), key=str
    ) == sorted(representatives, key=str)
    assert all(map(keeps_extra_columns, deduplicated_rows))


def test_empty_input_returns_no_rows(spark):
    join = SimHashJoin(documents(spark, []))
    assert (
        join.components().isEmpty()
        and join.pairs().isEmpty()
        and join.deduplicated().isEmpty()
    )


def test_query_matches_brute_force(spark, data_dir):
    ids, texts = zip(
        *queries.table(spark, data_dir, "documents").select("doc_id", "text").collect()
    )
    expected = [
        (doc_id, f"{fp:016x}", component)
        for doc_id, fp, component in brute_force_simhash_groups(ids, texts)
    ]
    assert sorted(
        map(tuple, queries.simhash_groups(spark, data_dir).collect())
    ) == sorted(expected)
