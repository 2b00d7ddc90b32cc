import base64
import hashlib
import random
import re
from collections import Counter
from functools import cache
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.llm.texts import (
    documents,
    keeps_extra_columns,
    make_random_text,
    get_vocabulary_path,
)
from tests.support import rows
from txnrisk.llm import alignment, diagonal, queries
from txnrisk.llm.tokenizer_pair import TokenizerPair

VOCABULARY_PATHS = [get_vocabulary_path(name) for name in queries.ALIGNED_VOCABULARIES]
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "a",
    "  two  spaces ",
    "<|endoftext|> <s></s><unk> <0x41>",
    "low▁block",
    "a\0b\r\n\n c.\r",
]
EDGE_CASE_TEXTS += [
    "été à l'eau, 12.5",
    "日本語 한국어 😀 ﬁ",
    "ab" * 3000,
    "=" * 999,
    make_random_text(1, 40),
    make_random_text(1, 40),
]


@cache
def libraries():
    tokenizer_a = Tokenizer.from_file(VOCABULARY_PATHS[0])
    tokenizer_a.encode_special_tokens = True
    ranks = map(
        bytes.split,
        Path(get_vocabulary_path("byte_bpe_50k.tiktoken")).read_bytes().splitlines(),
    )
    return (
        tokenizer_a,
        {int(rank): base64.b64decode(token) for token, rank in ranks},
        SentencePieceProcessor(model_file=VOCABULARY_PATHS[1]),
    )


def reference_tokenize(text):
    """Tokenize the full text with both reference libraries and return a list of (token ID, bytes) for each."""
    tokenizer_a, a_bytes_by_id, tokenizer_b = libraries()

    def piece_to_bytes(piece):
        return (
            bytes.fromhex(piece[3:5])
            if re.fullmatch("<0x..>", piece)
            else piece.replace("▁", " ").encode()
        )

    tokenizations = [
        [
            (token_id, a_bytes_by_id[token_id])
            for token_id in tokenizer_a.encode(f" {text}", add_special_tokens=False).ids
        ],
        [
            (token_id, piece_to_bytes(tokenizer_b.id_to_piece(token_id)))
            for token_id in tokenizer_b.encode(text or "")
        ],
    ]
    is_lossless = text and all(
        b"".join(token_bytes for _, token_bytes in tokens) == f" {text}".encode()
        for tokens in tokenizations
    )
    return tokenizations if is_lossless else [[], []]


def aligned(text):
    """Return the expected token IDs, alignment groups and links, computed byte by byte."""
    tokenizations = reference_tokenize(text)
    byte_to_token = [
        [
            position
            for position, (_, token_bytes) in enumerate(tokens)
            for _ in token_bytes
        ]
        for tokens in tokenizations
    ]
    links = sorted(set(zip(*byte_to_token)))
    groups = []
    for a, b in links:
        if not groups or a not in groups[-1][0] and b not in groups[-1][1]:
            groups.append(({}, {}))
        groups[-1][0][a], groups[-1][1][b] = (
            tokenizations[0][a][0],
            tokenizations[1][b][0],
        )
    return (
        [[token_id for token_id, _ in tokens] for tokens in tokenizations],
        groups,
        links,
    )


def brute_force_alignments(ids, texts):
    alignments = list(map(aligned, texts))
    pairs_per_doc = [
        [(a_ids[a], b_ids[b]) for a, b in links]
        for (a_ids, b_ids), _, links in alignments
    ]
    counts = Counter(pair for doc_pairs in pairs_per_doc for pair in doc_pairs)
    max_counts = Counter()
    for (_, b), count in counts.items():
        max_counts[b] = max(max_counts[b], count)
    expected = []
    for doc_id, (token_ids, groups, links), doc_pairs in zip(
        ids, alignments, pairs_per_doc
    ):
        serialized = ";".join(
            "|".join(",".join(map(str, side.values())) for side in group)
            for group in groups
        )
        totals = sum(counts[pair] == max_counts[pair[1]] for pair in doc_pairs), sum(
            counts[pair] for pair in doc_pairs
        )
        digest = serialized and hashlib.sha256(serialized.encode()).hexdigest()
        expected.append(
            (doc_id, *map(len, (*token_ids, groups, links)), *totals, digest)
        )
    return sorted(expected, key=str)


@pytest.fixture(scope="module")
def aligner(spark):
    return alignment.TokenAligner(spark, *VOCABULARY_PATHS)


@pytest.mark.parametrize("shared", [0.0, 0.02, 0.5, 0.99, 1.0])
def test_run_skipping_finds_all_shared_boundaries_and_overlaps(shared):
    rng = np.random.default_rng(1)
    for size in (0, 1, 2, 40, 5000):
        boundary_side = np.where(rng.random(size) < shared, 2, rng.integers(0, 2, size))
        boundary_side[-1:] = 2
        end_offsets = [
            np.flatnonzero(boundary_side != other_side) + 1 for other_side in (1, 0)
        ]
        sides = diagonal.align(*end_offsets)
        assert all(
            (side.closes == (boundary_side[offsets - 1] == 2)).all()
            for side, offsets in zip(sides, end_offsets)
        )
        overlaps = sorted(
            set(
                zip(
                    *(
                        offsets.searchsorted(np.arange(size), side="right")
                        for offsets in end_offsets
                    )
                )
            )
        )
        assert list(zip(*(side.links() for side in sides))) == overlaps


def test_run_skipping_detects_groups_with_offsetting_sizes():
    a_ends, b_ends = (
        np.array(list(accumulate(sizes)))
        for sizes in ([1] * 7 + [2, 1, 1, 1], [1] * 7 + [1, 1, 2, 1])
    )
    assert [
        side.group_sizes().tolist()[7:] for side in diagonal.align(a_ends, b_ends)
    ] == [[1, 2, 1], [2, 1, 1]]


def test_per_word_encoding_matches_full_text_encoding():
    tokenizer_pair = TokenizerPair(
        (
            Path(VOCABULARY_PATHS[0]).read_text(encoding="utf-8"),
            Path(VOCABULARY_PATHS[1]).read_bytes(),
        )
    )
    rng = random.Random(0)
    fragments = [
        *" \n.,'",
        *" \n\r\t\x0b\x1c\x7f\x85\xa0   　àé한😀▁1s);",
        "the",
        "'ll",
        "<s>",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(14))) for _ in range(6000)]
    assert len(tokenizer_pair._cut(pa.array([b" One, two.\nThree"]))[0]) == 5
    for side, (ids, offsets) in enumerate(tokenizer_pair.encode(pa.array(texts))):
        for text, token_ids in zip(texts, np.split(ids, offsets[1:-1])):
            assert token_ids.tolist() == [
                token_id for token_id, _ in reference_tokenize(text)[side]
            ], repr(text)


def test_alignments_match_brute_force(spark, aligner):
    for row in rows(aligner.with_alignment(documents(spark, EDGE_CASE_TEXTS))):
        (a_ids, b_ids), groups, links = aligned(row["text"])
        actual = row["alignment"]
        assert (actual["a_ids"], actual["b_ids"]) == (
            a_ids,
            b_ids,
        ) and keeps_extra_columns(row)
        assert list(zip(actual["a_sizes"], actual["b_sizes"], strict=True)) == [
            (len(a), len(b)) for a, b in groups
        ]
        assert list(zip(actual["a_links"], actual["b_links"], strict=True)) == links


@pytest.mark.parametrize(
    "broadcast_pairs", [alignment.BROADCAST_PAIRS, -1], ids=["broadcast", "joined"]
)
def test_agreement_matches_brute_force_on_edge_cases_and_empty_input(
    spark, aligner, monkeypatch, broadcast_pairs
):
    monkeypatch.setattr(alignment, "BROADCAST_PAIRS", broadcast_pairs)
    monkeypatch.setattr(alignment, "_PIECE_BYTES", 1000)
    for texts in ([*EDGE_CASE_TEXTS, make_random_text(2, 30_000)], [None], []):
        ids = [None if i % 5 == 4 else i // 2 for i in range(len(texts))]
        summaries_df = aligner.summaries(documents(spark, texts, ids))
        actual_df = aligner.agreement(summaries_df, aligner.pair_counts(summaries_df))
        assert sorted(
            map(tuple, actual_df.collect()), key=str
        ) == brute_force_alignments(ids, texts)


def test_agreement_ignores_pairs_missing_from_reference_corpus(spark, aligner):
    counts_df = aligner.pair_counts(
        aligner.summaries(documents(spark, ["the the the"]))
    )
    (row,) = rows(
        aligner.agreement(aligner.summaries(documents(spark, ["a the 😀"])), counts_df)
    )
    assert (row["n_best"], row["count_sum"]) == (1, 3)


def test_query_matches_brute_force(spark, data_dir):
    ids, texts = zip(
        *queries.table(spark, data_dir, "documents").select("doc_id", "text").collect()
    )
    assert sorted(
        map(tuple, queries.token_alignments(spark, data_dir).collect()), key=str
    ) == brute_force_alignments(ids, texts)
