import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest

from tests.llm.texts import documents, keeps_extra_columns, make_random_text
from tests.support import collect_by_key, rows
from txnrisk.llm import queries
from txnrisk.llm.arrays import lengths_to_offsets
from txnrisk.llm.repeats import remove_repeated_spans
from txnrisk.llm.suffix_array import build_suffix_arrays


def brute_force_remove_repeats(texts, window):
    """Map each text to its retained bytes and removed spans."""
    encoded = [(text or "").encode() for text in texts]
    window_counts = Counter(
        hash(data[i : i + window])
        for data in encoded
        for i in range(len(data) - window + 1)
    )
    results = {}
    for text, data in zip(texts, encoded):
        removed_mask = bytearray(len(data))
        for i in range(len(data) - window + 1):
            if window_counts[hash(data[i : i + window])] > 1:
                removed_mask[i : i + window] = b"\1" * window
        retained_bytes = bytes(
            byte for byte, is_removed in zip(data, removed_mask) if not is_removed
        )
        results[text] = retained_bytes, [
            match.span() for match in re.finditer(b"\1+", removed_mask)
        ]
    return results


def test_suffix_arrays_match_sorted_suffixes():
    rng = random.Random(0)
    texts = [
        b"",
        b"a",
        b"banana",
        b"a" * 300,
        b"ab" * 150,
        b"\0\0\xff\0",
        b"",
        bytes(range(255, -1, -1)),
        make_random_text(1, 400).encode(),
    ]
    texts += [
        bytes(rng.choices(b"\0ab"[: rng.randint(1, 3)], k=rng.randint(0, 90)))
        for _ in range(600)
    ]
    offsets = lengths_to_offsets([len(text) for text in texts])
    suffix_arrays = build_suffix_arrays(
        np.frombuffer(b"".join(texts), np.uint8), offsets
    )
    for text, start in zip(texts, offsets):
        assert (suffix_arrays[start : start + len(text)] - start).tolist() == sorted(
            range(len(text)), key=lambda i: text[i:]
        )


@pytest.mark.parametrize(
    ("window", "bucket_bytes"), [(200, 16_384), (200, 600), (12, 200)]
)
def test_span_removal_matches_brute_force(spark, window, bucket_bytes):
    rng = random.Random(3)
    shared_passage = make_random_text(0, 90)
    texts = [
        f"{make_random_text(n, 30)} é {shared_passage[rng.randrange(99) : rng.randrange(200, 430)]} {make_random_text(-n, 9, 77)}"
        for n in range(1, 40)
    ]
    base_text = make_random_text(50, 200)
    texts += [
        None,
        "",
        "short",
        "short",
        "q" * window,
        "r" * (window + 1),
        "xyz" * 400,
        f"{base_text[:300]}|{base_text[:300]}",
    ]
    texts += [
        f"<{base_text[400:][:window]}>",
        f"[{base_text[400:][:window]}]",
        f"<{base_text[700:][: window - 1]}>",
        base_text[700:][: window - 1],
    ]
    texts += [
        make_random_text(60, 60_000) + shared_passage,
        *["😀" * 10 + make_random_text(61, 70)] * 3,
    ]
    ids = [*range(len(texts) - 5), None, None, 7, 7, 7]
    expected = brute_force_remove_repeats(texts, window)
    actual = rows(
        remove_repeated_spans(documents(spark, texts, ids), window, bucket_bytes)
    )
    assert Counter(row["text"] for row in actual) == Counter(texts)
    for row in actual:
        assert (
            row["kept"],
            [(span["start"], span["end"]) for span in row["removed_spans"]],
        ) == expected[row["text"]]
        assert keeps_extra_columns(row)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_spans(documents(spark, [])).isEmpty()


def test_query_matches_brute_force(spark, data_dir):
    docs = rows(queries.table(spark, data_dir, "documents"))
    expected = brute_force_remove_repeats([row["text"] for row in docs], 200)
    actual = collect_by_key(queries.repeated_passages(spark, data_dir), "doc_id")
    for row in docs:
        (retained_bytes, spans), num_bytes = expected[row["text"]], len(
            (row["text"] or "").encode()
        )
        assert list(actual[row["doc_id"]].values())[1:] == [
            num_bytes,
            num_bytes - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        ]
