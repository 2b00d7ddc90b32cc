import hashlib
import random
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken

from tests.llm.texts import (
    documents,
    keeps_extra_columns,
    make_random_text,
    get_vocabulary_path,
)
from tests.support import make_df, collect_by_key, rows
from txnrisk.errors import SettingsError
from txnrisk.llm import byte_bpe, queries
from txnrisk.llm.pieces import PreTokenizer
from txnrisk.llm.transducer import MergeTransducer, Utf8StreamDecoder


@pytest.fixture(scope="module")
def vocabulary():
    return byte_bpe.read_vocabulary(get_vocabulary_path("byte_bpe_multi_50k.tiktoken"))


def make_tiktoken_encoding(ranks):
    return tiktoken.Encoding(
        "test", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.mark.parametrize("seed", range(8))
def test_transducer_matches_tiktoken_on_random_vocabularies(seed):
    rng = random.Random(seed)
    multibyte_tokens = [
        bytes(token) for size in (2, 3, 4, 5) for token in product(b"ab", repeat=size)
    ]
    tokens = [bytes((byte,)) for byte in range(256)] + rng.sample(multibyte_tokens, 36)
    ranks = {token: rank for rank, token in enumerate(tokens)}
    transducer = MergeTransducer(ranks, max_arcs=rng.choice((7, 10_000)))
    reference = make_tiktoken_encoding(ranks)
    texts = [
        "".join(rng.choices("ab", k=rng.randint(1, max_length)))
        for max_length in [30] * 400 + [100] * 20
    ]
    batch_ids = transducer.encode_all(pa.array(texts, pa.large_binary())).to_pylist()
    for text, ids in zip(texts, batch_ids, strict=True):
        assert np.frombuffer(ids, "<i4").tolist() == reference.encode_ordinary(text)
        assert transducer.encode(text.encode()) == ids


@pytest.mark.parametrize(
    "pattern", [byte_bpe.SPLIT_PATTERN, r"(\p{L})+|\p{N}{1,3}|\s*"]
)
def test_pre_tokenizer_matches_regex_finditer(pattern):
    rng = random.Random(0)
    pre_tokenizer = PreTokenizer(pattern)
    fragments = [
        *"'''   stmdrvelS1½.é漢😀\0\n\t\x1c\x85\xa0\u2003\ufeff",
        "'re",
        "'ve",
        "'ll",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(9))) for _ in range(30_000)]
    for batch in (texts, [], [""], ["", "a'"], ["a's"], ["we'l", "l"], [" ", "a"]):
        pieces, offsets = pre_tokenizer.split(pa.array(["sliced off", *batch])[1:])
        pieces = pieces.cast(pa.string()).to_pylist()
        expected = [
            [match[0] for match in regex.finditer(pattern, text) if match[0]]
            for text in batch
        ]
        assert [
            pieces[start:end] for start, end in zip(offsets, offsets[1:])
        ] == expected


def test_streaming_utf8_decode_matches_one_shot_decode():
    rng = random.Random(0)
    fragments = [
        b"a",
        *(char.encode() for char in "é€😀"),
        b"\x80",
        b"\xe0",
        b"\xed\xa0",
        b"\xf0\x9f",
        b"\xf4\x90",
        b"\xff",
    ]
    for _ in range(2000):
        data, decoder, chunk_size = (
            b"".join(rng.choices(fragments, k=6)),
            Utf8StreamDecoder(),
            rng.randint(1, 5),
        )
        text = (
            "".join(
                decoder.feed(data[start : start + chunk_size])
                for start in range(0, len(data), chunk_size)
            )
            + decoder.close()
        )
        assert text == data.decode(errors="replace")


def test_stream_emits_multi_token_character_on_its_last_token(vocabulary):
    ids = [[vocabulary.ranks[bytes((byte,))]] for byte in "a😀".encode()]
    assert list(
        byte_bpe.BpeCodec(vocabulary.pattern, vocabulary.ranks).stream(ids)
    ) == ["a", "", "", "", "😀", ""]


def test_edge_case_texts_match_tiktoken_and_round_trip(spark, vocabulary):
    rng = random.Random(1)
    texts = [
        None,
        "",
        " ",
        "it's  I'LL\n\n\tgo  \x1c\x85 42½",
        "漢字かな 😀\0 é Привет",
        "a" * 20_000,
        make_random_text(0, 60_000),
    ]
    texts += [
        "".join(
            chr(rng.randrange(0xD800)) + rng.choice(["", " ", "a", "1"])
            for _ in range(200)
        )
        for _ in range(20)
    ]
    encoded_df = byte_bpe.with_token_ids(
        documents(spark, texts * 2, [None, 1] * len(texts)), vocabulary
    )
    actual = rows(byte_bpe.with_decoded_text(encoded_df, vocabulary))
    reference = make_tiktoken_encoding(vocabulary.ranks)
    assert len(actual) == 2 * len(texts)
    for row in actual:
        assert row["token_ids"] == reference.encode_ordinary(row["text"] or "")
        assert row["decoded"] == (row["text"] or "") and keeps_extra_columns(row)


def test_handles_unknown_ids_and_empty_input_and_rejects_incomplete_vocabulary(
    spark, vocabulary
):
    token_id_lists = [
        None,
        [],
        [vocabulary.ranks[b"a"], -5, None, 10**9, vocabulary.ranks[b"\xe2"]],
    ]
    decoded_df = byte_bpe.with_decoded_text(
        make_df(
            spark,
            [{"token_ids": ids} for ids in token_id_lists],
            "token_ids array<int>",
        ),
        vocabulary,
    )
    assert [row["decoded"] for row in rows(decoded_df)] == [None, "", "a" + "�" * 4]
    assert byte_bpe.with_round_trip(documents(spark, []), vocabulary).isEmpty()
    with pytest.raises(SettingsError):
        byte_bpe.Vocabulary({b"a": 0})


def test_query_digests_match_tiktoken(spark, data_dir, vocabulary):
    actual_by_id = collect_by_key(
        queries.byte_pair_round_trip(spark, data_dir), "doc_id"
    )
    reference = make_tiktoken_encoding(vocabulary.ranks)
    for row in rows(queries.table(spark, data_dir, "documents")):
        ids = reference.encode_ordinary(text := row["text"] or "")
        digests = [
            hashlib.sha256(value.encode()).hexdigest()
            for value in (",".join(map(str, ids)), text)
        ]
        assert list(actual_by_id[row["doc_id"]].values())[1:] == [len(ids), *digests]
