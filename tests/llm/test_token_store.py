import io
import random
import zlib
from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tests.llm.texts import documents, make_random_text, get_vocabulary_path
from tests.support import make_df, collect_by_key, rows
from txnrisk.errors import SettingsError
from txnrisk.llm import queries
from txnrisk.llm.perfect_hash import PerfectHash
from txnrisk.llm.text_encoder import TextEncoder
from txnrisk.llm.token_store import TokenStore, write_token_store

TEXTS = [
    None,
    "",
    " \n",
    "It's  ÉTÉ é ́x J̌\t42!",
    "😀 ΟΔΟΣ <|endoftext|>",
    make_random_text(1, 50_000),
    "x" * 3000,
]


def reference_encode(vocabulary, texts):
    tokenizer = Tokenizer.from_file(get_vocabulary_path(vocabulary))
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for text in texts
    ]


@pytest.mark.parametrize("size", [0, 1, 2, 65, 20_000])
def test_hash_is_minimal_and_perfect(size):
    keys = np.arange(size, dtype=np.uint64) << np.uint64(40)
    perfect_hash = PerfectHash.build(keys)
    assert sorted(perfect_hash.slots(keys)) == list(range(size))
    assert 64 * len(perfect_hash.words) <= 4 * size + 512


@pytest.mark.parametrize(
    ("vocabulary", "by_word"),
    [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)],
)
def test_shards_store_reference_tokens_in_doc_id_order_and_support_lookup(
    spark, tmp_path, vocabulary, by_word
):
    doc_ids = [40, -7, 2**62, 3, 0, 12, 5]
    store_dir = tmp_path / "store"
    store = write_token_store(
        documents(spark, TEXTS, doc_ids),
        str(store_dir),
        get_vocabulary_path(vocabulary),
        2,
        by_word,
        3,
    )
    expected = dict(sorted(zip(doc_ids, reference_encode(vocabulary, TEXTS))))
    stored_tokens = np.frombuffer(
        b"".join(map(Path.read_bytes, sorted(store_dir.glob("*.bin")))), "<u2"
    ).tolist()
    assert stored_tokens == [token for tokens in expected.values() for token in tokens]

    reopened_store = TokenStore.open(str(store_dir))
    assert {
        doc_id: reopened_store.get(doc_id).tolist() for doc_id in doc_ids
    } == expected
    assert all(reopened_store.get(missing_id) is None for missing_id in range(100, 400))
    keys_df = make_df(
        spark, [{"doc_id": doc_id} for doc_id in [*doc_ids, 99, None]], "doc_id long"
    )
    results_by_id = collect_by_key(store.read(keys_df), "doc_id")
    assert {
        doc_id: row["token_ids"] for doc_id, row in results_by_id.items()
    } == expected
    assert all(
        stored_tokens[row["start"] :][: row["n_tokens"]] == row["token_ids"]
        for row in results_by_id.values()
    )


def test_per_word_encoding_matches_reference_tokenizer_on_random_characters():
    rng = random.Random(0)
    tokenizer_json = Path(get_vocabulary_path("word_bpe_49k.json")).read_text(
        encoding="utf-8"
    )
    alphabet = [*map(chr, range(0x370)), *"aeStÉß.,!'s   " * 150]
    texts = ["".join(rng.choices(alphabet, k=60)) for _ in range(3000)]
    token_ids, offsets = TextEncoder(True, "<u2", tokenizer_json).encode(
        pa.array(texts)
    )
    assert [
        [*doc_tokens, 2] for doc_tokens in np.split(token_ids, offsets[1:-1])
    ] == reference_encode("word_bpe_49k.json", texts)


def test_indexes_duplicate_ids_by_occurrence_and_drops_null_ids(spark, tmp_path):
    docs = documents(
        spark, ["b", "a", "a", "lost"] + ["c"] * 10_050, [1, 1, 1, None] + [2] * 10_050
    )
    store = write_token_store(
        docs,
        str(tmp_path / "store"),
        get_vocabulary_path("word_bpe_49k.json"),
        2,
        by_word=True,
    )
    assert [
        store.get(1, occurrence).tolist() for occurrence in range(3)
    ] == reference_encode("word_bpe_49k.json", "aab")
    assert sorted(row["start"] for row in rows(store.read(store.keys(spark)))) == list(
        range(0, 2 * 10_053, 2)
    )


def test_warm_object_store_lookup_reads_only_one_slot_and_its_tokens(
    spark, tmp_path, monkeypatch
):
    store_dir, bytes_read = tmp_path / "store", []
    write_token_store(
        documents(spark, ["a b"] * 2000),
        str(store_dir),
        get_vocabulary_path("word_bpe_49k.json"),
        2,
        True,
        1,
    )

    class ReadTrackingFile(io.BytesIO):
        def read(self, size=-1):
            bytes_read.append(len(data := super().read(size)))
            return data

        def read_at(self, size, offset):
            self.seek(offset)
            return self.read(size)

    # Mock the S3 bucket with a filesystem backed by the local directory.
    mock_filesystem = SimpleNamespace(
        open_input_file=lambda path: ReadTrackingFile(Path(path).read_bytes())
    )
    filesystems_by_uri = {"s3://bucket/store": (mock_filesystem, str(store_dir))}
    monkeypatch.setattr(
        "txnrisk.llm.token_store.FileSystem",
        SimpleNamespace(from_uri=filesystems_by_uri.__getitem__),
    )
    store = TokenStore.open("s3a://bucket/store")
    store.get(0)
    bytes_read.clear()
    assert [store.get(1234).tolist()] == reference_encode("word_bpe_49k.json", ["a b"])
    assert bytes_read == [28, 6]


def test_handles_empty_input_and_rejects_existing_directory_and_incompatible_tokenizer(
    spark, tmp_path
):
    empty_df = documents(spark, [])
    vocabulary_path = get_vocabulary_path("word_bpe_49k.json")
    store = write_token_store(empty_df, str(tmp_path / "store"), vocabulary_path, 2)
    assert store.get(1) is None and store.read(store.keys(spark)).isEmpty()
    with pytest.raises(FileExistsError):
        write_token_store(empty_df, str(tmp_path), vocabulary_path, 2)
    with pytest.raises(SettingsError):
        write_token_store(
            empty_df,
            str(tmp_path / "other"),
            get_vocabulary_path("byte_bpe_50k.json"),
            2,
            by_word=True,
        )


def test_query_round_trips_every_document(spark, data_dir):
    docs = rows(queries.table(spark, data_dir, "documents").orderBy("doc_id"))
    results_by_id = collect_by_key(queries.stored_token_ids(spark, data_dir), "doc_id")
    offset = 0
    for row, token_ids in zip(
        docs, reference_encode("word_bpe_49k.json", [row["text"] for row in docs])
    ):
        checksum = zlib.crc32(np.array(token_ids, "<u4").tobytes())
        assert list(results_by_id[row["doc_id"]].values()) == [
            row["doc_id"],
            offset,
            len(token_ids),
            checksum,
        ]
        offset += len(token_ids)
