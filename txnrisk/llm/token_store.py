"""Store token ids as raw binary shards, with a minimal perfect hash index for lookup by document id.

    manifest.json   token dtype, end id, number of index partitions, and each shard's global offset; written last
    00007.bin       little-endian token ids of consecutive documents, ordered by document id, with no padding
    00003.npz       the perfect hash of one index partition
    00003.slots     that partition's fixed-width records: a fingerprint, shard, offset and length per slot
    keys/           all stored keys, as Parquet

Tasks write the files through Arrow's file systems (local, HDFS, S3 or GCS). A file is renamed to its final name only
once complete, and a retried task writes identical bytes, so executor failures cause no data loss.
"""

from __future__ import annotations

import io
import json
import struct
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, replace
from functools import cached_property, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import xxhash
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    floor,
    lit,
    pmod,
    spark_partition_id,
    xxhash64,
)
from tokenizers import Tokenizer

from txnrisk.errors import SettingsError
from txnrisk.llm.arrays import mark_run_starts, lengths_to_offsets, find_runs
from txnrisk.llm.frames import (
    ARROW_BATCH_BYTES,
    cache_per_worker,
    limit_arrow_batch_size,
    text_or_empty,
)
from txnrisk.llm.perfect_hash import PerfectHash
from txnrisk.llm.text_encoder import TextEncoder, ignores_white_space
from txnrisk.runtime import get_shuffle_partitions
from txnrisk.sources.files import HadoopFileSystem

KEYS_PER_INDEX_PART = 250_000

_SLOT_DTYPE = np.dtype(
    [("fingerprint", "<i8"), ("shard", "<i4"), ("offset", "<i8"), ("n_tokens", "<i8")]
)
_KEY_SCHEMA = "doc_id long, occurrence long"
_LOCATION_SCHEMA = f"{_KEY_SCHEMA}, shard int, offset long, n_tokens long"
_TOKENS_PER_READER = 1 << 20
_HASH_CACHE_SIZE = 256
_SPARK_HASH_SEED = 42


@dataclass(frozen=True)
class TokenStore:
    """Reader for a token store, keyed by `doc_id` and `occurrence` (a zero-based index among rows with that id)."""

    uri: str
    dtype: str
    end_id: int
    index_parts: int = 0
    shard_starts: Sequence[int] = ()

    @staticmethod
    def open(uri: str) -> TokenStore:
        """Open a store by its URI or absolute path. Neither this method nor `get` requires a Spark session."""
        with _open_reader(uri, "manifest.json") as manifest:
            return TokenStore(uri, **json.loads(manifest.read()))

    def get(self, doc_id: int, occurrence: int = 0) -> np.ndarray | None:
        """Return a document's token ids, or None if absent. Takes two range reads if its partition's hash is cached."""
        fingerprint = _SPARK_HASH_SEED
        for value in (occurrence, doc_id):
            fingerprint = xxhash.xxh64_intdigest(struct.pack("<q", value), fingerprint)
        fingerprints = np.array([fingerprint], np.uint64)
        signed_fingerprint = int(fingerprints.view(np.int64)[0])
        part = signed_fingerprint % self.index_parts
        slot_idx = int(self._cached_hash(part).slots(fingerprints)[0])
        if slot_idx < 0:
            return None
        with _open_reader(self.uri, _slots_file_name(part)) as slots_file:
            (slot,) = np.frombuffer(
                slots_file.read_at(
                    _SLOT_DTYPE.itemsize, slot_idx * _SLOT_DTYPE.itemsize
                ),
                _SLOT_DTYPE,
            )
        if slot["fingerprint"] != signed_fingerprint:
            return None
        with _open_reader(self.uri, _shard_file_name(slot["shard"])) as shard_file:
            return self._ids_at(shard_file, slot["offset"], slot["n_tokens"])

    def keys(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(_KEY_SCHEMA).parquet(f"{self.uri}/keys")

    def locate(self, keys_df: DataFrame) -> DataFrame:
        """Look up each key's `shard`, `offset` and `n_tokens`, dropping missing keys. `occurrence` defaults to 0."""

        def lookup_locations(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            index_cache = {}
            for part, rows in _split_batches_by_column(batches, "part"):
                if part not in index_cache:
                    index_cache = {part: self._index_part(part)}
                match_idx, slots = _lookup_fingerprints(
                    index_cache[part], rows["fingerprint"].to_numpy()
                )
                key_columns = {
                    name: rows[name].take(match_idx)
                    for name in ("doc_id", "occurrence")
                }
                yield pa.record_batch(
                    key_columns
                    | {name: slots[name].copy() for name in _SLOT_DTYPE.names[1:]}
                )

        occurrence = col("occurrence") if "occurrence" in keys_df.columns else lit(0)
        valid_keys_df = keys_df.select(
            col("doc_id").cast("long"), occurrence.cast("long").alias("occurrence")
        ).dropna()
        partitioned_df = (
            self._with_part(valid_keys_df)
            .repartition("part")
            .sortWithinPartitions("part")
        )
        return partitioned_df.mapInArrow(lookup_locations, _LOCATION_SCHEMA)

    def read(self, keys_df: DataFrame, packed: bool = False) -> DataFrame:
        """Return `start` (the global token offset), `n_tokens` and `token_ids` for each key found in the store.

        `token_ids` includes the end id. It is an array, or little-endian uint32 bytes if `packed` is set.
        """
        shard_starts = np.array(self.shard_starts, np.int64)

        def read_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for shard_id, rows in _split_batches_by_column(batches, "shard"):
                with _open_reader(self.uri, _shard_file_name(shard_id)) as shard_file:
                    chunk_ids = (
                        4 * np.cumsum(rows["n_tokens"].to_numpy()) // ARROW_BATCH_BYTES
                    )
                    for chunk in (
                        rows.slice(*run)
                        for run in zip(*find_runs(mark_run_starts(chunk_ids)))
                    ):
                        offsets, lengths = (
                            chunk["offset"].to_numpy(),
                            chunk["n_tokens"].to_numpy(),
                        )
                        token_ids = [
                            self._ids_at(shard_file, *span).astype("<i4")
                            for span in zip(offsets, lengths)
                        ]
                        values = pa.array(
                            [ids.tobytes() for ids in token_ids]
                            if packed
                            else token_ids
                        )
                        columns = [
                            chunk["doc_id"],
                            chunk["occurrence"],
                            shard_starts[shard_id] + offsets,
                            lengths,
                            values,
                        ]
                        yield pa.record_batch(
                            columns,
                            ["doc_id", "occurrence", "start", "n_tokens", "token_ids"],
                        )

        offset_bucket = floor(col("offset") / _TOKENS_PER_READER)
        # Set the partition count explicitly: AQE sees only the location rows, which are far smaller than their tokens.
        num_partitions = int(
            keys_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        locations_df = self.locate(keys_df).repartition(
            num_partitions, "shard", offset_bucket
        )
        schema = f"{_KEY_SCHEMA}, start long, n_tokens long, token_ids {'binary' if packed else 'array<int>'}"
        return locations_df.sortWithinPartitions("shard", "offset").mapInArrow(
            read_tokens, schema
        )

    def _with_part(self, keys_df: DataFrame) -> DataFrame:
        # For a given occurrence this hash is one-to-one, so distinct ids never share a fingerprint.
        fingerprint = xxhash64("occurrence", "doc_id")
        return keys_df.withColumns(
            {
                "fingerprint": fingerprint,
                "part": pmod(fingerprint, lit(self.index_parts)),
            }
        )

    def _index_part(self, part: int) -> tuple[PerfectHash, np.ndarray]:
        with _open_reader(self.uri, _slots_file_name(part)) as slots_file:
            return self._stored_hash(part), np.frombuffer(
                slots_file.read(), _SLOT_DTYPE
            )

    def _stored_hash(self, part: int) -> PerfectHash:
        with _open_reader(self.uri, _hash_file_name(part)) as hash_file, np.load(
            io.BytesIO(hash_file.read())
        ) as arrays:
            return PerfectHash.of(arrays["level_starts"], arrays["words"])

    @cached_property
    def _hashes(self) -> dict[int, PerfectHash]:
        """LRU cache of the perfect hashes used by `get`, with the most recently used last."""
        return {}

    def _cached_hash(self, part: int) -> PerfectHash:
        perfect_hash = self._hashes[part] = self._hashes.pop(
            part, None
        ) or self._stored_hash(part)
        if len(self._hashes) > _HASH_CACHE_SIZE:
            del self._hashes[next(iter(self._hashes))]
        return perfect_hash

    def _ids_at(
        self, shard_file: pa.NativeFile, offset: int, length: int
    ) -> np.ndarray:
        itemsize = np.dtype(self.dtype).itemsize
        return np.frombuffer(
            shard_file.read_at(int(length) * itemsize, int(offset) * itemsize),
            self.dtype,
        )


def write_token_store(
    docs_df: DataFrame,
    output_dir: str,
    tokenizer_path: str,
    end_id: int,
    by_word: bool = False,
    num_shards: int | None = None,
) -> TokenStore:
    """Tokenize each `text` in full without special tokens, append `end_id`, and write a store to a new `output_dir`.

    A null or empty text is stored as just the end id. Rows with a duplicate id are all stored, with increasing
    `occurrence`; rows with a null id are dropped. Empty input produces an empty store. `num_shards` defaults to the
    number of shuffle partitions. `by_word` is several times faster, but raises `SettingsError` if the tokenizer encodes
    whitespace.
    """
    spark = docs_df.sparkSession
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    fs = HadoopFileSystem(spark)
    num_shards = num_shards or get_shuffle_partitions(spark)
    if fs.exists(output_dir):
        raise FileExistsError(
            f"{output_dir} exists; a store is written once, into a new folder"
        )
    dtype = (
        "<u2"
        if max(end_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values())
        < 1 << 16
        else "<u4"
    )
    if by_word and not ignores_white_space(tokenizer_json):
        raise SettingsError(
            "this tokenizer encodes white space, so it cannot be applied word by word"
        )
    fs.make_folder(output_dir)
    store = TokenStore(fs.uri(output_dir), dtype, end_id)

    get_encoder = cache_per_worker(
        spark, partial(TextEncoder, by_word, dtype), tokenizer_json
    )
    written_df = (
        docs_df.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
        .filter(col("doc_id").isNotNull())
        .repartitionByRange(num_shards, "doc_id")
        .sortWithinPartitions("doc_id", "text")
        .withColumn("shard", spark_partition_id())
        .mapInArrow(
            lambda batches: _write_shard(store, get_encoder(), batches),
            _LOCATION_SCHEMA,
        )
    )
    with limit_arrow_batch_size(spark):
        written_df.write.parquet(f"{output_dir}/keys")
    locations_df = spark.read.schema(_LOCATION_SCHEMA).parquet(f"{output_dir}/keys")
    tokens_per_shard = np.zeros(num_shards, np.int64)
    n_keys = 0
    for shard, n_tokens, n_documents in (
        locations_df.groupBy("shard").agg(F.sum("n_tokens"), count("*")).collect()
    ):
        tokens_per_shard[shard], n_keys = n_tokens, n_keys + n_documents
    num_parts = max(
        int(np.count_nonzero(tokens_per_shard)), n_keys // KEYS_PER_INDEX_PART + 1
    )
    store = replace(
        store,
        index_parts=num_parts,
        shard_starts=lengths_to_offsets(tokens_per_shard).tolist(),
    )
    _write_index(store, locations_df)
    manifest = {name: value for name, value in asdict(store).items() if name != "uri"}
    fs.write_text(f"{output_dir}/manifest.json", json.dumps(manifest))
    return store


def _write_shard(
    store: TokenStore, encoder: TextEncoder, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Stream one sorted partition into its shard file and yield each document's location."""
    batch = next(batches, None)
    if batch is None:
        return
    tokens_written, last_id, last_count = 0, None, 0
    with _open_atomic_writer(
        store.uri, _shard_file_name(batch["shard"][0].as_py())
    ) as shard_file:
        while batch is not None:
            token_ids, offsets = encoder.encode(batch["text"])
            shard_file.write(np.insert(token_ids, offsets[1:], store.end_id).tobytes())
            offsets = tokens_written + offsets + np.arange(len(offsets))
            doc_ids = batch["doc_id"].to_numpy()
            occurrences = (
                np.arange(len(doc_ids))
                - np.repeat(*find_runs(mark_run_starts(doc_ids)))
                + last_count * (doc_ids == last_id)
            )
            tokens_written, last_id, last_count = (
                offsets[-1],
                doc_ids[-1],
                occurrences[-1] + 1,
            )
            columns = [
                doc_ids,
                occurrences,
                batch["shard"],
                offsets[:-1],
                np.diff(offsets),
            ]
            yield pa.record_batch(
                columns, ["doc_id", "occurrence", "shard", "offset", "n_tokens"]
            )
            batch = next(batches, None)


def _write_index(store: TokenStore, locations_df: DataFrame) -> None:
    """Write every index partition, including empty ones."""

    def write_part(part: pa.Table, rows: pa.Table) -> pa.Table:
        fingerprints = rows["fingerprint"].to_numpy().view(np.uint64)
        perfect_hash = PerfectHash.build(fingerprints)
        slots = np.zeros(len(rows), _SLOT_DTYPE)
        slot_idx = perfect_hash.slots(fingerprints)
        for name in _SLOT_DTYPE.names:
            slots[name][slot_idx] = rows[name].to_numpy()
        buffer = io.BytesIO()
        np.savez(
            buffer, level_starts=perfect_hash.level_starts, words=perfect_hash.words
        )
        for get_file_name, data in (
            (_hash_file_name, buffer.getvalue()),
            (_slots_file_name, slots.tobytes()),
        ):
            with _open_atomic_writer(
                store.uri, get_file_name(part["part"][0].as_py())
            ) as writer:
                writer.write(data)
        return part

    grouped_parts = (
        locations_df.sparkSession.range(store.index_parts).toDF("part").groupBy("part")
    )
    written_df = grouped_parts.cogroup(
        store._with_part(locations_df).groupBy("part")
    ).applyInArrow(write_part, "part long")
    written_df.write.format("noop").mode("append").save()


def _lookup_fingerprints(
    part: tuple[PerfectHash, np.ndarray], fingerprints: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the fingerprints found in an index partition, and their slot records."""
    perfect_hash, slots = part
    slot_idx = perfect_hash.slots(fingerprints.view(np.uint64))
    match_idx = np.flatnonzero(slot_idx >= 0)
    match_idx = match_idx[
        slots["fingerprint"][slot_idx[match_idx]] == fingerprints[match_idx]
    ]
    return match_idx, slots[slot_idx[match_idx]]


def _split_batches_by_column(
    batches: Iterator[pa.RecordBatch], column: str
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Split each batch into runs of equal values in `column`, yielding each value with its rows."""
    for batch in batches:
        values = batch[column].to_numpy()
        for start, length in zip(*find_runs(mark_run_starts(values))):
            yield int(values[start]), batch.slice(start, length)


def _shard_file_name(shard: int) -> str:
    return f"{shard:05d}.bin"


def _hash_file_name(part: int) -> str:
    return f"{part:05d}.npz"


def _slots_file_name(part: int) -> str:
    return f"{part:05d}.slots"


def _resolve_file_system(uri: str) -> tuple[FileSystem, str]:
    """Return the Arrow file system and path for a URI, mapping Hadoop's `s3a` scheme to Arrow's `s3`."""
    return FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def _open_reader(uri: str, file_name: str) -> pa.NativeFile:
    fs, base_dir = _resolve_file_system(uri)
    return fs.open_input_file(f"{base_dir}/{file_name}")


@contextmanager
def _open_atomic_writer(uri: str, file_name: str) -> Iterator[pa.NativeFile]:
    fs, base_dir = _resolve_file_system(uri)
    temp_path = f"{base_dir}/_draft-{uuid.uuid4().hex}"
    with fs.open_output_stream(temp_path) as writer:
        yield writer
    fs.move(temp_path, f"{base_dir}/{file_name}")
