"""Byte-level BPE encoding and decoding of document tables, matching `tiktoken`'s ordinary encoding.

Each row is processed in full and independently, so there is no shuffle, and ids, duplicate rows and empty tables need
no special handling. Each Python worker determinises its own transducer and caches it across tasks, up to a fixed size.
"""

from __future__ import annotations

import base64
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col

from txnrisk.errors import SettingsError
from txnrisk.llm.arrays import to_byte_buffer, iter_chunks
from txnrisk.llm.frames import ARROW_BATCH_BYTES, cache_per_worker, text_or_empty
from txnrisk.llm.pieces import SPLIT_PATTERN, PreTokenizer
from txnrisk.llm.transducer import MergeTransducer, Utf8StreamDecoder

_ID_CHUNK_SIZE = 4096


@dataclass(frozen=True)
class Vocabulary:
    """Maps each token to its rank, which is both its id and its merge priority."""

    ranks: Mapping[bytes, int]
    pattern: str = SPLIT_PATTERN

    def __post_init__(self) -> None:
        if any(bytes((byte,)) not in self.ranks for byte in range(256)):
            raise SettingsError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )


def read_vocabulary(path: str, pattern: str = SPLIT_PATTERN) -> Vocabulary:
    """Read a `.tiktoken` file with one base64 token and its rank per line. Executors do not need the file."""
    lines = map(bytes.split, Path(path).read_bytes().strip().splitlines())
    return Vocabulary(
        {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
    )


class BpeCodec:
    """Encodes and decodes Arrow arrays."""

    def __init__(self, pattern: str, ranks: Mapping[bytes, int]) -> None:
        self._splitter = PreTokenizer(pattern)
        self._transducer = MergeTransducer(ranks)
        # Offset by one so that clipping maps out-of-range ids at either end to the replacement character.
        tokens = ["�".encode()] * (max(ranks.values()) + 3)
        for token, rank in ranks.items():
            tokens[rank + 1] = token
        self._tokens = pa.array(tokens, pa.large_binary())

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode non-null texts to token ids, in chunks of a few megabytes regardless of batch size."""
        encoded_chunks = [
            self._encode_lot(chunk) for chunk in iter_chunks(texts, ARROW_BATCH_BYTES)
        ]
        return pa.chunked_array(encoded_chunks, pa.list_(pa.int32())).combine_chunks()

    def _encode_lot(self, texts: pa.Array) -> pa.ListArray:
        """Encode one chunk of texts, running the transducer once per distinct pre-token."""
        pretokens, text_offsets = self._splitter.split(texts)
        distinct = pretokens.dictionary_encode()
        ids, offsets = to_byte_buffer(
            self._transducer.encode_all(distinct.dictionary).take(distinct.indices)
        )
        return pa.ListArray.from_arrays(
            (offsets[text_offsets] // 4).astype(np.int32), ids.view("<i4")
        )

    def stream(self, chunks: Iterable[np.ndarray]) -> Iterator[str]:
        """Decode incrementally, yielding the text completed by each chunk of ids, then flushing any buffered bytes."""
        decoder = Utf8StreamDecoder()
        for ids in chunks:
            tokens = self._tokens.take(
                (np.asarray(ids, np.int64) + 1).clip(0, len(self._tokens) - 1)
            )
            yield decoder.feed(to_byte_buffer(tokens)[0].tobytes())
        yield decoder.close()

    def decode(self, id_lists: pa.Array) -> pa.Array:
        def decode_ids(ids: np.ndarray) -> str:
            return "".join(
                self.stream(
                    ids[i : i + _ID_CHUNK_SIZE]
                    for i in range(0, len(ids), _ID_CHUNK_SIZE)
                )
            )

        ids = id_lists.values.fill_null(-1).to_numpy()
        offsets = id_lists.offsets.to_numpy()
        texts = [decode_ids(ids[start:end]) for start, end in zip(offsets, offsets[1:])]
        return pa.array(
            texts, pa.string(), mask=id_lists.is_null().to_numpy(zero_copy_only=False)
        )


def with_token_ids(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add `token_ids` for the full `text`, without special tokens. A null or empty text gives an empty array."""
    get_codec = _make_codec_getter(docs, vocabulary)

    @arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        return get_codec().encode(texts)

    return docs.withColumn("token_ids", encode(text_or_empty()))


def with_decoded_text(rows: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode `token_ids` into `decoded`, preserving null arrays. Unknown or null ids and invalid UTF-8 become U+FFFD."""
    get_codec = _make_codec_getter(rows, vocabulary)

    @arrow_udf("string")
    def decode(id_lists: pa.Array) -> pa.Array:
        return get_codec().decode(id_lists)

    return rows.withColumn("decoded", decode("token_ids"))


def with_round_trip(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add `token_ids` and `decoded` in a single UDF call, so that callers can verify the encoding is lossless."""
    get_codec = _make_codec_getter(docs, vocabulary)

    @arrow_udf("ids array<int>, decoded string")
    def round_trip(texts: pa.Array) -> pa.Array:
        ids = get_codec().encode(texts)
        return pa.StructArray.from_arrays(
            [ids, get_codec().decode(ids)], ["ids", "decoded"]
        )

    round_trip_df = docs.withColumn("token_ids", round_trip(text_or_empty()))
    return round_trip_df.withColumns(
        {"token_ids": col("token_ids.ids"), "decoded": col("token_ids.decoded")}
    )


def _make_codec_getter(
    rows: DataFrame, vocabulary: Vocabulary
) -> Callable[[], BpeCodec]:
    return cache_per_worker(
        rows.sparkSession, partial(BpeCodec, vocabulary.pattern), dict(vocabulary.ranks)
    )
