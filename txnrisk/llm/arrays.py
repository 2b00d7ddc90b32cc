"""Small NumPy and Arrow helpers for work inside tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# 2**64 divided by the golden ratio, the usual multiplier for spreading bits.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def chained(first: np.ndarray, second: np.ndarray | np.uint64) -> np.ndarray:
    """Hashes of ordered pairs, from the 64-bit hashes of their parts."""
    mixed = first * GOLDEN_RATIO_64
    mixed ^= mixed >> np.uint64(29)
    mixed += second
    return mixed


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Where each of several consecutive pieces starts, and where the last one ends."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:], dtype=np.int64)
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The integers of several ranges, one range after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def mark_run_starts(values: np.ndarray) -> np.ndarray:
    """Marks the first element of each run of equal values."""
    marks = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=marks[1:])
    return marks


def find_runs(marks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The starts and lengths of the runs whose first elements are marked."""
    edges = np.concatenate((marks.nonzero()[0], (len(marks),)))
    return edges[:-1], edges[1:] - edges[:-1]


def to_byte_buffer(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of non-null texts or byte strings in a row, and the offsets of the values among them."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = (
        np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
        if len(values)
        else lengths_to_offsets([])
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_buffer(data: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """The inverse of `bytes_of`."""
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )


def iter_chunks(values: pa.Array, size: int = 1 << 20) -> Iterator[pa.Array]:
    """Runs of whole texts or byte strings of about `size` bytes, since working arrays are many times as large."""
    # Short values count for more, so that the arrays with a line per value stay small too.
    weights = np.maximum(pc.binary_length(values).fill_null(0).to_numpy(), 256)
    return (
        values.slice(*piece)
        for piece in zip(
            *find_runs(mark_run_starts(lengths_to_offsets(weights)[:-1] // size))
        )
    )


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Split non-null texts at ASCII white space into distinct words, each word's place among them, and text offsets."""
    pieces = pc.ascii_split_whitespace(texts)
    words = pieces.flatten().dictionary_encode()
    places = words.indices.to_numpy()
    is_word = (pc.binary_length(words.dictionary).to_numpy() > 0)[places]
    return (
        words.dictionary,
        places[is_word],
        lengths_to_offsets(is_word)[pieces.offsets.to_numpy()],
    )
