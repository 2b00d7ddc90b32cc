"""Bit-sliced index arithmetic (O'Neil and Quass, 1997; Rinfret, O'Neil and O'Neil, 2001).

A column of non-negative integers is stored as an array of bitmaps, least significant slice first, with one bit per row
packed into the words of the last axis. Any axes in between index independent columns.
"""

from __future__ import annotations

import numpy as np


def bitmaps(bits: np.ndarray) -> np.ndarray:
    """Pack the last axis of a boolean array into 64-bit words."""
    padding = [(0, 0)] * (bits.ndim - 1) + [(0, -bits.shape[-1] % 64)]
    return np.ascontiguousarray(
        np.packbits(np.pad(bits, padding), axis=-1, bitorder="little")
    ).view("<u8")


def to_bit_slices(values: np.ndarray) -> np.ndarray:
    """Convert non-negative integers to bit slices. The last axis of `values` indexes rows."""
    width = max(int(values.max(initial=0)).bit_length(), 1)
    return np.stack([bitmaps((values >> bit & 1).astype(bool)) for bit in range(width)])


def add(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Add two bit-sliced operands row-wise, using one full adder per slice."""
    if len(left) < len(right):
        left, right = right, left
    total = np.empty((len(left) + 1, *left.shape[1:]), np.uint64)
    carry = np.zeros(left.shape[1:], np.uint64)
    for bit, left_slice in enumerate(left):
        half_sum = left_slice ^ right[bit] if bit < len(right) else left_slice
        np.bitwise_xor(half_sum, carry, out=total[bit])
        carry &= half_sum
        if bit < len(right):
            carry |= left_slice & right[bit]
    total[-1] = carry
    return total if carry.any() else total[:-1]


def weighted_sums(columns: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Compute a weighted sum of the bit-sliced `columns` for each row of non-negative `weights`, by shift-and-add."""
    width, n_columns, n_words = columns.shape
    padded = np.concatenate([columns, np.zeros((width, 1, n_words), np.uint64)], axis=1)
    total = zero_slice = np.zeros((1, len(weights), n_words), np.uint64)
    for bit in reversed(range(int(weights.max(initial=0)).bit_length())):
        total = np.concatenate([zero_slice, total])
        is_term = (weights >> bit & 1).astype(bool)
        term_indices = np.sort(
            np.where(is_term, np.arange(n_columns), n_columns), axis=1
        )[:, : is_term.sum(axis=1).max()]
        terms = padded.take(term_indices.T, axis=1)
        while n_terms := terms.shape[1]:
            if n_terms % 2:
                total = add(total, terms[:, -1])
            terms = add(
                terms[:, : n_terms // 2], terms[:, n_terms // 2 : n_terms // 2 * 2]
            )
    return total


def top_k_rows(
    slices: np.ndarray, row_mask: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the (column, row) indices of each column's `k` largest values within `row_mask`; earlier rows win ties.

    Slices are scanned from the most significant down, tracking the rows already selected and those tied on all bits so
    far. Rows still tied at the end equal the cutoff value exactly and fill the remaining slots.
    """
    selected, tied = np.zeros_like(row_mask), row_mask
    for bits in slices[::-1]:
        candidates = selected | tied & bits
        exceeds_k = (np.bitwise_count(candidates).sum(axis=1) > k)[:, None]
        selected, tied = np.where(exceeds_k, selected, candidates), tied & np.where(
            exceeds_k, bits, ~bits
        )
    selected, tied = (
        np.unpackbits(mask.view(np.uint8), axis=1, bitorder="little").view(bool)
        for mask in (selected, tied)
    )
    n_remaining = k - selected.sum(axis=1, keepdims=True)
    return np.nonzero(
        selected | tied & (tied.cumsum(axis=1, dtype=np.int32) <= n_remaining)
    )


def gather_values(
    slices: np.ndarray, columns: np.ndarray, rows: np.ndarray
) -> np.ndarray:
    """Decode the values at the given (column, row) indices, as Python integers if they could overflow 64 bits."""
    dtype = np.int64 if len(slices) < 63 else object
    bits = slices[:, columns, rows // 64] >> (rows % 64).astype(np.uint64) & np.uint64(
        1
    )
    return (bits.astype(dtype) << np.arange(len(bits)).astype(dtype)[:, None]).sum(
        axis=0
    )
