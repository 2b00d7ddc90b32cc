"""A minimal perfect hash function over 64-bit keys, built from a cascade of bitmaps (Limasset et al., 2017)."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from txnrisk.llm.arrays import chained, lengths_to_offsets

_BITS_PER_KEY = 2


@dataclass(frozen=True)
class PerfectHash:
    """Maps n known keys to slots 0 to n - 1, using about 3.3 bits per key and expected constant time per lookup.

    Each level sets a bit for every key that hashes there without a collision; colliding keys fall through to the next
    level. A key's slot is the rank of its bit, i.e. the number of set bits before it.
    """

    level_starts: np.ndarray
    words: np.ndarray
    set_before: np.ndarray

    @staticmethod
    def build(keys: np.ndarray) -> PerfectHash:
        if len(np.unique(keys)) < len(keys):
            raise ValueError("a perfect hash needs distinct keys")
        levels = []
        while len(keys):
            size = -(-_BITS_PER_KEY * len(keys) // 64) * 64
            positions = _hash_to_slots(keys, len(levels), size)
            levels.append(np.bincount(positions, minlength=size) == 1)
            keys = keys[~levels[-1][positions]]
        bits = np.packbits(
            np.concatenate([np.zeros(0, bool), *levels]), bitorder="little"
        )
        return PerfectHash.of(
            lengths_to_offsets([len(level) for level in levels]), bits.view("<u8")
        )

    @staticmethod
    def of(level_starts: np.ndarray, words: np.ndarray) -> PerfectHash:
        return PerfectHash(
            level_starts, words, lengths_to_offsets(np.bitwise_count(words))
        )

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return the slot of each key.

        An unknown key gets -1 or another key's slot. Such false positives can only be detected by a stored fingerprint.
        """
        slots = np.full(len(keys), -1)
        pending = np.arange(len(keys))
        for level, (start, end) in enumerate(
            zip(self.level_starts, self.level_starts[1:])
        ):
            if not len(pending):
                break
            word_index, bit_offset = np.divmod(
                start + _hash_to_slots(keys[pending], level, end - start), 64
            )
            mask = np.uint64(1) << bit_offset.astype(np.uint64)
            is_set = self.words[word_index] & mask > 0
            ranks = self.set_before[word_index] + np.bitwise_count(
                self.words[word_index] & (mask - np.uint64(1))
            )
            slots[pending[is_set]] = ranks[is_set]
            pending = pending[~is_set]
        return slots


def _hash_to_slots(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    salt = np.uint64(level)
    return (chained(chained(chained(keys, salt), salt), salt) % np.uint64(size)).astype(
        np.int64
    )
