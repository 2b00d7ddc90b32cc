"""A signature tree over token sets, self-joined to find the pairs with a high Jaccard similarity."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

FANOUT = 4

_BITS_PER_TOKEN = 8
_MAX_TREE_BITS = 1 << 26
_WORDS_PER_CHUNK = 1 << 17
_PAIRS_PER_BATCH = 1024


class _TreeLevel(NamedTuple):
    """The nodes of one tree level. Only tokens shared by multiple sets can overlap, so only those get a bit."""

    bitmaps: np.ndarray
    smallest: np.ndarray
    largest: np.ndarray
    # Maxima over the sets in the subtree: the number of shared tokens, and the number of bit collisions within a set.
    shared: np.ndarray
    folded: np.ndarray

    def parents(self) -> _TreeLevel:
        starts = np.arange(0, len(self.bitmaps), FANOUT)
        reducers = (np.bitwise_or, np.minimum, np.maximum, np.maximum, np.maximum)
        return _TreeLevel(
            *(
                reducer.reduceat(values, starts)
                for reducer, values in zip(reducers, self)
            )
        )

    def may_link(self, a: np.ndarray, b: np.ndarray, percent: int) -> np.ndarray:
        """Return whether each node pair could contain a match, given its size ranges and overlap upper bound."""
        common_bits = np.bitwise_count(self.bitmaps[a] & self.bitmaps[b]).sum(
            axis=1, dtype=np.int64
        )
        max_overlap = np.minimum(
            common_bits + np.minimum(self.folded[a], self.folded[b]),
            np.minimum(self.shared[a], self.shared[b]),
        )
        passes_size_filter = percent * np.maximum(
            self.smallest[a], self.smallest[b]
        ) <= 100 * np.minimum(self.largest[a], self.largest[b])
        return passes_size_filter & _meets_jaccard_threshold(
            max_overlap, self.smallest[a] + self.smallest[b], percent
        )


class SignatureTree:
    """A tree whose leaves are non-empty sets of distinct tokens.

    If `sides` is given, only sets on different sides of the join are compared.
    """

    def __init__(
        self, sets: Sequence[np.ndarray], percent: int, sides: np.ndarray | None = None
    ) -> None:
        self._sets = sets
        self._percent = percent
        self._sides = sides
        sizes = np.array([len(tokens) for tokens in sets])
        _, tokens, token_counts = np.unique(
            np.concatenate(sets), return_inverse=True, return_counts=True
        )
        is_shared = (token_counts > 1)[tokens]
        set_ids, tokens = (
            np.repeat(np.arange(len(sets)), sizes)[is_shared],
            np.cumsum(token_counts > 1)[tokens[is_shared]],
        )
        n_shared = np.bincount(set_ids, minlength=len(sets))

        n_words = (
            min(
                tokens.max(initial=0),
                _BITS_PER_TOKEN * n_shared.max(),
                _MAX_TREE_BITS // len(sets),
            )
            // 64
            + 1
        )
        bitmaps = np.zeros((len(sets), n_words), np.uint64)
        np.bitwise_or.at(
            bitmaps.ravel(),
            set_ids * n_words + tokens // 64 % n_words,
            np.uint64(1) << (tokens % 64).astype(np.uint64),
        )
        n_collisions = n_shared - np.bitwise_count(bitmaps).sum(axis=1, dtype=np.int64)

        # Sort sets of similar size with the same maximum token next to each other, which keeps size ranges
        # narrow and bitmaps sparse.
        max_tokens = np.zeros(len(sets), np.int64)
        np.maximum.at(max_tokens, set_ids, tokens)
        size_class = (4 * np.log2(sizes)).astype(int)
        self._order = np.lexsort(
            (sizes, max_tokens, size_class) + (() if sides is None else (sides,))
        )
        self._levels = [
            _TreeLevel(
                *(
                    values[self._order]
                    for values in (bitmaps, sizes, sizes, n_shared, n_collisions)
                )
            )
        ]
        while len(self._levels[-1].bitmaps) > 1:
            self._levels.append(self._levels[-1].parents())

    def pairs(self) -> Iterator[tuple[int, int, int]]:
        """Yield the indices and exact intersection size of every pair of sets that meets the similarity threshold."""
        for a, b in self._candidates([]):
            if overlap := self._overlap_if_linked(a, b):
                yield a, b, overlap

    def merge(self, groups: np.ndarray) -> np.ndarray:
        """Merge the groups of matching sets, keeping the smallest label. Subtrees within one group are skipped."""
        groups = groups.copy()
        for a, b in self._candidates([groups]):
            if groups[a] != groups[b] and self._overlap_if_linked(a, b):
                groups[groups == max(groups[a], groups[b])] = min(groups[a], groups[b])
        return groups

    def _candidates(self, labelings: list[np.ndarray]) -> Iterator[tuple[int, int]]:
        """Traverse depth first from (root, root) and yield the leaf pairs that are not pruned by a bound or label."""
        labelings = labelings if self._sides is None else [*labelings, self._sides]
        batch_size = min(
            _PAIRS_PER_BATCH, _WORDS_PER_CHUNK // self._levels[0].bitmaps.shape[1] + 1
        )
        child_a, child_b = np.divmod(np.arange(FANOUT**2), FANOUT)
        stack = [(len(self._levels) - 1, np.zeros(1, np.int64), np.zeros(1, np.int64))]
        while stack:
            height, a, b = stack.pop()
            for labels in labelings:
                starts = np.arange(0, len(labels), FANOUT**height)
                labels = labels[self._order]
                min_labels = np.minimum.reduceat(labels, starts)
                max_labels = np.maximum.reduceat(labels, starts)
                has_mixed_labels = (min_labels[a] != max_labels[b]) | (
                    max_labels[a] != min_labels[b]
                )
                a, b = a[has_mixed_labels], b[has_mixed_labels]
            is_candidate = self._levels[height].may_link(a, b, self._percent)
            a, b = a[is_candidate], b[is_candidate]
            if height == 0:
                yield from zip(
                    self._order[a[a < b]].tolist(), self._order[b[a < b]].tolist()
                )
                continue
            a, b = (FANOUT * a[:, None] + child_a).ravel(), (
                FANOUT * b[:, None] + child_b
            ).ravel()
            is_valid = (a <= b) & (b < len(self._levels[height - 1].bitmaps))
            a, b = a[is_valid], b[is_valid]
            stack += [
                (height - 1, a[i : i + batch_size], b[i : i + batch_size])
                for i in range(0, len(a), batch_size)
            ]

    def _overlap_if_linked(self, a: int, b: int) -> int:
        set_a, set_b = self._sets[a], self._sets[b]
        overlap = len(np.intersect1d(set_a, set_b, assume_unique=True))
        return (
            overlap
            if _meets_jaccard_threshold(overlap, len(set_a) + len(set_b), self._percent)
            else 0
        )


def _meets_jaccard_threshold(
    overlap: np.ndarray | int, total_size: np.ndarray | int, percent: int
) -> np.ndarray | bool:
    return 100 * overlap >= percent * (total_size - overlap)
