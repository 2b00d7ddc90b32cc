"""Similarity join that finds all (query, vector) pairs whose inner product meets the query's threshold.

This follows L2AP (Anastasiu and Karypis, 2014). By the Cauchy-Schwarz inequality, any suffix of the dimensions adds at
most the product of both vectors' suffix norms. A vector's suffix therefore needs no postings once its norm is too small
to meet a threshold, and a candidate is pruned once its partial score plus that bound falls below the threshold. Posting
lists are grouped into bands of a few dimensions, so scoring a band for many queries is one matrix product.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from txnrisk.llm.vectors import clip_scores, to_python_ints

BANDS = 8

_SCORES_PER_BATCH = 1 << 16
# Bounds are relaxed by this fraction of the product of the two norms, which far exceeds any rounding error.
_TOLERANCE = 1e-9

# Query indices, vector indices and the inner product of each pair.
Matches = tuple[np.ndarray, np.ndarray, np.ndarray]


class PrefixIndex:
    """Inverted index over integer-valued vectors, for queries whose threshold is at least `reach` times their norm."""

    def __init__(self, vectors: np.ndarray, reach: float) -> None:
        # Sort dimensions by descending sum of squares so that suffix norms decrease fastest.
        self._order = np.argsort(-(vectors**2).sum(axis=0))
        self._bands, self._rest = self._banded(vectors)
        self._omitted_from = (self._rest[:, :-1] >= reach).sum(axis=1)
        is_indexed = (np.arange(BANDS) < self._omitted_from[:, None]) & self._bands.any(
            axis=2
        )
        self.lists = [
            (rows, self._bands[rows, band])
            for band, rows in enumerate(map(np.flatnonzero, is_indexed.T))
        ]

    def join(self, queries: np.ndarray, thresholds: np.ndarray) -> Matches:
        """Return the pairs that meet their threshold. Scores are exact unless `clip_scores` caps them to 64 bits."""
        query_bands, suffix_norms = self._banded(queries)
        partial_scores = np.zeros((len(self._bands), len(queries)))
        for band, (rows, values) in enumerate(self.lists):
            partial_scores[
                rows if len(rows) < len(partial_scores) else slice(None)
            ] += (values @ query_bands[:, band].T)

        min_scores = (
            thresholds - _TOLERANCE * suffix_norms[:, 0] * self._rest[:, 0].max()
        )
        unindexed_norms = np.take_along_axis(
            self._rest, self._omitted_from[:, None], axis=1
        )
        candidates = np.flatnonzero(
            partial_scores + unindexed_norms * suffix_norms.T[self._omitted_from]
            >= min_scores
        )
        (rows, query_idx), scores = np.divmod(
            candidates, len(queries)
        ), partial_scores.take(candidates)
        for band in range(self._omitted_from.min(), BANDS):
            unscored = np.flatnonzero(self._omitted_from[rows] <= band)
            scores[unscored] += np.einsum(
                "ij,ij->i",
                self._bands[rows[unscored], band],
                query_bands[query_idx[unscored], band],
            )
            candidates = np.flatnonzero(
                scores + self._rest[rows, band + 1] * suffix_norms[query_idx, band + 1]
                >= min_scores[query_idx]
            )
            rows = rows[candidates]
            query_idx = query_idx[candidates]
            scores = scores[candidates]

        exact_scores = clip_scores(scores)
        if len(
            inexact := np.flatnonzero(
                self._rest[rows, 0] * suffix_norms[query_idx, 0] >= 2.0**52
            )
        ):
            products = to_python_ints(self._bands[rows[inexact]]) * to_python_ints(
                query_bands[query_idx[inexact]]
            )
            exact_scores[inexact] = clip_scores(products.sum(axis=(1, 2)))
        is_match = exact_scores >= thresholds[query_idx]
        return query_idx[is_match], rows[is_match], exact_scores[is_match]

    def _banded(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Split vectors into bands and compute the suffix norm at each band, with a trailing 0 after the last."""
        padded = np.pad(
            vectors.take(self._order, axis=1), [(0, 0), (0, -vectors.shape[1] % BANDS)]
        )
        bands = padded.reshape(len(vectors), BANDS, padded.shape[1] // BANDS)
        squared_norms = np.pad(np.einsum("ijk,ijk->ij", bands, bands), [(0, 0), (0, 1)])
        return bands, np.sqrt(squared_norms[:, ::-1].cumsum(axis=1)[:, ::-1])


def threshold_join(
    queries: np.ndarray, thresholds: np.ndarray, vectors: np.ndarray
) -> Iterator[Matches]:
    """Index a block of vectors for the lowest threshold-to-norm ratio, then join the queries in batches."""
    index = PrefixIndex(
        vectors,
        (thresholds / np.maximum(np.linalg.norm(queries, axis=1), 1)).min(
            initial=np.inf
        ),
    )
    batch_size = max(1, _SCORES_PER_BATCH // len(vectors))
    for start in range(0, len(queries), batch_size):
        query_idx, rows, scores = index.join(
            queries[start : start + batch_size], thresholds[start : start + batch_size]
        )
        yield query_idx + start, rows, scores
