"""Align two tokenizations of the same bytes, given their token end offsets.

Within a run of one-to-one matches, token i of one side ends where token i + shift of the other does. A cursor skips
such a run with a galloping search, comparing windows of doubling width at its shift. It then steps through the
mismatched group that ended the run and recomputes the shift at the end of that group. Hundreds of cursors start from
boundaries shared by both sides and advance in lockstep, so each step is a single vectorized operation.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

_TOKENS_PER_CURSOR = 32
# Fall back to binary search if a group has not ended after this many steps, e.g. in a long run of one character.
_MAX_WALK_STEPS = 48


class SideAlignment(NamedTuple):
    """Per-token alignment of one side.

    `closes` is true if the token's end is also a boundary on the other side. `inner_ends` counts the other side's
    boundaries that fall strictly inside the token.
    """

    closes: np.ndarray
    inner_ends: np.ndarray

    def group_sizes(self) -> np.ndarray:
        return np.diff(np.flatnonzero(self.closes), prepend=-1)

    def links(self) -> np.ndarray:
        """Return this side's token index for each overlapping pair. Both sides are sorted, so their arrays line up."""
        return np.repeat(
            np.arange(len(self.closes), dtype=np.int32), self.inner_ends + 1
        )


def align(
    a_ends: np.ndarray, b_ends: np.ndarray
) -> tuple[SideAlignment, SideAlignment]:
    """Align two arrays of token end offsets. Both must be strictly increasing and end at the same offset."""
    # Both sides are concatenated into one array, so every shift includes the length of side A.
    ends = np.concatenate([a_ends, b_ends])
    result = SideAlignment(np.ones(len(ends), bool), np.zeros(len(ends), np.int32))
    pos, shift, stop = _init_cursors(a_ends, b_ends)
    while (pos < stop).any():
        _skip_matched_runs(ends, pos, shift, stop)
        active = np.flatnonzero(pos < stop)
        pos = pos.take(active)
        shift = shift.take(active)
        stop = stop.take(active)
        for cursor in _advance_past_groups(ends, result, pos, shift):
            b_stop = len(a_ends) + b_ends.searchsorted(a_ends[stop[cursor] - 1]) + 1
            _align_by_binary_search(
                ends,
                result,
                slice(pos[cursor], stop[cursor]),
                slice(pos[cursor] + shift[cursor], b_stop),
            )
            pos[cursor] = stop[cursor]
    return SideAlignment(*(arr[: len(a_ends)] for arr in result)), SideAlignment(
        *(arr[len(a_ends) :] for arr in result)
    )


def _init_cursors(
    a_ends: np.ndarray, b_ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each cursor's start index, initial shift and stop index. Indices refer to side A."""
    a_starts = np.arange(_TOKENS_PER_CURSOR, len(a_ends), _TOKENS_PER_CURSOR)
    b_starts = b_ends.searchsorted(a_ends[a_starts - 1]) + 1
    is_shared = b_ends[b_starts - 1] == a_ends[a_starts - 1]
    pos = np.append(0, a_starts[is_shared])
    return (
        pos,
        np.append(0, b_starts[is_shared]) + len(a_ends) - pos,
        np.append(pos[1:], len(a_ends)),
    )


def _skip_matched_runs(
    ends: np.ndarray, pos: np.ndarray, shift: np.ndarray, stop: np.ndarray
) -> None:
    """Advance each cursor in place to its first token without a one-to-one match.

    The whole window is compared, since its last offsets may match again after two mismatched groups that cancel out.
    """
    active, width = np.arange(len(pos)), 1
    while len(active):
        steps, starts = np.arange(width)[:, None], pos.take(active)
        a_window, b_window = (
            ends.take(indices + steps, mode="clip")
            for indices in (starts, starts + shift.take(active))
        )
        n_matched = np.minimum(
            np.where(a_window == b_window, width, steps).min(axis=0),
            stop.take(active) - starts,
        )
        pos[active] = starts + n_matched
        active, width = active.take(np.flatnonzero(n_matched == width)), 2 * width


def _advance_past_groups(
    ends: np.ndarray, result: SideAlignment, pos: np.ndarray, shift: np.ndarray
) -> np.ndarray:
    """Move each cursor past one mismatched group by advancing the lagging side. Return the unfinished cursors."""
    active, a_pos, b_pos = np.arange(len(pos)), pos.copy(), pos + shift
    delta = ends.take(a_pos) - ends.take(b_pos)
    for _ in range(_MAX_WALK_STEPS):
        if not len(active):
            break
        is_a_lagging = delta < 0
        lagging_pos = b_pos + is_a_lagging * (a_pos - b_pos)
        result.closes[lagging_pos] = False
        result.inner_ends[a_pos + b_pos - lagging_pos] += 1
        a_pos, b_pos = a_pos + is_a_lagging, b_pos + ~is_a_lagging
        delta = ends.take(a_pos) - ends.take(b_pos)
        pos[active], shift[active] = a_pos + (delta == 0), b_pos - a_pos
        unfinished = np.flatnonzero(delta != 0)
        active, a_pos, b_pos, delta = (
            arr.take(unfinished) for arr in (active, a_pos, b_pos, delta)
        )
    return active


def _align_by_binary_search(
    ends: np.ndarray, result: SideAlignment, a_span: slice, b_span: slice
) -> None:
    for span, other_span in ((a_span, b_span), (b_span, a_span)):
        enclosing = other_span.start + ends[other_span].searchsorted(ends[span])
        result.closes[span] = ends[enclosing] == ends[span]
        np.add.at(result.inner_ends, enclosing[~result.closes[span]], 1)
