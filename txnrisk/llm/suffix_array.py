"""Non-recursive suffix array construction by Lyndon grouping (Baier, 2016).

Suffixes are initially grouped by their first byte. The first phase processes the groups in descending order. By the
time a group is processed, its members share their whole Lyndon prefix; each appends that prefix to the prefix of its
previous smaller suffix, which moves up into a new group. The second phase processes the groups in ascending order and
sorts each by the suffixes that follow its Lyndon prefix.

Many short texts are sorted together, one group per text per step, so that each step is a few vectorised operations.
"""

from __future__ import annotations

import numpy as np

from txnrisk.llm.arrays import mark_run_starts, concat_ranges, find_runs

# For the groups processed in one step: their suffix array indices, their members, each member's number of consecutive
# repeats of the Lyndon prefix (added to the group's start index), and the position at which those repeats end.
_Step = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]


def build_suffix_arrays(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Build the suffix array of each text `data[offsets[i]:offsets[i + 1]]`, stored in the same slice of the result.

    Suffixes are given as positions in `data`. A suffix that is a prefix of another sorts first.
    """
    # Terminate each text with a sentinel smaller than any byte. Its suffix always comes first and needs no sorting.
    symbols = np.insert(data.astype(np.int16) + 1, offsets[1:], 0)
    bounds = offsets + np.arange(len(offsets))
    text_ids = np.repeat(np.arange(len(offsets) - 1), np.diff(bounds))

    order = np.empty(len(symbols), np.int64)
    rank = np.empty(len(symbols), np.int64)
    order[bounds[:-1]], rank[bounds[1:] - 1] = bounds[1:] - 1, bounds[:-1]
    for indices, members, repeats, successors in reversed(
        _build_lyndon_groups(text_ids * 257 + symbols, bounds)
    ):
        members = members[np.argsort(repeats * len(symbols) + rank[successors])]
        order[indices], rank[members] = members, indices
    return np.delete(order - text_ids, bounds[:-1])


def _build_lyndon_groups(symbols: np.ndarray, bounds: np.ndarray) -> list[_Step]:
    """Refine the groups by first symbol into groups by Lyndon prefix, and return them in descending order."""
    groups = _SuffixGroups(symbols)
    size = len(symbols)
    # Doubly linked list of unprocessed positions. Their groups are no higher than the current one, so a member's
    # left neighbour is either its previous smaller suffix or a member with the same previous smaller suffix.
    left = np.arange(-1, size)
    right = np.arange(1, size + 2)
    low, high, steps = bounds[:-1], bounds[1:] - 1, []
    while (is_active := high > low).any():
        low, high = low[is_active], high[is_active]
        group_starts = groups.group[groups.order[high]]
        counts = high - group_starts + 1
        indices = concat_ranges(group_starts, counts)
        members = np.sort(groups.order[indices])
        group_ids = np.repeat(group_starts, counts)

        neighbours = left[members]
        run_starts, repeats = find_runs(groups.group[neighbours] != group_ids)
        parents = neighbours[run_starts]
        successors = right[members[run_starts + repeats - 1]]
        right[parents], left[successors] = successors, parents
        remaining_repeats = np.repeat(run_starts + repeats, repeats) - np.arange(
            len(members)
        )
        steps.append(
            (
                indices,
                members,
                group_ids + remaining_repeats,
                np.repeat(successors, repeats),
            )
        )

        is_same_text = parents >= np.repeat(low, counts)[run_starts]
        groups.promote(parents[is_same_text], repeats[is_same_text])
        high = group_starts - 1
    return steps


class _SuffixGroups:
    """Suffix positions arranged by group in `order`. A group's id is its start index in `order`."""

    def __init__(self, symbols: np.ndarray) -> None:
        size = len(symbols)
        self.order = np.sort(symbols * size + np.arange(size)) % max(size, 1)
        starts, counts = find_runs(mark_run_starts(symbols[self.order]))
        # The extra entry is a sentinel group for position -1, before the first text.
        self.group = np.full(size + 1, -1)
        self.place = np.empty(size, np.int64)
        self.size = np.zeros(size, np.int64)
        self.group[self.order], self.place[self.order] = np.repeat(
            starts, counts
        ), np.arange(size)
        self.size[starts] = counts

    def promote(self, positions: np.ndarray, repeats: np.ndarray) -> None:
        """Split `positions` off into new groups at the end of their current groups, in ascending order of `repeats`."""
        keys = self.group[positions] * len(self.order) + repeats
        sort_order = np.argsort(keys)
        positions = positions[sort_order]
        keys = keys[sort_order]
        old_groups = self.group[positions]
        starts, n_moved = find_runs(mark_run_starts(old_groups))
        old_groups = old_groups[starts]
        self.size[old_groups] -= n_moved
        sources = self.place[positions]
        targets = concat_ranges(old_groups + self.size[old_groups], n_moved)

        self.order[sources] = -1
        displaced = self.order[targets]
        self.order[targets], self.place[positions] = positions, targets
        displaced = displaced[displaced >= 0]
        free_slots = sources[self.order[sources] < 0]
        self.order[free_slots], self.place[displaced] = displaced, free_slots

        starts, counts = find_runs(mark_run_starts(keys))
        self.group[positions], self.size[targets[starts]] = (
            np.repeat(targets[starts], counts),
            counts,
        )
