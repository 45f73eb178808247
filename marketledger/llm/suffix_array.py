"""Non-recursive suffix array construction by Lyndon grouping (Baier, 2016).

A suffix's *Lyndon prefix* extends to the next smaller suffix, and suffixes with the same Lyndon
prefix form a *group*. Phase one finds the groups and their order. It starts with one group per
byte value and processes groups in descending order. Each member's prefix is then final and is
appended to that of its previous smaller suffix, which moves to a new group just above its old one.
Phase two processes groups in ascending order and sorts each by the suffix following the prefix.

Each suffix is processed once per phase. One NumPy call per suffix would be too slow, so the work is
vectorized across strings: each step orders the next group of every string with a single sort.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np


def build_suffix_arrays(content: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Build a suffix array for each of the byte strings concatenated in ``content``.

    The arrays are concatenated in the same order and contain offsets into ``content``. Suffixes
    stop at the end of their own string. Batches of similar-length strings sort fastest.
    """
    ends = np.cumsum(lengths)
    string_ids = np.repeat(np.arange(len(lengths)), lengths + 1)
    symbols = np.insert(content.astype(np.int16), ends, -1)

    rank = np.empty(len(symbols), np.int64)
    terminators = ends + np.arange(len(lengths))
    rank[terminators] = terminators - lengths
    for groups in reversed(list(_LyndonGroups(symbols, string_ids, terminators))):
        order = np.argsort(
            groups.tiers * len(rank) + rank[groups.followers], kind="stable"
        )
        rank[groups.members[order]] = groups.slots

    is_content = symbols >= 0
    suffix_arrays = np.empty(len(content), np.int64)
    suffix_arrays[rank[is_content] - string_ids[is_content] - 1] = np.arange(
        len(content)
    )
    return suffix_arrays


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + count)`` into one array."""
    shifts = (starts - counts.cumsum() + counts).repeat(counts)
    return shifts + np.arange(len(shifts))


class _FinalizedGroups(NamedTuple):
    """One finalized group per string, with the sort keys of its members.

    Each member consists of repeats of the group's prefix followed by a smaller suffix (its
    follower). Members sort by tier, which increases with group and repeat count, then by follower.
    """

    members: np.ndarray
    tiers: np.ndarray
    followers: np.ndarray
    slots: np.ndarray


class _LyndonGroups:
    """Phase one. Each group occupies a range of array slots and is identified by its first slot.

    The prefixes of unfinished suffixes partition each string and form a doubly linked list. When a
    suffix is processed, the nearest node to its left outside its group is its previous smaller
    suffix. If there is none, the preceding string's terminator acts as a sentinel.
    """

    def __init__(
        self, symbols: np.ndarray, string_ids: np.ndarray, terminators: np.ndarray
    ) -> None:
        size = len(symbols)
        by_symbol = np.argsort(symbols, kind="stable")
        order = by_symbol[np.argsort(string_ids[by_symbol], kind="stable")]
        group_starts, counts = _find_equal_runs(string_ids * 512 + symbols[order])

        self._left = np.arange(-1, size - 1)
        self._right = np.arange(1, size + 1)
        self._group, self._end_of, self._ending_at = np.zeros((3, size + 1), np.int64)
        # Member lists may contain stale entries for suffixes that have moved to another group.
        self._listed = np.empty(2 * size, np.int64)
        self._n_listed = 0
        self._list_start, self._list_size = np.empty((2, size), np.int64)
        self._open(group_starts, counts, order)
        self._tops, self._floors = terminators + 1, self._group[terminators] + 1

    def __iter__(self) -> Iterator[_FinalizedGroups]:
        upper_bounds = self._tops
        lower_bounds = self._floors
        while (unfinished := upper_bounds > lower_bounds).any():
            upper_bounds = upper_bounds[unfinished]
            lower_bounds = lower_bounds[unfinished]
            groups = self._ending_at[upper_bounds]
            yield self._finish(groups, upper_bounds - groups)
            upper_bounds = groups

    def _finish(self, groups: np.ndarray, sizes: np.ndarray) -> _FinalizedGroups:
        list_sizes = self._list_size[groups]
        candidates = self._listed[concat_ranges(self._list_start[groups], list_sizes)]
        members = candidates[self._group[candidates] == groups.repeat(list_sizes)]

        # Adjacent members share the same previous smaller suffix.
        left = self._left[members]
        run_heads, repeats = _split_at_gaps(left[1:] != members[:-1])
        run_tails = run_heads + repeats - 1
        prev_smaller = left[run_heads]
        followers = self._right[members[run_tails]]
        self._left[followers], self._right[prev_smaller] = prev_smaller, followers
        self._promote(prev_smaller, repeats)

        tiers = (
            groups.repeat(sizes) + run_tails.repeat(repeats) - np.arange(len(members))
        )
        return _FinalizedGroups(
            members, tiers, followers.repeat(repeats), concat_ranges(groups, sizes)
        )

    def _promote(self, suffixes: np.ndarray, repeats: np.ndarray) -> None:
        """Move suffixes to new groups at the end of their old ones, by ascending repeat count."""
        old_groups = self._group[suffixes]
        keys = old_groups * len(self._group) + repeats
        order = keys.argsort(kind="stable")
        run_heads, counts = _find_equal_runs(keys[order])
        old_groups = old_groups[order[run_heads]]

        sibling_starts, n_siblings = _find_equal_runs(old_groups)
        offsets_from_end = (run_heads + counts)[sibling_starts + n_siblings - 1].repeat(
            n_siblings
        ) - run_heads
        new_groups = self._end_of[old_groups] - offsets_from_end
        shrunk_groups = old_groups[sibling_starts]
        ends = new_groups[sibling_starts]
        self._end_of[shrunk_groups] = ends
        is_nonempty = ends > shrunk_groups
        self._ending_at[ends[is_nonempty]] = shrunk_groups[is_nonempty]
        self._open(new_groups, counts, suffixes[order])

    def _open(
        self, groups: np.ndarray, counts: np.ndarray, members: np.ndarray
    ) -> None:
        start, ends = self._n_listed, groups + counts
        self._n_listed += len(members)
        self._listed[start : self._n_listed] = members
        self._list_start[groups] = start + counts.cumsum() - counts
        self._list_size[groups] = counts
        self._group[members] = groups.repeat(counts)
        self._end_of[groups], self._ending_at[ends] = ends, groups


def _find_equal_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal values."""
    return (
        _split_at_gaps(values[1:] != values[:-1]) if len(values) else (values, values)
    )


def _split_at_gaps(is_gap: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return run starts and lengths, given a gap flag for each pair of adjacent elements."""
    boundaries = np.concatenate([[True], is_gap, [True]]).nonzero()[0]
    return boundaries[:-1], boundaries[1:] - boundaries[:-1]
