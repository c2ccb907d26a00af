"""Bin packing on a length histogram: large items are paired greedily, and small ones use best-fit decreasing.

Bins with identical contents are processed as a group. Each length splits at most two groups, and a bin holds fewer
than sqrt(2 * capacity) distinct lengths, so the size of a plan depends on the capacity and not on the counts.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections.abc import Mapping
from typing import NamedTuple


class PlacementRun(NamedTuple):
    """A run of items of the same ``length``, starting at ``first_rank``.

    Each of ``bins`` consecutive bins from ``first_bin`` holds ``per_bin`` items, starting at ``offset``.
    """

    length: int
    first_rank: int
    first_bin: int
    bins: int
    per_bin: int
    offset: int


class _BinRange(NamedTuple):
    """Consecutive bins with the same remaining capacity (``gap``)."""

    gap: int
    first: int
    count: int


def plan_bins(counts: Mapping[int, int], capacity: int) -> list[PlacementRun]:
    """Assign ``counts[length]`` items of each length to bins numbered from zero."""
    planner = _BinPlanner(counts, capacity)
    planner.match_large(sorted(length for length in counts if 3 * length > capacity))
    for length in sorted(
        (length for length in counts if 3 * length <= capacity), reverse=True
    ):
        planner.fit_small(length)
    return planner.runs


class _BinPlanner:
    def __init__(self, counts: Mapping[int, int], capacity: int):
        self.runs: list[PlacementRun] = []
        self._counts = counts
        self._left = dict(counts)
        self._capacity = capacity
        self._by_gap: list[_BinRange] = []
        self._opened = 0

    def match_large(self, pending_lengths: list[int]) -> None:
        """Repeatedly pair the longest remaining item with the longest one that fits in the same bin.

        ``pending_lengths`` must be sorted ascending and large enough that no three items fit in a bin.
        """
        remaining = self._left
        while pending_lengths:
            length = pending_lengths[-1]
            num_candidates = bisect_right(
                pending_lengths,
                self._capacity - length,
                hi=len(pending_lengths) - (remaining[length] == 1),
            )
            contents = (
                [length, pending_lengths[num_candidates - 1]]
                if num_candidates
                else [length]
            )
            bins = self._open(
                min(
                    remaining[item_length] // contents.count(item_length)
                    for item_length in contents
                )
            )
            for item_length in contents:
                bins = self._fill(bins, item_length, 1)
                if not remaining[item_length]:
                    pending_lengths.remove(item_length)
            insort(self._by_gap, bins)

    def fit_small(self, length: int) -> None:
        """Place items of ``length`` by best fit. The chosen bin stays the best fit, so fill it until no more fit."""
        while remaining := self._left[length]:
            best_fit_index = bisect_left(self._by_gap, (length,))
            if best_fit_index < len(self._by_gap):
                bins = self._by_gap.pop(best_fit_index)
            else:
                bins = self._open(max(remaining // (self._capacity // length), 1))
            per_bin = min(bins.gap // length, remaining)
            bins_used = min(bins.count, remaining // per_bin)
            if bins_used < bins.count:
                insort(
                    self._by_gap,
                    _BinRange(bins.gap, bins.first + bins_used, bins.count - bins_used),
                )
            insort(
                self._by_gap,
                self._fill(bins._replace(count=bins_used), length, per_bin),
            )

    def _open(self, count: int) -> _BinRange:
        self._opened += count
        return _BinRange(self._capacity, self._opened - count, count)

    def _fill(self, bins: _BinRange, length: int, per_bin: int) -> _BinRange:
        num_placed = self._counts[length] - self._left[length]
        self.runs.append(
            PlacementRun(
                length,
                num_placed,
                bins.first,
                bins.count,
                per_bin,
                self._capacity - bins.gap,
            )
        )
        self._left[length] -= bins.count * per_bin
        return bins._replace(gap=bins.gap - per_bin * length)
