"""Bin packing on a histogram of lengths: dominance reduction, then best-fit decreasing.

Items of equal length are interchangeable, so the plan is computed from counts. Its size and cost depend only on
the capacity, not on the number of items.
"""

from bisect import bisect_left, insort
from typing import NamedTuple

import numpy as np


class BinRun(NamedTuple):
    """An assignment of items of one `length`, starting at `first_rank`, to `n_bins` consecutive bins starting at
    `first_bin`. Each bin receives `per_bin` items, starting at `first_offset`."""

    length: int
    first_rank: int
    first_bin: int
    n_bins: int
    per_bin: int
    first_offset: int


def _find_dominant_set(length: int, remaining_counts: np.ndarray) -> list[int] | None:
    """Return the item lengths of a feasible bin that dominates all others containing an item of `length`, or None.

    Bin A dominates bin B if B's items can be partitioned so that each group fits in place of one of A's items.
    Some optimal packing then contains the dominant bin (Martello and Toth, 1990).
    """
    residual = len(remaining_counts) - 1 - length
    available = remaining_counts[: residual + 1].copy()
    if length <= residual:
        available[length] -= 1
    # No dominance rule needs more than three items of the same length.
    items = np.repeat(np.arange(residual + 1), np.minimum(available, 3))
    max_items = np.searchsorted(np.cumsum(items[:3]), residual, side="right")
    if max_items == 0:
        return [length]
    largest, rest = int(items[-1]), items[:-1]
    if max_items == 1 or largest == residual:
        return [length, largest]
    if max_items > 2:
        return None
    # At most two more items fit. Take the largest that fits, then the largest that fits in the remaining space.
    n_fitting = np.searchsorted(rest, residual - largest, side="right")
    if n_fitting == 0:
        pair_indices = (
            np.minimum(
                np.searchsorted(items, residual - items, side="right"),
                np.arange(len(items)),
            )
            - 1
        )
        max_pair_sum = (items + items[pair_indices])[pair_indices >= 0].max()
        return [length, largest] if max_pair_sum <= largest else None
    larger = items[n_fitting:]
    two_larger_fit = len(larger) > 1 and larger[0] + larger[1] <= residual
    return None if two_larger_fit else [length, largest, int(rest[n_fitting - 1])]


def reduce_by_dominance(remaining_counts: np.ndarray) -> list[tuple[list[int], int]]:
    """Remove all dominant sets in place from `remaining_counts`, the item count per length up to the capacity.

    Returns each set with its bin count. Removing items only eliminates alternatives, so a dominant set stays
    dominant until its items are exhausted.
    """
    dominant_sets, previous_count = [], -1
    while previous_count < len(dominant_sets):
        previous_count = len(dominant_sets)
        for length in np.flatnonzero(remaining_counts)[::-1].tolist():
            while remaining_counts[length] and (
                lengths := _find_dominant_set(length, remaining_counts)
            ):
                n_bins = min(
                    int(remaining_counts[member]) // lengths.count(member)
                    for member in lengths
                )
                np.subtract.at(remaining_counts, lengths, n_bins)
                dominant_sets.append((lengths, n_bins))
    return dominant_sets


def plan_bins(counts: dict[int, int], capacity: int) -> list[BinRun]:
    """Assign `counts[length]` items of each length from 1 to `capacity` to bins numbered consecutively from 0."""
    if not all(1 <= length <= capacity for length in counts):
        raise ValueError(f"Every length must be between 1 and the capacity, {capacity}")
    remaining_counts = np.zeros(capacity + 1, np.int64)
    remaining_counts[list(counts)] = list(counts.values())
    runs, n_placed = [], dict.fromkeys(counts, 0)

    def add_run(
        length: int, first_bin: int, n_bins: int, per_bin: int, first_offset: int
    ) -> None:
        runs.append(
            BinRun(length, n_placed[length], first_bin, n_bins, per_bin, first_offset)
        )
        n_placed[length] += n_bins * per_bin

    next_bin = 0
    for lengths, n_bins in reduce_by_dominance(remaining_counts):
        for position, length in enumerate(lengths):
            add_run(length, next_bin, n_bins, 1, sum(lengths[:position]))
        next_bin += n_bins

    # Sorted ranges of equally full bins: (residual capacity, first bin, bin count). Start with one empty bin per item.
    bin_ranges = [(capacity, next_bin, int(remaining_counts.sum()))]
    for length in np.flatnonzero(remaining_counts)[::-1].tolist():
        while n_unplaced := counts[length] - n_placed[length]:
            residual, first_bin, n_open = bin_ranges.pop(
                bisect_left(bin_ranges, (length,))
            )
            # The best-fit bin remains the best fit as long as it can hold another item of this length.
            per_bin = min(residual // length, n_unplaced)
            n_bins = min(n_open, n_unplaced // per_bin)
            add_run(length, first_bin, n_bins, per_bin, capacity - residual)
            insort(bin_ranges, (residual - per_bin * length, first_bin, n_bins))
            if n_bins < n_open:
                insort(bin_ranges, (residual, first_bin + n_bins, n_open - n_bins))
    return runs
