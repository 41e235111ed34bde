"""Bin packing on a histogram: Martello-Toth reduction, then best-fit decreasing.

See Martello and Toth, "Lower bounds and reduction procedures for the bin packing problem" (1990).
Items of equal length are interchangeable, so both steps process identical bins as a group. Runtime
and output size are bounded in terms of the capacity, regardless of the number of items.
"""

from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Mapping
from dataclasses import dataclass, replace
from operator import attrgetter


@dataclass(frozen=True)
class Bins:
    """`count` identical bins, each with free capacity `room` and (length, item count) `contents`."""

    count: int
    room: int
    contents: tuple[tuple[int, int], ...] = ()

    def taking(self, num_bins: int, length: int, items_per_bin: int) -> "Bins":
        """Return `num_bins` of these bins, each with `items_per_bin` items of `length` added."""
        return Bins(
            num_bins,
            self.room - length * items_per_bin,
            (*self.contents, (length, items_per_bin)),
        )


def pack_histogram(counts: Mapping[int, int], capacity: int) -> list[Bins]:
    """Pack `counts[length]` items of each length from 1 to `capacity` into bins."""
    fixed_bins, remaining = reduce_by_dominance(counts, capacity)
    return fixed_bins + best_fit_decreasing(remaining, capacity)


def reduce_by_dominance(
    counts: Mapping[int, int], capacity: int
) -> tuple[list[Bins], Counter]:
    """Return bins of up to three items that belong to an optimal packing, and the remaining counts.

    Set A dominates set B if B can be partitioned into subsets, each no larger than a distinct item
    of A. A set that dominates all others containing the same item can be fixed as a bin. It remains
    dominant as items are removed, so it is repeated as often as the remaining counts allow.
    """
    remaining, fixed_bins = +Counter(counts), []
    lengths = sorted(remaining)
    while True:
        prev_num_fixed = len(fixed_bins)
        for length in lengths[::-1]:
            while remaining[length] and (
                items := _find_dominant_set(remaining, lengths, length, capacity)
            ):
                item_counts = Counter(items)
                num_bins = min(
                    remaining[size] // per_bin for size, per_bin in item_counts.items()
                )
                fixed_bins.append(
                    Bins(num_bins, capacity - sum(items), tuple(item_counts.items()))
                )
                for size, per_bin in item_counts.items():
                    remaining[size] -= num_bins * per_bin
                    if not remaining[size]:
                        del lengths[bisect_left(lengths, size)]
        if len(fixed_bins) == prev_num_fixed:
            return fixed_bins, +remaining


def _find_dominant_set(
    remaining: Counter, lengths: list[int], item: int, capacity: int
) -> tuple[int, ...] | None:
    def find_largest_fit(limit: int, *reserved: int) -> int:
        indices = range(bisect_right(lengths, limit) - 1, -1, -1)
        sizes = map(lengths.__getitem__, indices)
        return next(
            (size for size in sizes if remaining[size] > (item, *reserved).count(size)),
            0,
        )

    free_capacity = capacity - item
    if not (best_fit := find_largest_fit(free_capacity)):
        return (item,)
    smallest = [
        x for x in lengths[:4] for _ in range(min(3, remaining[x] - (x == item)))
    ][:3]
    if (
        best_fit == free_capacity
        or len(smallest) < 2
        or sum(smallest[:2]) > free_capacity
    ):
        return item, best_fit
    if len(smallest) == 3 and sum(smallest) <= free_capacity:
        return None
    # At most two more items fit: pair each candidate for the larger one with the best smaller one.
    candidates = [
        x
        for x in lengths[: bisect_right(lengths, free_capacity)]
        if remaining[x] > (x == item)
    ]
    pairs = {
        x: second
        for x in candidates
        if (second := find_largest_fit(min(x, free_capacity - x), x))
    }
    if best_fit >= max(map(sum, pairs.items())):
        return item, best_fit
    if pairs.get(best_fit) == max(pairs.values()):
        return item, best_fit, pairs[best_fit]
    return None


def best_fit_decreasing(counts: Mapping[int, int], capacity: int) -> list[Bins]:
    """Place each item, longest first, into the fullest bin that can hold it.

    That bin remains the best fit for items of the same length, so as many as fit are added at once.
    """
    by_free_capacity = attrgetter("room")
    bins = [Bins(sum(counts.values()), capacity)]
    for length, remaining in sorted(counts.items(), reverse=True):
        while remaining:
            best_fit = bins.pop(bisect_left(bins, length, key=by_free_capacity))
            items_per_bin = min(best_fit.room // length, remaining)
            num_bins = min(best_fit.count, remaining // items_per_bin)
            insort(
                bins,
                best_fit.taking(num_bins, length, items_per_bin),
                key=by_free_capacity,
            )
            if num_bins < best_fit.count:
                insort(
                    bins,
                    replace(best_fit, count=best_fit.count - num_bins),
                    key=by_free_capacity,
                )
            remaining -= num_bins * items_per_bin
    return [group for group in bins if group.contents]
