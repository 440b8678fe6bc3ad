"""Bin packing by bin completion (Korf, 2002) over a histogram of item lengths.

Best-fit decreasing provides the initial incumbent. A depth-first branch-and-bound search then fills
one bin at a time, starting with the longest remaining item. It tries only undominated patterns and
prunes a branch as soon as the wasted-space bound shows that it cannot beat the incumbent.

Items of equal length are interchangeable, so the search works on counts and a branch may apply a
pattern to many bins at once. Its cost depends on the capacity, not on the number of items.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping

import numpy as np

MAX_SEARCH_STEPS = 20_000

# A pattern describes one bin's contents as (length, copies) pairs in descending order of length.
BinPattern = tuple[tuple[int, int], ...]
PackingPlan = Counter[BinPattern]


def plan_bins(
    histogram: Mapping[int, int], capacity: int, steps: int = MAX_SEARCH_STEPS
) -> PackingPlan:
    """Return the number of bins per pattern needed to pack exactly the items in ``histogram``.

    The plan is optimal if the search finishes within ``steps``, and is never worse than best fit.
    """
    if not all(0 < length <= capacity for length in histogram):
        raise ValueError(f"lengths must lie between 1 and {capacity}")
    counts = np.zeros(capacity + 1, np.int64)
    counts[list(histogram)] = list(histogram.values())
    return _BinCompletionSearch(counts, steps).improve(
        best_fit_decreasing(histogram, capacity)
    )


def best_fit_decreasing(histogram: Mapping[int, int], capacity: int) -> PackingPlan:
    """Pack items in descending order of length, placing each in the fullest bin that fits it."""
    bins_by_free_space: list[PackingPlan] = [Counter() for _ in range(capacity + 1)]
    bins_by_free_space[capacity][()] = sum(histogram.values())
    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining:
            free_space = next(
                space
                for space in range(length, capacity + 1)
                if bins_by_free_space[space]
            )
            pattern, available_bins = bins_by_free_space[free_space].popitem()
            copies = min(free_space // length, remaining)
            n_bins = min(available_bins, remaining // copies)
            if n_bins < available_bins:
                bins_by_free_space[free_space][pattern] = available_bins - n_bins
            bins_by_free_space[free_space - copies * length][
                (*pattern, (length, copies))
            ] += n_bins
            remaining -= n_bins * copies
    return Counter(
        {
            pattern: n
            for plan in bins_by_free_space[:capacity]
            for pattern, n in plan.items()
        }
    )


def bin_count_lower_bound(counts: np.ndarray) -> int:
    """Return the wasted-space lower bound on the bin count; ``counts`` is indexed by length.

    Items longer than half the capacity never share a bin. The gaps they leave of size at most ``g``
    can only hold items of length at most ``g``, so any space those items cannot fill is wasted.
    """
    capacity = len(counts) - 1
    volumes = counts * np.arange(capacity + 1)
    gaps = np.arange((capacity + 1) // 2)
    waste = np.cumsum(counts[capacity - gaps] * gaps - volumes[gaps]).max(initial=0)
    return -(-int(volumes.sum() + waste) // capacity)


class _BinCompletionSearch:
    def __init__(self, counts: np.ndarray, steps: int) -> None:
        self._counts = counts
        self._capacity = len(counts) - 1
        self._steps = steps

    def improve(self, incumbent: PackingPlan) -> PackingPlan:
        lower_bound = bin_count_lower_bound(self._counts)
        upper_bound = incumbent.total()
        bins_used = 0
        path: list[tuple[BinPattern, int]] = []
        branches = [self._branches(upper_bound - 1)]
        while branches and upper_bound > lower_bound and self._steps > 0:
            if len(path) == len(branches):
                pattern, n_bins = path.pop()
                bins_used += self._take(pattern, -n_bins)
            choice = next(branches[-1], None)
            if choice is None:
                branches.pop()
                continue
            path.append(choice)
            bins_used += self._take(*choice)
            min_bins_needed = bin_count_lower_bound(self._counts)
            if bins_used + min_bins_needed >= upper_bound:
                continue
            if min_bins_needed:
                branches.append(self._branches(upper_bound - 1 - bins_used))
            else:
                upper_bound, incumbent = bins_used, Counter()
                for pattern, n_bins in path:
                    incumbent[pattern] += n_bins
        return incumbent

    def _take(self, pattern: BinPattern, n_bins: int) -> int:
        for length, copies in pattern:
            self._counts[length] -= copies * n_bins
        return n_bins

    def _branches(self, bins_left: int) -> Iterator[tuple[BinPattern, int]]:
        """Yield each undominated pattern containing the longest item, least waste first.

        Each pattern is tried with the largest possible bin count and then with a single bin, which
        keeps the search complete.
        """
        lengths = np.flatnonzero(self._counts).tolist()
        counts = dict(zip(lengths, self._counts[lengths].tolist()))
        slack = bins_left * self._capacity - sum(
            length * n for length, n in counts.items()
        )
        longest = lengths[-1]
        free_space = self._capacity - longest
        candidate_counts = {
            k: n - (k == longest) for k, n in counts.items() if k <= free_space
        }
        subsets = _SubsetSumEnumerator(candidate_counts, free_space)
        for waste in range(min(free_space, slack) + 1):
            for completion in subsets.adding_up_to(free_space - waste):
                self._steps -= 1
                if self._steps < 0:
                    return
                if not _is_dominated(completion, candidate_counts, waste):
                    pattern = tuple(
                        (Counter({longest: 1}) + Counter(dict(completion))).items()
                    )
                    max_bins = min(
                        counts[length] // copies for length, copies in pattern
                    )
                    yield from (
                        (pattern, n_bins) for n_bins in dict.fromkeys([max_bins, 1])
                    )


class _SubsetSumEnumerator:
    """Enumerates item subsets with a given sum, pruning every branch that cannot reach it."""

    def __init__(self, counts: Mapping[int, int], max_sum: int) -> None:
        self._items = list(counts.items())
        # Bit t of _reachable[i] is set if items of the i shortest lengths can sum to t.
        self._reachable = [1]
        full_mask = (2 << max_sum) - 1
        for length, count in self._items:
            sums = self._reachable[-1]
            remaining = min(count, max_sum // length)
            copies = 1
            while remaining and sums != full_mask:
                sums |= (sums << length * copies) & full_mask
                remaining -= copies
                copies = min(2 * copies, remaining)
            self._reachable.append(sums)

    def adding_up_to(
        self, target: int, stop_index: int | None = None
    ) -> Iterator[BinPattern]:
        if target == 0:
            yield ()
            return
        for index in reversed(
            range(len(self._items) if stop_index is None else stop_index)
        ):
            if not self._reachable[index + 1] >> target & 1:
                return
            length, count = self._items[index]
            for copies in range(min(count, target // length), 0, -1):
                if (
                    self._reachable[index] >> (remaining := target - copies * length)
                    & 1
                ):
                    for rest in self.adding_up_to(remaining, index):
                        yield ((length, copies), *rest)


def _is_dominated(
    completion: BinPattern, counts: Mapping[int, int], waste: int
) -> bool:
    """Check if an unused item can be added, or can replace items totalling at most its length."""
    used_counts = dict(completion)
    single_item_sums = multi_item_sums = 0
    for length, copies in completion:
        for _ in range(copies):
            multi_item_sums |= (single_item_sums | multi_item_sums) << length
            single_item_sums |= 1 << length
    for length, count in counts.items():
        if count > used_counts.get(length, 0):
            replaceable_sums = (
                1 | multi_item_sums | (single_item_sums & ~(1 << length))
            ) & ((2 << length) - 1)
            if replaceable_sums >> max(length - waste, 0):
                return True
    return False
