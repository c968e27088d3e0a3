"""Bin packing by bin completion (Korf, "An improved algorithm for optimal bin packing", 2003).

The branch-and-bound search fills one bin at a time, starting with the largest remaining item and branching over the
bin's undominated completions. A branch is pruned once it wastes too much capacity to improve on the incumbent.
Best-fit decreasing provides the initial incumbent, and later ones by completing the search's partial solutions.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence

Bin = tuple[int, ...]


def best_fit(sizes: Iterable[int], capacity: int) -> list[Bin]:
    """Pack with best-fit decreasing: place each item, largest first, in the fullest bin that can hold it."""
    bins: list[list[int]] = []
    open_bins: list[tuple[int, int]] = []
    for size in sorted(sizes, reverse=True):
        position = bisect_left(open_bins, (size, 0))
        if position < len(open_bins):
            free_space, bin_index = open_bins.pop(position)
        else:
            free_space, bin_index = capacity, len(bins)
            bins.append([])
        bins[bin_index].append(size)
        if free_space > size:
            insort(open_bins, (free_space - size, bin_index))
    return [tuple(items) for items in bins]


def lower_bound(sizes: Sequence[int], capacity: int) -> int:
    """Return a lower bound on the bin count, including unavoidable waste from items larger than half a bin."""
    sorted_sizes = sorted(sizes)
    waste = carryover = next_index = 0
    for size in reversed(sorted_sizes[bisect_right(sorted_sizes, capacity // 2) :]):
        free_space = capacity - size
        while sorted_sizes[next_index] <= free_space:
            carryover += sorted_sizes[next_index]
            next_index += 1
        waste = waste + max(free_space - carryover, 0)
        carryover = max(carryover - free_space, 0)
    return -(-(sum(sorted_sizes) + waste) // capacity)


def pack(sizes: Sequence[int], capacity: int, max_steps: int) -> list[Bin]:
    """Pack all ``sizes`` into bins. Each size must be between 1 and ``capacity``.

    The packing is optimal if the search finishes within ``max_steps``, and never worse than best-fit decreasing.
    """
    return _BinCompletionSearch(sizes, capacity, max_steps).run()


class _StepLimitExceeded(Exception):
    pass


class _BinCompletionSearch:
    def __init__(self, sizes: Sequence[int], capacity: int, max_steps: int):
        self.capacity, self.steps = capacity, max_steps
        self.total = sum(sizes)
        self.fewest = lower_bound(sizes, capacity)
        self.incumbent = best_fit(sizes, capacity)
        # Unpacked items: total count, count per size, and distinct sizes in ascending order.
        self.left = len(sizes)
        self.counts = Counter(sizes)
        self.sizes = sorted(set(sizes))
        self.all_counts = self.counts.copy()

    def run(self) -> list[Bin]:
        closed_bins: list[Bin] = []
        branch_stack = [self._bins(0)]
        best_fit_threshold = self.left // 2
        try:
            while branch_stack and len(self.incumbent) > self.fewest:
                del closed_bins[len(branch_stack) - 1 :]
                items, waste = next(branch_stack[-1], ((), 0))
                if not items:
                    branch_stack.pop()
                    continue
                closed_bins.append(items)
                if self.left <= best_fit_threshold:
                    self._finish_by_best_fit(closed_bins)
                    best_fit_threshold = self.left // 2
                if self.left:
                    branch_stack.append(self._bins(waste))
        except _StepLimitExceeded:
            self._finish_by_best_fit(closed_bins)
        return self.incumbent

    def _finish_by_best_fit(self, closed_bins: list[Bin]) -> None:
        remaining = self.all_counts - Counter(
            size for items in closed_bins for size in items
        )
        self.incumbent = min(
            self.incumbent,
            closed_bins + best_fit(remaining.elements(), self.capacity),
            key=len,
        )

    def _bins(self, waste: int) -> Iterator[tuple[Bin, int]]:
        """Yield each candidate bin containing the largest remaining item, with the cumulative waste.

        A yielded bin's items are excluded from the unpacked items until the generator resumes.
        """
        largest = self.sizes[-1]
        free_space = self.capacity - largest
        self._take((largest,))
        for completion in self._fillings(free_space, waste):
            slack = free_space - sum(completion)
            self._take(completion)
            if not self._dominated(completion, slack):
                yield (largest, *completion), waste + slack
            self._put_back(completion)
        self._put_back((largest,))

    def _affordable(self, waste: int) -> bool:
        return self.total + waste <= (len(self.incumbent) - 1) * self.capacity

    def _fillings(self, free_space: int, waste: int) -> Iterator[Bin]:
        """Yield completions that fit ``free_space`` within the waste bound: fullest first, then by fewest items."""
        # A single item that fits exactly dominates every other completion.
        has_exact_fit = self.counts[free_space] > 0
        for total in [free_space] if has_exact_fit else self._reachable(free_space):
            for completion in (
                [(free_space,)] if has_exact_fit else self._adding_up_to(total)
            ):
                if not self._affordable(waste + free_space - total):
                    return
                yield completion

    def _reachable(self, free_space: int) -> Iterator[int]:
        """Yield the subset sums of the unpacked items up to ``free_space``, in descending order."""
        sum_bitset = 1
        mask = (2 << free_space) - 1
        found_exact_fit = False
        for size in self.sizes[: bisect_right(self.sizes, free_space)]:
            for _ in range(min(self.counts[size], free_space // size)):
                self._step()
                sum_bitset |= (sum_bitset << size) & mask
            if sum_bitset >> free_space and not found_exact_fit:
                found_exact_fit = True
                yield free_space
        if found_exact_fit:
            sum_bitset ^= 1 << free_space
        while sum_bitset:
            total = sum_bitset.bit_length() - 1
            yield total
            sum_bitset ^= 1 << total

    def _adding_up_to(self, total: int) -> Iterator[Bin]:
        if total == 0:
            yield ()
            return
        for count in range(
            -(-total // self.sizes[-1]), min(total // self.sizes[0], self.left) + 1
        ):
            yield from self._choices(total, count, len(self.sizes))

    def _choices(self, total: int, count: int, end: int) -> Iterator[Bin]:
        """Yield each combination of ``count`` items from the first ``end`` sizes that sums to ``total``.

        The most evenly sized combinations come first, which saves small items for the last bins.
        """
        sizes = self.sizes
        start = bisect_left(sizes, total / count, 0, end)
        for index in range(
            start, bisect_right(sizes, total - (count - 1) * sizes[0], 0, end)
        ):
            size = sizes[index]
            for copies in range(min(self.counts[size], count, total // size), 0, -1):
                self._step()
                if copies < count:
                    for smaller_items in self._choices(
                        total - copies * size, count - copies, index
                    ):
                        yield (size,) * copies + smaller_items
                elif copies * size == total:
                    yield (size,) * copies

    def _dominated(self, completion: Bin, slack: int) -> bool:
        """Check whether ``completion`` is dominated.

        It is dominated if an unpacked item fits in ``slack``, or can replace either one smaller item or several items
        whose total size does not exceed its own.
        """
        item_sizes: set[int] = set()
        subset_sums: set[int] = set()
        for size in completion:
            subset_sums |= {size + total for total in item_sizes | subset_sums}
            item_sizes.add(size)
            self._step(1 + len(subset_sums) // 8)
        swap_ranges = [
            (0, slack),
            *((size + 1, size + slack) for size in item_sizes),
            *((total, total + slack) for total in subset_sums),
        ]
        return any(
            bisect_left(self.sizes, low) < bisect_right(self.sizes, high)
            for low, high in swap_ranges
        )

    def _step(self, steps: int = 1) -> None:
        self.steps -= steps
        if self.steps < 0:
            raise _StepLimitExceeded

    def _take(self, items: Bin) -> None:
        self.left -= len(items)
        for size in items:
            self.counts[size] -= 1
            if not self.counts[size]:
                del self.sizes[bisect_left(self.sizes, size)]

    def _put_back(self, items: Bin) -> None:
        self.left += len(items)
        for size in items:
            if not self.counts[size]:
                insort(self.sizes, size)
            self.counts[size] += 1
