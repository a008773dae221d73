"""Bin completion (Korf, 2003): branch-and-bound packing of one shard's items into bins (training sequences).

Each search node puts the longest remaining item into a new bin; its branches are the undominated ways
to fill the residual capacity, in order of increasing waste. A branch is pruned once its waste is too
high to improve on the incumbent. Incumbents come from best-fit decreasing, applied to all items at
the start and to the remaining items as the search goes deeper.

Items of equal length are interchangeable, so a bin is represented as a tuple of lengths.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence

BinPattern = tuple[int, ...]


def _lowest_set_bit(bits: int) -> int:
    return (bits & -bits).bit_length() - 1


def best_fit_decreasing(counts: Sequence[int]) -> list[BinPattern]:
    """Pack items by best-fit decreasing. ``counts`` holds the number of items of each length from 0 to the capacity."""
    capacity = len(counts) - 1
    bins_by_residual = defaultdict(list)
    residual_mask = 0
    for length in range(capacity, 0, -1):
        for _ in range(counts[length]):
            residual, pattern = capacity, ()
            if residual_mask >> length:
                residual = length + _lowest_set_bit(residual_mask >> length)
                pattern = bins_by_residual[residual].pop()
                if not bins_by_residual[residual]:
                    residual_mask ^= 1 << residual
            bins_by_residual[residual - length].append((*pattern, length))
            residual_mask |= 1 << (residual - length)
    return [pattern for bins in bins_by_residual.values() for pattern in bins]


def waste_lower_bound(counts: Sequence[int]) -> int:
    """Return a lower bound on wasted capacity.

    This is the space next to items longer than half the capacity that short items could not fill even if split.
    """
    capacity, carry, waste = len(counts) - 1, 0, 0
    for residual in range((capacity + 1) // 2):
        carry += residual * (counts[residual] - counts[capacity - residual])
        waste = waste + max(-carry, 0)
        carry = max(carry, 0)
    return waste


class _PieceInventory:
    """Tracks the unpacked items. Items yielded by a generator stay removed until that generator is advanced."""

    def __init__(self, counts: Sequence[int], steps: int):
        self.counts, self.steps = list(counts), steps
        self.lengths = sum(1 << length for length, count in enumerate(counts) if count)

    def _change(self, length: int, delta: int) -> None:
        self.counts[length] += delta
        if self.counts[length] == max(delta, 0):
            self.lengths ^= 1 << length

    def _subsets(
        self, total: int, num_items: int, max_length: int
    ) -> Iterator[BinPattern]:
        """Yield subsets of ``num_items`` items that sum to ``total``, most balanced first to save short items for later."""
        if not num_items:
            yield ()
            return
        max_length = min(
            max_length, total - (num_items - 1) * max(_lowest_set_bit(self.lengths), 1)
        )
        for length in range(-(-total // num_items), max_length + 1):
            self.steps -= 1
            if self.steps < 0:
                return
            if self.counts[length] and (num_items != 2 or self.counts[total - length]):
                self._change(length, -1)
                for rest in self._subsets(total - length, num_items - 1, length):
                    yield (length, *rest)
                self._change(length, 1)

    def _is_dominated(self, subset: BinPattern, waste: int) -> bool:
        """Check whether an unpacked item could be added to the subset, or replace one shorter item or several items."""
        item_mask, sum_mask = 0, 0
        for length in subset:
            item_mask, sum_mask = (
                item_mask | 1 << length,
                sum_mask | (item_mask | sum_mask) << length,
            )
        replaceable_mask = 1 | item_mask | sum_mask
        return bool(sum_mask & self.lengths) or any(
            replaceable_mask << extra & self.lengths for extra in range(1, waste + 1)
        )

    def completions(self, max_waste: int) -> Iterator[BinPattern]:
        """Yield the undominated bins containing the longest item, ordered by increasing waste and then item count."""
        longest = self.lengths.bit_length() - 1
        residual = len(self.counts) - 1 - longest
        self._change(longest, -1)
        shortest = _lowest_set_bit(self.lengths) if self.lengths else residual + 1
        for waste in range(min(residual, max_waste) + 1):
            total = residual - waste
            for num_items in range(-(-total // longest), total // shortest + 1):
                self.steps -= 1
                if self.steps < 0:
                    break
                for subset in self._subsets(total, num_items, longest):
                    if not self._is_dominated(subset, waste):
                        yield (longest, *subset)
        self._change(longest, 1)


def pack_by_bin_completion(counts: Sequence[int], steps: int) -> list[BinPattern]:
    """Return the packing with the fewest bins found within ``steps`` steps. It is optimal if the search ends sooner.

    Every item is always packed, and the result never uses more bins than best-fit decreasing.
    """
    capacity = len(counts) - 1
    total_tokens = sum(length * count for length, count in enumerate(counts))
    min_bins = -(-(total_tokens + waste_lower_bound(counts)) // capacity)
    incumbent, inventory = best_fit_decreasing(counts), _PieceInventory(counts, steps)
    path, branches, total_waste, next_heuristic_depth = [], [], 0, 0

    def get_waste_budget() -> int:
        return (len(incumbent) - 1) * capacity - total_tokens - total_waste

    while len(incumbent) > min_bins:
        if len(branches) == len(path):
            branches.append(inventory.completions(get_waste_budget()))
        inventory.steps -= 1
        pattern = next(branches[-1], None)
        if pattern:
            path.append(pattern)
            total_waste += capacity - sum(pattern)
        else:
            branches.pop()
        if (
            not inventory.lengths
            or inventory.steps < 0
            or len(path) > next_heuristic_depth
        ):
            incumbent = min(
                incumbent, path + best_fit_decreasing(inventory.counts), key=len
            )
            next_heuristic_depth = len(path) + (len(incumbent) - len(path)) // 4
        if inventory.steps < 0 or not branches:
            break
        if not pattern or not inventory.lengths or get_waste_budget() < 0:
            total_waste -= capacity - sum(path.pop())
    return incumbent
