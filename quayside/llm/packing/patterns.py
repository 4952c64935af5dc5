"""Bin packing of piece lengths into sequences: exact fits first, then best-fit decreasing for the remainder.

Planning uses the length histogram. Each pattern is repeated as often as the available pieces allow, so plan size and
cost depend on the sequence capacity rather than the number of pieces.
"""

from collections import Counter, defaultdict
from collections.abc import Mapping

import numpy as np

Pattern = tuple[int, ...]


def plan_patterns(histogram: Mapping[int, int], capacity: int) -> Counter[Pattern]:
    """Return the number of sequences per packing pattern, covering every piece in the histogram exactly once."""
    if any(length is None or not 0 < length <= capacity for length in histogram):
        raise ValueError(f"Every piece must have a length from 1 to {capacity}.")
    inventory = _PieceInventory(histogram, capacity)
    patterns = Counter()
    residual = Counter()
    for longest in sorted(histogram, reverse=True):
        while inventory.counts[longest]:
            if pattern := inventory.exact_fill(longest):
                patterns[pattern] += inventory.consume(pattern)
            else:
                residual[longest] += inventory.consume((longest,))
    return patterns + best_fit_decreasing(residual, capacity)


def best_fit_decreasing(
    histogram: Mapping[int, int], capacity: int
) -> Counter[Pattern]:
    """Assign each piece, longest first, to the fullest sequence that has room for it."""
    patterns_by_gap: defaultdict[int, Counter[Pattern]] = defaultdict(Counter)
    patterns_by_gap[capacity][()] = sum(histogram.values())
    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining:
            gap = min(
                gap
                for gap, sequences in patterns_by_gap.items()
                if gap >= length and sequences
            )
            pattern, num_open = patterns_by_gap[gap].popitem()
            pieces_per_sequence = min(gap // length, remaining)
            num_filled = min(num_open, remaining // pieces_per_sequence)
            if num_filled < num_open:
                patterns_by_gap[gap][pattern] = num_open - num_filled
            patterns_by_gap[gap - pieces_per_sequence * length][
                pattern + (length,) * pieces_per_sequence
            ] += num_filled
            remaining -= num_filled * pieces_per_sequence
    return Counter(
        {
            pattern: count
            for sequences in patterns_by_gap.values()
            for pattern, count in sequences.items()
            if pattern
        }
    )


class _PieceInventory:
    """Available piece counts, with lookup tables counting the ways two or three lengths add up to each sum."""

    def __init__(self, histogram: Mapping[int, int], capacity: int) -> None:
        self._capacity = capacity
        self.counts = np.zeros(capacity + 1, np.int64)
        self.counts[list(histogram)] = list(histogram.values())
        self._singles = np.sign(self.counts)
        self._pairs = np.convolve(self._singles, self._singles)[: capacity + 1]
        self._triples = np.convolve(self._pairs, self._singles)[: capacity + 1]

    def exact_fill(self, longest: int) -> Pattern | None:
        """Return a pattern containing `longest` that fills a sequence exactly, or None if none is found.

        Long pieces are added greedily until the remaining gap can be filled with at most three pieces.
        """
        pattern = []
        available = self.counts.copy()
        gap = self._capacity
        while longest:
            pattern.append(longest)
            available[longest] -= 1
            gap -= longest
            if (complement := self._complement(gap, available)) is not None:
                return tuple(sorted(pattern + complement, reverse=True))
            # Leave at least half the gap unfilled, because larger gaps have many more exact fits.
            longest = int(np.flatnonzero(available[: gap // 2 + 1]).max(initial=0))
        return None

    def consume(self, pattern: Pattern) -> int:
        """Remove as many copies of the pattern as the inventory allows and return the number removed."""
        required_counts = Counter(pattern)
        num_copies = min(
            int(self.counts[length]) // required
            for length, required in required_counts.items()
        )
        for length, required in required_counts.items():
            self.counts[length] -= num_copies * required
            if not self.counts[length]:
                self._unlist(length)
        return num_copies

    def _complement(self, gap: int, available: np.ndarray) -> list[int] | None:
        """Find the fewest lengths (up to three) that sum to `gap`, preferring similar ones to conserve short pieces."""
        if not gap or available[gap]:
            return [gap] if gap else []
        if pair := self._pair(gap, available):
            return pair
        if self._triples[gap]:
            for shortest in np.flatnonzero(available[: gap // 3 + 1])[::-1].tolist():
                available[shortest] -= 1
                pair = self._pair(gap - shortest, available)
                available[shortest] += 1
                if pair:
                    return [*pair, shortest]
        return None

    def _pair(self, gap: int, available: np.ndarray) -> list[int] | None:
        if not self._pairs[gap]:
            return None
        shorter = np.flatnonzero(available[: gap // 2 + 1])
        shorter = shorter[available[gap - shorter] > (2 * shorter == gap)]
        return [gap - int(shorter[-1]), int(shorter[-1])] if len(shorter) else None

    def _unlist(self, length: int) -> None:
        """Remove all combinations that use an exhausted length from the lookup tables."""

        def shift(sum_counts: np.ndarray, multiple: int) -> np.ndarray:
            return np.concatenate([np.zeros(multiple * length, np.int64), sum_counts])[
                : len(sum_counts)
            ]

        unit_impulse = np.zeros_like(self._singles)
        unit_impulse[0], self._singles[length] = 1, 0
        self._pairs -= 2 * shift(self._singles, 1) + shift(unit_impulse, 2)
        self._triples -= (
            3 * shift(self._pairs, 1)
            + 3 * shift(self._singles, 2)
            + shift(unit_impulse, 3)
        )
