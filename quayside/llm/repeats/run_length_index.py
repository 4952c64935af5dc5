"""A run-length Burrows-Wheeler transform (BWT) with sampled run boundaries (Gagie, Navarro and Prezza, JACM 2020).

Duplicate passages lengthen existing BWT runs and add few new ones. The index samples the suffix array only at run
boundaries, which is enough to recover the match length and source of every position: within a run, a match is the next
position's match extended by one byte. Bytes are therefore compared only once per run.
"""

from collections.abc import Iterator

import numpy as np

from quayside.llm.common.arrays import run_offsets
from quayside.llm.common.words import uint64_windows

_COMPARE_BATCH_CELLS = 1 << 16


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling. The last symbol must be unique."""
    size = len(symbols)
    bits = int(max(size, symbols.max())).bit_length()
    positions = np.arange(size)
    ranks = symbols.astype(np.int64)
    step = 1
    while True:
        keys = ranks << bits
        keys[:-step] |= ranks[step:]
        if 3 * bits < 64:
            # Pack the position into the key, since sort is several times faster than argsort.
            keys <<= bits
            keys |= positions
            keys.sort()
            order = keys & ((1 << bits) - 1)
            keys >>= bits
        else:
            order = np.argsort(keys)
            keys = keys[order]
        ranks[order[0]] = 0
        ranks[order[1:]] = np.cumsum(keys[1:] != keys[:-1])
        if ranks[order[-1]] == size - 1:
            return order
        step *= 2


class RunLengthIndex:
    """Run-length BWT index over concatenated passages. Positions include a unique terminator after each passage."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray) -> None:
        num_passages = len(offsets) - 1
        self.starts = offsets + np.arange(num_passages + 1)
        self._text = np.insert(data, offsets[1:], 0)
        symbols = self._text.astype(np.int32) + num_passages
        symbols[self.starts[1:] - 1] = np.arange(num_passages)

        suffixes = suffix_array(symbols)
        bwt = symbols[suffixes - 1]
        run_bounds = run_offsets(bwt)
        # Shift the symbols back so that bytes have their original values and terminators are negative.
        self.run_symbols = bwt[run_bounds[:-1]] - num_passages
        self.run_lengths = np.diff(run_bounds)
        self.first_samples = suffixes[run_bounds[:-1]]
        self.last_samples = suffixes[run_bounds[1:] - 1]

    def matching_statistics(
        self, runs_per_batch: int = 1 << 15
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield all positions in order, each with the source and length of its longest match in a lower-ranked suffix.

        The source of a run's first sample is the previous run's last sample. From there to the next sample, the source
        advances with the position and the match length decreases.
        """
        order = np.argsort(self.first_samples)
        samples = self.first_samples[order]
        sources = np.roll(self.last_samples, 1)[order]
        gaps = np.diff(samples, append=self.run_lengths.sum())
        for start in range(0, len(samples), runs_per_batch):
            batch_samples, batch_sources, batch_gaps = (
                values[start : start + runs_per_batch]
                for values in (samples, sources, gaps)
            )
            positions = np.arange(batch_samples[0], batch_samples[-1] + batch_gaps[-1])
            match_ends = batch_samples + self._common_lengths(
                batch_samples, batch_sources
            )
            yield positions, positions + np.repeat(
                batch_sources - batch_samples, batch_gaps
            ), np.repeat(match_ends, batch_gaps) - positions

    def repeated(self, length: int) -> np.ndarray:
        """Return a mask of the positions whose `length`-byte window also starts at an earlier position.

        Matches of at least `length` bytes link all occurrences of a window. All but the earliest are flagged.
        """
        all_positions = np.arange(len(self._text))
        parents = all_positions.copy()
        for positions, sources, lengths in self.matching_statistics():
            parents[positions] = np.where(lengths >= length, sources, positions)
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
        earliest = all_positions.copy()
        np.minimum.at(earliest, parents, all_positions)
        return earliest[parents] < all_positions

    def _common_lengths(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the longest common prefix length of each position pair. The stride grows as fewer pairs remain."""
        max_lengths = np.minimum(
            *(
                self.starts[np.searchsorted(self.starts, pos, "right")] - 1 - pos
                for pos in (left, right)
            )
        )
        cells = uint64_windows(self._text)
        lengths = np.zeros(len(left), np.int64)
        active = np.flatnonzero(max_lengths)
        while len(active):
            width = min(
                max(_COMPARE_BATCH_CELLS // len(active), 1),
                int(max_lengths[active].max()) // 8 + 1,
            )
            offsets = lengths[active, None] + 8 * np.arange(width)
            left_cells, right_cells = (
                cells[np.minimum(pos[active, None] + offsets, len(cells) - 1)]
                for pos in (left, right)
            )
            diffs = left_cells ^ right_cells
            mismatch_index = (diffs != 0).argmax(axis=1)
            first_diff = diffs[np.arange(len(active)), mismatch_index]
            equal_bytes = np.bitwise_count(~first_diff & (first_diff - 1)) // 8
            lengths[active] += np.where(
                first_diff, 8 * mismatch_index + equal_bytes, 8 * width
            )
            active = active[(first_diff == 0) & (lengths[active] < max_lengths[active])]
        return np.minimum(lengths, max_lengths)
