"""Approximate multi-pattern matching with q-gram filtering (Rasmussen, Stoye and Myers, JCB 2006).

A pattern matches a text if any of its windows does. By the q-gram lemma, a window of m characters that matches with at
most k edits retains m - q + 1 - kq of its q-grams, which lie on k + 1 adjacent diagonals of the alignment matrix.
Shared q-grams are counted in overlapping diagonal bands. In each band that reaches the threshold, every window offset
is filtered with the same lemma on shorter q-grams. The remaining windows are verified by banded alignment.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from quayside.llm.common.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    slices_by_size,
    ranges,
    offsets_to_row_indices,
    run_offsets,
)
from quayside.llm.common.words import (
    PUNCTUATION_TRANSLATION,
    SPACE,
    uint64_windows,
    translate_texts,
)

_SLOT_BITS = 22
_POSITION_BATCH_SIZE = 1 << 16
_HIT_BATCH_SIZE = 1 << 20
_BAND_BATCH_SIZE = 1 << 10
_WINDOW_BATCH_SIZE = 1 << 12
# An edit affects fewer short q-grams than long ones, so short ones give a tighter bound on edit distance.
_SHORT_Q = 4
# Sentinels that never occur in normalized text, so they match neither the text nor each other.
_END_OF_TEXT, _END_OF_PATTERN = 0, 1
# The no-break space and guillemets, and Unicode's block of typographic spaces, dashes and quotes.
_LATIN_SEPARATORS = [0xA0, 0xAB, 0xBB]
_PUNCTUATION_BLOCK = range(0x2000, 0x2070)


def normalize_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the normalized texts as flat code points, with the start and stop offsets of each text.

    Letters are lowercased. Whitespace and punctuation collapse to single spaces between words.
    """
    data, offsets = translate_texts(pc.utf8_lower(texts), PUNCTUATION_TRANSLATION)
    data[offsets[1:] - 1] = _END_OF_TEXT
    codes = np.frombuffer(
        bytearray(str(data.data, "utf-8", "replace"), "utf-32-le"), "<u4"
    )
    non_ascii = np.flatnonzero(codes > 0x7F)
    codes[
        non_ascii[np.isin(codes[non_ascii], [*_LATIN_SEPARATORS, *_PUNCTUATION_BLOCK])]
    ] = SPACE
    codes = codes[(codes != SPACE) | (np.roll(codes, 1) > SPACE)]
    ends = np.flatnonzero(codes == _END_OF_TEXT)
    return (
        codes,
        np.concatenate([[0], ends + 1])[:-1],
        ends - (codes[ends - 1] == SPACE),
    )


class PatternIndex:
    """A q-gram index over normalized patterns that matches any `window` consecutive characters of a pattern.

    Shorter patterns must match in full, as must all patterns if `window` is unset. Up to `error_percent` edits are
    allowed per 100 characters. Very short patterns allow fewer, so that at least one q-gram stays intact.
    """

    def __init__(
        self, patterns: list[str], error_percent: int, q: int, window: int | None = None
    ) -> None:
        self._q, self._short_q = q, min(q, _SHORT_Q)
        self._lengths = np.array([len(pattern) for pattern in patterns])
        self._longest = int(self._lengths.max())
        self._window = min(window or self._longest, self._longest)
        self._spans = np.minimum(self._lengths, self._window)
        self._budgets = np.minimum(
            self._spans * error_percent // 100, self._spans // q - 1
        )
        self._needed = self._spans - q + 1 - self._budgets * q
        # Each band counts hits in two adjacent bins of diagonals. Consecutive bands start one bin apart.
        self._drift = int(self._budgets.max())
        self._cell_bits = self._drift.bit_length()
        # An alignment's lowest hit is in the first bin, and each edit can shift it one diagonal in either direction.
        self._width = (1 << self._cell_bits) + 2 * self._drift
        self._reach = self._longest + (4 << self._cell_bits)

        padded = "".join(
            pattern.ljust(self._longest, chr(_END_OF_PATTERN)) for pattern in patterns
        )
        codes = np.frombuffer(padded.encode("utf-32-le"), "<u4")
        self._patterns = codes.reshape(len(patterns), self._longest)
        positions = ranges(
            np.arange(len(patterns)) * self._longest, self._lengths - q + 1
        )
        slots = self._slots(codes)[positions]
        self._owners, self._places = np.divmod(
            positions[np.argsort(slots)], self._longest
        )
        self._offsets = lengths_to_offsets(
            np.bincount(slots, minlength=1 << _SLOT_BITS)
        ).astype(np.int32)
        self._occupied = np.diff(self._offsets) > 0

    def search(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, pattern index and minimum edit distance of each matching text-pattern pair."""
        codes, starts, stops = normalize_texts(texts)
        match_batches = [np.empty((3, 0), np.int64)]
        bands = np.concatenate(
            [*match_batches, *self._promising_bands(codes, starts)], axis=1
        )
        for batch_start in range(0, bands.shape[1], _BAND_BATCH_SIZE):
            rows, pattern_ids, diagonals = bands[
                :, batch_start : batch_start + _BAND_BATCH_SIZE
            ]
            positions = (
                diagonals[:, None]
                - self._drift
                + np.arange(self._longest + self._width)
            )
            in_bounds = (starts[rows, None] <= positions) & (
                positions < stops[rows, None]
            )
            edits = self._fewest_edits(
                np.where(in_bounds, codes.take(positions, mode="clip"), _END_OF_TEXT),
                pattern_ids,
            )
            match_batches.append(
                np.stack([rows, pattern_ids, edits])[
                    :, edits <= self._budgets[pattern_ids]
                ]
            )
        matches = np.concatenate(match_batches, axis=1)
        matches = matches[:, np.lexsort(matches[::-1])]
        return tuple(matches[:, run_offsets(matches[0], matches[1])[:-1]])

    def _slots(self, codes: np.ndarray) -> np.ndarray:
        """Return the hash slot of the q-gram at each position. Collisions only add false-positive hits."""
        grams = uint64_windows(codes.astype(np.uint8))[:-1] & ((1 << 8 * self._q) - 1)
        grams *= GOLDEN_GAMMA
        grams >>= 64 - _SLOT_BITS
        return grams.view(np.int64)

    def _hits(
        self, codes: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield q-gram hit positions and their index entry ranges, in batches that overlap by more than a band."""
        for base in range(0, len(codes), _POSITION_BATCH_SIZE):
            slots = self._slots(codes[base : base + _POSITION_BATCH_SIZE + self._reach])
            positions = np.flatnonzero(self._occupied[slots])
            entry_starts = self._offsets[slots[positions]]
            counts = self._offsets[slots[positions] + 1] - entry_starts
            for chunk in slices_by_size(counts, _HIT_BATCH_SIZE):
                extended_chunk = slice(chunk.start, chunk.stop + self._reach)
                yield base + positions[extended_chunk], entry_starts[
                    extended_chunk
                ], counts[extended_chunk]

    def _promising_bands(
        self, codes: np.ndarray, starts: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield the text index, pattern index and first diagonal of the bands that reach the hit threshold."""
        # Offset the texts so that no band contains hits from more than one.
        shifts = (np.arange(len(starts)) + 1) * self._reach
        num_bins = ((len(codes) + shifts[-1]) >> self._cell_bits) + 2
        for positions, entry_starts, counts in self._hits(codes):
            rows = offsets_to_row_indices(
                np.append(np.searchsorted(positions, starts), len(positions))
            )
            entries = ranges(entry_starts, counts)
            diagonals = (
                np.repeat(positions + shifts[rows], counts) - self._places[entries]
            )
            keys = np.sort(
                self._owners[entries] * num_bins + (diagonals >> self._cell_bits)
            )
            runs = run_offsets(keys)
            keys, hits = keys[runs[:-1]], np.diff(runs)
            hits[:-1] += hits[1:] * (np.diff(keys) == 1)
            is_candidate = hits >= self._needed.min()
            pattern_ids, bins = np.divmod(keys[is_candidate], num_bins)
            meets_threshold = hits[is_candidate] >= self._needed[pattern_ids]
            diagonals = bins[meets_threshold] << self._cell_bits
            rows = (
                np.searchsorted(starts + shifts - self._reach, diagonals, "right") - 1
            )
            yield np.stack(
                [rows, pattern_ids[meets_threshold], diagonals - shifts[rows]]
            )

    def _fewest_edits(
        self, segments: np.ndarray, pattern_ids: np.ndarray
    ) -> np.ndarray:
        """Return the edit distance of the best pattern window for each band's text segment, capped at budget + 1."""
        bounds = self._lower_bounds(segments, pattern_ids)
        edits = self._budgets[pattern_ids] + 1
        is_best_candidate = np.arange(bounds.shape[1]) == bounds.argmin(axis=1)[:, None]
        # Align the window with the lowest bound first, then only those that could still improve on it.
        for mask in (is_best_candidate, ~is_best_candidate):
            windows = np.argwhere(mask & (bounds < edits[:, None]))
            for batch_start in range(0, len(windows), _WINDOW_BATCH_SIZE):
                bands, starts = windows[
                    batch_start : batch_start + _WINDOW_BATCH_SIZE
                ].T
                text = segments[
                    bands, starts + np.arange(self._window + self._width)[:, None]
                ]
                np.minimum.at(
                    edits, bands, self._align(text, pattern_ids[bands], starts)
                )
        return edits

    def _lower_bounds(
        self, segments: np.ndarray, pattern_ids: np.ndarray
    ) -> np.ndarray:
        """Return an edit distance lower bound per band and window start, based on the short q-grams the band lacks."""
        q = self._short_q
        lengths = self._lengths[pattern_ids, None]
        text_grams = self._short_grams(segments)
        pattern_grams = self._short_grams(self._patterns[pattern_ids])
        is_missing = np.arange(self._longest) <= lengths - q
        for diagonal in range(self._width):
            is_missing &= (
                text_grams[:, diagonal : diagonal + self._longest] != pattern_grams
            )
        prefix_sums = np.pad(
            is_missing.cumsum(axis=1, dtype=np.int32), ((0, 0), (1, 0))
        )
        num_windows = self._longest - self._window + 1
        num_grams = self._window - q + 1
        bounds = (
            prefix_sums[:, num_grams : num_grams + num_windows]
            - prefix_sums[:, :num_windows]
            + q
            - 1
        ) // q
        return np.where(
            np.arange(num_windows) <= lengths - self._spans[pattern_ids, None],
            bounds,
            self._drift + 1,
        )

    def _short_grams(self, codes: np.ndarray) -> np.ndarray:
        grams = uint64_windows(codes.astype(np.uint8).ravel())[:-1].astype(np.uint32)
        return (grams & ((1 << 8 * self._short_q) - 1)).reshape(codes.shape)

    def _align(
        self, text: np.ndarray, pattern_ids: np.ndarray, starts: np.ndarray
    ) -> np.ndarray:
        """Return the edit distance from each pattern window to the best-matching substring in its column of `text`."""
        diagonals = np.arange(self._width, dtype=np.int32)[:, None]
        spans = self._spans[pattern_ids]
        costs = np.zeros((self._width, len(pattern_ids)), np.int32)
        edits = np.zeros(len(pattern_ids), np.int64)
        for i, characters in enumerate(
            self._patterns[pattern_ids, starts + np.arange(spans.max())[:, None]]
        ):
            next_costs = costs + (text[i : i + self._width] != characters)
            np.minimum(next_costs[:-1], costs[1:] + 1, out=next_costs[:-1])
            costs = np.minimum.accumulate(next_costs - diagonals) + diagonals
            is_complete = spans == i + 1
            edits[is_complete] = costs[:, is_complete].min(axis=0)
        return edits
