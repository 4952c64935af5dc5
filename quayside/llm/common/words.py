"""Vectorized 64-bit hashing of words and byte n-grams in text batches, without per-item Python objects."""

import numpy as np
import pyarrow as pa

from quayside.llm.common.arrays import (
    GOLDEN_GAMMA,
    mix64,
    hash_multipliers,
    lengths_to_offsets,
    ranges,
)
from quayside.llm.common.batches import flatten_binary_column

SPACE = 0x20
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def _build_translation_table(separators: bytes) -> bytes:
    """Build a translation table that lowercases ASCII letters and maps separators to spaces."""
    return bytes(SPACE if byte in separators else byte for byte in range(256)).lower()


WHITESPACE_TRANSLATION = _build_translation_table(b" \t\n\v\f\r")
PUNCTUATION_TRANSLATION = _build_translation_table(
    bytes(byte for byte in range(128) if not chr(byte).isalnum())
)


def translate_texts(
    texts: pa.Array, translation: bytes
) -> tuple[np.ndarray, np.ndarray]:
    """Return the translated bytes, with a space appended to each text, and the text offsets."""
    data, offsets = flatten_binary_column(texts)
    delimited = np.insert(data, offsets[1:], SPACE)
    return np.frombuffer(
        bytearray(delimited).translate(translation), np.uint8
    ), offsets + np.arange(len(offsets))


def uint64_windows(data: np.ndarray) -> np.ndarray:
    """Return the zero-padded 8-byte window at each position, including the end, as a little-endian uint64."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=1)


def byte_ngram_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Hash every complete n-gram of `length` bytes."""
    count = max(len(data) - length + 1, 0)
    window_hashes = mix64(uint64_windows(data) & _LOW_BYTE_MASKS[min(length, 8)])
    offsets = [*range(0, length - 8, 8), max(length - 8, 0)]
    hashes = np.zeros(count, np.uint64)
    for offset, multiplier in zip(offsets, hash_multipliers(len(offsets))):
        hashes += window_hashes[offset : offset + count] * multiplier
    return hashes


class WordBatch:
    """A batch of texts split into words. Text `i` has word indices `offsets[i]` to `offsets[i + 1]` (exclusive)."""

    def __init__(self, texts: pa.Array, translation: bytes) -> None:
        data, text_offsets = translate_texts(texts, translation)
        boundaries = np.flatnonzero(np.diff(data != SPACE, prepend=False))
        self._starts = boundaries[::2].copy()
        self._cells = uint64_windows(data)
        self.lengths = boundaries[1::2] - self._starts
        self.offsets = np.searchsorted(self._starts, text_offsets)
        self._heads = (
            self._cells[self._starts] & _LOW_BYTE_MASKS[np.minimum(self.lengths, 8)]
        )

    def hashes(self) -> np.ndarray:
        """Hash each word in full, regardless of its length."""
        hashes = mix64(self._heads + self.lengths.view(np.uint64) * GOLDEN_GAMMA)
        long_words = np.flatnonzero(self.lengths > 8)
        counts = (self.lengths[long_words] - 1) // 8
        offsets = ranges(1, counts) * 8
        remaining = np.repeat(self.lengths[long_words], counts) - offsets
        tails = (
            self._cells[np.repeat(self._starts[long_words], counts) + offsets]
            & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
        )
        hashes[long_words] += np.add.reduceat(
            mix64(tails + remaining.view(np.uint64) * GOLDEN_GAMMA),
            lengths_to_offsets(counts)[:-1],
        )
        return hashes

    def stem_hashes(self, length: int) -> np.ndarray:
        """Hash the first `length` bytes of each word. `length` must be less than 8."""
        return mix64(self._heads & _LOW_BYTE_MASKS[length] | length << 56)
