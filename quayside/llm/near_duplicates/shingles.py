"""Word shingle sets, MinHash signatures and exact Jaccard similarity for a batch of texts."""

import numpy as np
import pyarrow as pa

from quayside.llm.common.arrays import (
    GOLDEN_GAMMA,
    factorize,
    mix64,
    hash_multipliers,
    lengths_to_offsets,
    ranges,
    offsets_to_row_indices,
    row_sums,
    run_offsets,
)
from quayside.llm.common.words import WHITESPACE_TRANSLATION, WordBatch


class ShingleSets:
    """The distinct word n-grams of each text, stored as 64-bit hashes.

    A text with at least one word but fewer than `shingle_words` produces a single shingle.
    """

    def __init__(self, texts: pa.Array, shingle_words: int) -> None:
        words = WordBatch(texts, WHITESPACE_TRANSLATION)
        word_counts = np.diff(words.offsets)
        # Zero-pad each text so that a short text's shingle never includes words from the next text.
        starts = lengths_to_offsets(word_counts + shingle_words)
        padded = np.zeros(starts[-1] + shingle_words, np.uint64)
        padded[ranges(starts[:-1], word_counts)] = words.hashes()
        window_hashes = np.zeros(starts[-1], np.uint64)
        for position, multiplier in enumerate(hash_multipliers(shingle_words)):
            window_hashes += (
                padded[position : position + len(window_hashes)] * multiplier
            )

        counts = np.where(
            word_counts, np.maximum(word_counts - shingle_words + 1, 1), 0
        )
        shingles = mix64(window_hashes[ranges(starts[:-1], counts)])
        offsets = lengths_to_offsets(counts)
        for start, stop in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
            shingles[start:stop].sort()
        unique_indices = run_offsets(offsets_to_row_indices(offsets), shingles)[:-1]
        self.hashes = shingles[unique_indices]
        self.offsets = np.searchsorted(unique_indices, offsets)
        self.sizes = np.diff(self.offsets)

    def digests(self) -> np.ndarray:
        """Return a 128-bit digest per set. Identical sets have identical digests."""
        halves = [
            row_sums(values, self.offsets)
            for values in (self.hashes, mix64(self.hashes + GOLDEN_GAMMA))
        ]
        return np.stack(halves, axis=1)

    def signatures(self, permutations: int, bits: int) -> np.ndarray:
        """Return b-bit MinHash signatures: the low `bits` of each permutation's minimum, or zeros for an empty set."""
        non_empty = np.flatnonzero(self.sizes)
        starts = self.offsets[non_empty]
        values = self.hashes.astype(np.uint32)
        min_hashes = np.zeros((permutations, len(self.sizes)), np.uint32)
        permuted = np.empty_like(values)
        for minima, multiplier in zip(
            min_hashes, hash_multipliers(permutations).astype(np.uint32)
        ):
            minima[non_empty] = np.minimum.reduceat(
                np.multiply(values, multiplier, out=permuted), starts
            )
        return (min_hashes.T & ((1 << bits) - 1)).astype(np.uint16)

    def similar(
        self, left: np.ndarray, right: np.ndarray, threshold_percent: int
    ) -> np.ndarray:
        """Return a mask of set pairs with a Jaccard similarity of at least `threshold_percent`.

        Pairs with the same `left` must be contiguous. Only a spanning forest is marked: pairs already connected through
        earlier pairs are skipped.
        """
        unique_indices, shingles = factorize(self.hashes)
        in_left_set = np.zeros(len(unique_indices), bool)
        is_edge = np.zeros(len(left), bool)
        roots = np.arange(len(self.sizes))
        group_offsets = run_offsets(left)
        for start, stop in zip(group_offsets[:-1], group_offsets[1:]):
            left_index = left[start]
            pairs = start + np.flatnonzero(
                roots[right[start:stop]] != roots[left_index]
            )
            left_set = shingles[self.offsets[left_index] : self.offsets[left_index + 1]]
            sizes = self.sizes[right[pairs]]
            in_left_set[left_set] = True
            overlap = row_sums(
                in_left_set[shingles[ranges(self.offsets[right[pairs]], sizes)]],
                lengths_to_offsets(sizes),
            )
            in_left_set[left_set] = False
            pairs = pairs[
                100 * overlap >= threshold_percent * (len(left_set) + sizes - overlap)
            ]
            if len(pairs):
                matched_roots, first_indices = np.unique(
                    roots[right[pairs]], return_index=True
                )
                is_edge[pairs[first_indices]] = True
                roots[np.isin(roots, matched_roots)] = roots[left_index]
        return is_edge
