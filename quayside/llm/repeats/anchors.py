"""Minimizers (Roberts et al., Bioinformatics 2004) for grouping identical substrings without enumerating them all.

A window is a substring of the minimum repeat length. Its anchor (minimizer) is the minimum hash of its byte n-grams.
Identical windows share an anchor, and adjacent windows usually do, so a text has far fewer anchors than windows.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from quayside.llm.common.arrays import slices_by_size, run_offsets
from quayside.llm.common.batches import flatten_binary_column
from quayside.llm.common.words import byte_ngram_hashes

_WINDOW_BATCH_SIZE = 1 << 15
# In periodic text all windows share one anchor, so runs are split at approximately this length.
_MAX_RUN_LENGTH = 256


class AnchorRuns(NamedTuple):
    """Runs of consecutive windows that share an anchor, with the anchor's occurrence count in each run."""

    rows: np.ndarray
    starts: np.ndarray
    windows: np.ndarray
    anchors: np.ndarray
    occurrences: np.ndarray


def find_anchor_runs(
    texts: pa.Array, window_length: int, anchor_length: int
) -> AnchorRuns:
    """Group all windows of `window_length` bytes into anchor runs. Each text's runs are independent of other texts."""
    data, offsets = flatten_binary_column(texts)
    run_batches = [np.empty((len(AnchorRuns._fields), 0), np.int64)]
    # Batch short texts together, and process long texts in chunks aligned to the start of the text.
    for row_slice in slices_by_size(np.diff(offsets), _WINDOW_BATCH_SIZE):
        batch_offsets = offsets[row_slice.start : row_slice.stop + 1]
        for section_start in range(
            batch_offsets[0], batch_offsets[-1] - window_length + 1, _WINDOW_BATCH_SIZE
        ):
            section = data[
                section_start : min(
                    section_start + _WINDOW_BATCH_SIZE + window_length - 1,
                    batch_offsets[-1],
                )
            ]
            rows, *other_fields = _find_runs_in_section(
                section, batch_offsets - section_start, window_length, anchor_length
            )
            run_batches.append(np.stack([rows + row_slice.start, *other_fields]))
    return AnchorRuns(*np.concatenate(run_batches, axis=1))


def _find_runs_in_section(
    section: np.ndarray, offsets: np.ndarray, window_length: int, anchor_length: int
) -> AnchorRuns:
    """Find the anchor runs in a section of bytes. Text `offsets` may fall outside the section."""
    hashes = byte_ngram_hashes(section, anchor_length)
    positions = _minimizer_positions(hashes, window_length - anchor_length + 1)
    # Valid window starts range from a text's offset up to its limit (exclusive); later windows would overrun the text.
    limits = np.maximum(offsets[1:] - window_length + 1, offsets[:-1])
    boundaries = np.sort(
        np.concatenate([run_offsets(positions), offsets, limits]).clip(
            0, len(positions)
        )
    )
    starts, stops = (
        boundaries[:-1][boundaries[:-1] < boundaries[1:]],
        boundaries[1:][boundaries[:-1] < boundaries[1:]],
    )
    rows = np.searchsorted(offsets, starts, "right") - 1
    rows, starts, stops = (
        values[starts < limits[rows]] for values in (rows, starts, stops)
    )
    anchors = hashes[positions[starts]].view(np.int64)

    runs = run_offsets(rows, anchors, (starts - offsets[rows]) // _MAX_RUN_LENGTH)
    rows, starts, stops, anchors = (
        rows[runs[:-1]],
        starts[runs[:-1]],
        stops[runs[1:] - 1],
        anchors[runs[:-1]],
    )
    return AnchorRuns(
        rows, starts - offsets[rows], stops - starts, anchors, np.diff(runs)
    )


def _minimizer_positions(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the position of the leftmost minimum in each sliding window of `width` hashes, by their upper 40 bits."""
    min_keys = hashes >> 24 << 24 | np.arange(len(hashes), dtype=np.uint64)
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        min_keys = np.minimum(min_keys[:-step], min_keys[step:])
        current_width += step
    return (min_keys & 0xFFFFFF).view(np.int64)
