"""A multi-index Hamming join on b-bit signatures (Norouzi, Punjani and Fleet, CVPR 2012).

Signatures are split into enough chunks that, by the pigeonhole principle, two signatures within the distance threshold
have a chunk with at most `chunk_errors` mismatches. A probe is a chunk with one combination of mismatch positions
masked out. All probes are enumerated, so every such pair matches on at least one probe and shares its bucket.
"""

import math
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    shiftleft,
    signum,
    struct,
    when,
    xxhash64,
)

from quayside.llm.common.arrays import (
    GOLDEN_GAMMA,
    factorize,
    mix64,
    hash_multipliers,
    lengths_to_offsets,
    slices_by_size,
    ranges,
    offsets_to_row_indices,
    row_sums,
    run_offsets,
)
from quayside.llm.common.batches import flatten_binary_column, to_list_column
from quayside.llm.common.frames import map_groups, map_text_batches, per_key

# The low bits of a bucket key encode the probe index.
_PROBE_BITS = 16
_COMPARE_BATCH_SIZE = 1 << 12
_OUTPUT_BATCH_SIZE = 1 << 19


def distance_threshold(length: int, similarity: float, miss_rate: float) -> int:
    """Return the smallest Hamming distance that a pair at `similarity` exceeds with probability at most `miss_rate`."""
    tail_prob = 0.0
    for distance in range(length, 0, -1):
        tail_prob += (
            math.comb(length, distance)
            * (1 - similarity) ** distance
            * similarity ** (length - distance)
        )
        if tail_prob > miss_rate:
            return distance
    return 0


class HammingJoin:
    """Finds all pairs of signatures of `length` 16-bit symbols that differ in at most `max_distance` symbols."""

    def __init__(
        self,
        length: int,
        max_distance: int,
        chunk_errors: int = 1,
        tile_rows: int = 512,
    ) -> None:
        chunks = np.array_split(
            np.arange(length), max_distance // (chunk_errors + 1) + 1
        )
        if len(chunks[-1]) <= chunk_errors:
            raise ValueError(
                f"Signatures of {length} symbols are too short for a distance of {max_distance}."
            )
        probes = [
            np.setdiff1d(chunk, errors)
            for chunk in chunks
            for errors in combinations(chunk, chunk_errors)
        ]
        if len(probes) > 1 << _PROBE_BITS:
            raise ValueError(
                f"{chunk_errors} errors in a chunk can be placed in too many ways."
            )
        self._probes = np.stack(
            [np.isin(np.arange(length), probe) for probe in probes], axis=1
        )
        self._length = length
        self._max_distance = max_distance
        self._tile_rows = tile_rows

    def shared_buckets(self, signatures: DataFrame) -> DataFrame:
        """Bucket documents by `signature` and return `bucket`, `doc_id` and `size`, dropping singleton buckets."""
        rows = signatures.select("doc_id", "signature")
        entries = map_text_batches(
            rows, self._bucket_entries, "bucket long, doc_id long", "signature"
        )
        bucket_sizes = per_key(entries, "bucket", size=count("*")).filter(
            col("size") > 1
        )
        return entries.join(bucket_sizes.hint("shuffle_hash"), "bucket")

    def close_pairs(self, buckets: DataFrame, members: DataFrame) -> DataFrame:
        """Return each pair within the distance threshold once, skipping pairs of `members` with the same `label`.

        `members` must also have `doc_id`, `signature` and `pack` columns. Pairs are returned as adjacency lists: each
        `task` identifies a pair of packs and has a row for every `doc_id` involved, holding a possibly empty subset of
        that document's `partners`.
        """
        tiles = self._tiles(buckets, members)
        return map_groups(
            tiles,
            "tile",
            self._pairs_in_tiles,
            "task long, doc_id long, partners array<long>",
        )

    def _symbols(self, batch: pa.RecordBatch) -> np.ndarray:
        return flatten_binary_column(batch["signature"], np.uint16)[0].reshape(
            -1, self._length
        )

    def _bucket_entries(self, batch: pa.RecordBatch) -> dict:
        weighted = np.ascontiguousarray(
            (self._symbols(batch) * hash_multipliers(self._length)).T
        )
        keys = [
            mix64(weighted[probe].sum(axis=0)) << _PROBE_BITS | index
            for index, probe in enumerate(self._probes.T)
        ]
        return {
            "bucket": np.concatenate(keys).view(np.int64),
            "doc_id": np.tile(batch["doc_id"].to_numpy(), len(keys)),
        }

    def _tiles(self, buckets: DataFrame, members: DataFrame) -> DataFrame:
        """Split each bucket into salted blocks and pair the blocks into tiles of bounded size.

        Members with the bucket's most common label go into separate blocks that are never paired with each other.
        A bucket containing only known duplicates therefore produces no tiles, regardless of its size.
        """
        mixed_buckets = find_mixed_buckets(buckets, members).select(
            "bucket",
            col("main.label").alias("main_label"),
            ceil(col("main.count") / self._tile_rows).alias("main_blocks"),
            ceil(col("others") / self._tile_rows).alias("other_blocks"),
        )
        is_main = col("label") == col("main_label")
        salt = xxhash64("doc_id")
        main_blocks = col("main_blocks")
        other_blocks = col("other_blocks")
        block = when(is_main, other_blocks + pmod(salt, main_blocks)).otherwise(
            pmod(salt, other_blocks)
        )
        max_paired_block = (
            when(is_main, other_blocks).otherwise(other_blocks + main_blocks) - 1
        )
        return (
            buckets.join(mixed_buckets, "bucket")
            .join(members.select("doc_id", "label", "pack", "signature"), "doc_id")
            .withColumns(
                {
                    "block": block,
                    "opposite": explode(sequence(lit(0), max_paired_block)),
                }
            )
            .select(
                xxhash64(
                    "bucket", least("block", "opposite"), greatest("block", "opposite")
                ).alias("tile"),
                signum(col("block") - col("opposite")).cast("byte").alias("side"),
                _probe_index().alias("probe"),
                "doc_id",
                "label",
                "pack",
                "signature",
            )
        )

    def _pairs_in_tiles(self, batch: pa.RecordBatch) -> Iterator[dict]:
        """Yield candidate pairs by comparing side -1 of each tile with side 1. Side 0 marks a self-joined block."""
        batch = batch.sort_by(
            [(name, "ascending") for name in ("tile", "side", "doc_id")]
        )
        sides, labels, probes = (
            batch[name].to_numpy() for name in ("side", "label", "probe")
        )
        tile_offsets = run_offsets(batch["tile"].to_numpy())
        symbols = self._symbols(batch)
        rows = np.arange(len(batch))
        tile_indices = offsets_to_row_indices(tile_offsets)
        starts = np.where(
            sides == 0,
            rows + 1,
            (tile_offsets[:-1] + row_sums(sides < 0, tile_offsets))[tile_indices],
        )
        counts = np.where(sides > 0, 0, tile_offsets[1:][tile_indices] - starts)
        for row_slice in slices_by_size(counts, _OUTPUT_BATCH_SIZE):
            left = np.repeat(rows[row_slice], counts[row_slice])
            right = ranges(starts[row_slice], counts[row_slice])
            labels_differ = labels[left] != labels[right]
            left = left[labels_differ]
            right = right[labels_differ]
            is_candidate = self._first_met(symbols, left, right, probes[left])
            if is_candidate.any():
                yield _build_partner_lists(
                    batch, left[is_candidate], right[is_candidate]
                )

    def _first_met(
        self,
        symbols: np.ndarray,
        left: np.ndarray,
        right: np.ndarray,
        probes: np.ndarray,
    ) -> np.ndarray:
        """Return a mask of pairs within the threshold, deduplicated by keeping only their first matching probe."""
        is_candidate = np.zeros(len(left), bool)
        masks = self._probes.astype(np.float32)
        for start in range(0, len(left), _COMPARE_BATCH_SIZE):
            pairs = slice(start, start + _COMPARE_BATCH_SIZE)
            mismatches = symbols[left[pairs]] != symbols[right[pairs]]
            hits = np.flatnonzero(
                mismatches.sum(axis=1, dtype=np.uint16) <= self._max_distance
            )
            is_candidate[start + hits] = (
                mismatches[hits].astype(np.float32) @ masks
            ).argmin(axis=1) == probes[start + hits]
        return is_candidate


def find_mixed_buckets(buckets: DataFrame, members: DataFrame) -> DataFrame:
    """Return each `bucket` that contains more than one label.

    `main` holds the most common `label` and its `count`; `others` is the number of remaining documents.
    """
    return (
        buckets.join(members.select("doc_id", "label"), "doc_id")
        .groupBy("bucket", "label")
        .count()
        .transform(
            per_key,
            "bucket",
            others=F.sum("count") - F.max("count"),
            main=F.max(struct("count", "label")),
        )
        .filter(col("others") > 0)
    )


def split_buckets(buckets: DataFrame, split_col: str) -> DataFrame:
    """Sub-partition each bucket by `split_col` and return the re-keyed (`bucket`, `doc_id`) rows."""
    key = shiftleft(xxhash64("bucket", split_col), _PROBE_BITS).bitwiseOR(
        _probe_index()
    )
    return buckets.select(key.alias("bucket"), "doc_id")


def _probe_index() -> Column:
    return pmod("bucket", lit(1 << _PROBE_BITS))


def _build_partner_lists(
    batch: pa.RecordBatch, left: np.ndarray, right: np.ndarray
) -> dict:
    """Group row pairs into one adjacency list per left document and task, with empty lists for right-only documents."""
    doc_ids = batch["doc_id"].to_numpy()
    packs = batch["pack"].to_numpy().view(np.uint64)
    doc_codes = factorize(doc_ids)[1]
    pack_codes = factorize(packs)[1]
    src = np.concatenate([left, right])
    dst = np.concatenate([right, left])
    unique_indices, list_ids = factorize(doc_codes[src] * len(batch) + pack_codes[dst])
    src = src[unique_indices]
    dst = dst[unique_indices]
    list_ids = list_ids[: len(left)]
    task_ids = mix64(
        np.minimum(packs[src], packs[dst]) * GOLDEN_GAMMA
        + np.maximum(packs[src], packs[dst])
    )
    offsets = lengths_to_offsets(np.bincount(list_ids, minlength=len(unique_indices)))
    return {
        "task": task_ids.view(np.int64),
        "doc_id": doc_ids[src],
        "partners": to_list_column(doc_ids[right[np.argsort(list_ids)]], offsets),
    }
