"""Exact substring deduplication: removes every byte covered by a long substring that also starts earlier in the corpus.

No global index is built. Spark partitions the text into shards so that identical windows always share a shard:

1. Text whose anchor occurs only once in the corpus cannot be a duplicate and is filtered out.
2. All text around a rare anchor is routed to the shard of one of the anchor's occurrences. A duplicated passage thus
   stays contiguous and is co-located with its first occurrence, which makes the shards highly repetitive.
3. Text around a common anchor is deduplicated and partitioned by anchor. Oversized shards are split again using longer
   anchors, up to the full window, so shard size does not grow with the corpus.

Each shard gets a run-length index, whose matching statistics identify the windows that duplicate an earlier one.
Hashes are only used to route text to shards; equality is checked on the raw bytes.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    floor,
    get,
    lit,
    octet_length,
    sort_array,
    struct,
    when,
    xxhash64,
)

from quayside.llm.common.arrays import (
    lengths_to_offsets,
    slices_by_size,
    ranges,
    offsets_to_row_indices,
    row_sums,
    run_offsets,
)
from quayside.llm.common.batches import (
    to_binary_column,
    flatten_binary_column,
    to_list_column,
)
from quayside.llm.common.frames import (
    DOCUMENT_KEY,
    document_key,
    map_groups,
    map_text_batches,
    per_key,
    select_texts,
    scratch_workspace,
)
from quayside.llm.repeats.anchors import find_anchor_runs
from quayside.llm.repeats.run_length_index import RunLengthIndex
from quayside.operators.frames import union_all
from quayside.sources.scratch import Scratch, materialize

_RANGE_SCHEMA = "doc long, variant long, start long, windows long"
_PASSAGE_SCHEMA = f"{_RANGE_SCHEMA}, shard long, content binary"
_COMMON_SHARD = 0
_LOCALITY_BYTES = 4096


@dataclass(frozen=True)
class RepeatConfig:
    """`length` is the minimum repeat length in bytes. The other fields tune partitioning and never affect the result."""

    length: int = 100
    rare_occurrences: int = 32
    index_bytes: int = 1 << 17

    def __post_init__(self) -> None:
        if self.length < 1:
            raise ValueError("A repeat is at least one byte long.")

    def anchor_lengths(self) -> list[int]:
        """Return increasing anchor lengths, from a third of the window up to the full window."""
        lengths = [max(self.length // 3, 1)]
        while lengths[-1] < self.length:
            lengths.append(self.length - (self.length - lengths[-1]) // 4)
        return lengths


def find_repeats(docs: DataFrame, repeats: RepeatConfig = RepeatConfig()) -> DataFrame:
    """Return each row's `doc_id`, `n_bytes`, removed `spans` (`start` and `stop` byte offsets) and `kept` bytes.

    Texts are compared as UTF-8 bytes, with null treated as empty. An occurrence is earlier if it is in a document with
    a smaller id, or at a lower offset in the same document; occurrences may overlap. Null ids sort last, and different
    texts with the same id are ordered by CRC-32. Rows with the same id and text count as one document and all get the
    same result. Other columns are ignored.
    """
    joined_df = (
        select_texts(docs)
        .select("*", *document_key())
        .join(_find_repeated_spans(docs, repeats), DOCUMENT_KEY, "left")
    )
    return joined_df.select(
        "doc_id",
        octet_length("text").cast("long").alias("n_bytes"),
        coalesce("spans", array()).alias("spans"),
        _remove_spans(col("text"), col("spans"), as_text=False).alias("kept"),
    )


def remove_repeats(
    docs: DataFrame,
    repeats: RepeatConfig = RepeatConfig(),
    length_column: str | None = None,
) -> DataFrame:
    """Remove the spans reported by `find_repeats` from `text`, preserving all columns.

    Partially covered characters are removed entirely, and `length_column` is set to the new character count. Fully
    duplicated rows are dropped; rows without repeats, including those with null or empty text, are unchanged.
    """
    text = col("row.text").cast("string")
    first_span = get("spans", 0)
    updated_row = col("row").withField("text", col("rest"))
    if length_column:
        updated_row = updated_row.withField(
            length_column, F.length("rest").cast(docs.schema[length_column].dataType)
        )
    return (
        docs.select(struct("*").alias("row"), *document_key())
        .join(_find_repeated_spans(docs, repeats), DOCUMENT_KEY, "left")
        .filter(
            col("spans").isNull()
            | (first_span["stop"] - first_span["start"] < octet_length(text))
        )
        .withColumn(
            "rest",
            _remove_spans(
                when(col("spans").isNotNull(), text), col("spans"), as_text=True
            ),
        )
        .select(
            when(col("spans").isNull(), col("row")).otherwise(updated_row).alias("row")
        )
        .select("row.*")
    )


def _find_repeated_spans(docs: DataFrame, repeats: RepeatConfig) -> DataFrame:
    """Return the document key and `spans` for each document that contains repeats."""
    texts = select_texts(docs).select(*document_key(), "text")
    with scratch_workspace(docs.sparkSession) as scratch:
        anchor_runs = scratch.table(
            map_text_batches(
                texts,
                partial(_stretches, repeats),
                f"{_RANGE_SCHEMA}, anchor long, occurrences long",
            )
        )
        routes = scratch.replace(anchor_runs, _route_to_shards(anchor_runs, repeats))
        routed_texts = texts.join(routes.hint("shuffle_hash"), DOCUMENT_KEY)
        passages = scratch.replace(
            routes,
            map_text_batches(
                routed_texts, partial(_extract_passages, repeats), _PASSAGE_SCHEMA
            ),
        )
        is_common = col("shard") == _COMMON_SHARD
        shards = union_all(
            [
                passages.filter(~is_common),
                *_reshard_common_passages(passages.filter(is_common), repeats, scratch),
            ]
        )
        first_occurrences = map_groups(
            shards, "shard", partial(_find_first_occurrences, repeats), _RANGE_SCHEMA
        )
        candidates = passages.select(first_occurrences.columns)
        flagged_ranges = candidates.withColumn("original", lit(False)).union(
            first_occurrences.withColumn("original", lit(True))
        )
        schema = "doc long, variant long, spans array<struct<start: long, stop: long>>"
        by_document = flagged_ranges.withColumn("document", xxhash64(*DOCUMENT_KEY))
        return materialize(
            map_groups(by_document, "document", partial(_spans, repeats), schema)
        ).hint("shuffle_hash")


def _build_range_columns(
    batch: pa.RecordBatch,
    rows: np.ndarray,
    starts: np.ndarray,
    window_counts: np.ndarray,
) -> dict:
    return {
        **{name: batch[name].take(rows) for name in DOCUMENT_KEY},
        "start": starts,
        "windows": window_counts,
    }


def _slice_texts(
    texts: pa.Array, rows: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> pa.Array:
    data, offsets = flatten_binary_column(texts)
    parts = [
        data[start : start + size]
        for start, size in zip((offsets[rows] + starts).tolist(), sizes.tolist())
    ]
    return to_binary_column(
        np.concatenate([data[:0], *parts]), lengths_to_offsets(sizes)
    )


def _stretches(repeats: RepeatConfig, batch: pa.RecordBatch) -> dict:
    min_anchor_length = repeats.anchor_lengths()[0]
    rows, starts, window_counts, anchors, occurrences = find_anchor_runs(
        batch["text"], repeats.length, min_anchor_length
    )
    return {
        **_build_range_columns(batch, rows, starts, window_counts),
        "anchor": anchors,
        "occurrences": occurrences,
    }


def _route_to_shards(anchor_runs: DataFrame, repeats: RepeatConfig) -> DataFrame:
    """Assign a `shard` to each run whose anchor occurs more than once, and group the runs by document."""
    locality_hash = xxhash64(*DOCUMENT_KEY, floor(col("start") / _LOCALITY_BYTES))
    shard = when(col("total") <= repeats.rare_occurrences, col("home")).otherwise(
        _COMMON_SHARD
    )
    anchor_shards = (
        per_key(
            anchor_runs, "anchor", total=F.sum("occurrences"), home=F.min(locality_hash)
        )
        .filter(col("total") > 1)
        .select("anchor", shard.alias("shard"))
    )
    route = sort_array(collect_set(struct("start", "windows", "shard")))
    return (
        anchor_runs.join(anchor_shards.hint("shuffle_hash"), "anchor")
        .groupBy(DOCUMENT_KEY)
        .agg(route.alias("route"))
    )


def _extract_passages(repeats: RepeatConfig, batch: pa.RecordBatch) -> dict:
    """Extract the text of the routed anchor runs, merging adjacent runs assigned to the same shard."""
    rows = batch["route"].value_parent_indices().to_numpy()
    starts, window_counts, shards = (
        field.to_numpy() for field in batch["route"].flatten().flatten()
    )
    first_indices, stops = _merge_intervals(
        offsets_to_row_indices(run_offsets(rows, shards)),
        starts,
        starts + window_counts,
    )
    rows = rows[first_indices]
    starts = starts[first_indices]
    content = _slice_texts(
        batch["text"], rows, starts, stops - starts + repeats.length - 1
    )
    return {
        **_build_range_columns(batch, rows, starts, stops - starts),
        "shard": shards[first_indices],
        "content": content,
    }


def _reshard_common_passages(
    passages: DataFrame, repeats: RepeatConfig, scratch: Scratch
) -> Iterator[DataFrame]:
    """Split common passages into bounded shards. Only a segment's earliest copy can contain a first occurrence."""
    passages = _deduplicate_passages(passages)
    for anchor_length in repeats.anchor_lengths():
        split_df = map_text_batches(
            passages,
            partial(_split_passages, repeats.length, anchor_length),
            _PASSAGE_SCHEMA,
            "content",
            1 << 17,
        )
        segments = scratch.table(_deduplicate_passages(split_df))
        shard_sizes = per_key(
            segments, "shard", bytes=F.sum(col("windows") + repeats.length)
        )
        oversized_shards = shard_sizes.filter(col("bytes") > 8 * repeats.index_bytes)
        if anchor_length == repeats.length or oversized_shards.isEmpty():
            yield segments
            return
        yield segments.join(oversized_shards, "shard", "left_anti")
        passages = segments.join(oversized_shards, "shard", "left_semi")


def _deduplicate_passages(passages: DataFrame) -> DataFrame:
    earliest = F.min(struct(*DOCUMENT_KEY, "start", "windows"))
    return (
        passages.groupBy("shard", "content")
        .agg(earliest.alias("first"))
        .select("first.*", "shard", "content")
    )


def _split_passages(length: int, anchor_length: int, batch: pa.RecordBatch) -> dict:
    rows, starts, window_counts, anchors, _ = find_anchor_runs(
        batch["content"], length, anchor_length
    )
    content = _slice_texts(batch["content"], rows, starts, window_counts + length - 1)
    starts = starts + batch["start"].to_numpy()[rows]
    return {
        **_build_range_columns(batch, rows, starts, window_counts),
        "shard": anchors,
        "content": content,
    }


def _find_first_occurrences(
    repeats: RepeatConfig, batch: pa.RecordBatch
) -> Iterator[dict]:
    """Index each chunk of shards in corpus order and yield the ranges of windows with no earlier occurrence."""
    shard_offsets = run_offsets(batch["shard"].to_numpy())
    shard_sizes = row_sums(batch["windows"].to_numpy() + repeats.length, shard_offsets)
    for chunk in slices_by_size(shard_sizes, repeats.index_bytes):
        passages = _sort_by_corpus_order(
            batch[shard_offsets[chunk.start] : shard_offsets[chunk.stop]]
        )
        index = RunLengthIndex(*flatten_binary_column(passages["content"]))
        is_first = ~index.repeated(repeats.length)
        is_first[
            ranges(
                index.starts[1:] - repeats.length,
                np.full(len(passages), repeats.length),
            )
        ] = False
        boundaries = np.flatnonzero(np.diff(is_first, prepend=False))
        rows = np.searchsorted(index.starts, boundaries[::2], "right") - 1
        starts = (
            passages["start"].to_numpy()[rows] + boundaries[::2] - index.starts[rows]
        )
        yield _build_range_columns(
            passages, rows, starts, boundaries[1::2] - boundaries[::2]
        )


def _sort_by_corpus_order(batch: pa.RecordBatch) -> pa.RecordBatch:
    return batch.sort_by([(name, "ascending") for name in (*DOCUMENT_KEY, "start")])


def _spans(repeats: RepeatConfig, batch: pa.RecordBatch) -> Iterator[dict]:
    """Yield each document's byte spans covered by candidate windows that are not first occurrences."""
    batch = _sort_by_corpus_order(batch)
    doc_offsets = run_offsets(*(batch[name].to_numpy() for name in DOCUMENT_KEY))
    starts = batch["start"].to_numpy()
    is_first = batch["original"].to_numpy(zero_copy_only=False)
    doc_indices, positions = np.tile(
        offsets_to_row_indices(doc_offsets), 2
    ), np.concatenate([starts, starts + batch["windows"].to_numpy()])
    # Sweep-line weights: a first occurrence outweighs any number of candidate ranges covering the same window.
    weights = np.where(is_first, -len(batch), 1)
    order = np.lexsort((positions, doc_indices))
    doc_indices, positions, coverage = (
        doc_indices[order],
        positions[order],
        np.cumsum(np.concatenate([weights, -weights])[order]),
    )
    repeated = np.flatnonzero((coverage[:-1] > 0) & (positions[1:] > positions[:-1]))
    if len(repeated):
        first_indices, stops = _merge_intervals(
            doc_indices[repeated],
            positions[repeated],
            positions[repeated + 1] + repeats.length - 1,
        )
        doc_indices, starts = (
            doc_indices[repeated[first_indices]],
            positions[repeated[first_indices]],
        )
        offsets = run_offsets(doc_indices)
        keys = {
            name: batch[name].take(doc_offsets[doc_indices[offsets[:-1]]])
            for name in DOCUMENT_KEY
        }
        yield {
            **keys,
            "spans": to_list_column(
                pa.StructArray.from_arrays([starts, stops], ["start", "stop"]), offsets
            ),
        }


def _merge_intervals(
    groups: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge sorted intervals that touch or overlap within a group. Return each result's first input index and stop."""
    shift = groups * (stops.max() + 1)
    running_max_stop = np.maximum.accumulate(stops + shift)
    first_indices = np.flatnonzero(
        np.concatenate([[True], (starts + shift)[1:] > running_max_stop[:-1]])
    )
    return first_indices, np.maximum.reduceat(stops, first_indices)


def _remove_spans(text: Column, spans: Column, as_text: bool) -> Column:
    """Remove the spans from the text. Return bytes, or a string without partial characters if `as_text` is set."""

    def strip_spans(data: bytes | None, row_spans: list[dict] | None) -> bytes | None:
        if not row_spans:
            return data
        boundaries = [
            0,
            *(span[field] for span in row_spans for field in ("start", "stop")),
            len(data),
        ]
        parts = [
            data[start:stop] for start, stop in zip(boundaries[::2], boundaries[1::2])
        ]
        return b"".join(
            part.decode(errors="ignore").encode() if as_text else part for part in parts
        )

    @arrow_udf("binary")
    def strip_spans_udf(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        return pa.array(
            (
                strip_spans(data.as_py(), row_spans.as_py())
                for data, row_spans in zip(texts, span_lists)
            ),
            pa.binary(),
        )

    return strip_spans_udf(text.cast("binary"), spans).cast(
        "string" if as_text else "binary"
    )
