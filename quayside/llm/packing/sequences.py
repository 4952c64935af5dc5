"""Sequence packing pipeline: `tokenize_into_pieces`, then `pack_pieces`, then `assemble_sequences`."""

import os
from collections import Counter
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    lit,
    pmod,
    row_number,
    sort_array,
    struct,
    xxhash64,
)

from quayside.llm.common.arrays import lengths_to_offsets, ranges
from quayside.llm.common.batches import Batches, to_binary_column, split_batches
from quayside.llm.common.frames import (
    create_broadcast_table,
    select_texts,
    scratch_workspace,
)
from quayside.llm.packing.encoder import Encoder
from quayside.llm.packing.patterns import Pattern, plan_patterns
from quayside.sources.scratch import materialize
from quayside.sources.storage import Location

# Approximate number of salted window partitions used to number the pieces, allocated to lengths by frequency.
_NUM_SLICES = 8192


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_path: str, capacity: int = 2048, end_id: int = 0
) -> DataFrame:
    """Tokenize each row's `text`, append `end_id`, and split only documents that exceed `capacity`.

    Returns `doc_id`, `piece` (zero-based), `start` (token offset in the document), `length` and `ids` (little-endian
    uint32). Only a document's first piece can be shorter than `capacity`. Null or empty text yields just `end_id`.
    Every row is treated as a document, including duplicates and rows with a null id. Other columns are ignored.
    """
    spark = docs.sparkSession
    tokenizer_uri = (
        tokenizer_path
        if "://" in tokenizer_path
        else f"file://{os.path.abspath(tokenizer_path)}"
    )
    definition = spark.sparkContext.broadcast(
        Location(spark, tokenizer_uri).read_note()
    )
    schema = "doc_id long, piece int, start long, length long, ids binary"
    return select_texts(docs).mapInArrow(
        partial(_tokenize_and_split, definition, capacity, end_id), schema
    )


def pack_pieces(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Assign each row a `sequence_id` and an `offset` based on its `length`. Both start at 0 and leave no gaps.

    Existing `sequence_id` and `offset` columns are replaced; all others are kept. Only the length histogram is
    collected to the driver. The packing plan has a slot for the n-th piece of each length, and pieces are numbered
    using salted window partitions.
    """
    spark = pieces.sparkSession
    with scratch_workspace(spark):
        pieces = materialize(pieces.drop("sequence_id", "offset"))
    histogram = dict(pieces.groupBy("length").count().collect())
    slots = create_broadcast_table(
        spark,
        _slots(plan_patterns(histogram, capacity)),
        "length first stop sequence each offset",
    )
    total = sum(histogram.values())
    salt_counts = (
        (length, count * _NUM_SLICES // total + 1)
        for length, count in histogram.items()
    )
    salts = create_broadcast_table(spark, salt_counts, "length salts")

    # File name and row index uniquely identify a row of the materialized table and are stable across reads.
    row_id = struct("_metadata.file_name", "_metadata.row_index")
    salted_pieces = (
        pieces.select("length", row_id.alias("place"), struct("*").alias("row"))
        .join(salts, "length")
        .select(
            "length",
            "place",
            "row",
            pmod(xxhash64("place"), col("salts")).alias("salt"),
        )
    )
    preceding_count = F.sum("count").over(
        Window.partitionBy("length").orderBy("salt")
    ) - col("count")
    partition_offsets = (
        salted_pieces.groupBy("length", "salt")
        .count()
        .select("length", "salt", preceding_count.alias("earlier"))
    )
    piece_idx = (
        col("earlier")
        + row_number().over(Window.partitionBy("length", "salt").orderBy("place"))
        - 1
    )
    return (
        salted_pieces.join(broadcast(partition_offsets), ["length", "salt"])
        .withColumn("number", piece_idx)
        .join(slots, "length")
        .filter((col("first") <= col("number")) & (col("number") < col("stop")))
        .select(
            "row.*",
            expr("sequence + (number - first) div each").alias("sequence_id"),
            expr("offset + (number - first) % each * length").alias("offset"),
        )
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return one row per `sequence_id` with its pieces' `doc_ids`, `lengths` and concatenated `ids`, in offset order."""
    sorted_pieces = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    )
    concatenated_ids = aggregate(
        "parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("parts"))
        .select(
            "sequence_id",
            col("parts.doc_id").alias("doc_ids"),
            col("parts.length").alias("lengths"),
            concatenated_ids,
        )
        .toDF("sequence_id", "doc_ids", "lengths", "ids")
    )


def _tokenize_and_split(
    definition: Broadcast, capacity: int, end_id: int, batches: Batches
) -> Iterator[pa.RecordBatch]:
    # Disable tokenizer parallelism by default because Spark allocates one core per task.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    encoder = None
    for batch in split_batches(batches, max_bytes=2 << 20):
        encoder = encoder or Encoder(definition.value)
        ids, offsets = encoder.encode(batch["text"])
        ids_with_eos = np.insert(ids, offsets[1:], end_id).astype("<u4", copy=False)
        doc_lengths = np.diff(offsets) + 1
        piece_counts = -(-doc_lengths // capacity)
        piece_idx = ranges(0, piece_counts)
        stops = (
            np.repeat(doc_lengths - (piece_counts - 1) * capacity, piece_counts)
            + piece_idx * capacity
        )
        lengths = np.minimum(stops, capacity)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(
                    np.repeat(np.arange(len(batch)), piece_counts)
                ),
                "piece": piece_idx.astype(np.int32),
                "start": stops - lengths,
                "length": lengths,
                "ids": to_binary_column(ids_with_eos, lengths_to_offsets(lengths)),
            }
        )


def _slots(patterns: Counter[Pattern]) -> Iterator[tuple[int, ...]]:
    """Yield a slot for each distinct length in each pattern.

    A slot is (length, first piece index, exclusive stop index, first sequence id, pieces per sequence, offset).
    """
    assigned_counts: Counter[int] = Counter()
    sequence_id = 0
    for pattern, num_sequences in patterns.items():
        offset = 0
        for length, pieces_per_sequence in Counter(pattern).items():
            yield length, assigned_counts[length], assigned_counts[
                length
            ] + num_sequences * pieces_per_sequence, sequence_id, pieces_per_sequence, offset
            assigned_counts[length] += num_sequences * pieces_per_sequence
            offset += pieces_per_sequence * length
        sequence_id += num_sequences
