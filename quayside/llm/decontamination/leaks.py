"""Detect documents that contain a passage from a benchmark item.

A passage may start at any character of an item. Long items are split into chunks with enough overlap that every
passage is fully contained in one. Chunks are sent to the tasks in bounded blocks, one block at a time, and all
documents are searched for each block. The search does not shuffle any text.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    length,
    lit,
    make_valid_utf8,
    md5,
    pmod,
    sort_array,
    struct,
    unhex,
    xxhash64,
)

from quayside.llm.common.batches import Batches, split_batches
from quayside.llm.common.frames import (
    DOCUMENT_KEY,
    document_key,
    map_text_batches,
    text_or_empty,
    select_texts,
    scratch_workspace,
)
from quayside.llm.decontamination.matching import PatternIndex, normalize_texts
from quayside.operators.frames import union_all
from quayside.sources.scratch import materialize

_MATCH_SCHEMA = "doc long, variant long, piece_id binary, edits long"
_PASSAGES_PER_CHUNK = 256


@dataclass(frozen=True)
class ContaminationRule:
    """Contamination criteria. Lengths are measured after normalizing case, punctuation and whitespace.

    Items of up to `passage_chars` must match in full. For longer items, any passage of that length is enough,
    at any offset. Items shorter than `min_chars` are not evidence of contamination and are skipped.
    """

    passage_chars: int = 100
    min_chars: int = 24
    error_percent: int = 10
    q: int = 8
    # Amount of benchmark text searched for per corpus scan, measured in passages. Does not affect the results.
    block_passages: int = 10_000

    def __post_init__(self) -> None:
        if not (0 < self.q <= 8 and self.q <= self.min_chars <= self.passage_chars):
            raise ValueError("q must be 1 to 8, and q <= min_chars <= passage_chars.")
        if (
            self.passage_chars * self.error_percent // 100 + 1
        ) * self.q > self.passage_chars:
            raise ValueError(
                "So many edits could leave no q-gram intact. Choose a smaller q."
            )


def detect_contamination(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Return `doc_id`, a `contaminated` flag, the sorted matching `item_ids` and `fewest_edits` for each row.

    `benchmark` must have `item_id` and `text`. Null and empty texts never match on either side. Items with a null id
    count as contamination but are not listed. Each row is evaluated on its own text, including duplicates and rows
    with a null id. Other columns are ignored.
    """
    keyed_docs = select_texts(docs).select("doc_id", *document_key())
    return keyed_docs.join(
        _find_leaks(docs, benchmark, rule), DOCUMENT_KEY, "left"
    ).select(
        "doc_id",
        col("fewest_edits").isNotNull().alias("contaminated"),
        coalesce("item_ids", array()).alias("item_ids"),
        "fewest_edits",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Drop the rows that `detect_contamination` would flag, preserving all columns."""
    keyed_docs = docs.select(struct("*").alias("row"), *document_key())
    return keyed_docs.join(
        _find_leaks(docs, benchmark, rule), DOCUMENT_KEY, "left_anti"
    ).select("row.*")


def _find_leaks(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule
) -> DataFrame:
    texts = select_texts(docs).select(
        *document_key(), make_valid_utf8("text").alias("text")
    )
    items = benchmark.select(
        col("item_id").cast("long"),
        make_valid_utf8(text_or_empty("text")).alias("text"),
    )
    with scratch_workspace(docs.sparkSession) as scratch:
        raw_chunks = map_text_batches(
            items, partial(_chunk_benchmark_items, rule), "item_id long, piece string"
        )
        chunks = scratch.table(
            raw_chunks.distinct().withColumn("piece_id", unhex(md5("piece")))
        )
        total_chars = chunks.agg(F.sum(length("piece"))).first()[0] or 0
        num_blocks = total_chars // (rule.block_passages * rule.passage_chars) + 1
        matches = []
        for block_id in range(num_blocks):
            block = chunks.filter(
                pmod(xxhash64("piece_id"), lit(num_blocks)) == block_id
            )
            search = partial(
                _search_batches,
                block.select("piece_id", "piece").distinct().toArrow(),
                rule,
            )
            matches.append(scratch.table(texts.mapInArrow(search, _MATCH_SCHEMA)))
        return materialize(
            union_all(matches)
            .join(chunks.select("piece_id", "item_id"), "piece_id")
            .groupBy(DOCUMENT_KEY)
            .agg(
                sort_array(collect_set("item_id")).alias("item_ids"),
                F.min("edits").alias("fewest_edits"),
            )
        )


def _chunk_benchmark_items(rule: ContaminationRule, batch: pa.RecordBatch) -> dict:
    codes, starts, stops = normalize_texts(batch["text"])
    rows, chunks = [], []
    for row in np.flatnonzero(stops - starts >= rule.min_chars):
        text = codes[starts[row] : stops[row]].tobytes().decode("utf-32-le")
        for start in range(
            0, max(len(text) - rule.passage_chars, 0) + 1, _PASSAGES_PER_CHUNK
        ):
            rows.append(row)
            chunks.append(
                text[start : start + _PASSAGES_PER_CHUNK + rule.passage_chars - 1]
            )
    return {
        "item_id": batch["item_id"].take(np.array(rows, np.int64)),
        "piece": pa.array(chunks, pa.string()),
    }


def _search_batches(
    block: pa.Table, rule: ContaminationRule, batches: Batches
) -> Iterator[pa.RecordBatch]:
    if not len(block):
        return
    index = PatternIndex(
        block["piece"].to_pylist(), rule.error_percent, rule.q, rule.passage_chars
    )
    chunk_ids = block["piece_id"].combine_chunks()
    for batch in split_batches(batches):
        rows, pattern_ids, edits = index.search(batch["text"])
        keys = {name: batch[name].take(rows) for name in DOCUMENT_KEY}
        yield pa.record_batch(
            {**keys, "piece_id": chunk_ids.take(pattern_ids), "edits": edits}
        )
