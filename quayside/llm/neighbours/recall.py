"""Estimate search recall by scoring a bounded sample of queries against every node in a single scan.

Also provides the brute-force fallback, which answers all queries in blocks when graph search misses the recall target.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    desc,
    greatest,
    lit,
    row_number,
    xxhash64,
)

from quayside.llm.common.batches import Batches, to_list_column, split_batches
from quayside.llm.neighbours.lists import (
    CANDIDATE_SCHEMA,
    merge_candidates,
    unpack_vectors,
)

# Relative tolerance between two computations of the same inner product.
_SCORE_TOLERANCE = 1e-9
_BYTES_PER_PRODUCT = 1 << 17


def compute_ground_truth_thresholds(
    queries: DataFrame, nodes: DataFrame, dimensions: int, size: int, sample_size: int
) -> DataFrame:
    """Return the count (`due`) and minimum score (`true_floor`) of the exact top `size` per sampled query (`node`)."""
    sample = (
        queries.select("node", "vector")
        .orderBy(xxhash64("node"))
        .limit(sample_size)
        .toArrow()
    )
    return (
        nodes.select("vector")
        .mapInArrow(
            partial(_top_k_scores, sample, dimensions, size), "node long, score double"
        )
        .withColumn(
            "place",
            row_number().over(Window.partitionBy("node").orderBy(desc("score"))),
        )
        .filter(col("place") <= size)
        .groupBy("node")
        .agg(count("*").alias("due"), F.min("score").alias("true_floor"))
    )


def mean_misses_per_query(neighbour_lists: DataFrame, thresholds: DataFrame) -> float:
    """Return the mean number of true neighbours missed per sampled query. Tied nodes are interchangeable."""
    min_score = col("true_floor") - _SCORE_TOLERANCE * F.abs("true_floor")
    num_missed = greatest(
        col("due") - F.size(F.filter("scores", lambda score: score >= min_score)),
        lit(0),
    )
    return (
        neighbour_lists.join(thresholds, "node").agg(avg(num_missed)).first()[0] or 0.0
    )


def compute_exact_neighbours(
    neighbour_lists: DataFrame, nodes: DataFrame, dimensions: int, size: int
) -> DataFrame:
    """Compute the exact top `size` neighbours for a block of queries small enough to collect to the driver."""
    scan = partial(
        _top_k_candidates,
        neighbour_lists.select("node", "vector").toArrow(),
        dimensions,
        size,
    )
    return merge_candidates(
        neighbour_lists,
        nodes.select("node", "vector").mapInArrow(scan, CANDIDATE_SCHEMA),
        size,
    )


def _top_k_candidates(
    block: pa.Table, dimensions: int, size: int, batches: Batches
) -> Iterator[pa.RecordBatch]:
    """Yield each query's top `size` nodes within one partition, with ties going to the smaller id."""
    query_vectors = unpack_vectors(block["vector"].combine_chunks(), dimensions)
    ids = np.empty((len(block), 0), np.int64)
    scores = np.empty((len(block), 0))
    for batch in split_batches(batches, "vector", _BYTES_PER_PRODUCT):
        ids = np.hstack([ids, np.tile(batch["node"].to_numpy(), (len(block), 1))])
        scores = np.hstack(
            [scores, query_vectors @ unpack_vectors(batch["vector"], dimensions).T]
        )
        top_idx = np.lexsort((ids, -scores))[:, :size]
        ids = np.take_along_axis(ids, top_idx, 1)
        scores = np.take_along_axis(scores, top_idx, 1)
    offsets = np.arange(len(block) + 1) * ids.shape[1]
    candidates = {
        "ids": to_list_column(ids.ravel(), offsets),
        "scores": to_list_column(scores.ravel(), offsets),
    }
    yield pa.record_batch({"node": block["node"].to_numpy(), **candidates})


def _top_k_scores(
    sample: pa.Table, dimensions: int, size: int, batches: Batches
) -> Iterator[pa.RecordBatch]:
    """Yield each query's top `size` scores within one partition."""
    query_vectors = unpack_vectors(sample["vector"].combine_chunks(), dimensions)
    top_scores = np.empty((len(sample), 0))
    for batch in split_batches(batches, "vector"):
        top_scores = np.sort(
            np.hstack(
                [
                    top_scores,
                    query_vectors @ unpack_vectors(batch["vector"], dimensions).T,
                ]
            )
        )[:, -size:]
    yield pa.record_batch(
        {
            "node": np.repeat(sample["node"].to_numpy(), top_scores.shape[1]),
            "score": top_scores.ravel(),
        }
    )
