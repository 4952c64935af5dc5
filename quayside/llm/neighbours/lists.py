"""Top-k neighbour lists, refined iteratively during both graph construction and search.

Each row has a `node`, its `vector`, the `ids` and `scores` of its best known neighbours, `fresh` flags for those added
in the last iteration, and the score threshold (`floor`) that new candidates must meet. A candidate row has a `node`
with additional `ids` and `scores`.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_remove, lit

from quayside.llm.common.arrays import (
    factorize,
    lengths_to_offsets,
    ranges,
    offsets_to_row_indices,
    run_offsets,
)
from quayside.llm.common.batches import (
    flatten_list_column,
    flatten_binary_column,
    to_list_column,
)
from quayside.llm.common.frames import map_groups

CANDIDATE_SCHEMA = "node long, ids array<long>, scores array<double>"


def init_neighbour_lists(nodes: DataFrame) -> DataFrame:
    """Create an empty neighbour list for each `node` and `vector`."""
    column_types = {
        "ids": "array<long>",
        "scores": "array<double>",
        "fresh": "array<boolean>",
    }
    empty_columns = (
        array().cast(data_type).alias(name) for name, data_type in column_types.items()
    )
    return nodes.select(
        "node", "vector", *empty_columns, lit(float("-inf")).alias("floor")
    )


def merge_candidates(
    neighbour_lists: DataFrame, candidates: DataFrame, size: int
) -> DataFrame:
    """Merge candidates into each list and keep the top `size`. Ties go to the smaller id; only additions are `fresh`."""
    combined = neighbour_lists.select("node", "ids", "scores", "vector").unionByName(
        candidates, allowMissingColumns=True
    )
    schema = f"{CANDIDATE_SCHEMA}, vector binary, fresh array<boolean>, floor double"
    return map_groups(
        combined, "node", partial(_merge_batch, size), schema, max_rows=4096
    )


def count_new_entries(neighbour_lists: DataFrame) -> int:
    """Count the neighbours added in the last iteration."""
    return (
        neighbour_lists.agg(F.sum(F.size(array_remove("fresh", False)))).first()[0] or 0
    )


def unpack_vectors(vectors: pa.Array, dimensions: int) -> np.ndarray:
    """Unpack binary float32 vectors into a float64 matrix with one row per vector."""
    return (
        flatten_binary_column(vectors, np.float32)[0]
        .reshape(-1, dimensions)
        .astype(np.float64)
    )


def _merge_batch(size: int, batch: pa.RecordBatch) -> Iterator[dict]:
    is_existing_list = batch["vector"].is_valid().to_numpy(zero_copy_only=False)
    (ids, offsets), (scores, _) = flatten_list_column(
        batch["ids"]
    ), flatten_list_column(batch["scores"])
    row_idx = offsets_to_row_indices(offsets)
    node_idx = offsets_to_row_indices(run_offsets(batch["node"].to_numpy()))[row_idx]

    unique_idx, pair_codes = factorize(node_idx << 32 | factorize(ids)[1])
    is_new = np.bincount(pair_codes, is_existing_list[row_idx]) == 0
    # Rounding can give one pair different scores. Keeping the maximum means lists only improve, so search terminates.
    max_scores = np.full(len(unique_idx), -np.inf)
    np.maximum.at(max_scores, pair_codes, scores)
    node_idx = node_idx[unique_idx]
    ids = ids[unique_idx]
    scores = max_scores
    counts = np.bincount(node_idx, minlength=is_existing_list.sum())
    top_idx = np.lexsort((-scores, node_idx))[ranges(0, counts) < size]
    offsets = lengths_to_offsets(np.minimum(counts, size))
    thresholds = np.full(len(counts), -np.inf)
    thresholds[counts >= size] = scores[top_idx[offsets[1:][counts >= size] - 1]]
    yield {
        "node": batch["node"].filter(is_existing_list),
        "ids": to_list_column(ids[top_idx], offsets),
        "scores": to_list_column(scores[top_idx], offsets),
        "vector": batch["vector"].filter(is_existing_list),
        "fresh": to_list_column(is_new[top_idx], offsets),
        "floor": thresholds,
    }
