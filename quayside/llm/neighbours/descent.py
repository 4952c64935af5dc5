"""NN-descent (Dong, Charikar and Li, WWW 2011): build a k-NN graph by comparing neighbours of neighbours.

Each iteration adds reverse edges, joins the edges with the vectors and shuffles them by pivot. A local join compares
each pivot's neighbours pairwise, and better candidates are shuffled back to the neighbour lists. Neighbourhood size is
capped, so the cost of an iteration is linear in the number of nodes, even when some nodes are hubs.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    arrays_zip,
    col,
    desc,
    explode,
    inline,
    lit,
    pmod,
    row_number,
    struct,
    xxhash64,
)

from quayside.llm.common.arrays import lengths_to_offsets, run_offsets
from quayside.llm.common.batches import to_list_column
from quayside.llm.common.frames import map_groups
from quayside.llm.neighbours.lists import (
    CANDIDATE_SCHEMA,
    init_neighbour_lists,
    count_new_entries,
    merge_candidates,
    unpack_vectors,
)
from quayside.sources.scratch import Scratch

_CANDIDATES_PER_LOCAL_JOIN = 8


def run_nn_descent(
    nodes: DataFrame, dimensions: int, degree: int, tolerance: float, scratch: Scratch
) -> DataFrame:
    """Build lists of `degree` neighbours, iterating until the fraction of changed entries is at most `tolerance`."""
    n_nodes = nodes.count()

    def refine_graph(
        graph: DataFrame, members: DataFrame, most_offers: int
    ) -> DataFrame:
        member_vectors = members.join(
            graph.select("node", "vector", "floor").hint("shuffle_hash"), "node"
        )
        candidates = map_groups(
            member_vectors,
            "pivot",
            partial(_local_join, dimensions, most_offers),
            CANDIDATE_SCHEMA,
            max_rows=2048,
        )
        # A hub can appear in any number of neighbourhoods, so keep only each node's top-scoring candidate lists.
        score_window = Window.partitionBy("node").orderBy(
            array_max("scores").desc(), "ids"
        )
        top_candidates = candidates.withColumn(
            "place", row_number().over(score_window)
        ).filter(col("place") <= 4 * degree)
        return merge_candidates(graph, top_candidates.drop("place"), degree)

    graph = scratch.table(
        refine_graph(
            init_neighbour_lists(nodes),
            _assign_random_groups(nodes, n_nodes // (2 * degree) + 1),
            degree,
        )
    )
    while count_new_entries(graph) > tolerance * n_nodes * degree:
        members = build_neighbourhoods(graph, degree).withColumn(
            "changed", F.max("fresh").over(Window.partitionBy("pivot"))
        )
        graph = scratch.replace(
            graph,
            refine_graph(graph, members.filter("changed"), _CANDIDATES_PER_LOCAL_JOIN),
        )
    return graph


def build_neighbourhoods(graph: DataFrame, degree: int) -> DataFrame:
    """Return (`pivot`, `node`) rows for each pivot itself, its neighbours and its closest reverse neighbours."""
    edges = graph.select("node", inline(arrays_zip("ids", "scores", "fresh")))
    forward_edge = struct(
        col("node").alias("pivot"),
        col("ids").alias("node"),
        lit(float("inf")).alias("priority"),
    )
    reverse_edge = struct(
        col("ids").alias("pivot"), "node", col("scores").alias("priority")
    )
    self_loops = graph.select("node", "node", lit(float("inf")), lit(False))
    return (
        edges.select(inline(array(forward_edge, reverse_edge)), "fresh")
        .union(self_loops)
        .withColumn(
            "place",
            row_number().over(
                Window.partitionBy("pivot").orderBy(desc("priority"), "node")
            ),
        )
        .filter(col("place") <= 5 * degree // 2)
        .groupBy("pivot", "node")
        .agg(F.max("fresh").alias("fresh"))
    )


def _assign_random_groups(nodes: DataFrame, n_groups: int) -> DataFrame:
    """Assign each node to a group in each of two independent hash partitionings, so that no group is isolated."""
    pivots = (
        pmod(xxhash64("node", lit(seed)), lit(n_groups)) * 2 + seed for seed in range(2)
    )
    return nodes.select(
        explode(array(*pivots)).alias("pivot"), "node", lit(True).alias("fresh")
    )


def _local_join(
    dimensions: int, most_offers: int, batch: pa.RecordBatch
) -> Iterator[dict]:
    """Yield the top-scoring candidates for each member of a neighbourhood.

    Pairs in which neither member is `fresh` are skipped because they have already been compared.
    """
    group_offsets = run_offsets(batch["pivot"].to_numpy())
    row_indices = group_offsets[:-1, None] + np.arange(np.diff(group_offsets).max())
    is_valid, row_indices = row_indices < group_offsets[1:, None], np.minimum(
        row_indices, len(batch) - 1
    )
    nodes, is_new, min_scores = (
        batch[name].to_numpy(zero_copy_only=False)[row_indices]
        for name in ("node", "fresh", "floor")
    )
    vectors = unpack_vectors(batch["vector"], dimensions)[row_indices]
    scores = vectors @ vectors.transpose(0, 2, 1)

    is_candidate = scores > np.where(is_valid, min_scores, np.inf)[:, :, None]
    is_candidate &= (
        is_valid[:, None, :]
        & (is_new[:, :, None] | is_new[:, None, :])
        & ~np.eye(row_indices.shape[1], dtype=bool)
    )
    group, member = np.nonzero(is_candidate.any(axis=2))
    scores = np.where(
        is_candidate[group, member], scores[group, member], np.finfo(float).min
    )
    cutoffs = np.sort(scores, axis=1)[:, -min(most_offers, row_indices.shape[1]), None]
    is_selected = is_candidate[group, member] & (scores >= cutoffs)
    offsets = lengths_to_offsets(is_selected.sum(axis=1))
    yield {
        "node": nodes[group, member],
        "ids": to_list_column(nodes[group][is_selected], offsets),
        "scores": to_list_column(scores[is_selected], offsets),
    }
