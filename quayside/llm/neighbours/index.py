"""Approximate nearest neighbour search over a table of vectors, using greedy beam search on a k-NN graph.

All queries traverse the graph together. Each iteration joins them with the nodes newly added to their neighbour lists
and generates candidates from those nodes' neighbours. Adjacency rows store the neighbours' vectors and are bucketed,
so only the query side is shuffled. Recall at a fixed beam width drops as the table grows, so the search estimates its
recall and widens the beam until it meets the target. If the maximum width is not enough, it falls back to a full scan.
Only a few entry nodes and one bounded block of queries at a time are collected to the driver.
"""

import logging
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    struct,
    xxhash64,
    zip_with,
)

from quayside.llm.common.arrays import (
    lengths_to_offsets,
    ranges,
    offsets_to_row_indices,
    run_offsets,
)
from quayside.llm.common.batches import (
    Batches,
    to_binary_column,
    flatten_list_column,
    to_list_column,
)
from quayside.llm.common.frames import scratch_workspace
from quayside.llm.neighbours.descent import run_nn_descent, build_neighbourhoods
from quayside.llm.neighbours.lists import (
    CANDIDATE_SCHEMA,
    init_neighbour_lists,
    count_new_entries,
    merge_candidates,
    unpack_vectors,
)
from quayside.llm.neighbours.recall import (
    compute_exact_neighbours,
    mean_misses_per_query,
    compute_ground_truth_thresholds,
)
from quayside.operators.frames import union_all
from quayside.sources.scratch import Scratch, materialize

_log = logging.getLogger(__name__)

# Random long-range edges per node, which let a search move between clusters.
_NUM_SHORTCUTS = 3
_NUM_ENTRY_NODES = 2
_QUERIES_PER_VISIT = 1024
_ROWS_PER_READ = 256


@dataclass(frozen=True)
class SearchConfig:
    """Settings that trade search cost against recall.

    Each query keeps its top `beam` nodes and stops once it has visited them all. Recall is estimated by comparing
    `sample_queries` queries against a full scan. While it is below `min_recall`, the beam width is doubled, up to
    `max_beam`. If recall is still too low, all queries fall back to an exact full scan.
    """

    beam: int = 128
    max_beam: int = 4096
    min_recall: float = 0.92
    sample_queries: int = 256


@dataclass(frozen=True)
class GraphIndex:
    """A k-NN graph index: `points` mapped to their `node`, adjacency lists (`links`) and entry nodes (`entries`)."""

    points: DataFrame
    links: DataFrame
    entries: list[int]
    dimensions: int

    def search(
        self,
        queries: DataFrame,
        k: int = 20,
        config: SearchConfig = SearchConfig(),
        exclude_self: bool = True,
    ) -> DataFrame:
        """Return the top `k` matches per query (`vec_id`, `embedding`) as `query_id`, `rank`, `vec_id` and `score`.

        The score is the double-precision inner product of the original vectors; ties go to the smaller id. Queries
        are validated and deduplicated as in `build_index`. With `exclude_self`, the point with the query's own id is
        excluded. Estimated recall is logged, as a warning if the search has to fall back to a full scan.
        """
        if k < 1:
            raise ValueError("k must be positive.")
        with scratch_workspace(queries.sparkSession, _ROWS_PER_READ) as scratch:
            valid_queries = scratch.table(
                _filter_valid_points(queries).toDF("query_id", "wanted")
            )
            num_salts = valid_queries.count() // _QUERIES_PER_VISIT + 1
            neighbour_lists = scratch.table(
                init_neighbour_lists(
                    valid_queries.select(
                        col("query_id").alias("node"),
                        _pack_vector("wanted", self.dimensions),
                    )
                )
            )
            # A query whose id is in the index also starts from its own node.
            self_nodes = self.points.select(
                col("vec_id").alias("node"), col("node").alias("own")
            )
            start_nodes = array_distinct(
                array_compact(array("own", *map(lit, self.entries)))
            )
            frontier = neighbour_lists.join(self_nodes, "node", "left").withColumn(
                "visited", explode(start_nodes)
            )
            nodes = self.points.filter("vec_id = node").select(
                "node", _pack_vector("embedding", self.dimensions)
            )
            thresholds = scratch.table(
                compute_ground_truth_thresholds(
                    neighbour_lists,
                    nodes,
                    self.dimensions,
                    k + exclude_self,
                    config.sample_queries,
                )
            )
            beam_width = max(config.beam, k + 1)
            while True:
                neighbour_lists = self._walk(
                    neighbour_lists, frontier, beam_width, num_salts, scratch
                )
                recall = 1 - mean_misses_per_query(neighbour_lists, thresholds) / k
                if recall >= config.min_recall or beam_width >= config.max_beam:
                    break
                # A wider beam has room for previously pruned candidates, so revisit every node in the list.
                beam_width = min(2 * beam_width, config.max_beam)
                frontier = neighbour_lists.withColumns(
                    {"floor": lit(float("-inf")), "visited": explode("ids")}
                )
            level = logging.INFO if recall >= config.min_recall else logging.WARNING
            _log.log(
                level,
                "Recall at %d is about %.3f with a beam of %d.",
                k,
                recall,
                beam_width,
            )
            if recall < config.min_recall:
                neighbour_lists = self._scanned(
                    neighbour_lists, scratch.table(nodes), 2 * k + 1, num_salts, scratch
                )
            return materialize(
                self._ranked(neighbour_lists, valid_queries, k, exclude_self)
            )

    def _scanned(
        self,
        neighbour_lists: DataFrame,
        nodes: DataFrame,
        size: int,
        num_blocks: int,
        scratch: Scratch,
    ) -> DataFrame:
        """Compute exact neighbour lists by scanning all nodes for one block of queries at a time."""
        blocks = (
            neighbour_lists.filter(pmod(xxhash64("node"), lit(num_blocks)) == block_id)
            for block_id in range(num_blocks)
        )
        return union_all(
            [
                scratch.table(
                    compute_exact_neighbours(block, nodes, self.dimensions, size)
                )
                for block in blocks
            ]
        )

    def _walk(
        self,
        neighbour_lists: DataFrame,
        frontier: DataFrame,
        beam_width: int,
        num_salts: int,
        scratch: Scratch,
    ) -> DataFrame:
        """Run beam search from `frontier` until the neighbour lists converge."""
        while True:
            neighbour_lists = scratch.replace(
                neighbour_lists,
                merge_candidates(
                    neighbour_lists, self._offers(frontier, num_salts), beam_width
                ),
            )
            if not count_new_entries(neighbour_lists):
                return neighbour_lists
            frontier = neighbour_lists.withColumn(
                "visited", explode(F.filter("ids", lambda _, i: col("fresh")[i]))
            )

    def _offers(self, frontier: DataFrame, num_salts: int) -> DataFrame:
        queries_by_node = (
            frontier.repartition(
                "visited", (salt := pmod(xxhash64("node"), lit(num_salts)))
            )
            .groupBy(col("visited").alias("pivot"), salt.alias("salt"))
            .agg(collect_list(struct("node", "floor", "vector")).alias("visitors"))
        )
        joined = self.links.join(queries_by_node.hint("shuffle_hash"), "pivot")
        return joined.mapInArrow(
            partial(_expand_nodes, self.dimensions), CANDIDATE_SCHEMA
        )

    def _ranked(
        self, neighbour_lists: DataFrame, queries: DataFrame, k: int, exclude_self: bool
    ) -> DataFrame:
        # Among duplicate points that share a node, only those with the smallest ids can rank in the top k.
        numbered_points = self.points.withColumn(
            "copy", row_number().over(Window.partitionBy("node").orderBy("vec_id"))
        )
        products = zip_with(
            "wanted", "embedding", lambda x, y: coalesce(x * y, lit(0.0))
        )
        score = aggregate(products, lit(0.0), lambda acc, x: acc + x)
        rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
        return (
            neighbour_lists.select(
                col("node").alias("query_id"),
                explode(F.slice("ids", 1, 2 * k + 1)).alias("node"),
            )
            .join(numbered_points.filter(col("copy") <= k + 1), "node")
            .filter((col("vec_id") != col("query_id")) | lit(not exclude_self))
            .join(queries, "query_id")
            .select("query_id", "vec_id", score.alias("score"))
            .select(
                "query_id",
                row_number().over(rank_window).alias("rank"),
                "vec_id",
                "score",
            )
            .filter(col("rank") <= k)
        )


def build_index(
    points: DataFrame, degree: int = 32, convergence_threshold: float = 0.1
) -> GraphIndex:
    """Build a graph index from `vec_id` and `embedding` rows. Identical vectors share one node.

    Rows are dropped if the id is null, or the vector is null, zero, or has a null or non-finite component. For
    duplicate ids, the lexicographically largest vector is kept. Shorter vectors are zero-padded. Other columns are
    ignored.
    """
    with scratch_workspace(points.sparkSession, _ROWS_PER_READ) as scratch:
        valid_points = scratch.table(_filter_valid_points(points))
        dimensions = valid_points.agg(F.max(F.size("embedding"))).first()[0] or 1
        distinct_vectors = valid_points.groupBy("embedding").agg(
            F.min("vec_id").alias("node")
        )
        nodes = scratch.table(
            distinct_vectors.select("*", _pack_vector("embedding", dimensions))
        )
        graph = run_nn_descent(
            nodes, dimensions, degree, convergence_threshold, scratch
        )
        links = (
            build_neighbourhoods(graph, degree)
            .select("pivot", "node")
            .union(_build_shortcut_edges(nodes))
            .join(nodes.select("node", "vector").hint("shuffle_hash"), "node")
            .repartition(
                int(points.sparkSession.conf.get("spark.sql.shuffle.partitions")),
                "pivot",
            )
            .groupBy("pivot")
            .agg(collect_list(struct("node", "vector")).alias("neighbours"))
        )
        entry_nodes = [
            row.node
            for row in nodes.select("node")
            .orderBy(xxhash64("node"))
            .limit(_NUM_ENTRY_NODES)
            .collect()
        ]
        indexed_points = materialize(
            valid_points.join(nodes.drop("vector"), "embedding")
        )
        return GraphIndex(
            indexed_points,
            materialize(links, bucket_by="pivot"),
            entry_nodes,
            dimensions,
        )


def _filter_valid_points(points: DataFrame) -> DataFrame:
    typed_points = points.select(
        col("vec_id").cast("long"), col("embedding").cast("array<double>")
    )
    is_finite = forall("embedding", lambda value: F.abs(value) < float("inf"))
    is_valid = (
        col("vec_id").isNotNull()
        & is_finite
        & exists("embedding", lambda value: value != 0)
    )
    return (
        typed_points.filter(is_valid)
        .groupBy("vec_id")
        .agg(F.max("embedding").alias("embedding"))
    )


def _pack_vector(column: str, dimensions: int) -> Column:
    """Pack `column` into a binary float32 `vector`, padded or truncated to `dimensions`. Not used for final scoring."""

    @arrow_udf("binary")
    def pack_embeddings(embeddings: pa.Array) -> pa.Array:
        values, offsets = flatten_list_column(embeddings)
        positions = ranges(0, np.diff(offsets))
        float32_max = np.finfo(np.float32).max
        in_bounds = positions < dimensions
        vectors = np.zeros((len(embeddings), dimensions), np.float32)
        vectors[offsets_to_row_indices(offsets)[in_bounds], positions[in_bounds]] = (
            np.clip(values[in_bounds], -float32_max, float32_max)
        )
        return to_binary_column(vectors)

    return pack_embeddings(column).alias("vector")


def _build_shortcut_edges(nodes: DataFrame) -> DataFrame:
    """Build edges from each node to its next few successors in a pseudorandom order."""
    node_hash = xxhash64("node")
    hash_window = Window.partitionBy(
        pmod(node_hash, lit(nodes.count() // 1024 + 1))
    ).orderBy(node_hash)
    successors = collect_list("node").over(hash_window.rowsBetween(1, _NUM_SHORTCUTS))
    return nodes.select(col("node").alias("pivot"), successors.alias("next")).select(
        "pivot", explode("next")
    )


def _expand_nodes(dimensions: int, batches: Batches) -> Iterator[pa.RecordBatch]:
    """Score each node's neighbours against the queries visiting it, and emit those that meet the query's threshold."""
    for batch in batches:
        ids, vectors = batch["neighbours"].flatten().flatten()
        query_ids, thresholds, query_vectors = batch["visitors"].flatten().flatten()
        vectors = unpack_vectors(vectors, dimensions)
        query_vectors = unpack_vectors(query_vectors, dimensions)
        thresholds = thresholds.to_numpy()
        neighbour_offsets, query_offsets = (
            lengths_to_offsets(batch[name].value_lengths().to_numpy())
            for name in ("neighbours", "visitors")
        )
        matches = []
        for row in range(len(batch)):
            scores = (
                query_vectors[query_offsets[row] : query_offsets[row + 1]]
                @ vectors[neighbour_offsets[row] : neighbour_offsets[row + 1]].T
            )
            query_idx, neighbour_idx = np.nonzero(
                scores >= thresholds[query_offsets[row] : query_offsets[row + 1], None]
            )
            matches.append(
                (
                    query_offsets[row] + query_idx,
                    neighbour_offsets[row] + neighbour_idx,
                    scores[query_idx, neighbour_idx],
                )
            )
        query_idx, neighbour_idx, scores = map(np.concatenate, zip(*matches))
        order = np.argsort(matched_query_ids := query_ids.to_numpy()[query_idx])
        offsets = run_offsets(matched_query_ids[order])
        candidates = {
            "ids": ids.to_numpy()[neighbour_idx[order]],
            "scores": scores[order],
        }
        list_columns = {
            name: to_list_column(values, offsets) for name, values in candidates.items()
        }
        yield pa.record_batch(
            {"node": matched_query_ids[order][offsets[:-1]], **list_columns}
        )
