"""Connected components, using the large-star and small-star steps of Kiveris et al. (SoCC 2014).

Each step reconnects some of a node's neighbours to the minimum node in its neighbourhood. This preserves the
components, never increases the edge count, and converges in a number of iterations that is logarithmic in
the path length.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    greatest,
    inline,
    least,
    struct,
    when,
)

from quayside.operators.frames import with_group_min
from quayside.sources.scratch import Scratch, materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Given edges between `node` and `other`, return each `node` with the minimum node of its component as `root`.

    Nodes may be of any orderable type. Roots and isolated nodes are omitted from the result.
    Every iteration is checkpointed to the shared folder, so a lost executor costs at most the current iteration.
    Only the final result is retained there.
    """
    with Scratch(edges.sparkSession) as scratch:
        directed_edges = scratch.table(
            _links(edges, greatest("node", "other"), least("node", "other")).distinct()
        )
        while not _has_converged(directed_edges):
            directed_edges = scratch.replace(
                directed_edges, _small_star(_large_star(directed_edges)).distinct()
            )
        return materialize(directed_edges.withColumnRenamed("other", "root"))


def _links(df: DataFrame, larger: Column, smaller: Column) -> DataFrame:
    """Build directed edges from `node` to a smaller `other`, dropping self-loops."""
    return df.select(larger.alias("node"), smaller.alias("other")).filter(
        col("node") != col("other")
    )


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    reversed_edge = struct(col("other").alias("node"), col("node").alias("other"))
    return edges.select(inline(array(struct("node", "other"), reversed_edge)))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and all its neighbours."""
    neighbours = with_group_min(_symmetrize_edges(edges), ["node"], "other")
    return _links(
        neighbours.filter(col("other") > col("node")),
        col("other"),
        least("least", "node"),
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    neighbours = with_group_min(edges, ["node"], "other")
    source_node = when(col("other") == col("least"), col("node")).otherwise(
        col("other")
    )
    return _links(neighbours, source_node, col("least"))


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    nodes = _symmetrize_edges(edges).groupBy("node")
    degrees = nodes.agg(
        count("*").alias("degree"),
        bool_or(col("other") < col("node")).alias("has_lesser"),
    )
    return degrees.filter(col("has_lesser") & (col("degree") > 1)).isEmpty()
