"""Connected components by star contraction.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The algorithm
never increases the edge count and converges in few iterations, even for very long chains.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    greatest,
    inline,
    least,
    struct,
)

from streamledger.plans.folds import min_agg
from streamledger.plans.joins import hash_salt, with_group_aggregates
from streamledger.plans.scratch import materialize


def connected_components(
    input_edges: DataFrame, src_col: str, dst_col: str
) -> DataFrame:
    """Return ``(node, component)`` for non-isolated nodes. A component's id is its minimum node."""
    edges = materialize(_orient_edges(input_edges, col(src_col), col(dst_col)))
    while not _is_star_forest(edges):
        edges = materialize(_small_star(materialize(_large_star(edges))))
    roots = edges.select(col("neighbour").alias("node"), "neighbour").distinct()
    return edges.unionByName(roots).withColumnRenamed("neighbour", "component")


def _orient_edges(edges: DataFrame, src: Column, dst: Column) -> DataFrame:
    """Orient edges from the higher node to the lower, dropping self-loops and duplicates."""
    return (
        edges.filter(src != dst)
        .select(greatest(src, dst).alias("node"), least(src, dst).alias("neighbour"))
        .distinct()
    )


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    reversed_edge = struct(
        col("neighbour").alias("node"), col("node").alias("neighbour")
    )
    return edges.select(inline(array(struct("node", "neighbour"), reversed_edge)))


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    aggregates = {"lowest": min_agg(least("node", "neighbour"))}
    return with_group_aggregates(edges, ["node"], aggregates, hash_salt("neighbour"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's higher neighbours to the minimum of the node and all its neighbours."""
    higher_neighbours = _with_min_neighbour(_symmetrize_edges(edges)).filter(
        col("neighbour") > col("node")
    )
    return _orient_edges(higher_neighbours, col("neighbour"), col("lowest"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its lower neighbours to the minimum among them."""
    members = _with_min_neighbour(edges).select(
        explode(array("node", "neighbour")).alias("member"), "lowest"
    )
    return _orient_edges(members, col("member"), col("lowest"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node with a lower neighbour has degree 1."""
    return (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(count("*").alias("degree"), F.min("neighbour").alias("lowest"))
        .filter((col("degree") > 1) & (col("lowest") < col("node")))
        .isEmpty()
    )
