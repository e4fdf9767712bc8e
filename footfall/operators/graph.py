"""Connected components of an undirected graph given as an edge table.

Uses the alternating large-star / small-star rounds of Kiveris et al.,
"Connected Components in MapReduce and Beyond" (SoCC 2014).  Each round is a
few joins and aggregates over the edge table, so no node's neighbourhood is
ever collected, and the rounds needed grow with the logarithm of the graph
size.  Every round's edges are checkpointed to the session's checkpoint folder,
which cuts the lineage and lets a lost executor resume from the last round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.session import work_dir


def _canonical(edges: DataFrame) -> DataFrame:
    """Edges as ``(u, v)`` with ``u < v``, without self loops or repeats."""
    return (
        edges.select(F.least("u", "v").alias("u"), F.greatest("u", "v").alias("v"))
        .where(F.col("u") != F.col("v")).distinct()
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every neighbour above a node to the smallest node around it."""
    adjacent = edges.select(F.col("u").alias("x"), F.col("v").alias("y")).unionByName(
        edges.select(F.col("v").alias("x"), F.col("u").alias("y")))
    smallest = adjacent.groupBy("x").agg(F.least(F.min("y"), F.col("x")).alias("m"))
    return _canonical(
        adjacent.where(F.col("y") > F.col("x")).join(smallest, "x")
        .select(F.col("y").alias("u"), F.col("m").alias("v"))
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    smallest = edges.groupBy("v").agg(F.min("u").alias("m"))
    linked = edges.join(smallest, "v")
    return _canonical(
        linked.select(F.col("u"), F.col("m").alias("v"))
        .unionByName(smallest.select(F.col("v").alias("u"), F.col("m").alias("v")))
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """True when every edge joins a node to its component's smallest node."""
    roots = edges.select(F.col("u").alias("node")).distinct()
    members = edges.select(F.col("v").alias("node"))
    if members.join(roots, "node", "left_semi").limit(1).count() > 0:
        return False
    return edges.groupBy("v").count().where(F.col("count") > 1).limit(1).count() == 0


def connected_components(edges: DataFrame, nodes: DataFrame | None = None, max_rounds: int = 64) -> DataFrame:
    """``(node, component, size)`` where ``component`` is the smallest node of
    its component and ``size`` the number of nodes in it.

    ``edges`` holds columns ``u`` and ``v``.  ``nodes`` (column ``node``) adds
    isolated nodes, each its own component; by default the nodes are those
    named by an edge.
    """
    work_dir(edges.sparkSession)
    current = _canonical(edges).checkpoint()
    for _ in range(max_rounds):
        if _is_star_forest(current):
            break
        current = _small_star(_large_star(current)).checkpoint()
    else:
        raise RuntimeError("connected components did not converge")
    links = current.select(F.col("v").alias("node"), F.col("u").alias("component"))
    if nodes is None:
        nodes = edges.select(F.col("u").alias("node")).unionByName(edges.select(F.col("v").alias("node")))
    labelled = (
        nodes.select("node").distinct().join(links, "node", "left")
        .select("node", F.coalesce("component", "node").alias("component"))
    )
    sizes = labelled.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return labelled.join(sizes, "component").select("node", "component", "size")
