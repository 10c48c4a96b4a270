"""Graph jobs as iterated DataFrame joins.

* ``connected_components`` labels every node with the smallest node of its
  component using the alternating large-star / small-star rounds of Kiveris
  et al., "Connected Components in MapReduce and Beyond" (SoCC 2014).  Each
  round is a grouped minimum and a join, converges in O(log^2 n) rounds,
  and never gathers a node's neighbourhood in one task: the per-node
  minimum is a map-side-combined aggregate, stored before it is joined back,
  so that Spark can split the edges of a centre with very many of them.
* ``hop_distances`` is a breadth-first search from one node, one join per
  level, visiting each node once.

Both cut lineage after every round by checkpointing to the shared
checkpoint folder, so a lost executor only repeats the current round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldhouse import runtime


def _both_ways(edges: DataFrame) -> DataFrame:
    return (
        edges.select(F.col("u"), F.col("v"))
        .unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        .where(F.col("u") != F.col("v"))
        .distinct()
    )


def _large_star(e: DataFrame) -> DataFrame:
    """Connect every larger neighbour of ``u`` to the minimum of ``u``'s
    closed neighbourhood."""
    m = runtime.lookup_side(e.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m")))
    return _both_ways(e.join(m, "u").where(F.col("v") > F.col("u")).select(F.col("v").alias("u"), F.col("m").alias("v")))


def _small_star(e: DataFrame) -> DataFrame:
    """Connect ``u`` and its smaller neighbours to the smallest of them."""
    smaller = e.where(F.col("v") < F.col("u"))
    m = runtime.lookup_side(smaller.groupBy("u").agg(F.min("v").alias("m")))
    moved = smaller.join(m, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    own = m.select(F.col("u"), F.col("m").alias("v"))
    return _both_ways(moved.unionByName(own))


def _is_star_forest(e: DataFrame) -> bool:
    """True when every component is a star around its smallest node, the
    fixed point of the rounds: each node with a smaller neighbour has that
    one neighbour only, and it has no smaller neighbour itself."""
    deg = e.groupBy("u").agg(F.count(F.lit(1)).alias("n"), F.min("v").alias("m"))
    leaves = deg.where(F.col("m") < F.col("u"))
    bad_leaf = leaves.where(F.col("n") > 1)
    centres = deg.select(F.col("u").alias("m"), (F.col("m") < F.col("u")).alias("has_smaller"))
    bad_centre = leaves.join(centres, "m").where(F.col("has_smaller"))
    return bad_leaf.isEmpty() and bad_centre.isEmpty()


def connected_components(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Label each node of ``nodes`` (column ``node``) with the smallest node
    of its component in the undirected graph ``edges`` (columns ``u, v``).

    Returns ``node, component``.  Isolated nodes are their own component.
    """
    e = runtime.cut_lineage(_both_ways(edges))
    while not _is_star_forest(e):
        e = runtime.cut_lineage(_small_star(_large_star(e)))
    # Converged: every component is a star around its smallest node.
    label = e.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("component"))
    return nodes.join(label.withColumnRenamed("u", "node"), "node", "left").select(
        "node", F.coalesce(F.col("component"), F.col("node")).alias("component")
    )


def hop_distances(edges: DataFrame, source: DataFrame) -> DataFrame:
    """Fewest directed edges (``origin -> dest``) from the source node to
    every reachable node.  ``source`` is a one-row DataFrame with column
    ``node``.  Returns ``node, hops`` with the source at 0."""
    arcs = runtime.cut_lineage(edges.select("origin", "dest").distinct())
    visited = runtime.cut_lineage(source.select("node", F.lit(0).alias("hops")))
    frontier = visited.select("node")
    level = 0
    while True:
        level += 1
        reached = (
            frontier.join(arcs, frontier["node"] == arcs["origin"])
            .select(F.col("dest").alias("node"))
            .distinct()
            .join(visited.select("node"), "node", "left_anti")
        )
        reached = runtime.cut_lineage(reached)
        if reached.isEmpty():
            return visited
        visited = runtime.cut_lineage(visited.unionByName(reached.select("node", F.lit(level).alias("hops"))))
        frontier = reached
