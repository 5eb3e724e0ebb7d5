"""Connected components of a graph that is given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import stored


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b); nodes of one component share a root, one of them.

    Each round points every node at the neighbour that comes first in an order
    shuffled by the round's number, or at itself, and replaces the links by
    links between these targets.  A fair share of the nodes vanishes each
    round, whatever the shape of the graph, so the rounds grow with the
    logarithm of the longest chain.  Nodes with very many links are grouped
    before they are shuffled, and the joins are ordinary ones that Spark can
    split.  Links from a node to itself count as a component of one; null
    nodes are left out.
    """
    links = stored(links.where("a IS NOT NULL AND b IS NOT NULL").select("a", "b").distinct(), "links")
    roots, turn = None, 0
    while True:
        turn += 1
        order = lambda name: F.struct(F.xxhash64(name, F.lit(turn)), name)
        ends = links.select("a", "b").union(links.select("b", "a"))
        targets = stored(
            ends.groupBy(F.col("a").alias("node"))
            .agg(F.min(order("b")).alias("near"))
            .select("node", F.least(order("node"), F.struct(F.col("near.col1"), F.col("near.b").alias("node")))["node"].alias("target")),
            "targets",
        )
        if roots is None:
            roots = targets.withColumnRenamed("target", "root")
        else:
            moved = targets.withColumnRenamed("node", "root")
            roots = stored(roots.join(moved, "root", "left").select("node", F.coalesce("target", "root").alias("root")), "roots")
        to_a, to_b = (targets.select(F.col("node").alias(x), F.col("target").alias(f"{x}_target")) for x in "ab")
        between = links.join(to_a, "a").join(to_b, "b").where("a_target <> b_target")
        links = stored(between.select(F.least("a_target", "b_target").alias("a"), F.greatest("a_target", "b_target").alias("b")).distinct(), "links")
        if links.isEmpty():
            return roots
