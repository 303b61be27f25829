"""Connected components of a graph too large for one machine, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


#: Nodes that stand on more than one in so many links are joined by broadcast. There are fewer such nodes than this number, whatever the size of the graph.
HOT_PART = 10_000


def _with_least(links: DataFrame, total: int) -> DataFrame:
    """The links (a, b) with m, the smallest b around each a.

    A group may hold most links, and its smallest node then stands on all of them. Such links stay where they
    are and get m by broadcast; only those of ordinary nodes are shuffled.
    """
    least = links.groupBy("a").agg(F.min("b").alias("m"), F.count("*").alias("links"))
    many = F.col("links") * HOT_PART > 2 * total
    hot = F.broadcast(least.where(many).select("a", "m"))
    rest = links.join(hot, "a", "left_anti").join(least.where(~many).select("a", "m"), "a")
    return links.join(hot, "a").unionByName(rest)


def _large_star(edges: DataFrame, total: int) -> DataFrame:
    """Links every larger neighbour of a node to the smallest node around it."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    return _with_least(both, total).where("b > a").select(F.col("b").alias("a"), F.least("a", "m").alias("b"))


def _small_star(edges: DataFrame, total: int) -> DataFrame:
    """Links a node and its smaller neighbours to the smallest of them."""
    moved = _with_least(edges, total).select(F.when(F.col("b") > F.col("m"), F.col("b")).otherwise(F.col("a")).alias("a"), F.col("m").alias("b"))
    return moved.distinct()


def components(edges: DataFrame) -> DataFrame:
    """Labels the nodes of undirected edges (a, b) with the smallest node of their component: (node, component).

    Nodes are integers. Edges with a null end and loops are left out, so a node without a real edge has no
    row. Each round ends in a reliable checkpoint, which cuts the lineage and survives lost executors; the
    number of rounds grows with the logarithm of the longest path. No edge list reaches the driver, and no
    task takes up all links of a large group.
    """
    a, b = F.col("a").cast("long"), F.col("b").cast("long")
    edges = edges.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a > b").distinct().checkpoint()
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        before = state
        edges = _small_star(_large_star(edges, state[0]), state[0]).checkpoint()
