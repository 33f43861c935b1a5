"""Connected components over an edge DataFrame, by alternating star contractions.

Each round links every node's larger neighbours, then its smaller ones, to the smallest node known in its
neighbourhood, until every component is one star around its smallest node. Paths shorten by a factor each
round, so the number of rounds grows with the logarithm of the longest path; there is no round limit. One
row (a count and a checksum of the edges) reaches the driver per round. The edges are checkpointed each
round, so a lost executor recomputes at most one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import ensure_checkpoint_dir


def _star(edges: DataFrame, members: F.Column) -> DataFrame:
    """Link each node's neighbours ``b`` chosen by ``members``, to the smallest of the node and its neighbours."""
    smallest = edges.groupBy("a").agg(F.min("b").alias("low"))
    return (edges.join(smallest, "a").filter(members)
            .select(F.col("b").alias("a"), F.least("a", "low").alias("b"))
            .filter(F.col("a") != F.col("b")).distinct())


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))


def _contract(edges: DataFrame) -> DataFrame:
    """One round: the larger neighbours first, then the smaller ones together with the node itself."""
    larger = _star(_both_ways(edges), F.col("b") > F.col("a"))
    down = larger.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    own = down.select("a", F.col("a").alias("b"))
    return _star(down.unionByName(own.distinct()), F.lit(True))


def connected_components(nodes: DataFrame, edges: DataFrame, node: str = "node") -> DataFrame:
    """(node, component) where component is the smallest node id reachable from the node.

    ``nodes`` has one column ``node``; ``edges`` has ``src`` and ``dst`` of the same type and is treated as
    undirected. Nodes without edges are their own component; null ends are left out. A hub's edges meet only
    in partial aggregates and plain equi-joins, which adaptive execution splits.
    """
    ensure_checkpoint_dir(nodes.sparkSession)
    links = (edges.select(F.greatest("src", "dst").alias("a"), F.least("src", "dst").alias("b"))
             .filter(F.col("src").isNotNull() & F.col("dst").isNotNull() & (F.col("src") != F.col("dst")))
             .distinct().checkpoint())
    seen = None
    while True:
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            break
        seen = state
        links = _contract(links).checkpoint()
    stars = links.select(F.col("a").alias(node), F.col("b").alias("_low"))
    return (nodes.select(node).distinct().join(stars, node, "left")
            .select(node, F.coalesce("_low", node).alias("component")))
