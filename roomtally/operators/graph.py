"""Connected components of an undirected graph held as an edge DataFrame.

Large-star / small-star alternation (Kiveris, Lattanzi, Mirrokni, Rastogi,
Vassilvitskii, "Connected Components in MapReduce and Beyond", SoCC 2014):
each round is a few hash aggregations and joins on the node id, the number
of rounds grows with the logarithm of the component size, and at the end
every node points straight at the smallest node of its component.

Per round, a high-degree node costs a partial ``min`` aggregate (combined
inside each task) and a join emitting one edge per neighbour, never the
pairs of its neighbours. Lineage is cut with a reliable checkpoint in the
session's shared checkpoint folder after every round, so a lost executor
recomputes at most one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _symmetric(edges: DataFrame) -> DataFrame:
    return edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the node's smallest neighbour (or itself)."""
    sym = _symmetric(edges)
    low = sym.groupBy("src").agg(F.least(F.min("dst"), F.col("src")).alias("m"))
    return (
        sym.join(low, "src")
        .where(F.col("dst") > F.col("src"))
        .select(F.col("dst").alias("src"), F.col("m").alias("dst"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    down = (
        _symmetric(edges)
        .where(F.col("dst") < F.col("src"))
        .distinct()
    )
    low = down.groupBy("src").agg(F.min("dst").alias("m"))
    spokes = down.join(low, "src").select(F.col("dst").alias("src"), F.col("m").alias("dst"))
    centre = low.select("src", F.col("m").alias("dst"))
    return spokes.unionByName(centre).where(F.col("src") != F.col("dst")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """True when every edge points down to a node without outgoing edges."""
    inner = edges.select(F.col("dst").alias("src")).join(edges.select("src"), "src", "left_semi")
    return inner.limit(1).count() == 0


def components(edges: DataFrame, max_rounds: int = 64) -> DataFrame:
    """Map each node of ``edges`` (columns ``src``, ``dst``) to its component's smallest node.

    Returns ``node, component`` for every node that appears in an edge.
    Stops once the edges form stars: every edge points from a node to a
    smaller node that has no edge of its own, which is then its component's
    smallest node. Raises if ``max_rounds`` is hit.
    """
    current = edges.select("src", "dst").where(F.col("src") != F.col("dst")).distinct()
    current = current.checkpoint()
    for _ in range(max_rounds):
        if _is_star_forest(current):
            break
        current = _small_star(_large_star(current)).checkpoint()
    else:
        raise RuntimeError(f"connected components did not converge in {max_rounds} rounds")
    nodes = _symmetric(edges).select(F.col("src").alias("node")).distinct()
    labels = current.groupBy(F.col("src").alias("node")).agg(F.min("dst").alias("component"))
    return nodes.join(labels, "node", "left").select(
        "node", F.coalesce(F.col("component"), F.col("node")).alias("component")
    )
