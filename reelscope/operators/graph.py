"""Connected components by alternating star contractions.

Edges always point from a node to a smaller one.  Each round re-hangs the
larger neighbours of every node on its least neighbour, then the smaller ones,
which turns paths into shallow trees: the number of rounds grows with the
logarithm of a component's size, not with its diameter.  Rounds run until no
edge changes.

Least neighbours are grouped minima, which combine on the map side, and are
joined back to the edges, so a node with very many neighbours is never
gathered in one task.  Every round is checkpointed to the shared checkpoint
folder; a lost executor costs at most one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelscope.session import checkpoint_root


def _hang_on_least(pairs: DataFrame) -> DataFrame:
    """For every ``u``, connect its neighbours ``v`` (and ``u``) to the least node among them and ``u``."""
    least = pairs.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    hung = pairs.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return hung.unionByName(least.select("u", F.col("m").alias("v"))).where("u > v").distinct()


def connected_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """``(node, component)`` for every node of ``edges``; a component is named by its least node.

    Edges with a null end are ignored; without edges the result is empty.
    """
    checkpoint_root(edges.sparkSession)
    ends = edges.where(F.col(left).isNotNull() & F.col(right).isNotNull())
    nodes = ends.select(F.col(left).alias("node")).union(ends.select(F.col(right))).distinct().checkpoint()
    tree = ends.select(F.greatest(left, right).alias("u"), F.least(left, right).alias("v")).where(
        "u > v").distinct().checkpoint()
    before = None
    while True:
        now = tree.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
        both = tree.union(tree.select("v", "u"))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        larger = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        tree = _hang_on_least(larger).checkpoint()
    return nodes.join(tree.select(F.col("u").alias("node"), "v"), "node", "left").select(
        "node", F.coalesce("v", "node").alias("component"))


def bipartite_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """Map every ``left`` node (text) to the least ``left`` node of its component.

    Rows with a null ``right`` name isolated nodes, which are their own component.
    """
    side = lambda name, mark: F.concat(F.lit(mark), F.col(name).cast("string"))
    found = connected_components(edges.select(side(left, "0").alias("a"), side(right, "1").alias("b")), "a", "b")
    found = found.where(F.col("node").startswith("0")).select(
        F.substring("node", 2, 1 << 30).alias("_node"), F.substring("component", 2, 1 << 30).alias("_component"))
    every = edges.select(left).distinct()
    return every.join(found, every[left] == F.col("_node"), "left").select(
        left, F.coalesce("_component", left).alias("component"))
