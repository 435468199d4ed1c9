"""Connected components of a graph given as pairs of node numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.session import materialize


def components(edges: DataFrame) -> DataFrame:
    """One node per connected group of ``edges`` (``a``, ``b``), the same for all its nodes.

    In every round each node joins the first of its neighbours and itself in a
    shuffled order, and the edges are redrawn between the nodes joined. Edges
    that come to lie within a node are done with, so a round works on what is
    left of the graph, which shrinks by a constant factor; a node with very many
    links and its neighbours are one node after two rounds. First neighbours are
    combined before the shuffle, so no node gathers its links anywhere.

    Returns ``node`` and ``component``, for nodes with at least one edge to
    another node. Every round is stored in the shared folder.
    """
    edges = materialize(edges.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).where("a <> b").distinct())
    rounds: list[DataFrame] = []
    while not edges.isEmpty():
        ends = edges.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("e"))
        first = F.min(F.struct(F.xxhash64("e.b").alias("place"), F.col("e.b").alias("node")))
        own = F.struct(F.xxhash64("node").alias("place"), F.col("node"))
        joined = materialize(
            ends.groupBy(F.col("e.a").alias("node")).agg(first.alias("first"))
            .select("node", F.least("first", own)["node"].alias("component"))
        )
        rounds.append(joined)
        into = {s: joined.select(F.col("node").alias(s), F.col("component").alias(f"{s}_in")) for s in "ab"}
        redrawn = edges.join(into["a"], "a").join(into["b"], "b").where("a_in <> b_in")
        edges = materialize(redrawn.select(F.least("a_in", "b_in").alias("a"), F.greatest("a_in", "b_in").alias("b")).distinct())
    if not rounds:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    found = rounds.pop()
    while rounds:
        later = found.select(F.col("node").alias("via"), F.col("component").alias("beyond"))
        found = (
            rounds.pop().join(later, F.col("component") == F.col("via"), "left")
            .select("node", F.coalesce("beyond", "component").alias("component"))
        )
    return materialize(found)
