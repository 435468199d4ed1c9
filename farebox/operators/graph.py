"""Connected components of a bipartite graph with DataFrames."""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.session import materialize


def bipartite_components(
    edges: DataFrame, left: str, right: str, checkpoint_every: int = 4
) -> tuple[DataFrame, DataFrame]:
    """Label every node of a left-right bipartite graph with the smallest
    ``right`` id of its connected component.

    Labels start as each right node's own id. Each round:

    * a left node takes the smallest label among its right neighbours, and
      a right node the smallest among its left neighbours (or its own);
    * pointer jumping: a right node's label is itself a right node, so the
      node also takes its label's label when smaller. This halves the
      remaining distance, so the rounds grow with the logarithm of the
      component diameter rather than the diameter.

    Rounds repeat until no label changes; labels only decrease and always
    name a node of the same component, so the loop ends with every node
    labelled by its component's smallest right id. Every step is a
    partially aggregated group-by or an equi-join on node id, so a node with
    many neighbours does not gather them in one task. Lineage is cut by
    storing the labels in the shared folder every few rounds.

    Returns (left labels, right labels) with columns (id, label).
    """
    e = materialize(edges.select(F.col(left).alias("l"), F.col(right).alias("r")).distinct())
    right_lab = e.select(F.col("r").alias("id")).distinct().withColumn("label", F.col("id"))
    previous = None
    for round_no in itertools.count(1):
        left_lab = (
            e.join(right_lab.withColumnRenamed("id", "r"), "r")
            .groupBy(F.col("l").alias("id"))
            .agg(F.min("label").alias("label"))
        )
        spread = (
            e.join(left_lab.withColumnRenamed("id", "l"), "l")
            .groupBy(F.col("r").alias("id"))
            .agg(F.min("label").alias("label"))
        )
        stepped = spread.join(right_lab.withColumnRenamed("label", "old"), "id").select(
            "id", F.least("label", "old").alias("label"), "old"
        )
        hop = stepped.select(F.col("id").alias("label"), F.col("label").alias("label_of_label"))
        jumped = stepped.join(hop, "label", "left").select(
            "id", F.least(F.col("label"), F.coalesce(F.col("label_of_label"), F.col("label"))).alias("label"), "old"
        )
        if round_no % checkpoint_every == 0:
            jumped = materialize(jumped)
        else:
            jumped = jumped.cache()
        changed = jumped.where(F.col("label") != F.col("old")).limit(1).count()
        if previous is not None:
            previous.unpersist()
        previous = jumped
        right_lab = jumped.select("id", "label")
        if changed == 0:
            break
    left_lab = (
        e.join(right_lab.withColumnRenamed("id", "r"), "r").groupBy(F.col("l").alias("id")).agg(F.min("label").alias("label"))
    )
    return left_lab, right_lab
