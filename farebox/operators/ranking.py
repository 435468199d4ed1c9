"""Ranking: top-k per group and positions in a global order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farebox.session import materialize


def top_k_per_group(
    df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int, rank_col: str = "rank"
) -> DataFrame:
    """The first ``k`` rows of each group in ``order``, numbered 1..k.

    ``row_number() <= k`` becomes a ``WindowGroupLimit`` that also runs
    before the shuffle, so each map task sends at most ``k`` rows per group.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows overall, numbered 1..k.

    ``orderBy().limit(k)`` plans as a take-ordered: every task keeps its own
    best ``k`` and only those meet in one place, so at most
    ``k * tasks`` rows move; the numbering then runs over the ``k`` rows.
    """
    best = df.orderBy(*order).limit(k)
    return best.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def global_position(df: DataFrame, order: Sequence[Column], out: str = "position") -> DataFrame:
    """1-based position of every row in a total order over the whole frame.

    A window ordered without a partition would pull every row into one task.
    Instead the rows are range-partitioned and sorted on the order and stored
    once, each with its partition and its place there. The partition sizes
    (one small row per partition) are then read from that stored copy, so
    offsets and places always describe the same split of the rows. ``order``
    must be a strict total order (end it with a unique column) for positions
    to be reproducible.
    """
    ranged = df.repartitionByRange(*order).sortWithinPartitions(*order)
    # monotonically_increasing_id = partition index << 33 + row index in partition.
    placed = materialize(ranged.withColumn("__place", F.monotonically_increasing_id()))
    part, row = F.shiftright("__place", 33), F.col("__place").bitwiseAND((1 << 33) - 1)
    sizes = placed.groupBy(part.alias("__part")).agg(F.count(F.lit(1)).alias("__n"))
    before = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("__part", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__before"))
    return (
        placed.withColumn("__part", part)
        .join(F.broadcast(offsets), "__part")
        .withColumn(out, (F.col("__before") + row + 1).cast("long"))
        .drop("__place", "__part", "__before")
    )
