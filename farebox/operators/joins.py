"""Joins: attaching grouped measures with defaults, and the as-of join."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def attach(left: DataFrame, right: DataFrame, key: str, defaults: dict[str, Column]) -> DataFrame:
    """Left outer equi-join on ``key`` to a side with one row per key.

    Columns of ``right`` missing for a left row take the given defaults, so
    the result has exactly the left rows. NULL keys on either side never
    match.
    """
    measures = [c for c in right.columns if c != key]
    joined = left.join(right, on=key, how="left")
    return joined.select(
        *[F.col(c) for c in left.columns],
        *[
            (F.coalesce(F.col(c), defaults[c]) if c in defaults else F.col(c)).alias(c)
            for c in measures
        ],
    )


def with_totals(df: DataFrame, totals: DataFrame) -> DataFrame:
    """Attach the columns of ``totals``, a global aggregate (exactly one
    row), to every row of ``df``.

    The one-row side is broadcast and matched on a constant, so each task
    reads it once and no row is paired with more than that single row.
    """
    one = "__farebox_one"
    return (
        df.withColumn(one, F.lit(1))
        .join(F.broadcast(totals.withColumn(one, F.lit(1))), one)
        .drop(one)
    )
