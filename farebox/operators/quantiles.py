"""Exact quantiles per group when a group may hold a large share of all rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farebox.session import materialize


def exact_quantiles(
    df: DataFrame, group: Sequence[str], value: str, percents: Sequence[int], width: int, count: str = "n"
) -> DataFrame:
    """For each group, the smallest value that at least p percent of its values don't exceed.

    ``value`` is an integer column; NULL values don't count and NULL group keys
    form groups. Rows are first counted by value and these counts summed over
    spans of ``width``. That shows which span holds the wanted rank, and only
    the values of that span are put in order: no task ever sees a whole group.

    Returns one row per group with its ``count`` of values and ``p<percent>``.
    """
    keys = [f"__g{i}" for i in range(len(group))]
    counted = materialize(
        df.where(F.col(value).isNotNull())
        .groupBy(*[F.col(g).alias(k) for g, k in zip(group, keys)], F.col(value).alias("__value"))
        .agg(F.count(F.lit(1)).alias("__n"))
        .withColumn("__span", F.col("__value") - F.pmod(F.col("__value"), F.lit(width)))
    )
    so_far = Window.partitionBy(*keys).orderBy("__span")
    spans = (
        counted.groupBy(*keys, "__span")
        .agg(F.sum("__n").alias("__in"))
        .withColumn("__before", F.sum("__in").over(so_far) - F.col("__in"))
        .withColumn("__all", F.sum("__in").over(Window.partitionBy(*keys)))
        .withColumn("__percent", F.explode(F.array(*map(F.lit, percents))))
        .withColumn("__rank", F.expr("(__all * __percent + 99) div 100") - F.col("__before"))
        .where("__rank between 1 and __in")
    )
    a, b = counted.alias("a"), spans.alias("b")
    same = F.col("a.__span") == F.col("b.__span")
    for k in keys:
        same = same & F.col(f"a.{k}").eqNullSafe(F.col(f"b.{k}"))
    inside = a.join(b, same).select("b.*", "a.__value", "a.__n")
    order = Window.partitionBy(*keys, "__span", "__percent").orderBy("__value")
    found = inside.withColumn("__upto", F.sum("__n").over(order)).where("__upto >= __rank")
    wanted = [F.min(F.when(F.col("__percent") == p, F.col("__value"))).alias(f"p{p}") for p in percents]
    return found.groupBy(*keys).agg(F.first("__all").alias(count), *wanted).select(
        *[F.col(k).alias(g) for k, g in zip(keys, group)], count, *[f"p{p}" for p in percents]
    )
