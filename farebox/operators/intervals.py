"""Periods during which enough intervals of one key run at the same time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.operators.ordered import running_count


def busy_periods(intervals: DataFrame, key: str, start: str, end: str, least: int, weight: str | None = None, bucket: str = "day") -> DataFrame:
    """Longest unbroken periods in which the weights of a key's running intervals
    add up to ``least`` or more.

    An interval runs from ``start`` up to, not including, ``end``, and weighs 1
    without ``weight``; a negative weight takes away. NULL keys, and intervals
    without both times or that end no later than they start, are left out.

    Starts and ends are swept in time order and summed per instant, so an
    interval that begins as another ends makes no gap. The running sum works in
    pieces of one ``bucket`` and carries what still runs over to the next, so a
    key with very many intervals doesn't fill one task.

    Returns ``key``, ``period_start``, ``period_end``, ``intervals`` (how many of
    positive weight run at some moment of the period, if none has another
    weight than 1) and ``most`` (the greatest sum).
    """
    kept = intervals.where(F.col(key).isNotNull() & (F.col(end) > F.col(start)))
    kept = kept.select(key, F.col(start).alias("a"), F.col(end).alias("b"), (F.col(weight) if weight else F.lit(1)).alias("w"))
    edges = kept.select(key, F.expr("stack(2, a, w, 1, b, -w, 0) as (at, change, starts)"))
    started = F.sum(F.when(F.col("change") > 0, F.col("starts")).otherwise(0))
    instants = edges.groupBy(key, "at").agg(F.sum("change").alias("change"), started.alias("started"))
    running = running_count(instants, key, "at", "at", "change", "now", bucket)
    before = F.col("now") - F.col("change")
    busy = running.where((F.col("now") >= least) | (before >= least))
    busy = busy.withColumn("opens", F.when(before < least, 1).otherwise(0))
    periods = running_count(busy, key, "at", "at", "opens", "period", bucket)
    # All that runs as the period opens belongs to it, and all that starts later in it.
    joined = F.when(F.col("opens") == 1, F.col("now")).when(F.col("now") >= least, F.col("started")).otherwise(0)
    return (
        periods.groupBy(key, "period")
        .agg(
            F.min("at").alias("period_start"),
            F.max("at").alias("period_end"),
            F.sum(joined).alias("intervals"),
            F.max("now").alias("most"),
        )
        .drop("period")
    )
