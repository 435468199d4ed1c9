"""Ordered operations per key that stay balanced when one key is hot.

A window partitioned by the key alone sends every row of a key to one task;
a driver that re-sends its state every few minutes would then hold a large
share of the table in a single task. These operators partition by
``(key, time bucket)`` instead, and stitch neighbouring buckets together
through small per-bucket summaries:

* ``previous_in_order`` gives each row the values of the row before it in
  its key's order;
* ``running_count`` numbers rows (or counts flags) cumulatively per key;
* ``asof_lookup`` finds, for each probe row, the last reference row of the
  same key at or before the probe's time.

Per-bucket summaries hold one row per (key, bucket), so a key's summaries
grow with its time span, not its row count.

Each operator reads its input twice (the rows, and the per-bucket
summaries built from them). Spark does not reliably reuse the shuffle of a
shared subplan, so by default the input is stored once in the shared
checkpoint folder (``store=True``) and both reads scan the stored copy
instead of rebuilding the input, deduplication shuffles included.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farebox.session import materialize

_B = "__bucket"


def _bucket(ts: str, bucket: str) -> Column:
    return F.date_trunc(bucket, F.col(ts))


def previous_in_order(
    df: DataFrame,
    key: str,
    ts: str,
    tie: str,
    carry: Sequence[str],
    bucket: str = "day",
    prefix: str = "prev_",
    store: bool = True,
) -> DataFrame:
    """Add ``prefix + c`` for ``c`` in ``carry`` (and for ``ts``): the values of
    the previous row of the same ``key`` ordered by ``(ts, tie)``; NULL for
    the first row of a key. ``ts`` and ``tie`` must be non-NULL."""
    carry = [c for c in carry if c != ts]
    cols = [ts, tie, *carry]
    b = df.withColumn(_B, _bucket(ts, bucket))
    if store:
        b = materialize(b)
    w = Window.partitionBy(key, _B).orderBy(F.col(ts), F.col(tie))
    inner = b
    for c in cols:
        inner = inner.withColumn(prefix + c, F.lag(c).over(w))
    # Last row of each bucket, then the previous non-empty bucket's last row.
    tails = b.groupBy(key, _B).agg(F.max(F.struct(*[F.col(c) for c in cols])).alias("__tail"))
    wb = Window.partitionBy(key).orderBy(_B)
    tails = tails.select(key, _B, F.lag("__tail").over(wb).alias("__before"))
    out = inner.join(tails, [key, _B], "left")
    first = F.col(prefix + tie).isNull()
    return out.select(
        *[F.col(c) for c in df.columns],
        *[
            F.when(first, F.col(f"__before.{c}")).otherwise(F.col(prefix + c)).alias(prefix + c)
            for c in cols
            if c != tie
        ],
        F.when(first, F.col(f"__before.{tie}")).otherwise(F.col(prefix + tie)).alias(prefix + tie),
    )


def running_count(
    df: DataFrame,
    key: str,
    ts: str,
    tie: str,
    flag: str,
    out: str,
    bucket: str = "day",
    store: bool = True,
) -> DataFrame:
    """``out`` = number of rows of the same key up to and including this one
    (in ``(ts, tie)`` order) whose integer column ``flag`` is set, summed.

    Two-level prefix sum: a running sum inside each (key, bucket), plus the
    total of all earlier buckets of the key from the per-bucket summaries.
    """
    b = df.withColumn(_B, _bucket(ts, bucket))
    if store:
        b = materialize(b)
    w = Window.partitionBy(key, _B).orderBy(F.col(ts), F.col(tie)).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    inner = b.withColumn("__in", F.sum(F.col(flag)).over(w))
    totals = b.groupBy(key, _B).agg(F.sum(F.col(flag)).alias("__tot"))
    wb = Window.partitionBy(key).orderBy(_B).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(key, _B, F.coalesce(F.sum("__tot").over(wb), F.lit(0)).alias("__off"))
    return (
        inner.join(offsets, [key, _B], "left")
        .withColumn(out, (F.col("__off") + F.col("__in")).cast("long"))
        .drop("__in", "__off", _B)
    )


def asof_lookup(
    probes: DataFrame,
    refs: DataFrame,
    key: str,
    probe_id: str,
    probe_ts: str,
    ref_ts: str,
    ref_tie: str,
    values: Sequence[str],
    bucket: str = "day",
    prefix: str = "asof_",
    store: bool = True,
) -> DataFrame:
    """For each probe row, the last ``refs`` row of the same ``key`` with
    ``ref_ts <= probe_ts`` (ties on time broken by the greatest ``ref_tie``).

    ``probe_id`` identifies probe rows. Adds ``prefix + ref_ts``,
    ``prefix + ref_tie`` and ``prefix + v`` for each value column; all NULL
    when no reference row qualifies or the probe's key or time is NULL.
    Probes and references are merged into one time-ordered stream per
    (key, bucket), where a reference at the same instant sorts before the
    probe; the last reference of every earlier bucket is carried in from
    per-bucket summaries. Probe rows travel through the stream whole, so
    nothing is joined back to the probes.
    """
    cols = [ref_ts, ref_tie, *values]
    ref_struct = F.struct(*[F.col(c).alias(c) for c in cols])
    probe_struct = F.struct(*[F.col(c).alias(c) for c in probes.columns])
    ref_rows = refs.where(F.col(key).isNotNull() & F.col(ref_ts).isNotNull()).select(
        F.col(key).alias("__k"),
        F.col(ref_ts).alias("__t"),
        F.lit(0).alias("__kind"),
        F.col(ref_tie).alias("__tie"),
        ref_struct.alias("__ref"),
        F.lit(None).cast(probes.select(probe_struct.alias("p")).schema["p"].dataType).alias("__probe"),
    )
    known_probe = F.col(key).isNotNull() & F.col(probe_ts).isNotNull()
    probe_rows = probes.where(known_probe).select(
        F.col(key).alias("__k"),
        F.col(probe_ts).alias("__t"),
        F.lit(1).alias("__kind"),
        F.lit(None).cast(refs.schema[ref_tie].dataType).alias("__tie"),
        F.lit(None).cast(ref_rows.schema["__ref"].dataType).alias("__ref"),
        probe_struct.alias("__probe"),
    )
    stream = ref_rows.unionByName(probe_rows).withColumn(_B, _bucket("__t", bucket))
    w = Window.partitionBy("__k", _B).orderBy("__t", "__kind", "__tie").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    stream = stream.withColumn("__last", F.last("__ref", ignorenulls=True).over(w))
    if store:
        stream = materialize(stream)
    tails = stream.groupBy("__k", _B).agg(
        F.max(F.when(F.col("__kind") == 0, F.struct(F.col("__t"), F.col("__tie"), F.col("__ref")))).alias("__tail")
    )
    wb = Window.partitionBy("__k").orderBy(_B).rowsBetween(Window.unboundedPreceding, -1)
    tails = tails.select("__k", _B, F.last("__tail.__ref", ignorenulls=True).over(wb).alias("__carry"))
    matched = stream.where(F.col("__kind") == 1).join(tails, ["__k", _B], "left").select(
        *[F.col(f"__probe.{c}").alias(c) for c in probes.columns],
        F.coalesce(F.col("__last"), F.col("__carry")).alias("__m"),
    )
    # Probes without key or time match nothing; they skip the stream so that
    # they never gather in one window partition.
    unmatched = probes.where(~known_probe | known_probe.isNull()).select(
        *probes.columns, F.lit(None).cast(ref_rows.schema["__ref"].dataType).alias("__m")
    )
    return matched.unionByName(unmatched).select(
        *probes.columns,
        *[F.col(f"__m.{c}").alias(prefix + c) for c in cols],
    )
