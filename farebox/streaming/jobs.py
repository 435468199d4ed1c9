"""Streaming maintenance of staged payments, trip payment totals, hourly
trip counts per city, driver status and sessions, double-charge alerts and
freshness gaps.

Every ``start_*`` function takes a streaming DataFrame of raw rows, a sink
folder and a checkpoint folder, and returns the running query. Every
``read_*`` function turns a sink folder into the current result. Sinks
write one folder per micro-batch (``write_batch``), so output is exactly
once across restarts: Spark's checkpoint decides which batch runs next, and
a replayed batch overwrites its own folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from farebox.functions.text import lower_trim
from farebox.functions.time import seconds_between
from farebox.operators.dedup import latest_per_key
from farebox.operators.sets import union_all
from farebox.plans.drivers import driver_current_status, online_sessions, usable_events
from farebox.plans.intermediate import int_payments
from farebox.plans.staging import (
    PAYMENT_ORDER,
    TRIP_ORDER,
    conform_payments,
    conform_trips,
    stg_driver_status_events,
)
from farebox.sources.raw import LOAD_TIME, RAW_TABLES
from farebox.streaming.changes import CHANGE_TIME, SIGN, version_changes
from farebox.streaming.sinks import BATCH, read_log, write_batch

GAP_SECONDS = 7200

#: What makes a version the newest, as in staging.
ORDERS = {"payments_raw": PAYMENT_ORDER, "trips_raw": TRIP_ORDER, "driver_status_events_raw": [LOAD_TIME]}


def _rest(table: str, order) -> list[str]:
    return [c for c in RAW_TABLES[table][1:] if c not in order]


def newest_versions(stream: DataFrame, table: str, order: list[str]) -> DataFrame:
    """The newest raw row of each key so far, kept in Spark's state store.

    A running maximum under the staging order: NULL sorts lowest, and rows tied
    on ``order`` are told apart by their other columns. Each micro-batch gives the
    keys that it brought rows for.
    """
    key = RAW_TABLES[table][0]
    first = [*order, *_rest(table, order)]
    columns = first + [c for c in stream.columns if c not in first and c != key]
    best = F.max(F.struct(*columns)).alias("best")
    return stream.where(F.col(key).isNotNull()).groupBy(key).agg(best).select(key, "best.*").select(stream.columns)


def _start(
    changes: DataFrame, handle, checkpoint: str, state_partitions: int | None = None, mode: str = "append"
) -> StreamingQuery:
    """Start a foreachBatch query.

    The number of state partitions of a stateful query is fixed when it
    first starts (it is stored in the checkpoint); ``state_partitions`` sets
    it for this query only, leaving the session's setting as it was.
    """
    spark = changes.sparkSession
    writer = changes.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).foreachBatch(handle)
    if state_partitions is None:
        return writer.start()
    key = "spark.sql.shuffle.partitions"
    previous = spark.conf.get(key)
    spark.conf.set(key, str(state_partitions))
    try:
        return writer.start()
    finally:
        spark.conf.set(key, previous)


def start_versions(
    stream: DataFrame, table: str, sink: str, checkpoint: str, state_partitions: int | None = None
) -> StreamingQuery:
    """Keep the newest version of each row of a raw ``table`` in ``sink``."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, sink, batch_id)

    return _start(newest_versions(stream, table, ORDERS[table]), handle, checkpoint, state_partitions, "update")


def read_versions(spark: SparkSession, table: str, sink: str, raw_schema: T.StructType) -> DataFrame:
    """The newest version of each row as it stands: a later batch's version beat the ones before it."""
    log = read_log(spark, sink, raw_schema)
    return latest_per_key(log, RAW_TABLES[table][0], [BATCH]).drop(BATCH)


def read_stg_payments(spark: SparkSession, sink: str, raw_schema: T.StructType) -> DataFrame:
    return conform_payments(read_versions(spark, "payments_raw", sink, raw_schema))


def read_trip_payment_totals(spark: SparkSession, sink: str, raw_schema: T.StructType) -> DataFrame:
    """Payments per trip as they stand; a payment that changed counts only as it is now."""
    return int_payments(read_stg_payments(spark, sink, raw_schema))


def read_city_hourly_trips(spark: SparkSession, sink: str, raw_schema: T.StructType) -> DataFrame:
    """Requested, completed and cancelled trips per city and hour of request."""
    trips = conform_trips(read_versions(spark, "trips_raw", sink, raw_schema)).where("requested_at is not null")
    return trips.groupBy("city_id", F.date_trunc("hour", "requested_at").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("requested_trips"),
        F.count_if(F.col("trip_status") == "completed").alias("completed_trips"),
        F.count_if(F.col("trip_status") == "cancelled").alias("cancelled_trips"),
    )


def read_staged_events(spark: SparkSession, sink: str, raw_schema: T.StructType) -> DataFrame:
    return stg_driver_status_events(read_versions(spark, "driver_status_events_raw", sink, raw_schema))


def read_driver_current_status(spark: SparkSession, sink: str, raw_schema: T.StructType) -> DataFrame:
    return driver_current_status(read_staged_events(spark, sink, raw_schema))


def read_driver_sessions(spark: SparkSession, sink: str, raw_schema: T.StructType) -> DataFrame:
    """Sessions over the staged events as they stand: late events fall into
    place by event time, so sessions grow, merge or split as they arrive."""
    return online_sessions(usable_events(read_staged_events(spark, sink, raw_schema)))


# Double-charge alerts --------------------------------------------------------

_SUCCESS_DELTA_SCHEMA = T.StructType([
    T.StructField("trip_id", T.LongType()),
    T.StructField(CHANGE_TIME, T.TimestampType()),
    T.StructField("delta", T.LongType()),
])
_ALERT_SCHEMA = T.StructType([
    T.StructField("trip_id", T.LongType()),
    T.StructField("alerted_at", T.TimestampType()),
    T.StructField("successful_payments", T.LongType()),
])


def start_double_charge_alerts(stream: DataFrame, sink: str, checkpoint: str, state_partitions: int | None = None) -> StreamingQuery:
    """Alert a trip at the first extraction time at which its staged
    payments hold two or more successes; alerts are never withdrawn.

    Per batch: successful-payment deltas per (trip, extraction time) come
    from the changes of the newest payment versions; a trip's count before
    the batch is the sum of its earlier deltas; a running sum over the
    batch's extraction times finds the first time the count reaches two.
    Versions, deltas and alerts are written per batch, and a replay reads
    only earlier batches, so it writes the same rows again.
    """
    versions_root = f"{sink.rstrip('/')}/versions"
    deltas_root = f"{sink.rstrip('/')}/deltas"
    alerts_root = f"{sink.rstrip('/')}/alerts"

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        ok = lower_trim("payment_status") == "success"
        order = [*PAYMENT_ORDER, *_rest("payments_raw", PAYMENT_ORDER)]
        earlier = read_log(spark, versions_root, batch.schema, before_batch=batch_id)
        write_batch(newest_versions(batch, "payments_raw", PAYMENT_ORDER), versions_root, batch_id)
        deltas = (
            version_changes(batch, earlier, "payment_id", order, LOAD_TIME).where(F.col("trip_id").isNotNull())
            .select(F.col("trip_id").cast("long").alias("trip_id"), CHANGE_TIME,
                    F.when(ok, F.col(SIGN).cast("long")).otherwise(0).alias("d"))
            .groupBy("trip_id", CHANGE_TIME)
            .agg(F.sum("d").alias("delta"))
            .where(F.col("delta") != 0)
        )
        write_batch(deltas, deltas_root, batch_id)
        fresh = read_log(spark, deltas_root, _SUCCESS_DELTA_SCHEMA).where(F.col(BATCH) == batch_id).drop(BATCH)
        touched = fresh.select("trip_id").distinct()
        prior = (
            read_log(spark, deltas_root, _SUCCESS_DELTA_SCHEMA, before_batch=batch_id)
            .join(touched, "trip_id", "left_semi")
            .groupBy("trip_id").agg(F.sum("delta").alias("prior"))
        )
        alerted = read_log(spark, alerts_root, _ALERT_SCHEMA, before_batch=batch_id).select("trip_id")
        w = Window.partitionBy("trip_id").orderBy(CHANGE_TIME).rowsBetween(Window.unboundedPreceding, Window.currentRow)
        counts = (
            fresh.join(prior, "trip_id", "left")
            .withColumn("n", F.coalesce(F.col("prior"), F.lit(0)) + F.sum("delta").over(w))
            .where(F.col("n") >= 2)
        )
        first = latest_per_key(counts.withColumn("neg", -F.unix_micros(CHANGE_TIME)), "trip_id", ["neg"])
        alerts = first.join(alerted, "trip_id", "left_anti").select(
            "trip_id", F.col(CHANGE_TIME).alias("alerted_at"), F.col("n").cast("long").alias("successful_payments")
        )
        write_batch(alerts, alerts_root, batch_id)

    return _start(stream, handle, checkpoint, state_partitions)


def read_double_charge_alerts(spark: SparkSession, sink: str) -> DataFrame:
    return read_log(spark, f"{sink.rstrip('/')}/alerts", _ALERT_SCHEMA).drop(BATCH)


# Freshness gaps --------------------------------------------------------------

_GAP_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("gap_start", T.TimestampType()),
    T.StructField("gap_end", T.TimestampType()),
    T.StructField("gap_hours", T.DoubleType()),
])
_LAST_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("last_loaded_at", T.TimestampType()),
])


def extraction_times(streams: dict[str, DataFrame]) -> DataFrame:
    """One stream of (table_name, extraction time) over several raw streams."""
    return union_all(
        [s.select(F.lit(name).alias("table_name"), F.col(LOAD_TIME).cast("timestamp").alias("t")) for name, s in streams.items()]
    )


def start_freshness_gaps(
    times: DataFrame, sink: str, checkpoint: str, gap_seconds: int = GAP_SECONDS, state_partitions: int | None = None
) -> StreamingQuery:
    """Every gap of more than ``gap_seconds`` between consecutive distinct
    extraction times of a table. The source delivers each table in order of
    extraction time; the last time seen per table is carried between
    batches in a small table written with the gaps. ``gap_seconds`` must be at
    least an hour."""
    gaps_root = f"{sink.rstrip('/')}/gaps"
    last_root = f"{sink.rstrip('/')}/last"

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        hour = F.date_trunc("hour", "t")
        # A gap of over an hour can only lie between the last time in one hour and
        # the first in a later one, so two times an hour are enough.
        spans = batch.where(F.col("t").isNotNull()).groupBy("table_name", hour).agg(F.min("t").alias("a"), F.max("t").alias("b"))
        times = spans.select("table_name", F.explode(F.array("a", "b")).alias("t"))
        before = read_log(spark, last_root, _LAST_SCHEMA, before_batch=batch_id)
        last = before.groupBy("table_name").agg(F.max("last_loaded_at").alias("t"))
        points = times.unionByName(last).distinct()
        w = Window.partitionBy("table_name").orderBy("t")
        pairs = points.select("table_name", F.lag("t").over(w).alias("gap_start"), F.col("t").alias("gap_end"))
        new_gaps = pairs.join(last.withColumnRenamed("t", "seen"), "table_name", "left").where(
            F.col("gap_start").isNotNull()
            & (F.col("seen").isNull() | (F.col("gap_end") > F.col("seen")))
            & (seconds_between("gap_start", "gap_end") > gap_seconds)
        )
        write_batch(
            new_gaps.select("table_name", "gap_start", "gap_end", (seconds_between("gap_start", "gap_end") / 3600.0).alias("gap_hours")),
            gaps_root, batch_id,
        )
        write_batch(points.groupBy("table_name").agg(F.max("t").alias("last_loaded_at")), last_root, batch_id)

    return _start(times, handle, checkpoint, state_partitions)


def read_freshness_gaps(spark: SparkSession, sink: str) -> DataFrame:
    return read_log(spark, f"{sink.rstrip('/')}/gaps", _GAP_SCHEMA).drop(BATCH)
