"""Trips that don't fit a driver's day: several at once, none where the app
reports one, or driven while the account was suspended."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farebox.functions.time import minutes_between, seconds_between
from farebox.operators.intervals import busy_periods
from farebox.operators.ordered import asof_lookup, previous_in_order
from farebox.plans.history import driver_scd2_history
from farebox.plans.models import Models

#: An app that is silent for longer no longer counts as on a trip.
SILENCE_SECONDS = 7200


def double_booked_drivers(stg_trips: DataFrame) -> DataFrame:
    """Longest unbroken periods in which at least two trips of a driver run.

    A trip counts from its pickup up to, not including, its drop-off; trips
    without both times or with a drop-off no later than pickup are left out.
    """
    return busy_periods(stg_trips, "driver_id", "picked_up_at", "dropped_off_at", least=2).select(
        "driver_id",
        F.col("period_start").alias("overlap_start"),
        F.col("period_end").alias("overlap_end"),
        F.col("intervals").alias("trips"),
        F.col("most").alias("max_parallel_trips"),
        minutes_between("period_start", "period_end").alias("overlap_minutes"),
    )


def unrecorded_driving(stg_events: DataFrame, stg_trips: DataFrame) -> DataFrame:
    """Longest unbroken periods in which a driver's app reports a trip and no
    trip record covers it.

    A report lasts until the driver's next event, if that follows within two
    hours. Reports never overlap, so a recorded trip that weighs -1 is enough to
    take away the report beneath it.
    """
    events = stg_events.where("driver_id is not null and event_timestamp is not null and driver_status is not null")
    # Hourly pieces: one driver may send a tenth of all events.
    events = previous_in_order(
        events.select("driver_id", "event_timestamp", "event_id", "driver_status"),
        "driver_id", "event_timestamp", "event_id", ["driver_status"], bucket="hour",
    )
    driving = F.col("prev_driver_status").isin("on_trip", "on trip")
    reported = events.where(driving & (seconds_between("prev_event_timestamp", "event_timestamp") <= SILENCE_SECONDS))
    both = reported.select("driver_id", F.col("prev_event_timestamp").alias("a"), F.col("event_timestamp").alias("b"), F.lit(1).alias("w"))
    both = both.union(stg_trips.select("driver_id", "picked_up_at", "dropped_off_at", F.lit(-1)))
    found = busy_periods(both, "driver_id", "a", "b", least=1, weight="w", bucket="hour")
    return found.select("driver_id", "period_start", "period_end", minutes_between("period_start", "period_end").alias("minutes"))


def suspended_driver_trips(stg_trips: DataFrame, history: DataFrame) -> DataFrame:
    """Trips picked up while the driver's account was suspended or inactive, and
    since when it was, whatever else about the driver changed in between."""
    in_order = Window.partitionBy("driver_id").orderBy("valid_from")  # a few rows per driver
    changed = ~F.col("driver_status").eqNullSafe(F.lag("driver_status").over(in_order)) | (F.row_number().over(in_order) == 1)
    since = F.last(F.when(F.col("changed"), F.col("valid_from")), ignorenulls=True).over(in_order)
    periods = history.withColumn("changed", changed).withColumn("status_since", since)
    trips = stg_trips.where("driver_id is not null and picked_up_at is not null").select("trip_id", "driver_id", "picked_up_at", "trip_status")
    found = asof_lookup(
        trips, periods, "driver_id", "trip_id", "picked_up_at", "valid_from", "status_since", ["valid_to", "driver_status"]
    )
    applies = F.col("asof_valid_to").isNull() | (F.col("asof_valid_to") > F.col("picked_up_at"))
    return found.where(applies & F.col("asof_driver_status").isin("suspended", "inactive")).select(
        "trip_id", "driver_id", "picked_up_at", "trip_status",
        F.col("asof_driver_status").alias("driver_status"),
        F.col("asof_status_since").alias("status_since"),
    )


def run_double_booked_drivers(spark: SparkSession, raw_dir: str) -> DataFrame:
    return double_booked_drivers(Models(spark, raw_dir).stg_trips)


def run_unrecorded_driving(spark: SparkSession, raw_dir: str) -> DataFrame:
    models = Models(spark, raw_dir)
    return unrecorded_driving(models.stg_driver_status_events, models.stg_trips)


def run_suspended_driver_trips(spark: SparkSession, raw_dir: str) -> DataFrame:
    models = Models(spark, raw_dir)
    return suspended_driver_trips(models.stg_trips, driver_scd2_history(models.raw["drivers_raw"]))
