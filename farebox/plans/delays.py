"""How long things take: settling a payment after drop-off, and waiting for pickup."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.functions.time import hour_of_day
from farebox.operators.quantiles import exact_quantiles
from farebox.plans.models import Models
from farebox.session import materialize

MINUTE = 60_000_000  # microseconds


def _micros(start: str, end: str):
    return F.unix_micros(end) - F.unix_micros(start)


def _minutes(micros: str):
    return F.col(micros) / F.lit(float(MINUTE))


def payment_settlement_delay(stg_trips: DataFrame, stg_payments: DataFrame) -> DataFrame:
    """Minutes from drop-off to a trip's first successful payment, per provider and method.

    A trip paid before its drop-off has a negative delay. Later successes
    (double charges) don't count, and neither do trips without a drop-off time.
    """
    first = (
        stg_payments.where("payment_status = 'success' and created_at is not null and trip_id is not null")
        .groupBy("trip_id")
        .agg(F.min(F.struct("created_at", "payment_id", "payment_provider")).alias("first"))
        .select("trip_id", F.col("first.created_at").alias("paid_at"), "first.payment_provider")
    )
    trips = stg_trips.where("dropped_off_at is not null").select("trip_id", "payment_method", "dropped_off_at")
    group = ["payment_provider", "payment_method"]
    delays = materialize(trips.join(first, "trip_id").select(*group, _micros("dropped_off_at", "paid_at").alias("delay")))
    means = delays.groupBy(*group).agg(F.avg("delay").alias("mean"))
    found = exact_quantiles(delays, group, "delay", [50, 90], MINUTE, "trips").alias("q")
    same = [F.col(f"q.{g}").eqNullSafe(F.col(f"m.{g}")) for g in group]
    return found.join(means.alias("m"), same[0] & same[1]).select(
        *[f"q.{g}" for g in group],
        "trips",
        _minutes("mean").alias("mean_minutes"),
        _minutes("p50").alias("median_minutes"),
        _minutes("p90").alias("p90_minutes"),
    )


def rider_wait_times(fct_trips: DataFrame) -> DataFrame:
    """Minutes from request to pickup per city and hour of the request."""
    waits = fct_trips.where("picked_up_at >= requested_at").select(
        "city_id", hour_of_day("requested_at").alias("hour_of_day"), _micros("requested_at", "picked_up_at").alias("wait")
    )
    found = exact_quantiles(waits, ["city_id", "hour_of_day"], "wait", [50, 90], MINUTE, "trips")
    return found.select(
        "city_id",
        "hour_of_day",
        "trips",
        _minutes("p50").alias("median_wait_minutes"),
        _minutes("p90").alias("p90_wait_minutes"),
    )


def run_payment_settlement_delay(spark: SparkSession, raw_dir: str) -> DataFrame:
    models = Models(spark, raw_dir)
    return payment_settlement_delay(models.stg_trips, models.stg_payments)


def run_rider_wait_times(spark: SparkSession, raw_dir: str) -> DataFrame:
    return rider_wait_times(Models(spark, raw_dir).fct_trips)
