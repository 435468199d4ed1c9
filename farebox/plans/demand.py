"""Expected trip requests per city and hour."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.functions.time import utc_instant
from farebox.plans.models import Models

TRAINING_START = dt.datetime(2025, 1, 1)
FORECAST_START = dt.datetime(2026, 4, 1)


def city_demand_forecast(
    stg_trips: DataFrame,
    start: dt.datetime = FORECAST_START,
    days: int = 28,
    half_life_days: float = 14.0,
    shared_trips: float = 1500.0,
) -> DataFrame:
    """Requests to expect in each city and each of the ``days`` * 24 hours from ``start``.

    A city's level is its mean number of requests a day, where a day counts half
    as much as one ``half_life_days`` later; days without requests count as
    well. A weekly profile spreads it over the hours. It is the city's own,
    mixed with that of all cities as if these had brought ``shared_trips``
    requests, so a small city doesn't repeat its own noise.

    Only trips requested before ``start`` are read. Trips shrink to one row per
    city and day or hour of the week before anything else happens.
    """
    end = utc_instant(start)
    trips = stg_trips.where(F.col("city_id").isNotNull() & (F.col("requested_at") >= utc_instant(TRAINING_START)) & (F.col("requested_at") < end))
    micros_back = F.unix_micros(end) - F.unix_micros("requested_at") - 1
    daily = trips.groupBy("city_id", F.floor(micros_back / 86_400_000_000).alias("age")).agg(F.count(F.lit(1)).alias("n"))
    keep = 0.5 ** (1 / half_life_days)
    # Weights of all days since the city's first request add up to a geometric series.
    all_days = (1 - F.pow(F.lit(keep), F.max("age") + 1)) / (1 - keep)
    level = daily.groupBy("city_id").agg((F.sum(F.col("n") * F.pow(F.lit(keep), "age")) / all_days).alias("per_day"))

    hour_of_week = lambda at: F.pmod(F.floor(F.unix_micros(at) / 3_600_000_000), F.lit(168))
    weekly = trips.groupBy("city_id", hour_of_week("requested_at").alias("hour")).agg(F.count(F.lit(1)).alias("n"))
    everywhere = weekly.groupBy("hour").agg(F.sum("n").alias("all_n"))
    total = weekly.agg(F.sum("n")).first()[0] or 1
    own_total = weekly.groupBy("city_id").agg(F.sum("n").alias("own_total"))
    hours = stg_trips.sparkSession.range(days * 24).select(
        F.timestamp_micros(F.unix_micros(end) + F.col("id") * 3_600_000_000).alias("hour_start")
    )
    grid = (
        level.join(own_total, "city_id")
        .withColumn("hour", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(167).cast("long"))))
        .join(weekly, ["city_id", "hour"], "left")
        .join(everywhere, "hour", "left")
        .fillna(0, ["n", "all_n"])
    )
    share = (F.col("n") + shared_trips * F.col("all_n") / total) / (F.col("own_total") + shared_trips)
    return (
        hours.withColumn("hour", hour_of_week("hour_start"))
        .join(grid, "hour")
        .select("city_id", "hour_start", (F.col("per_day") * 7 * share).alias("predicted_trips"))
    )


def run_city_demand_forecast(spark: SparkSession, raw_dir: str) -> DataFrame:
    return city_demand_forecast(Models(spark, raw_dir).stg_trips)
