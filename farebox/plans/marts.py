"""Marts: the published star schema of one trip fact and four dimensions.

Dimensions hold current state only, on natural keys, with no history
columns. The fact keeps every trip of any status, including trips whose
rider, driver or city is unknown and trips outside the calendar.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.functions.time import date_key

CALENDAR_START = dt.date(2021, 1, 1)
CALENDAR_END = dt.date(2030, 12, 31)


def dim_city(stg_cities: DataFrame) -> DataFrame:
    return stg_cities.select("city_id", "city_name", "country", "launch_date")


def dim_driver(int_drivers: DataFrame) -> DataFrame:
    """Driver attributes with lifetime completed trips; timestamps dropped."""
    return int_drivers.select(
        "driver_id", "city_id", "vehicle_id", "driver_status", "rating",
        "onboarding_date", "driver_lifetime_trips",
    )


def dim_rider(int_riders: DataFrame) -> DataFrame:
    return int_riders.select("rider_id", "referral_code", "signup_date", "rider_lifetime_value")


def date_spine(spark: SparkSession, start: dt.date, end: dt.date) -> DataFrame:
    """One row per day from ``start`` to ``end``, both included.

    Generated with ``range`` so the days are spread over tasks instead of
    exploding one array in a single row.
    """
    days = (end - start).days + 1
    if days <= 0:
        return spark.range(0).select(F.lit(start).alias("date"))
    return spark.range(days).select(F.date_add(F.lit(start), F.col("id").cast("int")).alias("date"))


def dim_date(spark: SparkSession, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END) -> DataFrame:
    """Calendar dimension over a fixed span of days."""
    return calendar(date_spine(spark, start, end))


def calendar(days: DataFrame) -> DataFrame:
    """Calendar columns of each ``date``. ``year`` is the calendar year while
    the week is the ISO week, so 2021-01-01 is year 2021, week 53. Sunday is
    day 1 and Saturday day 7; those two make the weekend."""
    d = F.col("date")
    return days.select(
        date_key(d).alias("date_key"),
        d.alias("date"),
        F.year(d).cast("long").alias("year"),
        F.quarter(d).cast("long").alias("quarter"),
        F.month(d).cast("long").alias("month"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.weekofyear(d).cast("long").alias("week_of_year"),
        F.dayofmonth(d).cast("long").alias("day_of_month"),
        F.dayofweek(d).cast("long").alias("day_of_week"),
        F.date_format(d, "EEEE").alias("day_name"),
        F.dayofweek(d).isin(1, 7).alias("is_weekend"),
    )


FACT_COLUMNS = [
    "trip_id", "rider_id", "driver_id", "city_id", "date_key", "vehicle_id", "trip_status",
    "payment_method", "actual_fare_amount", "estimated_fare_amount",
    "successful_payment_amount", "successful_payment_fee", "net_revenue", "surge_multiplier",
    "trip_duration_minutes", "corporate_trip_flag", "failed_payment_count",
    "multiple_payment_attempts_flag", "duplicate_successful_payment_flag",
    "failed_payment_on_completed_trip", "extreme_surge_flag", "requested_at", "picked_up_at",
    "dropped_off_at", "created_at", "updated_at",
]


def fct_trips(int_trips: DataFrame) -> DataFrame:
    """One row per trip; ``date_key`` is the UTC day of the request."""
    return int_trips.withColumn("date_key", date_key("requested_at")).select(*FACT_COLUMNS)
