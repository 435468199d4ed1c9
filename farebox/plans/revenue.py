"""Revenue and operations reports over the trip fact.

All reports read the fact as built from the raw tables. Completed means
``trip_status = 'completed'``, cancelled means ``'cancelled'``; calendar
parts are UTC. Money sums stay exact ``decimal(38,9)``; currencies are not
converted (the revenue measures add them as they are).

Grouping by city would put a hot city's trips in one task if it were a
plain shuffle; every aggregate here is partially aggregated before the
shuffle, so a city with a quarter of all trips still sends one row per map
task. Small dimensions are joined without a forced broadcast: adaptive
execution measures them at run time and broadcasts when they are small.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farebox.functions.money import EXACT, exact, exact_diff, exact_sum
from farebox.functions.text import lower_trim
from farebox.functions.time import (
    day_of_week,
    hour_of_day,
    month_index,
    month_key,
    seconds_between,
    utc_date,
    utc_instant,
)
from farebox.plans.models import Models
from farebox.session import scratch_path
from farebox.sources.catalog import publish_table

def COMPLETED():
    return F.col("trip_status") == "completed"


def CANCELLED():
    return F.col("trip_status") == "cancelled"


def ZERO():
    return F.lit(0).cast(EXACT)


def _zsum(c) -> F.Column:
    """Exact sum reading NULL as 0; 0 for an empty group."""
    return F.coalesce(F.sum(F.coalesce(exact(c), ZERO())), ZERO()).cast(EXACT)


def _ratio(a, b) -> F.Column:
    return (a.cast("double") / b.cast("double"))


def daily_city_revenue(fct: DataFrame) -> DataFrame:
    """Trips, completions, cancellations, fares and net revenue per city and day."""
    return fct.groupBy("city_id", "date_key").agg(
        F.count(F.lit(1)).alias("trips"),
        F.count_if(COMPLETED()).alias("completed_trips"),
        F.count_if(CANCELLED()).alias("cancelled_trips"),
        _zsum(F.when(COMPLETED(), F.col("actual_fare_amount"))).alias("gross_fare"),
        _zsum("net_revenue").alias("net_revenue"),
    )


def monthly_country_revenue(fct: DataFrame, dim_city: DataFrame) -> DataFrame:
    """Completed trips, active riders and net revenue per country and month."""
    done = fct.where(COMPLETED()).select("city_id", "rider_id", "net_revenue", month_key("requested_at").alias("month"))
    with_country = done.join(dim_city.select("city_id", "country"), "city_id", "left")
    return with_country.groupBy("country", "month").agg(
        F.count(F.lit(1)).alias("completed_trips"),
        F.count_distinct("rider_id").alias("active_riders"),
        _zsum("net_revenue").alias("net_revenue"),
    )


def city_trip_kpis(fct: DataFrame) -> DataFrame:
    """All-time volume, completion and cancellation rates, mean duration and revenue."""
    agg = fct.groupBy("city_id").agg(
        F.count(F.lit(1)).alias("trips"),
        F.count_if(COMPLETED()).alias("completed_trips"),
        F.count_if(CANCELLED()).alias("cancelled_trips"),
        F.avg(F.when(COMPLETED(), F.col("trip_duration_minutes"))).alias("avg_duration_minutes"),
        F.avg(F.when(COMPLETED(), F.col("net_revenue"))).alias("avg_net_revenue"),
    )
    return agg.select(
        "city_id", "trips", "completed_trips", "cancelled_trips",
        _ratio(F.col("completed_trips"), F.col("trips")).alias("completion_rate"),
        F.col("avg_duration_minutes").cast("double"),
        F.col("avg_net_revenue").cast("double"),
    )


def hourly_demand_profile(fct: DataFrame) -> DataFrame:
    """Requests, completions, cancellation rate and mean surge by weekday and hour."""
    agg = (
        fct.where(F.col("requested_at").isNotNull())
        .groupBy(
            day_of_week("requested_at").alias("day_of_week"),
            hour_of_day("requested_at").alias("hour_of_day"),
        )
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.count_if(COMPLETED()).alias("completed_trips"),
            F.count_if(CANCELLED()).alias("cancelled"),
            F.avg("surge_multiplier").alias("avg_surge"),
        )
    )
    return agg.select(
        "day_of_week", "hour_of_day", "trips", "completed_trips",
        _ratio(F.col("cancelled"), F.col("trips")).alias("cancellation_rate"),
        F.col("avg_surge").cast("double"),
    )


def fare_estimate_accuracy(fct: DataFrame) -> DataFrame:
    """How close upfront estimates are to charged fares, per city."""
    a, e = F.col("actual_fare_amount"), F.col("estimated_fare_amount")
    measured = fct.where(COMPLETED() & a.isNotNull() & e.isNotNull() & (e > 0))
    err = F.abs(exact_diff(a, e))
    agg = measured.groupBy("city_id").agg(
        F.count(F.lit(1)).alias("trips"),
        F.avg(err).alias("mean_abs_error"),
        F.avg(a.cast("double") / e.cast("double")).alias("mean_ratio"),
        F.count_if(err <= e * F.lit(0.1).cast("decimal(2,1)")).alias("within"),
    )
    return agg.select(
        "city_id", "trips",
        F.col("mean_abs_error").cast("double"),
        F.col("mean_ratio").cast("double"),
        _ratio(F.col("within"), F.col("trips")).alias("within_10pct_share"),
    )


def surge_by_city_hour(fct: DataFrame) -> DataFrame:
    """How often trips surge or reach extreme surge, and how high, per city and hour."""
    s = F.col("surge_multiplier")
    return (
        fct.where(F.col("requested_at").isNotNull())
        .groupBy("city_id", hour_of_day("requested_at").alias("hour_of_day"))
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.count_if(s > 1).alias("surged_trips"),
            F.count_if(s > 10).alias("extreme_trips"),
            F.count_if(s.isNull()).alias("null_surge_trips"),
            F.max(s).cast(EXACT).alias("max_surge"),
            F.avg(s).cast("double").alias("avg_surge"),
        )
    )


def payment_method_mix(fct: DataFrame) -> DataFrame:
    """Share of trips and revenue by payment method within each city."""
    agg = fct.groupBy("city_id", "payment_method").agg(
        F.count(F.lit(1)).alias("trips"),
        F.count_if(COMPLETED()).alias("completed_trips"),
        _zsum("net_revenue").alias("net_revenue"),
    )
    # One row per (city, method) after aggregation: the window is small.
    city_total = F.sum("trips").over(Window.partitionBy("city_id"))
    return agg.withColumn("share_of_city_trips", _ratio(F.col("trips"), city_total))


def corporate_trip_share(fct: DataFrame) -> DataFrame:
    """Monthly share of corporate trips and their net revenue."""
    corp = F.col("corporate_trip_flag")
    agg = fct.groupBy(month_key("requested_at").alias("month")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.count_if(corp).alias("corporate_trips"),
        F.count_if(corp.isNull()).alias("unknown_flag_trips"),
        _zsum(F.when(corp, F.col("net_revenue"))).alias("corporate_net_revenue"),
    )
    return agg.withColumn("corporate_share", _ratio(F.col("corporate_trips"), F.col("trips")))


def _completed_dated(fct: DataFrame) -> DataFrame:
    return fct.where(COMPLETED() & F.col("city_id").isNotNull() & F.col("requested_at").isNotNull())


def rolling_7day_city_revenue(fct: DataFrame) -> DataFrame:
    """Daily and trailing seven-calendar-day net revenue of completed trips per city."""
    daily = (
        _completed_dated(fct)
        .groupBy("city_id", utc_date("requested_at").alias("date"))
        .agg(F.count(F.lit(1)).alias("day_trips"), _zsum("net_revenue").alias("day_net_revenue"))
    )
    # Days since epoch as the range axis; daily rows per city are few.
    day_no = F.datediff(F.col("date"), F.lit(dt.date(1970, 1, 1)))
    w = Window.partitionBy("city_id").orderBy(day_no).rangeBetween(-6, 0)
    return daily.withColumn("rolling_7day_net_revenue", F.sum("day_net_revenue").over(w).cast(EXACT))


def month_over_month_city_growth(fct: DataFrame) -> DataFrame:
    """Monthly completed trips and revenue per city against the previous calendar month."""
    monthly = (
        _completed_dated(fct)
        .groupBy("city_id", month_index("requested_at").alias("midx"))
        .agg(F.count(F.lit(1)).alias("completed_trips"), _zsum("net_revenue").alias("net_revenue"))
    )
    prev = monthly.select(
        "city_id",
        (F.col("midx") + 1).alias("midx"),
        F.col("completed_trips").alias("prev_completed_trips"),
        F.col("net_revenue").alias("prev_net_revenue"),
    )
    j = monthly.join(prev, ["city_id", "midx"], "left")
    prev_n = F.coalesce(F.col("prev_completed_trips"), F.lit(0).cast("long"))
    year = F.floor((F.col("midx") - 1) / 12)
    month = F.col("midx") - year * 12
    return j.select(
        "city_id",
        (year * 100 + month).cast("long").alias("month"),
        "completed_trips",
        "net_revenue",
        prev_n.alias("prev_completed_trips"),
        F.coalesce(F.col("prev_net_revenue"), ZERO()).alias("prev_net_revenue"),
        F.when(prev_n != 0, F.col("completed_trips") / prev_n - 1).cast("double").alias("trip_growth"),
    )


def weekend_weekday_revenue(fct: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Completed trips and revenue per city on weekends against weekdays."""
    j = fct.where(COMPLETED()).join(dim_date.select("date_key", "is_weekend"), "date_key")
    agg = j.groupBy("city_id", "is_weekend").agg(
        F.count_distinct("date_key").alias("days"),
        F.count(F.lit(1)).alias("completed_trips"),
        _zsum("net_revenue").alias("net_revenue"),
    )
    return agg.withColumn("avg_daily_net_revenue", _ratio(F.col("net_revenue"), F.col("days")))


def trips_star_wide(models: Models) -> DataFrame:
    """The fact joined with its four dimensions on their keys (left joins)."""
    fct = models.fct_trips.select("trip_id", "trip_status", "net_revenue", "date_key", "city_id", "driver_id", "rider_id")
    return (
        fct.join(models.dim_date.select("date_key", F.col("date").alias("calendar_date"), "is_weekend"), "date_key", "left")
        .join(models.dim_city.select("city_id", "city_name", "country"), "city_id", "left")
        .join(models.dim_driver.select("driver_id", "driver_status", "rating"), "driver_id", "left")
        .join(models.dim_rider.select("rider_id", "signup_date", "rider_lifetime_value"), "rider_id", "left")
        .select(
            "trip_id", "trip_status", "net_revenue", "calendar_date", "is_weekend", "city_name",
            "country", "driver_status", "rating", "signup_date", "rider_lifetime_value",
        )
    )


def surge_revenue_uplift(fct: DataFrame) -> DataFrame:
    """Fare earned because of surge pricing, per city and month."""
    s, a = F.col("surge_multiplier"), F.col("actual_fare_amount")
    surged = fct.where(COMPLETED() & (s > 1) & a.isNotNull() & F.col("requested_at").isNotNull())
    return surged.groupBy("city_id", month_key("requested_at").alias("month")).agg(
        F.count(F.lit(1)).alias("surged_trips"),
        exact_sum(a).alias("surged_fare"),
        F.sum(a.cast("double") - a.cast("double") / s.cast("double")).alias("uplift"),
    )


def revenue_by_currency(stg_payments: DataFrame, stg_trips: DataFrame) -> DataFrame:
    """Successful payment money per city and currency."""
    ok = stg_payments.where(F.col("payment_status") == "success")
    j = ok.join(stg_trips.select("trip_id", "city_id"), "trip_id", "left")
    agg = j.groupBy("city_id", "currency").agg(
        F.count(F.lit(1)).alias("successful_payments"),
        _zsum("payment_amount").alias("amount"),
        _zsum("payment_fee").alias("fee"),
    )
    return agg.withColumn("net", exact_diff(F.col("amount"), F.col("fee")))


def city_launch_ramp(fct: DataFrame, dim_city: DataFrame) -> DataFrame:
    """Completed trips per week since each city's launch."""
    cities = dim_city.where(F.col("launch_date").isNotNull()).select("city_id", "launch_date")
    done = fct.where(COMPLETED() & F.col("requested_at").isNotNull())
    j = done.join(cities, "city_id")
    weeks = F.floor(F.datediff(utc_date("requested_at"), F.col("launch_date")) / 7).cast("int")
    return j.groupBy("city_id", weeks.alias("weeks_since_launch")).agg(
        F.count(F.lit(1)).alias("completed_trips"),
        F.count_distinct("rider_id").alias("active_riders"),
        _zsum("net_revenue").alias("net_revenue"),
    )


FUNNEL_STATUSES = ["requested", "accepted", "in_progress", "completed", "cancelled", "no_show"]


def trip_status_funnel(trips_raw: DataFrame, stg_trips: DataFrame) -> DataFrame:
    """How many trips reached each status at any captured version, per city.

    Statuses are collected per trip (partial aggregation, grouped by trip id
    like staging, so the join to the staged trip needs no new shuffle of the
    staged side), then counted per city.
    """
    status = lower_trim("status")
    reached = trips_raw.where(F.col("trip_id").isNotNull()).groupBy(F.col("trip_id").cast("long").alias("trip_id")).agg(
        *[F.max(F.coalesce(status == s, F.lit(False))).alias(f"r_{s}") for s in FUNNEL_STATUSES]
    )
    j = reached.join(stg_trips.select("trip_id", "city_id"), "trip_id", "left")
    return j.groupBy("city_id").agg(
        F.count(F.lit(1)).alias("trips"),
        *[F.count_if(F.col(f"r_{s}")).alias(f"reached_{s}") for s in FUNNEL_STATUSES],
    )


OPEN_STATUSES = ["requested", "accepted", "in_progress"]
DEFAULT_AS_OF = dt.datetime(2026, 7, 1, 0, 0, 0)


def stuck_trips(stg_trips: DataFrame, as_of=DEFAULT_AS_OF, open_hours: float = 24) -> DataFrame:
    """Staged trips still open more than ``open_hours`` after their request."""
    as_of_col = utc_instant(as_of)
    hours = seconds_between(F.col("requested_at"), as_of_col) / 3600.0
    return (
        stg_trips.where(F.col("trip_status").isin(OPEN_STATUSES) & F.col("requested_at").isNotNull())
        .select("trip_id", "trip_status", "city_id", "driver_id", "requested_at", hours.alias("hours_open"))
        .where(F.col("hours_open") > open_hours)
    )


# (spark, raw_dir) entry points ---------------------------------------------------

def run_daily_city_revenue(spark: SparkSession, raw_dir: str) -> DataFrame:
    return daily_city_revenue(Models(spark, raw_dir).fct_trips)


def run_monthly_country_revenue(spark: SparkSession, raw_dir: str) -> DataFrame:
    m = Models(spark, raw_dir)
    return monthly_country_revenue(m.fct_trips, m.dim_city)


def run_city_trip_kpis(spark: SparkSession, raw_dir: str) -> DataFrame:
    return city_trip_kpis(Models(spark, raw_dir).fct_trips)


def run_hourly_demand_profile(spark: SparkSession, raw_dir: str) -> DataFrame:
    return hourly_demand_profile(Models(spark, raw_dir).fct_trips)


def run_fare_estimate_accuracy(spark: SparkSession, raw_dir: str) -> DataFrame:
    return fare_estimate_accuracy(Models(spark, raw_dir).fct_trips)


def run_surge_by_city_hour(spark: SparkSession, raw_dir: str) -> DataFrame:
    return surge_by_city_hour(Models(spark, raw_dir).fct_trips)


def run_payment_method_mix(spark: SparkSession, raw_dir: str) -> DataFrame:
    return payment_method_mix(Models(spark, raw_dir).fct_trips)


def run_corporate_trip_share(spark: SparkSession, raw_dir: str) -> DataFrame:
    return corporate_trip_share(Models(spark, raw_dir).fct_trips)


def run_rolling_7day_city_revenue(spark: SparkSession, raw_dir: str) -> DataFrame:
    return rolling_7day_city_revenue(Models(spark, raw_dir).fct_trips)


def run_month_over_month_city_growth(spark: SparkSession, raw_dir: str) -> DataFrame:
    return month_over_month_city_growth(Models(spark, raw_dir).fct_trips)


def run_weekend_weekday_revenue(spark: SparkSession, raw_dir: str) -> DataFrame:
    m = Models(spark, raw_dir)
    return weekend_weekday_revenue(m.fct_trips, m.dim_date)


def run_trips_star_wide(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Written as a table that replaces its old contents, then served from it."""
    path = publish_table(trips_star_wide(Models(spark, raw_dir)), "trips_star_wide", scratch_path(spark, "tables"), "reports")
    return spark.read.parquet(path)


def run_surge_revenue_uplift(spark: SparkSession, raw_dir: str) -> DataFrame:
    return surge_revenue_uplift(Models(spark, raw_dir).fct_trips)


def run_revenue_by_currency(spark: SparkSession, raw_dir: str) -> DataFrame:
    m = Models(spark, raw_dir)
    return revenue_by_currency(m.stg_payments, m.stg_trips)


def run_city_launch_ramp(spark: SparkSession, raw_dir: str) -> DataFrame:
    m = Models(spark, raw_dir)
    return city_launch_ramp(m.fct_trips, m.dim_city)


def run_trip_status_funnel(spark: SparkSession, raw_dir: str) -> DataFrame:
    m = Models(spark, raw_dir)
    return trip_status_funnel(m.raw["trips_raw"], m.stg_trips)


def run_stuck_trips(spark: SparkSession, raw_dir: str) -> DataFrame:
    return stuck_trips(Models(spark, raw_dir).stg_trips)
