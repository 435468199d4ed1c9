"""Driver reports: earnings, rankings, churn, ratings, and the status event
log (current status, transitions, online sessions, utilization, status at
request time).

Status events are skewed: one driver re-sends its state every few minutes
and holds a large share of all events. Everything ordered per driver goes
through ``farebox.operators.ordered``, which partitions by (driver, time
bucket) rather than by driver, and everything else is a partially
aggregated group-by.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.functions.time import minutes_between, seconds_between, utc_date, utc_instant
from farebox.operators.ordered import asof_lookup, previous_in_order, running_count
from farebox.operators.ranking import top_k_per_group
from farebox.plans.models import Models
from farebox.plans.revenue import COMPLETED, _zsum

SESSION_GAP_SECONDS = 7200  # a gap longer than this ends an online session
OFFLINE = "offline"
ON_TRIP = "on_trip"


def driver_daily_earnings(fct: DataFrame) -> DataFrame:
    """Completed trips, fares, net revenue and minutes driven per driver and day."""
    return (
        fct.where(COMPLETED() & F.col("driver_id").isNotNull())
        .groupBy("driver_id", "date_key")
        .agg(
            F.count(F.lit(1)).alias("completed_trips"),
            _zsum("actual_fare_amount").alias("gross_fare"),
            _zsum("net_revenue").alias("net_revenue"),
            F.coalesce(F.sum("trip_duration_minutes"), F.lit(0)).cast("long").alias("driven_minutes"),
        )
    )


def top_drivers_by_city(fct: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` drivers with the most completed trips in each trip city."""
    per_driver = (
        fct.where(COMPLETED() & F.col("city_id").isNotNull() & F.col("driver_id").isNotNull())
        .groupBy("city_id", "driver_id")
        .agg(F.count(F.lit(1)).alias("completed_trips"), _zsum("net_revenue").alias("net_revenue"))
    )
    ranked = top_k_per_group(
        per_driver, ["city_id"], [F.col("completed_trips").desc(), F.col("driver_id").asc()], k
    )
    return ranked.select("city_id", F.col("rank").cast("int"), "driver_id", "completed_trips", "net_revenue")


DEFAULT_AS_OF = dt.datetime(2026, 7, 1, 0, 0, 0)


def driver_churn_candidates(dim_driver: DataFrame, fct: DataFrame, as_of=DEFAULT_AS_OF, idle_days: int = 30) -> DataFrame:
    """Active drivers with no completed trip in the last ``idle_days`` days, or none ever."""
    as_of_col = utc_instant(as_of)
    last = fct.where(COMPLETED() & F.col("driver_id").isNotNull()).groupBy("driver_id").agg(
        F.max("requested_at").alias("last_trip_at")
    )
    active = dim_driver.where(F.col("driver_status") == "active").select("driver_id", "city_id", "driver_lifetime_trips")
    j = active.join(last, "driver_id", "left")
    idle = seconds_between(F.col("last_trip_at"), as_of_col)
    return j.where(F.col("last_trip_at").isNull() | (idle > idle_days * 86400)).select(
        "driver_id", "city_id", "driver_lifetime_trips", "last_trip_at",
        (idle / 86400).cast("long").alias("days_since_last_trip"),
    )


def driver_rating_bands(dim_driver: DataFrame) -> DataFrame:
    """Drivers, active drivers and lifetime trips per half-star rating band."""
    band = (F.floor(F.col("rating") * 2) / 2).cast("double")
    agg = dim_driver.groupBy(band.alias("band_low")).agg(
        F.count(F.lit(1)).alias("drivers"),
        F.count_if(F.col("driver_status") == "active").alias("active_drivers"),
        F.coalesce(F.sum("driver_lifetime_trips"), F.lit(0)).cast("long").alias("lifetime_trips"),
    )
    return agg.withColumn("avg_lifetime_trips", F.col("lifetime_trips") / F.col("drivers"))


def usable_events(stg_events: DataFrame) -> DataFrame:
    """Staged events with driver, time and status all known."""
    return stg_events.where(
        F.col("driver_id").isNotNull() & F.col("event_timestamp").isNotNull() & F.col("driver_status").isNotNull()
    ).select("event_id", "driver_id", "driver_status", "event_timestamp")


def driver_current_status(stg_events: DataFrame) -> DataFrame:
    """Each driver's last status by (event time, event id), and since when.

    A max over a struct per driver: partially aggregated, so a driver with a
    huge event count sends one row per map task.
    """
    last = usable_events(stg_events).groupBy("driver_id").agg(
        F.max(F.struct("event_timestamp", "event_id", "driver_status")).alias("last")
    )
    return last.select("driver_id", F.col("last.driver_status").alias("driver_status"), F.col("last.event_timestamp").alias("status_since"))


def with_previous_event(stg_events: DataFrame) -> DataFrame:
    return previous_in_order(
        usable_events(stg_events), "driver_id", "event_timestamp", "event_id", ["driver_status"]
    )


def driver_status_transitions(stg_events: DataFrame) -> DataFrame:
    """Counts of each status change between a driver's consecutive events."""
    pairs = with_previous_event(stg_events).where(F.col("prev_event_id").isNotNull())
    return pairs.groupBy(F.col("prev_driver_status").alias("from_status"), F.col("driver_status").alias("to_status")).agg(
        F.count(F.lit(1)).alias("transitions"), F.count_distinct("driver_id").alias("drivers")
    )


def hourly_active_drivers(stg_events: DataFrame) -> DataFrame:
    """Events and distinct non-offline drivers per UTC hour."""
    ev = usable_events(stg_events)
    return ev.groupBy(F.date_trunc("hour", "event_timestamp").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct(F.when(F.col("driver_status") != OFFLINE, F.col("driver_id"))).alias("active_drivers"),
    )


def online_sessions(events: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Sessionize usable status events into online sessions.

    A session is a maximal run of a driver's consecutive non-offline events,
    each within ``gap_seconds`` (inclusive) of the one before. An offline
    event right after the run and within the gap closes it
    (``ended_by_offline``); other offline events open nothing.

    Each event learns its predecessor, non-offline events that follow an
    offline event, a long gap or nothing start a session, and a running
    count of starts numbers the sessions; all three steps are bucketed by
    time, and the final per-session aggregate is partially aggregated, so a
    driver who is always online does not land in one task.
    """
    ev = previous_in_order(events, "driver_id", "event_timestamp", "event_id", ["driver_status"])
    gap = seconds_between("prev_event_timestamp", "event_timestamp")
    online = F.col("driver_status") != OFFLINE
    prev_online = F.col("prev_driver_status") != OFFLINE
    starts = online & (F.col("prev_event_id").isNull() | ~prev_online | (gap > gap_seconds))
    closes = ~online & F.col("prev_event_id").isNotNull() & prev_online & (gap <= gap_seconds)
    ev = ev.withColumn("__start", F.when(starts, 1).otherwise(0)).withColumn("__close", closes)
    ev = running_count(ev, "driver_id", "event_timestamp", "event_id", "__start", "session_no")
    members = ev.where(online | F.col("__close"))
    sessions = members.groupBy("driver_id", "session_no").agg(
        F.min(F.when(online, F.col("event_timestamp"))).alias("session_start"),
        F.max(F.when(online, F.col("event_timestamp"))).alias("last_online"),
        F.max(F.when(F.col("__close"), F.col("event_timestamp"))).alias("closed_at"),
        F.count_if(online).alias("events"),
        F.count_if(F.col("driver_status") == ON_TRIP).alias("trip_events"),
    )
    end = F.coalesce(F.col("closed_at"), F.col("last_online"))
    return sessions.where(F.col("events") > 0).select(
        "driver_id",
        "session_start",
        end.alias("session_end"),
        "events",
        "trip_events",
        F.col("closed_at").isNotNull().alias("ended_by_offline"),
        minutes_between(F.col("session_start"), end).alias("session_minutes"),
    )


def driver_online_sessions(stg_events: DataFrame) -> DataFrame:
    return online_sessions(usable_events(stg_events))


def daily_online_minutes(sessions: DataFrame) -> DataFrame:
    """Minutes online per driver and UTC day, sessions split at midnight."""
    days = sessions.select(
        "driver_id", "session_start", "session_end",
        F.explode(F.sequence(utc_date("session_start"), utc_date("session_end"))).alias("date"),
    )
    day_start = F.col("date").cast("timestamp")
    day_end = F.date_add(F.col("date"), 1).cast("timestamp")
    lo = F.greatest(F.col("session_start"), day_start)
    hi = F.least(F.col("session_end"), day_end)
    minutes = F.greatest(minutes_between(lo, hi), F.lit(0.0))
    return days.groupBy("driver_id", "date").agg(
        F.sum(minutes).alias("online_minutes"), F.count(F.lit(1)).alias("sessions")
    )


def driver_daily_online_minutes(stg_events: DataFrame) -> DataFrame:
    return daily_online_minutes(driver_online_sessions(stg_events))


def driver_utilization(stg_events: DataFrame, fct: DataFrame) -> DataFrame:
    """Share of online minutes spent on completed trips, per driver and day."""
    online = daily_online_minutes(driver_online_sessions(stg_events))
    trips = (
        fct.where(COMPLETED() & F.col("driver_id").isNotNull() & F.col("picked_up_at").isNotNull())
        .groupBy("driver_id", utc_date("picked_up_at").alias("date"))
        .agg(F.coalesce(F.sum("trip_duration_minutes"), F.lit(0)).cast("long").alias("trip_minutes"))
    )
    j = online.select("driver_id", "date", "online_minutes").join(trips, ["driver_id", "date"], "full")
    on = F.coalesce(F.col("online_minutes"), F.lit(0.0))
    tm = F.coalesce(F.col("trip_minutes"), F.lit(0).cast("long"))
    return j.select(
        "driver_id", "date", on.alias("online_minutes"), tm.alias("trip_minutes"),
        F.when(on != 0, tm / on).alias("utilization"),
    )


def trip_driver_status_at_request(stg_trips: DataFrame, stg_events: DataFrame) -> DataFrame:
    """As-of join: the driver's last reported status when each trip was requested."""
    trips = stg_trips.where(F.col("driver_id").isNotNull() & F.col("requested_at").isNotNull()).select(
        "trip_id", "driver_id", "requested_at"
    )
    m = asof_lookup(
        trips, usable_events(stg_events), "driver_id", "trip_id", "requested_at",
        "event_timestamp", "event_id", ["driver_status"],
    )
    return m.select(
        "trip_id", "driver_id", "requested_at",
        F.col("asof_driver_status").alias("status_at_request"),
        F.col("asof_event_timestamp").alias("status_since"),
        seconds_between("asof_event_timestamp", "requested_at").alias("seconds_since_status"),
    )


def driver_supply_demand_gap(fct: DataFrame, stg_events: DataFrame, dim_driver: DataFrame) -> DataFrame:
    """Requests against available drivers per city and UTC hour.

    Demand is the fact's trips by city and hour of request. Supply is the
    drivers showing a non-offline status in the hour, counted in their home
    city from the driver dimension. Events are first reduced to distinct
    (driver, hour) pairs, partially aggregated, so a driver who re-sends its
    state every few minutes adds one row per hour to the join, not one per
    event. One row per (city, hour) with demand or supply;
    ``requests_per_driver`` is NULL when no driver was available.
    """
    hour = F.date_trunc("hour", "event_timestamp")
    present = (
        usable_events(stg_events)
        .where(F.col("driver_status") != OFFLINE)
        .groupBy("driver_id", hour.alias("hour_start"))
        .agg(F.count(F.lit(1)).alias("events"))
    )
    supply = (
        present.join(dim_driver.select("driver_id", "city_id"), "driver_id")
        .where(F.col("city_id").isNotNull())
        .groupBy("city_id", "hour_start")
        .agg(F.count(F.lit(1)).alias("active_drivers"))
    )
    demand = (
        fct.where(F.col("requested_at").isNotNull() & F.col("city_id").isNotNull())
        .groupBy("city_id", F.date_trunc("hour", "requested_at").alias("hour_start"))
        .agg(F.count(F.lit(1)).alias("requests"), F.count_if(COMPLETED()).alias("completed_trips"))
    )
    j = demand.join(supply, ["city_id", "hour_start"], "full")
    requests = F.coalesce(F.col("requests"), F.lit(0).cast("long"))
    drivers = F.coalesce(F.col("active_drivers"), F.lit(0).cast("long"))
    return j.select(
        "city_id", "hour_start",
        requests.alias("requests"),
        F.coalesce(F.col("completed_trips"), F.lit(0).cast("long")).alias("completed_trips"),
        drivers.alias("active_drivers"),
        F.when(drivers > 0, requests / drivers).alias("requests_per_driver"),
    )


def run_driver_supply_demand_gap(spark: SparkSession, raw_dir: str) -> DataFrame:
    m = Models(spark, raw_dir)
    return driver_supply_demand_gap(m.fct_trips, m.stg_driver_status_events, m.dim_driver)


def run_driver_daily_earnings(spark: SparkSession, raw_dir: str) -> DataFrame:
    return driver_daily_earnings(Models(spark, raw_dir).fct_trips)


def run_top_drivers_by_city(spark: SparkSession, raw_dir: str) -> DataFrame:
    return top_drivers_by_city(Models(spark, raw_dir).fct_trips)


def run_driver_churn_candidates(spark: SparkSession, raw_dir: str) -> DataFrame:
    m = Models(spark, raw_dir)
    return driver_churn_candidates(m.dim_driver, m.fct_trips)


def run_driver_rating_bands(spark: SparkSession, raw_dir: str) -> DataFrame:
    return driver_rating_bands(Models(spark, raw_dir).dim_driver)


def run_driver_current_status(spark: SparkSession, raw_dir: str) -> DataFrame:
    return driver_current_status(Models(spark, raw_dir).stg_driver_status_events)


def run_driver_status_transitions(spark: SparkSession, raw_dir: str) -> DataFrame:
    return driver_status_transitions(Models(spark, raw_dir).stg_driver_status_events)


def run_hourly_active_drivers(spark: SparkSession, raw_dir: str) -> DataFrame:
    return hourly_active_drivers(Models(spark, raw_dir).stg_driver_status_events)


def run_driver_online_sessions(spark: SparkSession, raw_dir: str) -> DataFrame:
    return driver_online_sessions(Models(spark, raw_dir).stg_driver_status_events)


def run_driver_daily_online_minutes(spark: SparkSession, raw_dir: str) -> DataFrame:
    return driver_daily_online_minutes(Models(spark, raw_dir).stg_driver_status_events)


def run_driver_utilization(spark: SparkSession, raw_dir: str) -> DataFrame:
    m = Models(spark, raw_dir)
    return driver_utilization(m.stg_driver_status_events, m.fct_trips)


def run_trip_driver_status_at_request(spark: SparkSession, raw_dir: str) -> DataFrame:
    m = Models(spark, raw_dir)
    return trip_driver_status_at_request(m.stg_trips, m.stg_driver_status_events)
