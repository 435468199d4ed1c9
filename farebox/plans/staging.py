"""Staging: one clean row per key for each raw table.

Every staging model does the same three steps in this order:

1. drop rows whose key is NULL;
2. keep the newest raw row per key, compared on raw values before any
   cleaning (a malformed superseded row never fails the build);
3. select, cast, clean and rename the columns to a fixed schema.

Key filters reach the Parquet scan; the window is partitioned by the key,
which is also the join key downstream, so later joins reuse the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.functions.money import EXACT
from farebox.functions.text import lower_trim, trim_ws, upper_trim
from farebox.operators.dedup import drop_null_keys, latest_per_key
from farebox.sources.raw import LOAD_TIME, RAW_TABLES, require_columns


def newest(raw: DataFrame, table: str, order_by: list[str], also: Sequence[str] = ()) -> DataFrame:
    """The newest raw row of each key; with ``also``, of each key and these columns."""
    key = RAW_TABLES[table][0]
    # Rows tied on the ordering are usually exact repeats; breaking the
    # remaining ties on the other raw columns makes reruns reproducible.
    rest = [c for c in RAW_TABLES[table][1:] if c not in order_by]
    return latest_per_key(drop_null_keys(raw, key), [*also, key], order_by, tie_break=rest)


def _stage(raw: DataFrame, table: str, order_by: list[str]) -> DataFrame:
    require_columns(raw, RAW_TABLES[table] + (LOAD_TIME,), table)
    return newest(raw, table, order_by)


def stg_cities(cities_raw: DataFrame) -> DataFrame:
    """Newest city by extraction time alone, so a stale copy loaded later wins."""
    df = _stage(cities_raw, "cities_raw", [LOAD_TIME])
    return df.select(
        F.col("city_id").cast("long").alias("city_id"),
        lower_trim("country").alias("country"),
        trim_ws("city_name").alias("city_name"),
        F.col("launch_date").cast("date").alias("launch_date"),
        F.col(LOAD_TIME).cast("timestamp").alias("ingested_at"),
    )


def stg_drivers(drivers_raw: DataFrame) -> DataFrame:
    """Newest driver by ``updated_at``, then extraction time."""
    df = _stage(drivers_raw, "drivers_raw", ["updated_at", LOAD_TIME])
    return df.select(
        F.col("driver_id").cast("long").alias("driver_id"),
        F.col("city_id").cast("long").alias("city_id"),
        trim_ws("vehicle_id").alias("vehicle_id"),
        lower_trim("driver_status").alias("driver_status"),
        F.col("rating").cast(EXACT).alias("rating"),
        F.col("onboarding_date").cast("date").alias("onboarding_date"),
        F.col("created_at").cast("timestamp").alias("created_at"),
        F.col("updated_at").cast("timestamp").alias("updated_at"),
        F.col(LOAD_TIME).cast("timestamp").alias("ingested_at"),
    )


def stg_driver_status_events(events_raw: DataFrame) -> DataFrame:
    """Newest copy of each event by extraction time (not event time).

    ``'on trip'`` and ``'on_trip'`` stay different values.
    """
    df = _stage(events_raw, "driver_status_events_raw", [LOAD_TIME])
    return df.select(
        F.col("event_id").cast("long").alias("event_id"),
        F.col("driver_id").cast("long").alias("driver_id"),
        lower_trim("status").alias("driver_status"),
        F.col("event_timestamp").cast("timestamp").alias("event_timestamp"),
        F.col(LOAD_TIME).cast("timestamp").alias("ingested_at"),
    )


def stg_riders(riders_raw: DataFrame) -> DataFrame:
    """Newest rider by ``created_at``, then extraction time."""
    df = _stage(riders_raw, "riders_raw", ["created_at", LOAD_TIME])
    return df.select(
        F.col("rider_id").cast("long").alias("rider_id"),
        lower_trim("country").alias("country"),
        trim_ws("referral_code").alias("referral_code"),
        F.col("signup_date").cast("date").alias("signup_date"),
        F.col("created_at").cast("timestamp").alias("created_at"),
        F.col(LOAD_TIME).cast("timestamp").alias("ingested_at"),
    )


TRIP_COLUMNS = [
    "trip_id", "rider_id", "driver_id", "city_id", "vehicle_id", "trip_status",
    "payment_method", "actual_fare_amount", "estimated_fare_amount", "surge_multiplier",
    "is_corporate_trip", "requested_at", "picked_up_at", "dropped_off_at", "created_at",
    "updated_at", "ingested_at",
]


def conform_trips(df: DataFrame, *also: str) -> DataFrame:
    """Typed and cleaned trip columns of already deduplicated raw rows, and those in ``also``.

    A trip's ``vehicle_id`` is kept untrimmed, unlike the driver's.
    """
    return df.select(
        F.col("trip_id").cast("long").alias("trip_id"),
        F.col("rider_id").cast("long").alias("rider_id"),
        F.col("driver_id").cast("long").alias("driver_id"),
        F.col("city_id").cast("long").alias("city_id"),
        F.col("vehicle_id").cast("string").alias("vehicle_id"),
        lower_trim("status").alias("trip_status"),
        lower_trim("payment_method").alias("payment_method"),
        F.col("actual_fare").cast(EXACT).alias("actual_fare_amount"),
        F.col("estimated_fare").cast(EXACT).alias("estimated_fare_amount"),
        F.col("surge_multiplier").cast(EXACT).alias("surge_multiplier"),
        F.col("is_corporate").cast("boolean").alias("is_corporate_trip"),
        F.col("requested_at").cast("timestamp").alias("requested_at"),
        F.col("pickup_at").cast("timestamp").alias("picked_up_at"),
        F.col("dropoff_at").cast("timestamp").alias("dropped_off_at"),
        F.col("created_at").cast("timestamp").alias("created_at"),
        F.col("updated_at").cast("timestamp").alias("updated_at"),
        F.col(LOAD_TIME).cast("timestamp").alias("ingested_at"),
        *also,
    )


TRIP_ORDER = ["updated_at", LOAD_TIME]


def stg_trips(trips_raw: DataFrame) -> DataFrame:
    """Newest trip by ``updated_at``, then extraction time."""
    return conform_trips(_stage(trips_raw, "trips_raw", TRIP_ORDER))


PAYMENT_ORDER = ["created_at", LOAD_TIME]


def conform_payments(df: DataFrame, *also: str) -> DataFrame:
    """Typed and cleaned payment columns of already deduplicated raw rows, and those in ``also``."""
    return df.select(
        F.col("payment_id").cast("long").alias("payment_id"),
        F.col("trip_id").cast("long").alias("trip_id"),
        F.col("amount").cast(EXACT).alias("payment_amount"),
        F.col("fee").cast(EXACT).alias("payment_fee"),
        upper_trim("currency").alias("currency"),
        lower_trim("payment_status").alias("payment_status"),
        lower_trim("payment_provider").alias("payment_provider"),
        F.col("created_at").cast("timestamp").alias("created_at"),
        F.col(LOAD_TIME).cast("timestamp").alias("ingested_at"),
        *also,
    )


def stg_payments(payments_raw: DataFrame) -> DataFrame:
    """Newest payment by ``created_at``, then extraction time, so a pending
    copy extracted after the settled one wins."""
    return conform_payments(_stage(payments_raw, "payments_raw", PAYMENT_ORDER))
