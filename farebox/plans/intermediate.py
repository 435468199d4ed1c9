"""Intermediate models: payments rolled up to trips, enriched trips, and
lifetime totals per driver and rider.

Every join here is a left outer equi-join to a side already grouped by the
join key, so it never changes the left row count. Both sides come out of a
shuffle on that key, so the sort-merge join needs no extra exchange. Sizes
grow with the data on both sides, so no side is forced to broadcast;
adaptive execution may still pick a broadcast at run time from the measured
size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.functions.money import EXACT, exact, net_revenue
from farebox.functions.time import whole_minutes_between
from farebox.operators.joins import attach

EXTREME_SURGE = 10  # surge strictly above this multiplier is "extreme"

PAYMENT_MEASURES = [
    "payment_count",
    "successful_payment_count",
    "successful_payment_amount",
    "successful_payment_fee",
    "failed_payment_count",
    "multiple_payment_attempts_flag",
    "duplicate_successful_payment_flag",
]


def _sum_if(pred, value: str):
    zero = F.lit(0).cast(EXACT)
    return F.coalesce(F.sum(F.when(pred, F.coalesce(exact(value), zero)).otherwise(zero)), zero).cast(EXACT)


def int_payments(stg_payments: DataFrame) -> DataFrame:
    """One row per trip id (NULL and unknown trips included).

    Counts cover every attempt; amounts and fees add successful payments
    only, NULL read as 0, and currencies are added as they are. A double
    charge is flagged and still counted in full.
    """
    success = F.col("payment_status") == "success"
    failed = F.col("payment_status") == "failed"
    agg = stg_payments.groupBy("trip_id").agg(
        F.count(F.lit(1)).alias("payment_count"),
        F.count_if(success).alias("successful_payment_count"),
        _sum_if(success, "payment_amount").alias("successful_payment_amount"),
        _sum_if(success, "payment_fee").alias("successful_payment_fee"),
        F.count_if(failed).alias("failed_payment_count"),
    )
    return agg.select(
        F.col("trip_id").cast("long").alias("trip_id"),
        "payment_count",
        "successful_payment_count",
        "successful_payment_amount",
        "successful_payment_fee",
        "failed_payment_count",
        (F.col("payment_count") > 1).alias("multiple_payment_attempts_flag"),
        (F.col("successful_payment_count") > 1).alias("duplicate_successful_payment_flag"),
    )


def trip_duration_minutes(picked_up_at: str, dropped_off_at: str):
    """Whole minutes from pickup to drop-off; NULL when either is missing or
    drop-off is earlier; 0 when they are equal."""
    return F.when(
        F.col(dropped_off_at) >= F.col(picked_up_at),
        whole_minutes_between(picked_up_at, dropped_off_at),
    )


def enrich_trips(trips: DataFrame, payments: DataFrame) -> DataFrame:
    """Attach payment measures to staged trips and derive revenue and flags.

    ``payments`` is an ``int_payments``-shaped frame. A trip without
    payments gets 0 amount, fee and failures and false flags. The corporate,
    surge and failed-on-completed flags keep their three-valued NULLs.
    """
    joined = attach(
        trips,
        payments.select(
            "trip_id",
            "successful_payment_amount",
            "successful_payment_fee",
            "failed_payment_count",
            "multiple_payment_attempts_flag",
            "duplicate_successful_payment_flag",
        ),
        "trip_id",
        {
            "successful_payment_amount": F.lit(0).cast(EXACT),
            "successful_payment_fee": F.lit(0).cast(EXACT),
            "failed_payment_count": F.lit(0).cast("long"),
            "multiple_payment_attempts_flag": F.lit(False),
            "duplicate_successful_payment_flag": F.lit(False),
        },
    )
    return joined.select(
        "trip_id", "rider_id", "driver_id", "city_id", "vehicle_id", "trip_status",
        "payment_method", "actual_fare_amount", "estimated_fare_amount", "surge_multiplier",
        F.col("is_corporate_trip").alias("corporate_trip_flag"),
        "requested_at", "picked_up_at", "dropped_off_at", "created_at", "updated_at",
        "ingested_at",
        trip_duration_minutes("picked_up_at", "dropped_off_at").alias("trip_duration_minutes"),
        "successful_payment_amount",
        "successful_payment_fee",
        "failed_payment_count",
        "multiple_payment_attempts_flag",
        "duplicate_successful_payment_flag",
        net_revenue("successful_payment_amount", "successful_payment_fee").alias("net_revenue"),
        ((F.col("trip_status") == "completed") & (F.col("failed_payment_count") > 0)).alias(
            "failed_payment_on_completed_trip"
        ),
        (F.col("surge_multiplier") > EXTREME_SURGE).alias("extreme_surge_flag"),
    )


def int_trips(stg_trips: DataFrame, int_payments_df: DataFrame) -> DataFrame:
    """Every staged trip with payment measures, net revenue, duration and flags."""
    return enrich_trips(stg_trips, int_payments_df)


def completed(trips: DataFrame, key: str) -> DataFrame:
    """Completed trips whose ``key`` is set."""
    return trips.where((F.col("trip_status") == "completed") & F.col(key).isNotNull())


def int_drivers(stg_drivers: DataFrame, int_trips_df: DataFrame) -> DataFrame:
    """Every staged driver with the number of completed trips over all time."""
    counts = (
        completed(int_trips_df, "driver_id")
        .groupBy("driver_id")
        .agg(F.count(F.lit(1)).alias("driver_lifetime_trips"))
    )
    return attach(
        stg_drivers, counts, "driver_id", {"driver_lifetime_trips": F.lit(0).cast("long")}
    ).select(*stg_drivers.columns, "driver_lifetime_trips")


def int_riders(stg_riders: DataFrame, int_trips_df: DataFrame) -> DataFrame:
    """Every staged rider with lifetime value: net revenue of completed trips.

    A charged cancellation adds nothing here even though it carries revenue
    in the fact.
    """
    totals = (
        completed(int_trips_df, "rider_id")
        .groupBy("rider_id")
        .agg(F.sum("net_revenue").cast(EXACT).alias("rider_lifetime_value"))
    )
    return attach(
        stg_riders.select("rider_id", "referral_code", "signup_date"),
        totals,
        "rider_id",
        {"rider_lifetime_value": F.lit(0).cast(EXACT)},
    ).select("rider_id", "referral_code", "signup_date", "rider_lifetime_value")
