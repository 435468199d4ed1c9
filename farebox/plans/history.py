"""Change history kept from the raw versions: a trip change feed and a
type-2 history of driver attributes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farebox.functions.money import EXACT
from farebox.functions.text import lower_trim, trim_ws
from farebox.operators.dedup import latest_per_key
from farebox.plans.models import Models
from farebox.sources.raw import LOAD_TIME

TRIP_VERSION_TIE_BREAK = [
    "rider_id", "driver_id", "city_id", "vehicle_id", "status", "payment_method", "actual_fare",
    "estimated_fare", "surge_multiplier", "is_corporate", "requested_at", "pickup_at",
    "dropoff_at", "created_at",
]


def trip_changelog(trips_raw: DataFrame) -> DataFrame:
    """Every captured version of each trip in ``updated_at`` order, with the
    status it moved from. Repeats and stale copies of one version (same
    ``updated_at``) collapse to the latest extraction."""
    versions = latest_per_key(
        trips_raw.where(F.col("trip_id").isNotNull() & F.col("updated_at").isNotNull()),
        ["trip_id", "updated_at"],
        [LOAD_TIME],
        tie_break=TRIP_VERSION_TIE_BREAK,
    )
    # A trip has a handful of versions, so a per-trip window is small.
    w = Window.partitionBy("trip_id").orderBy("updated_at")
    status = lower_trim("status")
    return versions.select(
        F.col("trip_id").cast("long").alias("trip_id"),
        F.row_number().over(w).cast("int").alias("version_no"),
        F.col("updated_at").cast("timestamp").alias("updated_at"),
        status.alias("trip_status"),
        F.lag(status).over(w).alias("previous_status"),
        F.col("actual_fare").cast(EXACT).alias("actual_fare_amount"),
        F.col(LOAD_TIME).cast("timestamp").alias("extracted_at"),
    )


TRACKED = ["city_id", "vehicle_id", "driver_status", "rating"]
DRIVER_VERSION_TIE_BREAK = ["city_id", "vehicle_id", "driver_status", "rating", "onboarding_date", "created_at"]


def driver_versions(drivers_raw: DataFrame) -> DataFrame:
    """One cleaned row per (driver, updated_at): the latest extraction wins.

    ``extracted_at`` is kept so that versions can be merged again later.
    """
    v = latest_per_key(
        drivers_raw.where(F.col("driver_id").isNotNull() & F.col("updated_at").isNotNull()),
        ["driver_id", "updated_at"],
        [LOAD_TIME],
        tie_break=DRIVER_VERSION_TIE_BREAK,
    )
    return v.select(
        F.col("driver_id").cast("long").alias("driver_id"),
        F.col("updated_at").cast("timestamp").alias("updated_at"),
        F.col("city_id").cast("long").alias("city_id"),
        trim_ws("vehicle_id").alias("vehicle_id"),
        lower_trim("driver_status").alias("driver_status"),
        F.col("rating").cast(EXACT).alias("rating"),
        F.col(LOAD_TIME).cast("timestamp").alias("extracted_at"),
    )


def scd2_from_versions(versions: DataFrame) -> DataFrame:
    """Type-2 periods: consecutive versions with equal tracked attributes
    (NULL equal to NULL) merge into the first; each period runs until the
    next period starts. A driver has a handful of versions, so the
    per-driver window is small."""
    w = Window.partitionBy("driver_id").orderBy("updated_at")
    same = None
    for c in TRACKED:
        eq = F.lag(F.col(c)).over(w).eqNullSafe(F.col(c))
        same = eq if same is None else same & eq
    first_of_run = F.lag("updated_at").over(w).isNull() | ~same
    periods = versions.withColumn("__first", first_of_run).where(F.col("__first")).drop("__first")
    w2 = Window.partitionBy("driver_id").orderBy("updated_at")
    valid_to = F.lead("updated_at").over(w2)
    return periods.select(
        "driver_id",
        F.col("updated_at").alias("valid_from"),
        valid_to.alias("valid_to"),
        valid_to.isNull().alias("is_current"),
        *TRACKED,
    )


def driver_scd2_history(drivers_raw: DataFrame) -> DataFrame:
    return scd2_from_versions(driver_versions(drivers_raw))


def merge_driver_versions(versions: DataFrame, new_raw: DataFrame) -> DataFrame:
    """Merge newly extracted driver rows into the stored version table.

    The history's periods are derived from this table with
    ``scd2_from_versions``: a new latest version closes the previous current
    period, and a late version is placed by its ``updated_at`` (it may split
    a period), because every version is kept, not only the first of each
    run. A version at an already stored (driver, updated_at) is replaced
    when it was extracted later. Drivers without new rows are untouched.
    """
    incoming = driver_versions(new_raw)
    both = versions.unionByName(incoming)
    return latest_per_key(both, ["driver_id", "updated_at"], ["extracted_at"], tie_break=TRACKED)


def run_trip_changelog(spark: SparkSession, raw_dir: str) -> DataFrame:
    return trip_changelog(Models(spark, raw_dir).raw["trips_raw"])


def run_driver_scd2_history(spark: SparkSession, raw_dir: str) -> DataFrame:
    return driver_scd2_history(Models(spark, raw_dir).raw["drivers_raw"])
