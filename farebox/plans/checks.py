"""The project's 85 data checks and the source freshness rule.

Raw keys of trips and payments are checked for uniqueness even though
staging expects repeated versions, so those checks fail as soon as a row is
extracted twice; that is kept as a signal of how much history the raw layer
holds.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from farebox.operators.quality import Check, failure_counts, freshness
from farebox.plans.models import INTERMEDIATE_MODELS, STAGING_MODELS, Models
from farebox.session import materialize
from farebox.sources.raw import LOAD_TIME, RAW_TABLES, RawTables

# Allowed values after staging (exact, case-sensitive).
DRIVER_STATUSES = ("active", "inactive", "suspended")
TRIP_STATUSES = ("cancelled", "completed")
PAYMENT_METHODS = ("card", "cash", "wallet")
PAYMENT_STATUSES = ("failed", "success")
PAYMENT_PROVIDERS = ("paypal", "stripe")

# Each table's key column, checked for not_null and unique.
KEYED_TABLES = [
    ("trips_raw", "trip_id"),
    ("payments_raw", "payment_id"),
    ("stg_cities", "city_id"),
    ("stg_drivers", "driver_id"),
    ("stg_driver_status_events", "event_id"),
    ("stg_riders", "rider_id"),
    ("stg_trips", "trip_id"),
    ("stg_payments", "payment_id"),
    ("int_payments", "trip_id"),
    ("int_trips", "trip_id"),
    ("int_drivers", "driver_id"),
    ("int_riders", "rider_id"),
    ("dim_city", "city_id"),
    ("dim_driver", "driver_id"),
    ("dim_rider", "rider_id"),
    ("dim_date", "date_key"),
    ("fct_trips", "trip_id"),
]

# Further not_null checks per table.
NOT_NULL = {
    "stg_drivers": ["driver_status"],
    "stg_driver_status_events": ["driver_id"],
    "stg_trips": ["rider_id", "driver_id", "city_id", "trip_status"],
    "stg_payments": ["trip_id", "payment_status"],
    "int_payments": [
        "payment_count", "successful_payment_count", "successful_payment_amount",
        "successful_payment_fee", "failed_payment_count", "multiple_payment_attempts_flag",
        "duplicate_successful_payment_flag",
    ],
    "int_trips": [
        "rider_id", "driver_id", "city_id", "corporate_trip_flag", "net_revenue",
        "multiple_payment_attempts_flag", "duplicate_successful_payment_flag",
        "failed_payment_on_completed_trip", "extreme_surge_flag",
    ],
    "int_drivers": ["driver_lifetime_trips"],
    "int_riders": ["rider_lifetime_value"],
    "fct_trips": ["rider_id", "driver_id", "city_id", "date_key"],
}

ACCEPTED = [
    ("stg_drivers", "driver_status", DRIVER_STATUSES),
    ("stg_trips", "trip_status", TRIP_STATUSES),
    ("stg_trips", "payment_method", PAYMENT_METHODS),
    ("stg_payments", "payment_status", PAYMENT_STATUSES),
    ("stg_payments", "payment_provider", PAYMENT_PROVIDERS),
]

# (child table, column, parent table); the parent column has the same name.
RELATIONSHIPS = [
    ("stg_driver_status_events", "driver_id", "stg_drivers"),
    ("stg_trips", "rider_id", "stg_riders"),
    ("stg_trips", "driver_id", "stg_drivers"),
    ("stg_trips", "city_id", "stg_cities"),
    ("stg_payments", "trip_id", "stg_trips"),
    ("int_payments", "trip_id", "stg_trips"),
    ("int_trips", "trip_id", "stg_trips"),
    ("int_trips", "rider_id", "stg_riders"),
    ("int_trips", "driver_id", "stg_drivers"),
    ("int_trips", "city_id", "stg_cities"),
    ("int_drivers", "driver_id", "stg_drivers"),
    ("int_riders", "rider_id", "stg_riders"),
    ("fct_trips", "rider_id", "dim_rider"),
    ("fct_trips", "driver_id", "dim_driver"),
    ("fct_trips", "city_id", "dim_city"),
    ("fct_trips", "date_key", "dim_date"),
]


def all_checks() -> list[Check]:
    checks: list[Check] = []
    for table, key in KEYED_TABLES:
        checks.append(Check(table, key, "not_null"))
        checks.append(Check(table, key, "unique"))
    for table, cols in NOT_NULL.items():
        checks.extend(Check(table, c, "not_null") for c in cols)
    for table, col, values in ACCEPTED:
        checks.append(Check(table, col, "accepted_values", values=values))
    for child, col, parent in RELATIONSHIPS:
        checks.append(Check(child, col, "relationships", parent=parent, field=col))
    return checks


CHECKED_TABLES = sorted({c.table for c in all_checks()} | {c.parent for c in all_checks() if c.parent})


def check_suite(tables: dict[str, DataFrame]) -> DataFrame:
    """Run all 85 checks over the given raw tables and models."""
    return failure_counts(tables, all_checks())


def run_check_suite(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Build every model once, run the 85 checks in one job, return the report.

    Staging and intermediate models are stored as Parquet in the shared
    checkpoint folder as they are built, each from its stored parents; the
    marts are projections of them. The checks then scan stored columnar
    files (reading only the columns each check needs) instead of
    rebuilding staging for every check, and a lost executor re-reads files.
    The 85-row report is stored the same way.
    """
    models = Models(spark, raw_dir, keep=materialize, keep_only=STAGING_MODELS + INTERMEDIATE_MODELS)
    tables = {
        name: (models.raw[name] if name in RAW_TABLES else models.table(name))
        for name in CHECKED_TABLES
    }
    return materialize(check_suite(tables))


DEFAULT_FRESHNESS_AS_OF = dt.datetime(2026, 7, 1, 2, 0, 0)
WARN_AFTER_SECONDS = 3600
ERROR_AFTER_SECONDS = 7200


def source_freshness(sources: dict[str, DataFrame], as_of=DEFAULT_FRESHNESS_AS_OF) -> DataFrame:
    """Age of each raw table's newest extraction against the 1 h / 2 h limits."""
    return freshness(sources, LOAD_TIME, as_of, WARN_AFTER_SECONDS, ERROR_AFTER_SECONDS)


def run_source_freshness(spark: SparkSession, raw_dir: str, as_of=DEFAULT_FRESHNESS_AS_OF) -> DataFrame:
    Models(spark, raw_dir)  # applies the session settings
    raw = RawTables(spark, raw_dir)
    return source_freshness({name: raw[name].select(LOAD_TIME) for name in RAW_TABLES}, as_of)
