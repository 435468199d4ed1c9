"""Staging and intermediate models as saved views.

A temporary view ends with its session. Views saved from SQL text over
registered raw tables stay in the catalog, store no rows and always show the
current raw data. Each view returns what the model of the same name in
``farebox.plans.staging`` and ``farebox.plans.intermediate`` returns.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from farebox.functions.text import WHITE_SPACE_CLASS
from farebox.plans.intermediate import EXTREME_SURGE
from farebox.sources.catalog import point_table
from farebox.sources.raw import LOAD_TIME, RAW_TABLES

RAW, STAGING, INTERMEDIATE = "raw", "stg", "int"


def _typed(kind: str, *columns: str) -> str:
    """``source`` or ``source:name`` columns cast to ``kind``."""
    pairs = (c.split(":") for c in columns)
    return ", ".join(f"CAST({p[0]} AS {kind}) AS {p[-1]}" for p in pairs)


def _text(change: str, *columns: str) -> str:
    """Columns without white space at either end, passed through ``change``."""
    trim = "regexp_replace(CAST({} AS STRING), r'^{}+|{}+$', '')"
    pairs = (c.split(":") for c in columns)
    return ", ".join(f"{change}({trim.format(p[0], WHITE_SPACE_CLASS, WHITE_SPACE_CLASS)}) AS {p[-1]}" for p in pairs)


def _newest(table: str, order: list[str], *columns: str) -> str:
    """The newest row of each key, by ``order`` and then by all other columns."""
    key, *rest = RAW_TABLES[table]
    by = ", ".join(f"{c} DESC NULLS LAST" for c in order + [c for c in rest if c not in order])
    return (
        f"SELECT {', '.join(columns)}, CAST({LOAD_TIME} AS TIMESTAMP) AS ingested_at FROM ("
        f"SELECT *, row_number() OVER (PARTITION BY {key} ORDER BY {by}) AS newest "
        f"FROM {RAW}.{table} WHERE {key} IS NOT NULL) WHERE newest = 1"
    )


_MONEY = "DECIMAL(38,9)"

STAGING_VIEWS = {
    "stg_cities": _newest(
        "cities_raw", [LOAD_TIME],
        _typed("BIGINT", "city_id"), _text("lower", "country"), _text("", "city_name"), _typed("DATE", "launch_date"),
    ),
    "stg_drivers": _newest(
        "drivers_raw", ["updated_at", LOAD_TIME],
        _typed("BIGINT", "driver_id", "city_id"), _text("", "vehicle_id"), _text("lower", "driver_status"),
        _typed(_MONEY, "rating"), _typed("DATE", "onboarding_date"), _typed("TIMESTAMP", "created_at", "updated_at"),
    ),
    "stg_driver_status_events": _newest(
        "driver_status_events_raw", [LOAD_TIME],
        _typed("BIGINT", "event_id", "driver_id"), _text("lower", "status:driver_status"), _typed("TIMESTAMP", "event_timestamp"),
    ),
    "stg_riders": _newest(
        "riders_raw", ["created_at", LOAD_TIME],
        _typed("BIGINT", "rider_id"), _text("lower", "country"), _text("", "referral_code"),
        _typed("DATE", "signup_date"), _typed("TIMESTAMP", "created_at"),
    ),
    "stg_trips": _newest(
        "trips_raw", ["updated_at", LOAD_TIME],
        _typed("BIGINT", "trip_id", "rider_id", "driver_id", "city_id"), _typed("STRING", "vehicle_id"),
        _text("lower", "status:trip_status", "payment_method"),
        _typed(_MONEY, "actual_fare:actual_fare_amount", "estimated_fare:estimated_fare_amount", "surge_multiplier"),
        _typed("BOOLEAN", "is_corporate:is_corporate_trip"),
        _typed("TIMESTAMP", "requested_at", "pickup_at:picked_up_at", "dropoff_at:dropped_off_at", "created_at", "updated_at"),
    ),
    "stg_payments": _newest(
        "payments_raw", ["created_at", LOAD_TIME],
        _typed("BIGINT", "payment_id", "trip_id"), _typed(_MONEY, "amount:payment_amount", "fee:payment_fee"),
        _text("upper", "currency"), _text("lower", "payment_status", "payment_provider"), _typed("TIMESTAMP", "created_at"),
    ),
}

INTERMEDIATE_VIEWS = {
    "int_payments": f"""
        SELECT *, payment_count > 1 AS multiple_payment_attempts_flag,
               successful_payment_count > 1 AS duplicate_successful_payment_flag
        FROM (SELECT trip_id, count(*) AS payment_count,
                     count_if(payment_status = 'success') AS successful_payment_count,
                     CAST(sum(if(payment_status = 'success', coalesce(payment_amount, 0), 0)) AS {_MONEY}) AS successful_payment_amount,
                     CAST(sum(if(payment_status = 'success', coalesce(payment_fee, 0), 0)) AS {_MONEY}) AS successful_payment_fee,
                     count_if(payment_status = 'failed') AS failed_payment_count
              FROM {STAGING}.stg_payments GROUP BY trip_id)""",
    "int_trips": f"""
        SELECT *,
               CAST(CAST(successful_payment_amount AS DECIMAL(37,9)) - CAST(successful_payment_fee AS DECIMAL(37,9)) AS {_MONEY}) AS net_revenue,
               trip_status = 'completed' AND failed_payment_count > 0 AS failed_payment_on_completed_trip,
               surge_multiplier > {EXTREME_SURGE} AS extreme_surge_flag
        FROM (SELECT trip_id, rider_id, driver_id, city_id, vehicle_id, trip_status, payment_method, actual_fare_amount,
                     estimated_fare_amount, surge_multiplier, is_corporate_trip AS corporate_trip_flag, requested_at,
                     picked_up_at, dropped_off_at, created_at, updated_at, ingested_at,
                     CASE WHEN dropped_off_at >= picked_up_at
                          THEN (unix_micros(dropped_off_at) - unix_micros(picked_up_at)) DIV 60000000 END AS trip_duration_minutes,
                     coalesce(successful_payment_amount, CAST(0 AS {_MONEY})) AS successful_payment_amount,
                     coalesce(successful_payment_fee, CAST(0 AS {_MONEY})) AS successful_payment_fee,
                     coalesce(failed_payment_count, 0) AS failed_payment_count,
                     coalesce(multiple_payment_attempts_flag, false) AS multiple_payment_attempts_flag,
                     coalesce(duplicate_successful_payment_flag, false) AS duplicate_successful_payment_flag
              FROM {STAGING}.stg_trips LEFT JOIN `{INTERMEDIATE}`.int_payments USING (trip_id))""",
    "int_drivers": f"""
        SELECT d.*, coalesce(t.n, 0) AS driver_lifetime_trips
        FROM {STAGING}.stg_drivers d
        LEFT JOIN (SELECT driver_id, count(*) AS n FROM `{INTERMEDIATE}`.int_trips
                   WHERE trip_status = 'completed' GROUP BY driver_id) t ON d.driver_id = t.driver_id""",
    "int_riders": f"""
        SELECT r.rider_id, r.referral_code, r.signup_date, coalesce(t.value, CAST(0 AS {_MONEY})) AS rider_lifetime_value
        FROM {STAGING}.stg_riders r
        LEFT JOIN (SELECT rider_id, CAST(sum(net_revenue) AS {_MONEY}) AS value FROM `{INTERMEDIATE}`.int_trips
                   WHERE trip_status = 'completed' GROUP BY rider_id) t ON r.rider_id = t.rider_id""",
}


def publish_views(spark: SparkSession, raw_dir: str) -> None:
    """Register the raw tables in ``raw_dir`` and save the models over them as
    views, readable as ``stg.stg_trips`` or ``int.int_trips`` by every session
    of the catalog. Views that exist are replaced."""
    for name in RAW_TABLES:
        point_table(spark, RAW, name, f"{raw_dir.rstrip('/')}/{name}.parquet")
    for layer, views in ((STAGING, STAGING_VIEWS), (INTERMEDIATE, INTERMEDIATE_VIEWS)):
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{layer}`")
        for name, text in views.items():
            spark.sql(f"CREATE OR REPLACE VIEW `{layer}`.`{name}` AS {text}")
