"""Reference SQL (DuckDB) for the building-block jobs."""

from __future__ import annotations

from farebox.plans.checks import ACCEPTED, KEYED_TABLES, NOT_NULL, RELATIONSHIPS
from farebox.plans.sql import CALENDAR_SQL, D38, _TIE_BREAK, _trim, with_models

_ALL = (
    "stg_cities", "stg_drivers", "stg_driver_status_events", "stg_riders", "stg_trips",
    "stg_payments", "int_payments", "int_trips", "int_drivers", "int_riders", "dim_city",
    "dim_driver", "dim_rider", "dim_date", "fct_trips",
)

SOURCE_SCAN_SQL = "SELECT * FROM trips_raw"

DATE_SPINE_SQL = CALENDAR_SQL.format(days="""
SELECT CAST(unnest(generate_series(min(CAST(requested_at AT TIME ZONE 'UTC' AS DATE)),
                                   max(CAST(requested_at AT TIME ZONE 'UTC' AS DATE)), INTERVAL 1 DAY)) AS DATE) AS d
FROM trips_raw
""")

PUBLISH_VIEW_SQL = with_models("SELECT * FROM stg_trips", "stg_trips")
PUBLISH_TABLE_SQL = with_models("SELECT * FROM dim_city", "dim_city")
DROP_NULL_KEYS_SQL = "SELECT * FROM trips_raw WHERE trip_id IS NOT NULL"

CONFORM_COLUMNS_SQL = f"""
SELECT CAST(trip_id AS BIGINT) AS trip_id, CAST(rider_id AS BIGINT) AS rider_id,
       CAST(driver_id AS BIGINT) AS driver_id, CAST(city_id AS BIGINT) AS city_id,
       CAST(vehicle_id AS VARCHAR) AS vehicle_id, lower({_trim('status')}) AS trip_status,
       lower({_trim('payment_method')}) AS payment_method,
       CAST(actual_fare AS {D38}) AS actual_fare_amount, CAST(estimated_fare AS {D38}) AS estimated_fare_amount,
       CAST(surge_multiplier AS {D38}) AS surge_multiplier, CAST(is_corporate AS BOOLEAN) AS is_corporate_trip,
       requested_at, pickup_at AS picked_up_at, dropoff_at AS dropped_off_at, created_at, updated_at,
       _airbyte_extracted_at AS ingested_at
FROM trips_raw
"""

LATEST_PER_KEY_SQL = (
    "SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY trip_id ORDER BY "
    + ", ".join(f"{c} DESC NULLS LAST" for c in ["updated_at", "_airbyte_extracted_at"] + _TIE_BREAK["trips_raw"])
    + ") AS rn FROM trips_raw WHERE trip_id IS NOT NULL) WHERE rn = 1"
)

NORMALIZE_TEXT_SQL = f"""
SELECT payment_id, _airbyte_extracted_at, currency, upper({_trim('currency')}) AS currency_clean,
       payment_status, lower({_trim('payment_status')}) AS payment_status_clean,
       payment_provider, {_trim('payment_provider')} AS payment_provider_trimmed
FROM payments_raw
"""

NET_REVENUE_SQL = with_models(
    f"SELECT trip_id, successful_payment_amount, successful_payment_fee, "
    f"CAST(successful_payment_amount - successful_payment_fee AS {D38}) AS net_revenue FROM int_payments",
    "int_payments",
)

TRIP_DURATION_SQL = with_models(
    "SELECT trip_id, picked_up_at, dropped_off_at, CASE WHEN dropped_off_at >= picked_up_at THEN "
    "CAST(trunc((epoch_us(dropped_off_at) - epoch_us(picked_up_at)) / 60000000) AS BIGINT) END AS trip_duration_minutes "
    "FROM stg_trips",
    "stg_trips",
)

PAYMENT_FRAUD_FLAGS_SQL = with_models(
    "SELECT trip_id, trip_status, failed_payment_count, multiple_payment_attempts_flag, "
    "duplicate_successful_payment_flag, failed_payment_on_completed_trip FROM int_trips",
    "int_trips",
)

EXTREME_SURGE_SQL = with_models(
    "SELECT trip_id, surge_multiplier, surge_multiplier > 10 AS extreme_surge_flag FROM stg_trips", "stg_trips"
)

_KEYS = dict(KEYED_TABLES)

CHECK_NOT_NULL_SQL = with_models(
    "\nUNION ALL\n".join(
        f"SELECT '{t}' AS table_name, '{c}' AS column_name, CAST({_KEYS[t]} AS BIGINT) AS key_value FROM {t} WHERE {c} IS NULL"
        for t, c in list(KEYED_TABLES) + [(t, c) for t, cs in NOT_NULL.items() for c in cs]
    ),
    *_ALL,
)

CHECK_UNIQUE_SQL = with_models(
    "\nUNION ALL\n".join(
        f"SELECT '{t}' AS table_name, '{k}' AS column_name, CAST({k} AS BIGINT) AS value, CAST(count(*) AS BIGINT) AS row_count "
        f"FROM {t} WHERE {k} IS NOT NULL GROUP BY {k} HAVING count(*) > 1"
        for t, k in KEYED_TABLES
    ),
    *_ALL,
)

CHECK_ACCEPTED_VALUES_SQL = with_models(
    "\nUNION ALL\n".join(
        f"SELECT '{t}' AS table_name, '{c}' AS column_name, {c} AS value, CAST(count(*) AS BIGINT) AS row_count "
        f"FROM {t} WHERE {c} IS NOT NULL AND {c} NOT IN ({', '.join(repr(v) for v in values)}) GROUP BY {c}"
        for t, c, values in ACCEPTED
    ),
    "stg_drivers", "stg_trips", "stg_payments",
)

CHECK_RELATIONSHIPS_SQL = with_models(
    "\nUNION ALL\n".join(
        f"SELECT '{child}' AS child_table, '{col}' AS child_column, CAST(x.{_KEYS[child]} AS BIGINT) AS child_key, "
        f"CAST(x.{col} AS BIGINT) AS missing_value FROM {child} x WHERE x.{col} IS NOT NULL "
        f"AND NOT EXISTS (SELECT 1 FROM {parent} p WHERE p.{col} = x.{col})"
        for child, col, parent in RELATIONSHIPS
    ),
    *_ALL,
)
