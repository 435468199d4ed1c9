"""Reference SQL (DuckDB) for the checks, freshness, build and audits."""

from __future__ import annotations

from farebox.plans.checks import ACCEPTED, KEYED_TABLES, NOT_NULL, RELATIONSHIPS
from farebox.plans.sql import D38, with_models
from farebox.sources.raw import RAW_KEYS, RAW_TABLES

_ALL_MODELS = (
    "stg_cities", "stg_drivers", "stg_driver_status_events", "stg_riders", "stg_trips",
    "stg_payments", "int_payments", "int_trips", "int_drivers", "int_riders", "dim_city",
    "dim_driver", "dim_rider", "dim_date", "fct_trips",
)


def _check_rows() -> list[str]:
    rows = []

    def nn(t, c):
        rows.append(f"SELECT '{t}' AS table_name, '{c}' AS column_name, 'not_null' AS check_name, "
                    f"CAST(count(*) AS BIGINT) AS failures FROM {t} WHERE {c} IS NULL")

    for t, c in KEYED_TABLES:
        nn(t, c)
        rows.append(f"SELECT '{t}', '{c}', 'unique', CAST(count(*) AS BIGINT) FROM "
                    f"(SELECT {c} FROM {t} WHERE {c} IS NOT NULL GROUP BY {c} HAVING count(*) > 1)")
    for t, cols in NOT_NULL.items():
        for c in cols:
            nn(t, c)
    for t, c, values in ACCEPTED:
        lst = ", ".join(f"'{v}'" for v in values)
        rows.append(f"SELECT '{t}', '{c}', 'accepted_values', CAST(count(DISTINCT {c}) AS BIGINT) "
                    f"FROM {t} WHERE {c} IS NOT NULL AND {c} NOT IN ({lst})")
    for child, c, parent in RELATIONSHIPS:
        rows.append(f"SELECT '{child}', '{c}', 'relationships', CAST(count(*) AS BIGINT) FROM {child} x "
                    f"WHERE x.{c} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {parent} p WHERE p.{c} = x.{c})")
    return rows


CHECK_SUITE_SQL = with_models(
    "SELECT table_name, column_name, check_name, failures, "
    "CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status FROM (\n"
    + "\nUNION ALL\n".join(_check_rows())
    + "\n)",
    *_ALL_MODELS,
)

SOURCE_FRESHNESS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, max(_airbyte_extracted_at) AS max_loaded_at,
       (epoch_us(TIMESTAMPTZ '2026-07-01 02:00:00+00') - epoch_us(max(_airbyte_extracted_at))) / 1e6 AS age_seconds,
       CASE WHEN max(_airbyte_extracted_at) IS NULL THEN 'error'
            WHEN (epoch_us(TIMESTAMPTZ '2026-07-01 02:00:00+00') - epoch_us(max(_airbyte_extracted_at))) / 1e6 > 7200 THEN 'error'
            WHEN (epoch_us(TIMESTAMPTZ '2026-07-01 02:00:00+00') - epoch_us(max(_airbyte_extracted_at))) / 1e6 > 3600 THEN 'warn'
            ELSE 'pass' END AS status
FROM {t}"""
    for t in RAW_TABLES
)

BUILD_MARTS_SQL = with_models(
    "\nUNION ALL\n".join(
        f"SELECT '{m}' AS mart_name, CAST(count(*) AS BIGINT) AS row_count FROM {m}"
        for m in ("dim_city", "dim_driver", "dim_rider", "dim_date", "fct_trips")
    ),
    "dim_city", "dim_driver", "dim_rider", "dim_date", "fct_trips",
)

RAW_DUPLICATE_KEYS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, CAST({k} AS BIGINT) AS key_value, CAST(count(*) AS BIGINT) AS row_count "
    f"FROM {t} WHERE {k} IS NOT NULL GROUP BY {k} HAVING count(*) > 1"
    for t, k in RAW_KEYS.items()
)

QUARANTINE_NULL_KEYS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, CAST(count(*) FILTER (WHERE {k} IS NULL) AS BIGINT) AS null_key_rows, "
    f"CAST(count(*) FILTER (WHERE {k} IS NOT NULL) AS BIGINT) AS kept_rows FROM {t}"
    for t, k in RAW_KEYS.items()
)

UNEXPECTED_DOMAIN_VALUES_SQL = with_models(
    "\nUNION ALL\n".join(
        f"SELECT '{t}' AS table_name, '{c}' AS column_name, {c} AS value, CAST(count(*) AS BIGINT) AS row_count "
        f"FROM {t} WHERE {c} IS NOT NULL AND {c} NOT IN ({', '.join(repr(v) for v in values)}) GROUP BY {c}"
        for t, c, values in ACCEPTED
    ),
    "stg_drivers", "stg_trips", "stg_payments",
)

ORPHAN_FOREIGN_KEYS_SQL = with_models(
    """
SELECT 'stg_driver_status_events' AS child_table, 'driver_id' AS child_column, event_id AS child_key, driver_id AS missing_value
FROM stg_driver_status_events e WHERE driver_id IS NOT NULL AND driver_id NOT IN (SELECT driver_id FROM stg_drivers)
UNION ALL
SELECT 'stg_trips', 'rider_id', trip_id, rider_id FROM stg_trips
WHERE rider_id IS NOT NULL AND rider_id NOT IN (SELECT rider_id FROM stg_riders)
UNION ALL
SELECT 'stg_trips', 'driver_id', trip_id, driver_id FROM stg_trips
WHERE driver_id IS NOT NULL AND driver_id NOT IN (SELECT driver_id FROM stg_drivers)
UNION ALL
SELECT 'stg_trips', 'city_id', trip_id, city_id FROM stg_trips
WHERE city_id IS NOT NULL AND city_id NOT IN (SELECT city_id FROM stg_cities)
UNION ALL
SELECT 'stg_payments', 'trip_id', payment_id, trip_id FROM stg_payments
WHERE trip_id IS NOT NULL AND trip_id NOT IN (SELECT trip_id FROM stg_trips)
""",
    "stg_driver_status_events", "stg_drivers", "stg_trips", "stg_riders", "stg_cities", "stg_payments",
)

RAW_COLUMN_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, CAST(count(*) AS BIGINT) AS row_count, "
    f"CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS null_count, "
    f"CAST(count(DISTINCT {c}) AS BIGINT) AS distinct_count FROM {t}"
    for t, cols in RAW_TABLES.items()
    for c in cols + ("_airbyte_extracted_at",)
)

STAGING_ROW_ACCOUNTING_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, r.n AS raw_rows, r.nk AS null_key_rows, r.n - d.n AS exact_repeat_rows,
       r.s AS staged_rows, r.n - r.nk - r.s AS superseded_rows
FROM (SELECT CAST(count(*) AS BIGINT) n, CAST(count(*) FILTER (WHERE {k} IS NULL) AS BIGINT) nk,
             CAST(count(DISTINCT {k}) AS BIGINT) s FROM {t}) r,
     (SELECT CAST(count(*) AS BIGINT) n FROM (SELECT DISTINCT * FROM {t})) d"""
    for t, k in RAW_KEYS.items()
)

EXTRACTION_LAG_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, CAST(count(*) AS BIGINT) AS rows_measured,
       CAST(count(*) FILTER (WHERE lag > 7200) AS BIGINT) AS late_rows,
       CAST(count(*) FILTER (WHERE lag < 0) AS BIGINT) AS negative_rows,
       max(lag) AS max_lag_seconds, avg(lag) AS mean_lag_seconds
FROM (SELECT (epoch_us(_airbyte_extracted_at) - epoch_us({c})) / 1e6 AS lag FROM {t} WHERE {c} IS NOT NULL)"""
    for t, c in {
        "drivers_raw": "updated_at",
        "driver_status_events_raw": "event_timestamp",
        "trips_raw": "updated_at",
        "payments_raw": "created_at",
    }.items()
)

MART_RECONCILIATION_SQL = with_models(
    f"""
SELECT check_name, CAST(coalesce(e, 0) AS {D38}) AS expected, CAST(coalesce(a, 0) AS {D38}) AS actual,
       CAST(coalesce(e, 0) AS {D38}) = CAST(coalesce(a, 0) AS {D38}) AS matches
FROM (
  SELECT 'fact_rows' AS check_name,
         (SELECT count(DISTINCT trip_id) FROM trips_raw) AS e, (SELECT count(*) FROM fct_trips) AS a
  UNION ALL
  SELECT 'driver_trips',
         (SELECT count(*) FROM fct_trips WHERE trip_status = 'completed' AND driver_id IN (SELECT driver_id FROM dim_driver)),
         (SELECT sum(driver_lifetime_trips) FROM dim_driver)
  UNION ALL
  SELECT 'rider_value',
         (SELECT sum(net_revenue) FROM fct_trips WHERE trip_status = 'completed' AND rider_id IN (SELECT rider_id FROM dim_rider)),
         (SELECT sum(rider_lifetime_value) FROM dim_rider)
  UNION ALL
  SELECT 'fact_revenue',
         (SELECT sum(coalesce(payment_amount, 0) - coalesce(payment_fee, 0)) FROM stg_payments
          WHERE payment_status = 'success' AND trip_id IN (SELECT trip_id FROM fct_trips)),
         (SELECT sum(net_revenue) FROM fct_trips))
""",
    "fct_trips", "dim_driver", "dim_rider", "stg_payments",
)

PAYMENT_TRIP_RECONCILIATION_SQL = with_models(
    """
WITH t AS (
  SELECT i.*, coalesce(p.successful_payment_count, 0) AS n
  FROM int_trips i LEFT JOIN int_payments p ON i.trip_id = p.trip_id)
SELECT trip_id, issue, trip_status, actual_fare_amount, successful_payment_amount,
       CAST(n AS BIGINT) AS successful_payment_count
FROM (
  SELECT *, 'unpaid_completed' AS issue FROM t
  WHERE trip_status = 'completed' AND payment_method IS DISTINCT FROM 'cash' AND n = 0
  UNION ALL
  SELECT *, 'charged_cancelled' FROM t WHERE trip_status = 'cancelled' AND n > 0
  UNION ALL
  SELECT *, 'amount_mismatch' FROM t WHERE trip_status = 'completed' AND n = 1
    AND (actual_fare_amount IS NULL OR successful_payment_amount <> actual_fare_amount)
  UNION ALL
  SELECT *, 'double_charge' FROM t WHERE n > 1)
""",
    "int_trips", "int_payments",
)
