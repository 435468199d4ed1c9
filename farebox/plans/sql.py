"""Reference SQL (DuckDB dialect) stating what each model returns.

These are independent statements of the models' results, used by the test
suite to check the Spark plans. They read the raw tables as views named
after them. Calendar parts are taken in UTC with ``AT TIME ZONE 'UTC'``,
so they do not depend on the DuckDB session's zone.
"""

from __future__ import annotations

# Unicode White_Space as an RE2 class (same members as farebox.functions.text).
_WS = r"[\x{9}-\x{D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"


def _trim(expr: str) -> str:
    return f"regexp_replace(CAST({expr} AS VARCHAR), '^{_WS}+|{_WS}+$', '', 'g')"


# Columns that break ties between versions, in the order staging uses.
_TIE_BREAK = {
    "cities_raw": ["country", "city_name", "launch_date"],
    "drivers_raw": ["city_id", "vehicle_id", "driver_status", "rating", "onboarding_date", "created_at"],
    "driver_status_events_raw": ["driver_id", "status", "event_timestamp"],
    "riders_raw": ["country", "referral_code", "signup_date"],
    "trips_raw": [
        "rider_id", "driver_id", "city_id", "vehicle_id", "status", "payment_method",
        "actual_fare", "estimated_fare", "surge_multiplier", "is_corporate", "requested_at",
        "pickup_at", "dropoff_at", "created_at",
    ],
    "payments_raw": ["trip_id", "amount", "fee", "currency", "payment_status", "payment_provider"],
}


def _latest(table: str, key: str, order: str, ties: str | None = None) -> str:
    order = ", ".join([order] + [f"{c} DESC NULLS LAST" for c in _TIE_BREAK[ties or table]])
    return (
        f"(SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY {key} ORDER BY {order}) AS rn "
        f"FROM {table} WHERE {key.split(',')[0]} IS NOT NULL) WHERE rn = 1)"
    )


_NL = "DESC NULLS LAST"
D38 = "DECIMAL(38,9)"

STG_CITIES_SQL = f"""
SELECT CAST(city_id AS BIGINT) AS city_id, lower({_trim('country')}) AS country,
       {_trim('city_name')} AS city_name, CAST(launch_date AS DATE) AS launch_date,
       _airbyte_extracted_at AS ingested_at
FROM {_latest('cities_raw', 'city_id', f'_airbyte_extracted_at {_NL}')}
"""

STG_DRIVERS_SQL = f"""
SELECT CAST(driver_id AS BIGINT) AS driver_id, CAST(city_id AS BIGINT) AS city_id,
       {_trim('vehicle_id')} AS vehicle_id, lower({_trim('driver_status')}) AS driver_status,
       CAST(rating AS {D38}) AS rating, CAST(onboarding_date AS DATE) AS onboarding_date,
       created_at, updated_at, _airbyte_extracted_at AS ingested_at
FROM {_latest('drivers_raw', 'driver_id', f'updated_at {_NL}, _airbyte_extracted_at {_NL}')}
"""

STG_DRIVER_STATUS_EVENTS_SQL = f"""
SELECT CAST(event_id AS BIGINT) AS event_id, CAST(driver_id AS BIGINT) AS driver_id,
       lower({_trim('status')}) AS driver_status, event_timestamp,
       _airbyte_extracted_at AS ingested_at
FROM {_latest('driver_status_events_raw', 'event_id', f'_airbyte_extracted_at {_NL}')}
"""

STG_RIDERS_SQL = f"""
SELECT CAST(rider_id AS BIGINT) AS rider_id, lower({_trim('country')}) AS country,
       {_trim('referral_code')} AS referral_code, CAST(signup_date AS DATE) AS signup_date,
       created_at, _airbyte_extracted_at AS ingested_at
FROM {_latest('riders_raw', 'rider_id', f'created_at {_NL}, _airbyte_extracted_at {_NL}')}
"""

STG_TRIPS_SQL = f"""
SELECT CAST(trip_id AS BIGINT) AS trip_id, CAST(rider_id AS BIGINT) AS rider_id,
       CAST(driver_id AS BIGINT) AS driver_id, CAST(city_id AS BIGINT) AS city_id,
       CAST(vehicle_id AS VARCHAR) AS vehicle_id, lower({_trim('status')}) AS trip_status,
       lower({_trim('payment_method')}) AS payment_method,
       CAST(actual_fare AS {D38}) AS actual_fare_amount,
       CAST(estimated_fare AS {D38}) AS estimated_fare_amount,
       CAST(surge_multiplier AS {D38}) AS surge_multiplier,
       CAST(is_corporate AS BOOLEAN) AS is_corporate_trip, requested_at,
       pickup_at AS picked_up_at, dropoff_at AS dropped_off_at, created_at, updated_at,
       _airbyte_extracted_at AS ingested_at
FROM {_latest('trips_raw', 'trip_id', f'updated_at {_NL}, _airbyte_extracted_at {_NL}')}
"""

STG_PAYMENTS_SQL = f"""
SELECT CAST(payment_id AS BIGINT) AS payment_id, CAST(trip_id AS BIGINT) AS trip_id,
       CAST(amount AS {D38}) AS payment_amount, CAST(fee AS {D38}) AS payment_fee,
       upper({_trim('currency')}) AS currency, lower({_trim('payment_status')}) AS payment_status,
       lower({_trim('payment_provider')}) AS payment_provider, created_at,
       _airbyte_extracted_at AS ingested_at
FROM {_latest('payments_raw', 'payment_id', f'created_at {_NL}, _airbyte_extracted_at {_NL}')}
"""

_INT_PAYMENTS_BODY = f"""
SELECT trip_id, payment_count, successful_payment_count, successful_payment_amount,
       successful_payment_fee, failed_payment_count,
       payment_count > 1 AS multiple_payment_attempts_flag,
       successful_payment_count > 1 AS duplicate_successful_payment_flag
FROM (
  SELECT trip_id, CAST(count(*) AS BIGINT) AS payment_count,
         CAST(count(*) FILTER (WHERE payment_status = 'success') AS BIGINT) AS successful_payment_count,
         CAST(coalesce(sum(CASE WHEN payment_status = 'success' THEN coalesce(payment_amount, 0) ELSE 0 END), 0) AS {D38}) AS successful_payment_amount,
         CAST(coalesce(sum(CASE WHEN payment_status = 'success' THEN coalesce(payment_fee, 0) ELSE 0 END), 0) AS {D38}) AS successful_payment_fee,
         CAST(count(*) FILTER (WHERE payment_status = 'failed') AS BIGINT) AS failed_payment_count
  FROM stg_payments GROUP BY trip_id)
"""

_INT_TRIPS_BODY = f"""
SELECT t.trip_id, t.rider_id, t.driver_id, t.city_id, t.vehicle_id, t.trip_status,
       t.payment_method, t.actual_fare_amount, t.estimated_fare_amount, t.surge_multiplier,
       t.is_corporate_trip AS corporate_trip_flag, t.requested_at, t.picked_up_at,
       t.dropped_off_at, t.created_at, t.updated_at, t.ingested_at,
       CASE WHEN t.dropped_off_at >= t.picked_up_at
            THEN CAST(trunc((epoch_us(t.dropped_off_at) - epoch_us(t.picked_up_at)) / 60000000) AS BIGINT)
       END AS trip_duration_minutes,
       coalesce(p.successful_payment_amount, 0)::{D38} AS successful_payment_amount,
       coalesce(p.successful_payment_fee, 0)::{D38} AS successful_payment_fee,
       coalesce(p.failed_payment_count, 0)::BIGINT AS failed_payment_count,
       coalesce(p.multiple_payment_attempts_flag, false) AS multiple_payment_attempts_flag,
       coalesce(p.duplicate_successful_payment_flag, false) AS duplicate_successful_payment_flag,
       CAST(coalesce(p.successful_payment_amount, 0) - coalesce(p.successful_payment_fee, 0) AS {D38}) AS net_revenue,
       (t.trip_status = 'completed') AND (coalesce(p.failed_payment_count, 0) > 0) AS failed_payment_on_completed_trip,
       t.surge_multiplier > 10 AS extreme_surge_flag
FROM stg_trips t LEFT JOIN int_payments p ON t.trip_id = p.trip_id
"""

_INT_DRIVERS_BODY = """
SELECT d.*, coalesce(c.n, 0)::BIGINT AS driver_lifetime_trips
FROM stg_drivers d LEFT JOIN (
  SELECT driver_id, count(*) AS n FROM int_trips
  WHERE trip_status = 'completed' AND driver_id IS NOT NULL GROUP BY driver_id) c
ON d.driver_id = c.driver_id
"""

_INT_RIDERS_BODY = f"""
SELECT r.rider_id, r.referral_code, r.signup_date,
       coalesce(v.s, 0)::{D38} AS rider_lifetime_value
FROM stg_riders r LEFT JOIN (
  SELECT rider_id, sum(net_revenue) AS s FROM int_trips
  WHERE trip_status = 'completed' AND rider_id IS NOT NULL GROUP BY rider_id) v
ON r.rider_id = v.rider_id
"""

#: Calendar columns of the days ``d`` that ``{days}`` selects.
CALENDAR_SQL = """
SELECT CAST(strftime(d, '%Y%m%d') AS BIGINT) AS date_key, d AS date,
       CAST(year(d) AS BIGINT) AS year, CAST(quarter(d) AS BIGINT) AS quarter,
       CAST(month(d) AS BIGINT) AS month, strftime(d, '%B') AS month_name,
       CAST(weekofyear(d) AS BIGINT) AS week_of_year, CAST(day(d) AS BIGINT) AS day_of_month,
       CAST(dayofweek(d) + 1 AS BIGINT) AS day_of_week, strftime(d, '%A') AS day_name,
       dayofweek(d) IN (0, 6) AS is_weekend
FROM ({days})
"""

_DIM_DATE_BODY = CALENDAR_SQL.format(
    days="SELECT CAST(unnest(generate_series(DATE '2021-01-01', DATE '2030-12-31', INTERVAL 1 DAY)) AS DATE) AS d"
)

_FCT_TRIPS_BODY = """
SELECT trip_id, rider_id, driver_id, city_id,
       CASE WHEN requested_at IS NULL THEN NULL ELSE
         CAST(strftime(requested_at AT TIME ZONE 'UTC', '%Y%m%d') AS BIGINT) END AS date_key,
       vehicle_id, trip_status, payment_method, actual_fare_amount, estimated_fare_amount,
       successful_payment_amount, successful_payment_fee, net_revenue, surge_multiplier,
       trip_duration_minutes, corporate_trip_flag, failed_payment_count,
       multiple_payment_attempts_flag, duplicate_successful_payment_flag,
       failed_payment_on_completed_trip, extreme_surge_flag, requested_at, picked_up_at,
       dropped_off_at, created_at, updated_at
FROM int_trips
"""

# Model name -> (body, models it reads), in build order.
_MODEL_BODIES: dict[str, tuple[str, tuple[str, ...]]] = {
    "stg_cities": (STG_CITIES_SQL, ()),
    "stg_drivers": (STG_DRIVERS_SQL, ()),
    "stg_driver_status_events": (STG_DRIVER_STATUS_EVENTS_SQL, ()),
    "stg_riders": (STG_RIDERS_SQL, ()),
    "stg_trips": (STG_TRIPS_SQL, ()),
    "stg_payments": (STG_PAYMENTS_SQL, ()),
    "int_payments": (_INT_PAYMENTS_BODY, ("stg_payments",)),
    "int_trips": (_INT_TRIPS_BODY, ("stg_trips", "int_payments")),
    "int_drivers": (_INT_DRIVERS_BODY, ("stg_drivers", "int_trips")),
    "int_riders": (_INT_RIDERS_BODY, ("stg_riders", "int_trips")),
    "dim_city": ("SELECT city_id, city_name, country, launch_date FROM stg_cities", ("stg_cities",)),
    "dim_driver": (
        "SELECT driver_id, city_id, vehicle_id, driver_status, rating, onboarding_date, "
        "driver_lifetime_trips FROM int_drivers",
        ("int_drivers",),
    ),
    "dim_rider": ("SELECT * FROM int_riders", ("int_riders",)),
    "dim_date": (_DIM_DATE_BODY, ()),
    "fct_trips": (_FCT_TRIPS_BODY, ("int_trips",)),
}


def _closure(names) -> list[str]:
    needed: set[str] = set()

    def visit(n: str) -> None:
        if n in needed:
            return
        for dep in _MODEL_BODIES[n][1]:
            visit(dep)
        needed.add(n)

    for n in names:
        visit(n)
    return [n for n in _MODEL_BODIES if n in needed]


def with_models(body: str, *models: str) -> str:
    """``body`` preceded by the CTEs of the models it reads (and theirs)."""
    order = _closure(models)
    if not order:
        return body
    ctes = ",\n".join(f"{n} AS ({_MODEL_BODIES[n][0]})" for n in order)
    stripped = body.lstrip()
    if stripped[:5].upper() == "WITH ":
        return f"WITH {ctes},\n{stripped[5:]}"
    return f"WITH {ctes}\n{body}"


INT_PAYMENTS_SQL = with_models("SELECT * FROM int_payments", "int_payments")
INT_TRIPS_SQL = with_models("SELECT * FROM int_trips", "int_trips")
INT_DRIVERS_SQL = with_models("SELECT * FROM int_drivers", "int_drivers")
INT_RIDERS_SQL = with_models("SELECT * FROM int_riders", "int_riders")
DIM_CITY_SQL = with_models("SELECT * FROM dim_city", "dim_city")
DIM_DRIVER_SQL = with_models("SELECT * FROM dim_driver", "dim_driver")
DIM_RIDER_SQL = with_models("SELECT * FROM dim_rider", "dim_rider")
DIM_DATE_SQL = _DIM_DATE_BODY
FCT_TRIPS_SQL = with_models("SELECT * FROM fct_trips", "fct_trips")
