"""Reference SQL (DuckDB) for the revenue, rider, driver, payment and
history reports. Calendar parts are taken in UTC."""

from __future__ import annotations

from farebox.plans.sql import D38, _trim, with_models

_U = "AT TIME ZONE 'UTC'"


def _month(ts: str) -> str:
    return f"CAST(year({ts} {_U}) * 100 + month({ts} {_U}) AS BIGINT)"


def _midx(ts: str) -> str:
    return f"(year({ts} {_U}) * 12 + month({ts} {_U}))"


def _day(ts: str) -> str:
    return f"CAST({ts} {_U} AS DATE)"


def _secs(a: str, b: str) -> str:
    """b - a in seconds."""
    return f"((epoch_us({b}) - epoch_us({a})) / 1e6)"


DAILY_CITY_REVENUE_SQL = with_models(f"""
SELECT city_id, date_key, CAST(count(*) AS BIGINT) AS trips,
       CAST(count(*) FILTER (WHERE trip_status = 'completed') AS BIGINT) AS completed_trips,
       CAST(count(*) FILTER (WHERE trip_status = 'cancelled') AS BIGINT) AS cancelled_trips,
       CAST(coalesce(sum(CASE WHEN trip_status = 'completed' THEN coalesce(actual_fare_amount, 0) ELSE 0 END), 0) AS {D38}) AS gross_fare,
       CAST(coalesce(sum(net_revenue), 0) AS {D38}) AS net_revenue
FROM fct_trips GROUP BY city_id, date_key
""", "fct_trips")

MONTHLY_COUNTRY_REVENUE_SQL = with_models(f"""
SELECT c.country, {_month('f.requested_at')} AS month, CAST(count(*) AS BIGINT) AS completed_trips,
       CAST(count(DISTINCT f.rider_id) AS BIGINT) AS active_riders,
       CAST(sum(f.net_revenue) AS {D38}) AS net_revenue
FROM fct_trips f LEFT JOIN dim_city c ON f.city_id = c.city_id
WHERE f.trip_status = 'completed' GROUP BY 1, 2
""", "fct_trips", "dim_city")

CITY_TRIP_KPIS_SQL = with_models("""
SELECT city_id, CAST(count(*) AS BIGINT) AS trips,
       CAST(count(*) FILTER (WHERE trip_status = 'completed') AS BIGINT) AS completed_trips,
       CAST(count(*) FILTER (WHERE trip_status = 'cancelled') AS BIGINT) AS cancelled_trips,
       count(*) FILTER (WHERE trip_status = 'completed') / count(*) AS completion_rate,
       avg(trip_duration_minutes) FILTER (WHERE trip_status = 'completed') AS avg_duration_minutes,
       CAST(avg(net_revenue) FILTER (WHERE trip_status = 'completed') AS DOUBLE) AS avg_net_revenue
FROM fct_trips GROUP BY city_id
""", "fct_trips")

HOURLY_DEMAND_PROFILE_SQL = with_models(f"""
SELECT CAST(dayofweek(requested_at {_U}) + 1 AS INTEGER) AS day_of_week,
       CAST(hour(requested_at {_U}) AS INTEGER) AS hour_of_day, CAST(count(*) AS BIGINT) AS trips,
       CAST(count(*) FILTER (WHERE trip_status = 'completed') AS BIGINT) AS completed_trips,
       count(*) FILTER (WHERE trip_status = 'cancelled') / count(*) AS cancellation_rate,
       CAST(avg(surge_multiplier) AS DOUBLE) AS avg_surge
FROM fct_trips WHERE requested_at IS NOT NULL GROUP BY 1, 2
""", "fct_trips")

FARE_ESTIMATE_ACCURACY_SQL = with_models("""
SELECT city_id, CAST(count(*) AS BIGINT) AS trips,
       CAST(avg(abs(actual_fare_amount - estimated_fare_amount)) AS DOUBLE) AS mean_abs_error,
       avg(CAST(actual_fare_amount AS DOUBLE) / CAST(estimated_fare_amount AS DOUBLE)) AS mean_ratio,
       count(*) FILTER (WHERE abs(actual_fare_amount - estimated_fare_amount) <= 0.1 * estimated_fare_amount) / count(*) AS within_10pct_share
FROM fct_trips
WHERE trip_status = 'completed' AND actual_fare_amount IS NOT NULL AND estimated_fare_amount IS NOT NULL
  AND estimated_fare_amount > 0
GROUP BY city_id
""", "fct_trips")

SURGE_BY_CITY_HOUR_SQL = with_models(f"""
SELECT city_id, CAST(hour(requested_at {_U}) AS INTEGER) AS hour_of_day, CAST(count(*) AS BIGINT) AS trips,
       CAST(count(*) FILTER (WHERE surge_multiplier > 1) AS BIGINT) AS surged_trips,
       CAST(count(*) FILTER (WHERE surge_multiplier > 10) AS BIGINT) AS extreme_trips,
       CAST(count(*) FILTER (WHERE surge_multiplier IS NULL) AS BIGINT) AS null_surge_trips,
       CAST(max(surge_multiplier) AS {D38}) AS max_surge, CAST(avg(surge_multiplier) AS DOUBLE) AS avg_surge
FROM fct_trips WHERE requested_at IS NOT NULL GROUP BY 1, 2
""", "fct_trips")

PAYMENT_METHOD_MIX_SQL = with_models(f"""
SELECT city_id, payment_method, trips, completed_trips, net_revenue,
       trips / sum(trips) OVER (PARTITION BY city_id) AS share_of_city_trips
FROM (SELECT city_id, payment_method, CAST(count(*) AS BIGINT) AS trips,
             CAST(count(*) FILTER (WHERE trip_status = 'completed') AS BIGINT) AS completed_trips,
             CAST(sum(net_revenue) AS {D38}) AS net_revenue
      FROM fct_trips GROUP BY city_id, payment_method)
""", "fct_trips")

CORPORATE_TRIP_SHARE_SQL = with_models(f"""
SELECT CASE WHEN requested_at IS NULL THEN NULL ELSE {_month('requested_at')} END AS month,
       CAST(count(*) AS BIGINT) AS trips,
       CAST(count(*) FILTER (WHERE corporate_trip_flag) AS BIGINT) AS corporate_trips,
       CAST(count(*) FILTER (WHERE corporate_trip_flag IS NULL) AS BIGINT) AS unknown_flag_trips,
       CAST(coalesce(sum(net_revenue) FILTER (WHERE corporate_trip_flag), 0) AS {D38}) AS corporate_net_revenue,
       count(*) FILTER (WHERE corporate_trip_flag) / count(*) AS corporate_share
FROM fct_trips GROUP BY 1
""", "fct_trips")

_COMPLETED_DATED = "trip_status = 'completed' AND city_id IS NOT NULL AND requested_at IS NOT NULL"

ROLLING_7DAY_CITY_REVENUE_SQL = with_models(f"""
SELECT city_id, date, day_trips, day_net_revenue,
       CAST(sum(day_net_revenue) OVER (PARTITION BY city_id ORDER BY date RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW) AS {D38}) AS rolling_7day_net_revenue
FROM (SELECT city_id, {_day('requested_at')} AS date, CAST(count(*) AS BIGINT) AS day_trips,
             CAST(sum(net_revenue) AS {D38}) AS day_net_revenue
      FROM fct_trips WHERE {_COMPLETED_DATED} GROUP BY 1, 2)
""", "fct_trips")

MONTH_OVER_MONTH_CITY_GROWTH_SQL = with_models(f"""
WITH m AS (
  SELECT city_id, {_midx('requested_at')} AS midx, CAST(count(*) AS BIGINT) AS completed_trips,
         CAST(sum(net_revenue) AS {D38}) AS net_revenue
  FROM fct_trips WHERE {_COMPLETED_DATED} GROUP BY 1, 2)
SELECT a.city_id, CAST((a.midx - 1) // 12 * 100 + ((a.midx - 1) % 12) + 1 AS BIGINT) AS month,
       a.completed_trips, a.net_revenue,
       CAST(coalesce(b.completed_trips, 0) AS BIGINT) AS prev_completed_trips,
       CAST(coalesce(b.net_revenue, 0) AS {D38}) AS prev_net_revenue,
       CASE WHEN coalesce(b.completed_trips, 0) = 0 THEN NULL
            ELSE a.completed_trips / b.completed_trips - 1 END AS trip_growth
FROM m a LEFT JOIN m b ON a.city_id = b.city_id AND b.midx = a.midx - 1
""", "fct_trips")

WEEKEND_WEEKDAY_REVENUE_SQL = with_models(f"""
SELECT f.city_id, d.is_weekend, CAST(count(DISTINCT f.date_key) AS BIGINT) AS days,
       CAST(count(*) AS BIGINT) AS completed_trips, CAST(sum(f.net_revenue) AS {D38}) AS net_revenue,
       CAST(sum(f.net_revenue) AS DOUBLE) / count(DISTINCT f.date_key) AS avg_daily_net_revenue
FROM fct_trips f JOIN dim_date d ON f.date_key = d.date_key
WHERE f.trip_status = 'completed' GROUP BY 1, 2
""", "fct_trips", "dim_date")

TRIPS_STAR_WIDE_SQL = with_models("""
SELECT f.trip_id, f.trip_status, f.net_revenue, d.date AS calendar_date, d.is_weekend, c.city_name,
       c.country, dr.driver_status, dr.rating, r.signup_date, r.rider_lifetime_value
FROM fct_trips f
LEFT JOIN dim_date d ON f.date_key = d.date_key
LEFT JOIN dim_city c ON f.city_id = c.city_id
LEFT JOIN dim_driver dr ON f.driver_id = dr.driver_id
LEFT JOIN dim_rider r ON f.rider_id = r.rider_id
""", "fct_trips", "dim_date", "dim_city", "dim_driver", "dim_rider")

SURGE_REVENUE_UPLIFT_SQL = with_models(f"""
SELECT city_id, {_month('requested_at')} AS month, CAST(count(*) AS BIGINT) AS surged_trips,
       CAST(sum(actual_fare_amount) AS {D38}) AS surged_fare,
       sum(CAST(actual_fare_amount AS DOUBLE) - CAST(actual_fare_amount AS DOUBLE) / CAST(surge_multiplier AS DOUBLE)) AS uplift
FROM fct_trips
WHERE trip_status = 'completed' AND surge_multiplier > 1 AND actual_fare_amount IS NOT NULL AND requested_at IS NOT NULL
GROUP BY 1, 2
""", "fct_trips")

REVENUE_BY_CURRENCY_SQL = with_models(f"""
SELECT t.city_id, p.currency, CAST(count(*) AS BIGINT) AS successful_payments,
       CAST(sum(coalesce(p.payment_amount, 0)) AS {D38}) AS amount,
       CAST(sum(coalesce(p.payment_fee, 0)) AS {D38}) AS fee,
       CAST(sum(coalesce(p.payment_amount, 0)) - sum(coalesce(p.payment_fee, 0)) AS {D38}) AS net
FROM stg_payments p LEFT JOIN stg_trips t ON p.trip_id = t.trip_id
WHERE p.payment_status = 'success' GROUP BY 1, 2
""", "stg_payments", "stg_trips")

CITY_LAUNCH_RAMP_SQL = with_models(f"""
SELECT f.city_id, CAST(floor(({_day('f.requested_at')} - c.launch_date) / 7) AS INTEGER) AS weeks_since_launch,
       CAST(count(*) AS BIGINT) AS completed_trips, CAST(count(DISTINCT f.rider_id) AS BIGINT) AS active_riders,
       CAST(sum(f.net_revenue) AS {D38}) AS net_revenue
FROM fct_trips f JOIN dim_city c ON f.city_id = c.city_id
WHERE c.launch_date IS NOT NULL AND f.trip_status = 'completed' AND f.requested_at IS NOT NULL
GROUP BY 1, 2
""", "fct_trips", "dim_city")

TRIP_STATUS_FUNNEL_SQL = with_models(f"""
WITH r AS (
  SELECT CAST(trip_id AS BIGINT) AS trip_id, lower({_trim('status')}) AS s FROM trips_raw WHERE trip_id IS NOT NULL),
t AS (
  SELECT trip_id, bool_or(coalesce(s = 'requested', false)) rq, bool_or(coalesce(s = 'accepted', false)) ac,
         bool_or(coalesce(s = 'in_progress', false)) ip, bool_or(coalesce(s = 'completed', false)) co,
         bool_or(coalesce(s = 'cancelled', false)) ca, bool_or(coalesce(s = 'no_show', false)) ns
  FROM r GROUP BY trip_id)
SELECT st.city_id, CAST(count(*) AS BIGINT) AS trips,
       CAST(count(*) FILTER (WHERE rq) AS BIGINT) AS reached_requested,
       CAST(count(*) FILTER (WHERE ac) AS BIGINT) AS reached_accepted,
       CAST(count(*) FILTER (WHERE ip) AS BIGINT) AS reached_in_progress,
       CAST(count(*) FILTER (WHERE co) AS BIGINT) AS reached_completed,
       CAST(count(*) FILTER (WHERE ca) AS BIGINT) AS reached_cancelled,
       CAST(count(*) FILTER (WHERE ns) AS BIGINT) AS reached_no_show
FROM t LEFT JOIN stg_trips st ON t.trip_id = st.trip_id GROUP BY st.city_id
""", "stg_trips")

STUCK_TRIPS_SQL = with_models(f"""
SELECT trip_id, trip_status, city_id, driver_id, requested_at,
       {_secs('requested_at', "TIMESTAMPTZ '2026-07-01 00:00:00+00'")} / 3600 AS hours_open
FROM stg_trips
WHERE trip_status IN ('requested', 'accepted', 'in_progress') AND requested_at IS NOT NULL
  AND {_secs('requested_at', "TIMESTAMPTZ '2026-07-01 00:00:00+00'")} > 86400
""", "stg_trips")

TOP_RIDERS_BY_VALUE_SQL = with_models("""
SELECT CAST(rank AS INTEGER) AS rank, rider_id, rider_lifetime_value, signup_date FROM (
  SELECT *, row_number() OVER (ORDER BY rider_lifetime_value DESC, rider_id ASC) AS rank FROM dim_rider)
WHERE rank <= 100
""", "dim_rider")

RIDER_SIGNUP_COHORTS_SQL = with_models(f"""
WITH r AS (SELECT rider_id, year(signup_date) * 12 + month(signup_date) AS smidx,
                  CAST(year(signup_date) * 100 + month(signup_date) AS BIGINT) AS cohort_month
           FROM dim_rider WHERE signup_date IS NOT NULL),
s AS (SELECT cohort_month, CAST(count(*) AS BIGINT) AS cohort_size FROM r GROUP BY 1)
SELECT a.cohort_month, a.months_since_signup, s.cohort_size, a.active_riders, a.completed_trips, a.net_revenue
FROM (SELECT r.cohort_month, CAST({_midx('f.requested_at')} - r.smidx AS INTEGER) AS months_since_signup,
             CAST(count(DISTINCT f.rider_id) AS BIGINT) AS active_riders, CAST(count(*) AS BIGINT) AS completed_trips,
             CAST(sum(f.net_revenue) AS {D38}) AS net_revenue
      FROM fct_trips f JOIN r ON f.rider_id = r.rider_id
      WHERE f.trip_status = 'completed' AND f.requested_at IS NOT NULL GROUP BY 1, 2) a
JOIN s ON a.cohort_month = s.cohort_month
""", "fct_trips", "dim_rider")

RIDER_RETENTION_COHORTS_SQL = with_models(f"""
WITH a AS (SELECT DISTINCT rider_id, {_midx('requested_at')} AS midx FROM fct_trips
           WHERE trip_status = 'completed' AND rider_id IS NOT NULL AND requested_at IS NOT NULL),
c AS (SELECT rider_id, min(midx) AS cm FROM a GROUP BY rider_id),
s AS (SELECT cm, count(*) AS n FROM c GROUP BY cm)
SELECT CAST((c.cm - 1) // 12 * 100 + ((c.cm - 1) % 12) + 1 AS BIGINT) AS cohort_month,
       CAST(a.midx - c.cm AS INTEGER) AS month_offset, CAST(s.n AS BIGINT) AS cohort_size,
       CAST(count(*) AS BIGINT) AS active_riders, count(*) / s.n AS retention_rate
FROM a JOIN c ON a.rider_id = c.rider_id JOIN s ON c.cm = s.cm
GROUP BY c.cm, a.midx - c.cm, s.n
""", "fct_trips")

RIDER_RFM_SEGMENTS_SQL = with_models(f"""
WITH b AS (
  SELECT rider_id, CAST(DATE '2026-07-01' - max({_day('requested_at')}) AS INTEGER) AS recency_days,
         CAST(count(*) AS BIGINT) AS frequency, CAST(sum(net_revenue) AS {D38}) AS monetary
  FROM fct_trips WHERE trip_status = 'completed' AND rider_id IS NOT NULL AND requested_at IS NOT NULL
  GROUP BY rider_id),
p AS (
  SELECT *, row_number() OVER (ORDER BY recency_days DESC, rider_id) AS pr,
            row_number() OVER (ORDER BY frequency, rider_id) AS pf,
            row_number() OVER (ORDER BY monetary, rider_id) AS pm,
            count(*) OVER () AS n
  FROM b)
SELECT rider_id, recency_days, frequency, monetary,
       CAST(1 + floor(5 * (pr - 1) / n) AS INTEGER) AS r_score,
       CAST(1 + floor(5 * (pf - 1) / n) AS INTEGER) AS f_score,
       CAST(1 + floor(5 * (pm - 1) / n) AS INTEGER) AS m_score,
       CAST(CAST(1 + floor(5 * (pr - 1) / n) AS INTEGER) AS VARCHAR) || CAST(CAST(1 + floor(5 * (pf - 1) / n) AS INTEGER) AS VARCHAR)
         || CAST(CAST(1 + floor(5 * (pm - 1) / n) AS INTEGER) AS VARCHAR) AS rfm_segment
FROM p
""", "fct_trips")

RIDER_FIRST_LAST_TRIP_SQL = with_models("""
SELECT rider_id, min(requested_at) AS first_requested_at, max(requested_at) AS last_requested_at,
       CAST(count(*) AS BIGINT) AS trips, CAST(count(*) FILTER (WHERE trip_status = 'completed') AS BIGINT) AS completed_trips,
       CAST(count(DISTINCT city_id) AS BIGINT) AS distinct_cities, CAST(count(DISTINCT driver_id) AS BIGINT) AS distinct_drivers
FROM fct_trips WHERE rider_id IS NOT NULL GROUP BY rider_id
""", "fct_trips")

REFERRAL_EFFECT_SQL = with_models(f"""
SELECT referral_code IS NOT NULL AND referral_code <> '' AS has_referral, CAST(count(*) AS BIGINT) AS riders,
       CAST(count(*) FILTER (WHERE rider_lifetime_value > 0) AS BIGINT) AS paying_riders,
       CAST(sum(rider_lifetime_value) AS {D38}) AS total_value,
       CAST(sum(rider_lifetime_value) AS DOUBLE) / count(*) AS avg_value
FROM dim_rider GROUP BY 1
""", "dim_rider")

DRIVER_RIDER_REPEAT_PAIRS_SQL = with_models(f"""
SELECT rider_id, driver_id, CAST(count(*) AS BIGINT) AS trips, min(requested_at) AS first_requested_at,
       max(requested_at) AS last_requested_at, CAST(sum(net_revenue) AS {D38}) AS net_revenue,
       CAST(count(*) FILTER (WHERE duplicate_successful_payment_flag) AS BIGINT) AS double_charged_trips
FROM fct_trips WHERE trip_status = 'completed' AND rider_id IS NOT NULL AND driver_id IS NOT NULL
GROUP BY rider_id, driver_id HAVING count(*) >= 5
""", "fct_trips")

PAYMENT_RELIABILITY_BY_PROVIDER_SQL = with_models(f"""
SELECT payment_provider, CASE WHEN created_at IS NULL THEN NULL ELSE {_month('created_at')} END AS month,
       CAST(count(*) AS BIGINT) AS attempts,
       CAST(count(*) FILTER (WHERE payment_status = 'success') AS BIGINT) AS successes,
       CAST(count(*) FILTER (WHERE payment_status = 'failed') AS BIGINT) AS failures,
       CAST(count(*) - count(*) FILTER (WHERE payment_status = 'success') - count(*) FILTER (WHERE payment_status = 'failed') AS BIGINT) AS other_status,
       CASE WHEN count(*) FILTER (WHERE payment_status IN ('success', 'failed')) = 0 THEN NULL
            ELSE count(*) FILTER (WHERE payment_status = 'success') / count(*) FILTER (WHERE payment_status IN ('success', 'failed')) END AS success_rate
FROM stg_payments GROUP BY 1, 2
""", "stg_payments")

DOUBLE_CHARGE_EXPOSURE_SQL = with_models(f"""
WITH s AS (SELECT * FROM stg_payments WHERE payment_status = 'success' AND trip_id IS NOT NULL),
t AS (SELECT trip_id, sum(coalesce(payment_amount, 0)) AS charged, max(coalesce(payment_amount, 0)) AS largest
      FROM s GROUP BY trip_id HAVING count(*) >= 2),
f AS (SELECT trip_id, created_at, currency FROM (
        SELECT *, row_number() OVER (PARTITION BY trip_id ORDER BY created_at ASC NULLS LAST, payment_id ASC) AS rn FROM s)
      WHERE rn = 1)
SELECT CASE WHEN f.created_at IS NULL THEN NULL ELSE {_month('f.created_at')} END AS month, f.currency,
       CAST(count(*) AS BIGINT) AS double_charged_trips, CAST(sum(t.charged) AS {D38}) AS charged_amount,
       CAST(sum(t.charged - t.largest) AS {D38}) AS excess_amount
FROM t JOIN f ON t.trip_id = f.trip_id GROUP BY 1, 2
""", "stg_payments")

PAYMENT_RETRY_RECOVERY_SQL = with_models(f"""
WITH p AS (SELECT * FROM stg_payments WHERE trip_id IS NOT NULL AND created_at IS NOT NULL),
f AS (SELECT trip_id, CAST(count(*) AS BIGINT) AS failed_attempts, min(created_at) AS first_failure_at
      FROM p WHERE payment_status = 'failed' GROUP BY trip_id),
r AS (SELECT f.trip_id, min(p.created_at) AS rec FROM f JOIN p ON f.trip_id = p.trip_id
      WHERE p.payment_status = 'success' AND p.created_at >= f.first_failure_at GROUP BY f.trip_id)
SELECT f.trip_id, f.failed_attempts, f.first_failure_at, r.rec IS NOT NULL AS recovered,
       {_secs('f.first_failure_at', 'r.rec')} / 60 AS minutes_to_recovery
FROM f LEFT JOIN r ON f.trip_id = r.trip_id
""", "stg_payments")

DRIVER_DAILY_EARNINGS_SQL = with_models(f"""
SELECT driver_id, date_key, CAST(count(*) AS BIGINT) AS completed_trips,
       CAST(sum(coalesce(actual_fare_amount, 0)) AS {D38}) AS gross_fare, CAST(sum(net_revenue) AS {D38}) AS net_revenue,
       CAST(coalesce(sum(trip_duration_minutes), 0) AS BIGINT) AS driven_minutes
FROM fct_trips WHERE trip_status = 'completed' AND driver_id IS NOT NULL GROUP BY 1, 2
""", "fct_trips")

TOP_DRIVERS_BY_CITY_SQL = with_models(f"""
SELECT city_id, CAST(rank AS INTEGER) AS rank, driver_id, completed_trips, net_revenue FROM (
  SELECT *, row_number() OVER (PARTITION BY city_id ORDER BY completed_trips DESC, driver_id) AS rank FROM (
    SELECT city_id, driver_id, CAST(count(*) AS BIGINT) AS completed_trips, CAST(sum(net_revenue) AS {D38}) AS net_revenue
    FROM fct_trips WHERE trip_status = 'completed' AND city_id IS NOT NULL AND driver_id IS NOT NULL GROUP BY 1, 2))
WHERE rank <= 10
""", "fct_trips")

DRIVER_CHURN_CANDIDATES_SQL = with_models(f"""
WITH l AS (SELECT driver_id, max(requested_at) AS last_trip_at FROM fct_trips
           WHERE trip_status = 'completed' AND driver_id IS NOT NULL GROUP BY driver_id)
SELECT d.driver_id, d.city_id, d.driver_lifetime_trips, l.last_trip_at,
       CAST(trunc({_secs('l.last_trip_at', "TIMESTAMPTZ '2026-07-01 00:00:00+00'")} / 86400) AS BIGINT) AS days_since_last_trip
FROM dim_driver d LEFT JOIN l ON d.driver_id = l.driver_id
WHERE d.driver_status = 'active'
  AND (l.last_trip_at IS NULL OR {_secs('l.last_trip_at', "TIMESTAMPTZ '2026-07-01 00:00:00+00'")} > 2592000)
""", "fct_trips", "dim_driver")

DRIVER_RATING_BANDS_SQL = with_models("""
SELECT CAST(floor(rating * 2) / 2 AS DOUBLE) AS band_low, CAST(count(*) AS BIGINT) AS drivers,
       CAST(count(*) FILTER (WHERE driver_status = 'active') AS BIGINT) AS active_drivers,
       CAST(sum(driver_lifetime_trips) AS BIGINT) AS lifetime_trips,
       sum(driver_lifetime_trips) / count(*) AS avg_lifetime_trips
FROM dim_driver GROUP BY 1
""", "dim_driver")

_EVENTS = "(SELECT * FROM stg_driver_status_events WHERE driver_id IS NOT NULL AND event_timestamp IS NOT NULL AND driver_status IS NOT NULL)"

DRIVER_CURRENT_STATUS_SQL = with_models(f"""
SELECT driver_id, driver_status, event_timestamp AS status_since FROM (
  SELECT *, row_number() OVER (PARTITION BY driver_id ORDER BY event_timestamp DESC, event_id DESC) AS rn FROM {_EVENTS})
WHERE rn = 1
""", "stg_driver_status_events")

DRIVER_STATUS_TRANSITIONS_SQL = with_models(f"""
SELECT prev AS from_status, driver_status AS to_status, CAST(count(*) AS BIGINT) AS transitions,
       CAST(count(DISTINCT driver_id) AS BIGINT) AS drivers
FROM (SELECT *, lag(driver_status) OVER (PARTITION BY driver_id ORDER BY event_timestamp, event_id) AS prev,
             row_number() OVER (PARTITION BY driver_id ORDER BY event_timestamp, event_id) AS rn FROM {_EVENTS})
WHERE rn > 1 GROUP BY 1, 2
""", "stg_driver_status_events")

HOURLY_ACTIVE_DRIVERS_SQL = with_models(f"""
SELECT date_trunc('hour', event_timestamp {_U}) {_U.replace('AT TIME ZONE', 'AT TIME ZONE')} AS hour_start,
       CAST(count(*) AS BIGINT) AS events,
       CAST(count(DISTINCT driver_id) FILTER (WHERE driver_status <> 'offline') AS BIGINT) AS active_drivers
FROM {_EVENTS} GROUP BY 1
""", "stg_driver_status_events")

_SESSIONS = f"""
WITH e AS (
  SELECT *, lag(driver_status) OVER w AS ps, lag(event_timestamp) OVER w AS pt,
         row_number() OVER w AS rn
  FROM {_EVENTS} WINDOW w AS (PARTITION BY driver_id ORDER BY event_timestamp, event_id)),
f AS (
  SELECT *, CASE WHEN driver_status <> 'offline' AND (rn = 1 OR ps = 'offline' OR {_secs('pt', 'event_timestamp')} > 7200)
                 THEN 1 ELSE 0 END AS st,
            driver_status = 'offline' AND rn > 1 AND ps <> 'offline' AND {_secs('pt', 'event_timestamp')} <= 7200 AS cl
  FROM e),
g AS (SELECT *, sum(st) OVER (PARTITION BY driver_id ORDER BY event_timestamp, event_id ROWS UNBOUNDED PRECEDING) AS sn FROM f),
s AS (
  SELECT driver_id, sn, min(event_timestamp) FILTER (WHERE driver_status <> 'offline') AS session_start,
         max(event_timestamp) FILTER (WHERE driver_status <> 'offline') AS last_on,
         max(event_timestamp) FILTER (WHERE cl) AS closed_at,
         count(*) FILTER (WHERE driver_status <> 'offline') AS events,
         count(*) FILTER (WHERE driver_status = 'on_trip') AS trip_events
  FROM g WHERE driver_status <> 'offline' OR cl GROUP BY driver_id, sn),
sessions AS (
  SELECT driver_id, session_start, coalesce(closed_at, last_on) AS session_end, CAST(events AS BIGINT) AS events,
         CAST(trip_events AS BIGINT) AS trip_events, closed_at IS NOT NULL AS ended_by_offline,
         {_secs('session_start', 'coalesce(closed_at, last_on)')} / 60 AS session_minutes
  FROM s WHERE events > 0)
"""

DRIVER_ONLINE_SESSIONS_SQL = with_models(_SESSIONS + "SELECT * FROM sessions", "stg_driver_status_events")

_DAILY = f"""
, days AS (
  SELECT driver_id, session_start, session_end,
         CAST(unnest(generate_series({_day('session_start')}, {_day('session_end')}, INTERVAL 1 DAY)) AS DATE) AS date
  FROM sessions),
daily AS (
  SELECT driver_id, date,
         sum(greatest(0, (epoch_us(least(session_end, CAST(date + 1 AS TIMESTAMP) AT TIME ZONE 'UTC'))
                          - epoch_us(greatest(session_start, CAST(date AS TIMESTAMP) AT TIME ZONE 'UTC'))) / 6e7)) AS online_minutes,
         CAST(count(*) AS BIGINT) AS sessions
  FROM days GROUP BY driver_id, date)
"""

DRIVER_DAILY_ONLINE_MINUTES_SQL = with_models(_SESSIONS + _DAILY + "SELECT * FROM daily", "stg_driver_status_events")

DRIVER_UTILIZATION_SQL = with_models(_SESSIONS + _DAILY + f"""
, tm AS (SELECT driver_id, {_day('picked_up_at')} AS date, CAST(coalesce(sum(trip_duration_minutes), 0) AS BIGINT) AS trip_minutes
         FROM fct_trips WHERE trip_status = 'completed' AND driver_id IS NOT NULL AND picked_up_at IS NOT NULL GROUP BY 1, 2)
SELECT coalesce(d.driver_id, t.driver_id) AS driver_id, coalesce(d.date, t.date) AS date,
       coalesce(d.online_minutes, 0.0) AS online_minutes, coalesce(t.trip_minutes, 0) AS trip_minutes,
       CASE WHEN coalesce(d.online_minutes, 0.0) = 0 THEN NULL ELSE coalesce(t.trip_minutes, 0) / d.online_minutes END AS utilization
FROM daily d FULL JOIN tm t ON d.driver_id = t.driver_id AND d.date = t.date
""", "stg_driver_status_events", "fct_trips")

TRIP_DRIVER_STATUS_AT_REQUEST_SQL = with_models(f"""
WITH t AS (SELECT trip_id, driver_id, requested_at FROM stg_trips WHERE driver_id IS NOT NULL AND requested_at IS NOT NULL),
m AS (
  SELECT t.trip_id, e.driver_status, e.event_timestamp,
         row_number() OVER (PARTITION BY t.trip_id ORDER BY e.event_timestamp DESC, e.event_id DESC) AS rn
  FROM t JOIN {_EVENTS} e ON e.driver_id = t.driver_id AND e.event_timestamp <= t.requested_at)
SELECT t.trip_id, t.driver_id, t.requested_at, m.driver_status AS status_at_request, m.event_timestamp AS status_since,
       {_secs('m.event_timestamp', 't.requested_at')} AS seconds_since_status
FROM t LEFT JOIN (SELECT * FROM m WHERE rn = 1) m ON t.trip_id = m.trip_id
""", "stg_trips", "stg_driver_status_events")

TRIP_CHANGELOG_SQL = f"""
WITH v AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY trip_id, updated_at ORDER BY _airbyte_extracted_at DESC, rider_id DESC NULLS LAST, driver_id DESC NULLS LAST, city_id DESC NULLS LAST, vehicle_id DESC NULLS LAST, status DESC NULLS LAST, payment_method DESC NULLS LAST, actual_fare DESC NULLS LAST, estimated_fare DESC NULLS LAST, surge_multiplier DESC NULLS LAST, is_corporate DESC NULLS LAST, requested_at DESC NULLS LAST, pickup_at DESC NULLS LAST, dropoff_at DESC NULLS LAST, created_at DESC NULLS LAST) AS rn
    FROM trips_raw WHERE trip_id IS NOT NULL AND updated_at IS NOT NULL) WHERE rn = 1)
SELECT CAST(trip_id AS BIGINT) AS trip_id,
       CAST(row_number() OVER (PARTITION BY trip_id ORDER BY updated_at) AS INTEGER) AS version_no,
       updated_at, lower({_trim('status')}) AS trip_status,
       lag(lower({_trim('status')})) OVER (PARTITION BY trip_id ORDER BY updated_at) AS previous_status,
       CAST(actual_fare AS {D38}) AS actual_fare_amount, _airbyte_extracted_at AS extracted_at
FROM v
"""

DRIVER_SCD2_HISTORY_SQL = f"""
WITH v AS (
  SELECT CAST(driver_id AS BIGINT) AS driver_id, updated_at, CAST(city_id AS BIGINT) AS city_id,
         {_trim('vehicle_id')} AS vehicle_id, lower({_trim('driver_status')}) AS driver_status,
         CAST(rating AS {D38}) AS rating FROM (
    SELECT *, row_number() OVER (PARTITION BY driver_id, updated_at ORDER BY _airbyte_extracted_at DESC, city_id DESC NULLS LAST, vehicle_id DESC NULLS LAST, driver_status DESC NULLS LAST, rating DESC NULLS LAST, onboarding_date DESC NULLS LAST, created_at DESC NULLS LAST) AS rn
    FROM drivers_raw WHERE driver_id IS NOT NULL AND updated_at IS NOT NULL) WHERE rn = 1),
w AS (
  SELECT *, lag(updated_at) OVER o AS pu,
         lag(city_id) OVER o AS pc, lag(vehicle_id) OVER o AS pv, lag(driver_status) OVER o AS ps, lag(rating) OVER o AS pr
  FROM v WINDOW o AS (PARTITION BY driver_id ORDER BY updated_at)),
p AS (
  SELECT * FROM w WHERE pu IS NULL OR pc IS DISTINCT FROM city_id OR pv IS DISTINCT FROM vehicle_id
                     OR ps IS DISTINCT FROM driver_status OR pr IS DISTINCT FROM rating)
SELECT driver_id, updated_at AS valid_from, lead(updated_at) OVER (PARTITION BY driver_id ORDER BY updated_at) AS valid_to,
       lead(updated_at) OVER (PARTITION BY driver_id ORDER BY updated_at) IS NULL AS is_current,
       city_id, vehicle_id, driver_status, rating
FROM p
"""

DRIVER_SUPPLY_DEMAND_GAP_SQL = with_models(f"""
WITH present AS (
  SELECT DISTINCT driver_id, date_trunc('hour', event_timestamp {_U}) {_U} AS hour_start
  FROM {_EVENTS} WHERE driver_status <> 'offline'),
supply AS (
  SELECT d.city_id, p.hour_start, CAST(count(*) AS BIGINT) AS active_drivers
  FROM present p JOIN dim_driver d ON p.driver_id = d.driver_id WHERE d.city_id IS NOT NULL GROUP BY 1, 2),
demand AS (
  SELECT city_id, date_trunc('hour', requested_at {_U}) {_U} AS hour_start, CAST(count(*) AS BIGINT) AS requests,
         CAST(count(*) FILTER (WHERE trip_status = 'completed') AS BIGINT) AS completed_trips
  FROM fct_trips WHERE requested_at IS NOT NULL AND city_id IS NOT NULL GROUP BY 1, 2)
SELECT coalesce(a.city_id, b.city_id) AS city_id, coalesce(a.hour_start, b.hour_start) AS hour_start,
       coalesce(a.requests, 0) AS requests, coalesce(a.completed_trips, 0) AS completed_trips,
       coalesce(b.active_drivers, 0) AS active_drivers,
       CASE WHEN coalesce(b.active_drivers, 0) > 0 THEN coalesce(a.requests, 0) / b.active_drivers END AS requests_per_driver
FROM demand a FULL JOIN supply b ON a.city_id = b.city_id AND a.hour_start = b.hour_start
""", "fct_trips", "stg_driver_status_events", "dim_driver")
