"""Reference SQL (DuckDB) for the reports on delays, corrections, bookings,
churn, converted revenue and copies of raw rows."""

from __future__ import annotations

from farebox.plans.report_sql import DRIVER_SCD2_HISTORY_SQL, _day, _month
from farebox.plans.sql import D38, _latest, _trim, with_models
from farebox.sources.raw import LOAD_TIME, RAW_TABLES

_MINUTES = "(epoch_us({b}) - epoch_us({a})) / 6e7"
_DAY_US = 86_400_000_000

PAYMENT_SETTLEMENT_DELAY_SQL = with_models(f"""
SELECT payment_provider, payment_method, CAST(count(*) AS BIGINT) AS trips, avg(delay) AS mean_minutes,
       quantile_disc(delay, 0.5) AS median_minutes, quantile_disc(delay, 0.9) AS p90_minutes
FROM (SELECT p.payment_provider, t.payment_method, {_MINUTES.format(a='t.dropped_off_at', b='p.created_at')} AS delay
      FROM stg_trips t JOIN (SELECT *, row_number() OVER (PARTITION BY trip_id ORDER BY created_at, payment_id) AS k
                             FROM stg_payments WHERE payment_status = 'success' AND created_at IS NOT NULL) p
      ON t.trip_id = p.trip_id AND p.k = 1 WHERE t.dropped_off_at IS NOT NULL)
GROUP BY 1, 2
""", "stg_trips", "stg_payments")

RIDER_WAIT_TIMES_SQL = with_models(f"""
SELECT city_id, CAST(hour(requested_at AT TIME ZONE 'UTC') AS INTEGER) AS hour_of_day, CAST(count(*) AS BIGINT) AS trips,
       quantile_disc({_MINUTES.format(a='requested_at', b='picked_up_at')}, 0.5) AS median_wait_minutes,
       quantile_disc({_MINUTES.format(a='requested_at', b='picked_up_at')}, 0.9) AS p90_wait_minutes
FROM fct_trips WHERE picked_up_at >= requested_at GROUP BY 1, 2
""", "fct_trips")

DOUBLE_BOOKED_DRIVERS_SQL = with_models(f"""
WITH runs AS (SELECT trip_id, driver_id, picked_up_at AS a, dropped_off_at AS b FROM stg_trips
              WHERE driver_id IS NOT NULL AND dropped_off_at > picked_up_at),
points AS (SELECT driver_id, a AS t FROM runs UNION SELECT driver_id, b FROM runs),
pieces AS (SELECT driver_id, t, lead(t) OVER (PARTITION BY driver_id ORDER BY t) AS u FROM points),
busy AS (SELECT p.driver_id, p.t, p.u, count(*) AS n FROM pieces p JOIN runs r
         ON r.driver_id = p.driver_id AND r.a <= p.t AND r.b > p.t GROUP BY ALL HAVING count(*) >= 2),
parts AS (SELECT *, sum(gap) OVER (PARTITION BY driver_id ORDER BY t) AS period FROM (
          SELECT *, CASE WHEN lag(u) OVER (PARTITION BY driver_id ORDER BY t) = t THEN 0 ELSE 1 END AS gap FROM busy)),
periods AS (SELECT driver_id, min(t) AS s, max(u) AS e, max(n) AS most FROM parts GROUP BY driver_id, period)
SELECT driver_id, s AS overlap_start, e AS overlap_end,
       CAST((SELECT count(*) FROM runs r WHERE r.driver_id = p.driver_id AND r.a < p.e AND r.b > p.s) AS BIGINT) AS trips,
       CAST(most AS BIGINT) AS max_parallel_trips, {_MINUTES.format(a='s', b='e')} AS overlap_minutes
FROM periods p
""", "stg_trips")

RIDER_CHURN_CANDIDATES_SQL = with_models(f"""
WITH trips AS (SELECT rider_id, requested_at, epoch_us(requested_at) - lag(epoch_us(requested_at))
                      OVER (PARTITION BY rider_id ORDER BY requested_at) AS gap
               FROM fct_trips WHERE trip_status = 'completed' AND requested_at <= TIMESTAMPTZ '2026-07-01 00:00:00+00'),
riders AS (SELECT rider_id, count(*) AS n, max(requested_at) AS last_at, quantile_disc(gap, 0.5) AS usual FROM trips GROUP BY rider_id),
away AS (SELECT *, epoch_us(TIMESTAMPTZ '2026-07-01 00:00:00+00') - epoch_us(last_at) AS us FROM riders WHERE n >= 3)
SELECT r.rider_id, r.rider_lifetime_value, CAST(a.n AS BIGINT) AS completed_trips, a.last_at AS last_trip_at,
       CAST(a.us // {_DAY_US} AS BIGINT) AS days_since_last_trip, a.usual / {_DAY_US}.0::DOUBLE AS usual_gap_days
FROM dim_rider r JOIN away a ON r.rider_id = a.rider_id WHERE a.us > 2 * a.usual
""", "fct_trips", "dim_rider")

REVENUE_IN_REPORTING_CURRENCY_SQL = with_models(f"""
WITH rates AS (SELECT upper({_trim('currency')}) AS currency, rate_date, rate_to_gbp AS rate, row_number() OVER (
                      PARTITION BY upper({_trim('currency')}), rate_date ORDER BY {LOAD_TIME} DESC, rate_to_gbp DESC) AS k
               FROM fx_rates WHERE currency IS NOT NULL AND rate_date IS NOT NULL AND rate_to_gbp IS NOT NULL),
paid AS (SELECT t.city_id, {_month('t.requested_at')} AS month,
                coalesce(p.payment_amount, 0) - coalesce(p.payment_fee, 0) AS net,
                CASE WHEN p.currency = 'GBP' THEN 1 ELSE (
                    SELECT arg_max(r.rate, r.rate_date) FROM rates r
                    WHERE r.k = 1 AND r.currency = p.currency AND r.rate_date <= {_day('p.created_at')}) END AS rate
         FROM stg_payments p JOIN stg_trips t ON t.trip_id = p.trip_id WHERE p.payment_status = 'success')
SELECT city_id, month, CAST(coalesce(sum(CAST(net AS DECIMAL(18,2)) * CAST(rate AS DECIMAL(12,7))), 0) AS {D38}) AS net_revenue_gbp,
       CAST(count(*) FILTER (WHERE rate IS NULL) AS BIGINT) AS unconverted_payments
FROM paid GROUP BY 1, 2
""", "stg_trips", "stg_payments")


UNRECORDED_DRIVING_SQL = with_models(f"""
WITH events AS (SELECT *, lead(event_timestamp) OVER (PARTITION BY driver_id ORDER BY event_timestamp, event_id) AS until
                FROM stg_driver_status_events WHERE driver_id IS NOT NULL AND event_timestamp IS NOT NULL AND driver_status IS NOT NULL),
reported AS (SELECT driver_id, event_timestamp AS a, until AS b FROM events WHERE driver_status IN ('on_trip', 'on trip')
             AND until > event_timestamp AND epoch_us(until) - epoch_us(event_timestamp) <= 7200000000),
recorded AS (SELECT driver_id, picked_up_at AS a, dropped_off_at AS b FROM stg_trips WHERE dropped_off_at > picked_up_at),
points AS (SELECT driver_id, unnest([a, b]) AS t FROM reported UNION SELECT driver_id, unnest([a, b]) FROM recorded),
pieces AS (SELECT driver_id, t, lead(t) OVER (PARTITION BY driver_id ORDER BY t) AS u FROM points),
bare AS (SELECT p.* FROM pieces p SEMI JOIN reported r ON r.driver_id = p.driver_id AND r.a <= p.t AND r.b > p.t),
kept AS (SELECT b.* FROM bare b ANTI JOIN recorded r ON r.driver_id = b.driver_id AND r.a <= b.t AND r.b > b.t),
parts AS (SELECT *, sum(gap) OVER (PARTITION BY driver_id ORDER BY t) AS period FROM (
          SELECT *, CASE WHEN lag(u) OVER (PARTITION BY driver_id ORDER BY t) = t THEN 0 ELSE 1 END AS gap FROM kept))
SELECT driver_id, min(t) AS period_start, max(u) AS period_end, {_MINUTES.format(a='min(t)', b='max(u)')} AS minutes
FROM parts GROUP BY driver_id, period
""", "stg_driver_status_events", "stg_trips")

SUSPENDED_DRIVER_TRIPS_SQL = with_models(f"""
WITH history AS ({DRIVER_SCD2_HISTORY_SQL}),
runs AS (SELECT *, sum(new) OVER (PARTITION BY driver_id ORDER BY valid_from) AS run FROM (
         SELECT *, CASE WHEN lag(driver_status) OVER (PARTITION BY driver_id ORDER BY valid_from) = driver_status THEN 0 ELSE 1 END AS new FROM history)),
since AS (SELECT *, min(valid_from) OVER (PARTITION BY driver_id, run) AS status_since FROM runs)
SELECT t.trip_id, t.driver_id, t.picked_up_at, t.trip_status, s.driver_status, s.status_since
FROM stg_trips t JOIN since s ON s.driver_id = t.driver_id AND s.valid_from <= t.picked_up_at
     AND (s.valid_to > t.picked_up_at OR s.valid_to IS NULL)
WHERE s.driver_status IN ('suspended', 'inactive')
""", "stg_trips")

#: Looks at all of a rider's, driver's or city's trips for each trip: only for few rows.
TRIP_HISTORY_FEATURES_SQL = with_models(f"""
WITH trips AS (SELECT *, epoch_us(requested_at) AS t FROM stg_trips WHERE requested_at IS NOT NULL),
riders AS (SELECT t.trip_id, count(*) FILTER (WHERE o.trip_status = 'completed' AND o.dropped_off_at < t.requested_at) AS done,
                  max(epoch_us(o.dropped_off_at)) FILTER (WHERE o.trip_status = 'completed' AND o.dropped_off_at < t.requested_at) AS last,
                  count(*) FILTER (WHERE o.trip_status = 'cancelled' AND o.updated_at < t.requested_at) AS cancelled
           FROM trips t JOIN stg_trips o ON o.rider_id = t.rider_id AND o.trip_id <> t.trip_id GROUP BY 1),
drivers AS (SELECT t.trip_id, count(*) AS n FROM trips t JOIN stg_trips o ON o.driver_id = t.driver_id AND o.trip_id <> t.trip_id
            WHERE o.trip_status = 'completed' AND epoch_us(o.dropped_off_at) >= t.t - 7 * {_DAY_US} AND epoch_us(o.dropped_off_at) < t.t GROUP BY 1),
cities AS (SELECT t.trip_id, count(*) AS n FROM trips t JOIN trips o ON o.city_id = t.city_id AND o.trip_id <> t.trip_id
           WHERE o.t >= t.t - 3600000000 AND o.t < t.t GROUP BY 1)
SELECT t.trip_id, t.requested_at, CASE WHEN t.rider_id IS NOT NULL THEN coalesce(r.done, 0) END AS rider_completed_trips,
       (t.t - r.last) / {_DAY_US}.0::DOUBLE AS rider_days_since_dropoff,
       CASE WHEN t.rider_id IS NOT NULL THEN coalesce(r.cancelled, 0) END AS rider_cancelled_trips,
       CASE WHEN t.driver_id IS NOT NULL THEN coalesce(d.n, 0) END AS driver_completed_trips_7d,
       CASE WHEN t.city_id IS NOT NULL THEN coalesce(c.n, 0) END AS city_requests_1h
FROM trips t LEFT JOIN riders r USING (trip_id) LEFT JOIN drivers d USING (trip_id) LEFT JOIN cities c USING (trip_id)
""", "stg_trips")


def _known_then(table: str, key: str, order: str) -> str:
    """Newest version of each key known at the first report of each day in ``days``."""
    newest = _latest("known", f"{key}, day", order, ties=table)
    return f"""(WITH known AS (SELECT r.*, d.day FROM {table} r, days d
                WHERE r.{LOAD_TIME} < CAST(d.day + 2 AS TIMESTAMP) AT TIME ZONE 'UTC') SELECT * FROM {newest})"""


#: Builds both tables as of every single day: only for few rows.
REVENUE_RESTATEMENT_SQL = with_models(f"""
WITH days AS (SELECT DISTINCT {_day('requested_at')} AS day FROM trips_raw WHERE requested_at IS NOT NULL),
trips_then AS {_known_then('trips_raw', 'trip_id', f'updated_at DESC NULLS LAST, {LOAD_TIME} DESC')},
payments_then AS {_known_then('payments_raw', 'payment_id', f'created_at DESC NULLS LAST, {LOAD_TIME} DESC')},
paid_then AS (SELECT trip_id, day, sum(coalesce(amount, 0) - coalesce(fee, 0)) AS net FROM payments_then
              WHERE lower({_trim('payment_status')}) = 'success' GROUP BY 1, 2),
reports AS (SELECT t.city_id, t.day, 1 AS first, coalesce(p.net, 0) AS net FROM trips_then t
            LEFT JOIN paid_then p ON p.trip_id = t.trip_id AND p.day = t.day WHERE {_day('t.requested_at')} = t.day
            UNION ALL SELECT city_id, {_day('requested_at')}, 0, net_revenue FROM fct_trips WHERE requested_at IS NOT NULL)
SELECT city_id, day AS request_date, CAST(count(*) FILTER (WHERE first = 1) AS BIGINT) AS first_trips,
       CAST(coalesce(sum(net) FILTER (WHERE first = 1), 0) AS {D38}) AS first_net_revenue,
       CAST(count(*) FILTER (WHERE first = 0) AS BIGINT) AS current_trips,
       CAST(coalesce(sum(net) FILTER (WHERE first = 0), 0) AS {D38}) AS current_net_revenue,
       CAST(coalesce(sum(net) FILTER (WHERE first = 0), 0) - coalesce(sum(net) FILTER (WHERE first = 1), 0) AS {D38}) AS restated_revenue
FROM reports GROUP BY 1, 2
""", "fct_trips")

COMPACT_RAW_TABLES_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS table_name, CAST(count(*) AS BIGINT) AS rows_before,
    CAST((SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE ({LOAD_TIME}) FROM {name})) AS BIGINT) AS rows_after,
    CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE ({LOAD_TIME}) FROM {name})) AS BIGINT) AS rows_removed
    FROM {name}"""
    for name in RAW_TABLES
)
