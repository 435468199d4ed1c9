"""Reports on delays, corrections, bookings, churn, rates, demand and copies:
against reference SQL, and on rows worked out by hand."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from farebox.plans import bookings, compaction, currency, delays, demand, planning_sql as ref, restatement, riders, trip_features
from farebox.session import checkpoint_root
from tests.oracle import assert_same, duck

CASES = {
    "payment_settlement_delay": (delays.run_payment_settlement_delay, ref.PAYMENT_SETTLEMENT_DELAY_SQL),
    "rider_wait_times": (delays.run_rider_wait_times, ref.RIDER_WAIT_TIMES_SQL),
    "double_booked_drivers": (bookings.run_double_booked_drivers, ref.DOUBLE_BOOKED_DRIVERS_SQL),
    "rider_churn_candidates": (riders.run_rider_churn_candidates, ref.RIDER_CHURN_CANDIDATES_SQL),
    "revenue_in_reporting_currency": (currency.run_revenue_in_reporting_currency, ref.REVENUE_IN_REPORTING_CURRENCY_SQL),
    "revenue_restatement": (restatement.run_revenue_restatement, ref.REVENUE_RESTATEMENT_SQL),
    "unrecorded_driving": (bookings.run_unrecorded_driving, ref.UNRECORDED_DRIVING_SQL),
    "suspended_driver_trips": (bookings.run_suspended_driver_trips, ref.SUSPENDED_DRIVER_TRIPS_SQL),
    "trip_history_features": (trip_features.run_trip_history_features, ref.TRIP_HISTORY_FEATURES_SQL),
    "compact_raw_tables": (compaction.run_compact_raw_tables, ref.COMPACT_RAW_TABLES_SQL),
}


@pytest.mark.parametrize("name", list(CASES))
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_report_matches_reference_sql(spark, name, which, request):
    raw_dir = request.getfixturevalue(which)
    run, sql = CASES[name]
    assert_same(run(spark, raw_dir), duck(raw_dir), sql)


def at(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(f"2026-01-{text}")


def rows(spark, schema, *values):
    return spark.createDataFrame(values, schema)


def test_double_bookings_by_hand(spark):
    trips = rows(
        spark, "trip_id long, driver_id long, picked_up_at timestamp, dropped_off_at timestamp",
        # Two trips that only touch; no booking.
        (1, 1, at("01 10:00"), at("01 11:00")), (2, 1, at("01 11:00"), at("01 12:00")),
        # Over midnight and three days long, with shorter trips inside that follow each other without a gap.
        (3, 2, at("01 23:00"), at("04 01:00")), (4, 2, at("02 10:00"), at("02 11:00")), (5, 2, at("02 11:00"), at("02 12:30")),
        (6, 2, at("03 09:00"), at("03 09:30")), (7, 2, at("03 09:10"), at("03 09:20")),
        # No time on the road, dropped off before pickup, unknown driver.
        (8, 2, at("02 10:00"), at("02 10:00")), (9, 2, at("02 11:00"), at("02 10:00")), (10, None, at("02 10:00"), at("02 11:00")),
        (11, None, at("02 10:00"), at("02 11:00")), (12, 2, None, at("02 11:00")),
    )
    found = sorted(map(tuple, bookings.double_booked_drivers(trips).collect()))
    assert found == [
        (2, at("02 10:00"), at("02 12:30"), 3, 2, 150.0),
        (2, at("03 09:00"), at("03 09:30"), 3, 3, 30.0),
    ]


def test_settlement_by_hand(spark):
    trips = rows(spark, "trip_id long, payment_method string, dropped_off_at timestamp", *[(k, "card", at("01 10:00")) for k in range(1, 6)], (6, None, at("01 10:00")), (7, "card", None))
    paid = lambda k, trip, minute, status="success": (k, trip, status, "stripe", None if minute is None else at("01 10:00") + dt.timedelta(minutes=minute))
    payments = rows(
        spark, "payment_id long, trip_id long, payment_status string, payment_provider string, created_at timestamp",
        paid(1, 1, 1), paid(2, 1, 500), paid(3, 2, 2), paid(4, 3, -3), paid(5, 4, 40.5), paid(6, 5, 1, "failed"), paid(7, 6, 6), paid(8, 7, 1), paid(9, 5, None), paid(10, None, 3),
    )
    found = {r.payment_method: tuple(r)[2:] for r in delays.payment_settlement_delay(trips, payments).collect()}
    assert found == {"card": (4, pytest.approx(10.125), 1.0, 40.5), None: (1, 6.0, 6.0, 6.0)}


def test_churn_by_hand(spark):
    day = lambda d: dt.datetime(2026, 6, 1) + dt.timedelta(days=d)
    trips = rows(
        spark, "trip_id long, rider_id long, trip_status string, requested_at timestamp",
        # Gaps of 0, 1 and 9 days: usually 1. Away for 20 days.
        (1, 1, "completed", day(0)), (2, 1, "completed", day(0)), (3, 1, "completed", day(1)), (4, 1, "completed", day(10)),
        # Usual gap 10 days, away for exactly 20: not yet.
        (5, 2, "completed", day(-10)), (6, 2, "completed", day(0)), (7, 2, "completed", day(10)),
        # Two completed trips only; one of a rider unknown to the dimension; one after the date.
        (8, 3, "completed", day(0)), (9, 3, "cancelled", day(1)), (10, 3, "completed", day(2)), (11, 3, "completed", day(31)),
    )
    known = rows(spark, "rider_id long, rider_lifetime_value long", (1, 5), (2, 6), (3, 7))
    (row,) = riders.rider_churn_candidates(trips, known, as_of=dt.datetime(2026, 7, 1)).collect()
    assert tuple(row) == (1, 5, 4, day(10), 20, 1.0)


def test_rates_by_hand(spark):
    rates = rows(
        spark, "currency string, rate_date date, rate_to_gbp string, _airbyte_extracted_at timestamp",
        (" zar ", dt.date(2026, 1, 2), "0.04", at("03")), ("ZAR", dt.date(2026, 1, 2), "0.05", at("05")), ("ZAR", dt.date(2026, 1, 2), "0.06", at("04")),
        ("zar", dt.date(2026, 1, 5), "0.07", at("06")), ("EUR", dt.date(2026, 1, 7), "0.8", at("08")), ("EUR", None, "9", at("08")),
    ).withColumn("rate_to_gbp", F.col("rate_to_gbp").cast("decimal(12,7)"))
    calendar = {(r.currency, r.day.day): float(r.rate) for r in currency.rate_calendar(rates).collect()}
    assert calendar == {("ZAR", 2): 0.05, ("ZAR", 3): 0.05, ("ZAR", 4): 0.05, ("ZAR", 5): 0.07, ("ZAR", 6): 0.07, ("ZAR", 7): 0.07, ("EUR", 7): 0.8}
    money = rows(spark, "currency string, day date", *[(c, d and dt.date(2026, 1, d)) for c, d in [("ZAR", 1), ("ZAR", 4), ("ZAR", 30), ("ZAR", None), ("GBP", None), ("USD", 4), (None, 4)]])
    found = {(r.currency, r.day and r.day.day): r.rate and float(r.rate) for r in currency.converted(money, rates).collect()}
    assert found == {("ZAR", 1): None, ("ZAR", 4): 0.05, ("ZAR", 30): 0.07, ("ZAR", None): None, ("GBP", None): 1, ("USD", 4): None, (None, 4): None}


def test_compaction_changes_no_model(spark, sf001, tmp_path):
    from farebox.plans.models import STAGING_MODELS, Models
    from tests.oracle import normalize, spark_rows

    compaction.compact_raw_tables(spark, sf001, str(tmp_path), "compacted").collect()
    compacted = {name: spark.table(f"compacted.{name}") for name in compaction.RAW_TABLES}
    for name in STAGING_MODELS:
        after, before = (normalize(spark_rows(m.table(name))) for m in (Models(spark, raw=compacted), Models(spark, sf001)))
        assert after == before, name
    for table in compacted.values():
        assert compaction.without_copies(table).count() == table.count()


def test_demand_forecast_beats_repeating_four_weeks_ago(spark, sf01):
    from farebox.plans.models import Models

    stg = Models(spark, sf01).stg_trips.select("city_id", "requested_at").cache()
    forecast = demand.city_demand_forecast(stg)
    cities = stg.where("city_id is not null and requested_at >= '2025-01-01' and requested_at < '2026-04-01'").select("city_id").distinct()
    assert forecast.count() == 672 * cities.count()
    # Later trips have no influence.
    assert demand.city_demand_forecast(stg.where("requested_at < '2026-04-01'")).exceptAll(forecast).isEmpty()
    hourly = stg.groupBy("city_id", F.date_trunc("hour", "requested_at").alias("hour_start")).agg(F.count("*").alias("n"))
    before = hourly.select("city_id", (F.col("hour_start") + F.expr("interval 672 hours")).alias("hour_start"), F.col("n").alias("old"))
    both = forecast.join(hourly, ["city_id", "hour_start"], "left").join(before, ["city_id", "hour_start"], "left").fillna(0)
    error, naive, predicted, actual = both.agg(
        F.sqrt(F.avg(F.pow(F.col("predicted_trips") - F.col("n"), 2))), F.sqrt(F.avg(F.pow(F.col("old") - F.col("n"), 2))),
        F.sum("predicted_trips"), F.sum("n"),
    ).first()
    print(f"error {error:.4f}, repeating {naive:.4f}, ratio {error / naive:.3f}; total {predicted:.0f} for {actual}")
    assert error < 0.8 * naive
    assert predicted == pytest.approx(actual, rel=0.25)


def test_unrecorded_driving_by_hand(spark):
    events = rows(
        spark, "event_id long, driver_id long, driver_status string, event_timestamp timestamp",
        # On a trip from 10:00 to 11:30, told twice; a record covers 10:10 to 10:40 and another 10:30 to 10:50.
        (1, 1, "on_trip", at("01 10:00")), (2, 1, "on trip", at("01 11:00")), (3, 1, "online", at("01 11:30")),
        # Silent for over two hours; for exactly two hours; nothing after the last event.
        (4, 2, "on_trip", at("01 10:00")), (5, 2, "on_trip", at("01 12:01")), (6, 2, "on_trip", at("01 14:01")),
        (7, None, "on_trip", at("01 10:00")), (8, None, "online", at("01 10:30")),
    )
    trips = rows(
        spark, "trip_id long, driver_id long, picked_up_at timestamp, dropped_off_at timestamp",
        (1, 1, at("01 10:10"), at("01 10:40")), (2, 1, at("01 10:30"), at("01 10:50")), (3, 1, at("01 11:20"), at("01 11:10")), (4, 3, at("01 10:00"), at("01 11:00")),
    )
    assert sorted(map(tuple, bookings.unrecorded_driving(events, trips).collect())) == [
        (1, at("01 10:00"), at("01 10:10"), 10.0),
        (1, at("01 10:50"), at("01 11:30"), 40.0),
        (2, at("01 12:01"), at("01 14:01"), 120.0),
    ]


def test_suspended_trips_by_hand(spark):
    history = rows(
        spark, "driver_id long, valid_from timestamp, valid_to timestamp, driver_status string",
        # A new rating in the middle of a suspension doesn't restart it.
        (1, at("02"), at("05"), "active"), (1, at("05"), at("07"), "suspended"), (1, at("07"), at("09"), "suspended"), (1, at("09"), None, "inactive"),
    )
    trips = rows(
        spark, "trip_id long, driver_id long, picked_up_at timestamp, trip_status string",
        (1, 1, at("01"), "x"), (2, 1, at("04"), "x"), (3, 1, at("05"), "x"), (4, 1, at("08"), None), (5, 1, at("09"), "x"), (6, 2, at("05"), "x"), (7, None, at("05"), "x"),
    )
    found = sorted((r.trip_id, r.driver_status, r.status_since) for r in bookings.suspended_driver_trips(trips, history).collect())
    assert found == [(3, "suspended", at("05")), (4, "suspended", at("05")), (5, "inactive", at("09"))]


def test_trip_features_store_their_trips_once(spark, sf001):
    folders = lambda: {n for n in os.listdir(checkpoint_root(spark)) if n.startswith("stored-")}
    before = folders()
    trip_features.run_trip_history_features(spark, sf001)
    assert len(folders() - before) == 2  # trips, and each rider's rides in order
