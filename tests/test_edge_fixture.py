"""A hand-worked set of raw rows covering the tricky cases, with the
expected results worked out by hand. All rows are made up for the test."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from farebox.operators.quality import freshness
from farebox.plans.checks import check_suite
from farebox.plans.models import Models
from farebox.sources.raw import LOAD_TIME

D = dt.date(2024, 3, 1)


def t(hms: str) -> dt.datetime:
    h, m, s = (int(x) for x in hms.split(":"))
    return dt.datetime(2024, 3, 1, h, m, s)


TRIPS = "trip_id long, rider_id long, driver_id long, city_id long, vehicle_id string, status string, payment_method string, actual_fare decimal(12,2), estimated_fare decimal(12,2), surge_multiplier decimal(6,2), is_corporate boolean, requested_at timestamp, pickup_at timestamp, dropoff_at timestamp, created_at timestamp, updated_at timestamp, _airbyte_extracted_at timestamp"
PAYMENTS = "payment_id long, trip_id long, amount decimal(38,9), fee decimal(38,9), currency string, payment_status string, payment_provider string, created_at timestamp, _airbyte_extracted_at timestamp"


def _trip(tid, rider, driver, status, surge, pickup, dropoff, updated, extracted):
    s = None if surge is None else Decimal(surge)
    return (tid, rider, driver, 1, "AB-1", status, "card", Decimal("10.00"), Decimal("9.00"), s, False,
            t("09:00:00"), pickup and t(pickup), dropoff and t(dropoff), t("09:00:00"), t(updated), t(extracted))


def _pay(pid, tid, amount, fee, status, created, extracted):
    return (pid, tid, None if amount is None else Decimal(amount), None if fee is None else Decimal(fee),
            "GBP", status, "stripe", t(created), t(extracted))


@pytest.fixture(scope="module")
def edge(spark):
    trips = spark.createDataFrame([
        _trip(1, 10, 20, "requested", "1.0", None, None, "10:00:00", "13:00:00"),
        _trip(1, 10, 20, " Completed ", "1.0", "10:00:50", "10:20:10", "10:21:00", "12:00:00"),
        _trip(2, 10, 20, "completed", "10.0", "11:00:00", "11:00:00", "11:01:00", "12:00:00"),
        _trip(3, 11, 21, "CANCELLED", "10.01", None, None, "11:30:00", "12:00:00"),
        _trip(4, 11, 20, "completed", None, "11:10:00", "11:05:00", "11:11:00", "12:00:00"),
        _trip(5, 12, 99, None, "1.0", "11:00:00", "11:00:59", "11:02:00", "12:00:00"),
        _trip(None, 10, 20, "completed", "1.0", None, None, "11:00:00", "12:00:00"),
    ], TRIPS)
    payments = spark.createDataFrame([
        _pay(100, 1, "20.00", "0.50", "FAILED", "10:21:00", "12:00:00"),
        _pay(101, 1, "20.00", "0.50", "failed", "10:22:00", "12:00:00"),
        _pay(101, 1, "20.00", "0.50", " Success", "10:22:00", "13:00:00"),
        _pay(102, 2, "15.00", None, "success", "11:01:00", "12:00:00"),
        _pay(103, 2, "15.000000004", "0.40", "success", "11:02:00", "12:00:00"),
        _pay(104, 3, "5.00", "0.10", "success", "11:31:00", "12:00:00"),
        _pay(105, 5, "8.00", "0.20", "failed", "11:03:00", "12:00:00"),
        _pay(106, 77, "9.00", "0.30", "success", "11:04:00", "12:00:00"),
        _pay(107, None, "1.00", "0.00", "pending", "11:05:00", "12:00:00"),
    ], PAYMENTS)
    cities = spark.createDataFrame([(1, "gb", "London", D, t("08:00:00"))], "city_id long, country string, city_name string, launch_date date, _airbyte_extracted_at timestamp")
    drivers = spark.createDataFrame(
        [(d, 1, "AB-1", "active", Decimal("4.50"), D, t("08:00:00"), t("08:00:00"), t("08:00:00")) for d in (20, 21)],
        "driver_id long, city_id long, vehicle_id string, driver_status string, rating decimal(3,2), onboarding_date date, created_at timestamp, updated_at timestamp, _airbyte_extracted_at timestamp",
    )
    riders = spark.createDataFrame(
        [(r, "gb", "REF", D, t("08:00:00"), t("08:00:00")) for r in (10, 11, 12)],
        "rider_id long, country string, referral_code string, signup_date date, created_at timestamp, _airbyte_extracted_at timestamp",
    )
    events = spark.createDataFrame([(1, 20, "online", t("09:00:00"), t("09:30:00"))],
                                   "event_id long, driver_id long, status string, event_timestamp timestamp, _airbyte_extracted_at timestamp")
    raw = {"trips_raw": trips, "payments_raw": payments, "cities_raw": cities, "drivers_raw": drivers,
           "riders_raw": riders, "driver_status_events_raw": events}
    return Models(spark, raw=raw)


def test_fact_rows(edge):
    got = {r.trip_id: r for r in edge.fct_trips.collect()}
    assert set(got) == {1, 2, 3, 4, 5}
    expect = {
        1: (19, Decimal("19.5"), 1, True, False, True, False),
        2: (0, Decimal("29.600000004"), 0, True, True, False, False),
        3: (None, Decimal("4.9"), 0, False, False, False, True),
        4: (None, Decimal("0"), 0, False, False, False, None),
        5: (0, Decimal("0"), 1, False, False, None, False),
    }
    for tid, e in expect.items():
        r = got[tid]
        assert (r.trip_duration_minutes, r.net_revenue, r.failed_payment_count, r.multiple_payment_attempts_flag,
                r.duplicate_successful_payment_flag, r.failed_payment_on_completed_trip, r.extreme_surge_flag) == e, tid
    assert got[1].trip_status == "completed"
    assert got[1].date_key == 20240301


def test_other_models(edge):
    ids = sorted((r.trip_id is None, r.trip_id) for r in edge.int_payments.collect())
    assert ids == [(False, 1), (False, 2), (False, 3), (False, 5), (False, 77), (True, None)]
    trips = {r.driver_id: r.driver_lifetime_trips for r in edge.dim_driver.collect()}
    assert trips == {20: 3, 21: 0}
    value = {r.rider_id: r.rider_lifetime_value for r in edge.dim_rider.collect()}
    assert value == {10: Decimal("49.100000004"), 11: Decimal("0"), 12: Decimal("0")}


def test_fourteen_checks_fail_once_each(edge):
    tables = {n: edge.raw[n] for n in ["trips_raw", "payments_raw"]}
    for n in ["stg_cities", "stg_drivers", "stg_driver_status_events", "stg_riders", "stg_trips", "stg_payments",
              "int_payments", "int_trips", "int_drivers", "int_riders", "dim_city", "dim_driver", "dim_rider",
              "dim_date", "fct_trips"]:
        tables[n] = edge.table(n)
    rows = check_suite(tables).collect()
    assert len(rows) == 85
    failed = {(r.check_name, r.table_name, r.column_name): r.failures for r in rows if r.status == "fail"}
    assert failed == {
        ("not_null", "trips_raw", "trip_id"): 1,
        ("not_null", "stg_trips", "trip_status"): 1,
        ("not_null", "stg_payments", "trip_id"): 1,
        ("not_null", "int_payments", "trip_id"): 1,
        ("not_null", "int_trips", "failed_payment_on_completed_trip"): 1,
        ("not_null", "int_trips", "extreme_surge_flag"): 1,
        ("unique", "trips_raw", "trip_id"): 1,
        ("unique", "payments_raw", "payment_id"): 1,
        ("accepted_values", "stg_payments", "payment_status"): 1,
        ("relationships", "stg_trips", "driver_id"): 1,
        ("relationships", "int_trips", "driver_id"): 1,
        ("relationships", "fct_trips", "driver_id"): 1,
        ("relationships", "stg_payments", "trip_id"): 1,
        ("relationships", "int_payments", "trip_id"): 1,
    }


@pytest.mark.parametrize(
    "as_of, status",
    [("14:00:00", "pass"), ("14:00:01", "warn"), ("15:00:00", "warn"), ("15:00:01", "error")],
)
def test_freshness_limits(edge, as_of, status):
    row = freshness({"trips_raw": edge.raw["trips_raw"]}, LOAD_TIME, t(as_of)).first()
    assert row.status == status


def test_empty_source_is_an_error(spark, edge):
    empty = edge.raw["trips_raw"].limit(0)
    assert freshness({"trips_raw": empty}, LOAD_TIME, t("14:00:00")).first().status == "error"


def test_calendar(edge):
    d = edge.dim_date
    assert d.count() == 3652
    assert d.where("is_weekend").count() == 1044
    r = d.where(F.col("date") == F.lit(dt.date(2021, 1, 1))).first()
    assert (r.date_key, r.year, r.week_of_year, r.day_of_week, r.day_name, r.month_name) == (
        20210101, 2021, 53, 6, "Friday", "January"
    )
