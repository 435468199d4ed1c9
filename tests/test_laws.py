"""Laws the build must keep, and the shape of the physical plans."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from farebox.plans.build import build_marts
from farebox.plans.history import driver_scd2_history, driver_versions, merge_driver_versions, scd2_from_versions
from farebox.plans.models import Models
from farebox.sources.catalog import land_into
from farebox.sources.raw import LOAD_TIME, RawTables
from tests.oracle import normalize, spark_rows


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_newest_version_uses_window_group_limit(spark, sf001):
    plan = _plan(Models(spark, sf001).stg_trips)
    assert "WindowGroupLimit" in plan


def test_fact_plan_is_jvm_only_and_pushes_key_filters(spark, sf001):
    fct = Models(spark, sf001).fct_trips
    plan = _plan(fct)
    assert "Python" not in plan and "ArrowEval" not in plan
    assert "IsNotNull(trip_id)" in plan and "IsNotNull(payment_id)" in plan
    # Two windows (trips, payments) and one aggregate: three shuffles, the
    # join reuses the trip-id partitioning of both sides.
    assert plan.count("Exchange hashpartitioning") == 3, plan


def test_fact_has_one_row_per_raw_trip_id(spark, sf001):
    m = Models(spark, sf001)
    ids = m.raw["trips_raw"].where(F.col("trip_id").isNotNull()).select("trip_id").distinct().count()
    assert m.fct_trips.count() == ids


def test_loading_a_batch_twice_changes_nothing(spark, sf001):
    raw = RawTables(spark, sf001)
    doubled = {n: raw[n].unionByName(raw[n]) for n in ["trips_raw", "payments_raw", "drivers_raw", "riders_raw", "cities_raw", "driver_status_events_raw"]}
    once = Models(spark, sf001)
    twice = Models(spark, raw=doubled)
    for name in ["fct_trips", "dim_driver", "dim_rider", "dim_city"]:
        assert normalize(spark_rows(once.table(name))) == normalize(spark_rows(twice.table(name))), name


def test_missing_raw_column_fails_and_extra_is_ignored(spark, sf001):
    raw = RawTables(spark, sf001)
    broken = dict(raw.all())
    broken["trips_raw"] = raw["trips_raw"].drop("updated_at")
    with pytest.raises(ValueError, match="updated_at"):
        Models(spark, raw=broken).stg_trips
    extra = dict(raw.all())
    extra["trips_raw"] = raw["trips_raw"].withColumn("surplus", F.lit(1))
    assert Models(spark, raw=extra).stg_trips.columns == Models(spark, sf001).stg_trips.columns


def test_lifetime_totals_add_up_with_clean_references(spark, sf001):
    m = Models(spark, sf001)
    done = m.fct_trips.where("trip_status = 'completed'")
    with_driver = done.join(m.dim_driver.select("driver_id"), "driver_id", "left_semi").count()
    assert m.dim_driver.agg(F.sum("driver_lifetime_trips")).first()[0] == with_driver
    value = done.join(m.dim_rider.select("rider_id"), "rider_id", "left_semi").agg(F.sum("net_revenue")).first()[0]
    assert m.dim_rider.agg(F.sum("rider_lifetime_value")).first()[0] == value


def test_rebuild_writes_identical_marts_and_trims_namespace(spark, sf001):
    target = tempfile.mkdtemp(prefix="farebox-test-marts-")
    first = {r.mart_name: r.row_count for r in build_marts(Models(spark, sf001), target, namespace=" marts_x ").collect()}
    snap = {n: normalize(spark_rows(spark.table(f"marts_x.{n}"))) for n in first}
    assert os.path.isdir(os.path.join(target, "marts_x", "fct_trips"))
    second = {r.mart_name: r.row_count for r in build_marts(Models(spark, sf001), target, namespace=" marts_x ").collect()}
    assert first == second
    for n in first:
        assert normalize(spark_rows(spark.table(f"marts_x.{n}"))) == snap[n], n
    assert set(first) == {"dim_city", "dim_driver", "dim_rider", "dim_date", "fct_trips"}
    assert first["dim_date"] == 3652
    assert spark.table("marts_x.fct_trips").count() == first["fct_trips"]
    elsewhere = tempfile.mkdtemp(prefix="farebox-test-marts-")
    build_marts(Models(spark, sf001), elsewhere, namespace="marts_x").collect()
    assert elsewhere in spark.table("marts_x.fct_trips").inputFiles()[0]
    assert os.listdir(os.path.join(target, "marts_x", "fct_trips"))
    assert spark.table("stg_trips").count() == Models(spark, sf001).stg_trips.count()


def test_landing_appends_once_and_empty_extract_changes_nothing(spark, sf001):
    import datetime as dt

    trips = RawTables(spark, sf001)["trips_raw"]
    raw_path = os.path.join(tempfile.mkdtemp(prefix="farebox-test-land-"), "trips_raw")
    trips.write.parquet(os.path.join(raw_path, "initial"))
    n = trips.count()
    extract = trips.limit(10).drop(LOAD_TIME)
    when = dt.datetime(2026, 7, 15)
    after = land_into(spark, raw_path, extract, when)
    assert after.count() == n + 10
    assert after.where(F.col(LOAD_TIME) == F.lit(when)).count() == 10
    again = land_into(spark, raw_path, extract, when)  # rerun after a stop
    assert again.count() == n + 10
    empty = land_into(spark, raw_path, extract.limit(0), dt.datetime(2026, 7, 16))
    assert empty.count() == n + 10
    with pytest.raises(ValueError):
        land_into(spark, raw_path, extract.drop("status"), dt.datetime(2026, 7, 17))


def test_driver_history_merge_equals_full_history(spark, sf01):
    raw = RawTables(spark, sf01)["drivers_raw"]
    cut = raw.agg(F.percentile_approx(F.unix_micros(LOAD_TIME), 0.5)).first()[0]
    early = raw.where(F.unix_micros(LOAD_TIME) <= cut)
    late = raw.where(F.unix_micros(LOAD_TIME) > cut)
    merged = scd2_from_versions(merge_driver_versions(driver_versions(early), late))
    assert normalize(spark_rows(merged)) == normalize(spark_rows(driver_scd2_history(raw)))
