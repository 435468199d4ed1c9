"""Operators against brute-force answers on small rows built here."""

import datetime as dt
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from farebox.functions.money import net_revenue
from farebox.functions.text import lower_trim, trim_ws, upper_trim
from farebox.functions.time import whole_minutes_between
from farebox.operators import quality
from farebox.operators.ordered import asof_lookup, previous_in_order, running_count
from farebox.operators.ranking import global_position
from farebox.streaming.changes import version_changes


def _events(spark, n=400, drivers=4, seed=1):
    # Made-up status events for the test: driver 0 is hot, some times repeat.
    rnd = random.Random(seed)
    base = dt.datetime(2025, 3, 1)
    rows = []
    for i in range(n):
        d = 0 if i % 3 else rnd.randrange(1, drivers)  # driver 0 is hot
        ts = base + dt.timedelta(minutes=rnd.randrange(0, 60 * 24 * 6))
        if i % 17 == 0 and rows:
            ts = rows[-1][2]  # equal timestamps, broken by id
        rows.append((i, d, ts, rnd.choice(["online", "on_trip", "offline"])))
    return spark.createDataFrame(rows, "event_id long, driver_id long, event_timestamp timestamp, driver_status string"), rows


def test_previous_in_order_matches_sorting(spark):
    df, rows = _events(spark)
    got = {
        r.event_id: (r.prev_event_id, r.prev_driver_status)
        for r in previous_in_order(df, "driver_id", "event_timestamp", "event_id", ["driver_status"], bucket="hour").collect()
    }
    want = {}
    for d in {r[1] for r in rows}:
        seq = sorted((r for r in rows if r[1] == d), key=lambda r: (r[2], r[0]))
        prev = None
        for r in seq:
            want[r[0]] = (prev[0], prev[3]) if prev else (None, None)
            prev = r
    assert got == want


def test_running_count_matches_cumulative_sum(spark):
    df, rows = _events(spark, seed=2)
    df = df.withColumn("flag", (F.col("driver_status") == "online").cast("int"))
    got = {r.event_id: r.n for r in running_count(df, "driver_id", "event_timestamp", "event_id", "flag", "n", bucket="hour").collect()}
    want = {}
    for d in {r[1] for r in rows}:
        total = 0
        for r in sorted((r for r in rows if r[1] == d), key=lambda r: (r[2], r[0])):
            total += r[3] == "online"
            want[r[0]] = total
    assert got == want


def test_asof_lookup_matches_scan(spark):
    events, rows = _events(spark, seed=3)
    rnd = random.Random(4)
    base = dt.datetime(2025, 3, 1)
    probes = [(1000 + i, rnd.randrange(0, 5), base + dt.timedelta(minutes=rnd.randrange(-60, 60 * 24 * 7))) for i in range(150)]
    probes.append((2000, 0, rows[5][2]))  # exactly at an event time: that event counts
    probes.append((2001, None, base))
    pdf = spark.createDataFrame(probes, "trip_id long, driver_id long, requested_at timestamp")
    got = {
        r.trip_id: (r.asof_event_id, r.asof_driver_status)
        for r in asof_lookup(pdf, events, "driver_id", "trip_id", "requested_at", "event_timestamp", "event_id", ["driver_status"], bucket="hour").collect()
    }
    for tid, d, t in probes:
        cands = [r for r in rows if r[1] == d and d is not None and r[2] <= t]
        best = max(cands, key=lambda r: (r[2], r[0])) if cands else None
        assert got[tid] == ((best[0], best[3]) if best else (None, None)), tid


def test_global_position_is_a_total_order(spark):
    rnd = random.Random(5)
    rows = [(i, rnd.randrange(0, 20)) for i in range(500)]
    df = spark.createDataFrame(rows, "id long, v long").repartition(7)
    got = {r.id: r.p for r in global_position(df, [F.col("v").desc(), F.col("id").asc()], "p").collect()}
    want = {r[0]: i + 1 for i, r in enumerate(sorted(rows, key=lambda r: (-r[1], r[0])))}
    assert got == want


def test_trim_strips_unicode_white_space_only_at_the_ends(spark):
    df = spark.createDataFrame(
        [("  Card\t",), ("  in  side ",), ("",), (" x　",), (None,)], "s string"
    )
    got = [tuple(r) for r in df.select(trim_ws("s"), lower_trim("s"), upper_trim("s")).collect()]
    assert got == [
        ("Card", "card", "CARD"), ("in  side", "in  side", "IN  SIDE"), ("", "", ""), ("x", "x", "X"), (None, None, None)
    ]


def test_net_revenue_keeps_nine_decimals(spark):
    df = spark.createDataFrame([(Decimal("1.000000001"), Decimal("0.000000002")), (None, Decimal("3")), (None, None)], "a decimal(38,9), f decimal(38,9)")
    out = df.select(net_revenue("a", "f").alias("n"))
    assert out.schema["n"].dataType.simpleString() == "decimal(38,9)"
    assert [r.n for r in out.collect()] == [Decimal("0.999999999"), Decimal("-3.000000000"), Decimal("0E-9")]


def test_whole_minutes_ignore_daylight_saving(spark):
    # The UK clocks went forward at 01:00 UTC on 2025-03-30: 60 real minutes.
    df = spark.createDataFrame(
        [(dt.datetime(2025, 3, 30, 0, 30), dt.datetime(2025, 3, 30, 1, 30)), (dt.datetime(2025, 1, 1, 0, 0, 59), dt.datetime(2025, 1, 1, 0, 1, 58))],
        "a timestamp, b timestamp",
    )
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Europe/London")
        got = [r.m for r in df.select(whole_minutes_between("a", "b").alias("m")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert got == [60, 0]


@pytest.mark.parametrize("bucket", ["hour", "day"])
def test_sessions_do_not_depend_on_bucket_size(spark, sf001, bucket):
    from farebox.operators import ordered
    from farebox.plans.drivers import online_sessions, usable_events
    from farebox.plans.models import Models

    events = usable_events(Models(spark, sf001).stg_driver_status_events)
    base = sorted(tuple(r) for r in online_sessions(events).collect())
    original = ordered._bucket
    try:
        ordered._bucket = lambda ts, _b: F.date_trunc(bucket, F.col(ts))
        other = sorted(tuple(r) for r in online_sessions(events).collect())
    finally:
        ordered._bucket = original
    assert base == other


def test_union_all_and_with_totals(spark):
    from farebox.operators.joins import with_totals
    from farebox.operators.sets import union_all

    parts = [spark.createDataFrame([(i, f"r{i}")], "n long, s string") for i in range(7)]
    both = union_all(parts)
    assert sorted(r.n for r in both.collect()) == list(range(7))
    total = both.agg(F.sum("n").alias("total"))
    rows = with_totals(both, total).collect()
    assert len(rows) == 7 and {r.total for r in rows} == {21}
    assert with_totals(both.limit(0), total).count() == 0


def test_attach_fills_defaults_and_keeps_left_rows(spark):
    from farebox.operators.joins import attach

    left = spark.createDataFrame([(1,), (2,), (None,)], "k long")
    right = spark.createDataFrame([(1, 5), (None, 9)], "k long, v long")
    got = sorted((r.k is None, r.k, r.v) for r in attach(left, right, "k", {"v": F.lit(0).cast("long")}).collect())
    assert got == [(False, 1, 5), (False, 2, 0), (True, None, 0)]


def test_global_position_without_reused_shuffles(spark):
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        df = spark.range(300_000).withColumn("v", F.xxhash64("id"))
        p = global_position(df, [F.col("v").asc(), F.col("id").asc()], "p")
        assert tuple(p.agg(F.countDistinct("p"), F.min("p"), F.max("p")).first()) == (300_000, 1, 300_000)
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")


def test_version_changes_follow_extraction_order(spark):
    """Made-up payments (id, created, loaded, status): beaten, late and repeated versions, and a NULL id."""
    schema = "id long, created long, loaded timestamp, status string"
    t = [dt.datetime(2026, 1, 1, h) for h in range(5)]
    earlier = spark.createDataFrame([(1, 5, t[0], "failed"), (1, 4, t[0], "old"), (3, 1, t[0], "unchanged")], schema)
    rows = [(1, 6, t[2], "success"), (1, 5, t[1], None), (1, 4, t[3], "late"), (2, None, t[1], "success"), (2, None, t[1], "success"),
            (None, 9, t[1], "success")]
    found = version_changes(spark.createDataFrame(rows, schema), earlier, "id", ["created", "loaded", "status"], "loaded")
    assert "Python" not in found._jdf.queryExecution().toString()
    assert sorted((r.id, r.change_time, r.change_sign, r.created, r.status) for r in found.collect()) == [
        (1, t[1], -1, 5, "failed"), (1, t[1], 1, 5, None), (1, t[2], -1, 5, None), (1, t[2], 1, 6, "success"), (2, t[1], 1, None, "success"),
    ]


def test_keys_that_are_never_compared_are_counted_apart():
    checks = [
        quality.Check("trips", "trip_id", "unique"),
        quality.Check("events", "event_id", "unique"),
        quality.Check("payments", "trip_id", "relationships", parent="trips", field="trip_id"),
        quality.Check("refunds", "trip_id", "relationships", parent="payments", field="trip_id"),
    ]
    spaces = [{c.table for c in space} for space in quality.key_spaces(checks)]
    assert sorted(spaces, key=len) == [{"events"}, {"trips", "payments", "refunds"}]
