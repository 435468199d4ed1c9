"""Held-out quality of the predictive models and behaviour of the anomaly scores."""

import datetime as dt

import numpy as np
from pyspark.sql import functions as F

from farebox.plans import anomaly, learning
from farebox.plans.models import Models


def _auc(y, p):
    y = np.asarray(y, dtype=float)
    p = np.asarray(p, dtype=float)
    order = np.argsort(p, kind="mergesort")
    ranks = np.empty(len(p))
    sp = p[order]
    r = np.arange(1, len(p) + 1, dtype=float)
    i = 0
    while i < len(sp):
        j = i
        while j + 1 < len(sp) and sp[j + 1] == sp[i]:
            j += 1
        r[i : j + 1] = (i + 1 + j + 1) / 2
        i = j + 1
    ranks[order] = r
    npos = y.sum()
    nneg = len(y) - npos
    return (ranks[y == 1].sum() - npos * (npos + 1) / 2) / (npos * nneg)


def test_cancellation_model_quality(spark, sf01):
    m = Models(spark, sf01)
    got = learning.cancellation_propensity_model(m.stg_trips).join(m.stg_trips.select("trip_id", "trip_status"), "trip_id").toPandas()
    y = (got.trip_status == "cancelled").astype(float)
    assert got.cancel_probability.between(0, 1).all()
    assert _auc(y, got.cancel_probability) >= 0.62
    assert abs(got.cancel_probability.mean() - y.mean()) <= 0.03
    assert (got.trip_status.isin(["completed", "cancelled"])).all()


def test_fare_prediction_quality(spark, sf01):
    m = Models(spark, sf01)
    got = learning.trip_fare_prediction(m.stg_trips).join(
        m.stg_trips.select("trip_id", "actual_fare_amount", "estimated_fare_amount"), "trip_id"
    ).toPandas()
    a = got.actual_fare_amount.astype(float)
    e = got.estimated_fare_amount.astype(float)
    mape = (abs(got.predicted_fare - a) / a).mean()
    assert (got.predicted_fare >= 0).all()
    assert mape <= 0.13
    assert mape < (abs(e - a) / a).mean()


def test_duration_prediction_beats_city_median(spark, sf01):
    m = Models(spark, sf01)
    got = learning.trip_duration_prediction(m.int_trips).join(
        m.int_trips.select("trip_id", "trip_duration_minutes", "city_id"), "trip_id"
    ).toPandas()
    train = (
        m.int_trips.where(
            (F.col("trip_status") == "completed") & F.col("trip_duration_minutes").isNotNull()
            & (F.col("requested_at") >= F.lit(dt.datetime(2025, 1, 1))) & (F.col("requested_at") < F.lit(dt.datetime(2026, 4, 1)))
        ).select("city_id", "trip_duration_minutes").toPandas()
    )
    medians = train.groupby("city_id").trip_duration_minutes.median()
    base = got.city_id.map(medians).fillna(train.trip_duration_minutes.median())
    model_mae = (got.predicted_minutes - got.trip_duration_minutes).abs().mean()
    base_mae = (base - got.trip_duration_minutes).abs().mean()
    assert (got.predicted_minutes >= 0).all()
    assert model_mae <= 0.6 * base_mae


def test_payment_failure_model_quality(spark, sf01):
    m = Models(spark, sf01)
    got = learning.payment_failure_model(m.stg_payments, m.stg_trips).join(
        m.stg_payments.select("payment_id", "payment_status"), "payment_id"
    ).toPandas()
    y = (got.payment_status == "failed").astype(float)
    assert got.failure_probability.between(0, 1).all()
    assert _auc(y, got.failure_probability) >= 0.53
    assert abs(got.failure_probability.mean() - y.mean()) <= 0.03


def test_anomaly_scores_rank_planted_outliers_first(spark):
    # Made-up payments and trips for the test: forty ordinary payments that
    # match their fares, one charged fifty times its fare, one paid in an
    # unusual currency, one paid a month after drop-off.
    t0 = dt.datetime(2026, 1, 1, 12, 0)
    trips, pays = [], []
    for i in range(43):
        trips.append((i, 1, 10.0 + i % 5, t0, t0 + dt.timedelta(minutes=20)))
        amount, cur, created = 10.0 + i % 5, "GBP", t0 + dt.timedelta(minutes=21)
        if i == 40:
            amount *= 50
        if i == 41:
            cur = "NGN"
        if i == 42:
            created = t0 + dt.timedelta(days=30)
        pays.append((1000 + i, i, amount, round(amount * 0.1, 2), cur, "success", "stripe", created))
    trip_df = spark.createDataFrame(
        trips, "trip_id long, city_id long, actual_fare_amount double, requested_at timestamp, dropped_off_at timestamp"
    ).select("trip_id", "city_id", F.col("actual_fare_amount").cast("decimal(38,9)"), "requested_at", "dropped_off_at")
    pay_df = spark.createDataFrame(
        pays,
        "payment_id long, trip_id long, payment_amount double, payment_fee double, currency string, "
        "payment_status string, payment_provider string, created_at timestamp",
    ).select(
        "payment_id", "trip_id", F.col("payment_amount").cast("decimal(38,9)"), F.col("payment_fee").cast("decimal(38,9)"),
        "currency", "payment_status", "payment_provider", "created_at",
    )
    scores = anomaly.payment_anomaly_scores(pay_df, trip_df).orderBy(F.desc("anomaly_score")).collect()
    assert {r.payment_id for r in scores[:3]} == {1040, 1041, 1042}
    reasons = {r.payment_id: r.top_reason for r in scores[:3]}
    assert reasons == {1040: "amount", 1041: "currency", 1042: "timing"}
    assert len(scores) == 43
