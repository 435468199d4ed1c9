"""Predictive models trained and scored with Spark ML.

Every model trains on rows before a cut-over instant and scores the rows
from then on, with features known at the time of the prediction. Feature
preparation is DataFrame code; fitting is Spark ML, which trains on the
partitioned data without collecting it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.functions.time import day_of_week, hour_of_day, utc_instant
from farebox.operators.ordered import running_count
from farebox.plans.models import Models

SINCE = dt.datetime(2025, 1, 1)
CUTOVER = dt.datetime(2026, 4, 1)


def _split(df: DataFrame, ts: str, since=SINCE, cutover=CUTOVER) -> tuple[DataFrame, DataFrame]:
    t = F.col(ts)
    scoped = df.where(t.isNotNull() & (t >= utc_instant(since)))
    return scoped.where(t < utc_instant(cutover)), scoped.where(t >= utc_instant(cutover))


def _categorical(cols: list[str]) -> tuple[list, list[str]]:
    """Index and one-hot encode text/id columns, all in one pass."""
    places, vectors = [f"{c}__idx" for c in cols], [f"{c}__vec" for c in cols]
    indexer = StringIndexer(inputCols=cols, outputCols=places, handleInvalid="keep")
    # Every value keeps its own slot (no dropped reference level), so a
    # value never seen in training scores at the average level.
    encoder = OneHotEncoder(inputCols=places, outputCols=vectors, handleInvalid="keep", dropLast=False)
    return [indexer, encoder], vectors


def _as_text(df: DataFrame, cols: list[str]) -> DataFrame:
    for c in cols:
        df = df.withColumn(c, F.coalesce(F.col(c).cast("string"), F.lit("NULL")))
    return df


def _log_pos(c: str) -> F.Column:
    """log of a positive amount; 0 for missing or non-positive values."""
    v = F.col(c).cast("double")
    return F.when(v > 0, F.log(v)).otherwise(F.lit(0.0))


def _time_features(df: DataFrame, ts: str) -> DataFrame:
    return df.withColumn("hour", hour_of_day(ts).cast("string")).withColumn("weekday", day_of_week(ts).cast("string"))


def _fit_score(train, score, categorical, numeric, estimator, label):
    cat_stages, cat_vecs = _categorical(categorical)
    assembler = VectorAssembler(inputCols=cat_vecs + numeric, outputCol="features", handleInvalid="keep")
    model = Pipeline(stages=cat_stages + [assembler, estimator.setFeaturesCol("features").setLabelCol(label)]).fit(train)
    return model.transform(score)


# Cancellation propensity ------------------------------------------------------

def rider_history(trips: DataFrame) -> DataFrame:
    """Each trip with the rider's earlier trips and earlier cancellations.

    Running counts per rider are bucketed by month (see
    ``farebox.operators.ordered``), so a rider with a large share of trips
    does not end up in one task. Trips are ordered by request time, then id.
    """
    t = trips.withColumn("__one", F.lit(1)).withColumn("__cx", (F.col("trip_status") == "cancelled").cast("int"))
    known = t.where(F.col("rider_id").isNotNull())
    known = running_count(known, "rider_id", "requested_at", "trip_id", "__one", "__n", bucket="month")
    known = running_count(known, "rider_id", "requested_at", "trip_id", "__cx", "__c", bucket="month")
    known = known.withColumn("rider_prior_trips", F.col("__n") - 1).withColumn(
        "rider_prior_cancels", F.col("__c") - F.col("__cx")
    )
    unknown = t.where(F.col("rider_id").isNull()).withColumn("rider_prior_trips", F.lit(0).cast("long")).withColumn(
        "rider_prior_cancels", F.lit(0).cast("long")
    )
    return known.drop("__n", "__c").unionByName(unknown).drop("__one", "__cx")


def cancellation_propensity_model(stg_trips: DataFrame) -> DataFrame:
    """Probability that a request is cancelled, from what is known when it is made."""
    trips = stg_trips.where(F.col("trip_status").isin("completed", "cancelled") & F.col("requested_at").isNotNull())
    trips = rider_history(trips)
    feats = _time_features(_as_text(trips, ["city_id", "payment_method", "is_corporate_trip"]), "requested_at")
    feats = (
        feats.withColumn("label", (F.col("trip_status") == "cancelled").cast("double"))
        .withColumn("log_surge", _log_pos("surge_multiplier"))
        .withColumn("surge_missing", F.col("surge_multiplier").isNull().cast("double"))
        .withColumn("log_estimate", _log_pos("estimated_fare_amount"))
        .withColumn("prior_trips", F.log1p(F.col("rider_prior_trips").cast("double")))
        .withColumn(
            "prior_cancel_rate",
            (F.col("rider_prior_cancels") + 0.2) / (F.col("rider_prior_trips") + 1.0),
        )
    )
    train, score = _split(feats, "requested_at")
    scored = _fit_score(
        train, score,
        ["city_id", "payment_method", "is_corporate_trip", "hour", "weekday"],
        ["log_surge", "surge_missing", "log_estimate", "prior_trips", "prior_cancel_rate"],
        LogisticRegression(maxIter=50, regParam=0.001),
        "label",
    )
    return scored.select("trip_id", vector_to_array("probability")[1].alias("cancel_probability"))


# Fare prediction --------------------------------------------------------------

def trip_fare_prediction(stg_trips: DataFrame) -> DataFrame:
    """Charged fare of a completed trip from its estimate, surge, city and time.

    A linear model of log(fare / estimate): surge multiplies the fare, and
    city, hour and weekday shift it by a factor, so the prediction is the
    estimate times a learned factor.
    """
    t = stg_trips.where(
        (F.col("trip_status") == "completed") & F.col("actual_fare_amount").isNotNull()
        & (F.col("estimated_fare_amount") > 0) & F.col("requested_at").isNotNull()
    )
    t = _time_features(_as_text(t, ["city_id", "is_corporate_trip"]), "requested_at")
    t = (
        t.withColumn("log_surge", _log_pos("surge_multiplier"))
        .withColumn("surge_missing", F.col("surge_multiplier").isNull().cast("double"))
        .withColumn("log_estimate", _log_pos("estimated_fare_amount"))
        .withColumn(
            "label",
            F.when(F.col("actual_fare_amount") > 0, F.log(F.col("actual_fare_amount").cast("double")) - F.col("log_estimate")),
        )
    )
    train, score = _split(t, "requested_at")
    train = train.where(F.col("label").isNotNull())
    scored = _fit_score(
        train, score, ["city_id", "is_corporate_trip", "hour", "weekday"],
        ["log_surge", "surge_missing", "log_estimate"],
        LinearRegression(maxIter=50, regParam=0.01, loss="huber"), "label",
    )
    fare = F.exp(F.col("prediction") + F.col("log_estimate"))
    return scored.select("trip_id", F.greatest(fare, F.lit(0.0)).alias("predicted_fare"))


# Duration prediction ----------------------------------------------------------

def trip_duration_prediction(int_trips: DataFrame) -> DataFrame:
    """Trip minutes before pickup, from the fare estimate, surge, city and time.

    The estimate tracks distance in each city's currency, so what counts is
    how far it lies from the city's usual one: the model is linear in log
    space, log(1 + minutes) from that distance and city, hour and weekday
    indicators. A city without training trips has no usual estimate; its
    trips take the average level.
    """
    t = int_trips.where(
        (F.col("trip_status") == "completed") & F.col("trip_duration_minutes").isNotNull() & F.col("requested_at").isNotNull()
    )
    t = _time_features(_as_text(t, ["city_id"]), "requested_at")
    t = (
        t.withColumn("log_estimate", F.when(F.col("estimated_fare_amount") > 0, _log_pos("estimated_fare_amount")))
        .withColumn("estimate_missing", (F.coalesce(F.col("estimated_fare_amount"), F.lit(0)) <= 0).cast("double"))
        .withColumn("log_surge", _log_pos("surge_multiplier"))
        .withColumn("label", F.log1p(F.col("trip_duration_minutes").cast("double")))
    )
    usual = _split(t, "requested_at")[0].groupBy("city_id").agg(F.avg("log_estimate").alias("usual_estimate"))
    t = t.join(usual, "city_id", "left").withColumn(
        "relative_estimate", F.coalesce(F.col("log_estimate") - F.col("usual_estimate"), F.lit(0.0))
    )
    train, score = _split(t, "requested_at")
    scored = _fit_score(
        train, score, ["city_id", "hour", "weekday"],
        ["relative_estimate", "estimate_missing", "log_surge"],
        LinearRegression(maxIter=50, regParam=0.0001, loss="huber"), "label",
    )
    minutes = F.greatest(F.expm1(F.col("prediction")), F.lit(0.0))
    return scored.select("trip_id", minutes.alias("predicted_minutes"))


# Payment failure ----------------------------------------------------------------

def payment_failure_model(stg_payments: DataFrame, stg_trips: DataFrame) -> DataFrame:
    """Chance that a payment attempt fails, from provider, currency, amount
    and UTC hour, and the trip's city and payment method where it is known.

    Cities and hours are many and tell little each; the penalty that holds
    them back was chosen on the last quarter before the cut-over.
    """
    p = stg_payments.where(F.col("payment_status").isin("success", "failed") & F.col("created_at").isNotNull())
    p = p.join(stg_trips.select("trip_id", "city_id", "payment_method"), "trip_id", "left")
    p = _as_text(p, ["payment_provider", "currency", "city_id", "payment_method"])
    p = (
        p.withColumn("hour", hour_of_day("created_at").cast("string"))
        .withColumn("log_amount", _log_pos("payment_amount"))
        .withColumn("amount_missing", F.col("payment_amount").isNull().cast("double"))
        .withColumn("label", (F.col("payment_status") == "failed").cast("double"))
    )
    train, score = _split(p, "created_at", since=dt.datetime(1, 1, 1))
    scored = _fit_score(
        train, score, ["payment_provider", "currency", "payment_method", "city_id", "hour"],
        ["log_amount", "amount_missing"], LogisticRegression(maxIter=50, regParam=0.2), "label",
    )
    return scored.select("payment_id", vector_to_array("probability")[1].alias("failure_probability"))


def run_cancellation_propensity_model(spark: SparkSession, raw_dir: str) -> DataFrame:
    return cancellation_propensity_model(Models(spark, raw_dir).stg_trips)


def run_trip_fare_prediction(spark: SparkSession, raw_dir: str) -> DataFrame:
    return trip_fare_prediction(Models(spark, raw_dir).stg_trips)


def run_trip_duration_prediction(spark: SparkSession, raw_dir: str) -> DataFrame:
    return trip_duration_prediction(Models(spark, raw_dir).int_trips)


def run_payment_failure_model(spark: SparkSession, raw_dir: str) -> DataFrame:
    m = Models(spark, raw_dir)
    return payment_failure_model(m.stg_payments, m.stg_trips)
