"""Unsupervised scores that flag payments for fraud review.

Each payment is compared with its trip and with other payments:

* ``amount_z``: how far log(amount / trip fare) sits from its usual value
  in the trip's city;
* ``fee_z``: how far the fee share of the amount sits from its usual value
  for the payment's provider;
* ``timing_z``: how far the hours from drop-off (or request) to payment
  sit from their usual value in the city;
* ``currency_unusual``: the currency is not the one most used in the
  trip's city.

Usual values are medians and spreads are median absolute deviations
(robust to the very outliers being looked for), computed per group with
mergeable quantile sketches. The score is the root of the summed squared
deviations plus a fixed penalty for an unusual currency; ``top_reason``
names the largest contribution.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.functions.time import seconds_between
from farebox.operators.ranking import top_k_per_group
from farebox.plans.models import Models

MAD_SCALE = 1.4826  # makes the MAD a standard deviation for normal data
CURRENCY_PENALTY = 3.0
# Smallest spread used per measure, so a group where nearly every payment
# matches exactly (MAD 0) still scores small differences as small.
MIN_SPREAD = {"amount_ratio": 0.05, "fee_share": 0.01, "pay_lag_hours": 0.5}


def _robust_z(df: DataFrame, value: str, group: str, out: str) -> DataFrame:
    med = df.groupBy(group).agg(F.percentile_approx(value, 0.5, 1000).alias("__med"))
    dev = df.join(med, group, "left").withColumn("__dev", F.abs(F.col(value) - F.col("__med")))
    mad = dev.groupBy(group).agg(F.percentile_approx("__dev", 0.5, 1000).alias("__mad"))
    z = F.col("__dev") / F.greatest(F.col("__mad") * MAD_SCALE, F.lit(MIN_SPREAD[value]))
    return dev.join(mad, group, "left").withColumn(out, F.coalesce(z, F.lit(0.0))).drop("__med", "__dev", "__mad")


def payment_anomaly_scores(stg_payments: DataFrame, stg_trips: DataFrame) -> DataFrame:
    trips = stg_trips.select(
        "trip_id", "city_id", "actual_fare_amount", "requested_at", "dropped_off_at",
    )
    p = stg_payments.join(trips, "trip_id", "left").withColumn(
        "city_key", F.coalesce(F.col("city_id").cast("string"), F.lit("unknown"))
    ).withColumn("provider_key", F.coalesce(F.col("payment_provider"), F.lit("none")))
    amount = F.col("payment_amount").cast("double")
    fare = F.col("actual_fare_amount").cast("double")
    p = (
        p.withColumn("amount_ratio", F.when((amount > 0) & (fare > 0), F.log(amount / fare)))
        .withColumn("fee_share", F.when(amount > 0, F.col("payment_fee").cast("double") / amount))
        .withColumn(
            "pay_lag_hours",
            seconds_between(F.coalesce(F.col("dropped_off_at"), F.col("requested_at")), F.col("created_at")) / 3600.0,
        )
    )
    p = _robust_z(p, "amount_ratio", "city_key", "amount_z")
    p = _robust_z(p, "fee_share", "provider_key", "fee_z")
    p = _robust_z(p, "pay_lag_hours", "city_key", "timing_z")
    usual = top_k_per_group(
        p.where(F.col("currency").isNotNull()).groupBy("city_key", "currency").agg(F.count(F.lit(1)).alias("n")),
        ["city_key"], [F.col("n").desc(), F.col("currency").asc()], 1,
    ).select("city_key", F.col("currency").alias("usual_currency"))
    p = p.join(usual, "city_key", "left").withColumn(
        "currency_unusual",
        F.col("currency").isNotNull() & F.col("usual_currency").isNotNull() & (F.col("currency") != F.col("usual_currency")),
    )
    penalty = F.when(F.col("currency_unusual"), F.lit(CURRENCY_PENALTY)).otherwise(F.lit(0.0))
    score = F.sqrt(F.col("amount_z") ** 2 + F.col("fee_z") ** 2 + F.col("timing_z") ** 2) + penalty
    parts = F.array(
        F.struct(F.col("amount_z").alias("v"), F.lit("amount").alias("k")),
        F.struct(F.col("fee_z").alias("v"), F.lit("fee").alias("k")),
        F.struct(F.col("timing_z").alias("v"), F.lit("timing").alias("k")),
        F.struct(penalty.alias("v"), F.lit("currency").alias("k")),
    )
    return p.select(
        "payment_id", "trip_id",
        score.alias("anomaly_score"),
        "amount_z", "fee_z", "timing_z", "currency_unusual",
        F.array_max(parts)["k"].alias("top_reason"),
    )


def run_payment_anomaly_scores(spark: SparkSession, raw_dir: str) -> DataFrame:
    m = Models(spark, raw_dir)
    return payment_anomaly_scores(m.stg_payments, m.stg_trips)
