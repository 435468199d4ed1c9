"""Payment reports: provider reliability, double charges and retries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.functions.money import EXACT, exact_diff
from farebox.functions.time import minutes_between, month_key
from farebox.plans.models import Models
from farebox.plans.revenue import ZERO, _zsum

def SUCCESS():
    return F.col("payment_status") == "success"


def FAILED():
    return F.col("payment_status") == "failed"


def payment_reliability_by_provider(stg_payments: DataFrame) -> DataFrame:
    """Attempts, successes, failures and success rate per provider and month."""
    agg = stg_payments.groupBy("payment_provider", month_key("created_at").alias("month")).agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(SUCCESS()).alias("successes"),
        F.count_if(FAILED()).alias("failures"),
    )
    decided = F.col("successes") + F.col("failures")
    return agg.select(
        "payment_provider", "month", "attempts", "successes", "failures",
        (F.col("attempts") - decided).alias("other_status"),
        F.when(decided > 0, F.col("successes") / decided).cast("double").alias("success_rate"),
    )


def double_charge_exposure(stg_payments: DataFrame) -> DataFrame:
    """Trips charged successfully more than once, and the excess, per month
    and currency of each trip's first successful payment."""
    ok = stg_payments.where(SUCCESS() & F.col("trip_id").isNotNull())
    amount = F.coalesce(F.col("payment_amount"), ZERO())
    # First success: earliest created_at (NULL last), then smallest payment id.
    first = F.min(
        F.struct(
            F.col("created_at").isNull().alias("no_time"),
            F.col("created_at").alias("created_at"),
            F.col("payment_id").alias("payment_id"),
            F.col("currency").alias("currency"),
        )
    )
    per_trip = ok.groupBy("trip_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(amount).cast(EXACT).alias("charged"),
        F.max(amount).cast(EXACT).alias("largest"),
        first.alias("first"),
    ).where(F.col("n") >= 2)
    return per_trip.groupBy(
        month_key(F.col("first.created_at")).alias("month"), F.col("first.currency").alias("currency")
    ).agg(
        F.count(F.lit(1)).alias("double_charged_trips"),
        _zsum("charged").alias("charged_amount"),
        _zsum(exact_diff(F.col("charged"), F.col("largest"))).alias("excess_amount"),
    )


def payment_retry_recovery(stg_payments: DataFrame) -> DataFrame:
    """For trips with a failed payment: did a later attempt succeed, and how fast."""
    p = stg_payments.where(F.col("trip_id").isNotNull() & F.col("created_at").isNotNull())
    failures = p.where(FAILED()).groupBy("trip_id").agg(
        F.count(F.lit(1)).alias("failed_attempts"), F.min("created_at").alias("first_failure_at")
    )
    successes = p.where(SUCCESS()).select("trip_id", F.col("created_at").alias("success_at"))
    recovered = (
        failures.join(successes, "trip_id")
        .where(F.col("success_at") >= F.col("first_failure_at"))
        .groupBy("trip_id")
        .agg(F.min("success_at").alias("recovered_at"))
    )
    j = failures.join(recovered, "trip_id", "left")
    return j.select(
        "trip_id", "failed_attempts", "first_failure_at",
        F.col("recovered_at").isNotNull().alias("recovered"),
        minutes_between("first_failure_at", "recovered_at").alias("minutes_to_recovery"),
    )


def run_payment_reliability_by_provider(spark: SparkSession, raw_dir: str) -> DataFrame:
    return payment_reliability_by_provider(Models(spark, raw_dir).stg_payments)


def run_double_charge_exposure(spark: SparkSession, raw_dir: str) -> DataFrame:
    return double_charge_exposure(Models(spark, raw_dir).stg_payments)


def run_payment_retry_recovery(spark: SparkSession, raw_dir: str) -> DataFrame:
    return payment_retry_recovery(Models(spark, raw_dir).stg_payments)
