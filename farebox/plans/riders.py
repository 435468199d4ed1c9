"""Rider reports: value ranking, cohorts, RFM segments, usage breadth,
referrals, and repeated rider-driver pairs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farebox.functions.money import EXACT
from farebox.functions.time import epoch_micros, month_index, month_key, utc_date, utc_instant
from farebox.operators.joins import with_totals
from farebox.operators.ordered import previous_in_order
from farebox.operators.quantiles import exact_quantiles
from farebox.operators.ranking import global_position, top_k
from farebox.plans.models import Models
from farebox.plans.revenue import COMPLETED, ZERO, _zsum
from farebox.session import materialize

CHURN_AS_OF = dt.datetime(2026, 7, 1)
DAY = 86_400_000_000  # microseconds


def top_riders_by_value(dim_rider: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` riders with the highest lifetime value (ties by rider id)."""
    ranked = top_k(dim_rider, [F.col("rider_lifetime_value").desc(), F.col("rider_id").asc()], k)
    return ranked.select(F.col("rank").cast("int"), "rider_id", "rider_lifetime_value", "signup_date")


def rider_signup_cohorts(fct: DataFrame, dim_rider: DataFrame) -> DataFrame:
    """Activity and revenue of signup-month cohorts by months since signup."""
    riders = dim_rider.where(F.col("signup_date").isNotNull()).select(
        "rider_id", month_index("signup_date").alias("signup_midx"), month_key("signup_date").alias("cohort_month")
    )
    sizes = riders.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    trips = fct.where(COMPLETED() & F.col("requested_at").isNotNull()).select(
        "rider_id", month_index("requested_at").alias("trip_midx"), "net_revenue"
    )
    j = trips.join(riders, "rider_id")
    agg = j.groupBy("cohort_month", (F.col("trip_midx") - F.col("signup_midx")).cast("int").alias("months_since_signup")).agg(
        F.count_distinct("rider_id").alias("active_riders"),
        F.count(F.lit(1)).alias("completed_trips"),
        _zsum("net_revenue").alias("net_revenue"),
    )
    return agg.join(sizes, "cohort_month").select(
        "cohort_month", "months_since_signup", "cohort_size", "active_riders", "completed_trips", "net_revenue"
    )


def rider_retention_cohorts(fct: DataFrame) -> DataFrame:
    """Share of each first-trip-month cohort active again N months later."""
    active = (
        fct.where(COMPLETED() & F.col("rider_id").isNotNull() & F.col("requested_at").isNotNull())
        .select("rider_id", month_index("requested_at").alias("midx"))
        .distinct()
    )
    # At most one row per rider and month here, so the per-rider window is small.
    first = active.withColumn("cohort_midx", F.min("midx").over(Window.partitionBy("rider_id")))
    sizes = first.where(F.col("midx") == F.col("cohort_midx")).groupBy("cohort_midx").agg(
        F.count(F.lit(1)).alias("cohort_size")
    )
    agg = first.groupBy("cohort_midx", (F.col("midx") - F.col("cohort_midx")).cast("int").alias("month_offset")).agg(
        F.count(F.lit(1)).alias("active_riders")
    )
    year = F.floor((F.col("cohort_midx") - 1) / 12)
    return agg.join(sizes, "cohort_midx").select(
        ((year * 100) + (F.col("cohort_midx") - year * 12)).cast("long").alias("cohort_month"),
        "month_offset",
        "cohort_size",
        "active_riders",
        (F.col("active_riders") / F.col("cohort_size")).cast("double").alias("retention_rate"),
    )


DEFAULT_RFM_AS_OF = dt.date(2026, 7, 1)


def rider_rfm_segments(fct: DataFrame, as_of: dt.date = DEFAULT_RFM_AS_OF) -> DataFrame:
    """Recency, frequency and monetary quintile scores per rider.

    A score is ``1 + floor(5 * (p - 1) / n)`` where ``p`` is the rider's
    position when better riders sort last. Positions come from a global sort
    done range-partitioned (see ``global_position``), never from a window
    without a partition.
    """
    base = (
        fct.where(COMPLETED() & F.col("rider_id").isNotNull() & F.col("requested_at").isNotNull())
        .groupBy("rider_id")
        .agg(
            F.max(utc_date("requested_at")).alias("last_date"),
            F.count(F.lit(1)).alias("frequency"),
            _zsum("net_revenue").alias("monetary"),
        )
        .select(
            "rider_id",
            F.datediff(F.lit(as_of), F.col("last_date")).cast("int").alias("recency_days"),
            "frequency",
            "monetary",
        )
    )
    # One row per rider, read four times below: store it once in the shared
    # checkpoint folder instead of rebuilding the fact for every read.
    base = materialize(base)
    rid = F.col("rider_id").asc()
    r = global_position(base.select("rider_id", "recency_days"), [F.col("recency_days").desc(), rid], "p").select("rider_id", F.col("p").alias("pr"))
    f = global_position(base.select("rider_id", "frequency"), [F.col("frequency").asc(), rid], "p").select("rider_id", F.col("p").alias("pf"))
    m = global_position(base.select("rider_id", "monetary"), [F.col("monetary").asc(), rid], "p").select("rider_id", F.col("p").alias("pm"))
    total = base.agg(F.count(F.lit(1)).alias("n"))
    j = with_totals(base.join(r, "rider_id").join(f, "rider_id").join(m, "rider_id"), total)

    def score(p):
        return (1 + F.floor(5 * (F.col(p) - 1) / F.col("n"))).cast("int")

    out = j.select(
        "rider_id", "recency_days", "frequency", "monetary",
        score("pr").alias("r_score"), score("pf").alias("f_score"), score("pm").alias("m_score"),
    )
    return out.withColumn("rfm_segment", F.concat_ws("", "r_score", "f_score", "m_score"))


def rider_first_last_trip(fct: DataFrame) -> DataFrame:
    """Each rider's first and last request, trip counts and breadth of use."""
    return fct.where(F.col("rider_id").isNotNull()).groupBy("rider_id").agg(
        F.min("requested_at").alias("first_requested_at"),
        F.max("requested_at").alias("last_requested_at"),
        F.count(F.lit(1)).alias("trips"),
        F.count_if(COMPLETED()).alias("completed_trips"),
        F.count_distinct("city_id").alias("distinct_cities"),
        F.count_distinct("driver_id").alias("distinct_drivers"),
    )


def referral_effect(dim_rider: DataFrame) -> DataFrame:
    """Lifetime value of riders with a referral code against those without."""
    has = F.col("referral_code").isNotNull() & (F.col("referral_code") != "")
    agg = dim_rider.groupBy(has.alias("has_referral")).agg(
        F.count(F.lit(1)).alias("riders"),
        F.count_if(F.col("rider_lifetime_value") > 0).alias("paying_riders"),
        F.coalesce(F.sum("rider_lifetime_value"), ZERO()).cast(EXACT).alias("total_value"),
    )
    return agg.withColumn("avg_value", F.col("total_value").cast("double") / F.col("riders"))


def driver_rider_repeat_pairs(fct: DataFrame, min_trips: int = 5) -> DataFrame:
    """Rider-driver pairs with at least ``min_trips`` completed trips together."""
    return (
        fct.where(COMPLETED() & F.col("rider_id").isNotNull() & F.col("driver_id").isNotNull())
        .groupBy("rider_id", "driver_id")
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.min("requested_at").alias("first_requested_at"),
            F.max("requested_at").alias("last_requested_at"),
            _zsum("net_revenue").alias("net_revenue"),
            F.count_if(F.col("duplicate_successful_payment_flag")).alias("double_charged_trips"),
        )
        .where(F.col("trips") >= min_trips)
    )


def rider_churn_candidates(fct: DataFrame, dim_rider: DataFrame, as_of=CHURN_AS_OF, factor: float = 2) -> DataFrame:
    """Riders who have been away for more than ``factor`` times their usual gap.

    Counts completed trips requested up to ``as_of``, for riders with at least
    three. The usual gap is the median of the times between consecutive
    requests. Gaps are found and ranked in pieces, so a corporate rider with a
    large share of all trips doesn't fill one task.
    """
    end = utc_instant(as_of)
    trips = fct.where(COMPLETED() & F.col("rider_id").isNotNull() & (F.col("requested_at") <= end))
    trips = previous_in_order(trips.select("rider_id", "requested_at", "trip_id"), "rider_id", "requested_at", "trip_id", [])
    gaps = materialize(
        trips.select("rider_id", "requested_at", (F.unix_micros("requested_at") - F.unix_micros("prev_requested_at")).alias("gap"))
    )
    usual = exact_quantiles(gaps, ["rider_id"], "gap", [50], DAY, "gaps").where("gaps >= 2")
    last = gaps.groupBy("rider_id").agg(F.count(F.lit(1)).alias("completed_trips"), F.max("requested_at").alias("last_trip_at"))
    away = F.unix_micros(end) - F.unix_micros("last_trip_at")
    return (
        dim_rider.join(last, "rider_id")
        .join(usual, "rider_id")
        .where(away > F.col("p50") * factor)
        .select(
            "rider_id",
            "rider_lifetime_value",
            "completed_trips",
            "last_trip_at",
            F.expr(f"({epoch_micros(as_of)} - unix_micros(last_trip_at)) div {DAY}").alias("days_since_last_trip"),
            (F.col("p50") / F.lit(float(DAY))).alias("usual_gap_days"),
        )
    )


def run_top_riders_by_value(spark: SparkSession, raw_dir: str) -> DataFrame:
    return top_riders_by_value(Models(spark, raw_dir).dim_rider)


def run_rider_signup_cohorts(spark: SparkSession, raw_dir: str) -> DataFrame:
    m = Models(spark, raw_dir)
    return rider_signup_cohorts(m.fct_trips, m.dim_rider)


def run_rider_retention_cohorts(spark: SparkSession, raw_dir: str) -> DataFrame:
    return rider_retention_cohorts(Models(spark, raw_dir).fct_trips)


def run_rider_rfm_segments(spark: SparkSession, raw_dir: str) -> DataFrame:
    return rider_rfm_segments(Models(spark, raw_dir).fct_trips)


def run_rider_first_last_trip(spark: SparkSession, raw_dir: str) -> DataFrame:
    return rider_first_last_trip(Models(spark, raw_dir).fct_trips)


def run_referral_effect(spark: SparkSession, raw_dir: str) -> DataFrame:
    return referral_effect(Models(spark, raw_dir).dim_rider)


def run_driver_rider_repeat_pairs(spark: SparkSession, raw_dir: str) -> DataFrame:
    return driver_rider_repeat_pairs(Models(spark, raw_dir).fct_trips)


def run_rider_churn_candidates(spark: SparkSession, raw_dir: str) -> DataFrame:
    models = Models(spark, raw_dir)
    return rider_churn_candidates(models.fct_trips, models.dim_rider)
