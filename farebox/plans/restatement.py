"""What each day's report said at first, and what it says now."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.functions.money import EXACT, exact_diff, net_revenue
from farebox.functions.time import utc_date
from farebox.operators.dedup import drop_null_keys
from farebox.plans.models import Models
from farebox.plans.revenue import _zsum
from farebox.plans.staging import PAYMENT_ORDER, TRIP_ORDER, conform_payments, conform_trips, newest
from farebox.sources.raw import LOAD_TIME

#: A day is first reported when one full day after it has passed.
REPORT_AFTER_DAYS = 2


def _known(rows: DataFrame) -> DataFrame:
    """Raw rows that were there when ``day`` was first reported."""
    return rows.where(F.col(LOAD_TIME) < F.date_add("day", REPORT_AFTER_DAYS).cast("timestamp"))


def first_reports(trips_raw: DataFrame, payments_raw: DataFrame) -> DataFrame:
    """Every trip as the first report of its day showed it: ``city_id``, ``day``
    and ``net_revenue``.

    Days aren't built one by one. A trip can only be in the reports of days on
    which some version of it was requested, mostly one. For each of them the
    newest version known at that report is picked, and kept if it still names
    the day. The payments that ever named the trip get the same treatment.
    """
    days = (
        trips_raw.where("trip_id is not null and requested_at is not null")
        .select("trip_id", utc_date("requested_at").alias("day"))
        .distinct()
    )
    versions = _known(trips_raw.join(days, "trip_id"))
    then = newest(versions, "trips_raw", TRIP_ORDER, also=["day"])
    trips = conform_trips(then, "day").where(utc_date("requested_at") == F.col("day")).select("trip_id", "day", "city_id")

    named = drop_null_keys(payments_raw, ["payment_id", "trip_id"]).select("payment_id", "trip_id").distinct()
    asked = named.join(trips.select("trip_id", "day"), "trip_id").withColumnRenamed("trip_id", "of_trip")
    versions = _known(payments_raw.join(asked, "payment_id"))
    then = newest(versions, "payments_raw", PAYMENT_ORDER, also=["of_trip", "day"])
    paid = (
        conform_payments(then, "of_trip", "day")
        .where("trip_id = of_trip and payment_status = 'success'")
        .groupBy("trip_id", "day")
        .agg(_zsum(net_revenue("payment_amount", "payment_fee")).alias("net_revenue"))
    )
    return trips.join(paid, ["trip_id", "day"], "left").select("city_id", "day", "net_revenue")


def revenue_restatement(trips_raw: DataFrame, payments_raw: DataFrame, fct_trips: DataFrame) -> DataFrame:
    """Trips and net revenue per city and day of request: as first reported, as
    known now, and how far revenue moved. A report without such trips gives 0;
    trips without a request time are left out."""
    now = fct_trips.where("requested_at is not null").select("city_id", utc_date("requested_at").alias("day"), "net_revenue")
    both = first_reports(trips_raw, payments_raw).withColumn("first", F.lit(True)).unionByName(now.withColumn("first", F.lit(False)))
    money = lambda which: _zsum(F.when(which, F.col("net_revenue")))
    return (
        both.groupBy("city_id", F.col("day").alias("request_date"))
        .agg(
            F.count_if("first").alias("first_trips"),
            money(F.col("first")).alias("first_net_revenue"),
            F.count_if(~F.col("first")).alias("current_trips"),
            money(~F.col("first")).alias("current_net_revenue"),
        )
        .withColumn("restated_revenue", exact_diff(F.col("current_net_revenue"), F.col("first_net_revenue")).cast(EXACT))
    )


def run_revenue_restatement(spark: SparkSession, raw_dir: str) -> DataFrame:
    models = Models(spark, raw_dir)
    return revenue_restatement(models.raw["trips_raw"], models.raw["payments_raw"], models.fct_trips)
