"""Revenue in one currency, at the exchange rate of the day of each payment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farebox.functions.money import EXACT, net_revenue
from farebox.functions.text import upper_trim
from farebox.functions.time import month_key, utc_date
from farebox.operators.dedup import drop_null_keys, latest_per_key
from farebox.plans.models import Models
from farebox.sources.raw import LOAD_TIME

REPORTING_CURRENCY = "GBP"


def rate_calendar(fx_rates: DataFrame) -> DataFrame:
    """One rate per ``currency`` and ``day``, from a currency's first rate up to
    the last day on which any currency has one.

    Of several rates for a day the last one extracted counts, and the highest of
    those extracted at once. A day without a rate has that of the last day with one.
    """
    rates = drop_null_keys(fx_rates, ["currency", "rate_date", "rate_to_gbp"]).withColumn("currency", upper_trim("currency"))
    rates = latest_per_key(rates, ["currency", "rate_date"], [LOAD_TIME, "rate_to_gbp"])
    end = F.max("rate_date").over(Window.partitionBy(F.lit(1)))  # a row per currency and day
    until = F.lead("rate_date").over(Window.partitionBy("currency").orderBy("rate_date"))
    return rates.select(
        "currency",
        F.col("rate_to_gbp").alias("rate"),
        "rate_date",
        F.coalesce(F.date_sub(until, 1), end).alias("until"),
    ).select("currency", "rate", F.explode(F.sequence("rate_date", "until")).alias("day"))


def converted(money: DataFrame, fx_rates: DataFrame) -> DataFrame:
    """``money`` with its ``rate`` to pounds, NULL where there is none.

    ``money`` has ``currency`` and ``day``. Days after the calendar's end take its last rates.
    """
    calendar = rate_calendar(fx_rates)
    end = calendar.agg(F.max("day")).first()[0]
    day, end = F.col("m.day"), F.lit(end).cast("date")
    known = F.when(day > end, end).otherwise(day) == F.col("c.day")
    joined = money.alias("m").join(calendar.alias("c"), (F.col("m.currency") == F.col("c.currency")) & known, "left")
    rate = F.when(F.col("m.currency") == REPORTING_CURRENCY, F.lit(1)).otherwise(F.col("c.rate"))
    return joined.select("m.*", rate.cast("decimal(12,7)").alias("rate"))


def revenue_in_reporting_currency(stg_trips: DataFrame, stg_payments: DataFrame, fx_rates: DataFrame) -> DataFrame:
    """Net revenue in pounds per city and month of request.

    Money is added up by city, month, currency and day of payment first, so
    only those sums meet the exchange rates. Payments without a rate add 0 and
    are counted as ``unconverted_payments``.
    """
    trips = stg_trips.select("trip_id", "city_id", month_key("requested_at").alias("month"))
    paid = stg_payments.where("payment_status = 'success'").select(
        "trip_id", "currency", utc_date("created_at").alias("day"), net_revenue("payment_amount", "payment_fee").alias("net")
    )
    money = (
        paid.join(trips, "trip_id")
        .groupBy("city_id", "month", "currency", "day")
        .agg(F.sum("net").cast("decimal(26,9)").alias("net"), F.count(F.lit(1)).alias("n"))
    )
    pounds = F.coalesce((F.col("net") * F.col("rate")).cast(EXACT), F.lit(0).cast(EXACT))
    return (
        converted(money, fx_rates)
        .groupBy("city_id", "month")
        .agg(
            F.sum(pounds).cast(EXACT).alias("net_revenue_gbp"),
            F.sum(F.when(F.col("rate").isNull(), F.col("n")).otherwise(0)).alias("unconverted_payments"),
        )
    )


def run_revenue_in_reporting_currency(spark: SparkSession, raw_dir: str) -> DataFrame:
    models = Models(spark, raw_dir)
    rates = spark.read.parquet(f"{raw_dir.rstrip('/')}/fx_rates.parquet")
    return revenue_in_reporting_currency(models.stg_trips, models.stg_payments, rates)
