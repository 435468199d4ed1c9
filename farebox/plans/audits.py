"""Audits of the raw layer and of the models.

These reports explain where raw rows go (NULL keys, repeats, superseded
versions), how late they arrive, which values and references are broken,
and whether the marts agree with each other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.functions.money import EXACT, exact_sum, net_revenue
from farebox.functions.time import seconds_between
from farebox.operators.joins import with_totals
from farebox.operators.quality import relationships
from farebox.operators.sets import union_all
from farebox.plans.checks import ACCEPTED
from farebox.plans.models import Models
from farebox.session import scratch_path
from farebox.sources.raw import LOAD_TIME, RAW_KEYS, RAW_TABLES, RawTables


def raw_duplicate_keys(raw: dict[str, DataFrame]) -> DataFrame:
    """Every non-NULL raw key value held by two or more rows, per table."""
    parts = []
    for name, key in RAW_KEYS.items():
        parts.append(
            raw[name]
            .where(F.col(key).isNotNull())
            .groupBy(F.col(key).cast("long").alias("key_value"))
            .agg(F.count(F.lit(1)).alias("row_count"))
            .where(F.col("row_count") > 1)
            .select(F.lit(name).alias("table_name"), "key_value", "row_count")
        )
    return union_all(parts)


def null_key_counts(raw: dict[str, DataFrame]) -> DataFrame:
    """Rows with and without a key, per raw table (one scan each)."""
    parts = []
    for name, key in RAW_KEYS.items():
        parts.append(
            raw[name].agg(
                F.count_if(F.col(key).isNull()).alias("null_key_rows"),
                F.count_if(F.col(key).isNotNull()).alias("kept_rows"),
            ).select(F.lit(name).alias("table_name"), "null_key_rows", "kept_rows")
        )
    return union_all(parts)


def quarantine_null_keys(raw: dict[str, DataFrame], target: str) -> DataFrame:
    """Write each table's NULL-key rows, unchanged, to ``target/<table>``
    and report how many rows each table had with and without a key."""
    for name, key in RAW_KEYS.items():
        raw[name].where(F.col(key).isNull()).write.mode("overwrite").parquet(
            f"{target.rstrip('/')}/{name}"
        )
    return null_key_counts(raw)


def unexpected_domain_values(models: Models) -> DataFrame:
    """Staged values outside their allowed lists, with row counts."""
    parts = []
    for table, column, values in ACCEPTED:
        parts.append(
            models.table(table)
            .where(F.col(column).isNotNull() & ~F.col(column).isin(list(values)))
            .groupBy(F.col(column).alias("value"))
            .agg(F.count(F.lit(1)).alias("row_count"))
            .select(
                F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
                "value", "row_count",
            )
        )
    return union_all(parts)


# (child, child column, child key, parent, parent column)
STAGED_RELATIONS = [
    ("stg_driver_status_events", "driver_id", "event_id", "stg_drivers", "driver_id"),
    ("stg_trips", "rider_id", "trip_id", "stg_riders", "rider_id"),
    ("stg_trips", "driver_id", "trip_id", "stg_drivers", "driver_id"),
    ("stg_trips", "city_id", "trip_id", "stg_cities", "city_id"),
    ("stg_payments", "trip_id", "payment_id", "stg_trips", "trip_id"),
]


def orphan_foreign_keys(models: Models) -> DataFrame:
    """Staged child rows whose non-NULL foreign key has no staged parent."""
    parts = []
    for child, col, key, parent, field in STAGED_RELATIONS:
        parts.append(
            relationships(models.table(child), col, models.table(parent), field).select(
                F.lit(child).alias("child_table"),
                F.lit(col).alias("child_column"),
                F.col(key).cast("long").alias("child_key"),
                F.col(col).cast("long").alias("missing_value"),
            )
        )
    return union_all(parts)


def raw_column_profile(raw: dict[str, DataFrame]) -> DataFrame:
    """Rows, NULLs and exact distinct values of every raw column."""
    parts = []
    for name in RAW_TABLES:
        df = raw[name]
        cols = df.columns
        agg = df.agg(
            F.count(F.lit(1)).alias("__rows"),
            *[F.count_if(F.col(c).isNull()).alias(f"n{i}") for i, c in enumerate(cols)],
            *[F.count_distinct(F.col(c)).alias(f"d{i}") for i, c in enumerate(cols)],
        )
        stacked = F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("column_name"),
                        F.col(f"n{i}").cast("long").alias("null_count"),
                        F.col(f"d{i}").cast("long").alias("distinct_count"),
                    )
                    for i, c in enumerate(cols)
                ]
            )
        ).alias("p")
        parts.append(
            agg.select(F.col("__rows").alias("row_count"), stacked).select(
                F.lit(name).alias("table_name"), "p.column_name", "row_count",
                "p.null_count", "p.distinct_count",
            )
        )
    return union_all(parts)


def staging_row_accounting(raw: dict[str, DataFrame]) -> DataFrame:
    """Where each raw row goes through staging, per table.

    raw_rows = null_key_rows + staged_rows + superseded_rows; exact repeats
    are whole rows seen more than once (NULLs equal).
    """
    parts = []
    for name, key in RAW_KEYS.items():
        df = raw[name]
        counts = df.agg(
            F.count(F.lit(1)).alias("raw_rows"),
            F.count_if(F.col(key).isNull()).alias("null_key_rows"),
            F.count_distinct(F.col(key)).alias("staged_rows"),
        )
        distinct_rows = df.distinct().agg(F.count(F.lit(1)).alias("distinct_rows"))
        parts.append(
            with_totals(counts, distinct_rows).select(
                F.lit(name).alias("table_name"),
                "raw_rows",
                "null_key_rows",
                (F.col("raw_rows") - F.col("distinct_rows")).alias("exact_repeat_rows"),
                "staged_rows",
                (F.col("raw_rows") - F.col("null_key_rows") - F.col("staged_rows")).alias(
                    "superseded_rows"
                ),
            )
        )
    return union_all(parts)


# Column holding the time a raw row changed at the source.
CHANGE_TIME = {
    "drivers_raw": "updated_at",
    "driver_status_events_raw": "event_timestamp",
    "trips_raw": "updated_at",
    "payments_raw": "created_at",
}
LATE_AFTER_SECONDS = 7200


def extraction_lag(raw: dict[str, DataFrame]) -> DataFrame:
    """Lag from change to extraction per table: late, negative, max, mean."""
    parts = []
    for name, changed in CHANGE_TIME.items():
        lag = seconds_between(changed, LOAD_TIME)
        parts.append(
            raw[name]
            .where(F.col(changed).isNotNull())
            .select(lag.alias("lag"))
            .agg(
                F.count(F.lit(1)).alias("rows_measured"),
                F.count_if(F.col("lag") > LATE_AFTER_SECONDS).alias("late_rows"),
                F.count_if(F.col("lag") < 0).alias("negative_rows"),
                F.max("lag").alias("max_lag_seconds"),
                F.avg("lag").alias("mean_lag_seconds"),
            )
            .select(F.lit(name).alias("table_name"), "rows_measured", "late_rows",
                    "negative_rows", "max_lag_seconds", "mean_lag_seconds")
        )
    return union_all(parts)


def mart_reconciliation(models: Models) -> DataFrame:
    """Do the marts agree with each other and with staging? Four checks."""
    fct = models.fct_trips
    done = fct.where(F.col("trip_status") == "completed")
    zero = F.lit(0).cast(EXACT)

    def val(df: DataFrame, expr) -> DataFrame:
        return df.agg(F.coalesce(expr.cast(EXACT), zero).alias("v"))

    raw_ids = models.raw["trips_raw"].where(F.col("trip_id").isNotNull())
    checks = [
        ("fact_rows", val(raw_ids, F.count_distinct("trip_id")), val(fct, F.count(F.lit(1)))),
        (
            "driver_trips",
            val(done.join(models.dim_driver.select("driver_id"), "driver_id", "left_semi"), F.count(F.lit(1))),
            val(models.dim_driver, F.sum("driver_lifetime_trips")),
        ),
        (
            "rider_value",
            val(done.join(models.dim_rider.select("rider_id"), "rider_id", "left_semi"), exact_sum("net_revenue")),
            val(models.dim_rider, exact_sum("rider_lifetime_value")),
        ),
        (
            "fact_revenue",
            val(
                models.stg_payments.where(F.col("payment_status") == "success").join(
                    fct.select("trip_id"), "trip_id", "left_semi"
                ),
                F.sum(net_revenue("payment_amount", "payment_fee")),
            ),
            val(fct, exact_sum("net_revenue")),
        ),
    ]
    parts = [
        with_totals(e, a.withColumnRenamed("v", "a")).select(
            F.lit(name).alias("check_name"),
            F.col("v").alias("expected"),
            F.col("a").alias("actual"),
            (F.col("v") == F.col("a")).alias("matches"),
        )
        for name, e, a in checks
    ]
    return union_all(parts)


def payment_trip_reconciliation(models: Models) -> DataFrame:
    """Trips whose payments disagree with the trip, one row per issue."""
    counts = models.int_payments.select("trip_id", "successful_payment_count")
    t = models.int_trips.join(counts, "trip_id", "left").withColumn(
        "successful_payment_count", F.coalesce(F.col("successful_payment_count"), F.lit(0).cast("long"))
    )
    status = F.col("trip_status")
    n = F.col("successful_payment_count")
    issues = F.array(
        F.when(
            (status == "completed") & ~F.coalesce(F.col("payment_method") == "cash", F.lit(False)) & (n == 0),
            F.lit("unpaid_completed"),
        ),
        F.when((status == "cancelled") & (n > 0), F.lit("charged_cancelled")),
        F.when(
            (status == "completed") & (n == 1)
            & (F.col("actual_fare_amount").isNull()
               | (F.col("successful_payment_amount") != F.col("actual_fare_amount"))),
            F.lit("amount_mismatch"),
        ),
        F.when(n > 1, F.lit("double_charge")),
    )
    return (
        t.select("*", F.explode(F.filter(issues, lambda x: x.isNotNull())).alias("issue"))
        .select(
            "trip_id", "issue", "trip_status", "actual_fare_amount",
            "successful_payment_amount", "successful_payment_count",
        )
    )


def run_raw_duplicate_keys(spark: SparkSession, raw_dir: str) -> DataFrame:
    Models(spark, raw_dir)
    return raw_duplicate_keys(RawTables(spark, raw_dir))


def run_quarantine_null_keys(spark: SparkSession, raw_dir: str) -> DataFrame:
    Models(spark, raw_dir)
    return quarantine_null_keys(RawTables(spark, raw_dir), scratch_path(spark, "quarantine"))


def run_unexpected_domain_values(spark: SparkSession, raw_dir: str) -> DataFrame:
    return unexpected_domain_values(Models(spark, raw_dir))


def run_orphan_foreign_keys(spark: SparkSession, raw_dir: str) -> DataFrame:
    return orphan_foreign_keys(Models(spark, raw_dir))


def run_raw_column_profile(spark: SparkSession, raw_dir: str) -> DataFrame:
    Models(spark, raw_dir)
    return raw_column_profile(RawTables(spark, raw_dir))


def run_staging_row_accounting(spark: SparkSession, raw_dir: str) -> DataFrame:
    Models(spark, raw_dir)
    return staging_row_accounting(RawTables(spark, raw_dir))


def run_extraction_lag(spark: SparkSession, raw_dir: str) -> DataFrame:
    Models(spark, raw_dir)
    return extraction_lag(RawTables(spark, raw_dir))


def run_mart_reconciliation(spark: SparkSession, raw_dir: str) -> DataFrame:
    return mart_reconciliation(Models(spark, raw_dir))


def run_payment_trip_reconciliation(spark: SparkSession, raw_dir: str) -> DataFrame:
    return payment_trip_reconciliation(Models(spark, raw_dir))
