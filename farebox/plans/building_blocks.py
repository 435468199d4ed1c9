"""Jobs that run each building block of the models on its own, over the
whole raw tables: scanning a source, the calendar spine, publishing,
key filtering, conforming, newest-version selection, text normalisation,
revenue, duration and flag expressions, and each kind of data check with
its violating rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.functions.money import net_revenue as net_revenue_expr
from farebox.functions.text import lower_trim, trim_ws, upper_trim
from farebox.operators.dedup import drop_null_keys as drop_null_keys_op
from farebox.operators.dedup import latest_per_key as latest_per_key_op
from farebox.operators.quality import accepted_values, not_null, relationships, unique
from farebox.operators.sets import union_all
from farebox.plans.checks import ACCEPTED, KEYED_TABLES, NOT_NULL, RELATIONSHIPS
from farebox.plans.intermediate import EXTREME_SURGE, trip_duration_minutes
from farebox.plans.marts import calendar
from farebox.plans.models import Models
from farebox.plans.staging import TRIP_ORDER, conform_trips
from farebox.session import scratch_path
from farebox.sources.catalog import publish_table as publish_table_op
from farebox.sources.catalog import publish_view as publish_view_op
from farebox.sources.raw import LOAD_TIME, RAW_TABLES, read_raw


def source_scan(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Scan the raw trips with the schema check (missing column fails)."""
    Models(spark, raw_dir)
    return read_raw(spark, raw_dir, "trips_raw")


def date_spine(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Calendar of the days from the first trip request to the last, ends included."""
    Models(spark, raw_dir)
    span = read_raw(spark, raw_dir, "trips_raw").agg(
        F.min(F.to_date("requested_at")).alias("lo"), F.max(F.to_date("requested_at")).alias("hi")
    )
    return calendar(span.select(F.explode(F.sequence("lo", "hi")).alias("date")))


def publish_view(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Publish the staged trips as a named view and read it back by name."""
    publish_view_op(Models(spark, raw_dir).stg_trips, "stg_trips")
    return spark.table("stg_trips")


def publish_table(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Write the city dimension under a namespace with stray blanks and read it back by name."""
    publish_table_op(Models(spark, raw_dir).dim_city, "dim_city", scratch_path(spark, "tables"), " building_blocks ")
    return spark.table("building_blocks.dim_city")


def drop_null_keys(spark: SparkSession, raw_dir: str) -> DataFrame:
    Models(spark, raw_dir)
    return drop_null_keys_op(read_raw(spark, raw_dir, "trips_raw"), "trip_id")


def conform_columns(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Every raw trip row typed, cleaned and renamed (no deduplication)."""
    Models(spark, raw_dir)
    return conform_trips(read_raw(spark, raw_dir, "trips_raw"))


def latest_per_key(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The newest raw row of each trip, by updated_at then extraction time."""
    Models(spark, raw_dir)
    raw = drop_null_keys_op(read_raw(spark, raw_dir, "trips_raw"), "trip_id")
    rest = [c for c in RAW_TABLES["trips_raw"][1:] if c not in TRIP_ORDER]
    return latest_per_key_op(raw, "trip_id", TRIP_ORDER, tie_break=rest)


def normalize_text(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Raw payment codes next to their trimmed, lower- and upper-cased forms."""
    Models(spark, raw_dir)
    p = read_raw(spark, raw_dir, "payments_raw")
    return p.select(
        "payment_id", LOAD_TIME, "currency", upper_trim("currency").alias("currency_clean"),
        "payment_status", lower_trim("payment_status").alias("payment_status_clean"),
        "payment_provider", trim_ws("payment_provider").alias("payment_provider_trimmed"),
    )


def net_revenue(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Successful amount minus fee per trip id, NULL read as 0."""
    ip = Models(spark, raw_dir).int_payments
    return ip.select(
        "trip_id", "successful_payment_amount", "successful_payment_fee",
        net_revenue_expr("successful_payment_amount", "successful_payment_fee").alias("net_revenue"),
    )


def trip_duration(spark: SparkSession, raw_dir: str) -> DataFrame:
    st = Models(spark, raw_dir).stg_trips
    return st.select(
        "trip_id", "picked_up_at", "dropped_off_at",
        trip_duration_minutes("picked_up_at", "dropped_off_at").alias("trip_duration_minutes"),
    )


def payment_fraud_flags(spark: SparkSession, raw_dir: str) -> DataFrame:
    it = Models(spark, raw_dir).int_trips
    return it.select(
        "trip_id", "trip_status", "failed_payment_count", "multiple_payment_attempts_flag",
        "duplicate_successful_payment_flag", "failed_payment_on_completed_trip",
    )


def extreme_surge(spark: SparkSession, raw_dir: str) -> DataFrame:
    st = Models(spark, raw_dir).stg_trips
    return st.select("trip_id", "surge_multiplier", (F.col("surge_multiplier") > EXTREME_SURGE).alias("extreme_surge_flag"))


def _tables(models: Models, names) -> dict[str, DataFrame]:
    return {n: (models.raw[n] if n in RAW_TABLES else models.table(n)) for n in names}


def check_not_null(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Rows failing each not_null check, identified by their table's key."""
    m = Models(spark, raw_dir)
    specs = [(t, k, k) for t, k in KEYED_TABLES] + [(t, c, dict(KEYED_TABLES)[t]) for t, cs in NOT_NULL.items() for c in cs]
    tables = _tables(m, {t for t, _, _ in specs})
    return union_all([
        not_null(tables[t], c).select(
            F.lit(t).alias("table_name"), F.lit(c).alias("column_name"), F.col(k).cast("long").alias("key_value")
        )
        for t, c, k in specs
    ])


def check_unique(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Key values seen more than once, with their row counts, per table."""
    m = Models(spark, raw_dir)
    tables = _tables(m, {t for t, _ in KEYED_TABLES})
    return union_all([
        unique(tables[t], k).select(
            F.lit(t).alias("table_name"), F.lit(k).alias("column_name"), F.col(k).cast("long").alias("value"), "row_count"
        )
        for t, k in KEYED_TABLES
    ])


def check_accepted_values(spark: SparkSession, raw_dir: str) -> DataFrame:
    m = Models(spark, raw_dir)
    return union_all([
        accepted_values(m.table(t), c, values).select(
            F.lit(t).alias("table_name"), F.lit(c).alias("column_name"), F.col(c).alias("value"), "row_count"
        )
        for t, c, values in ACCEPTED
    ])


def check_relationships(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Child rows whose non-NULL reference has no parent, for all 16 relations."""
    m = Models(spark, raw_dir)
    keys = dict(KEYED_TABLES)
    return union_all([
        relationships(m.table(child), col, m.table(parent), col).select(
            F.lit(child).alias("child_table"), F.lit(col).alias("child_column"),
            F.col(keys[child]).cast("long").alias("child_key"), F.col(col).cast("long").alias("missing_value"),
        )
        for child, col, parent in RELATIONSHIPS
    ])
