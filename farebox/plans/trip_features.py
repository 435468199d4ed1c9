"""What was known about a trip's rider, driver and city when it was requested."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farebox.operators.ordered import previous_in_order
from farebox.plans.models import Models
from farebox.session import materialize

HOUR, DAY = 3_600_000_000, 86_400_000_000  # microseconds


def _later(at: str, wait: int) -> Column:
    return F.timestamp_micros(F.unix_micros(at) + wait)


def _within(events: DataFrame, name: str, span: int) -> DataFrame:
    """Events that count 1 from when they happen and are taken off again after ``span``."""
    return events.withColumn(name, F.lit(1)).unionByName(events.withColumn("at", _later("at", span)).withColumn(name, F.lit(-1)))


def _with_history(found: DataFrame, trips: DataFrame, events: DataFrame, key: str, sums: list[str], piece: int, last: str | None = None) -> DataFrame:
    """Adds to ``found`` the sum of each of ``sums``, and the greatest ``last``, over the key's events before the request.

    Events and requests meet in pieces of ``piece`` microseconds of a key's
    time; what lies before a piece comes from totals of the pieces. ``trips``
    are the stored rows that ``found`` was made from.
    """
    number = lambda at: F.floor(F.unix_micros(at) / F.lit(piece))
    events = events.where(F.col(key).isNotNull() & F.col("at").isNotNull()).withColumn("piece", number("at"))
    # Requests without a key are spread out, as they match nothing.
    asked = lambda some: some.withColumn("piece", F.when(F.col(key).isNull(), F.col("trip_id")).otherwise(number("requested_at")))
    over = {name: F.sum(name) for name in sums} | ({last: F.max(last)} if last else {})

    pieces = events.select(key, "piece", *over).unionByName(
        asked(trips.where(F.col(key).isNotNull())).select(key, "piece"), allowMissingColumns=True
    )
    totals = pieces.groupBy(key, "piece").agg(*[how.alias(name) for name, how in over.items()])
    earlier = Window.partitionBy(key).orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select(key, "piece", *[how.over(earlier).alias(f"{name}_earlier") for name, how in over.items()])

    # At the same instant a request comes first, so it doesn't count the event.
    requests = asked(found).withColumn("at", F.col("requested_at")).withColumn("is_event", F.lit(False))
    both = requests.unionByName(events.select(key, "piece", "at", *over).withColumn("is_event", F.lit(True)), allowMissingColumns=True)
    so_far = Window.partitionBy(key, "piece").orderBy("at", "is_event").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    met = both.select(*found.columns, "piece", "is_event", *[how.over(so_far).alias(name) for name, how in over.items()])
    joined = met.where(~F.col("is_event")).join(totals, [key, "piece"], "left")
    added = [(F.coalesce(name, F.lit(0)) + F.coalesce(f"{name}_earlier", F.lit(0))).alias(name) for name in sums]
    newest = [F.coalesce(last, f"{last}_earlier").alias(last)] if last else []
    return joined.select(*found.columns, *added, *newest)


def trip_history_features(stg_trips: DataFrame) -> DataFrame:
    """One row per requested trip with counts of other trips that were over, or
    requested, before it. Nothing that happens at its request or later has an
    influence, so the rows can train models on what is known at that moment.

    Trips pass the events of their rider, driver and city once each, in pieces
    of a day or an hour, so no rider, driver or city fills one task. An event
    that counts for a week or an hour is taken off again after that time. A
    trip whose own times lie before its request is taken out of its own counts.
    A NULL rider, driver or city gives NULL in its columns.
    """
    stored = materialize(
        stg_trips.select("trip_id", "requested_at", "rider_id", "driver_id", "city_id", "trip_status", "dropped_off_at", "updated_at")
    )
    trips = stored.where("requested_at is not null")
    done, left = stored.where("trip_status = 'completed'"), stored.where("trip_status = 'cancelled'")

    rides = done.select("rider_id", F.col("dropped_off_at").alias("at"), F.col("trip_id").alias("event_trip"))
    rides = rides.where("rider_id is not null and at is not null")
    rides = materialize(previous_in_order(rides, "rider_id", "at", "event_trip", [], store=False))
    by_rider = rides.select("rider_id", "at", F.lit(1).alias("completed"), F.struct("at", "event_trip", "prev_at").alias("ride")).unionByName(
        left.select("rider_id", F.col("updated_at").alias("at"), F.lit(1).alias("cancelled")), allowMissingColumns=True
    )
    by_driver = _within(done.select("driver_id", F.col("dropped_off_at").alias("at")), "driven", 7 * DAY)
    by_city = _within(stored.select("city_id", F.col("requested_at").alias("at")), "city", HOUR)
    found = _with_history(trips, trips, by_rider, "rider_id", ["completed", "cancelled"], DAY, "ride")
    found = _with_history(found, trips, by_driver, "driver_id", ["driven"], DAY)
    found = _with_history(found, trips, by_city, "city_id", ["city"], HOUR)

    own = lambda status, at: F.coalesce(((F.col("trip_status") == status) & (F.col(at) < F.col("requested_at"))).cast("long"), F.lit(0))
    age = F.unix_micros("requested_at") - F.unix_micros("dropped_off_at")
    own_week = F.when(age <= 7 * DAY, own("completed", "dropped_off_at")).otherwise(0)
    last = F.when(F.col("ride.event_trip") == F.col("trip_id"), F.col("ride.prev_at")).otherwise(F.col("ride.at"))

    def known(key: str, value: Column) -> Column:
        return F.when(F.col(key).isNotNull(), value)

    return found.select(
        "trip_id",
        "requested_at",
        known("rider_id", F.col("completed") - own("completed", "dropped_off_at")).alias("rider_completed_trips"),
        ((F.unix_micros("requested_at") - F.unix_micros(last)) / F.lit(float(DAY))).alias("rider_days_since_dropoff"),
        known("rider_id", F.col("cancelled") - own("cancelled", "updated_at")).alias("rider_cancelled_trips"),
        known("driver_id", F.col("driven") - own_week).alias("driver_completed_trips_7d"),
        known("city_id", F.col("city")).alias("city_requests_1h"),
    )


def run_trip_history_features(spark: SparkSession, raw_dir: str) -> DataFrame:
    return trip_history_features(Models(spark, raw_dir).stg_trips)
