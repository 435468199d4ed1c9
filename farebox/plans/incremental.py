"""Incremental maintenance of the staged trips and of the trip fact.

Instead of rebuilding from all raw history, each run merges the raw rows
extracted since the last merged extraction time. Stored tables are split into
buckets by a hash of their key, and a merge reads and rewrites only the buckets
that its rows fall into, so it costs what the batch costs; the files of all
other buckets stay as they are. A merge counts from the moment its commit is
complete. The commit lists the folder of every bucket and names the last merged
extraction time, so a run stopped half way resumes from the commit before.

Keeping the newest version per key is a maximum under the staging order,
which is associative and commutative: merging several pending batches in
one step gives the same state as merging them one by one, and merging a
batch again changes nothing. ``max_batches_per_merge`` trades the number of
merge jobs against their size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.functions.money import EXACT
from farebox.functions.time import epoch_micros, utc_instant
from farebox.operators.dedup import latest_per_key
from farebox.plans.intermediate import enrich_trips, int_payments
from farebox.plans.marts import fct_trips
from farebox.plans.staging import PAYMENT_ORDER, TRIP_ORDER, conform_payments, conform_trips, newest
from farebox.sources.raw import LOAD_TIME

_COMMITS = "_commits"
BUCKET = "bucket"


class BucketedState:
    """Named tables stored in buckets, each of which a merge may replace."""

    def __init__(self, spark: SparkSession, root: str, buckets: int):
        self.spark, self.root, self.buckets = spark, root.rstrip("/"), buckets
        self.version, self.upto, self.folders = 0, None, {}
        done = [n for n in self._names(_COMMITS) if "_SUCCESS" in self._names(f"{_COMMITS}/{n}")]
        if done:
            version, _, upto = max(done).partition("_upto=")
            self.version, self.upto = int(version.removeprefix("v=")), int(upto)
            rows = spark.read.parquet(f"{self.root}/{_COMMITS}/{max(done)}").collect()  # one a table and bucket
            self.folders = {(r.name, r.bucket): r.folder for r in rows}
            self.buckets = rows[0].buckets if rows else buckets

    def _names(self, folder: str) -> list[str]:
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{folder}")
        files = path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return [s.getPath().getName() for s in files.listStatus(path)] if files.exists(path) else []

    def bucket(self, key: str):
        return F.pmod(F.xxhash64(F.col(key).cast("long")), F.lit(self.buckets)).cast("int")

    def touched(self, rows: DataFrame, key: str) -> list[int]:
        return [r[0] for r in rows.select(self.bucket(key)).distinct().collect()]

    def read(self, name: str, schema, buckets: Sequence[int] | None = None) -> DataFrame:
        """The table's rows, or those of some buckets."""
        wanted = range(self.buckets) if buckets is None else buckets
        folders = [self.folders[name, b] for b in wanted if (name, b) in self.folders]
        return self.spark.read.schema(schema).parquet(*folders) if folders else self.spark.createDataFrame([], schema)

    def dealt(self, rows: DataFrame, key: str) -> DataFrame:
        """``rows`` with their bucket, each bucket in one task. Work per bucket
        and key, and writing the buckets, then need no further shuffle."""
        return rows.withColumn(BUCKET, self.bucket(key)).repartition(BUCKET)

    def replace(self, name: str, rows: DataFrame) -> None:
        """Write new contents of all buckets that the ``dealt`` rows fall into, beside the old ones."""
        version = f"{name}/v={self.version + 1:08d}"
        rows.write.mode("overwrite").option("compression", "zstd").partitionBy(BUCKET).parquet(f"{self.root}/{version}")
        for folder in self._names(version):
            if folder.startswith(f"{BUCKET}="):
                self.folders[name, int(folder.removeprefix(f"{BUCKET}="))] = f"{self.root}/{version}/{folder}"

    def commit(self, upto: int) -> None:
        """Make everything replaced since the last commit count, all at once."""
        self.version, self.upto = self.version + 1, upto
        rows = [(name, bucket, folder, self.buckets) for (name, bucket), folder in self.folders.items()]
        listed = self.spark.createDataFrame(rows, "name string, bucket int, folder string, buckets int")
        listed.coalesce(1).write.mode("overwrite").parquet(f"{self.root}/{_COMMITS}/v={self.version:08d}_upto={upto}")


def _pending(last: int | None, batch_ends: Sequence, per_merge: int) -> list[tuple]:
    ends = sorted(batch_ends)
    if last is not None:
        ends = [e for e in ends if epoch_micros(e) > last]
    groups = [ends[i : i + per_merge] for i in range(0, len(ends), per_merge)]
    return [(g[-1],) for g in groups]


def _batch(raw: DataFrame, after: int | None, upto) -> DataFrame:
    cond = F.col(LOAD_TIME) <= utc_instant(upto)
    if after is not None:
        cond = cond & (F.col(LOAD_TIME) > utc_instant(after))
    return raw.where(cond)


def upsert_stg_trips_batches(
    spark: SparkSession,
    trips_raw: DataFrame,
    root: str,
    batch_ends: Sequence,
    max_batches_per_merge: int = 1,
    buckets: int = 16,
) -> DataFrame:
    """Upsert raw trip batches (each ending at one of ``batch_ends``) into
    the staged trips kept under ``root``; an arriving row replaces the
    stored one only if it is newer by (updated_at, extraction time). Returns
    the staged table after the last batch."""
    state = BucketedState(spark, root, buckets)
    for (upto,) in _pending(state.upto, batch_ends, max_batches_per_merge):
        batch = _batch(trips_raw, state.upto, upto).where("trip_id is not null")
        current = state.read("trips", trips_raw.schema, state.touched(batch, "trip_id"))
        rows = state.dealt(current.unionByName(batch), "trip_id")
        state.replace("trips", newest(rows, "trips_raw", TRIP_ORDER, [BUCKET]))
        state.commit(epoch_micros(upto))
    return conform_trips(state.read("trips", trips_raw.schema))


_SUMS = {
    "payment_count": "long",
    "successful_payment_count": "long",
    "successful_payment_amount": EXACT,
    "successful_payment_fee": EXACT,
    "failed_payment_count": "long",
}


def _payment_sums(payments: DataFrame, sign: int) -> DataFrame:
    """What raw payment versions add to their trips' totals, or take away."""
    totals = int_payments(conform_payments(payments)).where("trip_id is not null")
    return totals.select("trip_id", *[(F.col(c) * sign).cast(kind).alias(c) for c, kind in _SUMS.items()])


def _with_flags(totals: DataFrame) -> DataFrame:
    return totals.where("payment_count > 0").select(
        "*",
        (F.col("payment_count") > 1).alias("multiple_payment_attempts_flag"),
        (F.col("successful_payment_count") > 1).alias("duplicate_successful_payment_flag"),
    )


def incremental_fct_trips(
    spark: SparkSession,
    trips_raw: DataFrame,
    payments_raw: DataFrame,
    root: str,
    batch_ends: Sequence,
    max_batches_per_merge: int = 1,
    buckets: int = 16,
) -> DataFrame:
    """Merge raw trip and payment batches into the trip fact by trip id.

    Each merge updates the newest trip and payment versions. What the new
    payment versions add, less what those before them had added, goes to the
    totals of their trips, also when a payment moved to another trip. The fact
    rows of the trips concerned are then built again and replace the old ones.
    Totals of payments that arrive before their trip wait for it.
    """
    state = BucketedState(spark, root, buckets)
    fact = lambda trips, totals: fct_trips(enrich_trips(conform_trips(trips), _with_flags(totals)))
    sums = _payment_sums(payments_raw.limit(0), 1)
    fact_schema = fact(trips_raw.limit(0), sums).schema
    for (upto,) in _pending(state.upto, batch_ends, max_batches_per_merge):
        new_trips = _batch(trips_raw, state.upto, upto).where("trip_id is not null")
        new_payments = _batch(payments_raw, state.upto, upto).where("payment_id is not null")

        paid = state.touched(new_payments, "payment_id")
        before = state.read("payments", payments_raw.schema, paid)
        payments = state.dealt(before.unionByName(new_payments), "payment_id")
        state.replace("payments", newest(payments, "payments_raw", PAYMENT_ORDER, [BUCKET]))
        ids = new_payments.select("payment_id").distinct()
        after = state.read("payments", payments_raw.schema, paid)
        changes = _payment_sums(after.join(ids, "payment_id", "left_semi").select(after.columns), 1).unionByName(
            _payment_sums(before.join(ids, "payment_id", "left_semi").select(before.columns), -1)
        )
        concerned = changes.select("trip_id").unionByName(new_trips.select("trip_id")).distinct()

        touched = state.touched(concerned, "trip_id")
        old_fact = state.read("fact", fact_schema, touched)
        trips = state.read("trips", trips_raw.schema, touched).unionByName(new_trips)
        state.replace("trips", newest(state.dealt(trips, "trip_id"), "trips_raw", TRIP_ORDER, [BUCKET]))
        totals = state.read("totals", sums.schema, touched).unionByName(changes)
        summed = [F.sum(c).cast(kind).alias(c) for c, kind in _SUMS.items()]
        state.replace("totals", state.dealt(totals, "trip_id").groupBy(BUCKET, "trip_id").agg(*summed))

        only = lambda name, schema: state.read(name, schema, touched).join(concerned, "trip_id", "left_semi")
        rebuilt = fact(only("trips", trips_raw.schema), only("totals", sums.schema))
        both = old_fact.withColumn("rebuilt", F.lit(False)).unionByName(rebuilt.withColumn("rebuilt", F.lit(True)))
        state.replace("fact", latest_per_key(state.dealt(both, "trip_id"), [BUCKET, "trip_id"], ["rebuilt"]).drop("rebuilt"))
        state.commit(epoch_micros(upto))
    return state.read("fact", fact_schema)
