"""Merging raw rows batch by batch: equal to a full build, and only where rows arrive."""

import glob
import os

import pytest
from pyspark.sql import functions as F

from farebox.plans import incremental
from farebox.plans.models import Models
from farebox.plans.staging import TRIP_ORDER, newest
from farebox.sources.raw import LOAD_TIME, read_raw
from tests.oracle import normalize, spark_rows


def ends(*tables, parts):
    """Extraction times that cut the tables into ``parts`` batches, in epoch microseconds."""
    times = sorted(r[0] for t in tables for r in t.select(F.unix_micros(LOAD_TIME)).distinct().collect())
    return [times[len(times) * k // parts - 1] for k in range(1, parts + 1)]


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_merged_fact_equals_full_build(spark, which, tmp_path, request):
    raw_dir = request.getfixturevalue(which)
    models = Models(spark, raw_dir)
    trips, payments = (read_raw(spark, raw_dir, t) for t in ("trips_raw", "payments_raw"))
    cuts = ends(trips, payments, parts=5)
    incremental.incremental_fct_trips(spark, trips, payments, str(tmp_path), cuts[:2])
    merged = incremental.incremental_fct_trips(spark, trips, payments, str(tmp_path), cuts)  # goes on after a stop
    assert normalize(spark_rows(merged)) == normalize(spark_rows(models.fct_trips))
    staged = incremental.upsert_stg_trips_batches(spark, trips, str(tmp_path / "staged"), cuts)
    assert normalize(spark_rows(staged)) == normalize(spark_rows(models.stg_trips))


def test_merge_leaves_other_buckets_alone(spark, sf001, tmp_path):
    trips, payments = (read_raw(spark, sf001, t) for t in ("trips_raw", "payments_raw"))
    (last,) = ends(trips, payments, parts=1)
    incremental.incremental_fct_trips(spark, trips, payments, str(tmp_path), [last])
    late = trips.where("trip_id is not null").limit(1).withColumn(LOAD_TIME, F.timestamp_micros(F.lit(last + 5)))
    late = late.withColumn("updated_at", F.col(LOAD_TIME)).withColumn("status", F.lit("no_show"))
    trips = spark.createDataFrame(trips.unionByName(late).collect(), trips.schema)
    fact = incremental.incremental_fct_trips(spark, trips, payments, str(tmp_path), [last, last + 10])
    assert fact.where("trip_status = 'no_show'").count() == 1 + Models(spark, sf001).fct_trips.where("trip_status = 'no_show'").count()
    for name in ("trips", "fact"):
        assert len(glob.glob(os.path.join(tmp_path, name, "v=00000002", "bucket=*"))) == 1
    assert not glob.glob(os.path.join(tmp_path, "payments", "v=00000002", "bucket=*"))


def test_a_merge_deals_out_its_rows_once(spark, sf001, tmp_path):
    state = incremental.BucketedState(spark, str(tmp_path), 4)
    rows = state.dealt(read_raw(spark, sf001, "trips_raw"), "trip_id")
    merged = newest(rows, "trips_raw", TRIP_ORDER, [incremental.BUCKET])
    assert merged._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    state.replace("trips", merged)
    files = glob.glob(os.path.join(tmp_path, "trips", "v=00000001", "bucket=*", "*.parquet"))
    assert len(files) == len({os.path.dirname(f) for f in files}) == 4


def test_a_merge_without_commit_does_not_count(spark, sf001, tmp_path, monkeypatch):
    trips = read_raw(spark, sf001, "trips_raw")
    cuts = ends(trips, parts=2)
    before = incremental.upsert_stg_trips_batches(spark, trips, str(tmp_path), cuts[:1]).count()

    def stop(self, upto):
        raise RuntimeError("stopped")

    with monkeypatch.context() as m:
        m.setattr(incremental.BucketedState, "commit", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            incremental.upsert_stg_trips_batches(spark, trips, str(tmp_path), cuts)
    assert incremental.upsert_stg_trips_batches(spark, trips, str(tmp_path), cuts[:1]).count() == before
    assert incremental.upsert_stg_trips_batches(spark, trips, str(tmp_path), cuts).count() == Models(spark, sf001).stg_trips.count()
