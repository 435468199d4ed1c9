"""Results don't depend on the zone of the machine that runs a job."""

import os
import subprocess
import sys

import pytest

JOB = """
import datetime as dt, sys, tempfile
from pyspark.sql import SparkSession
from pyspark.sql import functions as F
folder = tempfile.mkdtemp(prefix="zones-")
spark = (SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false")
         .config("spark.sql.shuffle.partitions", "2").config("spark.checkpoint.dir", folder).getOrCreate())
from farebox.plans import checks, incremental, models, revenue
from farebox.session import configure
from farebox.sources.raw import LOAD_TIME, land, read_raw
configure(spark)
data = sys.argv[1]
for df in (checks.run_source_freshness(spark, data), revenue.run_stuck_trips(spark, data)):
    text = df.select([F.col(c).cast("string") for c in df.columns])
    print("RESULT", sorted(map(str, text.collect())))
trips = read_raw(spark, data, "trips_raw")
landed = land(None, trips.drop(LOAD_TIME).limit(1), dt.datetime(2026, 7, 15))
print("RESULT", landed.select(F.unix_micros(LOAD_TIME)).first()[0])
last = trips.agg(F.unix_micros(F.max(LOAD_TIME))).first()[0]
ends = [last - 200 * 86_400_000_000, last - 90 * 86_400_000_000, last]
merged = incremental.upsert_stg_trips_batches(spark, trips, folder + "/state", ends)
staged = models.run_stg_trips(spark, data)
print("RESULT", merged.count(), merged.exceptAll(staged.select(merged.columns)).count())
"""


def results(zone: str, data: str) -> list[str]:
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = os.environ | {"TZ": zone, "PYTHONPATH": root}
    done = subprocess.run([sys.executable, "-c", JOB, data], env=env, capture_output=True, text=True, timeout=300)
    assert done.returncode == 0, done.stderr[-2000:]
    return [line for line in done.stdout.splitlines() if line.startswith("RESULT")]


@pytest.mark.parametrize("zone", ["Asia/Kolkata", "America/New_York"])
def test_same_rows_in_every_zone(sf001, zone):
    found = results(zone, sf001)
    assert found == results("UTC", sf001)
    assert found[-2] == "RESULT 1784073600000000"
    assert found[-1].endswith(" 0")
