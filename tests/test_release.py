"""Saved views, tables that stay readable, and marts released only when checked."""

import shutil

import pytest
from pyspark.sql import functions as F

from farebox.plans import release
from farebox.plans.models import INTERMEDIATE_MODELS, MART_MODELS, STAGING_MODELS, Models
from farebox.plans.views import publish_views
from farebox.sources.catalog import publish_table
from tests.oracle import normalize, spark_rows


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_saved_views_return_the_models(spark, which, request):
    raw_dir = request.getfixturevalue(which)
    publish_views(spark, raw_dir)
    models = Models(spark, raw_dir)
    for name in STAGING_MODELS + INTERMEDIATE_MODELS:
        view, model = spark.table(f"`{name.split('_')[0]}`.{name}"), models.table(name)
        assert [(f.name, f.dataType) for f in view.schema] == [(f.name, f.dataType) for f in model.schema], name
        assert normalize(spark_rows(view)) == normalize(spark_rows(model)), name


def test_rebuild_keeps_earlier_readers_working(spark, tmp_path):
    publish_table(spark.range(3), "numbers", str(tmp_path), "kept")
    reader = spark.read.parquet(*spark.table("kept.numbers").inputFiles())
    publish_table(spark.range(5), "numbers", str(tmp_path), "kept")
    assert (reader.count(), spark.table("kept.numbers").count()) == (3, 5)
    publish_table(spark.range(2).select("id", F.lit("x").alias("more")), "numbers", str(tmp_path), "kept")
    assert spark.table("kept.numbers").columns == ["id", "more"]


def clean_raw(spark, sf001, folder):
    """The raw tables with trips cut to those whose references all exist."""
    models = Models(spark, sf001)
    trips = models.raw["trips_raw"].where("trip_id is not null and requested_at >= '2021-01-01'")
    for name in ("rider", "driver"):
        trips = trips.join(models.table(f"stg_{name}s").select(f"{name}_id"), f"{name}_id", "left_semi")
    trips = trips.join(models.stg_cities.select("city_id"), "city_id", "left_semi")
    for name, table in models.raw.all().items():
        (trips.select(table.columns) if name == "trips_raw" else table).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def test_only_marts_that_pass_are_released(spark, sf001, tmp_path):
    good = clean_raw(spark, sf001, tmp_path / "good")
    first = {r.mart_name: r for r in release.release_marts(spark, good, str(tmp_path), "shown").collect()}
    assert set(first) == set(MART_MODELS) and all(r.released for r in first.values())

    # One more trip, of a rider that nobody knows.
    bad = tmp_path / "bad"
    shutil.copytree(good, bad)
    trips = spark.read.parquet(f"{good}/trips_raw.parquet")
    stray = trips.limit(1).withColumn("trip_id", F.lit(-1).cast("long")).withColumn("rider_id", F.lit(-1).cast("long"))
    stray.write.mode("append").parquet(f"{bad}/trips_raw.parquet")
    second = {r.mart_name: r for r in release.release_marts(spark, str(bad), str(tmp_path), "shown").collect()}
    assert [name for name, r in second.items() if not r.released] == ["fct_trips"]
    assert second["fct_trips"].failed_checks == 1
    assert second["fct_trips"].published_rows == first["fct_trips"].published_rows
    assert spark.table("shown.fct_trips").where("trip_id = -1").isEmpty()
    failing = spark.table("shown.mart_checks").where("failures > 0").collect()
    assert [(r.table_name, r.column_name, r.check_name, r.failures) for r in failing] == [("fct_trips", "rider_id", "relationships", 1)]


def test_a_stop_midway_leaves_published_marts(spark, sf001, tmp_path, monkeypatch):
    before = {r.mart_name: r.published_rows for r in release.release_marts(spark, sf001, str(tmp_path), "halted", check=False).collect()}

    def stop(df, name, *rest):
        if name == "dim_rider":
            raise RuntimeError("stopped")
        return write(df.limit(1), name, *rest)

    write = release.write_version
    monkeypatch.setattr(release, "write_version", stop)
    with pytest.raises(RuntimeError, match="stopped"):
        release.release_marts(spark, sf001, str(tmp_path), "halted", check=False)
    assert {name: spark.table(f"halted.{name}").count() for name in MART_MODELS} == before
