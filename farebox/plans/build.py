"""The whole build: raw tables to the five published marts.

Staging and intermediate models are published as named views; the marts are
written as Parquet tables whose names move to the new rows when they are
complete. The build reads all raw history every time, so late and stale rows
settle the same way as in a clean first build, and rerunning on unchanged
input writes identical marts.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.operators.sets import union_all
from farebox.plans import intermediate as inter
from farebox.plans import marts
from farebox.plans.models import INTERMEDIATE_MODELS, MART_MODELS, STAGING_MODELS, Models
from farebox.session import scratch_path
from farebox.sources.catalog import publish_table, publish_view, resolve_namespace

DEFAULT_NAMESPACES = {"staging": "stg", "intermediate": "int", "marts": "marts"}


def store_marts(models: Models, store: Callable[[DataFrame, str], str]) -> dict[str, str]:
    """Build the five marts and pass each with its name to ``store``, which
    writes it and returns its folder.

    The fact comes first. The lifetime totals behind ``dim_driver`` and
    ``dim_rider`` need only the driver or rider id, status and net revenue
    of every enriched trip, and the written fact holds exactly those rows,
    so they are computed from the stored fact (three columns read from
    Parquet) instead of rebuilding or caching the enriched trips. That also
    cuts the lineage: a lost executor re-reads files.
    """
    paths = {"fct_trips": store(models.fct_trips, "fct_trips")}
    stored_fact = models.spark.read.parquet(paths["fct_trips"])
    paths["dim_city"] = store(models.dim_city, "dim_city")
    paths["dim_driver"] = store(marts.dim_driver(inter.int_drivers(models.stg_drivers, stored_fact)), "dim_driver")
    paths["dim_rider"] = store(marts.dim_rider(inter.int_riders(models.stg_riders, stored_fact)), "dim_rider")
    paths["dim_date"] = store(models.dim_date, "dim_date")
    return paths


def build_marts(
    models: Models,
    target: str,
    namespace: str | None = None,
) -> DataFrame:
    """Build every model and publish the marts, stored under ``target/<namespace>``.

    Returns one row per mart: ``mart_name`` and ``row_count`` as written.
    """
    spark = models.spark
    ns = resolve_namespace(namespace, DEFAULT_NAMESPACES["marts"])
    for name in STAGING_MODELS + INTERMEDIATE_MODELS:
        publish_view(models.table(name), name)
    paths = store_marts(models, lambda df, name: publish_table(df, name, target, ns))
    counts = [
        spark.read.parquet(paths[name]).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("mart_name"), F.col("row_count").cast("long")
        )
        for name in MART_MODELS
    ]
    return union_all(counts)


def run_build_marts(spark: SparkSession, raw_dir: str) -> DataFrame:
    return build_marts(Models(spark, raw_dir), scratch_path(spark, "warehouse"))
