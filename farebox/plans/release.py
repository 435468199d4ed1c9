"""Releasing checked marts: new rows take over a mart's name only if its checks pass."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.operators.quality import failure_counts
from farebox.plans.build import DEFAULT_NAMESPACES, store_marts
from farebox.plans.checks import all_checks
from farebox.plans.models import MART_MODELS, Models
from farebox.plans.views import publish_views
from farebox.session import materialize
from farebox.sources.catalog import point_table, publish_table, write_version

#: The last release's checks, one row each, published beside the marts.
REPORT = "mart_checks"


def release_marts(
    spark: SparkSession, raw_dir: str, target: str, namespace: str = DEFAULT_NAMESPACES["marts"], check: bool = True
) -> DataFrame:
    """Build the marts of ``raw_dir`` and release those that pass their checks.

    Staging and intermediate models are saved as views over the raw tables.
    Every mart is first written beside its published rows, under
    ``target/<namespace>``. A mart's checks compare it with the other new
    marts. If one fails, the mart keeps the rows it last published; otherwise
    its name moves to the new ones. A stop at any point leaves each name on
    complete rows, old or new. With ``check=False`` all marts are released.

    Returns one row per mart: ``mart_name``, ``failed_checks``, ``released`` and
    ``published_rows``, read back by name (NULL if the mart has never been
    released). ``<namespace>.mart_checks`` holds the failures of every check.
    """
    publish_views(spark, raw_dir)
    paths = store_marts(Models(spark, raw_dir), lambda df, name: write_version(df, name, target, namespace))
    failed = {}
    if check:
        new = {name: spark.read.parquet(path) for name, path in paths.items()}
        report = materialize(failure_counts(new, [c for c in all_checks() if c.table in new]))
        publish_table(report, REPORT, target, namespace)
        per_mart = report.groupBy("table_name").agg(F.count_if(F.col("failures") > 0))
        failed = {name: n for name, n in per_mart.collect()}  # five marts
    rows = []
    for name in MART_MODELS:
        released = not failed.get(name)
        if released:
            point_table(spark, namespace, name, paths[name])
        published = f"`{namespace}`.`{name}`"
        n = spark.table(published).count() if spark.catalog.tableExists(published) else None
        rows.append((name, failed.get(name, 0), released, n))
    return spark.createDataFrame(rows, "mart_name string, failed_checks long, released boolean, published_rows long")
