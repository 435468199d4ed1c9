"""Publishing models: named views for staging and intermediate layers,
Parquet tables for the marts, and appends for raw landing.

A table's rows are never written over. Every build goes to a folder of its
own, and the table's name moves there once the build is complete, so readers
see the old rows or the new ones and a stop midway changes nothing. Folders
of earlier builds stay; remove them when no reader needs them.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession

from farebox.sources.raw import LOAD_TIME, land


DEFAULT_NAMESPACE = "marts"


def resolve_namespace(custom: str | None, default: str) -> str:
    """The layer namespace: the given name trimmed, else the default."""
    if custom is None:
        return default
    return custom.strip()


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Expose a model under ``name`` without storing rows."""
    df.createOrReplaceTempView(name)
    return df


def table_path(root: str, name: str, namespace: str | None = None) -> str:
    root = root.rstrip("/")
    return f"{root}/{namespace}/{name}" if namespace else f"{root}/{name}"


def write_version(df: DataFrame, name: str, root: str, namespace: str | None = None) -> str:
    """Write a complete new build of a table beside the earlier ones; returns its folder."""
    path = f"{table_path(root, name, namespace)}/{uuid.uuid4().hex[:12]}"
    df.write.parquet(path)
    return path


def point_table(spark: SparkSession, namespace: str, name: str, path: str) -> None:
    """Let ``<namespace>.<name>`` read the Parquet files at ``path``.

    Moving an existing name is one change in the catalog. Only a build with
    other columns registers the name anew; the files are never touched.
    """
    table = f"`{namespace}`.`{name}`"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{namespace}`")
    if spark.catalog.tableExists(table) and spark.table(table).schema == spark.read.parquet(path).schema:
        spark.sql(f"ALTER TABLE {table} SET LOCATION '{path}'")
        spark.catalog.refreshTable(table)
        return
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    spark.catalog.createTable(table, path=path, source="parquet")


def publish_table(
    df: DataFrame, name: str, root: str, namespace: str | None = None, default: str = DEFAULT_NAMESPACE
) -> str:
    """Write a mart as Parquet and let its name read the new rows.

    Afterwards ``spark.table("<namespace>.<name>")`` reads them. Returns the
    folder of this build.
    """
    namespace = resolve_namespace(namespace, default)
    path = write_version(df, name, root, namespace)
    point_table(df.sparkSession, namespace, name, path)
    return path


def _batch_folder(extracted_at) -> str:
    if isinstance(extracted_at, _dt.datetime):
        text = extracted_at.strftime("%Y%m%dT%H%M%S%f")
    else:
        text = "".join(ch for ch in str(extracted_at) if ch.isalnum())
    return f"extracted={text}"


def land_into(
    spark: SparkSession, raw_path: str, extract: DataFrame, extracted_at
) -> DataFrame:
    """Append one stamped extract to the raw table stored at ``raw_path``.

    Each extract goes to its own folder named after its extraction time, so
    earlier loads are never overwritten and a rerun with the same time after
    a stop replaces only its own folder: the extract is landed once. Returns
    the raw table after landing.
    """
    existing = spark.read.option("recursiveFileLookup", "true").parquet(raw_path)
    stamped = land(existing.limit(0), extract, extracted_at).select(*existing.columns)
    stamped.write.mode("overwrite").parquet(f"{raw_path.rstrip('/')}/{_batch_folder(extracted_at)}")
    return spark.read.option("recursiveFileLookup", "true").parquet(raw_path).select(*existing.columns)


__all__ = ["LOAD_TIME", "point_table", "publish_table", "publish_view", "resolve_namespace", "table_path", "land_into", "write_version"]
