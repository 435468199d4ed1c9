"""Raw tables without the rows that the loader extracted again unchanged."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.operators.sets import union_all
from farebox.session import configure, scratch_path
from farebox.sources.catalog import point_table, write_version
from farebox.sources.raw import LOAD_TIME, RAW_TABLES, RawTables


def without_copies(raw: DataFrame) -> DataFrame:
    """One row of each set that is equal but for its extraction time: the last extracted.

    NULL equals NULL and text is compared exactly. No staging model can tell the
    difference, since the newest of equal versions is the one it would pick.
    """
    rest = [F.col(f"`{c}`") for c in raw.columns if c != LOAD_TIME]
    return raw.groupBy(*rest).agg(F.max(LOAD_TIME).alias(LOAD_TIME)).select([f"`{c}`" for c in raw.columns])


def compact_raw_tables(spark: SparkSession, raw_dir: str, target: str, namespace: str = "raw") -> DataFrame:
    """Write the compacted raw tables under ``target`` and let their names read them.

    ``<namespace>.<table>`` moves to the compacted rows only after all six tables
    are complete. The files in ``raw_dir`` are never touched, so a stop midway
    loses nothing and a rerun starts afresh. Extracts that land in ``raw_dir``
    while this runs are not in the new files: hold landings back until it ends.

    Returns one row per table: ``table_name``, ``rows_before``, ``rows_after`` and
    ``rows_removed``.
    """
    raw = RawTables(configure(spark), raw_dir)
    paths = {name: write_version(without_copies(raw[name]), name, target, namespace) for name in RAW_TABLES}
    for name, path in paths.items():
        point_table(spark, namespace, name, path)
    size = lambda df, column: df.agg(F.count(F.lit(1)).alias(column))
    counts = [
        size(raw[name], "rows_before").join(size(spark.read.parquet(path), "rows_after"), F.lit(True)).withColumn("table_name", F.lit(name))
        for name, path in paths.items()
    ]
    return union_all(counts).select(
        "table_name", "rows_before", "rows_after", (F.col("rows_before") - F.col("rows_after")).alias("rows_removed")
    )


def run_compact_raw_tables(spark: SparkSession, raw_dir: str) -> DataFrame:
    return compact_raw_tables(spark, raw_dir, scratch_path(configure(spark), "compacted"))
