"""Idempotent micro-batch sinks and the change logs they build."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

BATCH = "batch"


def batch_path(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/{BATCH}={batch_id:012d}"


def write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    """Write one micro-batch's rows to its own folder, replacing any earlier
    attempt of the same batch, so a replay after a restart writes once."""
    df.write.mode("overwrite").parquet(batch_path(root, batch_id))


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def read_log(spark: SparkSession, root: str, schema: T.StructType, before_batch: int | None = None) -> DataFrame:
    """All rows written by the sink so far (optionally only earlier batches),
    with the batch number as column ``batch``."""
    full = T.StructType(list(schema.fields) + [T.StructField(BATCH, T.LongType(), True)])
    if not path_exists(spark, root):
        return spark.createDataFrame([], full)
    df = spark.read.schema(full).parquet(root)
    if before_batch is not None:
        df = df.where(df[BATCH] < before_batch)
    return df


def run_until_idle(query: StreamingQuery) -> StreamingQuery:
    """Process everything available at the source, then stop the query."""
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    return query
