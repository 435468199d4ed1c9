"""Exact duplicates by content hash, confirmed on the texts themselves."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm.columns import ascii_lower
from farebox.session import configure, materialize


def exact_copies(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    prefer: str = "smallest",
    content_hash: Callable[[Column], Column] = F.md5,
) -> DataFrame:
    """Group documents whose texts are equal after lower-casing A-Z.

    Texts are grouped by their 128-bit ``content_hash`` together with their
    bytes, so two texts that only share a hash never meet in one group. The
    grouping combines rows before the shuffle: a text that fills a third of
    the table leaves each task as one row. Documents then find their group by
    hash alone, in a join that Spark can split where one hash is hot. Only if
    some hash stands for several texts are the texts compared there as well.

    ``prefer`` says whether the row with the ``smallest`` or ``largest`` id
    stays. A NULL text counts as empty. A NULL id never wins against another
    id; a group of NULL ids only has a NULL ``keep_id`` and keeps its rows.
    Rows that repeat the kept id with the same text are all marked kept.

    Returns one row per input row: id, ``keep_id``, ``group_size``, ``kept``
    and ``text_sha256`` of the normalised text.
    """
    pick = {"smallest": F.min, "largest": F.max}[prefer]
    text = ascii_lower(F.coalesce(F.col(text_col), F.lit("")))
    keyed = docs.select(F.col(id_col).alias("id"), text.alias("body")).withColumn("hash", content_hash("body"))
    groups = materialize(
        keyed.groupBy("hash", "body")
        .agg(pick("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        .withColumn("text_sha256", F.sha2("body", 256))
    )
    shared = groups.groupBy("hash").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("hash")
    on = ["hash"] if shared.isEmpty() else ["hash", "body"]
    found = keyed.select("id", *on).join(groups.select(*on, "keep_id", "group_size", "text_sha256"), on)
    return found.select(
        F.col("id").alias(id_col),
        "keep_id",
        "group_size",
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
        "text_sha256",
    )


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which document of each set of equal texts stays: the one with the largest id."""
    return exact_copies(configure(spark).read.parquet(f"{folder}/documents.parquet"), prefer="largest")
