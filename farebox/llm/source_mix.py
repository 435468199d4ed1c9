"""Mixing sources to target weights by systematic sampling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farebox.llm.columns import word_count
from farebox.operators.ranking import global_position
from farebox.session import configure, materialize


def source_targets(
    sizes: DataFrame, weights: Sequence[int] = (1, 2, 3), share: float = 1.0, max_repeats: float = 3.0
) -> DataFrame:
    """Target size of each source.

    Sources in code-point order (NULL last) take the ``weights`` in turn and
    divide ``share`` of the total size by weight. No target exceeds
    ``max_repeats`` times its source's size; what is above goes to the other
    sources by weight until none is above. Each pass over the small table of
    sources brings back one row: what the capped sources take and the weight
    of the rest.

    ``sizes`` has a row per document with ``source`` and ``size``. Returns
    ``source``, ``source_size`` and ``target``.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    ranked = global_position(totals, [F.col("source").asc_nulls_last()], "nth")
    turn = F.element_at(F.array(*map(F.lit, weights)), ((F.col("nth") - 1) % len(weights) + 1).cast("int"))
    sources = materialize(
        ranked.select("source", "source_size", turn.alias("weight"), (F.col("source_size") * max_repeats).alias("most"))
    )
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    each, capped = 0.0, -1
    while True:
        above = F.col("most") < F.col("weight") * F.lit(each)
        taken, rest, n = sources.agg(
            F.coalesce(F.sum(F.when(above, F.col("most"))), F.lit(0.0)),
            F.coalesce(F.sum(F.when(~above, F.col("weight"))), F.lit(0)),
            F.count(F.when(above, 1)),
        ).first()
        if n == capped or not rest:
            break
        each, capped = max(0.0, total * share - taken) / rest, n
    target = F.least(F.col("most"), F.col("weight") * F.lit(each))
    return sources.select("source", "source_size", target.cast("double").alias("target"))


def mix_sources(
    docs: DataFrame,
    source_col: str = "source",
    size_col: str = "size",
    order: Sequence[str] = ("doc_id",),
    weights: Sequence[int] = (1, 2, 3),
    share: float = 1.0,
    max_repeats: float = 3.0,
    seed: int = 314,
) -> DataFrame:
    """How often each document enters a mix that meets every source's target.

    A document is expected in the mix ``target / source_size`` times, the same
    for all documents of a source. Those expected copies are summed along the
    source, a random offset is added, and the document is emitted once for
    every integer that its stretch of the sum crosses: ``floor`` or ``ceil``
    of its expectation, and never more than ``max_repeats`` for whole limits.
    Along each source the documents lie in order of size, so neighbours that
    stand in for each other have nearly equal sizes and the source's taken
    size misses its target by less than about one document.

    The sums use positions in one range-partitioned order, so a source with a
    third of all rows is spread over many tasks. ``order`` breaks ties between
    equal sizes and should identify rows; rows that agree in it are
    interchangeable. A NULL source is a source of its own, a NULL size counts
    as 0, and an empty table gives an empty mix. The same input and seed give
    the same mix.

    Returns the rows of ``docs`` with ``source_size``, ``target`` and
    ``copies``, which replace columns of these names.
    """
    sized = docs.drop("source_size", "target", "copies").withColumns(
        {"__source": F.col(source_col), "__size": F.coalesce(F.col(size_col), F.lit(0)).cast("long")}
    )
    by = [F.col("__source").asc_nulls_last(), F.col("__size").desc(), *(F.col(c).asc_nulls_last() for c in order)]
    placed = global_position(sized, by, "__nth")
    sizes = placed.select(F.col("__source").alias("source"), F.col("__size").alias("size"))
    firsts = placed.groupBy(F.col("__source").alias("s")).agg(F.min("__nth").alias("__first"))
    targets = source_targets(sizes, weights, share, max_repeats)
    per_source = materialize(
        targets.join(firsts, targets["source"].eqNullSafe(firsts["s"])).select(
            F.col("source").alias("__s"), "source_size", "target", "__first"
        )
    )
    expected = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    offset = F.pmod(F.xxhash64(F.lit(seed)), F.lit(1_000_003)) / F.lit(1_000_003.0)
    nth = F.col("__nth") - F.col("__first")
    crossed = F.floor((nth + 1) * expected + offset) - F.floor(nth * expected + offset)
    return (
        placed.join(per_source, placed["__source"].eqNullSafe(per_source["__s"]))
        .withColumn("copies", crossed.cast("long"))
        .drop("__source", "__size", "__nth", "__s", "__first")
    )


def mixed_documents(docs: DataFrame, text_col: str = "text", source_col: str = "source", id_col: str = "doc_id") -> DataFrame:
    """The mix itself: rows of ``docs``, each as often as it is taken, sized by words.

    Texts take no part in counting the copies: ordered by size, the long ones
    would meet in a few tasks. They are dealt out once, by source, id and text
    hash, to meet their copies. Rows that agree in all three share their copies
    evenly.
    """
    parts = {"source": F.col(source_col), "id": F.col(id_col), "text_hash": F.xxhash64(text_col)}
    columns = [part.alias(name) for name, part in parts.items()]
    sized = materialize(docs.select(*columns, word_count(F.col(text_col)).alias("size")))
    # As a structure, the key also matches where its source or id is NULL.
    taken = (
        mix_sources(sized, order=("id", "text_hash"))
        .groupBy(F.struct(*parts).alias("key"))
        .agg(F.sum("copies").alias("copies"), F.count(F.lit(1)).alias("alike"))
        .where("copies > 0")
    )
    # Keys of one type, so that rows numbered by key need no second shuffle to be joined by it.
    key = F.struct(*columns).cast(taken.schema["key"].dataType)
    nth = F.row_number().over(Window.partitionBy("key").orderBy("key"))
    rows = docs.select(F.struct("*").alias("row"), key.alias("key")).withColumn("nth", nth)
    share = F.expr("copies div alike + if(nth <= copies % alike, 1, 0)")
    mix = rows.join(taken, "key").select("row", share.alias("copies")).where("copies > 0")
    return mix.select("row", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select("row.*")


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of all documents takes from each, with its source's target."""
    docs = configure(spark).read.parquet(f"{folder}/documents.parquet")
    sized = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"))
    mix = mix_sources(sized)
    return mix.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
