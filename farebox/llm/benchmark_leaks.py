"""Finding benchmark items inside training documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farebox.session import configure, materialize


def shingles(text: Column, words: int = 5) -> Column:
    """All runs of ``words`` consecutive words of ``text``, repeats included.

    Words are compared in lower case and without ASCII punctuation, so
    capitals, punctuation and line breaks don't hide a copy. A text with fewer
    words is one shingle; a text without words, or NULL, has none.
    """
    plain = F.trim(F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"[\s\p{Punct}]+", " "))
    run = rf"[^ ]++(?: [^ ]++){{{words - 1}}}"
    short = rf"^[^ ]++(?: [^ ]++){{0,{max(0, words - 2)}}}$"
    return F.regexp_extract_all(plain, F.lit(rf"(?=({run}|{short}))[^ ]++"), F.lit(1))


def _hashes(df: DataFrame, text_col: str, words: int) -> DataFrame:
    """One row per shingle, as ``hash``, beside the other columns of ``df``."""
    others = [c for c in df.columns if c != text_col]
    # The outer form keeps Spark from working out every text's shingles twice, to filter on their number.
    each = df.select(*others, F.explode_outer(shingles(F.col(text_col), words)).alias("shingle"))
    return each.where(F.col("shingle").isNotNull()).select(*others, F.xxhash64("shingle").alias("hash"))


def benchmark_leaks(
    docs: DataFrame,
    items: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
    words: int = 5,
    threshold: float = 0.8,
) -> DataFrame:
    """Pairs of a document and a benchmark item of which the document holds at
    least ``threshold`` of the distinct shingles.

    The search treats items by size. Each is sketched by its smallest shingle
    hashes, as many as items of its size class can miss at the threshold, and
    one more: a document that holds enough of the item has at least one of
    them, however long the document is. Documents that share a sketch value
    are candidates, and for these the containment is counted exactly.

    Only the sketch values meet all shingles of the documents, and Spark
    broadcasts them only while they are small. Long documents cost one row per
    word and a passage that many documents share costs one row for each.

    Rows with the same id and the same text count as one document. NULL ids
    are kept apart by their text. Empty or NULL texts match nothing.

    Returns id, item id, ``n_item`` and ``n_shared`` shingles,
    ``containment`` and ``text_hash``, which tells rows that share an id apart.
    """
    own = materialize(
        items.select(F.col(item_id_col).alias("item"), F.xxhash64(item_text_col).alias("version"), F.col(item_text_col).alias("body"))
        .transform(_hashes, "body", words)
        .distinct()
    )
    by_item = Window.partitionBy("item", "version")
    size_class_end = F.pow(F.lit(2), F.floor(F.log2("n_item")) + 1) - 1
    spare = F.floor(F.lit(1 - threshold + 1e-9) * size_class_end)
    ranked = own.withColumns(
        {"n_item": F.count(F.lit(1)).over(by_item), "nth": F.row_number().over(by_item.orderBy("hash"))}
    )
    sketches = materialize(ranked.where(F.col("nth") <= spare + 1).select("item", "version", "hash", "n_item"))
    keyed = docs.select(
        F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash"), F.col(text_col).alias("body")
    )
    candidates = materialize(
        _hashes(keyed, "body", words)
        .join(sketches, "hash")
        .select("id", "text_hash", "item", "version", "n_item")
        .distinct()
    )
    found = candidates.select(F.col("id").alias("found_id"), F.col("text_hash").alias("found_hash")).distinct()
    same = keyed["id"].eqNullSafe(found["found_id"]) & (keyed["text_hash"] == found["found_hash"])
    held = _hashes(keyed.join(found, same, "left_semi"), "body", words).distinct()
    wanted = candidates.join(own.withColumnRenamed("item", "i").withColumnRenamed("version", "v"),
                             F.col("item").eqNullSafe(F.col("i")) & (F.col("version") == F.col("v")))
    wanted = wanted.select("id", "text_hash", "item", "version", "n_item", "hash")
    held = held.select(F.col("id").alias("held_id"), F.col("text_hash").alias("held_text"), F.col("hash").alias("held_hash"))
    shared = wanted.join(
        held,
        F.col("id").eqNullSafe(F.col("held_id"))
        & (F.col("text_hash") == F.col("held_text"))
        & (F.col("hash") == F.col("held_hash")),
    )
    counts = shared.groupBy("id", "text_hash", "item", "version", "n_item").agg(F.count(F.lit(1)).alias("n_shared"))
    return counts.where(F.col("n_shared") >= F.lit(threshold) * F.col("n_item") - 1e-9).select(
        F.col("id").alias(id_col),
        F.col("item").alias(item_id_col),
        "n_item",
        "n_shared",
        (F.col("n_shared") / F.col("n_item")).alias("containment"),
        "text_hash",
    )


def without_leaks(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that hold no item of ``items``, with their columns."""
    leaks = benchmark_leaks(docs, items, id_col, text_col)
    bad = materialize(leaks.select(F.col(id_col).alias("__id"), F.col("text_hash").alias("__hash")).distinct())
    same = docs[id_col].eqNullSafe(bad["__id"]) & (F.xxhash64(docs[text_col]) == bad["__hash"])
    return docs.join(bad, same, "left_anti")


def document_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item and how much of it they hold."""
    read = configure(spark).read
    return benchmark_leaks(read.parquet(f"{folder}/documents.parquet"), read.parquet(f"{folder}/benchmark.parquet"))
