"""Training texts whose middle moves to the end, so that a model learns to fill gaps."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm.slices import bounded
from farebox.session import configure, ship_package

#: Marks before the prefix, the suffix and the middle of a text.
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"

#: A unit is a run of the letters A-Z and a-z or one other code point. The
#: pattern reads UTF-8 bytes: a code point's first byte and those that continue it.
UNIT = rb"[A-Za-z]+|[^A-Za-z\x80-\xBF][\x80-\xBF]*"
#: A byte that no UTF-8 text holds.
END = b"\xff"

#: Bytes of text that a task cuts into units at a time.
SLICE_BYTES = 4 << 20


def _pieces(units: pa.ListArray, low: np.ndarray, high: np.ndarray) -> list[pa.Array]:
    """Units up to ``low``, up to ``high`` and the rest of each list, joined."""
    flat, parent = pc.list_flatten(units), pc.list_parent_indices(units).to_numpy()
    ordinal = np.arange(len(flat)) - np.searchsorted(parent, np.arange(len(units)))[parent]
    role = (ordinal >= low[parent]).astype(np.int8) + (ordinal >= high[parent])
    joined = []
    for wanted in range(3):
        chosen = role == wanted
        ends = np.cumsum(np.bincount(parent[chosen], minlength=len(units)))
        lists = pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), flat.filter(pa.array(chosen)))
        joined.append(pc.binary_join(lists, b""))
    return joined


def _rearranged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in bounded(batches, 1, SLICE_BYTES):
        doc_id, text, form, first, second = batch.columns
        marked = pc.replace_substring_regex(text, pattern=UNIT, replacement=rb"\0" + END)
        units = pc.split_pattern(marked, END)  # what follows the last unit is an empty string
        n = pc.list_value_length(units).to_numpy().astype(np.int64) - 1
        cuts = [draw.to_numpy() % (n + 1) for draw in (first, second)]
        prefix, middle, suffix = _pieces(units, np.minimum(*cuts), np.maximum(*cuts))
        p, s, m = (mark.encode() for mark in (PREFIX, SUFFIX, MIDDLE))
        plain = pc.equal(form, "plain")
        moved = pc.if_else(
            pc.equal(form, "spm"),
            pc.binary_join_element_wise(s, suffix, p, prefix, m, middle, b""),
            pc.binary_join_element_wise(p, prefix, s, suffix, m, middle, b""),
        )
        chars = [
            pc.if_else(plain, None, pc.utf8_length(piece.cast(pa.string())).cast(pa.int64())) for piece in (prefix, middle)
        ]
        yield pa.RecordBatch.from_arrays(
            [doc_id, pa.array(n), form, *chars, pc.if_else(plain, text, moved).cast(pa.string())],
            ["id", "n", "form", "prefix_chars", "middle_chars", "output"],
        )


def fill_in_middle(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    seed: int = 1,
    plain_percent: int = 10,
    suffix_first_percent: int = 20,
) -> DataFrame:
    """Cut each text into prefix, middle and suffix and put the middle last.

    Both cuts lie between units, at places drawn from a hash of ``seed`` and the
    id, so reruns agree and no row depends on another. ``form`` tells the order:
    ``psm`` is prefix, suffix, middle; ``spm`` begins with the suffix, in
    ``suffix_first_percent`` of the texts that are rearranged; ``plain`` is the
    text as it was. Plain are ``plain_percent`` of all texts, empty and NULL
    ones (as an empty text) and those that hold one of the marks already.

    One pass without a shuffle. Texts of any length are cut whole; a task holds
    the units of a few megabytes of text, or of one longer text. A NULL id is
    hashed as an empty one. Repeated rows give equal results, and an empty table
    gives none. Returns one row per input row: id, ``n`` units, ``form``,
    ``prefix_chars`` and ``middle_chars`` in code points (NULL if plain) and
    the ``output`` text.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    hashed = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))), 256)
    draw = [F.conv(F.substring(hashed, 1 + 8 * k, 8), 16, 10).cast("long") for k in range(4)]
    marked = text.contains(PREFIX) | text.contains(SUFFIX) | text.contains(MIDDLE)
    form = (
        F.when((text == "") | marked | (draw[2] % 100 >= 100 - plain_percent), "plain")
        .when(draw[3] % 100 < suffix_first_percent, "spm")
        .otherwise("psm")
    )
    kind = docs.schema[id_col].dataType.simpleString()
    return (
        docs.select(F.col(id_col), text.cast("binary"), form, draw[0], draw[1])
        .toDF("id", "text", "form", "first", "second")
        .mapInArrow(
            _rearranged,
            f"id {kind}, n long, form string, prefix_chars long, middle_chars long, output string",
        )
        .withColumnRenamed("id", id_col)
    )


def original_text(output: Column, form: Column) -> Column:
    """The text that ``fill_in_middle`` was given, from its output alone."""
    pieces = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}")
    prefix, suffix = (F.when(form == "spm", pieces[a]).otherwise(pieces[b]) for a, b in ((2, 1), (1, 2)))
    return F.when(form == "plain", output).otherwise(F.concat(prefix, pieces[3], suffix))


def document_fill_in_middle(spark: SparkSession, folder: str) -> DataFrame:
    """Every document rearranged for gap filling, as hashes of the new and the restored text."""
    ship_package(configure(spark))
    moved = fill_in_middle(spark.read.parquet(f"{folder}/documents.parquet"))
    return moved.select(
        "doc_id",
        "n",
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(original_text(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )
