"""How likely a language model finds each text: a probabilistic suffix tree over words.

The tree is never in one place. Texts are read once and stored as slices of
numbered words. Whatever a slice needs to know about the whole corpus, it asks
for by hash: all slices that ask about one run of words meet in one group, which
adds up their counts and answers each of them. A run of words costs one entry
per slice however often it occurs, and the tree grows with the corpus.
"""

from __future__ import annotations

from collections.abc import Callable, Generator, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm.shared_files import located
from farebox.llm.slices import bounded
from farebox.session import configure, scratch_path, ship_package

#: Stands for the end of a text; no word holds a blank.
END = b" "

#: Sorted keys and the slice's amounts; the answer holds the total of each key over all slices.
Question = tuple[np.ndarray, np.ndarray]


class Numbers(dict):
    """Numbers words in the order of their first appearance."""

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


def _mixed(context: np.ndarray, word: np.ndarray) -> np.ndarray:
    """Hashes of runs of words from those of all but the last word, and of the last."""
    x = context.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + word.astype(np.uint64)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return (x ^ (x >> np.uint64(32))).astype(np.int64)


def _scored(
    tokens: np.ndarray,
    place: np.ndarray,
    learn: np.ndarray,
    words: np.ndarray,
    n_tokens: int,
    n_words: int,
    depth: int,
    min_count: int,
    parent_weight: float,
) -> Generator[Question, np.ndarray, tuple]:
    """Probabilities of one slice's ``tokens``: known, by single words, and by the tree.

    ``place`` counts the tokens before each one in its text, up to ``depth``; ``learn`` marks those
    to learn from and ``words`` holds the hash of each number. The root gives every
    word its smoothed share. A context of one more word becomes a state if, with
    each occurrence left out in turn, it predicts the words that follow it better
    than the longest state it ends with.
    """
    order = np.argsort(words)
    totals = np.empty(len(words))  # in double precision from here on
    totals[order] = yield words[order], np.bincount(tokens[learn], minlength=len(words))[order]
    count, run = totals.astype(np.float32)[tokens], words[tokens]
    known, root = count > 0, ((totals + 0.1) / (n_tokens + 0.1 * (n_words + 1)))[tokens]
    p = root.copy()
    for length in range(1, depth + 1):
        at = np.flatnonzero((place >= length) & (np.roll(count, 1) >= min_count))
        context, n, learned = run[at - 1], count[at - 1], learn[at]
        run, count = np.zeros_like(run), np.zeros_like(count)
        run[at] = _mixed(context, words[tokens[at]])
        runs, which = np.unique(run[at], return_inverse=True)
        count[at] = (yield runs, np.bincount(which, weights=learned, minlength=len(runs)))[which]

        seen = count[at]
        gain = np.log((np.maximum(seen - 1, 0) / p[at] + parent_weight) / (n - 1 + parent_weight))
        contexts, which = np.unique(context, return_inverse=True)
        gain = np.bincount(which, weights=np.where(learned, gain, 0), minlength=len(contexts))
        state = (yield contexts, gain)[which] > 0
        at, seen, n = at[state], seen[state], n[state]
        p[at] = (seen + parent_weight * p[at]) / (n + parent_weight)
    return known, root, p


def _slices(docs: DataFrame, slice_bytes: int) -> DataFrame:
    """Texts as numbered words, one row per slice of about ``slice_bytes`` of text."""

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, 1, slice_bytes):
            numbers, tokens, sizes = Numbers({END: 0}), [], []
            for text in batch.column(1):
                ids = np.fromiter(map(numbers.__getitem__, text.as_py().lower().split()), np.int32)
                tokens += [ids, np.zeros(1, np.int32)]
                sizes.append(len(ids) + 1)
            hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, numbers), np.uint64, len(numbers)).astype(np.int64)
            lists = [batch.column(0), batch.column(2), pa.array(sizes, pa.int32()), pa.array(np.concatenate(tokens)), pa.array(hashes)]
            rows = [pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values) for values in lists]
            yield pa.RecordBatch.from_arrays(rows, ["ids", "held_out", "sizes", "tokens", "words"])

    kind = docs.schema["id"].dataType.simpleString()
    found = docs.mapInArrow(
        number, f"ids array<{kind}>, held_out array<boolean>, sizes array<int>, tokens array<int>, words array<long>"
    ).withColumn("slice", F.monotonically_increasing_id())
    path = scratch_path(docs.sparkSession, "word-slices")
    # A row group for each slice, so that tasks write and read one at a time.
    found.write.mode("overwrite").option("parquet.block.row.count.limit", 1).option("compression", "zstd").parquet(path)
    return docs.sparkSession.read.parquet(path)


def _replayed(row: dict, answers: list[str], corpus: dict) -> tuple[np.ndarray, np.ndarray] | tuple:
    """Take one slice through the rounds answered so far: its next question, or its result."""
    sizes = row["sizes"]
    starts = np.cumsum(sizes) - sizes
    place = np.minimum(np.arange(sizes.sum()) - np.repeat(starts, sizes), corpus["depth"]).astype(np.int16)
    steps = _scored(row["tokens"], place, np.repeat(~row["held_out"], sizes), row["words"], **corpus)
    try:
        keys, amounts = next(steps)
        for path in answers:
            system, path = located(f"{path}/slice={row['slice']}")
            found = pq.read_table(path, filesystem=system, columns=["part", "totals"]).sort_by("part")
            keys, amounts = steps.send(found.column("totals").combine_chunks().flatten().to_numpy())
    except StopIteration as finished:
        return finished.value
    return keys, amounts


def _each_slice(work: Callable[[dict], pa.RecordBatch]) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(len(batch)):
                row = {"slice": batch.column("slice")[k].as_py(), "ids": batch.column("ids")[k].values}
                for name in ("held_out", "sizes", "tokens", "words"):
                    row[name] = batch.column(name)[k].values.to_numpy(zero_copy_only=False)
                yield work(row)

    return run


#: Bytes of a key within its part. Parts hold about a million keys at any size of
#: the corpus, so two of them hardly ever fall together.
KEY_BYTES = 6


def _dealt(keys: np.ndarray, parts: int) -> tuple[np.ndarray, pa.Array]:
    """Where each of ``parts`` equal ranges begins in the sorted ``keys``, and its keys as bytes."""
    lower = np.array([(k << 64) // parts - (1 << 63) for k in range(parts)], np.int64)
    offsets = np.append(np.searchsorted(keys, lower), len(keys)).astype(np.int32)
    within = keys.view(np.uint64) - np.repeat(lower, np.diff(offsets)).view(np.uint64)
    within >>= np.uint64(max(0, 65 - 8 * KEY_BYTES - parts.bit_length()))
    packed = within.view(np.uint8).reshape(-1, 8)[:, :KEY_BYTES].tobytes()
    buffers = [None, pa.py_buffer(offsets * KEY_BYTES), pa.py_buffer(packed)]
    return offsets, pa.Array.from_buffers(pa.binary(), parts, buffers)


def _add_up(table: pa.Table) -> pa.Table:
    """Total of every key over all slices that ask for it, and the number of keys above 0."""
    packed = np.frombuffer(b"".join(table.column("keys").to_pylist()), np.uint8).reshape(-1, KEY_BYTES)
    keys = np.zeros((len(packed), 8), np.uint8)
    keys[:, :KEY_BYTES] = packed
    keys, where = np.unique(keys.view(np.uint64).ravel(), return_inverse=True)
    amounts = table.column("amounts").combine_chunks()
    totals = np.bincount(where, weights=amounts.flatten().to_numpy(), minlength=len(keys))
    ends = np.append(0, np.cumsum(amounts.value_lengths().to_numpy()))
    answers = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(totals[where].astype(np.float32)))
    positive = pa.array([int((totals > 0).sum())] * len(table), pa.int64())
    return pa.Table.from_arrays([table.column("slice"), table.column("part"), answers, positive], ["slice", "part", "totals", "positive"])


def _answered(slices: DataFrame, answers: list[str], corpus: dict, parts: int) -> str:
    """Ask the next question of every slice and store the answers by slice."""

    def ask(row: dict) -> pa.RecordBatch:
        keys, amounts = _replayed(row, answers, corpus)
        offsets, packed = _dealt(keys, parts)
        lists = [packed, pa.ListArray.from_arrays(pa.array(offsets), pa.array(amounts.astype(np.float32)))]
        ids = [pa.array([row["slice"]] * parts, pa.int64()), pa.array(range(parts), pa.int32())]
        return pa.RecordBatch.from_arrays([*ids, *lists], ["slice", "part", "keys", "amounts"])

    path = scratch_path(slices.sparkSession, "totals")
    asked = slices.mapInArrow(_each_slice(ask), "slice long, part int, keys binary, amounts array<float>")
    totals = asked.groupBy("part").applyInArrow(_add_up, "slice long, part int, totals array<float>, positive long")
    totals.repartition("slice").write.mode("overwrite").option("compression", "zstd").partitionBy("slice").parquet(path)
    return path


def suffix_tree_scores(
    docs: DataFrame,
    held_out: Column,
    id_col: str = "doc_id",
    text_col: str = "text",
    depth: int = 2,
    min_count: int = 4,
    parent_weight: float = 5.0,
    slice_bytes: int = 6 << 20,
) -> DataFrame:
    """Score every text with a suffix tree learnt from those that ``held_out`` leaves in.

    Tokens are the words of the whole text, A-Z in lower case, and one end. The
    tree's contexts have up to ``depth`` words, each seen ``min_count`` times or
    more, and are kept where they predict better than the shorter state. A state
    mixes its own counts with ``parent_weight`` observations of that one's
    distribution.

    A task holds one slice of ``slice_bytes`` of text, or one longer text. NULL
    and empty texts are an end alone, repeated rows are learnt from and scored
    each by itself, and an empty table gives no rows. Returns one row per input
    row: id, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in learning),
    ``train_tokens``, ``base_score`` by single words and ``score`` by the tree,
    both as log10 of the text's probability.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    read = docs.select(F.col(id_col).alias("id"), text.alias("text"), F.coalesce(held_out, F.lit(False)).alias("held_out"))
    slices = _slices(read, slice_bytes)
    learned = F.aggregate(F.arrays_zip("sizes", "held_out"), F.lit(0).cast("long"), lambda n, d: n + F.when(d.held_out, 0).otherwise(d.sizes))
    n_slices, n_tokens = slices.agg(F.count(F.lit(1)), F.coalesce(F.sum(learned), F.lit(0))).first()
    corpus = {"n_tokens": n_tokens, "n_words": 0, "depth": depth, "min_count": min_count, "parent_weight": parent_weight}
    answers: list[str] = []
    for _ in range(1 + 2 * depth if n_slices else 0):
        answers.append(_answered(slices, answers, corpus, n_slices))
        if len(answers) == 1:
            parts = spark.read.parquet(answers[0]).groupBy("part").agg(F.first("positive").alias("n"))
            corpus["n_words"] = parts.agg(F.sum("n")).first()[0]

    def finish(row: dict) -> pa.RecordBatch:
        known, root, p = _replayed(row, answers, corpus)
        starts = np.cumsum(row["sizes"]) - row["sizes"]
        sums = [np.add.reduceat(v, starts) for v in (known.astype(np.int64), np.log10(root), np.log10(p))]
        columns = [row["ids"], pa.array(row["held_out"]), pa.array(row["sizes"].astype(np.int64)), *map(pa.array, sums)]
        return pa.RecordBatch.from_arrays(columns, ["id", "held_out", "n_tokens", "n_known", "base_score", "score"])

    kind = docs.schema[id_col].dataType.simpleString()
    schema = f"id {kind}, held_out boolean, n_tokens long, n_known long, base_score double, score double"
    return slices.mapInArrow(_each_slice(finish), schema).select(
        F.col("id").alias(id_col), "held_out", "n_tokens", "n_known", F.lit(n_tokens).cast("long").alias("train_tokens"), "base_score", "score"
    )


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document; a tenth of them, by hash of the id, is never learnt from."""
    ship_package(configure(spark))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 10 == 0
    return suffix_tree_scores(spark.read.parquet(f"{folder}/documents.parquet"), held_out)
