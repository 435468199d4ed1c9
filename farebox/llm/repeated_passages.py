"""Removing passages that occur more than once in a collection of documents."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm.slices import bounded
from farebox.llm.text_words import TextWords, binary_parts, mixed
from farebox.llm.word_index import WordIndex
from farebox.session import configure, materialize, ship_package

#: Words of the short runs that choose where a window is looked up.
ANCHOR = 6
#: Words that a task puts into one index, and words around one anchor from which on they are dealt out by further runs.
SHARD, CROWDED = 400_000, 20_000
#: Bytes of text that a task looks at together, and passages that it hands on together.
SLICE, PASSAGES = 2 << 20, 20_000


def short_runs(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of every run of ``size`` words."""
    runs = np.zeros(max(0, len(words) - size + 1), np.uint64)
    for k in range(size):
        runs = mixed(runs + words[k : len(runs) + k])
    return runs


def smallest(runs: np.ndarray, span: int) -> np.ndarray:
    """Where the smallest of every ``span`` neighbours is, by their upper 44 bits; the first of equal ones."""
    places = np.uint64((1 << 20) - 1)
    found = np.empty(max(0, len(runs) - span + 1), np.int64)
    for i in range(0, len(found), 1 << 19):
        best = runs[i : i + (1 << 19) + span - 1] & ~places
        best |= np.arange(len(best), dtype=np.uint64)
        reach = 1
        while reach < span:
            step = min(reach, span - reach)
            best = np.minimum(best[:-step], best[step:])
            reach += step
        found[i : i + (1 << 19)] = (best & places).astype(np.int64) + i
    return found


def _stretches(keys: np.ndarray, first: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Neighbouring windows of one text with equal ``keys``: the text, the first window and the last."""
    owner = np.repeat(np.arange(len(first) - 1), np.diff(first))
    inside = owner[: len(keys)] == owner[window - 1 :]
    other = np.ones(len(keys) + 1, bool)
    other[1:-1] = (keys[1:] != keys[:-1]) | (owner[1 : len(keys)] != owner[: len(keys) - 1]) | (inside[1:] != inside[:-1])
    begin = np.flatnonzero(inside & other[:-1])
    return owner[begin], begin, np.flatnonzero(inside & other[1:])


def anchors(words: np.ndarray, first: np.ndarray, window: int) -> tuple[np.ndarray, ...]:
    """For stretches of neighbouring windows, the short run of smallest hash that
    all of them hold: its hash, the text, the first window and the last.

    ``first`` holds the place of each text's first word. Equal windows have
    equal anchors, wherever they are.
    """
    if len(words) < window:
        return (np.empty(0, np.int64),) * 4
    size = min(ANCHOR, window)
    runs = short_runs(words, size)
    at = smallest(runs, window - size + 1)
    owner, begin, last = _stretches(at, first, window)
    return runs[at[begin]].view(np.int64), owner, begin, last


def finer_anchors(words: np.ndarray, first: np.ndarray, window: int, depth: int) -> tuple[np.ndarray, ...]:
    """Like ``anchors``, but by the ``depth`` short runs of smallest hash in a window together."""
    size = min(ANCHOR, window)
    runs = np.lib.stride_tricks.sliding_window_view(short_runs(words, size), window - size + 1)
    keys = np.full(len(runs), depth, np.uint64)
    for i in range(0, len(runs), 1 << 16):
        for column in np.sort(runs[i : i + (1 << 16)], axis=1)[:, :depth].T:
            keys[i : i + (1 << 16)] = mixed(keys[i : i + (1 << 16)] + column)
    owner, begin, last = _stretches(keys, first, window)
    return keys[begin].view(np.int64), owner, begin, last


def _anchor_lists(window: int):
    """Each text's anchors; those that it holds several times are listed twice."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, 2, SLICE):
            words = TextWords(batch.column(2))
            hashes, owner, _, _ = anchors(words.hashes(), words.first, window)
            order = np.lexsort((hashes, owner))
            hashes, owner = hashes[order], owner[order]
            kept = np.ones(len(order), bool)
            kept[2:] = (hashes[2:] != hashes[:-2]) | (owner[2:] != owner[:-2])
            ends = np.searchsorted(owner[kept], np.arange(len(batch) + 1)).astype(np.int32)
            lists = pa.ListArray.from_arrays(ends, hashes[kept])
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), lists], ["id", "text_hash", "anchors"])

    return find


def _cut(batch: pa.RecordBatch, short: np.ndarray, window: int, found: tuple, start: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Rows of (id, text_hash, anchor, start, words) for stretches of windows."""
    for i in range(0, len(start), PASSAGES):
        hashes, owner, begin, last = (x[i : i + PASSAGES] for x in found)
        ends = np.append(0, np.cumsum(last - begin + window))
        words = short[np.arange(ends[-1]) + np.repeat(begin - ends[:-1], np.diff(ends))]
        buffers = [None, pa.py_buffer((4 * ends).astype(np.int32)), pa.py_buffer(words)]
        parts = pa.Array.from_buffers(pa.binary(), len(begin), buffers)
        whose = pa.array(owner)
        columns = [batch.column(0).take(whose), batch.column(1).take(whose), pa.array(hashes), pa.array(start[i : i + PASSAGES], pa.int32()), parts]
        yield pa.RecordBatch.from_arrays(columns, ["id", "text_hash", "anchor", "start", "words"])


def _passages(window: int):
    """The words around every anchor that occurs elsewhere too."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, 2, SLICE):
            words = TextWords(batch.column(2))
            hashes = words.hashes()
            found = anchors(hashes, words.first, window)
            hit = np.isin(found[0], batch.column(3).flatten().to_numpy(zero_copy_only=False))
            found = tuple(x[hit] for x in found)
            short = (hashes >> np.uint64(32)).astype("<u4")
            yield from _cut(batch, short, window, found, found[2] - words.first[found[1]])

    return cut


def _finer_passages(window: int, depth: int):
    """Passages cut where their finer anchor changes."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, 4, SLICE):
            data, first = binary_parts(batch.column(4))
            short, first = np.frombuffer(data.tobytes(), "<u4"), first // 4
            found = finer_anchors(short.astype(np.uint64), first, window, depth)
            start = batch.column(3).to_numpy()[found[1]] + found[2] - first[found[1]]
            yield from _cut(batch, short, window, found, start)

    return cut


def repeated_windows(passages: list[bytes], twice: list[bool], window: int) -> list[bytes]:
    """For each passage a byte per window, 1 if the window occurs at least twice.

    All windows of a passage that itself occurs more than once do.
    """
    arrays = [np.frombuffer(p, "<u4") for p in passages]
    lengths = np.array([len(a) for a in arrays])
    starts = np.cumsum(lengths + 1) - lengths
    text = np.zeros(int((lengths + 1).sum()) + 1, np.int64)
    inside = np.ones(len(text), bool)
    inside[0], inside[starts + lengths] = False, False
    text[inside] = np.unique(np.concatenate(arrays), return_inverse=True)[1] + 1
    index = WordIndex(text, window)
    counts = lengths - window + 1
    found = [np.full(n, again, np.uint8) for n, again in zip(counts.tolist(), twice)]
    # Words that all windows of a passage share: unless they occur elsewhere, no window does.
    once = np.flatnonzero(~np.array(twice, bool) & (counts > 0))
    shared = np.maximum(window - counts[once] + 1, 0)
    once = once[index.repeated(starts[once] + window - 1, shared) == shared]
    owner = np.repeat(once, counts[once])
    nth = np.arange(len(owner)) - np.repeat(np.cumsum(counts[once]) - counts[once], counts[once])
    hit = index.repeated(starts[owner] + nth + window - 1, np.full(len(owner), window)) == window
    for n, k in zip(owner[hit].tolist(), nth[hit].tolist()):
        found[n][k] = 1
    return [f.tobytes() for f in found]


def _search(window: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found(rows: list[tuple], hits: list[bytes]) -> pa.RecordBatch:
            kept = [(r[0], r[3], hit) for r, hit in zip(rows, hits) if 1 in hit]
            columns = list(zip(*kept)) or [(), (), ()]
            types = [pa.int64(), pa.int64(), pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["anchor", "passage", "hit"])

        def groups() -> Iterator[list[tuple]]:
            group: list[tuple] = []
            for batch in batches:
                for row in zip(*(c.to_pylist() for c in batch.columns)):
                    if group and row[0] != group[0][0]:
                        yield group
                        group = []
                    group.append(row)
            if group:
                yield group

        # A passage alone with its anchor needs no search: it repeats as a whole or not at all.
        alone, held, size = [], [], 0
        for group in groups():
            if len(group) > 1:
                held += group
                size += sum(len(r[1]) for r in group) // 4
            elif group[0][2] > 1:
                alone += group
            if size >= SHARD:
                yield found(held, repeated_windows([r[1] for r in held], [r[2] > 1 for r in held], window))
                held, size = [], 0
            if len(alone) >= PASSAGES:
                yield found(alone, [b"\1" * (len(r[1]) // 4 - window + 1) for r in alone])
                alone = []
        if held:
            yield found(held, repeated_windows([r[1] for r in held], [r[2] > 1 for r in held], window))
        yield found(alone, [b"\1" * (len(r[1]) // 4 - window + 1) for r in alone])

    return search


def _remove(window: int):
    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, 2, SLICE):
            words = TextWords(batch.column(2))
            hits = batch.column(3)
            owner = np.repeat(np.arange(len(batch)), hits.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
            hits = hits.flatten()
            flags, ends = binary_parts(hits.field(1))
            begin = words.first[owner] + hits.field(0).to_numpy(zero_copy_only=False)
            places = np.arange(len(flags)) + np.repeat(begin - ends[:-1], np.diff(ends))
            change = np.zeros(len(words.start) + window + 1, np.int64)
            change[places[flags == 1]] = 1
            begun = np.cumsum(change)
            gone = begun[: len(words.start)] > np.append(np.zeros(window, np.int64), begun)[: len(words.start)]
            removed = np.diff(np.append(0, np.cumsum(gone))[words.first])
            new = [pa.array(np.diff(words.first)), pa.array(removed), words.joined(~gone)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), *new], ["id", "text_hash", "n_words", "n_removed", "kept_text"]
            )

    return remove


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 35) -> DataFrame:
    """Texts without the words of any ``window``-word run that also starts
    anywhere else, in another document or the same one.

    *Anchors.* Among the short runs of words inside a window, the one with the
    smallest hash is its anchor. Equal windows have the same anchor, so only
    passages around anchors that occur twice can hold repeats.

    *Crowded anchors.* Where very many different passages share an anchor, such
    as a line that many documents hold, they are dealt out anew by the two
    smallest runs of a window, then by four and so on. Equal windows agree in
    these too, so they still meet, and no task holds all passages of an anchor.

    *Index.* Such passages are dealt out by anchor; equal ones are combined
    before the shuffle, so a passage that a third of all documents share is
    searched once, and one that has its anchor to itself needs no search. For
    the others, a task builds compressed full-text indexes (FM-indexes over
    wavelet trees) of a few hundred thousand words each and streams the
    passages through a backward search, which reports how far each run of
    words occurs at least twice.

    *Removal.* Windows are judged on the input, not on what is left. Words are
    separated by ASCII white space and compared unchanged by 32 bits of a
    hash: windows that differ are taken for equal only if every differing word
    collides, about once in four thousand million near misses.

    NULL and empty texts, and texts shorter than a window, lose nothing. Rows
    that share id and text are copies of each other and lose the same words.

    Returns id, ``text_hash``, ``n_words``, ``n_removed`` and ``kept_text``,
    the kept words joined by single spaces.
    """
    keyed = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash"), F.col(text_col).alias("body"))
    kind = docs.schema[id_col].dataType.simpleString()
    lists = materialize(keyed.mapInArrow(_anchor_lists(window), f"id {kind}, text_hash long, anchors array<long>"))
    each = lists.select("id", "text_hash", F.explode("anchors").alias("anchor"))
    common = each.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("anchor")
    hits = each.join(common, "anchor").groupBy("id", "text_hash").agg(F.collect_set("anchor").alias("anchors"))
    hits = hits.select(F.col("id").alias("hit_id"), F.col("text_hash").alias("hit_hash"), "anchors")
    same = F.col("id").eqNullSafe(F.col("hit_id")) & (F.col("text_hash") == F.col("hit_hash"))
    passages = materialize(
        keyed.join(hits, same)
        .select("id", "text_hash", "body", "anchors")
        .mapInArrow(_passages(window), f"id {kind}, text_hash long, anchor long, start int, words binary")
    )
    def combined(some: DataFrame) -> DataFrame:
        return some.groupBy("anchor", "words").agg(F.count(F.lit(1)).alias("n"))

    settled, depth = None, 1
    while True:
        size = F.sum(F.length("words")) / 4
        crowded = materialize(combined(passages).groupBy("anchor").agg(size.alias("size")).where(F.col("size") > CROWDED).select("anchor"))
        last = depth > window - min(ANCHOR, window) or crowded.isEmpty()
        calm = passages if last else passages.join(F.broadcast(crowded), "anchor", "left_anti").select(passages.columns)
        settled = calm if settled is None else settled.union(calm)
        if last:
            break
        depth *= 2
        rest = passages.join(F.broadcast(crowded), "anchor").select(passages.columns)
        passages = materialize(rest.mapInArrow(_finer_passages(window, depth), passages.schema))
    passages = settled
    passage = F.xxhash64("words")
    distinct = combined(passages).withColumn("passage", passage)
    found = materialize(
        distinct.repartition("anchor")
        .sortWithinPartitions("anchor")
        .mapInArrow(_search(window), "anchor long, passage long, hit binary")
    )
    places = passages.select("id", "text_hash", "start", "anchor", passage.alias("passage")).join(found, ["anchor", "passage"])
    by_text = places.groupBy("id", "text_hash").agg(F.collect_set(F.struct("start", "hit")).alias("hits"))
    by_text = by_text.select(F.col("id").alias("hit_id"), F.col("text_hash").alias("hit_hash"), "hits")
    return (
        keyed.join(by_text, same, "left")
        .select("id", "text_hash", "body", "hits")
        .mapInArrow(_remove(window), f"id {kind}, text_hash long, n_words long, n_removed long, kept_text string")
        .withColumnRenamed("id", id_col)
    )


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages of 35 words that occur elsewhere."""
    ship_package(configure(spark))
    rest = without_repeats(spark.read.parquet(f"{folder}/documents.parquet"))
    return rest.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
