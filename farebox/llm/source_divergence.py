"""Which sources of a language use other words than the rest, and which words those are."""

from __future__ import annotations

import string
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farebox.llm.slices import bounded
from farebox.llm.term_transducer import TermTransducer
from farebox.operators.ranking import global_position, top_k_per_group
from farebox.session import configure, materialize, ship_package

#: Terms are runs of letters A-Z and a-z and of characters beyond ASCII. Every
#: other byte becomes a blank, and capital letters small ones.
TERM_BYTES = bytes(
    ord(chr(b).lower()) if chr(b) in string.ascii_letters else b if b > 127 else 32 for b in range(256)
)

#: Terms of one language that are counted together, and different terms that a
#: task gathers before it passes its counts on.
RANGE_TERMS, TALLY_TERMS = 4096, 400_000

TALLY = "lang string, source string, terms array<string>, docs array<long>, counts array<long>"


def _tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents and occurrences of each term by language and source, terms sorted."""

    def flush() -> pa.RecordBatch:
        rows = []
        for (lang, source), (docs, counts) in found.items():
            terms = sorted(counts)
            rows.append((lang, source, [t.decode() for t in terms], [docs[t] for t in terms], [counts[t] for t in terms]))
        kinds = [pa.string(), pa.string(), pa.list_(pa.string()), pa.list_(pa.int64()), pa.list_(pa.int64())]
        arrays = [pa.array(column, kind) for column, kind in zip(zip(*rows), kinds)]
        found.clear()
        return pa.RecordBatch.from_arrays(arrays, ["lang", "source", "terms", "docs", "counts"])

    found = defaultdict(lambda: (Counter(), Counter()))
    for batch in bounded(batches, 2, 8 << 20):
        for lang, source, text in zip(*(column.to_pylist() for column in batch.columns)):
            docs, counts = found[lang, source]
            terms = text.translate(TERM_BYTES).split()
            counts.update(terms)
            docs.update(set(terms))
        if sum(len(counts) for _, counts in found.values()) > TALLY_TERMS:
            yield flush()
    if found:
        yield flush()


def kept_terms(tallies: DataFrame, min_docs: int) -> DataFrame:
    """Terms in at least ``min_docs`` documents of their language: ``lang``, ``term``,
    ``ordinal`` (its place in the language's sorted list) and ``n_terms`` of the language."""
    seen = tallies.select("lang", F.explode(F.arrays_zip("terms", "docs")).alias("t"))
    kept = seen.groupBy("lang", F.col("t.terms").alias("term")).agg(F.sum("t.docs").alias("n")).where(F.col("n") >= min_docs)
    placed = global_position(materialize(kept.select("lang", "term")), [F.col("lang"), F.col("term")])
    first = placed.groupBy("lang").agg(F.min("position").alias("first"), F.count(F.lit(1)).alias("n_terms"))
    return placed.join(first, "lang").select("lang", "term", (F.col("position") - F.col("first")).alias("ordinal"), "n_terms")


def _recounted(tallies: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Occurrences of the kept terms: one row per range of terms and source.

    The sorted terms of a range come first in their task and build its
    transducer; all text that falls in the range then runs through it.
    """
    in_range = (F.col("ordinal") / RANGE_TERMS).cast("long")
    ranges = vocabulary.groupBy("lang", in_range.alias("range")).agg(
        F.array_sort(F.collect_list("term")).alias("terms")  # RANGE_TERMS at most
    )
    starts = defaultdict(list)
    for row in ranges.select("lang", "range", F.col("terms")[0].alias("first")).orderBy("lang", "range").collect():
        starts[row.lang].append(row.first)
    starts = tallies.sparkSession.sparkContext.broadcast(dict(starts))
    row = "lang string, range long, source string, terms array<string>, counts array<long>"

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(len(batch)):
                lang, source = (batch.column(c)[k].as_py() for c in (0, 1))
                terms, counts = (batch.column(c)[k].values for c in (2, 3))
                firsts = starts.value.get(lang, [])
                if not firsts or not len(terms):
                    continue
                cuts = [bisect_left(range(len(terms)), first, key=lambda i: terms[i].as_py()) for first in firsts]
                offsets = pa.array([*cuts, len(terms)], pa.int32())
                lists = [pa.ListArray.from_arrays(offsets, values) for values in (terms, counts)]
                n = len(firsts)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * n), pa.array(range(n), pa.int64()), pa.array([source] * n), *lists],
                    ["lang", "range", "source", "terms", "counts"],
                )

    def recount(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def totals() -> pa.RecordBatch:
            places = [np.flatnonzero(found) for found in by_source.values()]
            n = len(by_source)
            return pa.RecordBatch.from_arrays(
                [
                    pa.array([lang] * n, pa.string()),
                    pa.array([part] * n, pa.int64()),
                    pa.array(by_source, pa.string()),
                    pa.array(places, pa.list_(pa.int64())),
                    pa.array([found[p] for found, p in zip(by_source.values(), places)], pa.list_(pa.int64())),
                ],
                ["lang", "range", "source", "places", "counts"],
            )

        by_source = {}
        for batch in batches:
            for k in range(len(batch)):
                source, terms = batch.column(2)[k].as_py(), batch.column(3)[k].as_py()
                if source is None:  # the terms of the next range
                    if by_source:
                        yield totals()
                    lang, part = (batch.column(c)[k].as_py() for c in (0, 1))
                    known, by_source = TermTransducer(terms), {}
                    continue
                places = np.fromiter(map(known.ordinal, terms), np.int64, len(terms))
                counts = batch.column(4)[k].values.to_numpy()
                if source not in by_source:
                    by_source[source] = np.zeros(known.size, np.int64)
                by_source[source][places[places >= 0]] += counts[places >= 0]
        if by_source:
            yield totals()

    dealt = tallies.select("lang", "source", "terms", "counts").mapInArrow(deal, row).where(F.size("terms") > 0)
    empty = F.lit(None)
    heads = ranges.select("lang", "range", empty.cast("string").alias("source"), "terms", empty.cast("array<long>").alias("counts"))
    together = heads.unionByName(dealt).repartition("lang", "range").sortWithinPartitions("lang", "range", "source")
    return materialize(
        together.mapInArrow(recount, "lang string, range long, source string, places array<long>, counts array<long>")
    )


def parts_per_billion(counts: np.ndarray, total: int) -> np.ndarray:
    """1 + floor(10^9 * counts / total), exact for totals up to 9 * 10^15."""
    share, rest = np.divmod(counts, total)
    for _ in range(3):
        more, rest = np.divmod(rest * 1000, total)
        share = share * 1000 + more
    return share + 1


def _compared(top: int):
    """Sums of differences between the sources of a language over one range of
    terms, and each source's ``top`` terms in that range."""

    def compare(table: pa.Table) -> pa.Table:
        lang, part, n, n_terms = (table.column(c)[0].as_py() for c in ("lang", "range", "n", "n_terms"))
        sources, totals = (table.column(c).to_pylist() for c in ("source", "total"))
        counts = np.zeros((len(sources), n), np.int64)
        for row, places, found in zip(counts, table.column("places"), table.column("counts")):
            if places.is_valid:
                row[places.values.to_numpy()] = found.values.to_numpy()
        shares = np.stack([parts_per_billion(c + 1, max(1, t + n_terms)) for c, t in zip(counts, totals)])
        whole = parts_per_billion(counts.sum(axis=0) + 1, max(1, sum(totals) + n_terms))
        rows = []
        for k, (source, share) in enumerate(zip(sources, shares)):
            for other, against in zip(sources, shares):
                if other != source:
                    rows.append((source, other, None, int(((share - against) ** 2 // against).sum())))
            value = (share - whole) ** 2 // whole
            places = np.flatnonzero((counts[k] > 0) & (share > whole))
            places = places[np.argsort(-value[places], kind="stable")][:top]
            rows += [(source, None, part * RANGE_TERMS + int(p), int(value[p])) for p in places]
        columns = list(zip(*rows)) or [()] * 4
        kinds = [pa.string(), pa.string(), pa.int64(), pa.int64()]
        arrays = [pa.array(column, kind) for column, kind in zip(columns, kinds)]
        return pa.Table.from_arrays([pa.array([lang] * len(rows), pa.string()), *arrays], ["lang", "source", "item", "ordinal", "value"])

    return compare


def source_divergence(docs: DataFrame, min_docs: int = 3, top: int = 200) -> DataFrame:
    """Compare the words of every source with those of the other sources in its language.

    A language keeps the terms found in at least ``min_docs`` of its documents.
    Each source, and the language as a whole, gives every kept term a share in
    parts per billion, one occurrence added to each. The difference between
    two shares p and q is floor((p - q)^2 / q).

    Rows with ``part`` "pair" hold the sum of all differences from each other
    source (``item``); those with "term" the ``top`` terms that a source uses
    more than its language does. ``rank`` counts from 1 by ``value``, highest
    first, then by ``item``.

    Texts are read once and leave each task as counted terms, so a source, word
    or text of any size stays small. Kept terms are sorted and split in ranges;
    each range is counted and compared by itself, with all sources of a
    language side by side. NULL in ``text``, ``lang`` or ``source`` counts as
    an empty string. A source without terms takes part with even shares, a
    language without kept terms gives pairs of value 0, repeated rows count
    again, and an empty table gives no rows.
    """
    filled = [F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("lang", "source", "text")]
    read = docs.select(*filled).withColumn("text", F.col("text").cast("binary"))
    tallies = materialize(read.mapInArrow(_tally, TALLY))
    vocabulary = materialize(kept_terms(tallies, min_docs))
    recounted = _recounted(tallies, vocabulary)

    total = F.aggregate("counts", F.lit(0).cast("long"), lambda a, b: a + b)
    totals = recounted.groupBy("lang", "source").agg(F.sum(total).alias("total"))
    groups = tallies.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").fillna(0, ["total"])
    sizes = vocabulary.groupBy("lang").agg(F.max("n_terms").alias("n_terms"))
    last = F.greatest(F.lit(0).cast("long"), F.floor((F.col("n_terms") - 1) / RANGE_TERMS))
    groups = (
        groups.join(sizes, "lang", "left")
        .fillna(0, ["n_terms"])
        .withColumn("range", F.explode(F.sequence(F.lit(0).cast("long"), last)))
        .withColumn("n", F.least(F.lit(RANGE_TERMS), F.col("n_terms") - F.col("range") * RANGE_TERMS))
    )
    compared = materialize(
        groups.join(recounted, ["lang", "range", "source"], "left")
        .groupBy("lang", "range")
        .applyInArrow(_compared(top), "lang string, source string, item string, ordinal long, value long")
    )
    pairs = compared.where("item is not null").groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), F.asc("item"))
    terms = top_k_per_group(
        compared.where("item is null").drop("item"), ["lang", "source"], [F.desc("value"), F.asc("ordinal")], top
    ).join(vocabulary.select("lang", "ordinal", F.col("term").alias("item")), ["lang", "ordinal"])
    columns = ["lang", "source", "part", "item", "value", "rank"]
    return (
        pairs.withColumn("rank", F.row_number().over(order))
        .withColumn("part", F.lit("pair"))
        .select(columns)
        .unionByName(terms.withColumn("part", F.lit("term")).select(columns))
    )


def document_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of all documents differ in their words, by language."""
    ship_package(configure(spark))
    return source_divergence(spark.read.parquet(f"{folder}/documents.parquet"))
