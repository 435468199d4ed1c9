"""Toxicity scores from the nearest labelled examples."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.session import configure, ship_package

LETTERS = re.compile(r"[^\W\d_]+")
#: Examples in a block of the index.
BLOCK = 64


class ExampleIndex:
    """Labelled examples as TF-IDF vectors, in an inverted index with block maxima.

    The index holds, for each term, the examples' weights in blocks of
    neighbouring examples, and the largest weight in each block. The largest
    weights give an upper bound for every cosine in a block. A search looks
    into the most promising blocks first and then into those whose bound still
    reaches the k-th best cosine found; the others can't hold a nearer
    example, so the result is exact. Examples are numbered by their strongest
    term, which keeps the bounds tight.

    ``vectors`` are term counts by term number, ``idf`` the terms' weights.
    """

    def __init__(self, vectors: list[dict[int, int]], labels: list[int], ids: list, idf: np.ndarray, k: int = 15):
        self.idf, self.k = idf, k
        weights = np.zeros((len(idf), len(vectors)), np.float32)
        for n, vector in enumerate(vectors):
            if vector:
                terms, values = self.weigh(vector)
                weights[terms, n] = values
        known = np.flatnonzero(weights.any(axis=0))
        order = known[np.argsort(weights[:, known].argmax(axis=0), kind="stable")] if len(known) else known
        blocks = -(-len(order) // BLOCK)
        padded = np.zeros((len(idf), blocks * BLOCK), np.float32)
        padded[:, : len(order)] = weights[:, order]
        self.postings = padded.reshape(len(idf), blocks, BLOCK)
        self.most = self.postings.max(axis=2) if blocks else np.zeros((len(idf), 0), np.float32)
        self.labels = np.zeros(blocks * BLOCK)
        self.labels[: len(order)] = np.array(labels, float)[order]
        self.ids = [ids[n] for n in order]
        blank = np.array([y for y, v in zip(labels, vectors) if not v], float)
        self.share = (float(np.sum(labels)) + 1) / (len(labels) + 2)
        #: Score of a text without any known term: how often such examples are toxic.
        self.blank = (blank.sum() + self.share) / (len(blank) + 1)

    def weigh(self, vector: dict[int, int]) -> tuple[np.ndarray, np.ndarray]:
        """Terms and their weights, of length 1."""
        terms = np.fromiter(vector.keys(), np.int64, len(vector))
        values = (1 + np.log(np.fromiter(vector.values(), float, len(vector)))) * self.idf[terms]
        return terms, (values / np.sqrt((values**2).sum())).astype(np.float32)

    def nearest(self, vector: dict[int, int]) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` examples of largest cosine, ties by number, and the cosines; none with cosine 0."""
        terms, values = self.weigh(vector)
        bounds = values @ self.most[terms]
        order = np.argsort(-bounds, kind="stable")
        order = order[bounds[order] > 0]
        first, rest = order[:4], order[4:]
        found, cosines = self._look(terms, values, first)
        if len(rest) and (len(cosines) < self.k or bounds[rest[0]] >= cosines[self.k - 1] - 1e-6):
            least = cosines[self.k - 1] if len(cosines) >= self.k else 0.0
            found, cosines = self._look(terms, values, np.append(first, rest[bounds[rest] >= least - 1e-6]))
        return found[: self.k], cosines[: self.k]

    def _look(self, terms: np.ndarray, values: np.ndarray, blocks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        cosines = np.einsum("t,tbn->bn", values, self.postings[terms[:, None], blocks]).ravel()
        numbers = (blocks[:, None] * BLOCK + np.arange(BLOCK)).ravel()
        hit = np.flatnonzero(cosines > 0)
        best = hit[np.lexsort((numbers[hit], -cosines[hit]))]
        return numbers[best], cosines[best]

    def score(self, vector: dict[int, int]) -> tuple[float, list]:
        """Share of toxic examples among the nearest, weighted by cosine, and their ids."""
        if not vector or not self.most.shape[1]:
            return float(self.blank), []
        found, cosines = self.nearest(vector)
        if not len(found):
            return float(self.blank), []
        score = (cosines @ self.labels[found] + 0.2 * self.share) / (cosines.sum() + 0.2)
        return float(min(1.0, max(0.0, score))), [self.ids[n] for n in found[:3]]


def choose_terms(texts: list[str], labels: list[int], most: int = 400, least_docs: int = 4) -> list[str]:
    """The words whose presence tells toxic from other texts best, by chi-squared."""
    seen: Counter = Counter()
    toxic: Counter = Counter()
    for text, label in zip(texts, labels):
        words = set(LETTERS.findall(text.lower()))
        seen.update(words)
        if label:
            toxic.update(words)
    n, positive = len(labels), sum(labels)
    if not 0 < positive < n:
        return []
    share = positive / n

    def gain(word: str) -> float:
        expected = seen[word] * share
        return (toxic[word] - expected) ** 2 / (expected * (1 - share))

    # 15 keeps a word that says nothing out with a probability of about 0.9999.
    strong = [w for w, c in seen.items() if c >= least_docs and gain(w) >= 15]
    return sorted(strong, key=lambda w: (-gain(w), w))[:most]


def term_counts(text: str | None, terms: dict[str, int]) -> dict[int, int]:
    return Counter(terms[w] for w in LETTERS.findall((text or "").lower()) if w in terms)


def toxicity_score(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", sample: int = 8000
) -> Column:
    """A column that scores the whole text in ``text_col`` of ``docs``.

    ``labels`` has the ids of some documents and ``toxic`` (0 or 1). At most
    ``sample`` of these documents, picked by a hash of their id, choose the
    terms and fill the index; this bounds what the driver and each task hold,
    and only their texts are fetched. Of rows that share an id, one is taken.
    The terms' document frequencies count all of ``docs``.

    A score is the cosine-weighted share of toxic examples among the nearest
    15, from 0 to 1. Texts without a known term, empty and NULL texts get the
    share of toxic examples of that kind. NULL labels are left out; without
    usable labels every text gets 0.5. The column is a struct of ``score``
    and ``evidence``, the ids of the three nearest examples as text.
    """
    spark = docs.sparkSession
    usable = labels.where("toxic in (0, 1)").select(F.col(id_col).alias("id"), "toxic").distinct()
    some = usable.orderBy(F.xxhash64("id"), "id", "toxic").limit(sample)
    texts_of = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    examples = texts_of.join(F.broadcast(some), "id").groupBy("id", "toxic").agg(F.min("text").alias("text"))
    rows = sorted(examples.collect())
    texts, answers = [r.text for r in rows], [int(r.toxic) for r in rows]
    terms = {w: n for n, w in enumerate(choose_terms(texts, answers))}

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter = Counter()
        for batch in batches:
            found[-1] += len(batch)
            for text in batch.column(0):
                found.update(term_counts(text.as_py(), terms).keys())
        yield pa.RecordBatch.from_pydict(
            {"term": pa.array(list(found.keys()), pa.int64()), "n": pa.array(list(found.values()), pa.int64())}
        )

    counted = docs.select(text_col).mapInArrow(frequencies, "term long, n long").groupBy("term").agg(F.sum("n"))
    n_docs = dict(counted.collect()) if terms else {}
    idf = np.array([np.log(1 + n_docs.get(-1, 0) / (1 + n_docs.get(n, 0))) for n in range(len(terms))])
    index = ExampleIndex([term_counts(t, terms) for t in texts], answers, [str(r.id) for r in rows], idf)
    shared = spark.sparkContext.broadcast((terms, index))

    @F.pandas_udf("score double, evidence array<string>")
    def score(texts: pd.Series) -> pd.DataFrame:
        terms, index = shared.value
        return pd.DataFrame([index.score(term_counts(t, terms)) for t in texts], columns=["score", "evidence"])

    return score(docs[text_col])


def without_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """The rows of ``docs`` that score below ``threshold``, with their columns; all
    rows if no document has a usable label."""
    if labels.where("toxic in (0, 1)").join(docs, "doc_id", "left_semi").isEmpty():
        return docs
    scored = docs.withColumn("__toxicity", toxicity_score(docs, labels))
    return scored.where(F.col("__toxicity.score") < threshold).drop("__toxicity")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learnt from labels outside the held-out fifth."""
    ship_package(configure(spark))
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(~held_out)
    scored = docs.select("doc_id", toxicity_score(docs, labels).alias("toxicity"))
    return scored.select(
        "doc_id",
        F.coalesce(held_out, F.lit(False)).alias("held_out"),
        "toxicity.score",
        (F.col("toxicity.score") >= 0.5).cast("int").alias("predicted"),
        "toxicity.evidence",
    )
