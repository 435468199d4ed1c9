"""Scores of the suffix tree against a plain tree in one dictionary, and on held-out documents."""

import math
import random
import zlib
from collections import Counter, defaultdict

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from farebox.llm.suffix_tree_scores import _slices, document_scores, suffix_tree_scores
from farebox.session import configure

SCHEMA = "doc_id long, text string, held_out boolean, score long, slice string"


def plain_tree(rows, depth=2, min_count=4, weight=5.0):
    split = [((text or "").encode().lower().split() + [None], held_out) for _, text, held_out, *_ in rows]
    learned = [words for words, held_out in split if not held_out]
    runs = Counter(tuple(w[i : i + n]) for w in learned for n in range(1, depth + 2) for i in range(len(w) - n + 1))
    vocabulary = {r[0] for r in runs if len(r) == 1}
    total = sum(map(len, learned))
    states = set()

    def share(run, shorter):
        return (runs[run] + weight * shorter) / (runs[run[:-1]] + weight)

    def p(run):
        """Probability of the last word after the others, by the longest state."""
        if len(run) == 1:
            return (runs[run] + 0.1) / (total + 0.1 * (len(vocabulary) + 1))
        return share(run, p(run[1:])) if run[:-1] in states else p(run[1:])

    for length in range(1, depth + 1):
        gain = defaultdict(float)
        for run, n in runs.items():
            if len(run) == length + 1 and runs[run[:-1]] >= min_count:
                shorter = p(run[1:])
                left_out = (n - 1 + weight * shorter) / (runs[run[:-1]] - 1 + weight)
                gain[run[:-1]] += n * math.log(left_out / shorter)
        states |= {context for context, value in gain.items() if value > 0}
    out = []
    for (doc_id, *_), (words, held_out) in zip(rows, split):
        base = sum(math.log10(p((w,))) for w in words)
        score = sum(math.log10(p(tuple(words[max(0, i - depth) : i + 1]))) for i in range(len(words)))
        out.append((doc_id, held_out, len(words), sum(runs[(w,)] > 0 for w in words), total, base, score))
    return out, states


def invented(n=300):
    """Invented texts with phrases that repeat, and odd and repeated rows."""
    rng = random.Random(11)
    words = ["".join(rng.choices(["ka", "Lo", "é", "mi"], k=rng.randint(1, 3))) for _ in range(60)]
    phrases = [rng.choices(words, k=5) for _ in range(12)]
    rows = []
    for k in range(n):
        text = [w for _ in range(rng.randint(0, 8)) for w in (rng.choice(phrases) if rng.random() < 0.5 else [rng.choice(words)])]
        rows.append((k, rng.choice([" ", "\n\t"]).join(text), rng.random() < 0.2, 1, "x"))
    return rows + rows[:5] + [(n, None, False, 1, "x"), (n + 1, "", True, 1, None), (n + 2, "ka lo mi " * 60_000, True, 1, "x")]


@pytest.mark.parametrize("slice_bytes", [600, 1 << 20])
def test_scores_match_one_tree(spark, slice_bytes):
    rows = invented()
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    found = sorted(map(tuple, suffix_tree_scores(docs, F.col("held_out"), slice_bytes=slice_bytes).collect()))
    expected, states = plain_tree(rows)
    assert {len(s) for s in states} == {1, 2}
    assert [r[:5] for r in found] == [r[:5] for r in sorted(expected)]
    for a, b in zip(found, sorted(expected)):
        assert a[5:] == pytest.approx(b[5:], rel=1e-6)


def test_a_task_holds_one_large_slice_at_a_time(spark):
    """Three invented texts of 12 MB each, read by one task."""
    docs = configure(spark).range(0, 3, 1, 1).select("id", F.repeat(F.lit("ka lo "), 2 << 20).cast("binary").alias("text"), F.lit(False).alias("held_out"))
    slices = _slices(docs, 6 << 20)
    files = {r.f for r in slices.select(F.input_file_name().alias("f")).collect()}
    assert [pq.ParquetFile(f.removeprefix("file://")).num_row_groups for f in files] == [3]
    sizes = lambda batches: (pa.RecordBatch.from_pydict({"n": pa.array([len(b)], pa.int64())}) for b in batches)
    assert [r.n for r in slices.coalesce(1).mapInArrow(sizes, "n long").collect()] == [1, 1, 1]


def test_registered_query(spark, sf01):
    found = document_scores(spark, sf01).collect()
    assert len(found) == spark.read.parquet(f"{sf01}/documents.parquet").count()
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 10 == 0) for r in found)
    held_out = [r for r in found if r.held_out]
    assert sum(r.score for r in held_out) > sum(r.base_score for r in held_out)


def test_nothing_to_learn_from(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert suffix_tree_scores(empty, F.lit(True)).collect() == []
    (row,) = suffix_tree_scores(spark.createDataFrame([(1, "a b", None, 1, "x")], SCHEMA), F.lit(True)).collect()
    assert row.base_score == row.score == 0 and row.n_known == 0 and row.n_tokens == 3
