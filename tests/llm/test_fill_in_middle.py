"""Rearranged texts against a plain version of the same rule, on small invented texts."""

import hashlib
import random
import re

import pytest

from farebox.llm import fill_in_middle as fim

SCHEMA = "doc_id long, text string, n long, output string, source string"


def plain_version(doc_id, text):
    text = text or ""
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    h = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(h[i : i + 8], 16) for i in range(0, 32, 8)]
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return len(units), "plain", None, None, text
    prefix, middle, suffix = ("".join(u) for u in (units[:a], units[a:b], units[b:]))
    sizes = len(units), "spm" if h[3] % 100 < 20 else "psm", len(prefix), len(middle)
    if sizes[1] == "spm":
        return *sizes, f"<S>{suffix}<P>{prefix}<M>{middle}"
    return *sizes, f"<P>{prefix}<S>{suffix}<M>{middle}"


def texts():
    """Invented texts of letters, other alphabets and marks, with odd and repeated rows."""
    rng = random.Random(3)
    rows = [("".join(rng.choices(["ab", "Cd", " ", "\n", "é", "語", "😀", "7", "<", "S", "\x00"], k=rng.randint(0, 60)))) for _ in range(300)]
    rows += [None, "", "x", "a <P> b", "<S", "<", "P>", "word, " * 400_000, "é" * 3_000_000]
    rows = list(enumerate(rows))
    return [(k, t, 7, "clash", None) for k, t in rows + rows[:3] + [(None, "No id here.")]]


def test_rearranged_texts(spark):
    rows = texts()
    docs = spark.createDataFrame(rows, SCHEMA).repartition(4)
    found = fim.fill_in_middle(docs)
    found = found.withColumn("restored", fim.original_text(found.output, found.form)).collect()
    assert sorted(str(r.doc_id) for r in found) == sorted(str(r[0]) for r in rows)
    given = {r[0]: r[1] or "" for r in rows}
    for r in found:
        assert (r.n, r.form, r.prefix_chars, r.middle_chars, r.output) == plain_version(r.doc_id, given[r.doc_id])
        assert r.restored == given[r.doc_id]
    assert {r.form for r in found} == {"plain", "psm", "spm"}


def test_registered_query(spark, sf001):
    docs = {r.doc_id: r.text for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    found = fim.document_fill_in_middle(spark, sf001).collect()
    assert sorted(r.doc_id for r in found) == sorted(docs)
    for r in found:
        n, form, prefix, middle, output = plain_version(r.doc_id, docs[r.doc_id])
        assert (r.n, r.form, r.prefix_chars, r.middle_chars) == (n, form, prefix, middle)
        assert r.output_sha256 == hashlib.sha256(output.encode()).hexdigest()
        assert r.restored_sha256 == hashlib.sha256((docs[r.doc_id] or "").encode()).hexdigest()


def test_no_rows(spark):
    assert fim.fill_in_middle(spark.createDataFrame([], SCHEMA)).collect() == []


@pytest.mark.parametrize("seed", [1, 2])
def test_reruns_agree(spark, sf001, seed):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    first, again = (fim.fill_in_middle(d, seed=seed) for d in (docs, docs.repartition(7)))
    assert first.exceptAll(again).isEmpty()
