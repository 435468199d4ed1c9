"""Web pages, archives and toxicity: round trips and held-out accuracy on invented rows."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from farebox.llm import main_text, page_blocks, toxicity, warc
from farebox.session import scratch_path

SENTENCES = [" ".join(random.Random(k).choices(["sol", "mar", "luna", "de", "rio"], k=3 + k % 20)) + "." for k in range(300)]


@pytest.fixture(scope="module")
def labeller():
    return main_text.trained_labeller([f"<p>{s}</p>" for s in SENTENCES], n_layouts=900)


def test_labeller_knows_new_layouts(labeller):
    rng = np.random.default_rng(77)
    made = [page_blocks.made_up_page(SENTENCES, rng) for _ in range(200)]
    found = labeller.label([page_blocks.features(blocks) for blocks, _ in made])
    assert np.mean(np.concatenate([(p >= 0.5) == np.array(y) for p, (_, y) in zip(found, made)])) > 0.98


def test_main_text_of_pages(spark, labeller):
    page = (
        "<html><head><title>No</title><script>var a='<p>';</script></head><body><nav><ul><li><a href=x>Home</a></ul></nav>"
        "<article><h1>Sea &amp; sun</h1><p>One  two\n<b>three</b>.<p>Four<br>five &eacute;.</article>"
        "<section class=comments><p>Nice post, thanks for it.</p></section><footer>&copy; 2020</footer>"
    )
    pages = spark.createDataFrame([(1, "u", page, "x"), (2, None, None, "y"), (3, "w", "", "z")], "page_id long, url string, html string, text string")
    got = {r.page_id: (r.text, r.n_chars) for r in main_text.main_text(pages, labeller).collect()}
    want = "Sea & sun\n\nOne two three.\n\nFour five é."
    assert got == {1: (want, len(want)), 2: ("", 0), 3: ("", 0)}


ARTICLE = "".join(f"<p>{' '.join(SENTENCES[k : k + 4])}</p>" for k in range(0, 24, 4))


def kept(labeller, page):
    blocks = page_blocks.page_blocks(page)
    (found,) = labeller.label([page_blocks.features(blocks)])
    return [b.text for b, p in zip(blocks, found) if p >= 0.5]


def test_classes_around_the_whole_page_lose_no_article(labeller):
    page = (
        '<html class="no-js comments"><body class="single no-sidebar comments-open header-fixed"><div id="page" class="site footer-dark">'
        f"<nav><ul><li><a href=x>Home</a><li><a href=y>News</a></ul></nav><article class=post><h1>Sea and sun</h1>{ARTICLE}</article>"
        "<footer>© 2020</footer></div></body></html>"
    )
    assert kept(labeller, page) == ["Sea and sun", *(b.text for b in page_blocks.page_blocks(ARTICLE))]


@pytest.mark.parametrize("after_head", ["<body><p>Sea.</p>", "<p>Sea.</p>", "<a href=x></a>Sea.", "Sea.", "</head><body>Sea."])
def test_head_may_lack_its_end_tag(after_head):
    page = f"<html><head>\n<meta charset=utf-8><title>No</title><style>p {{}}</style>\n{after_head}<p>Sun.</p></html>"
    assert [b.text for b in page_blocks.page_blocks(page)] == ["Sea.", "Sun."]


def test_archive_round_trip_and_filters(spark):
    rows = [(1, "a", "<p>é</p>"), (2, "b", "<p>é</p>"), (3, "c\r\nd", "x\r\n\r\nWARC/1.1"), (4, None, None), (5, "e", ""), (None, "f", "x")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    folder = scratch_path(spark, "warc-test")
    warc.archive_pages(pages, folder)
    found = {r.record_id: r for r in spark.read.format("warc").load(folder).collect()}
    assert len(found) == 6
    assert found["urn:page:1"].record_type == "revisit" and found["urn:page:1"].refers_to == "urn:page:2"
    assert found["urn:page:4"].refers_to == "urn:page:5" and found["urn:page:4"].payload_bytes == 0
    for number, _, html in rows[1:3]:
        record = found[f"urn:page:{number}"]
        assert bytes(record.payload) == html.encode() and record.payload_bytes == len(html.encode())
        assert record.payload_digest == warc.digest(html.encode())
    assert found["urn:page:1"].payload_digest == found["urn:page:2"].payload_digest
    revisits = spark.read.format("warc").load(folder).where("record_type = 'revisit'")
    assert {r.record_id for r in revisits.collect()} == {"urn:page:1", "urn:page:4"}


def test_index_finds_the_nearest_examples_exactly():
    rng = np.random.default_rng(2)
    draw = lambda: {int(t): int(c) for t, c in zip(rng.choice(40, rng.integers(1, 6), replace=False), rng.integers(1, 4, 6))}
    vectors = [draw() for _ in range(900)]
    index = toxicity.ExampleIndex(vectors, [0] * 900, list(range(900)), rng.uniform(0.5, 3, 40))
    def dense(v):
        terms, values = index.weigh(v)
        out = np.zeros(40)
        out[terms] = values
        return out
    every = np.array([dense(v) for v in vectors])
    for _ in range(50):
        query = draw()
        _, cosines = index.nearest(query)
        assert np.allclose(cosines, np.sort(every @ dense(query))[::-1][:15], atol=1e-5)


def test_toxicity_on_held_out_rows(spark):
    """The insults are made up for the test."""
    rng = random.Random(4)
    rows = []
    for k in range(600):
        words = rng.choices(["sol", "mar", "luna", "de", "rio", "casa", "pan"], k=rng.randint(5, 80))
        if k % 4 == 0:
            words.insert(rng.randrange(len(words)), rng.choice(["Grumbol", "snarfit", "blegh"]))
        rows.append((k, " ".join(words), int(k % 4 == 0)))
    docs = spark.createDataFrame([r[:2] for r in rows] + [(900, None), (901, ""), (None, "sol")], "doc_id long, text string")
    labels = spark.createDataFrame([(k, y) for k, _, y in rows if k % 5] + [(3, None), (None, 1)], "doc_id long, toxic int")
    scored = docs.select("doc_id", toxicity.toxicity_score(docs, labels).alias("t")).select("doc_id", "t.score").collect()
    score = {r.doc_id: r.score for r in scored}
    assert all((score[k] >= 0.5) == bool(y) for k, _, y in rows) and max(score[900], score[901], score[None]) < 0.5
    assert toxicity.without_toxic(docs, labels).count() == 453
    assert toxicity.without_toxic(docs, labels.limit(0)).count() == 603
    none = docs.select(toxicity.toxicity_score(docs, labels.limit(0)).alias("t")).agg(F.min("t.score"), F.max("t.score")).first()
    assert tuple(none) == (0.5, 0.5)
