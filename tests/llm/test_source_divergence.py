"""Word differences between sources against a plain version, and the transducer behind them."""

import random
import re
from collections import Counter, defaultdict

from hypothesis import given, settings
from hypothesis import strategies as st

from farebox.llm import source_divergence as audit
from farebox.llm.term_transducer import TermTransducer

SCHEMA = "text string, lang string, source string, term string, value long"


@settings(deadline=None)
@given(st.sets(st.text("abé語", max_size=6)), st.text("abé語", max_size=6))
def test_transducer_gives_places_in_the_sorted_list(terms, other):
    terms = sorted(terms)
    known = TermTransducer(terms)
    assert [known.ordinal(t) for t in terms] == list(range(len(terms)))
    assert known.ordinal(other) == (terms.index(other) if other in terms else -1)


def test_transducer_is_minimal():
    # Eight terms over two letters and three places share one chain of nodes.
    terms = [a + b + c for a in "ab" for b in "ab" for c in "ab"]
    assert TermTransducer(terms).n_nodes == 4


def plain_version(rows, min_docs=3, top=200):
    seen, docs = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source, *_ in rows:
        text = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text)
        seen[lang or "", source or ""].update(terms)
        docs[lang or ""].update(set(terms))
    out = []
    for lang in docs:
        kept = sorted(t for t, n in docs[lang].items() if n >= min_docs)
        groups = {source: counts for (other, source), counts in seen.items() if other == lang}

        def shares(counts):
            total = sum(counts[t] for t in kept) + len(kept)
            return {t: 1 + 10**9 * (counts[t] + 1) // total for t in kept}

        p = {source: shares(counts) for source, counts in groups.items()}
        whole = shares(sum(groups.values(), Counter()))
        f = lambda a, b: (a - b) ** 2 // b
        for source, counts in groups.items():
            pair = [(o, sum(f(p[source][t], p[o][t]) for t in kept)) for o in groups if o != source]
            term = [(t, f(p[source][t], whole[t])) for t in kept if counts[t] and p[source][t] > whole[t]]
            for part, found, most in (("pair", pair, None), ("term", term, top)):
                found.sort(key=lambda x: (-x[1], x[0].encode()))
                out += [(lang, source, part, *x, k) for k, x in enumerate(found[:most], 1)]
    return sorted(out)


def invented(n=250):
    """Invented texts whose sources prefer different words, with odd and repeated rows."""
    rng = random.Random(5)
    words = ["".join(rng.choices(["ka", "Lo", "é", "mi", "ter", "語"], k=rng.randint(1, 4))) for _ in range(300)]
    rows = []
    for k in range(n):
        source = rng.randrange(4)
        chosen = rng.choices(words[source * 40 : source * 40 + 150], k=rng.randint(0, 60))
        rows.append((rng.choice([" ", "-", "7", "\n"]).join(chosen), rng.choice(["en", "fr", None]), f"s{source}", "x", 1))
    rows += [(None, "en", None, None, None), ("", "de", "s1", "x", 1), ("only once", "de", "s0", "x", 1), ("Word " * 50_000, "en", "s1", "x", 1)]
    return rows + rows[:4]


def test_sources_match_plain_version(spark, monkeypatch):
    rows = invented()
    monkeypatch.setattr(audit, "RANGE_TERMS", 16)
    found = audit.source_divergence(spark.createDataFrame(rows, SCHEMA).repartition(3), top=9).collect()
    assert sorted(map(tuple, found)) == plain_version(rows, top=9)


def test_registered_query(spark, sf001):
    rows = spark.read.parquet(f"{sf001}/documents.parquet").select("text", "lang", "source").collect()
    assert sorted(map(tuple, audit.document_sources(spark, sf001).collect())) == plain_version(rows)


def test_no_rows(spark):
    assert audit.source_divergence(spark.createDataFrame([], SCHEMA)).collect() == []


def test_shares_are_exact_for_large_counts():
    import numpy as np

    counts, total = np.array([0, 1, 7 * 10**12, 9 * 10**15]), 9 * 10**15 + 1
    assert audit.parts_per_billion(counts, total).tolist() == [1 + 10**9 * int(c) // total for c in counts]
