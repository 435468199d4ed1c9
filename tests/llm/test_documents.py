"""Document operators against brute-force answers on small invented texts."""

import collections
import hashlib
import os
import pathlib
import random
import re
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from farebox.llm import benchmark_leaks as leaks
from farebox.llm import exact_copies, id_files, near_copies, piece_counts, repeated_passages, source_mix
from farebox.llm.columns import word_count
from farebox.llm.text_words import TextWords
from farebox.session import checkpoint_root, setting

SCHEMA = "doc_id long, text string, source string, hash long, target string"


def texts(seed=1, n=60):
    """Invented texts: copies with a few words changed, shared passages, repeated and odd rows."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice(["ka", "lo", "mi", "ter", "Sun", "é"]) for _ in range(rng.randint(1, 4)))
    base = [[word() for _ in range(rng.randint(1, 160))] for _ in range(n // 4)]
    passage = [word() for _ in range(50)]
    rows = []
    for k in range(n):
        words = list(rng.choice(base))
        for _ in range(rng.choice([0, 1, 3, 12])):
            words[rng.randrange(len(words))] = word()
        if k % 7 == 0:
            words[3:3] = passage
        rows.append((k, rng.choice([" ", "\n", " \t"]).join(words), f"s{k % 3}" if k % 5 else None, k, "x"))
    odd = [(n, None, "s0", 0, None), (n + 1, "", None, 0, None), (n + 2, " \n", "s1", 0, None), (None, "Alone here", "s1", 1, None)]
    return rows + odd + [rows[0], rows[0], (n + 3, "word " * 400, "s2", 1, "y")]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(texts(), SCHEMA).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.mark.parametrize("words", [2, 5])
def test_near_copies_match_all_pairs(docs, words):
    rows = [r for r in docs.collect() if r.doc_id is not None]
    split = {r.doc_id: (r.text or "").encode().lower().split() for r in rows}
    sets = {k: {tuple(w[i : i + words]) for i in range(max(1, len(w) - words + 1))} if w else set() for k, w in split.items()}
    root = {k: k for k in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                old, new = max(root[a], root[b]), min(root[a], root[b])
                root = {k: new if v == old else v for k, v in root.items()}
    got = near_copies.near_copies(docs, words=words).where("doc_id is not null").collect()
    assert {(r.doc_id, r.n_shingles, r.component_id, r.kept) for r in got} == {
        (k, len(sets[k]), root[k], root[k] == k) for k in sets
    }
    assert len(got) == len(rows)


@pytest.mark.parametrize("seed", [1, 2])
def test_large_group_without_its_original_holds_together(spark, seed):
    """Any two of these invented variants are linked only if they happen to differ in few places, yet all are connected."""
    rng = random.Random(seed)
    base = [f"w{rng.randrange(5000)}" for _ in range(200)]
    rows = []
    for k in range(1500):
        words = list(base)
        for at in rng.sample(range(200), rng.choice([5, 6, 7, 8])):
            words[at] = f"x{rng.randrange(10**9)}"
        rows.append((k, " ".join(words)))
    found = near_copies.near_copies(spark.createDataFrame(rows, "doc_id long, text string"), words=2)
    assert {r.component_id for r in found.select("component_id").distinct().collect()} == {0}


def test_texts_alike_stay_a_pair_when_both_resemble_a_typical_one():
    rng = np.random.default_rng(4)
    rows = np.tile(rng.integers(0, 60000, near_copies.HASHES), (60, 1))
    for row in rows[1:]:
        row[rng.choice(np.arange(8, 64), 5, replace=False)] = rng.integers(0, 60000, 5)
    rows[31] = rows[30]
    rows = rows[np.lexsort(rows.T[::-1])]
    twin = int(np.flatnonzero((rows[1:] == rows[:-1]).all(axis=1))[0])
    columns = [pa.array(range(60)), pa.array([0] * 60), pa.array(range(60)), pa.array([r.astype(">u2").tobytes() for r in rows])]
    batch = pa.RecordBatch.from_arrays(columns, ["node", "order", "component", "row"])
    found = [pair for b in near_copies._neighbours(0.6, None)([batch]) for pair in zip(*(c.to_pylist() for c in b.columns[:2]))]
    assert (twin, twin + 1) in found


def test_crowded_texts_pass_on_fewer_links_than_rows():
    """Of these invented sets most pairs are close to the threshold, many of them linked."""
    rng = np.random.default_rng(5)
    base = rng.integers(0, 2**63, 100, dtype=np.uint64)
    sets = []
    for changed in rng.integers(3, 14, 30):
        own = base.copy()
        own[rng.choice(100, changed, replace=False)] = rng.integers(0, 2**63, changed, dtype=np.uint64)
        sets.append(np.unique(own))
    rows = np.array([near_copies.signature(s) for s in sets])
    rows[:, : near_copies.DEPTH] = 7
    columns = [range(30), [0] * 30, range(30), [r.astype(">u2").tobytes() for r in rows], [s.tobytes() for s in sets]]
    batch = pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["node", "order", "component", "row", "shingles"])
    found = [pair for b in near_copies._neighbours(0.0, 80)([batch]) for pair in zip(*(c.to_pylist() for c in b.columns[:2]))]

    def parts(links):
        root = list(range(30))
        for a, b in links:
            root = [root[a] if r == root[b] else r for r in root]
        return {frozenset(k for k in range(30) if root[k] == r) for r in root}

    alike = [
        (a, b) for a in range(30) for b in range(a)
        if 100 * len(np.intersect1d(sets[a], sets[b])) >= 80 * len(np.union1d(sets[a], sets[b]))
    ]
    assert len(alike) > 60 and parts(found) == parts(alike)
    assert len(found) == 30 - len(parts(alike))


def test_two_groups_pass_on_their_most_similar_pairs():
    one, other = np.array([5, 9, 5, 5, 2]), np.array([9, 5, 9, 7, 5])
    alike = np.array([0.7, 0.9, 0.8, 0.6, 0.7])
    kept, more = near_copies._most_alike(one, other, alike, 1)
    assert dict(zip(kept.tolist(), more.tolist())) == {1: True, 3: False, 4: False}
    kept, more = near_copies._most_alike(one, other, alike, 3)
    assert sorted(kept.tolist()) == [0, 1, 2, 3, 4] and not more.any()


def test_without_near_copies_keeps_one_of_each_group_and_the_columns(docs, empty):
    kept = near_copies.without_near_copies(docs)
    groups = near_copies.near_copies(docs).where("doc_id is not null and n_shingles > 0")
    assert kept.columns == docs.columns
    assert kept.where("doc_id is not null and trim(text) not in ('', '\n')").count() == groups.select("component_id").distinct().count()
    assert near_copies.without_near_copies(empty).count() == 0


@pytest.mark.parametrize("content_hash", [F.md5, lambda text: F.substring(F.md5(text), 1, 1)])
def test_exact_copies_hold_even_when_hashes_collide(docs, content_hash):
    rows = docs.collect()
    lower = lambda t: re.sub("[A-Z]+", lambda m: m[0].lower(), t or "")
    groups = collections.defaultdict(list)
    for r in rows:
        groups[lower(r.text)].append(r.doc_id)
    want = collections.Counter(
        (r.doc_id, max((i for i in g if i is not None), default=None), len(g), hashlib.sha256(lower(r.text).encode()).hexdigest())
        for r in rows for g in [groups[lower(r.text)]]
    )
    got = exact_copies.exact_copies(docs, prefer="largest", content_hash=content_hash).collect()
    assert collections.Counter((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in got) == want


def test_mix_meets_targets_and_repeats_itself(spark, empty):
    rows = [(k, f"s{k % 4}" if k % 4 else None, k % 50) for k in range(4000)] + [(5000, "tiny", 1)]
    sized = spark.createDataFrame(rows, "doc_id long, source string, size long")
    mix = source_mix.mix_sources(sized).collect()
    total = sum(r[2] for r in rows)
    by_source = collections.defaultdict(list)
    for r in mix:
        by_source[r.source].append(r)
    assert abs(sum(rs[0].target for rs in by_source.values()) - total) < 1e-6 * total
    assert by_source["tiny"][0].target == 3
    for rs in by_source.values():
        assert abs(sum(r.size * r.copies for r in rs) - rs[0].target) <= max(r.size for r in rs) + 1
        assert max(r.copies for r in rs) <= 3
    again = source_mix.mix_sources(sized.repartition(3)).collect()
    assert {(r.doc_id, r.copies) for r in mix} == {(r.doc_id, r.copies) for r in again}
    assert source_mix.mixed_documents(empty).columns == empty.columns
    assert source_mix.mixed_documents(empty).count() == 0


def test_mix_repeats_whole_rows_as_often_as_they_are_taken(docs):
    sized = docs.select(
        F.struct("*").alias("row"), "source", "doc_id", F.xxhash64("text").alias("text_hash"), word_count(F.col("text")).alias("size")
    )
    taken = source_mix.mix_sources(sized, order=("doc_id", "text_hash")).collect()
    want = collections.Counter()
    for r in taken:
        want[tuple(r.row)] += r.copies
    assert collections.Counter(map(tuple, source_mix.mixed_documents(docs).collect())) == +want


def test_mix_stores_no_texts_to_count_copies(spark):
    rng = random.Random(5)
    rows = [(k, f"s{k % 3}", " ".join(rng.randbytes(20).hex() for _ in range(k))) for k in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    stored = lambda: sum(f.stat().st_size for f in pathlib.Path(checkpoint_root(spark)).rglob("*") if f.is_file())
    before = stored()
    assert source_mix.mixed_documents(docs).count() > 0
    assert stored() - before < sum(len(text) for *_, text in rows) / 10


def test_leaks_match_direct_containment(spark, docs):
    rows = docs.collect()
    items = [(n, " ".join((rows[k].text or "").split()[2:30]).upper() + "!") for n, k in enumerate((0, 7, 9, 21))] + [(9, None), (10, "")]
    def shingle(text):
        w = re.sub(r"[\s!-/:-@\[-`{-~]+", " ", (text or "").lower()).strip().split(" ")
        return {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} - {("",)}
    want = {
        (r.doc_id, n) for r in rows for n, item in items
        if shingle(item) and len(shingle(item) & shingle(r.text)) >= 0.8 * len(shingle(item)) - 1e-9
    }
    frame = spark.createDataFrame(items, "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in leaks.benchmark_leaks(docs, frame).collect()} == want
    clean = {r.doc_id for r in leaks.without_leaks(docs, frame).collect()}
    assert clean == {r.doc_id for r in rows} - {d for d, _ in want}


@pytest.mark.parametrize("window", [3, 35])
def test_repeats_match_a_count_of_all_windows(docs, empty, window):
    rows = docs.collect()
    split = [(r.text or "").encode().split() for r in rows]
    seen = collections.Counter(tuple(w[i : i + window]) for w in split for i in range(len(w) - window + 1))
    want = collections.Counter()
    for r, w in zip(rows, split):
        gone = {k for i in range(len(w) - window + 1) if seen[tuple(w[i : i + window])] > 1 for k in range(i, i + window)}
        want[r.doc_id, len(w), len(gone), b" ".join(x for k, x in enumerate(w) if k not in gone).decode()] += 1
    got = repeated_passages.without_repeats(docs, window=window).collect()
    assert collections.Counter((r.doc_id, r.n_words, r.n_removed, r.kept_text) for r in got) == want
    assert repeated_passages.without_repeats(empty).count() == 0


def test_passages_around_a_common_line_are_searched_in_parts(spark, monkeypatch):
    """Invented texts that share a line amid different words; every tenth also repeats what surrounds it."""
    rng = random.Random(3)
    line = [f"line{k}" for k in range(12)]
    rows = []
    for k in range(1200):
        around = [f"w{rng.randrange(10**6)}" for _ in range(80)]
        if k % 10 == 1:
            around[20:60] = rows[-1][1].split()[20:40] + rows[-1][1].split()[52:72]
        rows.append((k, " ".join(around[:40] + line + around[40:])))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    search = repeated_passages._search
    def watched(window):
        def run(batches):
            batches = list(batches)
            most = collections.Counter()
            for b in batches:
                for anchor, words in zip(b.column(0).to_pylist(), b.column(1).to_pylist()):
                    most[anchor] += len(words) // 4
            assert max(most.values(), default=0) <= 20_000
            yield from search(window)(iter(batches))
        return run
    monkeypatch.setattr(repeated_passages, "_search", watched)
    got = {r.doc_id: r.n_removed for r in repeated_passages.without_repeats(docs).collect()}
    split = [t.split() for _, t in rows]
    seen = collections.Counter(tuple(w[i : i + 35]) for w in split for i in range(len(w) - 34))
    want = {k: len({p for i in range(len(w) - 34) if seen[tuple(w[i : i + 35])] > 1 for p in range(i, i + 35)}) for k, w in enumerate(split)}
    assert got == want and any(want.values())


def test_copies_alone_with_their_anchors_are_not_searched(monkeypatch):
    """Made-up passages: two copies of one, and two that share an anchor and differ at the end."""
    searched = []
    windows = repeated_passages.repeated_windows
    monkeypatch.setattr(repeated_passages, "repeated_windows", lambda found, *rest: searched.append(len(found)) or windows(found, *rest))
    first, second, third = (np.array(x, "<u4").tobytes() for x in (range(40), range(50, 90), [*range(50, 86), 1, 2, 3, 4]))
    columns = [pa.array([1, 2, 2], pa.int64()), pa.array([first, second, third]), pa.array([2, 1, 1], pa.int64()), pa.array([7, 8, 9], pa.int64())]
    batch = pa.RecordBatch.from_arrays(columns, ["anchor", "words", "n", "passage"])
    rows = [tuple(r.values()) for b in repeated_passages._search(35)(iter([batch])) for r in b.to_pylist()]
    assert sorted(rows) == [(1, 7, b"\1" * 6), (2, 8, b"\1\1\0\0\0\0"), (2, 9, b"\1\1\0\0\0\0")]
    assert searched == [2]


def test_words_are_split_and_joined_as_bytes_are():
    texts = [None, "", " \n", "one", " a\x0bb\tc\x1cd ", "\u00e9\u2003x  y\r", "z", "a b " * 3, "w" * 600_000 + " a b"]
    words = TextWords(pa.array(["cut off", *texts])[1:])
    split = [(t or "").encode().split() for t in texts]
    assert np.diff(words.first).tolist() == [len(w) for w in split]
    number = dict(zip([w for ws in split for w in ws], words.hashes().tolist()))
    assert [number[w] for ws in split for w in ws] == words.hashes().tolist() and len(set(number.values())) == len(number)
    odd = np.arange(len(words.start)) % 3 != 1
    kept = iter(odd.tolist())
    assert words.joined(odd).to_pylist() == [b" ".join([w for w in ws if next(kept)]).decode() for ws in split]


def test_piece_counts_match_greedy_cutting(docs):
    pieces = ["▁", "▁k", "▁ka", "a", "ka", "kalo", "lo", "lom", "o", "mi", "m", "i", "te", "t", "e", "r", "S", "un", "u", "kalomit"]
    def greedy(word):
        n = at = 0
        word = "▁" + word
        while at < len(word):
            size = next((k for k in range(len(word) - at, 0, -1) if word[at : at + k] in pieces), 0)
            n, at = n + (1 if size else len(word[at].encode())), at + max(1, size)
        return n
    got = piece_counts.piece_counts(docs, pieces).collect()
    assert [r.n_tokens for r in got] == [sum(map(greedy, (r.text or "").split())) for r in docs.collect()]


def test_words_are_encoded_as_the_tokenizer_does():
    encode = id_files.Encoder(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    words = ["\u0130stanbul", "\u0130###", "don't,", "'s", "a's.", "A<|endoftext|>b", "e\u0301,", "\u0301,", "12,5", "\u01c5!",
             "\u6f22\u5b57\u3002", "a\u200db", "\x1c a\x1fb", "\x85x", "_a_", "^`~", "\u2167", "x\u00b2", "", None, " ", " a\u2003b "]
    texts = [*words, " ".join(filter(None, words)), "ka" * 200_000, "ka, lo. " * 50_000]
    ids, ends = encode.encode(pa.array(texts, pa.string()))
    for text, found in zip(texts, np.split(ids, ends[:-1]), strict=True):
        assert found.tolist() == encode.tokenizer.encode(text or "", add_special_tokens=False).ids


def test_runs_are_copied_with_little_memory_beside_the_result():
    ends = np.cumsum(np.arange(1000) % 7)
    values = np.arange(ends[-1], dtype="<u4")
    chosen = np.random.default_rng(1).integers(0, 1000, 1_000_000)
    tracemalloc.start()
    found, new = id_files.chosen_runs(values, ends, chosen)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    runs = np.split(values, ends[:-1])
    assert np.array_equal(found, np.concatenate([runs[k] for k in chosen]))
    assert np.array_equal(new, np.cumsum([len(runs[k]) for k in chosen]))
    assert peak < 4 * found.nbytes


def test_a_setting_holds_inside_its_block_alone(spark):
    key = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(key)
    with pytest.raises(ValueError), setting(spark, key, "7m"):
        assert spark.conf.get(key) == "7m"
        raise ValueError
    assert spark.conf.get(key) == before


def test_token_ids_survive_the_files(spark, docs, tmp_path, empty):
    from tokenizers import Tokenizer

    name = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    special = [(70, "It's <|endoftext|> 12,5 don't. Ça,  x", "s", 0, ""), (71, "a.b, c., É. <|ENDOFTEXT|>", "s", 0, "")]
    frame = docs.where("doc_id is not null").union(spark.createDataFrame(special, SCHEMA)).dropDuplicates(["doc_id"])
    got = id_files.encoded_documents(frame, str(tmp_path), name).orderBy("doc_id").collect()
    tokenizer, start = Tokenizer.from_file(name), 0
    for row, found in zip(frame.orderBy("doc_id").collect(), got, strict=True):
        ids = np.array([*tokenizer.encode(row.text or "", add_special_tokens=False).ids, 2], "<u4")
        assert tuple(found) == (row.doc_id, start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    assert id_files.encoded_documents(empty, str(tmp_path), name).count() == 0
