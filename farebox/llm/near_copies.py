"""Near-duplicate documents by MinHash and a forest of sorted signatures."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm.components import components
from farebox.llm.slices import releasing
from farebox.llm.text_words import mixed
from farebox.session import configure, materialize, ship_package

#: Sorted orders of the signatures, and hashes that two texts must share at the start of one to be compared there.
ORDERS, DEPTH = 16, 4
HASHES = ORDERS * DEPTH
#: Following rows of an order that a row is compared with.
NEIGHBOURS = 32
#: Rows that make a region crowded. The first search takes only each row's nearest neighbour there; later ones take all.
CROWD = NEIGHBOURS // 2
#: Below this share of equal hashes, a pair of texts at the threshold is 4.5 standard deviations away.
MARGIN = 4.5

_ODD = (np.random.default_rng(7).integers(0, 2**63, HASHES, dtype=np.uint64) << np.uint64(1)) | np.uint64(1)


class WordHashes(dict):
    """64-bit hashes of words, remembered for at most ``remember`` words."""

    remember = 500_000

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.remember:
            self.clear()
        self[word] = found = xxhash.xxh3_64_intdigest(word)
        return found


def shingle_set(text: str | None, size: int, known: WordHashes) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``size`` words of ``text``.

    A-Z count as lower case; words end at ASCII white space. A text with
    fewer words is one shingle; one without words has none.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    hashes = np.fromiter(map(known.__getitem__, words), np.uint64, len(words))
    size = min(size, len(words))
    if not size:
        return hashes
    runs = np.full(len(words) - size + 1, size, np.uint64)
    for k in range(size):
        runs = mixed(runs + hashes[k : len(words) - size + 1 + k])
    return np.unique(runs)


def signature(shingles: np.ndarray) -> np.ndarray:
    """16 bits of the smallest of the shingles' values under each of ``HASHES`` hash functions."""
    least = np.full(HASHES, 2**64 - 1, np.uint64)
    for at in range(0, len(shingles), 1024):
        least = np.minimum(least, (shingles[at : at + 1024, None] * _ODD).min(axis=0))
    return (mixed(least) >> np.uint64(48)).astype(">u2")


def linked(one: np.ndarray, other: np.ndarray, threshold: int) -> bool:
    """Whether two sets of shingles have ``threshold`` percent of their union in common."""
    few, many = sorted((one, other), key=len)
    if 100 * len(few) < threshold * len(many):
        return False
    places = np.minimum(many.searchsorted(few), len(many) - 1)
    common = np.count_nonzero(many[places] == few)
    return 100 * common >= threshold * (len(few) + len(many) - common)


def _sketch(size: int):
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordHashes()
        for batch in batches:
            counts, keys, signatures = [], [], []
            for text in batch.column(2):
                shingles = shingle_set(text.as_py(), size, known)
                counts.append(len(shingles))
                keys.append(xxhash.xxh3_128_digest(shingles.tobytes()))
                signatures.append(signature(shingles).tobytes())
            new = [pa.array(counts, pa.int64()), pa.array(keys, pa.binary()), pa.array(signatures, pa.binary())]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), *new], ["id", "text_hash", "n_shingles", "set_key", "signature"]
            )

    return sketch


def _hub_links(rows: np.ndarray, least: float) -> Iterator[tuple[np.ndarray, int]]:
    """Rows of a crowded region that resemble its most typical row, then the
    same among the others, until what is left has no such centre."""
    rest = np.arange(len(rows))
    while len(rest) > NEIGHBOURS:
        some = rows[rest[:: len(rest) // 512 + 1]]
        usual = np.array([values[counts.argmax()] for values, counts in (np.unique(c, return_counts=True) for c in some.T)])
        hub = rest[(rows[rest] == usual).sum(axis=1).argmax()]
        alike = (rows[rest] == rows[hub]).mean(axis=1) >= least
        if alike.sum() <= NEIGHBOURS:
            return
        yield rest[alike & (rest != hub)], hub
        rest = rest[~alike]


def _central_links(rows: np.ndarray, groups: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Rows of a crowded region that resemble one of its most typical rows, of
    another component. A text far from the others has its links there, if any."""
    some = rows[:: len(rows) // 512 + 1]
    usual = np.array([values[counts.argmax()] for values, counts in (np.unique(c, return_counts=True) for c in some.T)])
    found = [(np.empty(0, int), np.empty(0, int))]
    for centre in np.argsort(-(rows == usual).sum(axis=1), kind="stable")[:NEIGHBOURS]:
        i = np.flatnonzero(groups != groups[centre])
        i = i[(rows[i] == rows[centre]).mean(axis=1) >= least]
        found.append((i, np.full(len(i), centre)))
    i, j = map(np.concatenate, zip(*found))
    return i, j


def _most_alike(one: np.ndarray, other: np.ndarray, same: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Of pairs between the groups ``one`` and ``other``, the ``most`` pairs with the largest
    ``same`` for any two groups, and whether their groups have more."""
    low, high = np.minimum(one, other), np.maximum(one, other)
    order = np.lexsort((-same, high, low))
    new = (np.diff(low[order], prepend=-1) != 0) | (np.diff(high[order], prepend=-1) != 0)
    starts, run = np.flatnonzero(new), np.cumsum(new) - 1
    keep = np.arange(len(order)) - starts[run] < most
    return order[keep], np.bincount(run)[run[keep]] > most


def _joining(
    i: np.ndarray, j: np.ndarray, same: np.ndarray, groups: np.ndarray, sets: list[np.ndarray], threshold: int
) -> tuple[np.ndarray, np.ndarray]:
    """Links among the candidate pairs of a batch that join all groups which
    any of the pairs links. There are fewer than groups, however many pairs.

    The most similar pairs of two groups are compared first. Pairs within a
    group, also one joined here, are done with."""
    groups, most = groups.copy(), 1
    joined: list[tuple[int, int]] = []
    while len(i):
        kept, _ = _most_alike(groups[i], groups[j], same, most)
        for a, b in zip(i[kept].tolist(), j[kept].tolist()):
            if groups[a] != groups[b] and linked(sets[a], sets[b], threshold):
                joined.append((a, b))
                groups[groups == groups[b]] = groups[a]
        rest = groups[i] != groups[j]
        rest[kept] = False
        i, j, same, most = i[rest], j[rest], same[rest], 16 * most
    found = np.array(joined, int).reshape(-1, 2)
    return found[:, 0], found[:, 1]


def _neighbours(least: float, threshold: int | None):
    """Pairs among rows that are sorted by order and signature: of different
    components and with at least the share ``least`` of equal hashes.

    The first search, without ``threshold``, returns them as candidates, in
    crowded regions those of the nearest rows. Others compare the full sets of
    all of them, which come with the rows, and return the links that join components."""
    first = threshold is None

    def find(nodes: np.ndarray, orders: np.ndarray, groups: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, ...]:
        cut = (orders[1:] != orders[:-1]) | (rows[1:, :DEPTH] != rows[:-1, :DEPTH]).any(axis=1)
        region = np.concatenate([[0], np.cumsum(cut)])
        crowd = np.bincount(region)
        found = [(np.empty(0, int), np.empty(0, int), np.empty(0))]
        for lag in range(1, min(NEIGHBOURS, len(nodes) - 1) + 1):
            i = np.flatnonzero((region[lag:] == region[:-lag]) & (groups[lag:] != groups[:-lag]))
            same = (rows[i] == rows[i + lag]).mean(axis=1)
            found.append((i[same >= least], i[same >= least] + lag, same[same >= least]))
        i, j, same = map(np.concatenate, zip(*found))
        if first:
            keep = crowd[region[i]] <= CROWD
            best = np.lexsort((-same, i))
            keep[best[np.diff(i[best], prepend=-1) > 0]] = True
            i, j, same = i[keep], j[keep], same[keep]
        found = [(i, j, same)]
        starts = np.concatenate([[0], np.cumsum(crowd)])
        for r in np.flatnonzero(crowd > NEIGHBOURS):
            own = rows[starts[r] : starts[r + 1]]
            for members, hub in _hub_links(own, least):
                members = members[groups[members + starts[r]] != groups[hub + starts[r]]]
                like_hub = (own[members] == own[hub]).mean(axis=1)
                found.append((members + starts[r], np.full(len(members), hub + starts[r]), like_hub))
            if not first:
                i, j = _central_links(own, groups[starts[r] : starts[r + 1]], least)
                found.append((i + starts[r], j + starts[r], (own[i] == own[j]).mean(axis=1)))
        i, j, same = map(np.concatenate, zip(*found))
        return i, j, same

    def neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tail: tuple[np.ndarray, ...] | None = None
        tail_sets: list[np.ndarray] = []
        for batch in batches:
            here = (
                batch.column(0).to_numpy(),
                batch.column(1).to_numpy(),
                batch.column(2).to_numpy(),
                np.frombuffer(b"".join(batch.column(3).to_pylist()), ">u2").reshape(-1, HASHES).astype(np.uint16),
            )
            if tail is not None:
                here = tuple(map(np.concatenate, zip(tail, here)))
            i, j, same = find(*here)
            if not first:
                sets = tail_sets + [np.frombuffer(s.as_buffer(), np.uint64) for s in batch.column(4)]
                i, j = _joining(i, j, same, here[2], sets, threshold)
                tail_sets = sets[-NEIGHBOURS:]
            a, b = here[0][i], here[0][j]
            found = {"a": np.minimum(a, b), "b": np.maximum(a, b)}
            if first:
                found["alike"] = same.astype(np.float32)
            yield pa.RecordBatch.from_pydict({k: pa.array(v) for k, v in found.items()})
            tail = tuple(x[-NEIGHBOURS:] for x in here)

    return neighbours


def _places(nodes: DataFrame, turn: int) -> tuple[DataFrame, DataFrame]:
    """The signatures of ``nodes`` with their hashes in the sequence of this
    turn, and the orders in which a node shares its first hashes with another
    component, with the number of rows that share them."""
    sequence = np.random.default_rng(turn).permutation(HASHES).tolist()
    nodes = nodes.withColumn("signature", F.concat(*(F.substring("signature", 2 * k + 1, 2) for k in sequence)))
    heads = F.transform(F.sequence(F.lit(0), F.lit(ORDERS - 1)),
                        lambda k: F.xxhash64(k, F.substring("signature", 2 * DEPTH * k + 1, 2 * DEPTH)))
    placed = nodes.select("node", "component", F.posexplode(heads).alias("order", "head"))
    shared = placed.groupBy("head").agg(
        F.count(F.lit(1)).alias("n"), F.min("component").alias("least"), F.max("component").alias("most")
    )
    return nodes, materialize(placed.join(shared.where("least <> most"), "head").select("node", "order", "n"))


def _sorted_rows(nodes: DataFrame, places: DataFrame, *more: str) -> DataFrame:
    """Every order of the signatures of ``nodes``, sorted, with the columns ``more``."""
    turned = F.array(*(
        F.concat(F.substring("signature", 2 * DEPTH * k + 1, 2 * HASHES), F.substring("signature", 1, 2 * DEPTH * k))
        for k in range(ORDERS)
    ))
    return (
        places.join(nodes, "node")
        .select("node", "order", "component", F.get(turned, F.col("order")).alias("row"), *more)
        .repartitionByRange("order", "row")
        .sortWithinPartitions("order", "row")
    )


def _candidates(nodes: DataFrame, places: DataFrame, least: float) -> DataFrame:
    """Pairs of neighbours in the sorted orders, each once."""
    pairs = _sorted_rows(nodes, places).mapInArrow(releasing(_neighbours(least, None)), "a long, b long, alike float")
    return materialize(pairs.groupBy("a", "b").agg(F.max("alike").alias("alike")))


def _links(nodes: DataFrame, places: DataFrame, least: float, threshold: int) -> DataFrame:
    """Links between neighbours in the sorted orders that join their components."""
    rows = _sorted_rows(nodes, places, "shingles")
    return materialize(rows.mapInArrow(releasing(_neighbours(least, threshold)), "a long, b long").distinct())


def _sets(size: int):
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordHashes()
        for batch in batches:
            found = [shingle_set(text.as_py(), size, known).tobytes() for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.binary())], ["node", "shingles"])

    return sets


def _confirm(size: int, threshold: int):
    """Of pairs of texts, those with 100 * common >= threshold * joint shingles."""

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordHashes()
        recent = lru_cache(64)(lambda text: shingle_set(text, size, known))
        for batch in batches:
            a, b, x, y = (batch.column(k).to_pylist() for k in range(4))
            found = [linked(recent(left), recent(right), threshold) for left, right in zip(x, y)]
            yield pa.RecordBatch.from_pydict({"a": a, "b": b, "linked": found}, pa.schema(
                [("a", pa.int64()), ("b", pa.int64()), ("linked", pa.bool_())]
            ))

    return confirm


def near_copies(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5, threshold: int = 80
) -> DataFrame:
    """Groups of documents linked by near-equal texts.

    Two documents are linked if their sets of ``words``-word shingles have at
    least ``threshold`` percent of their union in common. Documents with equal
    sets form one class from the start; the work goes on with classes.

    *Forest.* A class has a MinHash signature. The signatures are sorted in
    several orders, each beginning at another hash. Neighbours in an order
    that share the first hashes are candidates. Where few share them, all are
    compared; where many do, a row meets those that share the longest prefix
    with it, and every row of such a region is also compared with the region's
    most typical ones. So depth follows density, no group is gathered, and the
    work per row and search is bounded. Sorting is by range: a group with a
    third of all rows is spread over as many tasks as its size asks for.

    *Confirmation.* Signatures only rule pairs out. Each class's most similar
    candidate is confirmed on the full shingle sets first, then every
    candidate whose ends aren't connected yet.

    *Further searches.* Rows of crowded regions are searched again in new
    orders, now for all neighbours that belong to other groups. These rows
    bring their shingle sets along, so all such pairs are compared in full
    where they meet, and only links that join groups are passed on: fewer than
    rows, however many texts are nearly alike. The searches end when one finds
    no link. So a group holds together without a text that all resemble.

    Documents without words are linked with nothing. NULL texts count as
    empty. Rows that share an id and a text are one class; NULL ids join a
    group but never name it, unless it has no other.

    Returns a row per input row: id, ``n_shingles``, ``component_id`` (the
    smallest id of the group), ``kept`` (whether the row has that id),
    ``text_hash``, which tells rows that share an id apart, and ``group``, the
    group's number, NULL without words.
    """
    keyed = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash"), F.col(text_col).alias("body"))
    kind = docs.schema[id_col].dataType.simpleString()
    schema = f"id {kind}, text_hash long, n_shingles long, set_key binary, signature binary"
    sketches = materialize(keyed.mapInArrow(releasing(_sketch(words)), schema))
    classes = materialize(
        sketches.where("n_shingles > 0")
        .groupBy("set_key", "signature")
        .agg(F.min("id").alias("least_id"), F.min(F.struct("text_hash", "id")).alias("example"))
        .withColumn("node", F.monotonically_increasing_id())
    )
    share = threshold / 100
    least = share - MARGIN * (share * (1 - share) / HASHES) ** 0.5
    nodes, places = _places(classes.select("node", "signature", F.col("node").alias("component")), 0)
    candidates = _candidates(nodes, places, least)
    crowded = materialize(places.where(F.col("n") > CROWD).select("node").distinct())
    ends = candidates.select(F.explode(F.array("a", "b")).alias("node")).union(crowded).distinct()
    examples = ends.join(classes, "node").select("node", "example.*")
    texts = materialize(
        keyed.join(examples.withColumnRenamed("id", "example_id"), "text_hash")
        .where(F.col("id").eqNullSafe(F.col("example_id")))
        .select("node", "body")
        .dropDuplicates(["node"])
    )

    def confirmed(pairs: DataFrame) -> DataFrame:
        left = texts.select(F.col("node").alias("a"), F.col("body").alias("x"))
        right = texts.select(F.col("node").alias("b"), F.col("body").alias("y"))
        with_texts = pairs.select("a", "b").join(left, "a").join(right, "b").select("a", "b", "x", "y")
        return materialize(with_texts.mapInArrow(releasing(_confirm(words, threshold)), "a long, b long, linked boolean"))

    nearest = candidates.groupBy("b").agg(F.max_by("a", F.struct("alike", "a")).alias("a"))
    first = confirmed(nearest)
    known = components(first.where("linked"))
    end = {s: known.select(F.col("node").alias(s), F.col("component").alias(f"in_{s}")) for s in "ab"}
    apart = F.coalesce("in_a", "a") != F.coalesce("in_b", "b")
    open_pairs = candidates.join(first, ["a", "b"], "left_anti").join(end["a"], "a", "left").join(end["b"], "b", "left")
    second = confirmed(open_pairs.where(apart))
    links = first.union(second).where("linked").select("a", "b")
    groups = components(links)
    turn, more = 0, not crowded.isEmpty()
    if more:
        sets = materialize(texts.join(crowded, "node").select("node", "body").mapInArrow(releasing(_sets(words)), "node long, shingles binary"))
    while more:
        turn += 1
        unsettled = crowded.join(classes, "node").join(groups, "node", "left")
        unsettled = unsettled.select("node", "signature", F.coalesce("component", "node").alias("component"))
        nodes, places = _places(unsettled, turn)
        found = _links(nodes.join(sets, "node"), places, least, threshold)
        more = not found.isEmpty()
        if more:
            links = links.union(found)
            groups = components(links)
    named = classes.join(groups, "node", "left").select(
        "set_key", "least_id", F.coalesce("component", "node").alias("group")
    )
    names = named.groupBy("group").agg(F.min("least_id").alias("component_id"))
    by_set = materialize(named.join(names, "group").select("set_key", "component_id", "group"))
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("id"))
    return (
        sketches.select("id", "text_hash", "n_shingles", "set_key")
        .join(by_set, "set_key", "left")
        .withColumn("component_id", component)
        .select(
            F.col("id").alias(id_col),
            "n_shingles",
            "component_id",
            F.col("id").eqNullSafe(F.col("component_id")).alias("kept"),
            "text_hash",
            "group",
        )
    )


def without_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5) -> DataFrame:
    """The rows of ``docs`` with one document of each near-duplicate group, the
    one with the smallest id. Documents without words all stay. Rows that
    repeat both id and text are one document."""
    found = near_copies(docs, id_col, text_col, words)
    rows = found.select(F.struct(F.col(id_col).isNull().alias("none"), F.col(id_col).alias("id"), "text_hash").alias("row"), "group")
    first = rows.where("group is not null").groupBy("group").agg(F.min("row").alias("row")).select("row.id", "row.text_hash")
    blank = rows.where("group is null").select("row.id", "row.text_hash").distinct()
    stay = materialize(first.union(blank)).toDF("__id", "__text_hash")
    same = docs[id_col].eqNullSafe(stay["__id"]) & (F.xxhash64(docs[text_col]) == stay["__text_hash"])
    return docs.join(stay, same).dropDuplicates(["__id", "__text_hash"]).drop("__id", "__text_hash")


def document_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents on two-word shingles."""
    ship_package(configure(spark))
    return near_copies(spark.read.parquet(f"{folder}/documents.parquet"), words=2)
