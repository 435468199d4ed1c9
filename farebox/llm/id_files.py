"""Token ids in files of compressed byte planes."""

from __future__ import annotations

import os
import string
import struct
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from farebox.llm.shared_files import located, new_name
from farebox.llm.slices import bounded, releasing
from farebox.session import configure, materialize, scratch_path, setting, ship_package

MAGIC = b"IDPLANE1"
#: Ids in a block. Every block but a file's last holds exactly this many.
BLOCK = 1 << 18
#: Bytes of text that a task encodes at a time. A longer text is encoded by itself.
SLICE = 8 << 20
#: Text in one batch from Spark: with its ids and offsets, a batch fits one slice and a buffer of that size.
BATCH = "7m"
#: Words that go through the tokenizer as one text.
TOGETHER = 1 << 12
#: Runs that are copied at a time.
RUNS = 1 << 16
TAIL = struct.Struct("<QQQ8s")


def to_planes(ids: np.ndarray) -> list[bytes]:
    """The ids' bytes, lowest bytes first, each plane compressed by itself.

    High bytes of token ids are nearly constant and shrink to almost nothing
    once they lie side by side.
    """
    pack = zstandard.ZstdCompressor(level=1)
    return [pack.compress(np.ascontiguousarray(p).data) for p in ids.astype("<u4").view(np.uint8).reshape(-1, 4).T]


def from_planes(planes: list[bytes], n: int) -> np.ndarray:
    """The ``n`` ids that ``to_planes`` made ``planes`` of."""
    unpack = zstandard.ZstdDecompressor()
    out = np.empty((n, 4), np.uint8)
    for k, plane in enumerate(planes):
        out[:, k] = np.frombuffer(unpack.decompress(plane, max_output_size=max(1, n)), np.uint8)
    return out.reshape(-1).view("<u4")


class IdFileWriter:
    """Writes documents' ids to one file.

    The file is the magic bytes, the blocks (four compressed planes each), the
    compressed table of documents, the chunk index with an offset, a number of
    ids and four plane lengths for each block, and a fixed-size tail that says
    where the table and the index begin. Memory holds one block and the table.
    """

    def __init__(self, out):
        self.out, self.at, self.held, self.n_held = out, 0, [], 0
        self.index: list[tuple[int, ...]] = []
        self.docs: list[tuple[int, int, int]] = []
        self.n_ids = 0
        self._put(MAGIC)

    def _put(self, data: bytes) -> None:
        self.out.write(data)
        self.at += len(data)

    def _block(self, ids: np.ndarray) -> None:
        planes = to_planes(ids)
        self.index.append((self.at, len(ids), *map(len, planes)))
        for plane in planes:
            self._put(plane)

    def add(self, doc_id: int | None, ids: bytes) -> None:
        """Append a document: its id and its token ids as little-endian 32-bit integers."""
        self.docs.append((doc_id is None, doc_id or 0, len(ids) // 4))
        self.held.append(ids)
        self.n_held += len(ids) // 4
        self.n_ids += len(ids) // 4
        if self.n_held >= BLOCK:
            ids = np.frombuffer(b"".join(self.held), "<u4")
            whole = len(ids) // BLOCK * BLOCK
            for k in range(0, whole, BLOCK):
                self._block(ids[k : k + BLOCK])
            self.held, self.n_held = [ids[whole:].tobytes()], len(ids) - whole

    def close(self) -> None:
        if self.n_held:
            self._block(np.frombuffer(b"".join(self.held), "<u4"))
        table_at = self.at
        self._put(zstandard.compress(np.array(self.docs, "<i8").reshape(-1, 3).tobytes()))
        index_at = self.at
        self._put(np.array(self.index, "<u8").reshape(-1, 6).tobytes())
        self._put(TAIL.pack(table_at, index_at, len(self.index), MAGIC))


def read_documents(source, size: int) -> Iterator[tuple[int | None, np.ndarray]]:
    """Every document of an open file of ``size`` bytes: its id and its token ids, in order."""
    source.seek(size - TAIL.size)
    table_at, index_at, n_blocks, magic = TAIL.unpack(source.read(TAIL.size))
    if magic != MAGIC:
        raise ValueError("not a file of token ids, or cut short")
    source.seek(table_at)
    docs = np.frombuffer(zstandard.decompress(source.read(index_at - table_at)), "<i8").reshape(-1, 3)
    index = np.frombuffer(source.read(n_blocks * 48), "<u8").reshape(-1, 6).tolist()

    def blocks() -> Iterator[np.ndarray]:
        for at, n, *lengths in index:
            source.seek(at)
            yield from_planes([source.read(k) for k in lengths], n)

    coming, ready = blocks(), np.empty(0, "<u4")
    for no_id, doc_id, n in docs.tolist():
        parts, missing = [], n
        while missing > len(ready):
            parts.append(ready)
            missing -= len(ready)
            ready = next(coming)
        parts.append(ready[:missing])
        ready = ready[missing:]
        yield None if no_id else doc_id, np.concatenate(parts)


def chosen_runs(values: np.ndarray, ends: np.ndarray, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Of runs of ``values`` that end at ``ends``, the ``chosen`` ones one after another, and their ends."""
    sizes = np.diff(ends, prepend=0)[chosen]
    new = np.cumsum(sizes)
    out = np.empty(sizes.sum(), values.dtype)
    start = 0
    # Places take more memory than the values, so they are made for some runs at a time.
    for at in range(0, len(chosen), RUNS):
        some = slice(at, at + RUNS)
        stop = int(new[some][-1])
        out[start:stop] = values[np.repeat(ends[chosen[some]] - new[some], sizes[some]) + np.arange(start, stop)]
        start = stop
    return out, new


class Encoder:
    """Token ids of many texts at once, from a tokenizer that lower-cases, drops
    white space and never merges across it.

    Each distinct word of the texts is encoded once. A word of letters is cut
    from the marks behind it, as the tokenizer does. Such parts go through the
    tokenizer as one text, which is faster than one by one: each ends in the
    one token that closes a word. Nothing is kept from call to call.
    """

    def __init__(self, tokenizer_file: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        vocabulary = self.tokenizer.get_vocab()
        self.closes = np.zeros(max(vocabulary.values()) + 1, bool)
        self.closes[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True

    def _ids(self, texts: list[str]) -> list[np.ndarray]:
        # The fast form leaves out where in the text each token lies.
        return [np.array(e.ids, "<u4") for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _parts(self, parts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of distinct parts of words, and where each part's ids end."""
        marks = pc.and_(pc.equal(pc.utf8_rtrim(parts, string.punctuation), ""), pc.not_equal(parts, ""))
        closed = pc.or_(_letters(parts), marks).to_numpy(zero_copy_only=False)
        order = [np.flatnonzero(closed), np.flatnonzero(~closed)]
        ids, sizes = [np.empty(0, "<u4")], [np.empty(0, np.int64)]
        for at in range(0, len(order[0]), TOGETHER):
            some = parts.take(pa.array(order[0][at : at + TOGETHER])).to_numpy(zero_copy_only=False).tolist()
            found = self._ids([" ".join(some)])[0]
            ends = np.flatnonzero(self.closes[found]) + 1
            if len(ends) != len(some):
                each = self._ids(some)
                found, ends = np.concatenate(each), np.cumsum([len(x) for x in each])
            ids.append(found)
            sizes.append(np.diff(ends, prepend=0))
        others = []
        for at in range(0, len(order[1]), TOGETHER):
            others += self._ids(parts.take(pa.array(order[1][at : at + TOGETHER])).to_pylist())
        sizes.append(np.array([len(x) for x in others], np.int64))
        place = np.argsort(np.concatenate(order))
        return chosen_runs(np.concatenate(ids + others), np.cumsum(np.concatenate(sizes)), place)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, one after another, and where each text's ids end; NULL counts as empty."""
        texts = pc.fill_null(texts, "")
        # Special tokens are told apart by case, so a text that may name one stays as it is.
        texts = pc.if_else(pc.match_substring(texts, "<|"), texts, pc.ascii_lower(texts))
        split = pc.ascii_split_whitespace(texts)
        last = np.cumsum(pc.list_value_length(split).to_numpy(), dtype=np.int64)
        words = split.flatten().dictionary_encode()
        del texts, split
        stems = pc.utf8_rtrim(words.dictionary, string.punctuation)
        stems = pc.if_else(_letters(stems), stems, words.dictionary)
        tails = [word[len(stem) :] for word, stem in zip(_strings(words.dictionary), _strings(stems))]
        parts = pa.concat_arrays([stems, pa.array(tails, stems.type)]).dictionary_encode()
        both = parts.indices.to_numpy().reshape(2, -1).T.ravel()
        ids, ends = chosen_runs(*self._parts(parts.dictionary), both)
        ids, ends = chosen_runs(ids, ends[1::2], words.indices.to_numpy())
        return ids, np.concatenate([[0], ends])[last]


def _strings(words: pa.Array) -> Iterator[str]:
    """The words one by one, with few of them in memory as Python strings."""
    for at in range(0, len(words), TOGETHER):
        yield from words.slice(at, TOGETHER).to_numpy(zero_copy_only=False)


def _letters(words: pa.Array) -> pa.Array:
    """Whether a word has letters alone, in lower case too: only the dotted capital I turns into a letter and a mark."""
    return pc.and_(pc.utf8_is_alpha(words), pc.invert(pc.match_substring(words, "\u0130")))


@lru_cache(maxsize=1)
def encoder(tokenizer_file: str) -> Encoder:
    """One encoder a Python worker, as loading the vocabulary takes a while."""
    return Encoder(tokenizer_file)


def write_ids(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int = 2) -> DataFrame:
    """Encode every whole text, append ``end_id`` and write the ids to files in
    ``folder``, in ascending order of ``doc_id``.

    Documents are range-partitioned on their id; each task encodes its range
    and writes one file. The tokenizer has to treat white space as a boundary
    and drop it, so that a word's ids don't depend on its neighbours. NULL
    texts count as empty and leave the end id alone; NULL ids come first;
    rows that share an id stay side by side, ordered by their text.

    Returns the stored list of files in order: ``part``, ``file``, ``bytes``
    and ``n_ids``. An empty table gives an empty list or files without
    documents.
    """
    end = struct.pack("<I", end_id)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, writer = TaskContext.get().partitionId(), None
        for batch in bounded(batches, 1, SLICE):
            if writer is None:
                system, path = located(name := new_name(folder, part, ".ids"))
                writer = IdFileWriter(system.open_output_stream(path))
            ids, ends = encoder(tokenizer_file).encode(batch.column(1))
            start = 0
            for doc_id, stop in zip(batch.column(0).to_pylist(), ends.tolist()):
                writer.add(doc_id, ids[start:stop].tobytes() + end)
                start = stop
        if writer is not None:
            writer.close()
            writer.out.close()
            row = {"part": [part], "file": [name], "bytes": [writer.at], "n_ids": [writer.n_ids]}
            yield pa.RecordBatch.from_pydict(row)

    order = [F.col("doc_id").asc_nulls_first(), F.xxhash64("text")]
    ranged = docs.select("doc_id", "text").repartitionByRange(*order).sortWithinPartitions(*order)
    with setting(docs.sparkSession, "spark.sql.execution.arrow.maxBytesPerBatch", BATCH):
        return materialize(ranged.mapInArrow(releasing(write), "part long, file string, bytes long, n_ids long"))


def read_ids(files: DataFrame, per_document, schema: str) -> DataFrame:
    """Apply ``per_document(doc_id, ids)``, which returns a tuple, to every
    document in ``files``; columns as in ``schema``, after ``part`` and
    ``start_in_part``, the ids before the document in its file."""
    schema = f"part long, start_in_part long, {schema}"
    out = to_arrow_schema(StructType.fromDDL(schema))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                system, path = located(row["file"])
                with system.open_input_file(path) as source:
                    start, rows = 0, []
                    for doc_id, ids in read_documents(source, row["bytes"]):
                        rows.append((row["part"], start, *per_document(doc_id, ids)))
                        start += len(ids)
                        if len(rows) == 10_000:
                            yield _batch(rows, out)
                            rows = []
                    yield _batch(rows, out)

    def _batch(rows: list[tuple], kind: pa.Schema) -> pa.RecordBatch:
        columns = list(zip(*rows)) or [()] * len(kind)
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, kind)], schema=kind)

    spread = files.repartition(max(1, files.count()), "part")
    return spread.mapInArrow(read, schema)


def encoded_documents(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int = 2) -> DataFrame:
    """Write ``docs`` as files of token ids and describe each document from the files:
    ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and
    ``ids_crc32``."""
    files = write_ids(docs, folder, tokenizer_file, end_id)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = files.select("part", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("before"))
    found = read_ids(
        files,
        lambda doc_id, ids: (doc_id, len(ids), zlib.crc32(ids.tobytes())),
        "doc_id long, n_tokens long, ids_crc32 long",
    )
    return found.join(starts, "part").select(
        "doc_id", (F.col("before") + F.col("start_in_part")).alias("start"), "n_tokens", "ids_crc32"
    )


def document_ids(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents as files of token ids, described from the files."""
    ship_package(configure(spark))
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return encoded_documents(docs, scratch_path(spark, "token-ids"), tokenizer)
