"""Token counts by greedy longest match, without building the tokens."""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from farebox.session import configure, ship_package

#: Marks the start of a word in the vocabulary.
WORD_START = "▁"


class PieceCounter(dict):
    """Number of pieces that greedy longest match cuts a word into.

    The vocabulary is a trie. Every node knows, besides its children, where
    matching goes on when the next character fits no child: greedy matching
    then emits one or more pieces, and what is left of the node's string is
    again a path from the root. That node and the number of pieces emitted are
    worked out once, so counting looks at each character of a word once and
    never goes back or builds a string.

    A character that no piece begins with counts as its UTF-8 bytes.

    As a dictionary it remembers the words it has seen, at most ``remember``.
    """

    def __init__(self, pieces: Iterable[str], remember: int = 500_000):
        super().__init__()
        self.remember = remember
        self.next: list[dict[str, int]] = [{}]
        ends, strings = {0}, [("", 0)]
        for piece in pieces:
            node = 0
            for c in piece:
                if c not in self.next[node]:
                    self.next[node][c] = len(self.next)
                    self.next.append({})
                    strings.append((c, node))
                node = self.next[node][c]
            ends.add(node)
        self.fail, self.popped = [-1] * len(self.next), [0] * len(self.next)
        level = list(self.next[0].values())
        while level:
            for node in level:
                self.fail[node], self.popped[node] = self._after(node, *strings[node], node in ends)
            level = [child for node in level for child in self.next[node].values()]

    def _after(self, node: int, char: str, parent: int, is_piece: bool) -> tuple[int, int]:
        """Where matching goes on after ``node``, and the pieces emitted on the way."""
        if is_piece:
            return 0, 1
        return self._step(parent, char, self.fail[parent], self.popped[parent])

    def _step(self, node: int, char: str, at: int, count: int) -> tuple[int, int]:
        """Follow failure links from ``at`` until ``char`` fits."""
        while at >= 0:
            if char in self.next[at]:
                return self.next[at][char], count
            count += self.popped[at]
            at = self.fail[at]
        return 0, count + len(char.encode("utf-8", "surrogatepass"))

    def count(self, word: str) -> int:
        node = total = 0
        for c in word:
            child = self.next[node].get(c)
            if child is None:
                child, total = self._step(node, c, node, total)
            node = child
        while node > 0:
            total += self.popped[node]
            node = self.fail[node]
        return total

    def __missing__(self, word: str) -> int:
        if len(self) >= self.remember:
            self.clear()
        self[word] = found = self.count(WORD_START + word)
        return found


def read_pieces(model_file: str) -> list[str]:
    """The ordinary pieces of a SentencePiece model file."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file)
    special = (model.is_control, model.is_unknown, model.is_byte, model.is_unused)
    return [model.id_to_piece(i) for i in range(model.get_piece_size()) if not any(f(i) for f in special)]


def piece_counts(docs: DataFrame, pieces: list[str], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokens in every whole text: its words, split at white space, are cut by
    greedy longest match into ``pieces``.

    One pass over the texts without a shuffle; a task holds one batch of texts
    and the words it has counted. Texts of any length take time in proportion.
    NULL and empty texts have 0 tokens, and every input row gives one row with
    id, ``n_words`` and ``n_tokens``.
    """
    shared = docs.sparkSession.sparkContext.broadcast(pieces)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = PieceCounter(shared.value)
        for batch in batches:
            words, tokens = [], []
            for text in batch.column(1):
                split = (text.as_py() or "").split()
                words.append(len(split))
                tokens.append(sum(map(known.__getitem__, split)))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(words, pa.int64()), pa.array(tokens, pa.int64())],
                [id_col, "n_words", "n_tokens"],
            )

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(count, f"`{id_col}` {kind}, n_words long, n_tokens long")


def document_piece_counts(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokens of every document under the 32,000-piece vocabulary."""
    ship_package(configure(spark))
    model = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return piece_counts(spark.read.parquet(f"{folder}/documents.parquet"), read_pieces(model))
