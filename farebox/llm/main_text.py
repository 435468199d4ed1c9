"""The main text of web pages, found by a recurrent labeller of text blocks."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm.page_blocks import FEATURES, features, made_up_page, page_blocks
from farebox.session import configure, ship_package


def _squash(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class BlockLabeller:
    """A bidirectional LSTM that reads a page's blocks in order and says, for
    each, how likely it belongs to the main text.

    One network reads forwards and one backwards, so a label depends on the
    whole page. Pages of a batch are padded at their end.
    """

    def __init__(self, hidden: int = 24, seed: int = 5):
        rng = np.random.default_rng(seed)
        self.hidden = hidden
        self.w = {f"gates_{d}": rng.normal(0, 0.08, (FEATURES + hidden + 1, 4 * hidden)) for d in "fb"}
        for gates in self.w.values():
            gates[-1, hidden : 2 * hidden] = 1
        self.w["out"] = rng.normal(0, 0.1, 2 * hidden + 1)

    @staticmethod
    def _turned(x: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Each page's blocks in reverse, its padding left at the end."""
        steps = np.arange(x.shape[1])
        at = np.where(steps < lengths[:, None], lengths[:, None] - 1 - steps, steps)
        return x[np.arange(len(x))[:, None], at]

    def _read(self, x: np.ndarray, gates: np.ndarray) -> tuple[np.ndarray, list]:
        n, steps, _ = x.shape
        size = self.hidden
        given = x @ gates[:FEATURES] + gates[-1]
        h, c, out, trace = np.zeros((n, size)), np.zeros((n, size)), np.empty((n, steps, size)), []
        for t in range(steps):
            z = given[:, t] + h @ gates[FEATURES:-1]
            s = _squash(z[:, : 3 * size])
            i, f, o, g = s[:, :size], s[:, size : 2 * size], s[:, 2 * size :], np.tanh(z[:, 3 * size :])
            before, was = c, h
            c = f * c + i * g
            bent = np.tanh(c)
            h = o * bent
            out[:, t] = h
            trace.append((was, before, i, f, o, g, bent))
        return out, trace

    def _learn_back(self, x: np.ndarray, gates: np.ndarray, trace: list, d_out: np.ndarray) -> np.ndarray:
        grad = np.zeros_like(gates)
        dh, dc = np.zeros((len(x), self.hidden)), np.zeros((len(x), self.hidden))
        for t in range(len(trace) - 1, -1, -1):
            was, before, i, f, o, g, bent = trace[t]
            dh = dh + d_out[:, t]
            dc = dc + dh * o * (1 - bent**2)
            dz = np.hstack([dc * g * i * (1 - i), dc * before * f * (1 - f), dh * bent * o * (1 - o), dc * i * (1 - g**2)])
            grad[:FEATURES] += x[:, t].T @ dz
            grad[FEATURES:-1] += was.T @ dz
            grad[-1] += dz.sum(axis=0)
            dh, dc = dz @ gates[FEATURES:-1].T, dc * f
        return grad

    def _run(self, pages: list[np.ndarray]):
        lengths = np.array([len(p) for p in pages])
        x = np.zeros((len(pages), lengths.max(), FEATURES), np.float32)
        for n, page in enumerate(pages):
            x[n, : len(page)] = page
        back = self._turned(x, lengths)
        ahead, trace_f = self._read(x, self.w["gates_f"])
        behind, trace_b = self._read(back, self.w["gates_b"])
        both = np.concatenate([ahead, self._turned(behind, lengths)], axis=2)
        return lengths, x, back, trace_f, trace_b, both, _squash(both @ self.w["out"][:-1] + self.w["out"][-1])

    def label(self, pages: list[np.ndarray]) -> list[np.ndarray]:
        """Probabilities for the blocks of each page; pages of like length run together."""
        found: list[np.ndarray] = [np.empty(0)] * len(pages)
        order = sorted((n for n, p in enumerate(pages) if len(p)), key=lambda n: len(pages[n]))
        for at in range(0, len(order), 64):
            batch = order[at : at + 64]
            chances = self._run([pages[n] for n in batch])[-1]
            for n, row in zip(batch, chances):
                found[n] = row[: len(pages[n])]
        return found

    def fit(self, pages: list[np.ndarray], labels: list[np.ndarray], rounds: int = 8, rate: float = 0.01) -> None:
        """Gradient descent (Adam) on the log loss of all blocks."""
        rng = np.random.default_rng(11)
        mean = {k: np.zeros_like(v) for k, v in self.w.items()}
        square = {k: np.zeros_like(v) for k, v in self.w.items()}
        order, step = sorted(range(len(pages)), key=lambda n: len(pages[n])), 0
        batches = [order[at : at + 32] for at in range(0, len(order), 32)]
        for turn in range(rounds):
            for k in rng.permutation(len(batches)):
                batch = batches[k]
                lengths, x, back, trace_f, trace_b, both, chance = self._run([pages[n] for n in batch])
                error = np.zeros(chance.shape)
                for n, page in enumerate(batch):
                    error[n, : lengths[n]] = chance[n, : lengths[n]] - labels[page]
                error /= lengths.sum()
                d_both = error[..., None] * self.w["out"][:-1]
                grads = {
                    "out": np.append(np.einsum("nt,nth->h", error, both), error.sum()),
                    "gates_f": self._learn_back(x, self.w["gates_f"], trace_f, d_both[..., : self.hidden]),
                    "gates_b": self._learn_back(
                        back, self.w["gates_b"], trace_b, self._turned(d_both[..., self.hidden :], lengths)
                    ),
                }
                step += 1
                for name, grad in grads.items():
                    mean[name] += 0.1 * (grad - mean[name])
                    square[name] += 0.001 * (grad**2 - square[name])
                    scale = np.sqrt(square[name] / (1 - 0.999**step)) + 1e-8
                    self.w[name] -= rate * (1 - turn / rounds) * mean[name] / (1 - 0.9**step) / scale


def trained_labeller(pages: list[str], n_layouts: int = 1500, seed: int = 3) -> BlockLabeller:
    """A labeller trained on ``n_layouts`` made-up layouts, filled with sentences from ``pages``."""
    rng = np.random.default_rng(seed)
    text = " ".join(b.text for html in pages for b in page_blocks(html) if b.text.count(" ") > 5)
    sentences = [s for s in re.split(r"(?<=[.!?])\s+", text) if s][:20_000] or ["An empty sentence."]
    made = [made_up_page(sentences, rng) for _ in range(n_layouts)]
    labeller = BlockLabeller()
    labeller.fit([features(blocks) for blocks, _ in made], [np.array(y, float) for _, y in made])
    return labeller


def main_text(pages: DataFrame, labeller: BlockLabeller, html_col: str = "html") -> DataFrame:
    """``pages`` without its html and with ``text`` and ``n_chars`` instead.

    Every text block of the whole page is classified; those of the article are
    joined in page order by an empty line. White space inside a block is one
    space, and character references are decoded. NULL or empty html, and pages
    without an article, give an empty text. One pass without a shuffle; a task
    holds a few hundred pages at a time.
    """
    shared = pages.sparkSession.sparkContext.broadcast(labeller)
    others = [c for c in pages.columns if c not in (html_col, "text", "n_chars")]

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(at, 256) for b in batches for at in range(0, len(b), 256)):
            split = [page_blocks(html.as_py()) for html in batch.column(len(others))]
            labels = shared.value.label([features(blocks) for blocks in split])
            texts = ["\n\n".join(b.text for b, p in zip(bs, ps) if p >= 0.5) for bs, ps in zip(split, labels)]
            new = [pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())]
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(others)], *new], [*others, "text", "n_chars"])

    kept = pages.select(*others, html_col)
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema.fields[:-1])
    return kept.mapInArrow(extract, f"{schema}, text string, n_chars long")


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of all pages. The training layouts borrow sentences from 200 pages."""
    ship_package(configure(spark))
    pages = spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url", "html")
    chosen = pages.select("page_id").distinct().orderBy(F.xxhash64("page_id")).limit(200)
    some = pages.join(F.broadcast(chosen), "page_id").groupBy("page_id").agg(F.min("html").alias("html")).collect()
    return main_text(pages, trained_labeller([r.html for r in sorted(some)]))
