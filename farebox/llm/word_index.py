"""A compressed full-text index over sequences of words."""

from __future__ import annotations

import numpy as np


class WaveletTree:
    """Counts of any symbol before any place of a sequence, from one packed bit
    per symbol and level.

    On each level the symbols are split by one of their bits, zeros first.
    Following a place through the levels takes it to where its symbol's
    occurrences lie side by side, and their distance is the count.
    """

    def __init__(self, symbols: np.ndarray, n_symbols: int):
        self.levels = []
        for shift in range(max(1, int(n_symbols - 1).bit_length()) - 1, -1, -1):
            bits = (symbols >> shift) & 1
            packed = np.packbits(np.append(bits, np.zeros(64 - len(bits) % 64, bits.dtype)).astype(np.uint8), bitorder="little")
            words = packed.view("<u8")
            before = np.concatenate([[0], np.cumsum(np.bitwise_count(words), dtype=np.int64)])[:-1]
            self.levels.append((shift, words, before, int(len(bits) - bits.sum())))
            symbols = np.concatenate([symbols[bits == 0], symbols[bits == 1]])

    def follow(self, symbols: np.ndarray, places: np.ndarray) -> np.ndarray:
        """Where ``places`` lead for ``symbols``; ``places`` may have several rows."""
        for shift, words, before, zeros in self.levels:
            block = places >> 6
            below = (np.uint64(1) << (places & 63).astype(np.uint64)) - np.uint64(1)
            ones = before[block] + np.bitwise_count(words[block] & below)
            places = np.where((symbols >> shift) & 1 == 1, zeros + ones, places - ones)
        return places


class WordIndex:
    """An FM-index: finds how often a run of up to ``depth`` words occurs.

    ``text`` holds word numbers; 0 separates passages and is never searched.
    Suffixes are sorted by their first ``depth`` words (rounded up to a power
    of two), which is all that runs of that length need.
    """

    def __init__(self, text: np.ndarray, depth: int):
        self.text = text.astype(np.int64)
        rank, reach = self.text, 1
        while reach < depth:
            ahead = np.append(rank[reach:], np.zeros(min(reach, len(rank)), np.int64))
            rank = np.unique(rank * (int(rank.max()) + 1) + ahead, return_inverse=True)[1].astype(np.int64)
            reach *= 2
        last = self.text[np.argsort(rank, kind="stable") - 1]
        n_symbols = int(self.text.max()) + 1
        self.tree = WaveletTree(last, n_symbols)
        every = np.arange(n_symbols)
        smaller = np.concatenate([[0], np.cumsum(np.bincount(self.text, minlength=n_symbols))])[:-1]
        self.base = smaller - self.tree.follow(every, np.zeros(n_symbols, np.int64))

    def repeated(self, ends: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Matching statistics: how many words, read backwards from each of
        ``ends`` and at most ``lengths``, form a run that occurs at least twice.

        All places are searched side by side; each step puts one more word in
        front and narrows the range of suffixes that begin with the run.
        """
        matched = np.zeros(len(ends), np.int64)
        active = np.flatnonzero(lengths > 0)
        bounds = np.array([[0], [len(self.text)]]) * np.ones(len(active), np.int64)
        while len(active):
            words = self.text[ends[active] - matched[active]]
            bounds = self.base[words] + self.tree.follow(words, bounds)
            more = bounds[1] - bounds[0] >= 2
            active, bounds = active[more], bounds[:, more]
            matched[active] += 1
            more = matched[active] < lengths[active]
            active, bounds = active[more], bounds[:, more]
        return matched
