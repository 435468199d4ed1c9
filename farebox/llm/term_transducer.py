"""A sorted list of terms as a minimal acyclic transducer."""

from __future__ import annotations

from collections.abc import Iterable
from itertools import takewhile


class TermTransducer:
    """Maps each of its terms to the term's place in the sorted list.

    Terms share their beginnings, and equal endings are stored once. Every arc
    carries the number of terms that sort before those it leads to, so the sum
    along a term's path is its ordinal and no term is stored as such.

    ``terms`` must be sorted by code point and hold no repeats.
    """

    def __init__(self, terms: Iterable[str]):
        self._stored: dict[tuple, dict] = {}
        self.size = 0
        path, last = [[{}, 0]], ""  # each node on the last term's path with the number of terms below it
        for term in terms:
            shared = sum(1 for _ in takewhile(lambda pair: pair[0] == pair[1], zip(last, term)))
            self._close(path, last, shared)
            path += [[{}, 0] for _ in term[shared:]]
            path[-1][0][""], path[-1][1] = True, 1
            last = term
            self.size += 1
        self._close(path, last, 0)
        self.root = path[0][0]
        self.n_nodes = len(self._stored) + 1
        del self._stored

    def _close(self, path: list[list], last: str, depth: int) -> None:
        """Finish the nodes below ``depth``; a node equal to an earlier one gives way to it."""
        while len(path) > depth + 1:
            node, below = path.pop()
            same = tuple((c, arc if c == "" else (id(arc[0]), arc[1])) for c, arc in node.items())
            parent = path[-1]
            parent[0][last[len(path) - 1]] = (self._stored.setdefault(same, node), parent[1])
            parent[1] += below

    def ordinal(self, term: str) -> int:
        """The term's place in the sorted list, from 0; -1 if it isn't there."""
        node, at = self.root, 0
        for c in term:
            arc = node.get(c)
            if arc is None:
                return -1
            node = arc[0]
            at += arc[1]
        return at if "" in node else -1
