"""Text blocks of web pages, and made-up page layouts to learn from."""

from __future__ import annotations

import re
import zlib
from dataclasses import dataclass
from functools import lru_cache
from html.parser import HTMLParser

import numpy as np

#: Elements that don't end a block of text.
INLINE = set(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp "
    "small span strike strong sub sup time tt u var wbr".split()
)
#: Elements without an end tag.
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose text is never shown as part of the page.
UNSEEN = set("head title script style noscript template svg iframe object".split())
#: Elements that can stand in a page's head; any other start tag ends it.
IN_HEAD = set("html base basefont bgsound link meta title noscript noframes script style template".split())
#: A start tag of the first kind ends an open element of the second.
CLOSES = {"li": "li", "dt": "dd", "dd": "dt", "tr": "tr", "td": "td", "th": "th", "option": "option"}

PATH_SIZE, WORD_SIZE = 128, 48
FEATURES = PATH_SIZE + WORD_SIZE + 4


@dataclass
class Block:
    path: tuple[str, ...]
    text: str
    linked: int = 0


class BlockParser(HTMLParser):
    """Splits a page into its blocks of text, each with the names and classes of the elements around it.

    White space in a block becomes single spaces. Missing end tags are
    supplied where HTML allows them to be left out; stray ones are ignored.
    """

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.stack: list[tuple[str, tuple[str, ...]]] = []
        self.blocks: list[Block] = []
        self.parts: list[str] = []
        self.linked = self.unseen = self.links = 0

    def end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            path = tuple(token for _, tokens in self.stack for token in tokens)
            self.blocks.append(Block(path, text, self.linked))
        self.parts, self.linked = [], 0

    def _pop_to(self, at: int) -> None:
        for tag, _ in self.stack[at:]:
            self.unseen -= tag in UNSEEN
            self.links -= tag == "a"
        del self.stack[at:]

    def _find(self, tag: str) -> int:
        return next((k for k in range(len(self.stack) - 1, -1, -1) if self.stack[k][0] == tag), -1)

    def _end_head(self) -> None:
        self.end_block()
        self._pop_to(self._find("head"))

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.stack and self.stack[-1][0] == "head" and tag not in IN_HEAD or tag == "body" and self._find("head") >= 0:
            self._end_head()
        if tag not in INLINE:
            self.end_block()
            if (at := self._find("p")) >= 0 and all(t in INLINE for t, _ in self.stack[at + 1 :]):
                self._pop_to(at)
            if tag in CLOSES and self.stack and self.stack[-1][0] == CLOSES[tag]:
                self._pop_to(len(self.stack) - 1)
        elif tag == "br":
            self.parts.append(" ")
        if tag not in VOID:
            named = " ".join(v for k, v in attrs if k in ("class", "id", "role") and v).lower()
            self.stack.append((tag, (tag, *(f".{w}" for w in re.findall(r"[^\W\d_]+", named)))))
            self.unseen += tag in UNSEEN
            self.links += tag == "a"

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.end_block()
        if (at := self._find(tag)) >= 0:
            self._pop_to(at)

    def handle_data(self, data: str) -> None:
        if self.stack and self.stack[-1][0] == "head" and data.strip():
            self._end_head()
        if not self.unseen:
            self.parts.append(data)
            if self.links:
                self.linked += len(data)


def page_blocks(html: str | None) -> list[Block]:
    """The blocks of a whole page in order; none for NULL or empty html."""
    parser = BlockParser()
    parser.feed(html or "")
    parser.close()
    parser.end_block()
    return parser.blocks


@lru_cache(200_000)
def _hashed(word: str) -> int:
    return zlib.crc32(word.encode("utf-8", "replace")) % WORD_SIZE


def features(blocks: list[Block]) -> np.ndarray:
    """A row per block: its hashed path, its hashed words, length, links, sentence ends and place.

    Class names that every block of the page has around it say nothing about
    any of them, whatever they are called, and are left out.
    """
    out = np.zeros((len(blocks), FEATURES), np.float32)
    everywhere = set.intersection(*(set(b.path) for b in blocks)) if blocks else set()
    for n, block in enumerate(blocks):
        for token in block.path:
            if not (token.startswith(".") and token in everywhere):
                out[n, zlib.crc32(token.encode()) % PATH_SIZE] = 1
        words = block.text.lower().split()
        for word in words:
            out[n, PATH_SIZE + _hashed(word)] += 1
        out[n, PATH_SIZE : PATH_SIZE + WORD_SIZE] /= len(words) ** 0.5
        size = len(block.text)
        ends = sum(block.text.count(c) for c in ".!?")
        out[n, -4:] = np.log1p(size) / 8, min(1, block.linked / size), min(1, 10 * ends / len(words)), n / len(blocks)
    return out


#: Elements and classes that usually hold each kind of content, for made-up pages.
AROUND = {
    "menu": ["nav", "div .menu", "ul .nav .navbar", "div .breadcrumb", "nav .main .navigation"],
    "header": ["header", "div .header", "div .masthead .top", "header .site .header"],
    "footer": ["footer", "div .footer", "div .copyright .legal", "footer .site .footer"],
    "sidebar": ["aside", "div .sidebar", "aside .widget", "div .related .posts", "section .recommended .more"],
    "notice": ["div .cookie .notice", "div .banner .consent", "div .alert .notice", "div .notification", "section .notice"],
    "advert": ["div .ad", "div .advert .sponsored", "div .ads", "ins .adsbygoogle", "aside .promo", "div .advertisement"],
    "form": ["form", "form .newsletter .subscribe", "form .search", "div .login .form", "form .contact"],
    "comments": [
        "section .comments", "div .comments .area", "ol .comment .list", "div .discussion .replies", "div .comment", "ul .comments",
    ],
}
MAIN = [
    "article", "main", "main article", "div .content", "article .post", "div .article .body", "div .entry .content",
    "div .main article", "section .story", "div .post .body", "div .page .wrapper div .text",
]
PARTS = ["p"] * 10 + ["h2", "h3", "ul li", "ol li", "blockquote p", "pre", "table tr td", "div", "figure figcaption", "div p"]


def made_up_page(sentences: list[str], rng: np.random.Generator) -> tuple[list[Block], list[int]]:
    """Blocks of an invented page and, for each, whether it belongs to the article.

    The page mixes the usual parts around an article in varying order, some of
    them inside it; all text comes from ``sentences``.
    """
    blocks: list[Block] = []
    labels: list[int] = []

    def pick(of: list[str]) -> str:
        return of[rng.integers(len(of))]

    def put(path: str, words: int, label: int, linked: bool = False) -> None:
        text = ""
        while len(text.split()) < words:
            text = f"{text} {pick(sentences)}".strip()
        text = " ".join(text.split()[:words]) if words < 12 else text
        blocks.append(Block(tuple(f"html body {path}".split()), text, len(text) * linked))
        labels.append(label)

    def around(kind: str, inside: str = "") -> None:
        path = f"{inside} {pick(AROUND[kind])}"
        if kind == "menu":
            for _ in range(rng.integers(2, 9)):
                put(f"{path} {pick(['ul li a', 'li a', 'a'])}", rng.integers(1, 4), 0, True)
        elif kind == "comments":
            for _ in range(rng.integers(1, 6)):
                put(f"{path} {pick(['p', 'li', 'div p', 'article p', 'li div p', 'h3', ''])}", rng.integers(3, 60), 0)
        elif kind == "form":
            for _ in range(rng.integers(1, 4)):
                put(f"{path} {pick(['label', 'button', 'p', 'div', 'select option', ''])}", rng.integers(1, 12), 0)
        else:
            for _ in range(rng.integers(1, 4)):
                put(f"{path} {pick(['p', 'div', 'ul li a', 'span', 'h3', '', ''])}", rng.integers(1, 30), 0, rng.random() < 0.3)

    for kind in rng.permutation(["menu", "header", "notice", "advert", "sidebar", "form"])[: rng.integers(0, 5)]:
        around(kind)
    main = pick(MAIN)
    put(f"{main} {pick(['h1', 'header h1', 'h1', 'div h1'])}", rng.integers(3, 12), 1)
    for _ in range(rng.integers(1, 16)):
        put(f"{main} {pick(PARTS)}", pick([2, 8, 20, 40, 80, 150]), 1)
        if rng.random() < 0.08:
            around(pick(["advert", "form", "notice", "sidebar"]), main)
    if rng.random() < 0.3:
        around("comments", main)
    for kind in rng.permutation(["comments", "sidebar", "advert", "form", "notice", "footer", "menu"])[: rng.integers(0, 6)]:
        around(kind)
    return blocks, labels
