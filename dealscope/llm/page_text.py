"""The main text of web pages, found by a graphical model over each page's tree.

Every block element and every run of text in it is a node that is either kept or left
out.  Its tag, its class names and its share of text and links speak for one or the
other, and potentials between parent and child make them agree.  Messages passed up
and down the tree give each node's exact marginal probability.  All weights are
learnt from pages whose main text is known.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Elements whose content is not text of the page.
UNSEEN = "script|style|title|template|noscript|iframe|noembed|noframes|textarea|svg|object"
_ATTRIBUTES = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
#: A comment, an unseen element with its content, a tag, or a declaration.  Each runs to the end
#: of the page if it isn't closed.
_MARKUP = re.compile(
    rf"<!--.*?(?:-->|\Z)"
    rf"|<(?P<unseen>{UNSEEN})(?=[\s/>]){_ATTRIBUTES}(?:>.*?(?:</(?P=unseen)(?=[\s/>])[^>]*+(?:>|\Z)|\Z)|\Z)"
    rf"|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>{_ATTRIBUTES})(?:>|\Z)"
    rf"|<[!?/][^>]*+(?:>|\Z)",
    re.DOTALL | re.IGNORECASE,
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))|\b(hidden)\b""", re.IGNORECASE)
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

#: Elements that begin a new block; all others are part of the text around them.
BLOCKS = frozenset(
    "address article aside blockquote body button caption center dd details dialog dir div dl dt fieldset figcaption "
    "figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html label legend li main menu nav ol optgroup option p pre "
    "section select summary table tbody td tfoot th thead tr ul".split()
)
#: Which open elements an opening tag closes, looked for up to the nearest element of the second kind.
_CLOSES = {
    "li": ("li", "ul ol menu dir"), "dt": ("dt dd", "dl"), "dd": ("dt dd", "dl"), "option": ("option", "select"),
    "tr": ("tr", "table"), "td": ("td th", "tr table"), "th": ("td th", "tr table"),
    "thead": ("thead tbody", "table"), "tbody": ("thead tbody", "table"), "tfoot": ("thead tbody", "table"),
}
_CLOSES = {tag: (frozenset(closed.split()), frozenset(within.split())) for tag, (closed, within) in _CLOSES.items()}
_PARAGRAPH = frozenset(["p"]), frozenset("td th caption button".split())
_IN_PARAGRAPHS = frozenset("button label select option optgroup".split())
#: Deeper elements hang from the last one of this depth, as in browsers.
DEEPEST = 512


@dataclass(frozen=True)
class PageTextConfig:
    """``training_pages`` bounds the labelled pages that the model is fitted on."""

    training_pages: int = 2000
    slots: int = 1 << 15
    steps: int = 150
    rate: float = 0.2
    penalty: float = 1e-6


class Forest(NamedTuple):
    """The trees of several pages; parents come before their children, and page i's nodes from ``first[i]`` on.

    ``texts`` has a node's text, or None for an element.  ``feature_node`` and
    ``features`` list the features of all nodes.
    """

    parent: np.ndarray
    depth: np.ndarray
    texts: list[str | None]
    first: list[int]
    feature_node: np.ndarray
    features: np.ndarray


@dataclass(frozen=True)
class PageTextModel:
    """``weights`` of features in favour of keeping a node; ``pairs[p, c]`` for a parent p and child c, 1 if kept."""

    weights: np.ndarray
    pairs: np.ndarray


class _Tree:
    """Nodes of one page as its markup is read; elements without text get none."""

    def __init__(self) -> None:
        self.open: list[list] = [["html", "", -1]]  # tag, attributes, node
        self.parent: list[int] = []
        self.depth: list[int] = []
        self.about: list[tuple[str, str]] = []
        self.texts: list[str | None] = []
        self.linked: list[int] = []
        self.pieces: list[str] = []
        self.in_link, self.link_size = False, 0

    def add(self, parent: int, tag: str, attributes: str, text: str | None, linked: int = 0) -> int:
        self.parent.append(parent)
        self.depth.append(self.depth[parent] + 1 if parent >= 0 else 0)
        self.about.append((tag, attributes))
        self.texts.append(text)
        self.linked.append(linked)
        return len(self.parent) - 1

    def piece(self, text: str) -> None:
        self.pieces.append(text)
        if self.in_link:
            self.link_size += len(text)

    def end_text(self) -> None:
        """Make a node of the text since the last block began or ended."""
        text = " ".join("".join(self.pieces).split()) if self.pieces else ""
        if text:
            above = -1
            for element in self.open:
                if element[2] < 0:
                    element[2] = self.add(above, element[0], element[1], None)
                above = element[2]
            self.add(above, self.open[-1][0], "", text, min(self.link_size, len(text)))
        self.pieces, self.link_size = [], 0

    def close(self, tags: frozenset[str], within: frozenset[str]) -> None:
        """Close the innermost open element of ``tags``, unless one of ``within`` comes first."""
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i][0] in tags:
                del self.open[i:]
                return
            if self.open[i][0] in within:
                return

    def tag(self, tag: str, end: bool, attributes: str) -> None:
        if tag == "a":
            self.in_link = not end
        if tag == "br":
            self.pieces.append(" ")
        if tag not in BLOCKS:
            return
        self.end_text()
        if end:
            self.close(frozenset([tag]), frozenset())
            return
        if tag not in _IN_PARAGRAPHS:
            self.close(*_PARAGRAPH)
        if tag in _CLOSES:
            self.close(*_CLOSES[tag])
        if tag == "html" or tag == "hr":
            return
        if len(self.open) > DEEPEST:
            self.open.pop()
        self.open.append([tag, attributes, -1])


def _read(page: str) -> _Tree:
    tree, at = _Tree(), 0
    for markup in _MARKUP.finditer(page):
        if markup.start() > at:
            tree.piece(html.unescape(page[at : markup.start()]))
        at = markup.end()
        if markup["tag"]:
            tree.tag(markup["tag"].lower(), markup["end"] == "/", markup["attributes"])
    tree.piece(html.unescape(page[at:]))
    tree.end_text()
    return tree


@lru_cache(1 << 16)
def _slot(feature: str, slots: int) -> int:
    return crc32(feature.encode()) % slots


@lru_cache(1 << 14)
def _named(tag: str, attributes: str, slots: int) -> tuple[int, ...]:
    """Features of an element's tag and of the words in its class, id and role."""
    names = " ".join("".join(found) for found in _NAMES.findall(attributes)) if attributes else ""
    words = {word.lower().removesuffix("s") for word in _WORD.findall(names)}
    return tuple(sorted({_slot(f"tag {tag}", slots), *(_slot(f"named {word}", slots) for word in words)}))


def read_forest(pages: Iterable[str | None], slots: int) -> Forest:
    """The trees of ``pages``; NULL and empty ones have no nodes."""
    parent, depth, texts, first, counts, features = [], [], [], [0], [], []
    for page in pages:
        tree = _read(page or "")
        n, start = len(tree.parent), len(parent)
        size = [len(text or "") for text in tree.texts]
        linked, whole = tree.linked, sum(size)
        for i in range(n - 1, 0, -1):
            size[tree.parent[i]] += size[i]
            linked[tree.parent[i]] += linked[i]
        for i, (tag, attributes) in enumerate(tree.about):
            links, text = (4 * linked[i] + size[i] - 1) // size[i], tree.texts[i]
            if text is None:
                own = _named(tag, attributes, slots)
                told = f"element {links}", f"share {8 * size[i] // whole}", f"{tag} links {links}"
            else:
                own = ()
                length = min(size[i].bit_length(), 10)
                told = f"text {length} {links}", f"in {tag} {links}", f"sign {'©' in text}"
            slot = [*own, *(_slot(feature, slots) for feature in told)]
            counts.append(len(slot))
            features += slot
        parent += [start + above if above >= 0 else -1 for above in tree.parent]
        depth += tree.depth
        texts += tree.texts
        first.append(len(parent))
    return Forest(
        np.array(parent, np.int64), np.array(depth, np.int64), texts, first,
        np.repeat(np.arange(len(counts)), counts), np.array(features, np.int64),
    )


def marginals(forest: Forest, model: PageTextModel) -> tuple[np.ndarray, np.ndarray]:
    """Each node's probability of being kept, and that of each pair of a node's parent and itself.

    Sum-product: children tell their parents first, level by level, then parents their
    children.  Roots have the pairs' probabilities 0.
    """
    n = len(forest.parent)
    own = np.zeros((n, 2))  # logarithms throughout
    own[:, 1] = np.bincount(forest.feature_node, model.weights[forest.features], n)
    order = np.argsort(forest.depth, kind="stable")
    levels = np.split(order, np.cumsum(np.bincount(forest.depth)))[1:-1] if n else []
    told = np.zeros((n, 2))
    for level in reversed(levels):
        told[level] = np.logaddexp(*(own[level, c, None] + model.pairs[:, c] for c in (0, 1)))
        np.add.at(own, forest.parent[level], told[level])
    pairs = np.zeros((n, 2, 2))
    for level in levels:
        above = own[forest.parent[level]] - told[level]
        both = above[:, :, None] + model.pairs + own[level][:, None, :]
        own[level] += np.logaddexp(*((above[:, p, None] + model.pairs[p]) for p in (0, 1)))
        both -= both.max((1, 2), keepdims=True)
        pairs[level] = np.exp(both) / np.exp(both).sum((1, 2), keepdims=True)
    return 1 / (1 + np.exp(np.clip(own[:, 0] - own[:, 1], -500, 500))), pairs


def known_labels(forest: Forest, main_texts: list[str | None]) -> np.ndarray:
    """1 for texts that are lines of their page's main text, and for elements that hold any."""
    kept = np.zeros(len(forest.parent))
    for page, main in enumerate(main_texts):
        lines = set((main or "").split("\n"))
        for i in range(forest.first[page + 1] - 1, forest.first[page] - 1, -1):
            if forest.texts[i] in lines:
                kept[i] = 1
            if kept[i] and forest.parent[i] >= 0:
                kept[forest.parent[i]] = 1
    return kept


def fit(forest: Forest, kept: np.ndarray, config: PageTextConfig) -> PageTextModel:
    """Gradient steps (Adam) on the log likelihood of the nodes' labels, given their pages."""
    child = np.flatnonzero(forest.parent >= 0)
    seen_pairs = np.zeros((2, 2))
    np.add.at(seen_pairs, (kept[forest.parent[child]].astype(int), kept[child].astype(int)), 1)
    values = np.zeros(config.slots + 4)
    slope, square = np.zeros_like(values), np.zeros_like(values)
    for step in range(1, config.steps + 1 if len(kept) else 1):
        chance, pairs = marginals(forest, PageTextModel(values[:-4], values[-4:].reshape(2, 2)))
        surprise = np.bincount(forest.features, (chance - kept)[forest.feature_node], config.slots)
        gradient = np.append(surprise, pairs.sum(0) - seen_pairs) / len(kept) + config.penalty * values
        slope = 0.9 * slope + 0.1 * gradient
        square = 0.99 * square + 0.01 * gradient**2
        values -= config.rate * (slope / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return PageTextModel(values[:-4], values[-4:].reshape(2, 2))


def train(labelled: DataFrame, config: PageTextConfig = PageTextConfig()) -> PageTextModel:
    """Fit a model to ``labelled`` (html, text): pages, and their main text with a line for each block.

    Of more than ``config.training_pages`` pages, those whose html hashes lowest are
    used.  Without any, all text counts as main text.
    """
    rows = (
        labelled.where("html IS NOT NULL").select("html", "text")
        .orderBy(F.xxhash64("html"), "text").limit(config.training_pages).toArrow()
    )
    forest = read_forest(rows["html"].to_pylist(), config.slots)
    return fit(forest, known_labels(forest, rows["text"].to_pylist()), config)


def main_texts(pages: list[str | None], model: PageTextModel) -> list[str]:
    """The kept blocks of each page, in order, one a line."""
    forest = read_forest(pages, len(model.weights))
    kept = marginals(forest, model)[0] >= 0.5
    return [
        "\n".join(forest.texts[i] for i in range(start, end) if kept[i] and forest.texts[i] is not None)
        for start, end in zip(forest.first, forest.first[1:])
    ]


def extract_text(pages: DataFrame, model: PageTextModel, at_once: int = 200) -> DataFrame:
    """``pages`` (page_id, url, html) as (page_id, url, text), one row for each row.

    Character references are decoded, white space inside a block becomes one space, and
    each block is a line.  Pages without main text, or without html, have an empty text.
    ``at_once`` pages go through the model together.
    """
    shared = pages.sparkSession.sparkContext.broadcast(model)  # of fixed size

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), at_once):
                part = batch.slice(at, at_once)
                texts = pa.array(main_texts(part[2].to_pylist(), shared.value), pa.string())
                yield pa.RecordBatch.from_arrays([part[0], part[1], texts], names=["page_id", "url", "text"])

    return pages.select(
        F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string")
    ).mapInArrow(extract, "page_id long, url string, text string")
