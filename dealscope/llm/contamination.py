"""Benchmark passages inside documents, found even when they were edited.

A text that holds a passage of m characters with at most e edits shares at least
m - q + 1 - q * e of its q-grams, and they lie within e diagonals of each other,
a diagonal being the place in the text minus the place in the passage.  So shared
q-grams are counted in overlapping bands of diagonals; regions that reach the
bound are kept, and a banded alignment there decides.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealscope.llm.storage import read_table

_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_FILTER_BITS = 22
FOUND = "doc_id long, item_id long, start long, end long, edits int"


@dataclass(frozen=True)
class ContaminationConfig:
    """``edit_share`` of a passage's characters may be edited; q-grams have ``gram`` characters.

    ``block_chars`` bounds the benchmark text that is held in memory at once.
    """

    gram: int = 12
    edit_share: float = 0.05
    block_chars: int = 16 << 20


@lru_cache(1)
def _folded() -> np.ndarray:
    """For each character of the basic plane: its small letter, or a space if it isn't of a word."""
    chars = map(chr, range(1 << 16))
    return np.array([ord(c.lower()) if len(c.lower()) == 1 and c.isalnum() else 32 for c in chars], np.uint32)


def normalized(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Code points in small letters, a single space for anything between words; and where each was."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")
    table = _folded()
    codes = np.where(codes < len(table), table[np.minimum(codes, len(table) - 1)], codes)
    keep = codes != 32
    keep[1:] |= codes[:-1] != 32
    places = np.flatnonzero(keep)
    return codes[places], places


def gram_hashes(codes: np.ndarray, size: int) -> np.ndarray:
    """A hash of each run of ``size`` codes."""
    n = len(codes) - size + 1
    if n < 1:
        return np.zeros(0, np.uint64)
    wide, out, done = codes.astype(np.uint64) + np.uint64(7), np.zeros(n, np.uint64), 0
    run, length = wide, 1  # run holds hashes of `length` codes, doubled each time
    while length <= size:
        if size & length:
            out = out * np.uint64(pow(int(_FACTOR), length, 1 << 64)) + run[done : done + n]
            done += length
        if 2 * length <= size:
            run = run[: len(run) - length] * np.uint64(pow(int(_FACTOR), length, 1 << 64)) + run[length:]
        length *= 2
    return out ^ (out >> np.uint64(32)) * _FACTOR


class Passages:
    """An index of the q-grams of benchmark items."""

    def __init__(self, items: list[tuple[int, str]], config: ContaminationConfig):
        self.gram = config.gram
        self.items, hashes, of, at = [], [], [], []
        for item_id, text in items:
            codes = normalized(text)[0]
            codes = codes[int(len(codes) and codes[0] == 32) :]
            codes = codes[: len(codes) - int(len(codes) and codes[-1] == 32)]
            grams = gram_hashes(codes, self.gram)
            edits = min(int(config.edit_share * len(codes)), max(0, len(grams) - 1) // self.gram)
            if len(grams):
                hashes.append(grams)
                of.append(np.full(len(grams), len(self.items)))
                at.append(np.arange(len(grams)))
                self.items.append((item_id, codes, edits))
        self.edits = np.array([e for _, _, e in self.items], np.int64)
        self.bound = np.array([len(c) - self.gram + 1 - self.gram * e for _, c, e in self.items], np.int64)
        self.longest = max((len(c) for _, c, _ in self.items), default=0)
        joined = np.concatenate(hashes) if hashes else np.zeros(0, np.uint64)
        order = np.argsort(joined, kind="stable")
        self.hashes = joined[order]
        self.of = np.concatenate(of)[order] if of else np.zeros(0, np.int64)
        self.at = np.concatenate(at)[order] if at else np.zeros(0, np.int64)
        self.filter = np.zeros(1 << _FILTER_BITS, bool)
        self.filter[self.hashes >> np.uint64(64 - _FILTER_BITS)] = True

    def search(self, codes: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
        """(item, start, end, edits) for each region of ``codes`` that holds an item."""
        grams = gram_hashes(codes, self.gram)
        places = np.flatnonzero(self.filter[grams >> np.uint64(64 - _FILTER_BITS)])
        low = np.searchsorted(self.hashes, grams[places], "left")
        counts = np.searchsorted(self.hashes, grams[places], "right") - low
        places, low, counts = (x[counts > 0] for x in (places, low, counts))
        if not len(places):
            return
        entry = np.repeat(low - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        item, diagonal = self.of[entry], np.repeat(places, counts) - self.at[entry]
        width = self.edits[item] + 1
        # Each band spans two widths and starts one after the last, so any width lies within a band.
        band = (diagonal + self.longest) // width + 1
        span = len(codes) + self.longest + 3
        keys, shared = np.unique(np.concatenate([item * span + band, item * span + band - 1]), return_counts=True)
        good = shared >= self.bound[keys // span]
        found, bands = keys[good] // span, keys[good] % span - 1
        new = np.ones(len(found), bool)
        new[1:] = (found[1:] != found[:-1]) | (bands[1:] > bands[:-1] + 2)
        first = np.flatnonzero(new)
        for a, b in zip(first, np.append(first[1:], len(found)) - 1):
            width = int(self.edits[found[a]]) + 1
            low, high = int(bands[a]) * width - self.longest, (int(bands[b]) + 2) * width - self.longest
            hit = self.verify(codes, int(found[a]), low, high)
            if hit:
                yield int(found[a]), *hit

    def verify(self, codes: np.ndarray, item: int, low: int, high: int) -> tuple[int, int, int] | None:
        """The best alignment of the item that starts on diagonals ``low`` to ``high``, if good enough."""
        passage, edits = self.items[item][1], int(self.edits[item])
        distance, end = banded_alignment(passage, codes, low - edits, high + edits)
        if distance > edits:
            return None
        back, length = banded_alignment(passage[::-1], codes[:end][::-1], -edits, edits, anchored=True)
        return end - length, end, distance


def banded_alignment(
    passage: np.ndarray, text: np.ndarray, low: int, high: int, anchored: bool = False
) -> tuple[int, int]:
    """Least edits that turn ``passage`` into a piece of ``text``, and the piece's end.

    Only diagonals ``low`` to ``high`` count.  The piece may start anywhere on them,
    or must start with the text if ``anchored``.
    """
    far = len(passage) + len(text) + 1
    steps = np.arange(high - low + 1)
    padded = np.concatenate([text, [0]]).astype(np.int64)
    place = steps + low
    row = np.where((place >= 0) & (place <= len(text)), np.maximum(place, 0) if anchored else 0, far)
    for code in passage:
        same = (place >= 0) & (place < len(text)) & (padded[np.clip(place, 0, len(text))] == code)
        place = place + 1
        skipped = np.append(row[1:], far) + 1
        row = np.minimum(row + ~same, skipped)
        row = np.minimum.accumulate(row - steps) + steps
        row = np.where((place >= 0) & (place <= len(text)), row, far)
    best = int(np.argmin(row))
    return int(row[best]), int(place[best])


def find_passages(docs: DataFrame, benchmark: DataFrame, config: ContaminationConfig = ContaminationConfig()) -> DataFrame:
    """Regions of ``docs`` (doc_id, text) that hold a passage of ``benchmark`` (item_id, text).

    One row (doc_id, item_id, start, end, edits) for each region, in characters of the
    document's text.  Letters and digits count, in small letters; signs and white
    space between them are one space.  Passages shorter than a q-gram are too short
    to tell and match nothing, as do NULL and empty texts.  Repeated rows and items
    give repeated regions.  The benchmark is read in blocks of bounded size, each of
    which is held against all documents.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    blocks, held = [[]], 0
    rows = benchmark.where("text IS NOT NULL").select(F.col("item_id").cast("long"), F.col("text").cast("string"))
    for item_id, text in rows.toLocalIterator():
        if held and held + len(text) > config.block_chars:
            blocks.append([])
            held = 0
        blocks[-1].append((item_id, text))
        held += len(text)
    found = [_search(docs, items, config) for items in blocks]
    out = found[0]
    for more in found[1:]:
        out = out.unionAll(more)
    return out


def _search(docs: DataFrame, items: list[tuple[int, str]], config: ContaminationConfig) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(items)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        passages = Passages(shared.value, config)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch[0], batch[1]):
                if not (text := text.as_py()):
                    continue
                codes, places = normalized(text)
                for item, start, end, edits in passages.search(codes):
                    rows.append((doc_id.as_py(), passages.items[item][0], int(places[start]), int(places[end - 1]) + 1, edits))
            columns = list(zip(*rows)) or [()] * 5
            types = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, types)], names=["doc_id", "item_id", "start", "end", "edits"]
            )

    return docs.mapInArrow(search, FOUND)


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark passage found in the documents, with its place and its number of edits."""
    return find_passages(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
