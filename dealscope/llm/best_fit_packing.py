"""Best-fit-decreasing packing of token ids into matrix rows of one length.

Documents longer than a row are split without loss.  Pieces are placed from the
longest to the shortest, each into the open row with the least room that still
takes it.  A segment tree over the possible amounts of room finds that row in
time logarithmic in the row length.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealscope.llm.storage import read_table
from dealscope.llm.token_ids import Encoder, tokenizer_path

ROWS = (
    "ids binary, cu_seqlens array<int>, position_ids binary, doc_ids array<long>, starts array<long>, tokens int"
)


class RoomTree:
    """Open rows by the room left in them; finds the tightest that fits."""

    def __init__(self, most: int):
        self.size = 1 << most.bit_length()
        self.count = [0] * (2 * self.size)
        self.rows: list[list[int]] = [[] for _ in range(most + 1)]

    def add(self, room: int, row: int) -> None:
        self.rows[room].append(row)
        self._change(room, 1)

    def take(self, need: int) -> tuple[int, int] | None:
        """Remove and return (room, row) with the least room of at least ``need``."""
        node = need + self.size
        if not self.count[node]:
            while node > 1 and (node & 1 or not self.count[node + 1]):
                node >>= 1
            if node == 1:
                return None
            node += 1
            while node < self.size:
                node = 2 * node if self.count[2 * node] else 2 * node + 1
        room = node - self.size
        self._change(room, -1)
        return room, self.rows[room].pop()

    def _change(self, room: int, by: int) -> None:
        node = room + self.size
        while node:
            self.count[node] += by
            node >>= 1


def best_fit_decreasing(lengths: list[int], capacity: int) -> list[list[int]]:
    """Indexes of ``lengths`` (each 1 to ``capacity``) by the row they are packed into."""
    tree, rows = RoomTree(capacity), []
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        room, row = tree.take(lengths[i]) or (capacity, len(rows))
        if row == len(rows):
            rows.append([])
        rows[row].append(i)
        if room > lengths[i]:
            tree.add(room - lengths[i], row)
    return rows


def packed_rows(
    docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 50256, buffer_tokens: int = 4 << 20
) -> DataFrame:
    """Pack ``docs`` (doc_id, text) into rows of exactly ``capacity`` ids.

    ``ids`` is the row's little-endian unsigned 16-bit ids, its end padded with
    ``end_id``; ``tokens`` says how many are real.  ``cu_seqlens`` has the
    boundaries of the segments from 0 to ``tokens``, and ``position_ids``
    (unsigned 16-bit too) starts again at 0 with each segment.  Segment i holds ids
    of document ``doc_ids[i]`` from its id number ``starts[i]`` on.  A document is
    its text's ids and ``end_id``; NULL and empty texts are ``end_id`` alone.

    Each task packs its own documents in turn, ``buffer_tokens`` at a time, which
    bounds its memory at any table size and needs no shuffle.
    """
    if not 0 < capacity <= 1 << 16:
        raise ValueError("capacity must be from 1 to 65,536, so that positions fit into 16 bits")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(tokenizer)
        if max(end_id, encoder.encoding.max_token_value) >= 1 << 16:
            raise ValueError("the tokenizer has ids that don't fit into 16 bits")
        pieces: list[tuple] = []
        held = 0
        for batch in batches:
            for doc_id, text in zip(batch[0].to_pylist(), batch[1]):
                ids = np.append(np.frombuffer(encoder.encode(text.as_py()), "<u4"), end_id).astype("<u2")
                for start in range(0, len(ids), capacity):
                    pieces.append((doc_id, start, ids[start : start + capacity]))
                held += len(ids)
                if held >= buffer_tokens:
                    yield from _matrix(pieces, capacity, end_id)
                    pieces, held = [], 0
        yield from _matrix(pieces, capacity, end_id)

    return (
        docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
        .mapInArrow(pack, ROWS)
        .withColumn("row_id", F.monotonically_increasing_id())
    )


def _matrix(pieces: list[tuple], capacity: int, end_id: int, block: int = 1024) -> Iterator[pa.RecordBatch]:
    rows = best_fit_decreasing([len(p[2]) for p in pieces], capacity)
    for first in range(0, len(rows), block):
        part = rows[first : first + block]
        ids = np.full((len(part), capacity), end_id, "<u2")
        positions = np.zeros((len(part), capacity), "<u2")
        ends = []
        for r, row in enumerate(part):
            ends.append([0, *accumulate(len(pieces[i][2]) for i in row)])
            for i, at, end in zip(row, ends[-1], ends[-1][1:]):
                ids[r, at:end] = pieces[i][2]
                positions[r, at:end] = np.arange(end - at)
        yield pa.RecordBatch.from_arrays(
            [
                pa.array([x.tobytes() for x in ids], pa.binary()),
                pa.array(ends, pa.list_(pa.int32())),
                pa.array([x.tobytes() for x in positions], pa.binary()),
                pa.array([[pieces[i][0] for i in row] for row in part], pa.list_(pa.int64())),
                pa.array([[pieces[i][1] for i in row] for row in part], pa.list_(pa.int64())),
                pa.array([e[-1] for e in ends], pa.int32()),
            ],
            names=["ids", "cu_seqlens", "position_ids", "doc_ids", "starts", "tokens"],
        )


def token_matrices(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as packed rows of 2048 token ids with their segment bounds and positions."""
    return packed_rows(read_table(spark, folder, "documents"), tokenizer_path())
