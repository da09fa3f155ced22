"""Documents rearranged so that a model learns to fill in a missing middle.

Texts are kept as independent zstandard frames with the number of line ends before
each.  A cut between two lines is found in those numbers, and only the frame that
holds it is decompressed; the other frames move to the rearranged text as they are.
Frames joined in order are one ordinary zstandard file.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealscope.llm.storage import read_table

FRAMES = "frames array<binary>"
_CONTINUING = bytes(range(0x80, 0xC0))
_DECOMPRESSOR = zstandard.ZstdDecompressor()  # large, so shared by all texts of a task


@dataclass(frozen=True)
class MiddleConfig:
    """Which documents are rearranged, and how.

    ``percent`` of them are; of these, ``suffix_first`` percent begin with the suffix.
    A document's choices depend on ``seed`` and its doc_id alone.  Texts that hold one
    of the three marks stay as they are, so a rearranged text can always be undone.
    """

    seed: str = "7"
    percent: int = 100
    suffix_first: int = 50
    prefix_mark: str = "<P>"
    suffix_mark: str = "<S>"
    middle_mark: str = "<M>"
    frame_bytes: int = 1 << 16

    @property
    def marks(self) -> tuple[bytes, bytes, bytes]:
        return self.prefix_mark.encode(), self.suffix_mark.encode(), self.middle_mark.encode()

    def choices(self, doc_id: int | None) -> list[int]:
        """Four numbers from 0 to 2**32 - 1: two cuts, whether to rearrange, and which form."""
        key = f"{self.seed}:{'' if doc_id is None else doc_id}"
        told = hashlib.sha256(key.encode()).hexdigest()
        return [int(told[i : i + 8], 16) for i in range(0, 32, 8)]


class FrameWriter:
    """Collects text as frames of about ``frame_bytes``; whole frames are taken over unread."""

    def __init__(self, frame_bytes: int):
        self.frame_bytes, self.frames, self.waiting, self.size = frame_bytes, [], [], 0
        self.compressor = zstandard.ZstdCompressor(level=1)

    def write(self, data: bytes) -> None:
        self.waiting.append(data)
        self.size += len(data)
        if self.size >= self.frame_bytes:
            self.flush()

    def copy(self, frame: bytes) -> None:
        self.flush()
        self.frames.append(frame)

    def flush(self) -> None:
        if self.size:
            self.frames.append(self.compressor.compress(b"".join(self.waiting)))
        self.waiting, self.size = [], 0

    def finish(self) -> list[bytes]:
        self.flush()
        frames, self.frames = self.frames, []
        return frames


class Frames:
    """A text stored as frames, read by byte positions."""

    def __init__(self, frames: Sequence[bytes]):
        self.frames = frames
        self.starts = [0, *accumulate(zstandard.frame_content_size(frame) for frame in frames)]
        self.read = -1, b""

    def part(self, i: int) -> bytes:
        """Frame ``i``, decompressed; the last one read is kept."""
        if self.read[0] != i:
            self.read = i, _DECOMPRESSOR.decompress(self.frames[i])
        return self.read[1]

    def stream(self, start: int = 0, end: int | None = None) -> Iterator[bytes]:
        """The bytes from ``start`` to ``end``, a frame at a time."""
        end = self.starts[-1] if end is None else end
        for i, first in enumerate(self.starts[:-1]):
            if first < end and self.starts[i + 1] > start:
                yield self.part(i)[max(start - first, 0) : end - first]

    def copy_to(self, out: FrameWriter, start: int, end: int) -> None:
        """Append the bytes from ``start`` to ``end`` to ``out``; only cut and short frames are decompressed."""
        for i, first in enumerate(self.starts[:-1]):
            last = self.starts[i + 1]
            if start <= first and last <= end and last - first >= out.frame_bytes:
                out.copy(self.frames[i])
            elif first < end and last > start:
                out.write(self.part(i)[max(start - first, 0) : end - first])

    def after_line(self, line: int, line_ends: Sequence[int]) -> int:
        """Where the first ``line`` lines end; ``line_ends`` counts the line ends up to the end of each frame."""
        if not line:
            return 0
        i = bisect_left(line_ends, line)
        if i == len(line_ends):  # the last line may lack its end
            return self.starts[-1]
        data, at = self.part(i), -1
        for _ in range(line - (line_ends[i - 1] if i else 0)):
            at = data.index(b"\n", at + 1)
        return self.starts[i] + at + 1

    def find(self, mark: bytes) -> int:
        """Where ``mark`` first stands, even across frames; -1 if nowhere."""
        tail = b""
        for i, first in enumerate(self.starts[:-1]):
            data = tail + self.part(i)
            if (at := data.find(mark)) >= 0:
                return first - len(tail) + at
            tail = data[max(len(data) - len(mark) + 1, 0) :]
        return -1


def characters(parts: Iterator[bytes]) -> int:
    """Code points of UTF-8 text, which may be divided anywhere."""
    return sum(len(part.translate(None, _CONTINUING)) for part in parts)


def store_frames(docs: DataFrame, config: MiddleConfig = MiddleConfig()) -> DataFrame:
    """``docs`` (doc_id, text) as (doc_id, frames, line_ends, lines, marked).

    A NULL text is empty, and an empty one has no frames.
    ``line_ends`` counts the line ends up to the end of each frame, and ``lines`` all
    lines; ``marked`` tells whether the text holds one of the marks.
    """
    def store(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = FrameWriter(config.frame_bytes)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch[0].to_pylist(), batch[1]):
                data = text.as_buffer().to_pybytes() if text.is_valid else b""
                ends = []
                for at in range(0, len(data), config.frame_bytes):
                    part = data[at : at + config.frame_bytes]
                    out.write(part)
                    ends.append(part.count(b"\n"))
                lines = sum(ends) + (not data.endswith(b"\n") and data != b"")
                marked = any(mark in data for mark in config.marks)
                rows.append((doc_id, out.finish(), list(accumulate(ends)), lines, marked))
            yield _batch(rows, schema)

    schema = pa.schema([
        ("doc_id", pa.int64()), ("frames", pa.list_(pa.binary())), ("line_ends", pa.list_(pa.int64())),
        ("lines", pa.int64()), ("marked", pa.bool_()),
    ])
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string").cast("binary")).mapInArrow(
        store, f"doc_id long, {FRAMES}, line_ends array<long>, lines long, marked boolean"
    )


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [[]] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


def fill_in_middle(stored: DataFrame, config: MiddleConfig = MiddleConfig()) -> DataFrame:
    """Texts from ``store_frames`` as (doc_id, n, form, prefix_chars, middle_chars, frames), rearranged.

    ``n`` is the number of lines, of which two cuts make prefix, middle and suffix; each
    may be empty.  Form ``psm`` reads prefix, suffix, middle and ``spm`` suffix, prefix,
    middle, each after its mark.  Empty, marked and unchosen texts are ``plain``: unchanged,
    with NULL lengths.
    """
    def rearrange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = FrameWriter(config.frame_bytes)
        prefix_mark, suffix_mark, middle_mark = config.marks
        for batch in batches:
            rows = []
            for doc_id, frames, line_ends, n, marked in zip(*(column.to_pylist() for column in batch.columns)):
                one, two, chosen, form = config.choices(doc_id)
                if not frames or marked or chosen % 100 >= config.percent:
                    rows.append((doc_id, n, "plain", None, None, frames))
                    continue
                text = Frames(frames)
                first, second = (text.after_line(cut, line_ends) for cut in sorted((one % (n + 1), two % (n + 1))))
                form = "spm" if form % 100 < config.suffix_first else "psm"
                parts = [(prefix_mark, 0, first), (suffix_mark, second, text.starts[-1]), (middle_mark, first, second)]
                if form == "spm":
                    parts[:2] = parts[1::-1]
                for mark, start, end in parts:
                    out.write(mark)
                    text.copy_to(out, start, end)
                lengths = characters(text.stream(0, first)), characters(text.stream(first, second))
                rows.append((doc_id, n, form, *lengths, out.finish()))
            yield _batch(rows, schema)

    schema = pa.schema([
        ("doc_id", pa.int64()), ("n", pa.int64()), ("form", pa.string()), ("prefix_chars", pa.int64()),
        ("middle_chars", pa.int64()), ("frames", pa.list_(pa.binary())),
    ])
    return stored.select("doc_id", "frames", "line_ends", "lines", "marked").mapInArrow(
        rearrange, f"doc_id long, n long, form string, prefix_chars long, middle_chars long, {FRAMES}"
    )


def original(text: Frames, form: str, config: MiddleConfig = MiddleConfig()) -> Iterator[bytes]:
    """The text as it was before ``fill_in_middle``, a frame at a time, from the rearranged text and its form."""
    if form == "plain":
        return text.stream()
    places = sorted((text.find(mark), mark) for mark in config.marks)
    ends = [at for at, _ in places[1:]] + [None]
    spans = {mark: (at + len(mark), end) for (at, mark), end in zip(places, ends)}
    prefix_mark, suffix_mark, middle_mark = config.marks
    return (part for mark in (prefix_mark, middle_mark, suffix_mark) for part in text.stream(*spans[mark]))


def with_digests(rearranged: DataFrame, config: MiddleConfig = MiddleConfig()) -> DataFrame:
    """``output_sha256`` and ``restored_sha256`` in place of ``frames``: of the text and of what undoing it gives."""
    def sha256(parts: Iterator[bytes]) -> str:
        digest = hashlib.sha256()
        for part in parts:
            digest.update(part)
        return digest.hexdigest()

    @F.arrow_udf("output_sha256 string, restored_sha256 string")
    def digests(frames: pa.Array, forms: pa.Array) -> pa.Array:
        found = []
        for parts, form in zip(frames, forms.to_pylist()):
            text = Frames(parts.as_py())
            found.append((sha256(text.stream()), sha256(original(text, form, config))))
        outputs, restored = zip(*found) if found else ((), ())
        return pa.StructArray.from_arrays(
            [pa.array(outputs, pa.string()), pa.array(restored, pa.string())], names=["output_sha256", "restored_sha256"]
        )

    kept = [name for name in rearranged.columns if name != "frames"]
    return rearranged.select(*kept, digests("frames", "form").alias("digests")).select(*kept, "digests.*")


def rearranged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document rearranged at lines, with digests of the result and of the text rebuilt from it."""
    config = MiddleConfig()
    return with_digests(fill_in_middle(store_frames(read_table(spark, folder, "documents"), config), config), config)
