"""Packing by power-of-two decomposition: no sequence holds two documents.

A document's token count is written in binary.  Each set digit becomes one
piece of that length, after as many pieces of the greatest length as fit.
Pieces of equal length form a bucket from which batches are drawn, so training
needs neither padding nor attention masks between documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealscope.llm.storage import read_table
from dealscope.llm.token_ids import Encoder, tokenizer_path

PIECES = "doc_id long, start long, length long, ids binary, doc_tokens long"


def piece_lengths(tokens: int, longest: int) -> list[int]:
    """``tokens`` as a sum of powers of two up to ``longest``, greatest first."""
    rest = tokens % longest
    return [longest] * (tokens // longest) + [1 << k for k in reversed(range(longest.bit_length())) if rest >> k & 1]


def binary_pieces(
    docs: DataFrame, tokenizer: str, longest: int = 1024, end_id: int = 0, batch_bytes: int = 8 << 20
) -> DataFrame:
    """Cut each document of ``docs`` (doc_id, text) into pieces of power-of-two length.

    A document is its text's ids and then ``end_id``; NULL and empty texts are
    ``end_id`` alone.  Every row is packed on its own, repeated rows and NULL
    doc_ids too.  ``ids`` holds little-endian unsigned 32-bit ids; ``start`` is
    the number of the document's ids before the piece.  Each piece is a whole
    sequence, which ``sequence_id`` numbers uniquely; the pieces of a length are
    one bucket.  Nothing is shuffled: a task reads, encodes and cuts its rows.
    """
    if longest < 1 or longest & (longest - 1):
        raise ValueError(f"longest must be a power of two, not {longest}")
    end = end_id.to_bytes(4, "little")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(tokenizer)
        rows: list[tuple] = []
        held = 0
        for batch in batches:
            for doc_id, text in zip(batch[0].to_pylist(), batch[1]):
                ids = encoder.encode(text.as_py()) + end
                tokens, start = len(ids) // 4, 0
                for length in piece_lengths(tokens, longest):
                    rows.append((doc_id, start, length, ids[4 * start : 4 * (start + length)], tokens))
                    start += length
                held += len(ids)
                if held > batch_bytes:
                    yield _batch(rows)
                    rows, held = [], 0
        if rows:
            yield _batch(rows)

    pieces = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(cut, PIECES)
    return pieces.withColumn("sequence_id", F.monotonically_increasing_id())


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    types = (pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64())
    names = ("doc_id", "start", "length", "ids", "doc_tokens")
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=list(names))


def write_buckets(pieces: DataFrame, path: str) -> None:
    """Store the sequences in one folder for each length, ready to be batched."""
    pieces.write.partitionBy("length").parquet(path)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of every document went, with a checksum of its ids.

    A piece is alone in its sequence, so its offset there is 0.
    """
    pieces = binary_pieces(read_table(spark, folder, "documents"), tokenizer_path())
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
        "sequence_id", F.lit(0).cast("long").alias("offset"),
    )
