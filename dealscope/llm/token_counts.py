"""Token counts of documents.

A model file's own rules count its tokens, whatever its kind.  For plain unigram
vocabularies there is a counter that doesn't build the tokens.

A unigram tokenizer picks the split of a text whose pieces have the highest
total score.  Aho-Corasick finds every vocabulary piece that ends at each
character, and dynamic programming keeps the best score up to there with its
number of pieces, so neither pieces nor a back-trace are stored.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealscope.llm.storage import read_table
from dealscope.llm.token_ids import tokenizer_path

SPACE = "▁"
#: What an unknown character scores below the worst piece, as unigram tokenizers define it.
UNKNOWN_PENALTY = 10.0


@dataclass(frozen=True)
class Vocabulary:
    """Pieces with their scores; ``bytes_for_unknown`` spells unknown characters as UTF-8 bytes."""

    pieces: Sequence[tuple[str, float]]
    bytes_for_unknown: bool = True

    @classmethod
    def from_sentencepiece(cls, path: str) -> Vocabulary:
        """The ordinary pieces of a SentencePiece model file and the scores it gives them."""
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        special = lambda i: model.is_control(i) or model.is_unknown(i) or model.is_unused(i) or model.is_byte(i)
        ids = range(model.get_piece_size())
        return cls(
            [(model.id_to_piece(i), model.get_score(i)) for i in ids if not special(i)],
            any(model.is_byte(i) for i in ids),
        )


class Counter:
    """Counts pieces of texts, word by word where no piece can cross words."""

    def __init__(self, vocabulary: Vocabulary, cached_words: int = 1_000_000):
        self.automaton = ahocorasick.Automaton()
        for piece, score in vocabulary.pieces:
            self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()
        self.unknown = min((s for _, s in vocabulary.pieces), default=0.0) - UNKNOWN_PENALTY
        self.bytes_for_unknown = vocabulary.bytes_for_unknown
        crossing = re.compile(f"[^{SPACE}]{SPACE}")
        pieces = {p for p, _ in vocabulary.pieces}
        by_word = SPACE in pieces and not any(crossing.search(p) for p in pieces)
        self.word = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+" if by_word else "(?s).+")
        self.cached_words = cached_words
        self.cache: dict[str, int] = {}

    def count(self, text: str | None) -> int:
        """Pieces of ``text`` with a space put before it; 0 for NULL and empty texts."""
        if not text:
            return 0
        words = self.word.findall(SPACE + text.replace(" ", SPACE))
        unseen = set(words).difference(self.cache)
        if len(self.cache) + len(unseen) > self.cached_words:
            self.cache.clear()
            unseen = set(words)
        for word in unseen:
            self.cache[word] = self.best_count(word)
        return sum(map(self.cache.__getitem__, words))

    def best_count(self, word: str) -> int:
        """The number of pieces in the best split.

        Ties go to the split whose last piece is the longest: matches that end at
        one place are met from the longest to the shortest, and only a higher
        score replaces what was found.  A character without a piece of its own
        may also be unknown.
        """
        size = len(word)
        score, count, lost = [0.0] * (size + 1), [0] * (size + 1), [False] * (size + 1)
        matches = self.automaton.iter(word)
        at, found = next(matches, (size, None))
        for end in range(size):
            best, pieces, unknown, single = None, 0, False, False
            while at == end:
                length, gain = found
                single |= length == 1
                total = score[end + 1 - length] + gain
                if best is None or total > best:
                    best, pieces = total, count[end + 1 - length] + 1
                at, found = next(matches, (size, None))
            if not single and (best is None or score[end] + self.unknown > best):
                best, unknown = score[end] + self.unknown, True
                if self.bytes_for_unknown:
                    pieces = count[end] + len(word[end].encode())
                else:  # a run of unknown characters is one piece
                    pieces = count[end] + (not lost[end])
            score[end + 1], count[end + 1], lost[end + 1] = best, pieces, unknown
        return count[size]


def token_counts(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """``docs`` (doc_id, text) as (doc_id, tokens), one row for each row."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = Counter(vocabulary)
        for batch in batches:
            counts = pa.array((counter.count(x.as_py()) for x in batch[1]), pa.int64())
            yield pa.RecordBatch.from_arrays([batch[0], counts], names=["doc_id", "tokens"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        count, "doc_id long, tokens long"
    )


def model_token_counts(docs: DataFrame, path: str) -> DataFrame:
    """``docs`` (doc_id, text) as (doc_id, tokens), as the SentencePiece model file at ``path`` splits whole texts."""
    with open(path, "rb") as file:
        stored_model = file.read()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_proto=stored_model)
        for batch in batches:
            counts = pa.array((len(model.encode(x.as_py() or "")) for x in batch[1]), pa.int64())
            yield pa.RecordBatch.from_arrays([batch[0], counts], names=["doc_id", "tokens"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        count, "doc_id long, tokens long"
    )


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of every document's whole text under a BPE model."""
    return model_token_counts(read_table(spark, folder, "documents"), tokenizer_path(name="piece_bpe_32k.model"))
