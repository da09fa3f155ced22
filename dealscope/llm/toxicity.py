"""Toxic documents and the sentences at fault, learnt from document labels alone.

Multiple-instance learning: a document is a bag of sentences, and it is toxic if
at least one of them is.  A logistic model scores each sentence by its words;
noisy-or, one minus the product of the chances that each is harmless, gives the
document's score.  Training fits the documents' scores to their labels, which
leaves the sentences' scores pointing at the offending ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dealscope.llm.storage import read_table
from dealscope.llm.words import Words, text_blocks

_SENTENCE_END = np.isin(np.arange(256), [ord(c) for c in ".!?\n"])


@dataclass(frozen=True)
class ToxicityConfig:
    """``training_rows`` bounds the labelled documents that the classifier is fitted on.

    Only words found in ``least_documents`` of them or more have a say, and only if
    toxic documents have them more often than chance explains: by ``surprise``
    standard deviations.  That keeps names and rare words from being learnt by heart.
    """

    training_rows: int = 8000
    slots: int = 1 << 20
    least_documents: int = 4
    surprise: float = 5.0
    steps: int = 300
    rate: float = 0.2
    threshold: float = 0.3


@dataclass(frozen=True)
class ToxicityModel:
    """A weight for each word slot, and the log odds of a sentence without known words."""

    weights: np.ndarray
    bias: float

    def sentence_scores(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Chance that each sentence is toxic; its text; and the index of its first word.

        The chance that any sentence has is taken off: in a long text it would add up
        without a word to show for it.  It stays if most sentences are toxic anyway.
        """
        first, text = sentences(words)
        if not len(first):
            return np.zeros(0), text, first
        known = self.weights[words.hashes % np.uint64(len(self.weights))]
        usual = _chance(self.bias) if self.bias < 0 else 0.0
        chances = _chance(np.add.reduceat(known, first) + self.bias)
        return np.maximum(chances - usual, 0) / (1 - usual), text, first


def sentences(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Index of the first word of each sentence, and the text it is in.

    A sentence ends with a full stop, an exclamation or question mark, or a line break.
    """
    text = np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))
    ends = np.concatenate([[0], np.cumsum(_SENTENCE_END[words.data])])[words.start]
    new = np.ones(len(text), bool)
    new[1:] = (ends[1:] != ends[:-1]) | (text[1:] != text[:-1])
    first = np.flatnonzero(new)
    return first, text[first]


def _chance(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def noisy_or(chances: np.ndarray, text: np.ndarray, texts: int) -> np.ndarray:
    """Chance for each of ``texts`` that one of its sentences is toxic; 0 without any."""
    harmless = np.bincount(text, np.log1p(-np.minimum(chances, 1 - 1e-12)), texts)
    return np.clip(1 - np.exp(harmless), 0, 1)


def train(labelled: DataFrame, config: ToxicityConfig = ToxicityConfig()) -> ToxicityModel:
    """Fit a model to ``labelled`` (doc_id, text, toxic).

    Of more rows than ``config.training_rows``, those whose doc_ids hash lowest are
    used, copies of a text once.  Rows with a NULL label or doc_id are left out.  Without rows of both
    labels every sentence scores the same: the share of toxic rows, about 0 or 1.
    """
    chosen = (
        labelled.where("toxic IS NOT NULL AND doc_id IS NOT NULL")
        .select(F.xxhash64("doc_id").alias("order"), F.col("text").cast("string"), F.col("toxic").cast("int"))
    )

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, j, words in text_blocks(batch[0]):
                first, _ = sentences(words)
                slots = (words.hashes % np.uint64(config.slots)).astype("<u4") * np.uint32(2)
                slots[first] += np.uint32(1)  # the lowest bit marks a sentence's first word
                found = [slots[a:b].tobytes() for a, b in zip(words.first, words.first[1:])]
                yield pa.RecordBatch.from_arrays([pa.array(found, pa.binary()), batch[1][i:j]], names=["words", "toxic"])

    rows = (
        chosen.orderBy("order").limit(config.training_rows).select("text", "toxic")
        .mapInArrow(features, "words binary, toxic int").toArrow()
    )
    unique = dict.fromkeys(zip(rows["words"].to_pylist(), (x > 0 for x in rows["toxic"].to_pylist())))
    return fit([np.frombuffer(x, "<u4") for x, _ in unique], np.array([x for _, x in unique], bool), config)


def fit(documents: list[np.ndarray], toxic: np.ndarray, config: ToxicityConfig) -> ToxicityModel:
    """Gradient steps (Adam) on the log loss of the documents' noisy-or scores."""
    weights = np.zeros(config.slots)
    share = float(toxic.mean()) if len(toxic) else 0.0
    if not 0 < share < 1:
        return ToxicityModel(weights, 30.0 if share else -30.0)
    marked = np.concatenate(documents)
    text = np.repeat(np.arange(len(documents)), [len(d) for d in documents])
    sentence = np.cumsum(marked & 1) - 1
    sentence_text = text[(marked & 1).astype(bool)]
    words = (marked >> 1).astype(np.int64)
    seen = np.unique(text * np.int64(config.slots) + words)
    met = np.bincount(seen % config.slots, minlength=config.slots)
    met_toxic = np.bincount(seen[toxic[seen // config.slots]] % config.slots, minlength=config.slots)
    surprise = (met_toxic - met * share) / np.sqrt(np.maximum(met, 1) * share * (1 - share))
    common = (met >= config.least_documents) & (surprise >= config.surprise)
    known = np.flatnonzero(common)
    place = np.zeros(config.slots, np.int64)
    place[known] = np.arange(len(known))
    keep = common[words]
    words, sentence = place[words[keep]], sentence[keep]
    sizes = max(1.0, len(sentence_text) / len(documents))
    values = np.append(np.zeros(len(known)), np.log(share / sizes))  # the last is the bias
    slope, square = np.zeros_like(values), np.zeros_like(values)
    for step in range(1, config.steps + 1):
        z = np.bincount(sentence, values[words], len(sentence_text)) + values[-1]
        chance = _chance(z)
        score = np.clip(noisy_or(chance, sentence_text, len(documents)), 1e-9, 1)
        pull = np.where(toxic, -(1 - score) / score, 1.0)[sentence_text] * chance / len(documents)
        gradient = np.append(np.bincount(words, pull[sentence], len(known)), pull.sum())
        slope = 0.9 * slope + 0.1 * gradient
        square = 0.99 * square + 0.01 * gradient**2
        values -= config.rate * (slope / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    weights[known] = values[:-1]
    return ToxicityModel(weights, float(values[-1]))


def _scorer(spark: SparkSession, model: ToxicityModel):
    """A function that makes ``model`` in a task from the weights that differ from 0."""
    places = np.flatnonzero(model.weights)
    shared = spark.sparkContext.broadcast((places, model.weights[places]))
    size, bias = len(model.weights), model.bias

    def load() -> ToxicityModel:
        weights = np.zeros(size)
        weights[shared.value[0]] = shared.value[1]
        return ToxicityModel(weights, bias)

    return load


def score_toxicity(docs: DataFrame, model: ToxicityModel, threshold: float = 0.3) -> DataFrame:
    """``docs`` (doc_id, text) as (doc_id, score, offending), one row for each row.

    ``offending`` lists the sentences that score ``threshold`` or more, worst first,
    each from its first word to its last.  NULL texts and texts without words score 0.
    """
    load = _scorer(docs.sparkSession, model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = load()
        for batch in batches:
            for i, j, words in text_blocks(batch[1]):
                chances, text, first = own.sentence_scores(words)
                found: list[list[str]] = [[] for _ in range(j - i)]
                last = np.append(first[1:], len(words.hashes)) - 1
                bad = np.flatnonzero(chances >= threshold)
                for s in bad[np.argsort(-chances[bad], kind="stable")]:
                    sentence = words.data[words.start[first[s]] : words.end[last[s]]]
                    found[text[s]].append(sentence.tobytes().decode("utf-8", "replace"))
                scores = pa.array(noisy_or(chances, text, j - i))
                yield pa.RecordBatch.from_arrays(
                    [batch[0][i:j], scores, pa.array(found, pa.list_(pa.string()))], names=["doc_id", "score", "offending"]
                )

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        score, "doc_id long, score double, offending array<string>"
    )


def without_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = 0.3) -> DataFrame:
    """The rows of ``docs`` whose text scores less than ``threshold``, with all their columns."""
    load = _scorer(docs.sparkSession, model)

    @F.arrow_udf("double")
    def score(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        own = load()
        for batch in texts:
            parts = [np.zeros(0)]
            for i, j, words in text_blocks(batch):
                chances, text, _ = own.sentence_scores(words)
                parts.append(noisy_or(chances, text, j - i))
            yield pa.array(np.concatenate(parts))

    return docs.where(score(F.col("text").cast("string")) < threshold)


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document's label is kept from training: a quarter of all, by the doc_id's checksum."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2


def labelled_documents(docs: DataFrame, labels: DataFrame, config: ToxicityConfig) -> DataFrame:
    """(doc_id, text, toxic) of the rows to train on, chosen before their texts are read."""
    chosen = (
        labels.where("toxic IS NOT NULL AND doc_id IS NOT NULL").where(~held_out()).select("doc_id", "toxic").distinct()
        .orderBy(F.xxhash64("doc_id"), "toxic").limit(config.training_rows)
    )
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")  # at most training_rows rows


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, by a model that never saw the held-out labels."""
    config = ToxicityConfig()
    docs = read_table(spark, folder, "documents")
    model = train(labelled_documents(docs, read_table(spark, folder, "labels"), config), config)
    return score_toxicity(docs, model, config.threshold).select(
        "doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= config.threshold).cast("int").alias("predicted"), "offending",
    )
