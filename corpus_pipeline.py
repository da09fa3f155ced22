"""From raw documents to training sequences, one stored stage after the other.

Toxic documents go, one document of each group of near-duplicates stays, documents
that hold benchmark passages go, personal values get pseudonyms, and what is left is
cut into sequences of token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dealscope.llm.binary_packing import binary_pieces
from dealscope.llm.contamination import find_passages
from dealscope.llm.near_duplicates import near_duplicates
from dealscope.llm.pseudonyms import pseudonymize, secret_key
from dealscope.llm.storage import read_table, stored
from dealscope.llm.token_ids import tokenizer_path
from dealscope.llm.toxicity import ToxicityConfig, labelled_documents, train, without_toxic
from dealscope.sources.tables import scratch_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that a classifier, trained on the labelled ones among them, doesn't reject."""
    config = ToxicityConfig()
    model = train(labelled_documents(docs, read_table(spark, folder, "labels"), config), config)
    return without_toxic(docs, model, config.threshold)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the least doc_id of each group of near-duplicates; rows without a doc_id stay."""
    copies = stored(near_duplicates(docs).where("NOT kept").select("doc_id").distinct(), "copies")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without a passage of the benchmark."""
    found = find_passages(docs, read_table(spark, folder, "benchmark"))
    return docs.join(stored(found.select("doc_id").distinct(), "leaks"), "doc_id", "left_anti").select(docs.columns)


def replace_personal(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with pseudonyms for personal values."""
    return pseudonymize(docs, secret_key(spark))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Training sequences, none of which holds two documents."""
    return binary_pieces(docs, tokenizer_path())


STAGES = [
    ("toxicity", drop_toxic),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark passages", drop_contaminated),
    ("personal data", replace_personal),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``<folder>/documents.parquet``; each is stored before the next reads it."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        path = scratch_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
