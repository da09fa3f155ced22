import random

import pytest

from dealscope.llm.toxicity import ToxicityConfig, held_out, labelled_documents, score_toxicity, train, without_toxic
from tests.llm.rows import documents, prose

INSULTS = ["grumbo", "snarfle", "blorgh"]  # made up for the test


def labelled(n):
    """Documents of which every third has one sentence with an insult."""
    pick, texts = random.Random(5), []
    for i in range(n):
        sentences = [prose(1000 * i + k, 12).replace(".", "") for k in range(6)]
        if i % 3 == 0:
            sentences[pick.randrange(6)] += f" {pick.choice(INSULTS)} you"
        texts.append(". ".join(sentences) + ".")
    return texts


@pytest.fixture(scope="module")
def fitted(spark):
    docs = documents(spark, labelled(600))
    labels = spark.createDataFrame([(i, int(i % 3 == 0), "x") for i in range(600)] + [(9999, 1, "x"), (5, None, "x")],
                                   "doc_id long, toxic int, text string")
    return docs, train(labelled_documents(docs, labels, ToxicityConfig()))


def test_held_out_documents_and_their_sentences(fitted):
    docs, model = fitted
    rows = score_toxicity(docs.where(held_out()), model).collect()
    right = [(r.score >= 0.3) == (r.doc_id % 3 == 0) for r in rows]
    assert len(rows) > 100 and sum(right) / len(right) > 0.95
    worst = [r.offending[0] for r in rows if r.doc_id % 3 == 0 and r.offending]
    assert sum(any(w in s for w in INSULTS) for s in worst) / len(worst) > 0.95


def test_filter_keeps_clean_rows_whole(fitted):
    docs, model = fitted
    clean = without_toxic(docs, model)
    assert clean.columns == docs.columns
    kept = {r.doc_id for r in clean.select("doc_id").collect()}
    assert len(kept ^ {i for i in range(600) if i % 3}) < 20


def test_texts_without_words(spark, fitted):
    rows = score_toxicity(documents(spark, ["", None, "...!?", "\n", "grumbo you"]), fitted[1]).orderBy("doc_id").collect()
    assert [r.score for r in rows[:4]] == [0.0] * 4 and rows[4].score > 0.3
    assert score_toxicity(documents(spark, []), fitted[1]).count() == 0


def test_length_alone_is_not_toxic(spark, fitted):
    clean = ". ".join(prose(i, 12).replace(".", "") for i in range(10_000))
    docs = documents(spark, [clean, clean + ". grumbo you"])
    assert [r.score >= 0.3 for r in score_toxicity(docs, fitted[1]).orderBy("doc_id").collect()] == [False, True]
    assert [r.doc_id for r in without_toxic(docs, fitted[1]).collect()] == [0]


@pytest.mark.parametrize("label, score", [(0, 0.0), (1, 1.0), (None, 0.0)])
def test_labels_of_one_kind(spark, label, score):
    docs = documents(spark, ["one two. three", None])
    labels = spark.createDataFrame([(0, label), (1, label)], "doc_id long, toxic int")
    model = train(labelled_documents(docs, labels, ToxicityConfig()))
    assert score_toxicity(docs.where("doc_id = 0"), model).first().score == pytest.approx(score, abs=1e-9)
