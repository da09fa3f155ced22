import hashlib

from pyspark.sql import functions as F

from dealscope.llm.fingerprints import edited_paragraphs, fingerprint, likeness, tree, with_fingerprints
from tests.llm.rows import documents, prose


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_tree_hashes_children_up_to_the_root(spark):
    docs = documents(spark, ["one\ntwo\n\nthree", "", None])
    rows = docs.select("doc_id", tree(F.col("text")).alias("t")).orderBy("doc_id").collect()
    sections = [[sha("one\n"), sha("two\n"), sha("\n")], [sha("three")]]
    assert [s.paragraphs for s in rows[0].t.sections] == sections
    assert rows[0].t.root == sha("".join(sha("".join(s)) for s in sections))
    assert rows[1].t == rows[2].t


def test_fingerprints_tell_equal_alike_and_different_texts(spark):
    text = "\n".join(prose(i, 30) for i in range(9))
    texts = [text, text, text.replace("\n", " \n", 1), text[: len(text) * 2 // 3] + prose(99, 90), prose(77, 200), "", None, "x"]
    docs = with_fingerprints(documents(spark, texts)).orderBy("doc_id").collect()
    found = [r.fingerprint for r in docs]
    assert found[0] == found[1] and found[5] == found[6] and len(set(found)) == 6
    pairs = spark.createDataFrame([(found[0], f) for f in found] + [(None, found[0])], "a string, b string")
    near = [r[0] for r in pairs.select(likeness(F.col("a"), F.col("b"))).collect()]
    assert near[1] == 1 and 0.9 < near[2] < 1 and 0.5 < near[3] < 0.8 and max(near[4:]) < 0.05


def test_branches_lead_to_edited_paragraphs(spark):
    old, new = "a\nb\n\nc\nd\n\ne", "a\nb\n\nc\nX\n\ne\nmore"
    row = spark.createDataFrame([(old, new), (old, old), (None, "a")], "old string, new string")
    found = row.select(edited_paragraphs(tree(F.col("old")), tree(F.col("new"))).alias("e")).collect()
    assert [[tuple(p) for p in r.e] for r in found] == [[(1, 1), (2, 0), (2, 1)], [], [(0, 0)]]
    assert row.select(fingerprint(F.col("old"))).distinct().count() == 2
