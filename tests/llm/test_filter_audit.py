import itertools
import re

import duckdb
import pytest

from dealscope.llm.filter_audit import FILTER_INTERACTIONS_SQL, document_filter_interactions, filter_interactions
from tests.llm.rows import prose
from tests.oracle import assert_same_rows

DOC = "doc_id long, text string, source string, good string, failed string"  # the last two clash with own names


def expected(docs, labels):
    """Each order applied to the documents themselves, one filter after the other."""
    def fails(letter, doc_id, text):
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        return {
            "A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text), "D": bool(re.search(r"[#$%&*|]", text)),
            "E": any(other == text and i < doc_id for i, other, _ in docs),
        }[letter]

    docs = [(i, text or "", source or "") for i, text, source in docs]
    bad = {i: {letter for letter in "ABCDE" if fails(letter, i, text)} for i, text, _ in docs}
    rows, removed_by = [], {}
    for order in map("".join, itertools.permutations("ABCDE")):
        for part in {source for _, _, source in docs}:
            own = [i for i, _, source in docs if source == part]
            left = set(own)
            for step, letter in enumerate(order, 1):
                gone = {i for i in left if letter in bad[i]}
                left -= gone
                removed_by[part, letter] = removed_by.get((part, letter), 0) + len(gone)
                rows.append([
                    part, order, step, len(left), len(gone),
                    sum(letter in bad[i] for i in own) - len(gone), sum(bad[i] == {letter} for i in own),
                    sum(labels.get(i, (0, 0))[0] == 1 for i in gone), sum(labels.get(i, (0, 0))[1] == 1 for i in gone),
                ])
    return sorted((*row, removed_by[row[0], row[1][row[2] - 1]]) for row in rows)


def test_every_order_against_the_documents_themselves(spark):
    long = prose(1, 80)
    texts = [
        None, "", long, long, long, long + " $", long.upper(), long.upper(), prose(2, 49), "a\x0bb\xa0c " * 40, "Ab" * 20,
        "one two " * 60, "one two " * 60, "É" * 60 + " ABC", prose(3, 60) + " x", prose(4, 400), "#", "#",
    ]
    docs = [(100 - i, text, [None, "", "web", "books"][i % 4]) for i, text in enumerate(texts)]
    labels = {100 - i: (i % 2, i % 3 == 0) for i in range(0, 18, 2)}
    frame = spark.createDataFrame([(*row, "x", "y") for row in docs], DOC).repartition(3)
    marks = spark.createDataFrame(
        [(i, int(good), int(toxic)) for i, (good, toxic) in labels.items()] + [(99, None, None), (None, 1, 1)],
        "doc_id long, quality int, toxic int",
    )
    assert sorted(tuple(r) for r in filter_interactions(frame, marks).collect()) == expected(docs, labels)


def test_no_documents(spark):
    docs = spark.createDataFrame([], DOC)
    assert filter_interactions(docs, spark.createDataFrame([], "doc_id long, quality int, toxic int")).count() == 0


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_against_sql(spark, folder, request):
    folder = request.getfixturevalue(folder)
    con = duckdb.connect()
    for name in ("documents", "labels"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    assert assert_same_rows(document_filter_interactions(spark, folder), con, FILTER_INTERACTIONS_SQL) % 600 == 0
