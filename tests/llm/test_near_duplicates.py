import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
from pyspark.sql import functions as F

from dealscope.llm import near_duplicates as steps
from dealscope.llm.components import connected_components
from dealscope.llm.near_duplicates import NearDuplicateConfig, WeightedSampler, _still_apart, near_duplicates
from tests.llm.rows import documents, prose


def edited(text, seed, edits):
    words, pick = text.split(), random.Random(seed)
    for i in pick.sample(range(len(words)), edits):
        words[i] = f"edit{seed}x{i}"
    return " ".join(words)


def groups_by_brute_force(texts, similarity):
    """Connected pairs by plain TF-IDF weighted Jaccard over all pairs."""
    bags = []
    for text in texts:
        words = re.findall(r"\w+", (text or "").lower())
        bags.append(Counter(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))))
    share = Counter(s for bag in bags for s in bag)
    weight = {s: np.log1p(1 / (n / len(texts) + NearDuplicateConfig.smoothing)) for s, n in share.items()}
    root = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        both = bags[a].keys() | bags[b].keys()
        low = sum(min(bags[a][s], bags[b][s]) * weight[s] for s in both)
        high = sum(max(bags[a][s], bags[b][s]) * weight[s] for s in both)
        if low >= similarity * high:
            old, new = max(root[a], root[b]), min(root[a], root[b])
            root = [new if r == old else r for r in root]
    return root


def test_groups_equal_brute_force(spark):
    texts = [prose(i) for i in range(60)]
    texts += [edited(prose(i), i, 1) for i in range(20)]  # near copies
    texts += [edited(prose(3), 100 + i, 2) for i in range(40)]  # a large group of them
    texts += [prose(i) for i in range(10)] + [prose(7).upper()]  # exact copies
    texts += [prose(200, 60) + " " + prose(300 + i, 60) for i in range(30)]  # a shared passage only
    texts += ["one two", "one two", "One, two!", "one", "", None, "..."]
    found = {r.doc_id: r.group_id for r in near_duplicates(documents(spark, texts)).collect()}
    assert [found[i] for i in range(len(texts))] == groups_by_brute_force(texts, 0.8)


def test_one_row_of_each_group_is_kept(spark):
    rows = near_duplicates(documents(spark, [prose(1), prose(1), prose(2), None, ""])).orderBy("doc_id").collect()
    assert [(r.group_id, r.kept) for r in rows] == [(0, True), (0, False), (2, True), (3, True), (3, False)]


def test_repeated_and_missing_ids(spark):
    docs = documents(spark, [prose(1), prose(2)])
    docs = docs.union(docs).union(docs.withColumn("doc_id", F.lit(None).cast("long")))
    rows = near_duplicates(docs).collect()
    assert sorted((r.group_id, r.doc_id is None) for r in rows) == [(0, False)] * 2 + [(0, True)] + [(1, False)] * 2 + [(1, True)]


def test_empty_table(spark):
    assert near_duplicates(documents(spark, [])).count() == 0


def test_samples_agree_as_often_as_weights_overlap():
    sampler, random_ = WeightedSampler(3000), np.random.default_rng(1)
    values = random_.choice(1 << 32, 200, replace=False).astype(np.uint32)
    one, two = random_.uniform(0.5, 3, (2, 200)).astype(np.float32)
    a, b = (sampler.sample(values, np.log(w), np.array([0]))[0] for w in (one, two))
    assert abs((a == b).mean() - np.minimum(one, two).sum() / np.maximum(one, two).sum()) < 0.03
    assert NearDuplicateConfig().similarity == 0.8


def test_components_of_long_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(0, 40)] + [(100, i) for i in range(101, 140)] + [(7, 7), (None, 3), (201, 200), (200, 201)]
    found = {r.node: r.root for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(1, 41)} | {i: 100 for i in range(101, 140)} | {201: 200}


def test_no_pair_is_lost_among_documents_with_one_template(spark):
    """Both texts of a pair differ too much from all others, with which they share most of their words."""
    template, texts = prose(1, 250), []
    for i in range(150):
        own = prose(1000 + i, 52)
        texts += [f"{template} {own}", f"{template} {edited(own, i, 2)}"]
    roots = groups_by_brute_force(texts, 0.8)
    assert len(set(roots)) == 150  # pairs are similar, and nothing else is
    found = {r.doc_id: r.group_id for r in near_duplicates(documents(spark, texts)).collect()}
    assert [found[i] for i in range(len(texts))] == roots


def test_members_that_cannot_be_similar_are_not_compared(spark):
    """All three weigh 100 and have a shingle in common; the first shares much less with their leader."""
    rows = [(0, i, True, False, shared, [5]) for i, shared in ((1, 30.0), (2, 70.0), (3, 75.0))]
    compared = spark.createDataFrame(rows, "leader long, id long, smallest boolean, similar boolean, shared double, rest array<long>")
    roots = spark.createDataFrame([], "node long, root long")
    sizes = spark.createDataFrame([(i, 100.0) for i in range(4)], "id long, size double")
    assert [{r.leader, r.id} for r in _still_apart(compared, roots, sizes, 0.8).collect()] == [{2, 3}]


def test_members_meet_once_however_many_shingles_they_share(spark, monkeypatch):
    rows = [(0, i, True, False, 70.0, [5, 6, 7, 8]) for i in (1, 2, 3)]
    compared = spark.createDataFrame(rows, "leader long, id long, smallest boolean, similar boolean, shared double, rest array<long>")
    sizes = spark.createDataFrame([(i, 100.0) for i in range(4)], "id long, size double")
    met, stored = {}, steps.stored
    monkeypatch.setattr(steps, "stored", lambda df, purpose: met.setdefault(purpose, stored(df, purpose)))
    pairs = _still_apart(compared, spark.createDataFrame([], "node long, root long"), sizes, 0.8)
    assert sorted(sorted((r.leader, r.id)) for r in pairs.collect()) == [[1, 2], [1, 3], [2, 3]]
    assert met["apart"].count() == 3


def test_shingles_that_are_frequent_in_the_group_are_left_out(spark):
    """Members need a weight of 2 in common; 1 to 3 share shingle 5 only, 4 and 5 also share 6 and 7."""
    own = {1: [5, 11], 2: [5, 12], 3: [5, 13], 4: [5, 6, 7], 5: [5, 6, 7]}
    rows = [(0, i, True, False, 70.0, 2.0, [(s, 1.0) for s in found]) for i, found in own.items()]
    compared = spark.createDataFrame(
        rows, "leader long, id long, smallest boolean, similar boolean, shared double, needed double, "
        "own array<struct<shingle: long, weight: float>>",
    )
    met = steps._meeting(compared, compared, spark.createDataFrame([], "node long, root long")).collect()
    assert {r.id: sorted(r.rest or []) for r in met} == {1: [], 2: [], 3: [], 4: [6, 7], 5: [6, 7]}
