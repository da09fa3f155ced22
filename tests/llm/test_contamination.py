import random

import numpy as np

from dealscope.llm.contamination import ContaminationConfig, banded_alignment, find_passages, normalized
from tests.llm.rows import documents, prose


def benchmark(spark, texts):
    return spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "item_id long, text string, doc_id string")


def distance(passage, text):
    """Least edits between the passage and any piece of the text, over the whole table."""
    row = [0] * (len(text) + 1)
    for i, a in enumerate(passage, 1):
        new = [i]
        for j, b in enumerate(text, 1):
            new.append(min(row[j - 1] + (a != b), row[j] + 1, new[-1] + 1))
        row = new
    return min(row)


def edited(text, edits, seed):
    """The text with single letters dropped, added and changed."""
    pick, out = random.Random(seed), list(text)
    for i in sorted(pick.sample(range(1, len(out) - 1), edits), reverse=True):
        out[i : i + 1] = pick.choice([[], [out[i], "q"], ["q"]])
    return "".join(out)


def test_finds_edited_passages_as_brute_force_does(spark):
    items = [prose(50 + i, 40) for i in range(6)]
    texts = [f"{prose(i, 60)} {edited(items[i % 6], i // 2, i)} {prose(100 + i, 60)}" for i in range(40)]
    texts += [prose(200 + i, 100) for i in range(10)]
    found = {(r.doc_id, r.item_id): r for r in find_passages(documents(spark, texts), benchmark(spark, items)).collect()}
    small = lambda t: "".join(map(chr, normalized(t)[0])).strip()
    for d, text in enumerate(texts):
        for i, item in enumerate(items):
            least = distance(small(item), small(text))
            assert ((d, i) in found) == (least <= int(0.05 * len(small(item)))), (d, i, least)
            if (d, i) in found:
                row = found[d, i]
                assert row.edits == least and distance(small(item), small(text[row.start : row.end])) == least


def test_case_signs_and_spaces_do_not_matter(spark):
    item = prose(1, 30)
    text = "Före 🙂 " + item.upper().replace(" ", " -- \n") + " after"
    row = find_passages(documents(spark, [text]), benchmark(spark, [item])).first()
    assert row.edits == 0 and normalized(text[row.start : row.end])[0].tolist() == normalized(item.strip(".,"))[0].tolist()


def test_odd_rows(spark):
    item = prose(1, 30)
    items = benchmark(spark, [None, "", "short", item, item])
    docs = documents(spark, [None, "", "short", item, item[: len(item) // 2], f"{item} x {prose(9)} {item}"])
    config = ContaminationConfig(block_chars=10)  # several blocks
    rows = sorted((r.doc_id, r.item_id) for r in find_passages(docs, items, config).collect())
    assert rows == [(3, 3), (3, 4), (5, 3), (5, 3), (5, 4), (5, 4)]
    assert find_passages(documents(spark, []), items).count() == 0
    assert find_passages(docs, benchmark(spark, [])).count() == 0


def test_alignment_within_the_band():
    codes = lambda s: np.array([ord(c) for c in s], np.uint32)
    assert banded_alignment(codes("abcd"), codes("xxabcdxx"), 0, 4) == (0, 6)
    assert banded_alignment(codes("abcd"), codes("xxabdxx"), 0, 4)[0] == 1
    assert banded_alignment(codes("abcd"), codes("xxabcdxx"), 3, 4)[0] > 0
