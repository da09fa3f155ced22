import itertools
import random

import numpy as np
import pytest

from dealscope.llm.page_text import PageTextConfig, PageTextModel, extract_text, main_texts, marginals, read_forest, train
from tests.llm.rows import prose

ALL = PageTextModel(np.zeros(64), np.zeros((2, 2)))  # keeps every text


@pytest.mark.parametrize("page, text", [
    (None, ""), ("", ""), ("no markup", "no markup"), ("<p>a<p>b<div>c</p>d</div>e", "a\nb\nc\nd\ne"),
    ("<p>one <b>two</b>three\n\t<a href='x>y'>f&ouml;ur</a> &amp;lt; 5&#8364;&nbsp;x</p>", "one twothree föur &lt; 5€ x"),
    ("a<br>b<!-- <p>no</p> -->c<hr>d", "a bc\nd"), ("<script>var t='</p>';</script>x<style>p{}</style >y", "xy"),
    ("<title>t</title><body>1 < 2 <3 & 4</body>", "1 < 2 <3 & 4"), ("<p class=\"a\"\">x</p><p title='>'>y", "x\ny"),
    ("<ul><li>a<li>b<ul><li>c</ul><li>d</ul>", "a\nb\nc\nd"), ("<table><tr><td>a<p>b<td>c<tr><td>d</table>", "a\nb\nc\nd"),
    ("x<!-- never closed <p>y", "x"), ("x<script>never closed", "x"), ("x<p>y<a href='", "x\ny"), ("</div></p>x</b>", "x"),
    ("<P>UPPER<SCRIPT>no</Script>case</P>", "UPPERcase"), ("<div>" * 3000 + "deep" + "</div>" * 3000 + "<p>end", "deep\nend"),
])
def test_blocks_of_a_page(page, text):
    assert main_texts([page], ALL) == [text]


@pytest.mark.parametrize("page", ["<a" * 300_000, "<a x='" * 100_001, "<!--" * 200_000, "<script>" * 100_000, "= " * 300_000, "<p>" * 300_000])
def test_broken_pages_take_no_longer_than_others(page):
    assert len(main_texts([page + "x"], ALL)) == 1


def test_marginals_by_enumeration():
    pages = ["<div><p>a</p><p>b<ul><li>c</ul></div>d", None, "<nav><a>x</a></nav>", "y"]
    forest = read_forest(pages, 64)
    pick = np.random.default_rng(3)
    model = PageTextModel(pick.normal(size=64), pick.normal(size=(2, 2)) * 2)
    own = np.bincount(forest.feature_node, model.weights[forest.features], len(forest.parent))
    for first, end in zip(forest.first, forest.first[1:]):
        total, kept, both = 0.0, np.zeros(end - first), np.zeros((end - first, 2, 2))
        for labels in itertools.product((0, 1), repeat=end - first):
            score = sum(own[first + i] for i, y in enumerate(labels) if y)
            pairs = [(i, labels[forest.parent[first + i] - first], y) for i, y in enumerate(labels) if i]
            weight = np.exp(score + sum(model.pairs[above, y] for _, above, y in pairs))
            total += weight
            kept += weight * np.array(labels)
            for place in pairs:
                both[place] += weight
        if end > first:
            found, pairs = marginals(forest, model)
            assert np.allclose(found[first:end], kept / total)
            assert np.allclose(pairs[first:end], both / total)


def made_up_page(seed):
    """A page with a menu, an article with an advert in it, comments and a footer; and its main text."""
    pick = random.Random(seed)
    lines = [prose(seed * 100 + i, pick.randint(5, 60)) for i in range(pick.randint(1, 8))]
    links = "".join(f"<li><a href=/{i}>{prose(seed * 7 + i, 2)}</a>" for i in range(5))
    blocks = [f"<p>{line}</p>" for line in lines]
    blocks.insert(pick.randint(0, len(blocks)), f"<div class='ad-slot'><p>{prose(seed + 5000, 20)}</p></div>")
    comments = "".join(f"<div class=comment><p>{prose(seed + 9000 + i, 30)}</p></div>" for i in range(4))
    return (
        f"<title>t</title><nav class=menu><ul>{links}</ul></nav><div class='{pick.choice(['post', 'story'])}'>{''.join(blocks)}"
        f"</div><section id=comments>{comments}</section><footer>&copy; {prose(seed + 1, 12)}</footer>", "\n".join(lines),
    )


@pytest.fixture(scope="module")
def model(spark):
    return train(spark.createDataFrame([made_up_page(i) for i in range(150)] + [(None, "x"), ("", None)], "html string, text string"))


def test_main_text_of_unseen_pages(spark, model):
    pages = [made_up_page(i) for i in range(1000, 1100)]
    rows = [(i, None, page, "x", i) for i, (page, _) in enumerate(pages)]
    found = extract_text(spark.createDataFrame(rows, "page_id long, url string, html string, text string, features long"), model)
    right = [row.text == pages[row.page_id][1] for row in found.collect()]
    assert len(right) == 100 and sum(right) >= 97


def test_pages_without_text(spark, model):
    pages = spark.createDataFrame([(1, "u", None), (2, None, ""), (2, None, ""), (None, "u", "<p> </p>")], "page_id long, url string, html string")
    assert sorted((str(r.page_id), r.text) for r in extract_text(pages, model).collect()) == [("1", ""), ("2", ""), ("2", ""), ("None", "")]
    assert extract_text(pages.where("false"), model).count() == 0


def test_without_labelled_pages_all_text_is_kept(spark):
    untrained = train(spark.createDataFrame([], "html string, text string"), PageTextConfig(steps=3))
    assert main_texts(["<nav>a</nav><p>b"], untrained) == ["a\nb"]
