import re

import pytest
from pyspark.sql import functions as F

from dealscope.llm.pseudonyms import CENTURY, permuted, permuted_letters, pseudonymize
from tests.llm.rows import documents

# All personal values here are made up for the tests.
VALUES = {
    "ann.b-42@mail8.example.com": r"[a-z]{3}\.[a-z]-\d\d@mail8\.example\.com",
    "1987-03-05": r"(19|20)\d\d-[01]\d-[0-3]\d",
    "05.03.1987": r"[0-3]\d\.[01]\d\.(19|20)\d\d",
    "42.144.35.254": r"\d{1,3}(\.\d{1,3}){3}",
    "123-45-6789": r"\d{3}-\d\d-\d{4}",
    "+1 (555) 123-4567": r"\+1 \(\d{3}\) \d{3}-\d{4}",
    "4111 1111 1111 1111": r"\d{4} \d{4} \d{4} \d{4}",
    "4111111111111111": r"\d{16}",
}


def luhn(number):
    digits = [int(c) for c in reversed(re.sub(r"\D", "", number))]
    return sum(d if i % 2 == 0 else d * 2 - 9 * (d > 4) for i, d in enumerate(digits)) % 10 == 0


def replaced(spark, texts, key="k"):
    docs = documents(spark, texts)
    out = pseudonymize(docs, key)
    assert out.columns == docs.columns
    return [r.text for r in out.orderBy("doc_id").collect()]


def test_values_keep_their_format_and_stay_linked(spark):
    texts = [f"See {v}, or {v}." for v in VALUES] + [f"({v})" for v in VALUES]
    out = replaced(spark, texts)
    for i, (value, shape) in enumerate(VALUES.items()):
        one, two = re.fullmatch(r"See (.*), or (.*)\.", out[i]).groups()
        assert one == two != value and re.fullmatch(shape, one) and out[i + len(VALUES)] == f"({one})"
    cards = [out[i][4:].split(",")[0] for i in (6, 7)]
    assert cards[0].replace(" ", "") == cards[1] and luhn(cards[1])
    day = out[1][4:14].split("-")
    assert out[2][4:14].split(".") == day[::-1]
    assert replaced(spark, texts, "another")[0] != out[0]


def test_cards_beside_other_numbers(spark):
    card, spaced, long = "4111111111111111", "4111 1111 1111 1111", "6304 1000 0000 0000 000"
    long = next(long[:-1] + d for d in "0123456789" if luhn(long[:-1] + d))
    around = [
        ("", card, " 12/27"), ("", spaced, " 12/27"), ("", spaced, " 123"), ("", spaced, " 2027"), ("no. 12 ", card, ""),
        ("no. 12 ", spaced, " 123."), ("no. 1234 ", spaced, ""), ("94107 ", spaced, " 94107"), ("1 2 3 ", card, " 12/27 123"),
        ("", "3782 822463 10005", " 1234"), ("", long, ""), ("", long, " 12/27"),
    ]
    out = replaced(spark, [a + b + c for a, b, c in around])
    for (a, b, c), text in zip(around, out):
        new = text[len(a) : len(text) - len(c)]
        assert text == a + new + c and new != b and luhn(new) and re.sub(r"\d", "0", new) == re.sub(r"\d", "0", b)
    assert out[0][:16] == out[4][-16:] == out[1][:19].replace(" ", "")
    texts = [f"{spaced} {v}" for v in [*VALUES, "5500 0000 0000 0004"]]
    for text, new in zip(texts, replaced(spark, texts)):
        assert new[:19] == out[1][:19] and new[20:] != text[20:]


def test_what_is_not_valid_stays(spark):
    texts = [
        "4111111111111112 and 000-12-3456", "999.1.1.1 and 1.2.3.4.5", "1987-13-45", "plain é 🙂", "", None, "x@y", "12345678",
        "a" * 50_000 + "1" * 5_000,
    ]
    assert replaced(spark, texts) == texts
    assert pseudonymize(documents(spark, []), "k").count() == 0


@pytest.mark.parametrize("sizes", [CENTURY, (10, 10), (1, 7)])
def test_numbers_are_permuted(spark, sizes):
    n = sizes[0] * sizes[1]
    low, high, distinct = spark.range(n).select(permuted(F.col("id"), sizes, "k", "x").alias("p")).agg(
        F.min("p"), F.max("p"), F.countDistinct("p")
    ).first()
    assert (low, high, distinct) == (0, n - 1, n)


def test_letters_are_permuted(spark):
    names = spark.range(2600).select(F.concat(F.char(97 + F.col("id") % 26), F.lpad((F.col("id") / 26).cast("int").cast("string"), 2, "0")).alias("v"))
    out = names.select(permuted_letters(F.col("v"), "k", "x").alias("p"))
    assert out.distinct().count() == 2600 and out.where(~F.col("p").rlike("^[a-z][0-9]{2}$")).count() == 0
