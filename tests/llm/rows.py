"""Made-up rows that the tests of the corpus operators share."""

import random

DOC = "doc_id long, text string, lang string, ids string, score string"


def prose(seed: int, words: int = 120) -> str:
    """Invented words, the same for the same seed."""
    pick = random.Random(seed)
    word = lambda: "".join(pick.choice("bcdfglmnprst") + pick.choice("aeiou") for _ in range(pick.randint(1, 4)))
    return " ".join(word() + pick.choice(["", "", "", "", ",", "."]) for _ in range(words))


def documents(spark, texts, first=0):
    """Documents with extra columns whose names operators use themselves."""
    rows = [(first + i, text, "en", "x", None) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, DOC).repartition(3)
