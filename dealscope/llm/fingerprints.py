"""Merkle trees over the sections and paragraphs of documents.

A paragraph is a line, a section ends with a blank line, and each node's hash is
that of its children's hashes.  Equal roots mean equal texts; from the root down,
branches that differ lead to the edited paragraphs.  Short marks of the clauses of
each paragraph tell how alike two documents are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Clauses end with a mark of punctuation or after 48 characters.
CLAUSE = r"[^.,;:!?\n]{1,48}[.,;:!?\n]*|[.,;:!?\n]+"


def _text(text: Column) -> Column:
    return F.coalesce(text.cast("string"), F.lit(""))


def tree(text: Column) -> Column:
    """The tree as struct<root, sections: array<struct<hash, paragraphs: array<string>>>>.

    Splitting keeps every character, so texts that differ in white space differ in
    their roots.  NULL is an empty text.
    """
    parts = lambda whole, end: F.filter(F.split(whole, f"(?<={end})"), lambda part: part != "")
    sections = F.transform(parts(_text(text), r"\n\n"), lambda s: _section(
        F.transform(parts(s, r"\n"), lambda p: F.sha2(p, 256))
    ))
    return F.transform(F.array(sections), lambda s: F.struct(
        F.sha2(F.array_join(F.transform(s, lambda x: x["hash"]), ""), 256).alias("root"), s.alias("sections")
    ))[0]


def _section(paragraphs: Column) -> Column:
    return F.transform(F.array(paragraphs), lambda p: F.struct(
        F.sha2(F.array_join(p, ""), 256).alias("hash"), p.alias("paragraphs")
    ))[0]


def marks(text: Column) -> Column:
    """Eight hexadecimal digits for each clause, in order."""
    return F.transform(F.regexp_extract_all(_text(text), F.lit(CLAUSE), F.lit(0)), lambda c: F.substring(F.md5(c), 1, 8))


def fingerprint(text: Column) -> Column:
    """The tree's root, a colon and the marks, as one string that is equal for equal texts alone."""
    return F.concat(tree(text)["root"], F.lit(":"), F.array_join(marks(text), " "))


def likeness(one: Column, other: Column) -> Column:
    """How much two fingerprints share, 0 to 1: twice the marks in common over the marks of both.

    Repeated marks count once.  Equal fingerprints have 1, NULL ones nothing in common.
    """
    a, b = (F.array_distinct(F.split(F.substring_index(x, ":", -1), " ")) for x in (one, other))
    shared = 2 * F.size(F.array_intersect(a, b)) / (F.size(a) + F.size(b))
    return F.when(one == other, 1.0).when(one.isNull() | other.isNull(), 0.0).otherwise(shared)


def edited_paragraphs(old: Column, new: Column) -> Column:
    """Paragraphs that differ between two trees, as array<struct<section, paragraph>> counted from 0.

    Sections with equal hashes are passed over.  Places are those of the longer tree.
    """
    def paragraphs(section: Column, which: Column) -> Column:
        before, after = (F.coalesce(F.get(t["sections"], section)["paragraphs"], F.array().cast("array<string>")) for t in (old, new))
        places = F.sequence(F.lit(0), F.greatest(F.size(before), F.size(after)) - 1)
        return F.transform(
            F.filter(places, lambda i: ~F.get(before, i).eqNullSafe(F.get(after, i))),
            lambda i: F.struct(section.alias("section"), i.alias("paragraph")),
        )

    places = F.sequence(F.lit(0), F.greatest(F.size(old["sections"]), F.size(new["sections"])) - 1)
    changed = F.filter(
        places, lambda i: ~F.get(old["sections"], i)["hash"].eqNullSafe(F.get(new["sections"], i)["hash"])
    )
    return F.flatten(F.transform(changed, lambda i: paragraphs(i, i)))


def with_fingerprints(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with their ``fingerprint``, computed in the scan without a shuffle."""
    return docs.withColumn("fingerprint", fingerprint(F.col(text)))
