"""What each text filter removes, in every order in which the filters can be applied.

Filters overlap: a document that one removes may fail others too, so what a filter
seems to cost depends on its place.  Documents are counted once, by the set of
filters that they fail; all orders are then worked out from these few counts.
"""

from __future__ import annotations

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dealscope.llm.storage import read_table, stored

#: Bytes that continue a UTF-8 character.
_CONTINUING = bytes(range(0x80, 0xC0))
_CAPITALS = bytes(range(ord("A"), ord("Z") + 1))


@dataclass(frozen=True)
class TextFilters:
    """What documents fail: A, fewer than ``least_words`` words; B, too few different words;
    C, too many capital letters; D, any of ``signs``; E, the text of a document with a smaller doc_id.

    Words are divided by ASCII white space.
    """

    least_words: int = 50
    distinct_percent: int = 65
    capitals_percent: int = 5
    signs: str = "#$%&*|"

    def failed(self, text: bytes) -> int:
        """The filters A to D that a UTF-8 text fails, as bits 1, 2, 4 and 8."""
        words = text.split()
        characters = len(text.translate(None, _CONTINUING))
        capitals = len(text) - len(text.translate(None, _CAPITALS))
        signs = len(text) - len(text.translate(None, self.signs.encode("ascii")))
        return (
            (len(words) < self.least_words)
            | (100 * len(set(words)) < self.distinct_percent * len(words)) << 1
            | (100 * capitals > self.capitals_percent * characters) << 2
            | (signs > 0) << 3
        )


#: Each level adds an unused filter to every order so far and tells, for each set of failed
#: filters, what becomes of its documents at this step.  Its rows don't depend on the documents:
#: there are at most 326 beginnings of orders and 32 sets.
STEPS_SQL = """
WITH RECURSIVE filters AS (
  SELECT * FROM VALUES ('A', 1), ('B', 2), ('C', 4), ('D', 8), ('E', 16) AS f(filter, bit)
),
steps(beginning, step, filter, applied, failed, kept, removed, redundant, unique_fails) AS (
  SELECT '', 0, '', 0, failed, 1, 0, 0, 0 FROM (SELECT DISTINCT failed FROM {cells})
  UNION ALL
  SELECT concat(s.beginning, f.filter), s.step + 1, f.filter, s.applied | f.bit, s.failed,
         CAST(s.failed & (s.applied | f.bit) = 0 AS INT),
         CAST(s.failed & f.bit <> 0 AND s.failed & s.applied = 0 AS INT),
         CAST(s.failed & f.bit <> 0 AND s.failed & s.applied <> 0 AS INT),
         CAST(s.failed = f.bit AS INT)
  FROM steps s JOIN filters f ON s.applied & f.bit = 0
)
SELECT * FROM steps WHERE step > 0
"""


def failure_counts(docs: DataFrame, labels: DataFrame, filters: TextFilters = TextFilters()) -> DataFrame:
    """Documents by (part, failed), with ``n``, ``good`` and ``toxic``: all, labelled quality 1, labelled toxic 1.

    ``part`` is the document's source, '' for NULL; a NULL text is empty.  Equal
    texts are first counted together, so even very many copies of one make few rows;
    all but the one with the least doc_id fail E.  A NULL doc_id comes after all others.
    Several labels of a document count as one that has the highest of each.
    """
    @F.arrow_udf("int")
    def failed(texts: pa.Array) -> pa.Array:
        return pa.array([filters.failed(text.as_buffer().to_pybytes()) for text in texts], pa.int32())

    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    known = labels.groupBy("doc_id").agg(
        F.max(F.coalesce(F.col("quality") == 1, F.lit(False))).alias("good"),
        F.max(F.coalesce(F.col("toxic") == 1, F.lit(False))).alias("toxic"),
    )
    same = ["digest", "part", "failed", "good", "toxic"]
    groups = (
        docs.select(
            "doc_id", F.coalesce(F.col("source").cast("string"), F.lit("")).alias("part"),
            F.unhex(F.sha2(text, 256)).alias("digest"), failed(text.cast("binary")).alias("failed"),
        )
        .join(known, "doc_id", "left").fillna(False, ["good", "toxic"])
        .groupBy(*same).agg(F.count("*").alias("n"), F.min("doc_id").alias("least"))
    )
    first = F.row_number().over(Window.partitionBy("digest").orderBy(F.asc_nulls_last("least"))) == 1
    split = F.inline(F.array(
        F.struct(F.col("failed"), F.col("original").alias("n")),
        F.struct(F.col("failed").bitwiseOR(F.lit(16)).alias("failed"), (F.col("n") - F.col("original")).alias("n")),
    ))
    total = lambda mark: F.sum(F.when(F.col(mark), F.col("n")).otherwise(0)).alias(mark)
    return groups.withColumn("original", first.cast("long")).select("part", "good", "toxic", split).where("n > 0").groupBy(
        "part", "failed"
    ).agg(F.sum("n").alias("n"), total("good"), total("toxic"))


def filter_interactions(docs: DataFrame, labels: DataFrame, filters: TextFilters = TextFilters()) -> DataFrame:
    """For each source, order of the five filters and step: what the step's filter does to the documents.

    ``kept`` documents are left after the step and ``removed`` ones go there;
    ``redundant`` ones fail the filter but went earlier, and ``unique_fails`` fail no
    other.  ``good_lost`` and ``toxic_lost`` are removed documents so labelled.
    ``shapley`` adds up what the filter removes over all orders.  Without documents there are no rows.
    """
    spark = docs.sparkSession
    cells = stored(failure_counts(docs, labels, filters), "failed-filters")
    steps = stored(spark.sql(STEPS_SQL, cells=cells), "filter-steps")

    def documents(what: str, which: str = "n") -> Column:
        return F.sum(F.col(what) * F.col(which))

    metrics = steps.join(cells, "failed").groupBy("part", "beginning", "filter").agg(
        *(documents(what).alias(what) for what in ("kept", "removed", "redundant", "unique_fails")),
        documents("removed", "good").alias("good_lost"), documents("removed", "toxic").alias("toxic_lost"),
    )
    orders = steps.where("step = 5").select(F.col("beginning").alias("filter_order")).distinct()
    places = orders.select("filter_order", F.explode(F.sequence(F.lit(1), F.lit(5))).alias("step")).withColumn(
        "beginning", F.expr("left(filter_order, step)")
    )
    everywhere = Window.partitionBy("part", "filter")
    return metrics.join(places, "beginning").select(
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost",
        F.sum("removed").over(everywhere).alias("shapley"),
    )


def document_filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """How the five filters interact on all documents, by source."""
    return filter_interactions(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


FILTER_INTERACTIONS_SQL = r"""
WITH RECURSIVE texts AS (
  SELECT doc_id, coalesce(source, '') AS part, coalesce(text, '') AS text FROM documents
),
sized AS (
  SELECT *, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words,
         min(doc_id) OVER (PARTITION BY text) AS first_id
  FROM texts
),
marked AS (
  SELECT part, doc_id, [
    len(words) < 50,
    100 * len(list_distinct(words)) < 65 * len(words),
    100 * length(regexp_replace(text, '[^A-Z]', '', 'g')) > 5 * length(text),
    regexp_matches(text, '[#$%&*|]'),
    doc_id > first_id
  ] AS fails FROM sized
),
judged AS (
  SELECT m.part, m.fails, coalesce(l.quality = 1, false) AS good, coalesce(l.toxic = 1, false) AS toxic
  FROM marked m LEFT JOIN labels l USING (doc_id)
),
orders(filter_order) AS (
  SELECT '' UNION ALL
  SELECT filter_order || letter FROM orders, (SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS letter)
  WHERE NOT contains(filter_order, letter)
),
places AS (
  SELECT filter_order, step::INT AS step, ascii(filter_order[step]) - 64 AS this,
         [ascii(c) - 64 FOR c IN string_split(filter_order[1:step - 1], '') IF c <> ''] AS before
  FROM orders, range(1, 6) AS r(step) WHERE length(filter_order) = 5
),
cells AS (
  SELECT part, fails, count(*) AS n, count_if(good) AS good, count_if(toxic) AS toxic FROM judged GROUP BY ALL
),
outcomes AS (
  SELECT c.*, p.filter_order, p.step, p.this, fails[this] AS failing,
         len([i FOR i IN before IF fails[i]]) > 0 AS gone, len([f FOR f IN fails IF f]) AS failures
  FROM cells c, places p
),
counted AS (
  SELECT part, filter_order, step, this,
         sum(if(NOT gone AND NOT failing, n, 0)) AS kept,
         sum(if(NOT gone AND failing, n, 0)) AS removed,
         sum(if(gone AND failing, n, 0)) AS redundant,
         sum(if(failing AND failures = 1, n, 0)) AS unique_fails,
         sum(if(NOT gone AND failing, good, 0)) AS good_lost,
         sum(if(NOT gone AND failing, toxic, 0)) AS toxic_lost
  FROM outcomes GROUP BY ALL
)
SELECT part, filter_order, step, kept::BIGINT AS kept, removed::BIGINT AS removed, redundant::BIGINT AS redundant,
       unique_fails::BIGINT AS unique_fails, good_lost::BIGINT AS good_lost, toxic_lost::BIGINT AS toxic_lost,
       (sum(removed) OVER (PARTITION BY part, this))::BIGINT AS shapley
FROM counted
"""
