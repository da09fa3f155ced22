"""The daily feeds stored by day and page view.

Every join of the attribution jobs compares page views.  Stored in buckets of page
views, the feeds are joined where they lie, without a shuffle, and a day's load
opens only that day's files.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealscope.sources.catalog import Sources, read_source
from dealscope.sources.schemas import DAY_COLUMNS, SCHEMAS
from dealscope.sources.tables import stored_bytes

#: The page view that each feed's rows belong to.
PAGE_COLUMNS = {
    "clickstream": "page_view_id",
    "page_views": "page_view_id",
    "page_views_archive": "page_view_id",
    "widget_contents": "page_id",
    "deal_views": "parent_page_view_id",
}
BUCKET_BYTES = 1 << 30


def buckets_for(size: int) -> int:
    """A power of two that keeps a bucket of ``size`` bytes of rows at about a gigabyte."""
    return 1 << (max(size - 1, 0) // BUCKET_BYTES).bit_length()


def store_feed(feed: DataFrame, table: str, path: str, day: str, page: str, buckets: int) -> DataFrame:
    """Store ``feed`` whole at ``path`` as the catalog table ``table``, replacing it if it exists.

    The table has a partition for each day, NULL included, and in it a file for each
    bucket of page views.  A day's rows of a bucket are written by one task, so a
    popular day or the rows without a page view spread over many.
    """
    bucket = F.pmod(F.hash(page), F.lit(buckets))  # as Spark numbers the buckets
    (
        feed.repartition(F.col(day), bucket).write.mode("overwrite").format("parquet")
        .partitionBy(day).bucketBy(buckets, page).sortBy(page).option("path", path).saveAsTable(table)
    )
    return feed.sparkSession.table(table).select(*feed.columns)


def store_sources(spark: SparkSession, folder: str, target: str, prefix: str, buckets: int | None = None) -> dict[str, DataFrame]:
    """Store the five daily feeds of ``folder`` as the tables ``<prefix><name>`` under ``target``.

    All get the same number of ``buckets``, by default enough for the largest feed.
    A feed is refused, and none is stored, if one of its files lacks a declared column
    or has it with another type.
    """
    paths = {name: f"{folder}/{name}.parquet" for name in DAY_COLUMNS}
    feeds = {name: read_source(spark, name, path) for name, path in paths.items()}
    buckets = buckets or buckets_for(max(stored_bytes(spark, path) for path in paths.values()))

    def store(name: str) -> DataFrame:
        return store_feed(feeds[name], prefix + name, f"{target}/{name}", DAY_COLUMNS[name], PAGE_COLUMNS[name], buckets)

    with ThreadPoolExecutor(len(feeds)) as pool:
        return dict(zip(feeds, pool.map(store, feeds)))


def stored_sources(spark: SparkSession, folder: str, prefix: str) -> Sources:
    """Sources whose feeds are the stored tables, and whose lookup tables are read from ``folder``."""
    frames = {name: spark.table(prefix + name).select(*SCHEMAS[name].fieldNames()) for name in DAY_COLUMNS}
    rest = {name: read_source(spark, name, f"{folder}/{name}.parquet") for name in SCHEMAS if name not in frames}
    return Sources(**frames, **rest)


def rows_by_day(feeds: dict[str, DataFrame]) -> DataFrame:
    """Rows and distinct page views of each feed and day."""
    counted = [
        feed.groupBy(F.col(DAY_COLUMNS[name]).alias("event_day")).agg(
            F.count("*").alias("rows"), F.count_distinct(PAGE_COLUMNS[name]).alias("page_views")
        ).select(F.lit(name).alias("table_name"), "event_day", "rows", "page_views")
        for name, feed in feeds.items()
    ]
    whole = counted[0]
    for part in counted[1:]:
        whole = whole.unionAll(part)
    return whole
