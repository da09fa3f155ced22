"""Checks of the campaign report against its sources: complete feeds, lost orders, later corrections."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dealscope.config import ReportConfig
from dealscope.functions.expressions import MICROS_PER_HOUR, utc_day_start_micros
from dealscope.operators.attribution import credited_impressions, route_page_views, scan_days, seen_impressions
from dealscope.operators.metrics import deal_category_lookup
from dealscope.sources.catalog import Sources
from dealscope.sources.schemas import DAY_COLUMNS, FEEDS, MONEY_COLUMNS, SUMMED_MONEY

#: What became of an order, from the least to the most that is known of it.
ORDER_STATUSES = (
    "untracked", "out of range", "no impression", "no category", "search anomaly", "no campaign", "reported",
)


def feed_completeness(sources: Sources, config: ReportConfig, weeks: int = 4) -> DataFrame:
    """Rows of each daily feed on each day of the range, against the same weekday of the ``weeks`` before.

    A day is complete if it has rows, and at least half of the median of those
    weekdays.  Days without rows are listed too.  Rows are counted per day before
    anything else, so the rest handles one row for each feed and day.
    """
    first = config.start - dt.timedelta(weeks=weeks)
    feeds = {name: getattr(sources, name).select(F.col(DAY_COLUMNS[name]).alias("event_day")) for name in FEEDS}
    pages = route_page_views(sources.page_views, sources.page_views_archive, config.with_range(first, config.end))
    feeds["page_views"] = pages.select(F.col("event_date").alias("event_day"))
    days = F.explode(F.sequence(F.lit(first), F.lit(config.end))).alias("event_day")
    listed = None
    for name, feed in feeds.items():
        counts = scan_days(feed, "event_day", first, config.end).groupBy("event_day").agg(F.count("*").alias("rows"))
        part = feed.sparkSession.range(1).select(days).join(counts, "event_day", "left").select(
            F.lit(name).alias("table_name"), "event_day", F.coalesce("rows", F.lit(0)).alias("rows")
        )
        listed = part if listed is None else listed.unionAll(part)
    by_day = Window.partitionBy("table_name").orderBy("event_day")
    before = F.array_sort(F.array(*(F.lag("rows", 7 * week).over(by_day) for week in range(1, weeks + 1))))
    expected = (before[(weeks - 1) // 2] + before[weeks // 2]) / 2
    return (
        listed.withColumn("expected_rows", expected).where(F.col("event_day") >= F.lit(config.start))
        .withColumn("complete", (F.col("rows") > 0) & (F.col("rows") >= F.col("expected_rows") / 2))
    )


def judged_credits(sources: Sources, config: ReportConfig) -> DataFrame:
    """Every credit of an order to an impression, with the ``rank`` of its status and whether it is ``reported``."""
    rank = {status: F.lit(i) for i, status in enumerate(ORDER_STATUSES)}
    anomaly = F.coalesce((F.col("browse_header") == config.search_header) & F.col("page_campaign").isNotNull(), F.lit(False))
    categories = (
        deal_category_lookup(sources.deals, sources.deal_attributes).select(F.col("permalink").alias("content_name"), "category")
        .distinct().groupBy("content_name").agg(F.count("*").alias("categories"))
    )
    campaigned = (
        seen_impressions(sources, config).where(~anomaly & (F.col("page_campaign") != config.label))
        .select("log_date", "content_name").distinct().withColumn("campaigned", F.lit(True))
    )
    credits = (
        credited_impressions(sources, config).where("order_id IS NOT NULL")
        .join(categories, "content_name", "left").join(campaigned, ["log_date", "content_name"], "left")
    )
    reported = ~anomaly & F.col("campaigned") & F.col("categories").isNotNull()
    credited = (
        F.when(F.col("categories").isNull(), rank["no category"]).when(anomaly, rank["search anomaly"])
        .when(F.col("campaigned"), rank["reported"]).otherwise(rank["no campaign"])
    )
    return credits.withColumn("rank", credited).withColumn("reported", F.coalesce(reported, F.lit(False)))


def order_money_ledger(sources: Sources, config: ReportConfig) -> DataFrame:
    """Each reported order's money, counted once and divided among the campaigns credited with it.

    The parts of an order are equal to the cent and add up to its money; the first
    ones by day, deal and campaign get the cents that are left over.
    """
    keys = ("log_date", "content_name", "page_campaign")
    shares = (
        judged_credits(sources, config).where("reported").fillna(config.label, ["page_campaign"])
        .select("order_id", *keys).distinct()
    )
    money = sources.order_financials.distinct().groupBy("order_id").agg(*(F.sum(m).alias(m) for m in MONEY_COLUMNS))
    order = Window.partitionBy("order_id")
    placed = (
        shares.withColumn("_parts", F.count("*").over(order)).withColumn("_place", F.row_number().over(order.orderBy(*keys)))
        .join(money, "order_id", "left")
    )

    def part(column: str) -> Column:
        cents = (F.col(column) * 100).cast("long")
        left_over = F.pmod(cents, F.col("_parts"))
        share = F.call_function("div", cents - left_over, F.col("_parts")) + (F.col("_place") <= left_over).cast("long")
        return (share.cast("decimal(38,0)") / F.lit(100).cast("decimal(3,0)")).cast(SUMMED_MONEY).alias(column)

    return placed.select("order_id", *keys, *(part(m) for m in MONEY_COLUMNS))


def order_reconciliation(sources: Sources, config: ReportConfig) -> DataFrame:
    """Every order with how far it got on its way into the campaign report, and its money.

    ``gb`` is the order's own gross bookings and ``reported_gb`` what the report
    credits, which counts an order once for each campaign and category that shares
    it.  Each source adds what it knows of an order, and one aggregation by order
    keeps the furthest status and the sums.
    """
    def known(rows: DataFrame, status, gb=None, reported_gb=None) -> DataFrame:
        money = [(F.lit(None) if c is None else c).cast(SUMMED_MONEY) for c in (gb, reported_gb)]
        return rows.where("order_id IS NOT NULL").select(
            "order_id", status.alias("status"), money[0].alias("gb"), money[1].alias("reported_gb")
        )

    rank = {status: F.lit(i) for i, status in enumerate(ORDER_STATUSES)}
    credits = judged_credits(sources, config)
    in_range = F.col("event_date").between(F.lit(config.start), F.lit(config.end))
    viewed = F.when(in_range, rank["no impression"]).otherwise(rank["out of range"])
    every = (
        known(sources.order_financials.distinct(), rank["untracked"], gb=F.col("gb"))
        .unionAll(known(sources.deal_views, viewed))
        .unionAll(known(credits, F.col("rank"), reported_gb=F.when(F.col("reported"), F.col("gb") * F.col("categories"))))
    )
    names = F.array(*(F.lit(s) for s in ORDER_STATUSES))
    return every.groupBy("order_id").agg(
        F.get(names, F.max("status")).alias("status"),
        *(F.sum(c).cast(SUMMED_MONEY).alias(c) for c in ("gb", "reported_gb")),
    )


def as_first_published(sources: Sources, close_hours: float = 30.0) -> Sources:
    """The sources without feed rows that came later than ``close_hours`` after their day's UTC midnight."""
    def closed(name: str) -> DataFrame:
        close = utc_day_start_micros(DAY_COLUMNS[name]) + F.lit(int(close_hours * MICROS_PER_HOUR))
        return getattr(sources, name).where(F.unix_micros("loaded_at") <= close)

    return sources.replace(**{name: closed(name) for name in FEEDS})


def restatements(first: DataFrame, current: DataFrame) -> DataFrame:
    """Campaigns of a deal-day whose figures differ between two versions of the campaign report.

    A campaign missing from a version has no impressions, no orders and NULL money there.
    """
    sums = ("impressions", "orders", "gb")
    keys = ("log_date", "content_name", "page_campaign")
    both = None
    for version, report in (("first", first), ("current", current)):
        part = report.select(*keys, *(F.col(f"in_campaign_{m}").alias(m) for m in sums), F.lit(version).alias("version"))
        both = part if both is None else both.unionAll(part)

    def total(version: str, measure: str):
        value = F.sum(F.when(F.col("version") == version, F.col(measure)))
        value = value.cast(SUMMED_MONEY) if measure == "gb" else F.coalesce(value, F.lit(0))
        return value.alias(f"{version}_{measure}")

    totals = both.groupBy(*keys).agg(*(total(version, m) for m in sums for version in ("first", "current")))
    same = [F.col(f"first_{m}").eqNullSafe(F.col(f"current_{m}")) for m in sums]
    return totals.where(~(same[0] & same[1] & same[2]))
