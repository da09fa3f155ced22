"""From raw traffic to impression details: bot removal, page context and same-day order credit.

Attribution is same-day: a click, the page view, the deal shown on it and the
deal page opened from it must share one date, so every join compares the day
next to the page id.  That keeps days independent (a range load is the union
of its day loads), and the page id spreads a hot deal across the cluster.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dealscope.config import ReportConfig
from dealscope.functions.expressions import in_range
from dealscope.operators.dedupe import dedupe
from dealscope.sources.catalog import Sources

CLICK_COLUMNS = ("page_view_id", "page_campaign", "event_date")
PAGE_COLUMNS = ("page_view_id", "page_type_name", "browse_header", "event_date")
CONTEXT_COLUMNS = ("page_view_id", "page_type_name", "browse_header", "page_campaign", "event_date")
ORDER_VIEW_COLUMNS = ("parent_page_view_id", "order_id", "deal_key", "event_date")
FINANCIAL_COLUMNS = ("gb", "gr", "nob", "nor", "units_sold")
DETAIL_COLUMNS = (
    "log_date",
    "content_name",
    "page_id",
    "page_type_name",
    "browse_header",
    "page_campaign",
    "order_id",
    "gb",
    "gr",
    "nob",
    "nor",
    "units_sold",
)


def scan_days(df: DataFrame, day_col: str, start: dt.date, end: dt.date) -> DataFrame:
    """Rows of a dated fact table whose day lies in ``[start, end]``; prunes day partitions."""
    return df.where(in_range(day_col, start, end))


def spread(df: DataFrame, tasks: int | None, *keys: str) -> DataFrame:
    """Shuffle ``df`` by ``keys`` into that many ``tasks``, if the session has fewer for a shuffle.

    Joins and aggregations by ``keys`` follow it, so the memory of one task stays the same
    as the tables grow.
    """
    if (tasks or 0) <= int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        return df
    return df.repartition(tasks, *keys)


def human_clickstream(clicks: DataFrame, config: ReportConfig, distinct: bool = True) -> DataFrame:
    """Campaign values of page views from human traffic.

    Only rows flagged ``bot_ind = 0`` count; a bot or unflagged row drops just
    itself, so a page view with a human and a bot row keeps its human
    campaigns.  A NULL campaign is a value.
    """
    df = scan_days(clicks.where(F.col("bot_ind") == 0), "event_date", config.start, config.end)
    df = df.select(*CLICK_COLUMNS)
    return df.distinct() if distinct else df


def route_page_views(current: DataFrame, archive: DataFrame, config: ReportConfig) -> DataFrame:
    """Page views of the range, each day read from its own era's table.

    Days from the cutover on come from the current table and earlier days from
    the archive; stray rows of the other era's days are ignored.  Repeats are kept.
    A table without days in the range isn't read.
    """
    before = config.cutover - dt.timedelta(days=1)
    eras = [(archive, config.start, min(config.end, before)), (current, max(config.start, config.cutover), config.end)]
    parts = [pages.where(in_range("event_date", start, end)) for pages, start, end in eras if start <= end]
    return reduce(DataFrame.unionByName, (part.select(*PAGE_COLUMNS) for part in parts))


def same_page_and_day(page: str, day: str) -> Column:
    """Join condition: ``page`` is the other side's ``_page`` and ``day`` its ``_day``.

    The page alone is the join key, and the day is compared as a range: Spark would
    make an equality a second key.  With one key throughout, rows shuffled by page for
    one join stay in place for the next, and tables stored by page need no shuffle at all.
    """
    return (F.col(page) == F.col("_page")) & F.col(day).between(F.col("_day"), F.col("_day"))


def page_context(pages: DataFrame, human_clicks: DataFrame, distinct: bool = True) -> DataFrame:
    """Each human page view with its page type, header and campaign(s), same day."""
    clicks = human_clicks.select(F.col("page_view_id").alias("_page"), F.col("event_date").alias("_day"), "page_campaign")
    df = pages.join(clicks, same_page_and_day("page_view_id", "event_date"), "inner").select(*CONTEXT_COLUMNS)
    return df.distinct() if distinct else df


def ordered_deal_views(views: DataFrame, config: ReportConfig, distinct: bool = True) -> DataFrame:
    """Deal pages opened from a parent page that led to an order."""
    df = scan_days(views.where(F.col("order_id").isNotNull()), "event_date", config.start, config.end)
    df = df.select(*ORDER_VIEW_COLUMNS)
    return df.distinct() if distinct else df


def deal_widgets(widgets: DataFrame, config: ReportConfig) -> DataFrame:
    """Items shown on pages that are deals (exact, case-sensitive type match)."""
    df = widgets.where(F.col("content_type") == F.lit(config.content_type))
    return scan_days(df, "log_date", config.start, config.end).select("log_date", "content_name", "page_id")


def resolve_deals(ordered: DataFrame, deals: DataFrame, all_keys: bool = False) -> DataFrame:
    """Give ordered deal views the permalink of their deal; orders of unknown deals drop out.

    Impressions know only the permalink.  Looking it up here, for the few views with
    an order, spares shuffling every impression by deal name.  A relaunched deal has
    one permalink under several keys, and its impressions stand for each of them:
    with ``all_keys``, the keys without an order on a page add rows without one there.
    """
    same_name = Window.partitionBy("permalink")
    catalog = deals.select(
        "deal_key", F.col("permalink").alias("content_name"),
        *([F.size(F.collect_set("deal_key").over(same_name)).alias("_keys")] if all_keys else []),
    )
    named = ordered.join(catalog, "deal_key", "inner")
    if not all_keys:
        return named
    shown = Window.partitionBy("page_id", "log_date", "content_name")
    first = F.row_number().over(shown.orderBy("deal_key")) == 1
    without = F.when(first, F.col("_keys") - F.size(F.collect_set("deal_key").over(shown))).otherwise(0)
    rows = F.concat(F.array(F.lit(True)), F.array_repeat(F.lit(False), F.col("_without")))
    named = named.withColumn("_without", without).withColumn("_ordered", F.explode(rows))
    return named.select(
        "page_id", "log_date", "content_name",
        *(F.when(F.col("_ordered"), F.col(c)).alias(c) for c in ("order_id", *FINANCIAL_COLUMNS)),
    )


def known_deals(df: DataFrame, deals: DataFrame, tasks: int | None = None) -> DataFrame:
    """Rows whose permalink is in the deal catalog.

    Best applied after aggregation, when few rows are left.  Spark broadcasts the
    catalog if its measured size is under ``spark.sql.autoBroadcastJoinThreshold``.
    If not, both sides are shuffled into ``tasks``.  That is asked of the catalog, as
    Spark would move this join below a shuffle of ``df``.
    """
    names = spread(deals.select(F.col("permalink").alias("content_name")), tasks, "content_name")
    return df.join(names, "content_name", "left_semi").select(*df.columns)


def attach_financials(ordered_views: DataFrame, financials: DataFrame) -> DataFrame:
    """Ordered deal views with their money, keyed for the join to impressions.

    Orders without a financial row keep NULL money.  Joining money to the
    ordered views first (whose order ids are never NULL) avoids sending every
    order-less impression's NULL key to one partition.
    """
    money = financials.select("order_id", *FINANCIAL_COLUMNS)
    return (
        ordered_views.join(money, "order_id", "left")
        .select(
            F.col("parent_page_view_id").alias("page_id"),
            "deal_key",
            F.col("event_date").alias("log_date"),
            "order_id",
            *FINANCIAL_COLUMNS,
        )
    )


def attribute_orders(impressions: DataFrame, credits: DataFrame) -> DataFrame:
    """Credit each order to the impression of its deal on its parent page, same day.

    Impressions without an order are kept with NULL order and money; ``credited``
    tells those that met a row of ``credits``.  The deal, too, is compared as a range,
    so impressions stay where the join to the page context put them.
    """
    order = credits.select(
        F.col("page_id").alias("_page"), F.col("log_date").alias("_day"), F.col("content_name").alias("_deal"),
        "order_id", *FINANCIAL_COLUMNS,
    )
    same_page = same_page_and_day("page_id", "log_date")
    joined = impressions.join(order, same_page & F.col("content_name").between(F.col("_deal"), F.col("_deal")), "left")
    return joined.withColumn("credited", F.col("_deal").isNotNull()).drop("_page", "_day", "_deal")


def join_page_context(shown: DataFrame, context: DataFrame) -> DataFrame:
    """Give each impression its page type, header and campaign (one row per campaign)."""
    ctx = context.select(
        F.col("page_view_id").alias("_page"), F.col("event_date").alias("_day"),
        "page_type_name", "browse_header", "page_campaign",
    )
    return shown.join(ctx, same_page_and_day("page_id", "log_date"), "inner").drop("_page", "_day")


def seen_impressions(sources: Sources, config: ReportConfig) -> DataFrame:
    """Human impressions in the range with their page context, of deals outside the catalog too."""
    clicks = spread(human_clickstream(sources.clickstream, config, distinct=False), sources.partitions, "page_view_id")
    pages = route_page_views(sources.page_views, sources.page_views_archive, config)
    context = dedupe(page_context(pages, clicks, distinct=False), "context", config, "event_date")
    return join_page_context(deal_widgets(sources.widget_contents, config), context)


def credited_impressions(sources: Sources, config: ReportConfig, all_keys: bool = False) -> DataFrame:
    """``seen_impressions`` with each credited order and its money, or NULL ones.

    Impressions are shuffled once, by page, for the join to the page
    context; the order join and the set-mode de-duplication run on that same
    partitioning.  Aggregate these rows first and drop unknown deals afterwards.
    """
    orders = ordered_deal_views(sources.deal_views, config, distinct=False)
    credits = resolve_deals(attach_financials(orders, sources.order_financials), sources.deals, all_keys)
    rows = attribute_orders(seen_impressions(sources, config), credits)
    return dedupe(rows.select(*DETAIL_COLUMNS, *(["credited"] if all_keys else [])), "details", config, "log_date")


def impression_details(sources: Sources, config: ReportConfig) -> DataFrame:
    """Bot-free impressions of catalog deals with page context, each credited order and its money.

    One row per impression, page type, header, campaign and credited order
    (or NULL order).  Where repeats are kept, an impression of a relaunched deal
    counts once for each of the deal's keys.
    """
    details = credited_impressions(sources, config, all_keys=True)
    if config.duplicates == "set":
        return known_deals(details.select(*DETAIL_COLUMNS), sources.deals)
    catalog = sources.deals.groupBy(F.col("permalink").alias("content_name")).agg(F.count("*").cast("int").alias("_keys"))
    copies = F.explode(F.array_repeat(F.lit(0), F.when(F.col("credited"), 1).otherwise(F.col("_keys")))).alias("_copy")
    return details.join(catalog, "content_name").select("*", copies).select(*DETAIL_COLUMNS)
