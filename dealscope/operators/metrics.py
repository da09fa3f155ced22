"""Six measures per day, deal, header and campaign, then the deal category."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from dealscope.config import ReportConfig
from dealscope.functions.expressions import money_sum
from dealscope.operators.attribution import credited_impressions, spread
from dealscope.operators.dedupe import dedupe
from dealscope.sources.catalog import Sources
from dealscope.sources.schemas import MONEY_COLUMNS

GROUP_COLUMNS = ("log_date", "content_name", "browse_header", "page_campaign")
DAILY_COLUMNS = GROUP_COLUMNS + MONEY_COLUMNS + ("impressions", "orders")
METRIC_KEYS = ("log_date", "content_name", "category", "browse_header", "page_campaign")
METRIC_COLUMNS = METRIC_KEYS + MONEY_COLUMNS + ("impressions", "orders")


def daily_metrics(details: DataFrame, tasks: int | None = None) -> DataFrame:
    """Aggregate impression details per day, deal, header and campaign.

    Impressions count distinct pages and orders distinct non-NULL orders;
    money is summed over the detail rows (NULL when all are NULL).  NULL keys
    form their own groups.

    Plan shape: the details are computed once.  They arrive partitioned on
    ``(page_id, day)``, so every row of a page sits in one task: rows are first
    collapsed per group, page and order, and the first row of each group's
    page is marked, both without a shuffle.  The final aggregation then has a
    single distinct count (orders), which Spark plans as a map-side-combined
    shuffle on ``(group, order)`` followed by one on the group keys - no row
    expansion, and a hot deal's order-less rows collapse to one row per group
    and task before they leave the mapper.

    Large tables have so many groups that little collapses.  They need ``tasks`` for the
    final aggregation, which then is one shuffle on the group keys.
    """
    per_order = details.groupBy(*GROUP_COLUMNS, "page_id", "order_id").agg(
        *[F.sum(m).alias(m) for m in MONEY_COLUMNS]
    )
    first_of_page = F.row_number().over(Window.partitionBy(*GROUP_COLUMNS, "page_id").orderBy("order_id")) == 1
    return (
        spread(per_order.withColumn("_page", first_of_page.cast("int")), tasks, *GROUP_COLUMNS)
        .groupBy(*GROUP_COLUMNS)
        .agg(
            *[money_sum(m).alias(m) for m in MONEY_COLUMNS],
            F.sum("_page").cast("long").alias("impressions"),
            F.countDistinct("order_id").alias("orders"),
        )
        .select(*DAILY_COLUMNS)
    )


def deal_category_lookup(deals: DataFrame, attributes: DataFrame, distinct: bool = True) -> DataFrame:
    """Permalink -> deal key -> category; deals without an attribute row are absent."""
    df = deals.join(attributes, "deal_key", "inner").select("permalink", "deal_key", "category")
    return df.distinct() if distinct else df


def attach_category(daily: DataFrame, deals: DataFrame, attributes: DataFrame, tasks: int | None = None) -> DataFrame:
    """Give each daily row the category of every attribute row of its permalink's deals.

    The category is joined after aggregation: a deal with two categories gets
    two rows (each with the full measures), and a deal without one, or outside the
    catalog, is dropped.  With ``tasks``, the rows of large tables are shuffled by deal, as
    the join, the removal of repeats and the deal-day window of the report need them.
    """
    lookup = deal_category_lookup(deals, attributes, distinct=False).select(
        F.col("permalink").alias("content_name"), "category"
    )
    return spread(daily, tasks, "content_name").join(lookup, "content_name", "inner").select(*METRIC_COLUMNS)


def deal_metrics(sources: Sources, config: ReportConfig) -> DataFrame:
    """Six measures per day, deal, category, header and campaign."""
    daily = daily_metrics(credited_impressions(sources, config), sources.partitions)
    metrics = attach_category(daily, sources.deals, sources.deal_attributes, sources.partitions)
    return dedupe(metrics, "metrics", config, "log_date")
