"""Dashboard rollups of the campaign report and top-k views.

Every rollup is a grouped aggregation with map-side partial aggregation, so a
campaign or deal that dominates the report is combined before the shuffle.
Top-k views use ``row_number`` filtered to ``k``: Spark inserts a per-partition
group limit before the exchange, so at most ``k`` rows per group and map task
are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dealscope.config import ReportConfig
from dealscope.operators.attribution import same_page_and_day, spread
from dealscope.operators.report import DEAL_DAY
from dealscope.sources.schemas import MONEY_COLUMNS, SUMMED_MONEY


def _in_sums(names=("impressions", "orders") + MONEY_COLUMNS):
    out = []
    for m in names:
        total = F.sum(f"in_campaign_{m}")
        out.append((total.cast(SUMMED_MONEY) if m in MONEY_COLUMNS else total).alias(m))
    return out


def _deal_days():
    return F.count_distinct("log_date", "content_name").alias("deal_days")


def campaign_deal_reach(report: DataFrame) -> DataFrame:
    """Per campaign: distinct deals and deal-days reached, attributed impressions and orders.

    Rows are first summed per deal, where the report has them together.
    """
    measures = ("impressions", "orders")
    deals = report.groupBy("page_campaign", "content_name").agg(_deal_days(), *_in_sums(measures))
    return deals.groupBy("page_campaign").agg(
        F.count("content_name").alias("deals"), *(F.sum(c).alias(c) for c in ("deal_days", *measures))
    )


def campaign_daily_totals(report: DataFrame) -> DataFrame:
    """Daily series per campaign: deals reached, in and out impressions, orders and gross bookings."""
    return report.groupBy("page_campaign", "log_date").agg(
        F.count_distinct("content_name").alias("deal_days"),
        F.sum("in_campaign_impressions").alias("in_impressions"),
        F.sum("out_campaign_impressions").alias("out_impressions"),
        F.sum("in_campaign_orders").alias("in_orders"),
        F.sum("out_campaign_orders").alias("out_orders"),
        F.sum("in_campaign_gb").cast(SUMMED_MONEY).alias("in_gb"),
        F.sum("out_campaign_gb").cast(SUMMED_MONEY).alias("out_gb"),
    )


def deal_campaign_history(report: DataFrame) -> DataFrame:
    """Per deal and campaign: first and last day featured, days, and what it drew."""
    return report.groupBy("content_name", "page_campaign").agg(
        F.min("log_date").alias("first_date"),
        F.max("log_date").alias("last_date"),
        F.count_distinct("log_date").alias("deal_days"),
        *_in_sums(("impressions", "orders", "gb")),
    )


def campaign_monthly_totals(report: DataFrame) -> DataFrame:
    """Attributed measures per campaign and calendar month."""
    month = F.trunc("log_date", "month").alias("month")
    return report.groupBy("page_campaign", month).agg(_deal_days(), *_in_sums())


def campaign_category_totals(report: DataFrame) -> DataFrame:
    """Attributed measures per campaign and deal category over the whole range."""
    return report.groupBy("page_campaign", "category").agg(_deal_days(), *_in_sums())


def header_daily_totals(report: DataFrame) -> DataFrame:
    """Attributed measures per site header and day (an impression under two campaigns counts twice)."""
    return report.groupBy("log_date", "browse_header").agg(
        F.count_distinct("content_name").alias("deal_days"), *_in_sums()
    )


def category_daily_totals(report: DataFrame) -> DataFrame:
    """Attributed measures per deal category and day, the category view of the dashboard.

    A deal with two categories counts in both (its report rows repeat per
    category), as it does in the report itself.
    """
    return report.groupBy("log_date", "category").agg(
        F.count_distinct("content_name").alias("deal_days"), *_in_sums()
    )


def campaign_share_of_deal_day(report: DataFrame) -> DataFrame:
    """Each campaign's share of a deal-day's impressions, orders and gross bookings; NULL where the total is 0."""
    shares = [
        F.try_divide(F.sum(f"in_campaign_{m}").cast("double"), F.max(f"total_{m}").cast("double")).alias(f"{m}_share")
        for m in ("impressions", "orders", "gb")
    ]
    return report.groupBy("log_date", "content_name", "page_campaign").agg(*shares)


def campaign_lift(report: DataFrame, funnel: DataFrame, config: ReportConfig, tasks: int | None = None) -> DataFrame:
    """Orders of each campaign's deals against what those deals' other days would have brought.

    ``funnel`` has impressions and orders per deal-day.  A deal's other days are all
    its days less those on which the campaign featured it, so sums per deal are
    enough and no deal-day meets another.  Deals featured on all of their days say
    nothing and are left out.  Large tables need ``tasks`` for the joins.
    """
    days, measures = F.count("*"), ("impressions", "orders")
    featured = report.where(F.col("page_campaign") != config.label).select("page_campaign", "content_name", "log_date")
    drawn = spread(featured.distinct(), tasks, *DEAL_DAY).join(spread(funnel, tasks, *DEAL_DAY), list(DEAL_DAY))
    pairs = spread(drawn, tasks, "content_name").groupBy("page_campaign", "content_name").agg(
        days.alias("deal_days"), *(F.sum(m).alias(m) for m in measures)
    )
    deals = funnel.groupBy("content_name").agg(days.alias("all_days"), *(F.sum(m).alias(f"all_{m}") for m in measures))
    rate = F.try_divide(F.col("all_orders") - F.col("orders"), F.col("all_impressions") - F.col("impressions"))
    lifted = pairs.join(deals, "content_name").where("all_days > deal_days").groupBy("page_campaign").agg(
        F.count("*").alias("deals"), *(F.sum(c).alias(c) for c in ("deal_days", *measures)),
        F.sum(F.col("impressions") * rate).alias("expected_orders"),
    )
    return lifted.withColumn("lift", F.try_divide("orders", "expected_orders"))


def campaign_overlap(report: DataFrame, config: ReportConfig, tasks: int | None = None) -> DataFrame:
    """Pairs of campaigns that feature the same deals on the same days, and what each earns there.

    Report rows are first summed per campaign and deal-day, so a pair meets once on each.
    Large tables need ``tasks`` for the join and for the deals of each pair.
    """
    earned = report.where(F.col("page_campaign") != config.label).groupBy("log_date", "content_name", "page_campaign").agg(
        F.sum("in_campaign_orders").alias("orders"), F.sum("in_campaign_gb").alias("gb")
    )
    earned = spread(earned, tasks, *DEAL_DAY)
    a, b = (
        earned.select("log_date", "content_name", *(F.col(c).alias(f"{name}_{side}") for c, name in (
            ("page_campaign", "campaign"), ("orders", "orders"), ("gb", "gb")
        )))
        for side in "ab"
    )
    shared = a.join(b, list(DEAL_DAY)).where("campaign_a < campaign_b")
    return spread(shared, tasks, "content_name").groupBy("campaign_a", "campaign_b").agg(
        F.count_distinct("content_name").alias("deals"), F.count("*").alias("deal_days"),
        *(F.sum(c).cast("long").alias(c) for c in ("orders_a", "orders_b")),
        *(F.sum(c).cast(SUMMED_MONEY).alias(c) for c in ("gb_a", "gb_b")),
    ).select("campaign_a", "campaign_b", "deals", "deal_days", "orders_a", "orders_b", "gb_a", "gb_b")


def top_k(df: DataFrame, partition_by: list[str], order_by: list, k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group in the given order, numbered from 1."""
    w = Window.partitionBy(*partition_by).orderBy(*order_by)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def top_deals_per_day(totals: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` deal-days with most impressions on each day; ties by deal name."""
    ranked = top_k(totals, ["log_date"], [F.desc("total_impressions"), F.asc("content_name")], k)
    return ranked.select("log_date", "rank", "content_name", "total_impressions", "total_orders", "total_gb")


def top_campaigns_per_category(category_totals: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` campaigns credited with most orders in each category; ties by impressions, then name."""
    order = [F.desc("orders"), F.desc("impressions"), F.asc("page_campaign")]
    ranked = top_k(category_totals, ["category"], order, k)
    return ranked.select("category", "rank", "page_campaign", "orders", "impressions")


def deal_funnel(
    seen: DataFrame, deal_views: DataFrame, deals: DataFrame, config: ReportConfig, tasks: int | None = None
) -> DataFrame:
    """Per deal-day: human impressions, impression pages that opened the deal, and orders placed there.

    ``seen`` holds the human deal impressions (``log_date``, ``content_name``,
    ``page_id``).  A deal view opens the deal from a page when its parent is
    that page, its deal key is one of the permalink's keys and it has the same
    day.

    Impressions stay where the join to the page context put them, until each page's rows
    are down to one for each order.  Large tables need ``tasks`` for the sums per deal-day.
    """
    impressions = seen.select("log_date", "content_name", "page_id").distinct()
    opens = (
        deal_views.where(F.col("event_date").between(F.lit(config.start), F.lit(config.end)))
        .join(deals.select("deal_key", F.col("permalink").alias("_deal")), "deal_key", "inner")
        .select(F.col("parent_page_view_id").alias("_page"), F.col("event_date").alias("_day"), "_deal", "order_id")
    )
    same_deal = F.col("content_name").between(F.col("_deal"), F.col("_deal"))
    joined = impressions.join(opens, same_page_and_day("page_id", "log_date") & same_deal, "left")
    per_order = joined.groupBy(*DEAL_DAY, "page_id", "order_id").agg(F.max(F.col("_deal").isNotNull()).alias("opened"))
    first = F.row_number().over(Window.partitionBy(*DEAL_DAY, "page_id").orderBy("order_id")) == 1
    return spread(per_order.withColumn("first", first), tasks, *DEAL_DAY).groupBy(*DEAL_DAY).agg(
        F.count_if("first").alias("impressions"),
        F.count_if(F.col("first") & F.col("opened")).alias("opened_pages"),
        F.count_distinct("order_id").alias("orders"),
    )
