"""Estimated counts for cheaper runs over long ranges.

Distinct counts use Spark's HyperLogLog++ (``approx_count_distinct``): a
fixed-size sketch per group that merges map-side, so one aggregation replaces
the per-page and per-order de-duplication shuffles of the exact metrics.  At
a relative standard deviation of 2% the sketch has 4096 registers (a few
kilobytes per group); small groups are counted almost exactly by its linear
counting range.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealscope.config import ReportConfig
from dealscope.functions.expressions import in_range, money_sum
from dealscope.operators.attribution import credited_impressions, known_deals
from dealscope.operators.dedupe import dedupe
from dealscope.operators.metrics import DAILY_COLUMNS, GROUP_COLUMNS, attach_category
from dealscope.sources.catalog import Sources
from dealscope.sources.schemas import MONEY_COLUMNS

DEFAULT_RSD = 0.02
#: Sketches have 2 ** SKETCH_BITS registers, for a standard error of 0.8%; small sets stay exact.
SKETCH_BITS = 14
REACH = ("deals", "page_views")


def approx_daily_metrics(details: DataFrame, rsd: float = DEFAULT_RSD) -> DataFrame:
    """Daily metrics with estimated distinct impressions and orders; money stays exact."""
    return details.groupBy(*GROUP_COLUMNS).agg(
        *[money_sum(m).alias(m) for m in MONEY_COLUMNS],
        F.approx_count_distinct("page_id", rsd).alias("impressions"),
        F.approx_count_distinct("order_id", rsd).alias("orders"),
    ).select(*DAILY_COLUMNS)


def approx_deal_metrics(sources: Sources, config: ReportConfig, rsd: float = DEFAULT_RSD) -> DataFrame:
    """Deal metrics whose impressions and orders are estimates; rows, keys and money are exact."""
    daily = approx_daily_metrics(credited_impressions(sources, config), rsd)
    return dedupe(attach_category(daily, sources.deals, sources.deal_attributes), "metrics", config, "log_date")


def approx_campaign_reach(human_clicks: DataFrame, rsd: float = DEFAULT_RSD) -> DataFrame:
    """Estimated distinct human page views per campaign and month."""
    month = F.trunc("event_date", "month").alias("month")
    return human_clicks.groupBy("page_campaign", month).agg(
        F.approx_count_distinct("page_view_id", rsd).alias("page_views")
    )


def heavy_deals(widgets: DataFrame, config: ReportConfig, support: float = 0.01) -> DataFrame:
    """Deals holding more than ``support`` of all deal impression rows in the range.

    Counts per permalink are exact: a grouped count combines map-side, so only
    one partial count per permalink and task is shuffled, and the total is a
    scalar subquery.  The report therefore has no false positives or misses
    at the threshold.
    """
    shown = widgets.where(
        (F.col("content_type") == F.lit(config.content_type)) & in_range("log_date", config.start, config.end)
    ).select("content_name")
    counts = shown.groupBy("content_name").agg(F.count(F.lit(1)).alias("est_rows"))
    total = shown.select(F.count(F.lit(1))).scalar()
    return counts.where(F.col("est_rows") > total * F.lit(support))


def daily_reach(seen: DataFrame, deals: DataFrame) -> DataFrame:
    """Sketches of the catalog deals and page views that each campaign reached on each day.

    Pages are first sketched per deal, so that deals outside the catalog are dropped
    from few rows.  Repeated impressions change nothing.
    """
    per_deal = seen.groupBy("log_date", "page_campaign", "content_name").agg(
        F.hll_sketch_agg("page_id", SKETCH_BITS).alias("page_views")
    )
    return known_deals(per_deal, deals).groupBy("log_date", "page_campaign").agg(
        F.hll_sketch_agg("content_name", SKETCH_BITS).alias("deals"), F.hll_union_agg("page_views").alias("page_views")
    )


def _united() -> list[Column]:
    return [F.hll_union_agg(sketch).alias(sketch) for sketch in REACH]


def _estimated(sketches: DataFrame, *keys: str) -> DataFrame:
    return sketches.select(*keys, *(F.hll_sketch_estimate(sketch).alias(sketch) for sketch in REACH))


def campaign_reach(summaries: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """How many different deals and page views each campaign reached from ``start`` to ``end``, from daily sketches."""
    return _estimated(summaries.where(in_range("log_date", start, end)).groupBy("page_campaign").agg(*_united()), "page_campaign")


def trailing_reach(summaries: DataFrame, start: dt.date, end: dt.date, spans: tuple[int, ...] = (4, 7)) -> DataFrame:
    """``campaign_reach`` of the days up to each day ``as_of``, where there are any; by default of 28 days.

    The sketches of 4 days are united first, then 7 of these, which takes 11 copies of
    each instead of 28.
    """
    rows, step = summaries.where(in_range("log_date", start, end)).withColumnRenamed("log_date", "as_of"), 1
    for span in spans:
        later = F.explode(F.array(*(F.date_add("as_of", step * i) for i in range(span)))).alias("as_of")
        rows = rows.select("page_campaign", *REACH, later).where(F.col("as_of") <= F.lit(end))
        rows, step = rows.groupBy("page_campaign", "as_of").agg(*_united()), step * span
    return _estimated(rows, "page_campaign", "as_of")
