"""Named estimate queries, each a function of (spark, source folder)."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from dealscope.config import DEFAULT_CONFIG, ReportConfig
from dealscope.operators import attribution, estimates
from dealscope.plans.jobs import days_between
from dealscope.plans.loads import restrict_to_days
from dealscope.plans.pipeline import IMPRESSIONS_BY_CAMPAIGN_SQL, source, sources
from dealscope.sources.catalog import Sources
from dealscope.sources.runs import RunTable
from dealscope.sources.tables import scratch_dir

_SUMMARY = T.StructType([
    T.StructField("log_date", T.DateType()), T.StructField("page_campaign", T.StringType()),
    *(T.StructField(sketch, T.BinaryType()) for sketch in estimates.REACH),
])


def reach_summaries(spark: SparkSession, path: str) -> RunTable:
    """The stored table of ``estimates.daily_reach``, a partition for each day."""
    return RunTable(spark, path, _SUMMARY)


def load_reach(table: RunTable, sources: Sources, days: Iterable[dt.date], config: ReportConfig = DEFAULT_CONFIG) -> None:
    """Summarise ``days`` anew from the sources; the summaries of other days stay as they are."""
    days = sorted(set(days))
    if not days:
        return
    seen = attribution.seen_impressions(restrict_to_days(sources, days), config.with_range(days[0], days[-1]))
    table.add(estimates.daily_reach(seen, sources.deals).select(*_SUMMARY.names), days, replaces=table.last())


def approx_deal_impressions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Deal metrics with estimated distinct impressions and orders."""
    return estimates.approx_deal_metrics(sources(spark, source_dir), DEFAULT_CONFIG)


def approx_campaign_reach(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct human page views per campaign and month."""
    human = attribution.human_clickstream(source(spark, source_dir, "clickstream"), DEFAULT_CONFIG)
    return estimates.approx_campaign_reach(human)


def trailing_campaign_reach(spark: SparkSession, source_dir: str) -> DataFrame:
    """Deals and page views each campaign reached in the 28 days up to each day, from stored daily summaries."""
    table, cfg = reach_summaries(spark, scratch_dir(spark, "campaign_reach")), DEFAULT_CONFIG
    load_reach(table, sources(spark, source_dir), days_between(cfg.start, cfg.end), cfg)
    return estimates.trailing_reach(table.read(), cfg.start, cfg.end)


def approx_top_deals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Deals with more than 1% of all deal impression rows in the range."""
    return estimates.heavy_deals(source(spark, source_dir, "widget_contents"), DEFAULT_CONFIG, support=0.01)


# Reference SQL (DuckDB): the heavy-hitter list is exact, so it can be stated directly.

APPROX_TOP_DEALS_SQL = """
WITH shown AS (
  SELECT content_name FROM widget_contents
  WHERE content_type = 'deal' AND log_date BETWEEN DATE '2014-09-01' AND DATE '2015-07-31')
SELECT content_name, CAST(COUNT(*) AS BIGINT) AS est_rows FROM shown
GROUP BY content_name HAVING COUNT(*) > (SELECT COUNT(*) FROM shown) * 0.01"""


#: Exact counts, which the estimates come close to.
TRAILING_CAMPAIGN_REACH_SQL = f"""
WITH impressions AS (
  {IMPRESSIONS_BY_CAMPAIGN_SQL.replace("CAST(COUNT(DISTINCT w.page_id) AS BIGINT) AS impressions", "w.page_id").rsplit("GROUP BY", 1)[0]}
),
days AS (SELECT unnest(generate_series(DATE '2014-09-01', DATE '2015-07-31', INTERVAL 1 DAY))::DATE AS as_of)
SELECT page_campaign, as_of, count(DISTINCT content_name) AS deals, count(DISTINCT page_id) AS page_views
FROM days JOIN impressions ON log_date BETWEEN as_of - 27 AND as_of
GROUP BY page_campaign, as_of"""
