"""Named dashboard queries over the campaign report, each a function of (spark, source folder)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dealscope.config import DEFAULT_CONFIG
from dealscope.operators import attribution, report, rollups
from dealscope.plans.pipeline import CAMPAIGN_REPORT_SQL, DEAL_DAY_TOTALS_SQL, _core_ctes, _metrics, sources


def _report(spark: SparkSession, source_dir: str) -> DataFrame:
    return report.campaign_report(_metrics(spark, source_dir), DEFAULT_CONFIG)


def campaign_deal_reach(spark: SparkSession, source_dir: str) -> DataFrame:
    """Deals and deal-days each campaign reached, with attributed impressions and orders."""
    return rollups.campaign_deal_reach(_report(spark, source_dir))


def campaign_daily_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily in/out series per campaign."""
    return rollups.campaign_daily_totals(_report(spark, source_dir))


def deal_campaign_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """When each campaign featured each deal and what it drew."""
    return rollups.deal_campaign_history(_report(spark, source_dir))


def campaign_monthly_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Attributed measures per campaign and month."""
    return rollups.campaign_monthly_totals(_report(spark, source_dir))


def campaign_category_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Attributed measures per campaign and category."""
    return rollups.campaign_category_totals(_report(spark, source_dir))


def header_daily_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Attributed measures per header and day."""
    return rollups.header_daily_totals(_report(spark, source_dir))


def category_daily_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Attributed measures per deal category and day."""
    return rollups.category_daily_totals(_report(spark, source_dir))


def campaign_share_of_deal_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each campaign's share of every deal-day, for charts of rates."""
    return rollups.campaign_share_of_deal_day(_report(spark, source_dir))


def campaign_lift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether campaigns help: orders of featured deals against those deals' other days."""
    tasks = sources(spark, source_dir).partitions
    return rollups.campaign_lift(_report(spark, source_dir), deal_funnel(spark, source_dir), DEFAULT_CONFIG, tasks)


def campaign_overlap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Campaigns that feature the same deals on the same days."""
    return rollups.campaign_overlap(_report(spark, source_dir), DEFAULT_CONFIG, sources(spark, source_dir).partitions)


def top_deals_per_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten deals with the most impressions on each reported day."""
    return rollups.top_deals_per_day(report.deal_day_totals(_metrics(spark, source_dir), DEFAULT_CONFIG), 10)


def top_campaigns_per_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five campaigns credited with the most orders in each category."""
    return rollups.top_campaigns_per_category(campaign_category_totals(spark, source_dir), 5)


def deal_funnel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Impressions, opening pages and orders per deal-day."""
    src = sources(spark, source_dir)
    seen = attribution.seen_impressions(src, DEFAULT_CONFIG)
    funnel = rollups.deal_funnel(seen, src.deal_views, src.deals, DEFAULT_CONFIG, src.partitions)
    return attribution.known_deals(funnel, src.deals, src.partitions)


# Reference SQL (DuckDB) -----------------------------------------------------

_REPORT = f"WITH report AS (\n{CAMPAIGN_REPORT_SQL}\n)\n"

CAMPAIGN_DEAL_REACH_SQL = _REPORT + """
SELECT page_campaign, CAST(COUNT(DISTINCT content_name) AS BIGINT) AS deals,
       CAST(COUNT(DISTINCT (log_date, content_name)) AS BIGINT) AS deal_days,
       CAST(SUM(in_campaign_impressions) AS BIGINT) AS impressions, CAST(SUM(in_campaign_orders) AS BIGINT) AS orders
FROM report GROUP BY page_campaign"""

CAMPAIGN_OVERLAP_SQL = _REPORT + """,
earned AS (
  SELECT log_date, content_name, page_campaign, SUM(in_campaign_orders) AS orders, SUM(in_campaign_gb) AS gb
  FROM report WHERE page_campaign <> 'NO CAMPAIGN' GROUP BY ALL)
SELECT a.page_campaign AS campaign_a, b.page_campaign AS campaign_b, COUNT(DISTINCT a.content_name) AS deals,
       COUNT(*) AS deal_days, CAST(SUM(a.orders) AS BIGINT) AS orders_a, CAST(SUM(b.orders) AS BIGINT) AS orders_b,
       CAST(SUM(a.gb) AS DECIMAL(38,2)) AS gb_a, CAST(SUM(b.gb) AS DECIMAL(38,2)) AS gb_b
FROM earned a JOIN earned b USING (log_date, content_name) WHERE a.page_campaign < b.page_campaign
GROUP BY ALL"""

CAMPAIGN_DAILY_TOTALS_SQL = _REPORT + """
SELECT page_campaign, log_date, CAST(COUNT(DISTINCT content_name) AS BIGINT) AS deal_days,
       CAST(SUM(in_campaign_impressions) AS BIGINT) AS in_impressions,
       CAST(SUM(out_campaign_impressions) AS BIGINT) AS out_impressions,
       CAST(SUM(in_campaign_orders) AS BIGINT) AS in_orders, CAST(SUM(out_campaign_orders) AS BIGINT) AS out_orders,
       CAST(SUM(in_campaign_gb) AS DECIMAL(38,2)) AS in_gb, CAST(SUM(out_campaign_gb) AS DECIMAL(38,2)) AS out_gb
FROM report GROUP BY page_campaign, log_date"""

DEAL_CAMPAIGN_HISTORY_SQL = _REPORT + """
SELECT content_name, page_campaign, MIN(log_date) AS first_date, MAX(log_date) AS last_date,
       CAST(COUNT(DISTINCT log_date) AS BIGINT) AS deal_days,
       CAST(SUM(in_campaign_impressions) AS BIGINT) AS impressions, CAST(SUM(in_campaign_orders) AS BIGINT) AS orders,
       CAST(SUM(in_campaign_gb) AS DECIMAL(38,2)) AS gb
FROM report GROUP BY content_name, page_campaign"""

_IN_SUMS = """CAST(SUM(in_campaign_impressions) AS BIGINT) AS impressions, CAST(SUM(in_campaign_orders) AS BIGINT) AS orders,
       CAST(SUM(in_campaign_gb) AS DECIMAL(38,2)) AS gb, CAST(SUM(in_campaign_gr) AS DECIMAL(38,2)) AS gr,
       CAST(SUM(in_campaign_nob) AS DECIMAL(38,2)) AS nob, CAST(SUM(in_campaign_nor) AS DECIMAL(38,2)) AS nor"""

CAMPAIGN_MONTHLY_TOTALS_SQL = _REPORT + f"""
SELECT page_campaign, CAST(date_trunc('month', log_date) AS DATE) AS month,
       CAST(COUNT(DISTINCT (log_date, content_name)) AS BIGINT) AS deal_days,
       {_IN_SUMS}
FROM report GROUP BY page_campaign, date_trunc('month', log_date)"""

CAMPAIGN_CATEGORY_TOTALS_SQL = _REPORT + f"""
SELECT page_campaign, category, CAST(COUNT(DISTINCT (log_date, content_name)) AS BIGINT) AS deal_days,
       {_IN_SUMS}
FROM report GROUP BY page_campaign, category"""

HEADER_DAILY_TOTALS_SQL = _REPORT + f"""
SELECT log_date, browse_header, CAST(COUNT(DISTINCT content_name) AS BIGINT) AS deal_days,
       {_IN_SUMS}
FROM report GROUP BY log_date, browse_header"""

CATEGORY_DAILY_TOTALS_SQL = _REPORT + f"""
SELECT log_date, category, CAST(COUNT(DISTINCT content_name) AS BIGINT) AS deal_days,
       {_IN_SUMS}
FROM report GROUP BY log_date, category"""

TOP_DEALS_PER_DAY_SQL = f"WITH totals AS (\n{DEAL_DAY_TOTALS_SQL}\n)\n" + """
SELECT log_date, CAST(rank AS INTEGER) AS rank, content_name, total_impressions, total_orders, total_gb FROM (
  SELECT *, row_number() OVER (PARTITION BY log_date ORDER BY total_impressions DESC, content_name ASC) AS rank
  FROM totals) WHERE rank <= 10"""

TOP_CAMPAIGNS_PER_CATEGORY_SQL = f"WITH totals AS (\n{CAMPAIGN_CATEGORY_TOTALS_SQL}\n)\n" + """
SELECT category, CAST(rank AS INTEGER) AS rank, page_campaign, orders, impressions FROM (
  SELECT *, row_number() OVER (PARTITION BY category ORDER BY orders DESC, impressions DESC, page_campaign ASC) AS rank
  FROM totals) WHERE rank <= 5"""

_F = _core_ctes()
DEAL_FUNNEL_SQL = "WITH " + ",\n".join([_F["human"], _F["routed"], _F["context"]]) + """,
impressions AS (
  SELECT DISTINCT w.log_date, w.content_name, w.page_id FROM widget_contents w
  JOIN context c ON c.page_view_id = w.page_id AND c.event_date = w.log_date
  WHERE w.content_type = 'deal' AND w.log_date BETWEEN DATE '2014-09-01' AND DATE '2015-07-31'
    AND w.content_name IN (SELECT permalink FROM deals)),
opens AS (
  SELECT v.parent_page_view_id AS page_id, v.event_date AS log_date, d.permalink AS content_name, v.order_id
  FROM deal_views v JOIN deals d ON d.deal_key = v.deal_key)
SELECT i.log_date, i.content_name, CAST(COUNT(DISTINCT i.page_id) AS BIGINT) AS impressions,
       CAST(COUNT(DISTINCT CASE WHEN o.page_id IS NOT NULL THEN i.page_id END) AS BIGINT) AS opened_pages,
       CAST(COUNT(DISTINCT o.order_id) AS BIGINT) AS orders
FROM impressions i LEFT JOIN opens o
  ON o.page_id = i.page_id AND o.log_date = i.log_date AND o.content_name = i.content_name
GROUP BY i.log_date, i.content_name"""

CAMPAIGN_SHARE_OF_DEAL_DAY_SQL = _REPORT + """
SELECT log_date, content_name, page_campaign,
       CAST(SUM(in_campaign_impressions) AS DOUBLE) / nullif(MAX(total_impressions), 0) AS impressions_share,
       CAST(SUM(in_campaign_orders) AS DOUBLE) / nullif(MAX(total_orders), 0) AS orders_share,
       CAST(SUM(in_campaign_gb) AS DOUBLE) / nullif(CAST(MAX(total_gb) AS DOUBLE), 0) AS gb_share
FROM report GROUP BY log_date, content_name, page_campaign"""

CAMPAIGN_LIFT_SQL = f"WITH report AS (\n{CAMPAIGN_REPORT_SQL}\n),\nfunnel AS (\n{DEAL_FUNNEL_SQL}\n)" + """,
featured AS (SELECT DISTINCT page_campaign, content_name, log_date FROM report WHERE page_campaign <> 'NO CAMPAIGN'),
days AS (
  SELECT p.page_campaign, content_name, f.impressions, f.orders,
         (p.page_campaign, content_name, f.log_date) IN (SELECT (page_campaign, content_name, log_date) FROM featured) AS own
  FROM (SELECT DISTINCT page_campaign, content_name FROM featured) p JOIN funnel f USING (content_name)),
pairs AS (
  SELECT page_campaign, content_name, COUNT(*) FILTER (WHERE own) AS deal_days,
         SUM(impressions) FILTER (WHERE own) AS impressions, SUM(orders) FILTER (WHERE own) AS orders,
         SUM(orders) FILTER (WHERE NOT own) / SUM(impressions) FILTER (WHERE NOT own) AS other_rate
  FROM days GROUP BY page_campaign, content_name HAVING NOT bool_and(own))
SELECT page_campaign, COUNT(*) AS deals, CAST(SUM(deal_days) AS BIGINT) AS deal_days,
       CAST(SUM(impressions) AS BIGINT) AS impressions, CAST(SUM(orders) AS BIGINT) AS orders,
       CAST(SUM(impressions * other_rate) AS DOUBLE) AS expected_orders,
       SUM(orders) / nullif(SUM(impressions * other_rate), 0) AS lift
FROM pairs GROUP BY page_campaign"""
