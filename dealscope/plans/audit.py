"""Named checks of the campaign report, each a function of (spark, source folder)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dealscope.config import DEFAULT_CONFIG
from dealscope.operators import audit, metrics, report
from dealscope.plans.pipeline import _CLEANED, _UP_TO_METRICS, _UP_TO_SPLIT, _with, sources
from dealscope.sources.schemas import MONEY_COLUMNS


def feed_completeness(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days on which a daily feed is missing or has far fewer rows than usual."""
    return audit.feed_completeness(sources(spark, source_dir), DEFAULT_CONFIG)


def order_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """What became of every order on its way into the campaign report."""
    return audit.order_reconciliation(sources(spark, source_dir), DEFAULT_CONFIG)


def order_money_ledger(spark: SparkSession, source_dir: str) -> DataFrame:
    """The money of each reported order, divided among the campaigns credited with it."""
    return audit.order_money_ledger(sources(spark, source_dir), DEFAULT_CONFIG)


def report_restatements(spark: SparkSession, source_dir: str) -> DataFrame:
    """How late rows changed the report since each day was first published."""
    current = sources(spark, source_dir)
    return audit.restatements(*(
        report.campaign_report(metrics.deal_metrics(src, DEFAULT_CONFIG), DEFAULT_CONFIG)
        for src in (audit.as_first_published(current), current)
    ))


# Reference SQL (DuckDB) -----------------------------------------------------

FEED_COMPLETENESS_SQL = """
WITH arrived AS (
  SELECT 'clickstream' AS table_name, event_date AS event_day FROM clickstream
  UNION ALL SELECT 'deal_views', event_date FROM deal_views
  UNION ALL SELECT 'widget_contents', log_date FROM widget_contents
  UNION ALL SELECT 'page_views', event_date FROM page_views WHERE event_date >= DATE '2015-01-01'
  UNION ALL SELECT 'page_views', event_date FROM page_views_archive WHERE event_date < DATE '2015-01-01'),
listed AS (
  SELECT unnest(['clickstream', 'deal_views', 'widget_contents', 'page_views']) AS table_name, day AS event_day
  FROM (SELECT CAST(unnest(generate_series(DATE '2014-08-04', DATE '2015-07-31', INTERVAL 1 DAY)) AS DATE) AS day)),
counted AS (
  SELECT l.table_name, l.event_day, COUNT(a.event_day) AS rows
  FROM listed l LEFT JOIN arrived a ON a.table_name = l.table_name AND a.event_day = l.event_day
  GROUP BY l.table_name, l.event_day)
SELECT now.table_name, now.event_day, now.rows, CAST(median(past.rows) AS DOUBLE) AS expected_rows,
       now.rows > 0 AND now.rows >= median(past.rows) / 2 AS complete
FROM counted now JOIN counted past
  ON past.table_name = now.table_name AND now.event_day - past.event_day IN (7, 14, 21, 28)
WHERE now.event_day >= DATE '2014-09-01'
GROUP BY now.table_name, now.event_day, now.rows"""

ORDER_RECONCILIATION_SQL = _with(*_UP_TO_METRICS, _CLEANED) + """,
uncampaigned AS (
  SELECT log_date, content_name FROM cleaned GROUP BY log_date, content_name
  HAVING bool_and(page_campaign = 'NO CAMPAIGN')),
credits AS (
  SELECT order_id, gb, coalesce(browse_header = 'query-search' AND page_campaign IS NOT NULL, false) AS anomaly,
         (log_date, content_name) NOT IN (SELECT (log_date, content_name) FROM uncampaigned) AS campaigned
  FROM details JOIN categories USING (content_name) WHERE order_id IS NOT NULL),
every_order AS (
  SELECT order_id FROM deal_views WHERE order_id IS NOT NULL
  UNION SELECT order_id FROM order_financials WHERE order_id IS NOT NULL),
own AS (SELECT order_id, SUM(gb) AS gb FROM (SELECT DISTINCT * FROM order_financials) GROUP BY order_id),
credited AS (SELECT order_id, SUM(gb) AS reported_gb FROM credits WHERE campaigned AND NOT anomaly GROUP BY order_id)
SELECT order_id,
       CASE WHEN order_id IN (SELECT order_id FROM credited) THEN 'reported'
            WHEN order_id IN (SELECT order_id FROM credits WHERE NOT anomaly) THEN 'no campaign'
            WHEN order_id IN (SELECT order_id FROM credits) THEN 'search anomaly'
            WHEN order_id IN (SELECT order_id FROM details WHERE order_id IS NOT NULL) THEN 'no category'
            WHEN order_id IN (SELECT order_id FROM ordered) THEN 'no impression'
            WHEN order_id IN (SELECT order_id FROM deal_views WHERE order_id IS NOT NULL) THEN 'out of range'
            ELSE 'untracked' END AS status,
       CAST(gb AS DECIMAL(38,2)) AS gb, CAST(reported_gb AS DECIMAL(38,2)) AS reported_gb
FROM every_order LEFT JOIN own USING (order_id) LEFT JOIN credited USING (order_id)"""


ORDER_MONEY_LEDGER_SQL = ORDER_RECONCILIATION_SQL.split("every_order AS (")[0].replace(
    "SELECT order_id, gb, coalesce(", "SELECT order_id, log_date, content_name, page_campaign, coalesce(", 1
) + """shares AS (
  SELECT DISTINCT order_id, log_date, content_name, coalesce(page_campaign, 'NO CAMPAIGN') AS page_campaign
  FROM credits WHERE campaigned AND NOT anomaly),
placed AS (
  SELECT *, COUNT(*) OVER (PARTITION BY order_id) AS parts,
         row_number() OVER (PARTITION BY order_id ORDER BY log_date, content_name, page_campaign) AS place
  FROM shares),
cents AS (
  SELECT order_id, """ + ", ".join(f"CAST(SUM({m}) * 100 AS BIGINT) AS {m}" for m in MONEY_COLUMNS) + """
  FROM (SELECT DISTINCT * FROM order_financials) GROUP BY order_id)
SELECT order_id, log_date, content_name, page_campaign, """ + ", ".join(
    # rounded down, and one cent more for the first parts
    f"CAST(CAST(({m} - ({m} % parts + parts) % parts) // parts + CAST(place <= ({m} % parts + parts) % parts AS INT) "
    f"AS DECIMAL(38,2)) / 100 AS DECIMAL(38,2)) AS {m}" for m in MONEY_COLUMNS
) + """
FROM placed LEFT JOIN cents USING (order_id)"""


def _version(name: str, *feeds: str) -> str:
    """A common table expression that sums the report per campaign and deal-day."""
    return f"""{name} AS (
  {_with(*feeds, *_UP_TO_SPLIT)}
  SELECT log_date, content_name, page_campaign, SUM(in_campaign_impressions) AS impressions,
         SUM(in_campaign_orders) AS orders, SUM(in_campaign_gb) AS gb
  FROM split GROUP BY log_date, content_name, page_campaign)"""


def _in_time(feed: str, day: str) -> str:
    return (
        f"{feed} AS (SELECT * FROM main.{feed} "
        f"WHERE epoch_us(loaded_at) <= epoch_us(CAST({day} AS TIMESTAMP)) + 30 * 3600000000)"
    )


REPORT_RESTATEMENTS_SQL = "WITH " + _version(
    "published", _in_time("clickstream", "event_date"), _in_time("widget_contents", "log_date"),
    _in_time("deal_views", "event_date"),
) + ",\n" + _version("latest") + """
SELECT log_date, content_name, page_campaign,
       CAST(coalesce(p.impressions, 0) AS BIGINT) AS first_impressions,
       CAST(coalesce(l.impressions, 0) AS BIGINT) AS current_impressions,
       CAST(coalesce(p.orders, 0) AS BIGINT) AS first_orders, CAST(coalesce(l.orders, 0) AS BIGINT) AS current_orders,
       CAST(p.gb AS DECIMAL(38,2)) AS first_gb, CAST(l.gb AS DECIMAL(38,2)) AS current_gb
FROM published p FULL JOIN latest l USING (log_date, content_name, page_campaign)
WHERE coalesce(p.impressions, 0) <> coalesce(l.impressions, 0) OR coalesce(p.orders, 0) <> coalesce(l.orders, 0)
   OR p.gb IS DISTINCT FROM l.gb"""
