"""Named data-quality queries, each a function of (spark, source folder)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dealscope.config import DEFAULT_CONFIG
from dealscope.operators import attribution, quality
from dealscope.plans.pipeline import IMPRESSION_DETAILS_SQL, ORDERED_DEAL_VIEWS_SQL, source, sources
from dealscope.sources.schemas import SCHEMAS
from dealscope.sources.tables import scratch_dir


def unattributed_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ordered deal views that credit no impression."""
    src = sources(spark, source_dir)
    details = attribution.credited_impressions(src, DEFAULT_CONFIG)
    ordered = attribution.ordered_deal_views(src.deal_views, DEFAULT_CONFIG)
    return quality.unattributed_orders(ordered, details)


def mixed_bot_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Page views with both human and bot rows on one day."""
    return quality.mixed_bot_pages(source(spark, source_dir, "clickstream"))


def multi_campaign_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Human page views carrying two or more campaigns."""
    return quality.multi_campaign_pages(source(spark, source_dir, "clickstream"))


def multi_type_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Page views with more than one page type or header on a day."""
    return quality.multi_type_pages(
        source(spark, source_dir, "page_views"), source(spark, source_dir, "page_views_archive"), DEFAULT_CONFIG
    )


def era_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Page views in both the current and the archive page table."""
    return quality.era_conflicts(source(spark, source_dir, "page_views"), source(spark, source_dir, "page_views_archive"))


def campaign_spelling_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    """Campaign spellings reported as different campaigns."""
    return quality.campaign_spelling_variants(source(spark, source_dir, "clickstream"))


def bot_traffic_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily human, bot and unflagged traffic."""
    return quality.bot_traffic_daily(source(spark, source_dir, "clickstream"))


def source_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows, NULLs and distinct values of every source column."""
    return quality.source_profile(sources(spark, source_dir))


def repeated_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact repeats per source table."""
    return quality.repeated_rows(sources(spark, source_dir))


def unknown_permalinks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Impressions of permalinks missing from the catalog."""
    return quality.unknown_permalinks(
        source(spark, source_dir, "widget_contents"), source(spark, source_dir, "deals"), DEFAULT_CONFIG
    )


def uncategorized_deals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Catalog deals without a category row."""
    return quality.uncategorized_deals(source(spark, source_dir, "deals"), source(spark, source_dir, "deal_attributes"))


def multi_category_deals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Deals with more than one category."""
    return quality.multi_category_deals(source(spark, source_dir, "deal_attributes"))


def ambiguous_permalinks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Permalinks held by more than one deal key."""
    return quality.ambiguous_permalinks(source(spark, source_dir, "deals"))


def orders_without_financials(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ordered deal views whose order has no money row."""
    return quality.orders_without_financials(
        source(spark, source_dir, "deal_views"), source(spark, source_dir, "order_financials"), DEFAULT_CONFIG
    )


def restated_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders with more than one differing money row."""
    return quality.restated_orders(source(spark, source_dir, "order_financials"))


def late_days_to_reload(spark: SparkSession, source_dir: str) -> DataFrame:
    """Event days that received rows after their daily load closed (30 hours)."""
    return quality.late_days_to_reload(sources(spark, source_dir), close_hours=30.0)


def quarantine_null_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Split fact sources into usable rows and a NULL-key quarantine, written as tables."""
    out = scratch_dir(spark, "quarantine")
    return quality.quarantine_null_keys(sources(spark, source_dir), f"{out}/kept", f"{out}/quarantine")


# Reference SQL (DuckDB) -----------------------------------------------------

UNATTRIBUTED_ORDERS_SQL = f"""WITH ordered AS (
{ORDERED_DEAL_VIEWS_SQL}
), details AS (
{IMPRESSION_DETAILS_SQL}
)
SELECT o.* FROM ordered o
WHERE NOT EXISTS (
  SELECT 1 FROM details d
  WHERE d.page_id = o.parent_page_view_id AND d.log_date = o.event_date AND d.order_id = o.order_id)"""

MIXED_BOT_PAGES_SQL = """
SELECT page_view_id, event_date,
       CAST(SUM(CASE WHEN bot_ind = 0 THEN 1 ELSE 0 END) AS BIGINT) AS human_rows,
       CAST(SUM(CASE WHEN bot_ind = 1 THEN 1 ELSE 0 END) AS BIGINT) AS bot_rows
FROM clickstream GROUP BY page_view_id, event_date
HAVING SUM(CASE WHEN bot_ind = 0 THEN 1 ELSE 0 END) > 0 AND SUM(CASE WHEN bot_ind = 1 THEN 1 ELSE 0 END) > 0"""

MULTI_CAMPAIGN_PAGES_SQL = """
SELECT page_view_id, event_date, list_sort(list(DISTINCT page_campaign)) AS campaigns
FROM clickstream WHERE bot_ind = 0 AND page_campaign IS NOT NULL
GROUP BY page_view_id, event_date HAVING COUNT(DISTINCT page_campaign) >= 2"""

MULTI_TYPE_PAGES_SQL = """
WITH pages AS (
  SELECT page_view_id, event_date, page_type_name, browse_header FROM page_views WHERE event_date >= DATE '2015-01-01'
  UNION ALL
  SELECT page_view_id, event_date, page_type_name, browse_header FROM page_views_archive WHERE event_date < DATE '2015-01-01')
SELECT page_view_id, event_date, CAST(COUNT(DISTINCT (page_type_name, browse_header)) AS BIGINT) AS variants
FROM pages GROUP BY page_view_id, event_date HAVING COUNT(DISTINCT (page_type_name, browse_header)) >= 2"""

ERA_CONFLICTS_SQL = """
SELECT c.page_view_id, c.current_rows, a.archive_rows
FROM (SELECT page_view_id, CAST(COUNT(*) AS BIGINT) AS current_rows FROM page_views GROUP BY page_view_id) c
JOIN (SELECT page_view_id, CAST(COUNT(*) AS BIGINT) AS archive_rows FROM page_views_archive GROUP BY page_view_id) a
  ON a.page_view_id = c.page_view_id"""

CAMPAIGN_SPELLING_VARIANTS_SQL = r"""
WITH named AS (
  SELECT replace(lower(regexp_replace(page_campaign, '^\s+|\s+$', '', 'g')), '_', '-') AS normal_form, page_campaign
  FROM clickstream WHERE page_campaign IS NOT NULL)
SELECT normal_form, list_sort(list(DISTINCT page_campaign)) AS variants, CAST(COUNT(*) AS BIGINT) AS rows
FROM named GROUP BY normal_form HAVING COUNT(DISTINCT page_campaign) >= 2"""

BOT_TRAFFIC_DAILY_SQL = """
SELECT event_date, CAST(COUNT(*) AS BIGINT) AS rows,
       CAST(COUNT(*) FILTER (WHERE bot_ind = 0) AS BIGINT) AS human_rows,
       CAST(COUNT(*) FILTER (WHERE bot_ind = 1) AS BIGINT) AS bot_rows,
       CAST(COUNT(*) FILTER (WHERE bot_ind IS NULL OR bot_ind NOT IN (0, 1)) AS BIGINT) AS unknown_rows,
       CAST(COUNT(DISTINCT page_view_id) FILTER (WHERE bot_ind = 0) AS BIGINT) AS human_page_views
FROM clickstream GROUP BY event_date"""

SOURCE_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{table}' AS table_name, '{field.name}' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows, "
    f"CAST(COUNT(*) - COUNT({field.name}) AS BIGINT) AS nulls, "
    f"CAST(COUNT(DISTINCT {field.name}) AS BIGINT) AS distinct_values FROM {table}"
    for table, schema in SCHEMAS.items()
    for field in schema.fields
)

REPEATED_ROWS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{table}' AS table_name, CAST(COUNT(*) AS BIGINT) AS rows, "
    f"CAST((SELECT COUNT(*) FROM (SELECT DISTINCT {', '.join(schema.fieldNames())} FROM {table})) AS BIGINT) AS distinct_rows, "
    f"CAST(COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT {', '.join(schema.fieldNames())} FROM {table})) AS BIGINT) AS repeated "
    f"FROM {table}"
    for table, schema in SCHEMAS.items()
)

UNKNOWN_PERMALINKS_SQL = """
SELECT content_name, CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT(DISTINCT page_id) AS BIGINT) AS pages,
       MIN(log_date) AS first_date, MAX(log_date) AS last_date
FROM widget_contents
WHERE content_type = 'deal' AND log_date BETWEEN DATE '2014-09-01' AND DATE '2015-07-31'
  AND NOT EXISTS (SELECT 1 FROM deals d WHERE d.permalink = widget_contents.content_name)
GROUP BY content_name"""

UNCATEGORIZED_DEALS_SQL = """
SELECT deal_key, permalink FROM deals d
WHERE NOT EXISTS (SELECT 1 FROM deal_attributes a WHERE a.deal_key = d.deal_key)"""

MULTI_CATEGORY_DEALS_SQL = """
SELECT deal_key, list_sort(list(DISTINCT category) FILTER (WHERE category IS NOT NULL)) AS categories,
       CAST(COUNT(*) AS BIGINT) AS attribute_rows
FROM deal_attributes GROUP BY deal_key HAVING COUNT(DISTINCT category) >= 2"""

AMBIGUOUS_PERMALINKS_SQL = """
SELECT permalink, list_sort(list(DISTINCT deal_key)) AS deal_keys
FROM deals GROUP BY permalink HAVING COUNT(DISTINCT deal_key) >= 2"""

ORDERS_WITHOUT_FINANCIALS_SQL = """
SELECT order_id, CAST(COUNT(*) AS BIGINT) AS deal_views, MIN(event_date) AS first_date
FROM deal_views v
WHERE order_id IS NOT NULL AND event_date BETWEEN DATE '2014-09-01' AND DATE '2015-07-31'
  AND NOT EXISTS (SELECT 1 FROM order_financials f WHERE f.order_id = v.order_id)
GROUP BY order_id"""

RESTATED_ORDERS_SQL = """
SELECT order_id, CAST(COUNT(*) AS BIGINT) AS versions, CAST(SUM(n) AS BIGINT) AS rows
FROM (SELECT order_id, gb, gr, nob, nor, units_sold, COUNT(*) AS n FROM order_financials
      GROUP BY order_id, gb, gr, nob, nor, units_sold)
GROUP BY order_id HAVING COUNT(*) >= 2"""

LATE_DAYS_TO_RELOAD_SQL = "\nUNION ALL\n".join(
    f"SELECT '{table}' AS table_name, {day} AS event_day, CAST(COUNT(*) AS BIGINT) AS late_rows, "
    f"MAX(loaded_at) AS last_loaded_at FROM {table} "
    f"WHERE {day} IS NOT NULL AND epoch_us(loaded_at) > epoch_us(CAST({day} AS TIMESTAMP)) + 30 * 3600000000 "
    f"GROUP BY {day}"
    for table, day in (("clickstream", "event_date"), ("widget_contents", "log_date"), ("deal_views", "event_date"))
)

QUARANTINE_NULL_KEYS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{table}' AS table_name, CAST(COUNT(*) AS BIGINT) AS rows, "
    f"CAST(COUNT(*) FILTER (WHERE {' AND '.join(c + ' IS NOT NULL' for c in keys)}) AS BIGINT) AS kept, "
    f"CAST(COUNT(*) FILTER (WHERE NOT ({' AND '.join(c + ' IS NOT NULL' for c in keys)})) AS BIGINT) AS quarantined "
    f"FROM {table}"
    for table, keys in quality.QUARANTINE_KEYS.items()
)
