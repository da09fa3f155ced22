"""Named streaming queries, each a function of (spark, source folder).

Each streams the feed tables of the folder from a fresh workspace under the
shared folder until everything available is processed, then returns the
maintained table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dealscope.config import DEFAULT_CONFIG
from dealscope.sources.catalog import Sources
from dealscope.sources.tables import scratch_dir
from dealscope.streaming import jobs


def stream_human_clickstream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Human page-view campaigns maintained from the clickstream feed."""
    ws = scratch_dir(spark, "stream_human_clickstream")
    jobs.start_human_clickstream(spark, source_dir, ws).awaitTermination()
    return jobs.human_clickstream_table(spark, ws)


def stream_impression_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Running impression rows and pages per deal-day from the widget feed."""
    ws = scratch_dir(spark, "stream_impression_counts")
    jobs.start_impression_counts(spark, source_dir, ws).awaitTermination()
    return jobs.impression_counts_table(spark, ws)


def stream_deal_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Deal metrics maintained from the three feeds."""
    ws = scratch_dir(spark, "stream_deal_metrics")
    static = Sources.from_parquet(spark, source_dir)
    jobs.start_deal_metrics(spark, source_dir, static, ws, DEFAULT_CONFIG).awaitTermination()
    return jobs.deal_metrics_table(spark, ws)


def stream_campaign_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """The campaign report maintained from the three feeds."""
    ws = scratch_dir(spark, "stream_campaign_report")
    static = Sources.from_parquet(spark, source_dir)
    jobs.start_campaign_report(spark, source_dir, static, ws, DEFAULT_CONFIG).awaitTermination()
    return jobs.campaign_report_table(spark, ws)


def stream_bot_traffic(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hourly human, bot and unflagged traffic from the clickstream feed."""
    ws = scratch_dir(spark, "stream_bot_traffic")
    jobs.start_bot_traffic(spark, source_dir, ws).awaitTermination()
    return jobs.bot_traffic_table(spark, ws)


# Reference SQL (DuckDB) ------------------------------------------------------

STREAM_HUMAN_CLICKSTREAM_SQL = """
SELECT DISTINCT page_view_id, page_campaign, event_date FROM clickstream WHERE bot_ind = 0"""

STREAM_IMPRESSION_COUNTS_SQL = """
SELECT log_date, content_name, CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT(DISTINCT page_id) AS BIGINT) AS pages
FROM widget_contents WHERE content_type = 'deal' AND log_date IS NOT NULL
GROUP BY log_date, content_name"""

STREAM_BOT_TRAFFIC_SQL = """
SELECT make_timestamp(CAST(epoch_us(date_trunc('hour', event_ts)) AS BIGINT)) AS window_start,
       CAST(COUNT(*) AS BIGINT) AS rows,
       CAST(COUNT(*) FILTER (WHERE bot_ind = 0) AS BIGINT) AS human_rows,
       CAST(COUNT(*) FILTER (WHERE bot_ind = 1) AS BIGINT) AS bot_rows,
       CAST(COUNT(*) FILTER (WHERE bot_ind IS NULL OR bot_ind NOT IN (0, 1)) AS BIGINT) AS unknown_rows,
       CAST(COUNT(DISTINCT page_view_id) FILTER (WHERE bot_ind = 0) AS BIGINT) AS human_page_views
FROM clickstream GROUP BY 1"""
