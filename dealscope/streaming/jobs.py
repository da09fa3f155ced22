"""Streaming jobs over the clickstream, widget and deal-view feeds.

Each ``start_*`` function starts a streaming query whose checkpoint and
working tables live under ``workspace``; starting it again with the same
workspace resumes where it stopped.  ``trigger`` defaults to processing
everything available and stopping (``availableNow``); pass a processing-time
trigger to run continuously.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException

from dealscope.config import DEFAULT_CONFIG, ReportConfig
from dealscope.operators import metrics, report
from dealscope.operators.attribution import CLICK_COLUMNS
from dealscope.plans.loads import metrics_schema, report_schema, restrict_to_days
from dealscope.sources.catalog import Sources
from dealscope.sources.schemas import DAY_COLUMNS, FEEDS
from dealscope.sources.tables import read_daily, read_days
from dealscope.streaming.feeds import read_feed
from dealscope.streaming.sinks import LandAndRecompute, tag_feed, utc_day, wide_columns

def _fields(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


HUMAN_SCHEMA = _fields(("page_view_id", T.LongType()), ("page_campaign", T.StringType()), ("event_date", T.DateType()))
IMPRESSION_COUNT_SCHEMA = _fields(
    ("log_date", T.DateType()), ("content_name", T.StringType()), ("rows", T.LongType()), ("pages", T.LongType())
)
HOURLY_SCHEMA = _fields(
    ("window_start", T.TimestampType()),
    *[(c, T.LongType()) for c in ("rows", "human_rows", "bot_rows", "unknown_rows", "human_page_views")],
    ("window_day", T.DateType()),
)


def _start(stream: DataFrame, handler, workspace: str, name: str, trigger: Mapping | None) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", f"{workspace}/_checkpoint")
    writer = writer.queryName(f"{name}_{abs(hash(workspace)) % 10**8}")
    return writer.trigger(**(trigger or {"availableNow": True})).start()


# Human clickstream -----------------------------------------------------------


class AppendNewHumanRows:
    """Append the batch's distinct human (page view, campaign, day) rows not yet in the table.

    The table itself is the de-duplication state: the batch is anti-joined
    with the stored partitions of the days it touches (NULL campaign matches
    NULL), so a repeat arriving later, or a replayed batch, adds nothing, and
    no streaming state grows with the data.
    """

    def __init__(self, output: str):
        self.output = output

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = batch.where(F.col("bot_ind") == 0).select(*CLICK_COLUMNS).distinct().persist()
        try:
            days = [r[0] for r in rows.select("event_date").distinct().collect()]
            if not days:
                return
            stored = read_days(spark, self.output, HUMAN_SCHEMA, "event_date", days).alias("s")
            cond = [
                F.col("n.page_view_id") == F.col("s.page_view_id"),
                F.col("n.event_date") == F.col("s.event_date"),
                F.col("n.page_campaign").eqNullSafe(F.col("s.page_campaign")),
            ]
            fresh = rows.alias("n").join(stored, cond, "left_anti").select(*CLICK_COLUMNS)
            fresh.write.mode("append").partitionBy("event_date").parquet(self.output)
        finally:
            rows.unpersist()


def start_human_clickstream(
    spark: SparkSession, feed_path: str, workspace: str, trigger: Mapping | None = None, files_per_trigger: int | None = None
) -> StreamingQuery:
    stream = read_feed(spark, "clickstream", feed_path, files_per_trigger)
    return _start(stream, AppendNewHumanRows(f"{workspace}/table"), workspace, "human_clickstream", trigger)


def human_clickstream_table(spark: SparkSession, workspace: str) -> DataFrame:
    return read_daily(spark, f"{workspace}/table", HUMAN_SCHEMA)


# Impression counts -------------------------------------------------------------


def impression_counts(widgets: DataFrame, days: list, content_type: str = "deal") -> DataFrame:
    """Rows (repeats counted) and distinct pages per deal-day, for the given days."""
    shown = widgets.where((F.col("content_type") == F.lit(content_type)) & F.col("log_date").isin(days))
    return shown.groupBy("log_date", "content_name").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("page_id").alias("pages")
    )


def start_impression_counts(
    spark: SparkSession, feed_path: str, workspace: str, trigger: Mapping | None = None, files_per_trigger: int | None = None
) -> StreamingQuery:
    sink = LandAndRecompute(
        workspace,
        {"widget_contents": "log_date"},
        lambda landed, days: impression_counts(landed["widget_contents"], days),
        f"{workspace}/table",
        IMPRESSION_COUNT_SCHEMA,
        "log_date",
    )
    stream = read_feed(spark, "widget_contents", feed_path, files_per_trigger)
    return _start(stream, sink, workspace, "impression_counts", trigger)


def impression_counts_table(spark: SparkSession, workspace: str) -> DataFrame:
    return read_daily(spark, f"{workspace}/table", IMPRESSION_COUNT_SCHEMA)


# Deal metrics and the campaign report -------------------------------------------


def _feed_stream(spark: SparkSession, feed_path: str, files_per_trigger: int | None) -> DataFrame:
    columns = wide_columns({name: DAY_COLUMNS[name] for name in FEEDS})
    out = None
    for name in FEEDS:
        tagged = tag_feed(read_feed(spark, name, feed_path, files_per_trigger), name, columns)
        out = tagged if out is None else out.unionByName(tagged)
    return out


def _in_range(days: list, config: ReportConfig, months_only: bool) -> list:
    keep = [d for d in days if config.start <= d <= config.end]
    return [d for d in keep if d.month in config.months] if months_only else keep


def _recompute_metrics(static: Sources, config: ReportConfig):
    def run(landed: Mapping[str, DataFrame], days: list) -> DataFrame:
        days = _in_range(days, config, months_only=False) or [config.start]
        src = restrict_to_days(static.replace(**landed), days)
        return metrics.deal_metrics(src, config.with_range(min(days), max(days)))

    return run


def _recompute_report(static: Sources, config: ReportConfig):
    def run(landed: Mapping[str, DataFrame], days: list) -> DataFrame:
        days = _in_range(days, config, months_only=True) or [config.start]
        src = restrict_to_days(static.replace(**landed), days)
        cfg = config.with_range(min(days), max(days))
        return report.campaign_report(metrics.deal_metrics(src, cfg), cfg)

    return run


def _multi_feed_sink(workspace: str, recompute, schema: T.StructType, config: ReportConfig, months_only: bool):
    """A sink over the three feeds that only ever replaces days the job reports."""

    def bounded(landed, days):
        kept = _in_range(days, config, months_only)
        rows = recompute(landed, days)
        return rows.where(F.col("log_date").isin(kept) if kept else F.lit(False))

    return LandAndRecompute(workspace, {n: DAY_COLUMNS[n] for n in FEEDS}, bounded, f"{workspace}/table", schema, "log_date")


def start_deal_metrics(
    spark: SparkSession,
    feed_path: str,
    static: Sources,
    workspace: str,
    config: ReportConfig = DEFAULT_CONFIG,
    trigger: Mapping | None = None,
    files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Deal metrics kept exact as feed rows arrive; a late row redoes its day."""
    sink = _multi_feed_sink(workspace, _recompute_metrics(static, config), metrics_schema(), config, False)
    return _start(_feed_stream(spark, feed_path, files_per_trigger), sink, workspace, "deal_metrics", trigger)


def deal_metrics_table(spark: SparkSession, workspace: str) -> DataFrame:
    try:
        return read_daily(spark, f"{workspace}/table", metrics_schema())
    except AnalysisException:
        return spark.createDataFrame([], metrics_schema())


def start_campaign_report(
    spark: SparkSession,
    feed_path: str,
    static: Sources,
    workspace: str,
    config: ReportConfig = DEFAULT_CONFIG,
    trigger: Mapping | None = None,
    files_per_trigger: int | None = None,
) -> StreamingQuery:
    """The campaign report kept exact as feed rows arrive; a late row replaces its day's rows."""
    sink = _multi_feed_sink(workspace, _recompute_report(static, config), report_schema(spark), config, True)
    return _start(_feed_stream(spark, feed_path, files_per_trigger), sink, workspace, "campaign_report", trigger)


def campaign_report_table(spark: SparkSession, workspace: str) -> DataFrame:
    try:
        return read_daily(spark, f"{workspace}/table", report_schema(spark))
    except AnalysisException:
        return spark.createDataFrame([], report_schema(spark))


# Hourly bot traffic ---------------------------------------------------------------


def hourly_traffic(clicks: DataFrame, days: list | None = None) -> DataFrame:
    """Human, bot and unflagged rows per UTC hour of ``event_ts``, with distinct human page views."""
    if days is not None:
        clicks = clicks.where(utc_day(F.col("event_ts")).isin(days))
    human = F.col("bot_ind") == 0
    hour = F.window("event_ts", "1 hour").start.alias("window_start")
    out = clicks.groupBy(hour).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.when(human, 1).otherwise(0)).cast("long").alias("human_rows"),
        F.sum(F.when(F.col("bot_ind") == 1, 1).otherwise(0)).cast("long").alias("bot_rows"),
        F.sum(F.when(F.col("bot_ind").isNull() | ~F.col("bot_ind").isin(0, 1), 1).otherwise(0)).cast("long").alias("unknown_rows"),
        F.count_distinct(F.when(human, F.col("page_view_id"))).alias("human_page_views"),
    )
    return out.withColumn("window_day", utc_day(F.col("window_start")))


def start_bot_traffic(
    spark: SparkSession, feed_path: str, workspace: str, trigger: Mapping | None = None, files_per_trigger: int | None = None
) -> StreamingQuery:
    sink = LandAndRecompute(
        workspace,
        {"clickstream": "event_date"},
        lambda landed, days: hourly_traffic(landed["clickstream"], days),
        f"{workspace}/table",
        HOURLY_SCHEMA,
        "window_day",
        day_of={"clickstream": utc_day(F.col("event_ts"))},
    )
    stream = read_feed(spark, "clickstream", feed_path, files_per_trigger)
    return _start(stream, sink, workspace, "bot_traffic", trigger)


def bot_traffic_table(spark: SparkSession, workspace: str) -> DataFrame:
    return read_daily(spark, f"{workspace}/table", HOURLY_SCHEMA).drop("window_day")


__all__ = [
    "hourly_traffic",
    "impression_counts",
    "start_bot_traffic",
    "start_campaign_report",
    "start_deal_metrics",
    "start_human_clickstream",
    "start_impression_counts",
]
