"""Streams over feeds split into several files equal the batch results, across restarts."""

import datetime as dt
import os
import shutil
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from dealscope.config import ReportConfig
from dealscope.operators import attribution, metrics, report
from dealscope.sources.catalog import Sources
from dealscope.sources.schemas import FEEDS
from dealscope.streaming import jobs

CFG = ReportConfig().with_range(dt.date(2015, 1, 1), dt.date(2015, 3, 31))
CUTS = [dt.datetime(2015, 1, 20, tzinfo=dt.timezone.utc), dt.datetime(2015, 3, 1, tzinfo=dt.timezone.utc)]


def rows(df):
    return Counter(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def src(spark, sf_small):
    return Sources.from_parquet(spark, sf_small)


def write_feed_part(src, feed_dir, part, lower, upper):
    """Write the feed rows loaded in (lower, upper] as file number ``part`` of each feed."""
    for name in FEEDS:
        df = getattr(src, name)
        if lower is not None:
            df = df.where(F.col("loaded_at") > F.lit(lower))
        if upper is not None:
            df = df.where(F.col("loaded_at") <= F.lit(upper))
        df.coalesce(1).write.parquet(f"{feed_dir}/staging/{name}/{part}")
        staged = df.sparkSession.read.parquet(f"{feed_dir}/staging/{name}/{part}").inputFiles()[0]
        os.makedirs(f"{feed_dir}/{name}.parquet", exist_ok=True)
        shutil.copy(staged.removeprefix("file:"), f"{feed_dir}/{name}.parquet/part-{part}.parquet")


def run_in_three_arrivals(src, start_fn):
    feed_dir = tempfile.mkdtemp(prefix="feeds-")
    workspace = tempfile.mkdtemp(prefix="stream-")
    bounds = [None, *CUTS, None]
    for part in range(3):
        write_feed_part(src, feed_dir, part, bounds[part], bounds[part + 1])
        start_fn(feed_dir, workspace).awaitTermination()
    start_fn(feed_dir, workspace).awaitTermination()
    return workspace


def test_human_clickstream_stream(spark, src):
    ws = run_in_three_arrivals(src, lambda f, w: jobs.start_human_clickstream(spark, f, w, files_per_trigger=1))
    all_days = ReportConfig(start=dt.date(1900, 1, 1), end=dt.date(2100, 1, 1))
    assert rows(jobs.human_clickstream_table(spark, ws)) == rows(attribution.human_clickstream(src.clickstream, all_days))


def test_impression_counts_stream(spark, src):
    ws = run_in_three_arrivals(src, lambda f, w: jobs.start_impression_counts(spark, f, w, files_per_trigger=1))
    w = src.widget_contents.where((F.col("content_type") == "deal") & F.col("log_date").isNotNull())
    expected = w.groupBy("log_date", "content_name").agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("page_id").alias("pages"))
    assert rows(jobs.impression_counts_table(spark, ws)) == rows(expected)


def test_deal_metrics_and_report_streams(spark, src):
    ws = run_in_three_arrivals(src, lambda f, w: jobs.start_deal_metrics(spark, f, src, w, CFG, files_per_trigger=2))
    assert rows(jobs.deal_metrics_table(spark, ws)) == rows(metrics.deal_metrics(src, CFG))
    ws = run_in_three_arrivals(src, lambda f, w: jobs.start_campaign_report(spark, f, src, w, CFG, files_per_trigger=2))
    expected = report.campaign_report(metrics.deal_metrics(src, CFG), CFG)
    assert rows(jobs.campaign_report_table(spark, ws)) == rows(expected)


def test_bot_traffic_stream(spark, src):
    ws = run_in_three_arrivals(src, lambda f, w: jobs.start_bot_traffic(spark, f, w, files_per_trigger=1))
    assert rows(jobs.bot_traffic_table(spark, ws)) == rows(jobs.hourly_traffic(src.clickstream).drop("window_day"))


@pytest.mark.parametrize("parts", [1, 3])
def test_streams_read_the_named_table_alone(spark, src, tmp_path, parts):
    """One file or a folder of part files, with a table of a similar name beside it."""
    src.clickstream.repartition(parts).write.parquet(str(tmp_path / "made"))
    files = [f.removeprefix("file:") for f in spark.read.parquet(str(tmp_path / "made")).inputFiles()]
    feed = tmp_path / "feed"
    feed.mkdir()
    if parts == 1:
        shutil.copy(files[0], feed / "clickstream.parquet")
    else:
        shutil.copytree(tmp_path / "made", feed / "clickstream.parquet")
    shutil.copy(files[0], feed / "clickstream_sample.parquet")
    jobs.start_bot_traffic(spark, str(feed), str(tmp_path / "ws")).awaitTermination()
    expected = jobs.hourly_traffic(src.clickstream).drop("window_day")
    assert rows(jobs.bot_traffic_table(spark, str(tmp_path / "ws"))) == rows(expected)
