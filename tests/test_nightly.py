"""The nightly report: late rows, incomplete feeds, withdrawn days and failed runs."""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from dealscope.config import ReportConfig
from dealscope.operators import audit, metrics, report
from dealscope.plans.nightly import NightlyReport
from dealscope.sources.catalog import Sources
from dealscope.sources.schemas import FEEDS

CFG = ReportConfig().with_range(dt.date(2015, 1, 1), dt.date(2015, 1, 16))
NIGHTS = [dt.datetime(2015, 1, day, 3, tzinfo=dt.timezone.utc) for day in (6, 13)]


@pytest.fixture(scope="module")
def src(spark, sf_small):
    return Sources.from_parquet(spark, sf_small)


def loaded(src, until):
    return src.replace(**{name: getattr(src, name).where(F.col("loaded_at") <= F.lit(until)) for name in FEEDS})


def due(src):
    """The report of the days whose feeds are complete, computed at once."""
    held = audit.feed_completeness(src, CFG).where("NOT complete").select(F.col("event_day").alias("log_date"))
    rows = report.campaign_report(metrics.deal_metrics(src, CFG), CFG)
    return sorted(map(str, rows.join(held, "log_date", "left_anti").select(rows.columns).collect()))


def content(job):
    return sorted(map(str, job.table().collect()))


def test_any_sequence_of_nights_ends_in_the_same_report(src):
    job = NightlyReport(src, tempfile.mkdtemp(prefix="nights-"), CFG)
    for night in NIGHTS:
        job.run(night)
        assert content(job) == due(loaded(src, night))
    last = job.run()
    assert content(job) == due(src) and len(content(job)) > 0
    assert all(feeds for feeds in last.held_back.values())
    again = job.run()
    assert (again.published, again.withdrawn) == ([], []) and content(job) == due(src)


def test_a_day_that_lost_a_feed_is_withdrawn(src):
    folder = tempfile.mkdtemp(prefix="nights-")
    job = NightlyReport(src, folder, CFG)
    job.run()
    day = job.table().agg(F.min("log_date")).first()[0]
    job = NightlyReport(src.replace(page_views=src.page_views.where(F.col("event_date") != F.lit(day))), folder, CFG)
    night = job.run()
    assert day in night.withdrawn and "page_views" in night.held_back[day]
    assert content(job) == due(job.sources)
