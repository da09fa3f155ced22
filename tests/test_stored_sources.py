"""Feeds stored by day and page view: whole, checked file by file, and joined without a shuffle."""

import tempfile
import uuid

import pytest

from dealscope.config import ReportConfig
from dealscope.operators import attribution
from dealscope.sources.by_page import buckets_for, rows_by_day, store_sources, stored_sources
from dealscope.sources.catalog import Sources, read_source
from dealscope.sources.schemas import DAY_COLUMNS, SchemaMismatch
from tests.test_plans import without_broadcasts

CFG = ReportConfig()


@pytest.fixture(scope="module")
def stored(spark, odd_dir):
    prefix = f"stored_{uuid.uuid4().hex[:8]}_"
    target = tempfile.mkdtemp(prefix="stored-")
    return prefix, target, store_sources(spark, odd_dir, target, prefix, buckets=2)


def test_stored_feeds_hold_the_same_rows(spark, odd_dir, stored):
    for name, feed in stored[2].items():
        source = read_source(spark, name, f"{odd_dir}/{name}.parquet")
        assert feed.schema == source.schema
        assert feed.exceptAll(source).isEmpty() and source.exceptAll(feed).isEmpty()


def test_storing_again_changes_nothing(spark, odd_dir, stored):
    prefix, target, feeds = stored
    before = sorted(map(str, rows_by_day(feeds).collect()))
    again = store_sources(spark, odd_dir, target, prefix, buckets=2)
    assert sorted(map(str, rows_by_day(again).collect())) == before


def test_a_day_opens_only_its_own_files(spark, stored):
    feed = stored[2]["widget_contents"]
    day = feed.where("log_date IS NOT NULL").first().log_date
    files = feed.where(feed.log_date == day).inputFiles()
    assert files and all(f"/log_date={day}/" in file for file in files)


def test_stored_pages_and_widgets_are_joined_where_they_lie(spark, odd_dir, stored):
    config = CFG.replace(start=CFG.cutover)
    with without_broadcasts(spark):
        seen = attribution.seen_impressions(stored_sources(spark, odd_dir, stored[0]), config)
        plan = seen._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "hashpartitioning" not in plan
        rows = seen.distinct()
        wanted = attribution.seen_impressions(Sources.from_parquet(spark, odd_dir), config).distinct()
        assert rows.count() == wanted.count() and rows.exceptAll(wanted).isEmpty()


@pytest.mark.parametrize("bad, message", [
    ("deal_key BIGINT, link STRING", "missing column permalink"), ("deal_key INT, permalink STRING", "deal_key is int"),
])
def test_one_bad_file_among_many_is_refused(spark, bad, message):
    folder = tempfile.mkdtemp(prefix="files-") + "/deals"
    spark.createDataFrame([(i, "x") for i in range(40)], "deal_key BIGINT, permalink STRING").repartition(8).write.parquet(folder)
    assert read_source(spark, "deals", folder).count() == 40
    spark.createDataFrame([(1, "x")], bad).coalesce(1).write.mode("append").parquet(folder)
    with pytest.raises(SchemaMismatch, match=f"{message}.*in 1 of 9 files"):
        read_source(spark, "deals", folder)


def test_day_folders_count_as_a_column(spark, odd_dir, stored):
    path = f"{stored[1]}/clickstream"
    assert read_source(spark, "clickstream", path).count() == stored[2]["clickstream"].count()


def test_number_of_buckets():
    assert [buckets_for(n) for n in (0, 1, 1 << 30, (1 << 30) + 1, 5 << 30)] == [1, 1, 1, 2, 8]
    assert set(DAY_COLUMNS) == {"clickstream", "page_views", "page_views_archive", "widget_contents", "deal_views"}
