"""The physical plans keep the properties the jobs rely on at scale."""

import datetime as dt
from contextlib import contextmanager

import pytest

from dealscope.config import ReportConfig
from dealscope.operators import attribution, metrics, report
from dealscope.sources.catalog import Sources

CFG = ReportConfig()


@contextmanager
def without_broadcasts(spark):
    """Plans as for tables too large to broadcast."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        yield
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


@pytest.fixture(scope="module")
def plan(spark, sf_small):
    src = Sources.from_parquet(spark, sf_small)
    df = report.campaign_report(metrics.deal_metrics(src, CFG), CFG)
    return df._jdf.queryExecution().executedPlan().toString() + df._jdf.queryExecution().optimizedPlan().toString()


def test_no_cartesian_product_or_python(plan):
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython", "PythonUDF"):
        assert bad not in plan


def test_filters_and_columns_reach_the_scans(spark, sf_small):
    src = Sources.from_parquet(spark, sf_small)
    details = attribution.credited_impressions(src, CFG)
    text = details._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(content_type), IsNotNull(log_date), EqualTo(content_type,deal)" in text
    assert "PushedFilters: [IsNotNull(bot_ind), IsNotNull(event_date), EqualTo(bot_ind,0)" in text
    assert "ReadSchema: struct<log_date:date,content_name:string,content_type:string,page_id:bigint>" in text


def test_daily_metrics_has_no_row_expansion(spark, sf_small):
    src = Sources.from_parquet(spark, sf_small)
    daily = metrics.daily_metrics(attribution.credited_impressions(src, CFG))
    assert "Expand" not in daily._jdf.queryExecution().executedPlan().toString()


def test_daily_metrics_scan_the_widget_table_once(spark, sf_small):
    src = Sources.from_parquet(spark, sf_small)
    daily = metrics.daily_metrics(attribution.credited_impressions(src, CFG))
    text = daily._jdf.queryExecution().executedPlan().toString()
    assert text.count("ReadSchema: struct<log_date:date,content_name:string,content_type:string,page_id:bigint>") == 1


def test_impressions_are_shuffled_once(spark, sf_small):
    with without_broadcasts(spark):
        details = attribution.credited_impressions(Sources.from_parquet(spark, sf_small), CFG)
        lines = details._jdf.queryExecution().executedPlan().toString().split("\n")
    scan = next(i for i, line in enumerate(lines) if "content_type:string,page_id:bigint" in line)
    depth, above = len(lines[scan]) - len(lines[scan].lstrip(" :+-")), []
    for line in reversed(lines[:scan]):  # the nodes that the scan's rows pass through
        if (here := len(line) - len(line.lstrip(" :+-"))) < depth:
            depth = here
            above.append(line)
    shuffles = [line.split("hashpartitioning(")[1].split("#")[0] for line in above if "Exchange" in line]
    assert shuffles == ["page_id"]


def test_joins_by_page_view_use_the_tasks_that_large_tables_need(spark, sf_small):
    with without_broadcasts(spark):
        src = Sources.from_parquet(spark, sf_small)
        assert src.partitions == 1
        text = [
            attribution.seen_impressions(src.replace(partitions=n), CFG)._jdf.queryExecution().executedPlan().toString()
            for n in (1, 50)
        ]
    assert ", 50)" not in text[0] and text[1].count(", 50)") >= 3  # clicks, page views and widgets


def test_metrics_and_report_use_the_tasks_that_large_tables_need(spark, sf_small):
    with without_broadcasts(spark):
        src = Sources.from_parquet(spark, sf_small).replace(partitions=50)
        df = report.campaign_report(metrics.deal_metrics(src, CFG), CFG)
        lines = df._jdf.queryExecution().executedPlan().toString().split("\n")
    shuffles = [line.split("hashpartitioning(")[1] for line in lines if "hashpartitioning(log_date" in line or "hashpartitioning(content_name" in line]
    assert shuffles and all(", 50)" in shuffle for shuffle in shuffles)
