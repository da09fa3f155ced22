"""Estimated queries against their exact counterparts: exact rows, keys and money; counts within tolerance."""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from dealscope.config import ReportConfig
from dealscope.operators import attribution, estimates, metrics
from dealscope.plans import estimates as plans
from dealscope.sources.catalog import Sources
from tests.oracle import duckdb_connection

KEYS = ["log_date", "content_name", "category", "browse_header", "page_campaign"]
MONEY = ["gb", "gr", "nob", "nor"]


def close_enough(estimate, exact) -> bool:
    return abs(estimate - exact) <= 1 if exact < 20 else abs(estimate - exact) <= 0.05 * exact


def share_close(pairs) -> float:
    pairs = list(pairs)
    return sum(close_enough(e, x) for e, x in pairs) / max(1, len(pairs))


@pytest.mark.parametrize("folder", ["sf_mid", "odd_dir"])
def test_estimated_deal_metrics_keep_rows_and_money(spark, request, folder):
    src, cfg = Sources.from_parquet(spark, request.getfixturevalue(folder)), ReportConfig()
    exact = metrics.deal_metrics(src, cfg).alias("x")
    approx = estimates.approx_deal_metrics(src, cfg).alias("a")
    cond = [F.col(f"x.{k}").eqNullSafe(F.col(f"a.{k}")) for k in KEYS]
    joined = exact.join(approx, cond, "full_outer")
    unmatched = joined.where(F.col("x.impressions").isNull() | F.col("a.impressions").isNull()).count()
    assert unmatched == 0
    money_diff = joined.where(~F.expr(" AND ".join(f"x.{m} <=> a.{m}" for m in MONEY))).count()
    assert money_diff == 0
    rows = joined.select("x.impressions", "a.impressions", "x.orders", "a.orders").collect()
    assert rows
    assert share_close((r[1], r[0]) for r in rows) >= 0.99
    assert share_close((r[3], r[2]) for r in rows) >= 0.99


def test_estimated_campaign_reach(spark, sf_mid):
    cfg = ReportConfig()
    clicks = Sources.from_parquet(spark, sf_mid).clickstream
    human = attribution.human_clickstream(clicks, cfg)
    exact = human.groupBy("page_campaign", F.trunc("event_date", "month").alias("month")).agg(
        F.count_distinct("page_view_id").alias("exact")
    )
    approx = estimates.approx_campaign_reach(human)
    cond = [exact["page_campaign"].eqNullSafe(approx["page_campaign"]), exact["month"] == approx["month"]]
    rows = exact.join(approx, cond, "full_outer").select("exact", "page_views").collect()
    assert rows and all(r[0] is not None and r[1] is not None for r in rows)
    assert share_close((r[1], r[0]) for r in rows) >= 0.99


def close(rows, exact, keys):
    """Whether at least 99% of the estimates are within 5% of the exact counts, or within 1 of small ones."""
    assert {tuple(row[:keys]) for row in rows} == {tuple(row[:keys]) for row in exact}
    exact = {tuple(row[:keys]): row[keys:] for row in exact}
    for column in range(2):
        assert share_close((row[keys + column], exact[tuple(row[:keys])][column]) for row in rows) >= 0.99


def test_trailing_reach(spark, sf_small, sf_mid):
    for folder in (sf_small, sf_mid):
        rows = [tuple(r) for r in plans.trailing_campaign_reach(spark, folder).collect()]
        close(rows, duckdb_connection(folder).execute(plans.TRAILING_CAMPAIGN_REACH_SQL).fetchall(), 2)
