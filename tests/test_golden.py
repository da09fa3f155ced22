from collections import Counter

import pytest

from dealscope.config import ReportConfig
from dealscope.operators import attribution, metrics, report
from tests.golden import expected_report_rows, golden_sources


def rows(df):
    return Counter(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def golden(spark):
    return golden_sources(spark)


def build_report(sources, config):
    return report.campaign_report(metrics.deal_metrics(sources, config), config)


def test_golden_report(golden):
    assert rows(build_report(golden, ReportConfig())) == Counter(expected_report_rows())


def test_report_columns(golden):
    df = build_report(golden, ReportConfig())
    assert df.columns[:5] == ["page_campaign", "content_name", "category", "log_date", "browse_header"]
    assert len(df.columns) == 23
    assert dict(df.dtypes)["in_campaign_gb"] == "decimal(38,2)"
    assert dict(df.dtypes)["total_impressions"] == "bigint"


@pytest.mark.parametrize("mode, gb", [("set", 50), ("seed", 100), ("bag", 200)])
def test_duplicate_modes_change_money(golden, mode, gb):
    df = build_report(golden, ReportConfig(duplicates=mode))
    got = [r.in_campaign_gb for r in df.collect()
           if (r.page_campaign, r.content_name, r.browse_header) == ("summer", "spa", "local")]
    assert got == [gb]


def test_starting_in_august_changes_nothing(golden):
    import datetime as dt

    wide = build_report(golden, ReportConfig(start=dt.date(2014, 8, 1)))
    assert rows(wide) == Counter(expected_report_rows())


def test_stage_counts(golden):
    cfg = ReportConfig()
    assert attribution.human_clickstream(golden.clickstream, cfg).count() == 8
    assert attribution.ordered_deal_views(golden.deal_views, cfg).count() == 6
    assert attribution.impression_details(golden, cfg).count() == 14
    assert attribution.impression_details(golden, cfg.replace(duplicates="seed")).count() == 15
    assert attribution.impression_details(golden, cfg.replace(duplicates="bag")).count() == 19
    assert metrics.deal_metrics(golden, cfg).count() == 13
