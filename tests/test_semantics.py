"""One small case per attribution rule, on made-up rows."""

import datetime as dt
from collections import Counter

from dealscope.config import ReportConfig
from dealscope.operators import attribution, metrics, report
from tests.golden import ARCHIVE, CLICKS, DEAL_VIEWS, PAGES, WIDGETS, golden_sources

CFG = ReportConfig()


def metric_rows(sources, config=CFG):
    return {(r.content_name, r.category, r.browse_header, r.page_campaign): r
            for r in metrics.deal_metrics(sources, config).collect()}


def test_next_day_order_is_not_credited(spark):
    details = attribution.impression_details(golden_sources(spark), CFG).collect()
    assert 104 not in {r.order_id for r in details}


def test_bot_and_unflagged_rows_drop_only_themselves(spark):
    clicks = CLICKS + [(4, "summer", "2015-07-31", 0)]
    src = golden_sources(spark, clicks=clicks)
    pages = {r.page_view_id for r in attribution.human_clickstream(src.clickstream, CFG).collect()}
    assert 4 in pages and 8 not in pages


def test_null_header_survives_search_cleaning(spark):
    df = report.drop_search_anomalies(metrics.deal_metrics(golden_sources(spark), CFG), CFG)
    kept = {(r.content_name, r.browse_header, r.page_campaign) for r in df.collect()}
    assert ("spa", None, "gifts") in kept
    assert ("spa", "query-search", "summer") not in kept
    assert ("spa", "query-search", None) in kept


def test_order_without_financials_counts_with_null_money(spark):
    rows = metric_rows(golden_sources(spark))
    r = rows[("spa", "Beauty", None, "gifts")]
    assert r.orders == 1 and r.gb is None


def test_two_campaigns_each_get_full_credit(spark):
    rows = metric_rows(golden_sources(spark))
    assert rows[("spa", "Beauty", "local", "holiday")].gb == rows[("spa", "Beauty", "local", "gifts")].gb


def test_archive_wins_for_old_days(spark):
    pages = attribution.route_page_views(golden_sources(spark).page_views, golden_sources(spark).page_views_archive, CFG)
    headers = {(r.page_view_id, r.browse_header) for r in pages.collect()}
    assert (9, "local") in headers and (9, "wrong-era") not in headers


def test_page_with_two_types_yields_both(spark):
    src = golden_sources(spark, pages=PAGES + [(1, "deal", "local", "2015-07-31")])
    details = attribution.impression_details(src, CFG).where("page_id = 1 AND content_name = 'spa'").collect()
    assert {r.page_type_name for r in details} == {"browse", "deal"}
    m = metric_rows(src)[("spa", "Beauty", "local", "summer")]
    assert m.impressions == 1 and m.orders == 1


def test_page_on_two_days_is_matched_per_day(spark):
    clicks = CLICKS + [(1, "autumn", "2015-07-30", 0)]
    pages = PAGES + [(1, "browse", "local", "2015-07-30")]
    widgets = WIDGETS + [("2015-07-30", "spa", "deal", 1)]
    views = DEAL_VIEWS + [(1, 200, 10, "2015-07-31")]
    src = golden_sources(spark, clicks=clicks, pages=pages, widgets=widgets, deal_views=views)
    details = attribution.impression_details(src, CFG).where("page_id = 1 AND content_name = 'spa'").collect()
    by_day = {}
    for r in details:
        by_day.setdefault(r.log_date, set()).add((r.page_campaign, r.order_id))
    assert by_day[dt.date(2015, 7, 30)] == {("autumn", None)}
    assert ("summer", 200) in by_day[dt.date(2015, 7, 31)]


def test_source_label_value_is_not_merged_with_filled_rows(spark):
    clicks = CLICKS + [(3, "NO CAMPAIGN", "2015-07-31", 0)]
    src = golden_sources(spark, clicks=clicks)
    labelled = report.labelled_metrics(metrics.deal_metrics(src, CFG), CFG)
    spa = [r for r in labelled.collect() if r.content_name == "spa" and r.log_date == dt.date(2015, 7, 31)]
    label_rows = [r for r in spa if r.page_campaign == "NO CAMPAIGN"]
    assert len(label_rows) == 3
    assert {r.page_campaign_count for r in spa} == {3}


def test_august_keeps_null_campaigns_and_counts(spark):
    clicks = CLICKS + [(11, None, "2015-08-05", 0), (12, "summer", "2015-08-05", 0)]
    archive = ARCHIVE
    pages = PAGES + [(11, "browse", "local", "2015-08-05"), (12, "browse", "local", "2015-08-05")]
    widgets = WIDGETS + [("2015-08-05", "spa", "deal", 11), ("2015-08-05", "spa", "deal", 12)]
    cfg = CFG.replace(end=dt.date(2015, 8, 31))
    src = golden_sources(spark, clicks=clicks, pages=pages, archive=archive, widgets=widgets)
    labelled = report.labelled_metrics(metrics.deal_metrics(src, cfg), cfg)
    aug = [r for r in labelled.collect() if r.log_date == dt.date(2015, 8, 5)]
    assert {r.page_campaign for r in aug} == {None, "summer"}
    assert {r.page_campaign_count for r in aug} == {None}
    rep = report.campaign_report(metrics.deal_metrics(src, cfg), cfg)
    assert rep.where("log_date = DATE'2015-08-05'").count() == 0


def test_permalink_with_two_keys(spark):
    deals = [(10, "spa"), (11, "spa"), (20, "pizza"), (30, "yoga"), (40, "golf"), (50, "cruise")]
    attrs = [(10, "Beauty"), (11, "Beauty"), (20, "Food"), (30, "Fitness"), (50, "Travel"), (50, "Leisure")]
    src = golden_sources(spark, deals=deals, attributes=attrs)
    base = golden_sources(spark)
    assert Counter(map(tuple, metrics.deal_metrics(src, CFG).collect())) == Counter(
        map(tuple, metrics.deal_metrics(base, CFG).collect())
    )
    bag = metrics.deal_metrics(src, CFG.replace(duplicates="bag"))
    assert bag.count() > metrics.deal_metrics(base, CFG.replace(duplicates="bag")).count()


def test_empty_inputs_give_empty_report(spark):
    src = golden_sources(spark, clicks=[], widgets=[], deal_views=[])
    assert report.campaign_report(metrics.deal_metrics(src, CFG), CFG).count() == 0


def test_report_laws_hold(spark):
    rep = report.campaign_report(metrics.deal_metrics(golden_sources(spark), CFG), CFG).collect()
    totals = {}
    for r in rep:
        key = (r.log_date, r.content_name)
        totals.setdefault(key, [0, r.total_impressions, set()])
        totals[key][0] += r.in_campaign_impressions
        totals[key][2].add(r.page_campaign)
    for summed, total, campaigns in totals.values():
        assert summed == total
        assert campaigns - {"NO CAMPAIGN"}


def test_in_plus_out_is_total_before_repair(spark):
    split = report.in_out_split(metrics.deal_metrics(golden_sources(spark), CFG), CFG).collect()
    for r in split:
        for m in ("impressions", "orders", "gb", "gr", "nob", "nor"):
            parts = (getattr(r, f"in_campaign_{m}"), getattr(r, f"out_campaign_{m}"), getattr(r, f"total_{m}"))
            if None not in parts:
                assert parts[0] + parts[1] == parts[2]


def test_daily_metrics_equal_brute_force_counts_and_sums(spark):
    # Made-up detail rows: a page with two orders, an order credited on two
    # pages, a page with both an order and an order-less row (a permalink held
    # by two deal keys), NULL keys, NULL money and an exact repeat.
    from decimal import Decimal

    d1, d2 = dt.date(2015, 3, 1), dt.date(2015, 3, 2)
    m = Decimal
    rows = [
        (d1, "spa", 1, "browse", "local", "summer", 10, m("5.00"), m("4.00"), m("3.00"), m("2.00"), 1),
        (d1, "spa", 1, "browse", "local", "summer", 11, m("7.00"), None, m("1.00"), m("1.00"), 1),
        (d1, "spa", 2, "browse", "local", "summer", 10, m("5.00"), m("4.00"), m("3.00"), m("2.00"), 1),
        (d1, "spa", 3, "browse", "local", "summer", None, None, None, None, None, None),
        (d1, "spa", 3, "browse", "local", "summer", 12, None, None, None, None, None),
        (d1, "spa", 4, "browse", "local", "summer", None, None, None, None, None, None),
        (d1, "spa", 4, "browse", "local", "summer", None, None, None, None, None, None),
        (d1, "spa", 5, "deal", None, None, None, None, None, None, None, None),
        (d1, "spa", 5, "deal", None, None, 13, m("1.50"), m("1.50"), m("1.50"), m("1.50"), 2),
        (d2, "spa", 1, "browse", "local", "summer", 10, m("5.00"), m("4.00"), m("3.00"), m("2.00"), 1),
        (None, None, 6, None, None, None, None, None, None, None, None, None),
        (d2, "gym", 7, "browse", "local", None, None, None, None, None, None, None),
    ]
    schema = (
        "log_date date, content_name string, page_id bigint, page_type_name string, browse_header string, "
        "page_campaign string, order_id bigint, gb decimal(18,2), gr decimal(18,2), nob decimal(18,2), "
        "nor decimal(18,2), units_sold int"
    )
    got = {
        (r.log_date, r.content_name, r.browse_header, r.page_campaign): (
            r.impressions, r.orders, r.gb, r.gr, r.nob, r.nor
        )
        for r in metrics.daily_metrics(spark.createDataFrame(rows, schema)).collect()
    }

    def money(values):
        present = [v for v in values if v is not None]
        return sum(present) if present else None

    groups = {}
    for r in rows:
        groups.setdefault(r[0:2] + r[4:6], []).append(r)
    want = {
        g: (
            len({r[2] for r in rs}),
            len({r[6] for r in rs if r[6] is not None}),
            *(money([r[i] for r in rs]) for i in range(7, 11)),
        )
        for g, rs in groups.items()
    }
    assert got == want
