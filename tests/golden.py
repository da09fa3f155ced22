"""A small hand-built set of source tables covering the attribution rules.

Every value is made up for the tests.  Page 1 has a repeated click and a
repeated widget; page 3 carries a campaign under a second header; pages 4 and
8 are a bot and an unflagged row; pages 5 and 6 are search pages with and
without a campaign; page 7 has a NULL header and an order without money;
page 9 is an archive-era page with two campaigns; page 10 is outside the
default range; order 104 is dated the day after its page.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import SparkSession

from dealscope.sources.catalog import Sources
from dealscope.sources.schemas import SCHEMAS

LOADED = dt.datetime(2015, 8, 1, 6, 0)


def d(s: str) -> dt.date:
    return dt.date.fromisoformat(s)


def money(*values):
    return tuple(None if v is None else Decimal(v).quantize(Decimal("0.01")) for v in values)


CLICKS = [
    (1, "summer", "2015-07-31", 0), (1, "summer", "2015-07-31", 0), (2, None, "2015-07-31", 0),
    (3, "summer", "2015-07-31", 0), (4, "summer", "2015-07-31", 1), (5, "summer", "2015-07-31", 0),
    (6, None, "2015-07-31", 0), (7, "gifts", "2015-07-31", 0), (8, "summer", "2015-07-31", None),
    (9, "holiday", "2014-12-31", 0), (9, "gifts", "2014-12-31", 0), (10, None, "2014-08-20", 0),
]
PAGES = [
    (1, "browse", "local", "2015-07-31"), (2, "browse", "local", "2015-07-31"), (3, "browse", "goods", "2015-07-31"),
    (4, "browse", "local", "2015-07-31"), (5, "search", "query-search", "2015-07-31"),
    (6, "search", "query-search", "2015-07-31"), (7, "home", None, "2015-07-31"), (8, "browse", "local", "2015-07-31"),
    (9, "browse", "wrong-era", "2014-12-31"),
]
ARCHIVE = [(9, "browse", "local", "2014-12-31"), (10, "browse", "local", "2014-08-20")]
WIDGETS = [
    ("2015-07-31", "spa", "deal", 1), ("2015-07-31", "spa", "deal", 1), ("2015-07-31", "spa", "deal", 2),
    ("2015-07-31", "spa", "deal", 3), ("2015-07-31", "spa", "deal", 4), ("2015-07-31", "spa", "deal", 5),
    ("2015-07-31", "spa", "deal", 6), ("2015-07-31", "spa", "deal", 7), ("2015-07-31", "spa", "deal", 8),
    ("2015-07-31", "pizza", "deal", 2), ("2015-07-31", "pizza", "deal", 5), ("2015-07-31", "yoga", "deal", 1),
    ("2015-07-31", "yoga", "banner", 3), ("2015-07-31", "golf", "deal", 1), ("2015-07-31", "ghost", "deal", 1),
    ("2015-07-31", "cruise", "deal", 3), ("2014-12-31", "spa", "deal", 9), ("2014-08-20", "spa", "deal", 10),
]
DEAL_VIEWS = [
    (1, 100, 10, "2015-07-31"), (2, 101, 10, "2015-07-31"), (2, 102, 10, "2015-07-31"), (3, None, 10, "2015-07-31"),
    (7, 103, 10, "2015-07-31"), (6, 104, 10, "2015-08-01"), (3, 105, 50, "2015-07-31"), (9, 106, 10, "2014-12-31"),
]
FINANCIALS = [
    (100, 50, 20, 45, 18, 1), (101, 30, 12, 27, 10, 1), (102, 30, 12, 27, 10, 1),
    (104, 99, 40, 90, 35, 1), (105, 200, 40, 180, 36, 2), (106, 80, 32, 72, 28, 1),
]
DEALS = [(10, "spa"), (20, "pizza"), (30, "yoga"), (40, "golf"), (50, "cruise")]
ATTRIBUTES = [(10, "Beauty"), (20, "Food"), (30, "Fitness"), (50, "Travel"), (50, "Leisure")]

# The report for the default parameters, in report column order.
EXPECTED_REPORT = [
    ("gifts", "spa", "Beauty", "2014-12-31", "local", 1, 1, 2, 1, 1, 2, 80, 80, 160, 32, 32, 64, 72, 72, 144, 28, 28, 56),
    ("holiday", "spa", "Beauty", "2014-12-31", "local", 1, 1, 2, 1, 1, 2, 80, 80, 160, 32, 32, 64, 72, 72, 144, 28, 28, 56),
    ("summer", "cruise", "Leisure", "2015-07-31", "goods", 1, 1, 2, 1, 1, 2, 200, 200, 400, 40, 40, 80, 180, 180, 360, 36, 36, 72),
    ("summer", "cruise", "Travel", "2015-07-31", "goods", 1, 1, 2, 1, 1, 2, 200, 200, 400, 40, 40, 80, 180, 180, 360, 36, 36, 72),
    ("NO CAMPAIGN", "spa", "Beauty", "2015-07-31", "local", 1, 4, 5, 2, 2, 4, 60, 50, 110, 24, 20, 44, 54, 45, 99, 20, 18, 38),
    ("NO CAMPAIGN", "spa", "Beauty", "2015-07-31", "query-search", 1, 4, 5, 0, 4, 4, None, 110, 110, None, 44, 44, None, 99, 99, None, 38, 38),
    ("gifts", "spa", "Beauty", "2015-07-31", None, 1, 4, 5, 1, 3, 4, None, 110, 110, None, 44, 44, None, 99, 99, None, 38, 38),
    ("summer", "spa", "Beauty", "2015-07-31", "goods", 1, 4, 5, 0, 4, 4, None, 110, 110, None, 44, 44, None, 99, 99, None, 38, 38),
    ("summer", "spa", "Beauty", "2015-07-31", "local", 1, 4, 5, 1, 3, 4, 50, 60, 110, 20, 24, 44, 45, 54, 99, 18, 20, 38),
    ("summer", "yoga", "Fitness", "2015-07-31", "local", 1, 0, 1, 0, 0, 0, *([None] * 12)),
]


def expected_report_rows():
    out = []
    for r in EXPECTED_REPORT:
        out.append(tuple(r[:3]) + (d(r[3]), r[4]) + tuple(r[5:11]) + money(*r[11:]))
    return out


def golden_sources(spark: SparkSession, clicks=CLICKS, pages=PAGES, archive=ARCHIVE, widgets=WIDGETS,
                   deal_views=DEAL_VIEWS, financials=FINANCIALS, deals=DEALS, attributes=ATTRIBUTES) -> Sources:
    """The golden tables as Sources with the declared schemas (feed columns filled in)."""
    frames = {
        "clickstream": [
            (p, c, d(e), b, dt.datetime.combine(d(e), dt.time(12)), LOADED) for p, c, e, b in clicks
        ],
        "page_views": [(p, t, h, d(e)) for p, t, h, e in pages],
        "page_views_archive": [(p, t, h, d(e)) for p, t, h, e in archive],
        "widget_contents": [(d(e), n, t, p, i + 1, LOADED) for i, (e, n, t, p) in enumerate(widgets)],
        "deal_views": [(p, o, k, d(e), LOADED) for p, o, k, e in deal_views],
        "order_financials": [(o, *money(*m), u) for o, *m, u in financials],
        "deals": list(deals),
        "deal_attributes": list(attributes),
    }
    return Sources.from_frames({n: spark.createDataFrame(rows, SCHEMAS[n]) for n, rows in frames.items()})
