"""Declared schemas of the eight source tables.

Every column is nullable.  Timestamps are instants in UTC, days are UTC days,
identifiers are 64-bit integers and money is ``DECIMAL(18,2)``.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
SUMMED_MONEY = T.DecimalType(38, 2)
MONEY_COLUMNS = ("gb", "gr", "nob", "nor")
COUNT_COLUMNS = ("impressions", "orders")
MEASURES = ("impressions", "orders") + MONEY_COLUMNS


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


CLICKSTREAM = _schema(
    ("page_view_id", T.LongType()),
    ("page_campaign", T.StringType()),
    ("event_date", T.DateType()),
    ("bot_ind", T.IntegerType()),
    ("event_ts", T.TimestampType()),
    ("loaded_at", T.TimestampType()),
)

PAGE_VIEWS = _schema(
    ("page_view_id", T.LongType()),
    ("page_type_name", T.StringType()),
    ("browse_header", T.StringType()),
    ("event_date", T.DateType()),
)

WIDGET_CONTENTS = _schema(
    ("log_date", T.DateType()),
    ("content_name", T.StringType()),
    ("content_type", T.StringType()),
    ("page_id", T.LongType()),
    ("position", T.IntegerType()),
    ("loaded_at", T.TimestampType()),
)

DEAL_VIEWS = _schema(
    ("parent_page_view_id", T.LongType()),
    ("order_id", T.LongType()),
    ("deal_key", T.LongType()),
    ("event_date", T.DateType()),
    ("loaded_at", T.TimestampType()),
)

ORDER_FINANCIALS = _schema(
    ("order_id", T.LongType()),
    ("gb", MONEY),
    ("gr", MONEY),
    ("nob", MONEY),
    ("nor", MONEY),
    ("units_sold", T.IntegerType()),
)

DEALS = _schema(("deal_key", T.LongType()), ("permalink", T.StringType()))

DEAL_ATTRIBUTES = _schema(("deal_key", T.LongType()), ("category", T.StringType()))

SCHEMAS: dict[str, T.StructType] = {
    "clickstream": CLICKSTREAM,
    "page_views": PAGE_VIEWS,
    "page_views_archive": PAGE_VIEWS,
    "widget_contents": WIDGET_CONTENTS,
    "deal_views": DEAL_VIEWS,
    "order_financials": ORDER_FINANCIALS,
    "deals": DEALS,
    "deal_attributes": DEAL_ATTRIBUTES,
}

# Event-day column of each dated fact table.
DAY_COLUMNS: dict[str, str] = {
    "clickstream": "event_date",
    "page_views": "event_date",
    "page_views_archive": "event_date",
    "widget_contents": "log_date",
    "deal_views": "event_date",
}

# Feeds that arrive continuously and carry the time each row was loaded.
FEEDS = ("clickstream", "widget_contents", "deal_views")


class SchemaMismatch(ValueError):
    """A source lacks a declared column or stores it with another type."""


def schema_problems(actual: T.StructType, declared: T.StructType) -> list[str]:
    """What keeps ``actual`` from having every declared column with the declared type; extra columns don't matter."""
    found = {f.name: f.dataType for f in actual.fields}
    problems = []
    for field in declared.fields:
        if field.name not in found:
            problems.append(f"missing column {field.name} {field.dataType.simpleString()}")
        elif found[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {found[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
    return problems


def validate_schema(name: str, actual: T.StructType, declared: T.StructType | None = None) -> None:
    """Fail unless every declared column exists in ``actual`` with the declared type.

    Extra columns in the source are allowed; they are pruned away on read.
    """
    if problems := schema_problems(actual, declared or SCHEMAS[name]):
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))
