"""Column expressions shared by the operators.  All are Spark built-ins."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from dealscope.sources.schemas import SUMMED_MONEY

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def in_range(c: str | Column, start: dt.date, end: dt.date) -> Column:
    """Inclusive day range; a plain comparison so Parquet statistics can skip data."""
    return col(c).between(F.lit(start), F.lit(end))


def in_months(c: str | Column, months: Sequence[int]) -> Column:
    """True when the day falls in one of ``months`` of any year."""
    return F.month(col(c)).isin(list(months))


def deleted_where(predicate: Column) -> Column:
    """Keep-condition of ``DELETE ... WHERE predicate``: only rows where it is TRUE go.

    A row whose predicate is NULL survives, as in SQL; ``~predicate`` alone
    would drop it.
    """
    return ~F.coalesce(predicate, F.lit(False))


def money_sum(c: str) -> Column:
    """Sum of a money column; NULL when every input is NULL."""
    return F.sum(c).cast(SUMMED_MONEY)


def campaign_normal_form(c: str | Column) -> Column:
    """Campaign spelling with surrounding white space removed, lower case, '_' read as '-'."""
    trimmed = F.regexp_replace(col(c), r"^\s+|\s+$", "")
    return F.translate(F.lower(trimmed), "_", "-")


def utc_day_start_micros(day: str | Column) -> Column:
    """Microseconds since the epoch at UTC midnight of a DATE (independent of the session time zone)."""
    return F.unix_date(col(day)).cast("long") * F.lit(MICROS_PER_DAY)
