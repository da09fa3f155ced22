"""Job parameters shared by every operator."""

from __future__ import annotations

import dataclasses
import datetime as dt
from dataclasses import dataclass

# Ways to treat exact repeated rows:
#   set      every intermediate table is a set (repeats never count twice)
#   seed     repeats removed from page context and deal metrics only
#   bag      repeats kept everywhere
#   literal  "seed" on the seed day and "bag" on every other day, which is
#            how the original daily schedule behaves when replayed as written
DUPLICATE_MODES = ("set", "seed", "bag", "literal")

# Months the campaign report covers; August is left out because order data
# for that month is incomplete.
REPORT_MONTHS = (1, 2, 3, 4, 5, 6, 7, 9, 10, 11, 12)


@dataclass(frozen=True)
class ReportConfig:
    """Parameters of the attribution jobs.

    ``start`` and ``end`` bound the event days (inclusive).  Page views on or
    after ``cutover`` come from the current page table, earlier ones from the
    archive.  ``label`` replaces a missing campaign in the ``months`` that the
    report covers.  Rows from pages with header ``search_header`` that carry
    a campaign are tracking anomalies and are removed before labelling.
    """

    start: dt.date = dt.date(2014, 9, 1)
    end: dt.date = dt.date(2015, 7, 31)
    cutover: dt.date = dt.date(2015, 1, 1)
    months: tuple[int, ...] = REPORT_MONTHS
    content_type: str = "deal"
    search_header: str = "query-search"
    label: str = "NO CAMPAIGN"
    duplicates: str = "set"
    seed_day: dt.date = dt.date(2015, 7, 31)

    def __post_init__(self) -> None:
        if self.duplicates not in DUPLICATE_MODES:
            raise ValueError(f"duplicates must be one of {DUPLICATE_MODES}, got {self.duplicates!r}")
        if self.start > self.end:
            raise ValueError(f"start {self.start} is after end {self.end}")

    def with_range(self, start: dt.date, end: dt.date) -> "ReportConfig":
        return dataclasses.replace(self, start=start, end=end)

    def replace(self, **changes) -> "ReportConfig":
        return dataclasses.replace(self, **changes)


DEFAULT_CONFIG = ReportConfig()
