"""Where exact repeated rows are removed, per duplicate mode.

The attribution pipeline is a chain of selections, projections and equi-joins
(inner and left), so evaluating it over bags and removing repeats at the end
gives the same rows as removing repeats after every step.  ``set`` mode
therefore de-duplicates only the impression details and the deal metrics;
both happen on data that is already partitioned on a subset of the columns,
so they add no shuffle.  The other modes reproduce the original schedule,
which removed repeats from page context and deal metrics on its first day and
nowhere on later days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealscope.config import ReportConfig

_POINTS = {
    "set": frozenset({"details", "metrics"}),
    "seed": frozenset({"context", "metrics"}),
    "bag": frozenset(),
    "literal": frozenset({"context", "metrics"}),
}


def dedupe(df: DataFrame, point: str, config: ReportConfig, day_col: str) -> DataFrame:
    """Remove exact repeats at pipeline ``point`` if the duplicate mode asks for it."""
    if point not in _POINTS[config.duplicates]:
        return df
    if config.duplicates != "literal":
        return df.distinct()
    on_seed = F.col(day_col).eqNullSafe(F.lit(config.seed_day))
    return df.where(on_seed).distinct().unionByName(df.where(~on_seed))
