"""Micro-batch sinks: land the batch, recompute the touched days, replace them."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dealscope.sources.schemas import SCHEMAS
from dealscope.sources.tables import read_daily, read_days, replace_days, table_exists

FEED_COLUMN = "_feed"

# Recompute the output rows of the given days from the landed feeds.
Recompute = Callable[[Mapping[str, DataFrame], list], DataFrame]


def tag_feed(df: DataFrame, name: str, columns: list[str]) -> DataFrame:
    """Project a feed onto a shared wide schema so several feeds can travel in one stream."""
    present = set(df.columns)
    cols = [F.lit(name).alias(FEED_COLUMN)]
    for c, dtype in columns:
        cols.append(F.col(c) if c in present else F.lit(None).cast(dtype).alias(c))
    return df.select(*cols)


def wide_columns(feeds: Mapping[str, str]) -> list[tuple[str, T.DataType]]:
    seen: dict[str, T.DataType] = {}
    for name in feeds:
        for field in SCHEMAS[name].fields:
            seen.setdefault(field.name, field.dataType)
    return list(seen.items())


class LandAndRecompute:
    """``foreachBatch`` handler keeping a day-partitioned table exact under late rows.

    ``feeds`` maps feed names to their day column; ``day_of`` may give another
    day expression (the day that decides which output rows a feed row can
    change).  The batch may hold rows of several feeds, told apart by
    :data:`FEED_COLUMN`.

    Landed rows are stored as ``landed/<feed>/land_day=<day>/land_batch=<id>``
    and replaced with a dynamic partition overwrite, so a replayed batch
    lands the same rows again instead of adding them twice.  A batch reads
    back only the landed folders of the days it touched, so its cost follows
    those days, not the whole history of the stream.
    """

    def __init__(
        self,
        workspace: str,
        feeds: Mapping[str, str],
        recompute: Recompute,
        output: str,
        output_schema: T.StructType,
        output_day: str,
        day_of: Mapping[str, F.Column] | None = None,
    ):
        self.workspace = workspace.rstrip("/")
        self.feeds = dict(feeds)
        self.recompute = recompute
        self.output = output
        self.output_schema = output_schema
        self.output_day = output_day
        self.day_of = dict(day_of or {})

    def landed_dir(self, name: str) -> str:
        return f"{self.workspace}/landed/{name}"

    def landed(self, spark: SparkSession, name: str, days: list) -> DataFrame:
        """Every landed row of feed ``name`` whose day is in ``days``."""
        schema = SCHEMAS[name]
        stored = T.StructType(
            schema.fields + [T.StructField("land_day", T.DateType()), T.StructField("land_batch", T.LongType())]
        )
        return read_days(spark, self.landed_dir(name), stored, "land_day", days).select(*schema.fieldNames())

    def _day(self, name: str) -> F.Column:
        return self.day_of.get(name, F.col(self.feeds[name]))

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.persist()
        try:
            touched = set()
            for name in self.feeds:
                rows = batch.where(F.col(FEED_COLUMN) == name) if FEED_COLUMN in batch.columns else batch
                rows = rows.select(*SCHEMAS[name].fieldNames()).withColumns(
                    {"land_day": self._day(name), "land_batch": F.lit(batch_id).cast("long")}
                )
                (
                    rows.write.mode("overwrite")
                    .option("partitionOverwriteMode", "dynamic")
                    .partitionBy("land_day", "land_batch")
                    .parquet(self.landed_dir(name))
                )
                touched |= {r[0] for r in rows.select("land_day").distinct().collect()}
            days = sorted(d for d in touched if d is not None)
            if days:
                landed = {name: self.landed(spark, name, days) for name in self.feeds}
                replace_days(self.recompute(landed, days), self.output, days, self.output_day)
        finally:
            batch.unpersist()

    def table(self, spark: SparkSession) -> DataFrame:
        if not table_exists(spark, self.output):
            return spark.createDataFrame([], self.output_schema)
        return read_daily(spark, self.output, self.output_schema)


def utc_day(ts: F.Column) -> F.Column:
    """UTC calendar day of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))

