"""Reading the source tables by name with their declared schemas."""

from __future__ import annotations

import dataclasses
from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from dealscope.sources.footers import check_files
from dealscope.sources.schemas import SCHEMAS, validate_schema
from dealscope.sources.tables import stored_bytes

SOURCE_NAMES = tuple(SCHEMAS)
#: Stored bytes of clicks and widgets whose page views one task joins: about half a million rows.
TASK_BYTES = 8 << 20


def read_source(spark: SparkSession, name: str, path: str) -> DataFrame:
    """Read one source table from Parquet at ``path`` with its declared schema.

    The schema of every file is checked against the declaration first (footers only,
    no data is scanned), so a missing or retyped column fails fast instead of
    silently turning into NULLs.  The returned DataFrame carries exactly the
    declared columns; Catalyst prunes the ones a job does not use and pushes
    date filters into the scan.
    """
    declared = SCHEMAS[name]
    found = spark.read.parquet(path)
    files = found.inputFiles()
    if len(files) > 1:
        folders = {part.split("=")[0] for part in files[0].split("/") if "=" in part}  # columns that aren't in the files
        check_files(spark, name, files, T.StructType([f for f in declared if f.name not in folders]))
    validate_schema(name, found.schema, declared)
    return spark.read.schema(declared).parquet(path)


def scan_lookup(spark: SparkSession, name: str, path: str, columns: list[str] | None = None) -> DataFrame:
    """Read chosen columns of an undated lookup table (``deals``, ``deal_attributes``) in full."""
    df = read_source(spark, name, path)
    return df.select(*columns) if columns else df


def conform(name: str, df: DataFrame) -> DataFrame:
    """Check an in-memory or catalog DataFrame against the declared schema and project it."""
    declared = SCHEMAS[name]
    validate_schema(name, df.schema, declared)
    return df.select(*[f.name for f in declared.fields])


@dataclass(frozen=True)
class Sources:
    """The eight source tables of the attribution jobs.

    ``partitions`` is the number of tasks that the joins by page view need at least, so
    that the memory of one doesn't grow with the tables; None leaves it to the session.
    """

    clickstream: DataFrame
    page_views: DataFrame
    page_views_archive: DataFrame
    widget_contents: DataFrame
    deal_views: DataFrame
    order_financials: DataFrame
    deals: DataFrame
    deal_attributes: DataFrame
    partitions: int | None = None

    @classmethod
    def from_parquet(cls, spark: SparkSession, folder: str) -> "Sources":
        """Read ``<folder>/<name>.parquet`` for every source."""
        folder = folder.rstrip("/")
        return cls.from_paths(spark, {name: f"{folder}/{name}.parquet" for name in SOURCE_NAMES})

    @classmethod
    def from_paths(cls, spark: SparkSession, paths: Mapping[str, str]) -> "Sources":
        """Read each source from its own path (file or folder of Parquet files).

        The eight schema checks are independent footer reads, so they run concurrently.
        """
        with ThreadPoolExecutor(max_workers=len(SOURCE_NAMES)) as pool:
            frames = dict(zip(SOURCE_NAMES, pool.map(lambda n: read_source(spark, n, paths[n]), SOURCE_NAMES)))
        size = sum(stored_bytes(spark, paths[name]) for name in ("clickstream", "widget_contents"))
        return cls(**frames, partitions=-(-size // TASK_BYTES))

    @classmethod
    def from_tables(cls, spark: SparkSession, tables: Mapping[str, str] | None = None) -> "Sources":
        """Read sources from catalog tables; ``tables`` maps source names to table names."""
        tables = tables or {name: name for name in SOURCE_NAMES}
        return cls(**{name: conform(name, spark.table(tables[name])) for name in SOURCE_NAMES})

    @classmethod
    def from_frames(cls, frames: Mapping[str, DataFrame]) -> "Sources":
        """Wrap existing DataFrames, checking each against its declared schema."""
        return cls(**{name: conform(name, frames[name]) for name in SOURCE_NAMES})

    def replace(self, **frames: DataFrame | int | None) -> "Sources":
        return dataclasses.replace(self, **frames)

    def items(self):
        return ((name, getattr(self, name)) for name in SOURCE_NAMES)
