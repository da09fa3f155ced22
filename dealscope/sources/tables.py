"""Writing and reloading result tables.

Tables are Parquet folders partitioned by their day column.  Parquet has no
row-level UPDATE or DELETE, so edits are expressed as new DataFrames and days
are replaced whole: a dynamic partition overwrite swaps in the new files of
every day that has rows, and a day that produced no rows is overwritten with
an empty partition, so it reads back as empty instead of keeping stale rows.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException


def shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, from ``spark.checkpoint.dir``."""
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        try:
            base = spark.sparkContext.getCheckpointDir()
        except Exception:
            base = None
    if not base:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder all executors share")
    return base.rstrip("/")


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the shared folder for one run's staging or state."""
    return f"{shared_dir(spark)}/dealscope/{purpose}-{uuid.uuid4().hex[:12]}"


def _located(spark: SparkSession, path: str):
    """The file system that holds ``path``, and the path as it takes it."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), place


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether anything was ever written to ``path``."""
    files, place = _located(spark, path)
    return files.exists(place)


def discard(spark: SparkSession, path: str) -> None:
    """Delete a folder that the calling job made itself in this run."""
    files, place = _located(spark, path)
    files.delete(place, True)


def write_table(df: DataFrame, target: str, mode: str = "overwrite") -> None:
    """Create (or replace) an unpartitioned table."""
    df.write.mode(mode).parquet(target)


def stored_bytes(spark: SparkSession, path: str) -> int:
    """Size of all files under ``path``."""
    files, place = _located(spark, path)
    return files.getContentSummary(place).getLength()


def _balanced(df: DataFrame, day_col: str) -> DataFrame:
    # Adaptive rebalance: files of one day are grouped together, a large day is
    # split into several files and small days are coalesced, so neither a hot
    # day nor a thousand tiny days produce bad files.
    return df.hint("rebalance", day_col)


def write_daily(df: DataFrame, target: str, day_col: str = "log_date", mode: str = "overwrite") -> None:
    """Write one partition per day.  NULL days land in the default partition."""
    _balanced(df, day_col).write.mode(mode).partitionBy(day_col).parquet(target)


def append_days(df: DataFrame, target: str, day_col: str = "log_date") -> None:
    """Add rows to a day-partitioned table (a union-all with what is there)."""
    write_daily(df, target, day_col, mode="append")


def _partition_value(day) -> str:
    if day is None:
        return "__HIVE_DEFAULT_PARTITION__"
    if isinstance(day, (dt.date, dt.datetime)):
        return day.isoformat()[:10]
    return str(day)


def clear_days(spark: SparkSession, target: str, schema: T.StructType, days: Iterable, day_col: str) -> None:
    """Overwrite the given day partitions with empty ones.

    Days without a partition are empty already.  A table that isn't there yet gets
    one, so that it can be read.
    """
    data_schema = T.StructType([f for f in schema.fields if f.name != day_col])
    empty = spark.createDataFrame([], data_schema)
    folders = [f"{target}/{day_col}={_partition_value(day)}" for day in days]
    stale = [f for f in folders if table_exists(spark, f)] if table_exists(spark, target) else folders[:1]
    with ThreadPoolExecutor(max_workers=8) as pool:
        list(pool.map(lambda folder: empty.coalesce(1).write.mode("overwrite").parquet(folder), stale))


def replace_days(
    df: DataFrame,
    target: str,
    days: Iterable,
    day_col: str = "log_date",
    staging: str | None = None,
) -> DataFrame:
    """Make each day in ``days`` hold exactly the rows of ``df`` for that day.

    The result is first written to ``staging`` (a fresh folder under the
    shared folder), so the expensive computation never runs while the target
    is half replaced and the target is never overwritten by a plan that reads
    it.  The staged rows then replace their day partitions with a dynamic
    partition overwrite, which leaves every other day untouched; requested
    days without rows are overwritten with empty partitions.  A target that
    isn't there yet has nothing to protect and is written at once.  Returns
    what the requested days now hold.
    """
    spark = df.sparkSession
    days = sorted(set(days))
    wanted = F.col(day_col).isin(days) if days else F.lit(False)
    if not staging and not table_exists(spark, target):
        write_daily(df.where(wanted), target, day_col)
        return read_days(spark, target, df.schema, day_col, days)
    own = None if staging else scratch_dir(spark, "staging")
    staging = staging or own
    df.where(wanted).write.mode("overwrite").parquet(staging)
    staged = spark.read.schema(df.schema).parquet(staging).select(*df.columns)
    present = {r[0] for r in staged.select(day_col).distinct().collect()}
    if present:
        (
            _balanced(staged, day_col)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(day_col)
            .parquet(target)
        )
    clear_days(spark, target, df.schema, [d for d in days if d not in present], day_col)
    if own:
        discard(spark, own)
    return read_days(spark, target, df.schema, day_col, days)


def read_days(spark: SparkSession, target: str, schema: T.StructType, day_col: str, days: Iterable) -> DataFrame:
    """Rows of the given day partitions only.

    Only those partition folders are listed (a path glob under ``basePath``),
    so the cost follows the days asked for, not the size of the table.
    ``schema`` includes ``day_col``; days without a folder contribute no rows.
    """
    values = sorted({_partition_value(d) for d in days if d is not None})
    if not values:
        return spark.createDataFrame([], schema)
    pattern = f"{target}/{day_col}={{{','.join(values)}}}"
    try:
        df = spark.read.schema(schema).option("basePath", target).parquet(pattern)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
    return df.select(*schema.fieldNames())


def read_daily(spark: SparkSession, target: str, schema: T.StructType) -> DataFrame:
    """Read a day-partitioned table back with its columns in declared order."""
    return spark.read.schema(schema).parquet(target).select(*schema.fieldNames())


def snapshot_table(spark: SparkSession, source: str, target: str, day_col: str | None = "log_date") -> DataFrame:
    """Copy a table so that later edits of the copy leave the original alone."""
    df = spark.read.parquet(source)
    if day_col and day_col in df.columns:
        write_daily(df, target, day_col)
    else:
        write_table(df, target)
    return spark.read.parquet(target)
