"""Reading the feeds as streams with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dealscope.sources.schemas import SCHEMAS


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, in any store that Spark reads."""
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    store = where.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    return store.exists(where) and store.getFileStatus(where).isDirectory()


def read_feed(spark: SparkSession, name: str, path: str, files_per_trigger: int | None = None) -> DataFrame:
    """Stream the table ``<path>/<name>.parquet``, a folder of part files or one file.

    Only that table is read, whatever else lies beside it.  New part files of a
    folder are picked up in the order they appear; ``files_per_trigger`` bounds a
    micro-batch.
    """
    reader, table = spark.readStream.schema(SCHEMAS[name]), f"{path.rstrip('/')}/{name}.parquet"
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    if is_folder(spark, table):
        return reader.parquet(table)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(path)  # streams start from folders
