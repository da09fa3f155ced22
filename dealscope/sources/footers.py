"""Schema checks of every file of a table, from the files' footers."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import from_arrow_type

from dealscope.sources.schemas import SchemaMismatch, schema_problems


def _spark_schema(footer: pa.Schema, names: set[str]) -> T.StructType:
    """The footer's columns among ``names`` as Spark reads them; old nanosecond timestamps are instants."""
    def kind(field: pa.Field) -> T.DataType:
        if field.type == pa.timestamp("ns"):
            return T.TimestampType()
        return from_arrow_type(field.type, prefer_timestamp_ntz=True)

    return T.StructType([T.StructField(f.name, kind(f)) for f in footer if f.name in names])


def check_files(spark: SparkSession, name: str, files: Sequence[str], declared: T.StructType) -> None:
    """Fail with ``SchemaMismatch`` if any of ``files`` lacks a declared column or has it with another type.

    Footers are read in tasks.  Files in a store that pyarrow doesn't know are
    looked at by Spark, one after the other on a few threads.
    """
    names = set(declared.fieldNames())

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for file in batch[0].to_pylist():
                try:
                    store, path = fs.FileSystem.from_uri(file)
                except (pa.ArrowInvalid, pa.ArrowNotImplementedError, OSError):
                    found.append((file, None))
                    continue
                with store.open_input_file(path) as source:
                    footer = pq.read_schema(source)
                if problems := schema_problems(_spark_schema(footer, names), declared):
                    found.append((file, "; ".join(problems)))
            columns = [pa.array(column, pa.string()) for column in zip(*found)] or [pa.array([], pa.string())] * 2
            yield pa.RecordBatch.from_arrays(columns, names=["file", "problems"])

    def look(file: str) -> list[str]:
        return schema_problems(spark.read.parquet(file).schema, declared)

    listed: DataFrame = spark.createDataFrame([(file,) for file in files], "file string")
    parts = min(len(files), 8 * spark.sparkContext.defaultParallelism)
    rows = listed.repartition(parts, F.col("file")).mapInArrow(check, "file string, problems string").collect()
    with ThreadPoolExecutor(8) as pool:
        unknown = [row.file for row in rows if row.problems is None]
        looked = zip(unknown, pool.map(look, unknown))
        bad = [(row.file, row.problems) for row in rows if row.problems] + [(f, "; ".join(p)) for f, p in looked if p]
    if bad:
        file, problems = min(bad)
        raise SchemaMismatch(f"{name}: {problems}, in {len(bad)} of {len(files)} files, such as {file}")
