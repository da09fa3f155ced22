"""Tables made of finished runs, so that readers never see half of a change.

Each run writes its rows into a folder of its own and is then recorded, as one file.
A run may replace what earlier runs hold of some partitions: by reloading them, or by
compacting their files.  Readers take the recorded runs only, less what was replaced.
One process at a time may write a table; any number may read it.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Collection, Iterable

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dealscope.sources.tables import discard, table_exists, write_daily

FILE_BYTES = 128 << 20


def part_key(value) -> str:
    """How records name a partition: its value as text, '' for NULL."""
    return "" if value is None else str(value)


class RunTable:
    """A table under ``path``, partitioned by the column ``part`` of ``schema``.

    ``rows/run=<run>/<part>=<value>`` holds the rows, and ``runs`` a row for each
    finished run.  ``among`` restricts the table to runs that another table has
    finished too.  Only folders that this object wrote itself are ever deleted.
    """

    RUNS = "number LONG, run STRING, parts ARRAY<STRING>, replaces LONG, loaded_at TIMESTAMP, source LONG, withheld ARRAY<STRING>"

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, part: str = "log_date"):
        self.spark, self.path, self.schema, self.part = spark, path.rstrip("/"), schema, part
        self.written: set[str] = set()

    def runs(self, among: Collection[str] | None = None) -> list[Row]:
        """The finished runs, oldest first."""
        if not table_exists(self.spark, f"{self.path}/runs"):
            return []
        rows = self.spark.read.schema(self.RUNS).parquet(f"{self.path}/runs").collect()
        return sorted((r for r in rows if among is None or r.run in among), key=lambda r: r.number)

    @staticmethod
    def new_run() -> str:
        return uuid.uuid4().hex

    def add(
        self, rows: DataFrame | None, parts: Iterable | None = None, replaces: int = 0,
        run: str | None = None, loaded_at: dt.datetime | None = None, source: int | None = None,
        withheld: Iterable = (),
    ) -> str:
        """Write ``rows`` as a new run, which counts once it is recorded.

        The run replaces what the runs up to number ``replaces`` hold of ``parts``,
        which may have no new rows.  Without ``parts``, they are those that the rows have.
        ``loaded_at`` and ``source`` tell what the run took in: rows loaded up to then, and
        the runs of the table it is computed from up to that number.  ``withheld`` names
        partitions that it leaves to a later run.
        """
        run = run or self.new_run()
        if rows is not None:
            self.prepare(rows, run)
        if parts is None:
            parts = [r[0] for r in self._all().where(F.col("run") == run).select(self.part).distinct().collect()]
        row = (
            self.last() + 1, run, [part_key(p) for p in parts], replaces, loaded_at, source, [part_key(p) for p in withheld],
        )
        record = self.spark.createDataFrame([row], self.RUNS)
        record.coalesce(1).write.mode("append").parquet(f"{self.path}/runs")
        return run

    def prepare(self, rows: DataFrame, run: str) -> DataFrame:
        """Write the rows of a run that isn't recorded yet, and read them back."""
        self.written.add(run)
        self._write(rows, f"{self.path}/rows/run={run}")
        return self._all().where(F.col("run") == run).select(*self.schema.names)

    def last(self) -> int:
        """The number of the last finished run; 0 before the first."""
        return max((r.number for r in self.runs()), default=0)

    def _write(self, rows: DataFrame, path: str) -> None:
        write_daily(rows, path, self.part)

    def _all(self) -> DataFrame:
        if not table_exists(self.spark, f"{self.path}/rows"):
            return self.spark.createDataFrame([], T.StructType([*self.schema, T.StructField("run", T.StringType())]))
        schema = T.StructType([*self.schema, T.StructField("run", T.StringType())])
        return self.spark.read.schema(schema).parquet(f"{self.path}/rows")

    def current(self, among: Collection[str] | None = None) -> dict[str, list[str]]:
        """For each partition, the runs whose rows of it count."""
        runs = self.runs(among)
        replaced: dict[str, int] = {}
        for r in runs:
            for part in r.parts:
                replaced[part] = max(replaced.get(part, 0), r.replaces)
        found: dict[str, list[str]] = {}
        for r in runs:
            for part in r.parts:
                if r.number > replaced[part]:
                    found.setdefault(part, []).append(r.run)
        return found

    def read(self, parts: Collection | None = None, among: Collection[str] | None = None) -> DataFrame:
        """The table's rows, or those of ``parts``; only folders that count are opened."""
        wanted = None if parts is None else {part_key(p) for p in parts}
        keys = [f"{run}/{part}" for part, runs in self.current(among).items() if wanted is None or part in wanted for run in runs]
        return self._all().where(self._key().isin(keys)).select(*self.schema.names)

    def _key(self) -> Column:
        return F.concat("run", F.lit("/"), F.coalesce(F.col(self.part).cast("string"), F.lit("")))

    def compact(self, together: str, file_bytes: int = FILE_BYTES) -> int:
        """Merge the files of each partition that has several small ones; returns how many partitions it merged.

        Rows with equal ``together`` end up in one file, sorted by it.  A partition gets
        a file for each ``file_bytes``.  No row changes, and readers see the old files
        until the new ones are recorded.
        """
        last = self.last()
        rows = self.read()
        files = (
            rows.select(self.part, "_metadata.file_path", "_metadata.file_size").distinct()
            .groupBy(self.part).agg(F.count("*").alias("files"), F.sum("file_size").alias("bytes"))
            .withColumn("_needed", F.ceil(F.col("bytes") / file_bytes)).where("files > _needed").collect()
        )
        if not files:
            return 0
        sizes = self.spark.createDataFrame(
            [(r[self.part], r["_needed"]) for r in files],
            T.StructType([T.StructField("_part", self.schema[self.part].dataType), T.StructField("_needed", T.LongType())]),
        )
        sized = rows.join(F.broadcast(sizes), F.col(self.part).eqNullSafe(F.col("_part")))  # a row for each partition
        tasks = max(sum(r["_needed"] for r in files), int(self.spark.conf.get("spark.sql.shuffle.partitions")))
        merged = (
            sized.repartition(tasks, F.col(self.part), F.pmod(F.hash(together), F.col("_needed")))
            .select(*self.schema.names).sortWithinPartitions(self.part, together)
        )
        run = self.new_run()
        self.written.add(run)
        merged.write.partitionBy(self.part).parquet(f"{self.path}/rows/run={run}")
        self.add(None, [r[self.part] for r in files], replaces=last, run=run)
        return len(files)

    def remove_replaced(self) -> int:
        """Delete the runs this object wrote of which nothing counts any more; returns how many.

        Readers that began before the replacement must have finished.
        """
        counting = {run for runs in self.current().values() for run in runs}
        gone = [r.run for r in self.runs() if r.run in self.written and r.run not in counting]
        for run in gone:
            discard(self.spark, f"{self.path}/rows/run={run}")
            self.written.discard(run)
        return len(gone)
