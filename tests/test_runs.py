"""Tables made of runs: appended, replaced and compacted without readers seeing half of it."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import types as T

from dealscope.sources.runs import RunTable

SCHEMA = T.StructType([
    T.StructField("log_date", T.DateType()), T.StructField("name", T.StringType()), T.StructField("v", T.LongType()),
])
DAYS = [dt.date(2015, 1, i) for i in range(1, 5)] + [None]


def loaded(spark, loads=4):
    """A table whose days each lie in ``loads`` files, with repeated rows and NULLs."""
    table = RunTable(spark, tempfile.mkdtemp(prefix="runs-"), SCHEMA)
    for load in range(loads):
        rows = [(day, name, None if i % 3 else i) for day in DAYS for i, name in enumerate(["spa", "spa", "yoga", None, "pizza"])]
        table.add(spark.createDataFrame(rows + [(DAYS[0], f"load {load}", load)], SCHEMA).coalesce(1))
    return table


def content(table):
    return sorted(map(str, table.read().collect()))


def files_of(table, day):
    rows = table.read().where("log_date IS NULL" if day is None else f"log_date = DATE '{day}'")
    return rows.select("name", "_metadata.file_path").distinct().collect()


def test_compaction_changes_no_row_and_keeps_deals_together(spark):
    table = loaded(spark)
    before = content(table)
    assert len(before) == 104 and table.compact("name") == len(DAYS)
    assert content(table) == before and table.read().schema == SCHEMA
    assert all(len({row.file_path for row in files_of(table, day)}) == 1 for day in DAYS)
    assert table.compact("name") == 0 and content(table) == before


def test_a_large_day_keeps_each_deal_in_one_file(spark):
    table = loaded(spark)
    before = content(table)
    size = table.read().select("_metadata.file_size").first()[0]
    assert table.compact("name", file_bytes=2 * size) == len(DAYS)
    assert content(table) == before
    found = files_of(table, DAYS[0])
    assert len({row.name for row in found}) == len(found) == 8


def test_replaced_files_go_and_others_stay(spark):
    table = loaded(spark)
    stranger = RunTable(spark, table.path, SCHEMA)
    stranger.compact("name")
    before = content(table)
    assert stranger.remove_replaced() == 0  # it wrote none of the replaced runs
    assert table.remove_replaced() == 4 and content(table) == before
    assert len(os.listdir(f"{table.path}/rows")) == 1


def test_partitions_are_merged_by_several_tasks_whatever_the_session_has(spark):
    table, before = loaded(spark), spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "1")
    try:
        assert table.compact("name") == len(DAYS)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    files = [row[0].rsplit("/", 1)[1] for row in table.read().select("_metadata.file_path").distinct().collect()]
    assert len({file.split("-")[1] for file in files}) > 1  # the number of the task that wrote it


@pytest.mark.parametrize("stop", ["before writing", "before recording"])
def test_a_stopped_compaction_leaves_every_row_once(spark, monkeypatch, stop):
    table = loaded(spark)
    before = content(table)
    if stop == "before recording":
        monkeypatch.setattr(table, "add", lambda *a, **k: (_ for _ in ()).throw(InterruptedError))
    else:
        monkeypatch.setattr(table, "new_run", lambda: (_ for _ in ()).throw(InterruptedError))
    with pytest.raises(InterruptedError):
        table.compact("name")
    assert content(table) == before
    monkeypatch.undo()
    assert table.compact("name") == len(DAYS) and content(table) == before


def test_rows_added_during_a_compaction_are_kept(spark):
    table = loaded(spark, loads=2)
    late = spark.createDataFrame([(DAYS[1], "late", 1)], SCHEMA)
    record = table.add

    def add(rows, *parts, **how):
        if rows is None:  # the compaction's own record; another load finishes first
            record(late)
        return record(rows, *parts, **how)

    before = table.read().unionAll(late)
    before = sorted(map(str, before.collect()))
    table.add = add
    table.compact("name")
    assert content(table) == before


def test_replaced_days_may_become_empty(spark):
    table = loaded(spark)
    new = spark.createDataFrame([(DAYS[0], "new", 1)], SCHEMA)
    table.add(new, parts=DAYS[:2], replaces=4)
    assert table.read(DAYS[:2]).collect() == new.collect()
    assert table.read(DAYS[2:]).count() == 60
    assert RunTable(spark, tempfile.mkdtemp(prefix="runs-"), SCHEMA).read().count() == 0
