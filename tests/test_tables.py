import datetime as dt
import tempfile

import pytest
from pyspark.sql import types as T

from dealscope.sources.catalog import read_source
from dealscope.sources.schemas import SchemaMismatch
from dealscope.sources.tables import read_daily, replace_days, write_daily

SCHEMA = T.StructType([T.StructField("log_date", T.DateType()), T.StructField("v", T.LongType())])
D = [dt.date(2015, 1, i) for i in range(1, 6)]


def table_rows(spark, path):
    return sorted((tuple(r) for r in read_daily(spark, path, SCHEMA).collect()), key=str)


def test_replace_days_empties_days_without_rows_and_keeps_others(spark):
    target = tempfile.mkdtemp(prefix="days-") + "/t"
    write_daily(spark.createDataFrame([(D[0], 1), (D[1], 2), (D[2], 3)], SCHEMA), target)
    new = spark.createDataFrame([(D[1], 20), (D[3], 40), (D[4], 50)], SCHEMA)
    replace_days(new, target, [D[1], D[2], D[3]])
    assert table_rows(spark, target) == [(D[0], 1), (D[1], 20), (D[3], 40)]


def test_replace_days_twice_is_idempotent(spark):
    target = tempfile.mkdtemp(prefix="days-") + "/t"
    new = spark.createDataFrame([(D[0], 1), (D[1], 2), (None, 9)], SCHEMA)
    replace_days(new, target, D[:2])
    first = table_rows(spark, target)
    replace_days(new, target, D[:2])
    assert table_rows(spark, target) == first == [(D[0], 1), (D[1], 2)]


def test_null_days_go_to_the_default_partition(spark):
    target = tempfile.mkdtemp(prefix="days-") + "/t"
    write_daily(spark.createDataFrame([(None, 7), (D[0], 1)], SCHEMA), target)
    assert table_rows(spark, target) == sorted([(None, 7), (D[0], 1)], key=str)


def test_schema_check_rejects_missing_and_retyped_columns(spark):
    folder = tempfile.mkdtemp(prefix="schema-")
    spark.createDataFrame([(1, "x")], "deal_key BIGINT, link STRING").write.parquet(f"{folder}/missing")
    spark.createDataFrame([(1, "x")], "deal_key INT, permalink STRING").write.parquet(f"{folder}/retyped")
    spark.createDataFrame([(1, "x", 3)], "deal_key BIGINT, permalink STRING, extra INT").write.parquet(f"{folder}/ok")
    with pytest.raises(SchemaMismatch, match="missing column permalink"):
        read_source(spark, "deals", f"{folder}/missing")
    with pytest.raises(SchemaMismatch, match="deal_key is int"):
        read_source(spark, "deals", f"{folder}/retyped")
    assert read_source(spark, "deals", f"{folder}/ok").columns == ["deal_key", "permalink"]


def test_read_days_reads_only_the_asked_days(spark):
    from dealscope.sources.tables import read_days

    target = tempfile.mkdtemp(prefix="days-") + "/t"
    write_daily(spark.createDataFrame([(D[0], 1), (D[1], 2), (D[2], 3)], SCHEMA), target)
    got = read_days(spark, target, SCHEMA, "log_date", [D[1], D[2], D[4]])
    assert sorted(tuple(r) for r in got.collect()) == [(D[1], 2), (D[2], 3)]
    assert read_days(spark, target, SCHEMA, "log_date", [D[4]]).count() == 0
    assert read_days(spark, target + "-absent", SCHEMA, "log_date", [D[0]]).count() == 0
