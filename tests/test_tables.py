import tempfile

import pytest

from pyspark.sql import functions as F

from dimhistory.operators.tables import (
    committed_periods,
    last_complete_period,
    mark_committed,
    mark_writing,
    read_table,
    replace_period,
    write_period,
)


def _fresh():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/t"


def test_period_write_replaces_only_its_partition(spark):
    path = _fresh()
    df = spark.createDataFrame([(1, 10), (2, 10), (3, 11)], "k int, p int")
    write_period(df, path, "p", rebuild=True)
    write_period(spark.createDataFrame([(9, 11)], "k int, p int"), path, "p")
    got = sorted(map(tuple, read_table(spark, path, df.schema).collect()))
    assert got == [(1, 10), (2, 10), (9, 11)]
    write_period(spark.createDataFrame([(9, 11)], "k int, p int"), path, "p")
    assert sorted(map(tuple, read_table(spark, path, df.schema).collect())) == got


def test_rebuild_replaces_whole_table(spark):
    path = _fresh()
    write_period(spark.createDataFrame([(1, 10), (2, 11)], "k int, p int"), path, "p", rebuild=True)
    write_period(spark.createDataFrame([(5, 12)], "k int, p int"), path, "p", rebuild=True)
    assert [tuple(r) for r in read_table(spark, path, spark.createDataFrame([], "k int, p int").schema).collect()] == [(5, 12)]


def test_last_complete_period_stops_at_first_gap(spark):
    path = _fresh()
    write_period(spark.createDataFrame([(1, 1)], "k int, p int"), path, "p", rebuild=True)
    for p in (1, 2, 3, 5):
        mark_committed(spark, path, "p", p)
    assert last_complete_period(spark, path, "p", 1) == 3
    assert last_complete_period(spark, path, "p", 4) is None


def test_period_being_written_is_not_committed(spark):
    path = _fresh()
    replace_period(spark, spark.createDataFrame([(1, 10)], "k int, p int"), path, "p", 10)
    assert committed_periods(spark, path, "p") == [10]
    mark_writing(spark, path, "p", 10)
    assert committed_periods(spark, path, "p") == []


def test_empty_period_is_committed_but_never_hides_old_rows(spark):
    path = _fresh()
    none = spark.createDataFrame([], "k int, p int")
    replace_period(spark, none, path, "p", 9)
    replace_period(spark, spark.createDataFrame([(1, 10)], "k int, p int"), path, "p", 10)
    with pytest.raises(RuntimeError):
        replace_period(spark, none, path, "p", 10)
    assert committed_periods(spark, path, "p") == [9, 10]
    assert [tuple(r) for r in read_table(spark, path, none.schema).collect()] == [(1, 10)]
