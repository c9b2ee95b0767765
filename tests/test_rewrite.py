"""Purges and compaction of stored tables, also when they stop midway."""

from collections import Counter

import pytest
from pyspark.sql import functions as F
from dimhistory.operators.compaction import compact
from dimhistory.session import new_work_dir

ROWS = "k int, v array<string>, p int"


class Stopped(Exception):
    pass


def files(spark, path, partition):
    return {r[0]: r[1] for r in spark.read.parquet(path).groupBy(partition).agg(F.sort_array(F.collect_set("_metadata.file_path"))).collect()}


def small_files(spark):
    path = new_work_dir(spark, "test_compaction")
    rows = [(k, [str(k % 5), None], k % 4) for k in range(50)] + [(1, ["1", None], 1)] * 2 + [(None, None, 9)]
    frame = spark.createDataFrame(rows, ROWS)
    frame.repartition(5).write.partitionBy("p").parquet(path)
    return path, frame.schema, Counter(map(str, frame.collect()))


def test_changed_rows_stop_a_compaction(spark, monkeypatch):
    path, schema, rows = small_files(spark)
    monkeypatch.setattr("dimhistory.operators.compaction._content", lambda df, p, seen=[]: seen.append(1) or len(seen))
    with pytest.raises(RuntimeError, match="nothing was replaced"):
        compact(spark, path, schema, "p", ("k",))
    assert Counter(map(str, spark.read.schema(schema).parquet(path).collect())) == rows
