"""Surrogate keys that last: a stored table gives every natural key one number and never takes it back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dimhistory.operators.tables import committed_periods, read_table, replace_period

BATCH = "batch"


def with_surrogate_keys(
    spark: SparkSession, rows: DataFrame, natural: list[str], path: str, key: str, version: int, version_col: str = "first_version",
) -> DataFrame:
    """``rows`` with the column ``key``, and in ``version_col`` the version that gave the key.

    Natural keys without a number get new ones in a batch of their own; a load without any writes
    nothing, so a repeated load gives out no new keys. A batch counts only once it is committed: after a
    stop, the next load writes it again. Numbers start at 1 and have gaps, because every
    task counts for itself. Rows with a NULL in the natural key are left out.
    """
    fields = [rows.schema[c] for c in natural]
    schema = T.StructType([*fields, T.StructField(key, T.LongType()), T.StructField(version_col, T.IntegerType()), T.StructField(BATCH, T.IntegerType())])
    done = committed_periods(spark, path, BATCH)
    known = read_table(spark, path, schema, BATCH, done) if done else spark.createDataFrame([], schema)
    new = rows.select(*natural).dropna().distinct().join(known, natural, "left_anti")
    if not new.isEmpty():
        batch = max(done, default=-1) + 1
        last = known.agg(F.max(key)).first()[0] or 0
        numbered = new.select(*natural, (F.monotonically_increasing_id() + last + 1).alias(key), F.lit(version).alias(version_col), F.lit(batch).alias(BATCH))
        replace_period(spark, numbered, path, BATCH, batch, sort_by=natural)
        known = read_table(spark, path, schema, BATCH, [*done, batch])
    return rows.join(known.drop(BATCH), natural)
