"""Stored tables: Parquet partitioned by period, replaced a period at a time.

Plain Parquet has no transactions, so a period counts as stored only once a
commit marker for it exists under ``<table>/_committed/``. A marker with content
says that the period is being written. Spark's readers skip folders whose names
start with an underscore, so markers never show up as rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

COMMIT_DIR = "_committed"


def write_period(
    df: DataFrame,
    path: str,
    partition_column: str,
    sort_by: tuple[str, ...] | list[str] = (),
    rebuild: bool = False,
    open_files: int = 0,
) -> None:
    """Writes ``df`` partitioned by ``partition_column``.

    By default only the partitions present in ``df`` are replaced (dynamic
    overwrite); with ``rebuild`` the whole table is replaced, so ``df`` must not
    read from ``path``. Rows are sorted by key within each file so that row-group
    statistics prune key lookups; the data is not reshuffled, because after the
    window or join that produced it each task already holds a hash slice of the
    keys, and writes one file per period.

    With ``open_files``, rows aren't sorted: each task writes up to so many partitions side by side,
    and the rows of a file stay in the order in which they come. That spares sorting rows that are
    many times larger than what they were built from.
    """
    mode = "static" if rebuild else "dynamic"
    conf, setting = df.sparkSession.conf, "spark.sql.maxConcurrentOutputFileWriters"
    before = conf.get(setting)
    conf.set(setting, str(open_files))
    try:
        (
            (df if open_files else df.sortWithinPartitions(partition_column, *sort_by))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", mode)
            .partitionBy(partition_column)
            .parquet(path)
        )
    finally:
        conf.set(setting, before)


def read_table(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    partition_column: str | None = None,
    periods: list[int] | None = None,
) -> DataFrame:
    """Reads a stored table with its declared schema, columns in schema order.

    ``periods`` restricts the read to those partitions (pruned at planning time).
    """
    df = spark.read.schema(schema).parquet(path)
    if periods is not None and partition_column is not None:
        df = df.where(df[partition_column].isin(list(periods)))
    return df.select(*schema.fieldNames())


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs, hpath


def table_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return fs.exists(hpath)


def stored_partitions(spark: SparkSession, path: str, partition_column: str,
                      folders: bool = True) -> list[int]:
    """Integer partition values that have a folder (or, with ``folders=False``, a file)."""
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    prefix = f"{partition_column}="
    out = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if status.isDirectory() == folders and name.startswith(prefix) and (folders or status.getLen() == 0):
            out.append(int(name[len(prefix):]))
    return sorted(out)


def mark_committed(spark: SparkSession, path: str, partition_column: str, period: int) -> None:
    """Records that ``period`` of the table at ``path`` is completely written."""
    _marker(spark, path, partition_column, period, "")


def mark_writing(spark: SparkSession, path: str, partition_column: str, period: int) -> None:
    """Records that ``period`` is about to be rewritten, so a crash midway can't pass as complete."""
    _marker(spark, path, partition_column, period, "writing")


def _marker(spark: SparkSession, path: str, partition_column: str, period: int, content: str) -> None:
    fs, _ = _fs(spark, path)
    marker = spark._jvm.org.apache.hadoop.fs.Path(
        f"{path}/{COMMIT_DIR}/{partition_column}={int(period)}"
    )
    out = fs.create(marker, True)
    out.writeBytes(content)
    out.close()


def replace_period(
    spark: SparkSession, df: DataFrame, path: str, partition_column: str, period: int,
    sort_by: tuple[str, ...] | list[str] = (),
) -> None:
    """Replaces one period by the rows of ``df``, all of that period, and commits it.

    A period without rows is committed without a folder. If the table already holds rows
    of it, that is an error and nothing changes: the overwrite would silently keep them.
    """
    if period in stored_partitions(spark, path, partition_column) and df.isEmpty():
        raise RuntimeError(f"{partition_column} {period} has rows in {path}, but its new content is empty")
    mark_writing(spark, path, partition_column, period)
    write_period(df, path, partition_column, sort_by)
    mark_committed(spark, path, partition_column, period)


def committed_periods(spark: SparkSession, path: str, partition_column: str) -> list[int]:
    return stored_partitions(spark, f"{path}/{COMMIT_DIR}", partition_column, folders=False)


def last_complete_period(
    spark: SparkSession, path: str, partition_column: str, first: int
) -> int | None:
    """Latest period ``k`` such that every period from ``first`` to ``k`` is committed."""
    done = set(committed_periods(spark, path, partition_column))
    k = None
    p = first
    while p in done:
        k = p
        p += 1
    return k
