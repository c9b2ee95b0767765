"""Merges the many small files that small loads leave in a table's partitions."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dimhistory.operators.rewrite import finish, read_whole, replace_partitions

FILE_BYTES = 128 << 20
#: If true, Spark puts partitions that are alone in their part of a union into a single task.
ZIPPED = "spark.sql.unionOutputPartitioning"


def _files(spark: SparkSession, path: str, partition_column: str) -> DataFrame:
    """Files that hold rows, their bytes and rows, for each partition. Reads no column."""
    rows = spark.read.parquet(path).select(F.col(partition_column).cast("int").alias(partition_column), "_metadata.file_path", "_metadata.file_size")
    files = rows.groupBy(partition_column, "file_path").agg(F.max("file_size").alias("bytes"), F.count("*").alias("row_count"))
    return files.groupBy(partition_column).agg(F.count("*").cast("int").alias("files"), F.sum("bytes").alias("bytes"), F.sum("row_count").alias("row_count"))


def _content(rows: DataFrame, partition_column: str) -> dict:
    """A digest of each partition's rows in any order, repeats included."""
    digest = F.xxhash64(*rows.columns)
    found = rows.groupBy(partition_column).agg(F.count("*"), F.bit_xor(digest), F.sum(F.pmod(digest, F.lit(1 << 31))))
    return {r[0]: tuple(r)[1:] for r in found.toLocalIterator()}


def merged(rows: DataFrame, partition_column: str, files: dict[int, int]) -> DataFrame:
    """The stored ``rows`` of each partition in as many tasks as it is to have files.

    A task reads old files one after another, so nothing is shuffled or sorted, and the order that
    each of them has is kept: column statistics still tell where a key is.
    """
    return reduce(DataFrame.union, (rows.where(F.col(partition_column) == p).coalesce(n) for p, n in sorted(files.items())))


def compact(spark: SparkSession, path: str, schema: T.StructType, partition_column: str, sort_by: tuple[str, ...] = (), file_bytes: int = FILE_BYTES) -> DataFrame:
    """Rewrites partitions that have more files than their size calls for; one row for each partition.

    Columns: the partition, ``files_before``, ``files_after`` (files that hold rows) and
    ``row_count``. A partition under ``file_bytes`` ends as one file; one that has no more files
    than it needs is left alone, so a second run changes nothing. The new files replace the old
    only after their rows were compared, and a stop at any point leaves each partition complete
    for ``rewrite.read_whole``. With ``sort_by``, the rows of each new file are sorted; without, they
    stay in the order of the old files.
    """
    finish(spark, path, schema, partition_column)
    before = {r[partition_column]: r for r in _files(spark, path, partition_column).toLocalIterator()}
    needed = {p: -(-r.bytes // file_bytes) for p, r in before.items() if r.files > -(-r.bytes // file_bytes)}
    if needed:
        def arrange(rows: DataFrame) -> DataFrame:
            rows = merged(rows, partition_column, needed)
            return rows.sortWithinPartitions(partition_column, *sort_by) if sort_by else rows

        old = read_whole(spark, path, schema, partition_column, list(needed))

        def check(copy: DataFrame) -> None:
            if _content(copy, partition_column) != _content(old, partition_column):
                raise RuntimeError(f"the merged files of {path} differ from its rows; nothing was replaced")

        zipped = spark.conf.get(ZIPPED, "false")
        spark.conf.set(ZIPPED, "false")
        try:
            replace_partitions(spark, old, path, schema, partition_column, list(needed), check, arrange)
        finally:
            spark.conf.set(ZIPPED, zipped)
    counts = spark.createDataFrame([(p, r.files) for p, r in before.items()], f"{partition_column} int, files_before int")
    after = _files(spark, path, partition_column).withColumnRenamed("files", "files_after")
    return counts.join(after, partition_column).select(partition_column, "files_before", "files_after", "row_count")
