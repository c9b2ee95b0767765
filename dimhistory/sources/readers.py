"""Parquet readers for the raw feeds in one source folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dimhistory.sources.schemas import SCHEMAS


def source_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_source(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Reads one feed from ``source_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(source_path(source_dir, name))
