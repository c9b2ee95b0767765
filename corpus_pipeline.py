"""Prepares a text corpus for training: quality rules, repeated lines, near duplicates, benchmark passages, tokens.

``run(spark, source_dir)`` reads ``documents`` and the tables beside it and returns token ids.
Every stage is written to the session's shared folder before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dimhistory.llm import decontaminate, line_dedup, quality_rules, simhash_dedup
from dimhistory.llm.queries import table, tokenizer
from dimhistory.session import new_work_dir


def quality(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drops the documents that the quality rules reject."""
    return quality_rules.keep_good(docs, table(spark, source_dir, "labels"))


def lines(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Takes out lines that repeat earlier ones, and drops documents that are left without text."""
    return line_dedup.without_boilerplate(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates.

    Texts are compared as delivered, since a later copy has lost the lines that it shares. Those
    left are compared as they stand now, without the repeated lines that may have set them apart.
    """
    left = docs.select("doc_id")
    for texts in (table(spark, source_dir, "documents"), docs):
        prints = texts.select("doc_id", simhash_dedup.fingerprint("text").alias("fingerprint"))
        groups = simhash_dedup.near_duplicate_groups(prints.join(left, "doc_id", "left_semi"), fingerprints="fingerprint")
        left = groups.where("doc_id = component_id").select("doc_id")
    return docs.join(left, "doc_id", "left_semi").select(*docs.columns)


def benchmark_passages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drops the documents that hold a benchmark passage."""
    return decontaminate.remove_contaminated(docs, table(spark, source_dir, "benchmark"))


def tokens(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Token ids of every document that is left."""
    return docs.select("doc_id", "lang", "source", tokenizer(spark).encode("text").alias("ids"))


STAGES = [
    ("quality rules", quality),
    ("line dedup", lines),
    ("near duplicates", near_duplicates),
    ("benchmark decontamination", benchmark_passages),
    ("tokens", tokens),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    docs = table(spark, source_dir, "documents")
    folder = new_work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, source_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
