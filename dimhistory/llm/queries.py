"""Jobs over a folder of tables, ``job(spark, source_dir)``: each runs one operator over its whole table.

Where a text or a list of ids would be bulky, the job returns counts and SHA-256 digests of it.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dimhistory.llm.byte_pairs import Tokenizer
from dimhistory.llm.decontaminate import find_benchmark_passages
from dimhistory.llm.html_extract import extract_main_text
from dimhistory.llm.language_id import identify, learn_dictionaries
from dimhistory.llm.lexical_search import rank_documents
from dimhistory.llm.line_dedup import dedup_lines
from dimhistory.llm.personal_data import PATTERNS, find_personal_data
from dimhistory.llm.quality_rules import judge
from dimhistory.llm.simhash_dedup import near_duplicate_groups
from dimhistory.llm.suffix_dedup import remove_repeated_strings
from dimhistory.llm.token_alignment import align_tokens
from dimhistory.llm.toxicity import learn, toxicity

TOKENIZER_FILE = "byte_bpe_50k.json"
PIECE_FILE = "piece_bpe_32k.model"


def table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def tokenizer(spark: SparkSession, folder: str | None = None) -> Tokenizer:
    """The tokenizer in ``folder``, or in the one that TOKENIZER_DIR names."""
    return Tokenizer(spark, os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Word and repetition counts of every document, and whether the quality rules keep it."""
    judged = judge(table(spark, source_dir, "documents"), table(spark, source_dir, "labels"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def benchmark_hits(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much of every document lies in benchmark passages, and from how many items."""
    found = find_benchmark_passages(table(spark, source_dir, "documents"), table(spark, source_dir, "benchmark"))
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["last"] - s["first"] + 1)
    return found.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.size("spans") > 0).alias("contaminated"),
    )


def document_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """Token counts of every document, with digests of its ids and of the text decoded from them."""
    both = table(spark, source_dir, "documents").select("doc_id", tokenizer(spark).encode_and_decode("text").alias("of"))
    return both.select(
        "doc_id", F.size("of.ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("of.ids").cast("array<string>")), 256).alias("ids_sha256"), F.sha2("of.decoded", 256).alias("decoded_sha256"),
    )


def document_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fingerprint of every document and the smallest id of its near-duplicate group."""
    groups = near_duplicate_groups(table(spark, source_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def documents_without_repeated_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's text without the lines that repeat earlier ones."""
    return dedup_lines(table(spark, source_dir, "documents")).select("doc_id", "n_lines", "n_removed", "text")


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones.

    ``held_out`` marks the quarter that wasn't learned from, to measure accuracy on.
    """
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == 2
    docs = table(spark, source_dir, "documents")
    found = docs.select("doc_id", held_out.alias("held_out"), identify("text", learn_dictionaries(docs.where(~held_out))).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.sure")


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The main text of every web page."""
    return extract_main_text(table(spark, source_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much of every document goes with repeated strings, and a digest of what stays."""
    cut = remove_repeated_strings(table(spark, source_dir, "documents"))
    n_removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s["last"] - s["first"] + 1)
    return cut.select("doc_id", "n_bytes", n_removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def personal_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts and places of the personal data in every document, as ``kind:start:end``."""
    found = find_personal_data(table(spark, source_dir, "documents"))

    def named(kind: str) -> Column:
        return F.transform(kind, lambda span: F.concat_ws(":", F.lit(kind), span["start"], span["end"]))

    def places(*kinds: str) -> Column:
        return F.array_join(F.concat(*map(named, kinds)), ",")

    return found.select(
        "doc_id", *(F.size(kind).cast("long").alias(f"n_{kind}") for kind in PATTERNS),
        F.sha2(places(*PATTERNS), 256).alias("base_sha256"), places(*PATTERNS, "secret").alias("spans"),
    )


def benchmark_neighbours(spark: SparkSession, source_dir: str) -> DataFrame:
    """The documents that share the most telling words with each benchmark item."""
    return rank_documents(table(spark, source_dir, "documents"), table(spark, source_dir, "benchmark"))


def aligned_tokens(spark: SparkSession, source_dir: str, folder: str | None = None) -> DataFrame:
    """How the tokens of two tokenizers line up in every document, with a digest of the groups."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    digest = lambda groups: F.when(groups == "", "").otherwise(F.sha2(groups, 256))
    aligned = align_tokens(table(spark, source_dir, "documents"), os.path.join(folder, TOKENIZER_FILE), os.path.join(folder, PIECE_FILE), keep=digest)
    return aligned.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", F.col("groups").alias("groups_sha256"))


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """The toxicity score of every document, learned from four fifths of the labels.

    ``held_out`` marks the fifth that wasn't learned from, to measure accuracy on.
    """
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(5)) == 0
    docs = table(spark, source_dir, "documents")
    model = learn(docs, table(spark, source_dir, "labels").where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity(docs, "text", model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
