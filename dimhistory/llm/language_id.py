"""Language identification by compression.

A text is compressed once for each language, with text of that language as the dictionary.
The language whose dictionary gives the smallest result wins. Long texts are compressed in
blocks, so that the dictionary and not the text's own beginning explains them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache

import pyarrow as pa
import regex
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

#: Bound of the training sample: bytes of whole texts for each language, in an order that hashes decide.
DICTIONARY_BYTES = 96 << 10
BLOCK_CHARS = 1500
#: Short matches count, since short words and endings tell languages apart.
PARAMETERS = zstandard.ZstdCompressionParameters.from_level(
    1, strategy=zstandard.STRATEGY_GREEDY, min_match=3, window_log=17, hash_log=17, chain_log=16, search_log=3,
    write_content_size=False, write_dict_id=False,
)
#: A smaller lead over the second language, as a share of its size, counts as unsure.
MIN_MARGIN = 0.02
UNKNOWN = "und"

LETTER = regex.compile(r"\p{L}")
NOT_LETTERS = re.compile(r"[\W\d_]+")


def letters_only(text: str) -> str:
    """Lower-case words with single spaces, so that shouting, tables and signs look like prose."""
    return f" {NOT_LETTERS.sub(' ', text.lower())} "


def learn_dictionaries(labelled: DataFrame, text: str = "text", lang: str = "lang") -> dict[str, bytes]:
    """For each language, whole texts up to DICTIONARY_BYTES together, in letters only.

    Rows without a text or a language are ignored. A language whose texts are all longer than
    the bound gets the shortest one.
    """
    rows = labelled.select(F.col(lang).alias("lang"), F.col(text).alias("text"), F.octet_length(text).alias("n"), F.xxhash64(text).alias("h")).where("lang is not null and n > 0")
    small = rows.where(F.col("n") <= DICTIONARY_BYTES // 8)
    order = Window.partitionBy("lang").orderBy("h", "text")
    # A rank limit first, so that each task keeps few rows of a language.
    first = small.withColumn("k", F.row_number().over(order)).where(f"k <= {DICTIONARY_BYTES // 256}")
    taken = first.withColumn("total", F.sum(F.col("n") + 1).over(order)).where(F.col("total") <= DICTIONARY_BYTES)
    samples = {r.lang: r.texts for r in taken.groupBy("lang").agg(F.sort_array(F.collect_list("text")).alias("texts")).collect()}
    missing = rows.groupBy("lang").agg(F.min_by("text", "n").alias("text")).where(~F.col("lang").isin(list(samples)))
    samples |= {r.lang: [r.text] for r in missing.toLocalIterator()}
    return {k: "".join(map(letters_only, v)).encode() for k, v in sorted(samples.items())}


@cache
def _compressors(dictionaries: tuple[tuple[str, bytes], ...]) -> list[tuple[str, zstandard.ZstdCompressor]]:
    out = []
    for name, content in dictionaries:
        d = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        d.precompute_compress(compression_params=PARAMETERS)
        out.append((name, zstandard.ZstdCompressor(dict_data=d, compression_params=PARAMETERS)))
    return out


def classify(text: str | None, compressors: list) -> tuple[str, float]:
    """The best language and its lead over the second, from 0 to 1."""
    if not text or not LETTER.search(text) or not compressors:
        return UNKNOWN, 0.0
    text, sizes = letters_only(text), [0] * len(compressors)
    for at in range(0, len(text), BLOCK_CHARS):
        block = text[at : at + BLOCK_CHARS].encode()
        for k, (_, compressor) in enumerate(compressors):
            sizes[k] += len(compressor.compress(block))
    best = min(range(len(sizes)), key=sizes.__getitem__)
    second = min((s for k, s in enumerate(sizes) if k != best), default=0)
    return compressors[best][0], (second - sizes[best]) / second if second else 1.0


def identify(text: Column | str, dictionaries: dict[str, bytes]) -> Column:
    """A struct ``lang, score, sure``: the language, its lead, and whether the lead is MIN_MARGIN or more.

    Texts that are NULL or have no letter are UNKNOWN with score 0; so is every text if no
    language was learned. Of equal sizes the language that sorts first wins, with score 0.
    """
    learned = tuple(dictionaries.items())

    @F.arrow_udf("struct<lang: string, score: double, sure: boolean>")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        compressors = _compressors(learned)
        for texts in batches:
            found = [classify(t.as_py(), compressors) for t in texts]
            yield pa.StructArray.from_arrays(
                [pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64()), pa.array([f[1] >= MIN_MARGIN for f in found], pa.bool_())],
                ["lang", "score", "sure"],
            )

    return run(text)
