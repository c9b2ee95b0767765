"""Near-duplicate documents by SimHash fingerprints, joined through Golay-code keys.

A fingerprint has 64 bits, cut into segments of 23, 23 and 18. If two fingerprints
differ in at most three bits, then either one segment is equal and another differs in
at most one bit, or every segment differs in exactly one. The perfect Golay code maps
a 23-bit segment to its nearest codeword. Two segments one bit apart share a codeword
if one side takes the nearest one and the other all codewords within distance four (one
or six of them). Keys combine such codeword numbers with equal segments or half
segments, so that a key holds 30 bits or more; a join on the keys finds the candidates and
the bit distance decides. Each linked pair comes out once, for its first key family.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimhistory.operators.components import connected_components

MAX_BITS = 3
SHINGLE_WORDS = 3
HASH_SEED = 42
SHINGLES_AT_ONCE = 1 << 15

#: Segments as (first bit, bits).
A, B, C = (0, 23), (23, 23), (46, 18)
#: Key families: the segment that is decoded, and the segments that must be equal.
FAMILIES = [(y, (x,)) for x in (A, B, C) for y in (A, B, C) if x != y]
FAMILIES += [(A, (b, c)) for b in ((23, 12), (35, 11)) for c in ((46, 9), (55, 9))]
#: A key has its family's number above this bit.
FAMILY_BIT = 40
GOLAY_GENERATOR = 0xAE3


def fingerprint_of(text: bytes | None, words: int = SHINGLE_WORDS) -> int:
    """SimHash of a text's word shingles, repeats included; 0 without words.

    Letters A-Z are lower-cased, words end at ASCII white space, and a text with fewer
    words than a shingle is one shingle. A bit is set if over half the shingles' hashes
    have it.
    """
    tokens = (text or b"").lower().split()
    if not tokens:
        return 0
    n = max(1, len(tokens) - words + 1)
    shingles = map(b" ".join, zip(*(tokens[i:] for i in range(words)))) if len(tokens) >= words else [b" ".join(tokens)]
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED))
    counts = np.zeros(64, np.int64)
    for at in range(0, n, SHINGLES_AT_ONCE):
        block = np.fromiter(hashes, np.uint64, min(SHINGLES_AT_ONCE, n - at))
        bits = np.unpackbits(block.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * counts > n, bitorder="little").view(np.uint64)[0])


def fingerprint(text: Column | str) -> Column:
    """The fingerprint column of a text column, as a signed long."""

    @F.arrow_udf("long")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            out = np.fromiter((fingerprint_of(t.as_buffer().to_pybytes() if t.is_valid else None) for t in texts), np.uint64, len(texts))
            yield pa.array(out.view(np.int64))

    return run(text)


@cache
def golay_tables() -> tuple[np.ndarray, np.ndarray]:
    """For each syndrome the error patterns of weight four or less, the lightest first, and their number."""
    found: list[list[int]] = [[] for _ in range(2048)]
    for weight in range(5):
        for bits in combinations(range(23), weight):
            error = sum(1 << b for b in bits)
            found[int(_syndrome(np.array([error]))[0])].append(error)
    table = np.zeros((2048, 6), np.int64)
    for s, errors in enumerate(found):
        table[s, : len(errors)] = errors
    return table, np.array([len(x) for x in found])


def _syndrome(words: np.ndarray) -> np.ndarray:
    """Remainders of 23-bit words after division by the generator polynomial."""
    rest = words.astype(np.int64)
    for bit in range(22, 10, -1):
        rest = np.where(rest >> bit & 1, rest ^ (GOLAY_GENERATOR << (bit - 11)), rest)
    return rest


def _keys(prints: np.ndarray, probe: bool) -> tuple[np.ndarray, np.ndarray]:
    """Rows' positions and keys; a probe looks up all near codewords, an entry has the nearest."""
    table, sizes = golay_tables()
    cut = lambda segment: (prints >> np.uint64(segment[0])).astype(np.int64) & ((1 << segment[1]) - 1)
    rows, keys = [], []
    for number, (near, equal) in enumerate(FAMILIES):
        fixed = np.zeros(len(prints), np.int64)
        for segment in equal:
            fixed = fixed << segment[1] | cut(segment)
        word = cut(near)
        syndrome = _syndrome(word)
        for k in range(6 if probe else 1):
            has = np.flatnonzero(sizes[syndrome] > k)
            rows.append(has)
            keys.append(number << FAMILY_BIT | fixed[has] << 12 | (word[has] ^ table[syndrome[has], k]) >> 11)
    return np.concatenate(rows), np.concatenate(keys)


def _key_rows(prints: DataFrame, probe: bool) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(0).to_numpy(zero_copy_only=False)
            rows, keys = _keys(values.view(np.uint64), probe)
            yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(values[rows])], ["key", "fp"])

    return prints.mapInArrow(run, "key long, fp long")


def _mask(segment: tuple[int, int]) -> int:
    mask = ((1 << segment[1]) - 1) << segment[0]
    return mask - (1 << 64) if mask >> 63 else mask


def linked_fingerprints(prints: DataFrame) -> DataFrame:
    """Every pair ``a < b`` of distinct fingerprints (column ``fp``) within MAX_BITS bits, once."""
    probes, entries = _key_rows(prints, True), _key_rows(prints, False)
    differ = F.col("p.fp").bitwiseXOR(F.col("e.fp"))
    first = None
    for number, (near, equal) in enumerate(FAMILIES):
        fits = F.bit_count(differ.bitwiseAND(F.lit(_mask(near)))) <= 1
        for segment in equal:
            fits &= differ.bitwiseAND(F.lit(_mask(segment))) == 0
        first = F.when(fits, number) if first is None else first.when(fits, number)
    same_key = (F.col("p.key") == F.col("e.key")) & (F.col("p.fp") < F.col("e.fp"))
    linked = (F.bit_count(differ) <= MAX_BITS) & (first == F.shiftright("p.key", FAMILY_BIT))
    return probes.alias("p").join(entries.alias("e"), same_key & linked).select(F.col("p.fp").alias("a"), F.col("e.fp").alias("b"))


def near_duplicate_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", fingerprints: str | None = None) -> DataFrame:
    """Columns ``doc_id, fingerprint`` (long) and ``component_id``, a row for each document.

    Documents belong together if a chain of fingerprints links them, each within MAX_BITS
    bits of the next; ``component_id`` is the smallest id of the group. Equal fingerprints
    are joined once, whatever the number of their documents. Texts that are NULL, empty or
    only white space have fingerprint 0. The column ``fingerprints``, if named, has them
    already, and the texts are not read. Ids are expected to be unique and not NULL; an
    empty table gives an empty result.
    """
    marked = docs.select(F.col(doc_id).alias("doc_id"), (F.col(fingerprints) if fingerprints else fingerprint(F.col(text))).alias("fp")).checkpoint()
    prints = marked.groupBy("fp").agg(F.min("doc_id").alias("least")).checkpoint()
    roots = connected_components(linked_fingerprints(prints.select("fp")))
    rooted = prints.join(roots, prints.fp == roots.node, "left").select("fp", "least", F.coalesce("root", "fp").alias("root"))
    groups = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    members = rooted.join(groups, "root").select("fp", "component_id")
    return marked.join(members, "fp").select("doc_id", F.col("fp").alias("fingerprint"), "component_id")


def keep_one_of_each_group(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", fingerprints: str | None = None) -> DataFrame:
    """The documents whose id is the smallest of their near-duplicate group."""
    groups = near_duplicate_groups(docs, doc_id, text, fingerprints)
    firsts = groups.where("doc_id = component_id").select(F.col("doc_id").alias(doc_id))
    return docs.join(firsts, doc_id, "left_semi").select(*docs.columns)
