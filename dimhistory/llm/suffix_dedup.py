"""Removes every byte of long strings that occur more than once, within or across documents.

A string of STRING_BYTES bytes that starts in two places is removed in both. Three steps
find all of them without sorting every suffix of the corpus:

1. Anchors. In every such string, the substring of ANCHOR_BYTES with the least hash is its
   anchor. Equal strings have equal anchors at equal offsets, so strings are compared only
   within the bucket of their anchor. Consecutive starts with the same anchor form a stretch.
2. Stretches with equal bytes repeat as a whole. Their digests are counted, so thousands of
   copies cost no more than a row each.
3. Of an anchor's other stretches, the suffixes are sorted one bucket at a time. The first
   and last bytes are compared directly; long ties in between are resolved by ranks that were
   computed beforehand for the positions of a difference cover, a fifth of all positions.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimhistory.session import new_work_dir

STRING_BYTES = 400
ANCHOR_BYTES = 128
#: Positions whose remainder by PERIOD is in COVER: every difference of two remainders is a difference of two of these.
PERIOD = 31
COVER = (1, 5, 11, 24, 25, 27)
#: Bytes that are looked at in one piece of a text, and that a task sorts suffixes of at once.
PIECE_BYTES = 1 << 22
SORTED_BYTES = 1 << 22
#: Stands for a missing id. A key that is never NULL needs no filter in a join, so both joins with the texts can read one shuffle of them.
NO_ID = -(1 << 63)

BASE = 0x9E3779B97F4A7C15
BYTE_VALUES = np.random.default_rng(1).integers(0, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
POSITION_BITS = np.uint64(24)


@cache
def _powers() -> tuple[np.ndarray, np.ndarray]:
    """Powers of BASE and of its inverse modulo 2**64, for rolling hashes."""
    n = PIECE_BYTES + STRING_BYTES + 1
    up, down = np.full(n, BASE, np.uint64), np.full(n, pow(BASE, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def _hashes(data: np.ndarray) -> np.ndarray:
    """A hash of the ANCHOR_BYTES bytes from each position."""
    up, down = _powers()
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE_VALUES[data] * up[: len(data)], out=total[1:])
    out = (total[ANCHOR_BYTES:] - total[:-ANCHOR_BYTES]) * down[: len(data) - ANCHOR_BYTES + 1]
    out ^= out >> np.uint64(32)
    out *= np.uint64(0xD6E8FEB86659FD93)
    out ^= out >> np.uint64(32)
    return out


def stretches(text: bytes) -> Iterator[tuple[int, int, int, int]]:
    """Anchor hash, first start, number of starts and the anchor's distance from the first start."""
    width = STRING_BYTES - ANCHOR_BYTES + 1
    for at in range(0, len(text) - STRING_BYTES + 1, PIECE_BYTES):
        hashes = _hashes(np.frombuffer(text, np.uint8)[at : at + PIECE_BYTES + STRING_BYTES - 1])
        n = len(hashes)
        ranked = np.full(-(-n // width) * width, np.iinfo(np.uint64).max)
        ranked[:n] = hashes >> POSITION_BITS << POSITION_BITS | np.arange(n, dtype=np.uint64)
        grid = ranked.reshape(-1, width)  # the least of any window is the least of a row's end and the next row's beginning
        ends = np.minimum.accumulate(grid[:, ::-1], axis=1)[:, ::-1].ravel()
        least = np.minimum(ends[: n - width + 1], np.minimum.accumulate(grid, axis=1).ravel()[width - 1 : n])
        anchors = (least & np.uint64((1 << 24) - 1)).astype(np.int64)
        firsts = np.flatnonzero(np.diff(anchors, prepend=-1))
        counts = np.diff(firsts, append=len(anchors))
        places = anchors[firsts]
        yield from zip(hashes[places].view(np.int64).tolist(), (firsts + at).tolist(), counts.tolist(), (places - firsts).tolist(), strict=True)


STRETCH = "doc_id long, anchor long, digest long, start long, n int, ahead int"


def _find_stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    types = [pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int32()]
    names = [c.split()[0] for c in STRETCH.split(", ")]
    rows: list[tuple] = []

    def out():
        columns = zip(*rows, strict=True) if rows else [[]] * 6
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)

    for batch in batches:
        for doc_id, text in zip(batch.column(0), batch.column(1), strict=True):
            data = text.as_buffer().to_pybytes() if text.is_valid else b""
            for anchor, start, n, ahead in stretches(data):
                digest = xxhash.xxh64_intdigest(data[start : start + n - 1 + STRING_BYTES], ahead)
                rows.append((doc_id.as_py(), anchor, digest - (1 << 63), start, n, ahead))
            if len(rows) > 50_000:
                yield out()
                rows.clear()
    yield out()


def _names(*columns: np.ndarray) -> np.ndarray:
    """Equal numbers for equal rows."""
    order = np.lexsort(columns)
    new = np.zeros(len(order), bool)
    for c in columns:
        new[1:] |= c[order][1:] != c[order][:-1]
    out = np.empty(len(order), np.int64)
    out[order] = np.cumsum(new)
    return out


def _words(data: np.ndarray, at: np.ndarray, count: int, step: int = 8) -> list[np.ndarray]:
    """``count`` columns of eight bytes each from the given positions on."""
    eight = np.lib.stride_tricks.sliding_window_view(data, 8)
    return [np.ascontiguousarray(eight[at + k * step]).view(np.uint64).ravel() for k in range(count)]


def cover_ranks(data: np.ndarray) -> np.ndarray:
    """For the positions of the difference cover, numbers that are equal for equal 372-byte strings; else -1.

    Numbers for PERIOD bytes are doubled to 62, 124 and 248 bytes and joined to 372: a
    position of the cover plus a multiple of PERIOD is one again.
    """
    places = np.flatnonzero(np.isin(np.arange(len(data) - 372) % PERIOD, COVER))
    ranks = np.full(len(data), -1, np.int64)
    ranks[places] = _names(*_words(data, places, 3), _words(data, places + PERIOD - 8, 1)[0])
    for shift in (PERIOD, 2 * PERIOD, 4 * PERIOD, 4 * PERIOD):
        ranks[places] = _names(ranks[places], ranks[places + shift])
    return ranks


def repeated_suffixes(data: np.ndarray, starts: np.ndarray, bucket: np.ndarray) -> np.ndarray:
    """Which starts share their next STRING_BYTES bytes with another start of their bucket.

    Starts of one bucket have the same remainder by PERIOD if their strings can be equal, so
    the next position of the cover is equally far for both.
    """
    to_cover = np.array([min((c - r) % PERIOD for c in COVER) for r in range(PERIOD)])
    ranks = cover_ranks(data)
    ties = ranks[starts + to_cover[starts % PERIOD]]
    names = _names(bucket, ties, *_words(data, starts, 4), *_words(data, starts + STRING_BYTES - 32, 4))
    return np.bincount(names)[names] > 1


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compares the stretches of each anchor, which come sorted by it; yields runs of repeated starts."""
    waiting: list[tuple] = []
    size = 0

    def run():
        parts, starts, buckets, owners = [], [], [], []
        at = 0
        for k, (_, anchor, start, n, ahead, data) in enumerate(waiting):
            gap = (-(at + ahead)) % PERIOD  # every anchor stands at a multiple of PERIOD
            parts.append(bytes(gap) + data)
            starts.append(np.arange(at + gap, at + gap + n))
            buckets.append(ahead - np.arange(n) + (anchor & ~0x3FF))
            owners.append(np.full(n, k))
            at += gap + len(data)
        data = np.frombuffer(b"".join(parts) + bytes(STRING_BYTES + 2 * PERIOD), np.uint8)
        starts, owners = np.concatenate(starts), np.concatenate(owners)
        hit = np.flatnonzero(repeated_suffixes(data, starts, np.concatenate(buckets)))
        edge = np.flatnonzero((np.diff(hit, prepend=-2) != 1) | (np.diff(owners[hit], prepend=-1) != 0))
        firsts, lasts = hit[edge], hit[np.append(edge[1:], len(hit)) - 1] if len(hit) else hit
        begin = np.searchsorted(owners, np.arange(len(waiting)))
        own = owners[firsts]
        base = np.array([w[2] for w in waiting])[own] - begin[own] if len(own) else firsts
        docs = [waiting[k][0] for k in own]
        return pa.RecordBatch.from_arrays([pa.array(docs, pa.int64()), pa.array(base + firsts, pa.int64()), pa.array(base + lasts, pa.int64())], ["doc_id", "first", "last"])

    for batch in batches:
        for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if size > SORTED_BYTES and row[1] != waiting[-1][1]:
                yield run()
                waiting.clear()
                size = 0
            waiting.append(row)
            size += len(row[-1])
    if waiting:
        yield run()


def repeated_starts(docs: DataFrame) -> DataFrame:
    """Columns ``doc_id, first, last``: runs of positions where a repeated string starts. ``docs`` has ``doc_id, text`` (binary)."""
    spark = docs.sparkSession
    path = new_work_dir(spark, "stretches")
    docs.mapInArrow(_find_stretches, STRETCH).write.parquet(path)
    found = spark.read.parquet(path)
    kinds = found.groupBy("anchor", "digest").agg(F.count("*").alias("copies"), F.min(F.struct("doc_id", "start", "n", "ahead")).alias("one"))
    kinds = kinds.join(kinds.groupBy("anchor").agg(F.count("*").alias("kinds")), "anchor").where("copies > 1 or kinds > 1").checkpoint()
    whole = found.join(kinds.where("copies > 1").select("anchor", "digest"), ["anchor", "digest"], "left_semi").selectExpr("doc_id", "start as first", "start + n - 1 as last")
    # One stretch of each kind is compared with the anchor's other kinds.
    others = kinds.where("kinds > 1").select("anchor", "copies", "one.*").groupBy("doc_id").agg(F.collect_list(F.when(F.col("doc_id") != NO_ID, F.struct("anchor", "start", "n", "ahead"))).alias("parts"))
    cut = docs.join(others, "doc_id").select("doc_id", "text", F.explode("parts").alias("p")).select(
        "doc_id", "p.anchor", "p.start", "p.n", "p.ahead", F.expr(f"substring(text, cast(p.start + 1 as int), p.n + {STRING_BYTES - 1})").alias("data"))
    compared = cut.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(_compare, "doc_id long, first long, last long")
    return whole.union(compared)


def remove_repeated_strings(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Columns ``doc_id, n_bytes, removed, kept``, a row for each document.

    ``removed`` has the first and last byte of each maximal removed run, ``kept`` the other
    bytes, joined; a cut can split a character, so it is binary. NULL texts count as empty.
    """
    picked = docs.select(F.coalesce(F.col(doc_id).cast("long"), F.lit(NO_ID)).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).cast("binary").alias("text"))
    runs = repeated_starts(picked).where(F.col("doc_id") != NO_ID).groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("first", "last"))).alias("runs"))
    kind = pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64())]))

    @F.arrow_udf("struct<removed: array<struct<first: bigint, last: bigint>>, kept: binary>")
    def cut(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, lists in batches:
            removed, kept = [], []
            for t, runs in zip(texts, lists, strict=True):
                data, spans = t.as_buffer(), []
                for run in runs.as_py() or ():
                    if spans and run["first"] <= spans[-1]["last"] + 1:
                        spans[-1]["last"] = max(spans[-1]["last"], run["last"] + STRING_BYTES - 1)
                    else:
                        spans.append({"first": run["first"], "last": run["last"] + STRING_BYTES - 1})
                bounds = [0, *(x for s in spans for x in (s["first"], s["last"] + 1)), data.size]
                kept.append(b"".join(data.slice(a, b - a).to_pybytes() for a, b in zip(bounds[::2], bounds[1::2], strict=True)))
                removed.append(spans)
            yield pa.StructArray.from_arrays([pa.array(removed, kind), pa.array(kept, pa.binary())], ["removed", "kept"])

    both = picked.join(runs, "doc_id", "left").select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), cut("text", "runs").alias("r"))
    return both.select(F.nullif("doc_id", F.lit(NO_ID)).alias("doc_id"), "n_bytes", "r.*")
