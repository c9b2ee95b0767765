"""Aligns the tokens of two tokenizers and counts which ids stand for the same stretch of text.

A text's tokens are cut into groups at every byte where tokens of both end. Most groups hold one
token of each, with the same bytes. A table from ids of the first tokenizer to the id of the
second with the same bytes is made once, so these groups are counted by the first id alone, in
one vector of the vocabulary's length a task. Only the pairs of other groups are shuffled.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterator
from functools import cache
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from dimhistory.llm.byte_pairs import byte_letters
from dimhistory.session import new_work_dir

#: Characters that are encoded at once; a longer text is encoded alone.
CHARS_AT_ONCE = 1 << 20
#: A pair that makes up more than this share of all shuffled links is looked up in every task instead
#: of joined, so no key of the join is hot. There are at most 1 / HOT_SHARE such pairs.
HOT_SHARE = 1e-5
#: Marks a space in the second tokenizer's pieces.
SPACE = "▁"
#: Cuts a text before each space that follows another character than white space. Tokens of both
#: tokenizers end there, so a word's tokens and groups are the same in any text.
WORDS = re.compile(r"(?<=\S)(?= )").split
#: Aligned words that a task keeps at once.
WORDS_KEPT = 400_000

ALIGNED = "n_a long, n_b long, n_groups long, groups string, same array<int>, times array<int>, pairs array<long>, pair_times array<int>"


class Vocabularies:
    """Two tokenizers: a byte-level one (a JSON file) and a piece-based one (a model file)."""

    def __init__(self, first: str, second: bytes):
        # Read by each worker process for itself; its own threads would compete with Spark's tasks.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.a = Tokenizer.from_str(first)
        self.a.encode_special_tokens = True
        self.a.no_truncation()
        self.a.no_padding()
        self.b = sentencepiece.SentencePieceProcessor(model_proto=second)
        to_byte = {c: b for b, c in enumerate(byte_letters())}
        special = {t["id"] for t in json.loads(first).get("added_tokens", ())}
        ids = self.a.get_vocab(with_added_tokens=True)
        self.bytes_a = [b""] * (max(ids.values()) + 1)
        for token, n in ids.items():
            self.bytes_a[n] = token.encode() if n in special else bytes(to_byte[c] for c in token)
        b = self.b
        self.bytes_b = [
            bytes([int(b.id_to_piece(n)[1:-1], 16)]) if b.is_byte(n) else b.id_to_piece(n).replace(SPACE, " ").encode() for n in range(b.get_piece_size())
        ]
        self.length_a, self.length_b = (np.array([*map(len, x)]) for x in (self.bytes_a, self.bytes_b))
        # Byte pieces first, so that an ordinary piece of the same bytes takes their place.
        by_bytes = {self.bytes_b[n]: n for n in sorted(range(b.get_piece_size()), key=lambda n: (not b.is_byte(n), -n))}
        self.same = np.array([by_bytes.get(x, -1) for x in self.bytes_a])
        if any(re.search(f"[^{SPACE}]{SPACE}", b.id_to_piece(n)) for n in range(b.get_piece_size())):
            raise ValueError("the second tokenizer joins words")
        self.space = b.piece_to_id(SPACE)
        self.known: dict[str, tuple | None] = {}
        # An id as text with what may follow it: first ids with "," or "|", then second ids with "," or ";".
        self.written = [f"{n}{sign}" for size, signs in ((len(self.bytes_a), ",|"), (len(self.bytes_b), ",;")) for sign in signs for n in range(size)]

    def align(self, words: list[str]) -> Iterator[tuple | None]:
        """For each word, a space in front: the numbers of its tokens and groups, its groups as text, and the linked ids.

        Groups of one token each with equal bytes come as first ids, the other links as pairs, both
        as bytes. None stands for a word that a tokenizer alters.
        """
        if not words:
            return
        ids_a = [x.ids for x in self.a.encode_batch_fast(words, add_special_tokens=False)]
        # The second tokenizer adds the space itself, but not to nothing.
        ids_b = [x or [self.space] for x in self.b.encode([word[1:] for word in words], num_threads=1)]
        whole = [
            b"".join(map(self.bytes_a.__getitem__, x)) == b"".join(map(self.bytes_b.__getitem__, y)) == word.encode()
            for word, x, y in zip(words, ids_a, ids_b, strict=True)
        ]
        ids_a, ids_b = ([x for x, fits in zip(ids, whole, strict=True) if fits] for ids in (ids_a, ids_b))
        a, b = (np.fromiter(chain.from_iterable(ids), np.int64) for ids in (ids_a, ids_b))
        ends_a, ends_b = np.cumsum(self.length_a[a]), np.cumsum(self.length_b[b])
        at = np.searchsorted(ends_b, ends_a)
        both = ends_b[at] == ends_a
        last_a, last_b = np.flatnonzero(both), at[both]
        closes = np.zeros(len(b), bool)
        closes[last_b] = True
        n_a, n_b = len(self.bytes_a), len(self.bytes_b)
        # Tokens in writing order: each group's first ids, then its second ids.
        order = np.empty(len(a) + len(b), np.int64)
        group_a, group_b = np.cumsum(both) - both, np.cumsum(closes) - closes
        order[np.arange(len(a)) + np.append(0, last_b + 1)[group_a]] = a + both * n_a
        order[np.arange(len(b)) + last_a[group_b] + 1] = b + 2 * n_a + closes * n_b
        written = [*map(self.written.__getitem__, order.tolist())]
        left, right = a[last_a], b[last_b]
        equal = self.same[left] == right
        regular, pairs = left[equal].tobytes(), (left[~equal] << 32 | right[~equal]).tobytes()
        # Words end where groups end: how many tokens, groups and equal groups there are up to each word's end.
        to_a, to_b = (np.cumsum([0, *map(len, ids)]) for ids in (ids_a, ids_b))
        to_group = np.append(0, np.cumsum(both))[to_a]
        to_equal = np.append(0, np.cumsum(equal))[to_group]
        spans = pairwise(zip(to_a.tolist(), to_b.tolist(), to_group.tolist(), to_equal.tolist(), strict=True))
        for fits in whole:
            if not fits:
                yield None
                continue
            (a0, b0, g0, e0), (a1, b1, g1, e1) = next(spans)
            yield a1 - a0, b1 - b0, g1 - g0, "".join(written[a0 + b0 : a1 + b1])[:-1], regular[8 * e0 : 8 * e1], pairs[8 * (g0 - e0) : 8 * (g1 - e1)]

    def align_texts(self, texts: list[str | None]) -> Iterator[tuple]:
        """For each text the values of ALIGNED."""
        split = [WORDS(" " + text) if text else [] for text in texts]
        if len(self.known) > WORDS_KEPT:
            self.known.clear()
        new = [*set().union(*split).difference(self.known)]
        self.known.update(zip(new, self.align(new), strict=True))
        for words in split:
            found = [*map(self.known.__getitem__, words)]
            if not found or None in found:
                yield 0, 0, 0, "", *_counted(b""), *_counted(b"")
                continue
            n_a, n_b, n_groups, groups, regular, pairs = zip(*found, strict=True)
            yield sum(n_a), sum(n_b), sum(n_groups), ";".join(groups), *_counted(b"".join(regular)), *_counted(b"".join(pairs))


@cache
def _loaded(first: str, second: bytes) -> Vocabularies:
    return Vocabularies(first, second)


def _counted(values: bytes) -> tuple[np.ndarray, np.ndarray]:
    return np.unique(np.frombuffer(values, np.int64), return_counts=True)


def _lists(values: tuple, kind: pa.DataType) -> pa.Array:
    offsets = np.cumsum([0, *map(len, values)], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(values)).cast(kind))


def _encoded(docs: DataFrame, first: str, second: str) -> DataFrame:
    """Columns ``doc_id`` and ALIGNED for documents of the columns ``doc_id, text``."""
    with open(first, encoding="utf-8") as f, open(second, "rb") as g:
        files = docs.sparkSession.sparkContext.broadcast((f.read(), g.read()))
    names = ["doc_id", *(part.split()[0] for part in ALIGNED.split(", "))]

    def batch_of(ids: pa.Array, texts: list[str | None]) -> pa.RecordBatch:
        columns = [*zip(*_loaded(*files.value).align_texts(texts), strict=True)]
        arrays = [ids, *(pa.array(c, pa.int64()) for c in columns[:3]), pa.array(columns[3], pa.string())]
        arrays += [_lists(c, kind) for c, kind in zip(columns[4:], (pa.int32(), pa.int32(), pa.int64(), pa.int32()), strict=True)]
        return pa.RecordBatch.from_arrays(arrays, names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts, chars, start = batch.column(0), [], 0, 0
            for text in batch.column(1):
                texts.append(text.as_py())
                chars += len(texts[-1] or "")
                if chars > CHARS_AT_ONCE:
                    yield batch_of(ids.slice(start, len(texts)), texts)
                    texts, chars, start = [], 0, start + len(texts)
            if texts:
                yield batch_of(ids.slice(start), texts)

    return docs.mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, {ALIGNED}")


def _count_same(aligned: DataFrame, size: int) -> np.ndarray:
    """Corpus-wide links of each first id with its equal; one vector a task, added up by Spark."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for batch in batches:
            np.add.at(total, *(batch.column(k).flatten().to_numpy() for k in (0, 1)))
        ids = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(total[ids])], ["id", "n"])

    total = np.zeros(size, np.int64)
    for n, count in aligned.select("same", "times").mapInArrow(run, "id long, n long").groupBy("id").agg(F.sum("n")).toLocalIterator():
        total[n] = count
    return total


def align_tokens(
    docs: DataFrame, first: str, second: str, doc_id: str = "doc_id", text: str = "text", keep: Callable[[Column], Column] = lambda groups: groups,
) -> DataFrame:
    """Columns ``doc_id, n_a, n_b, n_groups, groups, n_links, n_best, count_sum``, a row for each document.

    ``first`` is the path of a byte-level tokenizer's JSON file, ``second`` of a piece model.
    Both encode each text with a space before it, which the second adds itself; special tokens
    written out in a text are ordinary text. ``groups`` reads ``a1,a2|b1;a3|b2``: ids of the
    first, then of the second tokenizer in every group; ``keep`` may turn this long text into
    what is wanted of it before it is stored. The last tokens of a group end together and are
    linked. A pair's count is the number of links in all documents that hold it; ``count_sum``
    adds it up over a document's links, and ``n_best`` counts the links whose pair is the most
    frequent of its second id, ties included. Texts that are NULL or empty, or that a tokenizer
    alters, have no tokens: zeros and an empty ``groups``. Ids may repeat or be NULL; an empty
    table gives an empty result.
    """
    spark = docs.sparkSession
    encoded = _encoded(docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")), first, second)
    path = new_work_dir(spark, "aligned_tokens")
    # The stored row numbers tell documents apart even if their ids repeat.
    encoded.withColumns({"groups": keep(F.col("groups")), "row": F.monotonically_increasing_id()}).write.parquet(f"{path}/texts")
    aligned = spark.read.parquet(f"{path}/texts")

    with open(first, encoding="utf-8") as f, open(second, "rb") as g:
        same = Vocabularies(f.read(), g.read()).same
    count_same = _count_same(aligned, len(same))
    aligned.select(F.inline(F.arrays_zip("pairs", "pair_times"))).groupBy(F.col("pairs").alias("pair")).agg(F.sum("pair_times").alias("n")).write.parquet(f"{path}/pairs")
    pairs = spark.read.parquet(f"{path}/pairs")

    # Vectors of a vocabulary's length, and a list that HOT_SHARE bounds.
    best: dict[int, int] = {b: n for b, n in pairs.groupBy(F.col("pair").bitwiseAND(0xFFFFFFFF)).agg(F.max("n")).toLocalIterator()}
    for b, n in zip(same.tolist(), count_same.tolist(), strict=True):
        if n > best.get(b, 0):
            best[b] = n
    best_of = spark.createDataFrame([*best.items()], "b long, best long")
    marked = pairs.join(F.broadcast(best_of), F.col("pair").bitwiseAND(0xFFFFFFFF) == F.col("b")).select("pair", "n", (F.col("n") == F.col("best")).cast("long").alias("is_best"))
    limit = (pairs.agg(F.sum("n")).first()[0] or 0) * HOT_SHARE
    hot = np.array(sorted(tuple(r) for r in marked.where(F.col("n") > limit).toLocalIterator()), np.int64).reshape(-1, 3).T
    is_best = np.array([n > 0 and best[b] == n for b, n in zip(same.tolist(), count_same.tolist(), strict=True)], np.int64)
    known = spark.sparkContext.broadcast((count_same, is_best, *hot))

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, bests, hot_pairs, hot_counts, hot_bests = known.value
        for batch in batches:
            ids, times, pair, pair_times = (batch.column(k).flatten().to_numpy() for k in range(1, 5))
            of_id, of_pair = (np.repeat(np.arange(len(batch)), batch.column(k).value_lengths().to_numpy()) for k in (1, 3))
            at = np.searchsorted(hot_pairs, pair)
            is_hot = np.append(hot_pairs, -1)[at] == pair
            sums = np.zeros((2, len(batch)), np.int64)
            for total, by_id, by_pair in zip(sums, (counts, bests), (hot_counts, hot_bests), strict=True):
                np.add.at(total, of_id, times * by_id[ids])
                np.add.at(total, of_pair[is_hot], pair_times[is_hot] * by_pair[at[is_hot]])
            cold = np.bincount(of_pair[~is_hot], minlength=len(batch))
            offsets = pa.array(np.cumsum([0, *cold], dtype=np.int32))
            rest = (pa.ListArray.from_arrays(offsets, pa.array(x[~is_hot])) for x in (pair, pair_times))
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, sums), *rest], ["row", "count_sum", "n_best", "pairs", "pair_times"])

    summed = aligned.select("row", "same", "times", "pairs", "pair_times").mapInArrow(add_up, "row long, count_sum long, n_best long, pairs array<long>, pair_times array<int>")
    rest = summed.select("row", F.inline(F.arrays_zip("pairs", "pair_times"))).join(marked.where(F.col("n") <= limit), F.col("pairs") == F.col("pair"))
    sums = summed.select("row", "count_sum", "n_best").union(rest.select("row", F.col("pair_times") * F.col("n"), F.col("pair_times") * F.col("is_best")))
    total = sums.groupBy("row").agg(F.sum("count_sum").alias("count_sum"), F.sum("n_best").alias("n_best"))
    return aligned.join(total, "row").select("doc_id", "n_a", "n_b", "n_groups", "groups", F.col("n_groups").alias("n_links"), "n_best", "count_sum")
