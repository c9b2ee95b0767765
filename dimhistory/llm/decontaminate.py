"""Benchmark decontamination: finds benchmark passages in documents by Wu-Manber search.

Benchmark items are cut into windows of ten words. The search slides over a document's
words and looks at one block of two words at a time: a shift table says how far the next
possible match is, so most words are never looked at; where the shift is zero, the windows
that end in this block are the only candidates and a direct comparison decides. Windows of
different lengths, from items under ten words, are searched in passes of their own.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW_WORDS = 10
#: Benchmark text that one search holds in memory; a larger benchmark is searched block by block.
BLOCK_BYTES = 64 << 20

#: Maps A-Z to a-z and every other ASCII byte that isn't a letter or digit to a space.
WORD_BYTES = bytes(c | 0x20 if 0x41 <= c <= 0x5A else c if c > 0x7F or chr(c).isalnum() else 0x20 for c in range(256))
RESULT = "n_words long, spans array<struct<first: long, last: long>>, items array<string>"


def words_of(text: bytes) -> list[bytes]:
    """Lower-cased runs of ASCII letters and digits and of characters beyond ASCII."""
    return text.translate(WORD_BYTES).split()


class Search:
    """Wu-Manber search for word windows of one length."""

    def __init__(self, length: int, windows: dict[bytes, set[str]]):
        self.length, self.windows = length, windows
        self.block = min(2, length)
        self.far = length - self.block + 1
        self.shifts: dict[bytes, int] = {}
        for window in windows:
            words = window.split()
            for end in range(self.block, length + 1):
                block = b" ".join(words[end - self.block : end])
                self.shifts[block] = min(self.shifts.get(block, self.far), length - end)

    def find(self, words: list[bytes]) -> Iterator[tuple[int, set[str]]]:
        """First word and items of each occurrence."""
        length, pair, shift, far, n = self.length, self.block == 2, self.shifts.get, self.far, len(words)
        at = length - 1
        while at < n:
            step = shift(words[at - 1] + b" " + words[at] if pair else words[at], far)
            if step:
                at += step
                continue
            items = self.windows.get(b" ".join(words[at - length + 1 : at + 1]))
            if items is not None:
                yield at - length + 1, items
            at += 1


def searches_for(items: list[tuple[str | None, bytes | None]], window: int = WINDOW_WORDS) -> list[Search]:
    """One search for each window length that the items need."""
    by_length: dict[int, dict[bytes, set[str]]] = defaultdict(lambda: defaultdict(set))
    for item, text in items:
        words = words_of(text or b"")
        length = min(window, len(words))
        for at in range(len(words) - length + 1 if words else 0):
            by_length[length][b" ".join(words[at : at + length])].update([item] if item is not None else [])
    return [Search(length, dict(windows)) for length, windows in sorted(by_length.items())]


def occurrences(words: list[bytes], searches: list[Search]) -> tuple[list[dict], list[str]]:
    """Merged spans of hit words (first and last, from 0), and the items found, sorted as strings."""
    found = sorted((at, at + s.length - 1, items) for s in searches for at, items in s.find(words)) if len(searches) == 1 else sorted(
        ((at, at + s.length - 1, items) for s in searches for at, items in s.find(words)), key=lambda x: x[:2])
    spans: list[dict] = []
    for first, last, _ in found:
        if spans and first <= spans[-1]["last"] + 1:
            spans[-1]["last"] = max(spans[-1]["last"], last)
        else:
            spans.append({"first": first, "last": last})
    return spans, sorted(set().union(*(items for *_, items in found)))


def _search_column(text: Column, searches: list[Search]) -> Column:
    @F.arrow_udf(f"struct<{RESULT.replace(' long', ': long', 1).replace('spans ', 'spans: ').replace('items ', 'items: ')}>")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            counts, spans, items = [], [], []
            for t in texts:
                words = words_of(t.as_buffer().to_pybytes()) if t.is_valid else []
                hit, names = occurrences(words, searches)
                counts.append(len(words))
                spans.append(hit)
                items.append(names)
            yield pa.StructArray.from_arrays(
                [pa.array(counts, pa.int64()), pa.array(spans, pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64())]))), pa.array(items, pa.list_(pa.string()))],
                ["n_words", "spans", "items"],
            )

    return run(text)


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Columns ``doc_id, n_words, spans, items``, a row for each document.

    ``spans`` are the runs of words inside any occurrence of a benchmark window, ``items``
    the ids (strings, sorted) of the items whose windows occur. NULL or empty texts have no
    words; items without words are ignored; repeated items count once; an item without an
    id hits words but isn't listed. A benchmark over BLOCK_BYTES is searched in blocks of
    about that size, and the blocks' spans are merged.
    """
    rows = benchmark.select(F.col("item_id").cast("string").alias("item"), F.col("text").cast("binary").alias("text"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size // BLOCK_BYTES) or 1
    picked = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))

    def search(block: int) -> DataFrame:
        part = rows.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block) if blocks > 1 else rows
        found = _search_column(F.col("text"), searches_for([(r.item, r.text and bytes(r.text)) for r in part.toLocalIterator()]))
        return picked.select("doc_id", found.alias("found")).select("doc_id", "found.*")

    if blocks == 1:
        return search(0)
    each = reduce(DataFrame.union, [search(k).checkpoint() for k in range(blocks)])
    gathered = each.groupBy("doc_id").agg(
        F.max("n_words").alias("n_words"), F.array_sort(F.flatten(F.collect_list("spans"))).alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"),
    )
    return gathered.withColumn("spans", F.expr("""aggregate(spans, cast(array() as array<struct<first: bigint, last: bigint>>), (done, x) ->
        if(size(done) > 0 and x.first <= done[size(done) - 1].last + 1,
           concat(slice(done, 1, size(done) - 1), array(named_struct('first', done[size(done) - 1].first, 'last', greatest(done[size(done) - 1].last, x.last)))),
           concat(done, array(x))))"""))


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents without any benchmark passage."""
    hit = find_benchmark_passages(docs, benchmark, doc_id, text).where("size(spans) > 0").select(F.col("doc_id").alias(doc_id))
    return docs.join(hit, doc_id, "left_anti").select(*docs.columns)
