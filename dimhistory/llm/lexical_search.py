"""Ranks all documents for each query item by shared words, with the items' common parts summed once.

Many items share words, so their scores share terms. A sharing plan is made from the items: words
that always occur together form one set, and the two sets that most items have in common are
joined into a new one, again and again. This gives a graph from words over shared sets to items.
For a block of documents, a set's partial scores are summed once and passed on to everything
above it. A task keeps the best documents of each item, and Spark ranks those of all tasks.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dimhistory.llm.decontaminate import WORD_BYTES
from dimhistory.session import new_work_dir

TOP = 50
#: Query text that one pass over the documents serves; more items are ranked in several passes.
BLOCK_BYTES = 4 << 20
#: Bytes of a document that are cut into words at once.
CUT_BYTES = 1 << 20
#: Sets that are looked at for common parts at once: the most frequent. The others go straight to their items.
MINED_SETS = 4096
#: Cells of the table of partial scores (sets by documents) that a task holds.
CELLS = 1 << 22


def count_terms(text: bytes) -> Counter:
    """How often each term occurs: runs of ASCII letters (lower-cased), digits and characters beyond ASCII."""
    text = text.translate(WORD_BYTES)
    counts: Counter = Counter()
    at = 0
    while at < len(text):
        end = text.find(b" ", at + CUT_BYTES)
        end = len(text) if end < 0 else end
        counts.update(text[at:end].split())
        at = end
    return counts


class SharingPlan:
    """The graph along which partial scores are summed. Nodes 0 to ``n_items - 1`` are the items.

    ``entry`` names the node at which each term's score enters. ``levels`` holds, in order of
    evaluation, the nodes to complete with the nodes that are added to them.
    """

    def __init__(self, items: list[set[int]], n_terms: int):
        self.n_items = len(items)
        holders = defaultdict(list)
        for item, terms in enumerate(items):
            for term in terms:
                holders[term].append(item)
        together = defaultdict(list)
        for term, found in holders.items():
            together[tuple(found)].append(term)
        self.entry = np.full(n_terms, -1)
        self.size = self.n_items
        users: dict[int, set[int]] = {}
        for found, terms in together.items():
            node = found[0]
            if len(found) > 1:
                node, self.size = self.size, self.size + 1
                users[node] = set(found)
            self.entry[terms] = node
        parts: dict[int, list[int]] = defaultdict(list)
        depth = defaultdict(int)
        while pairs := self._common_pairs(users):
            for a, b in pairs:
                node, self.size = self.size, self.size + 1
                users[node] = users[a] & users[b]
                users[a] -= users[node]
                users[b] -= users[node]
                parts[node] = [a, b]
                depth[node] = 1 + max(depth[a], depth[b])
        last = 1 + max(depth.values(), default=0)
        for node, found in users.items():
            for item in found:
                parts[item].append(node)
                depth[item] = last
        by_depth = defaultdict(list)
        for node in parts:
            by_depth[depth[node]].append(node)
        self.levels = []
        for _, nodes in sorted(by_depth.items()):
            sizes = [len(parts[node]) for node in nodes]
            self.levels.append((np.array(nodes), np.array([p for node in nodes for p in parts[node]]), np.cumsum([0, *sizes[:-1]])))

    def _common_pairs(self, users: dict[int, set[int]]) -> list[tuple[int, int]]:
        """Disjoint pairs of sets that three items or more have in common, the most frequent first."""
        nodes = sorted((node for node, found in users.items() if len(found) > 2), key=lambda node: (-len(users[node]), node))[:MINED_SETS]
        uses = np.zeros((self.n_items, len(nodes)), np.float32)
        for k, node in enumerate(nodes):
            uses[list(users[node]), k] = 1
        common = np.triu(uses.T @ uses, 1)
        left, right = np.nonzero(common > 2)
        taken, pairs = set(), []
        for k in np.argsort(-common[left, right], kind="stable").tolist():
            a, b = nodes[left[k]], nodes[right[k]]
            if a not in taken and b not in taken:
                taken |= {a, b}
                pairs.append((a, b))
        return pairs

    def scores(self, term: np.ndarray, doc: np.ndarray, value: np.ndarray, n_docs: int) -> np.ndarray:
        """Total of each item (rows) for each document, from the values of single terms in documents."""
        totals = np.zeros((self.size, n_docs), np.int64)
        np.add.at(totals, (self.entry[term], doc), value)
        for nodes, parts, starts in self.levels:
            totals[nodes] += np.add.reduceat(totals[parts], starts)
        return totals[: self.n_items]


def _best(item: np.ndarray, doc: np.ndarray, score: np.ndarray, top: int) -> np.ndarray:
    """Positions of each item's best rows; equal scores by ascending document id."""
    order = np.lexsort((doc, -score, item))
    first = np.searchsorted(item[order], item[order])
    return order[np.arange(len(order)) - first < top]


def _term_counts(docs: DataFrame, terms: list[bytes]) -> DataFrame:
    """Columns ``doc_id, n, terms, times``: of every document its length and the known terms in it."""
    numbers = {term: k for k, term in enumerate(terms)}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, found, times = [], [], []
            for text in batch.column(1):
                counts = count_terms(text.as_buffer().to_pybytes()) if text.is_valid else Counter()
                known = counts.keys() & numbers.keys()
                lengths.append(counts.total())
                found.append([numbers[term] for term in known])
                times.append([counts[term] for term in known])
            ints = pa.list_(pa.int32())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(lengths, pa.int64()), pa.array(found, ints), pa.array(times, ints)], ["doc_id", "n", "terms", "times"])

    return docs.mapInArrow(run, "doc_id long, n long, terms array<int>, times array<int>")


def _rank_block(docs: DataFrame, items: list[tuple[object, bytes]], top: int) -> DataFrame:
    """Columns ``item, doc_id, score``: for each item, by its number, its best documents of every task."""
    spark = docs.sparkSession
    words = [count_terms(text).keys() for _, text in items]
    terms = sorted(set().union(*words))
    path = new_work_dir(spark, "term_counts")
    _term_counts(docs, terms).write.parquet(path)
    counted = spark.read.parquet(path)
    n_docs, n_words = counted.where("n > 0").agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    weight = np.zeros(len(terms), np.int64)
    # One row for each term of the block at most.
    for term, held_by in counted.select(F.explode("terms").alias("term")).groupBy("term").count().toLocalIterator():
        weight[term] = np.floor(1000 * np.log((2 * n_docs + 2) / (2 * held_by + 1)))
    numbers = {term: k for k, term in enumerate(terms)}
    plan = spark.sparkContext.broadcast((SharingPlan([{numbers[w] for w in found} for found in words], len(terms)), weight))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        graph, weights = plan.value
        step = max(1, CELLS // max(1, graph.size))
        best = [np.empty(0, np.int64)] * 3
        least = np.ones(graph.n_items, np.int64)
        for whole in batches:
            for at in range(0, len(whole), step):
                batch = whole.slice(at, step)
                ids, n = (batch.column(k).to_numpy(zero_copy_only=False) for k in (0, 1))
                term, times = (batch.column(k).flatten().to_numpy().astype(np.int64) for k in (2, 3))
                doc = np.repeat(np.arange(len(ids)), batch.column(2).value_lengths().to_numpy())
                length = 50 + 50 * n * n_docs // max(1, n_words)
                totals = graph.scores(term, doc, weights[term] * (1_000_000_000 * times // (1000 * times + 20 * length[doc])), len(ids))
                item, column = np.nonzero(totals >= least[:, None])
                if not len(item):
                    continue
                best = [np.concatenate(pair) for pair in zip(best, (item, ids[column], totals[item, column]), strict=True)]
                kept = _best(*best, top)
                best = [x[kept] for x in best]
                full = np.bincount(best[0], minlength=graph.n_items) >= top
                last = np.append(best[0][1:] != best[0][:-1], True)
                least[full] = best[2][last][np.searchsorted(best[0][last], np.flatnonzero(full))]
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in best], ["item", "doc_id", "score"])

    return counted.mapInArrow(run, "item long, doc_id long, score long")


def rank_documents(docs: DataFrame, queries: DataFrame, doc_id: str = "doc_id", text: str = "text", item_id: str = "item_id", top: int = TOP) -> DataFrame:
    """Columns ``item_id, rank, doc_id, score``: each item's ``top`` documents with a score above 0, the best first.

    A term scores more the rarer it is, the more often it occurs in a document and the shorter
    that is; it counts once for an item however often the item repeats it. Equal scores are
    ranked by ascending document id, an integer that isn't NULL. Query rows of one id, NULL
    included, are one item. NULL texts and texts without terms are never ranked and never counted.
    Items without any such document, and empty tables, give no rows.
    """
    spark = docs.sparkSession
    rows = queries.select(F.col(item_id).alias("item_id"), F.encode(F.coalesce(text, F.lit("")), "utf-8").alias("text"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size // BLOCK_BYTES) or 1
    read = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))

    def ranked(block: int) -> DataFrame:
        items: dict[object, bytes] = {}
        for item, words in rows.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).toLocalIterator():
            items[item] = items.get(item, b"") + b" " + bytes(words)
        names = spark.createDataFrame([*enumerate(items)], f"item long, item_id {rows.schema['item_id'].dataType.simpleString()}")
        order = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
        best = _rank_block(read, [*items.items()], top).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
        # At most BLOCK_BYTES of query text have this few names.
        return best.join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score")

    return reduce(DataFrame.union, map(ranked, range(blocks)))
