"""Byte-pair encoding and decoding with a pair occurrence index.

Texts are split into words by the tokenizer's pattern. The words of a partition that
haven't been seen yet are encoded together: an index maps every adjacent pair to all its
positions, and the merge ranks that occur are applied in ascending order, each at all its
positions; the neighbours of a merged pair enter the index as new pairs.
"""

from __future__ import annotations

import heapq
import json
import re
from collections import defaultdict
from collections.abc import Iterator
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

#: How byte-level tokenizers of this family split text before they merge.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: The same split in the faster standard syntax, for texts of these characters only.
PLAIN = r"[\t\n\r -~\u00c0-\u024f]*"
PLAIN_SPLIT = r"'(?:[stmd]|re|ve|ll)| ?[^\W\d_]+| ?\d+| ?(?:[^\s\w]|_)+|\s+(?!\S)|\s+"
#: Encoded words that a task keeps at once, and characters that it splits at once.
WORDS_KEPT = 500_000
CHARS_AT_ONCE = 1 << 21
NOWHERE = np.empty(0, np.int64)


def byte_letters() -> list[str]:
    """The letter that stands for each byte in the vocabulary: printable Latin-1 stands for itself."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = iter(range(0x100, 0x200))
    return [chr(b if b in plain else next(others)) for b in range(256)]


class BytePairs:
    """Encoder and decoder for the JSON definition of a byte-level BPE tokenizer."""

    def __init__(self, definition: str):
        d = json.loads(definition)
        vocabulary = d["model"]["vocab"]
        letters = byte_letters()
        to_byte = {c: b for b, c in enumerate(letters)}
        self.first = np.array([vocabulary[c] for c in letters])
        merges = [m.split(" ") if isinstance(m, str) else m for m in d["model"]["merges"]]
        self.merges = [(vocabulary[a], vocabulary[b]) for a, b in merges]
        keys = np.array([a << 32 | b for a, b in self.merges])
        self.pair_ranks = np.argsort(keys)
        self.pair_keys = keys[self.pair_ranks]
        self.merged = [vocabulary[a + b] for a, b in merges]
        self.bytes = {n: bytes(to_byte[c] for c in token) for token, n in vocabulary.items()}
        self.special = {t["content"]: t["id"] for t in d.get("added_tokens", ())}
        self.bytes |= {n: token.encode() for token, n in self.special.items()}
        names = sorted(self.special, key=len, reverse=True)
        self.parts = regex.compile("(" + "|".join(map(regex.escape, names)) + ")") if names else None
        self.split_any, self.split_plain = regex.compile(SPLIT).findall, re.compile(PLAIN_SPLIT).findall
        self.plain = re.compile(PLAIN).fullmatch
        self.known: dict[str, bytes] = {}

    def split(self, text: str) -> list[str]:
        return (self.split_plain if self.plain(text) else self.split_any)(text)

    def rank_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merge rank of each pair, or -1; negative ids stand for word ends."""
        key = left << 32 | right
        at = np.minimum(np.searchsorted(self.pair_keys, key), len(self.pair_keys) - 1)
        return np.where((self.pair_keys[at] == key) & (left >= 0) & (right >= 0), self.pair_ranks[at], -1)

    def merge(self, words: list[str]) -> list[bytes]:
        """Token ids of each word, as bytes of 32-bit integers."""
        if not words:
            return []
        coded = [word.encode() for word in words]
        ends = np.cumsum([len(word) + 1 for word in coded])
        ids = np.full(ends[-1] + 1, -1, np.int64)  # a gap after each word, and one that stands before the first
        is_byte = np.ones(len(ids), bool)
        is_byte[ends - 1] = is_byte[-1] = False
        ids[is_byte] = self.first[np.frombuffer(b"".join(coded), np.uint8)]
        after, before = np.arange(1, len(ids) + 1), np.arange(-1, len(ids) - 1)
        after[-1] -= 1
        ranks = self.rank_of(ids[:-1], ids[1:])
        order = np.argsort(ranks, kind="stable")[np.count_nonzero(ranks < 0) :]
        active, starts = np.unique(ranks[order], return_index=True)
        active = active.tolist()  # ascending, and so a heap
        index = dict(zip(active, np.split(order, starts[1:]), strict=True)) if active else {}
        added: defaultdict[int, list[int]] = defaultdict(list)
        while active:
            rank = heapq.heappop(active)
            left, right = self.merges[rank]
            at = np.concatenate([index.pop(rank, NOWHERE), added.pop(rank, NOWHERE)])
            at = at[(ids[at] == left) & (ids[after[at]] == right)]
            if left == right:  # of overlapping pairs the leftmost counts
                at = np.unique(at)
                taken = -1
                at = np.array([taken := after[x] for x in at.tolist() if x != taken], np.int64)
                at = before[at]
            if not len(at):
                continue
            gone = after[at]
            ids[at], ids[gone] = self.merged[rank], -2
            after[at] = after[gone]
            before[after[at]] = at
            places = np.concatenate([at, before[at]])
            ranks = self.rank_of(ids[places], ids[after[places]])
            fits = ranks >= 0
            for new, place in zip(ranks[fits].tolist(), places[fits].tolist(), strict=True):
                if new not in index and new not in added:
                    heapq.heappush(active, new)
                added[new].append(place)
        kept = np.concatenate([[0], np.cumsum(ids >= 0)[ends - 1]]) * 4
        flat = ids[ids >= 0].astype(np.int32).tobytes()
        return [flat[a:b] for a, b in pairwise(kept.tolist())]

    def encode(self, texts: list[str]) -> list[bytes]:
        """Token ids of each text, as bytes of 32-bit integers."""
        split = []
        for text in texts:
            words: list[str] = []
            for k, part in enumerate(self.parts.split(text) if self.parts else [text]):
                words += [part] if k % 2 else self.split(part)
            split.append(words)
        if len(self.known) > WORDS_KEPT:
            self.known.clear()
        if not self.known:
            self.known |= {token: np.int32(n).tobytes() for token, n in self.special.items()}
        new = [*set().union(*split).difference(self.known)]
        self.known.update(zip(new, self.merge(new), strict=True))
        return [b"".join(map(self.known.__getitem__, words)) for words in split]

    def decode(self, ids: list[int]) -> str:
        return b"".join(map(self.bytes.__getitem__, ids)).decode("utf-8", "replace")


@cache
def _loaded(definition: str) -> BytePairs:
    return BytePairs(definition)


class Tokenizer:
    """Column functions for one tokenizer definition, which Spark sends to the executors once."""

    def __init__(self, spark: SparkSession, path: str):
        with open(path, encoding="utf-8") as f:
            self.definition = spark.sparkContext.broadcast(f.read())

    def encode(self, text: Column | str) -> Column:
        """Token ids (array of int) of whole texts; none for NULL or empty ones.

        Special tokens written out in a text get their own ids, as in the tokenizer library.
        """
        definition = self.definition

        @F.arrow_udf("array<int>")
        def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            model = _loaded(definition.value)
            for texts in batches:
                yield _id_lists([x for block in _blocks(texts) for x in model.encode(block)])

        return run(text)

    def decode(self, ids: Column | str) -> Column:
        """Texts of token ids, special tokens written out."""
        definition = self.definition

        @F.arrow_udf("string")
        def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            model = _loaded(definition.value)
            for lists in batches:
                yield pa.array([model.decode(x.values.to_pylist() if x.is_valid else []) for x in lists], pa.string())

        return run(ids)

    def encode_and_decode(self, text: Column | str) -> Column:
        """A struct of the token ids ``ids`` and the text ``decoded`` from them, made by one worker with one vocabulary."""
        definition = self.definition

        @F.arrow_udf("struct<ids: array<int>, decoded: string>")
        def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            model = _loaded(definition.value)
            for texts in batches:
                ids = [x for block in _blocks(texts) for x in model.encode(block)]
                decoded = pa.array([model.decode(np.frombuffer(x, np.int32).tolist()) for x in ids], pa.string())
                yield pa.StructArray.from_arrays([_id_lists(ids), decoded], ["ids", "decoded"])

        return run(text)


def _blocks(texts: pa.Array) -> Iterator[list[str]]:
    """The texts, NULL as empty, in lists of bounded size."""
    block: list[str] = []
    chars = 0
    for t in texts:
        block.append(t.as_py() or "")
        chars += len(block[-1])
        if chars >= CHARS_AT_ONCE:
            yield block
            block, chars = [], 0
    yield block


def _id_lists(ids: list[bytes]) -> pa.Array:
    offsets = np.cumsum([0, *(len(x) // 4 for x in ids)], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(ids), np.int32)))
