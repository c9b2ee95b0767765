"""Reads formatted conversations back and sums them up, one row for each conversation."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from dimhistory.llm.chat_format import format_conversations, read_turns, unescape

SCHEMA = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Segments of a conversation follow each other, so hashes and counts run on from one to the next."""
    names = [c.split()[0] for c in SCHEMA.split(", ")]
    current = None
    for batch in batches:
        done = []
        for row in batch.to_pylist():
            if row["segment"] == 0:
                if current:
                    done.append(current)
                current = [row["conv_id"], 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
            turns = read_turns(row["formatted"])
            current[1] += len(turns)
            for role, text in turns:
                current[2].update(f"{role}\n{text}\n".encode())
            coded = row["formatted"].encode()
            for start, end in zip(row["loss_starts"], row["loss_ends"], strict=True):
                text = unescape(coded[start:end].decode())
                current[3] += len(text)
                current[4].update(text.encode())
            current[5] += len(row["formatted"])
        if done:
            yield _rows(done, names)
    if current:
        yield _rows([current], names)


def _rows(done: list[list], names: list[str]) -> pa.RecordBatch:
    columns = [[x.hexdigest() if hasattr(x, "hexdigest") else x for x in column] for column in zip(*done, strict=True)]
    types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Turn counts, digests of all turns and of the learned texts, and sizes, all read from the formatted text."""
    return format_conversations(turns).mapInArrow(_digests, SCHEMA)
