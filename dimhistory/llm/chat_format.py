"""Formats conversations for training by columnar byte assembly, with a loss mask.

A turn becomes ``<|role|>\\ntext<|end|>\\n``. Control strings inside roles and texts, of this
template and of other common ones, get a backslash after their first character (one more
if they have some), and so does ``|>`` in a role, where it would end the header. So nothing can
forge a turn, and the original can be read back. The
output of a batch is one buffer: numpy computes every segment's length and offset, and
headers, texts and ends are scattered into it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HEAD, AFTER_ROLE, END = b"<|", b"|>\n", b"<|end|>\n"
#: Control strings: the first character, and what follows it.
CONTROL = r"([<\[])(\\*)(\||/?s>|/?INST\]|<SYS>>|</SYS>>)"
ESCAPED = re.compile(r"([<\[])\\(\\*)(\||/?s>|/?INST\]|<SYS>>|</SYS>>)")
TURN = re.compile(r"<\|(.*?)\|>\n(.*?)<\|end\|>\n", re.S)
#: Bytes of formatted text in one output row at most, unless a single turn is longer.
SEGMENT_BYTES = 4 << 20

SCHEMA = "conv_id long, segment long, formatted string, loss_starts array<long>, loss_ends array<long>"


def escape(texts: pa.Array) -> pa.Array:
    return pc.replace_substring_regex(texts.fill_null(""), CONTROL, r"\1\\\2\3")


def unescape(text: str) -> str:
    return ESCAPED.sub(r"\1\2\3", text)


def escape_role(roles: pa.Array) -> pa.Array:
    return pc.replace_substring_regex(escape(roles), r"\|(\\*)>", r"|\\\1>")


def unescape_role(role: str) -> str:
    return unescape(re.sub(r"\|\\(\\*)>", r"|\1>", role))


def assemble(roles: pa.Array, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bytes of all turns, each turn's offsets (one more than turns), and where each text starts and ends."""
    n = len(roles)
    columns = [pa.array([HEAD] * n, pa.binary()), escape_role(roles).cast(pa.binary()), pa.array([AFTER_ROLE] * n, pa.binary()), escape(texts).cast(pa.binary()), pa.array([END] * n, pa.binary())]
    lengths = np.stack([pc.binary_length(c).to_numpy(zero_copy_only=False) for c in columns], axis=1).astype(np.int64)
    ends = np.cumsum(lengths.ravel()).reshape(n, 5)
    out = np.empty(ends[-1, -1] if n else 0, np.uint8)
    for k, column in enumerate(columns):
        size = lengths[:, k]
        source = np.frombuffer(b"".join(column.to_pylist()), np.uint8)
        shift = ends[:, k] - np.cumsum(size)  # from a place in this column's bytes to one in the output
        out[np.arange(len(source)) + np.repeat(shift, size)] = source
    return out, np.concatenate([[0], ends[:, -1]]), np.stack([ends[:, 2], ends[:, 3]], axis=1)


def _segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Formats turns that come sorted by conversation; a conversation can go on in the next batch."""
    schema = pa.schema([("conv_id", pa.int64()), ("segment", pa.int64()), ("formatted", pa.string()), ("loss_starts", pa.list_(pa.int64())), ("loss_ends", pa.list_(pa.int64()))])
    last, number = object(), 0
    for whole in batches:
        size = np.cumsum(pc.add(pc.binary_length(whole["text"].fill_null("")), 32).to_numpy(zero_copy_only=False), dtype=np.int64)
        cuts = np.unique(np.searchsorted(size, np.arange(SEGMENT_BYTES, int(size[-1]) if len(size) else 0, SEGMENT_BYTES)))
        bounds = [0, *(int(c) for c in cuts if 0 < c < len(size)), len(size)]
        for a, b in zip(bounds, bounds[1:], strict=False):
            batch = whole.slice(a, b - a)
            if not len(batch):
                continue
            out, turns, texts = assemble(batch["role"], batch["text"])
            learned = pc.equal(batch["role"], "assistant").fill_null(False).to_numpy(zero_copy_only=False)
            ids = batch["conv_id"].to_pylist()
            starts = [0, *(i for i in range(1, len(ids)) if ids[i] != ids[i - 1]), len(ids)]
            rows = []
            for i, j in zip(starts, starts[1:], strict=False):
                number = number + 1 if ids[i] == last else 0
                last = ids[i]
                spans = texts[i:j][learned[i:j]] - turns[i]
                rows.append((last, number, out[turns[i] : turns[j]].tobytes().decode(), spans[:, 0], spans[:, 1]))
            yield pa.RecordBatch.from_arrays([pa.array(c, t.type) for c, t in zip(zip(*rows, strict=True), schema, strict=True)], schema=schema)


def format_conversations(turns: DataFrame) -> DataFrame:
    """Columns ``conv_id, segment, formatted, loss_starts, loss_ends``.

    ``turns`` has ``conv_id, turn, role, text``, a row for each turn; turns are ordered by
    ``turn``, then role and text, NULLs first. A conversation is one row, or several numbered
    ones if it is long, each of whole turns. The loss spans are the assistant's texts, in
    bytes of UTF-8 from the start of ``formatted``. NULL roles and texts count as empty;
    repeated rows are repeated turns.
    """
    picked = turns.select(F.col("conv_id").cast("long").alias("conv_id"), "turn", F.col("role").cast("string"), F.col("text").cast("string"))
    ordered = picked.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.select("conv_id", "role", "text").mapInArrow(_segments, SCHEMA)


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The roles and texts that a formatted text was made of."""
    return [(unescape_role(role), unescape(text)) for role, text in TURN.findall(formatted)]
