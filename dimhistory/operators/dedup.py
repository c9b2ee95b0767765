"""Picks one row per key by an ordering, as a grouped max over a struct.

A grouped aggregate combines partially on the map side, so however many rows
one key holds, each map task sends at most one row of it to the shuffle; a
window with ``row_number`` would instead gather every row of the key into one
task. Struct comparison is field by field with NULL lowest and text in
code-point order, which is the tie-break order wanted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: list[str], order: list[str], columns: list[str] | None = None) -> DataFrame:
    """One row per ``keys``: the row greatest in ``order``, then in the other columns.

    ``columns`` is the output column order (default: the input's).
    """
    columns = columns or df.columns
    rest = [c for c in columns if c not in keys and c not in order]
    best = F.max(F.struct(*[F.col(c) for c in order + rest])).alias("_best")
    picked = df.groupBy(*keys).agg(best)
    return picked.select(*keys, *[F.col("_best." + c).alias(c) for c in order + rest]).select(*columns)
