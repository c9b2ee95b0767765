"""Removes lines that repeat an earlier line, exactly or up to a few edits, across all documents.

Equal lines are joined first. Lines within MAX_EDITS edits are found by a segment-partition
join: a line is cut into one segment more than edits are allowed, so at least one segment
survives unchanged in any line that close. Segments are indexed with their number and the
line's length; a line looks up only the substrings that can be such a segment, given the
difference in length. A banded edit distance decides for each pair that meets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_EDITS = 2
#: Shorter lines are left alone: list marks, code, headings.
MIN_CHARS = 20
#: So many shared keys are sent to every executor at most (8 bytes each); more are joined by shuffle.
BROADCAST_KEYS = 1_000_000


def _segment(n: Column, number: int, edits: int) -> tuple[Column, Column]:
    """First character (from 0) and length of a segment of a line of n characters."""
    start = F.floor(n * number / (edits + 1))
    return start, F.floor(n * (number + 1) / (edits + 1)) - start


def _key(line: Column, n: Column, number: int, start: Column, length: Column) -> Column:
    return F.xxhash64(F.lit(number), n, F.substring(line, (start + 1).cast("int"), length.cast("int")))


def keys_of(line: Column, edits: int = MAX_EDITS) -> tuple[list[Column], list[int]]:
    """Keys of the substrings that can be a segment of a line that is as long or up to ``edits`` shorter.

    Also the positions of the keys that are the line's own segments.
    """
    keys, own = [], []
    for less in range(edits + 1):
        n = F.length(line) - less
        for i in range(edits + 1):
            start, length = _segment(n, i, edits)
            for shift in range(max(-i, less - (edits - i)), min(i, less + edits - i) + 1):
                if less == shift == 0:
                    own.append(len(keys))
                keys.append(_key(line, n, i, start + shift, length))
    return keys, own


def _lines(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """Every line that is long enough, with its place and a 128-bit hash."""
    lines = docs.select(F.col(doc_id).alias("doc_id"), F.posexplode(F.split(text, "\n")).alias("pos", "line"))
    return lines.where(F.length("line") >= MIN_CHARS).withColumns({"h": F.xxhash64("line"), "g": F.xxhash64(F.lit(1), "line")})


def _near_repeats(lines: DataFrame, edits: int) -> DataFrame:
    """Hashes ``h, g`` of the lines within ``edits`` edits of a different line that comes earlier."""
    keys, own = keys_of(F.col("line"), edits)
    # Of each line 32 bits tell it from the others: these rows are the largest shuffle. A key matters only as some line's own segment.
    keyed = lines.select(F.hash("line").alias("h"), F.posexplode(F.array(*keys)).alias("number", "key"))
    shared = keyed.groupBy("key").agg(F.min("h").alias("low"), F.max("h").alias("high"), F.max(F.col("number").isin(own)).alias("own")).where("low <> high and own").select("key").checkpoint()
    if shared.count() <= BROADCAST_KEYS:
        shared = F.broadcast(shared)
    else:  # Only hashes meet the keys by shuffle; a text would be moved once for each key of its line.
        met = lines.select("h", F.explode(F.array(*keys)).alias("key")).join(shared, "key", "left_semi").select("h").distinct()
        lines = lines.join(met, "h", "left_semi")
    # One row for each line, whatever the number of its shared keys, so its text is moved and stored once.
    found = (
        lines.select("doc_id", "pos", "h", "g", "line", F.posexplode(F.array(*keys)).alias("number", "key")).join(shared, "key", "left_semi")
        .groupBy("h", "g", "line")
        .agg(F.collect_set(F.struct("key", F.col("number").isin(own).alias("own"))).alias("keys"), F.min(F.struct("doc_id", "pos")).alias("first")).checkpoint()
    ).select("h", "g", "line", "first", F.inline("keys"))
    close = (F.col("e.key") == F.col("p.key")) & (F.col("e.line") != F.col("p.line")) & (F.levenshtein(F.col("e.line"), F.col("p.line"), edits) >= 0)
    pairs = found.where("own").alias("e").join(found.alias("p"), close)
    later = F.when(F.col("e.first") > F.col("p.first"), F.struct("e.h", "e.g")).otherwise(F.struct("p.h", "p.g"))
    return pairs.select(later.alias("later")).distinct().select("later.*")


def repeated_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", edits: int = MAX_EDITS) -> DataFrame:
    """Columns ``doc_id, removed``: the positions (from 0, ascending) of each document's lines to remove.

    A line goes if an equal line, or a line within ``edits`` edits, comes earlier, ordered by
    document id and position. Documents without such lines get no row.
    """
    lines = _lines(docs, doc_id, text)
    exact = lines.groupBy("h", "g").agg(F.min(F.struct("doc_id", "pos")).alias("first"), F.count("*").alias("n")).where("n > 1")
    near = _near_repeats(lines, edits).withColumns({"first": F.lit(None), "n": F.lit(0)})
    # A near repeat goes wherever it stands, an exact one everywhere but at its first place.
    gone = exact.union(near).groupBy("h", "g").agg(F.min("n").alias("n"), F.max("first").alias("first")).checkpoint()
    places = lines.drop("line").join(gone, ["h", "g"]).where("n = 0 or doc_id <> first.doc_id or pos <> first.pos")
    return places.groupBy("doc_id").agg(F.array_sort(F.collect_list("pos")).alias("removed"))


def dedup_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", edits: int = MAX_EDITS) -> DataFrame:
    """The documents with repeated lines taken out of ``text``, and the columns ``n_lines`` and ``n_removed``.

    The other columns of ``docs`` stay. NULL texts stay NULL and have no lines. Columns named
    ``n_lines`` or ``n_removed`` are replaced.
    """
    removed = repeated_lines(docs, doc_id, text, edits).withColumnRenamed("doc_id", doc_id)
    lines = F.split(text, "\n")
    # The runs of lines between removed ones.
    left = F.expr("""flatten(transform(concat(removed, array(size(lines))), (p, k) ->
        slice(lines, if(k = 0, 1, removed[greatest(k - 1, 0)] + 2), p - if(k = 0, 0, removed[greatest(k - 1, 0)] + 1))))""")
    joined = docs.drop("n_lines", "n_removed").join(removed, doc_id, "left").withColumn("lines", lines)
    return joined.select(
        *(F.when(F.col("removed").isNull(), F.col(text)).otherwise(F.array_join(left, "\n")).alias(text) if c == text else F.col(c) for c in docs.columns if c not in ("n_lines", "n_removed")),
        F.coalesce(F.size("lines"), F.lit(0)).cast("long").alias("n_lines"), F.coalesce(F.size("removed"), F.lit(0)).cast("long").alias("n_removed"),
    )


def without_boilerplate(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents without repeated lines; those left without text are dropped.

    A copy of a whole document may keep a few lines, too little to show what it copies. To find
    such copies afterwards, take the documents' fingerprints before this.
    """
    return dedup_lines(docs, doc_id, text).where(F.col(text).rlike(r"\S")).select(*docs.columns)
