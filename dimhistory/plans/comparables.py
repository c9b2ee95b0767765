"""Players whose careers began alike.

A player with n seasons is compared with the first n seasons of everyone who has played longer.
For each n, the beginnings of that length are dealt to cells of their own tree (see
``operators.neighbours``), so players and candidates meet by cell and never all with all.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dimhistory.operators.neighbours import CellTree, closest
from dimhistory.plans.facts import season_facts_frame
from dimhistory.plans.snapshots import snapshot_of
from dimhistory.session import new_work_dir
from dimhistory.spec import LAST_SEASON

MATCHES = 5
FIGURES = ("pts", "reb", "ast")
#: Candidates that a cell is meant to hold, and cells that a player is looked up in.
CELL_SIZE, CELLS_ASKED = 500, 12
#: Players that the trees are fitted on: one in SAMPLE_SHARE, within these bounds.
SAMPLE_SHARE, SAMPLE_LEAST, SAMPLE_MOST = 50, 20_000, 200_000
#: A crowded cell is split into parts of about so many candidates.
PART_SIZE = 20_000


def _by_length(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Number of seasons, positions in the batch and figures of the careers of that length."""
    careers = batch.column("career")
    lengths, flat = careers.value_lengths().to_numpy(), careers.flatten().to_numpy(zero_copy_only=False)
    starts = np.cumsum(lengths) - lengths
    for length in np.unique(lengths).tolist():
        rows = np.flatnonzero(lengths == length)
        yield length // len(FIGURES), rows, flat[starts[rows, None] + np.arange(length)]


def _lists(values: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.arange(0, values.size + 1, values.shape[1], dtype=np.int32)), pa.array(values.ravel()))


def _fit_trees(careers: DataFrame) -> dict[int, CellTree]:
    """A tree for each number of seasons that some player went beyond."""
    counts = {r.n: r["count"] for r in careers.groupBy("n").count().collect()}  # one row for each number of seasons
    total = sum(counts.values())
    wanted = min(max(total // SAMPLE_SHARE, SAMPLE_LEAST), SAMPLE_MOST)
    picked = careers.where(F.pmod(F.xxhash64("player_id"), F.lit(1 << 30)) < int((1 << 30) * min(1.0, wanted / max(1, total))))
    sample = [np.array(r.career) for r in picked.select("career").orderBy(F.xxhash64("player_id")).limit(SAMPLE_MOST).toLocalIterator()]
    trees = {}
    for n in range(1, max(counts, default=0)):
        width = n * len(FIGURES)
        longer = [x[:width] for x in sample if len(x) > width]
        trees[n] = CellTree.fit(np.array(longer).reshape(-1, width), sum(c for m, c in counts.items() if m > n) // CELL_SIZE)
    return trees


def career_matches(snapshot: DataFrame, matches: int = MATCHES) -> DataFrame:
    """Columns ``player_id, match_rank, similar_player_id, distance, next_pts`` for the active players of one snapshot.

    The distance is Euclidean over points, rebounds and assists of the seasons compared, NULL as
    0. Candidates have played more seasons than the player; ``next_pts`` are a candidate's points
    in the season after those compared. Equal distances are ranked by player id.
    """
    spark = snapshot.sparkSession
    career = F.flatten(F.transform("season_stats", lambda s: F.array(*(F.coalesce(s[f].cast("double"), F.lit(0.0)) for f in FIGURES))))
    path = new_work_dir(spark, "career_matches")
    snapshot.select("player_id", "isactive", F.size("season_stats").alias("n"), career.alias("career"), F.col("season_stats.pts").alias("pts")).write.parquet(f"{path}/careers")
    careers = spark.read.parquet(f"{path}/careers")
    trees = spark.sparkContext.broadcast(_fit_trees(careers))

    def beginnings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for seasons, rows, figures in _by_length(batch):
                for n in range(1, seasons):
                    begun = np.ascontiguousarray(figures[:, : n * len(FIGURES)])
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(rows), n)), pa.array(trees.value[n].cell(begun)), batch.column("player_id").take(pa.array(rows)), _lists(begun)],
                        ["n", "cell", "candidate", "figures"])

    def lookups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for seasons, rows, figures in _by_length(batch):
                if seasons in trees.value:
                    cells = trees.value[seasons].nearest_cells(figures, CELLS_ASKED)
                    times = np.repeat(np.arange(len(rows)), cells.shape[1])
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(cells.size, seasons)), pa.array(cells.ravel()), batch.column("player_id").take(pa.array(rows[times])), _lists(figures[times])],
                        ["n", "cell", "player_id", "figures"])

    begun = careers.select("player_id", "career").mapInArrow(beginnings, "n long, cell long, candidate long, figures array<double>")
    # Of equal beginnings only the least ids can be matches, however many players share them.
    first = Window.partitionBy("n", "cell", "figures").orderBy("candidate")
    begun = begun.withColumn("k", F.row_number().over(first)).where(F.col("k") <= matches).drop("k")
    begun.write.parquet(f"{path}/beginnings")
    begun = spark.read.parquet(f"{path}/beginnings")
    key = ["n", "cell"]

    def with_parts(rows: DataFrame) -> DataFrame:
        sizes = spark.read.parquet(f"{path}/beginnings").groupBy(*key).agg(F.ceil(F.count("*") / PART_SIZE).alias("size"))
        return rows.join(sizes.select(*key, F.col("size").alias("parts")), key)

    asked = careers.where("isactive").select("player_id", "career").mapInArrow(lookups, "n long, cell long, player_id long, figures array<double>")
    asked = with_parts(asked).withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    held = with_parts(begun).withColumn("part", F.pmod(F.xxhash64("candidate"), F.col("parts")))

    def meet(points: pa.Table, queries: pa.Table) -> pa.Table:
        matrix = lambda t: t["figures"].combine_chunks().flatten().to_numpy().reshape(len(t), -1)
        players, ids = queries["player_id"].to_numpy(), points["candidate"].to_numpy()
        query, point, distance = closest(matrix(queries), matrix(points), ids, matches) if len(players) and len(ids) else (np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))
        return pa.table({"player_id": players[query], "similar_player_id": ids[point], "distance": distance})

    found = held.groupBy(*key, "part").cogroup(asked.groupBy(*key, "part")).applyInArrow(meet, "player_id long, similar_player_id long, distance double")
    order = Window.partitionBy("player_id").orderBy("distance", "similar_player_id")
    ranked = found.withColumn("match_rank", F.row_number().over(order)).where(F.col("match_rank") <= matches)
    lengths = careers.select("player_id", "n")
    candidates = careers.select(F.col("player_id").alias("similar_player_id"), "pts")
    return ranked.join(lengths, "player_id").join(candidates, "similar_player_id").select(
        "player_id", "match_rank", "similar_player_id", "distance", F.element_at("pts", F.col("n") + 1).alias("next_pts"))


def career_comparables(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five players whose careers began most like each active player's, and how they went on."""
    return career_matches(snapshot_of(season_facts_frame(spark, source_dir), LAST_SEASON))
