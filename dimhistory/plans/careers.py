"""What careers have in common: how long classes last, paths through them, and turning points."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dimhistory.functions.tiers import assign_tier
from dimhistory.plans.facts import season_facts_frame
from dimhistory.plans.scd import history_of
from dimhistory.plans.snapshots import snapshot_of
from dimhistory.spec import FIRST_SEASON, LAST_SEASON, SCORING_TIERS

#: A new stretch must lower the squared error by this: the square of the points between two scoring classes.
STRETCH_COST = 25.0
#: Cuttings whose costs differ by less than this share count as equal.
TIE = 1e-6
#: Share of all players that a path must have.
PATH_SHARE = 0.01


def class_survival(runs: DataFrame, as_of: int = LAST_SEASON) -> DataFrame:
    """For each class and number of seasons, the share of active runs that last longer.

    A product-limit estimate: runs still open at ``as_of`` count among those that last, up to
    their present length, and never as ended.
    """
    active = runs.where("isactive").select("scoring_class", (F.col("end_season") - F.col("start_season") + 1).alias("seasons"), (F.col("end_season") >= as_of).alias("open"))
    counts = active.groupBy("scoring_class", "seasons").agg(F.count_if(~F.col("open")).alias("ended"), F.count_if("open").alias("still_open"))
    lengths = counts.groupBy("scoring_class").agg(F.explode(F.sequence(F.lit(1), F.max("seasons"))).alias("seasons"))
    every = lengths.join(counts, ["scoring_class", "seasons"], "left").fillna(0, ["ended", "still_open"])
    w = Window.partitionBy("scoring_class").orderBy("seasons")
    at_risk = F.sum(F.col("ended") + F.col("still_open")).over(w.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    survival = F.product(1 - F.col("ended") / F.col("at_risk")).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return every.withColumn("at_risk", at_risk).select("scoring_class", "seasons", "at_risk", "ended", "still_open", survival.alias("survival"))


def scoring_class_survival(spark: SparkSession, source_dir: str) -> DataFrame:
    """How long players stay in a scoring class, by the runs of the Type 2 history."""
    return class_survival(history_of(season_facts_frame(spark, source_dir), LAST_SEASON))


def class_paths(facts: DataFrame, share: float = PATH_SHARE) -> DataFrame:
    """Paths through the scoring classes that at least ``share`` of all players follow.

    A player follows a path if its classes occur in the career in this order, with others between
    them or not. Seasons in the same class as the one before count once.
    """
    history = facts.select("player_id", F.struct("season", assign_tier("pts", SCORING_TIERS).alias("c")).alias("s")).groupBy("player_id").agg(F.array_sort(F.collect_list("s")).alias("s"))
    classes = F.col("s.c")
    changes = F.filter(classes, lambda c, k: (k == 0) | (c != F.get(classes, k - 1)))
    careers = history.select(F.transform(changes, lambda c: F.array(c)).alias("sequence")).checkpoint()
    players = careers.count()
    longest = LAST_SEASON - FIRST_SEASON + 1
    found = PrefixSpan(minSupport=share, maxPatternLength=longest).findFrequentSequentialPatterns(careers)
    path = F.flatten("sequence")
    return found.where(F.size("sequence") > 1).select(
        F.array_join(path, ">").alias("path"), F.size(path).alias("classes"), F.col("freq").alias("players"), (F.col("freq") / F.lit(float(players))).alias("share"))


def scoring_class_paths(spark: SparkSession, source_dir: str) -> DataFrame:
    """The paths through the scoring classes that many careers have in common."""
    return class_paths(season_facts_frame(spark, source_dir))


def best_cuts(points: np.ndarray, cost: float = STRETCH_COST) -> np.ndarray:
    """For careers of equal length (rows), whether a stretch starts at each season in the cheapest cutting.

    A cutting costs the squared differences from the means of its stretches plus ``cost`` for each
    stretch. Among equal ones the fewest stretches count, then the longest first, and so on.
    """
    players, n = points.shape
    sums, squares = (np.concatenate([np.zeros((players, 1)), np.cumsum(x, 1)], 1) for x in (points, points**2))
    size = np.arange(n + 1)[None] - np.arange(n + 1)[:, None]
    spread = squares[:, None] - squares[:, :, None] - (sums[:, None] - sums[:, :, None]) ** 2 / np.maximum(size, 1)
    # one[:, i, j]: the cost of a stretch from i up to, not including, j.
    one = np.where(size > 0, np.maximum(spread, 0) + cost, np.inf)
    # rest[k][:, i]: the least cost of k stretches from i to the end.
    rest = [np.where(np.arange(n + 1) == n, 0.0, np.inf)[None].repeat(players, 0)]
    for _ in range(n):
        rest.append((one + rest[-1][:, None]).min(2))
    costs = np.array([r[:, 0] for r in rest])
    limit = costs.min(0) * (1 + TIE)
    left = (costs <= limit).argmax(0)
    starts = np.zeros((players, n), bool)
    at, spent, row = np.zeros(players, int), np.zeros(players), np.arange(players)
    table = np.array(rest)
    while (going := at < n).any():
        starts[row[going], at[going]] = True
        total = spent[:, None] + one[row, np.minimum(at, n)] + table[np.maximum(left - 1, 0), row]
        to = n - (total <= limit[:, None])[:, ::-1].argmax(1)
        spent = np.where(going, spent + one[row, np.minimum(at, n), to], spent)
        at, left = np.where(going, to, at), left - going
    return starts


def turning_points(snapshot: DataFrame) -> DataFrame:
    """The stretches of each player's career that fit its points per game best.

    Seasons without finite points are left out, and players without any such season.
    """
    usable = F.filter("season_stats", lambda s: s["pts"].isNotNull() & ~F.isnan(s["pts"]) & (F.abs(s["pts"]) != float("inf")))
    careers = snapshot.select("player_id", usable.alias("s")).where(F.size("s") > 0).select("player_id", F.col("s.season").alias("seasons"), F.col("s.pts").cast("array<double>").alias("pts"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch.column("pts").value_lengths().to_numpy()
            flat, offsets = batch.column("pts").flatten().to_numpy(), np.cumsum(lengths) - lengths
            starts = np.zeros(len(flat), bool)
            for n in np.unique(lengths):
                cells = offsets[lengths == n][:, None] + np.arange(n)
                starts[cells] = best_cuts(flat[cells])
            first = np.flatnonzero(starts)
            size = np.diff(np.append(first, len(flat)))
            player = np.repeat(np.arange(len(batch)), lengths)[first]
            seasons = batch.column("seasons").flatten().to_numpy()
            yield pa.RecordBatch.from_arrays([
                batch.column("player_id").take(pa.array(player)), pa.array(np.arange(len(first)) - np.searchsorted(player, player) + 1, pa.int32()),
                pa.array(seasons[first]), pa.array(seasons[first + size - 1]), pa.array(size, pa.int32()), pa.array(np.add.reduceat(flat, first) / size if len(first) else np.empty(0)),
            ], ["player_id", "stretch", "start_season", "end_season", "seasons", "mean_pts"])

    return careers.mapInArrow(run, "player_id long, stretch int, start_season int, end_season int, seasons int, mean_pts double")


def career_turning_points(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each player's career, split where scoring changed lastingly."""
    return turning_points(snapshot_of(season_facts_frame(spark, source_dir), LAST_SEASON))
