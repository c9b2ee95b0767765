"""How easily points come in each league, judged by players who appeared in several."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimhistory.plans.facts import season_facts_frame

#: The equations have one unknown for each league and are solved in memory: 2,000 take 32 MB.
MAX_LEAGUES = 2000
SCHEMA = "league_code string, facts long, players long, mean_pts double, adjusted_pts double"


def linked_groups(links: np.ndarray) -> np.ndarray:
    """For a symmetric link matrix, the least node that each node reaches."""
    group = np.arange(len(links))
    while True:
        least = np.minimum(group, np.where(links, group[None], len(links)).min(1, initial=len(links)))
        if (least == group).all():
            return group
        group = least


def league_levels(facts: DataFrame) -> DataFrame:
    """Mean points per game of each league, plain and as the same players would average there.

    The least-squares fit of player level plus league level to all facts. For given league levels
    a player's best level is a plain mean, so players drop out of the equations: Spark sums, over all
    players, what their seasons in any two leagues have in common, and only these sums for pairs of leagues
    are solved together. Leagues that no chain of players links to the largest group have no adjusted figure.
    """
    pts = F.col("pts").cast("double")
    usable = facts.where(F.col("league_code").isNotNull() & pts.isNotNull() & ~F.isnan(pts) & (F.abs(pts) != float("inf")))
    count = usable.select("league_code").distinct().limit(MAX_LEAGUES + 1).count()
    if count > MAX_LEAGUES:
        raise ValueError(f"over {MAX_LEAGUES} league codes; clean them first")
    # A player has at most one fact a season, so both lists are short.
    spells = usable.groupBy("player_id", "league_code").agg(F.count("*").alias("n"), F.sum(pts).alias("total"))
    players = spells.groupBy("player_id").agg(F.collect_list(F.struct("league_code", "n", "total")).alias("a"), F.sum("n").alias("seasons"), F.sum("total").alias("all"))
    pairs = players.select("seasons", "all", F.col("a").alias("b"), F.explode("a").alias("a")).select("seasons", "all", "a", F.explode("b").alias("b"))
    same = F.col("a.league_code") == F.col("b.league_code")
    only = lambda value: F.sum(F.when(same, value).otherwise(0))
    sums = pairs.groupBy(F.col("a.league_code").alias("league"), F.col("b.league_code").alias("other")).agg(
        F.sum(F.col("a.n") * F.col("b.n") / F.col("seasons")).alias("shared"), only(F.col("a.n")).alias("facts"), only(F.lit(1)).alias("players"),
        only(F.col("a.total")).alias("total"), only(F.col("a.total") - F.col("a.n") * F.col("all") / F.col("seasons")).alias("above")).toPandas()
    return facts.sparkSession.createDataFrame(_solve(sums), SCHEMA)


def _solve(sums) -> list[tuple]:
    own = sums[sums.league == sums.other].sort_values("league")
    codes, n, total = own.league.tolist(), own.facts.to_numpy(float), own.total.to_numpy()
    if not codes:
        return []
    place = {c: i for i, c in enumerate(codes)}
    shared = np.zeros((len(codes), len(codes)))
    shared[sums.league.map(place), sums.other.map(place)] = sums.shared
    group = linked_groups(shared > 0)
    # Codes are sorted, so among equal groups argmax takes the one with the least code.
    inside = np.flatnonzero(group == np.bincount(group, n).argmax())
    weight = n[inside]
    equations = np.diag(weight) - shared[np.ix_(inside, inside)]
    # Only differences of levels are fixed. Setting their weighted mean to 0 makes the solution unique.
    level = np.linalg.solve(equations + np.outer(weight, weight) / weight.sum(), own.above.to_numpy()[inside])
    adjusted = dict(zip(inside.tolist(), (level + total[inside].sum() / weight.sum()).tolist()))
    return [(c, int(n[i]), int(own.players.iloc[i]), float(total[i] / n[i]), adjusted.get(i)) for i, c in enumerate(codes)]


def league_scoring_levels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each league's mean points, plain and adjusted for who plays there."""
    return league_levels(season_facts_frame(spark, source_dir))
