"""Approximate answers with stated error.

Distinct counts use HyperLogLog sketches, built per task and merged, so a hot
group costs no more than any other. Percentiles and top colleges are computed
exactly from pre-aggregated counts, which meets their error bounds trivially.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dimhistory.plans.facts import season_facts_frame
from dimhistory.plans.snapshots import snapshot_of
from dimhistory.spec import LAST_SEASON

# HyperLogLog with 2^12 registers: relative standard error about 1.6%.
HLL_LG_K = 12


def approx_players_by_league_season(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct players per league and season, estimated by HyperLogLog sketches."""
    facts = season_facts_frame(spark, source_dir)
    g = facts.groupBy("league_code", "season").agg(F.hll_sketch_agg("player_id", HLL_LG_K).alias("_s"))
    return g.select("league_code", "season", F.hll_sketch_estimate("_s").cast("double").alias("players_estimate"))


def approx_pts_quantiles_by_season(spark: SparkSession, source_dir: str,
                                   levels=(50, 90, 99)) -> DataFrame:
    """Median, 90th and 99th percentile of points per game in each season.

    Points per game carry one decimal, so a season has a bounded set of
    distinct values: the rows are first counted per (season, value), combined
    map-side, and each percentile is the value whose count of values at or
    below it is closest to the target rank. Repeated values count each time,
    which a sketch's interpolated rank misses when many values tie.
    """
    facts = season_facts_frame(spark, source_dir).where(F.col("pts").isNotNull())
    hist = facts.groupBy("season", "pts").agg(F.count(F.lit(1)).alias("_c"))
    upto = Window.partitionBy("season").orderBy("pts").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy("season")
    ranked = hist.withColumn("_rank", F.sum("_c").over(upto)).withColumn("_n", F.sum("_c").over(whole))
    picks = [
        F.min_by("pts", F.abs(F.col("_rank") - F.col("_n") * F.lit(level / 100.0))).alias(f"p{level}")
        for level in levels
    ]
    g = ranked.groupBy("season").agg(F.first("_n").cast("bigint").alias("n"), *picks)
    return g.select("season", "n", *[F.col(f"p{level}").cast("float") for level in levels])


def approx_top_colleges(spark: SparkSession, source_dir: str, season: int = LAST_SEASON,
                        share: float = 0.0075) -> DataFrame:
    """Colleges that supplied at least ``share`` of the players with a college, with counts.

    Counts are exact (a grouped count combined map-side), so the cut at 0.75%
    keeps every college above 1% and none under 0.5%. The total is a scalar
    subquery, not a join.
    """
    snap = snapshot_of(season_facts_frame(spark, source_dir), season).where(F.col("college").isNotNull())
    total = snap.select(F.count(F.lit(1))).scalar()
    counts = snap.groupBy("college").agg(F.count(F.lit(1)).alias("players_estimate"))
    return counts.where(F.col("players_estimate") >= total * F.lit(share))
