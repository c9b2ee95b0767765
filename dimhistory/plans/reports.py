"""Reports over facts and snapshots.

Counts are grouped aggregates with map-side partial aggregation; per-player
sequences use one window by player, whose groups are bounded by the number of
seasons.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dimhistory.operators.history import percent_of_first
from dimhistory.plans.facts import season_facts_frame
from dimhistory.plans.scd import history_of
from dimhistory.plans.snapshots import build_snapshots, snapshot_of
from dimhistory.sources import read_source
from dimhistory.spec import FIRST_SEASON, LAST_SEASON

CLASSES = ("star", "good", "average", "bad")


def class_counts_by_season(spark: SparkSession, source_dir: str) -> DataFrame:
    """Players per scoring class and active flag in every season's snapshot."""
    runs = history_of(season_facts_frame(spark, source_dir), LAST_SEASON)
    # Equal runs are counted before they are spread over their seasons.
    spans = runs.groupBy("scoring_class", "isactive", "start_season", "end_season").agg(F.count(F.lit(1)).alias("n"))
    seasons = spans.withColumn("current_season", F.explode(F.sequence("start_season", "end_season")))

    def players(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("n")).otherwise(0))

    return seasons.groupBy("current_season").agg(
        F.sum("n").alias("players"),
        players(F.col("isactive")).alias("active"),
        *[players(F.col("scoring_class") == c).alias(c) for c in CLASSES],
    )


def retention_by_season(spark: SparkSession, source_dir: str) -> DataFrame:
    """Of the players with a fact in a season, how many have one in the next."""
    facts = season_facts_frame(spark, source_dir).select("player_id", "season")
    w = Window.partitionBy("player_id").orderBy("season")
    flagged = facts.withColumn("kept", F.lead("season").over(w) == F.col("season") + 1)
    counts = flagged.groupBy("season").agg(
        F.count(F.lit(1)).alias("active"), F.count_if(F.col("kept")).alias("retained")
    )
    seasons = spark.range(FIRST_SEASON, LAST_SEASON).select(F.col("id").cast("int").alias("season"))
    out = seasons.join(counts, "season", "left").select(
        "season",
        F.coalesce("active", F.lit(0)).cast("bigint").alias("active"),
        F.coalesce("retained", F.lit(0)).cast("bigint").alias("retained"),
    )
    return out.withColumn(
        "retention",
        F.when(F.col("active") > 0, F.col("retained").cast("double") / F.col("active")),
    )


def inactivity_distribution(spark: SparkSession, source_dir: str, season: int = LAST_SEASON) -> DataFrame:
    """Players by years since they last played, at one season."""
    snap = snapshot_of(season_facts_frame(spark, source_dir), season)
    return snap.groupBy("years_since_last_played").agg(F.count(F.lit(1)).alias("players"))


def class_transition_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Moves between scoring classes from each season's snapshot to the next."""
    snaps = build_snapshots(season_facts_frame(spark, source_dir)).select(
        "player_id", "current_season", "scoring_class"
    )
    w = Window.partitionBy("player_id").orderBy("current_season")
    pairs = snaps.select(
        F.col("current_season").alias("season"),
        F.lag("scoring_class").over(w).alias("from_class"),
        F.col("scoring_class").alias("to_class"),
        (F.lag("current_season").over(w) == F.col("current_season") - 1).alias("adjacent"),
    ).where(F.col("adjacent"))
    return pairs.groupBy("season", "from_class", "to_class").agg(F.count(F.lit(1)).alias("players"))


def comeback_players(spark: SparkSession, source_dir: str) -> DataFrame:
    """Facts whose player has an earlier fact but none in the season before."""
    facts = season_facts_frame(spark, source_dir).select("player_id", "season")
    w = Window.partitionBy("player_id").orderBy("season")
    prev = facts.withColumn("last_season", F.lag("season").over(w))
    return prev.where(F.col("season") - F.col("last_season") > 1).select(
        "player_id",
        "season",
        "last_season",
        (F.col("season") - F.col("last_season") - 1).cast("int").alias("seasons_away"),
    )


def career_summary(spark: SparkSession, source_dir: str, season: int = LAST_SEASON) -> DataFrame:
    """Each player's career from the season arrays of one snapshot."""
    snap = snapshot_of(season_facts_frame(spark, source_dir), season)
    h = F.col("season_stats")
    both = F.filter(h, lambda e: e["pts"].isNotNull() & e["gp"].isNotNull())
    weighted = F.aggregate(both, F.lit(0.0), lambda acc, e: acc + e["pts"].cast("double") * e["gp"].cast("double"))
    games = F.aggregate(both, F.lit(0).cast("bigint"), lambda acc, e: acc + e["gp"].cast("bigint"))
    total_gp = F.aggregate(
        h, F.lit(0).cast("bigint"), lambda acc, e: acc + F.coalesce(e["gp"].cast("bigint"), F.lit(0).cast("bigint"))
    )
    return snap.select(
        "player_id",
        "player_name",
        F.try_element_at(h, F.lit(1)).getField("season").alias("first_season"),
        F.try_element_at(h, F.lit(-1)).getField("season").alias("last_season"),
        F.size(h).cast("int").alias("seasons_played"),
        total_gp.alias("total_gp"),
        F.when(games != 0, weighted / games.cast("double")).alias("career_pts"),
    )


def draft_class_outcomes(spark: SparkSession, source_dir: str, season: int = LAST_SEASON) -> DataFrame:
    """Players per draft year and the share that ever had a star season."""
    snap = snapshot_of(season_facts_frame(spark, source_dir), season)
    star = F.exists("season_stats", lambda e: e["pts"] > 20)
    g = snap.groupBy("draft_year").agg(
        F.count(F.lit(1)).alias("players"), F.count_if(F.coalesce(star, F.lit(False))).alias("ever_star")
    )
    return g.withColumn("star_share", F.col("ever_star").cast("double") / F.col("players"))


def league_season_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each league's season: facts, games, mean scoring and star seasons."""
    facts = season_facts_frame(spark, source_dir)
    return facts.groupBy("league_code", "season").agg(
        F.count(F.lit(1)).alias("players"),
        F.sum(F.col("gp").cast("bigint")).alias("total_gp"),
        F.avg(F.col("pts").cast("double")).alias("mean_pts"),
        F.count_if(F.col("pts") > 20).alias("stars"),
    )


def league_roster_sizes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Facts per team and season with the team's league.

    Facts are counted before the join, so only one row per team and season
    meets the fixed team list.
    """
    facts = season_facts_frame(spark, source_dir)
    counts = facts.groupBy("team_code", "season").agg(F.count(F.lit(1)).alias("players"))
    teams = read_source(spark, source_dir, "teams").select(
        "team_code", F.col("league_code").alias("team_league")
    )
    return counts.join(teams, "team_code", "left").select("team_code", "season", "team_league", "players")


def most_improved_by_league(
    spark: SparkSession, source_dir: str, season: int = LAST_SEASON, top: int = 10
) -> DataFrame:
    """The ``top`` most improved active players of each league at ``season``.

    One aggregation gives each player's first and latest points, season count and league.
    The rank limit applies in every task before the shuffle by league, so a large league
    sends only its best players to one task.
    """
    facts = season_facts_frame(spark, source_dir).where(F.col("season") <= season)
    players = facts.groupBy("player_id").agg(
        F.min_by("pts", "season").alias("first"), F.max_by("pts", "season").alias("latest"),
        F.max_by("league_code", "season").alias("league_code"),
        F.max("season").alias("last_season"), F.count(F.lit(1)).alias("n"),
    )
    cand = players.where((F.col("last_season") == season) & (F.col("n") >= 2)).select(
        "league_code", "player_id", percent_of_first(F.col("first"), F.col("latest")).alias("performance")
    ).where(F.col("performance").isNotNull())
    w = Window.partitionBy("league_code").orderBy(F.col("performance").desc(), F.col("player_id").asc())
    ranked = cand.withColumn("rank_in_league", F.row_number().over(w)).where(F.col("rank_in_league") <= top)
    return ranked.select("league_code", "rank_in_league", "player_id", "performance")
