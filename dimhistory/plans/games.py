"""The box-score feed: ingest without resent lines, season lines, reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimhistory.operators.tables import read_table, write_period
from dimhistory.plans.facts import season_facts_frame
from dimhistory.session import new_work_dir
from dimhistory.plans.scd import scd_2021_and_2022
from dimhistory.sources import GAME_LOGS_SCHEMA, read_source

# A line is too late when it arrives more than this many seconds after the event.
LATE_SECONDS = 7 * 24 * 3600
GAME_COLUMNS = GAME_LOGS_SCHEMA.fieldNames()


def distinct_lines(logs: DataFrame) -> DataFrame:
    """One row per log_id; a resent line is an identical copy, so any copy serves.

    A grouped first-value aggregate, combined map-side before the shuffle.
    """
    return logs.dropDuplicates(["log_id"]).select(*GAME_COLUMNS)


def game_lines_frame(spark: SparkSession, source_dir: str) -> DataFrame:
    return distinct_lines(read_source(spark, source_dir, "game_logs"))


def game_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reads the feed with its schema, drops resent lines, stores lines by season."""
    path = new_work_dir(spark, "game_lines")
    write_period(game_lines_frame(spark, source_dir), path, "season", sort_by=("player_id", "game_id"),
                 rebuild=True)
    return read_table(spark, path, GAME_LOGS_SCHEMA)


def season_stats(lines: DataFrame) -> DataFrame:
    """Season lines per player: distinct games, per-line means, line count."""
    return lines.groupBy("player_id", "season").agg(
        F.count_distinct("game_id").alias("gp"),
        F.avg(F.col("pts").cast("double")).alias("pts"),
        F.avg(F.col("reb").cast("double")).alias("reb"),
        F.avg(F.col("ast").cast("double")).alias("ast"),
        F.count(F.lit(1)).alias("lines"),
    )


def season_stats_from_games(spark: SparkSession, source_dir: str) -> DataFrame:
    """Box-score lines aggregated into season lines per player."""
    return season_stats(game_lines_frame(spark, source_dir))


def game_season_reconciliation(spark: SparkSession, source_dir: str,
                               first: int = 2019, last: int = 2022) -> DataFrame:
    """Player seasons where the games-derived and delivered games-played disagree."""
    lines = game_lines_frame(spark, source_dir)
    games = season_stats(lines.where(F.col("season").between(first, last))).select(
        "player_id", "season", F.col("gp").alias("games_gp")
    )
    covered = lines.select("player_id").distinct()
    facts = (
        season_facts_frame(spark, source_dir)
        .where(F.col("season").between(first, last))
        .join(covered, "player_id", "left_semi")
        .select("player_id", "season", F.col("gp").alias("facts_gp"))
    )
    j = facts.join(games, ["player_id", "season"], "full")
    status = (
        F.when(F.col("games_gp").isNull(), F.lit("missing_in_games"))
        .when(F.col("facts_gp").isNull(), F.lit("missing_in_facts"))
        .when(F.col("facts_gp").cast("bigint") != F.col("games_gp"), F.lit("gp_mismatch"))
    )
    return j.select("player_id", "season", "facts_gp", "games_gp", status.alias("status")).where(
        F.col("status").isNotNull()
    )


def too_late(ingested: str = "ingested_at", event: str = "event_time"):
    return F.col(ingested) > F.col(event) + F.make_dt_interval(secs=F.lit(LATE_SECONDS))


def late_game_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines that arrived more than seven days after the game event, with the delay."""
    lines = game_lines_frame(spark, source_dir)
    delay = F.timestamp_diff("SECOND", F.col("event_time"), F.col("ingested_at")).cast("bigint")
    return lines.where(too_late()).select(*GAME_COLUMNS, delay.alias("delay_seconds"))


def team_game_points(spark: SparkSession, source_dir: str) -> DataFrame:
    """Points of each team in each game."""
    lines = game_lines_frame(spark, source_dir)
    return lines.groupBy("game_id", "team_code").agg(
        F.max("season").alias("season"),
        F.count_distinct("player_id").alias("players"),
        F.coalesce(F.sum(F.col("pts").cast("bigint")), F.lit(0).cast("bigint")).alias("points"),
    )


def lines_with_state(lines: DataFrame, scd: DataFrame) -> DataFrame:
    """Each line with the player's class and active flag at its season; NULL where no run covers it."""
    runs = scd.select(F.col("player_id").alias("_player"), "scoring_class", "isactive", "start_season", "end_season")
    at = (F.col("player_id") == F.col("_player")) & F.col("season").between(F.col("start_season"), F.col("end_season"))
    return lines.join(runs, at, "left").select(*lines.columns, "scoring_class", "isactive")


def scd_point_in_time_join(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every box-score line with the player's scoring class and active flag at its season."""
    _, scd, _ = scd_2021_and_2022(spark, source_dir, "scd_point_in_time_join")
    return lines_with_state(game_lines_frame(spark, source_dir), scd)
