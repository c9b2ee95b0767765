"""Quality of the raw season feed: rejects, copies, restatements, late lines, names, keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimhistory.functions.text import clean_text, fold_text
from dimhistory.operators.checks import key_violations
from dimhistory.plans.facts import FACT_COLUMNS, WINNER_ORDER, reject_reason, season_facts_frame, valid_lines
from dimhistory.sources import read_source


def _raw(spark, source_dir):
    return read_source(spark, source_dir, "player_seasons")


def feed_quality_by_season(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every raw line by season as rejected, copy, superseded or kept.

    Exact copies are folded by one grouped count over all columns; the kept
    lines are then the distinct players per season, so no second pass over the
    feed picks the winners.
    """
    raw = _raw(spark, source_dir)
    lines = raw.groupBy("season").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.count_if(reject_reason().isNotNull()).alias("rejected"),
    )
    distinct_valid = valid_lines(raw).groupBy(*FACT_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
    valid = distinct_valid.groupBy("season").agg(
        F.sum("_n").alias("_valid"),
        F.count(F.lit(1)).alias("_distinct"),
        F.count_distinct("player_id").alias("kept"),
    )
    j = lines.join(valid, lines["season"].eqNullSafe(valid["season"]), "left").select(
        lines["season"], "line_count", "rejected",
        F.coalesce(F.col("_valid") - F.col("_distinct"), F.lit(0)).cast("bigint").alias("copies"),
        F.coalesce(F.col("_distinct") - F.col("kept"), F.lit(0)).cast("bigint").alias("superseded"),
        F.coalesce(F.col("kept"), F.lit(0)).cast("bigint").alias("kept"),
    )
    return j


def restatement_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Player seasons delivered in two or more distinct versions, with their load span."""
    distinct_valid = valid_lines(_raw(spark, source_dir)).dropDuplicates()
    rest = [c for c in FACT_COLUMNS if c not in ("player_id", "season") and c not in WINNER_ORDER]
    g = distinct_valid.groupBy("player_id", "season").agg(
        F.count(F.lit(1)).alias("versions"),
        F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("last_loaded_at"),
        F.max(F.struct(*WINNER_ORDER, *rest)).getField("pts").alias("final_pts"),
    )
    return g.where(F.col("versions") >= 2)


def late_lines_by_season(spark: SparkSession, source_dir: str) -> DataFrame:
    """Valid lines loaded after the end of the year following their season."""
    valid = valid_lines(_raw(spark, source_dir))
    cutoff = F.make_timestamp_ntz(F.col("season") + 2, F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0))
    late = F.col("loaded_at") >= cutoff
    return valid.groupBy("season").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(late).alias("late_lines"),
        F.count_distinct(F.when(late, F.col("player_id"))).alias("late_players"),
        F.max("loaded_at").alias("last_loaded_at"),
    )


def player_name_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    """Players whose name arrives spelled more than one way, raw, cleaned and case-folded.

    Names are reduced to distinct (player, name) pairs before the Python
    clean-up runs, so it sees each spelling once per player.
    """
    pairs = (
        _raw(spark, source_dir)
        .where(F.col("player_id").isNotNull() & F.col("player_name").isNotNull())
        .select("player_id", "player_name")
        .distinct()
    )
    forms = pairs.select(
        "player_id",
        "player_name",
        F.coalesce(clean_text("player_name"), F.lit("")).alias("clean"),
        F.coalesce(fold_text("player_name"), F.lit("")).alias("folded"),
    )
    g = forms.groupBy("player_id").agg(
        F.count(F.lit(1)).alias("raw_variants"),
        F.count_distinct("clean").alias("clean_variants"),
        F.count_distinct("folded").alias("folded_variants"),
    )
    return g.where(F.col("raw_variants") > 1)


def fact_key_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw (player, season) keys that are NULL or delivered more than once."""
    return key_violations(_raw(spark, source_dir), ["player_id", "season"])


def league_code_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw league codes missing from the league list, exactly as delivered, with counts."""
    counts = (
        _raw(spark, source_dir)
        .where(F.col("league_code").isNotNull())
        .groupBy("league_code")
        .agg(F.count(F.lit(1)).alias("row_count"))
    )
    leagues = read_source(spark, source_dir, "leagues").select("league_code")
    return counts.join(leagues, "league_code", "left_anti")


def team_league_mismatch(spark: SparkSession, source_dir: str) -> DataFrame:
    """Facts whose team is missing, unknown, or belongs to another league than the line says."""
    facts = season_facts_frame(spark, source_dir).select("player_id", "season", "league_code", "team_code")
    teams = read_source(spark, source_dir, "teams").select(
        "team_code", F.col("league_code").alias("team_league")
    )
    j = facts.join(teams, "team_code", "left")
    bad = (
        F.col("team_code").isNull()
        | F.col("team_league").isNull()
        | F.col("league_code").isNull()
        | (F.col("team_league") != F.col("league_code"))
    )
    return j.where(bad).select("player_id", "season", "league_code", "team_code", "team_league")
