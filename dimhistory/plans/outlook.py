"""What was known of a player at the time, beside what happened next: training rows without later knowledge."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dimhistory.functions.tiers import assign_tier
from dimhistory.operators.dedup import latest_per_key
from dimhistory.plans.facts import FACT_KEY, WINNER_ORDER, valid_lines
from dimhistory.plans.profiles import profile_versions
from dimhistory.sources import read_source
from dimhistory.spec import FIRST_SEASON, LAST_SEASON, PLAYER_SPEC

PROFILE = ["birth_date", "weight_lb"]


def season_outlook(raw: DataFrame, changes: DataFrame, first: int = FIRST_SEASON, last: int = LAST_SEASON - 1) -> DataFrame:
    """Each player's snapshot of every season as known when its late lines begin, and the next season's outcome.

    A season closes on January 1 two years later, so a line loaded in year ``y`` is known from
    season ``y - 1`` on. Every fact therefore has versions that hold for ranges of seasons, at
    most one for each season. They meet once per player, together with the profile's versions, and
    each season picks its own from them, so no row for a season is ever shuffled or sorted.
    """
    lines = valid_lines(raw).withColumn("since", F.greatest("season", F.year("loaded_at") - 1))
    versions = latest_per_key(lines, [*FACT_KEY, "since"], WINNER_ORDER, [*FACT_KEY, "since", *WINNER_ORDER])
    w = Window.partitionBy("player_id").orderBy("season", "since")
    until = F.when(F.lead("season").over(w) == F.col("season"), F.lead("since").over(w))
    careers = versions.withColumn("until", until).groupBy("player_id").agg(
        F.array_sort(F.collect_list(F.struct("season", "since", "until", *PLAYER_SPEC.measures))).alias("versions"),
        F.min("since").alias("start"))
    players = careers.where(F.col("start") <= last).join(_profiles(changes, first, last), "player_id", "left")
    at = players.select("player_id", "versions", "profiles", F.explode(F.sequence("start", F.lit(last))).alias("s"))

    known = F.filter("versions", lambda v: (v["since"] <= F.col("s")) & (v["until"].isNull() | (v["until"] > F.col("s"))))
    history = F.transform(known, lambda v: F.struct(*[v[c].alias(c) for c in PLAYER_SPEC.element_fields]))
    following = F.get(F.filter("versions", lambda v: (v["season"] == F.col("s") + 1) & v["until"].isNull()), F.lit(0))
    profile = F.get(F.filter("profiles", lambda v: F.col("s").between(v["start"], v["end"])), F.lit(0))
    seen = at.select("player_id", F.col("s").alias("season"), history.alias("season_stats"), following.alias("following"), profile.alias("profile"))
    latest = F.try_element_at("season_stats", F.lit(-1))
    idle = F.col("season") - latest["season"]
    return seen.select(
        "player_id", "season", "season_stats", assign_tier(latest["pts"], PLAYER_SPEC.tier).alias("scoring_class"),
        idle.alias("years_since_last_played"), (idle == 0).alias("isactive"), *(F.col("profile")[c].alias(c) for c in PROFILE),
        F.col("following").isNotNull().alias("played_next"), F.col("following.pts").alias("next_pts"))


def _profiles(changes: DataFrame, first: int, last: int) -> DataFrame:
    """Each player's profile versions that were valid just before a season closed, with these seasons; most never were."""
    start = F.greatest(F.lit(first), F.year("valid_from") - 1)
    end = F.least(F.lit(last), F.year("valid_to") - 2)
    versions = profile_versions(changes).where(start <= end)
    return versions.groupBy("player_id").agg(F.collect_list(F.struct(start.alias("start"), end.alias("end"), *PROFILE)).alias("profiles"))


def season_outlook_as_known(spark: SparkSession, source_dir: str) -> DataFrame:
    """For forecasts: every player's state as known at each season's close, with the next season's outcome."""
    return season_outlook(read_source(spark, source_dir, "player_seasons"), read_source(spark, source_dir, "player_profiles"))
