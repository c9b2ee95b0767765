"""Single steps and reads of the player dimension, each over the whole feed.

Each job derives the facts from the raw feed and builds only what it needs:
one season's snapshot comes from one aggregation, a range of seasons from one
window, and a Type 2 version from the snapshots up to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimhistory.functions.tiers import assign_tier
from dimhistory.operators.cumulative import align_periods, cumulate_step, first_period
from dimhistory.operators.history import first_vs_latest as ratio_at
from dimhistory.operators.history import flatten_history as flatten_at
from dimhistory.operators.history import state_report
from dimhistory.operators.scd2 import (
    assign_streaks,
    flag_changes,
    scd2_as_of,
    scd2_attributes_from_facts,
    scd2_changed,
    scd2_closed,
    scd2_expand,
    scd2_new,
    scd2_open,
    scd2_unchanged,
)
from dimhistory.plans.facts import season_facts_frame
from dimhistory.plans.scd import TRACKED, history_of, scd_2021_and_2022
from dimhistory.plans.snapshots import SNAPSHOT_COLUMNS, build_snapshots, snapshot_of
from dimhistory.spec import FIRST_SEASON, LAST_SEASON, PLAYER_SPEC, SCORING_TIERS

STEP_FROM, STEP_TO = 1997, 1998
HISTORY_COLUMNS = SNAPSHOT_COLUMNS[: SNAPSHOT_COLUMNS.index("season_stats") + 1]


def first_season(spark: SparkSession, source_dir: str) -> DataFrame:
    """The earliest season among the facts: where a full load starts."""
    return first_period(season_facts_frame(spark, source_dir), PLAYER_SPEC, "first_season")


def align_seasons(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 1997 snapshot beside the 1998 facts, by player, keeping one-sided players."""
    facts = season_facts_frame(spark, source_dir)
    a = align_periods(snapshot_of(facts, STEP_FROM), facts, PLAYER_SPEC, STEP_TO)
    return a.select(
        "player_id",
        F.col("prev_current_season").alias("prev_season"),
        F.col("prev_scoring_class").alias("prev_scoring_class"),
        F.col("prev_years_since_last_played").alias("prev_years_since_last_played"),
        F.col("fact_season").alias("fact_season"),
        F.col("fact_gp").alias("fact_gp"),
        F.col("fact_pts").alias("fact_pts"),
    )


def cumulate_step_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """History-only step 1997 to 1998: attributes carried forward, season array extended."""
    facts = season_facts_frame(spark, source_dir)
    step = cumulate_step(snapshot_of(facts, STEP_FROM), facts, PLAYER_SPEC, STEP_TO, variant="history")
    return step.select(*HISTORY_COLUMNS)


def cumulate_step_tiered(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tiered step 1997 to 1998: adds the class kept while idle and years since last played."""
    facts = season_facts_frame(spark, source_dir)
    step = cumulate_step(snapshot_of(facts, STEP_FROM), facts, PLAYER_SPEC, STEP_TO, variant="tiered")
    return step.select(*HISTORY_COLUMNS, "scoring_class", "years_since_last_played")


def scoring_class_assign(spark: SparkSession, source_dir: str) -> DataFrame:
    """The scoring class of every season fact from its points per game."""
    facts = season_facts_frame(spark, source_dir)
    return facts.select("player_id", "season", "pts", assign_tier("pts", SCORING_TIERS).alias("scoring_class"))


def snapshot_at_season(spark: SparkSession, source_dir: str, season: int = 2010) -> DataFrame:
    """The player dimension as it stood at one season."""
    return snapshot_of(season_facts_frame(spark, source_dir), season)


def season_state_report(spark: SparkSession, source_dir: str, season: int = LAST_SEASON) -> DataFrame:
    """Every player's class and active flag at one season, ordered by name, then id."""
    snap = snapshot_of(season_facts_frame(spark, source_dir), season)
    return state_report(snap, PLAYER_SPEC, season, "player_name", TRACKED)


def flatten_history(spark: SparkSession, source_dir: str, season: int = LAST_SEASON) -> DataFrame:
    """The season arrays of one snapshot back as one row per player and season played."""
    snap = snapshot_of(season_facts_frame(spark, source_dir), season)
    return flatten_at(snap, PLAYER_SPEC, season, carry=("player_name",))


def first_vs_latest(spark: SparkSession, source_dir: str, season: int = LAST_SEASON) -> DataFrame:
    """Latest points per game over the first, as a percentage, at one season."""
    snap = snapshot_of(season_facts_frame(spark, source_dir), season)
    return ratio_at(snap, PLAYER_SPEC, season, "pts")


def _snapshots_through(spark, source_dir, end):
    return build_snapshots(season_facts_frame(spark, source_dir), FIRST_SEASON, end)


def scd_change_flags(spark: SparkSession, source_dir: str, as_of: int = LAST_SEASON - 1) -> DataFrame:
    """Every snapshot through ``as_of`` with the previous season's state and a change flag."""
    return flag_changes(_snapshots_through(spark, source_dir, as_of), PLAYER_SPEC, TRACKED, as_of)


def scd_streak_ids(spark: SparkSession, source_dir: str, as_of: int = LAST_SEASON - 1) -> DataFrame:
    """Each player's runs of equal state through ``as_of``, numbered from 0."""
    flagged = flag_changes(_snapshots_through(spark, source_dir, as_of), PLAYER_SPEC, TRACKED, as_of)
    return assign_streaks(flagged, PLAYER_SPEC).select(
        "player_id", "current_season", *TRACKED, "streak_identifier"
    )


def _version_2021(spark, source_dir):
    return history_of(season_facts_frame(spark, source_dir), LAST_SEASON - 1)


def scd_open_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Open rows of version 2021: each player's current run."""
    return scd2_open(_version_2021(spark, source_dir), PLAYER_SPEC, LAST_SEASON - 1)


def scd_closed_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Closed rows of version 2021: runs that ended before it."""
    return scd2_closed(_version_2021(spark, source_dir), PLAYER_SPEC, LAST_SEASON - 1)


def _open_and_snapshot(spark, source_dir):
    facts = season_facts_frame(spark, source_dir)
    open_rows = scd2_open(history_of(facts, LAST_SEASON - 1), PLAYER_SPEC, LAST_SEASON - 1)
    return open_rows, snapshot_of(facts, LAST_SEASON)


def scd_unchanged_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Open runs extended to 2022 where the 2022 state is the same."""
    open_rows, snap = _open_and_snapshot(spark, source_dir)
    return scd2_unchanged(open_rows, snap, PLAYER_SPEC, TRACKED, LAST_SEASON)


def scd_changed_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Open runs whose 2022 state differs: the run as it was plus a new 2022 run."""
    open_rows, snap = _open_and_snapshot(spark, source_dir)
    return scd2_changed(open_rows, snap, PLAYER_SPEC, TRACKED, LAST_SEASON)


def scd_new_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """One-season runs for 2022 players without an open run."""
    open_rows, snap = _open_and_snapshot(spark, source_dir)
    return scd2_new(open_rows, snap, PLAYER_SPEC, TRACKED, LAST_SEASON)


def version_2022(spark: SparkSession, source_dir: str) -> DataFrame:
    """Version 2022, as a lazy plan."""
    return history_of(season_facts_frame(spark, source_dir), LAST_SEASON)


def scd_as_of_state(spark: SparkSession, source_dir: str, season: int = 2005) -> DataFrame:
    """Each player's class and active flag at one season, read from version 2022."""
    return scd2_as_of(version_2022(spark, source_dir), PLAYER_SPEC, season, TRACKED)


def scd_expand_to_seasons(spark: SparkSession, source_dir: str) -> DataFrame:
    """Version 2021 expanded back to one row per player and season."""
    return scd2_expand(_version_2021(spark, source_dir), PLAYER_SPEC, TRACKED, "season")


def scd_version_diff(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows found in only one of versions 2021 and 2022 (NULL equal to NULL)."""
    v2021, v2022, _ = scd_2021_and_2022(spark, source_dir, "scd_version_diff")
    cols = ["player_id", "scoring_class", "isactive", "start_season", "end_season"]
    both = v2021.select(*cols, F.lit(1).alias("old"), F.lit(0).alias("new")).union(
        v2022.select(*cols, F.lit(0).alias("old"), F.lit(1).alias("new"))
    )
    # Runs are unique within a version, so a run of one version only counts there alone.
    counted = both.groupBy(*cols).agg(F.sum("old").alias("old"), F.sum("new").alias("new"))
    change = F.when(F.col("new") == 0, "removed").when(F.col("old") == 0, "added")
    return counted.where("old = 0 or new = 0").select(change.alias("change"), *cols)


def players_scd_attributes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Type 2 history of (college, country) per player through 2022."""
    facts = season_facts_frame(spark, source_dir)
    return scd2_attributes_from_facts(facts, PLAYER_SPEC, ["college", "country"], FIRST_SEASON, LAST_SEASON)


def longest_active_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each player's longest active run in one class in version 2022, ties to the earliest."""
    v = version_2022(spark, source_dir).where(F.col("isactive"))
    length = (F.col("end_season") - F.col("start_season") + 1).cast("int")
    best = F.max_by(
        F.struct("scoring_class", "start_season", "end_season", length.alias("run_length")),
        F.struct(length, -F.col("start_season")),
    )
    return v.groupBy("player_id").agg(best.alias("b")).select(
        "player_id", "b.scoring_class", "b.start_season", "b.end_season", "b.run_length"
    )
