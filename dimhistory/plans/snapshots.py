"""Player snapshots: one row per player and season since the player's first fact.

A full load builds every season at once (one window by player, no loop) and
replaces the whole table. A yearly step builds one season from the stored
previous season and that season's facts and replaces only its partition; a
stopped season-by-season load resumes after its last committed season.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimhistory.operators.cumulative import (
    cumulate_at,
    cumulate_range,
    cumulate_step,
    empty_snapshot,
    snapshot_schema,
)
from dimhistory.operators.checks import with_checked_labels
from dimhistory.operators.compaction import compact
from dimhistory.operators.tables import (
    committed_periods,
    last_complete_period,
    mark_committed,
    mark_writing,
    read_table,
    replace_period,
    stored_partitions,
    write_period,
)
from dimhistory.plans.facts import season_facts_frame, stored_facts_frame
from dimhistory.session import new_work_dir
from dimhistory.sources import PLAYER_SEASONS_SCHEMA
from dimhistory.spec import CLASSES, FIRST_SEASON, LAST_SEASON, PLAYER_SPEC

SNAPSHOT_SCHEMA = snapshot_schema(PLAYER_SPEC, PLAYER_SEASONS_SCHEMA)
SNAPSHOT_COLUMNS = SNAPSHOT_SCHEMA.fieldNames()
PARTITION = PLAYER_SPEC.snapshot_period


def build_snapshots(facts: DataFrame, start: int = FIRST_SEASON, end: int = LAST_SEASON, since: int | None = None,
                    upcoming: bool = False) -> DataFrame:
    """Every snapshot from ``start`` (or only those from ``since``) to ``end`` as a lazy plan.

    With ``upcoming``, the next season's state follows as ``next_isactive`` and ``next_scoring_class``.
    """
    more = ["next_isactive", "next_scoring_class"] if upcoming else []
    return cumulate_range(facts, PLAYER_SPEC, start, end, since, upcoming).select(*SNAPSHOT_COLUMNS, *more)


def write_snapshots(spark: SparkSession, snapshots: DataFrame, path: str, rebuild: bool = False) -> None:
    """Writes snapshots as ``build_snapshots`` makes them: in the order of players, which the files keep."""
    write_period(snapshots, path, PARTITION, rebuild=rebuild, open_files=LAST_SEASON - FIRST_SEASON + 1)


def snapshot_of(facts: DataFrame, season: int) -> DataFrame:
    """The snapshot at one season, by one aggregation over the facts up to it."""
    return cumulate_at(facts, PLAYER_SPEC, season, FIRST_SEASON).select(*SNAPSHOT_COLUMNS)


def read_snapshots(spark: SparkSession, path: str, seasons: list[int] | None = None) -> DataFrame:
    return read_table(spark, path, SNAPSHOT_SCHEMA, PARTITION, seasons)


def store_snapshots(spark: SparkSession, facts: DataFrame, path: str,
                    start: int = FIRST_SEASON, end: int = LAST_SEASON) -> DataFrame:
    """Full load: replaces the whole table and commits every season."""
    for season in committed_periods(spark, path, PARTITION):
        mark_writing(spark, path, PARTITION, season)
    checked = with_checked_labels(build_snapshots(facts, start, end), "scoring_class", CLASSES)
    write_snapshots(spark, checked, path, rebuild=True)
    for season in range(start, end + 1):
        mark_committed(spark, path, PARTITION, season)
    return read_snapshots(spark, path)


def player_snapshots(spark: SparkSession, source_dir: str, path: str | None = None) -> DataFrame:
    """Every yearly snapshot 1996 to 2022, stored by season at ``path``; a rerun there replaces the table."""
    path = path or new_work_dir(spark, "player_snapshots")
    return store_snapshots(spark, season_facts_frame(spark, source_dir), path)


def load_season(spark: SparkSession, facts: DataFrame, path: str, season: int,
                first: int = FIRST_SEASON) -> None:
    """One yearly step: season ``season`` from the stored season before it.

    The first season starts from an empty previous snapshot, and so does any season
    before which there are no facts. Fails when the previous season is not committed,
    or has no rows although there are earlier facts, since a step from a missing
    partition would silently restart every history. Replaces only the
    ``season`` partition, so running it twice leaves the table unchanged.
    """
    prev = season - 1
    if season > first and prev not in committed_periods(spark, path, PARTITION):
        raise RuntimeError(f"snapshot season {prev} is missing from {path}")
    if season > first and prev in stored_partitions(spark, path, PARTITION):
        previous = read_snapshots(spark, path, [prev])
    else:
        if season > first and not facts.where(F.col("season").between(first, prev)).isEmpty():
            raise RuntimeError(f"snapshot season {prev} is empty in {path}")
        previous = empty_snapshot(spark, PLAYER_SPEC, facts)
    step = cumulate_step(previous, facts.where(F.col("season") == season), PLAYER_SPEC, season)
    checked = with_checked_labels(step.select(*SNAPSHOT_COLUMNS), "scoring_class", CLASSES)
    replace_period(spark, checked, path, PARTITION, season, sort_by=("player_id",))


def load_seasons(spark: SparkSession, facts: DataFrame, path: str, start: int, end: int,
                 first: int = FIRST_SEASON) -> None:
    """Yearly steps from ``start`` to ``end`` in order, each reading the stored season before."""
    for season in range(start, end + 1):
        load_season(spark, facts, path, season, first)


def resume_load(spark: SparkSession, facts: DataFrame, path: str,
                first: int = FIRST_SEASON, last: int = LAST_SEASON) -> DataFrame:
    """Finishes a stopped season-by-season load without redoing committed seasons.

    The season after the last committed one may hold a partial partition; its
    step replaces it whole. Returns the complete table.
    """
    done = last_complete_period(spark, path, PARTITION, first)
    start = first if done is None else done + 1
    load_seasons(spark, facts, path, start, last, first)
    return read_snapshots(spark, path)


def compact_snapshots(spark: SparkSession, path: str) -> DataFrame:
    """Merges the small files of every stored season and reports its files before and after.

    Every load writes its files in the order of players, which the merged files keep.
    """
    return compact(spark, path, SNAPSHOT_SCHEMA, PARTITION)


def player_snapshot_step(spark: SparkSession, source_dir: str) -> DataFrame:
    """Loads 2022 from the stored 2021 snapshot and the 2022 facts; returns the 2022 rows."""
    work = new_work_dir(spark, "player_snapshot_step")
    path = f"{work}/snapshots"
    facts = stored_facts_frame(spark, source_dir, work)
    replace_period(spark, snapshot_of(facts, LAST_SEASON - 1), path, PARTITION, LAST_SEASON - 1, sort_by=("player_id",))
    load_season(spark, facts, path, LAST_SEASON)
    return read_snapshots(spark, path, [LAST_SEASON])


def player_snapshots_yearly_loop(spark: SparkSession, source_dir: str) -> DataFrame:
    """Season-by-season load from an empty table, each step reading the stored season before."""
    work = new_work_dir(spark, "player_snapshots_yearly_loop")
    path = f"{work}/snapshots"
    facts = stored_facts_frame(spark, source_dir, work)
    load_seasons(spark, facts, path, FIRST_SEASON, LAST_SEASON)
    return read_snapshots(spark, path)
