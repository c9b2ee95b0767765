"""Type 2 history of scoring class and active flag, per player.

The backfill builds the runs up to a version from the facts or from stored snapshots. The yearly
merge produces version ``v`` from stored version ``v - 1`` and the season-``v``
snapshot with one join. Versions are stored as partitions of one table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dimhistory.operators.scd2 import scd2_backfill, scd2_from_facts, scd2_merge
from dimhistory.operators.tables import last_complete_period, read_table, replace_period
from dimhistory.plans.facts import season_facts_frame, stored_facts_frame
from dimhistory.plans.snapshots import snapshot_of, store_snapshots
from dimhistory.session import new_work_dir
from dimhistory.spec import FIRST_SEASON, LAST_SEASON, PLAYER_SPEC

TRACKED = ["scoring_class", "isactive"]
SCD_SCHEMA = T.StructType(
    [
        T.StructField("player_id", T.LongType()),
        T.StructField("scoring_class", T.StringType()),
        T.StructField("isactive", T.BooleanType()),
        T.StructField("start_season", T.IntegerType()),
        T.StructField("end_season", T.IntegerType()),
        T.StructField("current_season", T.IntegerType()),
    ]
)
SCD_COLUMNS = SCD_SCHEMA.fieldNames()
VERSION = PLAYER_SPEC.version_col


def backfill(snapshots: DataFrame, as_of: int, tracked=TRACKED) -> DataFrame:
    return scd2_backfill(snapshots, PLAYER_SPEC, tracked, as_of)


def history_of(facts: DataFrame, as_of: int) -> DataFrame:
    """The version as of a season, straight from the facts."""
    return scd2_from_facts(facts, PLAYER_SPEC, FIRST_SEASON, as_of)


def read_versions(spark: SparkSession, path: str, versions: list[int] | None = None) -> DataFrame:
    return read_table(spark, path, SCD_SCHEMA, VERSION, versions)


def store_version(spark: SparkSession, scd: DataFrame, path: str, version: int) -> DataFrame:
    """Writes one version as its own partition and commits it; other versions stay."""
    replace_period(spark, scd.select(*SCD_COLUMNS), path, VERSION, version, sort_by=("player_id", "start_season"))
    return read_versions(spark, path, [version])


def players_scd(spark: SparkSession, source_dir: str) -> DataFrame:
    """Backfill through 2021, stored as version 2021."""
    path = new_work_dir(spark, "players_scd")
    history = history_of(season_facts_frame(spark, source_dir), LAST_SEASON - 1)
    return store_version(spark, history, path, LAST_SEASON - 1)


def merge_season(spark: SparkSession, snapshots: DataFrame, path: str, version: int) -> DataFrame:
    """Stores version ``version`` merged from stored version ``version - 1``."""
    previous = read_versions(spark, path, [version - 1])
    merged = scd2_merge(previous, snapshots, PLAYER_SPEC, TRACKED, version)
    return store_version(spark, merged, path, version)


def scd_2021_and_2022(spark: SparkSession, source_dir: str, name: str):
    """Stores backfill version 2021, merges the 2022 snapshot into it; returns both versions and that snapshot."""
    work = new_work_dir(spark, name)
    path = f"{work}/scd"
    facts = stored_facts_frame(spark, source_dir, work)
    v2021 = store_version(spark, history_of(facts, LAST_SEASON - 1), path, LAST_SEASON - 1)
    now = snapshot_of(facts, LAST_SEASON)
    return v2021, merge_season(spark, now, path, LAST_SEASON), now


def players_scd_merge(spark: SparkSession, source_dir: str) -> DataFrame:
    """Version 2022 from stored version 2021 and the 2022 snapshot."""
    return scd_2021_and_2022(spark, source_dir, "players_scd_merge")[1]


def replay_versions(spark: SparkSession, snapshots: DataFrame, path: str,
                    first: int = FIRST_SEASON, last: int = LAST_SEASON) -> DataFrame:
    """Every version from ``first`` to ``last``, merging one season after another.

    Version ``first`` is the backfill as of ``first``. A restart resumes after
    the last committed version.
    """
    done = last_complete_period(spark, path, VERSION, first)
    if done is None:
        store_version(spark, backfill(snapshots, first), path, first)
        done = first
    snaps = snapshots
    for version in range(done + 1, last + 1):
        merge_season(spark, snaps, path, version)
    return read_versions(spark, path)


def players_scd_replay(spark: SparkSession, source_dir: str) -> DataFrame:
    """All versions 1996 to 2022 built as the yearly job runs."""
    path = new_work_dir(spark, "players_scd_replay")
    snaps_path = new_work_dir(spark, "players_scd_replay_snapshots")
    snaps = store_snapshots(spark, season_facts_frame(spark, source_dir), snaps_path)
    return replay_versions(spark, snaps, path)
