"""The yearly run: facts, snapshots and Type 2 history kept at one lasting location.

The first run loads everything through a season. Each later run, in a session of its own,
adds one season from the stored tables and replaces only that season's partitions, so it can
be repeated or restarted after a crash.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimhistory.operators.tables import committed_periods, mark_committed, read_table, replace_period, table_exists, write_period
from dimhistory.plans.facts import season_facts_frame
from dimhistory.plans.scd import VERSION, backfill, merge_season, read_versions, store_version
from dimhistory.plans.snapshots import PARTITION, load_season, read_snapshots, store_snapshots
from dimhistory.session import new_work_dir
from dimhistory.sources import PLAYER_SEASONS_SCHEMA
from dimhistory.spec import FIRST_SEASON, LAST_SEASON

FACTS, SNAPSHOTS, HISTORY = "season_facts", "player_snapshots", "players_scd"


def load_through(spark: SparkSession, source_dir: str, location: str, last: int) -> None:
    """Stores facts and snapshots of all seasons through ``last``, and Type 2 version ``last``."""
    facts = season_facts_frame(spark, source_dir).where(F.col("season") <= last)
    write_period(facts, f"{location}/{FACTS}", "season", sort_by=("player_id",), rebuild=True)
    for season in range(FIRST_SEASON, last + 1):
        mark_committed(spark, f"{location}/{FACTS}", "season", season)
    stored = read_table(spark, f"{location}/{FACTS}", PLAYER_SEASONS_SCHEMA)
    snapshots = store_snapshots(spark, stored, f"{location}/{SNAPSHOTS}", FIRST_SEASON, last)
    store_version(spark, backfill(snapshots, last), f"{location}/{HISTORY}", last)


def add_season(spark: SparkSession, source_dir: str, location: str, season: int) -> None:
    """Adds one season to all three tables; stops without changes if the season before isn't complete in each."""
    for name, period in ((FACTS, "season"), (SNAPSHOTS, PARTITION), (HISTORY, VERSION)):
        if season - 1 not in committed_periods(spark, f"{location}/{name}", period):
            raise RuntimeError(f"season {season - 1} is missing or incomplete in {location}/{name}")
    new = season_facts_frame(spark, source_dir).where(F.col("season") == season)
    replace_period(spark, new, f"{location}/{FACTS}", "season", season, sort_by=("player_id",))
    facts = read_table(spark, f"{location}/{FACTS}", PLAYER_SEASONS_SCHEMA)
    load_season(spark, facts, f"{location}/{SNAPSHOTS}", season)
    merge_season(spark, read_snapshots(spark, f"{location}/{SNAPSHOTS}", [season]), f"{location}/{HISTORY}", season)


def stored_content(spark: SparkSession, location: str) -> DataFrame:
    """Rows and players of every stored partition."""
    tables = (
        (FACTS, "season", lambda path: read_table(spark, path, PLAYER_SEASONS_SCHEMA)),
        (SNAPSHOTS, PARTITION, lambda path: read_snapshots(spark, path)),
        (HISTORY, VERSION, lambda path: read_versions(spark, path)),
    )
    counts = [
        read(f"{location}/{name}").groupBy(F.lit(name).alias("table_name"), F.col(period).alias("period"))
        .agg(F.count("*").alias("row_count"), F.count_distinct("player_id").alias("players"))
        for name, period, read in tables
    ]
    return reduce(DataFrame.union, counts)


def yearly_dimension_run(spark: SparkSession, source_dir: str, location: str | None = None) -> DataFrame:
    """Loads through 2021 unless the location holds that already, adds 2022, and reports what is stored."""
    location = location or new_work_dir(spark, "yearly")
    history = f"{location}/{HISTORY}"
    if not table_exists(spark, history) or LAST_SEASON - 1 not in committed_periods(spark, history, VERSION):
        load_through(spark, source_dir, location, LAST_SEASON - 1)
    add_season(spark, source_dir, location, LAST_SEASON)
    return stored_content(spark, location)
