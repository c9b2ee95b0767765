"""Erases players from all stored tables, and reports what was removed."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dimhistory.operators.rewrite import finish, read_whole, replace_partitions
from dimhistory.operators.tables import table_exists, write_period
from dimhistory.plans.facts import build_facts, reject_lines
from dimhistory.plans.games import game_lines_frame
from dimhistory.plans.profiles import latest_changes, profile_history
from dimhistory.plans.scd import SCD_SCHEMA, VERSION, history_of, merge_season, store_version
from dimhistory.plans.snapshots import PARTITION, SNAPSHOT_SCHEMA, read_snapshots, store_snapshots
from dimhistory.session import new_work_dir
from dimhistory.sources import GAME_LOGS_SCHEMA, PLAYER_SEASONS_SCHEMA, read_source
from dimhistory.spec import LAST_SEASON

#: Tables without a period are stored in so many partitions by player, so that a purge rewrites few of them.
BUCKETS = 32

#: The report's column for each table, the table's partition column and what it counts.
TABLES = {
    "season_facts": ("facts", "season"),
    "season_fact_rejects": ("rejects", "bucket"),
    "player_snapshots": ("snapshots", PARTITION),
    "players_scd": ("type2_rows", VERSION),
    "game_lines": ("game_rows", "season"),
    "profile_history": ("profile_versions", "bucket"),
}


def _bucketed(rows: DataFrame) -> DataFrame:
    return rows.withColumn("bucket", F.pmod(F.xxhash64("player_id"), F.lit(BUCKETS)).cast("int"))


def store_tables(spark: SparkSession, source_dir: str, location: str) -> None:
    """Builds every table that holds players at ``location``."""
    raw = read_source(spark, source_dir, "player_seasons")
    write_period(build_facts(raw), f"{location}/season_facts", "season", ("player_id",), rebuild=True)
    facts = spark.read.schema(PLAYER_SEASONS_SCHEMA).parquet(f"{location}/season_facts")
    write_period(_bucketed(reject_lines(raw)), f"{location}/season_fact_rejects", "bucket", rebuild=True)
    store_snapshots(spark, facts, f"{location}/player_snapshots")
    store_version(spark, history_of(facts, LAST_SEASON - 1), f"{location}/players_scd", LAST_SEASON - 1)
    merge_season(spark, read_snapshots(spark, f"{location}/player_snapshots", [LAST_SEASON]), f"{location}/players_scd", LAST_SEASON)
    write_period(game_lines_frame(spark, source_dir), f"{location}/game_lines", "season", ("player_id", "game_id"), rebuild=True)
    write_period(_bucketed(profile_history(spark, source_dir)), f"{location}/profile_history", "bucket", ("player_id",), rebuild=True)


def _schema(spark: SparkSession, location: str, name: str) -> T.StructType:
    known = {"season_facts": PLAYER_SEASONS_SCHEMA, "player_snapshots": SNAPSHOT_SCHEMA, "players_scd": SCD_SCHEMA, "game_lines": GAME_LOGS_SCHEMA}
    return known.get(name) or spark.read.parquet(f"{location}/{name}").schema


def purge(spark: SparkSession, location: str, players: DataFrame, run: str) -> DataFrame:
    """Removes ``players`` (column ``player_id``) from every table at ``location``; a row for each player.

    ``run`` names this purge. Its players and the rows they have are stored before anything is
    removed, so a purge that stopped can be repeated under the same name: it removes what is left
    and reports what the first attempt found. Only partitions that hold such a player are written.
    """
    work = f"{location}/_purges/{run}"
    if not table_exists(spark, f"{work}/players/_SUCCESS"):
        players.select("player_id").distinct().write.mode("overwrite").parquet(f"{work}/players")
    gone = spark.read.parquet(f"{work}/players")
    tables = {}
    for name, (_, partition) in TABLES.items():
        schema = _schema(spark, location, name)
        finish(spark, f"{location}/{name}", schema, partition)
        tables[name] = (schema, partition, read_whole(spark, f"{location}/{name}", schema, partition))

    def held(name: str) -> DataFrame:
        _, partition, rows = tables[name]
        return rows.select("player_id", F.col(partition).alias("partition")).join(gone, "player_id").groupBy(F.lit(name).alias("name"), "player_id", "partition").count()

    found = reduce(DataFrame.union, map(held, TABLES))
    if not table_exists(spark, f"{work}/rows/_SUCCESS"):
        found.write.mode("overwrite").parquet(f"{work}/rows")
        found = spark.read.parquet(f"{work}/rows")
    touched = found.groupBy("name").agg(F.collect_set("partition").alias("partitions")).collect()  # a row for each table
    for name, partitions in sorted(map(tuple, touched)):
        schema, partition, _ = tables[name]
        rows = read_whole(spark, f"{location}/{name}", schema, partition, partitions)
        replace_partitions(spark, rows.join(gone, "player_id", "left_anti").select(*schema.fieldNames()), f"{location}/{name}", schema, partition, partitions)
    removed = spark.read.parquet(f"{work}/rows").groupBy("player_id").agg(
        *(F.sum(F.when(F.col("name") == name, F.col("count"))).alias(column) for name, (column, _) in TABLES.items()))
    return gone.join(removed, "player_id", "left").fillna(0)


def deleted_players(changes: DataFrame) -> DataFrame:
    """The players whose latest profile change is a delete."""
    return latest_changes(changes).where("op = 'D'").select("player_id")


def deleted_player_purge(spark: SparkSession, source_dir: str) -> DataFrame:
    """Erases the players that the profile feed deletes from six stored tables."""
    location = new_work_dir(spark, "deleted_player_purge")
    store_tables(spark, source_dir, location)
    return purge(spark, location, deleted_players(read_source(spark, source_dir, "player_profiles")), "profile-deletes")
