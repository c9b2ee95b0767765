"""A star schema: the player dimension with lasting surrogate keys, and box-score facts that refer to it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dimhistory.operators.surrogates import with_surrogate_keys
from dimhistory.operators.tables import read_table, replace_period, write_period
from dimhistory.plans.games import game_lines_frame
from dimhistory.plans.scd import SCD_SCHEMA, VERSION, scd_2021_and_2022
from dimhistory.session import new_work_dir
from dimhistory.sources import GAME_LOGS_SCHEMA
from dimhistory.spec import LAST_SEASON

KEY = "player_key"
NATURAL = ["player_id", "start_season"]
DIMENSION_SCHEMA = T.StructType([T.StructField(KEY, T.LongType()), *SCD_SCHEMA.fields, T.StructField("first_version", T.IntegerType())])
LINE_SCHEMA = T.StructType([T.StructField(KEY, T.LongType()), *GAME_LOGS_SCHEMA.fields])
#: The key that lines without a matching dimension row store.
UNKNOWN = 0


def load_dimension(spark: SparkSession, runs: DataFrame, path: str, version: int) -> DataFrame:
    """Stores a Type 2 version with its keys; a run that an earlier version had keeps its key, even if its end moved."""
    keyed = with_surrogate_keys(spark, runs, NATURAL, f"{path}/keys", KEY, version)
    replace_period(spark, keyed.select(*DIMENSION_SCHEMA.fieldNames()), f"{path}/players", VERSION, version, sort_by=NATURAL)
    return read_table(spark, f"{path}/players", DIMENSION_SCHEMA, VERSION, [version])


def load_lines(spark: SparkSession, lines: DataFrame, players: DataFrame, path: str) -> DataFrame:
    """Stores box-score lines by season, each with the key of its player's run at that season."""
    runs = players.select(KEY, F.col("player_id").alias("_player"), "start_season", "end_season")
    at = (F.col("player_id") == F.col("_player")) & F.col("season").between(F.col("start_season"), F.col("end_season"))
    keyed = lines.join(runs, at, "left").select(F.coalesce(KEY, F.lit(UNKNOWN)).cast("long").alias(KEY), *lines.columns)
    write_period(keyed, f"{path}/lines", "season", sort_by=(KEY,), rebuild=True)
    return read_table(spark, f"{path}/lines", LINE_SCHEMA)


def usage(players: DataFrame, lines: DataFrame) -> DataFrame:
    """Every dimension row, and the one for unknown players, with the lines that refer to it and their points."""
    columns = [c for c in players.columns if c != VERSION]
    unknown = players.sparkSession.createDataFrame([(UNKNOWN,)], f"{KEY} long")
    found = lines.groupBy(KEY).agg(F.count("*").alias("game_lines"), F.sum("pts").alias("points"))
    every = players.select(*columns).unionByName(unknown, allowMissingColumns=True)
    return every.join(found, KEY, "left").fillna(0, ["game_lines", "points"])


def player_star_schema(spark: SparkSession, source_dir: str, path: str | None = None) -> DataFrame:
    """Two yearly loads of the player dimension at ``path``, then the box-score facts; reports the use of every key."""
    path = path or new_work_dir(spark, "player_star_schema")
    before, now, _ = scd_2021_and_2022(spark, source_dir, "player_star_schema_runs")
    load_dimension(spark, before, path, LAST_SEASON - 1)
    players = load_dimension(spark, now, path, LAST_SEASON)
    return usage(players, load_lines(spark, game_lines_frame(spark, source_dir), players, path))
