"""Declared schemas of the raw feeds.

Reading with a declared schema keeps column types stable when a delivery's
files disagree, and lets Spark skip footer inference over many files.
"""

from pyspark.sql import types as T

PLAYER_SEASONS_SCHEMA = T.StructType(
    [
        T.StructField("player_id", T.LongType()),
        T.StructField("player_name", T.StringType()),
        T.StructField("season", T.IntegerType()),
        T.StructField("league_code", T.StringType()),
        T.StructField("team_code", T.StringType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("height", T.StringType()),
        T.StructField("weight", T.StringType()),
        T.StructField("college", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("draft_year", T.StringType()),
        T.StructField("draft_round", T.StringType()),
        T.StructField("draft_number", T.StringType()),
        T.StructField("gp", T.IntegerType()),
        T.StructField("pts", T.FloatType()),
        T.StructField("reb", T.FloatType()),
        T.StructField("ast", T.FloatType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
    ]
)

GAME_LOGS_SCHEMA = T.StructType(
    [
        T.StructField("log_id", T.LongType()),
        T.StructField("game_id", T.LongType()),
        T.StructField("player_id", T.LongType()),
        T.StructField("season", T.IntegerType()),
        T.StructField("game_date", T.DateType()),
        T.StructField("team_code", T.StringType()),
        T.StructField("opponent_code", T.StringType()),
        T.StructField("minutes", T.FloatType()),
        T.StructField("pts", T.IntegerType()),
        T.StructField("reb", T.IntegerType()),
        T.StructField("ast", T.IntegerType()),
        T.StructField("event_time", T.TimestampNTZType()),
        T.StructField("ingested_at", T.TimestampNTZType()),
    ]
)

PLAYER_PROFILES_SCHEMA = T.StructType(
    [
        T.StructField("change_id", T.LongType()),
        T.StructField("player_id", T.LongType()),
        T.StructField("op", T.StringType()),
        T.StructField("player_name", T.StringType()),
        T.StructField("birth_date", T.DateType()),
        T.StructField("height", T.StringType()),
        T.StructField("weight_lb", T.IntegerType()),
        T.StructField("college", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("draft_year", T.IntegerType()),
        T.StructField("draft_number", T.IntegerType()),
        T.StructField("updated_at", T.TimestampNTZType()),
    ]
)

LEAGUES_SCHEMA = T.StructType(
    [
        T.StructField("league_code", T.StringType()),
        T.StructField("league_name", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("tier_level", T.IntegerType()),
        T.StructField("founded_year", T.IntegerType()),
    ]
)

TEAMS_SCHEMA = T.StructType(
    [
        T.StructField("team_code", T.StringType()),
        T.StructField("league_code", T.StringType()),
        T.StructField("team_name", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("founded_year", T.IntegerType()),
    ]
)

SCHEMAS = {
    "player_seasons": PLAYER_SEASONS_SCHEMA,
    "game_logs": GAME_LOGS_SCHEMA,
    "player_profiles": PLAYER_PROFILES_SCHEMA,
    "leagues": LEAGUES_SCHEMA,
    "teams": TEAMS_SCHEMA,
}
