"""The season feed: validation, quarantine, one clean fact per player and season.

Raw lines arrive late, restated, doubled and as exact copies. A line is valid
when it has a player, a season in range, games played of at least 0 and no
negative per-game figure. Among the valid lines of a (player, season) the
latest load wins, then the highest batch, then the greatest figures and the
other columns in table order, so input order and re-deliveries never change
the facts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dimhistory.functions.compare import differs
from dimhistory.functions.text import clean_code, clean_text
from dimhistory.functions.tiers import assign_tier
from dimhistory.operators.dedup import latest_per_key
from dimhistory.operators.tables import read_table, write_period
from dimhistory.session import new_work_dir
from dimhistory.sources import PLAYER_SEASONS_SCHEMA, read_source
from dimhistory.spec import FIRST_SEASON, LAST_SEASON, SCORING_TIERS

FACT_COLUMNS = PLAYER_SEASONS_SCHEMA.fieldNames()
FACT_KEY = ["player_id", "season"]
# Winner order: latest load, then highest batch, then greatest figures.
WINNER_ORDER = ["loaded_at", "batch_id", "pts", "gp", "reb", "ast"]


def reject_reason(first: int = FIRST_SEASON, last: int = LAST_SEASON) -> Column:
    """The first validation rule a raw line breaks, NULL when it passes all."""
    season = F.col("season")
    return (
        F.when(F.col("player_id").isNull(), F.lit("null_player_id"))
        .when(season.isNull() | (season < first) | (season > last), F.lit("bad_season"))
        .when(F.col("gp").isNull() | (F.col("gp") < 0), F.lit("bad_gp"))
        .when((F.col("pts") < 0) | (F.col("reb") < 0) | (F.col("ast") < 0), F.lit("negative_stat"))
    )


def valid_lines(raw: DataFrame) -> DataFrame:
    """Raw lines that pass every rule, copies included."""
    return raw.where(reject_reason().isNull())


def reject_lines(raw: DataFrame) -> DataFrame:
    """Raw lines that break a rule, each with the first rule broken."""
    return raw.withColumn("reason", reject_reason()).where(F.col("reason").isNotNull())


def pick_facts(valid: DataFrame) -> DataFrame:
    """One winning raw line per (player_id, season), uncleaned."""
    return latest_per_key(valid, FACT_KEY, WINNER_ORDER, FACT_COLUMNS)


def clean_facts(picked: DataFrame) -> DataFrame:
    """Name in NFC with white space collapsed; league code trimmed, upper case."""
    return picked.withColumn("player_name", clean_text("player_name")).withColumn(
        "league_code", clean_code("league_code")
    ).select(*FACT_COLUMNS)


def build_facts(raw: DataFrame) -> DataFrame:
    """Clean season facts from raw lines, as a lazy plan."""
    return clean_facts(pick_facts(valid_lines(raw)))


def season_facts_frame(spark: SparkSession, source_dir: str) -> DataFrame:
    return build_facts(read_source(spark, source_dir, "player_seasons"))


def store_facts(spark: SparkSession, raw: DataFrame, facts_path: str, rejects_path: str) -> DataFrame:
    """Writes the quarantine and the facts (by season), replacing both; reads the facts back."""
    reject_lines(raw).write.mode("overwrite").parquet(rejects_path)
    write_period(build_facts(raw), facts_path, "season", sort_by=("player_id",), rebuild=True)
    return read_table(spark, facts_path, PLAYER_SEASONS_SCHEMA)


def season_facts(spark: SparkSession, source_dir: str, path: str | None = None) -> DataFrame:
    """Validates, cleans and deduplicates the raw feed; stores facts and rejects under ``path``, replacing both."""
    work = path or new_work_dir(spark, "season_facts")
    raw = read_source(spark, source_dir, "player_seasons")
    return store_facts(spark, raw, f"{work}/facts", f"{work}/rejects")


def season_fact_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw lines that fail validation, each with the first rule it breaks."""
    return reject_lines(read_source(spark, source_dir, "player_seasons"))


def season_facts_as_known(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every version of a player's season figures, with the load times between which it was the valid one.

    The latest load wins, so the winner of each load time is the fact known from then on.
    Loads that change no figure start no version; ``known_to`` is NULL for the current one.
    """
    figures = ["gp", "pts", "reb", "ast"]
    valid = valid_lines(read_source(spark, source_dir, "player_seasons"))
    loads = latest_per_key(valid, [*FACT_KEY, "loaded_at"], WINNER_ORDER[1:], [*FACT_KEY, *WINNER_ORDER])
    w = Window.partitionBy(*FACT_KEY).orderBy("loaded_at")
    changed = F.lag("loaded_at").over(w).isNull() | differs(
        [F.col(c) for c in figures], [F.lag(c).over(w) for c in figures])
    versions = loads.withColumn("changed", changed).where("changed")
    return versions.select(
        *FACT_KEY, *figures, assign_tier("pts", SCORING_TIERS).alias("scoring_class"),
        F.col("loaded_at").alias("known_from"), F.lead("loaded_at").over(w).alias("known_to"),
    )


def stored_facts_frame(spark: SparkSession, source_dir: str, work: str) -> DataFrame:
    """Facts written once under ``work`` and read back, for jobs that read them repeatedly.

    A season-by-season job reads the facts once per season; reading them from
    storage avoids re-deriving them from the raw feed each time and keeps each
    step's plan short.
    """
    path = f"{work}/facts"
    write_period(season_facts_frame(spark, source_dir), path, "season", sort_by=("player_id",), rebuild=True)
    return read_table(spark, path, PLAYER_SEASONS_SCHEMA)
