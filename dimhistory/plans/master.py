"""One master record per player, merged from the profile feed and the season feed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dimhistory.functions.text import clean_text
from dimhistory.plans.facts import season_facts_frame
from dimhistory.plans.profiles import latest_changes
from dimhistory.plans.snapshots import snapshot_of
from dimhistory.sources import read_source
from dimhistory.spec import LAST_SEASON

CM_PER_INCH = 2.54


def inches(height: Column) -> Column:
    """Whole inches of ``6-8`` (feet and 0 to 11 inches) or ``203 cm``; NULL for other text."""
    text = F.trim(height)
    part = lambda pattern, k: F.regexp_extract(text, pattern, k).try_cast("int")
    feet, cm = r"^([0-9]+)-([0-9]{1,2})$", r"^([0-9]+)\s+cm$"
    rest = part(feet, 2)
    return F.when(rest <= 11, F.try_add(F.try_multiply(part(feet, 1), F.lit(12)), rest)).otherwise(F.round(part(cm, 1) / CM_PER_INCH).cast("int"))


def whole_number(text: Column) -> Column:
    """The number that a text of digits alone stands for; NULL for other text and numbers beyond an integer."""
    return F.regexp_extract(F.trim(text.cast("string")), "^([0-9]+)$", 1).try_cast("int")


def merge_master(changes: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Live profiles and season snapshots in one row per player; the profile's value counts where it has one.

    Players whose latest profile change is a delete have no row, even if the season feed knows them.
    """
    convert = {"player_name": clean_text, "college": clean_text, "country": clean_text, "height": inches, "draft_year": whole_number, "draft_number": whole_number}

    def side(df: DataFrame, *others: str) -> DataFrame:
        return df.select("player_id", F.struct(*(f(F.col(c)).alias(c) for c, f in convert.items()), *others).alias("of"))

    profiles = side(latest_changes(changes), "birth_date", "weight_lb", "op")
    seasons = side(snapshot, "scoring_class", "isactive")
    merged = profiles.alias("p").join(seasons.alias("s"), "player_id", "full").where("p.of.op is null or p.of.op <> 'D'")
    best = lambda c: F.coalesce(f"p.of.{c}", f"s.of.{c}")
    return merged.select(
        "player_id", best("player_name").alias("player_name"), "p.of.birth_date", best("height").alias("height_in"), "p.of.weight_lb",
        *(best(c).alias(c) for c in ("college", "country", "draft_year", "draft_number")), "s.of.scoring_class", "s.of.isactive")


def player_master(spark: SparkSession, source_dir: str) -> DataFrame:
    """The master record of every player that is not deleted."""
    snapshot = snapshot_of(season_facts_frame(spark, source_dir), LAST_SEASON)
    return merge_master(read_source(spark, source_dir, "player_profiles"), snapshot)
