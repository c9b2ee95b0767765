"""Histories along more than one time axis: as known at a load time, and joined with profiles."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dimhistory.functions.tiers import assign_tier
from dimhistory.operators.dedup import latest_per_key
from dimhistory.operators.scd2 import scd2_from_facts
from dimhistory.operators.timeline import merge_timelines
from dimhistory.plans.facts import FACT_KEY, WINNER_ORDER, season_facts_frame, valid_lines
from dimhistory.plans.profiles import profile_history
from dimhistory.plans.scd import TRACKED, history_of
from dimhistory.sources import read_source
from dimhistory.spec import FIRST_SEASON, LAST_SEASON, PLAYER_SPEC

RUN = [*TRACKED, "start_season", "end_season"]


def history_as_known(raw: DataFrame, as_of: int = LAST_SEASON) -> DataFrame:
    """Type 2 rows with the load times between which they were the history known from the raw lines.

    Only loads that change a season's scoring class, or bring a new season, can change a
    player's runs. The seasons known at each such load are laid out once, and the runs of all
    load times come from one pass over them. A row that goes and comes back gets a new span.
    """
    loads = latest_per_key(valid_lines(raw), [*FACT_KEY, "loaded_at"], WINNER_ORDER[1:], [*FACT_KEY, *WINNER_ORDER])
    w = Window.partitionBy(*FACT_KEY).orderBy("loaded_at")
    tier = assign_tier("pts", PLAYER_SPEC.tier)
    changed = loads.withColumn("tier", tier).withColumn("kept", F.lag("tier").over(w).eqNullSafe(F.col("tier")))
    known = changed.where("not kept").select(*FACT_KEY, "pts", F.col("loaded_at").alias("since"), F.lead("loaded_at").over(w).alias("until"))
    # A player's load times are few: one for each season, and one for each change of class.
    # Until the end they stand as numbers in this order, so that the many runs carry no times.
    every = known.withColumn("times", F.array_sort(F.collect_set("since").over(Window.partitionBy("player_id"))))
    place = lambda time: F.array_position("times", F.col(time)).cast("int")
    end = F.when(F.col("until").isNull(), F.size("times")).otherwise(place("until") - 1)
    states = every.select("player_id", "season", "pts", F.explode(F.sequence(place("since"), end)).alias("at"))
    runs = scd2_from_facts(states, replace(PLAYER_SPEC, keys=("player_id", "at")), FIRST_SEASON, as_of)
    # A run that stays from one load to the next keeps the difference between its place and its count.
    order = Window.partitionBy("player_id", *RUN).orderBy("at")
    spans = runs.withColumn("stay", F.col("at") - F.row_number().over(order)).groupBy("player_id", *RUN, "stay").agg(
        F.min("at").alias("first"), F.max("at").alias("last"))
    times = known.groupBy("player_id").agg(F.array_sort(F.collect_set("since")).alias("times"))
    return spans.join(times, "player_id").select(
        "player_id", *RUN, F.element_at("times", F.col("first")).alias("known_from"), F.try_element_at("times", F.col("last") + 1).alias("known_to"))


def players_scd_as_known(spark: SparkSession, source_dir: str) -> DataFrame:
    """The Type 2 history of class and activity as it was known at every load time."""
    return history_as_known(read_source(spark, source_dir, "player_seasons"))


def player_state_timeline(spark: SparkSession, source_dir: str) -> DataFrame:
    """Class and activity by season and the profile's college and country by time, in one timeline per player."""
    new_year = lambda year: F.make_timestamp_ntz(year, F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0))
    runs = history_of(season_facts_frame(spark, source_dir), LAST_SEASON).select(
        "player_id", *TRACKED, new_year(F.col("start_season")).alias("valid_from"),
        F.when(F.col("end_season") < LAST_SEASON, new_year(F.col("end_season") + 1)).alias("valid_to"))
    profiles = profile_history(spark, source_dir).select("player_id", "college", "country", "valid_from", "valid_to")
    merged = merge_timelines([runs, profiles], ["player_id"])
    return merged.select("player_id", *TRACKED, F.col("in_1").isNotNull().alias("has_profile"), "college", "country", "valid_from", "valid_to")
