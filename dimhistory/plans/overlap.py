"""How many players two leagues or two seasons share, from stored summaries of bounded size."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimhistory.plans.facts import season_facts_frame
from dimhistory.session import new_work_dir

#: Theta sketches of up to 2^14 entries, 128 KiB each: a standard error of about 0.8% of the players in either group.
SKETCH_LG_K = 14


def store_summaries(facts: DataFrame, path: str) -> None:
    """Writes one sketch of the players for each league and each season."""
    groups = F.array(F.struct(F.lit("league").alias("kind"), F.col("league_code").alias("name")), F.struct(F.lit("season").alias("kind"), F.col("season").cast("string").alias("name")))
    members = facts.select("player_id", F.inline(groups)).where("name is not null")
    members.groupBy("kind", "name").agg(F.theta_sketch_agg("player_id", SKETCH_LG_K).alias("players")).write.mode("overwrite").parquet(path)


def shared_members(summaries: DataFrame) -> DataFrame:
    """Every pair of groups of one kind with the estimated players in both and in only one of them."""
    a, b = (summaries.select("kind", F.col("name").alias(f"group_{x}"), F.col("players").alias(x)) for x in "ab")
    count = lambda sketch: F.theta_sketch_estimate(sketch).cast("double")
    return a.join(b, "kind").where("group_a < group_b").select(
        "kind", "group_a", "group_b", count(F.theta_intersection("a", "b")).alias("shared"),
        count(F.theta_difference("a", "b")).alias("only_a"), count(F.theta_difference("b", "a")).alias("only_b"))


def shared_players_estimate(spark: SparkSession, source_dir: str, path: str | None = None) -> DataFrame:
    """Stores the summaries at ``path`` and answers every pair from them alone."""
    path = path or new_work_dir(spark, "player_summaries")
    store_summaries(season_facts_frame(spark, source_dir), path)
    return shared_members(spark.read.parquet(path))
