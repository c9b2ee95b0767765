"""The player profile change feed: current table, Type 2 history, duplicates, drift.

Each change is a full image of the record. The current table keeps deletes as
tombstones, so a change older than a delete cannot bring the player back.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dimhistory.functions.compare import differs
from dimhistory.functions.text import fold_text
from dimhistory.operators.dedup import latest_per_key
from dimhistory.operators.tables import committed_periods, mark_committed, stored_partitions, table_exists
from dimhistory.plans.facts import season_facts_frame
from dimhistory.plans.snapshots import snapshot_of
from dimhistory.session import new_work_dir
from dimhistory.sources import PLAYER_PROFILES_SCHEMA, read_source
from dimhistory.spec import LAST_SEASON

IMAGE = ["player_name", "birth_date", "height", "weight_lb", "college", "country", "draft_year", "draft_number"]
CURRENT_COLUMNS = ["player_id", *IMAGE, "updated_at", "change_id"]
STORED_COLUMNS = [*CURRENT_COLUMNS, "op"]
_FIELDS = {f.name: f for f in PLAYER_PROFILES_SCHEMA.fields}
STORED_SCHEMA = T.StructType([_FIELDS[c] for c in STORED_COLUMNS])


def latest_changes(changes: DataFrame) -> DataFrame:
    """Per player, the change greatest in (updated_at, change_id), tombstones kept."""
    return latest_per_key(changes.select(*STORED_COLUMNS), ["player_id"], ["updated_at", "change_id"],
                          STORED_COLUMNS)


def upsert(stored: DataFrame | None, changes: DataFrame) -> DataFrame:
    """The stored table (with tombstones) after applying ``changes``, in any order."""
    incoming = changes.select(*STORED_COLUMNS)
    both = incoming if stored is None else stored.select(*STORED_COLUMNS).unionByName(incoming)
    return latest_changes(both)


def current_view(stored: DataFrame) -> DataFrame:
    """Live profiles: the stored table without tombstones."""
    return stored.where(F.col("op") != F.lit("D")).select(*CURRENT_COLUMNS)


def merge_into_table(spark: SparkSession, changes: DataFrame, path: str) -> DataFrame:
    """Merges ``changes`` into the stored table at ``path`` and returns the live profiles.

    The merged table is written to a new generation folder and read from
    there, since Parquet cannot be overwritten while it is read.
    """
    gen = f"{path}/gen={_next_generation(spark, path)}"
    stored = _read_latest(spark, path)
    upsert(stored, changes).write.mode("overwrite").parquet(gen)
    _mark_generation(spark, path, gen)
    return current_view(spark.read.schema(STORED_SCHEMA).parquet(gen))


def _next_generation(spark, path):
    gens = stored_partitions(spark, path, "gen")
    return (max(gens) + 1) if gens else 0


def _mark_generation(spark, path, gen):
    mark_committed(spark, path, "gen", int(gen.rsplit("=", 1)[1]))


def _read_latest(spark, path):
    """The last committed generation of the stored table, or None."""
    if not table_exists(spark, path):
        return None
    done = committed_periods(spark, path, "gen")
    if not done:
        return None
    return spark.read.schema(STORED_SCHEMA).parquet(f"{path}/gen={max(done)}")


def profile_current_frame(spark: SparkSession, source_dir: str) -> DataFrame:
    return current_view(upsert(None, read_source(spark, source_dir, "player_profiles")))


def profile_current(spark: SparkSession, source_dir: str) -> DataFrame:
    """Upserts the whole change feed into a stored current profile table."""
    path = new_work_dir(spark, "profile_current")
    return merge_into_table(spark, read_source(spark, source_dir, "player_profiles"), path)


def profile_versions(changes: DataFrame) -> DataFrame:
    """Type 2 versions of the profile image from a change feed.

    After any non-delete change the open image is that change's image, so a
    change opens a version exactly when it is not a delete and the previous
    change was a delete, absent or had another image. A version closes at the
    next change that is a delete or opens a version.
    """
    c = changes.dropDuplicates(["change_id"]).select("player_id", "op", *IMAGE, "updated_at", "change_id")
    w = Window.partitionBy("player_id").orderBy("updated_at", "change_id")
    prev_op = F.lag("op").over(w)
    prev_image = [F.lag(x).over(w) for x in IMAGE]
    is_delete = F.col("op") == F.lit("D")
    opens = (~is_delete) & (prev_op.isNull() | (prev_op == F.lit("D")) | differs([F.col(x) for x in IMAGE], prev_image))
    # Only these changes end a version, so the next of them does.
    flagged = c.withColumn("_opens", opens).where(is_delete | F.col("_opens"))
    ends = flagged.withColumn("valid_to", F.lead("updated_at").over(w))
    v = ends.where(F.col("_opens")).select(
        "player_id", *IMAGE, F.col("updated_at").alias("valid_from"), "valid_to"
    )
    v = v.where(F.col("valid_to").isNull() | (F.col("valid_from") != F.col("valid_to")))
    return v.withColumn("is_current", F.col("valid_to").isNull())


def profile_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Type 2 history of player profiles from the change feed."""
    return profile_versions(read_source(spark, source_dir, "player_profiles"))


def versions_at(history: DataFrame, at: datetime.datetime) -> DataFrame:
    """The version of each player's profile that was valid at a moment; a change made then already counts."""
    valid = (F.col("valid_from") <= F.lit(at)) & (F.col("valid_to").isNull() | (F.col("valid_to") > F.lit(at)))
    return history.where(valid).select("player_id", *IMAGE, "valid_from")


def profile_scd_as_of(spark: SparkSession, source_dir: str, at: datetime.datetime = datetime.datetime(2015, 7, 1)) -> DataFrame:
    """Each player's profile as it stood at a moment; players not yet recorded or deleted by then have no row."""
    return versions_at(profile_history(spark, source_dir), at)


def duplicate_player_candidates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pairs of player ids whose current profiles share a normalised name and birth date.

    The result is every such pair, so a group of k profiles yields k(k-1)/2
    rows; the equi-join on (name key, birth date) forms nothing beyond them.
    """
    cur = profile_current_frame(spark, source_dir).where(
        F.col("player_name").isNotNull() & F.col("birth_date").isNotNull()
    )
    keyed = cur.select("player_id", fold_text("player_name").alias("name_key"), "birth_date").where(
        F.col("name_key").isNotNull()
    )
    a = keyed.select(F.col("player_id").alias("player_id_a"), "name_key", "birth_date")
    b = keyed.select(F.col("player_id").alias("player_id_b"), "name_key", "birth_date")
    return a.join(b, ["name_key", "birth_date"]).where(F.col("player_id_a") < F.col("player_id_b")).select(
        "player_id_a", "player_id_b", "name_key", "birth_date"
    )


def profile_snapshot_college_drift(spark: SparkSession, source_dir: str, season: int = LAST_SEASON) -> DataFrame:
    """Players whose current profile college differs exactly from their snapshot's."""
    cur = profile_current_frame(spark, source_dir).select("player_id", F.col("college").alias("profile_college"))
    snap = snapshot_of(season_facts_frame(spark, source_dir), season).select(
        "player_id", F.col("college").alias("snapshot_college")
    )
    j = cur.join(snap, "player_id")
    return j.where(
        F.col("profile_college").isNotNull()
        & F.col("snapshot_college").isNotNull()
        & (F.col("profile_college") != F.col("snapshot_college"))
    )
