"""Running season totals per player from the box-score stream.

Lines are stored by batch and season, whatever the order in which files
land. Lines that arrive more than seven days after their event go to the late table and never
count. A batch then renews the totals of the seasons it has lines of, from one copy of each log_id in
them; those of other seasons stay as stored. A watermark would instead drop the lines of files that land out of order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from dimhistory.plans.games import GAME_COLUMNS, too_late
from dimhistory.sources import GAME_LOGS_SCHEMA
from dimhistory.streaming.buckets import bucket_of, read_buckets, touched_buckets, write_buckets

LATE_COLUMNS = [*GAME_COLUMNS, "delay_seconds"]


TOTALS_SCHEMA = T.StructType([
    T.StructField(name, T.IntegerType() if name == "season" else T.LongType()) for name in ("player_id", "season", "games", "pts", "reb", "ast", "lines")
])


def season_totals(lines: DataFrame) -> DataFrame:
    """Totals per player and season over lines that may be resent."""
    return lines.select(*GAME_COLUMNS).dropDuplicates(["log_id"]).groupBy("player_id", "season").agg(
        F.count_distinct("game_id").alias("games"),
        *[F.coalesce(F.sum(F.col(c).cast("bigint")), F.lit(0).cast("bigint")).alias(c) for c in ("pts", "reb", "ast")],
        F.count(F.lit(1)).alias("lines"),
    )


def apply_batch(spark: SparkSession, batch: DataFrame, batch_id: int, root: str) -> None:
    lines = batch.select(*GAME_COLUMNS).persist()
    delay = F.timestamp_diff("SECOND", F.col("event_time"), F.col("ingested_at")).cast("bigint")
    lines.where(too_late()).select(*GAME_COLUMNS, delay.alias("delay_seconds")).write.mode("overwrite").parquet(
        f"{root}/late/batch={batch_id}"
    )
    counted = lines.where(~too_late())
    touched = touched_buckets(counted)
    if touched:
        seasons = [r[0] for r in counted.select("season").distinct().collect()]  # a few in each batch
        counted.write.mode("overwrite").partitionBy("season").parquet(f"{root}/counted/batch={batch_id}")
        so_far = spark.read.parquet(f"{root}/counted").where((F.col("batch") <= batch_id) & F.col("season").isin(seasons) & bucket_of().isin(touched))
        others = read_buckets(spark, f"{root}/totals", TOTALS_SCHEMA, batch_id, touched).where(~F.col("season").isin(seasons))
        write_buckets(spark, others.unionByName(season_totals(so_far)), f"{root}/totals", batch_id, touched)
    lines.unpersist()


def start_game_stream(spark: SparkSession, landing: str, root: str, files_per_batch: int = 1) -> StreamingQuery:
    stream = (
        spark.readStream.schema(GAME_LOGS_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(landing)
    )
    return (
        stream.writeStream.foreachBatch(lambda df, batch_id: apply_batch(spark, df, batch_id, root))
        .option("checkpointLocation", f"{root}/_progress")
        .trigger(availableNow=True)
        .start()
    )


def totals(spark: SparkSession, root: str) -> DataFrame:
    """The season totals as of the last batch."""
    return read_buckets(spark, f"{root}/totals", TOTALS_SCHEMA)


def late_lines(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/late").select(*LATE_COLUMNS).dropDuplicates(["log_id"])
