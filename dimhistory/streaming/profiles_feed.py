"""Applies the profile change stream to the current profile table.

Each micro-batch adds its latest changes to the stored records, and they compete by
(updated_at, change_id) when the table is read; deletes stay stored as tombstones so a late, older
change cannot bring a deleted player back. The outcome does not depend on batch
sizes or arrival order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from dimhistory.plans.profiles import STORED_SCHEMA, current_view, latest_changes, upsert
from dimhistory.sources import PLAYER_PROFILES_SCHEMA
from dimhistory.streaming.buckets import add_to_buckets, read_buckets


def apply_batch(spark: SparkSession, batch: DataFrame, batch_id: int, table: str) -> None:
    add_to_buckets(spark, upsert(None, batch), table, STORED_SCHEMA, batch_id, latest_changes)


def start_profile_stream(spark: SparkSession, landing: str, table: str, checkpoint: str,
                         files_per_batch: int = 1) -> StreamingQuery:
    stream = (
        spark.readStream.schema(PLAYER_PROFILES_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(landing)
    )
    return (
        stream.writeStream.foreachBatch(lambda df, batch_id: apply_batch(spark, df, batch_id, table))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def current_profiles(spark: SparkSession, table: str) -> DataFrame:
    return current_view(latest_changes(read_buckets(spark, table, STORED_SCHEMA)))
