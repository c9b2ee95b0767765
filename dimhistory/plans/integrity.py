"""Checks of the stored tables: Type 2 versions and the snapshot table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dimhistory.operators.checks import domain_violations, scd_violations, snapshot_violations
from dimhistory.plans.facts import season_facts_frame
from dimhistory.plans.scd import TRACKED, scd_2021_and_2022
from dimhistory.plans.snapshots import store_snapshots
from dimhistory.session import new_work_dir
from dimhistory.spec import CLASSES, LAST_SEASON, PLAYER_SPEC


def check_version(scd: DataFrame) -> DataFrame:
    return scd_violations(scd, PLAYER_SPEC, TRACKED)


def check_snapshots(snapshots: DataFrame, last: int = LAST_SEASON) -> DataFrame:
    return snapshot_violations(snapshots, PLAYER_SPEC, last)


def scoring_class_violations(snapshots: DataFrame) -> DataFrame:
    """Snapshot rows whose scoring class is not one of the allowed labels; NULL is no violation."""
    return domain_violations(snapshots, "scoring_class", CLASSES).select("player_id", "current_season", "scoring_class")


def scd_integrity_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Problems of stored version 2022 (merged from stored 2021); none when correct."""
    _, v2022, _ = scd_2021_and_2022(spark, source_dir, "scd_integrity")
    return check_version(v2022)


def snapshot_integrity_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Problems of the stored snapshot table after a full load; none when correct."""
    path = new_work_dir(spark, "snapshot_integrity")
    stored = store_snapshots(spark, season_facts_frame(spark, source_dir), path)
    return check_snapshots(stored)
