"""Streams that stop and go on, against a load of everything at once."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from dimhistory.operators.tables import stored_partitions
from dimhistory.plans.profiles import current_view, upsert
from dimhistory.plans.scd import history_of
from dimhistory.session import new_work_dir
from dimhistory.sources import read_source
from dimhistory.streaming import game_totals, profiles_feed

from tests.conftest import sf_dir


def rows(df):
    return Counter(map(str, df.collect()))


def test_game_batch_keeps_totals_of_other_seasons(spark):
    lines = read_source(spark, sf_dir("sf0.001"), "game_logs")
    root = new_work_dir(spark, "test_game_seasons")
    for batch_id, part in enumerate((lines.where("season <= 2020"), lines.where("season >= 2020"))):
        game_totals.apply_batch(spark, part, batch_id, root)
    assert set(stored_partitions(spark, f"{root}/counted/batch=1", "season")) == {2020, 2021, 2022}
    assert rows(game_totals.totals(spark, root)) == rows(game_totals.season_totals(lines.where(~game_totals.too_late())))


def test_profile_batches(spark):
    changes = read_source(spark, sf_dir("sf0.001"), "player_profiles")
    path = new_work_dir(spark, "test_profile_feed")
    for batch_id, k in enumerate((2, 0, 1, 1)):
        profiles_feed.apply_batch(spark, changes.where(F.col("change_id") % 3 == k), batch_id, path)
    assert rows(profiles_feed.current_profiles(spark, path)) == rows(current_view(upsert(None, changes)))
    assert profiles_feed.current_profiles(spark, path + "-none").count() == 0


def test_stopped_game_stream_counts_no_line_twice(spark, monkeypatch):
    lines = read_source(spark, sf_dir("sf0.001"), "game_logs")
    root = new_work_dir(spark, "test_game_feed")
    lines.repartition(4).write.parquet(f"{root}/landing")
    done = game_totals.write_buckets

    def stop(spark, df, path, batch_id, touched):
        if batch_id == 2:
            raise RuntimeError("stopped")
        done(spark, df, path, batch_id, touched)

    with monkeypatch.context() as m:
        m.setattr(game_totals, "write_buckets", stop)
        with pytest.raises(Exception, match="stopped"):
            game_totals.start_game_stream(spark, f"{root}/landing", f"{root}/state").awaitTermination()
    game_totals.start_game_stream(spark, f"{root}/landing", f"{root}/state").awaitTermination()
    assert rows(game_totals.totals(spark, f"{root}/state")) == rows(game_totals.season_totals(lines.where(~game_totals.too_late())))
