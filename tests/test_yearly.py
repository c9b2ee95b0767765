"""The yearly run at one lasting location, and joins and checks over stored history."""

import datetime
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from dimhistory.operators.tables import mark_writing, read_table
from dimhistory.plans import facts, games, integrity, profiles, scd, snapshots, yearly
from dimhistory.session import new_work_dir
from dimhistory.sources import PLAYER_SEASONS_SCHEMA, read_source

from tests.conftest import sf_dir


def rows(df):
    return Counter(map(str, df.collect()))


def test_yearly_run_equals_a_full_load(spark):
    source, location = sf_dir("sf0.001"), new_work_dir(spark, "test_yearly")
    yearly.load_through(spark, source, location, 2020)
    with pytest.raises(RuntimeError, match="2021 is missing"):
        yearly.add_season(spark, source, location, 2022)
    # Each season is added by a session of its own, which knows nothing but the location.
    yearly.add_season(spark.newSession(), source, location, 2021)
    report = yearly.yearly_dimension_run(spark.newSession(), source, location)
    once = rows(report)
    full = facts.season_facts_frame(spark, source)
    assert rows(read_table(spark, f"{location}/{yearly.FACTS}", PLAYER_SEASONS_SCHEMA)) == rows(full)
    assert rows(snapshots.read_snapshots(spark, f"{location}/{yearly.SNAPSHOTS}")) == rows(snapshots.build_snapshots(full))
    for version in (2020, 2021, 2022):
        assert rows(scd.read_versions(spark, f"{location}/{yearly.HISTORY}", [version])) == rows(scd.history_of(full, version))
    assert rows(yearly.yearly_dimension_run(spark, source, location)) == once
    mark_writing(spark, f"{location}/{yearly.SNAPSHOTS}", snapshots.PARTITION, 2021)
    with pytest.raises(RuntimeError, match="incomplete"):
        yearly.add_season(spark, source, location, 2022)


def test_a_feed_that_starts_late(spark):
    source = facts.season_facts_frame(spark, sf_dir("sf0.001")).where("season >= 1998")
    path = new_work_dir(spark, "test_late_start")
    snapshots.load_seasons(spark, source, path, 1996, 2000)
    assert rows(snapshots.read_snapshots(spark, path)) == rows(snapshots.build_snapshots(source, 1996, 2000))


def test_lines_with_state(spark):
    source = sf_dir("sf0.001")
    runs = defaultdict(list)
    for r in scd.history_of(facts.season_facts_frame(spark, source), 2022).collect():
        runs[r.player_id].append(r)
    got = games.scd_point_in_time_join(spark, source).collect()
    assert len(got) == games.game_lines_frame(spark, source).count()
    for r in got:
        found = [(x.scoring_class, x.isactive) for x in runs[r.player_id] if x.start_season <= r.season <= x.end_season]
        assert [(r.scoring_class, r.isactive)] == (found or [(None, None)])


def test_profiles_as_of(spark):
    at, latest = datetime.datetime(2015, 7, 1), {}
    for r in sorted(read_source(spark, sf_dir("sf0.001"), "player_profiles").where(F.col("updated_at") <= F.lit(at)).collect(), key=lambda r: (r.updated_at, r.change_id)):
        latest[r.player_id] = r
    got = {r.player_id: [r[c] for c in profiles.IMAGE] for r in profiles.profile_scd_as_of(spark, sf_dir("sf0.001"), at).collect()}
    assert got == {k: [r[c] for c in profiles.IMAGE] for k, r in latest.items() if r.op != "D"}


def test_labels_outside_the_list(spark):
    stored = spark.createDataFrame([(1, 2000, "star"), (2, 2000, "STAR"), (3, 2000, None), (4, 2001, "bad ")], "player_id long, current_season int, scoring_class string")
    assert {r.player_id for r in integrity.scoring_class_violations(stored).collect()} == {2, 4}
