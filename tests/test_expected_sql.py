"""Each job with DuckDB SQL returns the same rows as that SQL, on the sample scale and the odd table."""

import pytest

from dimhistory.plans import dimension, facts, feed, games, integrity, profiles, reports, scd, snapshots
from dimhistory.plans.sql import available, expected_sql

from tests.compare import assert_same
from tests.conftest import sf_dir

MODULES = [facts, snapshots, scd, dimension, reports, feed, games, profiles, integrity]


def job(name):
    for m in MODULES:
        if hasattr(m, name):
            return getattr(m, name)
    raise KeyError(name)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", available())
def test_job_matches_expected_sql(spark, duck, name, scale):
    df = job(name)(spark, sf_dir(scale))
    assert_same(df, duck(scale), expected_sql(name), ordered=(name == "season_state_report"))
