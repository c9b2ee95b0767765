import os
import tempfile

import duckdb
import pytest

from dimhistory.session import build_session

TABLES = ["player_seasons", "game_logs", "player_profiles", "leagues", "teams"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def sf_dir(name: str) -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[8]", 8)
    session.sparkContext.setLogLevel("ERROR")
    conf = session.conf.get("spark.checkpoint.dir", None)
    if not conf:
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def duck():
    cons = {}

    def get(name: str):
        if name not in cons:
            con = duckdb.connect()
            for t in TABLES:
                path = os.path.join(sf_dir(name), f"{t}.parquet")
                con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
            cons[name] = con
        return cons[name]

    return get
