import os

import duckdb
import pytest

from scorestream.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]",
        shuffle_partitions=8,
        extra={"spark.ui.showConsoleProgress": "false", "spark.ui.enabled": "false"},
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


def duck_views(folder, names=("score_lines", "log_files", "score_feed")):
    con = duckdb.connect()
    for name in names:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def rows(df):
    return sorted(tuple(r) for r in df.collect())
