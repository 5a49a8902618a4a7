import os

import duckdb
import pytest

from tessera.session import local_session

DATA_ROOT = os.environ["TEST_DATA_DIR"]
SF_DIR = os.path.join(DATA_ROOT, "sf0.01")


@pytest.fixture(scope="session")
def spark():
    session = local_session(cores=8, app="tessera-tests")
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def sf_dir():
    return SF_DIR


@pytest.fixture(scope="session")
def duck():
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for f in sorted(os.listdir(SF_DIR)):
        if f.endswith(".parquet"):
            name = f[: -len(".parquet")]
            con.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(SF_DIR, f)}')"
            )
    yield con
