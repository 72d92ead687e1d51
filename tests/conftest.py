import math
import os
import sys
import tempfile

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
sys.path.insert(0, ROOT)
# Python workers unpickle functions from this package, so they need it on their path.
os.environ["PYTHONPATH"] = ROOT + os.pathsep + os.environ.get("PYTHONPATH", "")

TABLES = ["txn_store", "labelled_txns", "txn_messages", "manual_entries", "trend_requests", "fraud_model"]


@pytest.fixture(scope="session")
def spark():
    from ledgerlens.session import build_session

    session = build_session(
        "ledgerlens-tests",
        master="local[4]",
        **{"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "6g"},
    )
    session.sparkContext.setLogLevel("ERROR")
    # Tests set their own checkpoint folder; jobs read it from the session.
    session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="ledgerlens-test-ckpt-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf01(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def sf001(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def odd(data_root):
    return os.path.join(data_root, "odd")


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="ledgerlens-test-")


def duck(base_dir):
    import duckdb

    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{base_dir}/{t}.parquet'")
    con.execute("SET TimeZone='UTC'")
    return con


def norm_value(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(norm_value(x) for x in v)
    if hasattr(v, "isoformat") and not isinstance(v, str):
        return str(v)[:26]
    if v.__class__.__name__ == "Decimal":
        return round(float(v), 9)
    return v


def rows_of(rows):
    return sorted((tuple(norm_value(x) for x in r) for r in rows), key=repr)


def same_rows(df, expected_rows):
    got = rows_of(df.collect())
    exp = rows_of(expected_rows)
    return got == exp, got, exp
