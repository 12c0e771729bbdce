import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

TABLES = [
    "readings", "sensor_controls", "sensor_rooms", "transactions", "feed_lines", "web_events", "article_events",
    "ops_events", "social_events", "ad_events", "market_events", "skill_lists",
]


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession

    s = (
        SparkSession.builder.master("local[4]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    if not (s.conf.get("spark.checkpoint.dir", None) or s.sparkContext.getCheckpointDir()):
        s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tidemark-test-"))
    yield s


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(data_root):
    return os.path.join(data_root, "sf0.001")


def duck(data_dir, sql):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con.execute(sql).df()


def _norm(v):
    import numpy as np

    if isinstance(v, (list, tuple, np.ndarray)):
        return str([_norm(x) for x in v])
    if isinstance(v, dict):
        return str(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def assert_same(actual, expected, rel=1e-6):
    """Compare a Spark DataFrame with a pandas frame as multisets of rows."""
    import pandas as pd

    a = actual.toPandas()
    b = expected[list(a.columns)].copy()
    for c in a.columns:
        if a[c].map(lambda v: isinstance(v, (list, tuple, dict))).any() or b[c].map(
                lambda v: hasattr(v, "__len__") and not isinstance(v, str)).any():
            a[c] = a[c].map(_norm)
            b[c] = b[c].map(_norm)
        if "datetime" in str(a[c].dtype) or "datetime" in str(b[c].dtype):
            a[c] = pd.to_datetime(a[c], utc=True)
            b[c] = pd.to_datetime(b[c], utc=True)
    cols = list(a.columns)
    a = a.sort_values(cols, na_position="first").reset_index(drop=True)
    b = b.sort_values(cols, na_position="first").reset_index(drop=True)
    assert len(a) == len(b), f"{len(a)} rows, expected {len(b)}"
    for c in cols:
        x, y = a[c], b[c]
        if x.dtype.kind == "f" or y.dtype.kind == "f":
            ok = ((x.astype(float) - y.astype(float)).abs() <= rel * (1 + y.astype(float).abs())) | (x.isna() & y.isna())
        else:
            ok = (x.astype(str) == y.astype(str)) | (x.isna() & y.isna())
        assert ok.all(), f"column {c}: {a[~ok].head(3).to_dict('records')} vs {b[~ok].head(3).to_dict('records')}"
