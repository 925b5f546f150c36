import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession


def data_dir(sf: str) -> str:
    """Folder of one scale of the test tables; the root comes from TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "America/New_York")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        if session.sparkContext._jsc.sc().getCheckpointDir().isEmpty():
            session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session


TABLES = ["raw_responses", "weather_data", "locations", "poll_runs", "applied_polls"]


def duckdb_rows(sql: str, folder: str) -> list[dict]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return [dict(zip(cols, r)) for r in cur.fetchall()]


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def same_value(a, b, rel=1e-9, abs_tol=1e-9) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(same_value(x, y) for x, y in zip(a, b))
    return a == b


def assert_same_rows(spark_rows: list[dict], expected: list[dict], key: list[str]) -> None:
    """Rows match one to one by key, with a float tolerance on values."""
    def index(rows):
        out = {}
        for r in rows:
            k = tuple(_norm(r[c]) for c in key)
            assert k not in out, f"duplicate key {k}"
            out[k] = r
        return out

    got, want = index(spark_rows), index(expected)
    missing = set(want) - set(got)
    extra = set(got) - set(want)
    assert not missing and not extra, f"missing {list(missing)[:5]} extra {list(extra)[:5]}"
    for k, w in want.items():
        g = got[k]
        for c in w:
            assert same_value(g[c], w[c]), f"{k} {c}: {g[c]!r} != {w[c]!r}"
