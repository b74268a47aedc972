import datetime as dt
import decimal
import math
import os
import tempfile

import duckdb
import pandas as pd
import pytest

from ledgerlens.session import build_session

STORED = ["crm_customers", "shop_orders", "customer_inserts", "order_inserts", "query_log"]


def data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        app_name="ledgerlens-tests",
        master="local[*]",
        shuffle_partitions=8,
        checkpoint_dir=tempfile.mkdtemp(prefix="ledgerlens-test-ckpt-"),
        extra_conf={"spark.ui.showConsoleProgress": "false", "spark.driver.memory": "4g"},
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def duck():
    cons = {}

    def connect(folder: str):
        if folder not in cons:
            con = duckdb.connect()
            for t in STORED:
                con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
            cons[folder] = con
        return cons[folder]

    return connect


def normalise(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day)
    if hasattr(v, "item"):
        return v.item()
    return v


def _sort_key(row):
    return tuple((x is None, type(x).__name__, x if x is not None else 0) for x in row)


def _close(a, b):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def assert_same_rows(spark_rows, expected_rows, columns=None):
    got = sorted((tuple(normalise(v) for v in r) for r in spark_rows), key=_sort_key)
    exp = sorted((tuple(normalise(v) for v in r) for r in expected_rows), key=_sort_key)
    assert len(got) == len(exp), f"{len(got)} rows, expected {len(exp)}"
    for a, b in zip(got, exp):
        assert all(_close(x, y) for x, y in zip(a, b)), f"row {a} != expected {b} ({columns})"
