"""Statements run once, text formats end where they should, and summaries disagree visibly."""

import datetime as dt
import decimal
import pathlib
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from ledgerlens.functions.dates import parse_calendar_time
from ledgerlens.operators.batches import AMOUNT_PATTERN
from ledgerlens.plans import customers, sources
from tests.conftest import assert_same_rows, data_dir


def test_line_break_after_a_value_is_malformed(spark):
    rows = spark.createDataFrame([("12.34", "2024-01-01 10:00:00"), ("12.34\n", "2024-01-01 10:00:00\n")], "amount string, time string")
    good, bad = rows.select(F.col("amount").rlike(AMOUNT_PATTERN), parse_calendar_time(F.col("time"))).collect()
    assert good == (True, dt.datetime(2024, 1, 1, 10))
    assert bad == (False, None)


def test_statement_runs_once(spark):
    conn = sources.connect_to_tables(spark, data_dir("sf0.001"))
    rows = conn.execute("SELECT id, reflect('java.util.UUID', 'randomUUID') AS mark FROM range(3)", "postgres")
    assert rows.collect() == rows.collect()
    assert [row.rows_returned for row in conn.history().collect()] == [3]


def test_timed_statement_stores_nothing(spark):
    conn = sources.connect_to_tables(spark, data_dir("sf0.001"))
    folder = pathlib.Path(urlparse(spark.sparkContext.getCheckpointDir()).path)
    before = set(folder.rglob("*"))
    rows = conn.execute("SELECT * FROM customers", "sqlite", keep=False)
    assert set(folder.rglob("*")) == before
    assert [row.rows_returned for row in conn.history().collect()] == [rows.count()]
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        conn.execute("SELECT id / 0 AS x FROM customers", "sqlite", keep=False)
    assert conn.history().count() == 1


def test_queries_join_on_all_shared_columns(spark):
    conn = sources.connect_to_tables(spark, data_dir("sf0.001"))
    left = "SELECT * FROM VALUES (1, 'a', 5), (2, 'b', 6), (NULL, 'c', 7) AS t(k, l, x)"
    right = "SELECT * FROM VALUES (1, 'a', 8), (2, 'z', 9), (NULL, 'c', 10) AS t(k, l, y)"
    assert_same_rows(conn.join_queries(left, right).collect(), [(1, "a", 5, 8), (None, "c", 7, 10)])
    assert conn.join_queries(left, right, "k", "left").columns == ["k", "l_pg", "x", "l_sqlite", "y"]
    assert conn.join_queries(left, right, how="cross").count() == 9
    total = conn.statistics().first()
    assert (total[0], total[3]) == (6, 18)


def test_first_order_gap_and_percentiles(spark, tmp_path):
    day = dt.datetime(2024, 1, 10, 12)
    people = [(1, "a", "a", day), (2, "b", "b", day), (3, "c", "c", None), (4, "d", "d", day)]
    orders = [(1, 1, "10", day + dt.timedelta(hours=23)), (2, 1, "20", day + dt.timedelta(days=3)),
              (3, 2, "250", day - dt.timedelta(hours=1)), (4, 3, "400", day), (5, None, "1", day)]
    orders = [(i, c, decimal.Decimal(a), t, "completed") for i, c, a, t in orders]
    spark.createDataFrame(people, "id long, name string, email string, created_at timestamp_ntz").write.parquet(f"{tmp_path}/crm_customers.parquet")
    spark.createDataFrame(orders, "id long, customer_id long, amount decimal(18,2), order_date timestamp_ntz, status string").write.parquet(
        f"{tmp_path}/shop_orders.parquet"
    )
    gaps = {r.customer_id: (r.days_to_first_order, r.first_day_share_pct) for r in customers.customer_first_order_gap(spark, str(tmp_path)).collect()}
    assert gaps == {1: (0, 50.0), 2: (-1, 50.0), 3: (None, 50.0)}
    found = {r.segment: (r.customer_count, float(r.p50), float(r.p99)) for r in customers.customer_spend_percentiles(spark, str(tmp_path)).collect()}
    assert found == {"Low Value": (1, 30.0, 30.0), "Medium Value": (1, 250.0, 250.0), "High Value": (1, 400.0, 400.0)}
