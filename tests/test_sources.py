"""Sources: named-source connector and its log, table lifecycle, database files and JDBC reads."""

import datetime as dt
import os
import sqlite3
import tempfile
from decimal import Decimal

import pytest

from ledgerlens import schemas
from ledgerlens.operators.query_log import query_stats
from ledgerlens.plans import customers as customer_queries
from ledgerlens.plans import sources as source_queries
from ledgerlens.sources import lifecycle, tables
from ledgerlens.sources.connector import Connector, UnknownSourceError, key_violations
from tests.conftest import assert_same_rows, data_dir


def fresh_connector(spark):
    work = tempfile.mkdtemp(prefix="ledgerlens-src-")
    return Connector(spark, source_queries.open_sources(spark, work))


def test_unknown_or_case_variant_source_fails(spark):
    conn = source_queries.connect_to_tables(spark, data_dir("sf0.001"))
    for name in ["Postgres", "pg", "sqlite3", "", "main"]:
        with pytest.raises(UnknownSourceError):
            conn.execute("SELECT 1", name)
    assert conn.history().count() == 0


def test_comment_and_with_queries_return_rows(spark, duck):
    folder = data_dir("sf0.001")
    got = source_queries.source_query(spark, folder)
    assert got.columns == ["customer_id", "spent"]
    expected = duck(folder).execute(source_queries.SPEND_CHECK_SQL).fetchall()
    assert_same_rows(got.collect(), expected)


def test_log_records_successes_only_and_commands_return_no_rows(spark):
    conn = fresh_connector(spark)
    conn.execute("CREATE TABLE IF NOT EXISTS t (id BIGINT, v STRING) USING parquet", "sqlite")
    conn.execute("INSERT INTO t VALUES (1, 'a'), (2, 'b')", "sqlite")
    rows = conn.execute("SELECT * FROM t", "sqlite")
    assert rows.count() == 2
    with pytest.raises(Exception):
        conn.execute("SELECT * FROM no_such_table", "sqlite")
    log = conn.history()
    assert [r.rows_returned for r in log.orderBy("timestamp").collect()] == [0, 0, 2]
    stats = query_stats(log).collect()[0]
    assert stats.total_queries == 3 and stats.total_rows_returned == 2


def test_sources_do_not_see_each_others_tables(spark):
    conn = fresh_connector(spark)
    conn.execute("CREATE TABLE IF NOT EXISTS only_here (id BIGINT) USING parquet", "sqlite")
    with pytest.raises(Exception):
        conn.execute("SELECT * FROM only_here", "postgres")


def test_create_twice_then_drop_twice(spark):
    conn = fresh_connector(spark)
    for _ in range(2):
        for table in lifecycle.TABLES:
            lifecycle.create_if_absent(conn, table)
    conn.execute("INSERT INTO customers (id, name, email) VALUES (1, 'a', 'b')", "sqlite")
    conn.execute("INSERT INTO customers (id, name, email, created_at) VALUES (2, 'c', 'd', NULL)", "sqlite")
    loaded = {r.id: r.created_at for r in conn.source("sqlite").session.table("customers").collect()}
    assert loaded[1] is not None and loaded[2] is None
    described = lifecycle.describe_columns(spark, conn.sources).collect()
    assert [(r.table_name, r.column_name, r.nullable, r.has_default) for r in described if r.has_default] == [
        ("customers", "created_at", True, True),
        ("orders", "order_date", True, True),
    ]
    first = {(r.source, r.table_name): (r.existed_before, r.exists_after) for r in conn.cleanup(
        {"sqlite": "customers", "postgres": "orders"}).collect()}
    second = {(r.source, r.table_name): (r.existed_before, r.exists_after) for r in conn.cleanup(
        {"sqlite": "customers", "postgres": "orders"}).collect()}
    assert set(first.values()) == {(True, False)} and set(second.values()) == {(False, False)}


def test_cleanup_keeps_the_data(spark):
    folder = data_dir("sf0.001")
    report = source_queries.cleanup_sources(spark, folder).collect()
    assert {(r.existed_before, r.exists_after) for r in report} == {(True, False)}
    assert os.path.exists(tables.table_path(folder, "crm_customers"))
    assert tables.customers(spark, folder).count() > 0


def test_key_violations(spark):
    table = spark.createDataFrame([(1,), (2,)], "id long")
    batch = spark.createDataFrame([(2, "x"), (3, "y"), (3, "z"), (None, "n")], "id long, v string")
    found = sorted((r.id or 0, r.violation) for r in key_violations(batch, table).collect())
    assert found == [(0, "null_key"), (2, "existing_key"), (3, "repeated_key"), (3, "repeated_key")]


def _write_sqlite(path, rows):
    con = sqlite3.connect(path)
    con.execute("CREATE TABLE customers (id INTEGER PRIMARY KEY, name TEXT, email TEXT, created_at TEXT)")
    con.executemany("INSERT INTO customers VALUES (?, ?, ?, ?)", rows)
    con.commit()
    con.close()


def test_scans_keep_declared_types(spark):
    folder = data_dir("odd")

    def types(schema):
        return [(f.name, f.dataType) for f in schema.fields]

    assert types(customer_queries.scan_orders(spark, folder).schema) == types(schemas.ORDERS)
    assert types(customer_queries.scan_customers(spark, folder).schema) == types(schemas.CUSTOMERS)


def test_append_rows_all_or_nothing(spark):
    conn = fresh_connector(spark)
    lifecycle.create_if_absent(conn, "customers")
    # Made-up customers for the test; the second batch repeats id 2.
    first = spark.createDataFrame([(1, "a", "2024-01-01 10:00:00"), (2, "b", None)], "id long, name string, created_at string")
    assert lifecycle.append_rows(conn, "customers", first) == 2
    again = spark.createDataFrame([(3, "c"), (2, "d")], "id long, name string")
    with pytest.raises(lifecycle.KeyViolationError):
        lifecycle.append_rows(conn, "customers", again)
    third = spark.createDataFrame([(4, "e")], "id long, name string")
    assert lifecycle.append_rows(conn, "customers", third) == 1
    stored = {r.id: r for r in conn.source("sqlite").session.table("customers").collect()}
    assert sorted(stored) == [1, 2, 4]
    assert stored[1].created_at == dt.datetime(2024, 1, 1, 10) and stored[2].created_at is None
    assert stored[4].created_at is not None and stored[4].email is None


def test_query_log_capture_logs_each_statement(spark):
    folder = data_dir("sf0.001")
    log = source_queries.query_log_capture(spark, folder).orderBy("timestamp").collect()
    assert [(r.database, r.query) for r in log] == [(s, q) for q, s in source_queries.VERIFY_STATEMENTS]
    counts = [r.rows_returned for r in log]
    assert counts[0] == counts[3] == tables.customers(spark, folder).count()
    assert counts[1] == tables.orders(spark, folder).count()
    assert counts[2] == tables.orders(spark, folder).select("customer_id").distinct().count()
    assert len({r.session_id for r in log}) == 1 and all(r.execution_time > 0 for r in log)


def test_create_tables_describes_declared_columns(spark):
    rows = source_queries.create_tables_if_absent(spark, data_dir("sf0.001")).orderBy("table_name", "position").collect()
    assert [(r.table_name, r.position, r.column_name, r.data_type, r.nullable, r.has_default) for r in rows] == [
        ("customers", 1, "id", "BIGINT", False, False),
        ("customers", 2, "name", "STRING", True, False),
        ("customers", 3, "email", "STRING", True, False),
        ("customers", 4, "created_at", "TIMESTAMP_NTZ", True, True),
        ("orders", 1, "id", "BIGINT", False, False),
        ("orders", 2, "customer_id", "BIGINT", True, False),
        ("orders", 3, "amount", "DECIMAL(18,2)", True, False),
        ("orders", 4, "order_date", "TIMESTAMP_NTZ", True, True),
        ("orders", 5, "status", "STRING", True, False),
    ]
