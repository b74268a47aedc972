"""Queries over named sources: statements by source name, table lifecycle, the statement log.

The stored ``shop_orders`` and ``crm_customers`` tables are attached as ``orders`` of the relational
source ('postgres') and ``customers`` of the database-file source ('sqlite'). Attaching names
existing data; dropping a table later removes the name, never the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens import schemas
from ledgerlens.operators.column_profile import column_profile
from ledgerlens.sources import lifecycle, tables
from ledgerlens.sources.connector import (
    DATABASE_FILE,
    RELATIONAL,
    Connector,
    attach_parquet_table,
    open_source,
)
from ledgerlens.session import run_folder

# A statement that starts with a comment and a WITH clause still returns its rows.
SPEND_CHECK = (
    "-- spend check\n"
    "WITH s AS (SELECT customer_id, SUM(amount) AS spent FROM orders GROUP BY customer_id) "
    "SELECT customer_id, spent FROM s WHERE spent > 1000"
)

SPEND_CHECK_SQL = """
SELECT customer_id, SUM(amount) AS spent FROM shop_orders GROUP BY customer_id HAVING SUM(amount) > 1000
"""


def open_sources(spark: SparkSession, work_dir: str) -> dict:
    return {
        RELATIONAL: open_source(spark, RELATIONAL, f"{work_dir}/{RELATIONAL}"),
        DATABASE_FILE: open_source(spark, DATABASE_FILE, f"{work_dir}/{DATABASE_FILE}"),
    }


def connect_to_tables(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> Connector:
    """A connector whose two sources hold the stored orders and customers tables."""
    work_dir = work_dir or run_folder(spark, "sources")
    sources = open_sources(spark, work_dir)
    attach_parquet_table(
        sources[RELATIONAL], "orders", tables.table_path(data_dir, "shop_orders"), lifecycle.ddl_columns(schemas.ORDERS)
    )
    attach_parquet_table(
        sources[DATABASE_FILE],
        "customers",
        tables.table_path(data_dir, "crm_customers"),
        lifecycle.ddl_columns(schemas.CUSTOMERS),
    )
    return Connector(spark, sources)


def source_query(spark: SparkSession, data_dir: str, statement: str = SPEND_CHECK, source: str = RELATIONAL) -> DataFrame:
    """Run ``statement`` on the named source and return all its rows; an unknown name fails."""
    return connect_to_tables(spark, data_dir).execute(statement, source)


def run_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run and commit DDL and DML on a source: create an archive table of completed orders on the
    relational source, fill it with INSERT ... SELECT, and return the archived rows."""
    conn = connect_to_tables(spark, data_dir)
    conn.execute(
        "CREATE TABLE IF NOT EXISTS completed_orders (id BIGINT, customer_id BIGINT, amount DECIMAL(18,2), "
        "order_date TIMESTAMP_NTZ, status STRING) USING parquet",
        RELATIONAL,
    )
    conn.execute("INSERT INTO completed_orders SELECT * FROM orders WHERE status = 'completed'", RELATIONAL)
    return conn.execute("SELECT * FROM completed_orders", RELATIONAL)


RUN_STATEMENT_SQL = "SELECT * FROM shop_orders WHERE status = 'completed'"

# The statements of a verification session, each with the source it runs on.
VERIFY_STATEMENTS = [
    ("SELECT * FROM customers", DATABASE_FILE),
    ("SELECT * FROM orders", RELATIONAL),
    (
        "SELECT customer_id, COUNT(*) AS order_count, SUM(amount) AS total_spent, AVG(amount) AS avg_order_value "
        "FROM orders GROUP BY customer_id",
        RELATIONAL,
    ),
    ("SELECT id AS customer_id, name, email FROM customers", DATABASE_FILE),
]


def query_log_capture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the verification statements through a connector and return its log rows."""
    conn = connect_to_tables(spark, data_dir)
    for statement, source in VERIFY_STATEMENTS:
        conn.execute(statement, source)
    return conn.history()


def cleanup_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop customers (database file) and orders (relational) if present, twice; the second run
    drops nothing and raises nothing. Returns the first run's report.

    Only the sources' names go. The stored rows are counted before and after, and a change is an error.
    """
    conn = connect_to_tables(spark, data_dir)
    targets = {source: table for table, (source, _) in lifecycle.TABLES.items()}
    rows = {table: conn.source(source).session.table(table).count() for source, table in targets.items()}
    first = conn.cleanup(targets)
    second = conn.cleanup(targets).collect()
    if any(r.existed_before or r.exists_after for r in second):
        raise RuntimeError("a dropped table is still present")
    left = {"customers": tables.customers(spark, data_dir).count(), "orders": tables.orders(spark, data_dir).count()}
    if left != rows:
        raise RuntimeError(f"dropping the tables changed the stored rows: {rows} -> {left}")
    return first


def create_tables_if_absent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create customers and orders with their declared schemas over empty sources, then again where
    the stored tables already stand (nothing changes, no error); describe the declared columns."""
    empty = Connector(spark, open_sources(spark, run_folder(spark, "create-empty")))
    for table in lifecycle.TABLES:
        lifecycle.create_if_absent(empty, table)
    existing = connect_to_tables(spark, data_dir)
    before = {t: existing.source(s).session.table(t).count() for t, (s, _) in lifecycle.TABLES.items()}
    for table in lifecycle.TABLES:
        lifecycle.create_if_absent(existing, table)
    after = {t: existing.source(s).session.table(t).count() for t, (s, _) in lifecycle.TABLES.items()}
    if before != after:
        raise RuntimeError(f"create-if-absent changed existing tables: {before} -> {after}")
    return lifecycle.describe_columns(spark, empty.sources)


ORDERS_BY_MONTH = (
    "SELECT CAST(DATE_TRUNC('month', order_date) AS DATE) AS month, COUNT(*) AS n, SUM(amount) AS revenue "
    "FROM orders GROUP BY 1"
)
REGISTRATIONS_BY_MONTH = "SELECT CAST(DATE_TRUNC('month', created_at) AS DATE) AS month, COUNT(*) AS n FROM customers GROUP BY 1"


def join_query_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders and registrations by month: one query on each source, both logged, joined on the month."""
    return connect_to_tables(spark, data_dir).join_queries(ORDERS_BY_MONTH, REGISTRATIONS_BY_MONTH, "month", "outer")


JOIN_QUERY_TEXTS_SQL = """
SELECT coalesce(o.month, c.month) AS month, o.n AS n_pg, o.revenue, c.n AS n_sqlite
FROM (SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, count(*) AS n, sum(amount) AS revenue
      FROM shop_orders GROUP BY 1) o
FULL JOIN (SELECT CAST(date_trunc('month', created_at) AS DATE) AS month, count(*) AS n FROM crm_customers GROUP BY 1) c
ON o.month IS NOT DISTINCT FROM c.month
"""


def connector_history_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the statements behind the analytics report cost: one connector's own statistics."""
    conn = connect_to_tables(spark, data_dir)
    conn.execute(
        "SELECT customer_id, COUNT(*) AS total_orders, SUM(amount) AS total_spent, AVG(amount) AS avg_order_value "
        "FROM orders GROUP BY customer_id",
        RELATIONAL,
    )
    conn.execute("SELECT id AS customer_id, name, email, created_at FROM customers", DATABASE_FILE)
    conn.execute(ORDERS_BY_MONTH, RELATIONAL)
    conn.execute("SELECT status, COUNT(*) AS order_count, SUM(amount) AS total_amount FROM orders GROUP BY status", RELATIONAL)
    return conn.statistics()


def source_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing, blank, distinct and most frequent values of every column of both source tables."""
    stored = {"customers": tables.customers(spark, data_dir), "orders": tables.orders(spark, data_dir)}
    profiles = [column_profile(table).select(F.lit(name).alias("table_name"), "*") for name, table in stored.items()]
    return profiles[0].unionByName(profiles[1])


def _column_sql(stored: str, name: str, column: str, is_text: bool) -> str:
    blank = f"COUNT(*) FILTER (trim({column}, ' ') = '')" if is_text else "0"
    return f"""SELECT '{name}' AS table_name, '{column}' AS column_name, COUNT(*) AS row_count,
       COUNT(*) - COUNT({column}) AS null_count, {blank} AS blank_count, COUNT(DISTINCT {column}) AS distinct_count,
       coalesce((SELECT MAX(n) FROM (SELECT COUNT(*) AS n FROM {stored} WHERE {column} IS NOT NULL GROUP BY {column})), 0) AS top_count
FROM {stored}"""


SOURCE_COLUMN_PROFILE_SQL = " UNION ALL ".join(
    _column_sql(stored, name, field.name, field.dataType.typeName() == "string")
    for stored, name, schema in [("crm_customers", "customers", schemas.CUSTOMERS), ("shop_orders", "orders", schemas.ORDERS)]
    for field in schema.fields
)
