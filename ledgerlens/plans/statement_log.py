"""Statement-log queries: statistics overall, per session and per actual source, the cleaned log
and the row counts of the stored tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators import query_log as ql
from ledgerlens.operators.restoring import inserted_rows, last_dropped
from ledgerlens.session import run_folder
from ledgerlens.sources import tables

STORED_TABLES = ["crm_customers", "shop_orders", "customer_inserts", "order_inserts", "query_log"]


def query_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statements, mean and max execution time and total rows over the whole log."""
    return ql.query_stats(ql.distinct_statements(tables.query_log(spark, data_dir)))


def query_stats_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole-log statistics as printable lines."""
    return ql.stats_lines(query_stats(spark, data_dir))


def query_stats_by_session(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same statistics per connector session."""
    return ql.query_stats_by(ql.distinct_statements(tables.query_log(spark, data_dir)), "session_id")


def query_stats_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same statistics per source a statement actually ran on."""
    statements = ql.distinct_statements(tables.query_log(spark, data_dir))
    return ql.query_stats_by(statements, ql.actual_source(F.col("database")).alias("source"))


def slow_statement_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which kinds of statement take the time on each source, their values aside."""
    return ql.statement_costs(ql.distinct_statements(tables.query_log(spark, data_dir)))


def restore_tables(spark: SparkSession, data_dir: str, output_path: str) -> DataFrame:
    """Bring back the customers and orders tables as they were when last dropped, from the logged INSERTs.

    Writes ``customers`` and ``orders`` below ``output_path``, each parted by source, and returns every row
    that an INSERT wrote, restored or not.
    """
    inserted_rows(tables.query_log(spark, data_dir)).write.parquet(f"{output_path}/inserted")
    rows = spark.read.parquet(f"{output_path}/inserted")
    for table in ("customers", "orders"):
        last_dropped(rows, table).write.partitionBy("source").parquet(f"{output_path}/{table}")
    return rows


def restore_from_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """All rows that logged INSERTs wrote; the dropped tables are restored in a fresh run folder."""
    return restore_tables(spark, data_dir, run_folder(spark, "restored-tables"))


def clean_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log without shipped-twice rows, with each statement's actual source."""
    return ql.clean_log(tables.query_log(spark, data_dir))


def write_clean_log(spark: SparkSession, data_dir: str, output_path: str) -> DataFrame:
    """Write the cleaned log as a Parquet table at ``output_path`` and return it read back."""
    clean_log(spark, data_dir).write.mode("overwrite").parquet(output_path)
    return spark.read.parquet(output_path)


def query_log_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned log written as a table in a fresh run folder, read back."""
    return write_clean_log(spark, data_dir, run_folder(spark, "query-log-clean") + "/query_log_clean")


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per stored table (repeated rows included) and whether the table is empty."""
    counts = [
        tables.read_table(spark, data_dir, name).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        for name in STORED_TABLES
    ]
    return reduce(DataFrame.unionByName, counts).withColumn("is_empty", F.col("row_count") == 0)


_DISTINCT = "(SELECT DISTINCT session_id, timestamp, database, query, execution_time, rows_returned FROM query_log)"

QUERY_STATS_SQL = f"""
SELECT COUNT(*) AS total_queries, AVG(execution_time) AS avg_execution_time,
       MAX(execution_time) AS max_execution_time,
       CAST(COALESCE(SUM(rows_returned), 0) AS BIGINT) AS total_rows_returned
FROM {_DISTINCT} d
"""

QUERY_STATS_BY_SESSION_SQL = f"""
SELECT session_id, COUNT(*) AS total_queries, AVG(execution_time) AS avg_execution_time,
       MAX(execution_time) AS max_execution_time, CAST(SUM(rows_returned) AS BIGINT) AS total_rows_returned
FROM {_DISTINCT} d GROUP BY session_id
"""

QUERY_STATS_BY_SOURCE_SQL = f"""
SELECT CASE WHEN database = 'postgres' THEN 'postgres' ELSE 'sqlite' END AS source,
       COUNT(*) AS total_queries, AVG(execution_time) AS avg_execution_time,
       MAX(execution_time) AS max_execution_time, CAST(SUM(rows_returned) AS BIGINT) AS total_rows_returned
FROM {_DISTINCT} d GROUP BY 1
"""

QUERY_LOG_CLEAN_SQL = f"""
SELECT session_id, timestamp, database,
       CASE WHEN database = 'postgres' THEN 'postgres' ELSE 'sqlite' END AS source,
       query, execution_time, rows_returned
FROM {_DISTINCT} d
"""

TABLE_ROW_COUNTS_SQL = """
SELECT table_name, row_count, row_count = 0 AS is_empty FROM (
    SELECT 'crm_customers' AS table_name, COUNT(*) AS row_count FROM crm_customers
    UNION ALL SELECT 'shop_orders', COUNT(*) FROM shop_orders
    UNION ALL SELECT 'customer_inserts', COUNT(*) FROM customer_inserts
    UNION ALL SELECT 'order_inserts', COUNT(*) FROM order_inserts
    UNION ALL SELECT 'query_log', COUNT(*) FROM query_log)
"""
