"""Cross-source joins of orders (relational server) and customers (database file)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators.joins import join_sources
from ledgerlens.operators.purchases import order_summary
from ledgerlens.sources import tables


def _contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.customers(spark, data_dir).select(F.col("id").alias("customer_id"), "name", "email")


def join_inner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each order with its customer's name and email, on the customer key."""
    orders = tables.orders(spark, data_dir).select("customer_id", F.col("id").alias("order_id"), "amount")
    return join_sources(orders, _contacts(spark, data_dir), "customer_id", "inner", match_nulls=False)


JOIN_INNER_SQL = """
SELECT o.customer_id, o.id AS order_id, o.amount, c.name, c.email
FROM shop_orders o JOIN crm_customers c ON o.customer_id = c.id
"""


def join_on_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders joined to customers on order id = customer id (pairs unrelated rows on purpose)."""
    orders = tables.orders(spark, data_dir)
    customers = tables.customers(spark, data_dir)
    return join_sources(orders, customers, "id", "inner")


JOIN_ON_ID_SQL = """
SELECT o.id, o.customer_id, o.amount, o.order_date, o.status, c.name, c.email, c.created_at
FROM shop_orders o JOIN crm_customers c ON o.id = c.id
"""


def _summary_join(spark: SparkSession, data_dir: str, how: str) -> DataFrame:
    return join_sources(order_summary(tables.orders(spark, data_dir)), _contacts(spark, data_dir), "customer_id", how)


def join_left(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-customer order summary left-joined to contacts."""
    return _summary_join(spark, data_dir, "left")


def join_right(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-customer order summary right-joined to contacts (customers without orders kept)."""
    return _summary_join(spark, data_dir, "right")


def join_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-customer order summary full-outer-joined to contacts."""
    return _summary_join(spark, data_dir, "outer")


_SUMMARY_CTE = """WITH s AS (
    SELECT customer_id, COUNT(*) AS order_count, SUM(amount) AS total_spent,
           CAST(SUM(amount) AS DOUBLE) / NULLIF(COUNT(amount), 0) AS avg_order_value
    FROM shop_orders GROUP BY customer_id),
c AS (SELECT id AS customer_id, name, email FROM crm_customers)
"""

JOIN_LEFT_SQL = _SUMMARY_CTE + """
SELECT s.customer_id, s.order_count, s.total_spent, s.avg_order_value, c.name, c.email
FROM s LEFT JOIN c ON s.customer_id IS NOT DISTINCT FROM c.customer_id
"""

JOIN_RIGHT_SQL = _SUMMARY_CTE + """
SELECT c.customer_id, s.order_count, s.total_spent, s.avg_order_value, c.name, c.email
FROM s RIGHT JOIN c ON s.customer_id IS NOT DISTINCT FROM c.customer_id
"""

JOIN_FULL_SQL = _SUMMARY_CTE + """
SELECT COALESCE(s.customer_id, c.customer_id) AS customer_id, s.order_count, s.total_spent,
       s.avg_order_value, c.name, c.email
FROM s FULL JOIN c ON s.customer_id IS NOT DISTINCT FROM c.customer_id
"""


def join_cross(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every pair of stored order status and customer registration year.

    Both sides are reduced to their distinct values before the product, so the product has
    exactly (statuses x years) rows.
    """
    statuses = tables.orders(spark, data_dir).select("status").distinct()
    years = (
        tables.customers(spark, data_dir)
        .select(F.year("created_at").cast("int").alias("registration_year"))
        .distinct()
    )
    return join_sources(statuses, years, how="cross")


JOIN_CROSS_SQL = """
SELECT s.status, y.registration_year
FROM (SELECT DISTINCT status FROM shop_orders) s,
     (SELECT DISTINCT CAST(year(created_at) AS INTEGER) AS registration_year FROM crm_customers) y
"""


def join_suffixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders joined to customers on customer_id where both keep ``id``: id_pg and id_sqlite."""
    orders = tables.orders(spark, data_dir).select("id", "customer_id", "amount")
    customers = tables.customers(spark, data_dir).select("id", F.col("id").alias("customer_id"), "name")
    return join_sources(orders, customers, "customer_id", "inner")


JOIN_SUFFIXES_SQL = """
SELECT o.customer_id, o.id AS id_pg, o.amount, c.id AS id_sqlite, c.name
FROM shop_orders o JOIN crm_customers c ON o.customer_id = c.id
"""


def join_null_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders per day beside registrations per day; the null day matches the null day."""
    daily_orders = (
        tables.orders(spark, data_dir).groupBy(F.to_date("order_date").alias("day")).agg(F.count(F.lit(1)).alias("orders"))
    )
    daily_signups = (
        tables.customers(spark, data_dir)
        .groupBy(F.to_date("created_at").alias("day"))
        .agg(F.count(F.lit(1)).alias("registrations"))
    )
    return join_sources(daily_orders, daily_signups, "day", "inner", match_nulls=True)


JOIN_NULL_KEYS_SQL = """
SELECT o.day, o.orders, c.registrations
FROM (SELECT CAST(order_date AS DATE) AS day, COUNT(*) AS orders FROM shop_orders GROUP BY 1) o
JOIN (SELECT CAST(created_at AS DATE) AS day, COUNT(*) AS registrations FROM crm_customers GROUP BY 1) c
  ON o.day IS NOT DISTINCT FROM c.day
"""


def first_day_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders placed on the customer's registration day, joined on (customer, day)."""
    orders = tables.orders(spark, data_dir).select(
        F.col("id").alias("order_id"), "customer_id", F.to_date("order_date").alias("day"), "amount"
    )
    customers = tables.customers(spark, data_dir).select(
        F.col("id").alias("customer_id"), F.to_date("created_at").alias("day"), "name"
    )
    joined = join_sources(orders, customers, ["customer_id", "day"], "inner", match_nulls=True)
    return joined.select("order_id", "customer_id", "day", "amount", "name")


FIRST_DAY_ORDERS_SQL = """
SELECT o.id AS order_id, o.customer_id, CAST(o.order_date AS DATE) AS day, o.amount, c.name
FROM shop_orders o JOIN crm_customers c
  ON o.customer_id = c.id AND CAST(o.order_date AS DATE) IS NOT DISTINCT FROM CAST(c.created_at AS DATE)
"""
