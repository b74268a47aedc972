"""Customers followed by the month of their first order.

Orders first shrink to one row per customer and month, so a customer with very many orders is a few rows.
A window over those rows carries each customer's first month along the later ones; the orders are read
once and never joined to themselves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.dates import month_start
from ledgerlens.schemas import MONEY_TOTAL


def customer_months(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """``customer_id, month, revenue`` for every month in which a known customer ordered. Orders without a
    date are left out; revenue is null if all amounts of the month are."""
    months = (
        orders.where(F.col("order_date").isNotNull())
        .groupBy("customer_id", month_start(F.col("order_date")).alias("month"))
        .agg(F.sum("amount").alias("revenue"))
    )
    return months.join(customers.select(F.col("id").alias("customer_id")), "customer_id", "left_semi")


def month_number(month: Column) -> Column:
    return F.year(month) * 12 + F.month(month)


def retention(months: DataFrame) -> DataFrame:
    """Per first month and later month: the cohort's size, how many of it ordered, and their revenue."""
    first = F.min("month").over(Window.partitionBy("customer_id"))
    active = (
        months.withColumn("cohort", first)
        .groupBy("cohort", "month")
        .agg(F.count(F.lit(1)).alias("active_customers"), F.sum("revenue").cast(MONEY_TOTAL).alias("revenue"))
    )
    # One row a pair of calendar months. All customers of a cohort are active in its own month.
    own = F.max(F.when(F.col("month") == F.col("cohort"), F.col("active_customers")))
    size = own.over(Window.partitionBy("cohort"))
    return active.withColumn("cohort_customers", size).select(
        "cohort",
        "month",
        (month_number(F.col("month")) - month_number(F.col("cohort"))).cast("int").alias("months_since"),
        "cohort_customers",
        "active_customers",
        (F.lit(100.0) * F.col("active_customers") / F.col("cohort_customers")).alias("retention_pct"),
        "revenue",
    )
