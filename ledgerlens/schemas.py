"""Declared schemas of the stored tables.

Money is DECIMAL(18,2) so cents stay exact; timestamps carry no time zone.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
# SUM over DECIMAL(18,2) widens by ten digits; per-group totals are reported at this type.
MONEY_TOTAL = T.DecimalType(28, 2)
# A sum of per-group totals widens once more.
MONEY_GRAND_TOTAL = T.DecimalType(38, 2)

CUSTOMERS = T.StructType(
    [
        T.StructField("id", T.LongType(), False),
        T.StructField("name", T.StringType(), True),
        T.StructField("email", T.StringType(), True),
        T.StructField("created_at", T.TimestampNTZType(), True),
    ]
)

ORDERS = T.StructType(
    [
        T.StructField("id", T.LongType(), False),
        T.StructField("customer_id", T.LongType(), True),
        T.StructField("amount", MONEY, True),
        T.StructField("order_date", T.TimestampNTZType(), True),
        T.StructField("status", T.StringType(), True),
    ]
)

# Raw INSERT batches: one row per VALUES tuple, values still as the statement wrote them.
CUSTOMER_INSERTS = T.StructType(
    [
        T.StructField("batch_id", T.LongType(), False),
        T.StructField("line_no", T.IntegerType(), False),
        T.StructField("sent_at", T.TimestampNTZType(), False),
        T.StructField("given", T.ArrayType(T.StringType()), False),
        T.StructField("id", T.LongType(), True),
        T.StructField("name", T.StringType(), True),
        T.StructField("email", T.StringType(), True),
        T.StructField("created_at", T.StringType(), True),
    ]
)

ORDER_INSERTS = T.StructType(
    [
        T.StructField("batch_id", T.LongType(), False),
        T.StructField("line_no", T.IntegerType(), False),
        T.StructField("sent_at", T.TimestampNTZType(), False),
        T.StructField("given", T.ArrayType(T.StringType()), False),
        T.StructField("id", T.LongType(), True),
        T.StructField("customer_id", T.LongType(), True),
        T.StructField("amount", T.StringType(), True),
        T.StructField("order_date", T.StringType(), True),
        T.StructField("status", T.StringType(), True),
    ]
)

QUERY_LOG = T.StructType(
    [
        T.StructField("session_id", T.LongType(), False),
        T.StructField("timestamp", T.TimestampNTZType(), False),
        T.StructField("database", T.StringType(), True),
        T.StructField("query", T.StringType(), False),
        T.StructField("execution_time", T.DoubleType(), False),
        T.StructField("rows_returned", T.LongType(), False),
    ]
)

# Stored table name -> declared schema.
TABLES = {
    "crm_customers": CUSTOMERS,
    "shop_orders": ORDERS,
    "customer_inserts": CUSTOMER_INSERTS,
    "order_inserts": ORDER_INSERTS,
    "query_log": QUERY_LOG,
}
