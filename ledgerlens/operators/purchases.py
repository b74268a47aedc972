"""Per-customer purchase metrics and the customer profile.

The profile is aggregated before it is joined: orders collapse to one row per customer_id with a
map-side partial aggregate, so a customer holding a large share of all orders (a guest-checkout
account) costs one partial row per map task rather than one task full of its orders. Only then is
the result joined to the customers, one row per key on each side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.numeric import ratio
from ledgerlens.operators.ranking import with_global_position

COMPLETED = "completed"
PENDING = "pending"


def customer_contacts(customers: DataFrame) -> DataFrame:
    """Customers under the profile's column names, values unchanged."""
    return customers.select(
        F.col("id").alias("customer_id"),
        "name",
        "email",
        F.col("created_at").alias("registration_date"),
    )


def order_summary(orders: DataFrame) -> DataFrame:
    """Orders, exact spend and average order value per customer_id (the null id is one group).

    avg_order_value divides the exact decimal sum, as a double, by the number of non-null
    amounts; order_count counts every row.
    """
    return (
        orders.groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("order_count"),
            F.sum("amount").alias("total_spent"),
            F.count("amount").alias("_amounts"),
        )
        .select(
            "customer_id",
            "order_count",
            "total_spent",
            ratio(F.col("total_spent"), F.col("_amounts")).alias("avg_order_value"),
        )
    )


def ranked_order_summary(orders: DataFrame) -> DataFrame:
    """order_summary numbered by spend, largest first, null spend first, ties by id (null first)."""
    return with_global_position(
        order_summary(orders),
        [F.col("total_spent").desc_nulls_first(), F.col("customer_id").asc_nulls_first()],
    )


def purchase_metrics(
    orders: DataFrame, completed: str = COMPLETED, pending: str = PENDING
) -> DataFrame:
    """order_summary plus counts of orders whose status is exactly ``completed`` / ``pending``.

    Status is compared as stored: 'Completed' and 'completed ' are neither.
    """
    return (
        orders.groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("order_count"),
            F.sum("amount").alias("total_spent"),
            F.count("amount").alias("_amounts"),
            F.count_if(F.col("status") == F.lit(completed)).alias("completed_orders"),
            F.count_if(F.col("status") == F.lit(pending)).alias("pending_orders"),
        )
        .select(
            "customer_id",
            "order_count",
            "total_spent",
            ratio(F.col("total_spent"), F.col("_amounts")).alias("avg_order_value"),
            "completed_orders",
            "pending_orders",
        )
    )


def customer_profile(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Purchase metrics joined to contacts: one row per customer that has at least one order.

    Orders with a null or unknown customer_id and customers without orders drop out (inner join).
    """
    return purchase_metrics(orders).join(customer_contacts(customers), "customer_id", "inner")


def orphan_orders(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Orders the profile drops: customer_id null ('null_customer') or naming no customer
    ('unknown_customer'). An anti join keeps null keys, which match nothing.

    The customer ids are hashed and the orders stream past them. A sort would hold all orders of a
    guest account in one task's memory."""
    known = customers.select(F.col("id").alias("customer_id")).hint("shuffle_hash")
    return orders.join(known, "customer_id", "left_anti").select(
        "id",
        "customer_id",
        "amount",
        "order_date",
        "status",
        F.when(F.col("customer_id").isNull(), F.lit("null_customer"))
        .otherwise(F.lit("unknown_customer"))
        .alias("reason"),
    )
