"""Accounts that share an email address, taken as one person."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.purchases import purchase_metrics
from ledgerlens.operators.valuation import with_segment
from ledgerlens.schemas import MONEY_TOTAL


def account_map(customers: DataFrame) -> DataFrame:
    """``customer_id, person_id, email`` for every account.

    Emails are compared without surrounding spaces and in small letters. A person is known by the smallest
    id of its accounts; an account without an email is a person of its own.
    """
    email = F.nullif(F.lower(F.trim("email")), F.lit(""))
    accounts = customers.select(F.col("id").alias("customer_id"), email.alias("email"))
    # One row an address, however many accounts share it.
    persons = accounts.where(F.col("email").isNotNull()).groupBy("email").agg(F.min("customer_id").alias("person_id"))
    return accounts.join(persons, "email", "left").select(
        "customer_id", F.coalesce("person_id", "customer_id").alias("person_id"), "email"
    )


def person_profile(orders: DataFrame, accounts: DataFrame) -> DataFrame:
    """Purchase metrics and spend segment of every person with an order, from a map of all accounts."""
    bought = accounts.join(purchase_metrics(orders), "customer_id", "left")
    persons = bought.groupBy("person_id").agg(
        F.first("email").alias("email"),
        F.count(F.lit(1)).alias("accounts"),
        F.sum("order_count").alias("order_count"),
        F.sum("total_spent").cast(MONEY_TOTAL).alias("total_spent"),
        F.sum("completed_orders").alias("completed_orders"),
    )
    return with_segment(persons.where(F.col("order_count") > 0))
