"""A customer holding a third of all orders: results stay exact and AQE splits the hot partition."""

import pytest
from pyspark.sql import functions as F

from ledgerlens.operators import purchases
from ledgerlens.operators.joins import join_sources

SKEW_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture
def skew_conf(spark):
    before = {k: spark.conf.get(k, None) for k in SKEW_CONF}
    for k, v in SKEW_CONF.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


def test_hot_customer(spark, skew_conf, capsys):
    n = 60_000
    # Made-up orders: every third order belongs to customer 1, the rest spread over 2,000 customers.
    orders = spark.range(n).select(
        F.col("id"),
        F.when(F.col("id") % 3 == 0, F.lit(1)).otherwise(F.col("id") % 2000 + 2).alias("customer_id"),
        (F.col("id") % 100).cast("decimal(18,2)").alias("amount"),
        F.lit("completed").alias("status"),
    )
    customers = spark.range(1, 2002).select(F.col("id").alias("customer_id"), F.concat(F.lit("c"), F.col("id")).alias("name"))
    joined = join_sources(orders.select("customer_id", "id", "amount"), customers, "customer_id")
    assert joined.count() == n
    joined.collect()
    capsys.readouterr()
    joined.explain()
    final_plan = capsys.readouterr().out
    assert "isFinalPlan=true" in final_plan and "skew=true" in final_plan
    hot = purchases.purchase_metrics(orders).where(F.col("customer_id") == 1).collect()[0]
    assert hot.order_count == n // 3
    assert hot.total_spent == sum((i % 100) for i in range(0, n, 3))


def test_orphan_orders_are_not_sorted(spark, skew_conf, capsys):
    # Made-up orders: a third belong to guest account 1, one in seven names no stored customer, one has none.
    orders = spark.range(7_000).select(
        "id",
        F.when(F.col("id") % 3 == 0, 1).when(F.col("id") % 7 == 0, 9_999).when(F.col("id") != 1, 2).cast("long").alias("customer_id"),
        F.lit(1).cast("decimal(18,2)").alias("amount"),
        F.lit(None).cast("timestamp_ntz").alias("order_date"),
        F.lit("completed").alias("status"),
    )
    found = purchases.orphan_orders(orders, spark.range(1, 3))
    expected = {(i, "unknown_customer") for i in range(7_000) if i % 3 and i % 7 == 0} | {(1, "null_customer")}
    assert {(row.id, row.reason) for row in found.collect()} == expected
    capsys.readouterr()
    found.explain()
    assert "Sort" not in capsys.readouterr().out
