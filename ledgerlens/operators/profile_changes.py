"""What new customers and orders would change about the customer profile.

The profiles with and without the new rows come from one aggregate: every order counts towards the later
profile, stored ones towards the earlier one too. The stored orders are read once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.purchases import COMPLETED
from ledgerlens.operators.valuation import DEFAULT_COUPON_THRESHOLD, engagement_score, segment_of
from ledgerlens.session import require_checkpoint_dir

GAINED, LOST = "gained", "lost"


def _marked(stored: DataFrame, new: DataFrame, *columns: str) -> DataFrame:
    return stored.select(*columns, F.lit(True).alias("stored")).unionByName(new.select(*columns, F.lit(False).alias("stored")))


def profile_changes(customers: DataFrame, orders: DataFrame, new_customers: DataFrame, new_orders: DataFrame) -> DataFrame:
    """One row per customer whose spend segment or coupon differs once the new rows are in.

    A customer missing from the earlier profile has null values there, and the later one gives them a segment.
    Coupons can also be lost without new orders, because scores depend on the largest spend of all.
    """
    require_checkpoint_dir(customers.sparkSession)
    stored = F.col("stored")
    completed = F.col("status") == COMPLETED
    totals = (
        _marked(orders, new_orders, "customer_id", "amount", "status")
        .groupBy("customer_id")
        .agg(
            F.count_if(stored).alias("orders_before"),
            F.sum(F.when(stored, F.col("amount"))).alias("spent_before"),
            F.count_if(stored & completed).alias("completed_before"),
            F.count(F.lit(1)).alias("orders_after"),
            F.sum("amount").alias("spent_after"),
            F.count_if(completed).alias("completed_after"),
        )
    )
    known = _marked(customers, new_customers, "id").withColumnRenamed("id", "customer_id")
    in_both = stored & (F.col("orders_before") > 0)
    # Stored once: each profile's largest spend is looked up in it as well.
    profiles = (
        totals.join(known, "customer_id")
        .withColumn("was_present", in_both)
        .withColumn("spent_before", F.when(F.col("was_present"), F.col("spent_before")))
        .withColumn("orders_before", F.when(F.col("was_present"), F.col("orders_before")).otherwise(0))
        .checkpoint()
    )

    def has_coupon(when: str) -> Column:
        largest = profiles.select(F.max(f"spent_{when}")).scalar()
        score = engagement_score(F.col(f"orders_{when}"), F.col(f"spent_{when}"), largest, F.col(f"completed_{when}"))
        return F.coalesce(score > DEFAULT_COUPON_THRESHOLD, F.lit(False))

    compared = profiles.select(
        "customer_id",
        F.when(F.col("was_present"), segment_of(F.col("spent_before"))).alias("segment_before"),
        segment_of(F.col("spent_after")).alias("segment_after"),
        "spent_before",
        "spent_after",
        (F.col("orders_after") - F.col("orders_before")).alias("new_orders"),
        has_coupon("before").alias("had"),
        has_coupon("after").alias("has"),
    )
    change = F.when(F.col("has") & ~F.col("had"), GAINED).when(F.col("had") & ~F.col("has"), LOST)
    return (
        compared.withColumn("coupon_change", change)
        .where(~F.col("segment_before").eqNullSafe(F.col("segment_after")) | F.col("coupon_change").isNotNull())
        .drop("had", "has")
    )
