"""How many customers move between spend segments from month to month.

Only customers who order in a month can move in it. They are counted from one row per customer and month;
those who stay follow from how many a segment held before, so no row is made for a customer's quiet months.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.operators.valuation import segment_of


def segment_movement(months: DataFrame) -> DataFrame:
    """``month, segment_before, segment_after, customers`` from each customer's revenue by month.

    The segment follows all spend up to the month's end and is null before the first order. Months run
    without gaps from the first to the last in ``months``.
    """
    by_month = Window.partitionBy("customer_id").orderBy("month")
    after = months.withColumn("spent", F.sum("revenue").over(by_month.rowsBetween(Window.unboundedPreceding, 0)))
    after = after.withColumn("segment_after", segment_of(F.col("spent")))
    # A few rows a month from here on.
    moved = (
        after.withColumn("segment_before", F.lag("segment_after").over(by_month))
        .groupBy("month", "segment_before", "segment_after")
        .agg(F.count(F.lit(1)).alias("customers"))
        .checkpoint()
    )
    arrived = moved.select("month", F.col("segment_after").alias("segment"), "customers", F.lit(0).alias("ordered"))
    left = moved.where(F.col("segment_before").isNotNull()).select(
        "month", F.col("segment_before").alias("segment"), -F.col("customers"), F.col("customers")
    )
    span = moved.agg(F.min("month").alias("first"), F.max("month").alias("last")).where(F.col("first").isNotNull())
    calendar = span.select(F.explode(F.expr("sequence(first, last, interval 1 month)")).alias("month"))
    segments = arrived.select("segment").distinct()
    change = (
        calendar.crossJoin(segments)
        .join(arrived.union(left), ["month", "segment"], "left")
        .groupBy("month", "segment")
        .agg(F.coalesce(F.sum("customers"), F.lit(0)).alias("change"), F.coalesce(F.sum("ordered"), F.lit(0)).alias("ordered"))
    )
    earlier = Window.partitionBy("segment").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    quiet = F.coalesce(F.sum("change").over(earlier), F.lit(0)) - F.col("ordered")
    stayed = change.select("month", F.col("segment").alias("segment_before"), F.col("segment").alias("segment_after"), quiet.alias("customers"))
    both = moved.unionByName(stayed).groupBy("month", "segment_before", "segment_after").agg(F.sum("customers").alias("customers"))
    return both.where(F.col("customers") > 0)
