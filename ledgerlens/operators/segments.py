"""Spend-segment statistics, distribution and printable summary lines.

Every result here has at most one row per segment (three), so the final ordering windows run on a
handful of rows; the heavy part is the grouped aggregate over the profile, which combines
partially on each partition first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.numeric import as_double, ratio, round_half_even
from ledgerlens.functions.text import money_text
from ledgerlens.operators.ranking import with_small_position
from ledgerlens.operators.valuation import SEGMENT_TIERS


def _tier_lookup(column: str, index: int):
    pairs = []
    for tier in SEGMENT_TIERS:
        pairs += [F.lit(tier[0]), F.lit(tier[index])]
    return F.create_map(*pairs)[F.col(column)]


def segment_stats(segmented: DataFrame) -> DataFrame:
    """Per segment present: description, tier_rank, customer_count, sum/mean/min/max of spend and
    sum/mean of order counts, rounded to 2 places half to even.

    Spend sums are exact decimals until the final cast; means divide the exact sum by the count of
    non-null values. A segment whose spends are all null has a spend sum of 0.
    """
    grouped = segmented.groupBy("segment").agg(
        F.count(F.lit(1)).alias("customer_count"),
        F.sum("total_spent").alias("_spent_sum"),
        F.count("total_spent").alias("_spent_n"),
        F.min("total_spent").alias("_spent_min"),
        F.max("total_spent").alias("_spent_max"),
        F.sum("order_count").alias("order_count_sum"),
        F.count("order_count").alias("_orders_n"),
    )
    return grouped.select(
        "segment",
        _tier_lookup("segment", 1).alias("description"),
        _tier_lookup("segment", 2).cast("int").alias("tier_rank"),
        "customer_count",
        round_half_even(F.coalesce(as_double(F.col("_spent_sum")), F.lit(0.0))).alias("total_spent_sum"),
        round_half_even(ratio(F.col("_spent_sum"), F.col("_spent_n"))).alias("total_spent_mean"),
        round_half_even(F.col("_spent_min")).alias("total_spent_min"),
        round_half_even(F.col("_spent_max")).alias("total_spent_max"),
        F.col("order_count_sum").cast("long").alias("order_count_sum"),
        round_half_even(ratio(F.col("order_count_sum"), F.col("_orders_n"))).alias("order_count_mean"),
    )


def segment_distribution(segmented: DataFrame) -> DataFrame:
    """Customers per segment, percentage share of the profile and position (largest first, ties
    in High, Medium, Low order)."""
    counts = segmented.groupBy("segment").agg(F.count(F.lit(1)).alias("customer_count"))
    everyone = Window.partitionBy()  # at most three rows
    shares = counts.select(
        "segment",
        "customer_count",
        (F.lit(100.0) * as_double(F.col("customer_count")) / as_double(F.sum("customer_count").over(everyone))).alias(
            "share_pct"
        ),
        _tier_lookup("segment", 2).cast("int").alias("_tier"),
    )
    return with_small_position(shares, [F.col("customer_count").desc(), F.col("_tier").asc()]).drop("_tier")


def _dollars(column: str):
    """$1,234.50; a statistic with no value (every spend of the segment null) prints as $nan."""
    return F.concat(F.lit("$"), F.coalesce(money_text(F.col(column), 2), F.lit("nan")))


def segment_summary_lines(stats: DataFrame) -> DataFrame:
    """Six printable lines per segment present, ordered by tier_rank then line_no."""
    lines = F.array(
        F.concat(F.col("segment"), F.lit(" ("), F.col("description"), F.lit("):")),
        F.concat(F.lit("- Customer count: "), F.col("customer_count").cast("string")),
        F.concat(F.lit("- Total revenue: "), _dollars("total_spent_sum")),
        F.concat(F.lit("- Average spent: "), _dollars("total_spent_mean")),
        F.concat(F.lit("- Spend range: "), _dollars("total_spent_min"), F.lit(" - "), _dollars("total_spent_max")),
        F.concat(F.lit("- Average orders: "), money_text(F.col("order_count_mean"), 1)),
    )
    return stats.select("tier_rank", F.posexplode(lines).alias("_pos", "line")).select(
        "tier_rank", (F.col("_pos") + 1).cast("int").alias("line_no"), "line"
    )
