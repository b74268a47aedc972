"""Customer value measures on top of the profile: tenure, daily value, spend segment, spend
relative to the top spender and the engagement score.

The profile-wide maximum spend is a scalar subquery: Spark runs it as its own small job (a
partial max per partition, then one value) and inlines the result, so no window puts every
customer into one task and nothing is cross-joined.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.dates import timestamp_literal, whole_days_between
from ledgerlens.functions.numeric import as_double, ratio

DEFAULT_AS_OF = "2025-01-01 00:00:00"

HIGH_VALUE = "High Value"
MEDIUM_VALUE = "Medium Value"
LOW_VALUE = "Low Value"

# Segment labels with their descriptions and display order, highest tier first.
SEGMENT_TIERS = [
    (HIGH_VALUE, "Spent $300 or more", 1),
    (MEDIUM_VALUE, "Spent $200-$299", 2),
    (LOW_VALUE, "Spent less than $200", 3),
]

DEFAULT_HIGH = 300
DEFAULT_MEDIUM = 200
DEFAULT_COUPON_THRESHOLD = 90.0

# Engagement score weights: order count, spend relative to the maximum, completed share.
ORDER_COUNT_WEIGHT = 0.3
RELATIVE_SPEND_WEIGHT = 0.4
COMPLETED_SHARE_WEIGHT = 0.3


def with_tenure(profile: DataFrame, as_of: str | dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Add days_since_registration: whole days from registration_date to ``as_of``, floored."""
    return profile.withColumn(
        "days_since_registration",
        whole_days_between(F.col("registration_date"), timestamp_literal(as_of)),
    )


def with_daily_value(profile: DataFrame) -> DataFrame:
    """Add daily_value = total_spent / days_since_registration (null for day 0 or null days)."""
    return profile.withColumn(
        "daily_value", ratio(F.col("total_spent"), F.col("days_since_registration"))
    )


def segment_of(total_spent: Column, high=DEFAULT_HIGH, medium=DEFAULT_MEDIUM) -> Column:
    """Spend segment, comparing the exact decimal spend with inclusive lower bounds.

    Null spend is 'Low Value'.
    """
    return (
        F.when(total_spent >= F.lit(Decimal(str(high))), F.lit(HIGH_VALUE))
        .when(total_spent >= F.lit(Decimal(str(medium))), F.lit(MEDIUM_VALUE))
        .otherwise(F.lit(LOW_VALUE))
    )


def with_segment(profile: DataFrame, high=DEFAULT_HIGH, medium=DEFAULT_MEDIUM) -> DataFrame:
    return profile.withColumn("segment", segment_of(F.col("total_spent"), high, medium))


def max_spend(profile: DataFrame) -> Column:
    """The largest total_spent of the profile, as a scalar subquery.

    The subquery plans the profile again, so pass a materialised profile (checkpointed or read
    from a table) when the profile comes from the orders: the orders are then read once.
    """
    return profile.select(F.max("total_spent")).scalar()


def with_spend_ratio(profile: DataFrame) -> DataFrame:
    """Add max_total_spent (profile-wide) and spend_ratio = total_spent / max_total_spent."""
    return profile.withColumn("max_total_spent", max_spend(profile)).withColumn(
        "spend_ratio", ratio(F.col("total_spent"), F.col("max_total_spent"))
    )


def engagement_score(order_count: Column, total_spent: Column, max_total: Column, completed: Column) -> Column:
    """(order_count*0.3 + total_spent/max_total*0.4 + completed/order_count*0.3) * 100 in doubles,
    in that order of operations. No cap; null when spend is null or the maximum is 0 or null."""
    return (
        as_double(order_count) * ORDER_COUNT_WEIGHT
        + ratio(total_spent, max_total) * RELATIVE_SPEND_WEIGHT
        + ratio(completed, order_count) * COMPLETED_SHARE_WEIGHT
    ) * 100.0


def with_engagement(profile: DataFrame) -> DataFrame:
    return profile.withColumn(
        "engagement_score",
        engagement_score(
            F.col("order_count"),
            F.col("total_spent"),
            max_spend(profile),
            F.col("completed_orders"),
        ),
    )


def coupon_candidates(scored: DataFrame, threshold: float = DEFAULT_COUPON_THRESHOLD) -> DataFrame:
    """Customers whose engagement score is strictly above ``threshold`` (null never passes)."""
    return scored.where(F.col("engagement_score") > F.lit(float(threshold)))
