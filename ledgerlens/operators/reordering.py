"""How likely each customer is to order again soon.

The chance follows from how often a customer has ordered and how long ago the last order lies. It is learned one
period earlier: what customers looked like then, and who ordered in the period since. Orders shrink to one
row per customer first, and training rows to one per rounded pair of the two measures, so the regression
sees a table of bounded size at any scale.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.dates import timestamp_literal

PERIOD_DAYS = 90
# Steps in which the measures, both logarithms, are told apart.
STEP = 0.05
MEASURES = ["frequency", "recency"]
EVEN_CHANCE = 0.5


def customer_history(orders: DataFrame, customers: DataFrame, cutoff: dt.datetime) -> DataFrame:
    """Per known customer with an order before ``cutoff``: orders and last order before it and before the
    period that ends there, and whether they ordered in that period and in the next one."""
    period = dt.timedelta(days=PERIOD_DAYS)
    start, end, next_end = (timestamp_literal(time) for time in (cutoff - period, cutoff, cutoff + period))
    date = F.col("order_date")
    return (
        orders.where(date.isNotNull() & (date < next_end))
        .groupBy("customer_id")
        .agg(
            F.min(date).alias("first_order"),
            F.count_if(date < end).alias("past_orders"),
            F.max(F.when(date < end, date)).alias("last_order"),
            F.count_if(date < start).alias("earlier_orders"),
            F.max(F.when(date < start, date)).alias("earlier_last_order"),
            F.max((date >= start) & (date < end)).alias("ordered_in_period"),
            F.max(date >= end).alias("ordered_again"),
        )
        .where("past_orders > 0")
        .join(customers.select(F.col("id").alias("customer_id")).distinct(), "customer_id", "left_semi")
    )


def _measures(count: str, last: str, first_order: dt.datetime, at: dt.datetime) -> list[Column]:
    """Orders a period since the first of all orders, and days since the customer's last, as rounded logarithms."""
    periods = max((at - first_order).total_seconds() / 86400 / PERIOD_DAYS, 1.0)
    days = F.timestamp_diff("DAY", F.col(last), timestamp_literal(at))
    values = [F.log(F.col(count) / F.lit(periods)), F.log1p(days.cast("double"))]
    return [(F.round(value / STEP) * STEP).alias(name) for name, value in zip(MEASURES, values)]


def reorder_chance(history: DataFrame, cutoff: dt.datetime) -> Column:
    """The chance, as an expression over ``history``, of an order in the period from ``cutoff``.

    ``history`` is read twice, so it should be stored. Without customers from before the last period there
    is nothing to learn from, and everyone gets an even chance.
    """
    first_order = history.agg(F.min("first_order")).first()[0]
    if first_order is None:
        return F.lit(EVEN_CHANCE)
    start = cutoff - dt.timedelta(days=PERIOD_DAYS)
    earlier = history.where("earlier_orders > 0").select(
        *_measures("earlier_orders", "earlier_last_order", first_order, start), F.col("ordered_in_period").cast("double").alias("label")
    )
    # One partition in a fixed order: sums of doubles come out the same in every run.
    cells = earlier.groupBy(*MEASURES, "label").agg(F.count(F.lit(1)).cast("double").alias("weight"))
    cells = cells.coalesce(1).sortWithinPartitions(*MEASURES, "label").checkpoint()
    if cells.isEmpty():
        return F.lit(EVEN_CHANCE)
    vectors = VectorAssembler(inputCols=MEASURES, outputCol="features").transform(cells)
    model = LogisticRegression(weightCol="weight", regParam=1e-4).fit(vectors)
    now = _measures("past_orders", "last_order", first_order, cutoff)
    score = sum((F.lit(float(weight)) * value for weight, value in zip(model.coefficients, now)), F.lit(float(model.intercept)))
    return 1 / (1 + F.exp(-score))
