"""Edge cases on small rows built here: floors, fills, bounds, nulls and formatting."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerlens import schemas
from ledgerlens.operators import purchases, segments, valuation
from ledgerlens.operators.correlation import correlation_matrix
from ledgerlens.operators.joins import join_sources
from ledgerlens.operators.query_log import query_stats, stats_lines
from ledgerlens.operators.ranking import with_global_position

T = dt.datetime


def orders_df(spark, rows):
    return spark.createDataFrame(rows, schemas.ORDERS)


def customers_df(spark, rows):
    return spark.createDataFrame(rows, schemas.CUSTOMERS)


def test_tenure_floors_elapsed_time(spark):
    profile = spark.createDataFrame(
        [(1, T(2024, 12, 31, 1, 0)), (2, T(2025, 1, 1, 1, 0)), (3, None), (4, T(2024, 12, 1, 0, 0))],
        "customer_id long, registration_date timestamp_ntz",
    )
    got = dict(valuation.with_tenure(profile, "2025-01-01 00:00:00").select("customer_id", "days_since_registration").collect())
    assert got == {1: 0, 2: -1, 3: None, 4: 31}


def test_daily_value_is_null_on_day_zero(spark):
    profile = spark.createDataFrame(
        [(1, Decimal("10.00"), 0), (2, Decimal("10.00"), -2), (3, None, 5), (4, Decimal("9.00"), 3)],
        "customer_id long, total_spent decimal(28,2), days_since_registration long",
    )
    got = dict(valuation.with_daily_value(profile).select("customer_id", "daily_value").collect())
    assert got == {1: None, 2: -5.0, 3: None, 4: 3.0}


def test_segment_bounds_compare_exact_decimals(spark):
    df = spark.createDataFrame(
        [(1, Decimal("199.99")), (2, Decimal("200.00")), (3, Decimal("299.99")), (4, Decimal("300.00")), (5, None)],
        "customer_id long, total_spent decimal(28,2)",
    )
    got = dict(valuation.with_segment(df).select("customer_id", "segment").collect())
    assert got == {1: "Low Value", 2: "Medium Value", 3: "Medium Value", 4: "High Value", 5: "Low Value"}


def test_profile_drops_orphans_and_customers_without_orders(spark):
    orders = orders_df(spark, [
        (1, 1, Decimal("10.00"), T(2024, 1, 1), "completed"),
        (2, 1, None, T(2024, 1, 2), "Completed"),
        (3, None, Decimal("999.00"), T(2024, 1, 3), "pending"),
        (4, 77, Decimal("5000.00"), None, "pending"),
    ])
    customers = customers_df(spark, [(1, "A", "a@x", T(2023, 1, 1)), (2, "B", "b@x", None)])
    profile = purchases.customer_profile(orders, customers).collect()
    assert len(profile) == 1
    row = profile[0]
    assert (row.customer_id, row.order_count, row.total_spent, row.avg_order_value) == (1, 2, Decimal("10.00"), 10.0)
    assert (row.completed_orders, row.pending_orders) == (1, 0)
    scored = valuation.with_engagement(purchases.customer_profile(orders, customers)).collect()[0]
    # 2 orders, spend equal to the (profile-only) maximum, half completed: (0.6 + 0.4 + 0.15) * 100
    assert scored.engagement_score == pytest.approx(115.0)
    reasons = dict(purchases.orphan_orders(orders, customers).select("id", "reason").collect())
    assert reasons == {3: "null_customer", 4: "unknown_customer"}


def test_engagement_is_null_when_max_spend_is_zero(spark):
    profile = spark.createDataFrame(
        [(1, 2, Decimal("0.00"), 0), (2, 1, Decimal("0.00"), 1)],
        "customer_id long, order_count long, total_spent decimal(28,2), completed_orders long",
    )
    scored = valuation.with_engagement(profile)
    assert [r.engagement_score for r in scored.collect()] == [None, None]
    assert valuation.coupon_candidates(scored).count() == 0


def test_engagement_score_ninety_is_not_eligible(spark):
    profile = spark.createDataFrame(
        [(1, 2, Decimal("75.00"), 0), (2, 1, Decimal("100.00"), 1)],
        "customer_id long, order_count long, total_spent decimal(28,2), completed_orders long",
    )
    scored = dict(valuation.with_engagement(profile).select("customer_id", "engagement_score").collect())
    assert scored[1] == pytest.approx(90.0)
    assert [r.customer_id for r in valuation.coupon_candidates(valuation.with_engagement(profile)).collect()] == [2]


def test_correlation_handles_constants_and_pairwise_nulls(spark):
    df = spark.createDataFrame(
        [(1.0, 1.0, 3.0), (2.0, 5.0, 3.0), (None, 9.0, 3.0), (7.0, None, 3.0), (4.0, 6.0, 3.0)],
        "a double, b double, c double",
    )
    got = {(r.metric_x, r.metric_y): r.corr for r in correlation_matrix(df, ["a", "b", "c"]).collect()}
    assert len(got) == 9
    assert got[("a", "b")] == pytest.approx(0.866025, abs=1e-6)
    assert got[("a", "b")] == got[("b", "a")]
    assert got[("c", "c")] is None and got[("a", "c")] is None
    assert got[("a", "a")] == 1.0


def test_null_keys_match_unless_disabled(spark):
    left = spark.createDataFrame([(1, "l1"), (None, "ln")], "k long, lv string")
    right = spark.createDataFrame([(1, "r1"), (None, "rn")], "k long, rv string")
    assert join_sources(left, right, "k").count() == 2
    assert join_sources(left, right, "k", match_nulls=False).count() == 1
    full = join_sources(left, right, "k", "outer", match_nulls=False)
    assert sorted((r.k is None, r.lv or "", r.rv or "") for r in full.collect()) == [
        (False, "l1", "r1"), (True, "", "rn"), (True, "ln", "")]


def test_shared_columns_get_source_suffixes(spark):
    left = spark.createDataFrame([(10, 1, 5.0)], "id long, customer_id long, amount double")
    right = spark.createDataFrame([(1, 1, "n")], "id long, customer_id long, name string")
    out = join_sources(left, right, "customer_id")
    assert out.columns == ["customer_id", "id_pg", "amount", "id_sqlite", "name"]
    with pytest.raises(ValueError):
        join_sources(left, right, "customer_id", "sideways")


def test_empty_log_statistics(spark):
    empty = spark.createDataFrame([], schemas.QUERY_LOG)
    row = query_stats(empty).collect()[0]
    assert tuple(row) == (0, None, None, 0)
    lines = [r.line for r in stats_lines(query_stats(empty)).orderBy("line_no").collect()]
    assert lines == ["Statements: 0", "Mean time: n/a",
                     "Longest time: n/a", "Rows fetched: 0"]


def test_statistics_lines(spark):
    # Made-up log rows for the test.
    log = spark.createDataFrame(
        [(1, T(2024, 1, 1), "postgres", "SELECT 1", 0.0125, 3), (1, T(2024, 1, 1), "postgres", "SELECT 1", 0.0125, 3),
         (2, T(2024, 1, 2), "sqlite", "SELECT 2", 1.5, 7)],
        schemas.QUERY_LOG,
    )
    stats = query_stats(log.distinct())
    lines = [r.line for r in stats_lines(stats).orderBy("line_no").collect()]
    assert lines == ["Statements: 2", "Mean time: 0.756 seconds",
                     "Longest time: 1.500 seconds", "Rows fetched: 10"]


def test_global_position_is_a_total_order(spark):
    df = spark.range(0, 5000).select(
        F.col("id").alias("customer_id"), (F.col("id") % 7).cast("double").alias("v")
    ).union(spark.createDataFrame([(99999, None)], "customer_id long, v double"))
    ranked = with_global_position(df, [F.col("v").desc_nulls_first(), F.col("customer_id").asc()])
    rows = ranked.orderBy("position").collect()
    assert [r.position for r in rows] == list(range(1, 5002))
    assert rows[0].customer_id == 99999
    expected = sorted(((r.v, r.customer_id) for r in rows if r.v is not None), key=lambda t: (-t[0], t[1]))
    assert [(r.v, r.customer_id) for r in rows[1:]] == expected


def test_segment_tables_and_lines(spark):
    segmented = spark.createDataFrame(
        [(1, Decimal("1234.50"), 3, "High Value"), (2, Decimal("300.00"), 1, "High Value"),
         (3, Decimal("10.00"), 1, "Low Value"), (4, None, 2, "Low Value")],
        "customer_id long, total_spent decimal(28,2), order_count long, segment string",
    )
    stats = {r.segment: r for r in segments.segment_stats(segmented).collect()}
    assert stats["High Value"].total_spent_mean == 767.25 and stats["High Value"].tier_rank == 1
    assert stats["Low Value"].total_spent_sum == 10.0 and stats["Low Value"].order_count_mean == 1.5
    dist = segments.segment_distribution(segmented).orderBy("position").collect()
    assert [(r.segment, r.share_pct, r.position) for r in dist] == [("High Value", 50.0, 1), ("Low Value", 50.0, 2)]
    lines = segments.segment_summary_lines(segments.segment_stats(segmented)).orderBy("tier_rank", "line_no").collect()
    assert [r.line for r in lines[:6]] == [
        "High Value (Spent $300 or more):",
        "- Customer count: 2",
        "- Total revenue: $1,534.50",
        "- Average spent: $767.25",
        "- Spend range: $300.00 - $1,234.50",
        "- Average orders: 2.0",
    ]


def test_summary_lines_of_a_segment_without_spend(spark):
    segmented = spark.createDataFrame(
        [(1, None, 2, "Low Value")], "customer_id long, total_spent decimal(28,2), order_count long, segment string"
    )
    lines = [r.line for r in segments.segment_summary_lines(segments.segment_stats(segmented)).orderBy("line_no").collect()]
    assert lines[2:5] == ["- Total revenue: $0.00", "- Average spent: $nan", "- Spend range: $nan - $nan"]
