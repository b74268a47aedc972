"""Golden results on a three-customer, six-order example worked out by hand."""

import datetime as dt
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlens import schemas
from ledgerlens.operators import purchases, segments, valuation
from ledgerlens.operators.correlation import correlation_matrix
from ledgerlens.operators.joins import join_sources
from ledgerlens.plans.customers import value_profile

T = dt.datetime
AS_OF = "2024-06-01 00:00:00"


@pytest.fixture(scope="module")
def seed(spark):
    # Customers and orders made up for this test.
    customers = [
        (11, "Ada Quill", "ada@quill.example", T(2024, 5, 12, 6)),
        (12, "Tomas Reed", None, T(2024, 4, 22)),
        (13, "Ines Vogt", "ines@vogt.example", T(2024, 5, 31, 12)),
    ]
    orders = [
        (12, 11, Decimal("240.00"), T(2024, 5, 13, 8), "completed"),
        (13, 11, Decimal("60.50"), T(2024, 5, 20, 9), "shipped"),
        (14, 12, Decimal("19.00"), T(2024, 5, 2, 17), "completed"),
        (15, 12, Decimal("21.00"), T(2024, 5, 31, 23, 59), "completed"),
        (16, 12, Decimal("160.00"), T(2024, 4, 23), "pending"),
        (17, 13, Decimal("250.00"), T(2024, 5, 31, 13), "completed"),
    ]
    return spark.createDataFrame(orders, schemas.ORDERS), spark.createDataFrame(customers, schemas.CUSTOMERS)


def test_customer_values(spark, seed):
    profile = purchases.customer_profile(*seed)
    got = {r.customer_id: r for r in value_profile(profile, AS_OF).collect()}
    # Scores: 30 an order, 40 times the share of the top spend, 30 times the completed share.
    expected = {
        11: (2, 300.5, 150.25, 1, 0, 19, 300.5 / 19, "High Value", 60 + 40 + 15),
        12: (3, 200.0, 200 / 3, 2, 1, 40, 5.0, "Medium Value", 90 + 8000 / 300.5 + 20),
        13: (1, 250.0, 250.0, 1, 0, 0, None, "Medium Value", 30 + 10000 / 300.5 + 30),
    }
    assert set(got) == set(expected)
    for customer, e in expected.items():
        r = got[customer]
        assert (r.order_count, r.completed_orders, r.pending_orders, r.days_since_registration, r.segment) == (e[0], *e[3:6], e[7])
        assert [float(r.total_spent), r.avg_order_value, r.engagement_score] == pytest.approx([e[1], e[2], e[8]])
        assert r.daily_value == (None if e[6] is None else pytest.approx(e[6]))
    eligible = valuation.coupon_candidates(valuation.with_engagement(profile), 100)
    assert [r.customer_id for r in eligible.orderBy(F.desc("engagement_score")).collect()] == [12, 11]


def test_segments_and_correlations(spark, seed):
    profile = purchases.customer_profile(*seed)
    segmented = valuation.with_segment(profile)
    stats = {r.segment: r for r in segments.segment_stats(segmented).collect()}
    assert set(stats) == {"High Value", "Medium Value"}
    medium = stats["Medium Value"]
    assert (medium.customer_count, medium.total_spent_sum, medium.total_spent_mean, medium.total_spent_min) == (2, 450, 225, 200)
    assert (medium.total_spent_max, medium.order_count_sum, medium.order_count_mean) == (250, 4, 2)
    shares = {r.segment: r.share_pct for r in segments.segment_distribution(segmented).collect()}
    assert shares == pytest.approx({"High Value": 100 / 3, "Medium Value": 200 / 3}, abs=0.01)
    metrics = {
        "order_count": [2, 3, 1],
        "total_spent": [300.5, 200, 250],
        "avg_order_value": [150.25, 200 / 3, 250],
        "completed_orders": [1, 2, 1],
        "days_since_registration": [19, 40, 0],
    }
    expected = np.corrcoef(list(metrics.values()))
    for r in correlation_matrix(valuation.with_tenure(profile, AS_OF)).collect():
        x, y = list(metrics).index(r.metric_x), list(metrics).index(r.metric_y)
        assert r.corr == pytest.approx(expected[x, y], abs=1e-9)


def test_join_on_order_id_pairs_unrelated_rows(spark, seed):
    orders, customers = seed
    assert {r.id for r in join_sources(orders, customers, "id").collect()} == {12, 13}
    assert join_sources(orders, customers.withColumnRenamed("id", "customer_id"), "customer_id").count() == 6
