"""Jobs (reruns, side outputs, run stamps), invariants between results, approximate counts
and the shape of the physical plans."""

import tempfile

import pytest
from pyspark.sql import functions as F

from ledgerlens.plans import customers, jobs, joins
from tests.conftest import data_dir


def test_setup_rerun_applies_nothing_twice(spark):
    folder = data_dir("odd")
    work = tempfile.mkdtemp(prefix="ledgerlens-setup-")
    first = sorted(tuple(r) for r in jobs.setup_and_test_job(spark, folder, work).select("id", "customer_id").collect())
    again = sorted(tuple(r) for r in jobs.setup_and_test_job(spark, folder, work).select("id", "customer_id").collect())
    assert first == again and len(first) > 0


def test_verify_writes_listing_log_and_stats(spark):
    folder = data_dir("sf0.001")
    work = tempfile.mkdtemp(prefix="ledgerlens-verify-")
    summary = jobs.verify_data_job(spark, folder, work)
    assert summary.count() == customers.customer_order_summary(spark, folder).count()
    log = spark.read.parquet(f"{work}/query_log")
    stats = spark.read.parquet(f"{work}/query_stats").collect()[0]
    assert stats.total_queries == log.count() == 4
    assert spark.read.parquet(f"{work}/order_listing").count() == joins.join_inner(spark, folder).count()


def test_summary_lines_match_python_formatting(spark, duck):
    folder = data_dir("odd")
    stats = duck(folder).execute(customers.SEGMENT_STATS_SQL).fetchdf().sort_values("tier_rank")
    expected = []
    for s in stats.itertuples():
        lines = [
            f"{s.segment} ({s.description}):",
            f"- Customer count: {s.customer_count}",
            f"- Total revenue: ${s.total_spent_sum:,.2f}",
            f"- Average spent: ${s.total_spent_mean:,.2f}",
            f"- Spend range: ${s.total_spent_min:,.2f} - ${s.total_spent_max:,.2f}",
            f"- Average orders: {s.order_count_mean:,.1f}",
        ]
        expected += [(int(s.tier_rank), i + 1, line) for i, line in enumerate(lines)]
    got = [tuple(r) for r in customers.segment_summary_lines(spark, folder).orderBy("tier_rank", "line_no").collect()]
    assert got == expected


def _plan(df, capsys):
    capsys.readouterr()
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize("query", [
    customers.customer_value_profile, customers.coupon_eligibility,
    joins.join_full, customers.metric_correlation,
])
def test_no_python_in_the_plan(spark, capsys, query):
    plan = _plan(query(spark, data_dir("sf0.001")), capsys)
    assert "Python" not in plan and "ArrowEval" not in plan


def test_profile_aggregates_before_joining(spark, capsys):
    plan = _plan(customers.customer_purchase_analysis(spark, data_dir("sf0.001")), capsys)
    assert plan.index("HashAggregate") > plan.index("Join")
