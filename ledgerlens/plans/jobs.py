"""The project's jobs: set-up with loads and a smoke test, verification, the analytics report and
the report export. Each writes its side outputs below a work folder it is given (or a fresh run
folder below the shared checkpoint folder) and returns its main result."""

from __future__ import annotations

import datetime as dt
import time

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.text import RUN_STAMP_FORMAT
from ledgerlens.operators import batches, purchases, revenue, segments, valuation
from ledgerlens.operators.correlation import correlation_matrix
from ledgerlens.operators.joins import join_sources
from ledgerlens.operators.ranking import with_global_position
from ledgerlens.plans.customers import value_profile
from ledgerlens.plans.loading import load_into_source
from ledgerlens.plans.sources import connect_to_tables
from ledgerlens.session import run_folder
from ledgerlens.sources import lifecycle, tables
from ledgerlens.sources.connector import DATABASE_FILE, RELATIONAL, Connector

SMOKE_COLUMNS = ["id", "customer_id", "amount", "order_date", "status", "name", "email", "created_at"]


def load_tables(spark: SparkSession, data_dir: str, work_dir: str) -> Connector:
    """Create both tables if absent and load the customer and order batches. The returned connector's
    sources show each table as loaded, so every later statement reads old and new rows alike."""
    conn = connect_to_tables(spark, data_dir, f"{work_dir}/sources")
    for table in lifecycle.TABLES:
        lifecycle.create_if_absent(conn, table)
    for target in (batches.CUSTOMERS, batches.ORDERS):
        load_into_source(spark, data_dir, target, f"{work_dir}/{target.name}", conn)
    return conn


def smoke_join(conn: Connector) -> DataFrame:
    """Orders joined to customers on order id = customer id (deliberately not the customer key; it only
    proves both loaded tables can be read and joined). Fails when the join is empty."""
    orders, customers = stored_orders(conn), stored_customers(conn)
    smoke = join_sources(orders, customers, "id", "inner").select(*SMOKE_COLUMNS)
    checked = conn.track(RELATIONAL, "join test: orders joined to customers on id", smoke)
    if checked.isEmpty():
        raise AssertionError("join test returned no rows")
    return checked


def stored_orders(conn: Connector) -> DataFrame:
    return conn.source(RELATIONAL).session.table("orders")


def stored_customers(conn: Connector) -> DataFrame:
    return conn.source(DATABASE_FILE).session.table("customers")


def setup_and_test_job(spark: SparkSession, data_dir: str, work_dir: str) -> DataFrame:
    """Load both tables, then run the smoke test on them. Rerunning with the same ``work_dir`` applies no
    batch twice and returns the same rows."""
    return smoke_join(load_tables(spark, data_dir, work_dir))


def setup_and_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set-up job in a fresh run folder."""
    return setup_and_test_job(spark, data_dir, run_folder(spark, "setup"))


def write_log(conn: Connector, output_dir: str) -> None:
    """Append the connector's log rows and their statistics to the tables below ``output_dir``."""
    conn.append_history(f"{output_dir}/query_log")
    conn.statistics().write.mode("append").parquet(f"{output_dir}/query_stats")


def verify_tables(conn: Connector, work_dir: str) -> DataFrame:
    """Scan both sources, write the orders listed with their customer's contacts (joined on the customer
    key) and return the ranked per-customer order summary."""
    conn.execute("SELECT * FROM customers", DATABASE_FILE, keep=False)
    orders = conn.execute("SELECT * FROM orders", RELATIONAL, keep=False)
    summary = conn.track(RELATIONAL, "customer order summary ranked by spend", purchases.ranked_order_summary(orders))
    contacts = stored_customers(conn).select(F.col("id").alias("customer_id"), "name", "email")
    listing = join_sources(orders.select("customer_id", F.col("id").alias("order_id"), "amount"), contacts, "customer_id")
    conn.track(RELATIONAL, "orders with customer contacts", listing, f"{work_dir}/order_listing")
    return summary


def verify_data_job(spark: SparkSession, data_dir: str, work_dir: str) -> DataFrame:
    """Verify the stored tables, log every statement and write the session's statistics. Returns the
    ranked per-customer order summary."""
    conn = connect_to_tables(spark, data_dir, f"{work_dir}/sources")
    summary = verify_tables(conn, work_dir)
    write_log(conn, work_dir)
    return summary


def verify_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verify job in a fresh run folder."""
    return verify_data_job(spark, data_dir, run_folder(spark, "verify"))


def run_stamp(spark: SparkSession, output_dir: str) -> str:
    """The run's start time as yyyyMMdd_HHmmss, one value for all outputs of a run. A run that starts in
    the same second as another one below ``output_dir`` waits for the next."""
    while True:
        stamp = spark.range(1).select(F.date_format(F.localtimestamp(), RUN_STAMP_FORMAT)).first()[0]
        try:
            spark.range(1).write.mode("errorifexists").parquet(f"{output_dir}/run_stamps/{stamp}")
            return stamp
        except AnalysisException as error:
            if error.getCondition() != "PATH_ALREADY_EXISTS":
                raise
            time.sleep(0.2)


def _append_stamped(df: DataFrame, path: str, stamp: str) -> None:
    df.withColumn("run_stamp", F.lit(stamp)).write.mode("append").partitionBy("run_stamp").parquet(path)


def coupon_list(profile: DataFrame, threshold: float) -> DataFrame:
    """Customers whose engagement score is above ``threshold``, numbered from the highest."""
    eligible = valuation.coupon_candidates(valuation.with_engagement(profile), threshold)
    return with_global_position(
        eligible.select("customer_id", "name", "email", "engagement_score"),
        [F.col("engagement_score").desc(), F.col("customer_id").asc()],
    )


def write_analytics(
    conn: Connector,
    output_dir: str,
    as_of: str | dt.datetime,
    threshold: float = valuation.DEFAULT_COUPON_THRESHOLD,
) -> tuple[DataFrame, DataFrame]:
    """Write the value profile, monthly growth, status summary, segment statistics and distribution, the
    correlation matrix and the coupon list under one run stamp. Returns the purchase profile they share,
    computed once, and the coupon list."""
    stamp = run_stamp(conn.spark, output_dir)
    orders = stored_orders(conn)
    profile = conn.track(
        RELATIONAL, "customer purchase analysis", purchases.customer_profile(orders, stored_customers(conn))
    )
    monthly = conn.track(RELATIONAL, "monthly revenue trends", revenue.monthly_revenue(orders))
    status = conn.track(RELATIONAL, "order status summary", revenue.status_summary(orders))
    segmented = valuation.with_segment(profile)
    coupons = coupon_list(profile, threshold)
    outputs = {
        "coupon_eligibility": coupons,
        "customer_value_profile": value_profile(profile, as_of),
        "monthly_growth": revenue.with_growth(monthly),
        "status_summary": status,
        "segment_stats": segments.segment_stats(segmented),
        "segment_distribution": segments.segment_distribution(segmented),
        "metric_correlation": correlation_matrix(valuation.with_tenure(profile, as_of)),
    }
    for name, df in outputs.items():
        _append_stamped(df, f"{output_dir}/{name}", stamp)
    return profile, coupons


def customer_analytics_report_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    as_of: str | dt.datetime = valuation.DEFAULT_AS_OF,
    threshold: float = valuation.DEFAULT_COUPON_THRESHOLD,
) -> DataFrame:
    """Write the analytics of the stored tables, log each statement, and return the coupon-eligible
    customers."""
    conn = connect_to_tables(spark, data_dir, f"{output_dir}/sources")
    _, coupons = write_analytics(conn, output_dir, as_of, threshold)
    write_log(conn, output_dir)
    return coupons


def customer_analytics_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Analytics job in a fresh run folder."""
    return customer_analytics_report_job(spark, data_dir, run_folder(spark, "analytics"))


def load_and_report_job(
    spark: SparkSession, data_dir: str, work_dir: str, as_of: str | dt.datetime = valuation.DEFAULT_AS_OF
) -> DataFrame:
    """Load new customers and orders, check and verify both tables, then analyse them as loaded; one log
    covers the whole run. Returns the value profile of all customers, old and new. Rerunning with the same
    ``work_dir`` applies no batch twice and returns the same rows."""
    conn = load_tables(spark, data_dir, work_dir)
    smoke_join(conn)
    verify_tables(conn, work_dir)
    profile, _ = write_analytics(conn, f"{work_dir}/report", as_of)
    write_log(conn, work_dir)
    return value_profile(profile, as_of)


def load_and_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load, verify and analyse in a fresh run folder."""
    return load_and_report_job(spark, data_dir, run_folder(spark, "load-and-report"))


def report_export_job(
    spark: SparkSession, data_dir: str, output_dir: str, as_of: str | dt.datetime = valuation.DEFAULT_AS_OF
) -> DataFrame:
    """Append monthly growth, segment distribution and the correlation matrix to their own output
    tables under one run stamp; earlier runs' rows stay. Returns, per output, the rows read back
    under this run's stamp."""
    stamp = run_stamp(spark, output_dir)
    orders = tables.orders(spark, data_dir)
    profile = purchases.customer_profile(orders, tables.customers(spark, data_dir)).checkpoint(eager=True)
    outputs = {
        "monthly_growth": revenue.with_growth(revenue.monthly_revenue(orders)),
        "segment_distribution": segments.segment_distribution(valuation.with_segment(profile)),
        "metric_correlation": correlation_matrix(valuation.with_tenure(profile, as_of)),
    }
    counts = []
    for name, df in outputs.items():
        path = f"{output_dir}/{name}"
        _append_stamped(df, path, stamp)
        back = spark.read.parquet(path).where(F.col("run_stamp") == stamp)
        counts.append(back.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("output"), "rows"))
    result = counts[0]
    for more in counts[1:]:
        result = result.unionByName(more)
    return result.withColumn("run_stamp", F.lit(stamp))


def report_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report export in a fresh run folder."""
    return report_export_job(spark, data_dir, run_folder(spark, "export"))
