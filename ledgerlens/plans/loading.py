"""Load raw INSERT batches into the customers and orders tables.

A loaded table is the existing rows (read where they already live) plus the rows this loader
appended. Each run writes its accepted rows and its rejections below ``<table_dir>/runs/<run>`` and
then publishes both at once by adding one row to ``<table_dir>/published``. Readers see published runs
only, so a run that stopped anywhere before that step changed nothing, and the next run decides its
batches again against the same state. One run at a time may load a table.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators import batches
from ledgerlens.operators.batches import BatchDecision, InsertTarget
from ledgerlens.operators.profile_changes import profile_changes
from ledgerlens.plans.sources import connect_to_tables
from ledgerlens.session import run_folder
from ledgerlens.sources import lifecycle, tables
from ledgerlens.sources.connector import Connector

ROWS = "rows"
REJECTIONS = "rejections"
PUBLISHED = "run string"
# Where the rows of each table and its waiting batches are stored.
STORED = {
    "customers": (tables.customers, tables.customer_inserts),
    "orders": (tables.orders, tables.order_inserts),
}


def _published(spark: SparkSession, table_dir: str, part: str) -> DataFrame | None:
    """Rows or rejections of all published runs, or None before the first."""
    root = table_dir.rstrip("/")
    runs = [row.run for row in tables.rows_if_present(spark, f"{root}/published", PUBLISHED)]
    return spark.read.parquet(*(f"{root}/runs/{run}/{part}" for run in runs)) if runs else None


def load_batches(
    spark: SparkSession,
    inserts: DataFrame,
    existing_rows: DataFrame,
    target: InsertTarget,
    table_dir: str,
) -> DataFrame:
    """Apply every not-yet-decided batch of ``inserts`` to the table and return all rows this
    loader has appended to it (this run and earlier ones)."""
    prior_rows = _published(spark, table_dir, ROWS)
    decision = batches.decide(
        inserts,
        existing_rows.select("id"),
        target,
        prior_accepted=None if prior_rows is None else prior_rows.select("id", "batch_id"),
        prior_rejected=_published(spark, table_dir, REJECTIONS),
    )
    root, run = table_dir.rstrip("/"), uuid.uuid4().hex
    decision.accepted_rows.write.parquet(f"{root}/runs/{run}/{ROWS}")
    decision.rejections.write.parquet(f"{root}/runs/{run}/{REJECTIONS}")
    spark.createDataFrame([(run,)], PUBLISHED).coalesce(1).write.mode("append").parquet(f"{root}/published")
    return _published(spark, table_dir, ROWS)


def rejected_batches(spark: SparkSession, table_dir: str) -> DataFrame | None:
    """Rejections recorded for a loaded table, or None before the first load."""
    return _published(spark, table_dir, REJECTIONS)


def load_into_source(
    spark: SparkSession, data_dir: str, target: InsertTarget, table_dir: str, connector: Connector
) -> DataFrame:
    """Apply the stored batches meant for ``target`` and return the appended rows. From then on the table's
    source on ``connector`` shows old and new rows alike."""
    base, inserts = STORED[target.name]
    appended = load_batches(spark, inserts(spark, data_dir), base(spark, data_dir), target, table_dir)
    lifecycle.show_loaded(connector, target.name, base(spark, data_dir), appended)
    return appended


def load_customer_batches(spark: SparkSession, data_dir: str, connector: Connector | None = None) -> DataFrame:
    """Validate ``customer_inserts`` batches and append the accepted ones to the customers table;
    returns the appended rows."""
    connector = connector or connect_to_tables(spark, data_dir)
    return load_into_source(spark, data_dir, batches.CUSTOMERS, run_folder(spark, "customers-load"), connector)


def load_order_batches(spark: SparkSession, data_dir: str, connector: Connector | None = None) -> DataFrame:
    """Validate ``order_inserts`` batches and append the accepted ones to the orders table;
    returns the appended rows."""
    connector = connector or connect_to_tables(spark, data_dir)
    return load_into_source(spark, data_dir, batches.ORDERS, run_folder(spark, "orders-load"), connector)


def decide_waiting_batches(spark: SparkSession, data_dir: str) -> dict[str, BatchDecision]:
    """What loading the stored batches would do to each table, by table name; nothing is loaded."""
    # Each decision is a chain of short jobs; side by side they fill the cluster better.
    with ThreadPoolExecutor(2) as pool:
        customers, orders = pool.map(
            lambda target: batches.decide(
                STORED[target.name][1](spark, data_dir), STORED[target.name][0](spark, data_dir).select("id"), target
            ),
            (batches.CUSTOMERS, batches.ORDERS),
        )
    return {"customers": customers, "orders": orders}


def insert_batch_rejections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rejected customer and order batch with the first rule it broke."""
    decided = decide_waiting_batches(spark, data_dir)
    return decided["customers"].rejections.unionByName(decided["orders"].rejections)


def load_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers who would change spend segment, or gain or lose their coupon, if the waiting batches were loaded."""
    decided = decide_waiting_batches(spark, data_dir)
    return profile_changes(
        tables.customers(spark, data_dir),
        tables.orders(spark, data_dir),
        decided["customers"].accepted_rows,
        decided["orders"].accepted_rows,
    )


def rejection_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected insert batches and their rows per target and reason, for load monitoring."""
    return insert_batch_rejections(spark, data_dir).groupBy("target", "reason").agg(
        F.count(F.lit(1)).alias("batches"), F.sum("rows").cast("long").alias("rows")
    )
