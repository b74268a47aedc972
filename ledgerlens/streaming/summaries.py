"""Order and statement-log summaries kept current while rows arrive as a stream.

All state lives in Spark's state store under the query's checkpoint location, so stopping and
restarting a query resumes where it stopped: no row counts twice, none is lost. There is no
watermark: a late order updates its own month however late it is, so state is kept for every
group (months, statuses, customers, sessions - and for exact distinct counts, every distinct
(group, customer) pair; that state is spread over the shuffle partitions by hash).

Totals and exact distinct customers of a group are one aggregate in one query: beside the orders it
takes in one row for each (group, customer) pair, when ``dropDuplicates`` first sees it. Every
micro-batch moves both on together, so a reader never finds the totals of one moment beside the
customers of another.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerlens import schemas
from ledgerlens.functions.dates import month_start
from ledgerlens.functions.numeric import ratio
from ledgerlens.operators.purchases import COMPLETED, PENDING
from ledgerlens.operators.query_log import LOG_COLUMNS
from ledgerlens.schemas import MONEY_TOTAL
from ledgerlens.streaming.keyed_table import KeyedTable


def read_stream(spark: SparkSession, folder: str, schema, files_per_trigger: int | None = None) -> DataFrame:
    """New Parquet files arriving in ``folder`` (any depth), as a stream with a fixed schema."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(files_per_trigger))
    return reader.parquet(folder)


def _start(df: DataFrame, table: KeyedTable, checkpoint: str, available_now: bool, name: str) -> StreamingQuery:
    writer = (
        df.writeStream.outputMode("update")
        .foreachBatch(table.batch_writer())
        .option("checkpointLocation", checkpoint)
    )
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


@dataclass
class RunningSummary:
    """The streaming queries of one summary and how to read its current result."""

    queries: list[StreamingQuery]
    reader: object

    def await_done(self) -> None:
        for q in self.queries:
            q.awaitTermination()

    def stop(self) -> None:
        for q in self.queries:
            q.stop()

    def result(self, spark: SparkSession) -> DataFrame:
        return self.reader(spark)


def summary_by(orders: DataFrame, name: str, key: Column) -> DataFrame:
    """Running totals and exact distinct customers of a stream of orders, one row per value of ``key``."""
    counted = orders.select(
        key.alias(name),
        F.lit(1).alias("an_order"),
        "amount",
        F.when(F.col("status") == F.lit(COMPLETED), F.col("amount")).alias("completed_amount"),
        F.lit(0).alias("new_customer"),
    )
    pairs = orders.where(F.col("customer_id").isNotNull()).select(key.alias(name), "customer_id")
    first_seen = pairs.dropDuplicates([name, "customer_id"]).select(
        name, F.lit(0).alias("an_order"), F.lit(1).alias("new_customer")
    )
    return counted.unionByName(first_seen, allowMissingColumns=True).groupBy(name).agg(
        F.sum("an_order").alias("total_orders"),
        F.sum("new_customer").alias("distinct_customers"),
        F.sum("amount").alias("revenue"),
        F.count("amount").alias("amounts"),
        F.sum("completed_amount").alias("completed_revenue"),
    )


def _folders(state_dir: str, name: str) -> tuple[str, str]:
    return f"{state_dir}/{name}/table", f"{state_dir}/{name}/checkpoint"


def start_monthly_revenue(
    spark: SparkSession, orders: DataFrame, state_dir: str, available_now: bool = True
) -> RunningSummary:
    """Keep monthly totals and exact distinct customers current from a stream of orders."""
    table_dir, checkpoint = _folders(state_dir, "monthly_revenue")
    table = KeyedTable(table_dir, ["month"])
    summary = summary_by(orders, "month", month_start(F.col("order_date")))
    queries = [_start(summary, table, checkpoint, available_now, None)]

    def read(session: SparkSession) -> DataFrame:
        t = table.read(session)
        if t is None:
            return session.createDataFrame([], "month date, total_orders long, unique_customers long, "
                                               "revenue decimal(28,2), avg_order_value double, "
                                               "completed_revenue decimal(28,2)")
        return t.select(
            "month",
            "total_orders",
            F.col("distinct_customers").alias("unique_customers"),
            "revenue",
            ratio(F.col("revenue"), F.col("amounts")).alias("avg_order_value"),
            F.coalesce(F.col("completed_revenue"), F.lit(0)).cast(MONEY_TOTAL).alias("completed_revenue"),
        )

    return RunningSummary(queries, read)


def start_status_summary(
    spark: SparkSession, orders: DataFrame, state_dir: str, available_now: bool = True
) -> RunningSummary:
    """Keep the per-status summary (exact distinct customers) current from a stream of orders."""
    table_dir, checkpoint = _folders(state_dir, "status_summary")
    table = KeyedTable(table_dir, ["status"])
    queries = [_start(summary_by(orders, "status", F.col("status")), table, checkpoint, available_now, None)]

    def read(session: SparkSession) -> DataFrame:
        t = table.read(session)
        if t is None:
            return session.createDataFrame([], "status string, order_count long, customer_count long, "
                                               "total_amount decimal(28,2), avg_amount double")
        return t.select(
            "status",
            F.col("total_orders").alias("order_count"),
            F.col("distinct_customers").alias("customer_count"),
            F.col("revenue").alias("total_amount"),
            ratio(F.col("revenue"), F.col("amounts")).alias("avg_amount"),
        )

    return RunningSummary(queries, read)


def start_customer_metrics(
    spark: SparkSession, orders: DataFrame, state_dir: str, available_now: bool = True
) -> RunningSummary:
    """Upsert per-customer purchase metrics into a stored table as orders arrive."""
    table_dir, checkpoint = _folders(state_dir, "customer_metrics")
    table = KeyedTable(table_dir, ["customer_id"])
    metrics = orders.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("order_count"),
        F.sum("amount").alias("total_spent"),
        F.count("amount").alias("amounts"),
        F.count_if(F.col("status") == F.lit(COMPLETED)).alias("completed_orders"),
        F.count_if(F.col("status") == F.lit(PENDING)).alias("pending_orders"),
    )
    queries = [_start(metrics, table, checkpoint, available_now, None)]

    def read(session: SparkSession) -> DataFrame:
        t = table.read(session)
        if t is None:
            return session.createDataFrame([], "customer_id long, order_count long, total_spent decimal(28,2), "
                                               "avg_order_value double, completed_orders long, pending_orders long")
        return t.select(
            "customer_id",
            "order_count",
            "total_spent",
            ratio(F.col("total_spent"), F.col("amounts")).alias("avg_order_value"),
            "completed_orders",
            "pending_orders",
        )

    return RunningSummary(queries, read)


def start_session_stats(
    spark: SparkSession, log: DataFrame, state_dir: str, available_now: bool = True
) -> RunningSummary:
    """Per-session statement statistics from a stream of log rows; a row shipped twice counts
    once, in whichever micro-batch its copy arrives."""
    table_dir, checkpoint = _folders(state_dir, "session_stats")
    table = KeyedTable(table_dir, ["session_id"])
    stats = (
        log.select(*LOG_COLUMNS)
        .dropDuplicates(LOG_COLUMNS)
        .groupBy("session_id")
        .agg(
            F.count(F.lit(1)).alias("total_queries"),
            F.avg("execution_time").alias("avg_execution_time"),
            F.max("execution_time").alias("max_execution_time"),
            F.sum("rows_returned").cast("long").alias("total_rows_returned"),
        )
    )
    queries = [_start(stats, table, checkpoint, available_now, None)]

    def read(session: SparkSession) -> DataFrame:
        t = table.read(session)
        if t is None:
            return session.createDataFrame([], "session_id long, total_queries long, avg_execution_time double, "
                                               "max_execution_time double, total_rows_returned long")
        return t

    return RunningSummary(queries, read)


ORDER_SCHEMA = schemas.ORDERS
LOG_SCHEMA = schemas.QUERY_LOG
