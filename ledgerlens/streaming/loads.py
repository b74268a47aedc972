"""Load INSERT batches as they arrive on a stream, with the rules of the batch loader.

Each micro-batch is decided by ``operators.batches.decide`` against the table's existing rows and
everything earlier micro-batches decided: a batch accepted or rejected before (a replay arriving
late, or a re-run after a restart) is never applied again. Accepted rows and rejections are written
into folders of their epoch, overwritten on a re-run of the same epoch, and the earlier-decided set
is read from epochs before it - so a micro-batch Spark runs twice ends the same both times.

An INSERT statement is atomic: all its rows must arrive in one file of the stream (one micro-batch).
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerlens.operators import batches
from ledgerlens.operators.batches import InsertTarget
from ledgerlens.sources import lifecycle
from ledgerlens.sources.connector import Connector

EPOCH = "epoch"


def _earlier(spark: SparkSession, path: str, epoch_id: int) -> DataFrame | None:
    try:
        return spark.read.parquet(path).where(F.col(EPOCH) < epoch_id)
    except AnalysisException:
        return None


def rows_path(table_dir: str) -> str:
    return f"{table_dir.rstrip('/')}/rows"


def rejections_path(table_dir: str) -> str:
    return f"{table_dir.rstrip('/')}/rejections"


def batch_loader(spark: SparkSession, existing_rows: DataFrame, target: InsertTarget, table_dir: str):
    """The foreachBatch function applying one micro-batch of INSERT rows."""

    def apply(inserts: DataFrame, epoch_id: int) -> None:
        prior_rows = _earlier(spark, rows_path(table_dir), epoch_id)
        prior_rejected = _earlier(spark, rejections_path(table_dir), epoch_id)
        decision = batches.decide(
            inserts,
            existing_rows.select("id"),
            target,
            prior_accepted=None if prior_rows is None else prior_rows.select("id", "batch_id"),
            prior_rejected=None if prior_rejected is None else prior_rejected.select("batch_id"),
        )
        decision.accepted_rows.write.mode("overwrite").parquet(f"{rows_path(table_dir)}/{EPOCH}={epoch_id}")
        decision.rejections.write.mode("overwrite").parquet(f"{rejections_path(table_dir)}/{EPOCH}={epoch_id}")

    return apply


def start_load(
    spark: SparkSession,
    inserts: DataFrame,
    existing_rows: DataFrame,
    target: InsertTarget,
    table_dir: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    writer = (
        inserts.writeStream.foreachBatch(batch_loader(spark, existing_rows, target, table_dir))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def appended_rows(spark: SparkSession, target: InsertTarget, table_dir: str) -> DataFrame | None:
    """All rows the stream has appended so far, in the loader's output layout; None before the first."""
    columns = ["id", *target.value_columns, "batch_id", target.defaulted_flag]
    try:
        return spark.read.parquet(rows_path(table_dir)).select(*columns)
    except AnalysisException:
        return None


def show_in_source(connector: Connector, existing_rows: DataFrame, target: InsertTarget, table_dir: str) -> None:
    """Let the table's source on ``connector`` show the rows that the stream has appended so far beside the old ones."""
    appended = appended_rows(connector.spark, target, table_dir)
    if appended is not None:
        lifecycle.show_loaded(connector, target.name, existing_rows, appended)
