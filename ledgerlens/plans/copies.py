"""Copies of source tables for analysis, kept up to date by comparing them with their source.

The sources mark neither changed nor deleted rows, so a refresh reads the source once, stores it as a new
version of the copy and compares the two stored versions. The version counts only when it is published as
the last step: a run that stops earlier leaves the copy as it was. One run at a time may refresh a copy.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators.table_changes import table_changes
from ledgerlens.sources.tables import rows_if_present

PUBLISHED = "version long, run string"
# Rows of both versions that one task compares in memory.
ROWS_COMPARED = 500_000


def _newest(spark: SparkSession, copy_dir: str) -> tuple[int, str] | None:
    """Number and run of the newest version; None before the first."""
    return max(map(tuple, rows_if_present(spark, f"{copy_dir}/published", PUBLISHED)), default=None)


def read_copy(spark: SparkSession, copy_dir: str) -> DataFrame:
    """The copy as its last refresh left it."""
    newest = _newest(spark, copy_dir)
    if newest is None:
        raise ValueError(f"no copy has been made in {copy_dir}")
    return spark.read.parquet(f"{copy_dir}/runs/{newest[1]}/rows")


def refresh_copy(source: DataFrame, copy_dir: str, key: str = "id") -> DataFrame:
    """Make the copy equal to ``source`` and return ``key, change`` of the rows that this changed.

    The first run copies the table whole and lists every row as inserted.
    """
    spark, run = source.sparkSession, uuid.uuid4().hex
    newest = _newest(spark, copy_dir)
    folder = f"{copy_dir}/runs/{run}"
    source.write.parquet(f"{folder}/rows")
    after = spark.read.parquet(f"{folder}/rows")
    before = after.where("false") if newest is None else read_copy(spark, copy_dir)
    partitions = 1 + (before.count() + after.count()) // ROWS_COMPARED
    table_changes(before, after, key, partitions).write.parquet(f"{folder}/changes")
    version = 1 if newest is None else newest[0] + 1
    spark.createDataFrame([(version, run)], PUBLISHED).coalesce(1).write.mode("append").parquet(f"{copy_dir}/published")
    return spark.read.parquet(f"{folder}/changes")
