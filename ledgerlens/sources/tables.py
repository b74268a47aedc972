"""Parquet table readers with the declared schemas.

Reading with an explicit schema skips inference and fixes types (DECIMAL(18,2) money, NTZ
timestamps). Projection and filters on the returned DataFrames reach the Parquet scan, so a query
that needs two columns reads two columns.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession

from ledgerlens import schemas


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a stored table of ``data_dir`` by name with its declared schema."""
    schema = schemas.TABLES[name]
    return spark.read.schema(schema).parquet(table_path(data_dir, name))


def customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "crm_customers")


def orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "shop_orders")


def customer_inserts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "customer_inserts")


def order_inserts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "order_inserts")


def query_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "query_log")


def rows_if_present(spark: SparkSession, path: str, schema: str) -> list[Row]:
    """All rows of a small table that may not exist yet. A folder without files, as left by a run that
    stopped while it wrote, has none."""
    try:
        return spark.read.schema(schema).parquet(path).collect()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return []
