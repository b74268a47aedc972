"""What the columns of a table hold: missing, blank, distinct and very frequent values."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def column_profile(table: DataFrame) -> DataFrame:
    """One row per column of ``table``, all from one scan.

    Every value becomes a (column, value) row. Equal ones are counted by each task before they are
    exchanged, so a value that fills most of a column is one row a task. Values are compared as stored:
    letter case and spaces count. ``blank_count`` counts texts that are empty or only spaces.
    """
    fields = table.schema.fields
    values = F.array(
        *(
            F.struct(
                F.lit(field.name).alias("column_name"),
                F.lit(isinstance(field.dataType, T.StringType)).alias("is_text"),
                F.col(f"`{field.name}`").cast("string").alias("value"),
            )
            for field in fields
        )
    )
    counted = table.select(F.inline(values)).groupBy("column_name", "is_text", "value").agg(F.count(F.lit(1)).alias("n"))
    missing, blank = F.col("value").isNull(), F.col("is_text") & (F.trim("value") == "")
    found = counted.groupBy("column_name").agg(
        F.sum("n").alias("row_count"),
        F.sum(F.when(missing, F.col("n")).otherwise(0)).alias("null_count"),
        F.sum(F.when(blank, F.col("n")).otherwise(0)).alias("blank_count"),
        F.count("value").alias("distinct_count"),
        F.coalesce(F.max(F.when(~missing, F.col("n"))), F.lit(0)).alias("top_count"),
    )
    # An empty table has no values, but its columns are still there.
    names = table.sparkSession.createDataFrame([(field.name,) for field in fields], "column_name string")
    return names.join(found, "column_name", "left").na.fill(0)
