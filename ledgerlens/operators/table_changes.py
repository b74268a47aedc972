"""What changed between two states of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

INSERTED, DELETED, UPDATED = "inserted", "deleted", "updated"


def table_changes(before: DataFrame, after: DataFrame, key: str = "id", partitions: int | None = None) -> DataFrame:
    """``key, change`` for every key whose rows differ between the two states.

    All columns of ``after`` are compared exactly; null is a value. Repeated rows count by their number, and
    so do null keys. Both states are brought together by key once, and both counts use that partitioning.
    Each task holds the distinct rows of its partition, so ``partitions`` bounds its memory; by default Spark
    picks their number by compressed size, which says little about rows that compress well.
    """
    columns = [F.col(f"`{name}`") for name in after.columns]
    both = before.select(*columns, F.lit(-1).alias("_count")).unionByName(after.select(*columns, F.lit(1).alias("_count")))
    by_key = both.repartition(F.col(key)) if partitions is None else both.repartition(partitions, F.col(key))
    rows = by_key.groupBy(*columns).agg(F.sum("_count").alias("_more")).where("_more != 0")
    gained, lost = F.max("_more") > 0, F.min("_more") < 0
    return rows.groupBy(key).agg(F.when(gained & lost, UPDATED).when(gained, INSERTED).otherwise(DELETED).alias("change"))
