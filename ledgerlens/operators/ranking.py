"""Global row positions without funnelling rows through one task.

``row_number() OVER (ORDER BY ...)`` with no PARTITION BY moves every row into one partition. For
tables that grow with the data (one row per customer) we number rows in parallel instead:

1. range-partition by the sort key and sort inside each partition;
2. tag each row with ``monotonically_increasing_id`` (partition index in the high bits, position
   inside the partition in the low 33 bits) and checkpoint, so the numbering is fixed even if a
   task is retried on another executor;
3. count rows per partition (one row per partition), turn the counts into running offsets and
   broadcast them - their size is bounded by the number of partitions, not by the data;
4. position = offset of the partition + position inside it + 1.

The sort key must be a total order (end it with a unique column) so ties cannot make two runs
disagree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.session import require_checkpoint_dir

_LOW_BITS = 33
_TAG = "_ll_tag"
_PART = "_ll_part"


def with_global_position(df: DataFrame, order_by: list[Column], name: str = "position") -> DataFrame:
    """Add a 1-based ``name`` column numbering rows in the total order ``order_by``."""
    require_checkpoint_dir(df.sparkSession)
    tagged = (
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumn(_TAG, F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    part = F.shiftright(F.col(_TAG), _LOW_BITS)
    inside = F.col(_TAG).bitwiseAND(F.lit((1 << _LOW_BITS) - 1))
    # One row per partition: the bound on what is broadcast below.
    counts = tagged.groupBy(part.alias(_PART)).agg(F.count(F.lit(1)).alias("_ll_rows"))
    earlier = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        _PART, F.coalesce(F.sum("_ll_rows").over(earlier), F.lit(0)).alias("_ll_offset")
    )
    numbered = tagged.withColumn(_PART, part).join(F.broadcast(offsets), _PART)
    return numbered.withColumn(
        name, (F.col("_ll_offset") + inside + F.lit(1)).cast("long")
    ).drop(_TAG, _PART, "_ll_offset")


def with_small_position(df: DataFrame, order_by: list[Column], name: str = "position") -> DataFrame:
    """Position for results whose size is fixed by the domain, not by the data volume
    (calendar months of the order history, the three spend segments). A single-partition
    window over such a result is cheaper than a range shuffle plus checkpoint."""
    return df.withColumn(name, F.row_number().over(Window.orderBy(*order_by)).cast("long"))
