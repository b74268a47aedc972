"""A table kept current by a streaming query: each micro-batch writes the rows it changed into its
own epoch folder, and readers take the newest row per key.

A marker follows each epoch once its rows, and its snapshot if one is due, are wholly written. Readers
stop at the newest marker, so they never see part of a micro-batch or of a snapshot. When Spark re-runs
a micro-batch after a failure (with the same input, until the batch is committed in the checkpoint), an
unmarked epoch is written anew and a marked one stays. A table therefore belongs to one checkpoint: a
query that starts over needs a new folder. Stateful aggregations in update mode emit the full current
value of every key they touch, so the newest row per key is the current value.

Every ``compact_every`` epochs the writer also stores the current view as a base snapshot
(``_base/upto=<epoch>``). Readers read the latest base plus the epochs after it - partition
pruning skips the older folders - so reading does not slow down as a stream runs for months.
Nothing is deleted: older epochs and bases stay until an operator removes them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

EPOCH = "epoch"
UPTO = "upto"


class KeyedTable:
    def __init__(self, path: str, keys: list[str], compact_every: int = 100):
        self.path = path.rstrip("/")
        self.keys = list(keys)
        self.compact_every = compact_every

    def epoch_path(self, epoch_id: int) -> str:
        return f"{self.path}/{EPOCH}={epoch_id}"

    def base_root(self) -> str:
        return f"{self.path}/_base"

    def markers_root(self) -> str:
        return f"{self.path}/_written"

    def _markers(self, spark: SparkSession) -> DataFrame | None:
        try:
            return spark.read.schema(f"id long, {EPOCH} long").parquet(self.markers_root())
        except AnalysisException:
            return None

    def batch_writer(self) -> Callable[[DataFrame, int], None]:
        def write(batch: DataFrame, epoch_id: int) -> None:
            spark = batch.sparkSession
            markers = self._markers(spark)
            if markers is not None and not markers.where(F.col(EPOCH) == epoch_id).isEmpty():
                return
            batch.write.mode("overwrite").parquet(self.epoch_path(epoch_id))
            if self.compact_every and epoch_id > 0 and epoch_id % self.compact_every == 0:
                self.compact(spark, epoch_id)
            spark.range(1).coalesce(1).write.mode("overwrite").parquet(f"{self.markers_root()}/{EPOCH}={epoch_id}")

        return write

    def _latest_base(self, spark: SparkSession, below: int) -> tuple[DataFrame | None, int | None]:
        try:
            bases = spark.read.parquet(self.base_root()).where(F.col(UPTO) < below)
        except AnalysisException:
            return None, None
        upto = bases.agg(F.max(UPTO)).first()[0]
        if upto is None:
            return None, None
        return bases.where(F.col(UPTO) == upto).drop(UPTO), upto

    def _rows(self, spark: SparkSession, through: int) -> DataFrame:
        """Candidate rows with their epoch: the latest base before ``through`` and the epochs after it."""
        epochs = spark.read.parquet(self.path).where(F.col(EPOCH) <= through)
        base, upto = self._latest_base(spark, below=through)
        if base is None:
            return epochs
        return epochs.where(F.col(EPOCH) > upto).unionByName(base.withColumn(EPOCH, F.lit(upto)))

    def _newest(self, rows: DataFrame) -> DataFrame:
        values = [c for c in rows.columns if c not in self.keys and c != EPOCH]
        latest = rows.groupBy(*self.keys).agg(F.max_by(F.struct(*values), F.col(EPOCH)).alias("_row"))
        return latest.select(*self.keys, *[F.col(f"_row.{c}").alias(c) for c in values])

    def compact(self, spark: SparkSession, epoch_id: int) -> None:
        """Store the view as of ``epoch_id`` as a base snapshot (re-running overwrites the same)."""
        self._newest(self._rows(spark, epoch_id)).write.mode("overwrite").parquet(f"{self.base_root()}/{UPTO}={epoch_id}")

    def read(self, spark: SparkSession) -> DataFrame | None:
        """Newest row per key as of the last whole micro-batch, or None before the first."""
        markers = self._markers(spark)
        through = None if markers is None else markers.agg(F.max(EPOCH)).first()[0]
        return None if through is None else self._newest(self._rows(spark, through))
