"""Session settings and shared storage locations.

Library code never picks a machine-local folder on its own. Anything it has to write for its own
use (lineage cuts, run tables of the convenience query functions) goes below the folder the cluster
names in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings the jobs are written for. AQE re-plans joins at run time (broadcast only when the
# measured side is small, split skewed partitions such as the guest-checkout customer) and
# coalesces small shuffle partitions.
# Scans split files at 256 MB; shuffles aim at 128 MB partitions after AQE coalescing, so a large
# initial spark.sql.shuffle.partitions (thousands on a big cluster) costs nothing on small stages.
# Runtime bloom filters let the small side of a semi join (new insert ids) prune the scan of the
# large side (a table's ids) before the shuffle.
# Spark deletes a checkpoint once no DataFrame uses it any more, so long sessions don't fill the shared folder.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.optimizer.runtime.bloomFilter.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def build_session(
    app_name: str = "ledgerlens",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    checkpoint_dir: str | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create or fetch a session with the recommended settings.

    ``checkpoint_dir`` is applied only when the cluster has not named one already.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.ui.enabled"] = "false"
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    if checkpoint_dir and not current_checkpoint_dir(spark):
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def current_checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder of this session, or None when none is set."""
    sc = spark.sparkContext
    found = sc.getCheckpointDir()
    if found:
        return found
    named = sc.getConf().get("spark.checkpoint.dir", None)
    if named:
        sc.setCheckpointDir(named)
        return sc.getCheckpointDir()
    return None


def require_checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder. A session in local mode with none named gets a fresh private
    folder (there is only one machine); on a cluster a missing setting is an error."""
    found = current_checkpoint_dir(spark)
    if not found and spark.sparkContext.master.startswith("local"):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="ledgerlens-checkpoint-"))
        found = spark.sparkContext.getCheckpointDir()
    if not found:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: name a folder every executor can reach "
            "(HDFS, object store or a shared mount) before running jobs that cut lineage."
        )
    return found


def run_folder(spark: SparkSession, label: str) -> str:
    """A fresh folder below the shared checkpoint folder for one run of one job."""
    base = require_checkpoint_dir(spark).rstrip("/")
    return f"{base}/ledgerlens-runs/{label}-{uuid.uuid4().hex[:12]}"


@contextmanager
def scratch_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """A fresh folder like :func:`run_folder`'s, removed when the block ends. Results that read it must be
    written by then."""
    folder = run_folder(spark, label)
    try:
        yield folder
    finally:
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
