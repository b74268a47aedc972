"""Connected components of a distributed edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.session import require_checkpoint_dir


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node, root`` for every node of the edges ``a, b`` (long); root is the component's
    smallest node.

    Alternates two steps, each an aggregate and a join on the node: link larger neighbours to the
    smallest one, then smaller neighbours. A component of any shape becomes a star after a number of
    rounds that grows with the logarithm of its size. Repeated edges and loops are fine; null ends are
    left out. Edges are checkpointed after each round.
    """
    require_checkpoint_dir(edges.sparkSession)
    stars = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    stars = stars.checkpoint()
    before, now = None, _fingerprint(stars)
    while now != before:
        both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
        stars = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = stars.groupBy("a").agg(F.min("b").alias("least"))
        smaller = stars.join(least, "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        stars = smaller.unionByName(least.withColumnRenamed("least", "b")).distinct().checkpoint()
        before, now = now, _fingerprint(stars)
    roots = stars.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return stars.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(roots)
