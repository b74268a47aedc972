"""A training mixture that draws its sources by target weights.

The documents of a source are dealt into random blocks by a hash, which is also their order. A source
gives all its blocks as often as its target holds its size, then blocks in order until the rest of the
target is met; of the last block, documents are taken in order if that ends nearer to the target. So the
quotas are exact in blocks and the words taken miss the target by less than one document.

A splitting tree deals the blocks to output shards: the quotas of all sources are split in two halves
by a multivariate hypergeometric draw, each half again, down to single shards. Every shard thus gets
the mixture a random permutation of all blocks would give it, and is shuffled by itself.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WORDS = r"[^\x20\x09-\x0D]+"
WEIGHTS = (3.0, 1.0, 2.0)
RATE = 1.5
MOST_REPEATS = 2.0
BLOCK_DOCUMENTS = 256
SHARDS = 32
# A source's row of the plan has its shards' ends and at most a block's keys, about 3 KB.
MOST_BROADCAST_SOURCES = 10_000
SEED = 20240229


def target_sizes(sizes: list[int], weights: tuple[float, ...], rate: float, most: float) -> list[float]:
    """Shares of ``rate`` times all sizes by weight, none over ``most`` times the source's own size.
    What a source can't take goes to the others by their weights."""
    weight = np.array([weights[i % len(weights)] for i in range(len(sizes))], dtype=float)
    limit = most * np.array(sizes, dtype=float)
    target = np.zeros(len(sizes))
    free = np.ones(len(sizes), dtype=bool)
    while free.any():
        left = rate * sum(sizes) - limit[~free].sum()
        target[free] = max(left, 0.0) * weight[free] / weight[free].sum()
        over = free & (target > limit)
        if not over.any():
            break
        target[over] = limit[over]
        free &= ~over
    return target.tolist()


def split_quotas(quotas: np.ndarray, shards: int, random: np.random.Generator) -> np.ndarray:
    """Deal the quotas to shards as equal as possible; a row a shard, a column a source."""
    if shards == 1:
        return quotas[np.newaxis]
    half = shards // 2
    drawn = int(quotas.sum()) * half // shards
    left = random.multivariate_hypergeometric(quotas, drawn, method="marginals") if len(quotas) else quotas
    return np.concatenate([split_quotas(left, half, random), split_quotas(quotas - left, shards - half, random)])


def document_key(id_column: str, text_column: str, seed: int) -> Column:
    return F.xxhash64(F.lit(seed), F.col(id_column), F.col(text_column))


def mixing_plan(
    docs: DataFrame,
    work_folder: str,
    weights: tuple[float, ...] = WEIGHTS,
    rate: float = RATE,
    most: float = MOST_REPEATS,
    shards: int = SHARDS,
    seed: int = SEED,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> tuple[DataFrame, DataFrame]:
    """Return the documents' sizes and the plan of the mixture.

    Sizes: ``doc_id, source, size, key`` a row; the size is the number of words (0 for a null text).
    Plan: a row a source, see :func:`copies`. Sources are taken in code-point order with null last, and
    ``weights`` repeat along them. Rows equal in id and text are taken or left together. The same
    documents, weights and seed give the same plan. One row a source goes through the driver.
    """
    spark = docs.sparkSession
    docs.select(
        F.col(id_column).alias("doc_id"),
        F.col(source_column).alias("source"),
        F.coalesce(F.regexp_count(text_column, F.lit(WORDS)), F.lit(0)).cast("long").alias("size"),
        document_key(id_column, text_column, seed).alias("key"),
    ).write.parquet(f"{work_folder}/sizes")
    sizes = spark.read.parquet(f"{work_folder}/sizes")

    sources = sizes.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("n"))
    sources = sources.orderBy(F.asc_nulls_last("source")).collect()
    targets = target_sizes([row["size"] for row in sources], weights, rate, most)
    rows = []
    for row, target in zip(sources, targets):
        rounds = int(target // row["size"]) if row["size"] else 0
        blocks = -(-row["n"] // BLOCK_DOCUMENTS)
        rows.append((row["source"], row["size"], target, blocks, rounds, target - rounds * row["size"]))
    schema = "source string, source_size long, target double, blocks long, rounds long, rest double"
    spark.createDataFrame(rows, schema).write.parquet(f"{work_folder}/targets")
    wanted = spark.read.parquet(f"{work_folder}/targets")

    # The block in which the rest of the target runs out, and what is left for it.
    dealt = sizes.withColumnRenamed("source", "own").join(wanted, F.col("own").eqNullSafe(F.col("source"))).drop("own")
    dealt = dealt.withColumn("block", F.pmod("key", "blocks"))
    before = Window.partitionBy("source").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    cut = (
        dealt.groupBy("source", "rest", "block")
        .agg(F.sum("size").alias("block_size"))
        .withColumn("left", F.col("rest") - F.coalesce(F.sum("block_size").over(before), F.lit(0)))
        .where("left >= 0 and left < block_size")
        .groupBy("source")
        .agg(F.min(F.struct("block", "left")).alias("cut"))
        .select(F.col("source").alias("own"), "cut.*")
    )
    chosen = (
        dealt.join(cut.withColumnRenamed("block", "cut"), F.col("own").eqNullSafe(F.col("source")) & (F.col("cut") == F.col("block")))
        .groupBy("source", "cut", "left", "key")
        .agg(F.sum("size").alias("size"))
        .groupBy("source", "cut", "left")
        .agg(F.array_sort(F.collect_list(F.struct("key", "size"))).alias("docs"))
        .select(
            F.col("source").alias("own"),
            "cut",
            F.expr(
                """aggregate(docs, named_struct('left', left, 'keys', cast(array() as array<bigint>)),
                     (state, doc) -> if(doc.size < 2 * state.left,
                       named_struct('left', state.left - doc.size, 'keys', concat(state.keys, array(doc.key))), state),
                     state -> state.keys)"""
            ).alias("chosen"),
        )
    )
    planned = wanted.join(chosen, F.col("own").eqNullSafe(F.col("source")), "left").drop("own", "rest")
    planned.write.parquet(f"{work_folder}/cuts")
    planned = spark.read.parquet(f"{work_folder}/cuts")

    quotas = planned.select(
        "source", (F.col("rounds") * F.col("blocks") + F.coalesce(F.col("cut") + 1, F.lit(0))).alias("quota")
    )
    quotas = quotas.orderBy(F.asc_nulls_last("source")).collect()
    split = split_quotas(np.array([row["quota"] for row in quotas], dtype=np.int64), shards, np.random.default_rng(seed))
    ends = np.cumsum(split, axis=0).T.tolist()
    spark.createDataFrame([(row["source"], end) for row, end in zip(quotas, ends)], "own string, shard_ends array<long>").write.parquet(
        f"{work_folder}/shards"
    )
    shard_ends = spark.read.parquet(f"{work_folder}/shards")
    return sizes, planned.join(shard_ends, F.col("own").eqNullSafe(F.col("source"))).drop("own")


def copies(key: str = "key") -> Column:
    """Numbers of the drawn blocks that hold a document, one for each time the mixture takes it.

    Expects the plan's columns beside the document's key: ``blocks`` of the source, ``rounds`` in which
    all are drawn, ``cut``, the block that ends the last round, and the keys ``chosen`` from it.
    """
    return F.expr(
        f"""transform(filter(sequence(0L, rounds), drawn -> drawn < rounds or coalesce(pmod({key}, blocks) < cut
              or (pmod({key}, blocks) = cut and array_contains(chosen, {key})), false)),
            drawn -> drawn * blocks + pmod({key}, blocks))"""
    )


def _dealt_rows(docs: DataFrame, plan: DataFrame, **options) -> DataFrame:
    """The mixture as a ``row`` of ``docs`` and its ``shard``, by shard and shuffled within it."""
    names = [options.get(f"{kind}_column", default) for kind, default in (("id", "doc_id"), ("text", "text"))]
    source = options.get("source_column", "source")
    seed = options.get("seed", SEED)
    rows = docs.select(F.struct("*").alias("row"), F.col(source).alias("own"), document_key(*names, seed).alias("key"))
    # Broadcast, the plan of not too many sources spares the texts a shuffle.
    few = plan.count() <= MOST_BROADCAST_SOURCES
    drawn = rows.join(F.broadcast(plan) if few else plan, F.col("own").eqNullSafe(F.col("source")))
    drawn = drawn.select("row", "key", "shard_ends", F.explode(copies()).alias("drawn"))
    shard = F.size(F.filter("shard_ends", lambda end: end <= F.col("drawn")))
    return (
        drawn.select("row", shard.alias("shard"), F.xxhash64("key", "drawn").alias("place"))
        # By range, a shard of any size spreads over as many tasks as it needs and keeps its order.
        .repartitionByRange("shard", "place")
        .sortWithinPartitions("shard", "place")
        .select("row", "shard")
    )


def mix_sources(docs: DataFrame, work_folder: str, **options) -> DataFrame:
    """The mixture itself: rows of ``docs``, left out or repeated, by shard and shuffled within it.

    Takes the options of :func:`mixing_plan` and returns the columns of ``docs``.
    """
    _, plan = mixing_plan(docs, work_folder, **options)
    return _dealt_rows(docs, plan, **options).select("row.*")


def write_mixture(docs: DataFrame, work_folder: str, **options) -> DataFrame:
    """Write the mixture to ``mixture`` in the work folder, and return what it took of every document.

    The files hold a ``row`` of ``docs`` each and lie in a folder a shard. The result has ``doc_id, size,
    source_size, target, taken`` for each row of ``docs``; ``taken`` counts the words in the files. Takes
    the options of :func:`mixing_plan`.
    """
    sizes, plan = mixing_plan(docs, work_folder, **options)
    dealt = _dealt_rows(docs, plan, **options)
    dealt.write.partitionBy("shard").option("compression", "zstd").parquet(f"{work_folder}/mixture")
    written = docs.sparkSession.read.schema(dealt.schema).parquet(f"{work_folder}/mixture").select("row.*")

    key = document_key(options.get("id_column", "doc_id"), options.get("text_column", "text"), options.get("seed", SEED))
    words = F.coalesce(F.regexp_count(options.get("text_column", "text"), F.lit(WORDS)), F.lit(0)).cast("long")
    found = written.select(F.col(options.get("source_column", "source")).alias("source"), key.alias("key"), words.alias("words"), F.lit(0).alias("rows"))
    # Rows equal in source, id and text share what was written of them.
    shares = (
        found.union(sizes.select("source", "key", F.lit(0).cast("long"), F.lit(1)))
        .groupBy(F.col("source").alias("from"), F.col("key").alias("of"))
        .agg(F.expr("sum(words) div sum(rows)").alias("taken"))
    )
    placed = sizes.join(shares, (F.col("key") == F.col("of")) & F.col("source").eqNullSafe(F.col("from")))
    placed = placed.select("doc_id", "size", "taken", F.col("source").alias("own"))
    placed = placed.join(plan, F.col("own").eqNullSafe(F.col("source")))
    return placed.select("doc_id", "size", "source_size", "target", "taken")
