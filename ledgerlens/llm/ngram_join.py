"""Self-join of documents on the Jaccard similarity of their word shingles, and the groups it links.

Documents with equal shingle sets are one node. Two nodes over the threshold must share a signature
from the front part (prefix) of their shingles in one global order, rare shingles first:

- a rare shingle is a signature by itself;
- frequent shingles would bring too many documents together, so they are dealt into small classes,
  the prefix reaches further, and two shingles of one class together are a signature.

A prefix is long enough when deleting as many shingles as a partner may lack leaves a signature:
a rare shingle counts one, a class of c frequent ones counts c - 1. Most sets fill it with rare ones,
and then take a few more, of which a partner must have just as many. Equal signatures meet in a range
sort that spreads frequent ones over many tasks. Of the texts that share one, each is first verified
against the most central text only. Those links join most of each group; afterwards only pairs that
share a signature but lie in different components are left. Most of them can't reach the threshold:
too many of their shingles occur nowhere else, or the bitmaps of their sets differ in too many bits
(each shingle flips one bit, so two sets differ in as many shingles as bits at least). No pair over
the threshold is lost.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.components import connected_components
from ledgerlens.llm.text_arrays import WHITE_SPACE, TextRun, mix, text_runs, window_hashes
from ledgerlens.llm.worker_memory import releasing

SHINGLE_WORDS = 5
THRESHOLD_PERCENT = 75
# Stands for a null id, before all others.
NO_ID = -(2**63)
# Shingles in this many documents of one batch are reported as possibly frequent; the most frequent
# ones overall, as many as FREQUENT_SHINGLES, are treated so. Both only steer the work, not the result.
REPORTED_TIMES = 3
# Rare shingles that a set and its partner must share if either has that many beyond what may be missing.
SHARED_RARE = 8
FREQUENT_SHINGLES = 1 << 18
# 64-bit words of a bitmap. It can part sets of up to about 110 shingles a word; longer ones are compared in full.
BITMAP_WORDS = 16
NODE_SCHEMA = "doc long, text_key long, node long, n_shingles long, shingle long, times long"


def shingle_sets(run: TextRun, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of every text, as (text, hash) in order. A text with fewer words than
    ``size`` has one shingle, all its words."""
    words = run.word_hashes(fold_case=True)
    starts = run.windows(size)
    texts, shingles = [run.text_of(starts)], [window_hashes(words, starts, size)]
    counts = run.word_counts()
    for length in range(1, size):
        short = np.flatnonzero(counts == length)
        texts.append(short)
        shingles.append(mix(window_hashes(words, run.first[short], length) + np.uint64(length)))
    text, shingle = np.concatenate(texts), np.concatenate(shingles)
    order = np.lexsort((shingle, text))
    text, shingle = text[order], shingle[order]
    new = np.append(True, (text[1:] != text[:-1]) | (shingle[1:] != shingle[:-1]))[: len(text)]
    return text[new], shingle[new]


def set_keys(text: np.ndarray, shingle: np.ndarray, texts: int) -> tuple[np.ndarray, np.ndarray]:
    """Size and even 64-bit key of every text's set; equal sets have equal keys."""
    total = np.append(np.uint64(0), np.cumsum(mix(shingle), dtype=np.uint64))
    first = np.searchsorted(text, np.arange(texts + 1))
    sizes = np.diff(first)
    keys = mix(total[first[1:]] - total[first[:-1]] + sizes.astype(np.uint64))
    return sizes, (keys & ~np.uint64(1)).view(np.int64)


def _node_rows(size: int) -> Callable:
    names = ["doc", "text_key", "node", "n_shingles", "shingle", "times"]

    @releasing
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen, shingles = set(), []
            for row, run in text_runs(batch.column(2), WHITE_SPACE):
                text, shingle = shingle_sets(run, size)
                sizes, keys = set_keys(text, shingle, len(run))
                none = pa.nulls(len(run), pa.int64())
                own = [batch.column(i).slice(row, len(run)) for i in (0, 1)]
                yield pa.RecordBatch.from_arrays([*own, pa.array(keys), pa.array(sizes), none, none], names=names)
                new = np.array([key not in seen and not seen.add(key) for key in keys.tolist()])
                shingles.append(shingle[new[text]])
            if shingles:
                shingle, times = np.unique(np.concatenate(shingles), return_counts=True)
                shingle, times = shingle[times >= REPORTED_TIMES], times[times >= REPORTED_TIMES]
                none = pa.nulls(len(shingle), pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [none, none, none, none, pa.array(shingle.view(np.int64)), pa.array(times)], names=names
                )

    return rows


def class_signatures(rare: np.ndarray, frequent: np.ndarray, percent: int) -> np.ndarray:
    """Signatures of a set with few rare shingles: those and pairs of frequent ones. Both inputs are sorted."""
    size = len(rare) + len(frequent)
    needed = size * (100 - percent) // 100 + 1
    out = [rare]
    # The larger set of a pair decides how many classes there are; it has at most size / threshold.
    for band in {size.bit_length(), (size * 100 // percent).bit_length()}:
        classes = (frequent >> np.uint64(20)) % np.uint64(max(1, 2**band // 8))
        order = np.argsort(classes, kind="stable")
        repeated = np.zeros(len(frequent), dtype=np.int64)
        repeated[order[1:]] = classes[order[1:]] == classes[order[:-1]]
        length = int(np.searchsorted(np.cumsum(repeated), max(0, needed - len(rare)))) + 1
        order = order[order < length]
        for step in range(1, len(order)):
            same = classes[order[step:]] == classes[order[:-step]]
            if not same.any():
                break
            first, second = frequent[order[:-step][same]], frequent[order[step:][same]]
            out.append(mix(first * np.uint64(3) + mix(second + np.uint64(band))))
    return np.unique(np.concatenate(out))


def _signature_rows(size: int, percent: int, frequent: np.ndarray) -> Callable:
    """Signatures of every set with its key, made odd for a set with few rare shingles."""

    @releasing
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen: set[int] = set()
            for _, run in text_runs(batch.column(0), WHITE_SPACE):
                text, shingle = shingle_sets(run, size)
                sizes, keys = set_keys(text, shingle, len(run))
                new = np.array([key not in seen and not seen.add(key) for key in keys.tolist()])
                at = np.searchsorted(frequent, shingle)
                often = frequent[np.minimum(at, len(frequent) - 1)] == shingle if len(frequent) else np.zeros(len(at), bool)
                order = np.lexsort((shingle, often, text))
                text, shingle, often = text[order], shingle[order], often[order]
                first = np.searchsorted(text, np.arange(len(run) + 1))
                needed = sizes * (100 - percent) // 100 + SHARED_RARE
                n_rare = sizes - np.diff(np.append(0, np.cumsum(often))[first])
                plain = new & (n_rare >= needed)
                keep = plain[text] & (np.arange(len(text)) - first[text] < needed[text])
                signatures, nodes = [shingle[keep]], [keys[text[keep]]]
                for i in np.flatnonzero(new & ~plain & (sizes > 1)):
                    own, middle = shingle[first[i] : first[i + 1]], n_rare[i]
                    signatures.append(class_signatures(own[:middle], own[middle:], percent))
                    nodes.append(np.full(len(signatures[-1]), keys[i] | 1))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(signatures).view(np.int64)), pa.array(np.concatenate(nodes))],
                    names=["signature", "node"],
                )

    return rows


@releasing
def _shared_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of (key, node) rows in order, the distinct ones whose key another node has too. The first and
    last row of a partition pass unseen: a few too many do no harm."""
    held = None
    for batch in batches:
        if not batch.num_rows:
            continue
        key, node = batch.column(0).to_numpy(), batch.column(1).to_numpy()
        passes = held is None
        if held is not None:
            key, node, passes = np.append(held[0], key), np.append(held[1], node), held[2]
        new = np.append(True, (key[1:] != key[:-1]) | (node[1:] != node[:-1]))
        key, node = key[new], node[new]
        same = key[1:] == key[:-1]
        keep = np.append(passes, same)
        keep[:-1] |= same
        done = np.flatnonzero(keep[:-1])
        yield pa.RecordBatch.from_arrays([pa.array(key[done]), pa.array(node[done])], names=batch.schema.names)
        held = (key[-1], node[-1], bool(keep[-1]))
    if held is not None:
        yield pa.RecordBatch.from_arrays([pa.array([held[0]]), pa.array([held[1]])], names=batch.schema.names)


def shared_rows(rows: DataFrame) -> DataFrame:
    """The rows whose first column has several values in the second. Rows of one key may lie in many
    tasks, so no key is too frequent."""
    kind = ", ".join(f"{name} long" for name in rows.columns)
    return rows.repartitionByRange(*rows.columns).sortWithinPartitions(*rows.columns).mapInArrow(_shared_rows, kind)


def _shingle_rows(size: int) -> Callable:
    @releasing
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes = batch.column(0).to_numpy()
            for row, run in text_runs(batch.column(1), WHITE_SPACE):
                text, shingle = shingle_sets(run, size)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(shingle.view(np.int64)), pa.array(nodes[row + text])], names=["shingle", "node"]
                )

    return rows


def set_bitmaps(text: np.ndarray, shingle: np.ndarray, texts: int) -> np.ndarray:
    """One row of BITMAP_WORDS integers a text, in which each of its shingles has flipped one bit."""
    bit = mix(shingle) % np.uint64(64 * BITMAP_WORDS)
    flips = np.bincount(text * 64 * BITMAP_WORDS + bit.astype(np.int64), minlength=texts * 64 * BITMAP_WORDS)
    return np.packbits((flips % 2).astype(np.uint8)).view(np.int64).reshape(texts, BITMAP_WORDS)


def _bitmaps(size: int):
    @releasing
    def bitmaps(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            rows = [set_bitmaps(*shingle_sets(run, size), len(run)) for _, run in text_runs(texts, WHITE_SPACE)]
            words = np.concatenate(rows).ravel() if rows else np.zeros(0, np.int64)
            yield pa.ListArray.from_arrays(pa.array(np.arange(len(texts) + 1) * BITMAP_WORDS, pa.int32()), pa.array(words))

    return F.arrow_udf(bitmaps, "array<long>").asNondeterministic()


def _similar(size: int, percent: int):
    def sets(texts: pa.Array) -> list[np.ndarray]:
        out = []
        for _, run in text_runs(texts, WHITE_SPACE):
            text, shingle = shingle_sets(run, size)
            out += np.split(shingle, np.searchsorted(text, np.arange(1, len(run))))
        return out

    @releasing
    def similar(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for left, right in batches:
            out = []
            for a, b in zip(sets(left), sets(right)):
                common = len(np.intersect1d(a, b, assume_unique=True))
                out.append(100 * common >= percent * (len(a) + len(b) - common))
            yield pa.array(out, pa.bool_())

    return F.arrow_udf(similar, "boolean").asNondeterministic()


def near_duplicate_groups(
    docs: DataFrame,
    work_folder: str,
    shingle_words: int = SHINGLE_WORDS,
    percent: int = THRESHOLD_PERCENT,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return ``doc_id, n_shingles, component_id`` for every row.

    ``n_shingles`` counts the distinct runs of ``shingle_words`` words (separated by ASCII white space,
    A-Z read as a-z); fewer words make one shingle. Documents link when their sets have a Jaccard
    similarity of ``percent`` per cent or more, and ``component_id`` is the smallest id that links reach.
    Texts that are null or without words have no shingles and stand alone. A null id counts as the
    smallest, and rows that share an id are compared like any others.

    Sets are compared as 64-bit hashes. ``work_folder`` is a new folder on shared storage.
    """
    spark = docs.sparkSession
    texts = docs.select(
        F.coalesce(F.col(id_column).cast("long"), F.lit(NO_ID)).alias("doc"),
        F.xxhash64(text_column).alias("text_key"),
        F.col(text_column).alias("text"),
    )

    def stored(name: str, frame: DataFrame) -> DataFrame:
        frame.write.parquet(f"{work_folder}/{name}")
        return spark.read.schema(frame.schema).parquet(f"{work_folder}/{name}")

    found = stored("nodes", texts.mapInArrow(_node_rows(shingle_words), NODE_SCHEMA))
    nodes = found.where("node is not null").select("doc", "text_key", "node", "n_shingles")
    often = found.where("shingle is not null").groupBy("shingle").agg(F.sum("times").alias("times"))
    often = often.orderBy(F.desc("times"), "shingle").limit(FREQUENT_SHINGLES).select("shingle").toArrow()
    frequent = np.sort(often.column(0).to_numpy().view(np.uint64))

    signatures = texts.select("text").mapInArrow(_signature_rows(shingle_words, percent, frequent), "signature long, node long")
    shared = stored("signatures", shared_rows(signatures))
    enough = shared.groupBy("node").agg(F.count("*").alias("times")).where(f"times >= {SHARED_RARE} or node % 2 <> 0")
    shared = shared.join(enough, "node").select("signature", F.shiftleft(F.shiftright("node", 1), 1).alias("node"))
    first = (
        nodes.where("n_shingles > 0")
        .groupBy("node")
        .agg(F.min(F.struct("doc", "text_key")).alias("first"), F.first("n_shingles").alias("size"))
        .select("node", "first.*", "size")
    )
    involved = shared.select("node").distinct().join(first, "node")
    compared = texts.join(involved, ["doc", "text_key"]).groupBy("node").agg(F.first("size").alias("size"), F.first("text").alias("text"))
    compared = stored("texts", compared.withColumn("bits", _bitmaps(shingle_words)("text")))

    # Shingles that no other of these texts has can't be common to a pair, which bounds its similarity.
    common = shared_rows(compared.select("node", "text").mapInArrow(_shingle_rows(shingle_words), "shingle long, node long"))
    common = common.groupBy("node").agg(F.count("*").alias("common"))
    bounded = compared.select("node", "size").join(common, "node").where(f"100 * common >= {percent} * size")
    rows = stored("rows", shared.join(bounded, "node"))
    possible = f"{100 + percent} * least(a.common, b.common) >= {percent} * (a.size + b.size)"
    differing = " + ".join(f"bit_count(a.bits[{i}] ^ b.bits[{i}])" for i in range(BITMAP_WORDS))
    close = f"{100 + percent} * ({differing}) <= {100 - percent} * (a.size + b.size)"

    def linked(pairs: DataFrame) -> DataFrame:
        left = compared.select(F.col("node").alias("a"), F.col("text").alias("text_a"))
        right = compared.select(F.col("node").alias("b"), F.col("text").alias("text_b"))
        both = pairs.join(left, "a").join(right, "b")
        return both.where(_similar(shingle_words, percent)("text_a", "text_b")).select("a", "b")

    def paired(left: DataFrame, right: DataFrame, condition: str) -> DataFrame:
        both = left.alias("a").join(right.alias("b"), F.expr(f"a.signature = b.signature and {condition} and {possible}"))
        return both.select(F.least("a.node", "b.node").alias("a"), F.greatest("a.node", "b.node").alias("b")).distinct()

    # The text with the most in common with others is the likeliest to be what the others are copies of.
    centre = rows.groupBy("signature").agg(F.max(F.struct(F.col("common") / F.col("size"), "node", "common", "size")).alias("centre"))
    stars = stored("stars", paired(rows, centre.select("signature", "centre.*"), "a.node <> b.node"))
    links = stored("links", linked(stars))
    roots = connected_components(links)

    # What is left: pairs of different components. One of the two is outside the signature's first root.
    placed = rows.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    ends = placed.groupBy("signature").agg(F.min("root").alias("low"), F.max("root").alias("high"), F.min("size").alias("least"))
    left = placed.join(ends.where("low <> high"), "signature").where(f"{100 + percent} * common >= {percent} * (size + least)")
    left = left.join(compared.select("node", "bits"), "node")
    pairs = paired(left.where("root <> low"), left, f"a.root <> b.root and {close}").join(stars, ["a", "b"], "left_anti")
    more = stored("more_links", linked(pairs))
    if not more.isEmpty():
        roots = connected_components(links.unionByName(more))

    groups = roots.join(first, "node").groupBy("root").agg(F.min("doc").alias("least"))
    least = first.join(roots, "node", "left").join(groups, "root", "left")
    least = least.select("node", F.coalesce("least", "doc").alias("least"))
    return nodes.join(least, "node", "left").select(
        F.when(F.col("doc") != NO_ID, F.col("doc")).alias("doc_id"),
        "n_shingles",
        F.when(F.coalesce("least", "doc") != NO_ID, F.coalesce("least", "doc")).alias("component_id"),
    )
