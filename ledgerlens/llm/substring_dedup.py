"""Removal of word sequences that the corpus already has earlier.

Every window of consecutive words gets a Rabin-Karp hash. Equal windows meet through a range sort on
(hash, document, position), which spreads even one very frequent window over many tasks; all but
the first of them are repeats, and overlapping repeats merge into maximal removal intervals.

Two steps keep the shuffle small without missing a window:

- equal whole texts are found first, by digest: all windows of a later copy are repeats;
- each window has an anchor, the smallest hash of the short word runs inside it. Equal windows have
  equal anchors, so only windows whose anchor occurs more than once are hashed and sorted.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.text_arrays import WHITE_SPACE, TextRun, text_runs, window_hashes

WINDOW_WORDS = 20
ANCHOR_WORDS = 5
# Stands for a null id, before all others.
NO_ID = -(2**63)


def sliding_minimum(values: np.ndarray, size: int) -> np.ndarray:
    """Minimum of each ``size`` consecutive values."""
    covered = 1
    while 2 * covered <= size:
        values = np.minimum(values[:-covered], values[covered:])
        covered *= 2
    rest = size - covered
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


def window_anchors(run: TextRun, words: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """The first word of every window of the run, and the window's anchor."""
    starts = run.windows(window)
    short = min(ANCHOR_WORDS, window)
    if not len(starts):
        return starts, np.zeros(0, dtype=np.uint64)
    hashes = window_hashes(words, np.arange(len(words) - short + 1), short)
    return starts, sliding_minimum(hashes, window - short + 1)[starts]


def _anchor_rows(window: int) -> Callable:
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            docs = batch.column(0).to_numpy()
            for row, run in text_runs(batch.column(1), WHITE_SPACE):
                words = run.word_hashes()
                starts, anchors = window_anchors(run, words, window)
                if not len(starts):
                    continue
                hashes = window_hashes(words, starts, window)
                order = np.argsort(hashes)
                equal = hashes[order[1:]] == hashes[order[:-1]]
                repeated = np.zeros(len(starts), dtype=bool)
                repeated[order[1:][equal]] = repeated[order[:-1][equal]] = True
                # A row for each anchor of a document; true last, so that it wins.
                text = run.text_of(starts)
                order = np.lexsort((repeated, anchors, text))
                text, anchors, repeated = text[order], anchors[order], repeated[order]
                last = np.append((anchors[1:] != anchors[:-1]) | (text[1:] != text[:-1]), True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(anchors[last].view(np.int64)), pa.array(docs[row + text[last]]), pa.array(repeated[last])],
                    names=["anchor", "doc", "repeated"],
                )

    return rows


def _shared_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows, sorted by anchor, whose anchor stands in a neighbouring row too. The first and last row of
    a partition pass unseen: a few too many do no harm."""
    held = None
    for batch in batches:
        if not batch.num_rows:
            continue
        if held is not None:
            batch = pa.Table.from_batches([held, batch]).combine_chunks().to_batches()[0]
        anchors = batch.column(0).to_numpy()
        same = anchors[1:] == anchors[:-1]
        keep = batch.column(2).to_numpy(zero_copy_only=False).copy()
        keep[1:] |= same
        keep[:-1] |= same
        if held is None:
            keep[0] = True
        # The last row waits for its next neighbour; one that is already known to pass is marked.
        held = pa.RecordBatch.from_arrays([*batch.slice(len(keep) - 1).columns[:2], pa.array(keep[-1:])], schema=batch.schema)
        yield batch.slice(0, len(keep) - 1).filter(pa.array(keep[:-1])).select([0, 1])
    if held is not None:
        yield held.select([0, 1])


def _window_rows(window: int) -> Callable:
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            docs, variants, shared = batch.column(0).to_numpy(), batch.column(1).to_numpy(), batch.column(3)
            for row, run in text_runs(batch.column(2), WHITE_SPACE):
                words = run.word_hashes()
                starts, anchors = window_anchors(run, words, window)
                keep = np.zeros(len(starts), dtype=bool)
                begins = np.searchsorted(starts, run.first)
                for i in range(len(run)):
                    own = slice(begins[i], begins[i + 1])
                    keep[own] = np.isin(anchors[own].view(np.int64), shared[row + i].values.to_numpy())
                starts = starts[keep]
                text = run.text_of(starts)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(window_hashes(words, starts, window).view(np.int64)),
                        pa.array(docs[row + text]),
                        pa.array(variants[row + text]),
                        pa.array(starts - run.first[text]),
                    ],
                    names=["hash", "doc", "variant", "word"],
                )

    return rows


REPEAT_SCHEMA = "doc long, variant int, word long, part int, first_hash long, last_hash long"


def _later_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows sorted by (hash, doc, variant, word), those that follow one with the same hash and an
    earlier place. A last row tells the partition's first row and its first and last hash."""
    schema = pa.schema(
        [("doc", pa.int64()), ("variant", pa.int32()), ("word", pa.int64()), ("part", pa.int32()),
         ("first_hash", pa.int64()), ("last_hash", pa.int64())]
    )
    first = last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch] if last is None else [last, batch]).combine_chunks()
        hashes, *place = (column.to_numpy() for column in table.columns)
        if first is None:
            first = [int(hashes[0]), *(int(column[0]) for column in place)]
        same = hashes[1:] == hashes[:-1]
        # Rows of equal documents have equal places; such a place stands earlier only once.
        moved = np.any([column[1:] != column[:-1] for column in place], axis=0)
        found = table.slice(1).filter(pa.array(same & moved))
        none = [pa.nulls(found.num_rows, kind) for kind in (pa.int32(), pa.int64(), pa.int64())]
        columns = [column.combine_chunks() for column in found.columns[1:]]
        yield pa.RecordBatch.from_arrays([*columns, *none], schema=schema)
        last = batch.slice(batch.num_rows - 1)
    if first is not None:
        edge = [*first[1:], TaskContext.get().partitionId(), first[0], last.column(0)[0].as_py()]
        yield pa.RecordBatch.from_arrays([pa.array([v], field.type) for v, field in zip(edge, schema)], schema=schema)


def _remover(window: int):
    kind = "struct<n_words: long, n_removed: long, kept: string>"
    arrow_kind = pa.struct([("n_words", pa.int64()), ("n_removed", pa.int64()), ("kept", pa.large_string())])

    def remove(batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, copies, repeats in batches:
            out = []
            for row, run in text_runs(texts, WHITE_SPACE):
                for i in range(len(run)):
                    a, b = run.first[i], run.first[i + 1]
                    change = np.zeros(b - a + 1, dtype=np.int64)
                    if copies[row + i].as_py() and b - a >= window:
                        change[0] = 1
                    elif repeats[row + i].is_valid:
                        at = repeats[row + i].values.to_numpy()
                        np.add.at(change, at, 1)
                        np.add.at(change, at + window, -1)
                    kept = np.cumsum(change[:-1]) == 0
                    words = run.data[run.offsets[i] : run.offsets[i + 1]].tobytes().split()
                    out.append((len(words), int(len(words) - kept.sum()), b" ".join(compress(words, kept)).decode()))
            n_words, n_removed, kept_texts = zip(*out) if out else ((), (), ())
            yield pa.StructArray.from_arrays(
                [pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(kept_texts, pa.large_string())],
                fields=list(arrow_kind),
            )

    return F.arrow_udf(remove, kind)


def _digest(text: Column) -> Column:
    return F.unhex(F.md5(text))


def remove_repeated_windows(
    docs: DataFrame, work_folder: str, window: int = WINDOW_WORDS, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Return ``doc_id, n_words, n_removed, kept``: each text without its repeated windows.

    A window is ``window`` consecutive words (separated by ASCII white space) of one text. It is a repeat
    if the same words also start earlier: in a text with a smaller id, or further up in the same text.
    Every word inside a repeat goes; ``kept`` has the others, joined by one space. Windows are judged on
    the texts as given, not on what is left of them.

    A null text has no words. A null id counts as the smallest. Rows equal in id and text are judged
    alike, as one; different texts under one id are ordered among themselves by digest.
    ``work_folder`` is a new folder on shared storage for the tables between the steps.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col(text_column), F.lit(""))
    texts = docs.select(
        F.coalesce(F.col(id_column).cast("long"), F.lit(NO_ID)).alias("doc"), _digest(text).alias("digest"), text.alias("text")
    )

    # One row a distinct text of an id. Nearly all ids have one text, variant 0.
    known = texts.select("doc", "digest").distinct()
    several = known.groupBy("doc").agg(F.array_sort(F.collect_list("digest")).alias("digests"))
    placed = several.select("doc", F.posexplode("digests").alias("variant", "digest"))
    placed.write.parquet(f"{work_folder}/texts")
    placed = spark.read.parquet(f"{work_folder}/texts")
    first = placed.groupBy("digest").agg(F.min(F.struct("doc", "variant")).alias("first"))
    placed = placed.join(first, "digest").select(
        "doc", "variant", "digest", (F.struct("doc", "variant") != F.col("first")).alias("copy")
    )

    anchors = texts.select("doc", "text").mapInArrow(_anchor_rows(window), "anchor long, doc long, repeated boolean")
    shared = (
        anchors.repartitionByRange("anchor", "doc")
        .sortWithinPartitions("anchor")
        .mapInArrow(_shared_anchors, "anchor long, doc long")
        .groupBy("doc")
        .agg(F.collect_list("anchor").alias("anchors"))
    )
    originals = placed.where(~F.col("copy")).select("doc", "variant", "digest").join(shared, "doc")
    originals.write.parquet(f"{work_folder}/anchors")
    originals = spark.read.parquet(f"{work_folder}/anchors")

    repeats = (
        texts.join(originals, ["doc", "digest"])
        .select("doc", "variant", "text", "anchors")
        .mapInArrow(_window_rows(window), "hash long, doc long, variant int, word long")
        .repartitionByRange("hash", "doc", "variant", "word")
        .sortWithinPartitions("hash", "doc", "variant", "word")
        .mapInArrow(_later_windows, REPEAT_SCHEMA)
    )
    repeats.write.parquet(f"{work_folder}/repeats")
    repeats = spark.read.schema(REPEAT_SCHEMA).parquet(f"{work_folder}/repeats")
    # One row a partition: a window can go on from the end of the one before.
    before = F.lag("last_hash").over(Window.orderBy("part"))
    edges = repeats.where("part is not null").withColumn("before", before).where("first_hash = before")
    words = (
        repeats.where("part is null")
        .select("doc", "variant", "word")
        .unionByName(edges.select("doc", "variant", "word"))
        .groupBy("doc", "variant")
        .agg(F.collect_list("word").alias("repeats"))
    )
    edits = placed.join(words, ["doc", "variant"], "left").where("copy or repeats is not null")
    result = texts.join(edits.select("doc", "digest", "copy", "repeats"), ["doc", "digest"], "left").select(
        F.when(F.col("doc") != NO_ID, F.col("doc")).alias("doc_id"),
        _remover(window)("text", F.coalesce("copy", F.lit(False)), "repeats").alias("result"),
    )
    return result.select("doc_id", "result.*")
