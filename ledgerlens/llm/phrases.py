"""Phrases whose words stand together far more often than their own frequency explains.

Word pairs are counted task by task over about a million words at a time. The words of such a stretch are
numbered by frequency, so common pairs crowd into few tiles of the pair table. Crowded tiles are counted
with one addressed array each, all other pairs by sorting. Pairs that are frequent in the whole corpus are
then numbered the same way and paired with the word after them, which counts phrases of three words.
Spark adds up the counts of all stretches.

A phrase is frequent only if its parts are. So each pass skips what a bit array of fixed size rules out;
the array may let rare parts through, whose exact counts then drop them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.text_arrays import byte_set, mix, text_runs

BREAKS = b".,;:!?\n\v\f\r"
WORD_PATTERN = r"[^.,;:!?\x0A-\x0D\x20\x09]+"
SEPARATORS = byte_set(BREAKS + b" \t")
BREAKS_PIECE = byte_set(BREAKS)
STRETCH_WORDS = 1 << 20
TILE_BITS = 10
FILTER_BITS = 26
SALTS = 64


def by_frequency(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number the distinct values from the most frequent on: every value's number, and the value of each."""
    distinct, places, counts = np.unique(values, return_inverse=True, return_counts=True)
    order = np.argsort(-counts, kind="stable")
    numbers = np.empty(len(order), dtype=np.int64)
    numbers[order] = np.arange(len(order))
    return numbers[places], distinct[order]


def count_pairs(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct pairs of two columns of numbers, and how often each occurs."""
    side = 1 << TILE_BITS
    if len(left) == 0:
        return left, right, np.zeros(0, dtype=np.int64)
    across = (int(right.max()) >> TILE_BITS) + 1
    tiles = (left >> TILE_BITS) * across + (right >> TILE_BITS)
    crowded = np.flatnonzero(np.bincount(tiles) >= side * side // 8)
    found = []
    for tile in crowded:
        inside = tiles == tile
        counts = np.bincount((left[inside] & (side - 1)) << TILE_BITS | right[inside] & (side - 1))
        cells = np.flatnonzero(counts)
        base = (tile // across) << TILE_BITS, (tile % across) << TILE_BITS
        found.append((base[0] + (cells >> TILE_BITS), base[1] + (cells & (side - 1)), counts[cells]))
    sparse = ~np.isin(tiles, crowded)
    pairs, counts = np.unique(left[sparse] << 32 | right[sparse], return_counts=True)
    found.append((pairs >> 32, pairs & 0xFFFFFFFF, counts))
    return tuple(np.concatenate(parts) for parts in zip(*found))


def text_hashes(texts: pa.Array) -> np.ndarray:
    """One 64-bit hash a text, that of a word if the text is one."""
    found = np.zeros(len(texts), dtype=np.uint64)
    for row, run in text_runs(texts, np.zeros(256, dtype=bool)):
        counts = run.word_counts()
        found[row : row + len(run)][counts > 0] = run.word_hashes()
    return found


def word_of(lang_hash: np.ndarray, word_hash: np.ndarray) -> np.ndarray:
    return mix(word_hash + mix(lang_hash))


def pair_of(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return mix(first + mix(second))


def _word_keys(lang: pa.Array, word: pa.Array) -> pa.Array:
    return pa.array(word_of(text_hashes(lang), text_hashes(word)).view(np.int64))


def _pair_keys(first: pa.Array, second: pa.Array) -> pa.Array:
    return pa.array(pair_of(*(np.asarray(side).view(np.uint64) for side in (first, second))).view(np.int64))


def bit_filter(keys: DataFrame) -> np.ndarray:
    """A bit for each value that some key in the only column has in its lowest bits; 8 MB, whatever the table's size."""
    bit = F.col(keys.columns[0]).bitwiseAND((1 << FILTER_BITS) - 1)
    one = F.expr("shiftleft(1L, cast(bit & 63 as int))")
    groups = keys.select(bit.alias("bit")).groupBy(F.shiftright("bit", 6).alias("at")).agg(F.bit_or(one).alias("bits"))
    rows = groups.toArrow()
    bits = np.zeros(1 << (FILTER_BITS - 6), dtype=np.int64)
    bits[rows["at"].to_numpy()] = rows["bits"].to_numpy()
    return bits.view(np.uint64)


def may_hold(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    bit = keys & np.uint64((1 << FILTER_BITS) - 1)
    return (bits[bit >> np.uint64(6)] >> (bit & np.uint64(63)) & np.uint64(1)).astype(bool)


def _stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All words of a task as keys, with whether the next word goes on in the same piece of text."""
    words, joined, size = [], [], 0
    for batch in batches:
        langs = text_hashes(batch.column(0))
        for row, run in text_runs(batch.column(1), SEPARATORS):
            hashes = run.word_hashes(fold_case=True)
            words.append(word_of(np.repeat(langs[row : row + len(run)], run.word_counts()), hashes))
            breaks = np.append(0, np.cumsum(BREAKS_PIECE[run.data]))
            goes_on = np.zeros(len(hashes), dtype=bool)
            goes_on[:-1] = breaks[run.starts[1:]] == breaks[run.ends[:-1]]
            ends = run.first[1:][run.word_counts() > 0] - 1
            goes_on[ends] = False
            joined.append(goes_on)
            size += len(hashes)
            if size >= STRETCH_WORDS:
                yield np.concatenate(words), np.concatenate(joined)
                words, joined, size = [], [], 0
    if size:
        yield np.concatenate(words), np.concatenate(joined)


def _count_phrases(texts: DataFrame, length: int, frequent_words: np.ndarray, frequent_pairs: np.ndarray | None) -> DataFrame:
    """``w1, w2[, w3], n``: the phrases of that many words whose parts may be frequent, as word keys."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words, joined in _stretches(batches):
            known = may_hold(frequent_words, words)
            starts = np.flatnonzero(joined[:-1] & known[:-1] & known[1:])
            if length == 3:
                held = np.zeros(len(words), dtype=bool)
                held[starts] = may_hold(frequent_pairs, pair_of(words[starts], words[starts + 1]))
                starts = np.flatnonzero(held[:-1] & held[1:])
            numbers, distinct = by_frequency(words)
            left, right = numbers[starts], numbers[starts + length - 1]
            if length == 3:
                left, pairs = by_frequency(numbers[starts] << 32 | numbers[starts + 1])
                left, right, counts = count_pairs(left, right)
                columns = [pairs[left] >> 32, pairs[left] & 0xFFFFFFFF, right]
            else:
                left, right, counts = count_pairs(left, right)
                columns = [left, right]
            arrays = [pa.array(distinct[column].view(np.int64)) for column in columns] + [pa.array(counts, pa.int64())]
            yield from pa.table(arrays, names=[*names, "n"]).to_batches(max_chunksize=1 << 16)

    names = [f"w{i + 1}" for i in range(length)]
    return texts.mapInArrow(count, ", ".join(f"{name} long" for name in [*names, "n"])).groupBy(*names).agg(F.sum("n").alias("n"))


def _score(a: str, left: str, right: str) -> Column:
    """Exact up to counts of 15 digits."""
    a, left, right = (f"cast({name} as decimal(15, 0))" for name in (a, left, right))
    return F.expr(f"{a} * {a} * 1000000 div ({left} * {right})")


def mine_phrases(
    docs: DataFrame,
    folder: str,
    lang_column: str = "lang",
    text_column: str = "text",
    least_count: int = 10,
    most_rows: int = 2000,
) -> DataFrame:
    """The highest-scoring phrases of two and three words of each language.

    Texts are lower-cased (A-Z) and split into pieces at ``. , ; : ! ?`` and line breaks; a phrase lies within
    a piece. ``a`` counts the phrase. Of its possible cuts into two parts, which occur ``l`` and ``r`` times, the
    one with the lowest ``score``, floor(1000000 * a * a / (l * r)), counts, the earliest of equals. A phrase
    found fewer than ``least_count`` times is left out, and so is a pair if at least half of its occurrences
    lie in one frequent longer phrase. ``rank`` orders by score, then ``a``, then the phrase; ``n`` counts all
    words of the language. Language null is ``und``; null texts have no words. A language without frequent
    phrases has no rows. Stored intermediate rows go below ``folder``.
    """
    spark = docs.sparkSession
    texts = docs.select(F.coalesce(F.col(lang_column).cast("string"), F.lit("und")).alias("lang"), F.col(text_column).alias("text"))
    capitals = "".join(map(chr, range(65, 91)))
    words = F.regexp_extract_all(F.translate("text", capitals, capitals.lower()), F.lit(WORD_PATTERN), F.lit(0))
    texts.select("lang", F.explode(words).alias("word")).groupBy("lang", "word").agg(F.count("*").alias("f")).write.parquet(
        f"{folder}/words"
    )
    counted = spark.read.parquet(f"{folder}/words")
    key = F.arrow_udf(_word_keys, "long")("lang", "word")
    counted.where(F.col("f") >= least_count).withColumn("key", key).write.parquet(f"{folder}/frequent-words")
    frequent = spark.read.parquet(f"{folder}/frequent-words")
    word_filter = bit_filter(frequent.select("key"))

    pairs = _count_phrases(texts, 2, word_filter, None).where(F.col("n") >= least_count)
    first, second = (frequent.select(F.col("key").alias(f"w{i}"), "lang", F.col("word").alias(f"word{i}"), F.col("f").alias(f"f{i}")) for i in (1, 2))
    pairs.join(first, "w1").join(second.drop("lang"), "w2").withColumn("key", F.arrow_udf(_pair_keys, "long")("w1", "w2")).write.parquet(
        f"{folder}/pairs"
    )
    pairs = spark.read.parquet(f"{folder}/pairs")

    triples = _count_phrases(texts, 3, word_filter, bit_filter(pairs.select("key"))).where(F.col("n") >= least_count)
    triples.write.parquet(f"{folder}/triples")
    triples = spark.read.parquet(f"{folder}/triples")

    within = triples.select("w1", "w2", "n").union(triples.select("w2", "w3", "n")).groupBy("w1", "w2").agg(F.max("n").alias("longer"))
    of_two = (
        pairs.join(within, ["w1", "w2"], "left")
        .where(F.coalesce(100 * F.col("longer") < 50 * F.col("n"), F.lit(True)))
        .select("lang", F.concat_ws(" ", "word1", "word2").alias("phrase"), F.col("n").alias("a"), F.col("f1").alias("l"), F.col("f2").alias("r"))
        .withColumn("score", _score("a", "l", "r"))
    )
    head = pairs.select("w1", "w2", "lang", "word1", "word2", "f1", F.col("n").alias("f12"))
    tail = pairs.select(F.col("w1").alias("w2"), F.col("w2").alias("w3"), F.col("word2").alias("word3"), F.col("f2").alias("f3"), F.col("n").alias("f23"))
    cuts = triples.join(head, ["w1", "w2"]).join(tail, ["w2", "w3"])
    early, late = _score("n", "f1", "f23"), _score("n", "f12", "f3")
    of_three = cuts.select(
        "lang",
        F.concat_ws(" ", "word1", "word2", "word3").alias("phrase"),
        F.col("n").alias("a"),
        F.when(early <= late, F.col("f1")).otherwise(F.col("f12")).alias("l"),
        F.when(early <= late, F.col("f23")).otherwise(F.col("f3")).alias("r"),
        F.least(early, late).alias("score"),
    )

    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    # The best of each share of a language's phrases hold the best of all.
    share = F.pmod(F.xxhash64("phrase"), F.lit(SALTS))
    best = of_two.unionByName(of_three).withColumn("place", F.row_number().over(Window.partitionBy("lang", share).orderBy(*order)))
    ranked = best.where(F.col("place") <= most_rows).withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)))
    sizes = counted.groupBy("lang").agg(F.sum("f").alias("n"))
    return (
        ranked.where(F.col("rank") <= most_rows)
        .join(sizes, "lang")
        .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
    )
