"""Token counts of whole texts through a digest cache.

A text is looked up by the digest of its normalised content and the digest of the tokenizer file.
Only texts whose pair of digests is not stored yet are encoded, each distinct one once, and their
counts are appended to the cache. Corpora that overlap with earlier ones cost only the new texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CACHE_SCHEMA = "tokenizer binary, content binary, n_tokens long"


def null_as_empty(text: Column) -> Column:
    """The normalisation of a tokenizer that keeps every character: only null changes."""
    return F.coalesce(text, F.lit(""))


def _counter(model: bytes):
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        import sentencepiece

        processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        for texts in batches:
            yield pa.array((len(processor.encode(text.as_py())) for text in texts), pa.int64())

    return F.arrow_udf(count, "long")


def count_tokens(
    docs: DataFrame,
    model_path: str,
    cache_path: str,
    id_column: str = "doc_id",
    text_column: str = "text",
    normalise: Callable[[Column], Column] = null_as_empty,
) -> DataFrame:
    """Return ``doc_id, n_bytes, n_tokens`` for every row.

    ``model_path`` is a sentencepiece model that the calling process can read; tasks get its
    content. ``cache_path`` is a folder on shared storage, created if absent; entries of other
    tokenizers in it are left alone. ``normalise`` must not change a text's number of tokens.

    No begin or end tokens are counted. A null or empty text has 0 bytes and 0 tokens. Rows are kept
    one for one, also with null or repeated ids. Two writers may store the same entry; readers take
    one.
    """
    spark = docs.sparkSession
    with open(model_path, "rb") as file:
        model = file.read()
    tokenizer = F.lit(hashlib.sha256(model).digest())
    text = normalise(F.col(text_column))
    texts = docs.select(F.unhex(F.sha2(text, 256)).alias("content"), text.alias("normalised"))

    spark.createDataFrame([], CACHE_SCHEMA).write.mode("ignore").parquet(cache_path)
    stored = spark.read.schema(CACHE_SCHEMA).parquet(cache_path).where(F.col("tokenizer") == tokenizer)
    misses = texts.join(stored, "content", "left_anti").groupBy("content").agg(F.first("normalised").alias("normalised"))
    misses.select(
        tokenizer.alias("tokenizer"), "content", _counter(model)("normalised").alias("n_tokens")
    ).write.mode("append").parquet(cache_path)

    counts = (
        spark.read.schema(CACHE_SCHEMA)
        .parquet(cache_path)
        .where(F.col("tokenizer") == tokenizer)
        .groupBy("content")
        .agg(F.max("n_tokens").alias("n_tokens"))
    )
    return (
        docs.select(
            F.col(id_column).alias("doc_id"),
            F.octet_length(null_as_empty(F.col(text_column))).cast("long").alias("n_bytes"),
            F.unhex(F.sha2(text, 256)).alias("content"),
        )
        .join(counts, "content")
        .select("doc_id", "n_bytes", "n_tokens")
    )
