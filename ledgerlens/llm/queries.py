"""The corpus operators applied to whole stored tables, each reduced to comparable columns."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.decontamination import benchmark_matches
from ledgerlens.llm.html_extraction import page_text
from ledgerlens.llm.language_id import fit_language_model, language_of
from ledgerlens.llm.ngram_join import near_duplicate_groups
from ledgerlens.llm.phrases import mine_phrases
from ledgerlens.llm.piece_encoding import encode_texts
from ledgerlens.llm.quality_classifier import TRAINING_DOCUMENTS, fit_quality_model, quality_of
from ledgerlens.llm.quality_rules import judge_documents
from ledgerlens.llm.source_mixing import write_mixture
from ledgerlens.llm.substring_dedup import remove_repeated_windows
from ledgerlens.llm.token_counts import count_tokens
from ledgerlens.llm.token_files import read_token_checksums, write_token_files
from ledgerlens.session import run_folder

CONTEXT_TOKENS = 4096


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def in_fold(folds: int, fold: int) -> Column:
    """Whether a document belongs to one of ``folds`` fixed parts of the corpus."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold, F.lit(False))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document, and whether they exceed a context of 4096."""
    docs = read_table(spark, folder, "documents")
    counts = count_tokens(docs, tokenizer_file("piece_bpe_32k.model"), run_folder(spark, "token-counts"))
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def document_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """The corpus written as packed token ids and read back: place, length and checksum by document."""
    files = run_folder(spark, "token-files")
    write_token_files(read_table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"), files)
    return read_token_checksums(spark, files)


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that stand in a passage of a benchmark item, and the items found."""
    match = benchmark_matches(read_table(spark, folder, "benchmark"))
    found = read_table(spark, folder, "documents").select("doc_id", match(F.col("text")).alias("match"))
    items = F.array_sort(F.transform("match.items", lambda item: item.cast("string")))
    return found.select(
        "doc_id",
        "match.n_words",
        "match.n_hit",
        F.size("match.items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", items), 256).alias("items_sha256"),
        (F.col("match.n_hit") > 0).alias("contaminated"),
        "match.longest",
    )


def repeated_window_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document left when all sequences that the corpus has earlier are removed."""
    result = remove_repeated_windows(read_table(spark, folder, "documents"), run_folder(spark, "repeated-windows"))
    return result.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Shingles of every document and the smallest id in its group of near duplicates."""
    return near_duplicate_groups(read_table(spark, folder, "documents"), run_folder(spark, "near-duplicates"))


def document_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Word statistics of every document and whether they are usual for its language and source."""
    judged = judge_documents(read_table(spark, folder, "documents"), run_folder(spark, "quality-rules"))
    return judged.withColumn("kept", F.coalesce("kept", F.lit(False)))


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document the weighted mixture of all sources takes."""
    return write_mixture(read_table(spark, folder, "documents"), run_folder(spark, "source-mixture"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, by a model that has not seen the held-out quarter."""
    docs = read_table(spark, folder, "documents")
    model = fit_language_model(docs.where(~in_fold(4, 2)))
    found = docs.select("doc_id", in_fold(4, 2).alias("held_out"), language_of(model)("text").alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def page_main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every stored web page."""
    pages = read_table(spark, folder, "pages").select("page_id", "url", page_text()("html").alias("text"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of every document, by a model that has not seen the held-out third of the labels."""
    docs = read_table(spark, folder, "documents")
    labels = read_table(spark, folder, "labels").where(~in_fold(3, 1)).select("doc_id", "quality")
    # The model uses no more documents than TRAINING_DOCUMENTS; twice as many leave room for those it passes over.
    picked = labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(2 * TRAINING_DOCUMENTS)
    model = fit_quality_model(docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id"))
    scored = docs.select("doc_id", in_fold(3, 1).alias("held_out"), quality_of(model)("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_piece_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's SentencePiece ids and the text they decode to, as a count and two digests."""
    model = tokenizer_file("piece_bpe_32k.model")
    encoded = encode_texts(read_table(spark, folder, "documents"), model, outputs=("packed_ids", "decoded"))
    return encoded.select(
        "doc_id",
        (F.octet_length("packed_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("packed_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of two and three words most typical of each language."""
    return mine_phrases(read_table(spark, folder, "documents"), run_folder(spark, "phrases"))
