"""A document corpus turned into a packed, weighted and deduplicated training set.

``STAGES`` lists the stages in order. Each takes the session, the documents that the stage before kept
and the folder of the stored tables. All but the last return documents with unchanged columns; the last
writes the token files and returns where each document lies in them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.decontamination import remove_contaminated
from ledgerlens.llm.language_id import fit_language_model, language_of
from ledgerlens.llm.ngram_join import near_duplicate_groups
from ledgerlens.llm.queries import read_table, tokenizer_file
from ledgerlens.llm.source_mixing import mix_sources
from ledgerlens.llm.token_files import read_token_checksums, write_token_files
from ledgerlens.session import run_folder, scratch_folder

LEAST_LANGUAGE_SCORE = 0.5


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents whose language can't be told: without letters, in an unknown script or of very few words.

    Texts that mix languages stay, and so do long ones in a language the model has not learned.
    """
    language = language_of(fit_language_model(docs))(F.col("text"))
    return docs.where(language["score"] >= LEAST_LANGUAGE_SCORE)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates, whatever the ids of its members.

    Ids may be missing or shared, so every row gets a key of its own. The keys are stored: computed
    twice, they could fall on other rows. That copy of the documents stays for as long as the result is
    read, so it is packed tightly; what the comparison stores goes as soon as the kept keys are known.
    """
    work = run_folder(spark, "pipeline-duplicates")
    columns = [F.col(f"`{name}`") for name in docs.columns]
    rows = docs.select(F.monotonically_increasing_id().alias("key"), F.struct(*columns).alias("doc"))
    rows.write.option("compression", "zstd").parquet(f"{work}/keyed")
    keyed = spark.read.parquet(f"{work}/keyed")
    texts = keyed.select("key", F.col("doc.text").alias("text"))
    with scratch_folder(spark, "pipeline-groups") as scratch:
        groups = near_duplicate_groups(texts, scratch, id_column="key")
        groups.where("doc_id = component_id").select(F.col("doc_id").alias("key")).write.parquet(f"{work}/first")
    first = spark.read.parquet(f"{work}/first")
    return keyed.join(first, "key", "left_semi").select("doc.*")


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    return remove_contaminated(docs, read_table(spark, folder, "benchmark"))


def mix_by_source(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents until the sources hold their target weights."""
    return mix_sources(docs, run_folder(spark, "pipeline-mixture"))


def pack_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Write the token files and return each document's place, length and checksum in them.

    The mixture lies shard by shard, shuffled, in the files that the stage before wrote. Their names and
    the rows' places in them give that order.
    """
    files = run_folder(spark, "pipeline-tokens")
    order = [F.col("_metadata.file_name"), F.col("_metadata.row_index")]
    write_token_files(docs, tokenizer_file("byte_bpe_50k.json"), files, order=order)
    return read_token_checksums(spark, files)


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark passages", drop_benchmark_passages),
    ("source mixture", mix_by_source),
    ("token files", pack_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the stored documents; each one's result is written before the next starts."""
    docs = read_table(spark, folder, "documents")
    work = run_folder(spark, "pipeline")
    for place, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{work}/{place}")
        docs = spark.read.parquet(f"{work}/{place}")
    return docs
