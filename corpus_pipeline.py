"""Prepare a corpus for training: from raw documents to token ids.

``STAGES`` lists the steps in order. Each takes (spark, docs, data_dir), where
``docs`` holds what the step before kept, and returns a DataFrame. All but the
last return the columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeledger.llm import bpe, jobs, mixing, quality, secret_scan, simhash
from tradeledger.session import store_table


def drop_poor_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality ranker accepts."""
    jobs.small_batches(spark)
    ranker = jobs.quality_ranker(spark, quality.measure(docs, "doc_id", "text"), data_dir)
    # The documents travel as one column, so that no name of theirs can clash.
    scored = docs.select(F.struct("*").alias("doc"), quality.feature_column("text").alias("f"))
    return scored.where(ranker.score(F.col("f")) >= quality.THRESHOLD).select("doc.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest id."""
    jobs.small_batches(spark)
    return simhash.keep_one_of_each_group(docs, "doc_id", "text")


def redact_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with a mark in place of every secret."""
    jobs.small_batches(spark)
    clean = docs.withColumn("text", secret_scan.redacted("text"))
    return clean.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents as often as the mix of sources takes them."""
    return mixing.mixed_documents(docs, "text", "source")


def encode_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents with their token ids, packed as unsigned 32-bit integers.

    Columns named ``token_ids`` and ``n_tokens`` are replaced.
    """
    jobs.small_batches(spark)
    ids = bpe.encode(spark, "text", jobs.rank_path())
    return docs.withColumn("token_ids", ids).withColumn(
        "n_tokens", (F.octet_length("token_ids") / 4).cast("long"))


STAGES = [
    ("quality classifier", drop_poor_texts),
    ("SimHash near-dedup", drop_near_copies),
    ("secret scans", redact_secrets),
    ("mixing sources to target weights", mix_sources),
    ("byte-level BPE encoding", encode_texts),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of ``data_dir``, each written before the next reads it."""
    docs = spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")
    for _, stage in STAGES:
        docs = store_table(stage(spark, docs, data_dir), "corpus")
    return docs
