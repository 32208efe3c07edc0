"""Corpus jobs over landed tables: each takes (spark, data_dir) and returns a DataFrame.

``data_dir`` holds the tables as ``<table>.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeledger.llm import (bpe, lexical_search, mixing, pivot_search, quality, repeats, secret_scan, shards, simhash,
                             url_rules, vector_links)
from tradeledger.llm.url_rules import ALLOW, BLOCK, Rule
from tradeledger.session import store_table

RANK_FILE = "byte_bpe_50k.tiktoken"
SHARDS = 40
URL_RULES = [Rule(ALLOW, "com", "/"), Rule(BLOCK, "example.com", "/en/"),
             Rule(ALLOW, "www.example.com", "/en/"), Rule(BLOCK, "net", "/es/"), Rule(BLOCK, "net", "/fr/")]


TEXTS_PER_BATCH = "1000"


def small_batches(spark: SparkSession) -> None:
    """Send texts to Python in batches of 1,000: they are far longer than most values."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", TEXTS_PER_BATCH)


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    small_batches(spark)
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def rank_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document; report token counts and digests of both results."""
    docs = _table(spark, data_dir, "documents")
    both = docs.select("doc_id", bpe.round_trip(spark, "text", rank_path()).alias("t"))
    return both.select("doc_id", (F.octet_length("t.ids") / 4).cast("long").alias("n_tokens"),
                       F.sha2("t.ids", 256).alias("ids_sha256"),
                       F.sha2("t.decoded", 256).alias("decoded_sha256"))


def embedding_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link all embeddings of equal label that are nearly parallel; keep one of each component."""
    found = vector_links.linked_vectors(_table(spark, data_dir, "embeddings"), "vec_id", "label", "embedding")
    return found.withColumnRenamed("id", "vec_id")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffle all documents into shards of equal row counts."""
    text = F.coalesce("text", F.lit("")).cast("binary")
    rows = store_table(_table(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32")), "shards")
    return shards.shuffle_into_shards(rows, SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), F.col("shard").cast("int"),
        F.col("slot").cast("long"), F.lit(None).cast("int").alias("grown_shard"))


def repeated_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every 200-byte string that occurs again from all documents; report what stays."""
    cut = repeats.remove_repeats(_table(spark, data_dir, "documents"), "doc_id", "text")
    return cut.select(F.col("id").alias("doc_id"), "n_bytes", "n_removed", "n_spans",
                      F.sha2("kept", 256).alias("kept_sha256"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge every page's URL by the site rules."""
    pages = _table(spark, data_dir, "pages").select(
        "page_id", url_rules.host_of(F.col("url")).alias("host"), url_rules.path_of(F.col("url")).alias("path"))
    rule = F.col("_rule")
    return pages.withColumn("_rule", url_rules.matching_rule("host", "path", URL_RULES)).select(
        "page_id", F.coalesce("host", F.lit("")).alias("host"), F.coalesce("path", F.lit("")).alias("path"),
        url_rules.rule_name(rule, URL_RULES).alias("rule"), url_rules.verdict(rule, URL_RULES).alias("verdict"))


def held_out(doc_id: Column) -> Column:
    """Documents whose labels no classifier may learn from: a fixed quarter."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def quality_ranker(spark: SparkSession, measured: DataFrame, data_dir: str) -> quality.Ranker:
    labels = _table(spark, data_dir, "labels").where(~held_out(F.col("doc_id")))
    return quality.learn(measured, labels, "doc_id", "quality")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for quality, learning from the labels that are not held out."""
    measured = quality.measure(_table(spark, data_dir, "documents"), "doc_id", "text")
    score = quality_ranker(spark, measured, data_dir).score(F.col("f"))
    return measured.select(F.col("id").alias("doc_id"), held_out(F.col("id")).alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= quality.THRESHOLD).cast("int"))


def mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix all documents to the source weights; report the words taken from each."""
    docs = _table(spark, data_dir, "documents")
    sized = docs.select("doc_id", "source", mixing.word_count("text").alias("size"),
                        mixing.mix_key("doc_id", "text").alias("key"))
    return mixing.mix(store_table(sized, "mix")).select("doc_id", "size", "source_size", "target", "taken")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group all documents whose SimHash fingerprints are at most two bits apart."""
    groups = simhash.near_duplicate_groups(_table(spark, data_dir, "documents"), "doc_id", "text")
    digits = F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    return groups.select(F.col("id").alias("doc_id"), digits.alias("fingerprint"), "component_id")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find secrets in every document; report counts and places."""
    docs = _table(spark, data_dir, "documents").select("doc_id", secret_scan.secrets("text").alias("found"))
    plain = F.filter("found", lambda s: s["kind"].isin(*secret_scan.PLAIN))
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long")
    joined = lambda spans: F.array_join(F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return docs.select("doc_id", *[count(kind).alias(f"n_{kind}") for kind in secret_scan.PLAIN],
                       F.sha2(joined(plain).cast("binary"), 256).alias("base_sha256"),
                       joined(F.col("found")).alias("spans"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 embeddings with the largest inner product with every twentieth one, in 64ths."""
    scaled = F.transform("embedding", lambda x: F.when(F.abs(x) < float("inf"), F.floor(x.cast("double") * 64)))
    found = pivot_search.top_products(_table(spark, data_dir, "embeddings"), "vec_id", scaled, F.col("vec_id") % 20 == 0, 20)
    return found.withColumnRenamed("id", "vec_id")


def best_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 documents that match each benchmark item best."""
    return lexical_search.ranked_documents(
        _table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"), 10)
