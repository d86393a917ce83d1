"""The operations of this package over a folder of tables, as functions of (spark, folder)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spikewatch.llm import (exact_duplicates, mixing, near_duplicates, packing, repeated_passages,
                            secrets, sharding, top_k, toxicity, url_rules)

SHARDS = 24
URL_RULES = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow",
             "net/es/": "block", "net/fr/": "block"}


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def text_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the first document of equal text, and whether it is kept."""
    return exact_duplicates.mark_copies(documents(spark, folder).select("doc_id", "text")).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's shard by its key, and the shard it would have with one shard more."""
    text = F.coalesce("text", F.lit(""))
    docs = documents(spark, folder).select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    placed = sharding.assign_shards(docs, "doc_id", SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard",
                         F.col("slot").cast("long").alias("slot"),
                         sharding.rendezvous_shard(F.col("doc_id"), [1.0] * (SHARDS + 1)).alias("grown_shard"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix of 1.5 times the corpus takes from each document, at most two epochs a source."""
    docs = documents(spark, folder).select("doc_id", "text", "source")
    weights = mixing.cycled_weights(docs, "source", [5, 2, 1])
    mixed = mixing.mix_sources(docs, weights, share=1.5, max_epochs=2)
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each part of each document's tokens lies in training sequences of 2048 tokens."""
    parts = packing.token_parts(documents(spark, folder), os.environ["TOKENIZER_DIR"])
    return packing.pack(parts.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"))


def held_out(doc_id: Column) -> Column:
    """One document in five, by its id, is never learned from."""
    return F.crc32(doc_id.cast("string")) % 5 == 0


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity, learned from the labelled documents that are not held out."""
    docs = documents(spark, folder).select("doc_id", "text")
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(~held_out(F.col("doc_id")))
    scored = toxicity.score(docs, toxicity.fit(docs, labels))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's group of near duplicates: 85 % or more of their three-word shingles are shared."""
    return near_duplicates.near_duplicates(documents(spark, folder), width=3, percent=85).select(
        "doc_id", "n_shingles", "component_id", "kept")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest other vectors of every fiftieth vector."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    return top_k.nearest(vectors, vectors.where("vec_id % 50 = 0"), k=5).select("query_id", "rank", "vec_id", "score")


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL is allowed, by rule or by what its host's rules say of similar paths."""
    pages = spark.read.parquet(f"{folder}/pages.parquet")
    return url_rules.judge_urls(pages, URL_RULES).select("page_id", "host", "path", "rule", "verdict")


def unrepeated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages of 20 or more words that start earlier in the corpus."""
    cut = repeated_passages.drop_repeats(documents(spark, folder), width=20)
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def listed(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds secrets."""
    docs = documents(spark, folder).select("doc_id", "text")
    found = secrets.find_secrets(docs, secrets.fit(docs))

    def of_kind(kind: str) -> Column:
        return F.filter("secrets", lambda s: s["kind"] == kind)

    fixed = F.filter("secrets", lambda s: s["kind"] != "tagged")
    counts = [F.size(of_kind(kind)).cast("long").alias(f"n_{kind}") for kind in ("assign", "access", "hex")]
    return found.select("doc_id", *counts, F.sha2(listed(fixed), 256).alias("base_sha256"),
                        listed(F.col("secrets")).alias("spans"))
