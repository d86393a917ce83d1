"""Exact duplicates, found by comparing whole texts in salted groups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spikewatch.llm.components import named_apart

SALTS = 16


def normalised(text: Column) -> Column:
    """``text`` with every run of spaces and ``\\x09-\\x0D`` as one space; null is empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def mark_copies(docs: DataFrame, key: str = "doc_id", text: str = "text", salts: int = SALTS) -> DataFrame:
    """Add ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` to every document.

    Documents are equal when their :func:`normalised` texts are. Of equal
    documents, those with the smallest key are kept. Texts are grouped by
    digest and whole content three times: inside each scan task, then across
    the tasks of one salt, then across salts. So a text with any number of
    copies reaches the second step as one row per task, and the last as one
    row per salt.

    Null and empty texts are equal to each other. Rows that share their key
    and text count as copies, and are all kept if theirs is the smallest key;
    where all keys of a group are null, all its rows are kept. An empty table
    gives an empty table. Other columns are passed on; columns that have the
    name of an added one are replaced.
    """
    docs = docs.drop("keep_id", "group_size", "kept", "text_sha256")
    content = normalised(F.col(f"`{text}`"))
    found = docs.select(F.col(f"`{key}`").alias("key"), content.alias("content"),
                        F.pmod(F.spark_partition_id(), F.lit(salts)).alias("salt"))
    found = found.withColumn("digest", F.sha2("content", 256))
    by_salt = found.groupBy("digest", "salt", "content").agg(
        F.min("key").alias("key"), F.count(F.lit(1)).alias("copies"))
    winners = by_salt.groupBy("digest", "content").agg(
        F.min("key").alias("keep_id"), F.sum("copies").alias("group_size"))
    return (docs.withColumn("text_sha256", F.sha2(content, 256))
            .join(winners.select(F.col("digest").alias("text_sha256"), "keep_id", "group_size"), "text_sha256")
            .select(*[F.col(f"`{c}`") for c in docs.columns], "keep_id", "group_size",
                    F.col(f"`{key}`").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"))


def drop_copies(docs: DataFrame, key: str = "doc_id", text: str = "text", salts: int = SALTS) -> DataFrame:
    """Exactly one document of each text, with its columns unchanged: the one that has the smallest key.

    Null keys come last. Of rows that share their key and text, any one stands for all.
    """
    columns = docs.columns
    docs, names = named_apart(docs)
    key, text = names[key], names[text]
    if not docs.groupBy(key).count().where("count > 1").isEmpty():
        digest = F.sha2(normalised(F.col(text)), 256)
        docs = docs.withColumn("copy_digest", digest).dropDuplicates([key, "copy_digest"]).drop("copy_digest")
    return mark_copies(docs, key, text, salts).where("kept").select(*names.values()).toDF(*columns)
