"""From raw documents to packed training sequences, stage by stage.

Each stage is a function of (spark, docs, folder): the documents that the
stage before kept, and the folder that holds the other tables. :func:`run`
writes what each stage returns below the shared folder and hands it to the next.

Null and empty texts, repeated rows and columns of any name go through all
stages but the last, which returns token sequences; an empty table gives an empty one.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spikewatch.llm import exact_duplicates, mixing, near_duplicates, packing, queries, toxicity
from spikewatch.llm.components import named_apart, stored


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that are more likely toxic than not."""
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(~queries.held_out(F.col("doc_id")))
    model = toxicity.fit(queries.documents(spark, folder), labels)
    apart, names = named_apart(docs)
    return toxicity.score(apart, model, names["text"]).where("toxicity < 0.5").select(*names.values()).toDF(*docs.columns)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each text."""
    return exact_duplicates.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group that shares four fifths of its five-word shingles."""
    return near_duplicates.drop_near_duplicates(docs, width=5, percent=80)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat documents until the sources have their weights, none more than twice."""
    weights = mixing.cycled_weights(docs, "source", [5, 2, 1])
    apart, names = named_apart(docs)
    mixed = mixing.mix_sources(apart, weights, share=1.5, max_epochs=2, key=names["doc_id"], text=names["text"],
                               source=names["source"])
    return mixing.mixed_documents(mixed, list(names.values())).toDF(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents' token ids, in parts that fill sequences of 2048."""
    return packing.pack(packing.token_parts(docs, os.environ["TOKENIZER_DIR"]))


STAGES = [("toxicity", drop_toxic), ("exact duplicates", drop_exact_copies), ("near duplicates", drop_near_copies),
          ("mixing", mix), ("packing", pack)]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` table of ``folder``."""
    docs = queries.documents(spark, folder)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
