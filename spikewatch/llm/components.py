"""Connected components of a link table, without gathering links in one place."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spikewatch.session import run_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written below the shared folder and read back, so that no later step computes it again."""
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def named_apart(docs: DataFrame) -> tuple[DataFrame, dict[str, str]]:
    """``docs`` with names that no operation uses, and the new name of each column; ``toDF`` gives the old ones back."""
    names = {c: f"given_{i}" for i, c in enumerate(docs.columns)}
    return docs.toDF(*names.values()), names


def _towards_smallest(pairs: DataFrame) -> DataFrame:
    """Tie every neighbour ``b`` of ``a``, and ``a`` itself, to the smallest of them all."""
    smallest = pairs.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
    neighbours = pairs.join(smallest, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return neighbours.unionByName(smallest.select("a", F.col("m").alias("b"))).where("a > b").distinct()


def components(links: DataFrame) -> DataFrame:
    """(id, component) for every id in ``links`` (a, b); a component is named by its smallest id.

    Each round ties the larger neighbours of every id to its smallest
    neighbour, then does so with the smaller ones, until every id is tied to its component's smallest id
    alone. That takes a number of rounds that grows with the logarithm of the
    number of links. No links give no rows; an id linked with itself only is left out.
    """
    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        larger = (both.where("b > a").join(smallest, "a")
                  .select(F.col("b").alias("a"), F.col("m").alias("b")).distinct())
        edges = stored(_towards_smallest(larger), "component-links")
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(
                edges.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct())
        before = now
