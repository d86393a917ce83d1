"""Rendezvous sharding: records to weighted shards by their keys alone."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_RUN = 200_000


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """The shard with the highest score for ``key``, from 0.

    A shard's score is ``-weight / ln(u)``, where u in (0, 1) is a hash of the
    key and the shard's number. Scores don't depend on the other shards, so a
    shard that is added takes records only into itself, and one that is taken
    away gives up only its own. Each shard receives keys in proportion to its
    weight; shards of weight 0 receive none.
    """
    def scored(shard: int, weight: float) -> Column:
        unit = (F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 12) + F.lit(0.5)) / F.lit(2.0**52)
        return F.struct((F.lit(-float(weight)) / F.log(unit)).alias("score"), F.lit(shard).alias("shard"))

    open_to_keys = [scored(i, w) for i, w in enumerate(weights) if w > 0]
    if not open_to_keys:
        raise ValueError("no shard has a positive weight")
    best = F.greatest(*open_to_keys) if len(open_to_keys) > 1 else open_to_keys[0]
    return best["shard"]


def assign_shards(records: DataFrame, key: str, shards: int | Sequence[float],
                  rows_per_run: int = ROWS_PER_RUN) -> DataFrame:
    """Add ``shard`` and ``slot`` to every record.

    ``shards`` is a number of equal shards or a list of weights. ``slot``
    counts a shard's records from 0 without gaps. Records are numbered in
    runs, which are drawn from a hash of their key, and each run starts after
    the rows of its shard's earlier runs; so many tasks number one shard.

    A null key is a key like any other, and records with equal keys share a
    shard. An empty table gives an empty table. All other columns are passed
    on; columns already named ``shard`` or ``slot`` are replaced.
    """
    weights = [1.0] * shards if isinstance(shards, int) else list(shards)
    records = records.drop("shard", "slot")
    runs = max(1, math.ceil(records.count() / rows_per_run / len(weights)))
    placed = (records.withColumn("shard", rendezvous_shard(F.col(f"`{key}`"), weights))
              .withColumn("__run", F.pmod(F.xxhash64(F.col(f"`{key}`")), F.lit(runs)).cast("int")))
    before = Window.partitionBy("shard").orderBy("__run").rowsBetween(Window.unboundedPreceding, -1)
    starts = (placed.groupBy("shard", "__run").count()
              .select("shard", "__run", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("__start")))
    within = Window.partitionBy("shard", "__run").orderBy(f"`{key}`")
    return (placed.withColumn("slot", F.row_number().over(within) - 1)
            .join(starts, ["shard", "__run"])
            .select(*[F.col(f"`{c}`") for c in records.columns], "shard",
                    (F.col("slot") + F.col("__start")).alias("slot")))
