"""Mixing sources to target weights, with a limit on how often a source repeats."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spikewatch.llm.components import stored
from spikewatch.session import broadcast_if_small

ROWS_PER_RUN = 200_000
LEAST_RUNS = 64


def word_count(text: Column) -> Column:
    """Runs of characters other than space and ``\\x09-\\x0D``; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def cycled_weights(docs: DataFrame, source: str, weights: list[float]) -> DataFrame:
    """(source, weight): ``weights``, repeated, dealt to the sources by code point, null last."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    dealt = F.array(*[F.lit(float(w)) for w in weights])
    return (docs.select(F.col(f"`{source}`").alias("source")).distinct()
            .withColumn("weight", F.get(dealt, F.pmod(place, F.lit(len(weights))))))


def fill_to_weights(sources: DataFrame, share: float, max_epochs: float) -> DataFrame:
    """Add ``target`` to (source, weight, source_size), one row per source.

    ``share`` times all sizes is dealt out by weight. A source can't take more
    than ``max_epochs`` times its size; what it leaves is dealt to the others
    by weight, again and again until no source is above its limit. That ends
    where every source has ``min(limit, level * weight)``. The level is found
    directly: with the sources sorted by limit / weight, it is what is left
    after the limits of the sources before, over the weights from there on, at
    the first source that this does not fill. Sources of weight 0 get nothing.
    """
    limit = F.col("source_size") * F.lit(float(max_epochs))
    order = Window.orderBy((limit / F.col("weight")), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    ranked = (sources.where("weight > 0").withColumn("limit", limit)
              .withColumn("total", F.sum("source_size").over(everything) * F.lit(float(share)))
              .withColumn("filled", F.coalesce(F.sum("limit").over(
                  order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)))
              .withColumn("open_weight", F.sum("weight").over(
                  order.rowsBetween(Window.currentRow, Window.unboundedFollowing)))
              .withColumn("level", (F.col("total") - F.col("filled")) / F.col("open_weight")))
    fits = F.when(F.col("level") * F.col("weight") <= F.col("limit"), F.struct("filled", "level"))
    levelled = ranked.withColumn("level", F.min(fits).over(everything)["level"])
    target = F.coalesce(F.least("limit", F.col("level") * F.col("weight")), F.col("limit"))
    return levelled.select("source", "source_size", target.alias("target")).unionByName(
        sources.where("weight <= 0").select("source", "source_size", F.lit(0.0).alias("target")))


def mix_sources(docs: DataFrame, weights: DataFrame, share: float, max_epochs: float, key: str = "doc_id",
                text: str = "text", source: str = "source", seed: int = 7,
                rows_per_run: int = ROWS_PER_RUN) -> DataFrame:
    """Add ``size``, ``source_size``, ``target`` and ``copies`` to every document.

    ``weights`` holds (source, weight), one row per source. Sizes are in words.
    A source with target t and size s repeats all its documents floor(t / s)
    times. For the rest of t, its documents are put into an order drawn from
    ``seed`` and their keys, and taken once more from the start of that order,
    to within half a document of t. Only sizes are summed, in runs of bounded
    size; of each source one run is sorted to find where the taken ones end.
    So the texts stay where they are, and the largest source is handled by many tasks.

    A null source is a source of its own. Null and empty texts have size 0.
    Rows with equal keys are ordered by size. An empty table gives an empty
    table. Other columns are passed on; columns that have the name of an added
    one are replaced.
    """
    docs = docs.drop("size", "source_size", "target", "copies")
    runs = max(LEAST_RUNS, math.ceil(docs.count() / rows_per_run))
    own, drawn = F.col(f"`{source}`"), F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(f"`{key}`")), 12)
    placed = docs.withColumn("__draw", drawn).withColumn("__run", F.floor(F.col("__draw") / F.lit(2.0**52) * runs).cast("int"))
    size = word_count(F.col(f"`{text}`"))
    per_run = placed.groupBy(own.alias("source"), F.col("__run").alias("run")).agg(F.sum(size).alias("run_size"))
    sizes = per_run.groupBy("source").agg(F.sum("run_size").alias("source_size"))
    weighted = (sizes.alias("a").join(weights.alias("b"), F.col("a.source").eqNullSafe(F.col("b.source")))
                .select("a.source", "source_size", "weight"))
    targets = fill_to_weights(weighted, share, max_epochs)
    upto = Window.partitionBy("source").orderBy("run").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    dealt = stored(per_run.withColumn("__end", F.sum("run_size").over(upto)).alias("a")
                   .join(targets.alias("b"), F.col("a.source").eqNullSafe(F.col("b.source")))
                   .select(F.col("a.source").alias("__source"), F.col("run").alias("__at"), "__end",
                           (F.col("__end") - F.col("run_size")).alias("__start"), "source_size", "target",
                           F.floor(rate).alias("__whole"), ((rate - F.floor(rate)) * F.col("source_size")).alias("__rest")),
                   "mixing-runs")

    def of_run(rows: DataFrame, plan: DataFrame) -> DataFrame:
        return rows.join(broadcast_if_small(plan, ["__source"]), own.eqNullSafe(F.col("__source")) & (F.col("__run") == F.col("__at")))

    # The rest of a target ends in one run of its source: find the last document taken there.
    place = F.struct(F.col("__draw").alias("draw"), F.col(f"`{key}`").alias("key"), size.alias("size"))
    ending = of_run(placed, dealt.where("__start < __rest and __rest <= __end")).select(
        "__source", "__at", "__start", "__rest", place.alias("place"))
    within = Window.partitionBy("__source", "__at").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    middle = F.col("__start") + F.coalesce(F.sum("place.size").over(within), F.lit(0)) + F.col("place.size") / 2
    last = (ending.withColumn("taken", (middle < F.col("__rest")).cast("long")).groupBy("__source", "__at", "place")
            .agg(F.sum("taken").alias("taken"), F.count(F.lit(1)).alias("rows")).where("taken > 0")
            .groupBy(F.col("__source").alias("source"), F.col("__at").alias("run"))
            .agg(F.max(F.struct("place", "taken", "rows")).alias("__last")))
    plan = stored(dealt.join(last, F.col("__source").eqNullSafe(F.col("source")) & (F.col("__at") == F.col("run")), "left")
                  .drop("source", "run"), "mixing-plan")

    once_more = (F.when(F.col("__end") < F.col("__rest"), 1).when(F.col("__start") >= F.col("__rest"), 0)
                 .when(F.col("__place") < F.col("__last.place"), 1)
                 .when(F.col("__place") == F.col("__last.place"), F.when(F.col("__last.taken") == F.col("__last.rows"), 1))
                 .otherwise(0))
    mixed = of_run(placed.withColumn("__place", place), plan).withColumn("__more", once_more)
    if not plan.where("__last.taken < __last.rows").isEmpty():  # rows with equal keys and sizes, not all of them taken
        equal = Window.partitionBy("__source").orderBy(F.xxhash64(F.col(f"`{text}`")))
        numbered = mixed.where("__more is null").withColumn(
            "__more", (F.row_number().over(equal) <= F.col("__last.taken")).cast("int"))
        mixed = mixed.where("__more is not null").unionByName(numbered)
    return mixed.select(*[F.col(f"`{c}`") for c in docs.columns], F.col("__place.size").alias("size"), "source_size", "target",
                        (F.col("__whole") + F.col("__more")).alias("copies"))


def mixed_documents(mixed: DataFrame, columns: list[str]) -> DataFrame:
    """The mix itself: each document of :func:`mix_sources` as often as its ``copies`` says."""
    repeated = mixed.withColumn("copies", F.explode(F.expr("array_repeat(0, cast(copies as int))")))
    return repeated.select(*[F.col(f"`{c}`") for c in columns])
