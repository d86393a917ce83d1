"""Table layouts (rerun by day, keyed merge) and the shape of the batch plans."""

from __future__ import annotations

import uuid

from pyspark.sql import functions as F

from spikewatch.plans import screening
from spikewatch.session import shared_dir
from spikewatch.sinks import tables as sink
from spikewatch.sources import tables as src


def test_rerun_by_day_replaces_only_its_days(spark, data_root):
    tx = src.transactions(spark, f"{data_root}/sf0.001")
    path = f"{shared_dir(spark)}/by-day-{uuid.uuid4().hex[:8]}"
    sink.write_by_day(tx, path)
    day = tx.filter((F.col("event_time_ms") >= 1747008000000) & (F.col("event_time_ms") < 1747094400000))
    sink.write_by_day(day, path)
    sink.write_by_day(day, path)
    back = sink.read_by_day(spark, path)
    assert back.count() == tx.count()
    assert back.select("seq").distinct().count() == tx.count()


def test_upsert_keeps_one_row_per_key(spark, data_root):
    tx = src.transactions(spark, f"{data_root}/sf0.001").select("seq", "client_id", "amount")
    root = f"{shared_dir(spark)}/upsert-{uuid.uuid4().hex[:8]}"
    sink.upsert(tx.filter(F.col("seq") % 2 == 0), root, "seq")
    changed = tx.withColumn("amount", F.lit(1.5))
    sink.upsert(changed, root, "seq")
    current = sink.read_current(spark, root)
    assert current.count() == tx.count()
    assert current.select("seq").distinct().count() == tx.count()
    assert current.filter(F.col("amount") != 1.5).count() == 0


def test_screen_plan_stays_in_the_jvm(spark, data_root):
    folder = f"{data_root}/sf0.001"
    plan = screening.screen(src.transactions(spark, folder), src.blacklist_entries(spark, folder)) \
        ._jdf.queryExecution().executedPlan().toString()
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan
    assert plan.count("Exchange hashpartitioning") <= 2


def test_backfill_filter_and_columns_reach_the_scan(spark, data_root):
    folder = f"{data_root}/sf0.001"
    out = screening.backfill_range(src.transactions(spark, folder), src.blacklist_entries(spark, folder),
                                   1747008000000, 1747094400000)
    mode = spark.sparkContext._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    text = out._jdf.queryExecution().explainString(mode)
    scans = [block for block in text.split("\n\n") if "Scan parquet" in block and "transactions.parquet" in block]
    assert scans, text
    pushed = [line for line in scans[0].split("\n") if line.startswith("PushedFilters")][0]
    schema = [line for line in scans[0].split("\n") if line.startswith("ReadSchema")][0]
    assert "GreaterThanOrEqual(event_time_ms" in pushed and "LessThan(event_time_ms" in pushed
    assert "event_time:" not in schema


def test_small_scans_are_spread_and_large_ones_left_alone(spark, data_root):
    small = src.spread(spark.read.parquet(f"{data_root}/sf0.001/transactions.parquet"))
    assert small.rdd.getNumPartitions() >= spark.sparkContext.defaultParallelism
    wide = spark.range(0, 1000, numPartitions=spark.sparkContext.defaultParallelism * 2)
    assert src.spread(wide) is wide
