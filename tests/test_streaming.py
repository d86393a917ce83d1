"""The streaming job against the batch job, across micro-batches and a restart.

The transactions are made up for the tests and fed as one parquet file per
micro-batch.
"""

from __future__ import annotations

import math
import os
import re
import uuid
from fractions import Fraction

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from spikewatch.operators import blacklist
from spikewatch.plans import reports, screening
from spikewatch.session import shared_dir
from spikewatch.sources import records
from spikewatch.streaming import history_state, jobs
from tests.compare import assert_same_rows
from tests.test_history_properties import make_rows

TX = "seq long, id int, client_id string, mcc string, event_time_ms long, event_time timestamp, amount double"


def tx_frame(spark, rows):
    full = [(s, int(s % 7), c, "5411" if s % 3 else "0742", t, None, a) for s, c, t, a in rows]
    return spark.createDataFrame(full, TX).withColumn("event_time", F.timestamp_millis("event_time_ms"))


def feed(spark, df, pieces):
    """Write ``df`` as one file per seq range, in seq order; return (feed folder, work folder)."""
    work = f"{shared_dir(spark)}/test-{uuid.uuid4().hex[:8]}"
    seqs = sorted(r["seq"] for r in df.select("seq").collect())
    cuts = [seqs[int(len(seqs) * i / pieces)] for i in range(1, pieces)]
    edges = [None, *cuts, None]
    for i, (lo, hi) in enumerate(zip(edges[:-1], edges[1:])):
        part = df
        if lo is not None:
            part = part.filter(F.col("seq") >= lo)
        if hi is not None:
            part = part.filter(F.col("seq") < hi)
        part.coalesce(1).write.parquet(f"{work}/feed/f{i:03d}")
    return f"{work}/feed/f*/*.parquet", work


def entries(spark):
    return spark.createDataFrame([(1, 1, "b", True), (2, 2, "A", False), (3, 3, "A", True)],
                                 "line_no long, id int, client_id string, is_blacklisted boolean")


@pytest.mark.parametrize("pieces", [1, 5])
def test_stream_equals_batch(spark, pieces):
    rows = make_rows(21, n=150)
    df = tx_frame(spark, rows)
    path, work = feed(spark, df, pieces)
    stream = jobs.transaction_files_stream(spark, path)
    scored = jobs.screen_transactions(stream, jobs.load_blocked(entries(spark)))
    jobs.run(scored, f"{work}/out", f"{work}/cp")
    got = spark.read.parquet(f"{work}/out").toPandas()
    want = screening.screen(df, entries(spark)).toPandas()
    assert_same_rows(got, want, ["seq"])


def test_stream_restart_keeps_history(spark):
    rows = make_rows(22, n=150)
    df = tx_frame(spark, rows)
    work = f"{shared_dir(spark)}/test-{uuid.uuid4().hex[:8]}"
    seqs = sorted(r[0] for r in rows)
    cut = seqs[len(seqs) // 2]
    df.filter(F.col("seq") < cut).coalesce(1).write.parquet(f"{work}/feed/f000")
    for part in range(2):
        if part == 1:
            df.filter(F.col("seq") >= cut).coalesce(1).write.parquet(f"{work}/feed/f001")
        stream = jobs.transaction_files_stream(spark, f"{work}/feed/f*/*.parquet")
        jobs.run(jobs.screen_transactions(stream, None), f"{work}/out", f"{work}/cp")
    got = spark.read.parquet(f"{work}/out").toPandas()
    assert got["seq"].is_unique
    want = screening.screen(df, None).toPandas()
    assert_same_rows(got, want, ["seq"])


def test_stream_variants_equal_batch(spark):
    rows = make_rows(23, n=120)
    df = tx_frame(spark, rows)
    # Made-up repeated deliveries: copies of earlier rows under new arrival positions.
    copies = df.filter(F.col("seq") % 4 == 1).withColumn("seq", F.col("seq") + 100_000)
    df = df.unionByName(copies)
    path, work = feed(spark, df, 4)
    for name, kw, want, col in [
        ("pooled", {"baseline": "pooled"}, reports.pooled_baseline(df, scope=["client_id"]), "client_avg"),
        ("distinct", {"distinct": True}, reports.distinct_history_scores(df), "client_avg"),
        ("max", {"baseline": np.max}, reports.trailing_max_scores(df), "client_max"),
    ]:
        stream = jobs.transaction_files_stream(spark, path)
        jobs.run(jobs.screen_transactions(stream, None, **kw), f"{work}/{name}", f"{work}/cp-{name}")
        got = spark.read.parquet(f"{work}/{name}").withColumnRenamed("client_avg", col).toPandas()
        assert_same_rows(got, want.toPandas(), ["seq"], cols=["seq", col, "rule"])


def test_tight_retention_shortens_late_history(spark):
    # Made-up rows; the last one arrives late, after its history has been evicted.
    rows = [(1, "A", 0, 10.0), (2, "A", 4000, 20.0), (3, "A", 2000, 60.0), (4, "A", 5000, 70.0),
            (5, "A", 20000, 5.0), (6, "B", 21000, 5.0), (7, "A", 3000, 50.0)]
    df = tx_frame(spark, rows)
    path, work = feed(spark, df, 7)
    stream = jobs.transaction_files_stream(spark, path)
    jobs.run(jobs.screen_transactions(stream, None, retention_ms=0), f"{work}/out", f"{work}/cp")
    got = {r["seq"]: (r["client_avg"], r["rule"]) for r in spark.read.parquet(f"{work}/out").collect()}
    assert got[7] == (0.0, True)
    assert got[4] == (30.0, False)


def test_blacklist_stream_filter(spark):
    rows = make_rows(24, n=60)
    df = tx_frame(spark, rows)
    path, work = feed(spark, df, 3)
    stream = jobs.transaction_files_stream(spark, path)
    jobs.run(jobs.drop_blocked(stream, jobs.load_blocked(entries(spark))), f"{work}/out", f"{work}/cp")
    got = spark.read.parquet(f"{work}/out").toPandas()
    want = blacklist.drop_blocked(df, entries(spark)).toPandas()
    assert_same_rows(got, want, ["seq"], cols=["seq", "client_id", "amount"])


def test_rows_that_come_a_month_late_see_their_whole_history(spark):
    # Made-up rows; the last ones arrive 30 days behind the client's latest event time.
    month = 30 * 86_400_000
    rows = [(1, "A", 0, 10.0), (2, "A", 3000, 20.0), (3, "A", month, 1.0), (4, "A", month + 1000, 2.0),
            (5, "A", 4000, 100.0), (6, "A", 4500, 1e30), (7, "A", 8000, 5.0)]
    df = tx_frame(spark, rows)
    path, work = feed(spark, df, 7)
    jobs.run(jobs.screen_transactions(jobs.transaction_files_stream(spark, path), None), f"{work}/out", f"{work}/cp")
    got = spark.read.parquet(f"{work}/out").toPandas()
    assert got.set_index("seq")["client_avg"][5] == 15.0
    assert_same_rows(got, screening.screen(df, None).toPandas(), ["seq"])


def deliver_lines(spark, folder, records):
    """Add (offset, seconds, topic, line) as one file of topic records to a partition's folder."""
    number = int(folder[-1])
    (spark.createDataFrame(records, "offset long, seconds double, topic string, line string")
     .selectExpr("cast(null as binary) key", "encode(line, 'UTF-8') value", "topic", f"{number} partition", "offset",
                 "timestamp_millis(cast(1746403200000 + 1000 * seconds as long)) timestamp", "0 timestampType")
     .coalesce(1).write.mode("append").parquet(folder))


SETTINGS = ["source.topic=in", "sink.topic=out", "window-duration=5"]


def test_job_picks_up_new_records_while_it_runs(spark):
    # Made-up records and settings; later files arrive after the first has been scored.
    work = f"{shared_dir(spark)}/test-{uuid.uuid4().hex[:8]}"
    settings = spark.createDataFrame(list(enumerate(SETTINGS, 1)), "line_no long, line string")
    pieces = [[(0, 0.0, "in", "1,A,5411,05/05/2025 00:00:00,10.0")], [(1, 1.0, "in", "broken"), (2, 1.5, "in", "9,b,,05/05/2025 00:00:00,1.0")],
              [(3, 2.0, "in", "2,A,5411,05/05/2025 00:00:02,50.0")], [(-1, 9.0, "beats", None)]]
    deliver_lines(spark, f"{work}/feed0", pieces[0])
    run = jobs.screening_job(spark, [records.record_files_stream(spark, f"{work}/feed0")], entries(spark), settings, work)
    for piece in pieces[1:]:
        for query in run.queries:
            query.processAllAvailable()
        deliver_lines(spark, f"{work}/feed0", piece)
    run.finish()
    scored = spark.read.parquet(run.scored).orderBy("offset").collect()
    assert [(r["id"], r["client_avg"], r["rule"]) for r in scored] == [(1, 0.0, True), (2, 10.0, True)]
    aside = spark.read.parquet(run.set_aside).orderBy("offset").collect()
    assert [(r["offset"], r["outcome"], r["line"]) for r in aside] == [(1, "bad", "broken"), (2, "blocked", None)]
    assert {r["offset"] for r in spark.read.parquet(run.sink).select(F.col("src_offset").alias("offset")).collect()} == {0, 3}


@pytest.mark.parametrize("cuts", [[[0, 9, 12], [0, 2, 12]], [[0, 1, 12], [0, 11, 12]]])
def test_scores_follow_arrival_order_however_partitions_are_cut(spark, cuts):
    """Client A pays through both partitions; one of them always lags behind the other."""
    work = f"{shared_dir(spark)}/test-{uuid.uuid4().hex[:8]}"
    amounts = [[float(3 * i + p + 1) for i in range(12)] for p in range(2)]
    lines = [[(i, i + p / 2, "in", f"{i},A,5411,05/05/2025 00:00:{i:02d},{amounts[p][i]}") for i in range(12)] for p in range(2)]
    streams = []
    for p in range(2):
        deliver_lines(spark, f"{work}/feed{p}", [(-1, -1.0, "beats", None)])
        streams.append(records.record_files_stream(spark, f"{work}/feed{p}", None))
    scored, _ = jobs.screen_partitions(streams, jobs.load_blocked(entries(spark)), topic="in", window_s=3)
    for step in range(3):
        for p in range(2):
            end = [(-1, 99.0, "beats", None)] if step == 2 else lines[p][cuts[p][step]:cuts[p][step + 1]]
            deliver_lines(spark, f"{work}/feed{p}", end)
        history_state.started(spark, lambda: jobs.run(scored, f"{work}/out", f"{work}/checkpoint"))
    got = {(r["offset"], r["partition"]): r["client_avg"] for r in spark.read.parquet(f"{work}/out").collect()}
    arrived = [(i, p) for i in range(12) for p in range(2)]
    for at, (i, p) in enumerate(arrived):
        history = [amounts[q][j] for j, q in arrived[:at] if i - 3 <= j]
        assert got[i, p] == (sum(history) / len(history) if history else 0.0)
    assert len(got) == 24


@pytest.mark.parametrize("landed", [0.2, 0.7])
def test_stream_takes_over_landed_history(spark, landed):
    rows = make_rows(25, n=150)
    df = tx_frame(spark, rows)
    cut = sorted(r[0] for r in rows)[int(landed * len(rows))]
    # Made-up row that comes last, in the middle of the landed history.
    late = tx_frame(spark, [(10**9, "A", sorted(r[2] for r in rows)[40], 7.0)])
    df = df.unionByName(late)
    before, blocked = df.where(F.col("seq") <= cut), jobs.load_blocked(entries(spark))
    path, work = feed(spark, df.where(F.col("seq") > cut), 3)
    jobs.hand_over(before, blocked, f"{work}/table")
    jobs.take_over(jobs.transaction_files_stream(spark, path), before, blocked, f"{work}/table", f"{work}/checkpoint")
    got = spark.read.parquet(f"{work}/table").toPandas()
    want = screening.screen(df, entries(spark), keep_history=True).drop("hist_sum").toPandas()
    assert_same_rows(got, want, ["seq"])
    assert set(got["phase"]) == {"batch", "stream"}


def test_distinct_history_by_bucket_equals_batch(spark):
    df = tx_frame(spark, make_rows(26, n=150))
    copies = df.filter(F.col("seq") % 4 == 1).withColumn("seq", F.col("seq") + 100_000)  # made-up repeated deliveries
    df = df.unionByName(copies)
    path, work = feed(spark, df, 4)
    scored = history_state.score(jobs.transaction_files_stream(spark, path), distinct=True, bucket_ms=7000)
    history_state.started(spark, lambda: jobs.run(scored, f"{work}/out", f"{work}/checkpoint"))
    want = reports.distinct_history_scores(df).toPandas()
    assert_same_rows(spark.read.parquet(f"{work}/out").toPandas(), want, ["seq"], cols=["seq", "client_avg", "rule"])


def test_state_written_does_not_grow_with_a_clients_history(spark):
    # Made-up rows: one client pays 200 times a day, for eight days.
    rows = [(d * 1000 + i, "A", d * 86_400_000 + i * 1000, 1.0 + i) for d in range(8) for i in range(200)]
    path, work = feed(spark, tx_frame(spark, rows), 8)
    scored = history_state.score(jobs.transaction_files_stream(spark, path))
    history_state.started(spark, lambda: jobs.run(scored, f"{work}/out", f"{work}/checkpoint"))
    written: dict[int, int] = {}
    for folder, _, names in os.walk(f"{work}/checkpoint/state".removeprefix("file:")):
        for name in names:
            if name.endswith(".changelog"):
                version = int(re.match(r"\d+", name)[0])
                written[version] = written.get(version, 0) + os.path.getsize(os.path.join(folder, name))
    assert len(written) == 8 and written[8] < 1.5 * written[2]


def test_history_means_equal_a_plain_definition():
    draw = np.random.default_rng(4)
    special = [float("nan"), float("inf"), float("-inf"), 1e30, 0.123456789012345, 1e-300, -5.0]
    for n, stored, exotic in [(1, 0, 0), (40, 10, 0), (400, 150, 0), (300, 100, 0.05), (90, 0, 0.3)]:
        t = draw.integers(0, 60, n) * 1000
        amounts = np.where(draw.random(n) < exotic, draw.choice(special, n), np.round(draw.normal(20, 50, n), 2))
        enters = draw.random(n) < 0.8
        sizes, found = history_state.means(amounts, stored, t, enters, 7000)
        for i in range(stored, n):
            own = [a for a, u, e in zip(amounts[:i].tolist(), t, enters) if e and t[i] - 7000 <= u <= t[i]]
            finite = all(map(math.isfinite, own))
            want = float(sum(map(Fraction, map(repr, own))) / len(own)) if own and finite else sum(own) / max(len(own), 1)
            assert sizes[i - stored] == len(own)
            assert found[i - stored] == want or math.isnan(want) and math.isnan(found[i - stored])


def test_live_source_reads_one_partition_in_bounded_batches():
    options = records.kafka_options("broker:9092", ["in", "beats"], 3, 1000)
    assert options["assign"] == '{"in": [3], "beats": [3]}' and options["startingOffsets"] == "earliest"
    assert options["maxOffsetsPerTrigger"] == "1000"


def test_state_keys_do_not_grow_with_the_number_of_clients(spark):
    # Made-up rows: a thousand clients, each paying once within one hour.
    df = tx_frame(spark, [(i, f"client {i}", 1000 * i, 1.0) for i in range(1000)])
    keys = history_state.bucketed(df, 5000, history_state.LEAST_BUCKET_MS).select("client_group", "bucket").distinct()
    assert keys.count() <= history_state.CLIENT_GROUPS


def test_clients_scored_together_do_not_see_each_other():
    t = np.array([0, 9_000_000_000_000_000, 3000, 0, 5000, 5001])
    axis = history_state.apart(np.array([0, 0, 0, 1, 1, 1]), t, 5000)
    inside = (axis[None, :] <= axis[:, None]) & (axis[None, :] >= axis[:, None] - 5000)
    assert [np.flatnonzero(row).tolist() for row in inside] == [[0], [1], [0, 2], [3], [3, 4], [4, 5]]


def test_state_is_cut_into_as_many_parts_as_tasks_can_use(spark):
    path, work = feed(spark, tx_frame(spark, make_rows(5, n=20)), 1)
    setting = "spark.sql.shuffle.partitions"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "500")
    try:
        jobs.run(jobs.screen_transactions(jobs.transaction_files_stream(spark, path), None), f"{work}/out", f"{work}/cp")
        assert spark.conf.get(setting) == "500"
    finally:
        spark.conf.set(setting, before)
    assert len([p for p in os.listdir(f"{work}/cp/state/0".removeprefix("file:")) if p.isdigit()]) == max(8, spark.sparkContext.defaultParallelism)


def test_state_goes_to_python_once_for_all_new_rows_of_a_key(spark):
    # Made-up rows: one client with more of them than Spark hands over at once by default.
    path, work = feed(spark, tx_frame(spark, [(i, "A", 1000 * i, 1.0) for i in range(12_000)]), 1)

    def pieces(key, batches, state):
        yield pd.DataFrame({"pieces": [sum(1 for _ in batches)]})

    counted = jobs.transaction_files_stream(spark, path).groupBy("client_id").applyInPandasWithState(
        pieces, "pieces long", "n long", "append", "NoTimeout")
    jobs.run(counted, f"{work}/out", f"{work}/cp")
    assert [r["pieces"] for r in spark.read.parquet(f"{work}/out").collect()] == [1]
