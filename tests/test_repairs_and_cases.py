"""Mended records, published texts read back, the blacklist as a file, and analysts' cases. All rows are made up."""

from __future__ import annotations

import uuid

import numpy as np
import pytest
from pyspark.sql import functions as F
from spikewatch.operators import blacklist, history
from spikewatch.plans import reports
from spikewatch.sources import records

START = 1_746_403_200_000  # 2025-05-05 00:00:00


def test_only_ids_and_times_are_mended(spark):
    given = {
        "﻿1,A,5411,05/05/2025 00:00:00,1.5": 0, " 1\t,A,5411, 05/05/2025 00:00:00 ,1.5": 0, "1,A,5411,5/5/2025 1:00:00,1.5": 1,
        "1, A ,5411,2025-05-05 01:00:00,1.5": 1, "1,A,5411,05/05/2025 00:00:00,1.5": None, "1,A,5411,31/2/2025 1:00:00,1": None,
        "1,A,5411,5/5/2025 24:00:00,1": None, "99999999999,A,1,5/5/2025 1:00:00,1": None, "1,A,5411,5/5/2025 1:00:00,x": None,
        "1,A,5411": None, "": None, "1,A,5411,5/5/25 1:00:00,1": None, "1,A,5411,5/5/2025 1:0:00,1": None}
    rows = [(i, line.encode()) for i, line in enumerate(given)] + [(98, None), (99, b"\xff,A,1,5/5/2025 1:00:00,1")]
    recs = spark.createDataFrame(rows, "offset long, value binary").withColumn("partition", F.lit(0))
    found = {r["offset"]: r for r in records.repair(recs).collect()}
    want = {i: hour for i, hour in enumerate(given.values()) if hour is not None}
    assert {i: r["event_time_ms"] for i, r in found.items()} == {i: START + hour * 3_600_000 for i, hour in want.items()}
    assert [found[i]["reason"] for i in range(4)] == ["bad_id", "bad_id", "bad_time", "bad_time"]
    assert found[3]["client_id"] == " A " and found[0]["id"] == 1


def test_cases_and_disagreements(spark):
    amounts = [("A", 0, 10.0), ("A", 2, 40.0), ("A", 4, 90.0), ("A", 20, 5.0), ("A", 22, 16.0), ("A", 23, float("inf")),
               ("B", 0, 1.0), ("B", 3, 2.0)]
    df = spark.createDataFrame([(i, c, START + 1000 * t, a) for i, (c, t, a) in enumerate(amounts)],
                               "seq long, client_id string, event_time_ms long, amount double")
    scored = history.trailing_average(df, 5000).withColumn("rule", F.col("amount") > 3 * F.col("client_avg"))
    cases = [tuple(r) for r in reports.alert_cases(scored).orderBy("start_ms").collect()]
    assert cases == [("A", START, START + 4000, 3, 2, [1, 2], 130.0), ("A", START + 20_000, START + 23_000, 3, 2, [4, 5], 16.0)]
    # The pool after each row: 0, 10, 20, 20, 16.25, 14.33, 14.33, 12.43 (sum of all histories so far over their sizes).
    apart = reports.baseline_disagreements(df, window_s=5).orderBy("seq").collect()
    assert [(r["seq"], r["window_rule"], r["pooled_rule"]) for r in apart] == [(3, True, False), (4, True, False), (6, True, False)]


def test_ids_written_like_a_blocked_one(spark):
    entries = spark.createDataFrame([(1, "Acme", True), (2, "ACME ", True), (3, "acme", False), (4, "Free", False), (5, "Acme", False)],
                                    "line_no long, client_id string, is_blacklisted boolean")
    tx = spark.createDataFrame([("\uff21cme", 1.5), ("\uff21cme", float("nan")), (" acme", float("inf")), ("acme", 9.0), ("Acme", 9.0), ("free", 2.0),
                                (None, 1.0)], "client_id string, amount double")
    found = {tuple(map(repr, r)) for r in blacklist.evasions(tx, entries).collect()}
    assert found == {tuple(map(repr, r)) for r in [("\uff21cme", ["ACME ", "Acme"], 2, 1.5), (" acme", ["ACME ", "Acme"], 1, 0.0)]}


def test_corrections_turn_old_scores_into_new(spark):
    nan, schema = float("nan"), "k int, client_id string, client_avg double, rule boolean"
    before = spark.createDataFrame([(1, "A", 1.0, True), (2, "A", nan, False), (3, "B", 2.0, False), (4, "B", 0.0, True)], schema)
    after = spark.createDataFrame([(1, "A", 1.0, True), (2, "A", nan, False), (4, "B", 0.5, True), (5, "C", nan, False)], schema)
    changes = reports.corrections(before, after, ["k"])
    assert {tuple(map(repr, r)) for r in changes.collect()} == {tuple(map(repr, r)) for r in [
        (3, "B", "withdrawn", 2.0, False, None, None), (4, "B", "changed", 0.0, True, 0.5, True), (5, "C", "added", None, None, nan, False)]}
    assert {repr(r) for r in reports.corrected(before, changes, ["k"]).collect()} == {repr(r) for r in after.collect()}
