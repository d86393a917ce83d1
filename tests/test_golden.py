"""Golden rows worked out by hand from the job's definitions.

All rows below are made up for the tests. Event times are ``01/03/2024``
(1 March 2024, UTC) plus the seconds shown; the window is 5 s and the factor 3.
"""

from __future__ import annotations

import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F
from spikewatch.operators import history, rules
from spikewatch.plans import reports, screening
from spikewatch.sources import records as rec

BASE_MS = 1709287200000  # 01/03/2024 10:00:00 UTC


def typed_rows(spark, lines):
    """Parse made-up input lines with the job's parser; arrival order is the line order."""
    rows = [(None, line.encode("utf-8"), "t", 0, i, datetime.datetime(2024, 3, 1, 12, 0, 0), 0)
            for i, line in enumerate(lines, start=1)]
    records = spark.createDataFrame(rows, rec.RECORD_SCHEMA)
    return rec.parse(records).withColumnRenamed("offset", "seq").drop("partition")


ORDERED = [
    "1,A,5411,01/03/2024 10:00:00,10.0",
    "2,A,5411,01/03/2024 10:00:02,30.0",
    "3,B,5812,01/03/2024 10:00:02,20.0",
    "4,X,6011,01/03/2024 10:00:03,900.0",
    "5,A,5732,01/03/2024 10:00:05,80.0",
    "6,A,5411,01/03/2024 10:00:05,100.0",
    "7,A,5411,01/03/2024 10:00:06,50.0",
    "8,A,0742,01/03/2024 10:00:20,1.0",
    "9,C,5411,01/03/2024 10:00:21,0.0",
    "10,C,5411,01/03/2024 10:00:22,-6.0",
    "11,C,5411,01/03/2024 10:00:23,-5.0",
]
BLACKLIST = ["9,X,true", "2,B,false", "3,B,true", "1,X,false"]

WINDOW = {1: (0.0, True), 2: (10.0, False), 3: (0.0, True), 5: (20.0, True), 6: (40.0, False),
          7: (70.0, False), 8: (0.0, True), 9: (0.0, False), 10: (0.0, False), 11: (-3.0, True)}
POOLED_GLOBAL = {1: (0.0, True), 2: (10.0, False), 3: (10.0, False), 5: (16.666666666666668, True),
                 6: (28.333333333333332, True), 7: (42.22222222222222, False), 8: (42.22222222222222, False),
                 9: (42.22222222222222, False), 10: (38.0, False), 11: (31.166666666666668, False)}
POOLED_CLIENT = {1: (0.0, True), 2: (10.0, False), 3: (0.0, True), 5: (16.666666666666668, True),
                 6: (28.333333333333332, True), 7: (42.22222222222222, False), 8: (42.22222222222222, False),
                 9: (0.0, False), 10: (0.0, False), 11: (-2.0, True)}


def scores(df, col="client_avg"):
    return {r["seq"]: (r[col], r["rule"]) for r in df.collect()}


def test_parsed_lines_keep_fields(spark):
    rows = typed_rows(spark, ORDERED).orderBy("seq").collect()
    assert rows[7]["mcc"] == "0742"
    assert rows[0]["event_time_ms"] == BASE_MS
    assert rows[10]["amount"] == -5.0


DISORDERED = [
    "1,A,5411,01/03/2024 10:00:00,10.0",
    "2,A,5411,01/03/2024 10:00:04,20.0",
    "3,A,5411,01/03/2024 10:00:02,60.0",
    "4,A,5411,01/03/2024 10:00:05,70.0",
    "5,A,5411,01/03/2024 10:00:20,5.0",
    "6,B,5411,01/03/2024 10:00:21,5.0",
    "7,A,5411,01/03/2024 10:00:03,50.0",
]


def test_late_rows_in_batch(spark):
    out = screening.screen(typed_rows(spark, DISORDERED), None)
    assert scores(out) == {1: (0.0, True), 2: (10.0, False), 3: (10.0, True), 4: (30.0, False),
                           5: (0.0, True), 6: (0.0, True), 7: (35.0, False)}


REPEATED = [
    "1,A,5411,01/03/2024 10:00:00,10.0",
    "1,A,5411,01/03/2024 10:00:00,10.0",
    "1,A,5411,01/03/2024 10:00:00,10.0",
    "2,A,5411,01/03/2024 10:00:01,40.0",
    "3,A,5411,01/03/2024 10:00:02,55.0",
]


def test_repeated_deliveries_every_copy_and_once(spark):
    rows = typed_rows(spark, REPEATED)
    every = screening.screen(rows, None)
    assert scores(every) == {1: (0.0, True), 2: (10.0, False), 3: (10.0, False), 4: (10.0, True), 5: (17.5, True)}
    once = reports.distinct_history_scores(rows)
    assert scores(once) == {1: (0.0, True), 2: (10.0, False), 3: (10.0, False), 4: (10.0, True), 5: (25.0, False)}


def test_nan_is_never_flagged_and_threshold_is_strict(spark):
    lines = ["1,A,1,01/03/2024 10:00:00,1.0", "2,A,1,01/03/2024 10:00:01,3.0",
             "3,A,1,01/03/2024 10:00:02,NaN", "4,A,1,01/03/2024 10:00:03,5.0",
             "5,A,1,01/03/2024 10:00:19,Infinity"]
    out = scores(screening.screen(typed_rows(spark, lines), None))
    assert out[2] == (1.0, False)
    assert out[3] == (2.0, False)
    assert np.isnan(out[4][0]) and out[4][1] is False
    assert out[5] == (0.0, True)


def test_exact_mean_of_decimals(spark):
    lines = ["1,A,1,01/03/2024 10:00:00,0.1", "2,A,1,01/03/2024 10:00:00,0.2",
             "3,A,1,01/03/2024 10:00:00,0.4"]
    out = history.trailing_average(typed_rows(spark, lines), 5000)
    got = {r["seq"]: r["hist_sum"] for r in out.collect()}
    assert got[3] == 0.3  # the exact sum 0.1 + 0.2, rounded once (0.1 + 0.2 in doubles is 0.30000000000000004)


def test_spike_rule_guards_nan(spark):
    df = spark.createDataFrame([(float("nan"), 0.0), (1.0, float("nan")), (1.0, 0.0), (3.0, 1.0)], "amount double, b double")
    got = [r[0] for r in df.select(rules.spike(F.col("amount"), F.col("b"))).collect()]
    assert got == [False, False, True, False]
