"""Ingest rules for topic records, the blacklist file and the settings file.

Every line and record below is made up for the tests, including the
deliberately malformed ones.
"""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from spikewatch.functions import lines
from spikewatch.sources import records as rec
from spikewatch.streaming import jobs

TS = datetime.datetime(2024, 3, 1, 12, 0, 0)


def records_of(spark, values):
    rows = [(None, v if v is None or isinstance(v, bytes) else v.encode("utf-8"), "t", 0, i, TS, 0)
            for i, v in enumerate(values)]
    return spark.createDataFrame(rows, rec.RECORD_SCHEMA)


CASES = [
    ("1,A,5411,01/03/2024 10:00:00,1.5,extra", None),
    ("1,,5411,01/03/2024 10:00:00,1.5", None),
    ("1, A,5411,01/03/2024 10:00:00,1e3", None),
    ("1,A,5411,01/03/2024 10:00:00,NaN", None),
    ("+7,A,5411,01/03/2024 10:00:00, 2.5d \r", None),
    ("1,A,5411,01/03/2024 10:00:00,-Infinity", None),
    ("1,A,5411,01/03/2024 10:00:00,1,5", None),
    ('1,"A,B",5411,01/03/2024 10:00:00,1.5', "bad_time"),
    ("1,A,5411,01/03/2024 10:00:00", "too_few_fields"),
    ("1,A,5411,01/03/2024 10:00:00,,", "too_few_fields"),
    ("2147483648,A,5411,01/03/2024 10:00:00,1.5", "bad_id"),
    (" 1,A,5411,01/03/2024 10:00:00,1.5", "bad_id"),
    ("﻿1,A,5411,01/03/2024 10:00:00,1.5", "bad_id"),
    ("1,A,5411,1/3/2024 10:00:00,1.5", "bad_time"),
    ("1,A,5411,31/02/2024 10:00:00,1.5", "bad_time"),
    ("1,A,5411,01/03/2024 24:00:00,1.5", "bad_time"),
    ("1,A,5411,2024-03-01 10:00:00,1.5", "bad_time"),
    ("1,A,5411,01/03/2024 10:00:00,inf", "bad_amount"),
    ("1,A,5411,01/03/2024 10:00:00,12.3.4", "bad_amount"),
    ("1,A,5411,01/03/2024 10:00:00,nan", "bad_amount"),
    (b"1,A,5411,01/03/2024 10:00:00,\xff", "bad_utf8"),
    (None, "null_value"),
    ("", "too_few_fields"),
]


def test_rejection_reasons(spark):
    recs = records_of(spark, [v for v, _ in CASES])
    got = {r["offset"]: r["reason"] for r in rec.with_reason(recs).collect()}
    assert [got[i] for i in range(len(CASES))] == [reason for _, reason in CASES]


def test_parsed_values(spark):
    good = [v for v, reason in CASES if reason is None]
    rows = rec.parse(records_of(spark, good)).orderBy("offset").collect()
    assert [r["client_id"] for r in rows] == ["A", "", " A", "A", "A", "A", "A"]
    assert rows[2]["amount"] == 1000.0
    assert rows[4]["id"] == 7 and rows[4]["amount"] == 2.5
    assert rows[5]["amount"] == float("-inf")
    assert rows[6]["amount"] == 1.0
    assert all(r["event_time_ms"] == 1709287200000 for r in rows)


def test_strict_parse_fails_on_a_bad_record(spark):
    recs = records_of(spark, ["1,A,5411,01/03/2024 10:00:00,1.5", "1,A,5411,31/02/2024 10:00:00,1.5"])
    with pytest.raises(Exception, match="bad_time"):
        rec.parse_strict(recs).collect()


def test_event_time_ignores_session_zone(spark):
    df = spark.createDataFrame([("01/03/2024 10:00:00",), ("29/02/2024 23:59:59",)], "s string")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        got = [r[0] for r in df.select(lines.parse_event_time_ms(F.col("s"))).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == [1709287200000, 1709251199000]


BLACKLIST_LINES = [
    "id,clientId,isBlacklisted",
    "5,X,true\r",
    "   ",
    "6, Y ,FALSE",
    '7,"Q,""R""",true',
    "8,Z,1",
    "9,W",
    " 10 ,V, True ",
    "x,U,true",
    "11,T,true,extra",
]


SETTINGS = [
    "# comment",
    "source.topic=in.v1",
    "sink.topic = out.v1",
    "",
    "! other comment",
    "window-duration=5",
    "   sink.topic=out.v2",
    "spike-factor:2.5",
    "empty.value=",
    "key.with.spaces = value with trailing  ",
]


def plan_of(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_amounts_and_times_are_read_once_per_record(spark):
    plan = plan_of(rec.parse(records_of(spark, ["1,A,5411,01/03/2024 10:00:00,1.5"])))
    assert plan.count("dd/MM/yyyy") == 1
    assert "regexp_replace" not in plan


def test_records_set_aside_are_parsed_once(spark):
    values = ["1,A,5411,01/03/2024 10:00:00,1.5", "2,B,5411,01/03/2024 10:00:00,1.5", "x,B,5411,01/03/2024 10:00:00,1.5", "", None]
    blocked = spark.createDataFrame([("B",)], "client_id string")
    aside = jobs.set_aside(records_of(spark, values), blocked)
    assert plan_of(aside).count("dd/MM/yyyy") == 1
    assert sorted(tuple(r) for r in aside.select("offset", "outcome", "reason", "line").collect()) == [
        (1, "blocked", None, None), (2, "bad", "bad_id", values[2]), (3, "bad", "too_few_fields", ""), (4, "bad", "null_value", None)]
