"""Clients with most of the rows: order cut by their own rows, and maxima and hidden spikes without row pairs. All rows are made up."""

from __future__ import annotations

import math
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from spikewatch.operators import history, running
from spikewatch.plans import reports
from tests.test_history_properties import make_rows

SCHEMA = "seq long, client_id string, event_time_ms long, amount double"


def test_burst_is_cut_by_its_own_rows(spark, monkeypatch):
    """Three thousand rows of one minute among four weeks of other rows: no range holds more than the budget."""
    monkeypatch.setattr(running, "ROWS_PER_CHUNK", 100)
    month = 28 * 86_400_000
    rows = [("busy", 7 * 86_400_000 + 20 * i) for i in range(3000)] + [("even", i * month // 250) for i in range(250)]
    rows += [(f"c{i % 40}", i * month // 2000) for i in range(2000)] + [(None, 1000 * i) for i in range(150)]
    df = spark.createDataFrame(rows, "client_id string, t long")
    bounds, most = running._cut_scopes(df, "t", ["client_id"], None)
    cut = {r["client_id"]: r["_bounds"] for r in bounds.collect()}
    assert cut.keys() == {"busy", "even", None}
    for client, at in cut.items():
        place = np.searchsorted(at, [t for c, t in rows if c == client], side="right")
        assert np.bincount(place).max() <= 100 and len(at) < most
    found = running.running(df, "t", ["t"], {"n": (F.lit(1), "sum"), "last": (F.col("t"), "max")}, scope=["client_id"], inclusive=False)
    times = {}
    for c, t in rows:
        times.setdefault(c, []).append(t)
    for r in found.collect():
        before = int(np.searchsorted(times[r["client_id"]], r["t"]))
        assert (r["n"], r["last"]) == (before, times[r["client_id"]][before - 1] if before else None)


@pytest.mark.parametrize("seed,window_ms", [(1, 5000), (2, 12_000), (3, 0)])
def test_trailing_maximum_matches_definition(spark, seed, window_ms):
    rows = make_rows(seed)
    got = {r["seq"]: r["m"] for r in history.trailing_maximum(spark.createDataFrame(rows, SCHEMA), window_ms, "m").collect()}
    assert len(got) == len(rows)
    for s, c, t, a in rows:
        hist = [a2 for s2, c2, t2, a2 in rows if c2 == c and s2 < s and t - window_ms <= t2 <= t]
        want = math.nan if any(map(math.isnan, hist)) else max(hist, default=0.0)
        assert got[s] == want or math.isnan(got[s]) and math.isnan(want)


def test_trailing_maximum_of_a_crowded_window(spark):
    """A hundred thousand rows within one window would make five billion pairs."""
    n = 100_000
    df = spark.range(n).select(F.col("id").alias("seq"), F.lit("busy").alias("client_id"), (F.col("id") % 5000).alias("event_time_ms"),
                               ((F.col("id") * 7919) % 100_003).cast("double").alias("amount"))
    got = {r["seq"]: r["m"] for r in history.trailing_maximum(df, 5000, "m").where("seq % 9973 = 0").collect()}
    seq = np.arange(n)
    for s, m in got.items():
        hist = (seq[:s] * 7919 % 100_003)[seq[:s] % 5000 <= s % 5000]
        assert m == (hist.max() if len(hist) else 0.0)


@pytest.mark.parametrize("seed", [1, 2])
def test_masked_spikes_match_definition(spark, seed):
    rng = np.random.default_rng(seed)
    n = 250
    amounts = np.where(rng.random(n) < 0.25, rng.integers(40, 4000, n), rng.integers(5, 15, n)).astype(float)
    amounts[rng.random(n) < 0.02] = np.nan
    amounts[rng.random(n) < 0.02] = np.inf
    rows = [(i, str(c), int(t), float(a)) for i, (c, t, a) in enumerate(
        zip(rng.choice(["a", "b", "blocked"], n), np.arange(n) * 400 + rng.integers(-3000, 3000, n), amounts))]
    tx = spark.createDataFrame(rows, SCHEMA)
    entries = spark.createDataFrame([(1, 1, "blocked", True)], "line_no long, id int, client_id string, is_blacklisted boolean")

    def mean(hist):
        if not hist or not all(map(math.isfinite, hist)):
            return sum(hist) / len(hist) if hist else 0.0
        return float(sum(map(Fraction, hist)) / len(hist))

    alerts, want = set(), {}
    for s, c, t, a in rows:
        if c == "blocked":
            continue
        hist = [(s2, a2) for s2, c2, t2, a2 in rows[:s] if c2 == c and t - 5000 <= t2 <= t]
        clean = [a2 for s2, a2 in hist if s2 not in alerts]
        if clean and a > 3 * mean(clean):
            alerts.add(s)
            avg = mean([a2 for _, a2 in hist])
            if not a > 3 * avg:
                want[s] = (c, a, repr(avg), mean(clean), [s2 for s2, _ in hist if s2 in alerts])
    got = {r["seq"]: (r["client_id"], r["amount"], repr(r["client_avg"]), r["clean_avg"], r["hidden_by"])
           for r in reports.masked_spikes(tx, entries).collect()}
    assert want and got == want
    assert reports.masked_spikes(tx.where("client_id = 'blocked'"), entries).count() == 0


def test_tasks_get_a_bounded_number_of_rows(spark, monkeypatch):
    # Made-up rows: 400 clients with one payment each.
    rows = spark.createDataFrame([(i, f"client {i}", 1000 * i, 1.0) for i in range(400)],
                                 "seq long, client_id string, event_time_ms long, amount double")
    monkeypatch.setattr(history, "TASK_ROWS", 20)
    for scored in (history.trailing_average(rows, 5000), history.trailing_average(rows, 5000, order="event"),
                   history.trailing_maximum(rows, 5000, "largest")):
        sizes = scored.groupBy(F.spark_partition_id()).count().toPandas()["count"]
        assert sizes.sum() == 400 and sizes.max() <= 60
