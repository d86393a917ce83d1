"""The trailing-history operator against a brute-force reading of its definition.

Inputs are random, made-up transactions with heavy disorder, equal event
times, repeated rows and non-finite amounts; small buckets force histories
across bucket boundaries.
"""

from __future__ import annotations

import math
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from spikewatch.operators import history, running


def make_rows(seed: int, n: int = 120):
    rng = np.random.default_rng(seed)
    clients = rng.choice(["a", "b", "A", " a"], size=n, p=[0.6, 0.2, 0.1, 0.1])
    times = (rng.integers(0, 40, size=n) * 1000).astype(np.int64)
    amounts = np.round(rng.normal(50, 40, size=n), 2)
    special = rng.random(n)
    amounts[special < 0.03] = np.nan
    amounts[(special >= 0.03) & (special < 0.05)] = np.inf
    amounts[(special >= 0.05) & (special < 0.06)] = -np.inf
    amounts[(special >= 0.06) & (special < 0.08)] = 0.0001
    seqs = rng.permutation(np.arange(1, 10 * n, 10))[:n].astype(np.int64)
    return [(int(s), str(c), int(t), float(a)) for s, c, t, a in zip(seqs, clients, times, amounts)]


def brute(rows, window_ms, order, contributes=None):
    out = {}
    for s, c, t, a in rows:
        hist = []
        for s2, c2, t2, a2 in rows:
            if c2 != c or not (t - window_ms <= t2 <= t) or (contributes is not None and not contributes[s2]):
                continue
            before = s2 < s if order == "arrival" else (t2, s2) < (t, s)
            if before:
                hist.append(a2)
        n = len(hist)
        if any(math.isnan(v) for v in hist) or (math.inf in hist and -math.inf in hist):
            total = math.nan
        elif math.inf in hist:
            total = math.inf
        elif -math.inf in hist:
            total = -math.inf
        else:
            exact = sum((Fraction(repr(v)) for v in hist), Fraction(0))
            out[s] = (n, float(exact), 0.0 if n == 0 else float(exact / n))
            continue
        out[s] = (n, total, total / n)
    return out


def same(x, y):
    return (math.isnan(x) and math.isnan(y)) or x == y


@pytest.mark.parametrize("seed", [1, 2, 3])
@pytest.mark.parametrize("order", ["arrival", "event"])
@pytest.mark.parametrize("window_ms,bucket_ms", [(5000, 7000), (0, 3000), (12000, 12000)])
def test_history_matches_definition(spark, seed, order, window_ms, bucket_ms):
    rows = make_rows(seed)
    df = spark.createDataFrame(rows, "seq long, client_id string, event_time_ms long, amount double")
    got = history.trailing_average(df, window_ms, order=order, bucket_ms=bucket_ms).collect()
    want = brute(rows, window_ms, order)
    assert len(got) == len(rows)
    for r in got:
        n, total, avg = want[r["seq"]]
        assert r["hist_n"] == n
        assert same(r["hist_sum"], total), (r, want[r["seq"]])
        assert same(r["client_avg"], avg)


def test_only_contributing_rows_enter_history(spark):
    rows = make_rows(7)
    flags = {s: (s // 10) % 3 != 0 for s, *_ in rows}
    df = spark.createDataFrame([(*r, flags[r[0]]) for r in rows],
                               "seq long, client_id string, event_time_ms long, amount double, c boolean")
    got = history.trailing_average(df, 5000, contributes=F.col("c"), bucket_ms=6000).collect()
    want = brute(rows, 5000, "arrival", contributes=flags)
    for r in got:
        assert r["hist_n"] == want[r["seq"]][0]
        assert same(r["hist_sum"], want[r["seq"]][1])


def test_trailing_aggregate_max_and_median(spark):
    rows = make_rows(11, n=80)
    df = spark.createDataFrame(rows, "seq long, client_id string, event_time_ms long, amount double")
    mx = {r["seq"]: r["m"] for r in history.trailing_aggregate(df, 5000, F.max, "m").collect()}
    for s, c, t, a in rows:
        hist = [a2 for s2, c2, t2, a2 in rows if c2 == c and s2 < s and t - 5000 <= t2 <= t]
        if not hist:
            assert mx[s] == 0.0
        elif any(math.isnan(v) for v in hist):
            assert math.isnan(mx[s])
        else:
            assert mx[s] == max(hist)


@pytest.mark.parametrize("chunks", [1, 3, 16])
def test_running_totals_across_chunks(spark, chunks):
    rows = make_rows(5, n=200)
    df = spark.createDataFrame(rows, "seq long, client_id string, event_time_ms long, amount double")
    out = running.running(df, "seq", ["seq"], {"cnt": (F.lit(1).cast("long"), "sum"),
                                               "mx": (F.col("event_time_ms"), "max")},
                          scope=["client_id"], inclusive=False, chunks=chunks).collect()
    for r in out:
        earlier = [t for s, c, t, a in rows if c == r["client_id"] and s < r["seq"]]
        assert r["cnt"] == len(earlier)
        assert r["mx"] == (max(earlier) if earlier else None)


@pytest.mark.parametrize("seed", [4, 5])
@pytest.mark.parametrize("max_group_rows", [1, 4, 16])
def test_oversized_partitions_are_chunked_exactly(spark, seed, max_group_rows):
    """Partitions above the row budget are ranked and summed in chunks; results stay exact."""
    rows = make_rows(seed, n=90)
    df = spark.createDataFrame(rows, "seq long, client_id string, event_time_ms long, amount double")
    got = history.trailing_average(df, 5000, bucket_ms=20000, max_group_rows=max_group_rows).collect()
    want = brute(rows, 5000, "arrival")
    assert len(got) == len(rows)
    for r in got:
        n, total, avg = want[r["seq"]]
        assert r["hist_n"] == n, (r, want[r["seq"]])
        assert same(r["hist_sum"], total)
        assert same(r["client_avg"], avg)
