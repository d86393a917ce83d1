"""Jobs without reference SQL, checked over the given tables against independent Python versions,
round trips and accuracy bounds."""

from __future__ import annotations

import calendar
import csv
import math
import re
import unicodedata

import numpy as np
import pytest
from pyspark.sql import functions as F

from spikewatch.plans import jobs
from spikewatch.sources import tables as src

SCALE = "sf0.01"


def _folder(data_root):
    return f"{data_root}/{SCALE}"


def reference_record(value):
    """(reason, fields) of a record value, by the ingest rules, in plain Python."""
    if value is None:
        return "null_value", None
    try:
        line = bytes(value).decode("utf-8")
    except UnicodeDecodeError:
        return "bad_utf8", None
    fields = line.split(",")
    while fields and fields[-1] == "":
        fields.pop()
    if len(fields) < 5:
        return "too_few_fields", None
    if not re.fullmatch(r"[+-]?[0-9]+", fields[0]) or not -2**31 <= int(fields[0]) < 2**31:
        return "bad_id", None
    m = re.fullmatch(r"([0-9]{2})/([0-9]{2})/([0-9]{4}) ([0-9]{2}):([0-9]{2}):([0-9]{2})", fields[3])
    if not m:
        return "bad_time", None
    d, mo, y, h, mi, s = (int(x) for x in m.groups())
    if not (1 <= mo <= 12 and 1 <= d <= calendar.monthrange(y, mo)[1] and h <= 23 and mi <= 59 and s <= 59) or y == 0:
        return "bad_time", None
    ms = calendar.timegm((y, mo, d, h, mi, s)) * 1000
    text = fields[4]
    i, j = 0, len(text)
    while i < j and ord(text[i]) <= 0x20:
        i += 1
    while j > i and ord(text[j - 1]) <= 0x20:
        j -= 1
    text = text[i:j]
    if not re.fullmatch(r"[+-]?(NaN|Infinity|(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?))", text):
        return "bad_amount", None
    body = text.lstrip("+-")
    sign = -1.0 if text.startswith("-") else 1.0
    amount = math.nan if body == "NaN" else sign * (math.inf if body == "Infinity" else float(body.rstrip("fFdD")))
    return None, (int(fields[0]), fields[1], fields[2], ms, amount)


@pytest.fixture(scope="module")
def records(spark, data_root):
    return src.tx_records(spark, _folder(data_root)).select("partition", "offset", "value").toPandas()


def test_parse_and_validate_match_reference_parser(spark, data_root, records):
    folder = _folder(data_root)
    parsed = {(r["partition"], r["offset"]): r for r in jobs.parse_tx_lines(spark, folder).collect()}
    rejected = {(r["partition"], r["offset"]): r for r in jobs.validate_tx_lines(spark, folder).collect()}
    for p, o, v in records.itertuples(index=False, name=None):
        reason, fields = reference_record(v)
        if reason is None:
            got = parsed[(p, o)]
            assert (got["id"], got["client_id"], got["mcc"], got["event_time_ms"]) == fields[:4]
            assert repr(got["amount"]) == repr(fields[4])
            assert (p, o) not in rejected
        else:
            assert rejected[(p, o)]["reason"] == reason, (v, reason)
            assert (p, o) not in parsed
    assert len(parsed) + len(rejected) == len(records)


def test_event_time_parse_matches_reference(spark, data_root, records):
    got = {(r["partition"], r["offset"]): r for r in jobs.event_time_parse(spark, _folder(data_root)).collect()}
    for p, o, v in records.itertuples(index=False, name=None):
        reason, fields = reference_record(v)
        if reason is None:
            assert got[(p, o)]["event_time_ms"] == fields[3]
        elif reason in ("null_value", "bad_utf8"):
            assert (p, o) not in got


def test_rendered_lines_parse_back_exactly(spark, data_root):
    folder = _folder(data_root)
    tx = {r["seq"]: r for r in src.transactions(spark, folder).collect()}
    for row in jobs.render_input_lines(spark, folder).collect():
        reason, fields = reference_record(row["line"].encode("utf-8"))
        orig = tx[row["seq"]]
        if "," in orig["client_id"] or "," in orig["mcc"]:
            continue  # a comma in a text field cannot survive an unquoted line
        assert reason is None, row["line"]
        assert fields[:4] == (orig["id"], orig["client_id"], orig["mcc"], orig["event_time_ms"])
        assert repr(fields[4]) == repr(orig["amount"])


def _rank_ok(values, q, v):
    """Whether ``v`` is a value whose 1-based rank is within 0.01 n of ceil(q n)."""
    vals = np.sort(np.asarray(values, dtype=float))
    n = len(vals)
    target = math.ceil(q * n)
    lo = np.searchsorted(vals, v, side="left") + 1
    hi = np.searchsorted(vals, v, side="right")
    return hi >= lo and lo - 0.01 * n <= target + 0 and hi + 0.01 * n >= target


def test_amount_quantiles_meet_rank_bound(spark, data_root):
    tx = src.transactions(spark, _folder(data_root)).select("mcc", "amount").toPandas()
    tx = tx[np.isfinite(tx.amount)]
    for r in jobs.amount_quantiles_by_mcc(spark, _folder(data_root)).collect():
        vals = tx.amount[tx.mcc == r["mcc"]].to_numpy()
        assert _rank_ok(vals, 0.5, r["p50"]) and _rank_ok(vals, 0.99, r["p99"])


def test_lag_quantiles_meet_rank_bound(spark, data_root, records):
    folder = _folder(data_root)
    ts = src.tx_records(spark, folder).select("partition", "offset", F.unix_millis("timestamp").alias("ms")).toPandas()
    stamp = {(p, o): ms for p, o, ms in ts.itertuples(index=False, name=None)}
    lags = {}
    for p, o, v in records.itertuples(index=False, name=None):
        reason, fields = reference_record(v)
        if reason is None:
            lags.setdefault(p, []).append(stamp[(p, o)] - fields[3])
    for r in jobs.lag_quantiles(spark, folder).collect():
        vals = lags[r["partition"]]
        for q, col in ((0.5, "p50_ms"), (0.9, "p90_ms"), (0.99, "p99_ms")):
            assert _rank_ok(vals, q, r[col])


def test_approx_client_counts_within_five_percent(spark, data_root):
    folder = _folder(data_root)
    exact = {r["d"]: r["n"] for r in src.transactions(spark, folder).groupBy(
        F.date_from_unix_date(F.floor(F.col("event_time_ms") / 86_400_000).cast("int")).alias("d"))
        .agg(F.count_distinct("client_id").alias("n")).collect()}
    got = {r["event_date"]: r["n_clients"] for r in jobs.approx_client_count_daily(spark, folder).collect()}
    assert got.keys() == exact.keys()
    for d, n in exact.items():
        assert abs(got[d] - n) <= 0.05 * n


def test_blacklist_scan_matches_python_csv(spark, data_root):
    folder = _folder(data_root)
    lines = src.blacklist_lines(spark, folder).toPandas()
    want = {}
    for line_no, line in lines.itertuples(index=False, name=None):
        text = line[:-1] if line.endswith("\r") else line
        if not text.strip():
            continue
        fields = next(csv.reader([text], doublequote=True, strict=True))
        if len(fields) != 3 or not re.fullmatch(r"[+-]?[0-9]+", fields[0].strip(" ")):
            continue
        if not -2**31 <= int(fields[0].strip(" ")) < 2**31 or fields[2].strip().lower() not in ("true", "false"):
            continue
        want[line_no] = (int(fields[0].strip(" ")), fields[1], fields[2].strip().lower() == "true")
    got = {r["line_no"]: (r["id"], r["client_id"], r["is_blacklisted"])
           for r in jobs.blacklist_scan(spark, folder).collect()}
    assert got == want


def test_client_key_variants_brute_force(spark, data_root):
    folder = _folder(data_root)
    counts = src.transactions(spark, folder).groupBy("client_id").count().toPandas()
    groups = {}
    for cid, n in counts.itertuples(index=False, name=None):
        key = unicodedata.normalize("NFKC", cid).strip().lower()
        groups.setdefault(key, []).append((cid, n))
    want = {k: (sorted(c for c, _ in v), sum(n for _, n in v)) for k, v in groups.items() if len(v) >= 2}
    got = {r["norm_key"]: (list(r["variants"]), r["n_rows"]) for r in jobs.client_key_variants(spark, folder).collect()}
    assert got.keys() == want.keys()
    for k, (variants, n) in want.items():
        assert sorted(got[k][0], key=lambda s: s.encode("utf-8")) == sorted(variants, key=lambda s: s.encode("utf-8"))
        assert got[k][0] == sorted(got[k][0], key=lambda s: s.encode("utf-8"))
        assert got[k][1] == n


def test_pooled_reference_over_records_brute_force(spark, data_root):
    """The never-reset pool over the topic's records, recomputed in plain Python from the reference parser."""
    from fractions import Fraction

    folder = f"{data_root}/sf0.001"
    recs = src.tx_records(spark, folder).select("partition", "offset", "topic", "timestamp", "value").toPandas()
    entries = src.blacklist_entries(spark, folder).toPandas().sort_values("line_no")
    first = entries.drop_duplicates("client_id")
    blocked = set(first.client_id[first.is_blacklisted])
    recs = recs[recs.topic == "payments.tx.v1"].sort_values(["timestamp", "partition", "offset"])
    rows = []
    for p, o, v in recs[["partition", "offset", "value"]].itertuples(index=False, name=None):
        reason, fields = reference_record(v)
        if reason is None and fields[1] not in blocked:
            rows.append((p, o, fields[1], fields[3], fields[4]))
    pool_n, pool_sum, bad = 0, Fraction(0), False
    want = {}
    for i, (p, o, client, t, amount) in enumerate(rows):
        hist = [a for (_, _, c, t2, a) in rows[:i] if c == client and t - 5000 <= t2 <= t]
        pool_n += len(hist)
        finite = [a for a in hist if math.isfinite(a)]
        bad = bad or len(finite) != len(hist)
        pool_sum += sum(Fraction(repr(a)) for a in finite)
        avg = 0.0 if pool_n == 0 else float(pool_sum / pool_n)
        want[(p, o)] = None if bad else avg
    got = {(r["partition"], r["offset"]): r["client_avg"] for r in jobs.screen_pooled_reference(spark, folder).collect()}
    assert got.keys() == want.keys()
    for k, v in want.items():
        if v is not None:
            assert got[k] == v, (k, got[k], v)
