"""Sums and means of amounts that have no short decimal form, and lines that end in a line break."""

from __future__ import annotations

from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from spikewatch.functions import lines
from spikewatch.operators import history, running
from spikewatch.plans import reports


@pytest.mark.parametrize("rows", [2, 40, 300])
def test_trailing_means_are_rounded_once(spark, rows):
    amounts = [round(1.0000001 + 0.0137 * (i % 7), 7) for i in range(rows)]
    data = [(i, i, "c", "1", 1_746_403_200_000 + 1000 * (i // 100), a) for i, a in enumerate(amounts)]
    df = spark.createDataFrame(data, "seq long, id int, client_id string, mcc string, event_time_ms long, amount double")
    found = {r["seq"]: r for r in history.trailing_average(df, 5000).collect()}
    for i in range(rows):
        exact = [Fraction(repr(a)) for a in amounts[:i]]
        assert found[i]["hist_sum"] == float(sum(exact))
        assert found[i]["client_avg"] == (float(sum(exact) / i) if i else 0.0)


@pytest.mark.parametrize("places", [12, 15])
@pytest.mark.parametrize("order, max_group_rows", [("event", 1 << 22), ("arrival", 1 << 22), ("arrival", 4)])
def test_all_decimals_of_converted_amounts_count(spark, places, order, max_group_rows):
    """Amounts as a currency conversion leaves them, in whole and in split groups, and their pool over all rows."""
    amounts = [round(3.217 * (i + 1) / 7, places) for i in range(30)]
    df = spark.createDataFrame([(i, "c", 1_746_403_200_000 + 1000 * i, a) for i, a in enumerate(amounts)],
                               "seq long, client_id string, event_time_ms long, amount double")
    found = history.trailing_average(df, 8000, order=order, max_group_rows=max_group_rows).orderBy("seq").collect()
    exact = [[Fraction(repr(a)) for a in amounts[max(0, i - 8):i]] for i in range(30)]
    assert [r["hist_sum"] for r in found] == [float(sum(e)) for e in exact]
    assert [r["client_avg"] for r in found] == [float(sum(e) / len(e)) if e else 0.0 for e in exact]
    pooled = reports.pooled_baseline(df, window_s=8, chunks=5).orderBy("seq").collect()
    for i in range(1, 30):
        pool = [a for e in exact[:i + 1] for a in e]
        assert pooled[i]["client_avg"] == float(sum(pool) / len(pool))


def test_order_sensitivity_sees_the_last_decimal(spark):
    # Made-up rows; the third arrives late, so the last one's history differs between the two orders.
    start = 1_746_403_200_000
    rows = [(1, "c", 0, 1.0), (2, "c", 3, 9.0), (3, "c", 2, 1.0), (4, "d", 0, 1.0), (5, "d", 3, 9.0), (6, "d", 2, 1.00000005),
            (7, "e", 0, 1.0), (8, "e", 3, 9.0), (9, "e", 2, 1.000000000000002)]
    df = spark.createDataFrame([(s, c, start + 1000 * t, a) for s, c, t, a in rows],
                               "seq long, client_id string, event_time_ms long, amount double")
    assert sorted(r["seq"] for r in reports.order_sensitivity(df).collect()) == [5, 8]


def test_running_totals_over_thousands_of_ranges(spark):
    df = spark.range(20_000).select(F.col("id"), (F.col("id") % 7).alias("v"))
    found = running.running(df, "id", ["id"], {"total": (F.col("v"), "sum")}, chunks=5000)
    assert len(running.chunk_bounds(df, "id", 5000)) > 4000
    total = F.expr("(id div 7) * 21 + (id % 7) * (id % 7 + 1) div 2")
    assert found.where(F.col("total") != total).isEmpty() and found.count() == 20_000


def test_line_breaks_and_empty_first_fields(spark):
    row = spark.range(1).select(
        lines.parse_int32(F.lit("1\n")).alias("id"), lines.parse_int32(F.lit("1\r")).alias("id_cr"),
        lines.parse_event_time_ms(F.lit("01/03/2024 10:00:00\n")).alias("time"),
        lines.csv_fields(F.lit(",CL-1,true")).alias("fields")).first()
    assert row["id"] is None and row["id_cr"] is None and row["time"] is None
    assert row["fields"] == ["", "CL-1", "true"]


@pytest.mark.parametrize("order", ["arrival", "event"])
@pytest.mark.parametrize("max_group_rows", [1 << 22, 2])
def test_huge_amounts_leave_later_histories_alone(spark, order, max_group_rows):
    # Made-up amounts beyond the decimal type, followed by rows whose windows no longer hold them.
    amounts = [(0, 1e308), (0, 1e308), (10, 1.5), (11, 2.5), (20, 1e30), (30, 0.12345678901234), (31, 7.0), (32, 1e30),
               (33, 4.0)]
    start = 1_746_403_200_000
    df = spark.createDataFrame([(i, "c", start + 1000 * s, a) for i, (s, a) in enumerate(amounts)],
                               "seq long, client_id string, event_time_ms long, amount double")
    rows = history.trailing_average(df, 5000, order=order, max_group_rows=max_group_rows).orderBy("seq").collect()
    assert [r["hist_sum"] for r in rows] == [0.0, 1e308, 0.0, 1.5, 0.0, 0.0, 0.12345678901234, 7.12345678901234, 1e30]
    assert [r["client_avg"] for r in rows][:7] == [0.0, 1e308, 0.0, 1.5, 0.0, 0.0, 0.12345678901234]
