"""Stateful scoring whose history is kept by group of clients and time bucket.

The stream scorer of ``spikewatch.streaming.scoring`` keeps the whole history of
a group of clients in one value, which every micro-batch reads and writes. Here
the state is keyed by ``(client_group, bucket)``, with buckets at least as long
as the window. A row near its bucket's end is also sent to the next bucket as
context, so one bucket holds all of a row's history:

- a micro-batch reads only the buckets that its rows fall into, and appends to
  them; what it writes does not grow with a client's history;
- a busy client's buckets are spread over the tasks;
- clients are grouped because each key costs several calls between Spark and
  Python; all rows of a group are scored together (see :func:`apart`);
- landed rows can be handed over as initial state, bucket by bucket;
- copies of a transaction lie in one bucket, so looking for earlier ones does
  not read the others.

**Arrival order over several partitions.** A topic orders records within a
partition only. :func:`merge_partitions` gives each partition's stream its own
watermark; Spark takes the smallest of them, so it passes a time only once every
partition has. With ``hold_back`` the scorer keeps records until then and scores
them in arrival order, however the intake was cut. A partition without new
records holds back the others; its producer must send heartbeats.

Rows are kept on disk by the RocksDB state store, and never expire.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle
from pyspark.sql.types import BooleanType, DoubleType, LongType, StructField, StructType

from spikewatch.session import state_tasks, with_settings

STORE = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",  # write only what a micro-batch changed
}
LEAST_BUCKET_MS = 86_400_000
CLIENT_GROUPS = 32
MOST_PIECES = 64  # a bucket's history in more pieces is written anew as one
DIRECT_ROWS = 64  # up to so many rows are compared directly


def client_group(groups: int) -> Column:
    """The group, from 0, that a row's client belongs to."""
    return F.pmod(F.xxhash64("client_id"), F.lit(groups)).cast("int")


def packed(rows: pd.DataFrame) -> bytes:
    """``rows`` as one value of a state."""
    table = pa.Table.from_pandas(rows, preserve_index=False)
    out = pa.BufferOutputStream()
    with pa.ipc.new_stream(out, table.schema) as stream:
        stream.write_table(table)
    return out.getvalue().to_pybytes()


def unpacked(value: bytes) -> pd.DataFrame:
    return pa.ipc.open_stream(value).read_pandas()


def apart(clients: np.ndarray, t: np.ndarray, window_ms: int) -> np.ndarray:
    """Times on one axis for all clients, on which no window reaches from one client's rows to another's.

    ``clients`` are numbers. Pauses longer than the window are shortened to just above it,
    so that a window holds the same rows as before and the times stay small.
    """
    order = np.lexsort((t, clients))
    step = np.minimum(np.diff(t[order]), window_ms + 1)
    step[np.diff(clients[order]) != 0] = window_ms + 1
    out = np.zeros(len(t), dtype=np.int64)
    out[order[1:]] = np.cumsum(step)
    return out


def whole_units(amounts: np.ndarray) -> tuple[np.ndarray, int]:
    """(whole numbers, scale): each finite amount is exactly its number over ``scale``; others count as 0."""
    finite = np.where(np.isfinite(amounts), amounts, 0.0)
    near = np.rint(finite * 10_000)
    if np.abs(finite).sum() < 9e14 and np.all(np.abs(finite) < 1e11) and np.all(near / 10_000 == finite):
        return near.astype(np.int64), 10_000
    exact = [Decimal(repr(a)).as_tuple() for a in finite.tolist()]
    places = max(0, *(-d.exponent for d in exact))
    units = [(-1 if d.sign else 1) * int("".join(map(str, d.digits))) * 10 ** (places + d.exponent) for d in exact]
    return np.array(units, dtype=object), 10**places


def totals(t: np.ndarray, values: list[np.ndarray], low: np.ndarray, high: np.ndarray) -> list[np.ndarray]:
    """For each range ``[low, high]``, the sums of the values whose ``t`` (sorted) lies in it."""
    a, b = np.searchsorted(t, low, "left"), np.searchsorted(t, high, "right")
    sums = [np.concatenate([np.zeros(1, v.dtype), np.cumsum(v)]) for v in values]
    return [s[b] - s[a] for s in sums]


def earlier_totals(t: np.ndarray, values: list[np.ndarray], window_ms: int) -> list[np.ndarray]:
    """For each row, the sums of the rows before it whose ``t`` lies in ``[own t - window, own t]``."""
    n = len(t)
    if n <= DIRECT_ROWS:
        inside = (t[None, :] <= t[:, None]) & (t[None, :] >= t[:, None] - window_ms) & np.tri(n, n, -1, dtype=bool)
        return [np.where(inside, v[None, :], 0).sum(axis=1) if n else v for v in values]
    half = n // 2
    order = np.argsort(t[:half], kind="stable")
    first = earlier_totals(t[:half], [v[:half] for v in values], window_ms)
    second = earlier_totals(t[half:], [v[half:] for v in values], window_ms)
    across = totals(t[:half][order], [v[:half][order] for v in values], t[half:] - window_ms, t[half:])
    return [np.concatenate([a, b + c]) for a, b, c in zip(first, second, across)]


@dataclass
class Sums:
    """Sizes and exact sums of histories: ``total`` over ``scale``, and how many NaN and infinite amounts they hold."""

    n: np.ndarray
    total: np.ndarray
    scale: int
    nan: np.ndarray
    up: np.ndarray
    down: np.ndarray

    def means(self) -> np.ndarray:
        """Exact means, rounded once, 0.0 for an empty history; NaN and infinities follow IEEE rules."""
        mean = np.array([s / (k * self.scale) if k else 0.0 for s, k in zip(self.total.tolist(), self.n.tolist())], dtype=np.float64)
        return np.select([(self.nan > 0) | ((self.up > 0) & (self.down > 0)), self.up > 0, self.down > 0],
                         [np.nan, np.inf, -np.inf], mean)


def history_sums(amounts: np.ndarray, stored: int, t: np.ndarray, enters: np.ndarray, window_ms: int) -> Sums:
    """The history of every row after the first ``stored``, which all came earlier."""
    units, scale = whole_units(amounts)
    kinds = [np.isnan(amounts), amounts == np.inf, amounts == -np.inf]
    values = [np.where(enters, v, 0) for v in (1, units, *[k.astype(np.int64) for k in kinds if k.any()])]
    order = np.argsort(t[:stored], kind="stable")
    before = totals(t[:stored][order], [v[:stored][order] for v in values], t[stored:] - window_ms, t[stored:])
    within = earlier_totals(t[stored:], [v[stored:] for v in values], window_ms)
    n, total, *odd = [a + b for a, b in zip(before, within)]
    odd = iter(odd)
    nan, up, down = (next(odd) if k.any() else np.zeros(len(n), dtype=np.int64) for k in kinds)
    return Sums(n.astype(np.int64), total, scale, nan, up, down)


def means(amounts: np.ndarray, stored: int, t: np.ndarray, enters: np.ndarray, window_ms: int) -> tuple[np.ndarray, np.ndarray]:
    """(size, mean) of the history of every row after the first ``stored``, see :meth:`Sums.means`."""
    sums = history_sums(amounts, stored, t, enters, window_ms)
    return sums.n, sums.means()


class BucketHistory(StatefulProcessor):
    """Scores the rows of one group of clients and time bucket against those of the same client that arrived before."""

    def __init__(self, window_ms: int, factor: float, order: list[str], columns: list[str], distinct: bool, hold_back: bool):
        self.window_ms, self.factor, self.order, self.columns = window_ms, factor, order, columns
        self.distinct, self.hold_back = distinct, hold_back
        # Copies of a transaction are equal in all of these.
        self.kept = ["client_id", "event_time_ms", "amount", *(["id", "mcc"] if distinct else [])]

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.history = handle.getListState("history", "rows binary")
        self.waiting = handle.getListState("waiting", "rows binary") if self.hold_back else None

    def handleInitialState(self, key, initialState: pd.DataFrame, timerValues) -> None:
        rows = initialState.sort_values(self.order)[self.kept]
        self.history.appendValue((packed(rows.drop_duplicates() if self.distinct else rows),))

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        new = pd.concat(list(rows), ignore_index=True)
        if not self.hold_back:
            yield self.scored(new)
            return
        self.wait(new)
        yield new.iloc[:0].reindex(columns=[*self.columns, "hist_n", "client_avg", "rule"])

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        held = [unpacked(value) for (value,) in self.waiting.get()]
        if not held:
            return
        rows = pd.concat(held, ignore_index=True)
        passed = rows["arrival_ms"] <= timerValues.getCurrentWatermarkInMs()
        if not passed.any():
            return
        self.waiting.clear()
        if not passed.all():
            self.wait(rows[~passed])
        yield self.scored(rows[passed])

    def wait(self, rows: pd.DataFrame) -> None:
        """Hold ``rows`` until the watermark has passed the first of them."""
        self.waiting.appendValue((packed(rows),))
        self.handle.registerTimer(int(rows["arrival_ms"].min()))

    def scored(self, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(self.order, kind="stable")
        held = [unpacked(value) for (value,) in self.history.get()]
        known = pd.concat([*held, rows[self.kept]], ignore_index=True)
        stored = len(known) - len(rows)
        enters = ~known.duplicated().to_numpy() if self.distinct else np.ones(len(known), dtype=bool)
        enters[:stored] = True
        if len(held) > MOST_PIECES:
            self.history.clear()
            self.history.appendValue((packed(known[enters]),))
        elif enters[stored:].any():
            self.history.appendValue((packed(known[stored:][enters[stored:]]),))
        clients = pd.factorize(known["client_id"], use_na_sentinel=False)[0]
        amounts = known["amount"].to_numpy(np.float64)
        t = apart(clients, known["event_time_ms"].to_numpy(np.int64), self.window_ms)
        n, mean = means(amounts, stored, t, enters, self.window_ms)
        with np.errstate(invalid="ignore"):
            flagged = amounts[stored:] > self.factor * mean
        out = rows[self.columns].assign(hist_n=n, client_avg=mean, rule=flagged)
        return out[~rows["context"].to_numpy(bool)]

    def close(self) -> None:
        pass


def bucketed(rows: DataFrame, window_ms: int, bucket_ms: int) -> DataFrame:
    """Each row with its ``client_group`` in its time ``bucket``, and as ``context`` in the next one if its bucket ends within the window."""
    own = F.floor(F.col("event_time_ms") / F.lit(bucket_ms)).cast("long")
    near_end = F.col("event_time_ms") >= (own + 1) * F.lit(bucket_ms) - F.lit(window_ms)
    places = F.when(near_end, F.array(F.lit(0), F.lit(1))).otherwise(F.array(F.lit(0)))
    return rows.select("*", F.explode(places).alias("place")).select(
        *rows.columns, (own + F.col("place")).alias("bucket"), (F.col("place") == 1).alias("context"),
        client_group(CLIENT_GROUPS).alias("client_group"))


def merge_partitions(streams: list[DataFrame], time: str = "timestamp") -> DataFrame:
    """The streams of a topic's partitions as one, whose watermark passes a time once all of them have."""
    return reduce(DataFrame.unionByName, [s.withWatermark(time, "1 millisecond") for s in streams])


def score(stream: DataFrame, *, window_s: int = 5, factor: float = 3.0, order: list[str] | None = None,
          landed: DataFrame | None = None, distinct: bool = False, hold_back: bool = False,
          bucket_ms: int | None = None) -> DataFrame:
    """Add ``hist_n``, ``client_avg`` and ``rule`` to a stream of transactions.

    ``order`` names the columns of the arrival order (``["seq"]`` by default).
    ``landed`` rows, of the same columns, count as arrived before the stream
    begins. With ``distinct`` only the first copy of a transaction enters
    history. With ``hold_back`` rows are scored once the watermark has passed
    them, in arrival order over all micro-batches; the first column of ``order``
    must then be the watermarked time. Start the query with :func:`started`.
    """
    order = order or ["seq"]
    window_ms = int(window_s) * 1000
    width = max(window_ms, int(bucket_ms or LEAST_BUCKET_MS), 1)
    columns = stream.columns
    schema = StructType([*stream.schema.fields, StructField("hist_n", LongType()),
                         StructField("client_avg", DoubleType()), StructField("rule", BooleanType())])
    if hold_back:
        stream = stream.withColumn("arrival_ms", F.unix_millis(order[0]))
    processor = BucketHistory(window_ms, float(factor), order, columns, distinct, hold_back)
    before = None if landed is None else bucketed(landed, window_ms, width).groupBy("client_group", "bucket")
    scored = bucketed(stream, window_ms, width).groupBy("client_group", "bucket").transformWithStateInPandas(
        processor, schema, "append", "EventTime" if hold_back else "None", initialState=before)
    # NaN comes back from pandas as null; neither column is ever null.
    return scored.withColumns({c: F.coalesce(c, F.lit(float("nan"))) for c in ("amount", "client_avg")})


def started(spark: SparkSession, start: Callable):
    """What ``start`` returns, with the queries that it starts keeping their state in RocksDB."""
    return with_settings(spark, STORE | state_tasks(spark), start)
