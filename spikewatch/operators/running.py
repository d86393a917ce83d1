"""Running (prefix) aggregates that do not put a whole scope in one task.

A running total over a client's rows, or over the whole table, is a window
with an unbounded frame; written directly, Spark evaluates each window
partition in one task, so a hot client or a global order would run on one
core. Here the order is cut into ranges (``chunks``) at approximate quantiles
of a numeric order key. Without a scope the whole table is cut; with one, only
the scopes above ``ROWS_PER_CHUNK`` rows are, each at quantiles of its own rows,
so a client's burst of one minute is cut as finely as a year of its payments:

1. inside each ``(scope, chunk)`` a window computes the local running value;
2. a small table holds one total per ``(scope, chunk)``; a window over it
   gives, per chunk, the carry from all earlier chunks of the scope;
3. the carry is joined back and combined with the local value.

The small table has one row per range. Ranges hold about a million rows, so even
a global order over 10**12 rows has a million of them. Rows with equal keys stay
in one range.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType

from spikewatch.session import BROADCAST_MAX_BYTES

ROWS_PER_CHUNK = 1_000_000
NESTED_BOUNDS = 512  # a CASE expression over more bounds takes long to compile


def chunk_bounds(df: DataFrame, key: str, chunks: int | None) -> list[float]:
    """Approximate quantiles of ``key`` that cut it into about ``chunks`` ranges.

    By default these are four for each shuffle partition, and as many more as
    keep a range near ``ROWS_PER_CHUNK`` rows.
    """
    if chunks is None:
        least = max(2, 4 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "8")))
        probs = F.array(*[F.lit(i / least) for i in range(1, least)])
        found = df.agg(F.count(F.lit(1)).alias("n"), F.percentile_approx(key, probs, F.lit(4 * least)).alias("b")).first()
        chunks = math.ceil(found["n"] / ROWS_PER_CHUNK)
        if chunks <= least:
            return sorted({float(b) for b in found["b"] or []})
    if chunks <= 1:
        return []
    probs = [i / chunks for i in range(1, chunks)]
    bounds = df.approxQuantile(key, probs, 1.0 / (4 * chunks))
    return sorted(set(b for b in bounds if b is not None))


def chunk_of(value: Column, bounds: list[float]) -> Column:
    """Number of bounds at or below ``value``: a binary search, written as nested CASEs while these are few.

    Non-decreasing in ``value``, so each chunk is a contiguous range of the order.
    """
    v = value.cast("double")
    if len(bounds) > NESTED_BOUNDS:
        return _bounds_up_to(v, F.lit(bounds), len(bounds))

    def search(lo: int, hi: int) -> Column:
        if lo == hi:
            return F.lit(lo)
        mid = (lo + hi) // 2
        return F.when(v >= F.lit(bounds[mid]), search(mid + 1, hi)).otherwise(search(lo, mid))

    return search(0, len(bounds)).cast("int")


def _bounds_up_to(v: Column, bounds: Column, most: int) -> Column:
    """Number of ``bounds`` (an ascending array of at most ``most``) at or below ``v``, by binary search."""
    steps = [1 << k for k in reversed(range(most.bit_length()))]
    return F.aggregate(F.lit(steps), F.lit(0), lambda at, step: at + F.when(
        F.get(bounds, at + step - 1) <= v, step).otherwise(F.lit(0)))


def _cut_scopes(df: DataFrame, key: str, scope: list[str], chunks: int | None) -> tuple[DataFrame, int] | None:
    """``_bounds`` for each scope that is cut, and the most ranges of one; None where no scope needs it.

    By default these are the scopes above ``ROWS_PER_CHUNK`` rows; ``chunks`` cuts every scope into that many ranges.
    The bounds are written to the checkpoint folder, because quantiles computed again could differ.
    """
    rows, n = df.select(*scope, key), F.col("_n")
    if chunks is None:
        large = rows.groupBy(*scope).agg(F.count(F.lit(1)).alias("_n")).where(n > ROWS_PER_CHUNK)
        found = large.agg(F.max("_n").alias("largest"), F.count(F.lit(1)).alias("scopes")).first()
        if not found["scopes"]:
            return None
        # Quantiles are approximate: ranges of half the budget stay within it.
        most, step = math.ceil(2 * found["largest"] / ROWS_PER_CHUNK), F.floor(found["largest"] / n)
        rows = _with_scope(rows, large, scope, found["scopes"] * 256 <= BROADCAST_MAX_BYTES, "left_semi")
    elif chunks <= 1:
        return None
    else:
        most, step = chunks, F.lit(1)
    at = F.percentile_approx(F.col(key).cast("double"), [i / most for i in range(1, most)], 4 * most)
    cut = rows.groupBy(*scope).agg(F.count(F.lit(1)).alias("_n"), at.alias("_at"))
    own = F.array_distinct(F.filter("_at", lambda x, i: (i + 1) % step == 0))
    return cut.select(*scope, own.alias("_bounds")).checkpoint(), most


def _with_scope(df: DataFrame, small: DataFrame, keys: list[str], broadcast: bool, how: str = "left") -> DataFrame:
    """Join on ``keys``, null matching null."""
    small = small.withColumnsRenamed({k: f"_of_{k}" for k in keys})
    on = [F.col(k).eqNullSafe(F.col(f"_of_{k}")) for k in keys]
    return df.join(F.broadcast(small) if broadcast else small, on, how).drop(*[f"_of_{k}" for k in keys])


def _added(local: Column, carry: Column, kind: DataType) -> Column:
    """Their sum, null counting as 0; decimals are narrowed first, so that Spark keeps all their digits."""
    if isinstance(kind, DecimalType):
        kind = DecimalType(min(kind.precision, 37), kind.scale)
        local, carry = local.cast(kind), carry.cast(kind)
    return F.coalesce(local, F.lit(0).cast(kind)) + F.coalesce(carry, F.lit(0).cast(kind))


_COMBINE = {
    "sum": _added,
    "max": lambda local, carry, kind: F.greatest(local, carry),
    "min": lambda local, carry, kind: F.least(local, carry),
}
_AGG = {"sum": F.sum, "max": F.max, "min": F.min}


def running(df: DataFrame, key: str, order: list[str], aggs: dict[str, tuple[Column, str]],
            scope: list[str] | None = None, inclusive: bool = True,
            chunks: int | None = None) -> DataFrame:
    """Add running aggregates over ``order`` within each ``scope``.

    ``key`` is a numeric column that orders rows like ``order`` does (its first
    element, typically). ``aggs`` maps an output name to ``(column, kind)``
    with ``kind`` in ``sum``, ``max``, ``min``. ``inclusive`` includes the
    current row. Sums of an empty prefix are 0; max/min of an empty prefix are null.
    """
    scope, names = list(scope or []), list(aggs)
    broadcast = True  # one row for each range
    if scope:
        cut = _cut_scopes(df, key, scope, chunks)
        if cut is None:
            df = df.withColumn("_chunk", F.lit(None).cast("int"))
        else:
            bounds, most = cut
            size = sum((F.coalesce(F.octet_length(F.col(c).cast("string")), F.lit(0)) for c in scope), F.lit(256))
            broadcast = (bounds.agg(F.sum(size * (F.size("_bounds") + 1))).first()[0] or 0) <= BROADCAST_MAX_BYTES
            place = _bounds_up_to(F.col(key).cast("double"), F.col("_bounds"), most)
            df = _with_scope(df, bounds, scope, broadcast).withColumn(
                "_chunk", F.when(F.col("_bounds").isNotNull(), place)).drop("_bounds")
    else:
        cut = chunk_bounds(df, key, chunks)
        df = df.withColumn("_chunk", chunk_of(F.col(key), cut))
    upper = 0 if inclusive else -1
    w_local = (Window.partitionBy(*scope, "_chunk").orderBy(*order)
               .rowsBetween(Window.unboundedPreceding, upper))
    kept = [c for c in df.columns if c != "_chunk"]
    df = df.select("*", *[_AGG[aggs[n][1]](aggs[n][0]).over(w_local).alias(f"_loc_{n}") for n in names])
    kinds = {n: df.schema[f"_loc_{n}"].dataType for n in names}
    if cut is None:
        df = df.select("*", *[F.lit(None).cast(kinds[n]).alias(f"_carry_{n}") for n in names])
    else:
        totals = df.where(F.col("_chunk").isNotNull()).groupBy(*scope, "_chunk").agg(
            *[_AGG[aggs[n][1]](aggs[n][0]).alias(f"_tot_{n}") for n in names])
        w_carry = Window.partitionBy(*scope).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
        carry = totals.select(*scope, "_chunk", *[_AGG[aggs[n][1]](F.col(f"_tot_{n}")).over(w_carry).alias(f"_carry_{n}")
                                                  for n in names])
        df = _with_scope(df, carry, [*scope, "_chunk"], broadcast)
    return df.select(*kept, *[_COMBINE[aggs[n][1]](F.col(f"_loc_{n}"), F.col(f"_carry_{n}"), kinds[n]).alias(n) for n in names])


def running_count(df: DataFrame, key: str, order: list[str], name: str,
                  scope: list[str] | None = None, chunks: int | None = None) -> DataFrame:
    """Add ``name`` = 1-based position of each row in ``order`` within its scope."""
    return running(df, key, order, {name: (F.lit(1).cast("long"), "sum")}, scope=scope,
                   inclusive=True, chunks=chunks)
