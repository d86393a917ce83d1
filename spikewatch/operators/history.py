"""Trailing per-client history of each transaction, computed without row pairs.

The history of a row ``i`` is the set of rows ``j`` of the same client with
``t(i) - W <= t(j) <= t(i)`` that come before ``i``:

- in *arrival* order (``seq(j) < seq(i)``): the screening job's definition,
  correct for any arrival order, late rows included;
- in *event* order (``(t(j), seq(j)) < (t(i), seq(i))``): a replay of each
  client's rows sorted by event time.

Only additive statistics are needed for the mean (count and exact sum, see
``spikewatch.functions.exact``), so both are computed with window functions
whose frames are running totals (constant work per row):

1. **Time buckets bound every window partition.** Rows are partitioned by
   ``(client_id, bucket)`` with ``bucket = floor(t / B)`` and ``B >= W``. The
   rows of the last ``W`` of a bucket are copied into the next bucket as
   context, so every history lies inside one partition. A hot client is
   spread over as many partitions as its time span has buckets.
2. **A range sum is a difference of two running totals.** Inside a partition,
   the sum over ``t(j) in [t(i) - W, t(i)]`` is the running total up to
   ``t(i)`` minus the running total below ``t(i) - W``. Both are range frames
   that start at the partition's first row, which Spark keeps incrementally,
   so a wide window costs no more than a narrow one. (A bounded sliding frame
   would be re-aggregated for every row.)
3. **Arrival order is a second dimension.** For arrival order the partition is
   split by divide and conquer over each row's arrival rank ``r`` inside its
   partition: at level ``l`` the rows with equal ``r >> (l + 1)`` form a block;
   the lower half of a block (bit ``l`` of ``r`` clear) arrived before the upper
   half, so the upper half's rows take range sums over the lower half's rows.
   Every earlier-arrived row is counted at exactly one level. Each level is one
   more sort of the same partitions; there is no further shuffle and no pair
   of rows is ever materialised.

Cost: one shuffle on ``(client_id, bucket)``, then ``1 + levels`` sorts inside
the partitions, ``levels = ceil(log2(largest partition))``, each followed by
one window pass.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spikewatch.functions.exact import PARTS, TERM_TYPES, amount_parts, finish_mean, finish_sum, occurring_parts, zero_part

DEFAULT_BUCKET_MS = 60_000
# Largest (client, bucket) partition that one task ranks and scans whole.
DEFAULT_MAX_GROUP_ROWS = 1 << 22
# Rows that one task gets at most, unless one partition has more: each level's sort holds them in memory.
TASK_ROWS = 50_000
T = "event_time_ms"


def _with_parts(df: DataFrame, weight: Column) -> DataFrame:
    parts = amount_parts(F.col("amount"), weight)
    # Doubles cannot be subtracted exactly: windows count these amounts, and ``_sum_doubles`` adds them up.
    parts["xtra"] = (parts["xtra"] != 0).cast("double")
    return df.select("*", *[parts[p].alias(f"_p_{p}") for p in PARTS])


def _bucketed(rows: DataFrame, window_ms: int, bucket_ms: int, contributes: Column | None) -> DataFrame:
    """Rows plus context copies, keyed by ``(client_id, _b)``; ``_ctx`` marks the copies.

    One scan: a contributing row within ``W`` of its bucket's end is exploded
    into a second copy for the next bucket. Copies carry only the key columns.
    """
    c = F.lit(True) if contributes is None else contributes.cast("boolean")
    b = F.floor(F.col(T) / F.lit(bucket_ms)).cast("long")
    near_end = c & (F.col(T) >= (b + 1) * F.lit(bucket_ms) - F.lit(window_ms))
    copies = F.when(near_end & F.lit(window_ms > 0), F.array(F.lit(0), F.lit(1))).otherwise(F.array(F.lit(0)))
    df = rows.select("*", c.alias("_c"), b.alias("_b0"), F.explode(copies).alias("_copy"))
    keep = {"seq", "client_id", T, "amount"}
    cols = [F.col(f.name) if f.name in keep
            else F.when(F.col("_copy") == 0, F.col(f.name)).alias(f.name)
            for f in rows.schema.fields]
    df = df.select(*cols, "_c", (F.col("_b0") + F.col("_copy")).alias("_b"),
                   (F.col("_copy") == 1).alias("_ctx"))
    return _with_parts(df, F.col("_c"))


def _range_delta(partition: list[Column], contributor: Column, window_ms: int,
                 part: str, upper: int = 0) -> Column:
    """Parts of the contributor rows of the partition with ``t in [t(i) - W, t(i) + upper]``.

    A difference of two running totals over one ordering (up to
    ``t(i) + upper``, and below ``t(i) - W``): both frames start at the
    partition's first row, so Spark keeps them incrementally.
    """
    contrib = F.when(contributor, F.col(f"_p_{part}")).otherwise(zero_part(part))
    by_t = Window.partitionBy(*partition).orderBy(F.col(T))
    upto = by_t.rangeBetween(Window.unboundedPreceding, upper)
    older = by_t.rangeBetween(Window.unboundedPreceding, -(window_ms + 1))
    return (_term(F.coalesce(F.sum(contrib).over(upto), zero_part(part)), part)
            - _term(F.coalesce(F.sum(contrib).over(older), zero_part(part)), part))


def _term(value: Column, part: str) -> Column:
    """``value`` in the type whose sums and differences keep all decimals."""
    return value.cast(TERM_TYPES[part]) if part in TERM_TYPES else value


def _held_parts(df: DataFrame) -> list[str]:
    """The parts that ``df`` carries; parts that no amount has are left out."""
    return [p for p in PARTS if f"_p_{p}" in df.columns]


def _accumulate(df: DataFrame, deltas: dict[str, Column], query: Column) -> DataFrame:
    """Add ``deltas`` to the ``_h_*`` accumulators of the query rows (one projection)."""
    acc = {f"_h_{p}": F.when(query, _term(F.col(f"_h_{p}"), p) + _term(deltas[p], p)).otherwise(F.col(f"_h_{p}")).alias(f"_h_{p}")
           for p in deltas}
    return df.select(*[acc.get(c, F.col(c)) for c in df.columns])


def _arrival_order(df: DataFrame, levels: int, window_ms: int, split_from: int | None = None) -> DataFrame:
    """Accumulate arrival-order history parts level by level.

    Each level is one sort and one window pass over the same partitions; the
    level's sums are folded into one accumulator for each part straight away, so the rows
    that the next level sorts stay narrow. With ``split_from = S`` the rows
    are partitioned by ``(client_id, _b, r >> S)``: levels below ``S`` stay
    inside those chunks, and the levels from ``S`` up, whose blocks span
    chunks, are computed by ``_spread_level``.
    """
    query, held = ~F.col("_ctx"), _held_parts(df)
    df = df.select("*", *[zero_part(p).alias(f"_h_{p}") for p in held])
    local_levels = levels if split_from is None else min(levels, split_from)
    chunk = [] if split_from is None else [F.shiftrightunsigned(F.col("_r"), split_from)]
    for lvl in range(local_levels):
        blk = F.shiftrightunsigned(F.col("_r"), lvl + 1)
        half = F.shiftrightunsigned(F.col("_r"), lvl).bitwiseAND(F.lit(1))
        partition = [F.col("client_id"), F.col("_b"), *chunk, blk]
        contributor = (half == 0) & F.col("_c")
        deltas = {p: _range_delta(partition, contributor, window_ms, p) for p in held}
        df = _accumulate(df, deltas, query & (half == 1))
    for lvl in range(local_levels, levels):
        df = _spread_level(df, lvl, window_ms)
    return df


def _spread_level(df: DataFrame, lvl: int, window_ms: int) -> DataFrame:
    """One divide-and-conquer level computed without putting a block in one task.

    For the upper half of each block, the sum over the lower half with
    ``t in [t(i) - W, t(i)]`` is ``P(t(i)) - P(t(i) - W - 1)``, where ``P(x)``
    sums the lower half's rows with ``t <= x``. Each query row adds two probe
    rows, at ``t(i)`` and at ``t(i) - W - 1``, to the lower half's rows; a
    running total in ``(t, kind)`` order (carried across ranges of ``t``, see
    ``spikewatch.operators.running``) gives ``P`` at every probe, and the two
    probes of a row are added up with their signs. Needs ``spark.checkpoint.dir``.
    """
    from spikewatch.operators.running import running

    # The level reads its input three times; a reliable checkpoint in the shared
    # folder keeps the plan from growing with every level.
    df, held = df.checkpoint(eager=True), _held_parts(df)
    blk = F.shiftrightunsigned(F.col("_r"), lvl + 1).alias("_blk")
    half = F.shiftrightunsigned(F.col("_r"), lvl).bitwiseAND(F.lit(1))
    scope = ["client_id", "_b", "_blk"]
    contrib = df.filter((half == 0) & F.col("_c")).select(
        "client_id", "_b", blk, F.col(T).alias("_t"), F.lit(0).alias("_kind"),
        F.lit(None).cast("long").alias("_q"), F.lit(True).alias("_plus"),
        *[F.col(f"_p_{p}").alias(f"_v_{p}") for p in held])
    queries = df.filter((half == 1) & ~F.col("_ctx"))
    probes = [queries.select("client_id", "_b", blk, (F.col(T) - offset).alias("_t"), F.lit(1).alias("_kind"),
                             F.col("seq").alias("_q"), F.lit(plus).alias("_plus"),
                             *[zero_part(p).alias(f"_v_{p}") for p in held])
              for offset, plus in ((0, True), (window_ms + 1, False))]
    events = contrib.unionByName(probes[0]).unionByName(probes[1])
    summed = running(events, "_t", ["_t", "_kind"], {f"_s_{p}": (F.col(f"_v_{p}"), "sum") for p in held},
                     scope=scope, inclusive=True)
    signed = {p: F.when(F.col("_plus"), F.col(f"_s_{p}")).otherwise(-F.col(f"_s_{p}")) for p in held}
    per_row = (summed.filter(F.col("_q").isNotNull()).groupBy("_q")
               .agg(*[F.sum(signed[p]).alias(f"_d_{p}") for p in held]))
    joined = df.join(per_row, df["seq"] == per_row["_q"], "left")
    deltas = {p: F.coalesce(F.col(f"_d_{p}"), zero_part(p)) for p in held}
    out = _accumulate(joined, deltas, F.col("_q").isNotNull())
    return out.drop("_q", *[f"_d_{p}" for p in held])


def _event_order_parts(held: list[str], window_ms: int) -> dict[str, Column]:
    """History parts in ``(t, seq)`` order: earlier times in the window plus equal times with smaller seq."""
    partition = [F.col("client_id"), F.col("_b")]
    ties = Window.partitionBy("client_id", "_b", T).orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    total = {}
    for p in held:
        contrib = F.when(F.col("_c"), F.col(f"_p_{p}")).otherwise(zero_part(p))
        earlier = _range_delta(partition, F.col("_c"), window_ms, p, upper=-1)
        total[p] = _term(earlier, p) + _term(F.coalesce(F.sum(contrib).over(ties), zero_part(p)), p)
    return total


def _sum_doubles(df: DataFrame, bucketed: DataFrame, window_ms: int, order: str) -> DataFrame:
    """Turn ``h_xtra`` from the number of such amounts in each history into their sum.

    The amounts of a client and bucket that decimals cannot hold are joined as
    one array in arrival order, so that every sum is taken directly.
    """
    held = (bucketed.where(F.col("_c") & (F.col("_p_xtra") > 0)).groupBy("client_id", "_b")
            .agg(F.array_sort(F.collect_list(F.struct("seq", F.col(T).alias("t"), "amount"))).alias("_held")))

    def before(x: Column) -> Column:
        first = x["seq"] < F.col("seq")
        return first if order == "arrival" else (x["t"] < F.col(T)) | first

    inside = F.filter("_held", lambda x: x["t"].between(F.col(T) - window_ms, F.col(T)) & before(x))
    total = F.aggregate(inside, F.lit(0.0), lambda acc, x: acc + x["amount"])
    return (df.join(held, ["client_id", "_b"], "left")
            .withColumn("h_xtra", F.when(F.col("h_xtra") > 0, total).otherwise(F.lit(0.0))).drop("_held"))


def _dealt(df: DataFrame, rows: int) -> DataFrame:
    """``df``, of so many ``rows``, dealt out by (client, bucket) to as many tasks as ``TASK_ROWS`` asks for."""
    tasks = max(df.sparkSession.sparkContext.defaultParallelism, math.ceil(rows / TASK_ROWS))
    return df.repartition(tasks, "client_id", "_b")


def _measure(df: DataFrame) -> tuple[int, int, list[str]]:
    """Rows of the largest (client, bucket) and of all, and the parts that the amounts have."""
    flags = occurring_parts(F.col("amount"))
    found = (df.groupBy("client_id", "_b").agg(F.count(F.lit(1)).alias("n"), *[c.alias(p) for p, c in flags.items()])
             .agg(F.max("n").alias("largest"), F.sum("n").alias("rows"), *[F.max(p).alias(p) for p in flags]).first())
    return found["largest"] or 0, found["rows"] or 0, [p for p in PARTS if p not in flags or found[p]]


def _levels_for(largest: int) -> int:
    return max(0, math.ceil(math.log2(largest))) if largest > 1 else 0


def history_parts(rows: DataFrame, window_ms: int, *, order: str = "arrival",
                  contributes: Column | None = None, bucket_ms: int | None = None,
                  levels: int | None = None, max_group_rows: int = DEFAULT_MAX_GROUP_ROWS) -> DataFrame:
    """Add the history parts ``h_n, h_dec, h_low, h_xtra, h_nan, h_pinf, h_ninf`` to every row.

    ``rows`` needs ``seq`` (unique, arrival order), ``client_id``,
    ``event_time_ms`` and ``amount``; other columns pass through. Only rows for
    which ``contributes`` is true enter histories (all rows by default); every
    row gets its own history. ``order`` is ``"arrival"`` or ``"event"``.
    ``levels`` overrides the measured number of divide-and-conquer levels.
    When one ``(client, bucket)`` partition holds more than ``max_group_rows``
    rows, it is ranked and processed in chunks of at most that many rows, so
    no task holds the whole partition.
    """
    window_ms = int(window_ms)
    if window_ms < 0:
        raise ValueError("window_ms must be >= 0")
    if order not in ("arrival", "event"):
        raise ValueError("order must be 'arrival' or 'event'")
    bucket = max(window_ms, int(bucket_ms or DEFAULT_BUCKET_MS), 1)
    out_cols = rows.columns
    df = bucketed = _bucketed(rows, window_ms, bucket, contributes)
    largest, n_rows, held = _measure(df)
    df = df.drop(*[f"_p_{p}" for p in PARTS if p not in held])
    if order == "event" or largest <= max_group_rows:
        df = _dealt(df, n_rows)

    def finished(df: DataFrame) -> DataFrame:
        parts = [F.col(f"h_{p}") if p in held else zero_part(p).alias(f"h_{p}") for p in PARTS]
        df = df.select(*dict.fromkeys([*out_cols, "client_id", "_b", "_ctx"]), *parts).filter(~F.col("_ctx"))
        if "xtra" in held:
            df = _sum_doubles(df, bucketed, window_ms, order)
        return df.select(*out_cols, *[f"h_{p}" for p in PARTS])

    if order == "event":
        parts = _event_order_parts(held, window_ms)
        return finished(df.select("*", *[parts[p].alias(f"h_{p}") for p in held]))
    n_levels = _levels_for(largest) if levels is None else int(levels)
    if largest <= max_group_rows:
        rank = F.row_number().over(Window.partitionBy("client_id", "_b").orderBy("seq")) - 1
        df = df.withColumn("_r", rank.cast("long"))
        df = _arrival_order(df, n_levels, window_ms)
    else:
        from spikewatch.operators.running import running_count

        split_from = max(0, int(math.floor(math.log2(max(max_group_rows, 1)))))
        df = running_count(df, "seq", ["seq"], "_r1", scope=["client_id", "_b"])
        df = df.withColumn("_r", F.col("_r1") - 1).drop("_r1")
        df = df.repartition("client_id", "_b", F.shiftrightunsigned(F.col("_r"), split_from))
        df = _arrival_order(df, n_levels, window_ms, split_from=split_from)
    return finished(df.withColumnsRenamed({f"_h_{p}": f"h_{p}" for p in held}))


def trailing_average(rows: DataFrame, window_ms: int, *, order: str = "arrival",
                     contributes: Column | None = None, bucket_ms: int | None = None,
                     keep_parts: bool = False, max_group_rows: int = DEFAULT_MAX_GROUP_ROWS) -> DataFrame:
    """Each row with ``hist_n``, ``hist_sum`` and ``client_avg`` of its trailing history.

    ``hist_sum`` is the exact sum rounded to double (IEEE for NaN and
    infinities); ``client_avg`` is ``hist_sum / hist_n``, 0.0 for an empty
    history.
    """
    df = history_parts(rows, window_ms, order=order, contributes=contributes, bucket_ms=bucket_ms,
                       max_group_rows=max_group_rows)
    out = df.withColumn("hist_n", F.col("h_n")) \
        .withColumn("hist_sum", finish_sum("h_")) \
        .withColumn("client_avg", finish_mean("h_"))
    if not keep_parts:
        out = out.drop(*[f"h_{p}" for p in PARTS])
    return out


def trailing_maximum(rows: DataFrame, window_ms: int, name: str, empty_value: float = 0.0) -> DataFrame:
    """The largest amount in each row's arrival-order history (NaN if it holds one), without row pairs.

    A maximum can't be subtracted, so time is cut into blocks as long as the
    window: a history is the end of one block and the start of the next, and both
    are running maxima, one forwards and one backwards. Each row is copied into
    the next block for the backward one. Arrival order is handled by halves of
    arrival ranks, as for sums; each level is two window passes over the same
    partitions. Returns ``seq, client_id, event_time_ms, amount`` and ``name``.
    """
    window_ms = int(window_ms)
    copies = F.explode(F.array(F.lit(0), F.lit(1)))
    df = rows.select("seq", "client_id", T, "amount", copies.alias("_copy"))
    df = df.withColumn("_b", F.floor(F.col(T) / F.lit(window_ms + 1)) + F.col("_copy"))
    # A copy counts for the rows up to ``window_ms`` after it.
    df = df.withColumn("_at", F.col(T) + F.col("_copy") * F.lit(window_ms))
    largest, n_rows = df.groupBy("client_id", "_b").count().agg(F.max("count"), F.sum("count")).first()
    df = _dealt(df, n_rows or 0)
    rank = F.row_number().over(Window.partitionBy("client_id", "_b").orderBy("seq")) - 1
    df = df.withColumn("_r", rank).withColumn("_max", F.lit(None).cast("double"))
    for lvl in range(_levels_for(largest or 0)):
        half = F.shiftrightunsigned("_r", lvl).bitwiseAND(F.lit(1))
        block = Window.partitionBy("client_id", "_b", F.shiftrightunsigned("_r", lvl + 1))
        found = [F.max(F.when((half == 0) & (F.col("_copy") == copy), F.col("amount"))).over(
            block.orderBy(order).rangeBetween(Window.unboundedPreceding, Window.currentRow))
            for copy, order in ((0, F.col("_at").asc()), (1, F.col("_at").desc()))]
        df = df.withColumn("_max", F.greatest("_max", F.when(half == 1, F.greatest(*found))))
    return df.where(F.col("_copy") == 0).select(
        "seq", "client_id", T, "amount", F.coalesce("_max", F.lit(float(empty_value))).alias(name))


def trailing_aggregate(rows: DataFrame, window_ms: int, aggregate, name: str,
                       empty_value: float = 0.0) -> DataFrame:
    """Any aggregate of each row's arrival-order history amounts (median, max, ...).

    ``aggregate`` maps a Column of history amounts to an aggregate Column.
    Unlike the mean, a general aggregate needs the history values themselves,
    so this joins each row with the rows of its client in the same or the
    previous time bucket of width ``max(W, 1)`` and keeps the pairs inside the
    window: work grows with the number of history rows, not with the client.
    Returns ``seq, client_id, event_time_ms, amount`` and ``name``.
    """
    window_ms = int(window_ms)
    width = max(window_ms, 1)
    q = rows.select("seq", "client_id", T, "amount",
                    F.floor(F.col(T) / F.lit(width)).cast("long").alias("_qb"))
    h = rows.select(F.col("seq").alias("_h_seq"), F.col("client_id").alias("_h_client"),
                    F.col(T).alias("_h_t"), F.col("amount").alias("_h_amount"),
                    F.explode(F.array(F.floor(F.col(T) / F.lit(width)).cast("long"),
                                      F.floor(F.col(T) / F.lit(width)).cast("long") + 1)).alias("_hb"))
    cond = ((q["client_id"] == h["_h_client"]) & (q["_qb"] == h["_hb"])
            & (h["_h_seq"] < q["seq"]) & (h["_h_t"] >= q[T] - F.lit(window_ms)) & (h["_h_t"] <= q[T]))
    pairs = q.join(h, cond, "left")
    return (pairs.groupBy("client_id", "_qb", "seq", T, "amount")
            .agg(aggregate(F.col("_h_amount")).alias("_agg"), F.count("_h_seq").alias("_n"))
            .select("seq", "client_id", T, "amount",
                    F.when(F.col("_n") == 0, F.lit(empty_value)).otherwise(F.col("_agg"))
                    .cast("double").alias(name)))
