"""Reports over a screening run and variants of its baseline.

Every report here starts from the scored rows of ``screening.screen`` (or
from the trailing-history operator directly) and reduces them with
partial-then-final aggregations.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from spikewatch.functions.exact import (DIVIDED_TYPE, PARTS, TERM_TYPES, amount_parts, exact_finite_sum, finish_mean,
                                        finish_sum)
from spikewatch.operators import blacklist, history, profile, rules
from spikewatch.operators.running import running
from spikewatch.plans.screening import DEFAULT_WINDOW_S, screen


def flagged_by_mcc(scored: DataFrame) -> DataFrame:
    """Per merchant category code: scored rows, flagged rows and the flagged share."""
    return (scored.groupBy("mcc")
            .agg(F.count(F.lit(1)).alias("n_rows"), F.count(F.when(F.col("rule"), F.lit(1))).alias("n_flagged"))
            .withColumn("flagged_share", F.col("n_flagged") / F.col("n_rows")))


def client_flag_rate(scored: DataFrame) -> DataFrame:
    """Per client: scored rows, flagged rows, flag rate and the finite money in flagged rows."""
    flagged_amount = F.when(F.col("rule"), F.col("amount")).otherwise(F.lit(0.0))
    return (scored.groupBy("client_id")
            .agg(F.count(F.lit(1)).alias("n_rows"), F.count(F.when(F.col("rule"), F.lit(1))).alias("n_flagged"),
                 exact_finite_sum(flagged_amount).alias("flagged_amount"))
            .select("client_id", "n_rows", "n_flagged", (F.col("n_flagged") / F.col("n_rows")).alias("flag_rate"),
                    "flagged_amount"))


def daily_flag_counts(transactions: DataFrame, entries: DataFrame, scored: DataFrame) -> DataFrame:
    """Per UTC event day: rows in, rows removed by the blacklist, rows scored and rows flagged."""
    marked = blacklist.mark_blocked(transactions.select("client_id", "event_time_ms"), entries)
    inflow = marked.groupBy(profile.event_date().alias("event_date")).agg(
        F.count(F.lit(1)).alias("n_in"), F.count(F.when(F.col("blocked"), F.lit(1))).alias("n_blocked"))
    flagged = scored.groupBy(profile.event_date().alias("event_date")).agg(
        F.count(F.when(F.col("rule"), F.lit(1))).alias("n_flagged"))
    return (inflow.join(flagged, on="event_date", how="left")
            .select("event_date", "n_in", "n_blocked", (F.col("n_in") - F.col("n_blocked")).alias("n_scored"),
                    F.coalesce("n_flagged", F.lit(0)).cast("long").alias("n_flagged")))


def flag_breakdown(transactions: DataFrame, scored: DataFrame) -> DataFrame:
    """One row: rows in, rows after the blacklist, flagged rows split by empty or non-empty history.

    ``scored`` must carry ``hist_n``. The two aggregates are single rows; they
    are combined by a union and one more aggregate.
    """
    rows_in = transactions.agg(F.count(F.lit(1)).alias("rows_in"))
    after = scored.agg(
        F.count(F.lit(1)).alias("after_blacklist"),
        F.count(F.when(F.col("rule"), F.lit(1))).alias("flagged"),
        F.count(F.when(F.col("rule") & (F.col("hist_n") == 0), F.lit(1))).alias("flagged_empty_history"),
        F.count(F.when(F.col("rule") & (F.col("hist_n") > 0), F.lit(1))).alias("flagged_with_history"))
    both = rows_in.unionByName(after, allowMissingColumns=True)
    cols = ["rows_in", "after_blacklist", "flagged", "flagged_empty_history", "flagged_with_history"]
    return both.agg(*[F.max(c).alias(c) for c in cols])


def _finite(c: Column) -> Column:
    return ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def _plain(prefix: str) -> Column:
    """True when a sum's parts hold only exact decimals (no NaN, infinity or extra double)."""
    return ((F.col(f"{prefix}xtra") == 0) & (F.col(f"{prefix}nan") == 0)
            & (F.col(f"{prefix}pinf") == 0) & (F.col(f"{prefix}ninf") == 0))


def top_spikes(scored: DataFrame, top: int = 100) -> DataFrame:
    """The ``top`` rows with the largest ratio of amount to a positive, finite baseline.

    Ties go to the smaller seq. The limit is the report itself; Spark takes
    the best rows per partition and merges them.
    """
    cand = scored.filter((F.col("client_avg") > 0) & _finite(F.col("amount")) & _finite(F.col("client_avg")))
    cand = cand.withColumn("ratio", F.col("amount") / F.col("client_avg"))
    order = [F.col("ratio").desc(), F.col("seq").asc()]
    best = cand.orderBy(*order).limit(top)
    return (best.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
            .select("rank", "seq", "client_id", "amount", "client_avg", "ratio"))


def factor_sweep(transactions: DataFrame, entries: DataFrame,
                 windows_s: Sequence[int] = (5, 60, 3600, 86400),
                 factors: Sequence[float] = (2.0, 3.0, 5.0, 10.0)) -> DataFrame:
    """Flagged rows for every combination of window length and spike factor.

    One history computation per window; all factors are counted in the same
    aggregate over it.
    """
    rows = blacklist.drop_blocked(transactions, entries)
    results = None
    for w in windows_s:
        scored = history.trailing_average(rows, int(w) * 1000)
        counts = scored.agg(F.count(F.lit(1)).alias("n_scored"),
                            *[F.count(F.when(rules.spike(F.col("amount"), F.col("client_avg"), f), F.lit(1)))
                              .alias(f"f{i}") for i, f in enumerate(factors)])
        grid = F.explode(F.array(*[F.struct(F.lit(float(f)).alias("factor"), F.col(f"f{i}").alias("n_flagged"))
                                   for i, f in enumerate(factors)]))
        part = counts.select(F.lit(int(w)).alias("window_s"), "n_scored", grid.alias("g")).select(
            "window_s", "g.factor", "n_scored", "g.n_flagged")
        results = part if results is None else results.unionByName(part)
    return results


def factor_calibration(scored: DataFrame, target_share: float = 0.01,
                       candidates: Sequence[float] | None = None) -> DataFrame:
    """The smallest spike factor whose flag share among rows with history is at most ``target_share``.

    ``scored`` must carry ``hist_n``. All candidate factors are counted in one
    aggregate; the choice is made in the same query. Both outputs are null
    when no candidate qualifies.
    """
    cands = list(candidates) if candidates is not None else [1.0 + 0.5 * i for i in range(39)]
    with_hist = scored.filter(F.col("hist_n") > 0)
    counts = with_hist.agg(
        F.count(F.lit(1)).alias("n_with_history"),
        *[F.count(F.when(rules.spike(F.col("amount"), F.col("client_avg"), f), F.lit(1))).alias(f"c{i}")
          for i, f in enumerate(cands)])
    n = F.col("n_with_history")
    shares = F.array(*[F.struct(F.lit(float(f)).alias("factor"),
                                F.when(n > 0, F.col(f"c{i}") / n).alias("flagged_share"))
                       for i, f in enumerate(cands)])
    ok = F.filter(shares, lambda s: s["flagged_share"] <= F.lit(target_share))
    best = F.get(ok, 0)
    return counts.select(best["factor"].alias("factor"), best["flagged_share"].alias("flagged_share"),
                         "n_with_history")


def mean_merge(transactions: DataFrame, entries: DataFrame) -> DataFrame:
    """Per-client mean amount built from per-day partial counts and sums merged by addition.

    The partials are the exact-sum parts, so merging them is exact; clients
    known only from the blacklist get ``n = 0``, ``amount_sum = 0.0`` and ``mean = 0.0``.
    """
    parts = amount_parts(F.col("amount"))
    partial = (transactions.groupBy("client_id", profile.event_date().alias("event_date"))
               .agg(*[F.sum(parts[p]).alias(f"m_{p}") for p in PARTS]))
    merged = partial.groupBy("client_id").agg(*[F.sum(f"m_{p}").alias(f"m_{p}") for p in PARTS])
    listed = entries.select("client_id").distinct()
    everyone = merged.join(listed, on="client_id", how="full_outer")
    filled = everyone.select("client_id", *[F.coalesce(F.col(f"m_{p}"), F.lit(0)).alias(f"m_{p}") for p in PARTS])
    return filled.select("client_id", F.col("m_n").cast("long").alias("n"),
                         F.when(F.col("m_n") == 0, F.lit(0.0)).otherwise(finish_sum("m_")).alias("amount_sum"),
                         finish_mean("m_").alias("mean"))


def _exactly_equal_means(a: str, b: str) -> Column:
    """Whether two history means (from parts ``{a}*`` and ``{b}*``) are equal as exact means.

    Empty histories have mean 0.0. Exact decimal sums are compared by
    cross-multiplying with the counts; non-finite or out-of-range sums fall
    back to comparing the doubles, NaN equal to NaN.
    """
    count = {p: F.greatest(F.col(f"{p}n"), F.lit(1)).try_cast(DecimalType(10, 0)) for p in (a, b)}

    def apart(part: str, kind: DecimalType) -> Column:
        product = {p: (F.col(f"{p}{part}").try_cast(kind) * count[q]).cast(TERM_TYPES[part]) for p, q in ((a, b), (b, a))}
        return product[a] - product[b]

    avg_a, avg_b = finish_mean(a), finish_mean(b)
    doubles_equal = (avg_a == avg_b) | (F.isnan(avg_a) & F.isnan(avg_b))
    # Decimals after the twelfth add up to less than 0.01, whatever the count.
    high, low = apart("dec", DIVIDED_TYPE), apart("low", DecimalType(24, 24))
    exact = F.coalesce(high.try_cast(DecimalType(38, 24)) == -low, F.lit(False))
    return F.when(_plain(a) & _plain(b) & high.isNotNull(), exact).otherwise(doubles_equal)


def order_sensitivity(transactions: DataFrame, window_s: int = DEFAULT_WINDOW_S) -> DataFrame:
    """Rows whose arrival-order and event-order trailing averages differ as exact means."""
    w = int(window_s) * 1000
    rows = transactions.select("seq", "client_id", "event_time_ms", "amount")
    arrival = history.history_parts(rows, w, order="arrival")
    event = history.history_parts(rows, w, order="event").select(
        "seq", *[F.col(f"h_{p}").alias(f"e_{p}") for p in PARTS])
    both = arrival.join(event, on="seq")
    return (both.filter(~_exactly_equal_means("h_", "e_"))
            .select("seq", "client_id", finish_mean("h_").alias("avg_arrival"), finish_mean("e_").alias("avg_event")))


def trailing_average_report(transactions: DataFrame, window_s: int = DEFAULT_WINDOW_S,
                            order: str = "arrival") -> DataFrame:
    """``seq, client_id, hist_n, hist_sum, client_avg`` for every row (no blacklist)."""
    rows = transactions.select("seq", "client_id", "event_time_ms", "amount")
    return history.trailing_average(rows, int(window_s) * 1000, order=order).select(
        "seq", "client_id", "hist_n", "hist_sum", "client_avg")


def spike_rule_report(transactions: DataFrame, window_s: int = DEFAULT_WINDOW_S,
                      factor: float = rules.DEFAULT_FACTOR) -> DataFrame:
    """Every row annotated with its baseline and the rule; the row count is unchanged."""
    rows = transactions.select("seq", "client_id", "event_time_ms", "amount")
    scored = rules.apply_rule(history.trailing_average(rows, int(window_s) * 1000), factor)
    return scored.select("seq", "amount", "client_avg", "rule")


def pooled_baseline(transactions: DataFrame, scope: Sequence[str] = (), window_s: int = DEFAULT_WINDOW_S,
                    factor: float = rules.DEFAULT_FACTOR, order_key: str = "seq",
                    chunks: int | None = None) -> DataFrame:
    """The never-reset pooled baseline: running totals of the history counts and sums.

    For row ``r``: ``client_avg = sum(hist_sum) / sum(hist_n)`` over rows with
    ``order_key <= order_key(r)`` in the same ``scope`` (all rows for an empty
    scope, as a single never-reset accumulator sees them). The running totals are
    carried across ranges of the order, so neither a global scope nor a hot
    client lands in one task.
    """
    parts = history.history_parts(transactions, int(window_s) * 1000)
    pooled = running(parts, order_key, [order_key],
                     {f"pool_{p}": (F.col(f"h_{p}"), "sum") for p in PARTS},
                     scope=list(scope), inclusive=True, chunks=chunks)
    pooled = pooled.withColumn("client_avg", finish_mean("pool_"))
    return rules.apply_rule(pooled, factor)


def baseline_disagreements(transactions: DataFrame, window_s: int = DEFAULT_WINDOW_S,
                           factor: float = rules.DEFAULT_FACTOR) -> DataFrame:
    """The rows that the never-reset pool and the client's own window flag differently.

    Both baselines come from one history computation. Adds ``window_avg,
    pooled_avg, window_rule, pooled_rule``.
    """
    pooled = pooled_baseline(transactions, window_s=window_s, factor=factor)
    both = pooled.select(*transactions.columns, finish_mean("h_").alias("window_avg"), F.col("client_avg").alias("pooled_avg"),
                         F.col("rule").alias("pooled_rule"))
    both = both.withColumn("window_rule", rules.spike(F.col("amount"), F.col("window_avg"), factor))
    return both.where(F.col("window_rule") != F.col("pooled_rule"))


def alert_cases(scored: DataFrame, gap_ms: int = 5000) -> DataFrame:
    """One case for each burst of a client that holds an alert: a flagged row whose history isn't empty.

    ``scored`` must carry ``hist_n``. A case lists its alerts' arrival positions and adds up their finite amounts.
    """
    alert = F.col("rule") & (F.col("hist_n") > 0)
    rows = profile.burst_starts(scored.select("seq", "client_id", "event_time_ms", "amount", alert.alias("alert")), gap_ms)
    money = exact_finite_sum(F.when(F.col("alert"), F.col("amount")).otherwise(F.lit(0.0)))
    return (rows.groupBy("client_id", "start_ms")
            .agg(F.max("event_time_ms").alias("end_ms"), F.count(F.lit(1)).alias("n_rows"),
                 F.count_if("alert").alias("n_alerts"),
                 F.array_sort(F.collect_list(F.when(F.col("alert"), F.col("seq")))).alias("alert_seqs"), money.alias("alert_amount"))
            .where(F.col("n_alerts") > 0))


def masked_spikes(transactions: DataFrame, entries: DataFrame, window_s: int = DEFAULT_WINDOW_S,
                  factor: float = rules.DEFAULT_FACTOR) -> DataFrame:
    """Spikes that the screening misses because earlier spikes in the client's history have raised its average.

    A spike is measured against a history without spikes, so each one depends on
    those before it. The flags start as the screening's and are computed again
    from histories without flagged rows until they stay the same. Rows without a
    gap longer than the window depend on each other only, so each round goes on
    with the bursts whose flags have changed. A burst needs as many rounds as its
    longest chain of flags that change each other. Needs ``spark.checkpoint.dir``.

    ``clean_avg`` is the average without spikes; ``hidden_by`` lists the spikes left out of it.
    """
    w, burst = int(window_s) * 1000, ["client_id", "start_ms"]
    scored = screen(transactions, entries, window_s=window_s, factor=factor, keep_history=True)
    rows = scored.select("seq", "client_id", "event_time_ms", "amount", F.col("client_avg").alias("screen_avg"),
                         F.col("rule").alias("screen_rule"), (F.col("rule") & (F.col("hist_n") > 0)).alias("alert"))
    rows = profile.burst_starts(rows, w).checkpoint()
    # A burst's first spike has no other in its history, so the screening has flagged it.
    changing, alerts = rows.where("alert").select(*burst).distinct(), None
    while not changing.isEmpty():
        rows = rows.join(changing, burst, "left_semi")
        clean = history.trailing_average(rows, w, contributes=~F.col("alert"))
        spike = (F.col("hist_n") > 0) & rules.spike(F.col("amount"), F.col("client_avg"), factor)
        again = clean.select(*rows.columns, F.col("client_avg").alias("clean_avg"), spike.alias("now")).checkpoint()
        changing = again.where("alert != now").select(*burst).distinct()
        settled = again.where("now").join(changing, burst, "left_anti")
        alerts = settled if alerts is None else alerts.unionByName(settled)
        rows = again.withColumn("alert", F.col("now")).drop("now", "clean_avg")
    if alerts is None:
        alerts = rows.where("false").withColumn("clean_avg", F.lit(0.0))
    span = F.floor(F.col("event_time_ms") / F.lit(w + 1))
    hiding = alerts.select(F.col("client_id"), F.explode(F.array(span, span + 1)).alias("span"),
                           F.col("seq").alias("by"), F.col("event_time_ms").alias("by_ms"))
    pairs = alerts.where("not screen_rule").withColumn("span", span).join(hiding, ["client_id", "span"]).where(
        (F.col("by") < F.col("seq")) & F.col("by_ms").between(F.col("event_time_ms") - w, F.col("event_time_ms")))
    return (pairs.groupBy("seq", "client_id", "amount", F.col("screen_avg").alias("client_avg"), "clean_avg")
            .agg(F.array_sort(F.collect_list("by")).alias("hidden_by")))


SCORE = ["client_avg", "rule"]


def scored_records(rows: DataFrame, window_s: int = DEFAULT_WINDOW_S, factor: float = rules.DEFAULT_FACTOR) -> DataFrame:
    """Records in arrival order ``seq`` with their trailing average and the rule."""
    return rules.apply_rule(history.trailing_average(rows, int(window_s) * 1000), factor)


def corrections(before: DataFrame, after: DataFrame, key: list[str]) -> DataFrame:
    """What turns the scored rows ``before`` into ``after``: rows ``added``, ``withdrawn`` or ``changed``.

    Both hold ``key``, ``client_id``, ``client_avg`` and ``rule``. NaN equals NaN.
    """
    old, new = (df.select(*key, F.struct("client_id", *SCORE).alias(name)) for df, name in ((before, "old"), (after, "new")))
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "withdrawn").otherwise("changed")
    return (old.join(new, key, "full_outer").where(~F.col("old").eqNullSafe(F.col("new")))
            .select(*key, F.coalesce("new.client_id", "old.client_id").alias("client_id"), change.alias("change"),
                    *[F.col(f"{side}.{c}").alias(f"{side}_{c.removeprefix('client_')}") for side in ("old", "new") for c in SCORE]))


def corrected(scored: DataFrame, changes: DataFrame, key: list[str]) -> DataFrame:
    """The scored rows (``key, client_id, client_avg, rule``) with :func:`corrections` applied."""
    new = changes.where("change != 'withdrawn'").select(*key, "client_id", F.col("new_avg").alias("client_avg"),
                                                        F.col("new_rule").alias("rule"))
    return scored.select(*key, "client_id", *SCORE).join(changes.select(*key), key, "left_anti").unionByName(new)


def distinct_history_scores(transactions: DataFrame, window_s: int = DEFAULT_WINDOW_S,
                            factor: float = rules.DEFAULT_FACTOR) -> DataFrame:
    """Scoring where only the first-arrived copy of a repeated delivery enters history.

    Every copy is still scored. ``seq, hist_n, client_avg, rule``.
    """
    flagged = profile.first_copy_flag(transactions.select(*profile.IDENTITY, "seq"))
    scored = history.trailing_average(flagged, int(window_s) * 1000, contributes=F.col("is_first"))
    return rules.apply_rule(scored, factor).select("seq", "hist_n", "client_avg", "rule")


def trailing_median_scores(transactions: DataFrame, window_s: int = DEFAULT_WINDOW_S,
                           factor: float = rules.DEFAULT_FACTOR) -> DataFrame:
    """Spike rule against the median of the trailing history (NaN sorts above +Infinity)."""
    rows = transactions.select("seq", "client_id", "event_time_ms", "amount")
    med = history.trailing_aggregate(rows, int(window_s) * 1000, F.median, "client_med")
    return med.select("seq", "client_med", rules.spike(F.col("amount"), F.col("client_med"), factor))


def trailing_max_scores(transactions: DataFrame, window_s: int = DEFAULT_WINDOW_S,
                        factor: float = rules.DEFAULT_FACTOR) -> DataFrame:
    """Spike rule against the largest trailing amount (NaN when the history holds a NaN)."""
    rows = transactions.select("seq", "client_id", "event_time_ms", "amount")
    mx = history.trailing_maximum(rows, int(window_s) * 1000, "client_max")
    return mx.select("seq", "client_max", rules.spike(F.col("amount"), F.col("client_max"), factor))


def daily_window_scores(transactions: DataFrame, entries: DataFrame, factor: float = rules.DEFAULT_FACTOR
                        ) -> DataFrame:
    """The screening score with a one-day history window: ``seq, client_id, hist_n, client_avg, rule``."""
    scored = screen(transactions, entries, window_s=86_400, factor=factor, keep_history=True)
    return scored.select("seq", "client_id", "hist_n", "client_avg", "rule")
