"""Batch screening: blacklist filter, trailing client average, spike rule.

``screen`` is the batch form of the streaming job: every transaction of a
client that is not blocked is scored against that client's earlier-arrived
amounts in the trailing event-time window and annotated with the rule. No row
is dropped by the rule.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spikewatch.operators import blacklist, history, rules

SCORED_COLUMNS = ["seq", "id", "client_id", "mcc", "event_time_ms", "amount", "client_avg", "rule"]
DEFAULT_WINDOW_S = 5


def screen(transactions: DataFrame, entries: DataFrame | None, *, window_s: int = DEFAULT_WINDOW_S,
           factor: float = rules.DEFAULT_FACTOR, order: str = "arrival",
           keep_history: bool = False) -> DataFrame:
    """Score every transaction of a non-blocked client.

    ``entries`` is the typed blacklist (``line_no, client_id, is_blacklisted``)
    or None for no blacklist. Blocked rows are removed before scoring, so they
    never enter anyone's history. Returns the scored columns, plus ``hist_n``
    and ``hist_sum`` when ``keep_history`` is set.
    """
    rows = transactions if entries is None else blacklist.drop_blocked(transactions, entries)
    scored = history.trailing_average(rows, int(window_s) * 1000, order=order)
    scored = rules.apply_rule(scored, factor)
    extra = ["hist_n", "hist_sum"] if keep_history else []
    return scored.select(*[c for c in SCORED_COLUMNS if c in scored.columns], *extra)


def backfill_range(transactions: DataFrame, entries: DataFrame | None, start_ms: int, end_ms: int,
                   *, window_s: int = DEFAULT_WINDOW_S, factor: float = rules.DEFAULT_FACTOR) -> DataFrame:
    """Re-score the rows with event time in ``[start_ms, end_ms)``.

    Only rows that can be history of the range are read: event times in
    ``[start_ms - W, end_ms)``, of any arrival position. The filter reaches the
    parquet scan, so the backfill of one day reads about one day.
    """
    w = int(window_s) * 1000
    t = F.col("event_time_ms")
    needed = transactions.filter((t >= F.lit(start_ms - w)) & (t < F.lit(end_ms)))
    scored = screen(needed, entries, window_s=window_s, factor=factor)
    return scored.filter((F.col("event_time_ms") >= F.lit(start_ms)) & (F.col("event_time_ms") < F.lit(end_ms)))
