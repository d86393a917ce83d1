"""Blacklist resolution and filtering.

A client's status is the flag on its first line in file order, even when a
later line disagrees and even when that first flag is ``false`` (an explicit
allow). Client ids are compared as exact text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spikewatch.session import broadcast_if_small


def resolve(entries: DataFrame) -> DataFrame:
    """One status per client: ``client_id, is_blacklisted, first_line_no, n_lines``.

    ``entries`` has ``line_no, client_id, is_blacklisted``. ``min_by`` is a
    partial aggregate, so a client with many lines is combined map-side.
    """
    return entries.groupBy("client_id").agg(
        F.min_by("is_blacklisted", "line_no").alias("is_blacklisted"),
        F.min("line_no").alias("first_line_no"),
        F.count(F.lit(1)).alias("n_lines"),
    )


def blocked_clients(entries: DataFrame) -> DataFrame:
    """The clients whose resolved status is ``true`` (one column, ``client_id``)."""
    return resolve(entries).filter(F.col("is_blacklisted")).select("client_id")


def drop_blocked(rows: DataFrame, entries: DataFrame, *, broadcast: bool = True) -> DataFrame:
    """Drop the rows of blocked clients and pass all others unchanged.

    The blocked list is broadcast only after its size has been measured; a
    list too large for that is joined with a shuffle instead.
    """
    blocked = blocked_clients(entries)
    if broadcast:
        blocked = broadcast_if_small(blocked, ["client_id"])
    return rows.join(blocked, on="client_id", how="left_anti").select(*rows.columns)


def mark_blocked(rows: DataFrame, entries: DataFrame) -> DataFrame:
    """Add a boolean ``blocked`` column instead of dropping rows."""
    blocked = broadcast_if_small(
        blocked_clients(entries).withColumn("blocked", F.lit(True)), ["client_id"])
    return (rows.join(blocked, on="client_id", how="left")
            .withColumn("blocked", F.coalesce(F.col("blocked"), F.lit(False))))


def conflicts(entries: DataFrame) -> DataFrame:
    """Clients with at least one ``true`` and one ``false`` line, and the winning status."""
    return (entries.groupBy("client_id").agg(
        F.sum(F.col("is_blacklisted").cast("long")).alias("n_true"),
        F.sum((~F.col("is_blacklisted")).cast("long")).alias("n_false"),
        F.min("line_no").alias("first_line_no"),
        F.min_by("is_blacklisted", "line_no").alias("status"),
    ).filter((F.col("n_true") > 0) & (F.col("n_false") > 0)))


def impact(rows: DataFrame, entries: DataFrame) -> DataFrame:
    """Per blocked client with rows: the rows and the finite money the blacklist removes."""
    from spikewatch.functions.exact import exact_finite_sum

    blocked = broadcast_if_small(blocked_clients(entries), ["client_id"])
    return (rows.join(blocked, on="client_id", how="left_semi")
            .groupBy("client_id")
            .agg(F.count(F.lit(1)).alias("dropped_rows"),
                 exact_finite_sum(F.col("amount")).alias("dropped_amount")))


def evasions(rows: DataFrame, entries: DataFrame) -> DataFrame:
    """Clients without a line of their own whose id reads like that of a blocked client, and the money that got through.

    Ids read alike when they differ only by case, surrounding spaces or
    compatibility characters. Rows are first added up per client, so ids are
    compared once each.
    """
    from spikewatch.functions.exact import exact_finite_sum
    from spikewatch.operators.profile import nfkc_fold

    blocked = (blocked_clients(entries).groupBy(nfkc_fold("client_id").alias("norm_key"))
               .agg(F.array_sort(F.collect_set("client_id")).alias("blocked_ids")))
    passed = rows.groupBy("client_id").agg(F.count(F.lit(1)).alias("n_rows"), exact_finite_sum(F.col("amount")).alias("amount"))
    unlisted = passed.join(entries.select("client_id"), "client_id", "left_anti")
    return (unlisted.withColumn("norm_key", nfkc_fold("client_id")).join(blocked, "norm_key")
            .select("client_id", "blocked_ids", "n_rows", "amount"))


def reload_diff(old_entries: DataFrame, new_entries: DataFrame) -> DataFrame:
    """Clients whose resolved status differs between two versions of the list.

    A client missing from a version has status null; null is compared as a
    value. ``blocked_before``/``blocked_after`` treat null as not blocked.
    """
    old = resolve(old_entries).select("client_id", F.col("is_blacklisted").alias("old_status"))
    new = resolve(new_entries).select("client_id", F.col("is_blacklisted").alias("new_status"))
    both = old.join(new, on="client_id", how="full_outer")
    return (both.filter(~F.col("old_status").eqNullSafe(F.col("new_status")))
            .select("client_id", "old_status", "new_status",
                    F.coalesce("old_status", F.lit(False)).alias("blocked_before"),
                    F.coalesce("new_status", F.lit(False)).alias("blocked_after")))
