"""Data-quality profiles of landed transactions.

Repeated deliveries, shared ids, odd amounts, look-alike client ids, late
arrivals and hot clients all change what the screening job computes, so these
reports watch them. Every grouping aggregates partially before its shuffle,
so a single huge group (one hot client, one much-repeated transaction) is
combined map-side.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

from spikewatch.functions.exact import exact_finite_sum, exact_sum
from spikewatch.functions.lines import MS_PER_DAY
from spikewatch.operators.running import running

# The fields that identify one transaction; equal values in all of them mean a repeated delivery.
IDENTITY = ["id", "client_id", "mcc", "event_time_ms", "amount"]
# Amount classes, each transaction falls in exactly one.
AMOUNT_CLASSES = ["nan", "pos_infinity", "neg_infinity", "negative", "zero", "positive"]


def event_date(ms_col: str = "event_time_ms"):
    """UTC calendar date of epoch milliseconds, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.col(ms_col) / F.lit(MS_PER_DAY)).cast("int"))


def duplicate_groups(rows: DataFrame) -> DataFrame:
    """Groups of identical deliveries (two or more rows), with copy count and seq span.

    Spark groups NaN with NaN and -0.0 with 0.0, as equality of transactions needs.
    """
    return (rows.groupBy(*IDENTITY)
            .agg(F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq"),
                 F.count(F.lit(1)).alias("copies"))
            .filter(F.col("copies") >= 2)
            .select("first_seq", "last_seq", "copies", *IDENTITY))


def first_copies(rows: DataFrame) -> DataFrame:
    """One row per transaction: its earliest-arrived copy, all columns unchanged.

    ``min_by`` of the whole row is a partial aggregate, so a transaction
    delivered millions of times is reduced map-side and never sits in one task.
    """
    cols = rows.columns
    return (rows.groupBy(*IDENTITY)
            .agg(F.min_by(F.struct(*cols), "seq").alias("_first"))
            .select(*[F.col(f"_first.{c}").alias(c) for c in cols]))


def first_copy_flag(rows: DataFrame) -> DataFrame:
    """Add ``is_first``: true for the earliest-arrived copy of each transaction.

    The first seq per transaction is aggregated map-side, then joined back on
    the identity fields; a skewed identity is split by adaptive skew-join handling.
    """
    firsts = (rows.groupBy(*IDENTITY).agg(F.min("seq").alias("_first_seq"))
              .select(*[F.col(c).alias(f"_k_{c}") for c in IDENTITY], "_first_seq"))
    cond = [F.col(c).eqNullSafe(F.col(f"_k_{c}")) for c in IDENTITY]
    joined = rows.join(firsts, on=cond, how="inner")
    return joined.select(*rows.columns, (F.col("seq") == F.col("_first_seq")).alias("is_first"))


def id_collisions(rows: DataFrame) -> DataFrame:
    """Ids shared by different transactions: ``id, n_variants, n_rows`` for ids with two or more variants."""
    variants = rows.groupBy("id", "client_id", "mcc", "event_time_ms", "amount").agg(
        F.count(F.lit(1)).alias("_n"))
    return (variants.groupBy("id")
            .agg(F.count(F.lit(1)).alias("n_variants"), F.sum("_n").alias("n_rows"))
            .filter(F.col("n_variants") >= 2))


def amount_class(amount):
    """The class of an amount: NaN, an infinity, negative, zero or positive."""
    return (F.when(F.isnan(amount), F.lit("nan"))
            .when(amount == F.lit(float("inf")), F.lit("pos_infinity"))
            .when(amount == F.lit(float("-inf")), F.lit("neg_infinity"))
            .when(amount < 0, F.lit("negative"))
            .when(amount == 0, F.lit("zero"))
            .otherwise(F.lit("positive")))


def amount_quality(rows: DataFrame) -> DataFrame:
    """Rows per amount class and their share of all rows; every class present."""
    counts = rows.groupBy(amount_class(F.col("amount")).alias("amount_class")).agg(
        F.count(F.lit(1)).alias("n_rows"))
    classes = rows.sparkSession.createDataFrame([(c, i) for i, c in enumerate(AMOUNT_CLASSES)],
                                                "amount_class string, _pos int")
    total = F.sum("n_rows").over(Window.partitionBy())  # over the six class rows only
    return (classes.join(counts, on="amount_class", how="left")
            .select("amount_class", "_pos", F.coalesce("n_rows", F.lit(0)).alias("n_rows"))
            .select("amount_class", "n_rows",
                    F.when(total > 0, F.col("n_rows") / total).otherwise(F.lit(0.0)).alias("share"), "_pos")
            .orderBy("_pos").drop("_pos"))


@pandas_udf(StringType())
def nfkc_fold(s: pd.Series) -> pd.Series:
    """Unicode NFKC form, white space trimmed, full lower case."""
    return s.map(lambda v: None if v is None else unicodedata.normalize("NFKC", v).strip().lower())


def client_key_variants(rows: DataFrame) -> DataFrame:
    """Client ids that differ only by case, surrounding spaces or compatibility characters.

    Rows are first reduced to one count per raw client id (map-side), so the
    Python normalisation runs once per distinct id, not once per row.
    """
    per_id = rows.groupBy("client_id").agg(F.count(F.lit(1)).alias("_n"))
    normed = per_id.withColumn("norm_key", nfkc_fold(F.col("client_id")))
    return (normed.groupBy("norm_key")
            .agg(F.count(F.lit(1)).alias("n_variants"),
                 F.sort_array(F.collect_list("client_id")).alias("variants"),
                 F.sum("_n").alias("n_rows"))
            .filter(F.col("n_variants") >= 2)
            .select("norm_key", "n_variants", "variants", "n_rows"))


def hot_clients(rows: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` clients by row count with their share of all rows.

    Per-client counts are combined map-side; the top ``top`` are taken per
    partition and merged (TakeOrderedAndProject), so no task sees every client.
    """
    counts = rows.groupBy("client_id").agg(F.count(F.lit(1)).alias("n_rows"))
    total = rows.count()
    best = counts.orderBy(F.col("n_rows").desc(), F.col("client_id").asc()).limit(top)
    ranked = best.withColumn("rank", F.row_number().over(
        Window.orderBy(F.col("n_rows").desc(), F.col("client_id").asc())).cast("int"))
    return ranked.select("rank", "client_id", "n_rows",
                         (F.col("n_rows") / F.lit(max(total, 1))).alias("share"))


def client_daily_summary(rows: DataFrame) -> DataFrame:
    """Per client and UTC day: count, exact sum and mean amount, first and last event time."""
    return (rows.groupBy("client_id", event_date().alias("event_date"))
            .agg(F.count(F.lit(1)).alias("n"), exact_sum(F.col("amount")).alias("amount_sum"),
                 F.min("event_time_ms").alias("first_ms"), F.max("event_time_ms").alias("last_ms"))
            .select("client_id", "event_date", "n", "amount_sum",
                    (F.col("amount_sum") / F.col("n")).alias("amount_mean"), "first_ms", "last_ms"))


def approx_clients_daily(rows: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct clients per UTC day (HyperLogLog++, relative error ``rsd``)."""
    return (rows.groupBy(event_date().alias("event_date"))
            .agg(F.approx_count_distinct("client_id", rsd).cast("double").alias("n_clients")))


def amount_quantiles_by_mcc(rows: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 99th percentile of the finite amounts per merchant category code."""
    finite = rows.filter(~F.isnan("amount") & (F.abs("amount") != F.lit(float("inf"))))
    q = F.percentile_approx("amount", [0.5, 0.99], accuracy)
    return finite.groupBy("mcc").agg(q.alias("_q")).select(
        "mcc", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p99"))


def late_rows(rows: DataFrame, chunks: int | None = None) -> DataFrame:
    """Rows that arrived after a later-dated row of the same client, and by how much.

    ``max_seen_ms`` is the running maximum of the client's event times over
    earlier arrivals, computed per range of arrival positions and carried
    across ranges, so a hot client is spread over many tasks.
    """
    seen = running(rows.select("seq", "client_id", "event_time_ms"), "seq", ["seq"],
                   {"max_seen_ms": (F.col("event_time_ms"), "max")}, scope=["client_id"],
                   inclusive=False, chunks=chunks)
    return (seen.filter(F.col("event_time_ms") < F.col("max_seen_ms"))
            .select("seq", "client_id", "event_time_ms", "max_seen_ms",
                    (F.col("max_seen_ms") - F.col("event_time_ms")).alias("lateness_ms")))


def burst_starts(rows: DataFrame, gap_ms: int = 5000, chunks: int | None = None) -> DataFrame:
    """Add ``start_ms``, the start of each row's burst: a client's rows without a gap longer than ``gap_ms``.

    In ``(event_time_ms, seq)`` order, the previous row's time is the running
    maximum over the rows before; a burst starts where the gap exceeds
    ``gap_ms``, and each row belongs to the latest start at or before it. Both
    running values are carried across ranges of event time, so a busy client
    is not one task.
    """
    prev = running(rows, "event_time_ms", ["event_time_ms", "seq"],
                   {"_prev_ms": (F.col("event_time_ms"), "max")}, scope=["client_id"],
                   inclusive=False, chunks=chunks)
    starts = prev.withColumn("_start", F.when(
        F.col("_prev_ms").isNull() | (F.col("event_time_ms") - F.col("_prev_ms") > F.lit(gap_ms)),
        F.col("event_time_ms")))
    return running(starts, "event_time_ms", ["event_time_ms", "seq"],
                     {"start_ms": (F.col("_start"), "max")}, scope=["client_id"],
                     inclusive=True, chunks=chunks).select(*rows.columns, "start_ms")


def burst_sessions(rows: DataFrame, gap_ms: int = 5000, chunks: int | None = None) -> DataFrame:
    """One row for each burst of a client: its first and last event time, rows and money."""
    tagged = burst_starts(rows.select("seq", "client_id", "event_time_ms", "amount"), gap_ms, chunks)
    return (tagged.groupBy("client_id", "start_ms")
            .agg(F.max("event_time_ms").alias("end_ms"), F.count(F.lit(1)).alias("n_rows"),
                 exact_finite_sum(F.col("amount")).alias("amount_sum"))
            .select("client_id", "start_ms", "end_ms", "n_rows", "amount_sum"))
