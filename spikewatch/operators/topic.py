"""Statistics of the transaction input topic's records.

Partition load and skew, arrival lag, redeliveries and key/value
disagreements: the things that decide whether per-client order survives the
trip through the topic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spikewatch.functions import lines
from spikewatch.sources import records as rec


def partition_skew(records: DataFrame) -> DataFrame:
    """Per partition: records, unkeyed records, distinct keys and the heaviest key.

    Counts per ``(partition, key)`` are combined map-side first. Ties for the
    heaviest key go to the smallest key bytes (unsigned order).
    """
    per_key = records.groupBy("partition", "key").agg(F.count(F.lit(1)).alias("_n"))
    keyed = F.col("key").isNotNull()
    return per_key.groupBy("partition").agg(
        F.sum("_n").alias("n_records"),
        F.coalesce(F.sum(F.when(~keyed, F.col("_n"))), F.lit(0)).cast("long").alias("n_null_keys"),
        F.count(F.when(keyed, F.lit(1))).alias("n_keys"),
        F.min_by(F.when(keyed, F.struct(F.col("key"), F.col("_n"))),
                 F.when(keyed, F.struct((-F.col("_n")).alias("neg"), F.col("key").alias("k")))).alias("_top"),
    ).select("partition", "n_records", "n_null_keys", "n_keys",
             F.col("_top.key").alias("top_key"), F.col("_top._n").alias("top_key_records"))


def with_lag(records: DataFrame) -> DataFrame:
    """Valid records with ``lag_ms``: record timestamp minus the transaction's event time."""
    parsed = rec.parse(records, keep=["timestamp"])
    return parsed.withColumn("lag_ms", F.unix_millis(F.col("timestamp")) - F.col("event_time_ms"))


def record_lag(records: DataFrame, late_ms: int = 60_000) -> DataFrame:
    """Per partition: valid records, min/max/mean lag and how many lag more than ``late_ms``."""
    lagged = with_lag(records)
    total = F.sum(F.col("lag_ms").cast("decimal(38,0)"))
    return lagged.groupBy("partition").agg(
        F.count(F.lit(1)).alias("n_valid"), F.min("lag_ms").alias("min_lag_ms"),
        F.max("lag_ms").alias("max_lag_ms"), (total.cast("double") / F.count(F.lit(1))).alias("mean_lag_ms"),
        F.count(F.when(F.col("lag_ms") > late_ms, F.lit(1))).alias("n_late"))


def lag_quantiles(records: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile of arrival lag per partition."""
    q = F.percentile_approx("lag_ms", [0.5, 0.9, 0.99], accuracy)
    return with_lag(records).groupBy("partition").agg(q.alias("_q")).select(
        "partition", F.col("_q")[0].alias("p50_ms"), F.col("_q")[1].alias("p90_ms"),
        F.col("_q")[2].alias("p99_ms"))


def key_value_mismatch(records: DataFrame) -> DataFrame:
    """Valid keyed records whose key bytes differ from the UTF-8 bytes of the line's client id."""
    parsed = rec.parse(records, keep=["key"])
    return (parsed.filter(F.col("key").isNotNull()
                          & (F.col("key") != F.encode(F.col("client_id"), "UTF-8")))
            .select("partition", "offset", lines.decoded(F.col("key")).alias("key_text"), "client_id"))


def redeliveries(records: DataFrame) -> DataFrame:
    """Groups of records with equal non-null value bytes: first record, copies and time span."""
    first = F.min_by(F.struct("partition", "offset"), F.struct(*rec.ARRIVAL_ORDER))
    return (records.filter(F.col("value").isNotNull())
            .groupBy("value")
            .agg(first.alias("_first"), F.count(F.lit(1)).alias("copies"),
                 (F.max(F.unix_millis("timestamp")) - F.min(F.unix_millis("timestamp"))).alias("span_ms"))
            .filter(F.col("copies") >= 2)
            .select(F.col("_first.partition").alias("first_partition"),
                    F.col("_first.offset").alias("first_offset"), "copies", "span_ms"))
