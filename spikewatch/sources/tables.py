"""Landed parquet tables of the screening job.

Every table lives as ``<folder>/<name>.parquet``. Readers select only the
columns the job uses, so the parquet scan prunes the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TRANSACTION_COLUMNS = ["seq", "id", "client_id", "mcc", "event_time_ms", "event_time", "amount"]
RECORD_COLUMNS = ["key", "value", "topic", "partition", "offset", "timestamp", "timestampType"]
BLACKLIST_COLUMNS = ["line_no", "id", "client_id", "is_blacklisted"]


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan that yields fewer partitions than the cluster has cores.

    A large table already arrives in many splits and is returned unchanged; a
    small file with a single row group would otherwise keep every map-side
    step (parsing, validation) in one task. Filters and column pruning still
    reach the scan below the repartition.
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(target) if df.rdd.getNumPartitions() < target else df


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one landed table by name."""
    return spread(spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet"))


def transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Typed transactions as landed from the input stream."""
    return table(spark, folder, "transactions").select(*TRANSACTION_COLUMNS)


def tx_records(spark: SparkSession, folder: str) -> DataFrame:
    """Raw records of the transaction input topic, in Kafka's record schema."""
    return table(spark, folder, "tx_records").select(*RECORD_COLUMNS)


def blacklist_entries(spark: SparkSession, folder: str) -> DataFrame:
    """The typed blacklist as loaded at start-up, with its file line numbers."""
    return table(spark, folder, "blacklist_entries").select(*BLACKLIST_COLUMNS)


def blacklist_lines(spark: SparkSession, folder: str) -> DataFrame:
    """A raw blacklist file: one row per line with its line number."""
    return table(spark, folder, "blacklist_lines").select("line_no", "line")


def job_config(spark: SparkSession, folder: str) -> DataFrame:
    """The job's properties-style settings file, one row per line."""
    return table(spark, folder, "job_config").select("line_no", "line")
