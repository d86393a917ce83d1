"""Transaction input topic: Kafka records in, typed transactions out.

The topic's records have Kafka's schema (``key, value, topic, partition,
offset, timestamp, timestampType``). They come from a live Kafka source
(``kafka_partitions``) or from files with the same schema (``record_files_stream``
and plain batch reads), and are parsed here under the job's fixed five-field
line format. Bad records are set aside with a reason rather than dropped.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (BinaryType, IntegerType, LongType, StringType, StructField,
                               StructType, TimestampType)

from spikewatch.functions import lines
from spikewatch.operators.running import running_count

RECORD_SCHEMA = StructType([
    StructField("key", BinaryType()),
    StructField("value", BinaryType()),
    StructField("topic", StringType()),
    StructField("partition", IntegerType()),
    StructField("offset", LongType()),
    StructField("timestamp", TimestampType()),
    StructField("timestampType", IntegerType()),
])
ARRIVAL_ORDER = ["timestamp", "partition", "offset"]
PARSED_COLUMNS = ["partition", "offset", "id", "client_id", "mcc", "event_time_ms", "amount"]


def kafka_options(bootstrap_servers: str, topics: list[str], partition: int, max_offsets_per_trigger: int) -> dict[str, str]:
    """Options of the live source: one partition of the topics from its earliest offset, in micro-batches of bounded size."""
    return {"kafka.bootstrap.servers": bootstrap_servers, "assign": json.dumps({t: [partition] for t in topics}),
            "startingOffsets": "earliest", "failOnDataLoss": "true", "maxOffsetsPerTrigger": str(max_offsets_per_trigger)}


def kafka_partitions(spark: SparkSession, bootstrap_servers: str, topic: str, partitions: int, heartbeats: str | None = None,
                     max_offsets_per_trigger: int = 5_000_000) -> list[DataFrame]:
    """One stream for each partition of the topic. Needs the Spark Kafka connector on the classpath.

    ``heartbeats`` names a topic with as many partitions, whose records move time on where no transactions come in.
    """
    topics = [t for t in (topic, heartbeats) if t]
    return [spark.readStream.format("kafka").options(
        **kafka_options(bootstrap_servers, topics, number, max_offsets_per_trigger // partitions)).load()
        for number in range(partitions)]


def files_stream(spark: SparkSession, path: str, schema: StructType | str,
                 max_files_per_trigger: int | None) -> DataFrame:
    """Parquet files as a stream; without a limit, all that are new make one micro-batch."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def record_files_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = 1) -> DataFrame:
    """Records landed as parquet files with Kafka's schema, read as a stream in file order."""
    return files_stream(spark, path, RECORD_SCHEMA, max_files_per_trigger)


def of_topic(records: DataFrame, topic: str) -> DataFrame:
    """The records of one topic, with the raw columns unchanged."""
    return records.filter(F.col("topic") == F.lit(topic))


def arrival_positions(records: DataFrame, chunks: int | None = None) -> DataFrame:
    """Add ``arrival_pos``: 1, 2, ... in ``(timestamp, partition, offset)`` order.

    A global numbering would put every record in one task; instead the
    records are cut into ranges of arrival time, numbered inside each range
    and shifted by the counts of the earlier ranges.
    """
    ts = F.unix_micros(F.col("timestamp"))
    return running_count(records.withColumn("_ts_us", ts), "_ts_us",
                         ["_ts_us", "partition", "offset"], "arrival_pos", chunks=chunks).drop("_ts_us")


TYPED = ["id", "client_id", "mcc", "event_time_ms", "amount"]


def rows_where(df: DataFrame, condition: Column, columns: list) -> DataFrame:
    """The ``columns`` of the rows where ``condition`` holds, emitted through a generator.

    A filter on a parsed column would be pushed below the parsing projections
    and re-run the whole parse inside the test; a generator is evaluated once
    per row, after them.
    """
    packed = F.when(condition, F.array(F.struct(*columns)))
    return df.select(F.explode(packed).alias("_row")).select("_row.*")


def with_reason(records: DataFrame) -> DataFrame:
    """Add ``reason``: the first failed ingest check, null for a valid record."""
    return lines.annotate(records).drop("_line", *TYPED)


def parse(records: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Typed transactions of the valid records; invalid ones are left out.

    Returns ``partition, offset`` (plus the ``keep`` columns) and the five
    typed fields ``id, client_id, mcc, event_time_ms, amount``.
    """
    keep = keep or []
    checked = lines.annotate(records.select("partition", "offset", *keep, "value"))
    return rows_where(checked, F.col("reason").isNull(), ["partition", "offset", *keep, *TYPED])


def checked(records: DataFrame) -> DataFrame:
    """Every record's ``client_id``, decoded ``line`` and ``reason``, which is null for a valid one."""
    found = lines.annotate(records.select("partition", "offset", "value"))
    return rows_where(found, F.lit(True), ["partition", "offset", "client_id", "reason", F.col("_line").alias("line")])


def rejected(records: DataFrame) -> DataFrame:
    """Quarantine rows: every invalid record with its reason and decoded line."""
    checked = lines.annotate(records.select("partition", "offset", "value"))
    return rows_where(checked, F.col("reason").isNotNull(),
                      ["partition", "offset", "reason", F.col("_line").alias("line")])


def repaired_line(line: Column) -> Column:
    """``line`` with an id and a time that are only written differently put into the job's form.

    A byte-order mark at the start and control characters and spaces around
    the id and the time are removed. One-digit days, months and hours get their
    zero, and ISO times are turned round. All other text stays as it is.
    """
    parts = F.split(F.regexp_replace(line, "^\uFEFF", ""), ",", -1)
    time = F.regexp_replace(F.get(parts, 3), lines.CONTROL_TRIM, "")
    iso = F.regexp_replace(time, r"^([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}:[0-9]{2}:[0-9]{2})\z", "$3/$2/$1 $4")
    padded = F.regexp_replace(iso, r"(?<![0-9])([0-9])(?=[/:])", "0$1")
    loose = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}:[0-9]{2}\z"
    mended = F.when(iso.rlike(loose), padded).otherwise(time)
    return F.array_join(F.transform(parts, lambda part, i: F.when(i == 0, F.regexp_replace(part, lines.CONTROL_TRIM, ""))
                                    .when(i == 3, mended).otherwise(part)), ",")


def repair(records: DataFrame) -> DataFrame:
    """The rejected records that are valid once :func:`repaired_line` has mended them, with the reason they were rejected for."""
    bad = rejected(records).where(~F.col("reason").isin("null_value", "bad_utf8"))
    mended = bad.select("partition", "offset", F.col("reason").alias("was"), F.encode(repaired_line(F.col("line")), "UTF-8").alias("value"))
    return rows_where(lines.annotate(mended), F.col("reason").isNull(),
                      ["partition", "offset", F.col("was").alias("reason"), *TYPED])


def parse_strict(records: DataFrame) -> DataFrame:
    """Typed transactions; evaluating the result fails at a record the parser rejects.

    Fail-fast ingest: one bad line stops the job. The
    error quotes the record's partition, offset, reason and text.
    """
    checked = lines.annotate(records.select("partition", "offset", "value"))
    failure = F.raise_error(F.concat(
        F.lit("rejected record partition="), F.col("partition").cast("string"),
        F.lit(" offset="), F.col("offset").cast("string"),
        F.lit(" reason="), F.col("reason"),
        F.lit(" line="), F.coalesce(F.col("_line"), F.lit("null"))))
    checked = checked.withColumn("_ok", F.when(F.col("reason").isNull(), F.lit(True))
                                 .otherwise(failure.cast("boolean")))
    return checked.filter(F.col("_ok")).select("partition", "offset", *TYPED)


def first_rejection(records: DataFrame) -> DataFrame:
    """Where a fail-fast ingest stops: the earliest-arriving rejected record.

    One row (none when every record is valid): its arrival position, partition,
    offset, reason and decoded line, and ``records_before``: how many records
    arrived before it and would have been parsed.
    """
    numbered = lines.annotate(arrival_positions(records))
    bad = rows_where(numbered, F.col("reason").isNotNull(),
                     ["arrival_pos", "partition", "offset", "reason", "_line"])
    first = bad.agg(F.min_by(F.struct("arrival_pos", "partition", "offset", "reason",
                                      F.col("_line").alias("line")),
                             "arrival_pos").alias("r"))
    return (first.filter(F.col("r").isNotNull())
            .select("r.arrival_pos", "r.partition", "r.offset", "r.reason", "r.line",
                    (F.col("r.arrival_pos") - 1).alias("records_before")))
