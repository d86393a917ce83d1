"""Streaming jobs: sources, the screening pipeline and its sinks.

The screening pipeline in Structured Streaming::

    topic records -> parse (bad records to quarantine) -> drop blacklisted clients
      -> per-client stateful scoring -> text records -> output topic

Every query runs with a checkpoint location, so offsets and per-client
history survive a restart; ``run`` with ``available_now`` processes what is
there in as many micro-batches as the source's rate limit allows and stops.
File sinks are exactly-once; the Kafka sink is at-least-once.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from spikewatch.functions import render
from spikewatch.operators import blacklist
from spikewatch.plans import screening
from spikewatch.session import broadcast_if_small, state_tasks, with_settings
from spikewatch.sources import records as rec
from spikewatch.sources.tables import TRANSACTION_COLUMNS
from spikewatch.streaming import history_state, scoring

TX_SCHEMA = ("seq BIGINT, id INT, client_id STRING, mcc STRING, event_time_ms BIGINT, "
             "event_time TIMESTAMP, amount DOUBLE")


def transaction_files_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = 1) -> DataFrame:
    """Typed transactions landed as parquet files, read as a stream in file order.

    ``None`` takes all new files as one micro-batch.
    """
    return rec.files_stream(spark, path, TX_SCHEMA, max_files_per_trigger).select(*TRANSACTION_COLUMNS)


def load_blocked(entries: DataFrame) -> DataFrame:
    """The blocked clients, resolved and materialised once at start.

    The result is a reliable checkpoint in the shared folder, so every
    micro-batch joins against the list as it was when the query started.
    """
    blocked = blacklist.blocked_clients(entries).checkpoint(eager=True)
    return broadcast_if_small(blocked, ["client_id"])


def drop_blocked(stream: DataFrame, blocked: DataFrame) -> DataFrame:
    """Stream-static anti join against a loaded blocked list."""
    return stream.join(blocked, on="client_id", how="left_anti")


def scored_text(scored: DataFrame) -> DataFrame:
    """Scored rows rendered as the job's output text record (``value`` as UTF-8 bytes)."""
    text = render.scored_record(F.col("id"), F.col("client_id"), F.col("mcc"), F.col("event_time_ms"),
                                F.col("amount"), F.col("client_avg"), F.col("rule"))
    return scored.withColumn("value", F.encode(text, "UTF-8"))


def sink_records(scored: DataFrame, topic: str) -> DataFrame:
    """Records for the output topic: unkeyed, the text record as value, with their source position."""
    out = scored_text(scored)
    return out.select(F.col("partition").alias("src_partition"), F.col("offset").alias("src_offset"),
                      F.lit(topic).alias("topic"), F.lit(None).cast("binary").alias("key"), "value")


def typed_texts(published: DataFrame) -> DataFrame:
    """Published records as a typed table: one row for each distinct text, with the number of records that carry it."""
    texts = published.groupBy(F.decode("value", "UTF-8").alias("value")).agg(F.count(F.lit(1)).alias("n_records"))
    return texts.select("value", "n_records", *[c.alias(n) for n, c in render.read_scored_record(F.col("value")).items()])


def _start(writer: DataStreamWriter, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = writer.outputMode("append").option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def run(df: DataFrame, out_path: str, checkpoint: str, *, available_now: bool = True,
        fmt: str = "parquet", options: dict | None = None) -> None:
    """Write a streaming DataFrame with a checkpoint and wait until the available input is done."""
    writer = (df.writeStream.format(fmt).outputMode("append").option("checkpointLocation", checkpoint))
    for k, v in (options or {}).items():
        writer = writer.option(k, v)
    if fmt != "kafka":
        writer = writer.option("path", out_path)
    writer = writer.trigger(availableNow=True) if available_now else writer
    query = with_settings(df.sparkSession, state_tasks(df.sparkSession), writer.start)
    if available_now:
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
    return None


def write_kafka(records: DataFrame, bootstrap_servers: str, checkpoint: str) -> None:
    """Publish sink records (``topic, key, value``) to Kafka, at least once.

    Needs the Spark Kafka connector on the classpath.
    """
    run(records.select("topic", "key", "value"), "", checkpoint, fmt="kafka",
        options={"kafka.bootstrap.servers": bootstrap_servers})


def screen_transactions(stream: DataFrame, blocked: DataFrame | None, *, window_s: int = 5,
                        factor: float = 3.0, baseline: str | Callable = "mean", distinct: bool = False,
                        retention_ms: int | None = None) -> DataFrame:
    """Screen a stream of typed transactions (arrival order ``seq``)."""
    rows = stream if blocked is None else drop_blocked(stream, blocked)
    return scoring.score(rows, window_s=window_s, factor=factor, order_cols=["seq"], baseline=baseline,
                         distinct=distinct, retention_ms=retention_ms)


def set_aside(records: DataFrame, blocked: DataFrame) -> DataFrame:
    """The records that are not scored: ``partition, offset, outcome, reason, line``.

    ``outcome`` is ``bad`` for records that the parser rejects, with the reason
    and the text, and ``blocked`` for valid ones of blocked clients.
    """
    checked = rec.checked(records).join(blocked.select("client_id", F.lit("blocked").alias("_blocked")), "client_id", "left")
    bad = F.col("reason").isNotNull()
    return checked.where(bad | F.col("_blocked").isNotNull()).select(
        "partition", "offset", F.when(bad, F.lit("bad")).otherwise(F.col("_blocked")).alias("outcome"), "reason",
        F.when(bad, F.col("line")).alias("line"))


def screen_partitions(partitions: list[DataFrame], blocked: DataFrame, *, topic: str, window_s: int = 5,
                      factor: float = 3.0) -> tuple[DataFrame, DataFrame]:
    """The whole job over one stream for each partition of the topic: (scored rows, records set aside).

    Every record is scored in arrival order ``(timestamp, partition, offset)``,
    whatever portions the partitions come in: it is held back until all
    partitions have passed its time. Each partition must be in the order of time.
    Records of other topics are not screened, but move time on for their
    partition; so heartbeats let a partition without transactions keep up.
    """
    merged = history_state.merge_partitions(partitions)
    # A plain test of the topic would be made before heartbeats can move the watermark.
    own = merged.where(F.when(F.col("timestamp").isNotNull(), F.col("topic") == F.lit(topic)))
    valid = drop_blocked(rec.parse(own, keep=["timestamp"]), blocked)
    scored = history_state.score(valid, window_s=window_s, factor=factor, order=rec.ARRIVAL_ORDER, hold_back=True)
    seen = rec.of_topic(reduce(DataFrame.unionByName, partitions), topic)
    return scored, set_aside(seen, blocked)


def land_records(records: DataFrame, table: str, quarantine: str, checkpoint: str, topic: str | None = None) -> None:
    """Land valid records in a typed table and bad ones in a quarantine table, idempotently.

    Each micro-batch overwrites its own ``batch=<id>`` folder in both tables,
    so a batch replayed after a restart replaces its earlier output instead of
    adding to it.
    """
    if topic is not None:
        records = rec.of_topic(records, topic)

    def land(batch: DataFrame, batch_id: int) -> None:
        valid = rec.parse(batch, keep=["timestamp"]).select(
            "partition", "offset", "timestamp", "id", "client_id", "mcc", "event_time_ms", "amount")
        valid.write.mode("overwrite").parquet(f"{table}/batch={batch_id}")
        rec.rejected(batch).write.mode("overwrite").parquet(f"{quarantine}/batch={batch_id}")

    query = (records.writeStream.foreachBatch(land).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def hand_over(landed: DataFrame, blocked: DataFrame, table: str, *, window_s: int = 5, factor: float = 3.0) -> None:
    """Score the landed transactions in batch into ``table``, before a stream goes on with :func:`take_over`."""
    scored = screening.screen(drop_blocked(landed, blocked), None, window_s=window_s, factor=factor, keep_history=True)
    scored.drop("hist_sum").write.mode("overwrite").parquet(f"{table}/phase=batch/batch=-1")


def take_over(stream: DataFrame, landed: DataFrame, blocked: DataFrame, table: str, checkpoint: str, *,
              window_s: int = 5, factor: float = 3.0, available_now: bool = True) -> StreamingQuery:
    """Go on with a stream where :func:`hand_over` ended, adding to the same table.

    The first micro-batch takes the landed transactions as history, so rows of
    any event time see all that came before them. Each micro-batch overwrites its own folder.
    """
    scored = history_state.score(drop_blocked(stream, blocked), window_s=window_s, factor=factor,
                                 landed=drop_blocked(landed, blocked))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.drop("event_time").write.mode("overwrite").parquet(f"{table}/phase=stream/batch={batch_id}")

    spark = stream.sparkSession
    query = history_state.started(spark, lambda: _start(scored.writeStream.foreachBatch(write), checkpoint, available_now))
    if available_now:
        query.awaitTermination()
    return query


def publish(scored: DataFrame, table: str, checkpoint: str, sink_topic: str, *, sink_dir: str | None = None,
            kafka_servers: str | None = None, quarantine: DataFrame | None = None,
            quarantine_dir: str | None = None, available_now: bool = True) -> list[StreamingQuery]:
    """Run the scoring query: land scored rows and publish their text records.

    Per micro-batch, the scored rows go to ``table/batch=<id>`` (overwritten on
    replay, so the table holds each record once) and the text records go to
    the output topic: to Kafka when ``kafka_servers`` is given (at least once),
    otherwise to ``sink_dir/batch=<id>`` with Kafka's record columns. The
    quarantine, when given, is a second query on the same source, started alongside.

    With ``available_now`` both end once the present input is done; without it
    they run on, and the started queries are returned for the caller to watch.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        batch.drop("n_rows", "n_flagged", "max_seen_ms").write.mode("overwrite").parquet(f"{table}/batch={batch_id}")
        out = sink_records(batch, sink_topic)
        if kafka_servers:
            (out.select("topic", "key", "value").write.format("kafka")
             .option("kafka.bootstrap.servers", kafka_servers).save())
        else:
            out.write.mode("overwrite").parquet(f"{sink_dir}/batch={batch_id}")
        batch.unpersist()

    queries = [_start(scored.writeStream.foreachBatch(write), checkpoint, available_now)]
    if quarantine is not None and quarantine_dir is not None:
        queries.append(_start(quarantine.writeStream.format("parquet").option("path", quarantine_dir),
                              checkpoint + "-quarantine", available_now))
    if available_now:
        try:
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()
    return queries


@dataclass
class ScreeningRun:
    """The folders that a screening job writes, and its queries."""

    scored: str
    sink: str
    set_aside: str
    queries: list[StreamingQuery]

    def finish(self) -> None:
        """Take in what has come so far, then stop."""
        try:
            for query in self.queries:
                query.processAllAvailable()
        finally:
            for query in self.queries:
                query.stop()


def screening_job(spark: SparkSession, partitions: list[DataFrame] | int, entries: DataFrame, settings_lines: DataFrame,
                  work: str, *, heartbeats: str | None = None) -> ScreeningRun:
    """Start the whole screening job, configured from its settings file; it runs until it is stopped.

    Settings are validated before any record is read (a missing or
    non-numeric window stops the job). ``partitions`` are the streams of the
    topic's partitions, see :func:`screen_partitions`; given their number
    instead, the job reads and writes the Kafka topics on the servers that the
    settings name. Its folders lie below ``work``; started again with the same
    one, it goes on where it stopped.
    """
    from spikewatch.sources.settings import job_settings

    cfg, kafka_servers = job_settings(settings_lines), None
    if isinstance(partitions, int):
        if not (cfg.source_servers and cfg.sink_servers):
            raise ValueError("settings file lacks source.bootstrap-server or sink.bootstrap-server")
        partitions = rec.kafka_partitions(spark, cfg.source_servers, cfg.source_topic, partitions, heartbeats)
        kafka_servers = cfg.sink_servers
    scored, aside = screen_partitions(partitions, load_blocked(entries), topic=cfg.source_topic, window_s=cfg.window_s,
                                      factor=cfg.factor)
    run = ScreeningRun(f"{work}/scored", f"{work}/sink", f"{work}/set-aside", [])
    run.queries = history_state.started(spark, lambda: publish(
        scored, run.scored, f"{work}/checkpoint", cfg.sink_topic, sink_dir=run.sink, kafka_servers=kafka_servers,
        quarantine=aside, quarantine_dir=run.set_aside, available_now=False))
    return run
