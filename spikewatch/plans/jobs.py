"""Batch jobs of the screening system, each a function of ``(spark, folder)``.

``folder`` holds the landed tables (``transactions``, ``tx_records``,
``blacklist_entries``, ``blacklist_lines``, ``job_config``) as
``<name>.parquet``. Jobs that land results write them below the session's
shared checkpoint folder (``spark.checkpoint.dir``) and return the table as
read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spikewatch.functions import lines, render
from spikewatch.functions.lines import parse_event_time_ms
from spikewatch.operators import blacklist, profile, topic
from spikewatch.plans import reports, screening
from spikewatch.session import run_dir
from spikewatch.sinks import tables as sink
from spikewatch.sources import blacklist_file, records, settings
from spikewatch.sources import tables as src

# Event-time boundaries of the two merge runs and of the one-day backfill (UTC, epoch ms).
UPSERT_RUN1_BEFORE_MS = 1_747_612_800_000  # 2025-05-19 00:00:00
UPSERT_RUN2_FROM_MS = 1_747_526_400_000  # 2025-05-18 00:00:00
BACKFILL_FROM_MS = 1_747_008_000_000  # 2025-05-12 00:00:00
BACKFILL_TO_MS = 1_747_094_400_000  # 2025-05-13 00:00:00


def _landed(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    path = sink.write_table(df, run_dir(spark, name))
    return spark.read.parquet(path)


def _scored(spark: SparkSession, folder: str, keep_history: bool = False) -> DataFrame:
    return screening.screen(src.transactions(spark, folder), src.blacklist_entries(spark, folder),
                            keep_history=keep_history)


# --- screening -------------------------------------------------------------------------------

def screen_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Batch backfill: blacklist filter, trailing 5 s client average, spike rule; landed as a table."""
    return _landed(spark, _scored(spark, folder), "screen_batch")


def backfill_range(spark: SparkSession, folder: str) -> DataFrame:
    """Re-score one day (2025-05-12 UTC) with history that starts before it."""
    return screening.backfill_range(src.transactions(spark, folder), src.blacklist_entries(spark, folder),
                                    BACKFILL_FROM_MS, BACKFILL_TO_MS)


def flagged_by_mcc(spark: SparkSession, folder: str) -> DataFrame:
    """Share of screened transactions flagged, per merchant category code."""
    return reports.flagged_by_mcc(_scored(spark, folder))


def client_flag_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Per client: screened rows, flagged rows, flag rate and flagged money."""
    return reports.client_flag_rate(_scored(spark, folder))


def daily_flag_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC event day: rows in, blocked, scored and flagged."""
    tx = src.transactions(spark, folder)
    return reports.daily_flag_counts(tx, src.blacklist_entries(spark, folder), _scored(spark, folder))


def flag_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """One-line summary of a screening run."""
    return reports.flag_breakdown(src.transactions(spark, folder), _scored(spark, folder, keep_history=True))


def top_spikes(spark: SparkSession, folder: str) -> DataFrame:
    """The hundred largest amount-to-baseline ratios."""
    return reports.top_spikes(_scored(spark, folder))


def export_text(spark: SparkSession, folder: str) -> DataFrame:
    """Each scored transaction rendered as the job's output text record."""
    s = _scored(spark, folder)
    value = render.scored_record(F.col("id"), F.col("client_id"), F.col("mcc"), F.col("event_time_ms"),
                                 F.col("amount"), F.col("client_avg"), F.col("rule"))
    return s.select("seq", value.alias("value"))


def factor_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Flagged counts over a grid of window lengths and spike factors."""
    return reports.factor_sweep(src.transactions(spark, folder), src.blacklist_entries(spark, folder))


def factor_calibration(spark: SparkSession, folder: str) -> DataFrame:
    """Smallest spike factor keeping the flag rate among rows with history at or below 1%."""
    return reports.factor_calibration(_scored(spark, folder, keep_history=True))


def trailing_avg(spark: SparkSession, folder: str) -> DataFrame:
    """Each row's 5 s arrival-order history: count, exact sum, mean (no blacklist)."""
    return reports.trailing_average_report(src.transactions(spark, folder))


def trailing_avg_event_order(spark: SparkSession, folder: str) -> DataFrame:
    """Each row's 5 s history when each client's rows are replayed in event-time order."""
    return reports.trailing_average_report(src.transactions(spark, folder), order="event")


def trailing_avg_daily(spark: SparkSession, folder: str) -> DataFrame:
    """The screening score with a one-day history window."""
    return reports.daily_window_scores(src.transactions(spark, folder), src.blacklist_entries(spark, folder))


def spike_rule(spark: SparkSession, folder: str) -> DataFrame:
    """Every row annotated with the spike rule against its 5 s baseline (no blacklist)."""
    return reports.spike_rule_report(src.transactions(spark, folder))


def order_sensitivity(spark: SparkSession, folder: str) -> DataFrame:
    """Rows whose arrival-order and event-order baselines differ."""
    return reports.order_sensitivity(src.transactions(spark, folder))


def pooled_baseline_global(spark: SparkSession, folder: str) -> DataFrame:
    """The never-reset pooled baseline across all clients, as a single task accumulates it."""
    return reports.pooled_baseline(src.transactions(spark, folder)).select("seq", "client_avg", "rule")


def pooled_baseline_client(spark: SparkSession, folder: str) -> DataFrame:
    """The never-reset pooled baseline scoped to each client."""
    return reports.pooled_baseline(src.transactions(spark, folder), scope=["client_id"]).select(
        "seq", "client_id", "client_avg", "rule")


def distinct_history(spark: SparkSession, folder: str) -> DataFrame:
    """Scoring where repeated deliveries enter history once but every copy is scored."""
    return reports.distinct_history_scores(src.transactions(spark, folder))


def trailing_median(spark: SparkSession, folder: str) -> DataFrame:
    """Spike rule against the median of the trailing history."""
    return reports.trailing_median_scores(src.transactions(spark, folder))


def trailing_max(spark: SparkSession, folder: str) -> DataFrame:
    """Spike rule against the largest trailing amount."""
    return reports.trailing_max_scores(src.transactions(spark, folder))


def mean_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Per-client mean from per-day partial counts and sums merged by addition."""
    return reports.mean_merge(src.transactions(spark, folder), src.blacklist_entries(spark, folder))


def _screened_records(spark: SparkSession, folder: str, topic: str) -> DataFrame:
    """The valid records of clients that are not blocked, with their arrival position as ``seq``."""
    numbered = records.arrival_positions(records.of_topic(src.tx_records(spark, folder), topic))
    typed = records.parse(numbered, keep=["arrival_pos"]).withColumnRenamed("arrival_pos", "seq")
    return blacklist.drop_blocked(typed, src.blacklist_entries(spark, folder))


def baseline_migration_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Before moving from the never-reset pool to the client's own window: every record whose flag changes."""
    cfg = settings.job_settings(src.job_config(spark, folder))
    kept = _screened_records(spark, folder, cfg.source_topic)
    return reports.baseline_disagreements(kept, cfg.window_s, cfg.factor).select(
        "partition", "offset", "client_id", "amount", "window_avg", "pooled_avg", "window_rule", "pooled_rule")


def alert_cases(spark: SparkSession, folder: str) -> DataFrame:
    """Work list for analysts: each client's bursts that hold a real amount spike, one case per burst."""
    return reports.alert_cases(_scored(spark, folder, keep_history=True))


def masked_spikes(spark: SparkSession, folder: str) -> DataFrame:
    """Spikes that the screening misses because earlier spikes have raised the client's average."""
    return reports.masked_spikes(src.transactions(spark, folder), src.blacklist_entries(spark, folder))


def screen_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Corrections of published scores for the newer blacklist and for repaired records, applied to the scored table.

    Clients don't enter each other's history, so only those whose status changes or who have a repaired record are scored again.
    """
    cfg = settings.job_settings(src.job_config(spark, folder))
    recs = records.arrival_positions(records.of_topic(src.tx_records(spark, folder), cfg.source_topic))
    old, new = src.blacklist_entries(spark, folder), blacklist_file.scan(src.blacklist_lines(spark, folder))
    typed = records.parse(recs, keep=["arrival_pos"])
    repaired = records.repair(recs).drop("reason").join(recs.select("partition", "offset", "arrival_pos"), ["partition", "offset"])
    switched = blacklist.reload_diff(old, new).where("blocked_before != blocked_after")
    affected = switched.select("client_id").union(repaired.select("client_id")).distinct()

    def scored(rows: DataFrame, entries: DataFrame) -> DataFrame:
        rows = rows.withColumnRenamed("arrival_pos", "seq")
        return reports.scored_records(blacklist.drop_blocked(rows, entries), cfg.window_s, cfg.factor)

    key, touched = ["partition", "offset"], typed.join(affected, "client_id", "left_semi")
    changes = _landed(spark, reports.corrections(scored(touched, old), scored(touched.unionByName(repaired), new), key), "corrections")
    _landed(spark, reports.corrected(scored(typed, old), changes, key), "corrected-scores")
    return changes


def quarantine_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected records whose id or time is only written differently, recovered into the typed table."""
    recs = src.tx_records(spark, folder)
    typed = records.parse(recs).withColumn("reason", F.lit(None).cast("string"))
    table = _landed(spark, typed.unionByName(records.repair(recs)), "typed-with-repairs")
    return table.where("reason is not null").select("partition", "offset", "reason", *records.TYPED)


def screen_pooled_reference(spark: SparkSession, folder: str) -> DataFrame:
    """The never-reset pooled baseline across all clients, over the topic's records in arrival order."""
    cfg = settings.job_settings(src.job_config(spark, folder))
    kept = _screened_records(spark, folder, cfg.source_topic)
    pooled = reports.pooled_baseline(kept, window_s=cfg.window_s, factor=cfg.factor)
    return pooled.select("partition", "offset", "id", "client_id", "mcc", "event_time_ms", "amount",
                         "client_avg", "rule")


# --- blacklist -------------------------------------------------------------------------------

def blacklist_resolve(spark: SparkSession, folder: str) -> DataFrame:
    """One status per client: the flag on its first line."""
    return blacklist.resolve(src.blacklist_entries(spark, folder))


def blacklist_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Transactions of clients that are not blocked, unchanged."""
    return blacklist.drop_blocked(src.transactions(spark, folder), src.blacklist_entries(spark, folder))


def blacklist_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Clients whose blacklist lines contradict each other, and the winning status."""
    return blacklist.conflicts(src.blacklist_entries(spark, folder))


def blacklist_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and finite money removed, per blocked client."""
    return blacklist.impact(src.transactions(spark, folder), src.blacklist_entries(spark, folder))


def blacklist_evasion(spark: SparkSession, folder: str) -> DataFrame:
    """Clients that pass only because their id is written differently from a blocked one, and their money."""
    return blacklist.evasions(src.transactions(spark, folder), src.blacklist_entries(spark, folder))


def blacklist_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Typed entries of the raw blacklist file; bad lines go to a quarantine table."""
    lines = src.blacklist_lines(spark, folder)
    sink.write_table(blacklist_file.bad_lines(lines), run_dir(spark, "blacklist_quarantine"))
    return blacklist_file.scan(lines)


def blacklist_bad_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every non-blank line of the raw blacklist file that the scan rejects, landed as a quarantine table."""
    return _landed(spark, blacklist_file.bad_lines(src.blacklist_lines(spark, folder)), "blacklist_bad_lines")


def blacklist_reload_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Clients whose status changes when the blacklist is reloaded from its new file."""
    new = blacklist_file.scan(src.blacklist_lines(spark, folder))
    return blacklist.reload_diff(src.blacklist_entries(spark, folder), new)


# --- transactions profile --------------------------------------------------------------------

def burst_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Each client's rows split into bursts separated by gaps over 5 s."""
    return profile.burst_sessions(src.transactions(spark, folder))


def duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of identical deliveries with copy count and arrival span."""
    return profile.duplicate_groups(src.transactions(spark, folder))


def dedup_redelivered(spark: SparkSession, folder: str) -> DataFrame:
    """The first-arrived copy of every transaction, landed as a table."""
    return _landed(spark, profile.first_copies(src.transactions(spark, folder)), "dedup_redelivered")


def id_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Transaction ids shared by different transactions."""
    return profile.id_collisions(src.transactions(spark, folder))


def amount_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per amount class."""
    return profile.amount_quality(src.transactions(spark, folder))


def client_key_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Client ids that differ only by case, spaces or compatibility characters."""
    return profile.client_key_variants(src.transactions(spark, folder))


def hot_clients(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty busiest clients and their share of rows."""
    return profile.hot_clients(src.transactions(spark, folder))


def client_daily_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per client and UTC day: count, sum, mean, first and last event time."""
    return profile.client_daily_summary(src.transactions(spark, folder))


def approx_client_count_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct clients per UTC day."""
    return profile.approx_clients_daily(src.transactions(spark, folder))


def amount_quantiles_by_mcc(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 99th percentile amount per merchant category code."""
    return profile.amount_quantiles_by_mcc(src.transactions(spark, folder))


def late_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Rows that arrived after a later-dated row of the same client."""
    return profile.late_rows(src.transactions(spark, folder))


def render_input_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Typed transactions rendered back into the topic's input line format."""
    tx = src.transactions(spark, folder)
    line = render.input_line(F.col("id"), F.col("client_id"), F.col("mcc"), F.col("event_time_ms"), F.col("amount"))
    return tx.select("seq", line.alias("line"))


def write_tx_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Transactions landed in a table laid out by UTC event date, then one day rerun in place."""
    tx = src.transactions(spark, folder)
    path = run_dir(spark, "tx_by_day")
    sink.write_by_day(tx, path)
    rerun = tx.filter((F.col("event_time_ms") >= F.lit(BACKFILL_FROM_MS))
                      & (F.col("event_time_ms") < F.lit(BACKFILL_TO_MS)))
    sink.write_by_day(rerun, path)
    return sink.read_by_day(spark, path).select(*src.TRANSACTION_COLUMNS, "event_date")


def upsert_scored(spark: SparkSession, folder: str) -> DataFrame:
    """Two overlapping scoring runs merged by seq into one keyed table."""
    tx = src.transactions(spark, folder)
    entries = src.blacklist_entries(spark, folder)
    scored = screening.screen(tx, entries)
    root = run_dir(spark, "scored_by_seq")
    sink.upsert(scored.filter(F.col("event_time_ms") < F.lit(UPSERT_RUN1_BEFORE_MS)), root, "seq")
    sink.upsert(scored.filter(F.col("event_time_ms") >= F.lit(UPSERT_RUN2_FROM_MS)), root, "seq")
    return sink.read_current(spark, root)


# --- topic records ---------------------------------------------------------------------------

def kafka_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Raw records of the configured source topic, from the earliest offset."""
    cfg = settings.job_settings(src.job_config(spark, folder))
    recs = records.of_topic(src.tx_records(spark, folder), cfg.source_topic)
    return recs.select("partition", "offset", "timestamp", "key", "value")


def record_arrival_order(spark: SparkSession, folder: str) -> DataFrame:
    """A dense arrival position for every record."""
    return records.arrival_positions(src.tx_records(spark, folder)).select("partition", "offset", "arrival_pos")


def parse_tx_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Typed transactions of the valid records; rejected records go to a quarantine table."""
    recs = src.tx_records(spark, folder)
    sink.write_table(records.rejected(recs), run_dir(spark, "tx_quarantine"))
    return records.parse(recs)


def validate_tx_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every rejected record with the first reason it fails, landed as a quarantine table."""
    return _landed(spark, records.rejected(src.tx_records(spark, folder)), "tx_rejected")


def ingest_fail_fast(spark: SparkSession, folder: str) -> DataFrame:
    """Where a fail-fast ingest stops: the earliest-arriving rejected record.

    ``records.parse_strict`` is the fail-fast parser itself; this report names
    the record at which it would stop and how many records precede it.
    """
    return records.first_rejection(src.tx_records(spark, folder))


def event_time_parse(spark: SparkSession, folder: str) -> DataFrame:
    """The day/month/year time text of each record as epoch milliseconds (UTC), null if invalid."""
    recs = src.tx_records(spark, folder)
    parts = lines.fields(lines.decoded(F.col("value")))
    ok = F.is_valid_utf8(F.col("value")) & (F.size(parts) >= 4)
    text = lines.field(parts, 4)
    return recs.filter(ok).select("partition", "offset", text.alias("time_text"),
                                  parse_event_time_ms(text).alias("event_time_ms"))


def config_settings(spark: SparkSession, folder: str) -> DataFrame:
    """One effective value per settings key."""
    return settings.settings(src.job_config(spark, folder))


def partition_skew(spark: SparkSession, folder: str) -> DataFrame:
    """Load and heaviest key per topic partition."""
    return topic.partition_skew(src.tx_records(spark, folder))


def record_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Arrival lag statistics per topic partition."""
    return topic.record_lag(src.tx_records(spark, folder))


def lag_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate lag percentiles per topic partition."""
    return topic.lag_quantiles(src.tx_records(spark, folder))


def key_value_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """Records whose key disagrees with the client id in the line."""
    return topic.key_value_mismatch(src.tx_records(spark, folder))


def record_redeliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Records repeating an earlier record's exact line under a new offset."""
    return topic.redeliveries(src.tx_records(spark, folder))
