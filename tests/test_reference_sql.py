"""Every batch job equals its brute-force reference SQL, run by DuckDB over the same tables."""

from __future__ import annotations

import pytest

from spikewatch.plans import jobs
from spikewatch.plans import reference_sql as sql
from tests.compare import assert_same_rows

CASES = [
    ("screen_batch", sql.SCREENED_TRANSACTIONS_5S, ["seq"]),
    ("upsert_scored", sql.SCREENED_TRANSACTIONS_5S, ["seq"]),
    ("backfill_range", sql.SCREENED_ONE_DAY_OF_2025_05_12, ["seq"]),
    ("trailing_avg_daily", sql.SCREENED_TRANSACTIONS_ONE_DAY_WINDOW, ["seq"]),
    ("trailing_avg", sql.TRAILING_HISTORY_5S, ["seq"]),
    ("spike_rule", sql.SPIKE_RULE_5S, ["seq"]),
    ("trailing_avg_event_order", sql.EVENT_ORDER_HISTORY_5S, ["seq"]),
    ("distinct_history", sql.DISTINCT_HISTORY_5S, ["seq"]),
    ("trailing_max", sql.TRAILING_MAX_5S, ["seq"]),
    ("trailing_median", sql.TRAILING_MEDIAN_5S, ["seq"]),
    ("pooled_baseline_global", sql.POOLED_BASELINE_GLOBAL_5S, ["seq"]),
    ("pooled_baseline_client", sql.POOLED_BASELINE_PER_CLIENT_5S, ["seq"]),
    ("flag_breakdown", sql.FLAG_BREAKDOWN_5S, None),
    ("flagged_by_mcc", sql.FLAGGED_SHARE_BY_MCC_5S, ["mcc"]),
    ("client_flag_rate", sql.FLAG_RATE_BY_CLIENT_5S, ["client_id"]),
    ("daily_flag_counts", sql.DAILY_FLAG_COUNTS_5S, ["event_date"]),
    ("top_spikes", sql.TOP_100_SPIKE_RATIOS_5S, ["rank"]),
    ("blacklist_resolve", sql.RESOLVED_BLACKLIST, ["client_id"]),
    ("blacklist_filter", sql.TRANSACTIONS_OF_UNBLOCKED_CLIENTS, ["seq"]),
    ("blacklist_conflicts", sql.CONTRADICTORY_BLACKLIST_CLIENTS, ["client_id"]),
    ("blacklist_impact", sql.BLACKLIST_IMPACT_BY_CLIENT, ["client_id"]),
    ("duplicate_report", sql.REPEATED_DELIVERY_GROUPS, ["first_seq"]),
    ("dedup_redelivered", sql.FIRST_ARRIVED_COPIES, ["seq"]),
    ("id_collisions", sql.SHARED_TRANSACTION_IDS, ["id"]),
    ("amount_quality", sql.AMOUNT_CLASS_COUNTS, ["amount_class"]),
    ("hot_clients", sql.TOP_20_CLIENTS_BY_ROWS, ["rank"]),
    ("client_daily_summary", sql.CLIENT_DAILY_SUMMARY, ["client_id", "event_date"]),
    ("mean_merge", sql.CLIENT_MEAN_AMOUNT, ["client_id"]),
    ("late_rows", sql.LATE_ARRIVALS, ["seq"]),
    ("burst_sessions", sql.BURSTS_5S_GAP, ["client_id", "start_ms"]),
    ("record_arrival_order", sql.RECORD_ARRIVAL_POSITIONS, ["partition", "offset"]),
    ("partition_skew", sql.PARTITION_LOAD, ["partition"]),
    ("record_redeliveries", sql.RECORD_REDELIVERY_GROUPS, ["first_partition", "first_offset"]),
    ("config_settings", sql.EFFECTIVE_SETTINGS, ["key"]),
    ("kafka_ingest", sql.SOURCE_TOPIC_RECORDS, ["partition", "offset"]),
    ("factor_sweep", sql.FLAG_COUNTS_BY_WINDOW_AND_FACTOR, ["window_s", "factor"]),
    ("factor_calibration", sql.SMALLEST_FACTOR_WITH_AT_MOST_ONE_PERCENT_FLAGGED, None),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,query,keys", CASES, ids=[c[0] for c in CASES])
def test_job_equals_reference_sql(spark, data_root, duck_for, scale, name, query, keys):
    folder = f"{data_root}/{scale}"
    expected = duck_for(folder).execute(query).fetchdf()
    actual = getattr(jobs, name)(spark, folder).toPandas()
    assert_same_rows(actual, expected, keys)
