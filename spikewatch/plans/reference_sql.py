"""Reference SQL (DuckDB dialect) stating what the batch jobs return.

Each constant is a plain, brute-force statement over the landed tables
registered as views under their names (``transactions``,
``blacklist_entries``, ``tx_records``, ``job_config``): histories are written
as a self-join, exactly as the definitions read, so they share none of the
Spark plans' techniques. The tests compare the jobs with them.

NaN and finiteness are tested on the value's text form, because DuckDB may
fold ``isnan`` away using parquet column statistics that leave NaN out.
"""

from __future__ import annotations

# Clients whose first blacklist line (smallest line_no) says true.
_BLOCKED = """
blocked AS (
  SELECT client_id FROM blacklist_entries GROUP BY client_id HAVING arg_min(is_blacklisted, line_no)
)"""

# Exact history sums from a left self-join: count, decimal sum of finite amounts, NaN/infinity counts.
_HISTORY_AGG = """
  count(h.seq) AS hist_n,
  sum(CASE WHEN (CAST(h.amount AS VARCHAR) NOT IN ('nan', '-nan', 'inf', '-inf')) THEN CAST(h.amount AS DECIMAL(38, 12)) END) AS hist_dec,
  count(*) FILTER (WHERE (CAST(h.amount AS VARCHAR) IN ('nan', '-nan'))) AS hist_nan,
  count(*) FILTER (WHERE h.amount = 'inf'::DOUBLE) AS hist_pinf,
  count(*) FILTER (WHERE h.amount = '-inf'::DOUBLE) AS hist_ninf"""

_HISTORY_SUM = """
  CASE WHEN hist_nan > 0 OR (hist_pinf > 0 AND hist_ninf > 0) THEN 'nan'::DOUBLE
       WHEN hist_pinf > 0 THEN 'inf'::DOUBLE
       WHEN hist_ninf > 0 THEN '-inf'::DOUBLE
       ELSE coalesce(CAST(hist_dec AS DOUBLE), 0.0) END"""


def _rule(amount: str, baseline: str, factor: str = "3") -> str:
    return f"(NOT (CAST({amount} AS VARCHAR) IN ('nan', '-nan')) AND NOT (CAST({factor} * {baseline} AS VARCHAR) IN ('nan', '-nan')) AND {amount} > {factor} * {baseline})"


def _arrival_history(source: str, window_ms: int, contributes: str = "TRUE") -> str:
    """Rows of ``source`` with their arrival-order history parts (columns of ``source`` kept)."""
    return f"""
  SELECT x.*, {_HISTORY_AGG}
  FROM {source} x LEFT JOIN {source} h
    ON h.client_id = x.client_id AND h.seq < x.seq
   AND h.event_time_ms BETWEEN x.event_time_ms - {window_ms} AND x.event_time_ms AND ({contributes})
  GROUP BY ALL"""


def _scored_cte(window_ms: int, blacklisted: bool = True) -> str:
    source = "(SELECT * FROM transactions WHERE client_id NOT IN (SELECT client_id FROM blocked))" \
        if blacklisted else "transactions"
    return f"""
{"WITH " + _BLOCKED + "," if blacklisted else "WITH"}
hist AS ({_arrival_history(source, window_ms)}),
summed AS (SELECT *, {_HISTORY_SUM} AS hist_sum FROM hist),
scored AS (
  SELECT *, CASE WHEN hist_n = 0 THEN 0.0 ELSE hist_sum / hist_n END AS client_avg FROM summed
),
final AS (SELECT *, {_rule("amount", "client_avg")} AS rule FROM scored)"""


SCREENED_TRANSACTIONS_5S = _scored_cte(5000) + """
SELECT seq, id, client_id, mcc, event_time_ms, amount, client_avg, rule FROM final"""

SCREENED_ONE_DAY_OF_2025_05_12 = _scored_cte(5000) + """
SELECT seq, id, client_id, mcc, event_time_ms, amount, client_avg, rule FROM final
WHERE event_time_ms >= 1747008000000 AND event_time_ms < 1747094400000"""

SCREENED_TRANSACTIONS_ONE_DAY_WINDOW = _scored_cte(86_400_000) + """
SELECT seq, client_id, hist_n, client_avg, rule FROM final"""

TRAILING_HISTORY_5S = _scored_cte(5000, blacklisted=False) + """
SELECT seq, client_id, hist_n, hist_sum, client_avg FROM final"""

SPIKE_RULE_5S = _scored_cte(5000, blacklisted=False) + """
SELECT seq, amount, client_avg, rule FROM final"""

EVENT_ORDER_HISTORY_5S = f"""
WITH hist AS (
  SELECT x.seq, x.client_id, {_HISTORY_AGG}
  FROM transactions x LEFT JOIN transactions h
    ON h.client_id = x.client_id AND h.event_time_ms >= x.event_time_ms - 5000
   AND (h.event_time_ms < x.event_time_ms OR (h.event_time_ms = x.event_time_ms AND h.seq < x.seq))
  GROUP BY ALL
), summed AS (SELECT *, {_HISTORY_SUM} AS hist_sum FROM hist)
SELECT seq, client_id, hist_n, hist_sum, CASE WHEN hist_n = 0 THEN 0.0 ELSE hist_sum / hist_n END AS client_avg
FROM summed"""

DISTINCT_HISTORY_5S = f"""
WITH firsts AS (
  SELECT t.*, t.seq = min(t.seq) OVER (PARTITION BY id, client_id, mcc, event_time_ms,
                                        CASE WHEN (CAST(amount AS VARCHAR) IN ('nan', '-nan')) THEN 'nan' ELSE CAST(amount AS VARCHAR) END)
         AS is_first
  FROM transactions t
), hist AS ({_arrival_history("firsts", 5000, "h.is_first")}),
summed AS (SELECT *, {_HISTORY_SUM} AS hist_sum FROM hist),
scored AS (SELECT *, CASE WHEN hist_n = 0 THEN 0.0 ELSE hist_sum / hist_n END AS client_avg FROM summed)
SELECT seq, hist_n, client_avg, {_rule("amount", "client_avg")} AS rule FROM scored"""

TRAILING_MAX_5S = f"""
WITH hist AS (
  SELECT x.seq, x.amount, count(h.seq) AS n,
         CASE WHEN bool_or((CAST(h.amount AS VARCHAR) IN ('nan', '-nan'))) THEN 'nan'::DOUBLE ELSE max(h.amount) END AS mx
  FROM transactions x LEFT JOIN transactions h
    ON h.client_id = x.client_id AND h.seq < x.seq
   AND h.event_time_ms BETWEEN x.event_time_ms - 5000 AND x.event_time_ms
  GROUP BY ALL
), based AS (SELECT seq, amount, CASE WHEN n = 0 THEN 0.0 ELSE mx END AS client_max FROM hist)
SELECT seq, client_max, {_rule("amount", "client_max")} AS rule FROM based"""

TRAILING_MEDIAN_5S = f"""
WITH hist AS (
  SELECT x.seq, x.amount, count(h.seq) AS n,
         list_sort(list(h.amount) FILTER (WHERE h.seq IS NOT NULL)) AS vals
  FROM transactions x LEFT JOIN transactions h
    ON h.client_id = x.client_id AND h.seq < x.seq
   AND h.event_time_ms BETWEEN x.event_time_ms - 5000 AND x.event_time_ms
  GROUP BY ALL
), based AS (
  SELECT seq, amount,
    CASE WHEN n = 0 THEN 0.0
         WHEN n % 2 = 1 THEN vals[(n + 1) // 2]
         ELSE 0.5 * vals[n // 2] + 0.5 * vals[n // 2 + 1] END AS client_med
  FROM hist
)
SELECT seq, client_med, {_rule("amount", "client_med")} AS rule FROM based"""


def _pooled(scope: str) -> str:
    partition = f"PARTITION BY {scope}" if scope else ""
    return _scored_cte(5000, blacklisted=False) + f""",
pooled AS (
  SELECT *,
    sum(hist_n) OVER w AS pool_n,
    sum(hist_dec) OVER w AS pool_dec,
    sum(hist_nan) OVER w AS pool_nan, sum(hist_pinf) OVER w AS pool_pinf, sum(hist_ninf) OVER w AS pool_ninf
  FROM final
  WINDOW w AS ({partition} ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
), pooled_avg AS (
  SELECT *, CASE WHEN pool_n = 0 THEN 0.0
    WHEN pool_nan > 0 OR (pool_pinf > 0 AND pool_ninf > 0) THEN 'nan'::DOUBLE
    WHEN pool_pinf > 0 THEN 'inf'::DOUBLE WHEN pool_ninf > 0 THEN '-inf'::DOUBLE
    ELSE coalesce(CAST(pool_dec AS DOUBLE), 0.0) / pool_n END AS pool_avg
  FROM pooled
)"""


POOLED_BASELINE_GLOBAL_5S = _pooled("") + f"""
SELECT seq, pool_avg AS client_avg, {_rule("amount", "pool_avg")} AS rule FROM pooled_avg"""

POOLED_BASELINE_PER_CLIENT_5S = _pooled("client_id") + f"""
SELECT seq, client_id, pool_avg AS client_avg, {_rule("amount", "pool_avg")} AS rule FROM pooled_avg"""

FLAG_BREAKDOWN_5S = _scored_cte(5000) + """
SELECT (SELECT count(*) FROM transactions) AS rows_in, count(*) AS after_blacklist,
  count(*) FILTER (WHERE rule) AS flagged,
  count(*) FILTER (WHERE rule AND hist_n = 0) AS flagged_empty_history,
  count(*) FILTER (WHERE rule AND hist_n > 0) AS flagged_with_history
FROM final"""

FLAGGED_SHARE_BY_MCC_5S = _scored_cte(5000) + """
SELECT mcc, count(*) AS n_rows, count(*) FILTER (WHERE rule) AS n_flagged,
  count(*) FILTER (WHERE rule) / count(*) AS flagged_share
FROM final GROUP BY mcc"""

FLAG_RATE_BY_CLIENT_5S = _scored_cte(5000) + """
SELECT client_id, count(*) AS n_rows, count(*) FILTER (WHERE rule) AS n_flagged,
  count(*) FILTER (WHERE rule) / count(*) AS flag_rate,
  coalesce(CAST(sum(CASE WHEN rule AND (CAST(amount AS VARCHAR) NOT IN ('nan', '-nan', 'inf', '-inf')) THEN CAST(amount AS DECIMAL(38, 12)) END) AS DOUBLE), 0.0)
    AS flagged_amount
FROM final GROUP BY client_id"""

DAILY_FLAG_COUNTS_5S = _scored_cte(5000) + """,
inflow AS (
  SELECT CAST(to_timestamp(event_time_ms // 1000) AT TIME ZONE 'UTC' AS DATE) AS event_date, count(*) AS n_in,
    count(*) FILTER (WHERE client_id IN (SELECT client_id FROM blocked)) AS n_blocked
  FROM transactions GROUP BY 1
), flagged AS (
  SELECT CAST(to_timestamp(event_time_ms // 1000) AT TIME ZONE 'UTC' AS DATE) AS event_date,
    count(*) FILTER (WHERE rule) AS n_flagged
  FROM final GROUP BY 1
)
SELECT i.event_date, n_in, n_blocked, n_in - n_blocked AS n_scored, coalesce(n_flagged, 0) AS n_flagged
FROM inflow i LEFT JOIN flagged f USING (event_date)"""

TOP_100_SPIKE_RATIOS_5S = _scored_cte(5000) + """
SELECT CAST(row_number() OVER (ORDER BY amount / client_avg DESC, seq) AS INTEGER) AS rank,
  seq, client_id, amount, client_avg, amount / client_avg AS ratio
FROM final WHERE client_avg > 0 AND (CAST(amount AS VARCHAR) NOT IN ('nan', '-nan', 'inf', '-inf')) AND (CAST(client_avg AS VARCHAR) NOT IN ('nan', '-nan', 'inf', '-inf'))
ORDER BY ratio DESC, seq LIMIT 100"""

RESOLVED_BLACKLIST = """
SELECT client_id, arg_min(is_blacklisted, line_no) AS is_blacklisted, min(line_no) AS first_line_no,
  count(*) AS n_lines
FROM blacklist_entries GROUP BY client_id"""

# A CSV field: double-quoted (quotes doubled inside) or unquoted without a leading quote.
_CSV_FIELD = r'((?:"(?:[^"]|"")*")|(?:[^",][^,]*)?)'

BLACKLIST_LOADED_FROM_TEXT = rf"""
WITH file AS (
  SELECT string_split_regex(string_agg(line || chr(10), '' ORDER BY line_no), '\r\n|\r|\n') AS lines FROM blacklist_lines),
numbered AS (SELECT unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no FROM file),
split AS (
  SELECT line_no, regexp_extract(line, '^{_CSV_FIELD},{_CSV_FIELD},{_CSV_FIELD}$', ['id', 'client', 'flag']) AS f
  FROM numbered WHERE regexp_full_match(line, '{_CSV_FIELD},{_CSV_FIELD},{_CSV_FIELD}')),
fields AS (
  SELECT line_no, list_transform([f.id, f.client, f.flag], lambda x:
    CASE WHEN x[1] = '"' THEN replace(x[2:-2], '""', '"') ELSE x END) AS f FROM split),
good AS (
  SELECT line_no, f[2] AS client_id, lower(trim(f[3])) = 'true' AS is_blacklisted FROM fields
  WHERE regexp_full_match(trim(f[1]), '[+-]?[0-9]+') AND TRY_CAST(trim(f[1]) AS INTEGER) IS NOT NULL
    AND lower(trim(f[3])) IN ('true', 'false'))
SELECT client_id, arg_min(is_blacklisted, line_no) AS is_blacklisted, min(line_no) AS first_line, count(*) AS n_lines
FROM good GROUP BY client_id"""

TRANSACTIONS_OF_UNBLOCKED_CLIENTS = "WITH " + _BLOCKED + """
SELECT seq, id, client_id, mcc, event_time_ms, event_time, amount FROM transactions
WHERE client_id NOT IN (SELECT client_id FROM blocked)"""

CONTRADICTORY_BLACKLIST_CLIENTS = """
SELECT client_id, count(*) FILTER (WHERE is_blacklisted) AS n_true, count(*) FILTER (WHERE NOT is_blacklisted)
  AS n_false, min(line_no) AS first_line_no, arg_min(is_blacklisted, line_no) AS status
FROM blacklist_entries GROUP BY client_id
HAVING count(*) FILTER (WHERE is_blacklisted) > 0 AND count(*) FILTER (WHERE NOT is_blacklisted) > 0"""

BLACKLIST_IMPACT_BY_CLIENT = "WITH " + _BLOCKED + """
SELECT client_id, count(*) AS dropped_rows,
  coalesce(CAST(sum(CASE WHEN (CAST(amount AS VARCHAR) NOT IN ('nan', '-nan', 'inf', '-inf')) THEN CAST(amount AS DECIMAL(38, 12)) END) AS DOUBLE), 0.0)
    AS dropped_amount
FROM transactions WHERE client_id IN (SELECT client_id FROM blocked) GROUP BY client_id"""

_IDENTITY_KEY = "id, client_id, mcc, event_time_ms, CASE WHEN (CAST(amount AS VARCHAR) IN ('nan', '-nan')) THEN 'nan' ELSE CAST(amount AS VARCHAR) END"

REPEATED_DELIVERY_GROUPS = f"""
SELECT min(seq) AS first_seq, max(seq) AS last_seq, count(*) AS copies,
  any_value(id) AS id, any_value(client_id) AS client_id, any_value(mcc) AS mcc,
  any_value(event_time_ms) AS event_time_ms, any_value(amount) AS amount
FROM transactions GROUP BY {_IDENTITY_KEY} HAVING count(*) >= 2"""

FIRST_ARRIVED_COPIES = f"""
SELECT seq, id, client_id, mcc, event_time_ms, event_time, amount FROM transactions
QUALIFY seq = min(seq) OVER (PARTITION BY {_IDENTITY_KEY})"""

SHARED_TRANSACTION_IDS = """
WITH v AS (
  SELECT id, count(*) AS n FROM transactions
  GROUP BY id, client_id, mcc, event_time_ms, CASE WHEN (CAST(amount AS VARCHAR) IN ('nan', '-nan')) THEN 'nan' ELSE CAST(amount AS VARCHAR) END
)
SELECT id, count(*) AS n_variants, sum(n) AS n_rows FROM v GROUP BY id HAVING count(*) >= 2"""

AMOUNT_CLASS_COUNTS = """
WITH classes(amount_class) AS (
  VALUES ('nan'), ('pos_infinity'), ('neg_infinity'), ('negative'), ('zero'), ('positive')
), c AS (
  SELECT CASE WHEN (CAST(amount AS VARCHAR) IN ('nan', '-nan')) THEN 'nan' WHEN amount = 'inf'::DOUBLE THEN 'pos_infinity'
              WHEN amount = '-inf'::DOUBLE THEN 'neg_infinity' WHEN amount < 0 THEN 'negative'
              WHEN amount = 0 THEN 'zero' ELSE 'positive' END AS amount_class, count(*) AS n
  FROM transactions GROUP BY 1
)
SELECT amount_class, coalesce(n, 0) AS n_rows, coalesce(n, 0) / (SELECT count(*) FROM transactions) AS share
FROM classes LEFT JOIN c USING (amount_class)"""

TOP_20_CLIENTS_BY_ROWS = """
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, client_id) AS INTEGER) AS rank, client_id,
  count(*) AS n_rows, count(*) / (SELECT count(*) FROM transactions) AS share
FROM transactions GROUP BY client_id ORDER BY rank LIMIT 20"""

_EXACT_SUM = """
  CASE WHEN count(*) FILTER (WHERE (CAST(amount AS VARCHAR) IN ('nan', '-nan'))) > 0
         OR (count(*) FILTER (WHERE amount = 'inf'::DOUBLE) > 0 AND count(*) FILTER (WHERE amount = '-inf'::DOUBLE) > 0)
       THEN 'nan'::DOUBLE
       WHEN count(*) FILTER (WHERE amount = 'inf'::DOUBLE) > 0 THEN 'inf'::DOUBLE
       WHEN count(*) FILTER (WHERE amount = '-inf'::DOUBLE) > 0 THEN '-inf'::DOUBLE
       ELSE coalesce(CAST(sum(CASE WHEN (CAST(amount AS VARCHAR) NOT IN ('nan', '-nan', 'inf', '-inf')) THEN CAST(amount AS DECIMAL(38, 12)) END) AS DOUBLE), 0.0)
  END"""

CLIENT_DAILY_SUMMARY = f"""
SELECT client_id, CAST(to_timestamp(event_time_ms // 1000) AT TIME ZONE 'UTC' AS DATE) AS event_date,
  count(*) AS n, {_EXACT_SUM} AS amount_sum, ({_EXACT_SUM}) / count(*) AS amount_mean,
  min(event_time_ms) AS first_ms, max(event_time_ms) AS last_ms
FROM transactions GROUP BY 1, 2"""

CLIENT_MEAN_AMOUNT = f"""
WITH per_client AS (
  SELECT client_id, count(*) AS n, {_EXACT_SUM} AS amount_sum FROM transactions GROUP BY client_id
), everyone AS (
  SELECT client_id FROM transactions UNION SELECT client_id FROM blacklist_entries
)
SELECT e.client_id, coalesce(n, 0) AS n, coalesce(amount_sum, 0.0) AS amount_sum,
  CASE WHEN coalesce(n, 0) = 0 THEN 0.0 ELSE amount_sum / n END AS mean
FROM everyone e LEFT JOIN per_client p USING (client_id)"""

LATE_ARRIVALS = """
WITH seen AS (
  SELECT seq, client_id, event_time_ms,
    max(event_time_ms) OVER (PARTITION BY client_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
      AS max_seen_ms
  FROM transactions
)
SELECT seq, client_id, event_time_ms, max_seen_ms, max_seen_ms - event_time_ms AS lateness_ms
FROM seen WHERE event_time_ms < max_seen_ms"""

BURSTS_5S_GAP = f"""
WITH ordered AS (
  SELECT *, lag(event_time_ms) OVER (PARTITION BY client_id ORDER BY event_time_ms, seq) AS prev_ms
  FROM transactions
), marked AS (
  SELECT *, sum(CASE WHEN prev_ms IS NULL OR event_time_ms - prev_ms > 5000 THEN 1 ELSE 0 END)
    OVER (PARTITION BY client_id ORDER BY event_time_ms, seq) AS burst
  FROM ordered
)
SELECT client_id, min(event_time_ms) AS start_ms, max(event_time_ms) AS end_ms, count(*) AS n_rows,
  coalesce(CAST(sum(CASE WHEN (CAST(amount AS VARCHAR) NOT IN ('nan', '-nan', 'inf', '-inf')) THEN CAST(amount AS DECIMAL(38, 12)) END) AS DOUBLE), 0.0)
    AS amount_sum
FROM marked GROUP BY client_id, burst"""

RECORD_ARRIVAL_POSITIONS = """
SELECT "partition", "offset", row_number() OVER (ORDER BY "timestamp", "partition", "offset") AS arrival_pos
FROM tx_records"""

PARTITION_LOAD = """
WITH per_key AS (SELECT "partition", key, count(*) AS n FROM tx_records GROUP BY ALL)
SELECT "partition", sum(n) AS n_records, coalesce(sum(n) FILTER (WHERE key IS NULL), 0) AS n_null_keys,
  count(key) AS n_keys,
  arg_min(key, (-n, key)) FILTER (WHERE key IS NOT NULL) AS top_key,
  max(n) FILTER (WHERE key IS NOT NULL) AS top_key_records
FROM per_key GROUP BY "partition" """

RECORD_REDELIVERY_GROUPS = """
SELECT arg_min("partition", ("timestamp", "partition", "offset")) AS first_partition,
  arg_min("offset", ("timestamp", "partition", "offset")) AS first_offset, count(*) AS copies,
  epoch_ms(max("timestamp")) - epoch_ms(min("timestamp")) AS span_ms
FROM tx_records WHERE value IS NOT NULL GROUP BY value HAVING count(*) >= 2"""

EFFECTIVE_SETTINGS = r"""
WITH entries AS (
  SELECT CAST(line_no AS INTEGER) AS line_no,
    regexp_extract(line, '^[ \t\f]*([^=: \t\f]*)[ \t\f]*[=:]?[ \t\f]*(.*)$', 1) AS key,
    regexp_extract(line, '^[ \t\f]*([^=: \t\f]*)[ \t\f]*[=:]?[ \t\f]*(.*)$', 2) AS value
  FROM job_config
  WHERE NOT regexp_matches(line, '^[ \t\f]*$') AND NOT regexp_matches(line, '^[ \t\f]*[#!]')
)
SELECT key, arg_max(value, line_no) AS value, max(line_no) AS line_no FROM entries GROUP BY key"""

SOURCE_TOPIC_RECORDS = f"""
WITH settings AS ({EFFECTIVE_SETTINGS})
SELECT "partition", "offset", "timestamp", key, value FROM tx_records
WHERE topic = (SELECT value FROM settings WHERE key = 'source.topic')"""


def _flag_counts(window_s: int) -> str:
    factors = "VALUES (2.0), (3.0), (5.0), (10.0)"
    return "(" + _scored_cte(window_s * 1000) + f""",
grid(factor) AS ({factors})
SELECT CAST({window_s} AS INTEGER) AS window_s, CAST(g.factor AS DOUBLE) AS factor,
  (SELECT count(*) FROM final) AS n_scored,
  count(*) FILTER (WHERE {_rule("f.amount", "f.client_avg", "g.factor")}) AS n_flagged
FROM grid g, final f GROUP BY g.factor)"""


FLAG_COUNTS_BY_WINDOW_AND_FACTOR = "\nUNION ALL\n".join(_flag_counts(w) for w in (5, 60, 3600, 86400))

SMALLEST_FACTOR_WITH_AT_MOST_ONE_PERCENT_FLAGGED = _scored_cte(5000) + f""",
with_history AS (SELECT * FROM final WHERE hist_n > 0),
candidates(factor) AS (SELECT 1.0 + 0.5 * i FROM range(39) t(i)),
shares AS (
  SELECT c.factor, count(*) FILTER (WHERE {_rule("w.amount", "w.client_avg", "c.factor")})
    / (SELECT count(*) FROM with_history) AS flagged_share
  FROM candidates c, with_history w GROUP BY c.factor
)
SELECT (SELECT min(factor) FROM shares WHERE flagged_share <= 0.01) AS factor,
  (SELECT flagged_share FROM shares WHERE factor = (SELECT min(factor) FROM shares WHERE flagged_share <= 0.01))
    AS flagged_share,
  (SELECT count(*) FROM with_history) AS n_with_history"""
