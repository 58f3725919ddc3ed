"""DuckDB reference queries for the data quality audits, including exact baselines for approximate metrics."""

from quotemill.plans.providers.sql import RESPONSES_CTE, FALLBACK_CTE, PRIMARY_CTE
from quotemill.plans.sql import (
    DATED_CTE,
    MESSAGES_CTE,
    QUOTES_CTE,
    percent_change,
    finite_or_null,
    seconds_between,
    to_utc,
)

HOURLY_PROVIDER_HEALTH = f"""
WITH {RESPONSES_CTE}
SELECT provider, date_trunc('hour', {to_utc("fetched_at")}) AS hour_start, count(*) AS requests,
       count(*) FILTER (http_status IS NULL) AS no_answer,
       count(*) FILTER (http_status >= 400) AS http_errors,
       count(*) FILTER (http_status < 400 AND doc IS NULL) AS unreadable,
       count(*) FILTER (http_status < 400 AND doc IS NOT NULL AND has_data IS NOT TRUE) AS no_data,
       count(*) FILTER (http_status < 400 AND has_data) AS usable
FROM answers GROUP BY ALL
"""

OUTAGES = f"""
WITH cycles AS (
    SELECT watchlist_id, cycle_id, {to_utc("started_at")} AS began,
           cycle_id IN (SELECT cycle_id FROM primary_errors) AS failed
    FROM poll_cycles
),
streaks AS (
    SELECT *, count(*) FILTER (NOT failed) OVER poller AS streak, lead(began) OVER poller AS next
    FROM cycles WINDOW poller AS (PARTITION BY watchlist_id ORDER BY began, cycle_id)
)
SELECT watchlist_id, first(cycle_id ORDER BY began, cycle_id) AS first_cycle_id,
       min(began) AS started_at, max(began) AS last_failed_at, count(*) AS cycles,
       last(next ORDER BY began, cycle_id) AS recovered_at
FROM streaks WHERE failed GROUP BY watchlist_id, streak
"""

PROVIDER_DIFFERENCES = f"""
WITH {PRIMARY_CTE}, {FALLBACK_CTE},
paired AS (
    SELECT p.symbol, p.price <> f.price AS differ, abs(f.price - p.price) / p.price * 100 AS gap
    FROM primary_quotes p JOIN fallback_quotes f
      ON f.cycle_id = p.cycle_id AND requested_symbol = p.symbol
    WHERE p.price > 0 AND f.price > 0
)
SELECT symbol, count(*) AS pairs, count(*) FILTER (differ) AS unequal,
       median(gap) AS median_diff_pct, max(gap) AS max_diff_pct
FROM paired GROUP BY symbol
"""

POLL_INTERVALS = f"""
WITH intervals AS (
    SELECT watchlist_id, {to_utc("started_at")}::DATE AS poll_date,
           lag(started_at) OVER (PARTITION BY watchlist_id, poll_date ORDER BY started_at)
           AS before,
           {seconds_between("before", "started_at")} AS length
    FROM poll_cycles
)
SELECT watchlist_id, poll_date, count(*) AS cycles, median(length) AS median_seconds,
       max(length) AS max_seconds, count(*) FILTER (length > 300) AS stalls,
       coalesce(sum(length) FILTER (length > 300), 0) AS stalled_seconds
FROM intervals GROUP BY ALL
"""

FLOAT32_LOSSES = f"""
WITH {MESSAGES_CTE},
fields AS (
    SELECT 'financial_data' AS topic,
           unnest(['price', 'volume', 'high_price', 'percentage_change']) AS field
    UNION ALL SELECT 'crypto_data', unnest(['price', 'market_cap', '24h_change', 'volume'])
),
sent AS (
    SELECT topic, field, json_type(doc, '/' || field) = 'VARCHAR' AS quoted,
           {finite_or_null("try_cast(json_extract_string(doc, '/' || field) AS DOUBLE)")} AS figure,
           CASE WHEN NOT quoted THEN abs(figure - figure::FLOAT::DOUBLE) END AS loss
    FROM fields LEFT JOIN raw_messages USING (topic)
)
SELECT topic, field, count(figure) AS usable, count(figure) FILTER (quoted) AS dropped,
       count(*) FILTER (loss > 0) AS rounded, max(loss) AS max_error
FROM sent GROUP BY ALL
"""

FIELD_TYPES = f"""
WITH {MESSAGES_CTE},
members AS (SELECT *, unnest(list_distinct(json_keys(doc))) AS member_name FROM raw_messages),
typed AS (SELECT *, lower(json_type(doc, '/' || member_name)) AS kind FROM members)
SELECT topic, member_name,
       CASE WHEN kind = 'varchar' THEN 'string'
            WHEN kind IN ('double', 'bigint', 'ubigint') THEN 'number' ELSE kind END AS json_type,
       count(*) AS messages, min(logged_at) AS first_seen, max(logged_at) AS last_seen,
       topic = 'financial_data' AND member_name IN
           ('symbol', 'price', 'volume', 'high_price', 'percentage_change', 'time_now')
       OR topic = 'crypto_data' AND member_name IN
           ('coin', 'price', 'market_cap', '24h_change', 'volume', 'time_now') AS in_schema
FROM typed GROUP BY ALL
"""

PARTITION_LOADS = """
WITH steps AS (
    SELECT *, msg_offset - lag(msg_offset)
              OVER (PARTITION BY topic, partition_no ORDER BY msg_offset) AS step
    FROM topic_messages
),
top_keys AS (
    SELECT topic, partition_no, decode(msg_key) AS top_key, count(*) AS uses
    FROM topic_messages WHERE msg_key IS NOT NULL GROUP BY topic, partition_no, msg_key
    QUALIFY row_number() OVER (PARTITION BY topic, partition_no ORDER BY uses DESC, msg_key) = 1
)
SELECT topic, partition_no, count(*) AS messages, min(msg_offset) AS first_offset,
       max(msg_offset) AS last_offset, coalesce(sum(step - 1), 0)::BIGINT AS missing_offsets,
       count(*) FILTER (step > 1) AS gaps,
       coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS value_bytes,
       count(DISTINCT msg_key) AS distinct_keys, top_key, coalesce(uses, 0) AS top_key_messages
FROM steps LEFT JOIN top_keys USING (topic, partition_no) GROUP BY ALL
"""

IDLE_PERIODS = f"""
WITH arrivals AS (SELECT topic, {to_utc("logged_at")} AS logged FROM topic_messages)
SELECT topic, logged AS silent_from,
       coalesce(lead(logged) OVER in_topic, max(logged) OVER ()) AS silent_until,
       {seconds_between("silent_from", "silent_until")} AS silent_seconds,
       lead(logged) OVER in_topic IS NULL AS ongoing
FROM arrivals WINDOW in_topic AS (PARTITION BY topic ORDER BY logged) QUALIFY silent_seconds > 300
"""

COLUMN_PROFILES = """
SELECT feed, field, count(*) AS total, count(*) FILTER (v IS NULL) AS missing,
       count(*) FILTER (NOT isfinite(v)) AS non_finite,
       count(*) FILTER (isfinite(v) AND v < 0) AS negative, count(*) FILTER (v = 0) AS zero,
       count(*) FILTER (isfinite(v) AND v > 0) AS positive,
       min(v) FILTER (isfinite(v)) AS min_value, max(v) FILTER (isfinite(v)) AS max_value
FROM quote_archive UNPIVOT INCLUDE NULLS (
    v FOR field IN (price, volume, high_price, percentage_change, market_cap, change_24h))
GROUP BY ALL
"""

LATE_ARRIVALS = f"""
WITH {DATED_CTE}
SELECT seq, feed, instrument, event_time,
       max(event_time) OVER (PARTITION BY feed, instrument ORDER BY seq) AS newest_before,
       {seconds_between("event_time", "newest_before")} AS late_seconds
FROM dated QUALIFY event_time < newest_before
"""

HISTORY_GAPS = f"""
WITH {QUOTES_CTE}
SELECT feed, instrument,
       lag(event_time) OVER (PARTITION BY feed, instrument ORDER BY event_time) AS gap_start,
       event_time AS gap_end, {seconds_between("gap_start", "gap_end")} AS gap_seconds,
       floor(gap_seconds / 150)::BIGINT - 1 AS missed_polls
FROM (SELECT DISTINCT feed, instrument, event_time FROM quotes) QUALIFY gap_seconds > 300
"""

PRICE_OUTLIERS = f"""
WITH {QUOTES_CTE}
SELECT seq, feed, instrument, event_time, price, median(price) OVER nearby AS local_median
FROM quotes
WINDOW nearby AS (
    PARTITION BY feed, instrument ORDER BY place ROWS BETWEEN 5 PRECEDING AND 5 FOLLOWING)
QUALIFY count(*) OVER nearby >= 5 AND (price > 1.25 * local_median OR price < 0.75 * local_median)
"""

CHECKED_COIN_CHANGES = f"""
WITH {QUOTES_CTE}, coins AS (SELECT * FROM quotes WHERE feed = 'crypto')
SELECT own.seq, own.instrument, own.change_24h, base.event_time AS base_time,
       base.price AS base_price, {percent_change("own.price", "base.price")} AS observed_change,
       abs(observed_change - own.change_24h) > 2 AS disagrees
FROM coins own LEFT JOIN coins base
  ON base.instrument = own.instrument AND base.event_time
     BETWEEN own.event_time - INTERVAL 25 HOUR AND own.event_time - INTERVAL 24 HOUR
WHERE isfinite(own.change_24h)
QUALIFY row_number() OVER (PARTITION BY own.seq ORDER BY base.place DESC) = 1
"""

EXACT_ACTIVE_INSTRUMENTS = f"""
WITH {DATED_CTE}, seen AS (SELECT feed, instrument, quote_date, count(*) AS n FROM dated GROUP BY ALL)
SELECT feed, quote_date, sum(n)::BIGINT AS quotes, count(*) AS instruments_1d,
       (SELECT count(DISTINCT instrument) FROM seen week WHERE week.feed = today.feed
        AND week.quote_date BETWEEN today.quote_date - 6 AND today.quote_date) AS instruments_7d
FROM seen today GROUP BY feed, quote_date
"""

SORTED_LATENCIES = f"""
WITH {MESSAGES_CTE}
SELECT topic, date_trunc('hour', logged_at) AS hour_start,
       list_sort(list({seconds_between("event_time", "logged_at")})) AS latencies
FROM messages WHERE event_time IS NOT NULL GROUP BY ALL
"""

EXACT_KEY_COUNTS = """
SELECT topic, decode(msg_key) AS msg_key, count(*) AS messages,
       (sum(count(*)) OVER (PARTITION BY topic))::BIGINT AS topic_total
FROM topic_messages WHERE msg_key IS NOT NULL GROUP BY topic, topic_messages.msg_key
"""
