"""DuckDB reference queries for the final contents of the streaming output tables."""

from quotemill.plans.providers.sql import POLLED_CTE
from quotemill.plans.serving.sql import CHART_POINTS
from quotemill.plans.sql import (
    CLOSES_CTE,
    MESSAGES_CTE,
    QUOTES_CTE,
    STORED_CTE,
    percent_change,
    seconds_between,
    to_utc,
)

_SECOND_RUN = "TIMESTAMP '2024-03-05'"

RAW_FEED_MESSAGES = f"""
WITH {MESSAGES_CTE}
SELECT topic, partition_no, msg_offset, hex(msg_key) AS msg_key, hex(msg_value) AS msg_value,
       logged_at
FROM raw_messages WHERE feed IS NOT NULL
"""

FINANCIAL_ARCHIVE = f"""
WITH {MESSAGES_CTE}
SELECT partition_no, msg_offset, instrument AS symbol, price, volume, high_price, percentage_change,
       time_now, event_time, is_corrupt
FROM messages WHERE feed = 'financial'
"""

ARCHIVE_BY_RUN = f"""
WITH {MESSAGES_CTE}
SELECT topic, partition_no, msg_offset, if(logged_at < {_SECOND_RUN}, 1, 2) AS run_no,
       instrument, price, time_now
FROM messages WHERE feed IS NOT NULL
"""

APPENDED_HISTORY = f"""
WITH {MESSAGES_CTE}
SELECT feed, partition_no, msg_offset, if(logged_at < {_SECOND_RUN}, 1, 2) AS run_no, instrument,
       price, volume, high_price, percentage_change, market_cap, change_24h, event_time
FROM messages WHERE feed IS NOT NULL
"""

CHART_POINTS_BY_RUN = f"""
WITH runs AS (
    SELECT seq, if({to_utc("received_at")} < {_SECOND_RUN}, 1, 2) AS run_no FROM push_requests
)
SELECT feed, row_number() OVER (PARTITION BY feed ORDER BY run_no, seq) AS point_no, run_no, seq,
       time_now, instrument, price, price_label
FROM ({CHART_POINTS}) JOIN runs USING (seq)
"""

CRYPTO_ARCHIVE = f"""
WITH {MESSAGES_CTE}
SELECT partition_no, msg_offset, instrument AS coin, price, market_cap, change_24h, volume,
       time_now, event_time, is_corrupt
FROM messages WHERE feed = 'crypto'
"""

DRY_RUN_RECEIPTS = f"""
WITH {MESSAGES_CTE}
SELECT feed, partition_no, msg_offset, instrument, price, volume, time_now,
       CASE WHEN instrument IS NOT NULL THEN if(price IS NULL, 500, 200) END AS http_status,
       instrument IS NOT NULL AND price IS NOT NULL AS delivered
FROM messages WHERE feed IS NOT NULL
"""

RETRY_RECEIPTS = f"""
SELECT * REPLACE (200 AS http_status, true AS delivered)
FROM ({DRY_RUN_RECEIPTS}) first_attempts WHERE NOT first_attempts.delivered
"""

SINK_TOTALS = f"""
WITH {MESSAGES_CTE}
SELECT feed, unnest(['archive', 'push']) AS sink, count(msg_offset) AS records,
       count(DISTINCT instrument) AS instruments, count(price) AS priced, min(price) AS min_price,
       max(price) AS max_price
FROM (SELECT unnest(['financial', 'crypto']) AS feed) LEFT JOIN messages USING (feed) GROUP BY feed
"""

INSTRUMENT_REPORT = f"""
WITH {POLLED_CTE},
records AS (
    SELECT 'financial' AS feed, symbol AS instrument, price, time_now FROM stock_quotes
    UNION ALL SELECT 'crypto', coin, price, time_now FROM coin_quotes
)
SELECT feed, instrument, count(*) AS points, count(price) AS priced, min(time_now) AS first_time,
       max(time_now) AS last_time, min(price) AS min_price, max(price) AS max_price
FROM records WHERE instrument IS NOT NULL GROUP BY ALL
"""

TOPIC_TOTALS = f"""
WITH {MESSAGES_CTE}
SELECT topic, count(*) AS records FROM raw_messages WHERE feed IS NOT NULL GROUP BY topic
"""

HEALTH_WINDOWS = f"""
WITH {MESSAGES_CTE},
windowed AS (
    SELECT *, time_bucket(INTERVAL 5 MINUTE, logged_at) - to_minutes(unnest([0, 5, 10]))
              AS window_start
    FROM raw_messages
)
SELECT topic, window_start, count(*) AS messages, count(*) FILTER (msg_key IS NULL) AS keyless,
       count(*) FILTER (doc IS NULL) AS corrupt, corrupt / count(*) AS corrupt_share,
       coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS value_bytes
FROM windowed GROUP BY topic, window_start
"""

FIVE_MINUTE_CANDLES = f"""
WITH {MESSAGES_CTE}
SELECT feed, instrument, time_bucket(INTERVAL 5 MINUTE, event_time) AS bucket_start,
       first(price ORDER BY event_time, partition_no, msg_offset) AS open_price,
       max(price) AS high_price, min(price) AS low_price,
       last(price ORDER BY event_time, partition_no, msg_offset) AS close_price, count(*) AS quotes
FROM live_quotes GROUP BY ALL
"""

DISTINCT_QUOTES = f"""
WITH {MESSAGES_CTE} SELECT DISTINCT feed, instrument, event_time, price FROM live_quotes
"""

ACTIVITY_SESSIONS = f"""
WITH {MESSAGES_CTE},
paused AS (
    SELECT *, lag(event_time) OVER (PARTITION BY feed, instrument ORDER BY event_time) AS before
    FROM live_quotes
),
numbered AS (
    SELECT *, count(*) FILTER ({seconds_between("before", "event_time")} > 600)
              OVER (PARTITION BY feed, instrument ORDER BY event_time) AS session_no
    FROM paused
)
SELECT feed, instrument, min(event_time) AS first_time, max(event_time) AS last_time,
       count(*) AS quotes
FROM numbered GROUP BY feed, instrument, session_no
"""

LATEST_QUOTES = f"""
WITH {MESSAGES_CTE}, {QUOTES_CTE},
contenders AS (
    SELECT feed, instrument, price, event_time, false AS live, 0 AS partition_no, seq AS arrival
    FROM quotes
    UNION ALL
    SELECT feed, instrument, price, event_time, true, partition_no, msg_offset FROM live_quotes
)
SELECT feed, instrument, price, event_time,
       CASE WHEN NOT live THEN 'kept' WHEN bool_and(live) OVER series THEN 'inserted'
            ELSE 'updated' END AS state
FROM contenders WINDOW series AS (PARTITION BY feed, instrument)
QUALIFY row_number() OVER (
    series ORDER BY event_time DESC, live DESC, partition_no DESC, arrival DESC) = 1
"""

PRICE_JUMPS = f"""
WITH {MESSAGES_CTE},
chained AS (
    SELECT feed, partition_no, msg_offset, instrument, event_time, price,
           lag(price) OVER (PARTITION BY feed, partition_no, instrument ORDER BY msg_offset)
           AS previous_price
    FROM live_quotes
)
SELECT *, {percent_change("price", "previous_price")} AS percentage_change
FROM chained WHERE abs(percentage_change) >= 2
"""

BREAKOUTS = f"""
WITH {MESSAGES_CTE}, {CLOSES_CTE},
ranges AS (
    SELECT feed, instrument, min(close_price) AS range_low, max(close_price) AS range_high
    FROM closes GROUP BY ALL
)
SELECT feed, partition_no, msg_offset, instrument, event_time, price, range_low, range_high,
       if(price > range_high, 'up', 'down') AS direction
FROM live_quotes JOIN ranges USING (feed, instrument)
WHERE price NOT BETWEEN range_low AND range_high
"""

DELIVERY_MATCHES = f"""
WITH {MESSAGES_CTE}, {STORED_CTE}
SELECT q.feed, partition_no, msg_offset, q.instrument, min(s.received_at) AS received_at,
       {seconds_between("logged_at", "min(s.received_at)")} AS delay_seconds
FROM live_quotes q LEFT JOIN stored_records s
  ON s.feed = q.feed AND s.instrument = q.instrument AND s.time_now = q.time_now
 AND s.received_at BETWEEN logged_at AND logged_at + INTERVAL 600 SECOND
GROUP BY q.feed, partition_no, msg_offset, q.instrument, logged_at
"""
