"""DuckDB reference queries for the serving jobs. JSON text is omitted as its formatting is unspecified."""

from quotemill.plans.sql import MESSAGES_CTE, STORED_CTE, parse_timestamp

# printf rounds half to even. Exact ties occur only at odd multiples of 1/8, so add 0.001 to round them up.
_PRICE_LABEL_EXPR = """
    if(price < 0, '$-', '$') || printf('%.2f', abs(price) + if(abs(price) * 8 % 2 = 1, 0.001, 0))"""

SERVED_RECORDS = f"""
WITH {MESSAGES_CTE}
SELECT feed, partition_no, msg_offset, instrument, price, volume, time_now
FROM messages WHERE feed IS NOT NULL
"""

REQUEST_OUTCOMES = f"""
WITH {STORED_CTE}
SELECT seq, if(complete, 200, 400) AS http_status,
       CASE WHEN feed IS NOT NULL THEN 'stored' WHEN complete THEN 'ignored'
            ELSE 'rejected' END AS outcome,
       feed
FROM requests
"""

STORED_RECORDS = f"""
WITH {STORED_CTE} SELECT seq, feed, instrument, price, volume, time_now FROM stored_records
"""

PRICE_LABELS = f"WITH {STORED_CTE} SELECT seq, feed, price, {_PRICE_LABEL_EXPR} AS price_label FROM stored_records"

CHART_POINTS = f"""
WITH {STORED_CTE}
SELECT feed, row_number() OVER (PARTITION BY feed ORDER BY seq) AS point_no, seq, time_now,
       instrument, price, {_PRICE_LABEL_EXPR} AS price_label
FROM stored_records
"""

DEDUPLICATED_RECORDS = f"""
WITH {STORED_CTE}
SELECT min(seq) AS seq, feed, instrument, time_now, price, volume, count(*) AS copies,
       min(received_at) AS first_received, max(received_at) AS last_received
FROM stored_records GROUP BY ALL
"""

RECOVERED_COIN_NAMES = f"""
WITH {STORED_CTE}, {MESSAGES_CTE}
SELECT seq, count(DISTINCT m.instrument) AS candidates,
       CASE WHEN candidates = 1 THEN min(m.instrument) END AS coin
FROM stored_records s LEFT JOIN messages m
  ON m.feed = s.feed AND m.time_now = s.time_now AND m.price::FLOAT = s.price::FLOAT
WHERE s.feed = 'crypto' AND data_type = 'OBJECT' AND s.instrument IS NULL
GROUP BY seq
"""

RECONCILED_DAYS = f"""
WITH {STORED_CTE}, {MESSAGES_CTE},
sides AS (
    SELECT feed, instrument, time_now, 1 AS p, 0 AS s FROM messages WHERE feed IS NOT NULL
    UNION ALL SELECT feed, instrument, time_now, 0, 1 FROM stored_records
),
counted AS (
    SELECT feed, instrument, {parse_timestamp("time_now")} AS event_time, sum(p) AS p, sum(s) AS s
    FROM sides GROUP BY ALL
)
SELECT feed, instrument, event_time::DATE AS quote_date, sum(p)::BIGINT AS published,
       sum(s)::BIGINT AS "stored", sum(greatest(p - s, 0))::BIGINT AS missing,
       sum(greatest(s - p, 0))::BIGINT AS surplus
FROM counted WHERE instrument IS NOT NULL AND event_time IS NOT NULL GROUP BY ALL
"""
