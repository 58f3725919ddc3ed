"""DuckDB SQL equivalents of the archive jobs."""

from quotemill.plans.sql import DATED_CTE, MESSAGES_CTE, QUOTES_CTE, to_utc

BACKFILLED_QUOTES = f"""
WITH {DATED_CTE}, {MESSAGES_CTE}
SELECT feed, instrument, event_time, price, volume, market_cap, count(*) OVER same AS copies
FROM live_quotes ANTI JOIN dated USING (feed, instrument, event_time, price)
WINDOW same AS (PARTITION BY feed, instrument, event_time, price)
QUALIFY row_number() OVER (same ORDER BY logged_at, partition_no, msg_offset) = 1
"""

COMPACTED_PARTITIONS = f"""
WITH kept AS (SELECT * EXCLUDE (seq), min(seq) AS seq, count(*) AS copies FROM quote_archive
              GROUP BY ALL)
SELECT feed, coalesce(strftime({to_utc("event_time")}, '%Y-%m-%d'), 'undated') AS archive_day,
       sum(copies)::BIGINT AS rows_before, count(*) AS rows_after, min(seq) AS min_seq,
       max(seq) AS max_seq
FROM kept GROUP BY ALL
"""

EXPIRED_DAY_SUMMARIES = f"""
WITH {DATED_CTE},
expired AS (
    SELECT *, isfinite(price) AND price > 0 AS sound FROM dated WHERE quote_date < '2024-02-19'
)
SELECT feed, instrument, quote_date, count(*) AS removed, min(price) FILTER (sound) AS low_price,
       max(price) FILTER (sound) AS high_price,
       last(price ORDER BY event_time, seq) FILTER (sound) AS close_price
FROM expired GROUP BY ALL
"""

PRICE_VERSIONS = f"""
WITH {QUOTES_CTE},
numbered AS (
    SELECT *, sum((price IS DISTINCT FROM previous_price)::INT)
              OVER (PARTITION BY feed, instrument ORDER BY place)::BIGINT AS version_no
    FROM quotes
)
SELECT feed, instrument, version_no, price, min(event_time) AS valid_from,
       lead(min(event_time)) OVER (PARTITION BY feed, instrument ORDER BY version_no) AS valid_to,
       max(event_time) AS last_seen, count(*) AS quotes
FROM numbered GROUP BY feed, instrument, version_no, price
"""
