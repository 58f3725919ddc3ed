"""DuckDB reference queries for the message jobs. Raw JSON is omitted as its formatting may vary."""

from quotemill.plans.providers.sql import POLLED_CTE
from quotemill.plans.sql import MESSAGES_CTE, finite_or_null, format_timestamp, text

PUBLISHED_CYCLES = f"""
WITH {POLLED_CTE}
SELECT cycle_id, 'financial_data' AS topic, nullif(symbol, '') AS msg_key, symbol, price, volume,
       high_price, percentage_change, NULL::DOUBLE AS market_cap, NULL::DOUBLE AS change_24h,
       time_now
FROM stock_quotes
UNION ALL
SELECT cycle_id, 'crypto_data', nullif(coin, ''), coin, price, NULL, NULL, NULL, market_cap,
       change_24h, time_now
FROM coin_quotes
"""

REPUBLISHED_ARCHIVE = f"""
SELECT seq, feed || '_data' AS topic, nullif(instrument, '') AS msg_key, instrument AS symbol,
       {finite_or_null("price")} AS price, {format_timestamp("event_time")} AS time_now
FROM quote_archive WHERE feed IN ('financial', 'crypto')
"""

DECODED_MESSAGES = f"""
WITH {MESSAGES_CTE}
SELECT topic, partition_no, msg_offset, instrument, price, volume, high_price, percentage_change,
       market_cap, change_24h, time_now, event_time, is_corrupt
FROM messages WHERE feed IS NOT NULL
"""


def _parse_float32(field: str) -> str:
    content = text("doc", field)
    is_number = f"json_type(doc, '/{field}') IN ('DOUBLE', 'BIGINT', 'UBIGINT')"
    is_non_finite = f"{content} IN ('NaN', 'Infinity', '-Infinity')"
    return f"CASE WHEN {is_number} OR {is_non_finite} THEN try_cast({content} AS FLOAT) END"


FLOAT32_MESSAGES = f"""
WITH {MESSAGES_CTE}
SELECT topic, partition_no, msg_offset,
       CASE WHEN feed = 'financial' THEN {text("doc", "symbol")} END AS symbol,
       CASE WHEN feed = 'crypto' THEN {text("doc", "coin")} END AS coin,
       {_parse_float32("price")} AS price, {_parse_float32("volume")} AS volume,
       CASE WHEN feed = 'financial' THEN {_parse_float32("high_price")} END AS high_price,
       CASE WHEN feed = 'financial' THEN {_parse_float32("percentage_change")} END AS percentage_change,
       CASE WHEN feed = 'crypto' THEN {_parse_float32("market_cap")} END AS market_cap,
       CASE WHEN feed = 'crypto' THEN {_parse_float32("24h_change")} END AS change_24h,
       time_now
FROM messages WHERE feed IS NOT NULL
"""

QUARANTINED_MESSAGES = f"""
WITH {MESSAGES_CTE}
SELECT topic, partition_no, msg_offset,
       CASE WHEN feed IS NULL THEN 'unknown_topic'
            WHEN is_corrupt THEN 'corrupt'
            WHEN instrument IS NULL THEN 'no_instrument'
            WHEN event_time IS NULL THEN 'bad_time'
            WHEN price IS NULL OR price <= 0 THEN 'bad_price' END AS reason,
       octet_length(msg_value) AS value_bytes
FROM messages WHERE reason IS NOT NULL
"""
