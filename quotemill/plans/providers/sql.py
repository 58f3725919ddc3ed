"""DuckDB SQL equivalents of the provider jobs."""

from quotemill.plans.sql import (
    percent_change,
    finite_or_null,
    json_object_or_null,
    json_number,
    format_timestamp,
    text,
    to_utc,
)

_BARS_CTE = f"""
bars AS (
    SELECT *, lag({finite_or_null("close_price")}) OVER answer AS previous_close,
           lead(bar_date) OVER answer IS NULL AS is_latest
    FROM (SELECT DISTINCT * FROM bar_history)
    WINDOW answer AS (PARTITION BY cycle_id, symbol ORDER BY bar_date)
)"""

_BAR_QUOTE_COLUMNS = f"""
    bar_date, {finite_or_null("close_price")} AS price, volume::DOUBLE AS volume,
    {finite_or_null("high_price")} AS high_price, previous_close,
    {percent_change("price", "previous_close")} AS percentage_change, {format_timestamp("fetched_at")} AS time_now"""

PRIMARY_CTE = f"""{_BARS_CTE},
primary_quotes AS (SELECT cycle_id, symbol, {_BAR_QUOTE_COLUMNS} FROM bars WHERE is_latest)"""

FALLBACK_CTE = f"""
fallback_answers AS (
    SELECT DISTINCT *, {json_object_or_null("body")} AS doc,
           len(json_keys(doc, '/Global Quote')) > 0 AS has_data
    FROM fallback_responses
),
fallback_quotes AS (
    SELECT cycle_id, symbol AS requested_symbol, {text("doc", "Global Quote/01. symbol")} AS symbol,
           {json_number("doc", "Global Quote/05. price")} AS price,
           {json_number("doc", "Global Quote/06. volume")} AS volume,
           {json_number("doc", "Global Quote/03. high")} AS high_price,
           {json_number("doc", "Global Quote/08. previous close")} AS previous_close,
           {percent_change("price", "previous_close")} AS percentage_change,
           {format_timestamp("fetched_at")} AS time_now
    FROM fallback_answers WHERE http_status < 400 AND has_data
)"""

_COIN_RESPONSES_CTE = f"""
coin_answers AS (
    SELECT DISTINCT *, {json_object_or_null("body")} AS doc, len(json_keys(doc)) > 0 AS has_data
    FROM coin_responses
)"""

RESPONSES_CTE = f"""{FALLBACK_CTE}, {_COIN_RESPONSES_CTE},
answers AS (
    SELECT 'fallback' AS provider, * FROM fallback_answers
    UNION ALL BY NAME SELECT 'coin' AS provider, * FROM coin_answers
)"""


def _coin_metric(suffix: str) -> str:
    raw_value = (
        f"json_extract_string(doc, '/' || symbol || '/' || currency || '{suffix}')"
    )
    return finite_or_null(f"try_cast({raw_value} AS DOUBLE)")


POLLED_CTE = f"""{PRIMARY_CTE}, {FALLBACK_CTE}, {_COIN_RESPONSES_CTE},
cycles AS (
    SELECT *, (SELECT min(list_position) FROM primary_errors e
               WHERE e.cycle_id = c.cycle_id) AS error_position
    FROM poll_cycles c
),
asked AS (SELECT * FROM cycles JOIN watchlists USING (watchlist_id)),
kept AS (
    SELECT * FROM asked JOIN primary_quotes USING (cycle_id, symbol)
    WHERE asset_class = 'stock' AND (error_position IS NULL OR list_position < error_position)
),
failed AS (
    SELECT * FROM cycles
    WHERE error_position IS NOT NULL OR cycle_id NOT IN (SELECT cycle_id FROM kept)
),
stock_quotes AS (
    SELECT cycle_id, 'primary' AS source, list_position, symbol, price, volume, high_price,
           percentage_change, time_now
    FROM kept
    UNION ALL
    SELECT a.cycle_id, 'fallback', list_position, f.symbol, price, volume, high_price,
           percentage_change, time_now
    FROM asked a JOIN fallback_quotes f ON f.cycle_id = a.cycle_id AND requested_symbol = a.symbol
    WHERE asset_class = 'stock' AND a.cycle_id IN (SELECT cycle_id FROM failed)
),
coin_quotes AS (
    SELECT cycle_id, list_position, symbol AS coin, currency, {_coin_metric("")} AS price,
           {_coin_metric("_market_cap")} AS market_cap, {_coin_metric("_24h_change")} AS change_24h,
           NULL::DOUBLE AS volume, {format_timestamp("fetched_at")} AS time_now
    FROM asked JOIN coin_answers USING (cycle_id)
    WHERE asset_class = 'crypto' AND http_status < 400 AND list_contains(json_keys(doc), symbol)
),
returned AS (
    SELECT * FROM asked SEMI JOIN bar_history USING (cycle_id, symbol) WHERE asset_class = 'stock'
    UNION ALL
    SELECT * FROM asked SEMI JOIN coin_quotes USING (cycle_id, list_position)
    WHERE asset_class = 'crypto'
)"""

STOCK_QUOTES_WITH_FAILOVER = f"WITH {POLLED_CTE} SELECT * FROM stock_quotes"

COIN_QUOTES = f"WITH {POLLED_CTE} SELECT * FROM coin_quotes"

COIN_QUOTES_IN_USD = f"""
WITH {POLLED_CTE},
hourly AS (
    SELECT coin, currency, time_now[:13] AS hour, median(price) AS price
    FROM coin_quotes WHERE price > 0 GROUP BY ALL
),
rates AS (
    SELECT other.currency, hour[:10] AS day, median(dollar.price / other.price) AS rate
    FROM hourly dollar JOIN hourly other USING (coin, hour)
    WHERE dollar.currency = 'usd' GROUP BY ALL
)
SELECT cycle_id, list_position, coin, q.currency, price, time_now,
       if(q.currency = 'usd', 1, rate) AS usd_rate, price * usd_rate AS price_usd,
       market_cap * usd_rate AS market_cap_usd
FROM coin_quotes q LEFT JOIN rates ON q.currency = rates.currency AND time_now[:10] = day
"""

CYCLES_NEEDING_FALLBACK = f"""
WITH {POLLED_CTE}
SELECT cycle_id, watchlist_id, if(error_position IS NULL, 'empty', 'error') AS reason,
       error_position,
       (SELECT count(*) FROM kept WHERE kept.cycle_id = failed.cycle_id) AS primary_quotes,
       (SELECT count(*) FROM watchlists w
        WHERE w.watchlist_id = failed.watchlist_id AND asset_class = 'stock') AS requests
FROM failed
"""

RETURNED_ENTRIES = f"""
WITH {POLLED_CTE} SELECT cycle_id, watchlist_id, asset_class, list_position, symbol FROM returned
"""

ENTRY_COVERAGE = f"""
WITH {POLLED_CTE}
SELECT watchlist_id, asset_class, list_position, symbol,
       (SELECT count(*) FROM poll_cycles c WHERE c.watchlist_id = w.watchlist_id) AS cycles,
       count(cycle_id) AS answered, {to_utc("max(started_at)")} AS last_answered_at
FROM watchlists w LEFT JOIN returned USING (watchlist_id, asset_class, list_position, symbol)
GROUP BY w.watchlist_id, w.asset_class, w.list_position, w.symbol
"""

FALLBACK_QUOTES = f"WITH {FALLBACK_CTE} SELECT * FROM fallback_quotes"

USABLE_RESPONSES = f"""
WITH {RESPONSES_CTE}
SELECT provider, cycle_id, symbol, {to_utc("fetched_at")} AS fetched_at
FROM answers WHERE http_status < 400 AND has_data
"""

PRIMARY_QUOTES = f"WITH {PRIMARY_CTE} SELECT * FROM primary_quotes"

LATEST_BARS = f"""
WITH {_BARS_CTE}
SELECT cycle_id, symbol, bar_date, close_price, high_price, volume,
       {to_utc("fetched_at")} AS fetched_at
FROM bars WHERE is_latest
"""

FETCH_TIMESTAMPS = f"""
WITH {_BARS_CTE}
SELECT cycle_id, symbol, {to_utc("fetched_at")} AS fetched_at, {format_timestamp("fetched_at")} AS time_now
FROM bars WHERE is_latest
"""

PREVIOUS_CLOSES = f"""
WITH {_BARS_CTE}
SELECT cycle_id, symbol, bar_date, {finite_or_null("close_price")} AS close_price, previous_close,
       {percent_change(finite_or_null("close_price"), "previous_close")} AS percentage_change, is_latest
FROM bars
"""

CHANGES_BY_PROVIDER = f"""
WITH {PRIMARY_CTE}, {FALLBACK_CTE}
SELECT cycle_id, 'primary' AS source, symbol, price, previous_close, percentage_change
FROM primary_quotes
UNION ALL
SELECT cycle_id, 'fallback', requested_symbol, price, previous_close, percentage_change
FROM fallback_quotes
"""

LATEST_STOCK_QUOTES = f"""
WITH newest AS (
    SELECT * FROM bar_history
    WHERE symbol IN (SELECT symbol FROM watchlists WHERE asset_class = 'stock')
    QUALIFY row_number() OVER (
        PARTITION BY symbol, bar_date ORDER BY fetched_at DESC, cycle_id DESC) = 1
),
last_days AS (
    SELECT *, lag({finite_or_null("close_price")}) OVER by_day AS previous_close FROM newest
    WINDOW by_day AS (PARTITION BY symbol ORDER BY bar_date)
    QUALIFY lead(bar_date) OVER by_day IS NULL
)
SELECT symbol, {_BAR_QUOTE_COLUMNS} FROM last_days
"""

DAILY_BARS = f"""
SELECT symbol, bar_date, close_price, {finite_or_null("high_price")} AS high_price, volume,
       {to_utc("fetched_at")} AS fetched_at, cycle_id,
       {to_utc("min(fetched_at) OVER versions")} AS first_fetched_at,
       count(DISTINCT close_price) OVER versions > 1 AS changed
FROM bar_history WHERE isfinite(close_price)
WINDOW versions AS (PARTITION BY symbol, bar_date)
QUALIFY row_number() OVER (versions ORDER BY bar_history.fetched_at DESC, cycle_id DESC) = 1
"""
