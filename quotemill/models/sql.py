"""DuckDB reference queries for model inputs and labels. Predictions have no SQL equivalent."""

from quotemill.plans.market.sql import MOVES_CTE
from quotemill.plans.sql import QUOTES_CTE, RETURNS_CTE, percent_change, to_utc

DAILY_RETURNS = (
    f"WITH {RETURNS_CTE} SELECT feed, instrument, quote_date, gain FROM returns"
)

HELD_OUT_NEXT_MOVES = f"""
WITH {QUOTES_CTE},
followed AS (
    SELECT *, lead(price) OVER (PARTITION BY feed, instrument ORDER BY place) AS next_price
    FROM quotes
)
SELECT seq, feed, instrument, next_price > price AS went_up
FROM followed WHERE next_price <> price AND quote_date >= '2024-02-26'
"""

HELD_OUT_CYCLES = f"""
SELECT cycle_id, watchlist_id, cycle_id IN (SELECT cycle_id FROM primary_errors) AS failed
FROM poll_cycles WHERE {to_utc("started_at")} >= '2024-03-09'
"""

HELD_OUT_TYPICAL_MOVES = f"""
WITH {MOVES_CTE}
SELECT feed, instrument, quote_date, median(abs(step)) AS actual
FROM moves WHERE quote_date >= '2024-02-26' GROUP BY ALL HAVING count(*) >= 3
"""

MOVE_PROFILES = f"""
WITH {QUOTES_CTE}
SELECT feed, instrument, avg(least(5, abs({percent_change("price", "previous_price")}))) AS mean_move,
       avg((price = previous_price)::INT) AS still_share
FROM quotes WHERE previous_price IS NOT NULL GROUP BY ALL HAVING count(*) >= 20
"""
