"""DuckDB reference queries for the market jobs, including exact baselines for approximate results."""

from quotemill.plans.sql import (
    CLOSES_CTE,
    DATED_CTE,
    QUOTES_CTE,
    RETURNS_CTE,
    percent_change,
    finite_or_null,
)

_ARRAY_AGGREGATES = f"""
    count(*) AS points, list(event_time ORDER BY event_time, seq) AS times,
    list({finite_or_null("price")} ORDER BY event_time, seq) AS prices"""

_ENTRIES_CTE = """
entries AS (
    SELECT *, symbol AS instrument,
           CASE asset_class WHEN 'stock' THEN 'financial' WHEN 'crypto' THEN 'crypto' END AS feed
    FROM watchlists
),
members AS (SELECT DISTINCT watchlist_id, feed, instrument FROM entries)"""

DAILY_ARRAYS = f"WITH {DATED_CTE} SELECT feed, instrument, quote_date, {_ARRAY_AGGREGATES} FROM dated GROUP BY ALL"

PAGED_ARRAYS = f"""
WITH {DATED_CTE},
paged AS (
    SELECT *, (row_number() OVER (PARTITION BY feed, instrument, quote_date
                                  ORDER BY event_time, seq) + 499) // 500 AS page_no
    FROM dated
)
SELECT feed, instrument, quote_date, page_no, {_ARRAY_AGGREGATES} FROM paged GROUP BY ALL
"""

CANDLES = f"""
WITH {QUOTES_CTE}, widened AS (SELECT *, unnest([15, 60, 1440]) AS width_minutes FROM quotes)
SELECT feed, instrument, width_minutes,
       time_bucket(to_minutes(width_minutes), event_time) AS bucket_start,
       arg_min(price, place) AS open_price, max(price) AS high_price, min(price) AS low_price,
       arg_max(price, place) AS close_price, count(*) AS quotes
FROM widened GROUP BY ALL
"""

RESAMPLED_PRICES = f"""
WITH {QUOTES_CTE},
reach AS (
    SELECT *, time_bucket(INTERVAL 150 SECOND, event_time) + to_seconds(150 * unnest(range(8)))
              AS grid_time
    FROM quotes
)
SELECT feed, instrument, grid_time, arg_max(price, place) AS price, max(event_time) AS quote_time
FROM reach WHERE grid_time BETWEEN event_time AND event_time + INTERVAL 900 SECOND GROUP BY ALL
"""

DOWNSAMPLED_QUOTES = f"""
WITH {QUOTES_CTE},
timed AS (SELECT *, epoch_us(event_time)::HUGEINT AS t FROM quotes),
bucketed AS (
    SELECT *, least(99, coalesce(100 * (t - min(t) OVER series)
                  // nullif(max(t) OVER series - min(t) OVER series, 0), 0))::INT AS bucket_no
    FROM timed WINDOW series AS (PARTITION BY feed, instrument)
)
SELECT seq, feed, instrument, bucket_no, event_time, price FROM bucketed
WINDOW bucket AS (PARTITION BY feed, instrument, bucket_no)
QUALIFY 1 IN (row_number() OVER (bucket ORDER BY place),
              row_number() OVER (bucket ORDER BY place DESC),
              row_number() OVER (bucket ORDER BY price, place),
              row_number() OVER (bucket ORDER BY price DESC, place))
"""

TRAILING_HOUR_STATS = f"""
WITH {QUOTES_CTE}
SELECT seq, feed, instrument, event_time, price, count(*) OVER recent AS quotes_1h,
       avg(price) OVER recent AS mean_1h, min(price) OVER recent AS low_1h,
       max(price) OVER recent AS high_1h
FROM quotes
WINDOW recent AS (PARTITION BY feed, instrument ORDER BY event_time RANGE INTERVAL 1 HOUR PRECEDING)
"""

ORDERED_QUOTES = f"""
WITH {QUOTES_CTE}
SELECT seq, feed, instrument, event_time, price FROM quotes ORDER BY feed, instrument, place
"""

MOVES_CTE = f"""{QUOTES_CTE},
moves AS (
    SELECT feed, instrument, quote_date,
           ln(price / lag(price) OVER (PARTITION BY feed, instrument, quote_date ORDER BY place))
           AS step
    FROM quotes QUALIFY step IS NOT NULL
)"""

REALISED_VOLATILITY = f"""
WITH {MOVES_CTE}
SELECT feed, instrument, quote_date, count(*) AS moves, sqrt(sum(step * step)) AS volatility,
       max(abs(step)) AS largest_move
FROM moves GROUP BY ALL
"""

MAX_DRAWDOWNS = f"""
WITH {QUOTES_CTE},
falls AS (
    SELECT *, max(price) OVER (PARTITION BY feed, instrument ORDER BY place) AS peak,
           (peak - price) / peak * 100 AS fall
    FROM quotes
),
troughs AS (
    SELECT * FROM falls WHERE fall > 0
    QUALIFY row_number() OVER (PARTITION BY feed, instrument ORDER BY fall DESC, place) = 1
)
SELECT feed, instrument, coalesce(t.fall, 0) AS drawdown_pct,
       min(q.event_time) FILTER (q.price = t.peak) AS peak_time, t.peak AS peak_price,
       t.event_time AS trough_time, t.price AS trough_price,
       min(q.event_time) FILTER (q.place > t.place AND q.price >= t.peak) AS recovered_at
FROM quotes q LEFT JOIN troughs t USING (feed, instrument) GROUP BY ALL
"""

SORTED_CHANGES = f"""
WITH {QUOTES_CTE}
SELECT feed, instrument, list_sort(list({percent_change("price", "previous_price")})) AS changes
FROM quotes WHERE previous_price IS NOT NULL GROUP BY ALL
"""

BIGGEST_MOVERS = f"""
WITH {RETURNS_CTE},
moved AS (SELECT *, {percent_change("close_price", "previous_close")} AS percentage_change FROM returns)
SELECT feed, quote_date, if(percentage_change > 0, 'up', 'down') AS direction,
       row_number() OVER (PARTITION BY feed, quote_date, direction
                          ORDER BY abs(percentage_change) DESC, instrument)::INT AS rank_no,
       instrument, close_price, previous_close, percentage_change
FROM moved WHERE percentage_change <> 0 QUALIFY rank_no <= 10
"""

MARKET_SHARES = f"""
WITH {DATED_CTE},
caps AS (
    SELECT quote_date, instrument, last(market_cap ORDER BY event_time, seq) AS market_cap
    FROM dated WHERE feed = 'crypto' AND isfinite(market_cap) AND market_cap > 0 GROUP BY ALL
)
SELECT *, row_number() OVER ranked AS rank_no,
       market_cap / sum(market_cap) OVER market * 100 AS share_pct,
       sum(market_cap) OVER ranked / sum(market_cap) OVER market * 100 AS cumulative_pct
FROM caps
WINDOW market AS (PARTITION BY quote_date),
       ranked AS (PARTITION BY quote_date ORDER BY market_cap DESC, instrument)
"""

VOLUME_WEIGHTED_PRICES = f"""
WITH {QUOTES_CTE},
weighted AS (
    SELECT *, greatest(0, volume - lag(volume)
                          OVER (PARTITION BY instrument, quote_date ORDER BY place)) AS weight
    FROM quotes WHERE feed = 'financial' AND isfinite(volume) AND volume >= 0
)
SELECT instrument, quote_date, sum(weight) AS traded,
       sum(price * weight) / nullif(sum(weight), 0) AS vwap
FROM weighted GROUP BY ALL
"""

STOCKS_IN_COIN = f"""
WITH {QUOTES_CTE},
coins AS (SELECT * FROM quotes WHERE feed = 'crypto'),
chosen AS (SELECT instrument FROM coins GROUP BY ALL ORDER BY count(*) DESC, instrument LIMIT 1),
rates AS (
    SELECT event_time, arg_max(price, seq) AS price FROM coins SEMI JOIN chosen USING (instrument)
    GROUP BY ALL
),
matched AS (
    SELECT s.*, r.event_time AS rate_time, r.price AS rate,
           r.event_time >= s.event_time - INTERVAL 600 SECOND AS fresh
    FROM quotes s ASOF LEFT JOIN rates r ON s.event_time >= r.event_time WHERE s.feed = 'financial'
)
SELECT seq, instrument, event_time, price, (SELECT instrument FROM chosen) AS coin,
       CASE WHEN fresh THEN rate_time END AS coin_time, CASE WHEN fresh THEN rate END AS coin_price,
       price / coin_price AS price_in_coin
FROM matched
"""

BETAS = f"""
WITH {RETURNS_CTE},
compared AS (SELECT *, median(gain) OVER (PARTITION BY feed, quote_date) AS market FROM returns)
SELECT feed, instrument, count(*) AS return_days,
       CASE WHEN count(DISTINCT market) > 1
            THEN if(count(DISTINCT gain) > 1, regr_slope(gain, market), 0) END AS beta,
       CASE WHEN count(DISTINCT market) > 1 AND count(DISTINCT gain) > 1
            THEN corr(gain, market) END AS correlation
FROM compared GROUP BY ALL HAVING return_days >= 10
"""

GROWTH_TRENDS = f"""
WITH {CLOSES_CTE},
points AS (
    SELECT *, ln(close_price) AS y,
           quote_date - max(quote_date) OVER (PARTITION BY feed, instrument) - 1 AS x
    FROM closes
)
SELECT feed, instrument, count(*) AS closes, exp(regr_slope(y, x)) AS daily_growth,
       max(quote_date) + 1 AS forecast_date, exp(regr_intercept(y, x)) AS forecast_price
FROM points GROUP BY ALL HAVING count(*) >= 5
"""

WATCHLIST_PRICES = f"""
WITH {QUOTES_CTE}, {_ENTRIES_CTE},
newest AS (SELECT * FROM quotes QUALIFY place = max(place) OVER (PARTITION BY feed, instrument)),
compared AS (
    SELECT *, (SELECT arg_max(q.price, q.place) FROM quotes q
               WHERE q.feed = n.feed AND q.instrument = n.instrument
                 AND q.quote_date < n.quote_date) AS previous_close
    FROM newest n
)
SELECT watchlist_id, asset_class, list_position, symbol, price, event_time, previous_close,
       {percent_change("price", "previous_close")} AS percentage_change
FROM entries LEFT JOIN compared USING (feed, instrument)
"""

WATCHLIST_INDEXES = f"""
WITH {RETURNS_CTE}, {_ENTRIES_CTE},
per_day AS (
    SELECT watchlist_id, quote_date, count(*) AS members, count(*) FILTER (gain > 0) AS risers,
           count(*) FILTER (gain < 0) AS fallers, 1 + avg(gain) AS growth
    FROM members JOIN returns USING (feed, instrument) GROUP BY ALL
)
SELECT *, 100 * product(growth) OVER (PARTITION BY watchlist_id ORDER BY quote_date) AS index_level
FROM per_day
"""

VALUES_AT_RISK = f"""
WITH losses AS (
    SELECT watchlist_id, quote_date, (1 - growth) * 100 AS loss FROM ({WATCHLIST_INDEXES})
),
histories AS (
    SELECT today.*, earlier.loss AS earlier_loss,
           count(*) OVER one_day AS history_days,
           row_number() OVER (one_day ORDER BY earlier.loss DESC) AS place
    FROM losses today JOIN losses earlier
      ON today.watchlist_id = earlier.watchlist_id AND earlier.quote_date < today.quote_date
    WINDOW one_day AS (PARTITION BY today.watchlist_id, today.quote_date)
)
SELECT watchlist_id, quote_date, history_days, min(earlier_loss) AS var_pct,
       avg(earlier_loss) AS shortfall_pct, loss AS loss_pct,
       loss > min(earlier_loss) + 1e-9 AS breached
FROM histories WHERE history_days >= 20 AND place <= ceil(history_days / 20)
GROUP BY watchlist_id, quote_date, history_days, loss
"""

_CORRELATED_CTE = f"""{RETURNS_CTE}, {_ENTRIES_CTE},
pairs AS (
    SELECT a.feed AS feed_a, a.instrument AS instrument_a, b.feed AS feed_b,
           b.instrument AS instrument_b, count(*) AS shared_lists
    FROM members a JOIN members b USING (watchlist_id)
    WHERE (a.feed, a.instrument) < (b.feed, b.instrument) GROUP BY ALL
),
first_sides AS MATERIALIZED (
    SELECT pairs.*, quote_date, gain
    FROM pairs JOIN returns ON feed = feed_a AND instrument = instrument_a
),
correlated AS (
    SELECT a.* EXCLUDE (quote_date, gain), count(*) AS common_days,
           CASE WHEN min(a.gain) < max(a.gain) AND min(b.gain) < max(b.gain)
                THEN corr(a.gain, b.gain) END AS correlation
    FROM first_sides a JOIN returns b
      ON b.feed = feed_b AND b.instrument = instrument_b AND b.quote_date = a.quote_date
    GROUP BY ALL HAVING common_days >= 10
)"""

WATCHED_CORRELATIONS = f"WITH {_CORRELATED_CTE} SELECT * FROM correlated"

CORRELATED_GROUPS = f"""
WITH RECURSIVE {_CORRELATED_CTE},
strong AS (
    SELECT [feed_a, instrument_a] AS a, [feed_b, instrument_b] AS b
    FROM correlated WHERE correlation >= 0.6
),
links AS (SELECT a, b FROM strong UNION ALL SELECT b, a FROM strong),
reached(origin, node) AS (
    SELECT DISTINCT [feed, instrument], [feed, instrument] FROM quotes
    UNION SELECT origin, b FROM reached JOIN links ON a = node
)
SELECT origin[1] AS feed, origin[2] AS instrument, min(node)[1] AS group_feed,
       min(node)[2] AS group_instrument, count(*) AS group_size
FROM reached GROUP BY origin
"""
