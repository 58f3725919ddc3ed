"""SQL expressions and CTEs shared by each package's ``sql`` module.

Those modules define each job's expected result in simple DuckDB SQL that is not optimised for scale.
Queries read views named after the landed tables and return timezone-naive UTC timestamps.
"""


def to_utc(timestamp: str) -> str:
    """Return SQL that converts a timestamp to timezone-naive UTC."""
    return f"make_timestamp(epoch_us({timestamp}))"


def seconds_between(start: str, end: str) -> str:
    """Return SQL for the elapsed seconds between two timestamps, including fractions."""
    return f"((epoch_us({end}) - epoch_us({start})) / 1e6)"


def format_timestamp(timestamp: str) -> str:
    """Return SQL that formats a timestamp as a UTC ``time_now`` string."""
    return f"strftime({to_utc(timestamp)}, '%Y-%m-%d %H:%M:%S')"


def parse_timestamp(text: str) -> str:
    """Return SQL that parses a ``time_now`` string, yielding null if it is invalid."""
    parsed = f"try_strptime({text}, '%Y-%m-%d %H:%M:%S')"
    return (
        f"CASE WHEN strftime({parsed}, '%Y-%m-%d %H:%M:%S') = {text} THEN {parsed} END"
    )


def finite_or_null(value: str) -> str:
    """Return SQL that replaces NaN and infinite values with null."""
    return f"CASE WHEN isfinite({value}) THEN {value} END"


def percent_change(price: str, previous: str) -> str:
    """Return SQL for the percentage change from ``previous`` to ``price``."""
    return f"(({price} - {previous}) / nullif({previous}, 0) * 100)"


def json_object_or_null(text: str) -> str:
    """Return SQL that yields the text if it is a JSON object, otherwise null."""
    return f"CASE WHEN try(json_type({text})) = 'OBJECT' THEN {text} END"


def text(document: str, field_path: str) -> str:
    """Return SQL that extracts a JSON field as a string."""
    return f"json_extract_string({document}, '/{field_path}')"


def json_number(document: str, field_path: str) -> str:
    """Return SQL that extracts a JSON field as a double, yielding null unless it is a finite number."""
    return finite_or_null(f"try_cast({text(document, field_path)} AS DOUBLE)")


DATED_CTE = f"""
dated AS (
    SELECT * REPLACE ({to_utc("event_time")} AS event_time), {to_utc("event_time")}::DATE AS quote_date
    FROM quote_archive WHERE instrument IS NOT NULL AND event_time IS NOT NULL
)"""

QUOTES_CTE = f"""{DATED_CTE},
quotes AS (
    SELECT *, row_number() OVER series AS place, lag(price) OVER series AS previous_price
    FROM dated WHERE isfinite(price) AND price > 0
    WINDOW series AS (PARTITION BY feed, instrument ORDER BY event_time, seq)
)"""

CLOSES_CTE = f"""{QUOTES_CTE},
closes AS (
    SELECT feed, instrument, quote_date, arg_max(price, place) AS close_price
    FROM quotes GROUP BY ALL
)"""

RETURNS_CTE = f"""{CLOSES_CTE},
returns AS (
    SELECT today.*, yesterday.close_price AS previous_close,
           today.close_price / yesterday.close_price - 1 AS gain
    FROM closes today JOIN closes yesterday
      ON today.feed = yesterday.feed AND today.instrument = yesterday.instrument
     AND today.quote_date = yesterday.quote_date + 1
)"""

MESSAGES_CTE = f"""
raw_messages AS (
    SELECT * REPLACE ({to_utc("logged_at")} AS logged_at),
           CASE topic WHEN 'financial_data' THEN 'financial'
                      WHEN 'crypto_data' THEN 'crypto' END AS feed,
           {json_object_or_null("try(decode(msg_value))")} AS doc
    FROM topic_messages
),
messages AS (
    SELECT *,
           coalesce(CASE WHEN feed = 'crypto' THEN {text("doc", "coin")} END,
                    {text("doc", "symbol")}, decode(msg_key)) AS instrument,
           {json_number("doc", "price")} AS price,
           {json_number("doc", "volume")} AS volume,
           CASE WHEN feed = 'financial' THEN {json_number("doc", "high_price")} END AS high_price,
           CASE WHEN feed = 'financial'
                THEN {json_number("doc", "percentage_change")} END AS percentage_change,
           CASE WHEN feed = 'crypto' THEN {json_number("doc", "market_cap")} END AS market_cap,
           CASE WHEN feed = 'crypto' THEN {json_number("doc", "24h_change")} END AS change_24h,
           {text("doc", "time_now")} AS time_now,
           {parse_timestamp(text("doc", "time_now"))} AS event_time,
           doc IS NULL AS is_corrupt
    FROM raw_messages
),
live_quotes AS (
    SELECT * FROM messages
    WHERE feed IS NOT NULL AND instrument IS NOT NULL AND event_time IS NOT NULL AND price > 0
)"""

STORED_CTE = f"""
bodies AS (
    SELECT seq, {to_utc("received_at")} AS received_at, {json_object_or_null("body")} AS doc FROM push_requests
),
requests AS (
    SELECT *, coalesce(list_has_all(json_keys(doc), ['topic', 'data']), false) AS complete,
           CASE WHEN complete AND {text("doc", "topic")} IN ('financial', 'crypto')
                THEN {text("doc", "topic")} END AS feed
    FROM bodies
),
stored_records AS (
    SELECT seq, received_at, feed, json_type(doc, '/data') AS data_type,
           CASE feed WHEN 'financial' THEN {text("doc", "data/symbol")}
                     ELSE {text("doc", "data/coin")} END AS instrument,
           {json_number("doc", "data/price")} AS price,
           {json_number("doc", "data/volume")} AS volume,
           {text("doc", "data/time_now")} AS time_now
    FROM requests WHERE feed IS NOT NULL
)"""
