"""Generators for small test tables with a high proportion of edge cases.

All data is synthetic, including the deliberately corrupted bodies. Values are drawn from short
lists and timestamps from a few fixed offsets, so ties and exact boundary values are frequent.
"""

import json
import math
from datetime import date
from pathlib import Path
from random import Random

from tests.support import at, make_message, format_timestamp, write_tables

STOCKS = ["HOT", "HOT", "HOT", "AAA", "aaa", "BBB ", "", "Z\U0001f600", "ZＡ"]
COINS = ["hotcoin", "hotcoin", "münze", "pegged", "HOT", 'quo"te']
PRICES = [100.0, 100.0, 101.0, 102.0, 99.0, 98.0, 100.125, 125.0, 74.0, 300.0]
BAD_NUMBERS = [None, math.nan, math.inf, -math.inf, 0.0, -3.0]
BAD_TIMES = [
    None,
    "",
    "2024-02-30 10:00:00",
    "2024-03-04T10:00:00",
    "2024-3-4 1:00:00",
    17,
]
NON_OBJECT_BODIES = [
    None,
    "",
    "junk",
    "[]",
    "null",
    "7",
    '"ok"',
    '{"price": 1',
    '{"a": 1} x',
    "{'a':1}",
]


def write_edge_case_tables(data_dir: Path, seed: int = 7) -> str:
    """Generate all input tables and write them to ``data_dir``."""
    rng = Random(seed)
    messages = _generate_messages(rng)
    return write_tables(
        data_dir,
        watchlists=_generate_watchlists(rng),
        quote_archive=_generate_archive(rng),
        topic_messages=messages,
        push_requests=_requests(rng),
        **_generate_poll_tables(rng),
    )


def _random_number(rng: Random) -> float | None:
    return rng.choice(BAD_NUMBERS if rng.random() < 0.12 else PRICES)


def _random_field_value(rng: Random):
    if rng.random() < 0.15:
        return rng.choice(
            ["101.0", "1.02e2", "N/A", "", True, {"amount": 1}, [1], 16777217]
        )
    return _random_number(rng)


def _drop_random_fields(rng: Random, fields: dict) -> dict:
    return {name: value for name, value in fields.items() if rng.random() < 0.93}


def _random_body(rng: Random, payload: dict) -> str | None:
    if rng.random() < 0.1:
        return rng.choice([*NON_OBJECT_BODIES, "{}"])
    return json.dumps(
        payload, ensure_ascii=rng.random() < 0.5, indent=rng.choice([None, 1])
    )


def _with_duplicates(rng: Random, rows: list[dict]) -> list[dict]:
    return rows + rng.choices(rows, k=len(rows) // 5)


def _generate_watchlists(rng: Random) -> list[dict]:
    symbols_by_class = {"stock": STOCKS, "crypto": COINS, "bond": STOCKS}
    return [
        {
            "watchlist_id": list_id,
            "asset_class": asset_class,
            "list_position": pos,
            "symbol": symbol,
        }
        for list_id in range(5)
        for asset_class, symbols in symbols_by_class.items()
        for pos, symbol in enumerate(rng.choices([*symbols, "GONE"], k=list_id * 2))
    ]


def _generate_archive(rng: Random) -> list[dict]:
    rows = []
    for _ in range(1_500):
        feed = rng.choice(["financial", "crypto"])
        instrument = rng.choice([*(STOCKS if feed == "financial" else COINS), None])
        seconds = rng.choice(
            [0, 0, 150, 300, 450.5, 600, 900, 1200, 3600, 3750, 86_399.999999]
        )
        metric_cols = ["price", "volume", "high_price", "market_cap", "change_24h"]
        row = {
            "feed": feed,
            "instrument": instrument,
            **{c: _random_number(rng) for c in metric_cols},
        }
        if instrument == "pegged":
            row["price"] = 0.1
        if rng.random() < 0.97:
            row["event_time"] = at(seconds, days=rng.randint(-18, 0))
        rows.append(row)
    rows += [
        {"feed": "crypto"},
        {"feed": "crypto", "instrument": "once", **_first_quote()},
    ]
    rows = _with_duplicates(rng, rows)
    rng.shuffle(rows)
    return [{**row, "seq": 3 * i - 50} for i, row in enumerate(rows)]


def _first_quote() -> dict:
    return {"price": 5.0, "event_time": at(days=-30)}


def _random_live_quote(rng: Random, instruments: list[str]) -> tuple[str, dict]:
    seconds = rng.choice([0, 0, 299, 300, 900, 1501, 2101, 9_000])
    time_now = (
        rng.choice(BAD_TIMES) if rng.random() < 0.1 else format_timestamp(seconds)
    )
    return rng.choice([*instruments, "NEW"]), {
        "price": _random_field_value(rng),
        "volume": _random_field_value(rng),
        "time_now": time_now,
    }


def _generate_messages(rng: Random) -> list[dict]:
    rows, offset = [], 0
    for _ in range(700):
        topic = rng.choice(
            ["financial_data"] * 5 + ["crypto_data"] * 4 + ["Financial_data"]
        )
        instrument, fields = _random_live_quote(
            rng, COINS if topic == "crypto_data" else STOCKS
        )
        fields |= {
            rng.choice(["symbol", "symbol", "coin", "Symbol"]): instrument,
            rng.choice(["high_price", "market_cap"]): _random_field_value(rng),
            rng.choice(["percentage_change", "24h_change"]): _random_field_value(rng),
        }
        body = _random_body(rng, _drop_random_fields(rng, fields))
        offset += rng.choice([1, 1, 1, 70])
        rows.append(
            make_message(
                offset,
                (
                    b"\xff\xfe\x00"
                    if body == "junk"
                    else None if body is None else body.encode()
                ),
                topic=topic,
                partition_no=rng.choice([0, 0, 0, 1]),
                msg_key=rng.choice(
                    [instrument.encode(), instrument.encode(), b"OTHER", None]
                ),
                logged_at=at(
                    rng.choice([0, 300, 300.25, 900]), days=rng.choice([0, 0, 1])
                ),
            )
        )
    return rows


def _requests(rng: Random) -> list[dict]:
    rows = []
    for seq in rng.sample(range(5_000), 600):
        feed, key_field, names = rng.choice(
            [("financial", "symbol", STOCKS), ("crypto", "coin", COINS)]
        )
        name, record = _random_live_quote(rng, names)
        data = _drop_random_fields(
            rng, {key_field: rng.choice([name, name, name, None]), **record}
        )
        if rng.random() < 0.1:
            data = rng.choice([None, 5, "ping", [], {}, json.dumps(data)])
        topic = (
            feed if rng.random() < 0.9 else rng.choice([None, 1, "Crypto", f"{feed} "])
        )
        body = _random_body(
            rng, _drop_random_fields(rng, {"topic": topic, "data": data})
        )
        received_at = at(rng.choice([0, 299, 600, 900, 900.25, 1500.000001]))
        rows.append({"seq": seq, "received_at": received_at, "body": body})
    return rows


def _generate_poll_tables(rng: Random) -> dict[str, list[dict]]:
    cycles = []
    errors = []
    bars = []
    fallbacks = []
    coin_responses = []
    for cycle_id in rng.sample(range(1_000), 120):
        started_at = at(rng.choice([0, 150, 450, 750.5, 7_200]), days=rng.randint(3, 6))
        base_row = {"cycle_id": cycle_id, "fetched_at": started_at}
        if rng.random() < 0.9:
            list_id = rng.choice([0, 1, 2, 3, 4, 4, 4, 9])
            cycles.append(
                {
                    "cycle_id": cycle_id,
                    "watchlist_id": list_id,
                    "started_at": started_at,
                }
            )
        for _ in range(rng.choice([0, 0, 0, 1, 2])):
            errors.append({"cycle_id": cycle_id, "list_position": rng.randint(0, 8)})
        for symbol in rng.sample(sorted(set(STOCKS)), rng.choice([0, 1, 5, 7])):
            bars += [
                {
                    **base_row,
                    "symbol": symbol,
                    "bar_date": date(2024, 3, day),
                    **_random_bar(rng),
                }
                for day in rng.sample(range(1, 9), rng.randint(1, 3))
            ]
        for symbol in rng.sample(sorted(set(STOCKS)), 4):
            fallbacks.append(
                {**base_row, "symbol": symbol, **_random_fallback_response(rng, symbol)}
            )
        coin_responses.append({**base_row, **_random_coin_response(rng)})
    return {
        "poll_cycles": cycles,
        "primary_errors": _with_duplicates(rng, errors),
        "bar_history": _with_duplicates(rng, bars),
        "fallback_responses": _with_duplicates(rng, fallbacks),
        "coin_responses": _with_duplicates(rng, coin_responses),
    }


def _random_bar(rng: Random) -> dict:
    volume = rng.choice([None, 0, 52_164_537])
    return {
        "close_price": _random_number(rng),
        "high_price": _random_number(rng),
        "volume": volume,
    }


def _random_http_status(rng: Random) -> int | None:
    return rng.choice([200] * 8 + [399, 400, 500, None])


def _random_fallback_response(rng: Random, symbol: str) -> dict:
    metric_names = ["03. high", "05. price", "06. volume", "08. previous close"]
    fields = {
        "01. symbol": rng.choice([symbol, symbol, "OTHER", None]),
        **{name: _random_field_value(rng) for name in metric_names},
    }
    quote = _drop_random_fields(rng, fields)
    if rng.random() < 0.15:
        quote = rng.choice([{}, None, [], "slow down", json.dumps(quote)])
    return {
        "http_status": _random_http_status(rng),
        "body": _random_body(rng, {"Global Quote": quote}),
    }


def _random_coin_response(rng: Random) -> dict:
    def random_metrics():
        metric_names = ["usd", "usd_market_cap", "usd_24h_change", "eur"]
        metrics = _drop_random_fields(
            rng, {name: _random_field_value(rng) for name in metric_names}
        )
        return rng.choice([metrics] * 8 + [{}, None, 3, json.dumps(metrics)])

    payload = _drop_random_fields(rng, {coin: random_metrics() for coin in COINS})
    return {
        "currency": rng.choice(["usd", "usd", "eur"]),
        "http_status": _random_http_status(rng),
        "body": _random_body(rng, payload),
    }
