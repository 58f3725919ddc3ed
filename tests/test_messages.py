"""Tests for provider failover and outbound JSON messages. Malformed messages are synthetic."""

import json
from datetime import date
from itertools import product
from unittest.mock import Mock

import pytest

from quotemill.plans.messages import decode
from quotemill.plans.messages import jobs as messages
from quotemill.plans.messages.quarantine import QuarantineRouter
from quotemill.plans.messages.sql import PUBLISHED_CYCLES
from quotemill.plans.providers.jobs import provider_failover
from quotemill.plans.quality.topics import find_idle_periods
from quotemill.plans.serving import jobs as serving
from quotemill.plans.serving.sql import SERVED_RECORDS, STORED_RECORDS
from quotemill.sinks import receivers
from quotemill.sources.tables import read_table
from tests.support import (
    START,
    assert_same_rows,
    at,
    read_rows,
    make_message,
    physical_plan,
    run_duckdb_query,
    collect_rows,
    table,
    write_tables,
)


def parse_strict_json(text: str):
    return json.loads(
        text, parse_constant=lambda name: pytest.fail(f"{name} in {text}")
    )


def expected_payload(row: dict) -> dict:
    instrument_key = "symbol" if row["feed"] == "financial" else "coin"
    quote_fields = {column: row[column] for column in ("price", "volume", "time_now")}
    return {instrument_key: row["instrument"], **quote_fields, "topic": row["feed"]}


def test_failover_for_all_outcome_combinations_of_three_requests(spark, tmp_path):
    cycles = []
    errors = []
    bars = []
    responses = []
    expected = []
    for cycle_id, outcomes in enumerate(product(["ok", "empty", "error"], repeat=3)):
        cycles.append({"cycle_id": cycle_id, "watchlist_id": 1, "started_at": START})
        for position, outcome in enumerate(outcomes):
            request = {
                "cycle_id": cycle_id,
                "symbol": "ABC"[position],
                "fetched_at": START,
            }
            responses.append(
                {**request, "http_status": 200, "body": '{"Global Quote": {"x": 1}}'}
            )
            if outcome == "ok":
                bars.append(
                    {**request, "bar_date": date(2024, 3, 1), "close_price": 1.0}
                )
            if outcome == "error":
                errors.append({"cycle_id": cycle_id, "list_position": position})
            if outcome == "ok" and "error" not in outcomes[:position]:
                expected.append((cycle_id, "primary", position))
            if "error" in outcomes or "ok" not in outcomes:
                expected.append((cycle_id, "fallback", position))

    watchlist_entries = [
        {
            "watchlist_id": 1,
            "asset_class": "stock",
            "list_position": position,
            "symbol": symbol,
        }
        for position, symbol in enumerate("ABC")
    ]
    tables_dir = write_tables(
        tmp_path,
        watchlists=watchlist_entries,
        poll_cycles=cycles,
        primary_errors=errors,
        bar_history=bars,
        fallback_responses=responses,
    )
    assert sorted(
        row[:3] for row in provider_failover(spark, tables_dir).collect()
    ) == sorted(expected)


def test_default_decode_recovers_values_lost_by_strict_decode(spark):
    payload = {
        "symbol": "c",
        "price": "189.84",
        "market_cap": 52164537,
        "volume": "N/A",
    }
    messages_df = table(
        spark, "topic_messages", [make_message(0, payload, topic="crypto_data")]
    )
    numeric_columns = ["price", "market_cap", "volume"]
    strict_row = (
        decode.decode_float32(messages_df).select("coin", *numeric_columns).first()
    )
    default_row = (
        decode.decode_messages(messages_df)
        .select("instrument", *numeric_columns, "is_corrupt")
        .first()
    )
    assert tuple(strict_row) == (None, None, 52164536.0, None)
    assert tuple(default_row) == ("c", 189.84, 52164537.0, None, False)


def test_strict_decode_preserves_quoted_and_unquoted_non_finite_values(spark):
    price_cases = {
        "NaN": "nan",
        '"NaN"': "nan",
        '"-Infinity"': "-inf",
        "1e60": "inf",
        '"inf"': "None",
    }
    rows = [make_message(0, f'{{"price": {price}}}'.encode()) for price in price_cases]
    decoded_rows = decode.decode_float32(table(spark, "topic_messages", rows)).collect()
    assert [str(row.price) for row in decoded_rows] == list(price_cases.values())


def test_non_string_symbol_is_decoded_as_json_text(spark):
    symbols = ["17", "true", "NaN", "-Infinity", '{"a":[1,"b"]}']
    rows = [make_message(0, f'{{"symbol": {symbol}}}'.encode()) for symbol in symbols]
    messages_df = table(spark, "topic_messages", rows)
    assert [
        row.instrument for row in decode.decode_messages(messages_df).collect()
    ] == symbols
    assert [
        row.symbol for row in decode.decode_float32(messages_df).collect()
    ] == symbols


def test_invalid_utf8_is_flagged_corrupt_and_falls_back_to_message_key(spark):
    messages_df = table(
        spark,
        "topic_messages",
        [make_message(0, b'{"symbol": "\xff"}', msg_key=b"A\xff")],
    )
    decoded_row = decode.decode_messages(messages_df).first()
    assert (decoded_row.is_corrupt, decoded_row.instrument) == (
        True,
        "A\N{REPLACEMENT CHARACTER}",
    )


def test_encoded_messages_match_feed_schema(spark, awkward):
    def expected_message(row):
        payload = {name: row[name] for name in ("symbol", "price", "time_now")}
        if row["topic"] == "crypto_data":
            payload |= {
                "market_cap": row["market_cap"],
                "24h_change": row["change_24h"],
            }
            payload["volume"] = "N/A"
        else:
            payload |= {
                name: row[name]
                for name in ("volume", "high_price", "percentage_change")
            }
        return {
            **{name: row[name] for name in ("cycle_id", "topic", "msg_key")},
            **payload,
        }

    encoded_rows = collect_rows(messages.quote_encode(spark, awkward))
    assert_same_rows(
        [{**row, **parse_strict_json(row["msg_value"])} for row in encoded_rows],
        [*map(expected_message, run_duckdb_query(awkward, PUBLISHED_CYCLES))],
        ignore=["msg_value"],
    )


def test_envelope_and_payload_both_include_feed(spark, awkward):
    envelope_rows = collect_rows(serving.envelope_wrap(spark, awkward))
    assert {
        row["msg_offset"]: parse_strict_json(row["envelope"]) for row in envelope_rows
    } == {
        row["msg_offset"]: {"topic": row["feed"], "data": expected_payload(row)}
        for row in run_duckdb_query(awkward, SERVED_RECORDS)
    }


def test_payloads_are_routed_unchanged(spark, folder):
    bodies_by_seq = {
        row["seq"]: row["body"] for row in read_rows(folder, "push_requests")
    }
    routed_rows = collect_rows(serving.topic_route(spark, folder))
    assert {(row["seq"], row["feed"]) for row in routed_rows} == {
        (row["seq"], row["feed"]) for row in run_duckdb_query(folder, STORED_RECORDS)
    }
    for row in routed_rows:
        original_payload = json.loads(bodies_by_seq[row["seq"]])["data"]
        assert (row["payload"] is None) == (original_payload is None)
        assert json.dumps(json.loads(row["payload"] or "null")) == json.dumps(
            original_payload
        )


def test_export_includes_null_fields(spark, awkward):
    for row in collect_rows(serving.feed_export(spark, awkward)):
        assert parse_strict_json(row["json_line"]) == {
            "seq": row["seq"],
            **expected_payload(row),
        }


def test_export_preserves_line_breaks(spark, tmp_path):
    name = 'a\nb\r"c"\\\N{LINE SEPARATOR}\N{ROCKET}'
    body = json.dumps({"topic": "crypto", "data": {"coin": name, "price": 5e-324}})
    tables_dir = write_tables(
        tmp_path, push_requests=[{"seq": 1, "received_at": START, "body": body}]
    )
    (exported_row,) = serving.feed_export(spark, tables_dir).collect()
    assert (exported_row.instrument, exported_row.price) == (name, 5e-324)


def test_every_message_is_valid_or_quarantined_with_raw_bytes(spark, awkward, tmp_path):
    router = QuarantineRouter(spark, str(tmp_path))
    router.add(read_table(spark, awkward, "topic_messages"))
    messages_by_offset = {
        row["msg_offset"]: row for row in read_rows(awkward, "topic_messages")
    }
    valid_rows = collect_rows(router.clean())
    quarantined_rows = collect_rows(router.quarantine())
    assert sorted(row["msg_offset"] for row in valid_rows + quarantined_rows) == sorted(
        messages_by_offset
    )
    assert all(row["price"] > 0 and row["event_time"] for row in valid_rows)
    assert all(
        messages_by_offset[row["msg_offset"]].items() <= row.items()
        for row in quarantined_rows
    )


@pytest.mark.parametrize(
    "job", [messages.quote_coerce, messages.decode_strict, serving.envelope_validate]
)
def test_decoding_parses_once_and_never_shuffles(spark, sample, job):
    plan = physical_plan(job(spark, sample))
    assert plan.count("from_json") == 1
    assert "Exchange" not in plan


def test_stalled_topic_has_ongoing_idle_period_while_another_is_active(spark):
    message_rows = [
        make_message(minute, None, logged_at=at(60 * minute)) for minute in range(76)
    ]
    message_rows += [
        make_message(n, None, topic="crypto_data", logged_at=at(600 * n))
        for n in (0, 1)
    ]
    idle_periods = collect_rows(
        find_idle_periods(table(spark, "topic_messages", message_rows))
    )
    actual = sorted(tuple(row.values()) for row in idle_periods)
    assert actual == [
        ("crypto_data", at(0), at(600), 600, False),
        ("crypto_data", at(600), at(4_500), 3_900, True),
    ]


def test_http_receiver_reuses_connection_and_reconnects_after_failure(monkeypatch):
    connection_factory = Mock()
    connection = connection_factory.return_value
    connection.getresponse.side_effect = [
        Mock(status=200),
        TimeoutError,
        Mock(status=503),
    ]
    monkeypatch.setattr(receivers, "HTTPConnection", connection_factory)

    receiver = receivers.HttpReceiver(
        "http://store.invalid:8080/api/update?v=1", timeout_seconds=3
    )
    assert receiver.send("{}", "crypto/0/1") == 200
    with pytest.raises(TimeoutError):
        receiver.send("{}", "crypto/0/2")
    connection_factory.assert_called_once_with("store.invalid:8080", timeout=3)
    assert receiver.send('{"é": 1}', "crypto/0/3") == 503
    assert connection_factory.call_count == 2
    headers = {"Content-Type": "application/json", "Idempotency-Key": "crypto/0/3"}
    connection.request.assert_called_with(
        "POST", "/api/update?v=1", '{"é": 1}'.encode(), headers
    )


@pytest.fixture
def store(monkeypatch) -> Mock:
    """Return a mock HTTP connection and patch the receiver's clock to advance only on sleep."""
    connection_factory, sleep_durations = Mock(), []
    monkeypatch.setattr(receivers, "HTTPConnection", connection_factory)
    monkeypatch.setattr(receivers, "sleep", sleep_durations.append)
    monkeypatch.setattr(receivers, "monotonic", lambda: sum(sleep_durations))
    connection_factory.return_value.pauses = sleep_durations
    return connection_factory.return_value


def test_http_receiver_backs_off_and_resumes_delivery_after_store_recovers(store):
    store.getresponse.side_effect = [*[TimeoutError] * 5, *[Mock(status=200)] * 1_000]
    receiver = receivers.HttpReceiver("http://store.invalid")
    for _ in range(5):
        with pytest.raises(TimeoutError):
            receiver.send("{}", "crypto/0/1")
    assert [receiver.send("{}", "crypto/0/2") for _ in range(1_000)] == [200] * 1_000
    assert store.request.call_count == 1_005 and store.pauses == [
        0.1,
        0.2,
        0.4,
        0.8,
        1.6,
    ]


def test_http_receiver_raises_store_unavailable_after_persistent_timeouts(store):
    store.getresponse.side_effect = TimeoutError
    receiver = receivers.HttpReceiver("http://store.invalid", patience_seconds=1)
    for expected_error in [*[TimeoutError] * 4, receivers.StoreDown]:
        with pytest.raises(expected_error):
            receiver.send("{}", "crypto/0/1")


def test_rejects_body_with_trailing_content(spark, tmp_path):
    body = '{"topic":"financial","data":{"symbol":"A"}}],"x":[1'
    tables_dir = write_tables(
        tmp_path, push_requests=[{"seq": 1, "received_at": START, "body": body}]
    )
    assert serving.envelope_validate(spark, tables_dir).first().http_status == 400
