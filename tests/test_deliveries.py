"""Tests for matching quotes to push requests. All messages and request bodies are synthetic."""

import json
import re

import pytest

from quotemill.operators.joins import skew_join
from quotemill.streaming import deliveries, jobs
from tests.support import at, append_rows, make_message, format_timestamp, write_tables


def make_quote_message(offset: int, symbol: str | None, **columns) -> dict:
    return make_message(
        offset,
        {"symbol": symbol, "price": 1.0, "time_now": format_timestamp()},
        **columns
    )


def request(seq: int, symbol: str | None, seconds: float) -> dict:
    body = {
        "topic": "financial",
        "data": {"symbol": symbol, "time_now": format_timestamp()},
    }
    return {"seq": seq, "received_at": at(seconds), "body": json.dumps(body)}


def collect_delivery_delays(spark, tables_dir) -> list[tuple]:
    matches_df = jobs.stream_push_match(spark, str(tables_dir)).orderBy("msg_offset")
    return [(row.msg_offset, row.delay_seconds) for row in matches_df.collect()]


@pytest.mark.usefixtures("lasting_workspace")
def test_batch_reads_only_earlier_log_versions(spark, tmp_path, monkeypatch):
    versions_read = []

    def spy_skew_join(log_df, lookup_df, join_keys):
        versions_read.append(
            set(re.findall(r"version=(\d+)", " ".join(log_df.inputFiles())))
        )
        return skew_join(log_df, lookup_df, join_keys)

    monkeypatch.setattr(deliveries, "skew_join", spy_skew_join)
    write_tables(
        tmp_path,
        topic_messages=[make_quote_message(0, "A")],
        push_requests=[request(0, "B", 7)],
    )
    assert collect_delivery_delays(spark, tmp_path) == [(0, None)]
    append_rows(tmp_path, "topic_messages", [make_quote_message(1, "B")])
    append_rows(tmp_path, "push_requests", [request(1, "A", 5), request(2, "B", 9)])
    assert collect_delivery_delays(spark, tmp_path) == [(0, 5.0), (1, 7.0)]
    assert versions_read == [set(), {"0"}]


@pytest.mark.usefixtures("lasting_workspace")
def test_handles_nulls_duplicates_and_batch_without_valid_rows(spark, tmp_path):
    quotes = [
        make_quote_message(0, "A"),
        make_quote_message(0, "A"),
        make_quote_message(1, "B"),
        make_quote_message(2, None),
        make_message(3, None),
    ]
    quotes.append(make_quote_message(4, "A", logged_at=None))
    requests = [request(0, "A", 600), request(0, "A", 600), request(1, None, 1)]
    requests += [
        {**request(2, "B", 1), "received_at": None},
        {**request(3, "B", 1), "body": None},
    ]
    write_tables(tmp_path, topic_messages=quotes, push_requests=requests)
    expected = [(0, 600.0), (0, 600.0), (1, None)]
    assert collect_delivery_delays(spark, tmp_path) == expected

    append_rows(tmp_path, "topic_messages", [make_message(5, b"")])
    assert collect_delivery_delays(spark, tmp_path) == expected
