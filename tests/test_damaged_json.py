"""Fuzz tests comparing Spark and Python JSON parsing on randomly corrupted synthetic payloads."""

import json
import math
import re
from random import Random

import numpy as np
import pytest

from quotemill.plans.messages.decode import decode_float32, decode_messages
from quotemill.plans.serving.envelopes import (
    parse_payloads,
    filter_accepted_requests,
    stored_records,
    validate_requests,
)
from tests.support import START, assert_same_rows, make_message, table

RECORD = '{"symbol": "A\\"B", "volume": "N/A", "meta": {"a": [1, NaN]}, "price": 12.5, "x": null}'
ENVELOPE = f'{{"topic": "financial", "data": {RECORD}, "note": "n"}}'
JSON_FRAGMENTS = [
    *"\"\\{}[],: \t\n0-e.x'",
    *[
        "NaN",
        "+INF",
        "null",
        '"price": "7",',
        ', "price": 3',
        ', "price": "?"',
        ', "data": 5',
    ],
    *[', "data": {"price": 1}', ', "topic": "crypto"', ""],
    *["}]", "}]}", '}],"x":[1', '}],"x":[{"y":0', '}],"closed":true}', "},{}]}"],
]


def generate_corrupted_texts(text: str, count: int = 20_000) -> list[str]:
    rng, texts = Random(11), []
    for _ in range(count):
        corrupted = text
        for _ in range(rng.choice([1, 1, 2, 3])):
            start = rng.randrange(len(corrupted) + 1)
            end = start + rng.choice([0, 0, 1, 1, 6, 500])
            corrupted = corrupted[:start] + rng.choice(JSON_FRAGMENTS) + corrupted[end:]
        texts.append(corrupted)
    return texts


def as_object(text: str) -> dict | None:
    try:
        value = json.loads(text)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def extract_price(record) -> float | None:
    price = record.get("price") if isinstance(record, dict) else None
    is_quoted_number = isinstance(price, str) and re.fullmatch(
        r"-?\d+\.?\d*(e-?\d+)?", price
    )
    if type(price) in (int, float) or is_quoted_number:
        return float(price) if math.isfinite(float(price)) else None
    return None


@pytest.fixture(scope="module")
def messages(spark):
    rows = [
        make_message(offset, text.encode())
        for offset, text in enumerate(generate_corrupted_texts(RECORD))
    ]
    return table(spark, "topic_messages", rows)


def test_default_decode_matches_python_parser(messages):
    assert_same_rows(
        decode_messages(messages).select("msg_offset", "is_corrupt", "price"),
        [
            {
                "msg_offset": offset,
                "is_corrupt": record is None,
                "price": extract_price(record),
            }
            for offset, record in enumerate(
                map(as_object, generate_corrupted_texts(RECORD))
            )
        ],
    )


def test_float32_decode_matches_python_parser(messages):
    def extract_float32_price(record):
        price = (record or {}).get("price")
        with np.errstate(over="ignore"):
            return float(np.float32(price)) if type(price) in (int, float) else None

    assert_same_rows(
        decode_float32(messages).select("msg_offset", "price"),
        [
            {"msg_offset": offset, "price": extract_float32_price(as_object(text))}
            for offset, text in enumerate(generate_corrupted_texts(RECORD))
        ],
    )


def step_by_step(requests):
    return parse_payloads(filter_accepted_requests(validate_requests(requests)))


@pytest.mark.parametrize("read", [stored_records, step_by_step])
def test_envelope_parsing_matches_python_parser(spark, read):
    bodies = generate_corrupted_texts(ENVELOPE)
    requests = [
        {"seq": seq, "received_at": START, "body": body}
        for seq, body in enumerate(bodies)
    ]
    assert_same_rows(
        read(table(spark, "push_requests", requests)).select("seq", "feed", "price"),
        [
            {
                "seq": seq,
                "feed": envelope["topic"],
                "price": extract_price(envelope["data"]),
            }
            for seq, envelope in enumerate(map(as_object, bodies))
            if envelope
            and "data" in envelope
            and envelope.get("topic") in ("financial", "crypto")
        ],
    )
