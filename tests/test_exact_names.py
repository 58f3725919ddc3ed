"""Check that parsing preserves instrument names, even numeric-looking ones, using synthetic data."""

import json

import pytest

from quotemill.plans.messages.decode import decode_messages
from quotemill.plans.providers.responses import parse_fallback_quotes
from quotemill.plans.serving.envelopes import (
    parse_payloads,
    stored_records,
    validate_requests,
)

NAMES_BY_JSON = {
    "NaN": "NaN",
    '"NaN"': "NaN",
    r'"\"NaN\""': '"NaN"',
    "-Infinity": "-Infinity",
    r'"\"Infinity\""': '"Infinity"',
    **{json.dumps(name): name for name in ('say "hi" ', "\\", '\\"')},
    json.dumps([' "a" ']): json.dumps([' "a" ']),
}
EXPECTED = [(seq, name, 2.5) for seq, name in enumerate(NAMES_BY_JSON.values())]


def make_bodies_df(spark, template: str):
    rows = enumerate(template.replace("NAME", name_json) for name_json in NAMES_BY_JSON)
    return spark.createDataFrame(rows, "seq bigint, body string")


def test_preserves_names_in_messages(spark):
    messages_df = make_bodies_df(spark, '{"symbol": NAME, "price": 2.5}').selectExpr(
        "seq",
        "'financial_data' AS topic",
        "binary('key') AS msg_key",
        "binary(body) AS msg_value",
    )
    decoded_df = decode_messages(messages_df).select("seq", "instrument", "price")
    assert sorted(decoded_df.collect()) == EXPECTED


@pytest.mark.parametrize(
    "read", [stored_records, lambda df: parse_payloads(validate_requests(df))]
)
def test_preserves_names_in_envelopes(spark, read):
    requests_df = make_bodies_df(
        spark, '{"topic": "crypto", "data": {"coin": NAME, "price": 2.5}}'
    )
    assert (
        sorted(read(requests_df).select("seq", "instrument", "price").collect())
        == EXPECTED
    )


def test_preserves_names_in_provider_responses(spark):
    responses_df = make_bodies_df(
        spark, '{"Global Quote": {"01. symbol": NAME, "05. price": "2.5"}}'
    )
    responses_df = responses_df.selectExpr(
        "seq AS cycle_id",
        "'A' AS symbol",
        "200 AS http_status",
        "body",
        "now() AS fetched_at",
    )
    quotes_df = parse_fallback_quotes(responses_df).select(
        "cycle_id", "symbol", "price"
    )
    assert sorted(quotes_df.collect()) == EXPECTED
