"""Test column expressions against plain Python equivalents. Malformed inputs are synthetic."""

import json
import math
from datetime import UTC, date, datetime
from decimal import ROUND_HALF_UP, Context, Decimal

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quotemill.functions.json_objects import (
    build_members_schema,
    explode_members,
    get_member_content,
    get_member_json,
    parse_marked,
    parse_members,
    parse_object,
    unmarked,
)
from quotemill.functions.labels import format_price
from quotemill.functions.numbers import log2_bucket, parse_number, percentage_change
from quotemill.functions.times import (
    floor_time,
    format_timestamp,
    parse_timestamp,
    utc_date,
)
from tests.support import collect_rows

few_examples = hypothesis_settings(
    max_examples=12, deadline=None, database=None, derandomize=True
)

edge_case_text = st.text('"\\ ,:[]{}\né\U0001f600', max_size=6) | st.sampled_from(
    ["NaN", "-Infinity", "+INF", '{"a":1}', ':"NaN"']
)
json_values = st.recursive(
    st.none() | st.booleans() | st.integers() | st.floats() | edge_case_text,
    lambda children: st.lists(children, max_size=3)
    | st.dictionaries(edge_case_text, children, max_size=3),
    max_leaves=5,
)


@pytest.fixture(scope="module")
def x(spark):
    """Return the input column populated by :func:`evaluate`."""
    return F.col("x")


def evaluate(spark, expression, values, arrow_type=None):
    df = spark.createDataFrame(pa.table({"x": pa.array(values, arrow_type)}))
    return [row["y"] for row in collect_rows(df.select(expression.alias("y")))]


@pytest.mark.parametrize("kind", [build_members_schema(["a"]), "map<string,string>"])
def test_parse_object_accepts_only_a_single_well_formed_object(spark, x, kind):
    valid_inputs = [
        "{}",
        ' {"a": NaN}\n',
        '{"b": [-Infinity]}',
        '{"a": "+INF"}',
        '{"a": 1e999}',
    ]
    invalid_inputs = [
        *[
            None,
            "",
            " ",
            "null",
            "1",
            '"{}"',
            "[]",
            '[{"a": 1}]',
            '{"a": 1',
            '{"a": 1,}',
        ],
        *[
            '{"a": 1} x',
            '{"a": 1}{"a": 2}',
            '{"a": 1},{"a": 2}',
            '{"a": 1}]}',
            "{'a': 1}",
        ],
        *[
            '{"a": 01}',
            '{"a": +INF}',
            '{"b": +Infinity}',
            '{"a": "x\t,"b": 1}',
            "{a: 1}",
        ],
        *[
            '{"a": 1}],"x":[1',
            '{"a": 1}],"closed":true} junk',
            '{}],"values":[{"a": 1}',
        ],
        *['{"a": 1},{"a": "s"}]}', '{"a": 1},null],"x":[1', '{"a": [1'],
    ]
    is_object = parse_object(x, kind).isNotNull()
    assert evaluate(spark, is_object, valid_inputs) == [True] * len(valid_inputs)
    assert evaluate(spark, is_object, invalid_inputs) == [False] * len(invalid_inputs)


def test_json_keys_are_case_sensitive_and_duplicates_use_last_value(spark, x):
    texts = [
        '{"A": 1}',
        '{"a": 1, "a": 2}',
        '{"a": 1, "a": null}',
        '{"a": "INFY"}',
        '{"a": ""}',
    ]
    expected = [None, "2", None, "INFY", ""]
    assert (
        evaluate(spark, parse_object(x, build_members_schema(["a"]))["a"], texts)
        == expected
    )
    assert evaluate(spark, get_member_content(parse_members(x), "a"), texts) == expected


def test_parse_object_does_not_truncate_long_values(spark, x):
    text = json.dumps({"a": "x" * 21_000_000})
    assert evaluate(
        spark, F.length(parse_object(x, build_members_schema("a"))["a"]), [text]
    ) == [21_000_000]


@few_examples
@given(st.lists(json_values, min_size=25, max_size=25))
def test_get_member_json_preserves_any_value(spark, x, values):
    texts = [json.dumps({"other": "x", "a": value}) for value in values]
    actual = evaluate(spark, get_member_json(x, parse_members(x), "a"), texts)
    assert [json.dumps(json.loads(text or "null")) for text in actual] == [
        *map(json.dumps, values)
    ]


@few_examples
@given(st.lists(edge_case_text, min_size=25, max_size=25))
def test_marked_strings_round_trip_regardless_of_escaping(spark, x, strings):
    def encode_with_unicode_escapes(string):
        code_units = string.encode("utf-16-be").hex(" ", 2).split()
        return '"' + "".join(f"\\u{unit}" for unit in code_units) + '"'

    strings = [*strings, r"\u0022 "]
    texts = [
        f'{{"a": {encode(value)}}}'
        for encode in (json.dumps, encode_with_unicode_escapes)
        for value in strings
    ]
    assert evaluate(spark, unmarked(parse_marked(x, ["a"])["a"]), texts) == strings * 2


def test_explode_members_returns_distinct_keys_with_types(spark, x):
    text = '{"s": 1, "s": "1", "n": NaN, "q": "NaN", "b": false, "z": null, "l": [], "o\\"": {}}'
    members_df = explode_members(spark.createDataFrame(pa.table({"x": [text]})), x)
    assert sorted(
        (row["member_name"], row["json_type"]) for row in collect_rows(members_df)
    ) == [
        ("b", "boolean"),
        ("l", "array"),
        ("n", "number"),
        ('o"', "object"),
        ("q", "string"),
        ("s", "string"),
        ("z", "null"),
    ]


def test_parse_number_accepts_only_finite_decimals(spark, x):
    valid_cases = {
        "189.8400": 189.84,
        "52164537": 52164537.0,
        "-1E-3": -0.001,
        "+2": 2.0,
        ".5": 0.5,
    }
    invalid_inputs = [
        None,
        "",
        "N/A",
        "1,5",
        " 1",
        "1\n",
        "1d",
        "0x10",
        "NaN",
        "Infinity",
        "1e999",
        "-",
    ]
    assert evaluate(spark, parse_number(x), list(valid_cases)) == list(
        valid_cases.values()
    )
    assert evaluate(spark, parse_number(x), invalid_inputs) == [None] * len(
        invalid_inputs
    )


def test_percentage_change_is_null_for_zero_or_null_baseline(spark, x):
    change = percentage_change(F.lit(125.0), x)
    assert evaluate(spark, change, [100.0, 0.0, None]) == [25.0, None, None]


def test_log2_bucket_boundaries_are_powers_of_two(spark, x):
    sizes = [None, 0.0, 0.9, 1.0, 1.9, 2.1, 5.0, math.inf]
    assert evaluate(spark, log2_bucket(x, 1.0, 3), sizes) == [None, 0, 0, 1, 1, 2, 3, 3]


def test_format_price_edge_cases(spark, x):
    labels_by_price = {
        67000.5: "$67000.50",
        0.125: "$0.13",
        1.005: "$1.00",
        -2.0: "$-2.00",
        -0.0: "$0.00",
        -0.001: "$-0.00",
        99.999: "$100.00",
        1e23: "$99999999999999991611392.00",
        math.nan: None,
        None: None,
    }
    assert evaluate(spark, format_price(x), list(labels_by_price)) == list(
        labels_by_price.values()
    )


@few_examples
@given(
    st.lists(
        st.floats(allow_nan=False, allow_infinity=False)
        | st.integers(0, 10**7).map(lambda thousandths: thousandths / 1000),
        min_size=100,
        max_size=100,
    )
)
def test_format_price_rounds_exact_float_value_half_up(spark, x, prices):
    def expected_label(price):
        rounded_price = Decimal(abs(price)).quantize(
            Decimal("0.01"), ROUND_HALF_UP, Context(prec=400)
        )
        return f"${'-' if price < 0 else ''}{rounded_price:f}"

    assert evaluate(spark, format_price(x), prices) == [*map(expected_label, prices)]


def test_timestamp_parse_and_format_round_trip(spark, x):
    timestamps = ["2024-03-10 02:30:00", "2024-11-03 01:30:00", "0001-01-01 00:00:00"]
    timestamps += ["2024-02-29 23:59:59", "1582-10-10 12:00:00", "9999-12-31 23:59:59"]
    assert (
        evaluate(spark, format_timestamp(parse_timestamp(x)), timestamps) == timestamps
    )


def test_parse_timestamp_returns_null_for_invalid_formats_and_values(spark, x):
    texts = [None, "", "2024-03-04", "2024-03-04T10:00:00", "2024-3-4 10:00:00"]
    texts += ["2024-03-04 10:00:00.5", "2024-03-04 10:00:00\n", "0000-01-01 00:00:00"]
    texts += ["2023-02-29 10:00:00", "2024-03-04 24:00:00", "2024-03-04 23:59:60"]
    assert evaluate(spark, parse_timestamp(x), texts) == [None] * len(texts)


def test_pre_epoch_timestamps_are_floored(spark, x):
    timestamps = [datetime(1969, 12, 31, 23, 59, 59, 999_999, UTC)]
    assert evaluate(spark, utc_date(x), timestamps) == [date(1969, 12, 31)]
    assert evaluate(spark, format_timestamp(x), timestamps) == ["1969-12-31 23:59:59"]
    assert evaluate(spark, format_timestamp(floor_time(x, 3600)), timestamps) == [
        "1969-12-31 23:00:00"
    ]
