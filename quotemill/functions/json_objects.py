"""Strict parsing and serialisation of JSON objects.

Input is valid only if the entire text is a single well-formed JSON object. Unquoted ``NaN``,
``Infinity`` and ``-Infinity`` are allowed, keys are case-sensitive, and duplicate keys resolve to
the last value. A member's *content* is the unquoted value for a string, null for a JSON null, and
the JSON text for any other type.

Use ``evaluation.with_non_inlined_column`` to add a parsed column to a DataFrame. Otherwise Catalyst
inlines the parse into every filter that references the result.
"""

import re
import secrets
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemill.functions.evaluation import evaluate_once, with_non_inlined_column

_UNLIMITED = str(2**31 - 1)
_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "true",
    "columnNameOfCorruptRecord": "unreadable",
    "maxNestingDepth": _UNLIMITED,
    "maxNumLen": _UNLIMITED,
    "maxStringLen": _UNLIMITED,
}
_MEMBERS_SCHEMA = "map<string,string>"

# Marks both ends of the JSON wrapper added around the input. It is random so that a crafted
# payload cannot close the wrapper early and forge its ending.
_SENTINEL = f"s{secrets.token_hex(8)}"

# Spark's parser also accepts unquoted +INF, -INF and +Infinity. These escaped forms are equivalent
# inside a string but cause a parse error outside one.
_ESCAPED_INFINITIES = {"INF": r"IN\u0046", "+Inf": r"+In\u0066"}
_NORMALISED_ESCAPES = {r"\\": r"\u005c", r"\u0022": r"\""}
_TAGGED_QUOTES = {**_NORMALISED_ESCAPES, r"\"": rf"\"{_SENTINEL}"}


def to_json_object(members: Mapping[str, Column]) -> Column:
    """Serialise the members as a JSON object, including null values."""
    record = F.struct(*[value.alias(name) for name, value in members.items()])
    return F.to_json(record, {"ignoreNullFields": "false"})


def build_members_schema(names: Iterable[str]) -> str:
    """Build a DDL struct schema with one string field per member name."""
    return f"struct<{','.join(f'`{name}`:string' for name in names)}>"


def parse_object(text: Column, schema: str) -> Column:
    """Parse a JSON object into a struct or map, or null if it is invalid or violates the schema.

    A map's values and a struct's first field must be strings.
    """
    first_field = re.match(r"struct<`?([^`:]+)", schema)
    sentinel_key = first_field[1] if first_field else "end"
    # from_json ignores anything after the first value. To detect trailing content, wrap the input
    # in an array and check that the second element is the sentinel object.
    prefix = f'{{"{_SENTINEL}":['
    suffix = f',{{"{sentinel_key}":"{_SENTINEL}"}}]}}'
    wrapped = F.concat(
        F.lit(prefix), _replace_all(text, _ESCAPED_INFINITIES), F.lit(suffix)
    )

    def unwrap(wrapper: Column) -> Column:
        values = wrapper[_SENTINEL]
        is_single_value = (F.size(values) == 2) & (
            F.get(values, 1)[sentinel_key] == _SENTINEL
        )
        return F.when(
            is_single_value & wrapper["unreadable"].isNull(), F.get(values, 0)
        )

    wrapper_schema = f"{_SENTINEL} array<{schema}>, unreadable string"
    return evaluate_once(F.from_json(wrapped, wrapper_schema, _JSON_OPTIONS), unwrap)


def parse_members(text: Column) -> Column:
    """Parse a JSON object into a map of member name to content, or null if it is invalid.

    Duplicate keys are kept in the map, so use :func:`get_member_content` for lookups.
    """
    return parse_object(text, _MEMBERS_SCHEMA)


def parse_marked(text: Column, names: Sequence[str]) -> Column:
    """Parse the named members as *marked* contents, where a leading space identifies a string.

    This distinguishes quoted from unquoted numbers. Use :func:`unmarked` to restore the content.
    """
    marked = parse_object(
        _mark_strings(text), build_members_schema(f" {name}" for name in names)
    )
    return marked.cast(build_members_schema(names))


def unmarked(marked: Column) -> Column:
    """Remove string markers to restore the original content."""
    # Spark's parser adds quotes around unquoted NaN and infinities; real strings have the marker.
    unquoted = F.regexp_replace(marked, r'(?<![^:,\[])"(NaN|-?Infinity)"', "$1")
    content = (
        F.when(marked.startswith(" "), F.substr(marked, F.lit(2)))
        .when(marked.contains('"'), unquoted)
        .otherwise(marked)
    )
    return F.replace(content, F.lit('" '), F.lit('"'))


def parse_fields(text: Column, schema: str) -> Column:
    """Parse like :func:`parse_object`, for contents read as numbers or with :func:`decode_text`.

    Quotes inside strings are tagged to distinguish them from the quotes Spark's parser adds around
    unquoted NaN and infinities.
    """
    return parse_object(_replace_all(text, _TAGGED_QUOTES), schema)


def with_fields(
    df: DataFrame, alias: str, text: Column, names: Iterable[str]
) -> DataFrame:
    """Add a struct of the named members using :func:`parse_fields`; null for invalid objects."""
    return with_non_inlined_column(
        df, alias, parse_fields(text, build_members_schema(names))
    )


def decode_text(content: Column) -> Column:
    """Restore the original text of a value returned by :func:`parse_fields`."""
    is_non_finite = content.isin('"NaN"', '"Infinity"', '"-Infinity"')
    return F.replace(content, F.when(is_non_finite, '"').otherwise(_SENTINEL))


def get_member_content(members: Column, name: Column | str) -> Column:
    """Return the content of the last member with this name, or null if it is missing."""
    matches = F.map_filter(members, lambda key, _value: key == name)
    return F.try_element_at(F.map_values(matches), F.lit(-1))


def get_member_json(text: Column, members: Column, name: str) -> Column:
    """Return a member as JSON text (strings stay quoted), or null if it is missing or null.

    ``members`` must be the result of calling :func:`parse_members` on ``text``.
    """

    def to_json_text(content: Column) -> Column:
        def restore_json(marked: Column) -> Column:
            quoted = F.btrim(F.to_json(F.array(content)), F.lit("[]"))
            return F.when(marked.startswith(" "), quoted).otherwise(unmarked(marked))

        # A string cannot contain a quote without a backslash, so the common case skips reparsing.
        is_plain_object = content.startswith('{"') & ~(
            text.contains("\\") | content.contains("NaN") | content.contains("Infinity")
        )
        marked = get_member_content(parse_members(_mark_strings(text)), f" {name}")
        return F.when(content.isNull() | is_plain_object, content).otherwise(
            evaluate_once(marked, restore_json)
        )

    return evaluate_once(get_member_content(members, name), to_json_text)


def explode_members(df: DataFrame, text: Column) -> DataFrame:
    """Explode objects to one row per member with ``member_name``, ``content`` and ``json_type``."""
    names = F.map_keys("_members")
    has_duplicates = F.size(F.array_distinct(names)) < F.size(names)
    reversed_names = F.col("_names_backwards")
    last_index = F.size(reversed_names) - F.array_position(
        reversed_names, F.col("_name")
    )
    return (
        with_non_inlined_column(df, "_members", parse_members(_mark_strings(text)))
        .withColumn("_names_backwards", F.when(has_duplicates, F.reverse(names)))
        .select("*", F.posexplode("_members").alias("_index", "_name", "_content"))
        .where(reversed_names.isNull() | (F.col("_index") == last_index))
        .select(
            *df.columns,
            unmarked(F.col("_name")).alias("member_name"),
            unmarked(F.col("_content")).alias("content"),
            _infer_json_type(F.col("_content")).alias("json_type"),
        )
    )


def _mark_strings(text: Column) -> Column:
    """Mark JSON strings by inserting a space after every double quote.

    The space is ignored after a closing quote and becomes the first character after an opening
    quote. Escapes are normalised first so that every embedded quote also gets a space, which keeps
    the marking reversible.
    """
    return F.replace(_replace_all(text, _NORMALISED_ESCAPES), F.lit('"'), F.lit('" '))


def _replace_all(text: Column, replacements: Mapping[str, str]) -> Column:
    for old, new in replacements.items():
        text = F.replace(text, F.lit(old), F.lit(new))
    return text


def _infer_json_type(marked: Column) -> Column:
    first_char = F.substring(marked, 1, 1)
    return (
        F.when(marked.isNull(), "null")
        .when(first_char == " ", "string")
        .when(first_char == "{", "object")
        .when(first_char == "[", "array")
        .when(first_char.isin("t", "f"), "boolean")
        .otherwise("number")
    )
