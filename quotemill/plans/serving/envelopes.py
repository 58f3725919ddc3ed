"""Build, validate and route envelopes of the form ``{"topic": feed, "data": record}``."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemill.feeds import FEEDS, Feed, select_by_feed
from quotemill.functions.evaluation import evaluate_once, with_non_inlined_column
from quotemill.functions.json_objects import (
    decode_text,
    build_members_schema,
    get_member_content,
    get_member_json,
    parse_fields,
    parse_members,
    to_json_object,
)
from quotemill.functions.numbers import parse_number
from quotemill.plans.messages.decode import decode_messages, filter_by_feeds

RECORD_COLUMNS = ["instrument", "price", "volume", "time_now"]

_FEED_NAMES = [feed.name for feed in FEEDS]
_RECORD_TYPE = build_members_schema(
    [*[feed.id_column for feed in FEEDS], "price", "volume", "time_now"]
)


def extract_served_records(
    messages: DataFrame, feeds: Sequence[Feed] = FEEDS
) -> DataFrame:
    """Decode messages and select the fields served by the store. Corrupt messages are kept."""
    decoded = decode_messages(
        filter_by_feeds(messages, feeds), feeds, metrics=["price", "volume"]
    )
    return decoded.select("feed", "partition_no", "msg_offset", *RECORD_COLUMNS)


def record_fields(feed: Feed) -> dict[str, Column]:
    """Map a served record's JSON field names to expressions over ``RECORD_COLUMNS``."""
    return {
        feed.id_column: F.col("instrument"),
        "price": F.col("price"),
        "volume": F.col("volume"),
        "time_now": F.col("time_now"),
        "topic": F.lit(feed.name),
    }


def with_envelope(records: DataFrame) -> DataFrame:
    """Add an ``envelope`` column containing each record wrapped in its JSON envelope."""

    def build_envelope(feed: Feed) -> Column:
        data = F.struct(
            *[value.alias(name) for name, value in record_fields(feed).items()]
        )
        return to_json_object({"topic": F.lit(feed.name), "data": data})

    return records.withColumn("envelope", select_by_feed(build_envelope))


def validate_requests(requests: DataFrame) -> DataFrame:
    """Add ``http_status`` and ``outcome`` to each request, plus ``feed`` and ``payload`` if accepted.

    A ``body`` must contain ``topic`` and ``data`` (null values are allowed) or it is rejected with
    400. A request whose topic does not exactly match a feed name is ignored but still gets 200.
    The payload is the unvalidated JSON text of ``data``.
    """
    body, members = F.col("body"), F.col("_members")
    topic = get_member_content(members, "topic")
    is_complete = _has_required_fields(members)
    is_accepted = is_complete & topic.isin(_FEED_NAMES)
    result_columns = {
        "http_status": F.when(is_complete, 200).otherwise(400),
        "outcome": F.when(is_accepted, "stored")
        .when(is_complete, "ignored")
        .otherwise("rejected"),
        "feed": F.when(is_accepted, topic),
        "payload": F.when(is_accepted, get_member_json(body, members, "data")),
    }
    parsed = with_non_inlined_column(requests, "_members", parse_members(body))
    return parsed.withColumns(result_columns).drop("body", "_members")


def filter_accepted_requests(validated: DataFrame) -> DataFrame:
    """Return the validated requests that were accepted for storage."""
    return validated.where(F.col("feed").isNotNull()).drop("http_status", "outcome")


def parse_payloads(validated: DataFrame) -> DataFrame:
    """Parse each payload into ``RECORD_COLUMNS``, with null for missing or invalid fields."""
    parsed = with_non_inlined_column(
        validated, "_record", parse_fields(F.col("payload"), _RECORD_TYPE)
    )
    return parsed.withColumns(_record_columns(F.col("_record"))).drop("_record")


def stored_records(requests: DataFrame) -> DataFrame:
    """Parse accepted requests into ``feed``, ``RECORD_COLUMNS`` and the payload's ``is_object`` flag.

    Equivalent to validating and routing requests, then parsing their payloads. The raw payload
    text is not needed, so a typical envelope is parsed only once.
    """
    body, envelope = F.col("body"), F.col("_envelope")

    def parse_from_members(members: Column) -> Column:
        topic = get_member_content(members, "topic")
        data = parse_fields(get_member_json(body, members, "data"), _RECORD_TYPE)
        return F.when(
            _has_required_fields(members),
            F.struct(topic.alias("topic"), data.alias("data")),
        )

    fast_path = parse_fields(body, f"struct<topic:string,data:{_RECORD_TYPE}>")
    parsed = F.coalesce(
        evaluate_once(
            fast_path, lambda result: F.when(result["data"].isNotNull(), result)
        ),
        evaluate_once(parse_members(body), parse_from_members),
    )
    return (
        with_non_inlined_column(requests, "_envelope", parsed)
        .withColumns(
            {"feed": envelope["topic"], "is_object": envelope["data"].isNotNull()}
        )
        .where(F.col("feed").isin(_FEED_NAMES))
        .withColumns(_record_columns(envelope["data"]))
        .drop("body", "_envelope")
    )


def _has_required_fields(members: Column) -> Column:
    names = F.map_keys(members)
    return F.array_contains(names, "topic") & F.array_contains(names, "data")


def _record_columns(record: Column) -> dict[str, Column]:
    return {
        "instrument": select_by_feed(lambda feed: decode_text(record[feed.id_column])),
        "price": parse_number(record["price"]),
        "volume": parse_number(record["volume"]),
        "time_now": decode_text(record["time_now"]),
    }
