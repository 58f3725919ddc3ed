"""Decode messages into typed quotes. All transformations are shuffle-free and support streaming."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemill.feeds import (
    FEEDS,
    METRICS,
    Feed,
    feed_of_topic,
    member_name,
    select_by_feed,
)
from quotemill.functions.evaluation import with_non_inlined_column
from quotemill.functions.json_objects import (
    decode_text,
    parse_marked,
    unmarked,
    with_fields,
)
from quotemill.functions.numbers import parse_number
from quotemill.functions.times import parse_timestamp

POSITION_COLUMNS = ["topic", "partition_no", "msg_offset"]
DECODED_COLUMNS = [
    *POSITION_COLUMNS,
    "instrument",
    *METRICS,
    "time_now",
    "event_time",
    "is_corrupt",
]


def value_text() -> Column:
    """Return the message value as a string, or null if it is not valid UTF-8."""
    return F.try_validate_utf8(F.col("msg_value").cast("string"))


def key_text(key: Column | None = None) -> Column:
    """Return ``key`` (default: ``msg_key``) as a string, replacing invalid UTF-8 bytes."""
    return F.make_valid_utf8((F.col("msg_key") if key is None else key).cast("string"))


def filter_by_feeds(messages: DataFrame, feeds: Sequence[Feed] = FEEDS) -> DataFrame:
    """Filter messages to the given feeds' topics and add the feed name as ``feed``."""
    topic = F.col("topic")
    filtered = messages.where(topic.isin(*[feed.topic for feed in feeds]))
    return filtered.withColumn("feed", feed_of_topic(topic, feeds))


def decode_messages(
    messages: DataFrame, feeds: Sequence[Feed] = FEEDS, metrics: Sequence[str] = METRICS
) -> DataFrame:
    """Add ``feed``, ``instrument``, the metrics, ``time_now``, ``event_time`` and ``is_corrupt``.

    No messages are dropped; those on unknown topics get a null feed. Numbers may be quoted and are
    parsed as doubles. The instrument falls back to the message key, so even a corrupt message
    usually has one. Number parsing dominates the cost, so request only the ``metrics`` you need.
    """
    fields = ("coin", "symbol", "time_now", *map(member_name, metrics))
    messages_with_feed = messages.withColumn(
        "feed", feed_of_topic(F.col("topic"), feeds)
    )
    body = F.col("_body")

    def extract_instrument(feed: Feed) -> Column:
        instrument_id = F.coalesce(*[body[field] for field in feed.id_members])
        return F.coalesce(decode_text(instrument_id), key_text())

    def parse_metric(name: str) -> Column:
        feed_has_metric = F.col("feed").isin(
            [feed.name for feed in feeds if name in feed.metrics]
        )
        return F.when(feed_has_metric, parse_number(body[member_name(name)]))

    decoded_columns = {
        "instrument": select_by_feed(extract_instrument, feeds),
        **{name: parse_metric(name) for name in metrics},
        "time_now": decode_text(body["time_now"]),
        "event_time": parse_timestamp(body["time_now"]),
        "is_corrupt": body.isNull(),
    }
    return (
        with_fields(messages_with_feed, "_body", value_text(), fields)
        .withColumns(decoded_columns)
        .drop("_body")
    )


def decode_feed(messages: DataFrame, feed: Feed) -> DataFrame:
    """Decode one feed's messages into its archive schema."""
    return decode_messages(
        filter_by_feeds(messages, [feed]), [feed], feed.metrics
    ).select(
        "partition_no",
        "msg_offset",
        F.col("instrument").alias(feed.id_column),
        *feed.metrics,
        "time_now",
        "event_time",
        "is_corrupt",
        "logged_at",
    )


def decode_valid_quotes(
    messages: DataFrame,
    feeds: Sequence[Feed] = FEEDS,
    metrics: Sequence[str] = ("price",),
) -> DataFrame:
    """Decode messages and keep those with an instrument, a valid timestamp and a positive price."""
    return decode_messages(filter_by_feeds(messages, feeds), feeds, metrics).where(
        F.col("instrument").isNotNull()
        & F.col("event_time").isNotNull()
        & (F.col("price") > 0)
    )


def decode_float32(messages: DataFrame, feeds: Sequence[Feed] = FEEDS) -> DataFrame:
    """Decode with 32-bit floats and no coercion or fallbacks, to match archives written that way.

    Quoted numbers become null, precision is lost, and a coin sent as ``symbol`` has a null name.
    """
    columns = ["symbol", "coin", *METRICS, "time_now"]

    def parse_declared_field(column: str) -> Column:
        field = member_name(column)
        feeds_with_field = [feed.name for feed in feeds if field in feed.members]
        parser = _parse_float32 if column in METRICS else unmarked
        return F.when(
            F.col("feed").isin(feeds_with_field), parser(F.col("body")[field])
        ).alias(column)

    body = parse_marked(value_text(), [*map(member_name, columns)])
    parsed = with_non_inlined_column(filter_by_feeds(messages, feeds), "body", body)
    return parsed.select(*POSITION_COLUMNS, *map(parse_declared_field, columns))


def format_messages(
    messages: DataFrame, origin_column: str, metrics: Sequence[str] = METRICS
) -> DataFrame:
    """Render messages encoded by this library as text, alongside their parsed JSON fields."""
    metrics_ddl = "".join(f"`{member_name(name)}` double, " for name in metrics)
    value = F.col("msg_value").cast("string")
    body = F.from_json(value, f"symbol string, {metrics_ddl}time_now string")
    columns = ["symbol", *metrics, "time_now"]
    return with_non_inlined_column(messages, "members", body).select(
        F.col("origin_id").alias(origin_column),
        "topic",
        key_text().alias("msg_key"),
        value.alias("msg_value"),
        *[F.col("members")[member_name(name)].alias(name) for name in columns],
    )


def _parse_float32(marked: Column) -> Column:
    """Parse an unquoted number as a 32-bit float. NaN and infinity may be quoted or unquoted."""
    content = F.btrim(marked, F.lit('" '))
    is_number = ~marked.startswith(" ") | marked.isin(" NaN", " Infinity", " -Infinity")
    return F.when(is_number, content.try_cast("float"))
