"""Batch jobs that encode, publish and decode topic messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.feeds import FEEDS
from quotemill.plans.messages import decode, encode
from quotemill.plans.messages.quarantine import QuarantineRouter
from quotemill.session import workspace
from quotemill.sources.tables import read_table
from quotemill.sources.topics import TopicFolders


def quote_encode(spark: SparkSession, folder: str) -> DataFrame:
    """Encode the quotes of all completed cycles as keyed JSON messages without publishing them."""
    messages = encode.encode_cycles(read_table(spark, folder, "poll_cycles"), folder)
    return messages.select(
        F.col("origin_id").alias("cycle_id"),
        "topic",
        decode.key_text().alias("msg_key"),
        decode.value_text().alias("msg_value"),
    )


def topic_sink(spark: SparkSession, folder: str) -> DataFrame:
    """Publish all completed cycles to topic folders in one batch, and read the messages back."""
    messages = encode.encode_cycles(read_table(spark, folder, "poll_cycles"), folder)
    return decode.format_messages(_publish(messages, "backlog"), "cycle_id")


def archive_republish(spark: SparkSession, folder: str) -> DataFrame:
    """Republish the archive to topic folders to backfill a consumer, and read the messages back."""
    messages = encode.encode_archive(read_table(spark, folder, "quote_archive"))
    return decode.format_messages(
        _publish(messages, "archive"), "seq", metrics=["price"]
    )


def quote_coerce(spark: SparkSession, folder: str) -> DataFrame:
    """Decode both topics with doubles, quoted-number coercion and instrument name fallbacks."""
    messages = decode.filter_by_feeds(read_table(spark, folder, "topic_messages"))
    return decode.decode_messages(messages).select(decode.DECODED_COLUMNS)


def decode_strict(spark: SparkSession, folder: str) -> DataFrame:
    """Decode both topics with 32-bit floats and no coercion or fallbacks, to match legacy archives."""
    return decode.decode_float32(read_table(spark, folder, "topic_messages"))


def message_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Route messages to the clean or quarantine partition, and return the quarantined ones."""
    router = QuarantineRouter(spark, workspace(spark, "triage"))
    router.add(read_table(spark, folder, "topic_messages"))
    value_size = F.length("msg_value").cast("long")
    return router.quarantine().select(
        *decode.POSITION_COLUMNS, "reason", value_size.alias("value_bytes")
    )


def _publish(messages: DataFrame, label: str) -> DataFrame:
    spark = messages.sparkSession
    topics = TopicFolders(workspace(spark, f"{label}_topics"))
    topics.create(spark, [feed.topic for feed in FEEDS])
    topics.publish(messages, label)
    return topics.read(spark)
