"""End-to-end pipeline, from landed provider responses to the instrument report."""

from collections.abc import Iterator
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quotemill.plans.serving.envelopes import extract_served_records, with_envelope
from quotemill.plans.serving.report import summarise_instruments
from quotemill.sources.topics import TopicFolders
from quotemill.streaming.consumer import start_archive
from quotemill.streaming.intake import open_store, start_intake
from quotemill.streaming.producer import start_producer
from quotemill.streaming.runner import StreamSettings, supervise_queries


def catch_up(spark: SparkSession, data_dir: str, settings: StreamSettings) -> DataFrame:
    """Process pending poll cycles into the topics, archives and store, and return the report.

    Each stage has its own checkpoint. Envelopes go directly to the intake rather than over the
    network, so every quote is stored exactly once.
    """
    settings = replace(settings, interval_seconds=None)
    topics = TopicFolders(settings.output("topics"))

    def start_consumers() -> Iterator[StreamingQuery]:
        yield start_intake(
            _to_push_requests(topics.stream(spark, settings.topics), settings), settings
        )
        for feed in settings.feeds:
            yield start_archive(spark, topics, feed, settings)

    supervise_queries(start_producer(spark, data_dir, topics, settings))
    supervise_queries(start_consumers())
    return summarise_instruments(open_store(spark, settings.output_root).read())


def _to_push_requests(messages: DataFrame, settings: StreamSettings) -> DataFrame:
    """Convert topic messages to push requests, with the envelope as the request body.

    The offset can serve as ``seq`` because TopicFolders offsets are unique across a topic's
    partitions.
    """
    return with_envelope(extract_served_records(messages, settings.feeds)).select(
        F.col("msg_offset").alias("seq"),
        F.current_timestamp().alias("received_at"),
        F.col("envelope").alias("body"),
    )
