"""Jobs that stream all available data from the landing tables and return the output."""

import logging
from collections.abc import Iterator
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.feeds import CRYPTO, FINANCIAL, METRICS, Feed
from quotemill.plans.messages.decode import DECODED_COLUMNS, format_messages
from quotemill.session import workspace
from quotemill.sinks.receivers import AcceptingReceiver, DryRunReceiver
from quotemill.sources.tables import read_table, stream_table, table_path
from quotemill.sources.topics import MESSAGE_SCHEMA, MessageLog, TopicFolders
from quotemill.streaming import consumer
from quotemill.streaming.alerts import Breakouts, PriceJumps
from quotemill.streaming.deliveries import DeliveryMatches
from quotemill.streaming.history import QuoteHistory
from quotemill.streaming.intake import open_store, start_intake
from quotemill.streaming.live import LiveTable
from quotemill.streaming.monitors import BatchLog, FeedHealth
from quotemill.streaming.prices import (
    ActivitySessions,
    DistinctQuotes,
    LatestQuotes,
    LiveCandles,
)
from quotemill.streaming.producer import start_producer
from quotemill.streaming.rehearsal import stage_three_runs
from quotemill.streaming.report import LiveReport
from quotemill.streaming.runner import StreamSettings, start_append, supervise_queries
from quotemill.streaming.system import catch_up

logger = logging.getLogger(__name__)

SECOND_RUN_FROM = date(2024, 3, 5)

_ARCHIVE_METADATA_COLUMNS = ("logged_at", "run_no", "logged_date")


def topic_source(spark: SparkSession, folder: str) -> DataFrame:
    """Store the feeds' raw messages from the earliest offset and return them hex-encoded."""
    settings = _settings(spark, "raw_topics")
    messages = MessageLog(folder).stream(spark, settings.topics)
    supervise_queries(start_append(messages, settings, "raw_messages"))
    raw_df = spark.read.schema(MESSAGE_SCHEMA).parquet(settings.output("raw_messages"))
    return raw_df.withColumns({name: F.hex(name) for name in ("msg_key", "msg_value")})


def stream_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Run the producer over the completed cycles, and read the published messages back."""
    settings = _settings(spark, "producer")
    topics = TopicFolders(settings.output("topics"))
    supervise_queries(start_producer(spark, folder, topics, settings))
    return format_messages(topics.read(spark), "cycle_id")


def financial_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Archive the stock topic, including corrupt messages, and read the archive back."""
    return _build_archive(spark, folder, FINANCIAL)


def crypto_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Archive the crypto topic, including corrupt messages, and read the archive back."""
    return _build_archive(spark, folder, CRYPTO)


def parquet_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Archive both topics concurrently and return the union of the two archives."""
    settings = _settings(spark, "archiver")
    consumer.run_archiver(spark, MessageLog(folder), settings)
    return consumer.read_archives(spark, settings.output_root).select(DECODED_COLUMNS)


def checkpoint_resume(
    spark: SparkSession, folder: str, second_run_from: date = SECOND_RUN_FROM
) -> DataFrame:
    """Archive in three runs sharing a checkpoint: backlog, remaining messages, then no new data."""
    settings = _settings(spark, "restarted_archiver")
    message_log = MessageLog(settings.output("landed"), recursive=True)
    for run_no in _stage_message_runs(spark, folder, second_run_from, message_log):
        consumer.run_archiver(spark, message_log, settings, run_no)
    return consumer.read_archives(spark, settings.output_root).select(
        "topic",
        "partition_no",
        "msg_offset",
        "run_no",
        "instrument",
        "price",
        "time_now",
    )


def archive_consolidate(
    spark: SparkSession, folder: str, second_run_from: date = SECOND_RUN_FROM
) -> DataFrame:
    """Ingest the topics into a copy of the quote archive in three runs, and return the new rows."""
    settings = _settings(spark, "history")
    message_log = MessageLog(settings.output("landed"), recursive=True)
    history = QuoteHistory(spark, settings)
    history.seed(read_table(spark, folder, "quote_archive"))
    for run_no in _stage_message_runs(spark, folder, second_run_from, message_log):
        history.catch_up(message_log, run_no)
    return history.appended().select(
        "feed",
        "partition_no",
        "msg_offset",
        "run_no",
        "seq",
        "instrument",
        *METRICS,
        "event_time"
    )


def push_sink(spark: SparkSession, folder: str) -> DataFrame:
    """Push both topics to a dry-run receiver and return all delivery receipts."""
    return consumer.read_receipts(spark, _dry_run_push(spark, folder).output_root)


def push_retry(spark: SparkSession, folder: str) -> DataFrame:
    """Push both topics, then retry the failed deliveries against an accepting receiver."""
    output_root = _dry_run_push(spark, folder).output_root
    return consumer.retry_failed(spark, AcceptingReceiver(), output_root).drop(
        "envelope"
    )


def stream_fanout(spark: SparkSession, folder: str) -> DataFrame:
    """Run the full consumer and return totals to reconcile archives with delivered envelopes."""
    settings = _settings(spark, "consumer")
    consumer.run_consumer(spark, MessageLog(folder), AcceptingReceiver(), settings)
    return consumer.sink_totals(spark, settings)


def store_append(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the push requests into the serving store and return the stored records."""
    settings = _settings(spark, "intake")
    supervise_queries(
        start_intake(stream_table(spark, folder, "push_requests"), settings)
    )
    store = open_store(spark, settings.output_root)
    logger.info("Requests by outcome: %s", store.outcomes())
    return store.read().drop("received_at")


def stream_report(
    spark: SparkSession, folder: str, second_run_from: date = SECOND_RUN_FROM
) -> DataFrame:
    """Append to the store, its price report and its export in three runs, and return the report."""
    settings = _settings(spark, "live_report")
    requests = read_table(spark, folder, "push_requests")
    landing_dir = settings.output("landed")
    path = table_path(landing_dir, "push_requests")
    for run_no in stage_three_runs(requests, "received_at", second_run_from, path):
        report = LiveReport(spark, settings.output_root, run_no)
        supervise_queries(report.start(landing_dir, settings, recursive=True))
    return report.points()


def responses_to_report(spark: SparkSession, folder: str) -> DataFrame:
    """Run the pipeline end to end, from landed responses to a per-instrument report."""
    return catch_up(spark, folder, _settings(spark, "system"))


def batch_count(spark: SparkSession, folder: str) -> DataFrame:
    """Log the size of each micro-batch and return the totals per topic."""
    batch_log = BatchLog(spark, _settings(spark, BatchLog.NAME))
    supervise_queries(batch_log.start(MessageLog(folder)))
    return batch_log.totals()


def stream_feed_health(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each topic's traffic and corrupt message rate over 15-minute sliding windows."""
    return _run_live_table(FeedHealth(spark, _settings(spark, FeedHealth.NAME)), folder)


def stream_candles(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate streamed quotes into five-minute candles for each instrument."""
    return _run_live_table(
        LiveCandles(spark, _settings(spark, LiveCandles.NAME)), folder
    )


def stream_dedupe(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate the quotes streamed from the topics."""
    return _run_live_table(
        DistinctQuotes(spark, _settings(spark, DistinctQuotes.NAME)), folder
    )


def stream_activity_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Group each instrument's quotes into activity sessions."""
    return _run_live_table(
        ActivitySessions(spark, _settings(spark, ActivitySessions.NAME)), folder
    )


def latest_quote_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Seed each instrument's latest quote from the archive, then upsert from the topics."""
    latest_quotes = LatestQuotes(spark, _settings(spark, LatestQuotes.NAME))
    latest_quotes.seed(read_table(spark, folder, "quote_archive"))
    return _run_live_table(latest_quotes, folder).drop("partition_no", "msg_offset")


def stream_price_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Return an alert for each move of 2 percent or more from an instrument's previous price."""
    jumps = PriceJumps(spark, _settings(spark, "price_alerts"))
    supervise_queries(jumps.start_all(MessageLog(folder)))
    return jumps.alerts()


def stream_breakouts(spark: SparkSession, folder: str) -> DataFrame:
    """Return live quotes that break out of their instrument's range of archived daily closes."""
    breakouts = Breakouts(spark, _settings(spark, Breakouts.NAME))
    breakouts.seed(read_table(spark, folder, "quote_archive"))
    return _run_live_table(breakouts, folder)


def stream_push_match(spark: SparkSession, folder: str) -> DataFrame:
    """Report which quotes reached the store within ten minutes, and their delivery latency."""
    settings = _settings(spark, DeliveryMatches.NAME)
    requests = stream_table(spark, folder, "push_requests")
    return _run_live_table(DeliveryMatches(spark, settings, requests), folder)


def _settings(spark: SparkSession, name: str) -> StreamSettings:
    return StreamSettings.one_off(workspace(spark, name))


def _stage_message_runs(
    spark: SparkSession, folder: str, second_run_from: date, target: MessageLog
) -> Iterator[int]:
    path = table_path(target.folder, "topic_messages")
    messages = read_table(spark, folder, "topic_messages")
    return stage_three_runs(messages, "logged_at", second_run_from, path)


def _run_live_table(table: LiveTable, folder: str) -> DataFrame:
    supervise_queries(table.start(MessageLog(folder)))
    return table.read()


def _dry_run_push(spark: SparkSession, folder: str) -> StreamSettings:
    settings = _settings(spark, "push")
    supervise_queries(
        consumer.start_push(spark, MessageLog(folder), feed, DryRunReceiver(), settings)
        for feed in settings.feeds
    )
    return settings


def _build_archive(spark: SparkSession, folder: str, feed: Feed) -> DataFrame:
    settings = _settings(spark, "archiver")
    supervise_queries(consumer.start_archive(spark, MessageLog(folder), feed, settings))
    return consumer.read_archive(spark, feed, settings.output_root).drop(
        *_ARCHIVE_METADATA_COLUMNS
    )
