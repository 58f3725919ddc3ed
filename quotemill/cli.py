"""The command line: run a job once, or keep a part of the system running."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from quotemill.feeds import FEEDS, POLL_INTERVAL_SECONDS
from quotemill.models import jobs as models
from quotemill.plans.archive import jobs as archive
from quotemill.plans.market import jobs as market
from quotemill.plans.messages import jobs as messages
from quotemill.plans.providers import jobs as providers
from quotemill.plans.quality import jobs as quality
from quotemill.plans.serving import jobs as serving
from quotemill.session import WORKSPACE_SETTING, build_session
from quotemill.sinks.receivers import DryRunReceiver, HttpReceiver
from quotemill.sources.tables import read_table, stream_table
from quotemill.sources.topics import KafkaTopics, MessageLog, TopicFolders
from quotemill.streaming import jobs as streaming
from quotemill.streaming.alerts import Breakouts, PriceJumps
from quotemill.streaming.consumer import retry_failed, run_consumer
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
from quotemill.streaming.report import REFRESH_SECONDS, LiveReport
from quotemill.streaming.runner import StreamSettings, supervise_queries

JOBS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: job
    for module in (
        providers,
        messages,
        serving,
        streaming,
        archive,
        quality,
        market,
        models,
    )
    for name, job in inspect.getmembers(module, inspect.isfunction)
    if job.__module__ == module.__name__ and not name.startswith("_")
}
LIVE_TABLES: dict[str, type[LiveTable]] = {
    "activity_sessions": ActivitySessions,
    "batch_log": BatchLog,
    "breakouts": Breakouts,
    "candles": LiveCandles,
    "delivery_matches": DeliveryMatches,
    "distinct_quotes": DistinctQuotes,
    "feed_health": FeedHealth,
    "latest_quotes": LatestQuotes,
    "price_alerts": PriceJumps,
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a CLI command, creating a Spark session if none is provided."""
    parser = _parser()
    options = parser.parse_args(argv)
    if (
        options.command == "run"
        and options.date
        and not _has_date_parameter(JOBS[options.job])
    ):
        parser.error(f"{options.job} takes no --date")
    if options.command == "list":
        for name, job in JOBS.items():
            print(f"{name:27}{inspect.getdoc(job)}")
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("quotemill").setLevel(logging.INFO)
    try:
        options.action(spark or build_session(f"quotemill {options.command}"), options)
    except KeyboardInterrupt:
        parser.exit(130, "Interrupted. Streams resume from their checkpoints.\n")


def _has_date_parameter(job: Callable) -> bool:
    return any(
        param.annotation is date for param in inspect.signature(job).parameters.values()
    )


def _run(spark: SparkSession, options: argparse.Namespace) -> None:
    if options.workspace:
        spark.conf.set(WORKSPACE_SETTING, options.workspace)
    date_args = [options.date] if options.date else []
    result_df = JOBS[options.job](spark, options.tables, *date_args)
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show(truncate=60)


def _produce(spark: SparkSession, options: argparse.Namespace) -> None:
    topics = _topics(options)
    settings = _settings(options)
    supervise_queries(
        start_producer(spark, options.tables, topics, settings, options.files_per_batch)
    )


def _consume(spark: SparkSession, options: argparse.Namespace) -> None:
    if options.dry_run:
        # Use separate paths; sharing the real checkpoints would mark dry-run envelopes as sent.
        options.output_root += "/dry_run"
        options.checkpoint_root += "/dry_run"
    receiver = DryRunReceiver() if options.dry_run else HttpReceiver(options.push_url)
    run_consumer(spark, _topics(options), receiver, _settings(options))


def _retry(spark: SparkSession, options: argparse.Namespace) -> None:
    receipts_df = retry_failed(
        spark, HttpReceiver(options.push_url), options.output_root
    )
    receipts_df.groupBy("feed", "delivered").count().show()


def _consolidate(spark: SparkSession, options: argparse.Namespace) -> None:
    # Store checkpoints next to the table so that both are moved or deleted together.
    settings = StreamSettings(
        options.tables, f"{options.tables}/_progress", options.interval
    )
    history = QuoteHistory(spark, settings)
    if options.start_from:
        history.seed(read_table(spark, options.start_from, "quote_archive"))
    supervise_queries(history.start(options.output_root))


def _intake(spark: SparkSession, options: argparse.Namespace) -> None:
    supervise_queries(start_intake(_requests(spark, options), _settings(options)))
    print(open_store(spark, options.output_root).outcomes())


def _report(spark: SparkSession, options: argparse.Namespace) -> None:
    LiveReport(spark, options.output_root).refresh()


def _live_report(spark: SparkSession, options: argparse.Namespace) -> None:
    report = LiveReport(spark, options.output_root)
    supervise_queries(
        report.start(options.tables, _settings(options), options.files_per_batch)
    )


def _follow(spark: SparkSession, options: argparse.Namespace) -> None:
    settings = _settings(options)

    def open_table(table_cls: type[LiveTable]) -> LiveTable:
        if table_cls is DeliveryMatches:
            return table_cls(spark, settings, _requests(spark, options))
        table = table_cls(spark, settings)
        if isinstance(table, Breakouts | LatestQuotes):
            table.seed(read_table(spark, options.tables, "quote_archive"))
        return table

    tables = (open_table(LIVE_TABLES[name]) for name in options.live_tables)
    supervise_queries(
        query for table in tables for query in table.start_all(_topics(options))
    )


def _requests(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return stream_table(spark, options.tables, "push_requests", options.files_per_batch)


def _topics(options: argparse.Namespace) -> KafkaTopics | TopicFolders | MessageLog:
    if options.brokers:
        return KafkaTopics(
            options.brokers, dict(pair.split("=", 1) for pair in options.kafka)
        )
    if options.topic_root:
        return TopicFolders(options.topic_root, options.files_per_batch)
    return MessageLog(options.log, options.files_per_batch)


def _settings(options: argparse.Namespace) -> StreamSettings:
    return StreamSettings(
        options.output_root,
        options.checkpoint_root,
        interval_seconds=None if options.once else options.interval,
        lateness_seconds=options.lateness,
        feeds=tuple(
            replace(feed, topic=getattr(options, f"{feed.name}_topic"))
            for feed in FEEDS
        ),
    )


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="quotemill", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, action: Callable, summary: str, needs_tables: bool = True
    ):
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(action=action, lateness=None)
        if needs_tables:
            subparser.add_argument(
                "--tables", required=True, help="folder of the landed tables"
            )
        return subparser

    subparsers.add_parser("list", help="list the jobs")

    run = add_command("run", _run, "run one job over the landed tables")
    run.add_argument("job", choices=JOBS, metavar="job")
    run.add_argument(
        "--output", help="new Parquet folder for the result, instead of a preview"
    )
    run.add_argument(
        "--date",
        type=date.fromisoformat,
        help="first day to keep, to hold out or to load second",
    )
    run.add_argument(
        "--workspace", help="keep the job's tables here, so that a rerun resumes"
    )

    produce = add_command(
        "produce", _produce, "publish the quotes of completed poll cycles"
    )
    _add_stream_options(produce, interval=POLL_INTERVAL_SECONDS)
    _add_topic_options(produce, readable=False)

    consume = add_command(
        "consume", _consume, "archive both topics and push them", needs_tables=False
    )
    _add_stream_options(consume, interval=0)
    _add_topic_options(consume, readable=True)
    target = consume.add_mutually_exclusive_group(required=True)
    target.add_argument("--push-url", help="address that envelopes are posted to")
    target.add_argument(
        "--dry-run", action="store_true", help="send nothing; write to dry_run/"
    )

    retry = add_command(
        "retry", _retry, "send undelivered envelopes again", needs_tables=False
    )
    retry.add_argument(
        "--output-root", required=True, help="the output root of the consumer"
    )
    retry.add_argument(
        "--push-url", required=True, help="address that envelopes are posted to"
    )

    merge = add_command(
        "consolidate", _consolidate, "append newly archived quotes to quote_archive"
    )
    merge.add_argument(
        "--output-root", required=True, help="the output root of the consumer"
    )
    merge.add_argument(
        "--start-from", help="folder of an earlier quote_archive to begin with"
    )
    merge.add_argument(
        "--interval", type=int, help="keep running, with so many seconds per batch"
    )

    _add_stream_options(
        add_command("intake", _intake, "store pushed requests by feed"), interval=0
    )

    report = add_command(
        "report",
        _report,
        "extend the store's charts and JSON export",
        needs_tables=False,
    )
    report.add_argument(
        "--output-root", required=True, help="the output root of the intake"
    )

    live = add_command(
        "live-report", _live_report, "run the intake and keep its report current"
    )
    _add_stream_options(live, interval=REFRESH_SECONDS)

    follow = add_command("follow", _follow, "keep live tables current")
    follow.add_argument("live_tables", nargs="+", choices=LIVE_TABLES)
    follow.add_argument(
        "--lateness", type=int, help="seconds after which keyed state is dropped"
    )
    _add_stream_options(follow, interval=POLL_INTERVAL_SECONDS)
    _add_topic_options(follow, readable=True)
    return parser


def _add_stream_options(parser: argparse.ArgumentParser, interval: int) -> None:
    parser.add_argument(
        "--output-root", required=True, help="folder for the output tables"
    )
    parser.add_argument(
        "--checkpoint-root", required=True, help="folder for saved progress"
    )
    parser.add_argument(
        "--interval",
        type=int,
        default=interval,
        help="seconds per batch (default %(default)s)",
    )
    parser.add_argument(
        "--once", action="store_true", help="work off what is there, then stop"
    )
    parser.add_argument(
        "--files-per-batch", type=int, help="split a backlog of files into batches"
    )
    for feed in FEEDS:
        parser.add_argument(
            f"--{feed.name}-topic", default=feed.topic, help="default %(default)s"
        )


def _add_topic_options(parser: argparse.ArgumentParser, readable: bool) -> None:
    backend = parser.add_mutually_exclusive_group(required=True)
    backend.add_argument("--brokers", help="Kafka bootstrap servers")
    backend.add_argument("--topic-root", help="folder with one folder per topic")
    if readable:
        backend.add_argument(
            "--log", help="folder that holds a landed topic_messages table"
        )
    parser.add_argument(
        "--kafka",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="connector option",
    )
