"""Jobs for envelope processing and the serving store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.feeds import CRYPTO, FINANCIAL
from quotemill.functions import labels
from quotemill.plans.serving import envelopes, report, store
from quotemill.session import workspace
from quotemill.sinks.tables import publish_table
from quotemill.sources.tables import read_table


def feed_project(spark: SparkSession, folder: str) -> DataFrame:
    """Tag each message with its feed and select the fields served by the store."""
    return envelopes.extract_served_records(read_table(spark, folder, "topic_messages"))


def envelope_wrap(spark: SparkSession, folder: str) -> DataFrame:
    """Wrap each message in the JSON envelope used to push it to the store."""
    return envelopes.with_envelope(feed_project(spark, folder)).drop(
        *envelopes.RECORD_COLUMNS
    )


def envelope_validate(spark: SparkSession, folder: str) -> DataFrame:
    """Return each push request's HTTP status and outcome: stored, ignored or rejected."""
    validated = envelopes.validate_requests(read_table(spark, folder, "push_requests"))
    return validated.select("seq", "http_status", "outcome", "feed")


def topic_route(spark: SparkSession, folder: str) -> DataFrame:
    """Return the payload and target feed of each accepted request."""
    validated = envelopes.validate_requests(read_table(spark, folder, "push_requests"))
    return envelopes.filter_accepted_requests(validated).select(
        "seq", "feed", "payload"
    )


def feed_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Load the store in one batch, then read each feed's full history from its partition."""
    record_store = store.RecordStore(spark, workspace(spark, "store"))
    record_store.append(read_table(spark, folder, "push_requests"), batch_id=0)
    records = record_store.read().select("seq", "feed", *envelopes.RECORD_COLUMNS)
    return store.get_feed_history(records, FINANCIAL).unionByName(
        store.get_feed_history(records, CRYPTO)
    )


def feed_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export each feed's full history as JSON Lines and read the files back."""
    path = workspace(spark, "export")
    store.export_feeds(_read_stored_records(spark, folder), path)
    return store.read_export(spark, path)


def price_label(spark: SparkSession, folder: str) -> DataFrame:
    """Format each stored record's price as a dollar label."""
    label = labels.format_price(F.col("price"))
    return _read_stored_records(spark, folder).select(
        "seq", "feed", "price", label.alias("price_label")
    )


def price_report(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the data for both price charts: stored records numbered in arrival order, with price labels."""
    points = report.build_chart_points(_read_stored_records(spark, folder))
    return publish_table(
        points, workspace(spark, "price_report"), partition_by=["feed"]
    )


def store_replay_dedupe(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the stored records after removing duplicates caused by sender restarts and retries."""
    deduplicated = store.deduplicate_records(_read_stored_records(spark, folder))
    return publish_table(
        deduplicated, workspace(spark, "clean_store"), partition_by=["feed"]
    )


def coin_id_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Recover missing coin names for stored records from the topic messages."""
    messages = read_table(spark, folder, "topic_messages")
    return store.recover_coin_names(_read_stored_records(spark, folder), messages)


def push_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile the store against the topics, counting missing and surplus quotes."""
    return store.reconcile(
        _read_stored_records(spark, folder), read_table(spark, folder, "topic_messages")
    )


def _read_stored_records(spark: SparkSession, folder: str) -> DataFrame:
    return envelopes.stored_records(read_table(spark, folder, "push_requests"))
