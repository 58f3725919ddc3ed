"""Consumer that archives each topic to Parquet and pushes its envelopes to the serving store."""

from collections.abc import Iterator, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quotemill.feeds import FEEDS, Feed
from quotemill.functions.times import utc_date
from quotemill.plans.messages.decode import decode_feed
from quotemill.plans.serving.envelopes import (
    RECORD_COLUMNS,
    extract_served_records,
    stored_records,
    with_envelope,
)
from quotemill.sinks.receivers import Receiver, deliver
from quotemill.sinks.tables import VersionedTable
from quotemill.sources.topics import MessageSource
from quotemill.streaming.runner import StreamSettings, start_append, supervise_queries

MESSAGE_ID_COLUMNS = ["feed", "partition_no", "msg_offset"]
RECEIPT_SCHEMA = (
    "feed string, partition_no int, msg_offset bigint, envelope string, instrument string, "
    "price double, volume double, time_now string, http_status int, delivered boolean"
)


def start_archive(
    spark: SparkSession,
    source: MessageSource,
    feed: Feed,
    settings: StreamSettings,
    run_no: int | None = None,
) -> StreamingQuery:
    """Decode a feed's messages and append them all to its archive, partitioned by arrival date.

    ``run_no`` is stored with each row, to trace it to the deployment or restart that wrote it.
    """
    decoded_df = decode_feed(source.stream(spark, [feed.topic]), feed).withColumns(
        {
            "run_no": F.lit(run_no).cast("int"),
            "logged_date": utc_date(F.col("logged_at")),
        }
    )
    return start_append(
        decoded_df, settings, f"{feed.name}_data", partition_by=["logged_date"]
    )


def read_archive(
    spark: SparkSession, feed: Feed, output_root: str, streaming: bool = False
) -> DataFrame:
    """Read a feed's archive. When streaming, each batch contains all newly committed rows."""
    schema = (
        f"partition_no int, msg_offset bigint, {feed.id_column} string, "
        f"{', '.join(f'{metric} double' for metric in feed.metrics)}, time_now string, "
        "event_time timestamp, is_corrupt boolean, logged_at timestamp, run_no int, "
        "logged_date date"
    )
    reader = spark.readStream if streaming else spark.read
    return reader.schema(schema).parquet(f"{output_root}/{feed.name}_data")


def read_archives(
    spark: SparkSession,
    output_root: str,
    feeds: Sequence[Feed] = FEEDS,
    streaming: bool = False,
) -> DataFrame:
    """Union the feeds' archives, with ``feed``, ``topic`` and ``instrument`` columns."""
    archives = [
        read_archive(spark, feed, output_root, streaming)
        .withColumnRenamed(feed.id_column, "instrument")
        .withColumns({"feed": F.lit(feed.name), "topic": F.lit(feed.topic)})
        for feed in feeds
    ]
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), archives
    )


def start_push(
    spark: SparkSession,
    source: MessageSource,
    feed: Feed,
    receiver: Receiver,
    settings: StreamSettings,
) -> StreamingQuery:
    """Send every message of a feed to the receiver, and append a receipt for each.

    A failed delivery is recorded and does not stop the others, unless the receiver detects a store
    outage. Completed batches are never resent; an interrupted batch is resent with the same IDs.
    """
    envelopes = with_envelope(
        extract_served_records(source.stream(spark, [feed.topic]), [feed])
    )
    return start_append(
        _deliver_envelopes(envelopes, receiver), settings, f"{feed.name}_receipts"
    )


def read_receipts(spark: SparkSession, output_root: str) -> DataFrame:
    """Read the first-attempt delivery receipts for all feeds."""
    reader = spark.read.schema(RECEIPT_SCHEMA)
    receipts = [reader.parquet(f"{output_root}/{feed.name}_receipts") for feed in FEEDS]
    return reduce(DataFrame.unionByName, receipts)


def retry_failed(
    spark: SparkSession, receiver: Receiver, output_root: str
) -> DataFrame:
    """Retry each undelivered envelope once and return the receipts for all retries so far."""
    retries = VersionedTable(spark, f"{output_root}/retry_receipts", RECEIPT_SCHEMA)
    failed_df = read_receipts(spark, output_root).where(~F.col("delivered"))
    pending_df = failed_df.join(
        retries.read().where("delivered"), MESSAGE_ID_COLUMNS, "left_anti"
    )
    retries.append(_deliver_envelopes(pending_df, receiver))
    return retries.read()


def run_archiver(
    spark: SparkSession,
    source: MessageSource,
    settings: StreamSettings,
    run_no: int | None = None,
) -> None:
    """Archive all feeds concurrently, resuming each from its checkpoint."""
    supervise_queries(
        start_archive(spark, source, feed, settings, run_no) for feed in settings.feeds
    )


def run_consumer(
    spark: SparkSession,
    source: MessageSource,
    receiver: Receiver,
    settings: StreamSettings,
) -> None:
    """Archive and push all feeds in independent queries, so a slow store never delays archiving."""

    def start_queries() -> Iterator[StreamingQuery]:
        for feed in settings.feeds:
            yield start_archive(spark, source, feed, settings)
            yield start_push(spark, source, feed, receiver, settings)

    supervise_queries(start_queries())


def sink_totals(spark: SparkSession, settings: StreamSettings) -> DataFrame:
    """Return per-feed totals for the archive and the delivered envelopes, which should match."""
    receipts = read_receipts(spark, settings.output_root).where("delivered")
    sinks = {
        "archive": read_archives(spark, settings.output_root),
        "push": stored_records(receipts.select(F.col("envelope").alias("body"))),
    }
    combined_df = reduce(
        DataFrame.unionByName,
        [
            records.select("feed", F.lit(sink).alias("sink"), "instrument", "price")
            for sink, records in sinks.items()
        ],
    )
    totals = combined_df.groupBy("feed", "sink").agg(
        F.count("*").alias("records"),
        F.count_distinct("instrument").alias("instruments"),
        F.count("price").alias("priced"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
    )
    feed_sink_pairs = (
        spark.range(1)
        .select(F.explode(F.lit([feed.name for feed in settings.feeds])).alias("feed"))
        .withColumn("sink", F.explode(F.lit(list(sinks))))
    )
    count_columns = ["records", "instruments", "priced"]
    return feed_sink_pairs.join(totals, ["feed", "sink"], "left").fillna(
        0, subset=count_columns
    )


def _deliver_envelopes(envelopes: DataFrame, receiver: Receiver) -> DataFrame:
    status = deliver(receiver, F.col("envelope"), F.concat_ws("/", *MESSAGE_ID_COLUMNS))
    receipts = envelopes.select(
        *MESSAGE_ID_COLUMNS, "envelope", *RECORD_COLUMNS, status.alias("http_status")
    )
    return receipts.withColumn("delivered", F.col("http_status").eqNullSafe(200))
