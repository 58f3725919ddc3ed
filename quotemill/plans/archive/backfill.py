"""Backfill the archive from the topics after checkpoint loss."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.feeds import METRICS
from quotemill.plans.messages.decode import decode_valid_quotes
from quotemill.session import materialise
from quotemill.sinks.tables import VersionedTable
from quotemill.sources.tables import SCHEMAS

DEDUP_KEYS = ["feed", "instrument", "event_time", "price"]


def open_backfilled_archive(spark: SparkSession, path: str) -> VersionedTable:
    """Open an archive with a ``copies`` column counting the source messages per backfilled row."""
    return VersionedTable(spark, path, f"{SCHEMAS['quote_archive']}, copies bigint")


def backfill(archive: VersionedTable, messages: DataFrame) -> None:
    """Append one row per quote missing from the archive, without rewriting existing files."""
    archive.append(find_missing_quotes(archive.read(), messages))


def find_missing_quotes(archive: DataFrame, messages: DataFrame) -> DataFrame:
    """Return the earliest message for each deduplication key missing from the archive.

    Each row is assigned a ``seq`` above the archive's current maximum.
    """
    metric_columns = [metric for metric in METRICS if metric not in DEDUP_KEYS]
    quotes = materialise(
        decode_valid_quotes(messages, metrics=METRICS)
        .groupBy(*DEDUP_KEYS)
        .agg(
            F.min(
                F.struct("logged_at", "partition_no", "msg_offset", *metric_columns)
            ).alias("first"),
            F.count("*").alias("copies"),
        )
        .select(*DEDUP_KEYS, "first.*", "copies")
    )
    (min_event_micros,) = quotes.agg(F.min(F.unix_micros("event_time"))).first()
    (next_seq,) = archive.agg(F.zeroifnull(F.max("seq")) + 1).first()

    # The topics retain days of data and the archive years, so this filter skips most of the scan.
    overlap = archive.where(
        F.col("event_time") >= F.timestamp_micros(F.lit(min_event_micros).cast("long"))
    )
    return (
        quotes.join(overlap.select(DEDUP_KEYS).distinct(), DEDUP_KEYS, "left_anti")
        .orderBy("logged_at", "feed", "partition_no", "msg_offset")
        .withColumn("seq", F.monotonically_increasing_id() + next_seq)
    )
