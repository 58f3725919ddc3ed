"""Archive maintenance jobs. They write new tables and never modify the source table."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.plans.archive.backfill import (
    DEDUP_KEYS,
    backfill,
    open_backfilled_archive,
)
from quotemill.plans.archive.compaction import compact
from quotemill.plans.archive.history import build_price_versions
from quotemill.plans.archive.retention import RetainedArchive
from quotemill.session import workspace
from quotemill.sinks.tables import publish_table
from quotemill.sources.tables import read_table

RETENTION_CUTOFF = date(2024, 2, 19)


def archive_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill a copy of the archive from the topics and return the inserted rows."""
    merged = open_backfilled_archive(spark, workspace(spark, "merged_archive"))
    if merged.latest_version() is None:
        archive = read_table(spark, folder, "quote_archive")
        merged.replace(archive.withColumn("copies", F.lit(None).cast("long")))
    backfill(merged, read_table(spark, folder, "topic_messages"))
    inserted = merged.read().where(F.col("copies").isNotNull())
    return inserted.select(*DEDUP_KEYS, "volume", "market_cap", "copies")


def archive_compaction(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate and compact the archive by feed and day, and return per-partition statistics."""
    archive = read_table(spark, folder, "quote_archive")
    return compact(archive, workspace(spark, "compacted_archive"))


def archive_retention(
    spark: SparkSession, folder: str, keep_from: date = RETENTION_CUTOFF
) -> DataFrame:
    """Write an archive without the expired quotes and return their daily summaries."""
    retained = RetainedArchive(spark, workspace(spark, "retained_archive"))
    retained.expire(keep_from, source=read_table(spark, folder, "quote_archive"))
    return retained.summaries()


def price_validity_history(spark: SparkSession, folder: str) -> DataFrame:
    """Write each instrument's price versions with validity intervals.

    A long interval indicates a stale price.
    """
    versions = build_price_versions(read_table(spark, folder, "quote_archive"))
    return publish_table(versions, workspace(spark, "price_history"))
