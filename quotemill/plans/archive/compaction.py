"""Deduplicate and compact the append-only archive, partitioned by feed and day."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.feeds import METRICS
from quotemill.functions.times import utc_date
from quotemill.sinks.tables import publish_table

PARTITION_COLUMNS = ["feed", "archive_day"]


def deduplicate_archive(archive: DataFrame) -> DataFrame:
    """Deduplicate rows that differ only in ``seq``, keeping the first to arrive."""
    key_columns = ["feed", "instrument", "event_time"]
    # Grouping normalises -0.0 to 0.0, so take the metrics from the retained row, not from the key.
    first_metrics = [F.min_by(metric, "seq").alias(metric) for metric in METRICS]
    return (
        archive.groupBy(
            *key_columns, *[F.col(metric).alias(f"same_{metric}") for metric in METRICS]
        )
        .agg(F.min("seq").alias("seq"), *first_metrics)
        .select(archive.columns)
    )


def compact(archive: DataFrame, path: str) -> DataFrame:
    """Write a compacted archive to ``path`` and return per-partition statistics of the output.

    Rebalancing lets Spark size the files: a small partition gets one file and a large one is split.
    """
    deduplicated = _with_archive_day(deduplicate_archive(archive)).hint(
        "rebalance", *PARTITION_COLUMNS
    )
    written = publish_table(deduplicated, path, partition_by=PARTITION_COLUMNS)
    # An empty-string partition value is read back as null.
    stats_after = (
        written.fillna({"feed": ""})
        .groupBy(*PARTITION_COLUMNS, F.input_file_name())
        .agg(
            F.count("*").alias("rows"),
            F.min("seq").alias("low"),
            F.max("seq").alias("high"),
        )
        .groupBy(*PARTITION_COLUMNS)
        .agg(
            F.sum("rows").alias("rows_after"),
            F.min("low").alias("min_seq"),
            F.max("high").alias("max_seq"),
            F.count("*").alias("files"),
        )
    )
    stats_before = (
        _with_archive_day(archive)
        .groupBy(*PARTITION_COLUMNS)
        .agg(F.count("*").alias("rows_before"))
    )
    return stats_before.join(stats_after, PARTITION_COLUMNS)


def _with_archive_day(archive: DataFrame) -> DataFrame:
    day = utc_date(F.col("event_time")).cast("string")
    return archive.withColumn("archive_day", F.coalesce(day, F.lit("undated")))
