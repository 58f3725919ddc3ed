"""Limit archive growth by replacing expired quotes with one summary per instrument and day."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.functions.numbers import is_positive
from quotemill.functions.times import start_of_day
from quotemill.plans.series import SERIES_DAY_KEYS, get_dated_rows, latest_value
from quotemill.sinks.tables import VersionedTable
from quotemill.sources.tables import SCHEMAS

SUMMARY_SCHEMA = (
    "feed string, instrument string, quote_date date, removed bigint, low_price double, "
    "high_price double, close_price double, cutoff date"
)


def compute_daily_summaries(archive: DataFrame) -> DataFrame:
    """Compute the row count and the low, high and close of valid prices per instrument and day."""
    valid_price = F.when(is_positive(F.col("price")), F.col("price"))
    return (
        get_dated_rows(archive)
        .groupBy(*SERIES_DAY_KEYS)
        .agg(
            F.count("*").alias("removed"),
            F.min(valid_price).alias("low_price"),
            F.max(valid_price).alias("high_price"),
            latest_value(valid_price).alias("close_price"),
        )
    )


class RetainedArchive:
    """An archive of recent ``quotes`` and daily summaries of expired quotes.

    Expiration commits the summaries first and the remaining quotes second, under the same version
    number. If it is interrupted between the two, the next run completes the second commit first.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.quotes = VersionedTable(spark, f"{path}/quotes", SCHEMAS["quote_archive"])
        self._summaries = VersionedTable(spark, f"{path}/summaries", SUMMARY_SCHEMA)

    def summaries(self) -> DataFrame:
        """Return all summaries.

        Late-arriving rows for an expired day get a separate summary in a later run.
        """
        return self._summaries.read().drop("cutoff")

    def expire(self, cutoff: date, source: DataFrame | None = None) -> None:
        """Replace quotes older than ``cutoff`` with summaries, keeping rows with no event time.

        A new table is initialised from ``source`` without modifying it or copying its expired rows.
        """
        version = self.quotes.next_version()
        if self._summaries.holds(version):
            self._keep_from(self._cutoff_of(version), self._rows(source), version)
            version += 1
        quotes = self._rows(source)
        summaries = compute_daily_summaries(
            quotes.where(F.col("event_time") < start_of_day(cutoff))
        )
        self._summaries.append(summaries.withColumn("cutoff", F.lit(cutoff)), version)
        self._keep_from(cutoff, quotes, version)

    def _rows(self, source: DataFrame | None) -> DataFrame:
        is_new = self.quotes.latest_version() is None
        return source if is_new and source is not None else self.quotes.read()

    def _cutoff_of(self, version: int) -> date | None:
        """Return the cutoff used for a version's summaries, or None if it has no summaries."""
        batches = self._summaries.layers().batches
        return (
            batches.where(F.col("version") == version).agg(F.max("cutoff")).first()[0]
        )

    def _keep_from(self, cutoff: date | None, quotes: DataFrame, version: int) -> None:
        if cutoff is not None:
            event_time = F.col("event_time")
            quotes = quotes.where(
                event_time.isNull() | (event_time >= start_of_day(cutoff))
            )
        self.quotes.replace(quotes, version)
