"""Base classes for tables that are updated incrementally from a stream of topic messages."""

from abc import ABC, abstractmethod
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from quotemill.plans.messages.decode import decode_valid_quotes
from quotemill.sinks.daily import DailyTable
from quotemill.sinks.tables import KeyedTable, VersionedTable
from quotemill.sources.topics import MessageSource
from quotemill.streaming.runner import StreamSettings, start_foreach_batch


class LiveTable(ABC):
    """A table named ``NAME`` with schema ``SCHEMA``, stored under the configured output root.

    For tables that grow over time, ``DAY_OF`` names the column used to partition rows by day.
    """

    NAME: str
    SCHEMA: str
    DAY_OF: str | None = None

    def __init__(self, spark: SparkSession, settings: StreamSettings):
        self.spark = spark
        self.settings = settings
        self.table = self._open(settings.output(self.NAME))

    @abstractmethod
    def stream(self, source: MessageSource) -> DataFrame:
        """Build the streaming DataFrame whose micro-batches are passed to :meth:`merge`."""

    @abstractmethod
    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply a batch. Writing to ``table`` commits it, so write any other outputs first."""

    @abstractmethod
    def _open(self, path: str) -> VersionedTable | KeyedTable | DailyTable:
        """Open the underlying table at ``path``."""

    def start(self, source: MessageSource) -> StreamingQuery:
        """Start streaming from the source, resuming from the last checkpoint."""

        def merge_if_new(batch_df: DataFrame, batch_id: int) -> None:
            if self.table.holds(batch_id):
                # Spark's state stores commit a batch only when its rows are consumed.
                batch_df.write.format("noop").mode("append").save()
            else:
                self.merge(batch_df, batch_id)

        return start_foreach_batch(
            self.stream(source), self.settings, self.NAME, merge_if_new, "update"
        )

    def start_all(self, source: MessageSource) -> Iterator[StreamingQuery]:
        """Start any upstream queries that prepare the input, then the table's own query."""
        yield self.start(source)

    def read(self) -> DataFrame:
        """Read the table as of the last committed batch."""
        return self.table.read()

    def quotes(self, source: MessageSource) -> DataFrame:
        """Return a stream of valid quotes from the configured feeds."""
        return decode_valid_quotes(
            source.stream(self.spark, self.settings.topics), self.settings.feeds
        )

    def with_watermark(self, df: DataFrame, time_column: str) -> DataFrame:
        """Add a watermark to evict old state and drop late rows, if a lateness limit is set."""
        lateness = self.settings.lateness_seconds
        return (
            df
            if lateness is None
            else df.withWatermark(time_column, f"{lateness} seconds")
        )


class AppendedTable(LiveTable):
    """An append-only live table."""

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.append(batch_df, batch_id)

    def _open(self, path: str) -> VersionedTable | DailyTable:
        if self.DAY_OF:
            return DailyTable(self.spark, path, self.SCHEMA, self.DAY_OF)
        return VersionedTable(self.spark, path, self.SCHEMA)


class UpsertedTable(LiveTable):
    """A live table that upserts each batch on ``KEYS``, keeping one row per key."""

    KEYS: list[str]

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.upsert(batch_df, batch_id)

    def _open(self, path: str) -> KeyedTable | DailyTable:
        if self.DAY_OF:
            return DailyTable(self.spark, path, self.SCHEMA, self.DAY_OF, self.KEYS)
        return KeyedTable(self.spark, path, self.SCHEMA, self.KEYS)
