"""Streaming alerts for price jumps and breakouts."""

from collections.abc import Iterator
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quotemill.functions.numbers import percentage_change
from quotemill.operators.ordered import OrderedGroups
from quotemill.plans.series import SERIES_KEYS, compute_daily_closes
from quotemill.session import cached
from quotemill.sinks.daily import DailyTable
from quotemill.sinks.tables import VersionedTable
from quotemill.sources.tables import ALL_FILES
from quotemill.sources.topics import MessageLog, MessageSource
from quotemill.streaming.live import AppendedTable, UpsertedTable
from quotemill.streaming.ordering import start_ordered_streams
from quotemill.streaming.runner import StreamSettings

_QUOTE_COLUMNS = [
    "feed",
    "partition_no",
    "msg_offset",
    "instrument",
    "event_time",
    "price",
]
_QUOTE_SCHEMA = (
    "feed string, partition_no int, msg_offset bigint, instrument string, event_time timestamp, "
    "price double"
)


class PriceJumps(UpsertedTable):
    """Tracks the last price per instrument and partition, and alerts on large price changes.

    Last prices are stored in a table because Spark's keyed state would send all of a hot
    instrument's quotes in a batch to one task. Each partition's quotes must arrive in offset order;
    a quote at or below the stored offset fails the batch.
    """

    NAME = "last_prices"
    SCHEMA = "feed string, partition_no int, instrument string, msg_offset bigint, price double"
    KEYS = ["feed", "partition_no", "instrument"]

    def __init__(
        self, spark: SparkSession, settings: StreamSettings, threshold_pct: float = 2.0
    ):
        super().__init__(spark, settings)
        self._percent = threshold_pct
        schema = f"{_QUOTE_SCHEMA}, previous_price double, percentage_change double"
        self._alerts = DailyTable(
            spark, settings.output("price_alerts"), schema, "event_time"
        )

    def alerts(self) -> DataFrame:
        """Return all alerts raised so far."""
        return self._alerts.read()

    def start_all(self, source: MessageSource) -> Iterator[StreamingQuery]:
        """Start the queries, sorting a ``MessageLog`` first. Other sources are already ordered."""
        if not isinstance(source, MessageLog):
            return super().start_all(source)
        return start_ordered_streams(
            replace(source, files_per_batch=ALL_FILES).stream(
                self.spark, self.settings.topics
            ),
            "topic_messages",
            "msg_offset",
            self.settings,
            lambda sorted_dir: self.start(
                replace(source, folder=sorted_dir, recursive=True)
            ),
        )

    def stream(self, source: MessageSource) -> DataFrame:
        return self.quotes(source).select(_QUOTE_COLUMNS)

    def merge(self, batch: DataFrame, batch_id: int) -> None:
        pct_change = percentage_change(F.col("price"), F.col("previous_price"))
        # A stored last price has a null event_time and must have the lowest offset for its key.
        out_of_order = (
            F.col("event_time").isNull() & F.col("previous_offset").isNotNull()
        )
        error_msg = F.concat_ws(" ", F.lit("Offsets are out of order for"), *self.KEYS)
        is_jump = F.when(
            out_of_order | (F.col("previous_offset") == F.col("msg_offset")),
            F.raise_error(error_msg),
        ).otherwise(F.abs(pct_change) >= self._percent)
        with cached(batch):
            combined = batch.unionByName(
                self.table.read(matching=batch), allowMissingColumns=True
            )
            jumps = (
                OrderedGroups.of(combined, self.KEYS, ["msg_offset"])
                .with_previous(previous_price="price", previous_offset="msg_offset")
                .rows.withColumn("percentage_change", pct_change)
                .where(is_jump)
            )
            self._alerts.append(jumps, batch_id)
            last_prices = batch.groupBy(*self.KEYS).agg(
                F.max("msg_offset").alias("msg_offset"),
                F.max_by("price", "msg_offset").alias("price"),
            )
            self.table.upsert(last_prices, batch_id)


class Breakouts(AppendedTable):
    """Records quotes priced outside the range of their instrument's archived daily closes."""

    NAME = "breakouts"
    SCHEMA = f"{_QUOTE_SCHEMA}, range_low double, range_high double, direction string"
    DAY_OF = "event_time"

    def __init__(self, spark: SparkSession, settings: StreamSettings):
        super().__init__(spark, settings)
        schema = "feed string, instrument string, range_low double, range_high double"
        self._ranges = VersionedTable(spark, settings.output("close_ranges"), schema)

    def seed(self, archive: DataFrame) -> None:
        """Precompute the ranges, unless already stored, so batches need not scan the archive."""
        ranges = (
            compute_daily_closes(archive)
            .groupBy(*SERIES_KEYS)
            .agg(
                F.min("close_price").alias("range_low"),
                F.max("close_price").alias("range_high"),
            )
        )
        self._ranges.append(ranges, version=0)

    def stream(self, source: MessageSource) -> DataFrame:
        if not self._ranges.holds(0):
            raise RuntimeError("Seed the ranges from the archive before starting")
        above = F.col("price") > F.col("range_high")
        below = F.col("price") < F.col("range_low")
        return (
            self.quotes(source)
            .join(self._ranges.read(), SERIES_KEYS)
            .where(above | below)
            .select(*_QUOTE_COLUMNS, "range_low", "range_high")
            .withColumn("direction", F.when(above, "up").otherwise("down"))
        )
