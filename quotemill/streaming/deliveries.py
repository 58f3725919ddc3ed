"""Join topic messages to push requests to track which quotes reach the store on time."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.functions.times import (
    MICROS_PER_SECOND,
    parse_timestamp,
    seconds_between,
)
from quotemill.operators.asof import asof_join
from quotemill.operators.joins import skew_join
from quotemill.plans.serving.envelopes import stored_records
from quotemill.session import cached
from quotemill.sinks.daily import DailyTable, epoch_day
from quotemill.sources.topics import MessageSource
from quotemill.streaming.live import UpsertedTable
from quotemill.streaming.runner import StreamSettings

_JOIN_KEYS = ["feed", "instrument", "event_time"]
_STATE_SCHEMA = (
    "feed string, instrument string, event_time timestamp, partition_no int, msg_offset bigint, "
    "logged_at timestamp, received_at timestamp"
)


class DeliveryMatches(UpsertedTable):
    """Every quote, joined to the first matching request received within ``within_seconds``.

    A stream-stream outer join would delay unmatched quotes until the watermark passes, and join
    duplicate quotes and requests many-to-many. Instead, both streams are written to one state log,
    and each batch rematches only the affected quotes, whichever side arrived first. A batch reads
    only the state from earlier batches, and only for the dates of its own quotes and requests.
    """

    NAME = "delivery_matches"
    SCHEMA = (
        "feed string, partition_no int, msg_offset bigint, instrument string, "
        "received_at timestamp, delay_seconds double, event_time timestamp"
    )
    KEYS = ["feed", "partition_no", "msg_offset"]
    DAY_OF = "event_time"
    FOLD_LOG_EVERY = 64

    def __init__(
        self,
        spark: SparkSession,
        settings: StreamSettings,
        requests: DataFrame,
        within_seconds: int = 600,
    ):
        super().__init__(spark, settings)
        self._requests = requests
        self._within_seconds = within_seconds
        path = settings.output("delivery_log")
        compact_every = self.FOLD_LOG_EVERY
        self._seen = DailyTable(
            spark, path, _STATE_SCHEMA, "event_time", compact_every=compact_every
        )

    def read(self) -> DataFrame:
        return super().read().drop("event_time")

    def stream(self, source: MessageSource) -> DataFrame:
        quotes = self.quotes(source).select(
            *_JOIN_KEYS, "partition_no", "msg_offset", "logged_at"
        )
        requests = (
            stored_records(self._requests)
            .withColumn("event_time", parse_timestamp(F.col("time_now")))
            .select(*_JOIN_KEYS, "received_at")
            .dropna(subset=_JOIN_KEYS)
        )
        return quotes.unionByName(requests, allowMissingColumns=True)

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            days = self._seen.write(batch_df, batch_id)
            if not days:
                # After a restart the batch may already be logged, so the write returns no days.
                (days,) = batch_df.agg(F.collect_set(epoch_day("event_time"))).first()
            state_df = self._seen.read(days, without=batch_id)
            related_df = skew_join(
                state_df, batch_df.select(_JOIN_KEYS).distinct(), _JOIN_KEYS
            )
            with cached(related_df):
                self.table.upsert(
                    self._matches(batch_df.unionByName(related_df)), batch_id
                )
            self._seen.fold(days, batch_id, expired=self._beyond_lateness(batch_df))

    def _matches(self, affected_df: DataFrame) -> DataFrame:
        is_quote = F.col("logged_at").isNotNull()
        matched_df = asof_join(
            affected_df.where(is_quote).drop("received_at"),
            affected_df.where(~is_quote).select(*_JOIN_KEYS, "received_at").distinct(),
            keys=_JOIN_KEYS,
            at=F.col("logged_at"),
            match=["received_at"],
            tolerance_seconds=self._within_seconds,
            forward=True,
        )
        received_at = F.col("match.received_at")
        delay = seconds_between(F.col("logged_at"), received_at)
        return matched_df.withColumns(
            {"received_at": received_at, "delay_seconds": delay}
        )

    def _beyond_lateness(self, batch_df: DataFrame) -> Column | None:
        """Return a predicate for state rows too old to match, or None if lateness is unbounded."""
        if self.settings.lateness_seconds is None:
            return None
        arrival_micros = F.unix_micros(F.coalesce("logged_at", "received_at"))
        (max_arrival_micros,) = batch_df.agg(F.max(arrival_micros)).first()
        ttl_micros = (
            self.settings.lateness_seconds + self._within_seconds
        ) * MICROS_PER_SECOND
        return arrival_micros + ttl_micros < F.lit(max_arrival_micros)
