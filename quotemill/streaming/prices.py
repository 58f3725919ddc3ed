"""Live price tables: latest quotes, deduplicated quotes, candles and activity sessions."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotemill.functions.times import floor_time, seconds_between, shift_time
from quotemill.plans.market.charts import (
    CANDLE_COLUMNS,
    candle_merge_aggregates,
    quotes_to_candles,
)
from quotemill.plans.series import SERIES_KEYS, get_valid_quotes
from quotemill.session import cached
from quotemill.sinks.daily import epoch_day
from quotemill.sources.topics import MessageSource
from quotemill.streaming.live import AppendedTable, UpsertedTable

MESSAGE_ORDER = ["event_time", "partition_no", "msg_offset"]


class LatestQuotes(UpsertedTable):
    """The latest quote per instrument, and whether the stream kept, updated or inserted it.

    A late quote never replaces a newer one. Archive rows have a null ``partition_no``, so topic
    messages take precedence when event times are equal.
    """

    NAME = "latest_quotes"
    SCHEMA = (
        "feed string, instrument string, price double, event_time timestamp, state string, "
        "partition_no int, msg_offset bigint"
    )
    KEYS = SERIES_KEYS

    def seed(self, archive: DataFrame) -> None:
        """Initialize the table from the archive, unless the table already exists."""
        if not self.table.exists():
            seed_df = get_valid_quotes(archive).withColumns(
                {"partition_no": F.lit(None).cast("int"), "msg_offset": F.col("seq")}
            )
            self.table.create(self._newest(seed_df).withColumn("state", F.lit("kept")))

    def stream(self, source: MessageSource) -> DataFrame:
        return self.quotes(source).select(*SERIES_KEYS, *MESSAGE_ORDER, "price")

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        sort_key = F.struct(*MESSAGE_ORDER)
        existing_sort_key = F.col("held_rank")
        state = F.when(F.col("state").isin("kept", "updated"), "updated").otherwise(
            "inserted"
        )
        with cached(self._newest(batch_df)) as latest_df:
            existing_df = self.table.read(matching=latest_df)
            existing_df = existing_df.select(
                *SERIES_KEYS, "state", sort_key.alias("held_rank")
            )
            updates_df = (
                latest_df.join(existing_df, SERIES_KEYS, "left")
                .where(existing_sort_key.isNull() | (sort_key > existing_sort_key))
                .withColumn("state", state)
            )
            self.table.upsert(updates_df, batch_id)

    @staticmethod
    def _newest(quotes: DataFrame) -> DataFrame:
        latest_quote = F.max(F.struct(*MESSAGE_ORDER, "price")).alias("newest")
        return (
            quotes.groupBy(*SERIES_KEYS)
            .agg(latest_quote)
            .select(*SERIES_KEYS, "newest.*")
        )


class DistinctQuotes(AppendedTable):
    """Deduplicated quotes. Duplicates come from retries and overlapping pollers."""

    NAME = "distinct_quotes"
    SCHEMA = "feed string, instrument string, event_time timestamp, price double"
    DAY_OF = "event_time"

    def stream(self, source: MessageSource) -> DataFrame:
        # Unlike dropDuplicates, an aggregate merges duplicates before the shuffle. The timestamp
        # is fixed per micro-batch, so a quote is new if all its occurrences share one batch_time.
        # It has millisecond precision and batches take far longer, so a duplicate can only be
        # emitted if the clock is set back to the exact timestamp of an earlier batch.
        quotes = self.quotes(source).withColumn("batch_time", F.current_timestamp())
        return (
            self.with_watermark(quotes, "event_time")
            .groupBy(*SERIES_KEYS, "event_time", "price")
            .agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"))
            .where("is_new")
        )


class LiveCandles(UpsertedTable):
    """Five-minute OHLC candles, updated when late quotes arrive."""

    NAME = "candles"
    SCHEMA = (
        "feed string, instrument string, bucket_start timestamp, open_price double, "
        "high_price double, low_price double, close_price double, quotes bigint"
    )
    KEYS = [*SERIES_KEYS, "bucket_start"]
    DAY_OF = "bucket_start"

    def stream(self, source: MessageSource) -> DataFrame:
        per_quote_candles = quotes_to_candles(
            self.quotes(source), F.struct(*MESSAGE_ORDER)
        )
        return (
            self.with_watermark(per_quote_candles, "bucket_start")
            .groupBy(*SERIES_KEYS, F.window("bucket_start", "5 minutes"))
            .agg(*candle_merge_aggregates())
            .withColumn("bucket_start", F.col("window.start"))
            .select(*SERIES_KEYS, *CANDLE_COLUMNS)
        )


class ActivitySessions(UpsertedTable):
    """Quote activity sessions per instrument, split on inactivity gaps of more than ten minutes.

    Spark's session windows emit a session only once a watermark has closed it. Merging into the
    table instead exposes open sessions too, and lets any late quote merge two sessions.
    """

    NAME = "activity_sessions"
    SCHEMA = "feed string, instrument string, first_time timestamp, last_time timestamp, quotes bigint"
    KEYS = [*SERIES_KEYS, "first_time"]
    DAY_OF = "last_time"
    PAUSE_SECONDS = 600

    def stream(self, source: MessageSource) -> DataFrame:
        return self.quotes(source).select(*SERIES_KEYS, "event_time")

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        # Quotes in the same gap-sized time bucket share a session. Pre-aggregating them limits each
        # instrument to 144 rows per day, even for hot keys.
        ts = F.col("event_time")
        new_spans = batch_df.groupBy(
            *SERIES_KEYS, floor_time(ts, self.PAUSE_SECONDS).alias("slot")
        ).agg(
            F.min(ts).alias("first_time"),
            F.max(ts).alias("last_time"),
            F.count("*").alias("quotes"),
        )
        with cached(new_spans), cached(self._changed_sessions(new_spans)) as updates_df:
            self.table.upsert(
                updates_df,
                batch_id,
                updates_df.select(*SERIES_KEYS, F.inline("replaced")),
            )

    def _changed_sessions(self, new_spans: DataFrame) -> DataFrame:
        """Return sessions containing new spans, with superseded session bounds in ``replaced``."""
        lookback_start = shift_time(F.min("first_time"), -self.PAUSE_SECONDS).alias(
            "reach"
        )
        lookback_df = new_spans.groupBy(*SERIES_KEYS).agg(lookback_start)
        (start_day,) = lookback_df.agg(F.min(epoch_day("reach"))).first()
        days = [
            day
            for day in self.table.days()
            if start_day is not None and day >= start_day
        ]
        existing_df = (
            self.table.read(days, matching=lookback_df.select(SERIES_KEYS))
            .join(lookback_df, SERIES_KEYS)
            .where(F.col("last_time") >= F.col("reach"))
        )
        window = Window.partitionBy(*SERIES_KEYS).orderBy("first_time", "slot")
        previous_end = F.max("last_time").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        is_within_gap = (
            seconds_between(previous_end, F.col("first_time")) <= self.PAUSE_SECONDS
        )
        is_existing = F.col("slot").isNull()
        bounds = F.struct("first_time", "last_time")
        return (
            new_spans.unionByName(existing_df, allowMissingColumns=True)
            .withColumn("starts", F.when(is_within_gap, 0).otherwise(1))
            .withColumn("session", F.sum("starts").over(window))
            .groupBy(*SERIES_KEYS, "session")
            .agg(
                F.min("first_time").alias("first_time"),
                F.max("last_time").alias("last_time"),
                F.sum("quotes").alias("quotes"),
                F.collect_list(F.when(is_existing, bounds)).alias("replaced"),
                F.bool_and(is_existing).alias("untouched"),
            )
            .where(~F.col("untouched"))
        )
