"""Live tables that monitor topic throughput and health."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.plans.messages.decode import decode_messages
from quotemill.plans.quality.topics import total_value_bytes
from quotemill.sources.topics import MessageSource
from quotemill.streaming.live import AppendedTable, UpsertedTable


class BatchLog(AppendedTable):
    """Message count and latest ``logged_at`` per topic and micro-batch."""

    NAME = "batch_log"
    SCHEMA = "topic string, batch_id bigint, records bigint, newest timestamp"
    DAY_OF = "newest"

    def stream(self, source: MessageSource) -> DataFrame:
        return source.stream(self.spark, self.settings.topics).select(
            "topic", "logged_at"
        )

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        max_logged_at = F.max("logged_at").alias("newest")
        counts = batch_df.groupBy("topic").agg(
            F.count("*").alias("records"), max_logged_at
        )
        self.table.append(
            counts.withColumn("batch_id", F.lit(batch_id).cast("long")), batch_id
        )

    def totals(self) -> DataFrame:
        """Return the message count, batch count and largest batch size per topic."""
        return (
            self.read()
            .groupBy("topic")
            .agg(
                F.sum("records").alias("records"),
                F.count("*").alias("batches"),
                F.max("records").alias("largest_batch"),
            )
        )


class FeedHealth(UpsertedTable):
    """Traffic and corrupt message rate per topic, over 15-minute sliding windows."""

    NAME = "feed_health"
    SCHEMA = (
        "topic string, window_start timestamp, messages bigint, keyless bigint, corrupt bigint, "
        "corrupt_share double, value_bytes bigint"
    )
    KEYS = ["topic", "window_start"]
    DAY_OF = "window_start"

    def stream(self, source: MessageSource) -> DataFrame:
        messages = decode_messages(
            source.stream(self.spark), self.settings.feeds, metrics=[]
        )
        return (
            self.with_watermark(messages, "logged_at")
            .groupBy("topic", F.window("logged_at", "15 minutes", "5 minutes"))
            .agg(
                F.count("*").alias("messages"),
                F.count_if(F.col("msg_key").isNull()).alias("keyless"),
                F.count_if("is_corrupt").alias("corrupt"),
                total_value_bytes().alias("value_bytes"),
            )
            .withColumns(
                {
                    "window_start": F.col("window.start"),
                    "corrupt_share": F.col("corrupt") / F.col("messages"),
                }
            )
        )
