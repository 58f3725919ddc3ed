"""Split messages into clean quotes and quarantined records with a rejection reason."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.feeds import METRICS
from quotemill.plans.messages.decode import POSITION_COLUMNS, decode_messages
from quotemill.sinks.tables import VersionedTable

_SCHEMA = (
    "topic string, partition_no int, msg_offset bigint, logged_at timestamp, feed string, "
    f"instrument string, event_time timestamp, {', '.join(f'{metric} double' for metric in METRICS)}, "
    "reason string, msg_key binary, msg_value binary, destination string"
)


def with_rejection_reason(messages: DataFrame) -> DataFrame:
    """Decode messages and add ``reason``: the first failed validation check, or null if valid."""
    reason = (
        F.when(F.col("feed").isNull(), "unknown_topic")
        .when(F.col("is_corrupt"), "corrupt")
        .when(F.col("instrument").isNull(), "no_instrument")
        .when(F.col("event_time").isNull(), "bad_time")
        .when(F.zeroifnull("price") <= 0, "bad_price")
    )
    return decode_messages(messages).withColumn("reason", reason)


class QuarantineRouter:
    """Routes messages to the clean and quarantine partitions of one table.

    Both are written in one atomic commit, so a crash cannot leave a message in neither or both.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = VersionedTable(spark, path, _SCHEMA, partition_by=["destination"])

    def add(self, messages: DataFrame) -> None:
        """Validate and append the messages that are not already in either partition."""
        is_rejected = F.col("reason").isNotNull()
        new_messages = messages.join(self._table.read(), POSITION_COLUMNS, "left_anti")
        routed = with_rejection_reason(new_messages).withColumns(
            {
                "destination": F.when(is_rejected, "quarantine").otherwise("clean"),
                "msg_key": F.when(is_rejected, F.col("msg_key")),
                "msg_value": F.when(is_rejected, F.col("msg_value")),
            }
        )
        self._table.append(routed)

    def clean(self) -> DataFrame:
        """Return the typed quotes that passed validation."""
        return self._read("clean", "feed", "instrument", "event_time", *METRICS)

    def quarantine(self) -> DataFrame:
        """Return the rejected messages with their rejection reasons and original bytes."""
        return self._read("quarantine", "reason", "msg_key", "msg_value")

    def _read(self, destination: str, *columns: str) -> DataFrame:
        df = self._table.read().where(F.col("destination") == destination)
        return df.select(*POSITION_COLUMNS, "logged_at", *columns)
