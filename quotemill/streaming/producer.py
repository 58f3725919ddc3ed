"""Producer that publishes the quotes from completed poll cycles as keyed JSON messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from quotemill.plans.messages.encode import encode_cycles
from quotemill.sources.tables import stream_table
from quotemill.sources.topics import MessageSink
from quotemill.streaming.runner import StreamSettings, start_foreach_batch


def start_producer(
    spark: SparkSession,
    folder: str,
    sink: MessageSink,
    settings: StreamSettings,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Publish the quotes of each cycle that appears in ``poll_cycles``.

    A poller writes a cycle's row last, after its responses. Only cycle rows are streamed, and the
    responses are looked up per batch, so failover always sees a complete cycle.
    """
    cycles = stream_table(spark, folder, "poll_cycles", files_per_batch)
    sink.create(spark, settings.topics)

    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Label with the query ID so that batch 0 of a new checkpoint is not mistaken for a replay.
        query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        sink.publish(
            encode_cycles(batch_df, folder, settings.feeds), f"{query_id}-{batch_id}"
        )

    return start_foreach_batch(cycles, settings, "producer", publish_batch)
