"""Starting, checkpointing and supervising streaming queries."""

import logging
import time
import zlib
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from quotemill.feeds import FEEDS, POLL_INTERVAL_SECONDS, Feed
from quotemill.session import setting_by_default
from quotemill.sources.files import FileSystem

logger = logging.getLogger(__name__)

_POLL_INTERVAL_SECONDS = 0.02

# Without a watermark, keyed state can outgrow the heap, so store it on disk with RocksDB.
STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


@dataclass(frozen=True)
class StreamSettings:
    """Output and checkpoint paths, trigger interval and feeds for streaming queries.

    If ``interval_seconds`` is None, a query processes all available data and stops. If
    ``lateness_seconds`` is None, late rows are never dropped and keyed state is never evicted.
    """

    output_root: str
    checkpoint_root: str
    interval_seconds: int | None = POLL_INTERVAL_SECONDS
    lateness_seconds: int | None = None
    feeds: tuple[Feed, ...] = FEEDS

    @classmethod
    def one_off(cls, root: str) -> "StreamSettings":
        """Create settings for an availableNow run, with tables and checkpoints under ``root``."""
        return cls(f"{root}/tables", f"{root}/checkpoints", interval_seconds=None)

    @property
    def topics(self) -> list[str]:
        """The topic names of the configured feeds."""
        return [feed.topic for feed in self.feeds]

    def output(self, name: str) -> str:
        """Return the path of the output table ``name``."""
        return f"{self.output_root}/{name}"


def start_append(
    df: DataFrame, settings: StreamSettings, name: str, partition_by: Sequence[str] = ()
) -> StreamingQuery:
    """Start a query that appends to the Parquet table ``name`` with exactly-once semantics."""
    writer = df.writeStream.format("parquet").option("path", settings.output(name))
    return _start_query(df, writer.partitionBy(*partition_by), settings, name)


def start_foreach_batch(
    df: DataFrame,
    settings: StreamSettings,
    name: str,
    process_batch: Callable[[DataFrame, int], None],
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls ``process_batch`` with each micro-batch and its batch id.

    A batch may be replayed after a restart.
    """
    writer = df.writeStream.outputMode(output_mode).foreachBatch(process_batch)
    return _start_query(df, writer, settings, name)


def supervise_queries(queries: StreamingQuery | Iterable[StreamingQuery]) -> None:
    """Block until all queries have terminated.

    If one fails, cannot be started or is interrupted, all are stopped and the error is raised.
    """
    started: list[StreamingQuery] = []
    try:
        started.extend([queries] if isinstance(queries, StreamingQuery) else queries)
        while [query for query in started if not _has_terminated(query)]:
            time.sleep(_POLL_INTERVAL_SECONDS)
    finally:
        for query in started:
            query.stop()


def _has_terminated(query: StreamingQuery) -> bool:
    if query.isActive:
        return False
    if error := query.exception():
        logger.error("Output %s failed; stopping all outputs", query.name)
        raise error
    return True


def _start_query(
    df: DataFrame, writer: DataStreamWriter, settings: StreamSettings, name: str
) -> StreamingQuery:
    spark = df.sparkSession
    output = settings.output(name)
    checkpoint = f"{settings.checkpoint_root}/{name}"
    if not FileSystem(spark, checkpoint).exists(checkpoint) and _has_batches(
        spark, output
    ):
        # Batch ids would restart at 0, and the sink would skip them as already committed.
        raise FileNotFoundError(
            f"{output} has batches, but its checkpoint {checkpoint} is missing"
        )

    if settings.interval_seconds is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=f"{settings.interval_seconds} seconds")
    unique_name = f"{name}-{zlib.crc32(checkpoint.encode()):08x}"
    with setting_by_default(spark, STATE_STORE_SETTING, _ROCKSDB_PROVIDER):
        return (
            writer.queryName(unique_name)
            .option("checkpointLocation", checkpoint)
            .start()
        )


def _has_batches(spark: SparkSession, table_path: str) -> bool:
    """Return whether a streaming query has written to the table, ignoring seed data."""
    fs = FileSystem(spark, table_path)
    batches = set(fs.names(f"{table_path}/batches")) - {"version=-1"}
    return bool(batches) or fs.exists(f"{table_path}/_spark_metadata")
