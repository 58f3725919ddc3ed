"""Keyed message topics backed by Kafka, per-topic directories or a single landing table.

Every source returns the columns of the ``topic_messages`` table, and every sink expects ``topic``,
``msg_key`` and ``msg_value``.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.sinks.folders import FolderWriter
from quotemill.sources.files import FileSystem
from quotemill.sources.tables import SCHEMAS, batch_bytes, stream_parquet, stream_table

MESSAGE_SCHEMA = SCHEMAS["topic_messages"]
_ESTIMATED_MESSAGE_BYTES = 200


class MessageSource(Protocol):
    """Interface for subscribing to topics."""

    def stream(
        self, spark: SparkSession, topics: Sequence[str] | None = None
    ) -> DataFrame:
        """Stream the given topics (all by default), starting from the earliest offset."""


class MessageSink(Protocol):
    """Interface for publishing to topics."""

    def create(self, spark: SparkSession, topics: Sequence[str]) -> None:
        """Create any missing topics."""

    def publish(self, messages: DataFrame, label: str) -> None:
        """Publish one batch, identified by ``label``, and raise if any write fails."""


@dataclass(frozen=True)
class MessageLog:
    """Streams the ``topic_messages`` landing table in ``folder`` in file arrival order."""

    folder: str
    files_per_batch: int | None = None
    recursive: bool = False

    def stream(
        self, spark: SparkSession, topics: Sequence[str] | None = None
    ) -> DataFrame:
        options = self.files_per_batch, self.recursive
        messages = stream_table(spark, self.folder, "topic_messages", *options)
        return (
            messages if topics is None else messages.where(F.col("topic").isin(*topics))
        )


@dataclass(frozen=True)
class KafkaTopics:
    """A Kafka source and sink. Requires Spark's Kafka connector.

    ``options``, such as ``maxOffsetsPerTrigger``, are passed to the connector. Publishing has
    at-least-once semantics.
    """

    bootstrap_servers: str
    options: Mapping[str, str] = field(default_factory=dict)

    def reader_options(self, topics: Sequence[str] | None) -> dict[str, str]:
        """Return the connector's consumer options, with topic auto-creation disabled."""
        subscription = (
            {"subscribePattern": ".*"}
            if topics is None
            else {"subscribe": ",".join(topics)}
        )
        return {
            "kafka.bootstrap.servers": self.bootstrap_servers,
            "kafka.allow.auto.create.topics": "false",
            "startingOffsets": "earliest",
            **subscription,
            **self.options,
        }

    def writer_options(self) -> dict[str, str]:
        """Return the connector's producer options, requiring acks from all in-sync replicas."""
        return {
            "kafka.bootstrap.servers": self.bootstrap_servers,
            "kafka.acks": "all",
            "kafka.linger.ms": "100",
            **self.options,
        }

    @staticmethod
    def as_messages(records: DataFrame) -> DataFrame:
        """Map the Kafka connector's columns to the message schema."""
        return records.select(
            "topic",
            F.col("partition").alias("partition_no"),
            F.col("offset").alias("msg_offset"),
            F.col("key").alias("msg_key"),
            F.col("value").alias("msg_value"),
            F.col("timestamp").alias("logged_at"),
        )

    @staticmethod
    def as_records(messages: DataFrame) -> DataFrame:
        """Map message columns to the names that the Kafka sink expects."""
        return messages.selectExpr("topic", "msg_key AS key", "msg_value AS value")

    def stream(
        self, spark: SparkSession, topics: Sequence[str] | None = None
    ) -> DataFrame:
        # A hot key skews one partition; minPartitions splits its offset range across tasks.
        min_partitions = spark.sparkContext.defaultParallelism
        max_offsets = batch_bytes(spark) // _ESTIMATED_MESSAGE_BYTES + 1
        reader = spark.readStream.format("kafka")
        reader = reader.options(
            minPartitions=min_partitions, maxOffsetsPerTrigger=max_offsets
        )
        return self.as_messages(reader.options(**self.reader_options(topics)).load())

    def create(self, spark: SparkSession, topics: Sequence[str]) -> None:
        """Do nothing. The broker creates topics on first write if auto-creation is enabled."""

    def publish(self, messages: DataFrame, label: str) -> None:
        self.as_records(messages).write.format("kafka").options(
            **self.writer_options()
        ).save()


@dataclass(frozen=True)
class TopicFolders:
    """File-based topics, with each batch stored in ``<root>/<topic>/<next offset>-<label>/``.

    A batch is skipped if the topic already has its label, giving exactly-once publishing. As on a
    broker, a key always maps to the same partition and later batches have higher offsets, though
    with gaps. Files are not split by partition, so a hot key does not skew reads. Messages also
    keep their ``origin_id``, which identifies the source poll cycle or archive row. Only one
    publisher may run at a time, so the published batches are listed once and cached.
    """

    root: str
    files_per_batch: int | None = None
    partitions: int = 3
    _held: dict[tuple[str, str], int] = field(
        default_factory=dict, init=False, compare=False
    )

    def create(self, spark: SparkSession, topics: Sequence[str]) -> None:
        fs = FileSystem(spark, self.root)
        for topic in topics:
            fs.make_folder(f"{self.root}/{topic}")

    def stream(
        self, spark: SparkSession, topics: Sequence[str] | None = None
    ) -> DataFrame:
        streams = [
            stream_parquet(
                spark,
                f"{self.root}/{topic}",
                MESSAGE_SCHEMA,
                self.files_per_batch,
                recursive=True,
            )
            for topic in topics or self._topics(spark)
        ]
        return reduce(DataFrame.unionByName, streams)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages published so far."""
        paths = [f"{self.root}/{topic}" for topic in self._topics(spark)]
        reader = spark.read.schema(f"{MESSAGE_SCHEMA}, origin_id bigint")
        return reader.parquet(*paths, recursiveFileLookup=True)

    def publish(self, messages: DataFrame, label: str) -> None:
        spark = messages.sparkSession
        writer = FolderWriter(spark, self.root)
        published = self._held
        if not published:
            published.update(self._batches(spark))
        if all((topic, label) in published for topic in self._topics(spark)):
            return
        output_df = messages.withColumns(
            {
                "partition_no": F.pmod(F.hash("msg_key"), F.lit(self.partitions)),
                "msg_offset": F.monotonically_increasing_id()
                + max(published.values(), default=0),
                "logged_at": F.current_timestamp(),
                "folder": F.col("topic"),
            }
        )
        staging_dir = writer.stage(output_df, partition_by=["folder"])
        offsets = spark.read.schema("msg_offset bigint").parquet(staging_dir)
        (next_offset,) = offsets.agg(F.max("msg_offset") + 1).first()
        for name in writer.names(staging_dir):
            column, _, topic = name.partition("=")
            if column == "folder" and (topic, label) not in published:
                writer.date_in_order(f"{staging_dir}/{name}")
                writer.commit(
                    f"{staging_dir}/{name}",
                    f"{self.root}/{topic}/{next_offset:019d}-{label}",
                )
                published[topic, label] = next_offset
        writer.discard(staging_dir)

    def _topics(self, spark: SparkSession) -> list[str]:
        topics = sorted(FileSystem(spark, self.root).visible_names(self.root))
        if not topics:
            raise FileNotFoundError(f"There are no topics in {self.root}")
        return topics

    def _batches(self, spark: SparkSession) -> dict[tuple[str, str], int]:
        """Return the exclusive end offset of each published batch, keyed by topic and label."""
        fs = FileSystem(spark, self.root)
        return {
            (topic, label): int(offset)
            for topic in self._topics(spark)
            for offset, _, label in (
                n.partition("-") for n in fs.names(f"{self.root}/{topic}")
            )
            if offset.isdigit()
        }
