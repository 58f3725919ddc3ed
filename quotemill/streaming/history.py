"""Incrementally consolidate the feed archives into the ``quote_archive`` table for analytics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quotemill.plans.archive.consolidation import assign_arrival_seq
from quotemill.sinks.tables import VersionedTable
from quotemill.sources.tables import SCHEMAS
from quotemill.sources.topics import MessageSource
from quotemill.streaming.consumer import read_archives, run_archiver
from quotemill.streaming.runner import (
    StreamSettings,
    start_foreach_batch,
    supervise_queries,
)

_TABLE_NAME = "quote_archive.parquet"
_LINEAGE_COLUMN_TYPES = {"partition_no": "int", "msg_offset": "bigint", "run_no": "int"}


class QuoteHistory:
    """An append-only ``quote_archive`` under the output root. A row's ``seq`` never changes.

    Rows ingested from a topic also have their ``partition_no``, ``msg_offset`` and ``run_no``.
    """

    def __init__(self, spark: SparkSession, settings: StreamSettings):
        self._spark, self._settings = spark, settings
        schema = ", ".join(
            [SCHEMAS["quote_archive"], *map(" ".join, _LINEAGE_COLUMN_TYPES.items())]
        )
        self._table = VersionedTable(spark, settings.output(_TABLE_NAME), schema)

    def seed(self, archive: DataFrame) -> None:
        """Initialize the history from an existing archive, unless it is already initialized."""
        if self._table.latest_version() is None:
            null_lineage = {
                name: F.lit(None).cast(dtype)
                for name, dtype in _LINEAGE_COLUMN_TYPES.items()
            }
            self._table.append(archive.withColumns(null_lineage), version=-1)

    def start(self, archive_root: str, run_no: int | None = None) -> StreamingQuery:
        """Append the rows archived under a consumer's output root since the last run."""

        def append_batch(batch_df: DataFrame, batch_id: int) -> None:
            if not self._table.holds(batch_id):
                df = assign_arrival_seq(batch_df, after=self._highest_seq(batch_id))
                self._table.append(
                    df.withColumn("run_no", F.lit(run_no).cast("int")), batch_id
                )

        archives = read_archives(
            self._spark, archive_root, self._settings.feeds, streaming=True
        )
        return start_foreach_batch(archives, self._settings, _TABLE_NAME, append_batch)

    def catch_up(self, source: MessageSource, run_no: int | None = None) -> None:
        """Archive and append new topic messages. Requires settings without a trigger interval."""
        run_archiver(self._spark, source, self._settings, run_no)
        supervise_queries(self.start(self._settings.output_root, run_no))

    def appended(self) -> DataFrame:
        """Return the rows ingested from the topics, excluding the seed data."""
        return self._table.layers().batches.where(F.col("version") >= 0).drop("version")

    def _highest_seq(self, batch_id: int) -> int:
        """Return the max ``seq`` of the latest non-empty prior batch, avoiding a full scan."""
        for version in range(batch_id - 1, -2, -1):
            (max_seq,) = self._table.batch(version).agg(F.max("seq")).first()
            if max_seq is not None:
                return max_seq
        return 0
