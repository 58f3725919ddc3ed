"""Incrementally update the price report and JSON export from the serving store."""

from collections import Counter
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quotemill.feeds import FEEDS, select_by_feed
from quotemill.plans.serving.report import build_chart_points
from quotemill.plans.serving.store import append_to_export
from quotemill.sinks.tables import VersionedTable
from quotemill.sources.tables import ALL_FILES, stream_table
from quotemill.streaming.intake import open_store, start_intake
from quotemill.streaming.ordering import start_ordered_streams
from quotemill.streaming.runner import StreamSettings

REFRESH_SECONDS = 30

_POINT_SCHEMA = (
    "feed string, point_no bigint, run_no int, seq bigint, time_now string, instrument string, "
    "price double, price_label string"
)


class LiveReport:
    """Append-only ``price_report`` and ``export`` outputs next to a store, built from its batches.

    ``run_no`` is stored with each point that this instance appends.
    """

    def __init__(
        self, spark: SparkSession, output_root: str, run_no: int | None = None
    ):
        self._spark, self._run_no = spark, run_no
        self._store = open_store(spark, output_root)
        self._export = f"{output_root}/export"
        self._points = VersionedTable(
            spark, f"{output_root}/price_report", _POINT_SCHEMA, ["feed"]
        )
        # Running point counts per feed. Written last, so they act as the batch's commit marker.
        totals_schema = ", ".join(f"{feed.name} bigint" for feed in FEEDS)
        self._totals = VersionedTable(
            spark, f"{output_root}/price_report_totals", totals_schema
        )
        self._next_batch = self._totals.next_version()

    def points(self) -> DataFrame:
        """Return the report points, numbered consecutively per feed in ingestion order."""
        return self._points.read()

    def refresh(self) -> None:
        """Process the store's new batches, including any batch that was interrupted."""
        while self._store.holds(self._next_batch):
            self._add(self._next_batch)
            self._next_batch += 1

    def start(
        self,
        folder: str,
        settings: StreamSettings,
        files_per_batch: int | None = None,
        recursive: bool = False,
    ) -> Iterator[StreamingQuery]:
        """Ingest landed ``push_requests`` in ascending ``seq`` order; refresh after each batch."""

        def start_reader(sorted_dir: str) -> StreamingQuery:
            requests = stream_table(
                self._spark, sorted_dir, "push_requests", files_per_batch, True
            )
            return start_intake(requests, settings, after_batch=self.refresh)

        backlog = stream_table(
            self._spark, folder, "push_requests", ALL_FILES, recursive
        )
        return start_ordered_streams(
            backlog, "push_requests", "seq", settings, start_reader
        )

    def _add(self, batch_id: int) -> None:
        records = self._store.read(batch_id)
        prev_totals = self._totals.batch(batch_id - 1).first()
        offsets = Counter(prev_totals.asDict() if prev_totals else {})
        point_no = F.col("point_no") + select_by_feed(
            lambda feed: F.lit(offsets[feed.name])
        )
        point_columns = {
            "point_no": point_no,
            "run_no": F.lit(self._run_no).cast("int"),
        }
        self._points.append(
            build_chart_points(records).withColumns(point_columns), batch_id
        )
        append_to_export(records, self._export, batch_id)

        new_totals = [
            F.count_if(F.col("feed") == feed.name) + offsets[feed.name]
            for feed in FEEDS
        ]
        self._totals.append(
            records.agg(*new_totals).toDF(*[feed.name for feed in FEEDS]), batch_id
        )
