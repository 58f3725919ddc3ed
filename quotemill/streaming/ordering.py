"""Stream landed data sorted by a column, regardless of the order of the input files."""

from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from quotemill.sinks.folders import FolderWriter
from quotemill.sources.tables import table_path
from quotemill.streaming.runner import (
    StreamSettings,
    start_foreach_batch,
    supervise_queries,
)


def start_ordered_streams(
    backlog: DataFrame,
    table_name: str,
    sort_column: str,
    settings: StreamSettings,
    start_reader: Callable[[str], StreamingQuery],
) -> Iterator[StreamingQuery]:
    """Start one query that writes a sorted copy of ``table_name`` and another that reads the copy.

    ``backlog`` must deliver all pending files in one batch. They are rewritten as range-partitioned
    files in ascending order, so the reader can consume any number per batch. ``start_reader``
    receives the copy's root directory, where the table is stored in per-batch subdirectories.
    """
    query_name = f"sorted_{table_name}"
    path = table_path(settings.output(query_name), table_name)
    writer = FolderWriter(backlog.sparkSession, settings.output(query_name))
    writer.make_folder(path)

    def write_sorted_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not writer.exists(target_path := f"{path}/{batch_id}"):
            staging_path = writer.stage(batch_df.orderBy(sort_column))
            writer.date_in_order(staging_path)
            writer.commit(staging_path, target_path)

    sort_query = start_foreach_batch(backlog, settings, query_name, write_sorted_batch)
    yield sort_query
    if settings.interval_seconds is None:
        supervise_queries(sort_query)
    yield start_reader(settings.output(query_name))
