"""Serving store ingestion: validate push requests, then route and append them by feed."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from quotemill.plans.serving.store import RecordStore
from quotemill.streaming.runner import StreamSettings, start_foreach_batch

_STORE_NAME = "store"


def open_store(spark: SparkSession, output_root: str) -> RecordStore:
    """Open the record store that the ingestion stream writes to."""
    return RecordStore(spark, f"{output_root}/{_STORE_NAME}")


def start_intake(
    requests: DataFrame,
    settings: StreamSettings,
    after_batch: Callable[[], None] = lambda: None,
) -> StreamingQuery:
    """Ingest a stream with the ``push_requests`` schema into the store.

    A micro-batch is committed to the checkpoint only after ``after_batch`` returns.
    """
    store = open_store(requests.sparkSession, settings.output_root)

    def ingest_batch(batch_df: DataFrame, batch_id: int) -> None:
        store.append(batch_df, batch_id)
        after_batch()

    return start_foreach_batch(requests, settings, _STORE_NAME, ingest_batch)
