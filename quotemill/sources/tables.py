"""Readers for landing tables at ``<base_dir>/<name>.parquet``, each a file or a directory."""

import re

from pyspark.sql import DataFrame, SparkSession

from quotemill.sources.files import FileSystem

BATCH_BYTES_SETTING = "spark.quotemill.batchBytes"

# Pass as files_per_batch to read all available files in one micro-batch.
ALL_FILES = 2**31 - 1

SCHEMAS = {
    "watchlists": "watchlist_id bigint, asset_class string, list_position int, symbol string",
    "poll_cycles": "cycle_id bigint, watchlist_id bigint, started_at timestamp",
    "primary_errors": "cycle_id bigint, list_position int, error_text string",
    "bar_history": (
        "cycle_id bigint, symbol string, bar_date date, close_price double, high_price double, "
        "volume bigint, fetched_at timestamp"
    ),
    "fallback_responses": (
        "cycle_id bigint, symbol string, http_status int, body string, fetched_at timestamp"
    ),
    "coin_responses": (
        "cycle_id bigint, currency string, http_status int, body string, fetched_at timestamp"
    ),
    "topic_messages": (
        "topic string, partition_no int, msg_offset bigint, msg_key binary, msg_value binary, "
        "logged_at timestamp"
    ),
    "push_requests": "seq bigint, received_at timestamp, body string",
    "quote_archive": (
        "seq bigint, feed string, instrument string, price double, volume double, "
        "high_price double, percentage_change double, market_cap double, change_24h double, "
        "event_time timestamp"
    ),
}


def table_path(base_dir: str, name: str) -> str:
    """Return the path of a landing table."""
    return f"{str(base_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read a landing table, selecting only the columns in its declared schema."""
    df = spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))
    return df.select([column.split()[0] for column in SCHEMAS[name].split(",")])


def read_tables(spark: SparkSession, base_dir: str, *names: str) -> list[DataFrame]:
    """Read several landing tables in the given order."""
    return [read_table(spark, base_dir, name) for name in names]


def stream_table(
    spark: SparkSession,
    base_dir: str,
    name: str,
    files_per_batch: int | None = None,
    recursive: bool = False,
) -> DataFrame:
    """Read a landing table as a stream, starting from its earliest file."""
    path = table_path(base_dir, name)
    return stream_parquet(spark, path, SCHEMAS[name], files_per_batch, recursive)


def batch_bytes(spark: SparkSession) -> int:
    """Return the byte limit per micro-batch. Defaults to one full task (128 MiB) per core."""
    default = spark.sparkContext.defaultParallelism * (128 << 20)
    return int(spark.conf.get(BATCH_BYTES_SETTING, str(default)))


def stream_parquet(
    spark: SparkSession,
    path: str,
    schema: str,
    files_per_batch: int | None = None,
    recursive: bool = False,
) -> DataFrame:
    """Read a Parquet file or directory as a stream, failing fast if it does not exist.

    Micro-batches are limited by ``files_per_batch`` if given, otherwise by :func:`batch_bytes`.
    """
    fs = FileSystem(spark, path)
    if not fs.exists(path):
        raise FileNotFoundError(f"The stream's source does not exist: {path}")
    if not fs.is_folder(path):
        # The file stream source requires a directory or glob, so turn the file name into a glob.
        path = re.sub(r"[^/]+$", r"{\g<0>}", path)
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", recursive)
    if files_per_batch:
        return reader.option("maxFilesPerTrigger", files_per_batch).parquet(path)
    return reader.option("maxBytesPerTrigger", batch_bytes(spark)).parquet(path)
