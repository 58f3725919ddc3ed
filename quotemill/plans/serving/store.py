"""The serving store, with record export, deduplication, repair and reconciliation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.feeds import CRYPTO, Feed, select_by_feed
from quotemill.functions.json_objects import to_json_object
from quotemill.functions.times import parse_timestamp, utc_date
from quotemill.operators.joins import skew_join
from quotemill.plans.messages.decode import decode_messages, filter_by_feeds
from quotemill.plans.serving.envelopes import (
    parse_payloads,
    record_fields,
    validate_requests,
)
from quotemill.sinks.tables import VersionedTable

_STORE_SCHEMA = (
    "seq bigint, feed string, payload string, instrument string, price double, volume double, "
    "time_now string, received_at timestamp, outcome string"
)
EXPORT_LINE_SCHEMA = (
    "seq bigint, symbol string, coin string, price double, volume double, time_now string, "
    "topic string"
)


class RecordStore:
    """Store of accepted payloads, partitioned by outcome and feed.

    The sequence numbers of ignored and rejected requests are written to separate partitions in the
    same commit, so outcome counts are always consistent with the stored records.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = VersionedTable(
            spark, path, _STORE_SCHEMA, partition_by=["outcome", "feed"]
        )

    def append(self, requests: DataFrame, batch_id: int) -> None:
        """Validate, route and store a batch of requests. Idempotent per ``batch_id``."""
        self._table.append(parse_payloads(validate_requests(requests)), batch_id)

    def holds(self, batch_id: int) -> bool:
        """Return whether the batch has been committed."""
        return self._table.holds(batch_id)

    def read(self, batch_id: int | None = None) -> DataFrame:
        """Read all stored records, or only those of the given batch."""
        rows = self._table.read() if batch_id is None else self._table.batch(batch_id)
        return rows.where(F.col("outcome") == "stored").drop("outcome")

    def outcomes(self) -> dict[str, int]:
        """Return the counts of stored, ignored and rejected requests."""
        counts = self._table.read().groupBy("outcome").count().collect()
        return {"stored": 0, "ignored": 0, "rejected": 0, **dict(counts)}


def get_feed_history(records: DataFrame, feed: Feed) -> DataFrame:
    """Return all records for a feed. Partition pruning applies when reading the store or an export."""
    return records.where(F.col("feed") == feed.name)


def export_feeds(records: DataFrame, path: str) -> None:
    """Write records as JSON Lines partitioned by feed, replacing any previous export."""
    _export(records.sparkSession, path).replace(_to_json_lines(records))


def append_to_export(records: DataFrame, path: str, batch_id: int) -> None:
    """Append a batch of records to an export. Idempotent per ``batch_id``."""
    _export(records.sparkSession, path).append(_to_json_lines(records), batch_id)


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest export, returning each line's parsed fields and its raw text as ``json_line``."""
    parsed = F.from_json("value", EXPORT_LINE_SCHEMA, {"mode": "FAILFAST"})
    return (
        _export(spark, path)
        .read()
        .withColumn("line", parsed)
        .select(
            "line.seq",
            "feed",
            select_by_feed(lambda feed: F.col("line")[feed.id_column]).alias(
                "instrument"
            ),
            "line.price",
            "line.volume",
            "line.time_now",
            F.col("value").alias("json_line"),
        )
    )


def deduplicate_records(records: DataFrame) -> DataFrame:
    """Return one row per distinct record, with its lowest ``seq`` and occurrence count."""
    dedup_keys = ["feed", "instrument", "time_now", "price", "volume"]
    return (
        records.groupBy(*dedup_keys)
        .agg(
            F.min("seq").alias("seq"),
            F.count("*").alias("copies"),
            F.min("received_at").alias("first_received"),
            F.max("received_at").alias("last_received"),
        )
        .select("seq", *dedup_keys, "copies", "first_received", "last_received")
    )


def recover_coin_names(records: DataFrame, messages: DataFrame) -> DataFrame:
    """Recover missing coin names by joining stored crypto records to topic messages.

    The join keys are ``time_now`` and the price cast to float32, because older senders kept only
    that precision. ``coin`` is populated only if exactly one name matches.
    """
    join_keys = ["time_now", F.col("price").cast("float").alias("price")]
    coin_lookup = (
        decode_messages(
            filter_by_feeds(messages, [CRYPTO]), [CRYPTO], metrics=["price"]
        )
        .select(*join_keys, "instrument")
        .distinct()
        .groupBy("time_now", "price")
        .agg(
            F.count("instrument").alias("candidates"), F.min("instrument").alias("coin")
        )
    )
    crypto_records = get_feed_history(records, CRYPTO)
    unnamed_records = crypto_records.where(
        F.col("is_object") & F.col("instrument").isNull()
    )
    joined = skew_join(
        unnamed_records.select("seq", *join_keys),
        coin_lookup,
        ["time_now", "price"],
        "left",
    )
    return joined.select(
        "seq",
        F.zeroifnull("candidates").alias("candidates"),
        F.when(F.col("candidates") == 1, F.col("coin")).alias("coin"),
    )


def reconcile(records: DataFrame, messages: DataFrame) -> DataFrame:
    """Count published, stored, missing and surplus quotes per instrument and day."""
    quote_keys = ["feed", "instrument", "event_time"]
    published = decode_messages(filter_by_feeds(messages), metrics=[]).select(
        *quote_keys, F.lit(True).alias("on_topic")
    )
    stored = records.withColumn(
        "event_time", parse_timestamp(F.col("time_now"))
    ).select(*quote_keys, F.lit(False).alias("on_topic"))
    count_diff = F.col("published") - F.col("stored")
    return (
        published.unionByName(stored)
        .dropna(subset=quote_keys)
        .groupBy(*quote_keys)
        .agg(
            F.count_if("on_topic").alias("published"),
            F.count_if(~F.col("on_topic")).alias("stored"),
        )
        .groupBy(
            "feed", "instrument", utc_date(F.col("event_time")).alias("quote_date")
        )
        .agg(
            F.sum("published").alias("published"),
            F.sum("stored").alias("stored"),
            F.sum(F.greatest(count_diff, F.lit(0))).alias("missing"),
            F.sum(F.greatest(-count_diff, F.lit(0))).alias("surplus"),
        )
    )


def _export(spark: SparkSession, path: str) -> VersionedTable:
    return VersionedTable(
        spark, path, "value string, feed string", ["feed"], file_format="text"
    )


def _to_json_lines(records: DataFrame) -> DataFrame:
    line = select_by_feed(
        lambda feed: to_json_object({"seq": F.col("seq"), **record_fields(feed)})
    )
    return records.select("feed", line.alias("value"))
