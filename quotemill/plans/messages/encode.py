"""Encode quotes as keyed JSON messages."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.feeds import CRYPTO, FEEDS, FINANCIAL, Feed, member_name
from quotemill.functions.json_objects import to_json_object
from quotemill.functions.numbers import finite_or_null
from quotemill.functions.times import format_timestamp
from quotemill.plans.providers.failover import stock_quotes
from quotemill.plans.providers.responses import build_coin_quotes
from quotemill.sources.tables import read_table

# Placeholder volume for coin messages, since volume is not requested from the coin provider.
NO_VOLUME = "N/A"

MAX_BROADCAST_CYCLES = 1_000_000


def encode_quotes(
    quotes: DataFrame, feed: Feed, instrument_column: str, origin_column: str
) -> DataFrame:
    """Encode one message per quote, keyed by ``instrument_column`` unless it is null or empty.

    Both feeds send the instrument as ``symbol``. Nulls are serialised explicitly, and non-finite
    numbers are written as null. ``origin_column`` is passed through as ``origin_id``.
    """
    fields = {
        "symbol": F.col(instrument_column),
        **{
            member_name(metric): finite_or_null(F.col(metric))
            for metric in feed.metrics
        },
        "time_now": F.col("time_now"),
    }
    if feed.name == CRYPTO.name:
        fields["volume"] = F.lit(NO_VOLUME)
    return quotes.select(
        F.col(origin_column).alias("origin_id"),
        F.lit(feed.topic).alias("topic"),
        F.nullif(F.col(instrument_column), F.lit("")).cast("binary").alias("msg_key"),
        to_json_object(fields).cast("binary").alias("msg_value"),
    )


def encode_archive(archive: DataFrame, feeds: Sequence[Feed] = FEEDS) -> DataFrame:
    """Encode one message per archived row of the given feeds, using ``seq`` as ``origin_id``."""
    timestamped = archive.withColumn("time_now", format_timestamp(F.col("event_time")))
    feed_messages = [
        encode_quotes(
            timestamped.where(F.col("feed") == feed.name), feed, "instrument", "seq"
        )
        for feed in feeds
    ]
    return reduce(DataFrame.unionByName, feed_messages)


def encode_cycles(
    cycles: DataFrame, folder: str, feeds: Sequence[Feed] = FEEDS
) -> DataFrame:
    """Encode messages for the given completed poll cycles from the raw responses in ``folder``.

    For a typical batch, responses from other cycles are filtered out during the scan, before
    parsing or shuffling. A backlog too large to broadcast is filtered by the downstream joins.
    """
    spark = cycles.sparkSession
    watchlists = read_table(spark, folder, "watchlists")
    cycle_count, min_id, max_id = cycles.agg(
        F.count("*"), F.min("cycle_id"), F.max("cycle_id")
    ).first()

    def read_responses(table_name: str) -> DataFrame:
        responses = read_table(spark, folder, table_name).where(
            F.col("cycle_id").between(min_id, max_id)
        )
        if cycle_count > MAX_BROADCAST_CYCLES:
            return responses
        return responses.join(
            F.broadcast(cycles.select("cycle_id")), "cycle_id", "left_semi"
        )

    def build_quotes(feed: Feed) -> DataFrame:
        if feed.name == FINANCIAL.name:
            responses = map(
                read_responses, ("primary_errors", "bar_history", "fallback_responses")
            )
            return stock_quotes(cycles, watchlists, *responses)
        return build_coin_quotes(read_responses("coin_responses"), cycles, watchlists)

    feed_messages = [
        encode_quotes(build_quotes(feed), feed, feed.id_column, "cycle_id")
        for feed in feeds
    ]
    return reduce(DataFrame.unionByName, feed_messages)
