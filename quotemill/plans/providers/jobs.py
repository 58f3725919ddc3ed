"""Jobs that process the pollers' landing tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.functions.times import format_timestamp, start_of_day
from quotemill.plans.providers import bars, coverage, currencies, failover, responses
from quotemill.session import workspace
from quotemill.sources.tables import read_table, read_tables

SECOND_LOAD_FROM = date(2024, 3, 8)

_PRIMARY_TABLES = ("poll_cycles", "watchlists", "primary_errors", "bar_history")
_COVERAGE_TABLES = ("poll_cycles", "watchlists", "bar_history", "coin_responses")


def provider_failover(spark: SparkSession, folder: str) -> DataFrame:
    """Return each cycle's primary stock quotes, plus fallback quotes for failed cycles."""
    tables = read_tables(spark, folder, *_PRIMARY_TABLES, "fallback_responses")
    return failover.stock_quotes(*tables)


def fallback_cycles(spark: SparkSession, folder: str) -> DataFrame:
    """Return the cycles that fail over, with the reason and the number of fallback requests."""
    return failover.find_fallback_cycles(*read_tables(spark, folder, *_PRIMARY_TABLES))


def fallback_quote(spark: SparkSession, folder: str) -> DataFrame:
    """Parse all usable fallback responses into typed quotes, whether or not the cycle failed over."""
    return responses.parse_fallback_quotes(
        read_table(spark, folder, "fallback_responses")
    )


def crypto_quote(spark: SparkSession, folder: str) -> DataFrame:
    """Return each cycle's coin quotes, one per watchlist coin, in the requested currency."""
    tables = read_tables(spark, folder, "coin_responses", "poll_cycles", "watchlists")
    return responses.build_coin_quotes(*tables)


def coin_dollar_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Convert coin quotes to USD at the daily exchange rates implied by the quotes."""
    return currencies.convert_to_usd(crypto_quote(spark, folder))


def usable_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Return the requests to the two JSON providers whose responses contain data."""
    tables = read_tables(spark, folder, "fallback_responses", "coin_responses")
    return (
        responses.classify_responses(*tables)
        .where(F.col("outcome") == "usable")
        .drop("outcome")
    )


def watchlist_filter(spark: SparkSession, folder: str) -> DataFrame:
    """List the watchlist entries that were both requested and returned in each cycle."""
    return coverage.get_returned_entries(*read_tables(spark, folder, *_COVERAGE_TABLES))


def watchlist_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Count how often each watchlist entry was returned, to expose misspelt or delisted symbols."""
    return coverage.compute_entry_coverage(
        *read_tables(spark, folder, *_COVERAGE_TABLES)
    )


def stock_quote(spark: SparkSession, folder: str) -> DataFrame:
    """Build one quote per primary provider response, before watchlist filtering and failover."""
    return bars.build_primary_quotes(read_table(spark, folder, "bar_history"))


def latest_bar(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest raw bar of each primary provider response."""
    return bars.get_latest_bars(read_table(spark, folder, "bar_history")).drop(
        "previous_close"
    )


def previous_close(spark: SparkSession, folder: str) -> DataFrame:
    """Return each bar with its previous close and change, flagging the latest bar per response."""
    return bars.with_previous_close(read_table(spark, folder, "bar_history"))


def percentage_change(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the percentage change from the previous close for each stock provider response."""
    bar_history, fallback_responses = read_tables(
        spark, folder, "bar_history", "fallback_responses"
    )
    primary = bars.build_primary_quotes(bar_history).withColumn(
        "source", F.lit("primary")
    )
    fallback = responses.parse_fallback_quotes(fallback_responses).withColumns(
        {"source": F.lit("fallback"), "symbol": F.col("requested_symbol")}
    )
    columns = [
        "cycle_id",
        "source",
        "symbol",
        "price",
        "previous_close",
        "percentage_change",
    ]
    return primary.select(columns).unionByName(fallback.select(columns))


def ingest_stamp(spark: SparkSession, folder: str) -> DataFrame:
    """Return each primary quote's fetch timestamp and the ``time_now`` derived from it."""
    latest_bars = bars.get_latest_bars(read_table(spark, folder, "bar_history"))
    formatted_time = format_timestamp(F.col("fetched_at"))
    return latest_bars.select(
        *bars.REQUEST_KEYS, "fetched_at", formatted_time.alias("time_now")
    )


def latest_stock_quote(spark: SparkSession, folder: str) -> DataFrame:
    """Return each watchlist stock's latest price and its change from the previous close."""
    return bars.get_latest_stock_quotes(
        *read_tables(spark, folder, "bar_history", "watchlists")
    )


def daily_bar_upsert(
    spark: SparkSession, folder: str, second_load_from: date = SECOND_LOAD_FROM
) -> DataFrame:
    """Load the earlier fetches, upsert the later ones, and return one bar per symbol and day."""
    bar_history = read_table(spark, folder, "bar_history")
    table = bars.open_daily_bar_table(spark, workspace(spark, "daily_bars"))
    is_initial_load = F.col("fetched_at") < start_of_day(second_load_from)
    bars.upsert_daily_bars(table, bar_history.where(is_initial_load))
    bars.upsert_daily_bars(table, bar_history.where(~is_initial_load))
    return table.read()
