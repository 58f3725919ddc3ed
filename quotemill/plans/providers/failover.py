"""Failover between the stock providers, decided per poll cycle.

A poller requests its stocks from the primary provider in watchlist order and stops at the first
error. If there was an error, or no stock had bars, it requests *all* of them from the fallback
provider. A symbol can therefore be quoted twice in a cycle, and symbols missing from a successful
cycle are not backfilled.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.feeds import FINANCIAL
from quotemill.operators.joins import skew_join
from quotemill.plans.providers.bars import REQUEST_KEYS, build_primary_quotes
from quotemill.plans.providers.responses import parse_fallback_quotes
from quotemill.plans.providers.watchlists import (
    get_feed_entries,
    match_requested_entries,
)
from quotemill.session import materialise


def find_fallback_cycles(
    cycles: DataFrame, watchlists: DataFrame, errors: DataFrame, bars: DataFrame
) -> DataFrame:
    """Return the cycles that fail over, with the reason and the number of fallback requests."""
    watchlist_sizes = (
        get_feed_entries(watchlists, FINANCIAL)
        .groupBy("watchlist_id")
        .agg(F.count("*").alias("requests"))
    )
    cycles = _with_first_error(cycles, errors)
    successful_requests = _filter_before_first_error(
        bars.select(*REQUEST_KEYS).distinct(), cycles, watchlists
    )
    failed_cycles = _find_failed_cycles(cycles, successful_requests)
    return skew_join(failed_cycles, watchlist_sizes, ["watchlist_id"], "left").select(
        "cycle_id",
        "watchlist_id",
        F.when(F.col("error_position").isNull(), "empty")
        .otherwise("error")
        .alias("reason"),
        "error_position",
        F.zeroifnull("primary_quotes").alias("primary_quotes"),
        F.zeroifnull("requests").alias("requests"),
    )


def stock_quotes(
    cycles: DataFrame,
    watchlists: DataFrame,
    errors: DataFrame,
    bars: DataFrame,
    fallback_responses: DataFrame,
) -> DataFrame:
    """Return each cycle's stock quotes, with the provider in the ``source`` column.

    Bars are aggregated once, and the resulting primary quotes are reused to detect failed cycles.
    Only the fallback responses requested by those cycles are parsed.
    """
    columns = [
        "cycle_id",
        "source",
        "list_position",
        "symbol",
        *FINANCIAL.metrics,
        "time_now",
    ]
    cycles = _with_first_error(cycles, errors)
    primary = _filter_before_first_error(build_primary_quotes(bars), cycles, watchlists)
    primary = materialise(
        primary.withColumn("source", F.lit("primary")).select(columns)
    )

    failover_responses = match_requested_entries(
        fallback_responses, _find_failed_cycles(cycles, primary), watchlists, FINANCIAL
    )
    fallback = parse_fallback_quotes(failover_responses, keep=["list_position"])
    return primary.unionByName(
        fallback.withColumn("source", F.lit("fallback")).select(columns)
    )


def _find_failed_cycles(cycles: DataFrame, successful_requests: DataFrame) -> DataFrame:
    quote_counts = successful_requests.groupBy("cycle_id").agg(
        F.count("*").alias("primary_quotes")
    )
    return cycles.join(quote_counts, "cycle_id", "left").where(
        F.col("error_position").isNotNull() | F.col("primary_quotes").isNull()
    )


def _with_first_error(cycles: DataFrame, errors: DataFrame) -> DataFrame:
    first_errors = errors.groupBy("cycle_id").agg(
        F.min("list_position").alias("error_position")
    )
    return cycles.join(first_errors, "cycle_id", "left")


def _filter_before_first_error(
    responses: DataFrame, cycles: DataFrame, watchlists: DataFrame
) -> DataFrame:
    error_position = F.col("error_position")
    return match_requested_entries(responses, cycles, watchlists, FINANCIAL).where(
        error_position.isNull() | (F.col("list_position") < error_position)
    )
