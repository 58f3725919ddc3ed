"""Provider coverage of watchlist entries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.feeds import CRYPTO, FINANCIAL
from quotemill.functions.json_objects import parse_members
from quotemill.operators.joins import skew_join
from quotemill.plans.providers.bars import REQUEST_KEYS
from quotemill.plans.providers.responses import is_successful_response

_ENTRY_KEYS = ["watchlist_id", "asset_class", "symbol"]


def get_returned_entries(
    cycles: DataFrame, watchlists: DataFrame, bars: DataFrame, coin_responses: DataFrame
) -> DataFrame:
    """Return one row per completed cycle and watchlist entry found in that cycle's responses."""
    return (
        _get_returned_symbols(cycles, bars, coin_responses)
        .join(watchlists, _ENTRY_KEYS)
        .select("cycle_id", "watchlist_id", "asset_class", "list_position", "symbol")
    )


def compute_entry_coverage(
    cycles: DataFrame, watchlists: DataFrame, bars: DataFrame, coin_responses: DataFrame
) -> DataFrame:
    """Count the cycles that requested each watchlist entry and the cycles that returned it.

    ``last_answered_at`` is the start time of the latest cycle that returned the entry.
    """
    cycle_counts = cycles.groupBy("watchlist_id").agg(F.count("*").alias("cycles"))
    response_stats = (
        _get_returned_symbols(cycles, bars, coin_responses)
        .groupBy(*_ENTRY_KEYS)
        .agg(
            F.count("*").alias("answered"),
            F.max("started_at").alias("last_answered_at"),
        )
    )
    entries_with_stats = skew_join(watchlists, response_stats, _ENTRY_KEYS, "left")
    return skew_join(entries_with_stats, cycle_counts, ["watchlist_id"], "left").select(
        *watchlists.columns,
        F.zeroifnull("cycles").alias("cycles"),
        F.zeroifnull("answered").alias("answered"),
        "last_answered_at",
    )


def _get_returned_symbols(
    cycles: DataFrame, bars: DataFrame, coin_responses: DataFrame
) -> DataFrame:
    stocks = bars.select(
        *REQUEST_KEYS, F.lit(FINANCIAL.asset_class).alias("asset_class")
    )
    coin_symbol = F.explode(F.map_keys(parse_members(F.col("body"))))
    coins = coin_responses.where(is_successful_response()).select(
        "cycle_id",
        coin_symbol.alias("symbol"),
        F.lit(CRYPTO.asset_class).alias("asset_class"),
    )
    return stocks.unionByName(coins).distinct().join(cycles, "cycle_id")
