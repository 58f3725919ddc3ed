"""Joins between provider responses and the watchlist entries requested in each poll cycle.

Watchlists and cycles grow with the data, so no join here forces a broadcast.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.feeds import Feed
from quotemill.operators.joins import skew_join


def get_feed_entries(watchlists: DataFrame, feed: Feed) -> DataFrame:
    """Return the watchlist entries in the feed's asset class."""
    return watchlists.where(F.col("asset_class") == feed.asset_class).drop(
        "asset_class"
    )


def match_requested_entries(
    responses: DataFrame, cycles: DataFrame, watchlists: DataFrame, feed: Feed
) -> DataFrame:
    """Return the responses requested by a completed cycle, joined on ``cycle_id`` and ``symbol``.

    Each response appears once per matching watchlist entry, with that entry's ``list_position``
    and the columns of its cycle.
    """
    return skew_join(responses, cycles, ["cycle_id"]).join(
        get_feed_entries(watchlists, feed), ["watchlist_id", "symbol"]
    )
