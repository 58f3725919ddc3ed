"""Watchlist prices, indexes and risk metrics computed from the quote archive."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotemill.feeds import feed_for_asset_class
from quotemill.functions.numbers import percentage_change
from quotemill.operators.joins import skew_join
from quotemill.plans.series import (
    SERIES_KEYS,
    compute_daily_closes,
    compute_daily_returns,
)

# Losses that differ by less than this are treated as equal.
_ROUNDING_TOLERANCE = 1e-9


def get_watchlist_prices(watchlists: DataFrame, archive: DataFrame) -> DataFrame:
    """Return each watchlist entry's latest price and percentage change from the previous close."""
    latest_first_window = Window.partitionBy(*SERIES_KEYS).orderBy(F.desc("quote_date"))
    latest_prices = (
        compute_daily_closes(archive)
        .select(
            *SERIES_KEYS,
            F.col("close_price").alias("price"),
            F.col("close_time").alias("event_time"),
            F.lead("close_price").over(latest_first_window).alias("previous_close"),
            F.row_number().over(latest_first_window).alias("age"),
        )
        .where(F.col("age") == 1)
    )
    change = percentage_change(F.col("price"), F.col("previous_close"))
    return (
        skew_join(_with_series_keys(watchlists), latest_prices, SERIES_KEYS, "left")
        .select(*watchlists.columns, "price", "event_time", "previous_close")
        .withColumn("percentage_change", change)
    )


def compute_equal_weight_index(watchlists: DataFrame, archive: DataFrame) -> DataFrame:
    """Compute an equal-weight index per watchlist, with a base of 100 and daily rebalancing."""
    daily_return = F.col("daily_return")
    cumulative_window = Window.partitionBy("watchlist_id").orderBy("quote_date")
    return (
        skew_join(
            get_watchlist_series(watchlists),
            compute_daily_returns(archive),
            SERIES_KEYS,
        )
        .groupBy("watchlist_id", "quote_date")
        .agg(
            F.count("*").alias("members"),
            F.count_if(daily_return > 0).alias("risers"),
            F.count_if(daily_return < 0).alias("fallers"),
            (1 + F.avg(daily_return)).alias("growth"),
        )
        .withColumn("index_level", 100 * F.product("growth").over(cumulative_window))
    )


def compute_value_at_risk(
    watchlists: DataFrame, archive: DataFrame, return_period: int = 20
) -> DataFrame:
    """Compute historical value at risk (VaR) and the realised loss per watchlist and day.

    VaR is the smallest loss in the worst ``1 / return_period`` of prior days, and expected
    shortfall is the mean of those losses. Days with fewer than ``return_period`` prior days are
    excluded. A watchlist has one loss per calendar day, which bounds the collected history.
    """
    loss = F.col("loss_pct")
    history_days = F.size("earlier")
    date_window = Window.partitionBy("watchlist_id").orderBy("quote_date")
    prior_losses = F.collect_list(loss).over(
        date_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    tail_losses = F.slice(
        F.sort_array("earlier", asc=False),
        1,
        F.ceil(history_days / return_period).cast("int"),
    )
    value_at_risk = F.element_at("worst", -1)
    tail_loss_sum = F.aggregate("worst", F.lit(0.0), lambda acc, x: acc + x)
    return (
        compute_equal_weight_index(watchlists, archive)
        .withColumn("loss_pct", (1 - F.col("growth")) * 100)
        .withColumn("earlier", prior_losses)
        .where(history_days >= return_period)
        .withColumn("worst", tail_losses)
        .select(
            "watchlist_id",
            "quote_date",
            history_days.cast("long").alias("history_days"),
            value_at_risk.alias("var_pct"),
            (tail_loss_sum / F.size("worst")).alias("shortfall_pct"),
            loss,
            (loss > value_at_risk + _ROUNDING_TOLERANCE).alias("breached"),
        )
    )


def get_watchlist_series(watchlists: DataFrame) -> DataFrame:
    """Return the distinct series in each watchlist."""
    return _with_series_keys(watchlists).select("watchlist_id", *SERIES_KEYS).distinct()


def _with_series_keys(watchlists: DataFrame) -> DataFrame:
    return watchlists.withColumns(
        {
            "feed": feed_for_asset_class(F.col("asset_class")),
            "instrument": F.col("symbol"),
        }
    )
