"""Conversion of coin quotes to USD, using exchange rates implied by the quotes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.operators.joins import broadcast_if_small, skew_join
from quotemill.operators.median import exact_median
from quotemill.operators.ordered import OrderedGroups
from quotemill.session import materialise

USD = "usd"

# Prefix lengths that truncate a time_now string to the day and to the hour.
_DAY = len("2024-03-07")
_HOUR = len("2024-03-07 12")


def compute_implied_rates(quotes: DataFrame) -> DataFrame:
    """Compute the daily ``usd_rate`` of each non-USD currency from ``build_coin_quotes`` output.

    Each coin's hourly median USD price is divided by its hourly median price in the currency. The
    daily rate is the median of these ratios, which makes it robust to outliers.
    """
    valid_quotes = quotes.where(F.col("price") > 0).withColumn(
        "hour", F.substring("time_now", 1, _HOUR)
    )
    hourly_groups = OrderedGroups.of(
        valid_quotes, ["coin", "currency", "hour"], ["cycle_id", "list_position"]
    )
    hourly_medians = materialise(exact_median(hourly_groups, F.col("price"), "price"))

    is_usd = F.col("currency") == USD
    usd_prices = hourly_medians.where(is_usd).select(
        "coin", "hour", F.col("price").alias("dollars")
    )
    price_pairs = materialise(
        hourly_medians.where(~is_usd)
        .join(usd_prices, ["coin", "hour"])
        .withColumn("day", F.substring("hour", 1, _DAY))
    )
    daily_groups = OrderedGroups.of(price_pairs, ["currency", "day"], ["hour", "coin"])
    return exact_median(daily_groups, F.col("dollars") / F.col("price"), "usd_rate")


def convert_to_usd(quotes: DataFrame) -> DataFrame:
    """Return coin quotes with ``usd_rate`` and USD amounts, which are null if the day has no rate."""
    quotes = materialise(quotes).withColumn("day", F.substring("time_now", 1, _DAY))
    rate = F.when(F.col("currency") == USD, 1.0).otherwise(F.col("usd_rate"))
    rates = broadcast_if_small(compute_implied_rates(quotes))
    return skew_join(quotes, rates, ["currency", "day"], "left").select(
        "cycle_id",
        "list_position",
        "coin",
        "currency",
        "price",
        "time_now",
        rate.alias("usd_rate"),
        (F.col("price") * rate).alias("price_usd"),
        (F.col("market_cap") * rate).alias("market_cap_usd"),
    )
