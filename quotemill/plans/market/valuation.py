"""Volume-weighted average prices (VWAP) and coin-denominated prices for stocks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.feeds import CRYPTO, FINANCIAL
from quotemill.functions.numbers import is_finite
from quotemill.functions.times import shift_time, utc_date
from quotemill.operators.asof import asof_join
from quotemill.operators.ordered import OrderedGroups
from quotemill.plans.series import ORDER_COLUMNS, get_valid_quotes


def compute_daily_vwap(archive: DataFrame) -> DataFrame:
    """Compute each stock's daily volume-weighted average price.

    Volume is cumulative within a day, so each quote is weighted by the increase since the
    previous quote.
    """
    group_keys = ["instrument", "quote_date"]
    volume = F.col("volume")
    quotes = (
        get_valid_quotes(archive)
        .where((F.col("feed") == FINANCIAL.name) & (volume >= 0) & is_finite(volume))
        .select(*group_keys, *ORDER_COLUMNS, "price", volume)
    )
    volume_delta = F.greatest(volume - F.col("previous"), F.lit(0.0))
    return (
        OrderedGroups.of(quotes, group_keys, ORDER_COLUMNS)
        .with_previous(previous="volume")
        .rows.groupBy(*group_keys)
        .agg(
            F.sum(volume_delta).alias("traded"),
            F.try_divide(
                F.sum(F.col("price") * volume_delta), F.sum(volume_delta)
            ).alias("vwap"),
        )
    )


def get_most_quoted_coin(archive: DataFrame) -> str | None:
    """Return the most quoted coin, breaking ties by ascending name, or None if no coin is quoted."""
    quote_counts = (
        get_valid_quotes(archive)
        .where(F.col("feed") == CRYPTO.name)
        .groupBy("instrument")
        .count()
    )
    top_row = quote_counts.orderBy(F.desc("count"), "instrument").first()
    return None if top_row is None else top_row["instrument"]


def price_stocks_in_coin(
    archive: DataFrame, coin: str | None, max_age_seconds: int = 600
) -> DataFrame:
    """Price each stock quote in ``coin``, using an as-of join with a ``max_age_seconds`` tolerance."""
    quotes = get_valid_quotes(archive)
    coin_name = F.lit(coin).cast("string")
    stocks = quotes.where(F.col("feed") == FINANCIAL.name)
    rates = quotes.where(
        (F.col("feed") == CRYPTO.name) & (F.col("instrument") == coin_name)
    )
    stock_columns = ["seq", "instrument", "event_time", "price"]
    expiry_date = utc_date(shift_time(F.col("event_time"), max_age_seconds))
    valid_days = F.explode(
        F.sequence(F.unix_date("quote_date"), F.unix_date(expiry_date))
    )
    return asof_join(
        stocks.select(*stock_columns, F.unix_date("quote_date").alias("day")),
        rates.select(*ORDER_COLUMNS, "price", valid_days.alias("day")),
        keys=["day"],
        at=F.col("event_time"),
        match=[*ORDER_COLUMNS, "price"],
        tolerance_seconds=max_age_seconds,
    ).select(
        *stock_columns,
        coin_name.alias("coin"),
        F.col("match.event_time").alias("coin_time"),
        F.col("match.price").alias("coin_price"),
        (F.col("price") / F.col("match.price")).alias("price_in_coin"),
    )
