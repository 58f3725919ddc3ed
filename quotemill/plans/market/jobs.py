"""Jobs that chart and analyse the quote archive."""

from pyspark.sql import DataFrame, SparkSession

from quotemill.plans.market import (
    backtest,
    charts,
    correlations,
    rankings,
    risk,
    smoothing,
    trends,
    valuation,
    watchlists,
)
from quotemill.session import materialise, workspace
from quotemill.sinks.tables import publish_table
from quotemill.sources.tables import read_table, read_tables


def chart_series(spark: SparkSession, folder: str) -> DataFrame:
    """Build chart-ready arrays of times and prices per instrument and day."""
    return charts.build_daily_arrays(read_table(spark, folder, "quote_archive"))


def chart_series_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Build chart arrays in pages of 500 points, for days with too many quotes for one row."""
    return charts.build_paged_arrays(read_table(spark, folder, "quote_archive"))


def ohlc_candles(spark: SparkSession, folder: str) -> DataFrame:
    """Build 15-minute, hourly and daily OHLC candles."""
    return charts.build_candles(read_table(spark, folder, "quote_archive"))


def price_grid_fill(spark: SparkSession, folder: str) -> DataFrame:
    """Align all series on a common 150-second grid, forward-filling prices over short gaps."""
    return charts.resample_prices(read_table(spark, folder, "quote_archive"))


def chart_downsample(spark: SparkSession, folder: str) -> DataFrame:
    """Downsample each series to at most 400 points, preserving peaks and troughs."""
    return charts.downsample(read_table(spark, folder, "quote_archive"))


def moving_average(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the trailing one-hour average and price band for each quote."""
    return smoothing.compute_trailing_hour_stats(
        read_table(spark, folder, "quote_archive")
    )


def ema_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Compute fast and slow exponential moving averages for each quote."""
    return smoothing.compute_exponential_averages(
        read_table(spark, folder, "quote_archive")
    )


def trend_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Return a trend-following strategy's trades and publish a comparison with buy-and-hold."""
    archive = read_table(spark, folder, "quote_archive")
    trades = materialise(backtest.simulate_trend_trades(archive))
    publish_table(
        backtest.compare_to_buy_and_hold(trades, archive),
        workspace(spark, "trend_growth"),
    )
    return trades


def deadband_thinning(spark: SparkSession, folder: str) -> DataFrame:
    """Select dashboard updates: quotes at least 1 percent away from the last selected price."""
    return smoothing.apply_deadband_filter(read_table(spark, folder, "quote_archive"))


def daily_volatility(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each instrument's realised volatility and largest single move per day."""
    return risk.compute_realised_volatility(read_table(spark, folder, "quote_archive"))


def max_drawdown(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each instrument's maximum drawdown and its recovery time, if any."""
    return risk.compute_max_drawdowns(read_table(spark, folder, "quote_archive"))


def approx_return_tails(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate tail quantiles of quote-to-quote changes per instrument, for limits and alerts."""
    return risk.compute_change_quantiles(read_table(spark, folder, "quote_archive"))


def top_movers(spark: SparkSession, folder: str) -> DataFrame:
    """Rank each day's top ten gainers and losers, separately for stocks and coins."""
    return rankings.rank_biggest_movers(read_table(spark, folder, "quote_archive"))


def coin_dominance(spark: SparkSession, folder: str) -> DataFrame:
    """Rank coins by market cap each day and compute their share of the total market."""
    return rankings.compute_market_dominance(read_table(spark, folder, "quote_archive"))


def daily_vwap(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each stock's daily volume-weighted average price (VWAP)."""
    return valuation.compute_daily_vwap(read_table(spark, folder, "quote_archive"))


def stock_in_coin_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Price each stock quote in the most quoted coin, as of the quote's event time."""
    archive = read_table(spark, folder, "quote_archive")
    return valuation.price_stocks_in_coin(
        archive, valuation.get_most_quoted_coin(archive)
    )


def market_beta(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each instrument's beta against its own feed's market, using daily returns."""
    return trends.compute_betas(read_table(spark, folder, "quote_archive"))


def price_trend_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a growth trend to each instrument's daily closes and forecast one day ahead."""
    return trends.fit_growth_trends(read_table(spark, folder, "quote_archive"))


def watchlist_board(spark: SparkSession, folder: str) -> DataFrame:
    """Return each watchlist entry's latest price and its change since the previous quoted day."""
    return watchlists.get_watchlist_prices(
        *read_tables(spark, folder, "watchlists", "quote_archive")
    )


def watchlist_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Compute an equal-weight index for each watchlist."""
    return watchlists.compute_equal_weight_index(
        *read_tables(spark, folder, "watchlists", "quote_archive")
    )


def watchlist_value_at_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each watchlist's daily 95 percent value at risk and shortfall, and flag breaches."""
    return watchlists.compute_value_at_risk(
        *read_tables(spark, folder, "watchlists", "quote_archive")
    )


def watchlist_correlations(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the correlation of daily returns between instruments that share a watchlist."""
    return correlations.correlate_watched_pairs(
        *read_tables(spark, folder, "watchlists", "quote_archive")
    )


def comovement_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group instruments connected by shared watchlists and correlated returns."""
    return correlations.find_correlated_groups(
        *read_tables(spark, folder, "watchlists", "quote_archive")
    )
