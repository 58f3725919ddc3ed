"""Per-instrument linear regressions against market returns and against time."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.functions.statistics import correlation, slope
from quotemill.operators.joins import broadcast_if_small
from quotemill.operators.median import exact_median
from quotemill.operators.ordered import OrderedGroups
from quotemill.plans.series import (
    SERIES_KEYS,
    SERIES_DAY_KEYS,
    compute_daily_closes,
    compute_daily_returns,
)
from quotemill.session import materialise


def compute_betas(archive: DataFrame, min_days: int = 10) -> DataFrame:
    """Compute each series' beta and correlation against the median daily return of its feed."""
    returns = materialise(
        compute_daily_returns(archive).select(*SERIES_DAY_KEYS, "daily_return")
    )
    feed_day_keys = ["feed", "quote_date"]
    daily_return = F.col("daily_return")
    market_return = F.col("market")
    medians = exact_median(
        OrderedGroups.of(returns, feed_day_keys, ["instrument"]), daily_return, "market"
    )
    return (
        returns.join(broadcast_if_small(medians), feed_day_keys)
        .groupBy(*SERIES_KEYS)
        .agg(
            F.count("*").alias("return_days"),
            slope(daily_return, market_return).alias("beta"),
            correlation(daily_return, market_return).alias("correlation"),
        )
        .where(F.col("return_days") >= min_days)
    )


def fit_growth_trends(archive: DataFrame, min_closes: int = 5) -> DataFrame:
    """Fit a log-linear trend to each series' daily closes and forecast the next day's price."""
    epoch_day = F.unix_date("quote_date").cast("double")
    log_price = F.ln("close_price")
    log_growth = slope(log_price, epoch_day)
    return (
        compute_daily_closes(archive)
        .groupBy(*SERIES_KEYS)
        .agg(
            F.count("*").alias("closes"),
            F.exp(log_growth).alias("daily_growth"),
            F.date_add(F.max("quote_date"), 1).alias("forecast_date"),
            F.exp(
                F.avg(log_price)
                + log_growth * (F.max(epoch_day) + 1 - F.avg(epoch_day))
            ).alias("forecast_price"),
        )
        .where(F.col("closes") >= min_closes)
    )
