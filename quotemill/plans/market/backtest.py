"""Backtest a trend-following strategy over each series' full history without look-ahead bias."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.functions.numbers import integer_divide
from quotemill.functions.times import time_sort_key
from quotemill.operators.ordered import OrderedGroups
from quotemill.operators.recurrence import run_recurrence
from quotemill.operators.runs import run_length_encode
from quotemill.plans.market.smoothing import build_ema_recurrence
from quotemill.plans.series import (
    ORDER_COLUMNS,
    SERIES_KEYS,
    group_by_series,
    get_valid_quotes,
)
from quotemill.session import materialise

_FILL_COLUMNS = [*ORDER_COLUMNS, "price"]


def simulate_trend_trades(
    archive: DataFrame, buy_threshold: float = 1.001, sell_threshold: float = 0.999
) -> DataFrame:
    """Simulate trades triggered when the ratio of the fast to the slow EMA crosses a threshold.

    A signal is filled at the series' next quote. A position that is never sold is flagged
    ``is_open`` and valued at the last quote. There are no fees and no short positions.
    """
    series = group_by_series(archive).look_around(
        lambda window: {
            f"next_{name}": F.lead(name).over(window) for name in _FILL_COLUMNS
        },
        after=1,
    )
    fast_ema = F.col("ema_fast")
    slow_ema = F.col("ema_slow")
    is_last = F.col("next_seq").isNull()
    sell_signal = is_last | (fast_ema < sell_threshold * slow_ema)
    is_buy = F.when(sell_signal, False).when(fast_ema > buy_threshold * slow_ema, True)
    orders = materialise(
        run_recurrence(series, "price", build_ema_recurrence())
        .select(
            *SERIES_KEYS,
            is_buy.alias("buys"),
            is_last.alias("is_open"),
            *[F.coalesce(f"next_{name}", name).alias(name) for name in _FILL_COLUMNS],
        )
        .dropna(subset="buys")
    )

    # Only the first of consecutive same-side orders changes the position, so a trade spans from
    # the first buy of a run to the next sell.
    runs = run_length_encode(
        OrderedGroups.of(orders, SERIES_KEYS, [*_FILL_COLUMNS, "is_open"]), "buys"
    )
    return runs.where("buys").select(
        *SERIES_KEYS,
        integer_divide(F.col("run_no") + 1, 2).alias("trade_no"),
        *[
            F.col(f"{prefix}_{name}").alias(f"{leg}_{name.removeprefix('event_')}")
            for leg, prefix in (("entry", "first"), ("exit", "next"))
            for name in ("seq", "event_time", "price")
        ],
        F.col("next_is_open").alias("is_open"),
        (F.col("next_price") / F.col("first_price")).alias("growth"),
    )


def compare_to_buy_and_hold(trades: DataFrame, archive: DataFrame) -> DataFrame:
    """Return the trade count, compounded trading growth and buy-and-hold growth per series."""
    first_price, last_price = (
        agg_func("price", time_sort_key(*ORDER_COLUMNS))
        for agg_func in (F.min_by, F.max_by)
    )
    buy_and_hold = (
        get_valid_quotes(archive)
        .groupBy(*SERIES_KEYS)
        .agg((last_price / first_price).alias("holding_growth"))
    )
    trade_stats = trades.groupBy(*SERIES_KEYS).agg(
        F.count("*").alias("trades"), F.product("growth").alias("trading_growth")
    )
    return buy_and_hold.join(trade_stats, SERIES_KEYS, "left").fillna(
        {"trades": 0, "trading_growth": 1.0}
    )
