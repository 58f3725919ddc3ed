"""Daily instrument rankings."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotemill.feeds import CRYPTO
from quotemill.functions.numbers import is_positive, percentage_change
from quotemill.operators.ordered import OrderedGroups, row_number, running_sum
from quotemill.plans.series import compute_daily_returns, get_dated_rows, latest_value
from quotemill.session import materialise


def rank_biggest_movers(archive: DataFrame, count: int = 10) -> DataFrame:
    """Rank the top ``count`` gainers and losers per feed and day, relative to the previous close.

    Spark applies the limit in each task before the shuffle, so a full day's rows are never
    shuffled to a single task.
    """
    change = F.col("percentage_change")
    ranking_keys = ["feed", "quote_date", "direction"]
    rank_window = Window.partitionBy(*ranking_keys).orderBy(
        F.abs(change).desc(), "instrument"
    )
    return (
        compute_daily_returns(archive)
        .withColumn(
            "percentage_change",
            percentage_change(F.col("close_price"), F.col("previous_close")),
        )
        .where(change != 0)
        .withColumn("direction", F.when(change > 0, "up").otherwise("down"))
        .withColumn("rank_no", F.row_number().over(rank_window))
        .where(F.col("rank_no") <= count)
        .select(
            *ranking_keys,
            "rank_no",
            "instrument",
            "close_price",
            "previous_close",
            change
        )
    )


def compute_market_dominance(archive: DataFrame) -> DataFrame:
    """Rank coins by their latest market cap each day and compute their market share."""
    market_cap = F.col("market_cap")
    daily_caps = materialise(
        get_dated_rows(archive)
        .where((F.col("feed") == CRYPTO.name) & is_positive(market_cap))
        .groupBy("quote_date", "instrument")
        .agg(latest_value(market_cap).alias("market_cap"))
        .withColumn("descending", -market_cap)
    )
    ranked = OrderedGroups.of(
        daily_caps, ["quote_date"], ["descending", "instrument"]
    ).accumulate(
        rank_no=row_number(),
        so_far=running_sum(market_cap),
        rest=running_sum(market_cap, inclusive=False, backward=True),
    )
    total_market_cap = F.col("so_far") + F.zeroifnull("rest")
    return ranked.rows.select(
        "quote_date",
        "instrument",
        market_cap,
        "rank_no",
        (market_cap / total_market_cap * 100).alias("share_pct"),
        (F.col("so_far") / total_market_cap * 100).alias("cumulative_pct"),
    )
