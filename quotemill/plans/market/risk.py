"""Risk metrics per instrument: volatility, maximum drawdown and price change quantiles."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotemill.functions.numbers import percentage_change
from quotemill.operators.ordered import running_max
from quotemill.plans.series import (
    ORDER_COLUMNS,
    SERIES_KEYS,
    SERIES_DAY_KEYS,
    compute_intraday_moves,
    group_by_series,
)


def compute_realised_volatility(archive: DataFrame) -> DataFrame:
    """Compute realised volatility and the largest absolute log return per series and day.

    Realised volatility is the square root of the sum of squared log returns.
    """
    log_return = F.col("move")
    return (
        compute_intraday_moves(archive)
        .groupBy(*SERIES_DAY_KEYS)
        .agg(
            F.count("*").alias("moves"),
            F.sqrt(F.sum(log_return * log_return)).alias("volatility"),
            F.max(F.abs(log_return)).alias("largest_move"),
        )
    )


def compute_max_drawdowns(archive: DataFrame) -> DataFrame:
    """Compute each series' maximum drawdown and the time it recovered to the preceding peak.

    Blocks of a large series exchange only their peaks. Each block is then reduced to its maximum
    drawdown and its first quote at the running peak, which marks the recovery of any drawdown
    still open from earlier blocks.
    """
    price = F.col("price")
    event_time = F.col("event_time")
    peak_key = F.struct(price, (-F.unix_micros(event_time)).alias("earliness"))
    series = group_by_series(archive).accumulate(peak=running_max(peak_key))

    peak_price = F.col("peak.price")
    time_at_peak = F.when(price == peak_price, event_time)
    reverse_quote_window = Window.partitionBy(*series.block_keys).orderBy(
        *map(F.desc, ORDER_COLUMNS)
    )
    drawdown = F.struct(
        F.timestamp_micros(-F.col("peak.earliness")).alias("peak_time"),
        peak_price.alias("peak_price"),
        event_time.alias("trough_time"),
        price.alias("trough_price"),
    )
    drawdown_pct = ((price - peak_price) / peak_price * 100).alias("depth")
    candidate = F.struct(
        drawdown_pct,
        *ORDER_COLUMNS,
        F.when(price < peak_price, drawdown).alias("fall"),
        "recovered_at",
    )
    block_summaries = (
        series.blocked.withColumn(
            "recovered_at", F.min(time_at_peak).over(reverse_quote_window)
        )
        .groupBy(*series.block_keys)
        .agg(
            F.min(candidate).alias("worst"), F.min(time_at_peak).alias("first_at_peak")
        )
    )

    reverse_block_window = Window.partitionBy(*SERIES_KEYS).orderBy(
        F.desc(series.block_keys[-1])
    )
    next_peak_time = F.min("first_at_peak").over(
        reverse_block_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    recovered_at = F.when(
        F.isnotnull("worst.fall"), F.coalesce("worst.recovered_at", "later")
    )
    return (
        block_summaries.withColumn("later", next_peak_time)
        .groupBy(*SERIES_KEYS)
        .agg(F.min("worst").alias("worst"), F.min_by("later", "worst").alias("later"))
        .select(
            *SERIES_KEYS,
            F.abs("worst.depth").alias("drawdown_pct"),
            "worst.fall.*",
            recovered_at.alias("recovered_at"),
        )
    )


def compute_change_quantiles(archive: DataFrame, accuracy: int = 5_000) -> DataFrame:
    """Compute the min, max and approximate quantiles of each series' quote-to-quote changes.

    The quantiles have a relative rank error of at most 1/``accuracy``.
    """
    quantiles = {"p01_change": 0.01, "p50_change": 0.5, "p99_change": 0.99}
    estimates = F.percentile_approx("change", list(quantiles.values()), accuracy)
    return (
        group_by_series(archive)
        .with_previous(previous="price")
        .rows.where(F.col("previous").isNotNull())
        .withColumn("change", percentage_change(F.col("price"), F.col("previous")))
        .groupBy(*SERIES_KEYS)
        .agg(
            F.count("*").alias("changes"),
            F.min("change").alias("min_change"),
            *[estimates[index].alias(name) for index, name in enumerate(quantiles)],
            F.max("change").alias("max_change"),
        )
    )
