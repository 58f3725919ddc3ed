"""Prepare price series for charting: arrays, OHLC candles, resampling and downsampling."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemill.feeds import POLL_INTERVAL_SECONDS
from quotemill.functions.numbers import finite_or_null, integer_divide
from quotemill.functions.times import MICROS_PER_SECOND, floor_time, time_sort_key
from quotemill.operators.joins import broadcast_if_small, skew_join
from quotemill.operators.ordered import OrderedGroups, row_number
from quotemill.plans.series import (
    ORDER_COLUMNS,
    SERIES_KEYS,
    SERIES_DAY_KEYS,
    get_dated_rows,
    group_by_series,
    get_valid_quotes,
)

_OHLC_COLUMNS = ["open_price", "high_price", "low_price", "close_price"]
CANDLE_COLUMNS = ["bucket_start", *_OHLC_COLUMNS, "quotes"]


def build_daily_arrays(archive: DataFrame) -> DataFrame:
    """Build aligned arrays of times and prices, one row per instrument and day.

    Each row holds a full day, so this scales to a few million quotes per instrument and day.
    :func:`build_paged_arrays` returns the same points in rows of bounded size.
    """
    return _collect_arrays(get_dated_rows(archive), SERIES_DAY_KEYS)


def build_paged_arrays(archive: DataFrame, page_size: int = 500) -> DataFrame:
    """Paginate the arrays of :func:`build_daily_arrays`, at most ``page_size`` points per page."""
    daily_groups = OrderedGroups.of(
        get_dated_rows(archive).select(*SERIES_DAY_KEYS, *ORDER_COLUMNS, "price"),
        SERIES_DAY_KEYS,
        ORDER_COLUMNS,
    )
    paged = daily_groups.accumulate(point_no=row_number()).rows.withColumn(
        "page_no", integer_divide(F.col("point_no") - 1, page_size) + 1
    )
    return _collect_arrays(paged, [*SERIES_DAY_KEYS, "page_no"])


def build_candles(
    archive: DataFrame, widths_minutes: Sequence[int] = (15, 60, 1440)
) -> DataFrame:
    """Build OHLC candles per series and time bucket, at several bucket widths.

    Quotes are pre-aggregated into the narrowest candles before the shuffle. The widest bucket
    contains few of these, so a single task can roll them up to all widths.
    """
    base_width = math.gcd(*widths_minutes)
    period_width = math.lcm(*widths_minutes)

    def floor_to_bucket(minutes: Column | int) -> Column:
        return floor_time(F.col("bucket_start"), minutes * 60).alias("bucket_start")

    return (
        quotes_to_candles(get_valid_quotes(archive), time_sort_key(*ORDER_COLUMNS))
        .groupBy(*SERIES_KEYS, floor_to_bucket(base_width))
        .agg(*candle_merge_aggregates())
        .withColumn("period", floor_to_bucket(period_width))
        .repartition(*SERIES_KEYS, "period")
        .withColumn("width_minutes", F.explode(F.lit(sorted(set(widths_minutes)))))
        .groupBy(
            *SERIES_KEYS,
            "period",
            "width_minutes",
            floor_to_bucket(F.col("width_minutes")),
        )
        .agg(*candle_merge_aggregates())
        .select(*SERIES_KEYS, "width_minutes", *CANDLE_COLUMNS)
    )


def quotes_to_candles(quotes: DataFrame, sort_key: Column) -> DataFrame:
    """Convert each quote to a single-quote candle for :func:`candle_merge_aggregates`.

    ``sort_key`` determines which quotes open and close a merged candle.
    """
    return quotes.select(
        *SERIES_KEYS,
        F.col("event_time").alias("bucket_start"),
        sort_key.alias("first"),
        sort_key.alias("last"),
        *[F.col("price").alias(name) for name in _OHLC_COLUMNS],
        F.lit(1).alias("quotes"),
    )


def candle_merge_aggregates() -> list[Column]:
    """Return the aggregate expressions that merge candles into a wider candle."""
    return [
        F.min("first").alias("first"),
        F.max("last").alias("last"),
        F.min_by("open_price", "first").alias("open_price"),
        F.max_by("close_price", "last").alias("close_price"),
        F.max("high_price").alias("high_price"),
        F.min("low_price").alias("low_price"),
        F.sum("quotes").alias("quotes"),
    ]


def resample_prices(
    archive: DataFrame,
    step_seconds: int = POLL_INTERVAL_SECONDS,
    max_age_seconds: int = 900,
) -> DataFrame:
    """Resample each series to a regular grid, forward-filling for up to ``max_age_seconds``.

    Each quote generates only the grid times before the next quote, so no extra rows are produced.
    """
    step_micros = step_seconds * MICROS_PER_SECOND
    event_micros = F.unix_micros("event_time")
    fill_ranges = group_by_series(archive).look_around(
        lambda window: {
            "first": event_micros + F.pmod(-event_micros, F.lit(step_micros)),
            "last": F.least(
                event_micros + max_age_seconds * MICROS_PER_SECOND,
                F.lead(event_micros).over(window) - 1,
            ),
        },
        after=1,
    )
    return (
        fill_ranges.rows.where(F.col("first") <= F.col("last"))
        .withColumn("grid", F.explode(F.sequence("first", "last", F.lit(step_micros))))
        .select(
            *SERIES_KEYS,
            F.timestamp_micros("grid").alias("grid_time"),
            "price",
            F.col("event_time").alias("quote_time"),
        )
    )


def downsample(archive: DataFrame, num_buckets: int = 100) -> DataFrame:
    """Keep the first, last, lowest and highest quote in each equal-width time bucket of a series.

    This preserves the appearance of the full line chart (Jugel et al., "M4", VLDB 2014).
    """
    quotes = get_valid_quotes(archive)
    event_micros = F.unix_micros("event_time")
    spans = quotes.groupBy(*SERIES_KEYS).agg(
        F.min(event_micros).alias("start"),
        F.greatest(F.max(event_micros) - F.min(event_micros), F.lit(1)).alias("span"),
    )
    elapsed = event_micros - F.col("start")
    span = F.col("span")
    bucket = F.when(
        span < 2**63 // num_buckets, integer_divide(elapsed * num_buckets, span)
    ).otherwise(integer_divide(elapsed.cast("decimal(20,0)") * num_buckets, span))
    quote = F.struct(*ORDER_COLUMNS, "price")
    m4_points = F.array(
        F.min(quote),
        F.max(quote),
        F.min_by(quote, F.struct("price", *ORDER_COLUMNS)),
        F.min_by(quote, F.struct(-F.col("price"), *ORDER_COLUMNS)),
    )
    return (
        skew_join(quotes, broadcast_if_small(spans), SERIES_KEYS)
        .groupBy(
            *SERIES_KEYS,
            F.least(bucket, F.lit(num_buckets - 1)).cast("int").alias("bucket_no"),
        )
        .agg(F.array_distinct(m4_points).alias("kept"))
        .select(*SERIES_KEYS, "bucket_no", F.inline("kept"))
        .select("seq", *SERIES_KEYS, "bucket_no", "event_time", "price")
    )


def _collect_arrays(quotes: DataFrame, keys: Sequence[str]) -> DataFrame:
    point = F.struct(*ORDER_COLUMNS, finite_or_null(F.col("price")).alias("price"))
    return (
        quotes.groupBy(*keys)
        .agg(F.sort_array(F.collect_list(point)).alias("line"))
        .select(
            *keys,
            F.size("line").cast("long").alias("points"),
            F.col("line.event_time").alias("times"),
            F.col("line.price").alias("prices"),
        )
    )
