"""Price series, daily closes and returns derived from the archive and shared by most analytics."""

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotemill.functions.numbers import is_positive, log_ratio
from quotemill.functions.times import time_sort_key, utc_date
from quotemill.operators.ordered import OrderedGroups
from quotemill.session import materialise

SERIES_KEYS = ["feed", "instrument"]
SERIES_DAY_KEYS = [*SERIES_KEYS, "quote_date"]
ORDER_COLUMNS = ["event_time", "seq"]
QUOTE_COLUMNS = ["seq", *SERIES_KEYS, "event_time", "price"]


def get_dated_rows(archive: DataFrame) -> DataFrame:
    """Return rows with a non-null instrument and event time, adding their UTC ``quote_date``."""
    valid_rows = archive.where(
        F.col("instrument").isNotNull() & F.col("event_time").isNotNull()
    )
    return valid_rows.withColumn("quote_date", utc_date(F.col("event_time")))


def get_valid_quotes(archive: DataFrame) -> DataFrame:
    """Return dated rows with a finite, positive price. Duplicates are kept."""
    return get_dated_rows(archive).where(is_positive(F.col("price")))


def group_by_series(archive: DataFrame) -> OrderedGroups:
    """Group valid quotes by series, ordered by event time with ties broken by arrival order."""
    return OrderedGroups.of(
        get_valid_quotes(archive).select(QUOTE_COLUMNS), SERIES_KEYS, ORDER_COLUMNS
    )


def latest_value(value: Column) -> Column:
    """Return an aggregate expression for the latest non-null value, by event time then arrival order."""
    return F.max_by(value, F.when(value.isNotNull(), time_sort_key(*ORDER_COLUMNS)))


def group_by_series_day(archive: DataFrame) -> OrderedGroups:
    """Group valid quotes by series and day, adding ``move``, the log return since that day's previous quote."""
    log_return = log_ratio(F.col("price"), F.col("previous"))
    groups = OrderedGroups.of(
        get_valid_quotes(archive).select(*QUOTE_COLUMNS, "quote_date"),
        SERIES_DAY_KEYS,
        ORDER_COLUMNS,
    )
    return groups.with_previous(previous="price").with_columns(move=log_return)


def compute_intraday_moves(archive: DataFrame) -> DataFrame:
    """Return the log returns from :func:`group_by_series_day`, excluding each day's first quote."""
    intraday_returns = group_by_series_day(archive).rows.where(
        F.col("previous").isNotNull()
    )
    return intraday_returns.select(*SERIES_DAY_KEYS, "move")


def compute_daily_closes(archive: DataFrame) -> DataFrame:
    """Compute the daily closing price of each series.

    The result has one row per series and calendar day, so windows over it stay small even for hot keys.
    """
    close = latest_value(F.col("price")).alias("close_price")
    return (
        get_valid_quotes(archive)
        .groupBy(*SERIES_DAY_KEYS)
        .agg(close, F.max("event_time").alias("close_time"))
    )


def compute_daily_returns(archive: DataFrame) -> DataFrame:
    """Compute the close-to-close ``daily_return``, skipping days with no close on the previous calendar day."""
    series_window = Window.partitionBy(*SERIES_KEYS).orderBy("quote_date")
    return (
        compute_daily_closes(archive)
        .withColumns(
            {
                "previous_close": F.lag("close_price").over(series_window),
                "days_back": F.datediff(
                    "quote_date", F.lag("quote_date").over(series_window)
                ),
            }
        )
        .where(F.col("days_back") == 1)
        .select(
            *SERIES_DAY_KEYS,
            "close_price",
            "previous_close",
            (F.col("close_price") / F.col("previous_close") - 1).alias("daily_return"),
        )
    )


def build_return_histories(archive: DataFrame, min_days: int) -> DataFrame:
    """Collect each series' daily ``returns`` with their ``mean`` and range (``spread``).

    Series with fewer than ``min_days`` returns are dropped. All arrays are aligned to the same
    dates, with null for missing returns. ``series_no`` is a compact surrogate key for the series.
    """
    return_entries = F.collect_list(F.struct(F.unix_date("quote_date"), "daily_return"))
    histories = materialise(
        compute_daily_returns(archive)
        .groupBy(*SERIES_KEYS)
        .agg(
            F.map_from_entries(return_entries).alias("by_day"),
            F.avg("daily_return").alias("mean"),
            (F.max("daily_return") - F.min("daily_return")).alias("spread"),
        )
        .where(F.size("by_day") >= min_days)
        .withColumn("series_no", F.monotonically_increasing_id())
    )
    (days,) = histories.select(F.explode("by_day")).agg(F.collect_set("key")).first()
    returns = F.transform(
        F.lit(np.array(sorted(days), np.int32)), lambda day: F.col("by_day")[day]
    )
    return histories.withColumn("returns", returns).drop("by_day")
