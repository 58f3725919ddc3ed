"""Data quality checks for archived quotes: invalid values, late arrivals, gaps and outliers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.feeds import CRYPTO, METRICS, POLL_INTERVAL_SECONDS
from quotemill.functions.numbers import finite_or_null, is_finite, percentage_change
from quotemill.functions.statistics import array_median
from quotemill.functions.times import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    seconds_between,
    shift_time,
)
from quotemill.operators.asof import asof_join
from quotemill.operators.ordered import OrderedGroups, running_max
from quotemill.plans.series import (
    QUOTE_COLUMNS,
    SERIES_KEYS,
    get_dated_rows,
    group_by_series,
    get_valid_quotes,
)


def profile_columns(archive: DataFrame) -> DataFrame:
    """Count values by category and compute the finite min and max, per feed and numeric column."""

    def build_column_stats(field: str):
        value = F.col(field)
        return F.struct(
            F.lit(field).alias("field"),
            F.count("*").alias("total"),
            F.count_if(value.isNull()).alias("missing"),
            F.count_if(~is_finite(value)).alias("non_finite"),
            F.count_if(finite_or_null(value) < 0).alias("negative"),
            F.count_if(value == 0).alias("zero"),
            F.count_if(finite_or_null(value) > 0).alias("positive"),
            F.min(finite_or_null(value)).alias("min_value"),
            F.max(finite_or_null(value)).alias("max_value"),
        )

    feed_stats = archive.groupBy("feed").agg(
        F.array(*map(build_column_stats, METRICS)).alias("fields")
    )
    return feed_stats.select("feed", F.inline("fields"))


def find_late_arrivals(archive: DataFrame) -> DataFrame:
    """Find quotes that arrived after a newer quote for the same instrument."""
    arrivals = OrderedGroups.of(get_dated_rows(archive), SERIES_KEYS, ["seq"])
    event_time = F.col("event_time")
    max_prior_time = F.col("newest_before")
    return (
        arrivals.accumulate(newest_before=running_max(event_time, inclusive=False))
        .rows.where(event_time < max_prior_time)
        .select(
            "seq",
            *SERIES_KEYS,
            event_time,
            max_prior_time,
            seconds_between(event_time, max_prior_time).alias("late_seconds")
        )
    )


def find_gaps(
    archive: DataFrame, poll_seconds: int = POLL_INTERVAL_SECONDS
) -> DataFrame:
    """Find gaps of more than two poll intervals between consecutive quotes in a series."""
    return (
        group_by_series(archive)
        .with_previous(gap_start="event_time")
        .rows.select(*SERIES_KEYS, "gap_start", F.col("event_time").alias("gap_end"))
        .withColumn(
            "gap_seconds", seconds_between(F.col("gap_start"), F.col("gap_end"))
        )
        .where(F.col("gap_seconds") > 2 * poll_seconds)
        .withColumn("missed_polls", F.floor(F.col("gap_seconds") / poll_seconds) - 1)
    )


def find_price_outliers(
    archive: DataFrame, half_window: int = 5, tolerance: float = 0.25
) -> DataFrame:
    """Find quotes whose relative deviation from the rolling median price exceeds ``tolerance``.

    The window spans ``half_window`` quotes on each side. Windows with fewer than ``half_window``
    quotes in total are skipped, as they are too small for a reliable median.
    """
    price = F.col("price")
    window_prices = F.col("nearby")
    median = F.col("local_median")

    def exceeds_tolerance(low, high):
        return (price > (1 + tolerance) * low) | (price < (1 - tolerance) * high)

    def collect_window_prices(window):
        return {
            "nearby": F.collect_list(price).over(
                window.rowsBetween(-half_window, half_window)
            )
        }

    # The median lies between the min and max, so this check avoids a sort for nearly all quotes.
    is_candidate = (F.size(window_prices) >= half_window) & exceeds_tolerance(
        F.array_min(window_prices), F.array_max(window_prices)
    )
    return (
        group_by_series(archive)
        .look_around(collect_window_prices, before=half_window, after=half_window)
        .rows.select(
            *QUOTE_COLUMNS,
            F.when(is_candidate, array_median(window_prices)).alias("local_median")
        )
        .where(exceeds_tolerance(median, median))
    )


def check_reported_changes(
    archive: DataFrame, tolerance_points: float = 2.0
) -> DataFrame:
    """Check each coin quote's reported 24-hour change against the price 24 to 25 hours earlier."""
    coin_quotes = get_valid_quotes(archive).where(F.col("feed") == CRYPTO.name)
    columns = ["instrument", "event_time", "seq", "price"]
    matched = asof_join(
        coin_quotes.where(is_finite(F.col("change_24h"))).select(
            *columns, "change_24h"
        ),
        coin_quotes.select(columns),
        keys=["instrument"],
        at=shift_time(F.col("event_time"), -SECONDS_PER_DAY),
        match=["event_time", "seq", "price"],
        tolerance_seconds=SECONDS_PER_HOUR,
    )
    observed_change = percentage_change(F.col("price"), F.col("match.price"))
    return matched.select(
        "seq",
        "instrument",
        "change_24h",
        F.col("match.event_time").alias("base_time"),
        F.col("match.price").alias("base_price"),
        observed_change.alias("observed_change"),
        (F.abs(observed_change - F.col("change_24h")) > tolerance_points).alias(
            "disagrees"
        ),
    )


def estimate_active_instruments(archive: DataFrame) -> DataFrame:
    """Estimate daily and trailing 7-day distinct instrument counts per feed.

    Daily HyperLogLog sketches are built in a single pass, then merged for the 7-day counts.
    """
    # Hash the instrument name because the sketch would skip empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64("instrument"), 14)
    daily_groups = get_dated_rows(archive).groupBy("feed", "quote_date")
    is_same_day = F.col("days_later") == 0
    return (
        daily_groups.agg(F.count("*").alias("quotes"), sketch.alias("sketch"))
        .withColumn("days_later", F.explode(F.sequence(F.lit(0), F.lit(6))))
        .groupBy("feed", F.date_add("quote_date", "days_later").alias("quote_date"))
        .agg(
            F.max(F.when(is_same_day, F.col("quotes"))).alias("quotes"),
            F.max(F.when(is_same_day, F.hll_sketch_estimate("sketch"))).alias(
                "instruments_1d"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("instruments_7d"),
        )
        .where(F.col("quotes").isNotNull())
    )
