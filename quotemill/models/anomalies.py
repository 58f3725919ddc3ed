"""Anomaly scores for archived quotes, based on each feed's empirical distributions.

The features are the deviations of price, volume and market cap from the instrument's recent values,
and the time since its previous quote. A feature's *surprisal* is the negative log of the feed's
relative frequency of deviations at least as large, or of missing or invalid values, as applicable
(after Li et al., "ECOD", IEEE TKDE 2022). A day's first quotes follow an overnight gap and a volume
reset, so their numeric features use separate distributions. The score is the L2 norm of the
surprisals.

Frequency alone gives the rarest deviations of every feature the same surprisal regardless of
magnitude, so each doubling beyond the 99th percentile adds to the surprisal. The acceptance
criterion is that 50% of price outliers rank in the top 0.1% of scores, and 95% in the top 1%.
"""

import numpy as np
from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from quotemill.feeds import FEEDS
from quotemill.functions.numbers import is_positive, log2_bucket
from quotemill.functions.times import seconds_between, utc_date
from quotemill.operators.ordered import OrderedGroups
from quotemill.plans.series import ORDER_COLUMNS, QUOTE_COLUMNS, SERIES_KEYS
from quotemill.session import materialise

NUMERIC_FEATURES = ["price", "volume", "market_cap"]
FEATURES = [*NUMERIC_FEATURES, "timing"]

# Levels up to _MAX_SIZE_LEVEL are magnitude buckets, four per doubling; the next three are sentinels.
_LEVELS_PER_DOUBLING = 4
_MAX_SIZE_LEVEL = 24 * _LEVELS_PER_DOUBLING
_MISSING = _MAX_SIZE_LEVEL + 1
_UNSOUND = _MAX_SIZE_LEVEL + 2
_NO_HISTORY = _MAX_SIZE_LEVEL + 3
_N_LEVELS = _NO_HISTORY + 1


def compute_anomaly_scores(archive: DataFrame) -> DataFrame:
    """Give each row a non-negative ``score`` and its top contributing feature as ``main_cause``."""
    bucketed = materialise(_bucketize_features(archive))
    # Unknown feeds share index 0.
    feed_index = F.array_position(
        F.lit([feed.name for feed in FEEDS]), F.col("feed")
    ).cast("int")
    counts = np.zeros((len(FEATURES), len(FEEDS) + 1, 2, _N_LEVELS))

    def get_bin_index(feature: str) -> Column:
        opens_day = F.col("opens_day").cast("int") if feature in NUMERIC_FEATURES else 0
        return (feed_index * 2 + opens_day) * _N_LEVELS + F.col(feature)

    bins = bucketed.select(F.posexplode(F.array(*map(get_bin_index, FEATURES))))
    for feature_index, bin_index, count in bins.groupBy(bins.columns).count().collect():
        counts[feature_index].flat[bin_index] = count

    surprisals = {
        name: F.get(F.lit(table.ravel()), get_bin_index(name))
        for name, table in zip(FEATURES, _compute_surprisals(counts))
    }
    contributions = [
        F.struct(F.col(name).alias("size"), F.lit(name).alias("name"))
        for name in FEATURES
    ]
    return bucketed.withColumns(surprisals).select(
        "quote.*",
        F.sqrt(sum(F.col(name) * F.col(name) for name in FEATURES)).alias("score"),
        F.greatest(*contributions)["name"].alias("main_cause"),
    )


def _compute_surprisals(counts: np.ndarray) -> np.ndarray:
    tail_counts = counts.copy()
    tail_counts[..., : _MAX_SIZE_LEVEL + 1] = np.flip(
        np.flip(counts[..., : _MAX_SIZE_LEVEL + 1], -1).cumsum(-1), -1
    )
    surprisals = np.log((counts.sum(-1, keepdims=True) + 1) / (tail_counts + 1))
    magnitude_surprisals = surprisals[..., : _MAX_SIZE_LEVEL + 1]
    magnitude_surprisals += (
        (magnitude_surprisals > np.log(100)).cumsum(-1)
        * np.log(2)
        / _LEVELS_PER_DOUBLING
    )
    surprisals[..., _NO_HISTORY] = 0
    return surprisals


def _size_level(size: Column, min_size: float) -> Column:
    return F.coalesce(
        log2_bucket((size / min_size) ** _LEVELS_PER_DOUBLING, 1.0, _MAX_SIZE_LEVEL),
        F.lit(_NO_HISTORY),
    )


def _bucketize_features(archive: DataFrame) -> DataFrame:
    """Return each row as a ``quote`` struct with its feed, ``opens_day`` and feature levels."""
    quotes = archive.select(*QUOTE_COLUMNS, "volume", "market_cap")
    event_time = F.col("event_time")
    in_series = F.col("instrument").isNotNull() & event_time.isNotNull()

    def build_lag_features(window: WindowSpec) -> dict[str, Column]:
        def compute_rolling_median(name: str) -> Column:
            """Take the median of the last three values so a spike does not skew the next score."""
            valid_value = F.when(is_positive(F.col(name)), F.col(name))
            a, b, c = (F.lag(valid_value, offset).over(window) for offset in (1, 2, 3))
            return F.greatest(F.least(a, b), F.least(F.greatest(a, b), c))

        return {
            "pause": seconds_between(F.lag(event_time).over(window), event_time),
            "opens_day": utc_date(F.lag(event_time, 3).over(window))
            < utc_date(event_time),
            **{
                f"usual_{name}": compute_rolling_median(name)
                for name in NUMERIC_FEATURES
            },
        }

    def bucketize_deviation(name: str) -> Column:
        value = F.col(name)
        deviation = F.abs(F.ln(value) - F.ln(f"usual_{name}"))
        return (
            F.when(value.isNull(), _MISSING)
            .when(~is_positive(value), _UNSOUND)
            .otherwise(_size_level(deviation, 1e-5))
        )

    gap_level = _size_level(F.col("pause"), 1.0)
    return (
        OrderedGroups.of(quotes.where(in_series), SERIES_KEYS, ORDER_COLUMNS)
        .look_around(build_lag_features, before=3)
        .rows.unionByName(quotes.where(~in_series), allowMissingColumns=True)
        .select(
            F.struct(*QUOTE_COLUMNS).alias("quote"),
            "feed",
            F.coalesce("opens_day", F.lit(False)).alias("opens_day"),
            *[bucketize_deviation(name).alias(name) for name in NUMERIC_FEATURES],
            F.when(in_series, gap_level).otherwise(_MISSING).alias("timing"),
        )
    )
