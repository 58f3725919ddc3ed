"""Correlations between the daily returns of instruments that share a watchlist."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.operators.components import (
    EDGE_SCHEMA,
    connected_components,
    build_star_edges,
)
from quotemill.operators.joins import skew_join
from quotemill.operators.matrices import as_matrix
from quotemill.operators.pairs import compare_within_groups
from quotemill.plans.market.watchlists import get_watchlist_series
from quotemill.plans.series import SERIES_KEYS, get_valid_quotes, build_return_histories
from quotemill.session import materialise

MIN_COMMON_DAYS = 10

_PAIR_KEYS = ["feed_a", "instrument_a", "feed_b", "instrument_b"]
_MAX_BATCH_VALUES = 2**16


def correlate_watched_pairs(watchlists: DataFrame, archive: DataFrame) -> DataFrame:
    """Correlate each pair of series that share a watchlist, over their common days."""

    def compute_pair_stats(
        members: pa.Table, left_idx: np.ndarray, right_idx: np.ndarray
    ) -> pa.Table:
        common_days, correlation = _correlate(
            as_matrix(members["returns"]), left_idx, right_idx
        )
        key_columns = [
            members[name].take(indices)
            for indices in (left_idx, right_idx)
            for name in SERIES_KEYS
        ]
        stat_columns = [common_days, pa.array(correlation, mask=np.isnan(correlation))]
        pairs = pa.table(
            key_columns + stat_columns, names=[*_PAIR_KEYS, "days", "correlation"]
        )
        return pairs.filter(common_days >= MIN_COMMON_DAYS)

    members = _members(watchlists, build_return_histories(archive, MIN_COMMON_DAYS))
    schema = f"{', '.join(f'{name} string' for name in _PAIR_KEYS)}, days bigint, correlation double"
    return (
        compare_within_groups(
            members, "watchlist_id", SERIES_KEYS, compute_pair_stats, schema
        )
        .groupBy(*_PAIR_KEYS)
        .agg(
            F.count("*").alias("shared_lists"),
            F.max("days").alias("common_days"),
            F.max("correlation").alias("correlation"),
        )
    )


def find_correlated_groups(
    watchlists: DataFrame, archive: DataFrame, min_correlation: float = 0.6
) -> DataFrame:
    """Group all series into connected components of correlated pairs that share a watchlist.

    Each task emits only enough edges to preserve connectivity, rather than one edge per pair.
    """

    def build_edges(
        members: pa.Table, left_idx: np.ndarray, right_idx: np.ndarray
    ) -> pa.Table:
        common_days, correlation = _correlate(
            as_matrix(members["returns"]), left_idx, right_idx
        )
        is_correlated = (common_days >= MIN_COMMON_DAYS) & (
            correlation >= min_correlation
        )
        endpoints = members["series_no"].to_numpy()[
            np.stack([left_idx[is_correlated], right_idx[is_correlated]])
        ]
        return build_star_edges(endpoints, ranks=endpoints)

    histories = build_return_histories(archive, MIN_COMMON_DAYS)
    members = _members(watchlists, histories)
    edges = compare_within_groups(
        members, "watchlist_id", SERIES_KEYS, build_edges, EDGE_SCHEMA
    )
    nodes = histories.select(F.col("series_no").alias("node"), *SERIES_KEYS)
    components = materialise(connected_components(edges).join(nodes, "node"))
    groups = components.groupBy("component").agg(
        F.min(F.struct(*SERIES_KEYS)).alias("lowest"), F.count("*").alias("size")
    )
    return (
        get_valid_quotes(archive)
        .select(SERIES_KEYS)
        .distinct()
        .join(skew_join(components, groups, ["component"]), SERIES_KEYS, "left")
        .select(
            *SERIES_KEYS,
            *[
                F.coalesce(f"lowest.{name}", name).alias(f"group_{name}")
                for name in SERIES_KEYS
            ],
            F.coalesce("size", F.lit(1)).alias("group_size"),
        )
    )


def _members(watchlists: DataFrame, histories: DataFrame) -> DataFrame:
    returns = histories.select(*SERIES_KEYS, "series_no", "returns")
    return skew_join(get_watchlist_series(watchlists), returns, SERIES_KEYS)


def _correlate(
    returns: np.ndarray, left_idx: np.ndarray, right_idx: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row pair's common day count and Pearson correlation (NaN if a row is constant).

    Masked matrix products compute all sums at once. A pair is centred and recomputed individually
    only when a variance is prone to catastrophic cancellation, as with constant returns.
    """
    is_present = ~np.isnan(returns)
    with np.errstate(all="ignore"):
        mask = is_present.astype(float)
        x = np.where(
            is_present, returns - np.nanmedian(returns, axis=1, keepdims=True), 0
        )
        common_days, sums, sum_squares = mask @ mask.T, x @ mask.T, (x * x) @ mask.T
        centred_sum_squares = sum_squares - sums * sums / common_days
        norms = np.sqrt(
            np.where(
                centred_sum_squares > sum_squares / 100, centred_sum_squares, np.nan
            )
        )
        correlation = ((x @ x.T - sums * sums.T / common_days) / norms / norms.T)[
            left_idx, right_idx
        ]
    common_days = common_days[left_idx, right_idx].astype(np.int64)
    is_unstable = ~np.isfinite(correlation) & (common_days >= MIN_COMMON_DAYS)
    correlation[is_unstable] = _correlate_pairwise(
        returns, left_idx[is_unstable], right_idx[is_unstable]
    )
    return common_days, correlation.clip(-1, 1)


def _correlate_pairwise(
    returns: np.ndarray, left_idx: np.ndarray, right_idx: np.ndarray
) -> np.ndarray:
    correlation = np.zeros(len(left_idx))
    batch_size = max(1, _MAX_BATCH_VALUES // returns.shape[1])
    with np.errstate(all="ignore"):
        for start in range(0, len(left_idx), batch_size):
            batch = slice(start, start + batch_size)
            x, y = returns[left_idx[batch]], returns[right_idx[batch]]
            common_mask = ~(np.isnan(x) | np.isnan(y))
            x, y = _centre_values(x, common_mask), _centre_values(y, common_mask)
            correlation[batch] = np.vecdot(x, y) / np.sqrt(
                np.vecdot(x, x) * np.vecdot(y, y)
            )
    return correlation


def _centre_values(values: np.ndarray, mask: np.ndarray) -> np.ndarray:
    """Mean-centre the values selected by ``mask`` in each row.

    Shifting by one of the values first ensures that a constant row becomes exactly 0.
    """
    origin = np.take_along_axis(values, mask.argmax(axis=1, keepdims=True), axis=1)
    shifted = np.where(mask, values - origin, 0)
    return (
        shifted - shifted.sum(axis=1, keepdims=True) / mask.sum(axis=1, keepdims=True)
    ) * mask
