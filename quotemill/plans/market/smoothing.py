"""Per-quote rolling statistics, moving averages and filters for price series."""

from collections.abc import Mapping

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.functions.times import SECONDS_PER_HOUR, MICROS_PER_SECOND
from quotemill.operators.ordered import (
    OrderedGroups,
    running_max,
    running_min,
    running_sum,
)
from quotemill.operators.recurrence import State, run_recurrence
from quotemill.plans.series import (
    QUOTE_COLUMNS,
    SERIES_KEYS,
    group_by_series,
    get_valid_quotes,
)


def compute_trailing_hour_stats(archive: DataFrame) -> DataFrame:
    """Return each quote with the count, mean, low and high of its series over the trailing hour.

    A sliding window frame would rescan the whole hour for every quote. Instead, the trailing hour
    is split into the current clock hour up to the quote's offset and the previous clock hour from
    that offset on: one forward and one backward running aggregate, at constant cost per quote.

    Each quote therefore emits one row for its own hour, which receives the statistics, and one for
    the next hour. Splitting an hour into blocks may separate quotes with the same timestamp. Only
    in such hours are the statistics read from a third ``probe`` row, which sorts after all quotes
    with that timestamp.
    """
    current_hour, probe, previous_hour = 0, 1, 2
    hour_micros = SECONDS_PER_HOUR * MICROS_PER_SECOND
    event_micros = F.unix_micros("event_time")
    role = F.col("role")
    offset = F.pmod(event_micros, F.lit(hour_micros))
    # Use one column per role because Spark shuffles a copy of every expression a window aggregates.
    price_columns = [
        F.when(role == role_id, F.col("price")).alias(f"{prefix}_price")
        for prefix, role_id in (
            ("own", current_hour),
            ("asking", probe),
            ("earlier", previous_hour),
        )
    ]
    exploded = (
        get_valid_quotes(archive)
        .withColumn("role", F.explode(F.lit([current_hour, probe, previous_hour])))
        .withColumn(
            "hour",
            event_micros
            - offset
            + F.when(role == previous_hour, hour_micros).otherwise(0),
        )
        .select(
            *SERIES_KEYS, "hour", offset.alias("offset"), "seq", *price_columns, "role"
        )
    )

    # Run the forward pass last so quotes with the same timestamp share totals without another sort.
    aggregates = {}
    for prefix, role_id, backward in (
        ("earlier", previous_hour, True),
        ("own", current_hour, False),
    ):
        price = F.col(f"{prefix}_price")
        aggregates |= {
            f"{prefix}_count": running_sum(
                (role == role_id).cast("long"), backward=backward
            ),
            f"{prefix}_sum": running_sum(price, backward=backward),
            f"{prefix}_low": running_min(price, backward=backward),
            f"{prefix}_high": running_max(price, backward=backward),
        }
    hourly_groups = OrderedGroups.of(
        exploded, [*SERIES_KEYS, "hour"], ["offset", "role", "seq"]
    )

    count = F.col("own_count") + F.col("earlier_count")
    low = F.least("own_low", "earlier_low")
    high = F.greatest("own_high", "earlier_high")
    mean = (F.zeroifnull("own_sum") + F.zeroifnull("earlier_sum")) / count
    return (
        hourly_groups.where(hourly_groups.is_split | (role != probe))
        .accumulate(peers=["offset", "role"], **aggregates)
        .where(role == F.when(hourly_groups.is_split, probe).otherwise(current_hour))
        .rows.withColumn("price", F.coalesce("own_price", "asking_price"))
        .withColumn("event_time", F.timestamp_micros(F.col("hour") + F.col("offset")))
        .select(
            *QUOTE_COLUMNS,
            count.alias("quotes_1h"),
            F.greatest(low, F.least(mean, high)).alias("mean_1h"),
            low.alias("low_1h"),
            high.alias("high_1h"),
        )
    )


def compute_exponential_averages(
    archive: DataFrame, fast_span: int = 12, slow_span: int = 26
) -> DataFrame:
    """Return each quote with fast and slow exponential moving averages over its full series."""
    return run_recurrence(
        group_by_series(archive), "price", build_ema_recurrence(fast_span, slow_span)
    )


def build_ema_recurrence(
    fast_span: int = 12, slow_span: int = 26
) -> "ExponentialAverages":
    """Build the recurrence that adds ``ema_fast`` and ``ema_slow``. Spans are measured in quotes."""
    return ExponentialAverages(
        {"ema_fast": 2 / (fast_span + 1), "ema_slow": 2 / (slow_span + 1)}
    )


def apply_deadband_filter(archive: DataFrame, band: float = 0.01) -> DataFrame:
    """Keep quotes whose relative price change from the last kept quote is at least ``band``.

    The first quote of each series is always kept.
    """
    filtered = run_recurrence(group_by_series(archive), "price", Deadband(band))
    return filtered.select(
        "seq", *SERIES_KEYS, "kept_no", "event_time", "price", "previous_kept"
    )


class ExponentialAverages:
    """Exponential moving averages seeded with the first value. The state holds each current EMA."""

    def __init__(self, weights: Mapping[str, float]):
        self.columns = ", ".join(f"{name} double" for name in weights)
        self._weights = list(weights.values())

    def run(
        self, values: np.ndarray, state: State
    ) -> tuple[np.ndarray, list[pa.Array]]:
        averages = self._averages(values, state or [values[0]] * len(self._weights))
        return np.arange(len(values)), [pa.array(average) for average in averages]

    def summarise(self, values: np.ndarray) -> list[float]:
        """Summarise a block from a zero seed, which suffices because an EMA is linear in its seed."""
        zero_seeded = self._averages(values, [0.0] * len(self._weights))
        return [len(values), values[0], *[average[-1] for average in zero_seeded]]

    def advance(self, state: State, summary: list[float]) -> State:
        block_size, first_value, *zero_seeded = summary
        seeds = state or [first_value] * len(self._weights)
        return [
            seed * (1 - alpha) ** block_size + block_ema
            for seed, alpha, block_ema in zip(seeds, self._weights, zero_seeded)
        ]

    def _averages(self, values: np.ndarray, seeds: list[float]) -> list[np.ndarray]:
        return [
            pd.Series(np.append(seed, values))
            .ewm(alpha=alpha, adjust=False)
            .mean()
            .values[1:]
            for seed, alpha in zip(seeds, self._weights)
        ]


class Deadband:
    """Filter that keeps a value only if it leaves the band around the last kept value.

    The state holds the last kept value (the *reference*) and the number of values kept so far.
    """

    columns = "kept_no bigint, previous_kept double"

    def __init__(self, band: float):
        self._band = band

    def run(
        self, values: np.ndarray, state: State
    ) -> tuple[np.ndarray, list[pa.Array]]:
        reference, count = state or (None, 0)
        kept_indices, references = [], []
        for index, value in enumerate(values.tolist()):
            if reference is None or abs(value - reference) >= self._band * reference:
                kept_indices.append(index)
                references.append(reference)
                reference = value
        row_numbers = np.arange(1, len(kept_indices) + 1) + int(count)
        return np.array(kept_indices, np.int64), [
            pa.array(row_numbers),
            pa.array(references, pa.float64()),
        ]

    def summarise(self, values: np.ndarray) -> list[float]:
        """Return flattened (first kept, last kept, count) triples, one per candidate first value.

        For any incoming reference, the first value to leave its band is a new high or low of the
        block. The result from that point on is fixed, so it is memoised for paths that converge.
        """
        highs = np.maximum.accumulate(values)
        lows = np.minimum.accumulate(values)
        is_new_extreme = (values[1:] > highs[:-1]) | (values[1:] < lows[:-1])
        prefix_fits_band = highs[:-1] * (1 - self._band) <= lows[:-1] * (
            1 + self._band
        ) * (1 + 1e-9)
        memo: dict[int, tuple[float, int]] = {}
        summary = []
        for candidate in np.flatnonzero(
            np.append(True, is_new_extreme & prefix_fits_band)
        ).tolist():
            path, index = [], candidate
            while index is not None and index not in memo:
                path.append(index)
                index = self._first_outside(values, values[index], index + 1)
            last_value, count = memo.get(index, (values[path[-1]] if path else None, 0))
            for remaining, index in enumerate(reversed(path), start=count + 1):
                memo[index] = last_value, remaining
            summary += [values[candidate], *memo[candidate]]
        return summary

    def advance(self, state: State, summary: list[float]) -> State:
        first_values, last_values, counts = np.reshape(summary, (-1, 3)).T
        reference, count = state or (None, 0)
        index = (
            0 if reference is None else self._first_outside(first_values, reference, 0)
        )
        return state if index is None else [last_values[index], count + counts[index]]

    def _first_outside(
        self, values: np.ndarray, reference: float, start: int
    ) -> int | None:
        chunk_size = 64
        while start < len(values):
            is_outside = (
                np.abs(values[start : start + chunk_size] - reference)
                >= self._band * reference
            )
            offset = int(is_outside.argmax())
            if is_outside[offset]:
                return start + offset
            start = start + chunk_size
            chunk_size = chunk_size * 4
        return None
