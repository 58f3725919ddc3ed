"""Test the sequential quote calculations against plain Python reference implementations."""

import math
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quotemill.plans.market import jobs
from quotemill.plans.market.smoothing import (
    Deadband,
    ExponentialAverages,
    apply_deadband_filter,
)
from quotemill.plans.market.sql import ORDERED_QUOTES, TRAILING_HOUR_STATS
from tests.support import (
    assert_same_rows,
    at,
    run_duckdb_query,
    collect_rows,
    write_tables,
)


def load_series(data_dir):
    quotes = run_duckdb_query(data_dir, ORDERED_QUOTES)
    return [
        list(rows)
        for _, rows in groupby(quotes, lambda row: (row["feed"], row["instrument"]))
    ]


def downsample_quotes(data_dir):
    downsampled = []
    for series in load_series(data_dir):
        reference_price, count = None, 0
        for row in series:
            if (
                reference_price is None
                or abs(row["price"] - reference_price) >= 0.01 * reference_price
            ):
                count += 1
                downsampled.append(
                    {**row, "kept_no": count, "previous_kept": reference_price}
                )
                reference_price = row["price"]
    return downsampled


@pytest.mark.parametrize("busy_hour", ["whole", "cut"])
def test_moving_average_handles_ties_duplicates_and_invalid_rows(
    spark, tmp_path, request, busy_hour
):
    if busy_hour == "cut":
        request.getfixturevalue("small_blocks")
    # Synthetic quotes: a burst at one timestamp between sparse hours, with ties at the window bounds.
    seconds = [
        -1800.000001,
        -1800,
        -1800,
        0,
        *[1800] * 40,
        3599.999999,
        5400,
        5400,
        5400.000001,
    ]
    quotes = [
        {
            "seq": seq,
            "feed": "crypto",
            "instrument": "a",
            "event_time": at(time),
            "price": seq / 2,
        }
        for seq, time in enumerate(seconds, start=1)
    ]
    overrides = [
        {"instrument": None},
        {"instrument": ""},
        {"feed": None},
        {"event_time": None},
    ]
    overrides += [{"price": price} for price in (None, 0.0, -1.0, math.nan, math.inf)]
    invalid_quotes = [{**quotes[1], **override} for override in overrides]
    data_dir = write_tables(
        tmp_path, quote_archive=[*quotes, *quotes[::2], *invalid_quotes]
    )
    assert_same_rows(
        jobs.moving_average(spark, data_dir),
        run_duckdb_query(data_dir, TRAILING_HOUR_STATS),
    )


def test_ema_is_computed_over_full_series(spark, folder):
    expected = []
    for series in load_series(folder):
        ema_fast = ema_slow = series[0]["price"]
        for row in series:
            ema_fast += 2 / 13 * (row["price"] - ema_fast)
            ema_slow += 2 / 27 * (row["price"] - ema_slow)
            expected.append({**row, "ema_fast": ema_fast, "ema_slow": ema_slow})
    assert_same_rows(jobs.ema_trend(spark, folder), expected)


def simulate_trades(series):
    def make_fill(side, row):
        columns = (f"{side}_{name}" for name in ("seq", "time", "price"))
        return dict(zip(columns, (row["seq"], row["event_time"], row["price"])))

    trades = []
    ema_fast = series[0]["price"]
    ema_slow = series[0]["price"]
    in_position = False
    signal = False
    for row in series:
        if signal and not in_position:
            series_key = {name: row[name] for name in ("feed", "instrument")}
            trades.append(
                {**series_key, "trade_no": len(trades) + 1, **make_fill("entry", row)}
            )
        if signal or in_position:
            in_position ^= signal
            growth = row["price"] / trades[-1]["entry_price"]
            trades[-1] |= {
                **make_fill("exit", row),
                "is_open": in_position,
                "growth": growth,
            }
        ema_fast += 2 / 13 * (row["price"] - ema_fast)
        ema_slow += 2 / 27 * (row["price"] - ema_slow)
        signal = (
            ema_fast < 0.999 * ema_slow if in_position else ema_fast > 1.001 * ema_slow
        )
    return trades


def test_trades_fill_at_next_quote_after_signal(spark, folder, lasting_workspace):
    backtests = [(series, simulate_trades(series)) for series in load_series(folder)]
    expected = [trade for _, trades in backtests for trade in trades]
    assert_same_rows(jobs.trend_backtest(spark, folder), expected)
    assert_same_rows(
        spark.read.parquet(f"{lasting_workspace}/trend_growth/snapshots").drop(
            "version"
        ),
        [
            {
                **{name: series[0][name] for name in ("feed", "instrument")},
                "holding_growth": series[-1]["price"] / series[0]["price"],
                "trades": len(trades),
                "trading_growth": math.prod(
                    (trade["growth"] for trade in trades), start=1.0
                ),
            }
            for series, trades in backtests
        ],
    )


def test_deadband_compares_against_last_retained_quote(spark, folder):
    assert_same_rows(jobs.deadband_thinning(spark, folder), downsample_quotes(folder))


@pytest.mark.usefixtures("small_blocks")
def test_deadband_preserves_reference_price_across_low_volatility_blocks(spark, sample):
    assert_same_rows(jobs.deadband_thinning(spark, sample), downsample_quotes(sample))


def test_deadband_filter_is_idempotent(spark, sample):
    downsampled_df = jobs.deadband_thinning(spark, sample)
    assert_same_rows(
        apply_deadband_filter(downsampled_df), collect_rows(downsampled_df)
    )


@pytest.mark.parametrize(
    "rule", [Deadband(0.01), ExponentialAverages({"average": 0.2})]
)
@settings(max_examples=300, database=None, derandomize=True, deadline=None)
@given(
    steps=st.lists(
        st.sampled_from([0, 0.001, -0.001, 0.004, -0.006, 0.01, -0.03]), min_size=1
    ),
    blocks=st.integers(1, 8),
)
def test_blockwise_processing_matches_single_pass(rule, steps, blocks):
    def compute_output_columns(values, state):
        _, columns = rule.run(values, state)
        return np.column_stack(
            [column.to_numpy(zero_copy_only=False) for column in columns]
        )

    prices = 100 * np.cumprod(1 + np.array(steps, dtype=float))
    state, block_outputs = [], []
    for block in np.array_split(prices, min(blocks, len(prices))):
        block_outputs.append(compute_output_columns(block, state))
        state = rule.advance(state, rule.summarise(block))
    np.testing.assert_allclose(
        np.vstack(block_outputs), compute_output_columns(prices, []), rtol=1e-12
    )
