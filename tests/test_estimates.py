"""Check that sketch-based estimates match exact results within their documented error bounds."""

import pytest
from pyspark.sql import functions as F

from quotemill.plans.market import jobs as market
from quotemill.plans.market.sql import SORTED_CHANGES
from quotemill.plans.quality import jobs as quality
from quotemill.plans.quality import sql
from quotemill.plans.quality.quotes import estimate_active_instruments
from quotemill.plans.quality.topics import find_hot_keys
from tests.support import assert_quantile, run_duckdb_query, collect_rows


def pair_rows_by_key(estimates_df, exact_rows, *keys):
    estimates_by_key = {
        tuple(row[key] for key in keys): row for row in collect_rows(estimates_df)
    }
    assert len(estimates_by_key) == len(exact_rows)
    return [
        (estimates_by_key[tuple(row[key] for key in keys)], row) for row in exact_rows
    ]


def test_active_instrument_estimates_are_within_five_percent(spark, folder):
    exact_rows = run_duckdb_query(folder, sql.EXACT_ACTIVE_INSTRUMENTS)
    estimates_df = quality.approx_active_instruments(spark, folder)
    for estimate, exact in pair_rows_by_key(
        estimates_df, exact_rows, "feed", "quote_date"
    ):
        assert estimate["quotes"] == exact["quotes"]
        for column in ("instruments_1d", "instruments_7d"):
            assert estimate[column] == pytest.approx(exact[column], rel=0.05)


def test_active_instrument_estimates_at_high_cardinality(spark):
    archive_df = spark.range(800_000).selectExpr(
        "'crypto' feed",
        "string(id) instrument",
        "timestamp_seconds(id % 8 * 86400) event_time",
    )
    daily_estimates = (
        estimate_active_instruments(archive_df).orderBy("quote_date").collect()
    )
    assert [row.instruments_1d for row in daily_estimates] == pytest.approx(
        [100_000] * 8, rel=0.05
    )
    expected_7d_counts = [100_000 * min(day, 7) for day in range(1, 9)]
    assert [row.instruments_7d for row in daily_estimates] == pytest.approx(
        expected_7d_counts, rel=0.05
    )


def test_latency_percentiles_are_within_rank_error(spark, folder):
    exact_rows = run_duckdb_query(folder, sql.SORTED_LATENCIES)
    estimates_df = quality.approx_publish_latency(spark, folder)
    for estimate, exact in pair_rows_by_key(
        estimates_df, exact_rows, "topic", "hour_start"
    ):
        latencies = exact["latencies"]
        assert (estimate["messages"], estimate["max_seconds"]) == (
            len(latencies),
            latencies[-1],
        )
        for percentile in (50, 95, 99):
            assert_quantile(
                estimate[f"p{percentile}_seconds"],
                latencies,
                percentile / 100,
                slack=0.005,
            )


def test_change_percentiles_are_within_rank_error(spark, folder):
    estimates_df = market.approx_return_tails(spark, folder)
    for estimate, exact in pair_rows_by_key(
        estimates_df, run_duckdb_query(folder, SORTED_CHANGES), "feed", "instrument"
    ):
        changes = exact["changes"]
        assert estimate["changes"] == len(changes)
        assert (estimate["min_change"], estimate["max_change"]) == (
            changes[0],
            changes[-1],
        )
        for percentile in (1, 50, 99):
            assert_quantile(
                estimate[f"p{percentile:02}_change"],
                changes,
                percentile / 100,
                slack=0.002,
            )


def test_detects_hot_keys_and_excludes_infrequent_keys(spark, folder):
    hot_key_rows = collect_rows(quality.approx_hot_keys(spark, folder))
    estimates_by_key = {(row["topic"], row["msg_key"]): row for row in hot_key_rows}
    for exact in run_duckdb_query(folder, sql.EXACT_KEY_COUNTS):
        row, total = (
            estimates_by_key.pop((exact["topic"], exact["msg_key"]), None),
            exact["topic_total"],
        )
        if row is None:
            assert exact["messages"] < 0.01 * total
        else:
            assert exact["messages"] >= 0.005 * total and row["topic_total"] == total
            assert abs(row["messages"] - exact["messages"]) <= 0.005 * total
    assert not estimates_by_key


def test_detects_hot_key_at_threshold_when_cardinality_exceeds_sketch_capacity(spark):
    key = F.expr(
        "CASE WHEN id % 100 = 0 THEN 'hot' WHEN id % 250 = 1 THEN 'warm' ELSE hex(id) END"
    )
    messages_df = spark.range(500_000).select(
        F.lit("t").alias("topic"), key.cast("binary")
    )
    (hot_key_row,) = find_hot_keys(messages_df.toDF("topic", "msg_key")).collect()
    assert (hot_key_row.msg_key, hot_key_row.messages) == (
        "hot",
        pytest.approx(5_000, abs=500),
    )
