"""Tests for the physical plan properties that determine job performance at scale."""

import re

import pytest

from quotemill.feeds import CRYPTO
from quotemill.plans.market import jobs as market
from quotemill.plans.providers import failover
from quotemill.plans.providers import jobs as providers
from quotemill.plans.quality import jobs as quality
from quotemill.plans.serving.store import RecordStore, get_feed_history
from quotemill.session import materialise
from quotemill.sources.tables import read_table
from tests.support import physical_plan


@pytest.fixture(scope="module")
def verbose(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", "2000")
    return session


@pytest.mark.parametrize(
    ("job", "shuffles"),
    [
        (quality.quote_gaps, 1),
        (quality.bad_ticks, 1),
        (market.price_grid_fill, 1),
        (market.moving_average, 1),
        (market.ema_trend, 1),
        (market.ohlc_candles, 2),
        (market.price_trend_forecast, 2),
    ],
)
def test_quotes_are_scanned_once_with_pushdown_and_column_pruning(
    verbose, sample, job, shuffles
):
    plan = physical_plan(job(verbose, sample))
    ((filters, read_schema),) = re.findall(
        r"PushedFilters: \[(.*)\], ReadSchema: struct<(.*)>", plan
    )
    assert "GreaterThan(price,0.0)" in filters and "IsNotNull(event_time)" in filters
    assert re.findall(r"(\w+):", read_schema) == [
        "seq",
        "feed",
        "instrument",
        "price",
        "event_time",
    ]
    assert plan.count("Exchange") == shuffles


def test_moving_average_shuffles_two_rows_per_quote(spark, sample):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    plan = market.moving_average(session, sample)._jdf.queryExecution().executedPlan()
    quote_count = plan.execute().count()
    while plan.nodeName() != "Exchange":
        plan = plan.children().head()
    assert plan.metrics().apply("shuffleRecordsWritten").value() == 2 * quote_count


def test_moving_average_sorts_quotes_once_in_each_direction(spark, folder):
    plan = physical_plan(market.moving_average(spark, folder))
    assert len(re.findall(r"Sort \[.*offset#", plan)) == 2


def test_daily_closes_are_aggregated_without_sorting_and_ranked_before_shuffle(
    spark, sample
):
    plan = physical_plan(market.top_movers(spark, sample))
    assert "partial_max_by" in plan and "SortAggregate" not in plan
    assert re.search(r"WindowGroupLimit .* Partial", plan)


def test_http_status_filter_is_pushed_down(verbose, sample):
    assert "LessThan(http_status,400)" in physical_plan(
        providers.crypto_quote(verbose, sample)
    )


def test_feed_history_uses_partition_pruning(verbose, awkward, tmp_path):
    store = RecordStore(verbose, str(tmp_path))
    store.append(read_table(verbose, awkward, "push_requests"), batch_id=0)
    plan = physical_plan(get_feed_history(store.read(), CRYPTO))
    assert re.search(r"PartitionFilters: \[[^]]*feed#\d+ = crypto", plan)


def test_failover_scans_bars_once_and_parses_only_required_bodies(
    verbose, sample, monkeypatch
):
    plans = []

    def materialise_spy(df):
        plans.append(physical_plan(df))
        return materialise(df)

    monkeypatch.setattr(failover, "materialise", materialise_spy)
    plans.append(physical_plan(providers.provider_failover(verbose, sample)))
    assert "".join(plans).count("bar_history.parquet") == 1
    assert plans[-1].rindex("from_json") < plans[-1].index("Join")


@pytest.mark.parametrize("job", [market.ohlc_candles, providers.latest_stock_quote])
def test_first_and_last_values_avoid_sort_aggregate(spark, sample, job):
    assert "SortAggregate" not in physical_plan(job(spark, sample))


@pytest.mark.usefixtures("small_blocks")
@pytest.mark.parametrize(
    ("job", "scans"),
    [
        (quality.quote_gaps, 1),
        (quality.bad_ticks, 1),
        (market.price_grid_fill, 1),
        (market.moving_average, 2),
        (market.ema_trend, 2),
        (market.max_drawdown, 2),
    ],
)
def test_splitting_skewed_series_adds_at_most_one_scan(spark, sample, job, scans):
    plan = physical_plan(job(spark, sample))
    assert "_marks" in plan and plan.count("FileScan") == scans
