"""Model tests against NumPy reference results, held-out data and synthetic patterns."""

import math
from datetime import timedelta
from itertools import pairwise, product

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from quotemill.functions.times import start_of_day
from quotemill.models import jobs
from quotemill.models.anomalies import compute_anomaly_scores
from quotemill.models.classifiers import backtest_next_move, backtest_primary_failure
from quotemill.models.clusters import FEATURES, cluster_series
from quotemill.models.regimes import RegimeModel, detect_regimes
from quotemill.models.sql import DAILY_RETURNS
from quotemill.models.volatility import forecast_typical_moves
from quotemill.plans.market.sql import REALISED_VOLATILITY
from quotemill.plans.quality.sql import PRICE_OUTLIERS
from quotemill.sources.tables import read_table, read_tables
from tests.support import (
    assert_same_rows,
    at,
    read_rows,
    run_duckdb_query,
    collect_rows,
    table,
)


def unit_vectors(folder) -> pd.DataFrame:
    columns = ["feed", "instrument", "quote_date", "gain"]
    returns = pd.DataFrame(
        run_duckdb_query(folder, DAILY_RETURNS), columns=columns
    ).astype({"gain": float})
    wide = returns.pivot(
        index=["feed", "instrument"], columns="quote_date", values="gain"
    )
    wide = wide[(wide.count(axis=1) >= 10) & (wide.max(axis=1) > wide.min(axis=1))]
    centred = wide.sub(wide.mean(axis=1), axis=0).fillna(0)
    return centred.div(np.linalg.norm(centred, axis=1), axis=0)


def log_loss(rows, label_col, probability_col):
    assert all(0 < row[probability_col] < 1 for row in rows)
    return -np.mean(
        [math.log(abs(1 - row[label_col] - row[probability_col])) for row in rows]
    )


def make_series_rows(instrument, prices, times):
    return [
        {"feed": "crypto", "instrument": instrument, "price": price, "event_time": time}
        for price, time in zip(prices, times)
    ]


def make_archive_df(spark, rows):
    return table(
        spark, "quote_archive", [{"seq": seq, **row} for seq, row in enumerate(rows)]
    )


def test_market_factor_matches_leading_singular_vector(spark, folder):
    expected = []
    for _, vectors in unit_vectors(folder).groupby("feed"):
        loadings = vectors @ np.linalg.svd(vectors)[2][0]
        loadings *= np.sign(loadings.sum())
        share = float((loadings**2).mean())
        expected += [
            {
                "feed": feed,
                "instrument": instrument,
                "loading": loading,
                "explained_share": share,
            }
            for (feed, instrument), loading in loadings.items()
        ]
    assert_same_rows(jobs.market_factor(spark, folder), expected)


def test_approx_similar_movers_meets_recall_target(spark, folder):
    vectors = unit_vectors(folder)
    similarities = pd.DataFrame(
        vectors.values @ vectors.values.T, vectors.index, vectors.index
    )
    peers = collect_rows(jobs.approx_similar_movers(spark, folder))
    assert len(peers) == 5 * len(vectors)
    top_k_hits = 0
    for row in peers:
        series_key = row["feed"], row["instrument"]
        ranked = similarities[series_key].drop(series_key).sort_values(ascending=False)
        assert row["similarity"] == pytest.approx(
            ranked[row["peer_feed"], row["peer_instrument"]]
        )
        top_k_hits += row["similarity"] >= ranked.iloc[4] - 1e-9
    assert top_k_hits >= 0.95 * len(peers)


def test_next_move_beats_base_rate(spark, sample):
    result = backtest_next_move(
        read_table(spark, sample, "quote_archive"), jobs.QUOTES_TEST_FROM
    )
    loss = log_loss(collect_rows(result.predictions), "went_up", "probability_up")
    assert result.evaluation.model == pytest.approx(loss)
    assert loss < result.evaluation.baseline - 0.01


def test_failover_risk_beats_base_rate(spark, sample):
    tables = read_tables(spark, sample, "poll_cycles", "primary_errors")
    result = backtest_primary_failure(*tables, jobs.CYCLES_TEST_FROM)
    loss = log_loss(collect_rows(result.predictions), "failed", "probability")
    assert result.evaluation.model == pytest.approx(loss)
    assert loss < 0.9 * result.evaluation.baseline


def test_volatility_forecast_beats_feed_median_baseline(spark, sample):
    archive_df = read_table(spark, sample, "quote_archive")
    result = forecast_typical_moves(archive_df, jobs.QUOTES_TEST_FROM)
    daily = result.predictions.toPandas()
    assert (daily.predicted >= 0).all()
    assert result.evaluation.model == pytest.approx(
        (daily.predicted - daily.actual).abs().mean()
    )
    assert result.evaluation.model < 0.6 * result.evaluation.baseline


def test_models_return_default_predictions_without_training_data(spark, awkward):
    archive_df, *poll_dfs = read_tables(
        spark, awkward, "quote_archive", "poll_cycles", "primary_errors"
    )
    test_from = at(days=-999).date()
    assert {
        row[-1]
        for row in backtest_next_move(archive_df, test_from).predictions.collect()
    } == {0.5}
    assert {
        row[-1]
        for row in backtest_primary_failure(*poll_dfs, test_from).predictions.collect()
    } == {0.5}
    forecasts = forecast_typical_moves(archive_df, test_from).predictions.collect()
    assert all(0 <= row.predicted < math.inf for row in forecasts)


def test_quote_predictions_are_independent_of_future_data_and_partitioning(
    spark, sample
):
    archive_df = read_table(spark, sample, "quote_archive")
    cutoff_date = jobs.QUOTES_TEST_FROM + timedelta(days=2)
    is_past = F.col("event_time") < start_of_day(cutoff_date)
    perturbed_price = F.when(is_past, F.col("price")).otherwise(
        F.col("price") * (F.col("seq") % 7 + 1)
    )
    results = []
    for input_df in (
        archive_df,
        archive_df.withColumn("price", perturbed_price).repartition(5),
    ):
        moves_df = backtest_next_move(input_df, jobs.QUOTES_TEST_FROM).predictions
        daily_df = forecast_typical_moves(input_df, jobs.QUOTES_TEST_FROM).predictions
        probs_df = moves_df.join(archive_df.where(is_past), "seq", "semi").select(
            "seq", "probability_up"
        )
        forecasts = daily_df.where(F.col("quote_date") <= cutoff_date).drop("actual")
        results.append((dict(probs_df.collect()), sorted(forecasts.collect())))

    (probs_df, forecasts), (perturbed_probs, perturbed_forecasts) = results
    common_seqs = probs_df.keys() & perturbed_probs.keys()
    assert len(common_seqs) > 500 and all(
        probs_df[seq] == perturbed_probs[seq] for seq in common_seqs
    )
    assert forecasts and forecasts == perturbed_forecasts


def test_failover_risk_ignores_simultaneous_and_later_errors(spark, awkward):
    cycles_df, errors_df = read_tables(spark, awkward, "poll_cycles", "primary_errors")
    cutoff = start_of_day(jobs.CYCLES_TEST_FROM + timedelta(days=1))
    prior_errors_df = errors_df.join(
        cycles_df.where(F.col("started_at") < cutoff), "cycle_id", "semi"
    )

    def predict_risk_at_cutoff(known_errors_df):
        predictions_df = backtest_primary_failure(
            cycles_df, known_errors_df, jobs.CYCLES_TEST_FROM
        ).predictions
        at_cutoff_df = predictions_df.join(
            cycles_df.where(F.col("started_at") == cutoff), "cycle_id", "semi"
        )
        return dict(at_cutoff_df.select("cycle_id", "probability").collect())

    assert (
        predict_risk_at_cutoff(errors_df)
        == predict_risk_at_cutoff(prior_errors_df)
        != {}
    )


def test_clusters_are_converged_compact_and_deterministic(spark, sample):
    archive_df = read_table(spark, sample, "quote_archive")
    clustering = cluster_series(archive_df)
    series = clustering.assignments.toPandas()
    points = (series[FEATURES] - series[FEATURES].mean()) / series[FEATURES].std(ddof=0)
    centres = points.groupby(series.cluster_no).mean()
    distances = ((points.values[:, None] - centres.values) ** 2).sum(axis=2)

    assert list(centres.index) == [0, 1, 2, 3, 4]
    assert (distances.argmin(axis=1) == series.cluster_no).all()
    assert distances.min(axis=1).sum() <= (points.values**2).sum() / 2
    assert sum(centre["size"] for centre in clustering.centres().collect()) == len(
        series
    )
    rerun_df = cluster_series(archive_df.repartition(7)).assignments
    assert_same_rows(rerun_df, collect_rows(clustering.assignments))


@pytest.mark.parametrize("kinds", [1, 3, 5])
def test_few_distinct_profiles_each_get_a_cluster(spark, kinds):
    rows = []
    for i in range(15):
        prices = [100, 100 + 0.1 ** (i % kinds)] * 11
        rows += make_series_rows(f"coin{i}", prices, map(at, range(22)))
    centres = cluster_series(make_archive_df(spark, rows)).centres().collect()
    assert sorted((row.cluster_no, row.size) for row in centres) == [
        (i, 15 // kinds) for i in range(kinds)
    ]


def test_every_row_gets_a_finite_anomaly_score(spark, folder):
    scored_rows = collect_rows(jobs.quote_anomaly_scores(spark, folder))
    expected_seqs = [row["seq"] for row in read_rows(folder, "quote_archive")]
    assert sorted(row["seq"] for row in scored_rows) == sorted(expected_seqs)
    assert all(0 <= row["score"] < math.inf for row in scored_rows)


@pytest.mark.usefixtures("small_blocks")
def test_injected_anomalies_score_highest_with_correct_cause(spark):
    walks = 100 * np.exp(
        np.random.default_rng(1).normal(0, 0.001, (3, 4_000)).cumsum(axis=1)
    )
    rows = make_series_rows(
        "coin", walks[0], [at(150 * n + 90_000 * (n >= 700)) for n in range(4_000)]
    )
    for row, volume, market_cap in zip(rows, walks[1], walks[2]):
        row |= {"volume": volume, "market_cap": market_cap}
    rows[100]["price"] *= 10
    rows[300]["volume"] *= 50
    rows[500]["market_cap"] = 0.0

    top_rows = (
        compute_anomaly_scores(make_archive_df(spark, rows))
        .orderBy(F.desc("score"))
        .take(40)
    )
    injected = {(100, "price"), (300, "volume"), (500, "market_cap"), (700, "timing")}
    assert injected <= {(row.seq, row.main_cause) for row in top_rows}


def test_price_outliers_rank_highest_by_anomaly_score(spark, sample):
    outlier_seqs = {row["seq"] for row in run_duckdb_query(sample, PRICE_OUTLIERS)}
    scored_rows = collect_rows(
        jobs.quote_anomaly_scores(spark, sample).orderBy(F.desc("score"))
    )
    ranks = np.flatnonzero([row["seq"] in outlier_seqs for row in scored_rows]) / len(
        scored_rows
    )
    assert np.median(ranks) < 0.001 and np.mean(ranks < 0.01) >= 0.95


def test_regimes_cover_every_day_once_and_alternate(spark, folder):
    regimes_df = jobs.volatility_regimes(spark, folder).orderBy(
        "feed", "instrument", "stretch_no"
    )
    regimes = regimes_df.collect()
    assert sum(row.days for row in regimes) == len(
        run_duckdb_query(folder, REALISED_VOLATILITY)
    )
    for previous, current in pairwise(regimes):
        if current.stretch_no > 1:
            assert (
                previous.state != current.state
                and previous.last_date < current.first_date
            )


def test_detects_injected_turbulent_regimes(spark):
    rng = np.random.default_rng(2)
    rows = []
    expected = set()
    for i in range(12):
        turbulent_days = range(5 + i, 14 + i)
        expected |= {(f"coin{i}", at(days=day).date()) for day in turbulent_days}
        scales = np.repeat(
            [2.0 if day in turbulent_days else 1.0 for day in range(35)], 30
        )
        prices = np.exp(rng.normal(0, scales * 0.0002 * (i + 1)).cumsum())
        times = [at(150 * poll, day) for day in range(35) for poll in range(30)]
        rows += make_series_rows(f"coin{i}", prices, times)

    regimes = (
        detect_regimes(make_archive_df(spark, rows))
        .where("state = 'turbulent'")
        .collect()
    )
    actual = {
        (row.instrument, row.first_date + timedelta(days=day))
        for row in regimes
        for day in range(row.days)
    }
    assert len(actual ^ expected) <= 0.02 * 12 * 35


def test_detects_market_wide_turbulence_too_weak_for_single_series(spark):
    rng, rows = np.random.default_rng(4), []
    scales = np.repeat([1.4 if 12 <= day < 20 else 1.0 for day in range(35)], 8)
    times = [at(150 * poll, day) for day in range(35) for poll in range(8)]
    for i in range(80):
        rows += make_series_rows(
            f"coin{i}", np.exp(rng.normal(0, scales / 1000).cumsum()), times
        )

    regimes_df = detect_regimes(make_archive_df(spark, rows)).where(
        "state = 'turbulent'"
    )
    actual = [(row.first_date, row.days) for row in regimes_df.collect()]
    assert actual == [(at(days=12).date(), 8)] * 80


def test_regimes_preserve_genuine_large_moves_and_ignore_bad_ticks(spark):
    moves = np.repeat([0.12 if 20 <= day < 28 else 0.03 for day in range(35)], 30)
    volatile_prices = np.exp((moves * np.resize([1, -1], len(moves))).cumsum())
    spiked_prices = np.resize([1, 1.03], len(moves))
    spiked_prices[305] *= 1_000
    times = [at(150 * poll, day) for day in range(35) for poll in range(30)]
    # Use separate feeds, or the volatile series would make up half of the other's market.
    rows = [
        row | {"feed": "financial"}
        for row in make_series_rows("spiked", spiked_prices, times)
    ]
    rows += make_series_rows("lively", volatile_prices, times)

    regimes = sorted(detect_regimes(make_archive_df(spark, rows)).collect())
    assert [(row.instrument, row.state, row.days) for row in regimes] == [
        ("lively", "calm", 20),
        ("lively", "turbulent", 8),
        ("lively", "calm", 7),
        ("spiked", "calm", 35),
    ]
    assert [row.mean_move for row in regimes[:3]] == pytest.approx([0.03, 0.12, 0.03])


def test_decode_returns_most_likely_path():
    model = RegimeModel(
        np.eye(2), np.ones(2), joint=np.array([[0.6, 0.08], [0.07, 0.25]])
    )
    priors = model.joint.sum(axis=1)

    def log_likelihood(path, evidence):
        transition_score = sum(
            math.log(model.joint[a, b] / priors[a]) for a, b in pairwise(path)
        )
        return math.log(priors[path[0]]) + transition_score + np.dot(path, evidence)

    sequences = np.random.default_rng(3).normal(0, 2, (40, 7)).tolist()
    for evidence, path in zip(sequences, model.decode(sequences)):
        best = max(
            log_likelihood(candidate, evidence)
            for candidate in product([0, 1], repeat=7)
        )
        assert log_likelihood(path, evidence) == pytest.approx(best)
