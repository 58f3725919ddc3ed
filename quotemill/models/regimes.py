"""Detect calm and turbulent regimes with a two-state hidden Markov model of daily volatility.

Each series has two daily signals: ``own``, its typical move relative to its median across days, and
``market``, the mean of ``own`` across its feed. Both are normalised, so low- and high-volatility
instruments can share one model, which learns the weight of each signal. Fitting uses co-occurrence
counts of consecutive signals (Huang, Fu and Sidiropoulos, ICML 2018), so it scans the data once.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotemill.operators.joins import broadcast_if_small
from quotemill.plans.series import SERIES_KEYS, SERIES_DAY_KEYS, compute_intraday_moves
from quotemill.session import materialise

STATES = ["calm", "turbulent"]

# Signals are log ratios clipped to [-1, 1] and quantised to bound the number of distinct pairs.
SIGNAL_STEPS = {"own": 0.125, "market": 0.025}

# A bad tick causes two price changes, so a day needs more than twice that to produce a signal.
MIN_CHANGES = 5

# For the signals only, each price change is capped at this multiple of the day's median change.
MAX_MEDIANS = 4

_QUANTILES = [(i + 0.5) / 21 for i in range(21)]
_EM_ITERATIONS = 100


@dataclass(frozen=True)
class RegimeModel:
    """A Gaussian HMM with per-state ``means`` and ``joint`` probabilities of consecutive states."""

    means: np.ndarray
    variances: np.ndarray
    joint: np.ndarray

    @classmethod
    def fit(cls, pairs: np.ndarray, counts: np.ndarray) -> "RegimeModel":
        """Fit by expectation maximisation, with a weak prior for distinct, persistent states.

        ``pairs`` has axes (pair, day, signal), and ``counts`` holds the frequency of each pair.
        """
        prior = model = cls(
            means=np.array([[-0.1, -0.05], [0.3, 0.15]]),
            variances=np.array([0.1, 0.02]),
            joint=np.array([[0.72, 0.04], [0.04, 0.2]]),
        )
        signals = pairs.reshape(-1, len(SIGNAL_STEPS))
        for _ in range(_EM_ITERATIONS):
            slopes, intercept = model.evidence()
            odds = np.exp(
                np.clip(pairs @ slopes + intercept, -100, 100)[..., None] * [0, 1]
            )
            posterior = model.joint * odds[:, 0, :, None] * odds[:, 1, None, :]
            posterior *= (counts / posterior.sum(axis=(1, 2)))[:, None, None]
            weights = np.stack(
                [posterior.sum(axis=2), posterior.sum(axis=1)], axis=1
            ).reshape(-1, 2)

            means = (weights.T @ signals + prior.means) / (
                weights.sum(axis=0)[:, None] + 1
            )
            sum_squares = np.einsum(
                "ns,nsk->k", weights, (signals[:, None] - means) ** 2
            )
            variances = (sum_squares + prior.variances) / (weights.sum() + 1)
            joint = posterior.sum(axis=0) + 10 * prior.joint
            model = cls(means, variances, joint / joint.sum())
        order = np.argsort(model.means[:, 0])
        return cls(
            model.means[order], model.variances, model.joint[np.ix_(order, order)]
        )

    def evidence(self) -> tuple[np.ndarray, float]:
        """Return the slopes and intercept of the turbulent-to-calm log-likelihood ratio."""
        calm, turbulent = self.means
        slopes = (turbulent - calm) / self.variances
        return slopes, float(-slopes @ (calm + turbulent) / 2)

    def decode(self, sequences: list[list[float]]) -> list[list[int]]:
        """Return the Viterbi state path for each sequence of daily log-likelihood ratios."""
        initial = self.joint.sum(axis=1)
        (stay_calm, to_turbulent), (to_calm, stay_turbulent) = np.log(
            self.joint / initial[:, None]
        ).tolist()
        initial_log_odds = float(np.log(initial[1] / initial[0]))

        def viterbi(log_ratios: list[float]) -> list[int]:
            # A margin is the log odds of the best path ending turbulent over the best ending calm.
            margins = [initial_log_odds + log_ratios[0]]
            for log_ratio in log_ratios[1:]:
                calm_score = max(stay_calm, margins[-1] + to_calm)
                margins.append(
                    max(to_turbulent, margins[-1] + stay_turbulent)
                    - calm_score
                    + log_ratio
                )
            states = [int(margins.pop() > 0)]
            for margin in reversed(margins):
                threshold = (
                    to_turbulent - stay_turbulent if states[-1] else stay_calm - to_calm
                )
                states.append(int(margin > threshold))
            return states[::-1]

        return [viterbi(seq) if any(seq) else [0] * len(seq) for seq in sequences]


def detect_regimes(archive: DataFrame) -> DataFrame:
    """Classify each series' days with moves and merge them into numbered runs of the same state.

    Days with too few price changes, such as weekends, provide no evidence for either state.
    ``mean_move`` is the unclipped mean of a run's absolute log moves, including bad ticks.
    """
    daily_signals = _compute_daily_signals(archive)
    model = _fit(daily_signals)
    slopes, intercept = model.evidence()
    log_ratio = sum(
        F.col(name) * slope for name, slope in zip(SIGNAL_STEPS, slopes.tolist())
    )
    log_ratio = F.zeroifnull(log_ratio + intercept).alias("evidence")
    day_struct = F.struct("quote_date", "moves", "distance", log_ratio)

    @F.arrow_udf("array<int>")
    def decode_states(sequences: pa.Array) -> pa.Array:
        return pa.array(model.decode(sequences.to_pylist()), pa.list_(pa.int32()))

    series_window = Window.partitionBy(*SERIES_KEYS).orderBy("quote_date")
    is_run_start = ~F.col("state").eqNullSafe(F.lag("state").over(series_window))
    return (
        daily_signals.groupBy(*SERIES_KEYS)
        .agg(F.sort_array(F.collect_list(day_struct)).alias("day"))
        .withColumn("state", decode_states("day.evidence"))
        .select(*SERIES_KEYS, F.inline(F.arrays_zip("day", "state")))
        .select(*SERIES_KEYS, "day.*", "state")
        .withColumn("stretch_no", F.sum(is_run_start.cast("long")).over(series_window))
        .groupBy(
            *SERIES_KEYS, "stretch_no", F.get(F.lit(STATES), "state").alias("state")
        )
        .agg(
            F.min("quote_date").alias("first_date"),
            F.max("quote_date").alias("last_date"),
            F.count("*").alias("days"),
            (F.sum("distance") / F.sum("moves")).alias("mean_move"),
        )
    )


def _compute_daily_signals(archive: DataFrame) -> DataFrame:
    """Compute the move count, total absolute move (``distance``) and signals per series and day."""

    def quantise(name: str, signal: Column) -> Column:
        step = SIGNAL_STEPS[name]
        return F.rint(F.greatest(F.lit(-1), F.least(signal, F.lit(1))) / step) * step

    abs_move = F.abs("move")
    quantiles = F.col("quantiles")
    nonzero_move = F.when(abs_move > 0, abs_move)
    cap = MAX_MEDIANS * quantiles[len(_QUANTILES) // 2]
    capped_sum = F.aggregate(
        quantiles, F.lit(0.0), lambda acc, x: acc + F.least(x, cap)
    )
    relative_size = F.col("size") - F.median("size").over(
        Window.partitionBy(*SERIES_KEYS)
    )
    daily = materialise(
        compute_intraday_moves(archive)
        .groupBy(*SERIES_DAY_KEYS)
        .agg(
            F.count("*").alias("moves"),
            F.sum(abs_move).alias("distance"),
            F.count(nonzero_move).alias("changes"),
            F.percentile_approx(nonzero_move, _QUANTILES).alias("quantiles"),
        )
        .withColumn("size", F.when(F.col("changes") >= MIN_CHANGES, F.ln(capped_sum)))
        .drop("changes", "quantiles")
        .withColumn(
            "own", F.when(F.col("size").isNotNull(), quantise("own", relative_size))
        )
    )
    join_keys = ["feed", "quote_date"]
    market_signal = quantise("market", F.avg(F.zeroifnull("own"))).alias("market")
    return daily.join(
        broadcast_if_small(daily.groupBy(*join_keys).agg(market_signal)), join_keys
    )


def _fit(daily_signals: DataFrame) -> RegimeModel:
    series_window = Window.partitionBy(*SERIES_KEYS).orderBy("quote_date")
    lagged = [
        F.lag(name).over(series_window).alias(f"earlier_{name}")
        for name in SIGNAL_STEPS
    ]
    pairs = daily_signals.dropna(subset="own").select(*lagged, *SIGNAL_STEPS).dropna()
    pair_counts = sorted(pairs.groupBy(pairs.columns).count().collect())
    matrix = np.array(pair_counts).reshape(-1, len(pairs.columns) + 1)
    return RegimeModel.fit(
        matrix[:, :-1].reshape(-1, 2, len(SIGNAL_STEPS)), matrix[:, -1]
    )
