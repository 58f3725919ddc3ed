"""Binary classifiers for the direction of the next price move and for poll cycle failover."""

from dataclasses import replace
from datetime import date

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from quotemill.feeds import POLL_INTERVAL_SECONDS
from quotemill.functions.numbers import log2_bucket
from quotemill.functions.times import start_of_day, seconds_between
from quotemill.models.evaluation import BacktestResult
from quotemill.models.logistic import backtest_logistic
from quotemill.operators.ordered import OrderedGroups
from quotemill.plans.quality.pollers import CYCLE_ORDER, with_failure_flag
from quotemill.plans.series import SERIES_KEYS, group_by_series

_MIN_MOVE = 1e-4
_MOVE_LOG2_BUCKETS = 12


def backtest_next_move(archive: DataFrame, test_from: date) -> BacktestResult:
    """Predict the probability that the next price is higher, for quotes followed by a change.

    Prices bounce between bid and ask and revert after bad ticks, so the features are the direction
    and magnitude of the last two moves and of the deviation from the rolling mean.
    """
    price = F.col("price")
    is_training = F.col("event_time") < start_of_day(test_from)

    def build_window_columns(window: WindowSpec) -> dict[str, Column]:
        return {
            "next_price": F.lead(price).over(window),
            "next_is_training": F.lead(is_training).over(window),
            "last_move": price / F.lag(price).over(window) - 1,
            "move_before": F.lag(price).over(window) / F.lag(price, 2).over(window) - 1,
            "stretch": price / F.avg(price).over(window.rowsBetween(-4, -1)) - 1,
        }

    def bucketize_move(move: Column) -> Column:
        bucket = log2_bucket(F.abs(move), _MIN_MOVE, _MOVE_LOG2_BUCKETS)
        return F.zeroifnull(F.signum(move).cast("int") * bucket) + _MOVE_LOG2_BUCKETS

    features = ["last_move", "move_before", "stretch"]
    # Exclude each series' last training quote because its label would leak a held-out price.
    examples = (
        group_by_series(archive)
        .look_around(build_window_columns, before=4, after=1)
        .rows.where(
            (F.col("next_price") != price) & (F.col("next_is_training") == is_training)
        )
        .withColumns({name: bucketize_move(F.col(name)) for name in features})
        .withColumn("went_up", F.col("next_price") > price)
    )
    cardinalities = dict.fromkeys(features, 2 * _MOVE_LOG2_BUCKETS + 1)
    result = backtest_logistic(
        examples, cardinalities, "went_up", is_training, ridge=20.0
    )
    probability_up = F.col("probability").alias("probability_up")
    return replace(
        result,
        predictions=result.predictions.select(
            "seq", *SERIES_KEYS, "went_up", probability_up
        ),
    )


def backtest_primary_failure(
    cycles: DataFrame, errors: DataFrame, test_from: date
) -> BacktestResult:
    """Predict the probability of a primary provider error in each cycle, as of the cycle's start.

    Errors occur in bursts, so the features are the outcomes of the poller's last three cycles.
    """
    started_at = F.col("started_at")
    unknown_outcome = 2

    def build_lag_features(window: WindowSpec) -> dict[str, Column]:
        def lag_outcome(offset: int) -> Column:
            is_earlier = F.lag(started_at, offset).over(window) < started_at
            failed = F.lag("failed", offset).over(window).cast("int")
            return F.when(is_earlier, failed).otherwise(unknown_outcome)

        gap_seconds = seconds_between(F.lag(started_at).over(window), started_at)
        return {
            "last": lag_outcome(1),
            "last_two": lag_outcome(1) * 3 + lag_outcome(2),
            "third_last": lag_outcome(3),
            "before_pause": F.when(
                gap_seconds > 6 * POLL_INTERVAL_SECONDS, lag_outcome(1)
            ).otherwise(unknown_outcome),
        }

    polls = OrderedGroups.of(
        with_failure_flag(cycles, errors), ["watchlist_id"], CYCLE_ORDER
    )
    result = backtest_logistic(
        polls.look_around(build_lag_features, before=3).rows,
        {"last": 3, "last_two": 9, "third_last": 3, "before_pause": 3},
        "failed",
        is_training=started_at < start_of_day(test_from),
    )
    return replace(result, predictions=result.predictions.drop("started_at"))
