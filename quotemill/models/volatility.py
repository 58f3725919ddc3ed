"""Forecast each instrument's daily volatility from its history."""

import json
from datetime import date
from itertools import product

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from quotemill.functions.statistics import array_median
from quotemill.models.evaluation import BacktestResult, Evaluation
from quotemill.operators.joins import broadcast_if_small
from quotemill.operators.median import exact_median
from quotemill.operators.ordered import OrderedGroups
from quotemill.plans.series import SERIES_KEYS, SERIES_DAY_KEYS, group_by_series_day
from quotemill.session import materialise

PREDICTORS = ["last_alike", "usual_alike", "usual", "feed_usual"]

_SEGMENT_KEYS = ["feed", "day_kind"]
_ANY_DAY = "any"
_LOOKBACK_DAYS = 20
_WEIGHT_STEPS = 5


def compute_typical_moves(archive: DataFrame, min_moves: int = 3) -> DataFrame:
    """Return the median absolute log move as ``actual`` per series and day with enough moves."""
    move_count = F.sum(F.when(F.col("value").isNotNull(), F.col("copies")))
    medians = exact_median(
        group_by_series_day(archive), F.abs("move"), "actual", moves=move_count
    )
    return medians.where(F.col("moves") >= min_moves).drop("moves")


def forecast_typical_moves(archive: DataFrame, test_from: date) -> BacktestResult:
    """Predict each day's typical move as a weighted mean of the ``PREDICTORS``.

    The predictors are the series' previous value and rolling median for the same day type (weekday
    or weekend), its rolling median over all days, and its feed's median. Weights are grid-searched
    per feed and day type to minimise absolute training error, which is robust to bad ticks.
    """
    is_training = F.col("quote_date") < F.lit(test_from)
    day_kind = F.when(F.weekday("quote_date") < 5, "weekday").otherwise("weekend")
    daily = materialise(
        _with_history_features(
            compute_typical_moves(archive).withColumn("day_kind", day_kind)
        )
    )

    pooled = daily.where(is_training).withColumn(
        "day_kind", F.explode(F.array("day_kind", F.lit(_ANY_DAY)))
    )
    segments = OrderedGroups.of(pooled, _SEGMENT_KEYS, ["quote_date", "instrument"])
    medians = broadcast_if_small(exact_median(segments, F.col("actual"), "feed_usual"))
    baselines = medians.where(F.col("day_kind") == _ANY_DAY).select(
        "feed", F.col("feed_usual").alias("baseline")
    )
    features = (
        daily.join(medians, _SEGMENT_KEYS, "left")
        .join(baselines, "feed", "left")
        .fillna({"baseline": 0.0})
        .withColumns(
            {name: F.coalesce(name, "feed_usual", "baseline") for name in PREDICTORS}
        )
    )

    weights = broadcast_if_small(_grid_search_weights(features.where(is_training)))
    predictions = (
        features.where(~is_training)
        .join(weights, _SEGMENT_KEYS, "left")
        .withColumn("predicted", F.coalesce(_weighted_forecast(), "usual_alike"))
    )
    errors = [
        F.avg(F.abs(F.col(name) - F.col("actual")))
        for name in ("predicted", "baseline")
    ]
    evaluation = Evaluation(
        "mean absolute error", *predictions.agg(F.count("*"), *errors).first()
    )
    return BacktestResult(
        predictions.select(*SERIES_DAY_KEYS, "actual", "predicted"), evaluation
    )


def _with_history_features(daily: DataFrame) -> DataFrame:
    by_series = Window.partitionBy(*SERIES_KEYS).orderBy("quote_date")
    by_day_kind = Window.partitionBy(*SERIES_KEYS, "day_kind").orderBy("quote_date")

    def rolling_median(window: WindowSpec) -> Column:
        return array_median(
            F.collect_list("actual").over(window.rowsBetween(-_LOOKBACK_DAYS, -1))
        )

    return daily.withColumn("usual", rolling_median(by_series)).withColumns(
        {
            "last_alike": F.lag("actual").over(by_day_kind),
            "usual_alike": rolling_median(by_day_kind),
        }
    )


def _weighted_forecast() -> Column:
    terms = [
        F.col("weights")[index] * F.col(name) for index, name in enumerate(PREDICTORS)
    ]
    return sum(terms) / _WEIGHT_STEPS


def _grid_search_weights(train_df: DataFrame) -> DataFrame:
    candidates = product(range(_WEIGHT_STEPS + 1), repeat=len(PREDICTORS))
    grid = json.dumps(
        [weights for weights in candidates if sum(weights) == _WEIGHT_STEPS]
    )
    # Round to whole numbers so sums are order-independent and near ties resolve deterministically.
    error = F.rint(F.abs(_weighted_forecast() - F.col("actual")) * 1e8)
    return (
        train_df.withColumn(
            "weights", F.explode(F.from_json(F.lit(grid), "array<array<int>>"))
        )
        .groupBy(*_SEGMENT_KEYS, "weights")
        .agg(F.sum(error).alias("error"))
        .groupBy(*_SEGMENT_KEYS)
        .agg(F.min(F.struct("error", "weights"))["weights"].alias("weights"))
    )
