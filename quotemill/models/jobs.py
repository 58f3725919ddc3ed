"""Jobs that train models on the landed tables.

Held-out metrics and cluster centres are logged and saved as tables in the job's workspace.
"""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from quotemill.models import (
    anomalies,
    classifiers,
    clusters,
    comovement,
    regimes,
    volatility,
)
from quotemill.models.evaluation import BacktestResult
from quotemill.session import workspace
from quotemill.sinks.tables import publish_table
from quotemill.sources.tables import read_table, read_tables

logger = logging.getLogger(__name__)

QUOTES_TEST_FROM = date(2024, 2, 26)
CYCLES_TEST_FROM = date(2024, 3, 9)


def market_factor(spark: SparkSession, folder: str) -> DataFrame:
    """Compute loadings and explained variance ratio for each feed's first principal component."""
    return comovement.compute_factor_loadings(
        read_table(spark, folder, "quote_archive")
    )


def approx_similar_movers(spark: SparkSession, folder: str) -> DataFrame:
    """Find each instrument's five nearest neighbours by similarity of daily returns."""
    return comovement.find_similar_movers(read_table(spark, folder, "quote_archive"))


def next_move_classifier(
    spark: SparkSession, folder: str, test_from: date = QUOTES_TEST_FROM
) -> DataFrame:
    """Train on earlier quotes and predict the probability of a price rise after each later one."""
    archive = read_table(spark, folder, "quote_archive")
    return _report_backtest(
        "next_move", classifiers.backtest_next_move(archive, test_from)
    )


def failover_risk(
    spark: SparkSession, folder: str, test_from: date = CYCLES_TEST_FROM
) -> DataFrame:
    """Train on earlier cycles and predict each later one's primary provider error probability."""
    cycles, errors = read_tables(spark, folder, "poll_cycles", "primary_errors")
    return _report_backtest(
        "failover_risk", classifiers.backtest_primary_failure(cycles, errors, test_from)
    )


def volatility_forecast(
    spark: SparkSession, folder: str, test_from: date = QUOTES_TEST_FROM
) -> DataFrame:
    """Forecast each instrument's typical move on each test day from the preceding days."""
    archive = read_table(spark, folder, "quote_archive")
    return _report_backtest(
        "volatility", volatility.forecast_typical_moves(archive, test_from)
    )


def instrument_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Group instruments into five behavioural clusters, e.g. to poll inactive ones less often."""
    clustering = clusters.cluster_series(read_table(spark, folder, "quote_archive"))
    _publish_summary("cluster_centres", clustering.centres())
    return clustering.assignments


def quote_anomaly_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each archived quote for anomalous values and timing relative to its feed."""
    return anomalies.compute_anomaly_scores(read_table(spark, folder, "quote_archive"))


def volatility_regimes(spark: SparkSession, folder: str) -> DataFrame:
    """Segment each instrument's history into low- and high-volatility regimes."""
    return regimes.detect_regimes(read_table(spark, folder, "quote_archive"))


def _report_backtest(name: str, backtest: BacktestResult) -> DataFrame:
    spark = backtest.predictions.sparkSession
    _publish_summary(f"{name}_scores", backtest.evaluation.as_table(spark))
    return backtest.predictions


def _publish_summary(name: str, summary: DataFrame) -> None:
    """Publish a small summary DataFrame as a table and log its rows."""
    for row in sorted(
        publish_table(summary, workspace(summary.sparkSession, name)).collect()
    ):
        logger.info("%s: %s", name, row.asDict())
