"""Cluster instruments by the frequency and magnitude of their price moves."""

from dataclasses import dataclass

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.functions.numbers import percentage_change
from quotemill.functions.statistics import has_variation
from quotemill.plans.series import SERIES_KEYS, group_by_series
from quotemill.session import cached, materialise

FEATURES = ["mean_move", "still_share"]

_MAX_FIT_ATTEMPTS = 8
_POINTS_PER_TASK = 200_000


@dataclass(frozen=True)
class ClusteringResult:
    """Cluster assignments: one row per series with its features and ``cluster_no``."""

    assignments: DataFrame

    def centres(self) -> DataFrame:
        """Return each cluster's feature means and size."""
        means = [F.avg(name).alias(name) for name in FEATURES]
        return self.assignments.groupBy("cluster_no").agg(
            *means, F.count("*").alias("size")
        )


def compute_move_profiles(
    archive: DataFrame, min_moves: int = 20, cap_percent: float = 5.0
) -> DataFrame:
    """Compute each series' mean absolute percentage move and fraction of unchanged prices.

    Moves are capped at ``cap_percent`` to limit the effect of bad ticks.
    """
    change = percentage_change(F.col("price"), F.col("previous"))
    move = F.least(F.abs(change), F.lit(cap_percent))
    return (
        group_by_series(archive)
        .with_previous(previous="price")
        .rows.where(F.col("previous").isNotNull())
        .groupBy(*SERIES_KEYS)
        .agg(
            F.avg(move).alias("mean_move"),
            (F.count_if(move == 0) / F.count("*")).alias("still_share"),
            F.count("*").alias("moves"),
        )
        .where(F.col("moves") >= min_moves)
        .drop("moves")
    )


def cluster_series(archive: DataFrame, n_clusters: int = 5) -> ClusteringResult:
    """Run k-means on the standardised move profiles."""
    profiles = materialise(compute_move_profiles(archive))
    moment_exprs = [
        F.struct(F.avg(name), F.when(has_variation(name), F.stddev_pop(name)))
        for name in FEATURES
    ]
    n_series, *moments = profiles.agg(F.count("*"), *moment_exprs).first()
    if not any(stddev for _, stddev in moments):
        return ClusteringResult(profiles.withColumn("cluster_no", F.lit(0)))

    standardised = [
        F.round((F.col(name) - mean) / stddev, 10) if stddev else F.lit(0.0)
        for name, (mean, stddev) in zip(FEATURES, moments)
    ]
    scaled_profiles = profiles.withColumn("point", F.array(*standardised))
    # Seeded initialisation depends on partitioning and row order, so make both deterministic.
    points = (
        scaled_profiles.groupBy("point")
        .count()
        .repartition(n_series // _POINTS_PER_TASK + 1, "point")
        .sortWithinPartitions("point")
        .select(array_to_vector("point").alias("features"), "count")
    )
    with cached(points):
        model = _fit_kmeans(
            points,
            n_clusters,
            spread=n_series * sum(bool(stddev) for _, stddev in moments),
        )
    assignments = model.transform(
        scaled_profiles.withColumn("features", array_to_vector("point"))
    )
    return ClusteringResult(assignments.select(*SERIES_KEYS, *FEATURES, "cluster_no"))


def _fit_kmeans(points: DataFrame, n_clusters: int, spread: float) -> KMeansModel:
    """Return the first model with no empty clusters that explains at least half of ``spread``.

    ``spread`` is the total sum of squares. If no attempt qualifies, return the model with the
    fewest empty clusters, then the lowest training cost.
    """
    expected_clusters = min(n_clusters, points.count())
    candidates = []
    for seed in range(_MAX_FIT_ATTEMPTS):
        model = KMeans(
            k=n_clusters,
            weightCol="count",
            predictionCol="cluster_no",
            initMode="random" if seed % 2 else "k-means||",
            maxIter=200,
            seed=seed,
        ).fit(points)
        n_empty = expected_clusters - sum(
            size > 0 for size in model.summary.clusterSizes
        )
        candidates.append((n_empty, model.summary.trainingCost, seed, model))
        if n_empty == 0 and model.summary.trainingCost <= spread / 2:
            break
    return min(candidates)[-1]
