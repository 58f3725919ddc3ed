"""Factor loadings and nearest neighbours of instruments, based on daily return vectors."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemill.functions.evaluation import evaluate_once
from quotemill.functions.numbers import is_positive
from quotemill.operators.joins import broadcast_if_small
from quotemill.operators.matrices import as_matrix
from quotemill.operators.neighbours import nearest_neighbours
from quotemill.plans.series import SERIES_KEYS, build_return_histories


def build_return_vectors(archive: DataFrame, min_days: int = 10) -> DataFrame:
    """Build a unit ``vector`` of centred daily returns per series, filling missing days with 0.

    Series with too few returns or constant returns have no defined direction and are excluded.
    """
    spread = F.col("spread")

    def normalise(vector: Column) -> Column:
        norm = F.sqrt(_dot(vector, vector))
        return evaluate_once(
            norm, lambda divisor: F.transform(vector, lambda value: value / divisor)
        )

    centred = F.transform(
        "returns",
        lambda daily_return: F.zeroifnull((daily_return - F.col("mean")) / spread),
    )
    return (
        build_return_histories(archive, min_days)
        .where(is_positive(spread))
        .select(*SERIES_KEYS, evaluate_once(centred, normalise).alias("vector"))
    )


def compute_factor_loadings(archive: DataFrame) -> DataFrame:
    """Compute each series' loading on the first principal component of its feed's daily returns.

    Tasks reduce their vectors to a days-by-days Gram matrix, so the size of the eigenproblem
    depends on the number of days rather than the number of instruments.
    """
    vectors = build_return_vectors(archive)
    factors = (
        vectors.select("feed", "vector")
        .mapInArrow(_sum_outer_products, "feed string, products array<double>")
        .select("feed", F.posexplode("products").alias("cell", "product"))
        .groupBy("feed", "cell")
        .agg(F.sum("product").alias("product"))
        .groupBy("feed")
        .applyInArrow(
            _first_principal_component,
            "feed string, factor array<double>, explained_share double",
        )
    )
    return vectors.join(broadcast_if_small(factors, max_rows=1_000), "feed").select(
        *SERIES_KEYS, _dot("vector", "factor").alias("loading"), "explained_share"
    )


def find_similar_movers(archive: DataFrame, n_peers: int = 5) -> DataFrame:
    """Find each series' nearest neighbours across all feeds by similarity of daily returns."""
    points = build_return_vectors(archive).select(
        F.struct(*SERIES_KEYS).alias("id"), "vector"
    )
    return nearest_neighbours(points, n_peers).select(
        "id.*",
        *[F.col("peer")[name].alias(f"peer_{name}") for name in SERIES_KEYS],
        "rank_no",
        "similarity",
    )


def _dot(left: Column | str, right: Column | str) -> Column:
    products = F.zip_with(left, right, lambda x, y: x * y)
    return F.aggregate(products, F.lit(0.0), lambda acc, product: acc + product)


def _sum_outer_products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum outer products per feed. Appending 1 to each vector also yields their sum and count."""
    for batch in batches:
        for feed in pc.unique(batch["feed"]):
            matrix = as_matrix(batch["vector"].filter(pc.equal(batch["feed"], feed)))
            augmented = np.column_stack([matrix, np.ones(len(matrix))])
            products = (augmented.T @ augmented).ravel()
            yield pa.record_batch({"feed": [feed.as_py()], "products": [products]})


def _first_principal_component(cells: pa.Table) -> pa.Table:
    gram = cells.sort_by("cell")["product"].to_numpy()
    gram = gram.reshape(round(len(gram) ** 0.5), -1)
    eigenvalues, eigenvectors = np.linalg.eigh(gram[:-1, :-1])
    factor = eigenvectors[:, -1]
    vector_sum = gram[-1, :-1]
    count = gram[-1, -1]
    return pa.table(
        {
            "feed": cells["feed"][:1],
            "factor": [factor if factor @ vector_sum >= 0 else -factor],
            "explained_share": [eigenvalues[-1] / count],
        }
    )
