"""Approximate nearest neighbour search over unit vectors, with a target recall.

Each *tree* sorts the vectors by a locality-sensitive hash and splits them into leaves of bounded
size (Bawa et al., "LSH Forest", WWW 2005). Vectors are compared only within a leaf, so the cost
per tree is linear even when many vectors are similar. Trees are added until the target recall is
reached, as measured against the exact neighbours of a fixed number of probe vectors.
"""

import logging
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotemill.functions.numbers import integer_divide
from quotemill.operators.matrices import as_matrix
from quotemill.operators.ordered import OrderedGroups, row_number
from quotemill.session import materialise

logger = logging.getLogger(__name__)

MAX_PROBES = 512
MIN_LEAVES = 8
_CODE_DIGITS, _CODE_BASE = 15, 16
_TIE_TOLERANCE = 1e-12


def nearest_neighbours(
    points: DataFrame, k: int, target_recall: float = 0.95, leaf_size: int = 2_048
) -> DataFrame:
    """Find ``k`` neighbours per ``id``, with ``rank_no`` and exact dot product ``similarity``.

    ``points`` has the columns ``id`` and ``vector`` and is scanned several times. Each tree has at
    least ``MIN_LEAVES`` leaves, provided every point still gets ``2 * k`` candidates in its leaf.
    """
    count = points.count()
    k = min(k, count - 1)
    if k < 1:
        return _best(_empty_pairs(points), k)

    thresholds = _compute_probe_thresholds(points, k)
    num_leaves = max(
        math.ceil(count / leaf_size), min(MIN_LEAVES, count // (2 * k + 1))
    )
    top_k, num_trees, recall = None, 0, 0.0
    while top_k is None or recall < target_recall:
        new_trees = range(num_trees, num_trees + max(16, num_trees // 2))
        pairs = _top_k_within_leaves(
            _assign_leaves(points, new_trees, num_leaves, count), k
        )
        top_k = materialise(
            _best(pairs if top_k is None else pairs.union(top_k.drop("rank_no")), k)
        )
        num_trees = new_trees.stop
        hits = top_k.join(F.broadcast(thresholds), "id").where(
            F.col("similarity") >= F.col("bar") - _TIE_TOLERANCE
        )
        recall = hits.count() / (k * min(MAX_PROBES, count))
        logger.info(
            "%d trees of %d leaves reach a recall of %.3f",
            num_trees,
            num_leaves,
            recall,
        )
    return top_k


def _empty_pairs(points: DataFrame) -> DataFrame:
    return points.select(
        "id", F.col("id").alias("peer"), F.lit(0.0).alias("similarity")
    ).limit(0)


def _top_k_indices(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and column indices of the top ``k`` scores in each row."""
    columns = np.argpartition(scores, -k, axis=1)[:, scores.shape[1] - k :]
    return np.repeat(np.arange(len(scores)), k), columns.ravel()


def _top_k_within_leaves(leaves: DataFrame, k: int) -> DataFrame:
    """Find each vector's ``k`` nearest neighbours within its leaf."""

    def search_leaf(leaf: pa.Table) -> pa.Table:
        leaf = leaf.sort_by("tie")
        matrix = as_matrix(leaf["vector"])
        scores = matrix @ matrix.T
        np.fill_diagonal(scores, -np.inf)
        rows, peers = _top_k_indices(scores, min(k, len(matrix) - 1))
        similarity = (matrix[rows] * matrix[peers]).sum(axis=1)
        ids = leaf["id"]
        return pa.table(
            {"id": ids.take(rows), "peer": ids.take(peers), "similarity": similarity}
        )

    hashed = leaves.withColumn("tie", F.xxhash64("id"))
    return hashed.groupBy("tree", "leaf").applyInArrow(
        search_leaf, _empty_pairs(leaves).schema
    )


def _best(candidates: DataFrame, k: int) -> DataFrame:
    similarity_window = Window.partitionBy("id").orderBy(F.desc("similarity"), "peer")
    ranked = candidates.withColumn("rank_no", F.dense_rank().over(similarity_window))
    return ranked.where(F.col("rank_no") <= k).distinct()


def _assign_leaves(
    points: DataFrame, trees: range, num_leaves: int, count: int
) -> DataFrame:
    """Assign each point to one leaf per tree. Each hash digit is the nearest random direction."""

    @F.arrow_udf("array<bigint>")
    def compute_lsh_codes(vectors: pa.Array) -> pa.Array:
        matrix = as_matrix(vectors)
        powers = _CODE_BASE ** np.arange(_CODE_DIGITS)
        codes = []
        for tree in trees:
            shape = (matrix.shape[1], _CODE_DIGITS * _CODE_BASE)
            directions = np.random.default_rng(tree).standard_normal(shape)
            projections = matrix @ (directions / np.linalg.norm(directions, axis=0))
            codes.append(
                projections.reshape(-1, _CODE_DIGITS, _CODE_BASE).argmax(axis=2)
                @ powers
            )
        offsets = np.arange(len(matrix) + 1, dtype=np.int32) * len(trees)
        return pa.ListArray.from_arrays(offsets, np.column_stack(codes).ravel())

    hashed = materialise(
        points.withColumn("codes", compute_lsh_codes("vector"))
    ).select("id", "vector", F.posexplode("codes").alias("tree", "code"))
    ranked = OrderedGroups.of(hashed, ["tree"], ["code", "id"]).accumulate(
        place=row_number()
    )
    leaf = integer_divide((F.col("place") - 1) * num_leaves, count)
    return ranked.rows.select("id", "vector", "tree", leaf.alias("leaf"))


def _compute_probe_thresholds(points: DataFrame, k: int) -> DataFrame:
    """Return the exact ``k``-th neighbour similarity as ``bar`` for up to ``MAX_PROBES`` points."""
    probes = points.orderBy(F.xxhash64("id")).limit(MAX_PROBES).toArrow()
    probe_ids = probes["id"].combine_chunks()
    probe_vectors = as_matrix(probes["vector"])

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = probe_vectors @ as_matrix(batch["vector"]).T
            rows, columns = _top_k_indices(scores, min(k + 1, len(batch)))
            yield pa.record_batch(
                {"id": probe_ids.take(rows), "bar": scores[rows, columns]}
            )

    # Each probe's closest match is itself, so its k-th neighbour has rank k + 1.
    rank = F.row_number().over(Window.partitionBy("id").orderBy(F.desc("bar")))
    candidates = points.mapInArrow(
        score_batches, points.select("id", F.lit(0.0).alias("bar")).schema
    )
    return materialise(
        candidates.withColumn("place", rank).where(F.col("place") == k + 1)
    )
