"""Tests for prefix forest nearest neighbour search against a brute-force reference."""

import math

import numpy as np
import pyarrow as pa
import pytest
from pyarrow import parquet

from quotemill.llm import jobs
from quotemill.llm.nearest_neighbours import ForestSettings, find_nearest_neighbours
from quotemill.llm.prefix_forest import PrefixForest
from tests.llm.corpus import make_df
from tests.support import read_rows, collect_rows

VECTOR_SCHEMA = "vec_id bigint, embedding array<float>"


def validate_and_compute_recall(result, vectors: np.ndarray, k: int = 20) -> float:
    """Validate ranks and scores and return recall@k, using every 20th vector as a query."""
    rows, hits = collect_rows(result), 0
    assert len(rows) == k * len(vectors[::20])
    for query_id in range(0, len(vectors), 20):
        scores = vectors.astype(float) @ vectors[query_id].astype(float)
        scores[query_id] = -math.inf
        neighbours = sorted(
            (row for row in rows if row["query_id"] == query_id),
            key=lambda r: r["rank"],
        )
        assert neighbours == sorted(
            neighbours, key=lambda row: (-row["score"], row["vec_id"])
        )
        ids = [row["vec_id"] for row in neighbours]
        assert [row["score"] for row in neighbours] == pytest.approx(
            scores[ids], rel=1e-12
        )
        hits += len(set(ids) & set(np.argsort(-scores.round(9), kind="stable")[:k]))
    return hits / len(rows)


def test_recall_with_varying_norms_and_heavily_duplicated_vector(spark):
    rng = np.random.default_rng(0)
    scales = rng.lognormal(0, 0.5, (6_000, 1))
    vectors = (rng.normal(size=(6_000, 16)) * scales).astype(np.float32)
    vectors[::3] = 3 * vectors[0]
    df = make_df(spark, enumerate(vectors.tolist()), VECTOR_SCHEMA)
    settings = ForestSettings(shard_values=64_000, block_values=6_400)
    result = find_nearest_neighbours(df.where("vec_id % 20 = 0"), df, 20, settings)
    assert validate_and_compute_recall(result, vectors) >= 0.9


def test_clustered_vectors_need_few_candidates():
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(200, 32)).repeat(40, axis=0) + 0.2 * rng.normal(
        size=(8_000, 32)
    )
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    ids = np.arange(8_000)
    forest = PrefixForest(ids, vectors, trees=16)
    assert forest.budget_for(ids[::100], vectors[::100], k=10, recall=0.95) < 800


def test_handles_invalid_vectors_and_duplicate_or_null_ids(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        *([x, 1.0] for x in (None, math.nan, math.inf, -math.inf)),
    ]
    valid_rows = [
        (0, [1.0, 0.0]),
        (2, [2.0, 1.0]),
        (1, [2.0, 5.0]),
        (1, [2.0, 5.0]),
        (3, [-1.0, 0.0]),
    ]
    edge_case_rows = [(3, [-2.0, 0.0]), (4, [9.0, 9.0, 9.0]), (None, [9.0, 0.0])]
    df = make_df(
        spark,
        [*valid_rows, *edge_case_rows, *enumerate(invalid_vectors, 5)],
        VECTOR_SCHEMA,
    )
    result = find_nearest_neighbours(df.where("vec_id = 0 OR vec_id >= 4"), df, 20)
    assert sorted(map(tuple, result.collect())) == [
        (0, 1, 1, 2.0),
        (0, 2, 2, 2.0),
        (0, 3, 3, -1.0),
    ]


def test_preserves_double_precision_of_input_vectors(spark, tmp_path):
    columns = {
        "vec_id": pa.array([0, 1], pa.int32()),
        "embedding": [[1.0], [0.1]],
        "score": [7, 7],
    }
    parquet.write_table(pa.table(columns), tmp_path / "embeddings.parquet")
    assert jobs.similar_vectors(spark, str(tmp_path)).collect() == [(0, 1, 1, 0.1)]


def test_recall_on_sample_embeddings(spark, sample):
    rows = sorted(read_rows(sample, "embeddings"), key=lambda row: row["vec_id"])
    vectors = np.array([row["embedding"] for row in rows])
    assert (
        validate_and_compute_recall(jobs.similar_vectors(spark, sample), vectors) >= 0.9
    )
