"""Approximate nearest neighbours by inner product, over a sharded forest of hash prefixes.

Vectors are hash-partitioned into shards by id, so even a vector shared by a third of all rows
causes no skew. Each query block is searched against every shard, and the top results are merged.
Each task measures recall against brute force on a sample of its queries, then widens the search
until it reaches the target recall. The cost therefore adapts to the difficulty of the data.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotemill.llm.prefix_forest import PrefixForest
from quotemill.operators.matrices import as_matrix

_NEIGHBOURS_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


@dataclass(frozen=True)
class ForestSettings:
    """Forest size, target recall (measured on ``probes`` queries per task) and partition sizes.

    A shard holds about ``shard_values`` vector elements, and a query block about ``block_values``.
    Each vector counts as at least 64 elements, to account for its entries in the trees.
    """

    trees: int = 128
    recall: float = 0.96
    probes: int = 64
    shard_values: int = 1 << 20
    block_values: int = 1 << 19
    min_shards: int = 4


def find_nearest_neighbours(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Return the approximate top ``k`` per query: ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and ``embedding``. The score is the exact inner product in double
    precision, and ties go to the smaller id. Vectors with the query's own id or a different
    dimension are excluded. If there are at most ``k`` candidates, all are returned.

    Rows are skipped if their id is null, or their vector is null, empty, zero or contains a null or
    non-finite value. Rows are deduplicated by id, keeping the lexicographically greatest vector.
    Other columns are ignored, and empty input produces empty output.
    """

    def search_shard(query_block: pa.Table, shard: pa.Table) -> pa.Table:
        if not query_block.num_rows or not shard.num_rows:
            return _NEIGHBOURS_SCHEMA.empty_table()
        forest = PrefixForest(*_to_numpy_arrays(shard), settings.trees)
        ids, embeddings = _to_numpy_arrays(query_block)
        probes = np.random.default_rng(0).permutation(len(ids))[: settings.probes]
        budget = forest.budget_for(ids[probes], embeddings[probes], k, settings.recall)
        neighbour_ids, scores = zip(*forest.search(ids, embeddings, k, budget))
        query_ids = np.repeat(ids, [len(row) for row in neighbour_ids])
        return pa.table(
            [query_ids, np.concatenate(neighbour_ids), np.concatenate(scores)],
            _NEIGHBOURS_SCHEMA,
        )

    queries = _filter_valid_vectors(queries)
    vectors = _filter_valid_vectors(vectors)
    n_blocks = max(1, _estimate_partition_count(queries, settings.block_values))
    n_shards = max(
        settings.min_shards, _estimate_partition_count(vectors, settings.shard_values)
    )
    candidates = (
        _partition_and_replicate(queries, "block", n_blocks, "shard", n_shards)
        .cogroup(
            _partition_and_replicate(vectors, "shard", n_shards, "block", n_blocks)
        )
        .applyInArrow(search_shard, "query_id bigint, vec_id bigint, score double")
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        F.col("rank") <= k
    )


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    is_finite = F.forall(
        "embedding", lambda x: F.coalesce(F.abs(x) < math.inf, F.lit(False))
    )
    return df.select(df["vec_id"].cast("bigint"), "embedding").where(
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("embedding", lambda x: x != 0)
    )


def _estimate_partition_count(df: DataFrame, values_per_partition: int) -> int:
    total_values = df.agg(F.sum(F.greatest(F.size("embedding"), F.lit(64)))).first()[0]
    return math.ceil((total_values or 0) / values_per_partition)


def _partition_and_replicate(
    df: DataFrame,
    partition_col: str,
    n_partitions: int,
    replica_col: str,
    n_replicas: int,
):
    """Deduplicate and partition by id, then replicate rows to each partition of the other table."""
    return (
        df.groupBy("vec_id")
        .agg(F.max("embedding").alias("embedding"))
        .withColumn(
            partition_col, F.pmod(F.xxhash64("vec_id"), F.lit(n_partitions)).cast("int")
        )
        .withColumn(replica_col, F.explode(F.sequence(F.lit(0), F.lit(n_replicas - 1))))
        .withColumn("length", F.size("embedding"))
        .groupBy("length", "block", "shard")
    )


def _to_numpy_arrays(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    table = table.sort_by("vec_id")
    return table["vec_id"].to_numpy(), as_matrix(table["embedding"]).astype(np.float64)
