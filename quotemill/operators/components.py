"""Connected components by randomised contraction.

Follows Bögeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020). Each
iteration merges every node into the neighbour with the lowest hash, which shrinks any graph,
including long chains, by a constant factor. A high-degree node costs only a partial aggregate and
a join. Before each iteration, tasks reduce their local edges to star graphs, which eliminates most
iterations. Partitions are coalesced as the graph shrinks.
"""

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemill.operators.joins import skew_join
from quotemill.session import materialise

EDGE_SCHEMA = "a bigint, b bigint"


def connected_components(edges: DataFrame, edges_per_task: int = 250_000) -> DataFrame:
    """Return each connected ``node`` and its ``component`` for undirected integer edges ``(a, b)``.

    A component's ID is one of its node IDs. Each task holds about ``edges_per_task`` edges at once.
    """
    merge_history = []
    for seed in count():
        edges = materialise(edges)
        edge_count = edges.count()
        if merge_history and not edge_count:
            break
        edges = edges.coalesce(edge_count // edges_per_task + 1)
        edges = materialise(_reduce_edges_locally(edges, seed, edges_per_task))
        merge_history.append(materialise(_find_merge_targets(edges, seed)))
        edges = _contract_edges(merge_history[-1], edges)

    components = merge_history.pop()
    for merges in reversed(merge_history):
        joined = skew_join(
            merges, components.toDF("component", "final"), ["component"], "left"
        )
        components = joined.select(
            "node", F.coalesce("final", "component").alias("component")
        )
    return components


def build_star_edges(endpoints: np.ndarray, ranks: np.ndarray) -> pa.Table:
    """Return a minimal edge set linking each node to the lowest-ranked node in its component.

    ``endpoints`` has two rows and one column per edge. ``ranks`` holds the rank of each endpoint.
    """
    nodes, first_seen, indices = np.unique(
        endpoints.ravel(), return_index=True, return_inverse=True
    )
    by_rank = np.argsort(ranks.ravel()[first_seen], kind="stable")
    nodes = nodes[by_rank]
    indices = np.argsort(by_rank)[indices].reshape(endpoints.shape)

    roots = np.arange(len(nodes))
    while (roots[indices[0]] != roots[indices[1]]).any():
        np.minimum.at(roots, roots[indices].max(axis=0), roots[indices].min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    is_leaf = roots != np.arange(len(nodes))
    return pa.table({"a": nodes[is_leaf], "b": nodes[roots[is_leaf]]})


def _rank(node_col: str, seed: int) -> Column:
    return F.xxhash64(F.lit(seed), node_col)


def _reduce_edges_locally(
    edges: DataFrame, seed: int, edges_per_task: int
) -> DataFrame:
    def reduce_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = iter(batches)
        for first_batch in batches:
            buffer = [first_batch]
            while (
                sum(map(len, buffer)) < edges_per_task
                and (batch := next(batches, None)) is not None
            ):
                buffer.append(batch)
            columns = pa.Table.from_batches(buffer).columns
            endpoints, ranks = np.split(
                np.stack([column.to_numpy() for column in columns]), 2
            )
            yield from build_star_edges(endpoints, ranks).to_batches()

    ranked = edges.select("a", "b", _rank("a", seed), _rank("b", seed))
    return ranked.mapInArrow(reduce_partition, EDGE_SCHEMA)


def _find_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    ranked = [
        F.struct(_rank(col, seed).alias("rank"), F.col(col).alias("node"))
        for col in "ab"
    ]
    return (
        edges.select(
            F.explode(F.array("a", "b")).alias("node"), F.least(*ranked).alias("best")
        )
        .groupBy("node")
        .agg(F.min("best")["node"].alias("component"))
    )


def _contract_edges(merges: DataFrame, edges: DataFrame) -> DataFrame:
    """Map endpoints to their merge targets, dropping self-loops and duplicate edges."""
    for col in "ab":
        edges = skew_join(edges, merges.toDF(col, f"into_{col}"), [col])
    return (
        edges.where(F.col("into_a") != F.col("into_b"))
        .select(
            F.least("into_a", "into_b").alias("a"),
            F.greatest("into_a", "into_b").alias("b"),
        )
        .distinct()
    )
